"""Fold-change shrinkage and the regularized-log transform.

Both are per-gene penalized NB fits run in Arrow-batched NumPy tasks; their
prior widths are global values estimated first by Spark aggregates (a grid
of marginal likelihoods for the fold-change prior; a weighted upper quantile
for the rlog prior, found exactly by a histogram pass and a refinement pass
over one bin, never by sorting all cells in one task).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.arrays import array_literal
from ..functions.special import normal_quantile
from . import nbkernels as K
from .model import ModelSpec, Trend, _stack, gene_batches

LN2 = K.LN2
WIDE_PRIOR_SD = 15.0  # log2-scale normal prior on the coefficients that are not shrunk


def _scale_grid(grid: int) -> np.ndarray:
    return np.exp(np.linspace(math.log(1e-6), math.log(100.0), grid))


def _best_scale(likelihoods: dict[int, float], grid: int, cap: float) -> float:
    if not likelihoods:
        return cap
    ll = np.array([likelihoods[i] for i in range(grid)], dtype=float)
    return float(min(math.sqrt(_scale_grid(grid)[int(np.argmax(ll))]), cap))


def _testable(res: DataFrame) -> DataFrame:
    return res.filter(F.col("log2_fc").isNotNull() & F.col("lfc_se").isNotNull() & (F.col("lfc_se") > 0))


def prior_scale(res: DataFrame, grid: int = 80, cap: float = 1.0) -> float:
    """Empirical-Bayes scale of the fold-change prior: the normal prior variance ``A`` maximizing
    ``sum log N(lfc; 0, A + se^2)`` over a log grid (one aggregate), then ``min(sqrt(A), cap)``."""
    return prior_scales(res.withColumn("contrast", F.lit("")), [""], grid, cap)[""]


def prior_scales(res: DataFrame, contrasts, grid: int = 80, cap: float = 1.0) -> dict[str, float]:
    """:func:`prior_scale` of every contrast from one grouped aggregate.

    Each gene meets every variance of the grid as a row: one sum for each
    variance in a single row would be more code than the JVM compiles.
    """
    variances = F.posexplode(array_literal(_scale_grid(grid).tolist(), "double")).alias("i", "a")
    v = F.col("a") + F.col("lfc_se") * F.col("lfc_se")
    likelihood = F.sum(-0.5 * F.log(v) - F.col("log2_fc") * F.col("log2_fc") / (2.0 * v))
    found = {c: {} for c in contrasts}
    for r in _testable(res).select("contrast", "log2_fc", "lfc_se", variances).groupBy("contrast", "i").agg(likelihood.alias("l")).collect():
        found.setdefault(r["contrast"], {})[r["i"]] = r["l"]
    return {c: _best_scale(found[c], grid, cap) for c in contrasts}


def _height(y, mu, alpha, k, scale, beta, constants):
    """Negative log posterior of natural-log coefficients."""
    b2 = beta / LN2
    others = np.delete(b2, k, axis=1)
    prior = np.log1p((b2[:, k] / scale) ** 2) + (others**2).sum(axis=1) / (2 * WIDE_PRIOR_SD**2)
    return prior - K.nb_loglik(y, np.maximum(mu, 1e-300), alpha, constants)


def _bend(alpha, k, scale, beta, mu):
    """Weights of the samples and curvature of the prior: together the second derivative of the posterior."""
    prior = np.full(beta.shape, 1.0 / (WIDE_PRIOR_SD**2 * LN2**2))
    prior[:, k] = 2.0 / (scale**2 + (beta[:, k] / LN2) ** 2) / LN2**2
    return mu / (1.0 + alpha.reshape(-1, 1) * mu), prior


def _mode(y, sf, x, alpha, k, scale, start, constants, steps=40, tol=1e-7):
    """Posterior mode by Newton steps, its height and the variance of coefficient ``k`` there.

    Genes leave the iteration as soon as their steps are small.  ``constants``
    are those of the likelihood, the same for every contrast.
    """
    equations, logsf = K.NormalEquations(x), np.log(sf)

    def means(beta):
        return np.exp(np.clip(beta @ x.T + logsf, -30, 30))

    beta = start.copy()
    f = _height(y, means(beta), alpha, k, scale, beta, constants)
    open_ = np.arange(len(y))
    for _ in range(steps):
        if not len(open_):
            break
        at, counts, disp = beta[open_], y[open_], alpha[open_]
        mu = means(at)
        w, prior = _bend(disp, k, scale, at, mu)
        slope = -((counts - mu) / (1.0 + disp.reshape(-1, 1) * mu)) @ x + at * prior
        step = equations.solve(w, slope, prior)
        now, trying = np.full(len(open_), np.inf), np.arange(len(open_))
        for _ in range(21):
            tried = at[trying] - step[trying]
            now[trying] = _height(counts[trying], means(tried), disp[trying], k, scale, tried, constants[open_[trying]])
            trying = trying[~(now[trying] <= f[open_[trying]] + 1e-12)]
            if not len(trying):
                break
            step[trying] /= 2
        better = now <= f[open_]
        beta[open_[better]] = (at - step)[better]
        f[open_[better]] = now[better]
        open_ = open_[np.abs(step).max(axis=1) >= tol]
    unit = np.zeros(beta.shape)
    unit[:, k] = 1.0
    w, prior = _bend(alpha, k, scale, beta, means(beta))
    return beta, f, equations.solve(w, unit, prior)[:, k]


SHRINK_SCHEMA = "contrast string, gene_id string, base_mean double, log2_fc double, lfc_se double, pvalue double"


def shrink_lfc(model: DataFrame, res: DataFrame, spec: ModelSpec, coefficient: str, contrast: str, scale: float) -> DataFrame:
    """Posterior mode of one coefficient under a Cauchy prior of the given scale (log2 units), with
    the NB likelihood and a wide normal prior on the other coefficients.

    ``lfc_se`` becomes the posterior standard deviation (inverse curvature);
    p-values are kept from ``res`` and the Wald statistic is dropped.  The
    search starts from both the MLE and zero for the shrunk coefficient.
    """
    return shrink_contrasts(model, res, spec, [(contrast, coefficient, scale)])


def shrink_contrasts(model: DataFrame, res: DataFrame, spec: ModelSpec, targets: list[tuple[str, str, float]]) -> DataFrame:
    """:func:`shrink_lfc` for several ``(contrast, coefficient, scale)`` targets in one pass over the model.

    Each batch of genes is read once and fitted for every target, so the
    per-gene arrays cross into Python once however many contrasts there are.
    """
    x, sf = spec.x, spec.size_factors
    plan = [(name, spec.coefficients.index(coef), scale) for name, coef, scale in targets]

    def kernel(batches):
        for pdf in gene_batches(batches):
            y = _stack(pdf["counts"])
            alpha = pdf["disp"].to_numpy(dtype=float)
            mle, constants = _stack(pdf["beta"]) * LN2, K.nb_constants(y, alpha)
            for name, k, scale in plan:
                zero = mle.copy()
                zero[:, k] = 0.0
                b1, f1, v1 = _mode(y, sf, x, alpha, k, scale, mle, constants)
                b2, f2, v2 = _mode(y, sf, x, alpha, k, scale, zero, constants)
                pick = f2 < f1
                yield pd.DataFrame({
                    "contrast": name, "gene_id": pdf["gene_id"], "log2_fc": np.where(pick, b2[:, k], b1[:, k]) / LN2,
                    "lfc_se": np.sqrt(np.maximum(np.where(pick, v2, v1), 0.0)) / LN2,
                })

    shrunk = model.select("gene_id", "counts", "disp", "beta").mapInPandas(kernel, "contrast string, gene_id string, log2_fc double, lfc_se double")
    names = [t[0] for t in targets]
    r = res.filter(F.col("contrast").isin(*names)).select("contrast", "gene_id", "base_mean", "pvalue", *[c for c in ("padj",) if c in res.columns])
    return r.join(shrunk, ["contrast", "gene_id"])


def weighted_upper_quantile(df: DataFrame, value: str, weight: str, q: float, bins: int = 20000, max_rows: int = 100_000) -> float:
    """Exact weighted quantile: the least value whose cumulative weight reaches ``q`` of the total.

    Each pass aggregates weights into ``bins`` equal-width bins of the current
    value range and narrows the range to the bin where the cumulative weight
    crosses the target (``bins`` numbers reach the driver).  Once the range
    holds at most ``max_rows`` rows, or a single distinct value, those rows
    are sorted and walked; a crowded bin is split again instead of collected.
    """
    v = F.col(value)
    extent = [F.sum(weight).alias("w"), F.min(v).alias("lo"), F.max(v).alias("hi"), F.count(v).alias("n")]
    s = df.agg(*extent).first()
    if s["w"] is None or s["hi"] is None:
        return float("nan")
    target = q * s["w"]
    acc = 0.0
    part = df.filter(v.isNotNull())
    while s["lo"] != s["hi"]:
        lo, hi = s["lo"], s["hi"]
        if s["n"] <= max_rows:
            rows = part.select(value, weight).orderBy(value).collect()
            for r in rows:
                acc += r[weight] or 0.0
                if acc >= target:
                    return float(r[value])
            return float(rows[-1][value])
        b = F.least(F.floor((v - F.lit(lo)) / F.lit((hi - lo) / bins)), F.lit(bins - 1)).cast("int")
        hist = {r["b"]: r for r in part.groupBy(b.alias("b")).agg(*extent).collect()}
        for k in sorted(hist):
            s = hist[k]
            if acc + (s["w"] or 0.0) >= target:
                part = part.filter(b == k)
                break
            acc += s["w"] or 0.0
        else:
            return float(hi)
    return float(s["lo"])


def rlog_prior_variance(arrays: DataFrame, spec: ModelSpec, trend: Trend, upper: float = 0.05) -> float:
    """Prior variance of the per-sample rlog terms: the weighted (1 - upper) quantile of absolute log2
    ratios ``log2(q + 0.5) - log2(base_mean + 0.5)`` over all cells, weights ``1 / (1/base_mean + trend)``,
    divided by the matching normal quantile, squared."""
    sf = F.array(*[F.lit(float(s)) for s in spec.size_factors])
    q = F.zip_with("counts", sf, lambda k, s: k.cast("double") / s)
    g = arrays.select(q.alias("q")).withColumn("bm", F.aggregate("q", F.lit(0.0), lambda a, v: a + v) / F.size("q")).filter(F.col("bm") > 0)
    g = g.withColumn("w", 1.0 / (1.0 / F.col("bm") + F.lit(trend.a0) + F.lit(trend.a1) / F.col("bm")))
    cells = g.select(F.explode(F.transform("q", lambda v: F.abs(F.log2(v + 0.5) - F.log2(F.col("bm") + 0.5)))).alias("lfc"), "w")
    sd = weighted_upper_quantile(cells, "lfc", "w", 1.0 - upper) / normal_quantile(1.0 - upper / 2.0)
    return max(sd * sd, 1e-8)


def rlog_values(y: np.ndarray, sf: np.ndarray, alpha: np.ndarray, prior_var: float, steps: int = 100, tol: float = 1e-10) -> np.ndarray:
    """Per gene, ``log2`` of intercept + sample term from a ridge NB fit with design ``[1 | I]``.

    The Hessian is diagonal plus one row and column, so each IRLS step is
    solved by a Schur complement in O(samples) per gene.  A gene leaves the
    iteration as soon as a step moves none of its values by more than ``tol``.
    """
    lam0 = 1e-6 / LN2**2
    lam = 1.0 / (prior_var * LN2**2)
    logsf = np.log(sf)
    level = np.repeat(np.log(np.maximum((y / sf).mean(axis=1), 1e-8))[:, None], y.shape[1], axis=1)
    open_ = np.arange(len(y))
    for _ in range(steps):
        if not len(open_):
            break
        counts, a, last = y[open_], alpha[open_, None], level[open_]
        mu = np.maximum(np.exp(np.clip(last + logsf, -30, 30)), K.MIN_MU)
        w = mu / (1.0 + a * mu)
        wz = w * (np.log(mu) - logsf + (counts - mu) / mu)
        d = w + lam
        top = w.sum(axis=1) + lam0 - (w * w / d).sum(axis=1)
        b0 = ((wz.sum(axis=1) - (w * wz / d).sum(axis=1)) / top)[:, None]
        now = b0 + (wz - w * b0) / d
        level[open_] = now
        open_ = open_[~(np.abs(now - last).max(axis=1) <= tol)]
    return level / LN2


def rlog(arrays: DataFrame, spec: ModelSpec, trend: Trend, prior_var: float | None = None) -> DataFrame:
    """Regularized log2 expression per gene and sample at the trend dispersion: ``gene_id, sample, value``."""
    pv = rlog_prior_variance(arrays, spec, trend) if prior_var is None else prior_var
    sf = spec.size_factors
    names = spec.sample_names

    def kernel(batches):
        for pdf in gene_batches(batches):
            y = _stack(pdf["counts"])
            bm = (y / sf).mean(axis=1)
            alpha = np.clip(trend.value(np.maximum(bm, 1e-8)), K.MIN_DISP, None)
            vals = rlog_values(y, sf, alpha, pv)
            yield pd.DataFrame({"gene_id": pdf["gene_id"], "values": list(vals)})

    wide = arrays.select("gene_id", "counts").mapInPandas(kernel, T.StructType([T.StructField("gene_id", T.StringType()), T.StructField("values", T.ArrayType(T.DoubleType()))]))
    arr = F.array(*[F.lit(n) for n in names])
    z = wide.select("gene_id", F.posexplode(F.arrays_zip(arr.alias("s"), F.col("values").alias("v"))).alias("_i", "_z"))
    return z.select("gene_id", F.col("_z.s").alias("sample"), F.col("_z.v").alias("value"))
