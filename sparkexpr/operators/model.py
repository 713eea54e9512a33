"""Negative-binomial differential expression as Spark jobs distributed over genes.

Plan: the count matrix in per-gene array form (partitioned by gene) flows
through two Arrow-batched NumPy passes, with small global values computed
between them by Spark aggregates:

1. gene-wise dispersions (Cox-Reid adjusted likelihood), checkpointed;
2. the parametric trend ``a0 + a1 / mean`` by iterated gamma regression
   (one five-sum aggregate per iteration) and the log-normal prior width
   from two median aggregates;
3. MAP dispersions, the GLM fit (IRLS with a small ridge), Cook's distances
   and outlier replacement with a refit of the affected genes;
4. Wald tests for each contrast, Cook's filtering, independent filtering
   and Benjamini-Hochberg adjustment per contrast.

Only the design (samples x coefficients), size factors, trend coefficients
and prior width travel from the driver to the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.special import f_quantile, lowess, trigamma
from ..session import shared_dir
from . import nbkernels as K
from .results import adjust_bh, bh_rejections

MIN_DISP = K.MIN_DISP
LN2 = K.LN2


@dataclass
class ModelSpec:
    """Design and normalization shared by every gene (small, driver-side)."""

    x: np.ndarray
    coefficients: list[str]
    sample_names: list[str]
    size_factors: np.ndarray
    full_rank: bool
    cells: np.ndarray = field(default=None)

    def __post_init__(self):
        if self.cells is None:
            _, self.cells = np.unique(self.x, axis=0, return_inverse=True)
            self.cells = np.asarray(self.cells).reshape(-1)

    @property
    def m(self) -> int:
        return self.x.shape[0]

    @property
    def p(self) -> int:
        return self.x.shape[1]

    def cell_sizes(self) -> np.ndarray:
        return np.bincount(self.cells)[self.cells]

    def contrast_vector(self, factor: str, numerator: str, denominator: str) -> np.ndarray:
        """Contrast of two levels of a treatment-coded factor."""
        c = np.zeros(self.p)
        for level, sign in ((numerator, 1.0), (denominator, -1.0)):
            name = f"{factor}_{level}"
            if name in self.coefficients:
                c[self.coefficients.index(name)] += sign
        if not c.any():
            raise ValueError(f"contrast {numerator} vs {denominator} is not estimable from {self.coefficients}")
        return c

    def covariate_vector(self, name: str) -> np.ndarray:
        """Contrast that reads one coefficient, such as the change per unit of a numeric covariate."""
        if name not in self.coefficients:
            raise ValueError(f"{name} is not among the coefficients {self.coefficients}")
        return np.array([float(c == name) for c in self.coefficients])


def gene_batches(batches: Iterable[pd.DataFrame], genes: int = 500) -> Iterator[pd.DataFrame]:
    """Non-empty pieces of at most ``genes`` rows: kernels hold arrays of genes x coefficients x coefficients."""
    for pdf in batches:
        for at in range(0, len(pdf), genes):
            yield pdf.iloc[at : at + genes].reset_index(drop=True)


def _stack(series: pd.Series, dtype=float) -> np.ndarray:
    return np.stack(series.to_numpy()).astype(dtype) if len(series) else np.zeros((0, 0))


DISP_SCHEMA = T.StructType(
    [
        T.StructField("gene_id", T.StringType()),
        T.StructField("counts", T.ArrayType(T.LongType())),
        T.StructField("base_mean", T.DoubleType()),
        T.StructField("base_var", T.DoubleType()),
        T.StructField("disp_gene", T.DoubleType()),
    ]
)


def gene_dispersions(arrays: DataFrame, spec: ModelSpec) -> DataFrame:
    """Per gene: ``base_mean``, ``base_var`` and the Cox-Reid gene-wise dispersion ``disp_gene``."""
    x, sf = spec.x, spec.size_factors

    def kernel(batches):
        for pdf in gene_batches(batches):
            y = _stack(pdf["counts"])
            d, bm, bv = K.gene_dispersion(y, sf, x)
            yield pd.DataFrame({"gene_id": pdf["gene_id"], "counts": pdf["counts"], "base_mean": bm, "base_var": bv, "disp_gene": d})

    return arrays.select("gene_id", "counts").mapInPandas(kernel, DISP_SCHEMA)


@dataclass
class Trend:
    a0: float
    a1: float
    parametric: bool
    iterations: int

    def value(self, mean):
        return self.a0 + self.a1 / mean


def dispersion_trend(disp: DataFrame, max_iter: int = 50) -> Trend:
    """Gamma regression (identity link) of ``disp_gene`` on ``1 / base_mean``.

    Genes with ``disp_gene`` above 100 x the minimum enter; each iteration
    drops genes whose ratio to the current fit lies outside (1e-4, 15), and
    does one weighted least-squares step with weights ``1 / fit^2`` as a
    single aggregate of five sums.  If a coefficient turns non-positive the
    trend falls back to a trimmed mean (flagged ``parametric=False``).
    """
    d = disp.filter(F.col("disp_gene") > 100 * MIN_DISP).select((1.0 / F.col("base_mean")).alias("x"), F.col("disp_gene").alias("y"))
    a0, a1 = 0.1, 1.0
    for it in range(1, max_iter + 1):
        fit = F.lit(a0) + F.lit(a1) * F.col("x")
        ratio = F.col("y") / fit
        good = (ratio > 1e-4) & (ratio < 15) if it > 1 else F.lit(True)
        w = 1.0 / (fit * fit)
        s = d.filter(good).agg(
            F.sum(w).alias("sw"), F.sum(w * F.col("x")).alias("swx"), F.sum(w * F.col("x") * F.col("x")).alias("swxx"),
            F.sum(w * F.col("y")).alias("swy"), F.sum(w * F.col("x") * F.col("y")).alias("swxy"),
        ).first()
        if s["sw"] is None:
            break
        det = s["sw"] * s["swxx"] - s["swx"] ** 2
        if det <= 0:
            break
        n0 = (s["swxx"] * s["swy"] - s["swx"] * s["swxy"]) / det
        n1 = (s["sw"] * s["swxy"] - s["swx"] * s["swy"]) / det
        if n0 <= 0 or n1 <= 0:
            break
        change = math.log(n0 / a0) ** 2 + math.log(n1 / a1) ** 2
        a0, a1 = n0, n1
        if change < 1e-6:
            return Trend(a0, a1, True, it)
    q = d.agg(F.percentile("y", [0.1, 0.9]).alias("q")).first()["q"]
    mean = d.filter((F.col("y") >= q[0]) & (F.col("y") <= q[1])).agg(F.avg("y")).first()[0] if q else MIN_DISP
    return Trend(float(mean or MIN_DISP), 0.0, False, max_iter)


def dispersion_prior(disp: DataFrame, trend: Trend, spec: ModelSpec) -> tuple[float, float]:
    """``(var_log_disp, prior_var)``: squared MAD (x 1.4826) of log residuals from the trend, and the
    prior variance ``max(var - trigamma((m - p) / 2), 0.25)``."""
    fit = F.lit(trend.a0) + F.lit(trend.a1) / F.col("base_mean")
    lr = disp.filter(F.col("disp_gene") >= 100 * MIN_DISP).select((F.log("disp_gene") - F.log(fit)).alias("r"))
    med = lr.agg(F.median("r")).first()[0]
    if med is None:
        return 0.0, 0.25
    mad = lr.agg(F.median(F.abs(F.col("r") - F.lit(med)))).first()[0] * 1.4826
    var = mad * mad
    dfree = spec.m - spec.p
    prior = max(var - float(trigamma(dfree / 2.0)), 0.25) if dfree > 0 else max(var, 0.25)
    return var, prior


MODEL_FIELDS = [
    ("gene_id", T.StringType()), ("observed", T.ArrayType(T.LongType())), ("counts", T.ArrayType(T.DoubleType())),
    ("base_mean", T.DoubleType()), ("base_var", T.DoubleType()),
    ("disp_gene", T.DoubleType()), ("disp_trend", T.DoubleType()), ("disp_map", T.DoubleType()), ("disp", T.DoubleType()),
    ("disp_outlier", T.BooleanType()), ("beta", T.ArrayType(T.DoubleType())), ("se", T.ArrayType(T.DoubleType())),
    ("weights", T.ArrayType(T.DoubleType())), ("ridge", T.DoubleType()),
    ("cooks", T.ArrayType(T.DoubleType())), ("max_cooks", T.DoubleType()), ("cooks_outlier", T.BooleanType()),
    ("converged", T.BooleanType()), ("replaced_samples", T.ArrayType(T.IntegerType())), ("replaced", T.BooleanType()),
]
MODEL_SCHEMA = T.StructType([T.StructField(n, t) for n, t in MODEL_FIELDS])


def _fit_kernel(spec: ModelSpec, trend: Trend, var_log: float, prior_var: float, replace_outliers: bool, exact: bool, min_replicates: int = 7, min_cook_cell: int = 3):
    x, sf = spec.x, spec.size_factors
    cutoff = f_quantile(0.99, spec.p, spec.m - spec.p) if spec.m > spec.p else float("inf")
    sizes = spec.cell_sizes()
    replace_cols = (sizes >= min_replicates) & replace_outliers
    cook_cols = (sizes >= min_cook_cell) & ~replace_cols
    outlier_sd = 2.0 * math.sqrt(max(var_log, 0.0))
    ridge = 0.0 if exact else K.RIDGE

    def coefficients(y, disp):
        if not exact:
            return K.ridge_fit(y, sf, x, disp)
        beta, cov, *rest = K.max_likelihood(y, sf, x, disp)
        return beta, np.diagonal(cov, axis1=1, axis2=2), *rest

    def fitted(y, trended, gene_wise):
        """Dispersions and coefficients of each gene, then its means and weights."""
        dmap = K.map_dispersion(y, sf, x, trended, prior_var)
        out = np.log(gene_wise) > np.log(trended) + outlier_sd
        disp = np.clip(np.where(out, gene_wise, dmap), MIN_DISP, max(10.0, spec.m))
        beta, variances, mu, conv, w = coefficients(y, disp)
        return [gene_wise, dmap, disp, out, beta / LN2, np.sqrt(variances) / LN2, w, conv, mu]

    def kernel(batches):
        for pdf in gene_batches(batches):
            y = _stack(pdf["counts"])
            tr = trend.value(pdf["base_mean"].to_numpy())
            *results, mu = fitted(y, tr, pdf["disp_gene"].to_numpy(copy=True))
            cooks = K.cooks_distance(y, mu, results[-2], x, K.robust_dispersion(y, sf, spec.cells))
            mc = np.where(cook_cols[None, :], cooks, -np.inf).max(axis=1) if cook_cols.any() else np.full(len(pdf), np.nan)
            mc = np.where(np.isfinite(mc), mc, np.nan)
            wild = (cooks > cutoff) & replace_cols[None, :]
            redo = wild.any(axis=1)
            if redo.any():
                y = np.where(wild, K.trimmed_mean(y / sf, 0.2)[:, None] * sf[None, :], y)
                again = fitted(y[redo], tr[redo], K.gene_dispersion(y[redo], sf, x)[0])
                for kept, new in zip(results, again):
                    kept[redo] = new
            dg, dmap, disp, out, beta, se, w, conv = results
            yield pd.DataFrame({
                "gene_id": pdf["gene_id"], "observed": pdf["counts"], "counts": list(y), "base_mean": pdf["base_mean"], "base_var": pdf["base_var"],
                "disp_gene": dg, "disp_trend": tr, "disp_map": dmap, "disp": disp, "disp_outlier": out, "beta": list(beta), "se": list(se), "weights": list(w), "ridge": ridge,
                "cooks": list(cooks), "max_cooks": mc, "cooks_outlier": np.nan_to_num(mc, nan=-1.0) > cutoff,
                "converged": conv, "replaced_samples": [np.flatnonzero(row) for row in wild], "replaced": redo,
            })

    return kernel


def fit_glm(disp: DataFrame, spec: ModelSpec, trend: Trend, var_log: float, prior_var: float, replace_outliers: bool = True, exact: bool = False) -> DataFrame:
    """MAP dispersions and the per-gene GLM, in one pass over the genes.

    Counts with an outlying Cook's distance in design cells of seven samples
    or more are replaced by the gene's trimmed mean, and those genes are refit
    where they are; ``cooks_outlier`` tells of outliers in smaller cells.
    ``exact`` gives plain maximum-likelihood coefficients, without the ridge and
    the least mean that steady weakly expressed genes.

    Returns one row per gene with ``observed`` and fitted ``counts``,
    dispersions, ``beta`` and ``se`` (log2 scale, coefficient order of ``spec``),
    the ``weights`` and ``ridge`` that give the error of any contrast, Cook's
    distances, flags and the positions of replaced counts.
    """
    return disp.mapInPandas(_fit_kernel(spec, trend, var_log, prior_var, replace_outliers, exact), MODEL_SCHEMA)


RES_SCHEMA = T.StructType(
    [
        T.StructField("contrast", T.StringType()), T.StructField("gene_id", T.StringType()), T.StructField("base_mean", T.DoubleType()),
        T.StructField("log2_fc", T.DoubleType()), T.StructField("lfc_se", T.DoubleType()), T.StructField("stat", T.DoubleType()),
        T.StructField("pvalue", T.DoubleType()),
    ]
)


def wald_test(model: DataFrame, spec: ModelSpec, contrasts: dict[str, np.ndarray], cooks_filter: bool = True) -> DataFrame:
    """Per contrast and gene: ``log2_fc = c'b``, its standard error ``lfc_se``, Wald ``stat`` and two-sided
    normal ``pvalue`` (null for Cook's outliers when ``cooks_filter``)."""
    x, items = spec.x, list(contrasts.items())

    def kernel(batches):
        for pdf in gene_batches(batches):
            b = _stack(pdf["beta"])
            w, ridge = _stack(pdf["weights"]), float(pdf["ridge"].iloc[0])
            bad = pdf["cooks_outlier"].to_numpy(dtype=bool) if cooks_filter else np.zeros(len(pdf), bool)
            for name, c in items:
                lfc, se, stat, pv = K.wald_of_weights(b, w, x, np.asarray(c, dtype=float), ridge)
                yield pd.DataFrame({
                    "contrast": name, "gene_id": pdf["gene_id"], "base_mean": pdf["base_mean"], "log2_fc": lfc, "lfc_se": se,
                    "stat": stat, "pvalue": np.where(bad, np.nan, pv),
                })

    out = model.select("gene_id", "base_mean", "beta", "weights", "ridge", "cooks_outlier").mapInPandas(kernel, RES_SCHEMA)
    return out.withColumn("pvalue", F.when(~F.isnan("pvalue"), F.col("pvalue")))


def independent_filter(res: DataFrame, alpha: float = 0.1, n_cutoffs: int = 50, upper: float = 0.95) -> DataFrame:
    """Choose a ``base_mean`` cutoff per contrast that maximizes rejections, then BH above it.

    Cutoffs are 50 quantiles of ``base_mean`` from the share of zero means to
    0.95.  Genes are exploded once per cutoff they pass (at most 50 rows per
    gene) and BH runs per (contrast, cutoff) window; the rejection curve
    (50 points per contrast) is smoothed by lowess (span 0.2) in a grouped
    pandas step.  The first cutoff whose rejections exceed the smoothed peak
    minus its RMSE wins; with no cutoff giving more than 10 rejections, none
    is applied.  Genes below the cutoff get a null ``padj``; ``filter_cutoff``
    and ``filter_theta`` record the choice.
    """
    spark = res.sparkSession
    shares = res.groupBy("contrast").agg(F.avg((F.col("base_mean") == 0).cast("double")).alias("z")).collect()
    rows = []
    for r in shares:
        th = np.linspace(r["z"], upper, n_cutoffs)
        q = res.filter(F.col("contrast") == r["contrast"]).agg(F.percentile("base_mean", [float(t) for t in th])).first()[0]
        rows += [(r["contrast"], k, float(th[k]), float(q[k])) for k in range(n_cutoffs)]
    grid = spark.createDataFrame(rows, "contrast string, k int, theta double, cutoff double")
    g = F.broadcast(grid)
    passed = res.filter(F.col("pvalue").isNotNull()).join(g, "contrast").filter(F.col("base_mean") >= F.col("cutoff"))
    rej = bh_rejections(passed, alpha, by=("contrast", "k"))
    curve = grid.join(rej, ["contrast", "k"], "left").fillna({"rejections": 0})

    def choose(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("k")
        r = pdf["rejections"].to_numpy(dtype=float)
        th = pdf["theta"].to_numpy(dtype=float)
        pick = 0
        if (r > 10).any():
            fit = lowess(th, r, f=0.2)
            rmse = math.sqrt(np.mean((r - fit) ** 2))
            above = np.flatnonzero(r > fit.max() - rmse)
            pick = int(above[0]) if len(above) else 0
        row = pdf.iloc[pick]
        return pd.DataFrame({"contrast": [row["contrast"]], "filter_cutoff": [float(row["cutoff"]) if pick else -math.inf], "filter_theta": [float(row["theta"]) if pick else 0.0]})

    chosen = curve.groupBy("contrast").applyInPandas(choose, "contrast string, filter_cutoff double, filter_theta double")
    j = res.join(F.broadcast(chosen), "contrast")
    kept = j.filter(F.col("base_mean") >= F.col("filter_cutoff"))
    adjusted = adjust_bh(kept, by=("contrast",))
    dropped = j.filter(F.col("base_mean") < F.col("filter_cutoff")).withColumn("padj", F.lit(None).cast("double"))
    return adjusted.unionByName(dropped)


def model_spec(samples_rows: Sequence, sample_names: Sequence[str], size_factors: Sequence[float], design_rows: Sequence, coefficients: Sequence[str], full_rank: bool) -> ModelSpec:
    x = np.array([r["x"] for r in design_rows], dtype=float)
    return ModelSpec(x, list(coefficients), list(sample_names), np.asarray(size_factors, dtype=float), full_rank)


def model_table(spark: SparkSession, model: DataFrame, spec: ModelSpec) -> DataFrame:
    """Coefficients and standard errors long form: ``gene_id, coefficient, beta, se``."""
    names = F.array(*[F.lit(n) for n in spec.coefficients])
    z = model.select("gene_id", F.arrays_zip(names.alias("coefficient"), F.col("beta").alias("beta"), F.col("se").alias("se")).alias("_z"), "converged")
    return z.select("gene_id", F.explode("_z").alias("e"), "converged").select("gene_id", "e.coefficient", "e.beta", "e.se", "converged")


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage through the cluster's reliable checkpoint folder (``spark.checkpoint.dir``)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


