"""Numerical checks of the model on seeded negative-binomial draws with planted effects."""

import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkexpr.operators import model as M
from sparkexpr.operators import nbkernels as K
from sparkexpr.operators import shrink as SH
from sparkexpr.plans import model as P


def _draws(n_genes=300, per_group=4, seed=3):
    rng = np.random.default_rng(seed)
    means = np.exp(rng.uniform(np.log(5), np.log(5000), n_genes))
    disp = 0.05 + 2.0 / means
    effect = np.zeros(n_genes)
    effect[:30] = 2.0
    effect[30:60] = -2.0
    m = 2 * per_group
    group = np.array([0] * per_group + [1] * per_group)
    sf = np.exp(rng.normal(0, 0.2, m))
    mu = means[:, None] * sf[None, :] * np.where(group[None, :] == 1, 2.0 ** effect[:, None], 1.0)
    y = rng.negative_binomial(1 / disp[:, None], 1 / (1 + disp[:, None] * mu))
    x = np.column_stack([np.ones(m), group]).astype(float)
    return y, x, sf, effect, disp


@pytest.fixture(scope="module")
def fitted(spark):
    y, x, sf, effect, disp = _draws()
    arrays = spark.createDataFrame([(f"g{i:04d}", [int(v) for v in row]) for i, row in enumerate(y)], "gene_id string, counts array<long>")
    spec = M.ModelSpec(x, ["Intercept", "condition_T"], [f"s{i}" for i in range(x.shape[0])], sf, True)
    d = M.checkpointed(M.gene_dispersions(arrays, spec))
    trend = M.dispersion_trend(d)
    var_log, prior = M.dispersion_prior(d, trend, spec)
    model = M.checkpointed(M.fit_glm(d, spec, trend, var_log, prior))
    res = M.independent_filter(M.wald_test(model, spec, {"T_vs_C": np.array([0.0, 1.0])}))
    return dict(arrays=arrays, spec=spec, disp=d, trend=trend, model=model, res=res, effect=effect, true_disp=disp)


def test_trend_is_parametric_and_near_truth(fitted):
    t = fitted["trend"]
    assert t.parametric and 0.01 < t.a0 < 0.2 and 0.5 < t.a1 < 5


def test_planted_genes_are_recovered(fitted):
    res = fitted["res"].toPandas().set_index("gene_id").sort_index()
    planted = res.index[:60]
    hits = set(res.index[res["padj"].fillna(1) < 0.05])
    assert len(hits & set(planted)) >= 45
    assert len(hits - set(planted)) <= 12
    lfc = res.loc[planted, "log2_fc"].to_numpy()
    assert np.median(np.abs(lfc - fitted["effect"][:60])) < 0.5


def test_padj_monotone_in_pvalue(fitted):
    r = fitted["res"].filter(F.col("padj").isNotNull()).orderBy("pvalue").toPandas()
    assert (np.diff(r["padj"].to_numpy()) >= -1e-12).all()


def test_swapping_the_contrast_negates(fitted):
    a = M.wald_test(fitted["model"], fitted["spec"], {"c": np.array([0.0, 1.0])}).toPandas().set_index("gene_id")
    b = M.wald_test(fitted["model"], fitted["spec"], {"c": np.array([0.0, -1.0])}).toPandas().set_index("gene_id")
    assert np.allclose(a["log2_fc"], -b["log2_fc"]) and np.allclose(a["pvalue"].fillna(-1), b["pvalue"].fillna(-1))


def test_dispersion_estimator_near_truth():
    rng = np.random.default_rng(0)
    mu = rng.uniform(50, 500, size=(3000, 1))
    y = rng.negative_binomial(1 / 0.2, 1 / (1 + 0.2 * mu), size=(3000, 12)).astype(float)
    d, _, _ = K.gene_dispersion(y, np.ones(12), np.ones((12, 1)))
    assert 0.16 < np.median(d) < 0.24


def test_cox_reid_optimum_has_zero_slope():
    rng = np.random.default_rng(1)
    y = rng.negative_binomial(5, 0.05, size=(50, 8)).astype(float)
    x = np.column_stack([np.ones(8), [0, 0, 0, 0, 1, 1, 1, 1]]).astype(float)
    _, _, mu, _, _ = K.irls(y, np.ones(8), x, np.full(50, 0.2))
    la = K.maximize_log_alpha(lambda v: K.cox_reid(y, mu, x, v), np.log(1e-8), np.log(10), 50)
    h = 1e-4
    slope = (K.cox_reid(y, mu, x, la + h) - K.cox_reid(y, mu, x, la - h)) / (2 * h)
    inner = (la > np.log(1e-8) + 0.1) & (la < np.log(10) - 0.1)
    assert np.abs(slope[inner]).max() < 1e-2


def test_shrinkage_pulls_toward_zero(spark, fitted):
    scale = SH.prior_scale(fitted["res"])
    assert SH.prior_scales(fitted["res"], ["T_vs_C"]) == {"T_vs_C": scale}
    shr = SH.shrink_lfc(fitted["model"], fitted["res"], fitted["spec"], "condition_T", "T_vs_C", scale).toPandas().set_index("gene_id")
    mle = fitted["res"].toPandas().set_index("gene_id").loc[shr.index]
    assert (np.abs(shr["log2_fc"]) <= np.abs(mle["log2_fc"]) + 1e-6).mean() > 0.95
    assert (shr["lfc_se"] > 0).all()


def test_prior_scale_on_a_fine_grid_matches_the_likelihood(fitted):
    grid = 2000  # as single columns, so many sums are more than one aggregate can take
    res = fitted["res"].toPandas().dropna(subset=["log2_fc", "lfc_se"])
    v = SH._scale_grid(grid)[:, None] + res["lfc_se"].to_numpy() ** 2
    likelihood = (-0.5 * np.log(v) - res["log2_fc"].to_numpy() ** 2 / (2 * v)).sum(axis=1)
    want = np.sqrt(SH._scale_grid(grid)[likelihood.argmax()])
    assert np.isclose(SH.prior_scales(fitted["res"], ["T_vs_C"], grid, cap=100.0)["T_vs_C"], want)


def test_rlog_tracks_log_counts(fitted):
    expr = SH.rlog(fitted["arrays"], fitted["spec"], fitted["trend"]).toPandas()
    wide = expr.pivot(index="gene_id", columns="sample", values="value")
    base = fitted["arrays"].toPandas().set_index("gene_id")
    q = np.log2(np.stack(base.loc[wide.index, "counts"].to_numpy()) / fitted["spec"].size_factors + 1)
    assert np.corrcoef(wide.to_numpy().ravel(), q.ravel())[0, 1] > 0.95


def test_independent_filter_nulls_only_low_means(fitted):
    r = fitted["res"].toPandas()
    cut = r["filter_cutoff"].iloc[0]
    assert r.loc[r["base_mean"] <= cut, "padj"].isna().all()


def test_a_paired_design_is_solved_without_its_full_equations():
    rng = np.random.default_rng(5)
    pairs = 6
    x = np.hstack([np.ones((2 * pairs, 1)), np.repeat(np.eye(pairs)[:, 1:], 2, axis=0), np.tile([[0.0], [1.0]], (pairs, 1))])
    w, rhs = rng.uniform(0.1, 9, (20, len(x))), rng.normal(size=(20, x.shape[1]))
    equations = K.NormalEquations(x)
    assert len(equations.others) == 2  # whatever the number of pairs
    full = np.einsum("gi,ij,ik->gjk", w, x, x)
    assert np.allclose(equations.solve(w, rhs, 0.5), np.linalg.solve(full + 0.5 * np.eye(x.shape[1]), rhs[..., None])[..., 0])
    assert np.allclose(equations.log_determinant(w), np.linalg.slogdet(full)[1])
    cov = np.linalg.inv(full + np.eye(x.shape[1]) * (K.RIDGE / K.LN2**2))
    want = K.wald(rhs, cov @ full @ cov / K.LN2**2, x[1] - x[0])
    assert all(np.allclose(a, b) for a, b in zip(K.wald_of_weights(rhs, w, x, x[1] - x[0]), want))


def test_contrasts_are_worked_on_at_the_same_time(spark):
    meet = threading.Barrier(2, timeout=20)  # breaks if one has to wait for the other to end
    assert P._side_by_side(spark, lambda name: (name, meet.wait() >= 0), ["a", "b"]) == [("a", True), ("b", True)]


def test_errors_and_leverages_of_a_paired_design_need_no_matrix_per_gene(monkeypatch):
    rng = np.random.default_rng(5)
    pairs = 9
    x = np.hstack([np.ones((2 * pairs, 1)), np.repeat(np.eye(pairs), 2, axis=0)[:, 1:], np.tile([[0.0], [1.0]], (pairs, 1))])
    y = rng.poisson(40, (12, 2 * pairs)).astype(float)
    sf, alpha = np.ones(2 * pairs), np.full(12, 0.1)
    _, cov, _, _, w = K.irls(y, sf, x, alpha)
    inverse = np.linalg.inv(K.xtwx(w, x) + np.eye(x.shape[1]) * K.RIDGE / K.LN2**2)
    monkeypatch.setattr(K, "xtwx", None)
    assert np.allclose(K.ridge_fit(y, sf, x, alpha)[1], np.diagonal(cov, axis1=1, axis2=2), rtol=1e-9)
    assert np.allclose(K.hat_diagonal(w, x), w * np.einsum("ij,gjk,ik->gi", x, inverse, x), rtol=1e-9)


def test_rlog_of_a_gene_does_not_depend_on_the_others_in_its_batch():
    rng = np.random.default_rng(6)
    y, sf = rng.negative_binomial(2, 0.01, (40, 8)).astype(float), np.ones(8)
    y[0, 1:] = 0
    together = SH.rlog_values(y, sf, np.full(40, 0.5), 1.0)
    assert all((SH.rlog_values(y[[g]], sf, np.full(1, 0.5), 1.0) == together[g]).all() for g in range(40))
