"""Estimates and reports against slow, plain versions of the same definitions."""

import itertools
import math
import random

import numpy as np

from sparkexpr.operators import enrichment as G
from sparkexpr.operators import model as M
from sparkexpr.operators import nbkernels as K
from sparkexpr.operators import shrink as SH

X = np.column_stack([np.ones(8), np.repeat([0.0, 1.0], 4)])
SF = np.array([0.7, 1.0, 1.3, 0.9, 1.1, 0.8, 1.2, 1.0])


def loglik(y, mu, a):
    return sum(math.lgamma(v + 1 / a) - math.lgamma(1 / a) - math.lgamma(v + 1) + v * math.log(a * m / (1 + a * m)) - math.log1p(a * m) / a for v, m in zip(y, mu))


def counts(seed, genes, fold):
    rng = np.random.default_rng(seed)
    mu = np.exp(rng.uniform(3, 7, (genes, 1))) * SF * 2.0 ** (fold * X[:, 1])
    return rng.negative_binomial(5, 5 / (5 + mu)).astype(float)


def best(function, low, high, points=400):
    for _ in range(4):
        grid = np.linspace(low, high, points)
        at = grid[int(np.argmax([function(v) for v in grid]))]
        low, high = at - (high - low) / points, at + (high - low) / points
    return at


def test_map_dispersion_is_the_top_of_the_posterior():
    y, trend = counts(1, 4, 1.0), np.array([0.05, 0.2, 0.5, 1.0])
    got = K.map_dispersion(y, SF, X, trend, 0.6)
    _, _, mu, _, _ = K.irls(y, SF, X, trend)
    for row, m, t, found in zip(y, mu, trend, got):
        def posterior(log_a, row=row, m=m, t=t):
            a = math.exp(log_a)
            information = X.T @ np.diag(m / (1 + a * m)) @ X
            return loglik(row, m, a) - 0.5 * math.log(np.linalg.det(information)) - (log_a - math.log(t)) ** 2 / 1.2

        assert abs(math.log(found) - best(posterior, -12, 3)) < 1e-3


def test_shrunken_fold_change_is_the_mode_of_the_posterior(spark):
    y = counts(2, 5, 0.8)
    genes = [f"g{i}" for i in range(5)]
    spec = M.ModelSpec(X, ["Intercept", "condition_T"], [f"s{i}" for i in range(8)], SF, True)
    beta = K.irls(y, SF, X, np.full(5, 0.2))[0] / K.LN2
    model = spark.createDataFrame([(g, list(map(float, r)), 0.2, list(map(float, b))) for g, r, b in zip(genes, y, beta)], "gene_id string, counts array<double>, disp double, beta array<double>")
    res = spark.createDataFrame([("T", g, 1.0, 0.5) for g in genes], "contrast string, gene_id string, base_mean double, pvalue double")
    got = {r["gene_id"]: r["log2_fc"] for r in SH.shrink_lfc(model, res, spec, "condition_T", "T", 0.3).collect()}
    for gene, row, start in zip(genes, y, beta):
        def given(fold, row=row, start=start):
            def posterior(level):
                return loglik(row, SF * 2.0 ** (level + fold * X[:, 1]), 0.2) - level**2 / (2 * SH.WIDE_PRIOR_SD**2)

            return max(posterior(v) for v in np.linspace(start[0] - 2, start[0] + 2, 801)) - math.log1p((fold / 0.3) ** 2)

        grid = np.linspace(-1, 3, 401)
        assert abs(got[gene] - grid[int(np.argmax([given(f) for f in grid]))]) < 0.02


def test_regularized_logs_cannot_be_improved():
    y, alpha, prior = counts(3, 6, 1.5), 0.2, 0.4
    got = SH.rlog_values(y, SF, np.full(6, alpha), prior)

    def penalized(row, logs):
        return loglik(row, SF * 2.0**logs, alpha) - ((logs - logs.mean()) ** 2).sum() / (2 * prior)

    for row, logs in zip(y, got):
        top = penalized(row, logs)
        for j, step in itertools.product(range(8), (0.02, -0.02)):
            assert penalized(row, logs + step * (np.arange(8) == j)) < top
        assert all(penalized(row, logs + s) < top for s in (0.02, -0.02))


def adjusted(p):
    order = np.argsort(p)
    raw = p[order] * len(p) / np.arange(1, len(p) + 1)
    out = np.empty(len(p))
    out[order] = np.minimum(np.minimum.accumulate(raw[::-1])[::-1], 1)
    return out


def test_independent_filter_keeps_genes_at_its_cutoff(spark):
    rng = np.random.default_rng(4)
    mean = np.round(np.exp(rng.uniform(0, 8, 1500)))  # many equal means
    p = np.where((mean > 150) & (rng.random(1500) < 0.3), rng.random(1500) * 0.02, rng.random(1500))
    rows = [("c", f"g{i:04d}", float(m), float(v)) for i, (m, v) in enumerate(zip(mean, p))]
    got = M.independent_filter(spark.createDataFrame(rows, "contrast string, gene_id string, base_mean double, pvalue double")).toPandas().sort_values("gene_id")
    cutoff = got["filter_cutoff"].iloc[0]
    kept = mean >= cutoff
    assert cutoff in mean and np.array_equal(got["padj"].notna(), kept)
    assert np.allclose(got["padj"][kept], adjusted(p[kept]))
    found = [(adjusted(p[mean >= q]) < 0.1).sum() for q in np.quantile(mean, np.linspace(0, 0.95, 50))]
    assert (got["padj"] < 0.1).sum() > found[0] and (got["padj"] < 0.1).sum() > 0.9 * max(found)


def test_pathway_reports(spark):
    rng = random.Random(5)
    rows = [(f"p{i:02d}", rng.choice([None, round(rng.random() / 5, 2)]), rng.choice([None, rng.uniform(-2, 2)]), [rng.randint(1, 9) for _ in range(3)]) for i in range(60)]
    paths = spark.createDataFrame(rows, "gs_name string, padj double, nes double, leading_edge array<long>")
    links = [("mouse", f"G{rng.randint(0, 12)}", rng.choice([None, *range(1, 8)])) for _ in range(25)] + [("human", "H", 1)]
    xref = spark.createDataFrame(links, "species string, ensembl_gene_id string, entrezgene_id long")
    got = {r["gs_name"]: r["leading_edge_genes"] for r in G.significant_pathways(paths, xref).collect()}
    assert got == {n: sorted({g for s, g, e in links if s == "mouse" and e in edge}) for n, q, _, edge in rows if q is not None and q < 0.05}
    first = sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[0]))[:25]
    want = [r[0] for r in sorted((r for r in first if None not in r), key=lambda r: (-r[2], r[0]))]
    assert [r["gs_name"] for r in G.top_pathways(paths).orderBy("position").collect()] == want
