"""Enrichment p-values, clustering, components, outliers and junction curves against brute force or planted cases."""

import os
import tracemalloc

import numpy as np
import pytest

from sparkexpr.operators import cluster as CL
from sparkexpr.operators import enrichment as G
from sparkexpr.operators import explore as X
from sparkexpr.operators import model as M
from sparkexpr.operators import qc as Q
from sparkexpr.plans import model as PM


@pytest.mark.parametrize("sign", [1, -1])
def test_refined_pvalues_agree_with_many_permutations_of_the_same_sign(spark, sign):
    rng = np.random.default_rng(5)
    stats = np.abs(np.sort(rng.normal(0.3, 1, 400))[::-1])
    null = G._set_scores(stats, np.argsort(rng.random((200_000, 400)), axis=1)[:, :20]) * sign
    same = null[null >= 0]
    es = float(np.quantile(same, 0.998))
    n_perm = 1000
    row = ("s", 20, es * sign, 1.0, 1 / (1 + n_perm * len(same) / len(null)), 0)
    tested = spark.createDataFrame([row], "gs_name string, size int, es double, nes double, pval double, n_more_extreme long")
    got = G.refine_pvalues(spark, tested, stats, n_perm, sample_size=1001).first()
    assert abs(np.log2(got["pval"] / (same >= es).mean())) < 4 * got["log2err"] < 1


def test_one_ladder_serves_every_score_of_a_size(spark):
    rng = np.random.default_rng(15)
    stats = np.abs(np.sort(rng.normal(0.2, 1, 300))[::-1])
    null = G._set_scores(stats, np.argsort(rng.random((200_000, 300)), axis=1)[:, :15])
    shares = [0.05, 0.01, 0.002, 0.0003]
    scores = np.quantile(null, [1 - s for s in shares])
    p, err = G._multilevel_p(stats, 15, scores, 1001, seed=3)
    assert (np.abs(np.log2(p / shares)) < 4 * err).all() and (np.diff(p) < 0).all() and (err < 0.4).all()


def test_nested_random_sets_score_like_separate_ones(spark):
    rng = np.random.default_rng(16)
    stats = np.abs(np.sort(rng.normal(0.2, 1, 200))[::-1])
    got = G.null_distribution(spark, stats, [5, 40, 15], 4000, seed=2).toPandas()
    assert len(got) == 12_000
    for size, part in got.groupby("size"):
        apart = G._set_scores(stats, np.argsort(rng.random((20_000, 200)), axis=1)[:, :size])
        at = np.linspace(-0.9, 0.9, 40)
        gap = np.searchsorted(np.sort(part["es"]), at) / 4000 - np.searchsorted(np.sort(apart), at) / 20_000
        assert np.abs(gap).max() < 0.035  # the 0.1 % bound of two samples of these sizes


def test_clustering_of_many_genes_matches_brute_force(spark):
    n = CL.FINISH_CLUSTERS + 60
    x = np.random.default_rng(2).normal(size=(n, 5))
    got = CL.cluster_genes(spark, spark.createDataFrame([(f"g{i:04d}", row.tolist()) for i, row in enumerate(x)], "gene_id string, vec array<double>")).orderBy("step").collect()
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    np.fill_diagonal(d, np.inf)
    sizes, merges = np.ones(n, dtype=int), []
    for _ in range(n - 1):
        i, j = np.unravel_index(np.argmin(d), d.shape)
        sizes[i] += sizes[j]
        merges.append((d[i, j], sizes[i]))
        d[i] = d[:, i] = np.maximum(d[i], d[j])
        d[i, i] = d[j] = d[:, j] = np.inf
    assert np.allclose([r["height"] for r in got], [h for h, _ in merges]) and [r["size"] for r in got] == [s for _, s in merges]


def test_only_clusters_that_lost_their_nearest_are_compared_again(spark, monkeypatch):
    n, compared, deal = 600, [], type(spark.sparkContext).parallelize
    monkeypatch.setattr(type(spark.sparkContext), "parallelize", lambda sc, rows, *a: compared.append(len(rows)) or deal(sc, rows, *a))
    x = np.random.default_rng(6).normal(size=(n, 4))
    vectors = spark.createDataFrame([(f"g{i:04d}", row.tolist()) for i, row in enumerate(x)], "gene_id string, vec array<double>")
    compared.clear()
    assert CL.cluster_genes(spark, vectors).count() == n - 1
    d = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    np.fill_diagonal(d, np.inf)
    near = d.argmin(axis=1)
    left = n - (near[near] == np.arange(n)).sum() // 2
    assert compared[0] == n and compared[1] < left


def test_sample_components_match_a_singular_value_decomposition(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(60, 6)) * np.linspace(0.1, 3, 60)[:, None]
    names = [f"s{i}" for i in range(6)]
    expr = spark.createDataFrame([(f"g{i:02d}", s, float(v)) for i, row in enumerate(x) for s, v in zip(names, row)], "gene_id string, sample string, value double")
    samples = spark.createDataFrame([(s, "KO") for s in names], "sample string, condition string")
    got = X.sample_pca(spark, expr, samples, names, n_top=40).toPandas().pivot(index="sample", columns="component", values="score")
    top = x[np.argsort(-x.var(axis=1, ddof=1))[:40]]
    u, sv, _ = np.linalg.svd((top - top.mean(axis=1, keepdims=True)).T, full_matrices=False)
    for c in (0, 1):
        want = u[:, c] * sv[c]
        want *= np.sign(want[np.argmax(np.abs(want))])
        assert np.allclose(got.loc[names, c + 1], want)


@pytest.mark.parametrize("per_group, replaced", [(4, False), (8, True)])
def test_planted_outlier_is_flagged_or_replaced(spark, per_group, replaced):
    rng = np.random.default_rng(6)
    y = rng.negative_binomial(10, 10 / (10 + 200), size=(200, 2 * per_group))
    y[7, 1] = 40_000
    x = np.column_stack([np.ones(2 * per_group), np.repeat([0, 1], per_group)]).astype(float)
    spec = M.ModelSpec(x, ["Intercept", "condition_T"], [f"s{i}" for i in range(len(x))], np.ones(len(x)), True)
    arrays = spark.createDataFrame([(f"g{i:03d}", [int(v) for v in row]) for i, row in enumerate(y)], "gene_id string, counts array<long>")
    disp = M.checkpointed(M.gene_dispersions(arrays, spec))
    trend = M.dispersion_trend(disp)
    fitted = M.checkpointed(M.fit_glm(disp, spec, trend, *M.dispersion_prior(disp, trend, spec)))
    gene = fitted.filter("gene_id = 'g007'").first()
    assert gene["replaced"] == replaced and gene["cooks_outlier"] != replaced
    assert (gene["counts"][1] < 1000) == replaced
    pvalue = M.wald_test(fitted, spec, {"T": np.array([0.0, 1.0])}).filter("gene_id = 'g007'").first()["pvalue"]
    assert (pvalue is not None and pvalue == pvalue) == replaced
    assert fitted.filter("cooks_outlier or replaced").count() <= 6


def test_skipped_exon_is_a_novel_junction_and_every_step_is_listed(spark):
    introns = spark.createDataFrame([("1", 110, 210), ("1", 260, 360)], "chrom string, start long, end long")
    reads = [("a", "1", f"q{i}", 0, "1", 101, 255, "10M100N10M") for i in range(3)] + [("a", "1", "skip", 0, "1", 101, 255, "10M250N10M")]
    aln = spark.createDataFrame(reads, "sample string, unit string, qname string, flag int, rname string, pos long, mapq int, cigar string")
    got = {(r["percent"], r["class"]): r["junctions"] for r in Q.junction_saturation(aln, introns).collect()}
    assert {p for p, _ in got} == set(range(5, 101, 5))
    assert (got[100, "all"], got[100, "known"], got[100, "novel"]) == (2, 1, 1)
    assert all(got[p, "all"] <= got[p + 5, "all"] for p in range(5, 100, 5))


def test_reports_come_from_the_saved_model_on_a_rerun(spark, data_root, tmp_path, monkeypatch):
    path, out = os.path.join(data_root, "sf0.01"), str(tmp_path / "reports")
    model = PM.saved_fit(spark, path, f"{out}/model")
    monkeypatch.setattr(PM, "fit", None)
    again = PM.saved_fit(spark, path, f"{out}/model")
    assert again.spec.coefficients == model.spec.coefficients and list(again.contrasts) == list(model.contrasts)
    first = PM.saved_model_reports(spark, path, out)
    assert {r["report"] for r in first.select("report").distinct().collect()} == {"results", "heatmap", "enrichment", "pca"}
    monkeypatch.setattr(PM, "tested", None)
    assert sorted(map(str, PM.saved_model_reports(spark, path, out).collect())) == sorted(map(str, first.collect()))


def test_pvalues_of_different_set_sizes_are_refined_in_several_tasks(spark):
    rows = [(f"s{k}", k, 0.5, 1.5, 0.5, 3) for k in range(15, 55)]
    tested = spark.createDataFrame(rows, "gs_name string, size int, es double, nes double, pval double, n_more_extreme long")
    stats = np.linspace(9, 1, 100)
    refined = G.refine_pvalues(spark, tested, stats, 1000)
    assert {r.pval for r in refined.collect()} == {0.5}
    # Spark merges small partitions unless their number was asked for.
    assert "REPARTITION_BY_NUM" in refined._jdf.queryExecution().executedPlan().toString()


def test_a_large_cluster_is_compared_in_bounded_memory():
    x = np.random.default_rng(4).normal(size=(4000, 3))
    labels = np.where(np.arange(4000) < 3990, 0, np.arange(4000))
    tracemalloc.start()
    nearest, distance = CL._nearest(x, labels, np.array([0]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    far = [np.sqrt(((x[:3990] - x[i]) ** 2).sum(axis=1)).max() for i in range(3990, 4000)]
    assert nearest == [3990 + int(np.argmin(far))] and np.isclose(distance[0], min(far))
    assert peak < 150e6, peak
