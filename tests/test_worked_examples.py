"""Small hand-made inputs with known answers for single operators."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkexpr.functions import cigar as CG
from sparkexpr.functions.genes import strip_version
from sparkexpr.operators import counts as C
from sparkexpr.operators import enrichment as G
from sparkexpr.operators import explore as X
from sparkexpr.operators import nbkernels as K
from sparkexpr.operators import normalize as N
from sparkexpr.operators import results as R


def test_bh_example(spark):
    df = spark.createDataFrame(
        [("a", 0.01), ("b", 0.04), ("c", 0.03), ("d", 0.005), ("e", 0.5), ("f", None)], "gene_id string, pvalue double"
    )
    got = {r["gene_id"]: r["padj"] for r in R.adjust_bh(df, by=()).collect()}
    want = {"a": 0.025, "b": 0.05, "c": 0.05, "d": 0.025, "e": 0.5, "f": None}
    for k, v in want.items():
        assert (got[k] is None) if v is None else math.isclose(got[k], v)


def _bh_brute(ps):
    """Adjusted values straight from the definition, one rank at a time."""
    ranked = sorted((p, i) for i, p in enumerate(ps) if p is not None)
    n = len(ranked)
    out = [None] * len(ps)
    for pos, (p, i) in enumerate(ranked):
        out[i] = min(1.0, min(q * n / (j + 1) for j, (q, _) in enumerate(ranked) if j >= pos))
    for pos, (p, i) in enumerate(ranked):
        out[i] = min(out[k] for q, k in ranked if q == p)
    return out


def test_bh_matches_brute_force_with_ties_and_nulls(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(3):
        ps = [float(v) for v in np.round(rng.uniform(0, 0.2, 40), 3)] + [None, None, 0.0, 1.0]
        rows += [(f"c{g}", f"g{g}_{i:03d}", p) for i, p in enumerate(ps)]
    df = spark.createDataFrame(rows, "contrast string, gene_id string, pvalue double")
    got = {(r["contrast"], r["gene_id"]): r["padj"] for r in R.adjust_bh(df).collect()}
    rejections = {r["contrast"]: r["rejections"] for r in R.bh_rejections(df, 0.1).collect()}
    for g in range(3):
        mine = [(k, v) for k, v in sorted(got.items()) if k[0] == f"c{g}"]
        ps = {r[1]: r[2] for r in rows if r[0] == f"c{g}"}
        want = _bh_brute([ps[k[1]] for k, _ in mine])
        for (k, v), w in zip(mine, want):
            assert (v is None and w is None) or math.isclose(v, w, rel_tol=1e-12)
        assert rejections[f"c{g}"] == sum(1 for w in want if w is not None and w < 0.1)


def test_list_and_volcano_thresholds(spark):
    rows = [("g1", 10.0, 1.0, 0.1, 0.001, 0.01), ("g2", 10.0, 0.59, 0.1, 0.001, 0.01), ("g3", 10.0, 0.3, 0.1, 0.001, 0.01),
            ("g4", 10.0, -1.0, 0.1, 0.001, 0.01), ("g5", 10.0, 2.0, 0.1, 0.001, 0.05), ("g6", 10.0, 2.0, 0.1, 0.001, None)]
    res = spark.createDataFrame(rows, "gene_id string, base_mean double, log2_fc double, lfc_se double, pvalue double, padj double")
    up = {r["gene_id"] for r in R.significant_genes(res, "up").collect()}
    down = {r["gene_id"] for r in R.significant_genes(res, "down").collect()}
    assert up == {"g1", "g2"} and down == {"g3", "g4"}
    v = {r["gene_id"]: r["class"] for r in R.volcano_table(res).collect()}
    assert v == {"g1": "UP", "g2": "NO", "g3": "NO", "g4": "DOWN", "g5": "NO"}
    with pytest.raises(ValueError):
        R.significant_genes(res, "sideways")


def test_strand_selection(spark):
    lines = spark.createDataFrame(
        [(s, "l1", "g", 10, 3, 7) for s in ("a", "b", "c", "d", "e")], "sample string, unit string, gene_id string, unstranded long, forward long, reverse long"
    )
    units = spark.createDataFrame(
        [("a", "l1", None, 0), ("b", "l1", "none", 1), ("c", "l1", "yes", 2), ("d", "l1", "reverse", 3), ("e", "l1", "0", 4)],
        "sample string, unit string, strandedness string, sheet_pos long",
    )
    got = {r["sample"]: (r["count"], r["error"]) for r in C.select_strand(lines, units).collect()}
    assert got == {"a": (10, None), "b": (10, None), "c": (3, None), "d": (7, None), "e": (None, "bad_strandedness:0")}


def test_strip_version(spark):
    df = spark.createDataFrame([("G1.12",), ("G1.2_PAR_Y",), ("a.b.3",)], "g string")
    assert [r[0] for r in df.select(strip_version("g")).collect()] == ["G1", "G1_PAR_Y", "ab"]


def test_batch_removal_centre(spark):
    expr = spark.createDataFrame([("g", "s1", 1.0), ("g", "s2", 2.0), ("g", "s3", 3.0), ("g", "s4", 10.0)], "gene_id string, sample string, value double")
    samples = spark.createDataFrame([("s1", "a"), ("s2", "a"), ("s3", "a"), ("s4", "b")], "sample string, batch string")
    got = {r["sample"]: r["value"] for r in X.remove_batch_effect(expr, samples, "batch").collect()}
    assert got == pytest.approx({"s1": 5.0, "s2": 6.0, "s3": 7.0, "s4": 6.0})
    with pytest.raises(ValueError):
        X.remove_batch_effect(expr, samples, "lane")
    assert X.remove_batch_effect(expr, samples, "") is expr


def test_zscores(spark):
    expr = spark.createDataFrame([("g", "s1", 1.0), ("g", "s2", 2.0), ("g", "s3", 3.0), ("h", "s1", 5.0), ("h", "s2", 5.0), ("h", "s3", 5.0)],
                                 "gene_id string, sample string, value double")
    got = {(r["gene_id"], r["sample"]): r["z"] for r in X.zscore_genes(expr).collect()}
    assert got[("g", "s1")] == pytest.approx(-1) and got[("g", "s2")] == pytest.approx(0) and got[("g", "s3")] == pytest.approx(1)
    assert got[("h", "s1")] is None and got[("h", "s3")] is None


def test_unique_id_map_is_not_keep_first(spark):
    xref = spark.createDataFrame([("mouse", "a", 1), ("mouse", "b", 2), ("mouse", "b", 3), ("mouse", "c", None), ("mouse", "d", 1)],
                                 "species string, ensembl_gene_id string, entrezgene_id long")
    got = sorted((r[0], r[1]) for r in G.unique_id_map(xref).collect())
    assert got == [("a", 1), ("d", 1)]
    with pytest.raises(ValueError):
        G.load_gene_map(xref, "yeast")


def test_enrichment_score_and_leading_edge(spark):
    ranking = spark.createDataFrame([(i + 1, s, i + 1) for i, s in enumerate([3.0, 2.0, 1.0, -1.0, -2.0, -4.0])], "entrez long, stat double, rank int")
    sets = spark.createDataFrame([("up", 1), ("up", 3), ("down", 4), ("down", 6)], "gs_name string, entrez long")
    hits = G.tested_sets(sets, ranking, min_size=1, max_size=10)
    es = {r["gs_name"]: r["es"] for r in G.enrichment_scores(hits, 6).collect()}
    assert es["up"] == pytest.approx(0.75) and es["down"] == pytest.approx(-0.8)
    edges = {r["gs_name"]: r["leading_edge"] for r in G.leading_edge(hits, 6).collect()}
    assert edges == {"up": [1], "down": [6]}


def test_permutation_null_is_exact_for_tiny_sets(spark):
    stats = np.abs(np.array([3.0, 2.0, 1.0, -1.0, -2.0, -4.0]))
    null = G._set_scores(stats, G._nested_sets(6, 4, 7, range(2000))[:, :2])
    from itertools import combinations

    exact = G._set_scores(stats, np.array(list(combinations(range(6), 2)))).tolist()
    assert abs(np.mean(np.array(null) >= 0.75) - np.mean(np.array(exact) >= 0.75)) < 0.05


def test_cigar_blocks(spark):
    df = spark.createDataFrame([("5S20M700N25M", 100), ("10M2D5M", 0)], "cigar string, start long")
    w = [r[0] for r in df.select(CG.walk("cigar", "start")).collect()]
    assert [(b["start"], b["end"]) for b in w[0]["blocks"]] == [(100, 120), (820, 845)]
    assert [(b["start"], b["end"]) for b in w[0]["introns"]] == [(120, 820)]
    assert [(b["start"], b["end"]) for b in w[1]["blocks"]] == [(0, 17)]
    covered = [r[0] for r in df.select(CG.blocks("cigar", "start", deletion_in_block=False)).collect()]
    assert [(b["start"], b["end"]) for b in covered[1]] == [(0, 10), (12, 17)]


def test_size_factors_example(spark):
    arrays = spark.createDataFrame(
        [("g1", [10, 20, 40, 80]), ("g2", [100, 200, 100, 200]), ("g3", [50, 100, 50, 100]), ("g4", [40, 80, 10, 20]), ("g5", [0, 4, 2, 8])],
        "gene_id string, counts array<long>",
    )
    sf = N.collect_size_factors(N.size_factors(arrays, ["c1", "c2", "t1", "t2"]), 4)
    assert sf == pytest.approx([0.707107, 1.414214, 0.707107, 1.414214], rel=1e-5)


def test_glm_wald_closed_form():
    x = np.array([[1, 0], [1, 0], [1, 1], [1, 1]], float)
    sf = np.array([0.707107, 1.414214, 0.707107, 1.414214])
    y = np.array([[10, 20, 40, 80]], float)
    b, cov, _, conv, _ = K.irls(y, sf, x, np.array([0.1]), ridge=0.0)
    lfc, se, z, p = K.wald(b / K.LN2, cov / K.LN2**2, np.array([0.0, 1.0]))
    assert conv[0]
    assert lfc[0] == pytest.approx(2.0, abs=1e-6) and se[0] == pytest.approx(0.549219, abs=1e-5)
    assert z[0] == pytest.approx(3.641532, abs=1e-4) and p[0] == pytest.approx(0.000271, abs=2e-6)


def test_read_duplication_example(spark):
    from sparkexpr.operators.qc import read_duplication

    rows = [("s", "u", f"q{i}", 0, "1", 100 + i, 255, "5M", "*", 0, 0, seq, "IIIII", "NH:i:1") for i, seq in enumerate("AAABC")]
    rows = [r[:11] + (r[11] * 5,) + r[12:] for r in rows]
    aln = spark.createDataFrame(rows, "sample string, unit string, qname string, flag int, rname string, pos long, mapq int, cigar string, rnext string, pnext long, tlen long, seq string, qual string, tags string")
    got = {(r["method"], r["copies"]): r["n"] for r in read_duplication(aln).collect()}
    assert got[("sequence", 1)] == 2 and got[("sequence", 3)] == 1 and got[("position", 1)] == 5


def test_transcript_model_example(spark):
    from sparkexpr.operators.annotation import transcript_models

    attr = 'gene_id "G1"; transcript_id "T1";'
    gtf = spark.createDataFrame(
        [("1", "src", "transcript", 101, 500, ".", "+", ".", attr), ("1", "src", "exon", 101, 200, ".", "+", ".", attr),
         ("1", "src", "exon", 401, 500, ".", "+", ".", attr), ("1", "src", "exon", 401, 500, ".", "+", ".", attr + ' tag "x";')],
        "seqname string, source string, feature string, start long, end long, score string, strand string, frame string, attribute string",
    )
    r = transcript_models(gtf).first()
    assert (r["start"], r["end"], r["block_count"], r["block_sizes"], r["block_starts"]) == (100, 500, 2, [100, 100], [0, 300])
    assert (r["thick_start"], r["thick_end"]) == (100, 500)


def test_weighted_quantile_matches_brute_force_when_bins_are_split(spark):
    from sparkexpr.operators.shrink import weighted_upper_quantile

    rng = np.random.default_rng(3)
    # a long tail, a block of equal values and a crowd just above it, so one bin needs splitting
    vals = np.concatenate([rng.exponential(1.0, 600), np.full(100, 0.25), rng.uniform(0.2500001, 0.2500002, 80)])
    ws = rng.uniform(0.1, 2.0, len(vals))
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(vals, ws)], "v double, w double")
    order = np.argsort(vals, kind="stable")
    cum = np.cumsum(ws[order])
    for q in (0.05, 0.3, 0.95):
        want = vals[order][np.searchsorted(cum, q * ws.sum() - 1e-12)]
        assert weighted_upper_quantile(df, "v", "w", q, bins=7, max_rows=20) == want
