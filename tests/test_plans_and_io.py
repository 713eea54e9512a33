"""Plan shapes (no nested-loop interval joins, no row-at-a-time UDFs) and file round trips."""

import gzip
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkexpr.operators import cluster as CL
from sparkexpr.operators import intervals as IV
from sparkexpr.operators import normalize as N
from sparkexpr.plans import alignment as PA
from sparkexpr.plans import matrix as PM
from sparkexpr.sources.bed import read_bed12, write_bed12


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_interval_jobs_avoid_nested_loops(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    for job in (PA.reads_in_regions, PA.infer_strandedness, PA.reads_per_gene):
        plan = _plan(job(spark, path))
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert "BatchEvalPython" not in plan


def test_count_matrix_shuffles_once(spark, data_root):
    cm = PM.matrix(spark, os.path.join(data_root, "sf0.001"))
    plan = cm.arrays._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(gene_id") == 1


def test_work_per_gene_grows_with_the_samples_not_their_square(spark, data_root):
    cm = PM.matrix(spark, os.path.join(data_root, "sf0.001"))
    assert "[lambda" not in cm.arrays._jdf.queryExecution().optimizedPlan().toString(), "a map is searched once for every sample"
    arrays = spark.createDataFrame([("g1", [1, 2, 4])], "gene_id string, counts array<long>")
    assert not re.search(r"lambda [^,]*- \(aggregate", _plan(N.size_factor_ratios(arrays))), "a mean is computed once for every sample"


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3000), st.integers(1, 400)), min_size=1, max_size=25),
       st.lists(st.tuples(st.integers(0, 3000), st.integers(1, 2500)), min_size=1, max_size=25))
def test_binned_join_equals_naive(spark, left, right):
    lrows = [("c", s, s + w, i) for i, (s, w) in enumerate(left)]
    rrows = [("c", s, s + w, j) for j, (s, w) in enumerate(right)]
    a = spark.createDataFrame(lrows, "chrom string, start long, end long, li int")
    b = spark.createDataFrame(rrows, "r_chrom string, r_start long, r_end long, ri int")
    got = sorted((r["li"], r["ri"]) for r in IV.overlap_join(a, b).select("li", "ri").collect())
    want = sorted((i, j) for (_, s, e, i) in lrows for (_, rs, re_, j) in rrows if s < re_ and rs < e)
    assert got == want


def test_clustering_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(40, 5))
    df = spark.createDataFrame([(f"g{i:03d}", [float(v) for v in r]) for i, r in enumerate(x)], "gene_id string, vec array<double>")
    got = CL.cluster_genes(spark, df).orderBy("step").toPandas()
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    clusters = {i: [i] for i in range(len(x))}
    heights = []
    while len(clusters) > 1:
        keys = sorted(clusters)
        best = min((d[np.ix_(clusters[a], clusters[b])].max(), a, b) for ai, a in enumerate(keys) for b in keys[ai + 1:])
        h, a, b = best
        clusters[a] += clusters.pop(b)
        heights.append(h)
    assert np.allclose(got["height"], sorted(heights))


def test_bed12_round_trip(spark, data_root, tmp_path):
    tx = PA.gtf_to_bed12(spark, os.path.join(data_root, "sf0.001"), str(tmp_path / "job"))
    write_bed12(spark, tx, str(tmp_path / "bed"))
    back = read_bed12(spark, str(tmp_path / "bed"))
    a = sorted(tuple(r) for r in tx.orderBy("name").collect())
    b = sorted(tuple(r) for r in back.orderBy("name").collect())
    assert a == b


def test_count_matrix_rerun_keeps_output(spark, data_root, tmp_path):
    path = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "cm")
    first = sorted(tuple(r) for r in PM.count_matrix(spark, path, out).collect())
    again = sorted(tuple(r) for r in PM.count_matrix(spark, path, out).collect())
    assert first == again
    header = open([os.path.join(out, "counts.tsv", f) for f in os.listdir(os.path.join(out, "counts.tsv")) if f.endswith(".csv")][0]).readline()
    assert header.split("\t")[0] == "gene"


def test_guards(spark, data_root):
    from sparkexpr.operators import sheet as S

    # two samples, each its own individual: the design has no residual degrees of freedom
    samples = spark.createDataFrame([("s1", 0, "x"), ("s2", 1, "y")], "sample string, sample_idx int, individual string")
    design, names, full = S.design_matrix(samples, ["individual"])
    assert not full
    with pytest.raises(ValueError):
        S.design_matrix(samples, ["lane"])


@pytest.mark.parametrize("partitions", [3, 50])
def test_coordinate_ranks_hold_across_partition_boundaries(spark, data_root, partitions):
    import oracle
    from sparkexpr.operators import alignments as A
    from sparkexpr.plans import alignment_sql

    path = os.path.join(data_root, "sf0.01")
    aln = spark.read.parquet(f"{path}/aligned_reads.parquet")
    ranked = A.sort_alignments(spark, aln, partitions=partitions)
    assert "BatchEvalPython" not in _plan(ranked) and "MapInPandas" not in _plan(ranked)
    problems = oracle.compare(ranked, oracle.duck(path), alignment_sql.COORDINATE_RANKS)
    assert not problems, problems


def test_write_once_keeps_finished_output_and_reruns_beside_a_stopped_one(spark, tmp_path):
    from sparkexpr.sources.files import finished_path, write_once

    done = str(tmp_path / "done")
    df = spark.range(3)
    assert write_once(spark, done, lambda p: df.write.parquet(p))
    assert not write_once(spark, done, lambda p: df.write.parquet(p))
    half = tmp_path / "half"
    half.mkdir()
    (half / "part-0.parquet").write_text("made up: left by a stopped run")
    assert finished_path(spark, str(half)) is None
    assert write_once(spark, str(half), lambda p: df.write.parquet(p))
    assert not write_once(spark, str(half), lambda p: df.write.parquet(p))
    assert spark.read.parquet(finished_path(spark, str(half))).count() == 3
    assert (half / "part-0.parquet").read_text() == "made up: left by a stopped run"


def test_count_matrix_finishes_over_a_half_written_folder(spark, data_root, tmp_path):
    path = os.path.join(data_root, "sf0.001")
    half = tmp_path / "cm" / "counts.tsv"
    half.mkdir(parents=True)
    (half / "part-00000.csv").write_text("gene\tmade up for this test\n")
    want = sorted(tuple(r) for r in PM.matrix(spark, path).long.select("gene_id", "sample", "count").collect())
    got = sorted(tuple(r) for r in PM.count_matrix(spark, path, str(tmp_path / "cm")).collect())
    assert got == want


def test_wide_matrix_keeps_unusual_sample_names(spark, tmp_path):
    from sparkexpr.sources.count_files import read_count_matrix, write_count_matrix

    names = ["s.1", "s1", "S1", "s1 ", " x", 'q"t', "a-b"]
    arrays = spark.createDataFrame([("G1.1", list(range(7))), ("G2", [5] * 7)], "gene_id string, counts array<long>").repartition(2)
    write_count_matrix(spark, arrays, names, str(tmp_path / "m"))
    back = {(r["gene_id"], r["sample"]): r["count"] for r in read_count_matrix(spark, str(tmp_path / "m"), names).collect()}
    assert back == {**{("G1.1", n): i for i, n in enumerate(names)}, **{("G2", n): 5 for n in names}}
    with pytest.raises(ValueError):
        read_count_matrix(spark, str(tmp_path / "m"), names[::-1])
