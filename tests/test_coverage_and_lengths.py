"""Coverage, class lengths, TPM and sheet and contig rules against base-by-base or planted versions."""

import os
import re
from collections import Counter

import pytest

from sparkexpr.operators import alignments as A
from sparkexpr.operators import coverage as COV
from sparkexpr.operators import qc as Q
from sparkexpr.plans import alignment as PA
from sparkexpr.plans import matrix as PM

ALN = "sample string, unit string, rname string, pos long, cigar string"


@pytest.mark.parametrize("bin_size", [7, 100_000])
def test_depth_runs_match_a_count_of_every_base(spark, bin_size):
    reads = [("a", "1", "1", 1, "10M"), ("a", "1", "1", 6, "10M"), ("a", "1", "1", 16, "5M"), ("a", "1", "1", 40, "3M20N4M2D1M")]
    reads += [("a", "1", "2", 14, "14M"), ("b", "1", "1", 14, "3S14M1I2M"), ("b", "1", "*", 0, "*"), ("a", "1", "1", 1, "10M")]
    placed = A.placements(spark.createDataFrame(reads, ALN))
    runs = sorted(tuple(r) for r in COV.depth_runs(placed, bin_size).select("sample", "chrom", "start", "end", "depth").collect())
    spans = [("a", "1", 0, 10), ("a", "1", 0, 10), ("a", "1", 5, 15), ("a", "1", 15, 20), ("a", "1", 39, 42), ("a", "1", 62, 69), ("a", "2", 13, 27), ("b", "1", 13, 29)]
    depth = Counter((s, c, p) for s, c, lo, hi in spans for p in range(lo, hi))
    assert {(s, c, p): d for s, c, lo, hi, d in runs for p in range(lo, hi)} == dict(depth)
    for x, y in zip(runs, runs[1:]):
        assert x[:2] != y[:2] or x[3] < y[2] or (x[3] == y[2] and x[4] != y[4])


def test_body_coverage_matches_a_walk_over_each_transcript(spark):
    features = [("1", "transcript", 0, 300, "-", "g", "t"), ("1", "exon", 0, 90, "-", "g", "t"), ("1", "exon", 80, 120, "-", "g", "t"), ("1", "exon", 270, 300, "-", "g", "t")]
    features += [("1", "transcript", 0, 99, "+", "g", "short"), ("1", "exon", 0, 99, "+", "g", "short"), ("1", "transcript", 0, 230, "+", "g", "u"), ("1", "exon", 0, 230, "+", "g", "u")]
    reads = [("a", "1", "1", 1 + 3 * i, "30M") for i in range(80)] + [("a", "1", "1", 100, "21M150N20M")] * 3
    f = spark.createDataFrame(features, "chrom string, feature string, start long, end long, strand string, gene_id string, transcript_id string")
    aln = spark.createDataFrame(reads + [("idle", "1", "*", 0, "*")], ALN)
    got = {(r["sample"], r["step"]): (r["coverage"], r["scaled"]) for r in COV.gene_body_coverage(A.placements(aln), aln, f, bin_size=50).collect()}
    depth = Counter(p for i in range(80) for p in range(3 * i, 3 * i + 30)) + Counter({p: 3 for p in [*range(99, 120), *range(270, 290)]})
    bases = [sorted({*range(120), *range(270, 300)}, reverse=True), list(range(230))]
    want = [sum(depth[b[-(-p * len(b) // 100) - 1]] for b in bases) for p in range(1, 101)]
    assert [got["a", p][0] for p in range(1, 101)] == want
    assert min(got["a", p][1] for p in range(1, 101)) == 0 and max(got["a", p][1] for p in range(1, 101)) == 1
    assert all(got["idle", p] == (0, None) for p in range(1, 101))


@pytest.mark.parametrize("span", [13, 1_000_000])
def test_class_lengths_match_a_count_of_every_base(spark, span):
    rows = [("1", 10, 30, "CDS", 0), ("1", 20, 40, "CDS", 0), ("1", 35, 60, "exon", 3), ("1", 0, 100, "intron", 4), ("2", 5, 8, "intron", 4), ("1", 90, 130, "flank", 5)]
    classes = spark.createDataFrame(rows, "r_chrom string, r_start long, r_end long, class string, priority int")
    best = {}
    for chrom, lo, hi, name, _ in sorted(rows, key=lambda r: r[4]):
        for p in range(lo, hi):
            best.setdefault((chrom, p), name)
    assert {r["class"]: r["class_bases"] for r in Q.exclusive_length(classes, span).collect()} == Counter(best.values())


def test_read_classes_match_a_walk_over_each_block(spark):
    rows = [("1", 10, 40, "CDS", 0), ("1", 0, 100, "intron", 4)]
    classes = spark.createDataFrame(rows, "r_chrom string, r_start long, r_end long, class string, priority int")
    reads = [("a", "1", f"q{i}", 0, "1", 1 + i, 255, "4M10N4M") for i in range(120)] * 2
    aln = spark.createDataFrame(reads, "sample string, unit string, qname string, flag int, rname string, pos long, mapq int, cigar string")
    mids = [m for i in range(120) for m in (i + 2, i + 16)]
    want = Counter("CDS" if 10 <= m < 40 else "intron" if m < 100 else "other" for m in mids)
    assert {r["class"]: r["tags"] for r in Q.read_distribution(aln, classes).collect()} == want


def test_tpm_sums_to_a_million_and_follows_exon_lengths(spark, data_root, tmp_path):
    path = os.path.join(data_root, "sf0.001")
    got = PM.tpm_matrix(spark, path, str(tmp_path / "tpm")).toPandas()
    gtf = spark.read.parquet(f"{path}/gene_annotation.parquet").filter("feature = 'exon'").toPandas()
    gtf["gene"] = gtf.attribute.str.extract(r'gene_id "([^"]*)"')
    bases = {g: len({(r.seqname, p) for r in rows.itertuples() for p in range(r.start, r.end + 1)}) for g, rows in gtf.groupby("gene")}
    assert [None if n != n else n for n in got.length] == [bases.get(g) for g in got.gene_id]
    rate = got["count"] / got.length
    want = 1e6 * rate / rate.groupby(got["sample"]).transform("sum")
    assert ((got.tpm - want).abs().fillna(0) < 1e-6).all() and (got.tpm.isna() == want.isna()).all()


def test_contigs_outside_the_given_order_stay_apart(spark):
    rows = [("a", "1", f"q{i}", 0, c, p, "5M") for i, (c, p) in enumerate([("22", 1), ("21", 9), ("22", 5), ("21", 2), ("2", 7), ("*", 0)])]
    aln = spark.createDataFrame(rows, "sample string, unit string, qname string, flag int, rname string, pos long, cigar string")
    got = [(r["rname"], r["pos"]) for r in A.sort_alignments(spark, aln, 3).orderBy("rank").collect()]
    assert got == [("2", 7), ("21", 2), ("21", 9), ("22", 1), ("22", 5), ("*", 0)]


def test_only_failing_sheet_rows_are_quarantined(spark, tmp_path):
    rows = [("a", "1", "KO", "f", "i", "b", "yes"), ("a", "1", "KO", "f", "i", "b", "Yes"), ("b", "1", None, "f", "i", "b", None)]
    spark.createDataFrame(rows, "sample string, unit string, condition string, fq1 string, individual string, batch string, strandedness string").coalesce(1).write.parquet(str(tmp_path / "seq_units.parquet"))
    PM.validate_sample_sheet(spark, str(tmp_path), str(tmp_path / "out"))
    kept = spark.read.parquet(str(tmp_path / "out" / "accepted")).collect()
    assert [(r["sample"], r["strandedness"]) for r in kept] == [("a", "yes")]
    assert spark.read.parquet(str(tmp_path / "out" / "quarantined")).count() == 2


def test_coverage_job_covers_every_aligned_base(spark, data_root, tmp_path):
    path = os.path.join(data_root, "sf0.001")
    runs = PA.coverage_track(spark, path, str(tmp_path / "tracks"))
    bases = runs.selectExpr("sample", "unit", "depth * (end - start) as bases").groupBy("sample", "unit").sum("bases")
    aln = spark.read.parquet(f"{path}/aligned_reads.parquet").distinct().filter("flag & 1796 = 0 and mapq = 255")
    want = Counter()
    for r in aln.select("sample", "unit", "cigar").collect():
        want[r["sample"], r["unit"]] += sum(int(n) for n, op in re.findall(r"(\d+)([MIDNSHP=X])", r["cigar"]) if op in "M=XD")
    assert {(s, u): b for s, u, b in bases.collect()} == want


def test_regions_of_many_transcripts_become_one_piece(spark):
    rows = [("1", 10 * i, 5000, "intron", 4) for i in range(200)] + [("1", 2000, 2100, "CDS", 0)]
    classes = spark.createDataFrame(rows, "r_chrom string, r_start long, r_end long, class string, priority int")
    pieces = [tuple(r) for r in Q.exclusive_regions(classes).orderBy("r_start").collect()]
    assert pieces == [("1", 0, 2000, "intron"), ("1", 2000, 2100, "CDS"), ("1", 2100, 5000, "intron")]
