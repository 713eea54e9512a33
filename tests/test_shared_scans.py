"""Jobs that read the alignments once, or only in part, give what the plain queries give."""

import os

from pyspark.sql import functions as F

from sparkexpr.operators import alignments as A
from sparkexpr.plans import alignment as P

PARTS = {
    "alignment_stats": (P.alignment_stats, "metric", "records"),
    "gc_content": (P.gc_content_histogram, "format_number(gc, 2)", "reads"),
    "duplication": (P.read_duplication, "concat_ws(':', method, copies)", "n"),
    "junction_saturation": (P.junction_saturation, "concat_ws(':', class, percent)", "junctions"),
    "inner_distance": (P.inner_distance, "bin_start", "pairs"),
    "read_distribution": (P.read_distribution, "class", "tags"),
    "assignment": (P.assignment_summary, "concat_ws(':', metric, mode)", "value"),
}


def test_every_part_of_the_report_equals_its_own_query(spark, data_root, tmp_path):
    path = os.path.join(data_root, "odd" if os.path.isdir(os.path.join(data_root, "odd")) else "sf0.001")
    scans = []
    read = P.read_table
    P.read_table = lambda s, d, name: scans.append(name) or read(s, d, name)
    try:
        report = P.qc_report(spark, path, str(tmp_path / "qc"))
    finally:
        P.read_table = read
    assert scans.count("aligned_reads") == 1
    assert "aligned_reads" not in report._jdf.queryExecution().toString()
    rows = {}
    for r in report.collect():
        rows.setdefault(r["module"], []).append((r["sample"], r["unit"], r["metric"], r["value"]))
    assert set(rows) >= {*PARTS, "junction_annotation", "infer_strandedness", "trimming"}
    for module, (query, metric, value) in PARTS.items():
        own = query(spark, path).select("sample", "unit", F.expr(metric).cast("string"), F.col(value).cast("double"))
        assert sorted(rows[module], key=str) == sorted(map(tuple, own.collect()), key=str), module


def test_a_small_region_reads_few_files(spark, tmp_path):
    rows = [
        (s, "01", f"q{i}", 0, c, 1000 * i + 1, 255, "20M500N20M" if i % 3 else "40M")
        for s in ("a", "b c") for c in ("1", "2", "scaffold 7") for i in range(300)
    ] + [("a", "01", "lost", 4, "*", 0, 0, "*")]
    aln = spark.createDataFrame(rows, "sample string, unit string, qname string, flag int, rname string, pos long, mapq int, cigar string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        A.write_sorted(spark, aln.repartition(3), str(tmp_path / "sorted"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    everything = len(spark.read.parquet(str(tmp_path / "sorted")).inputFiles())
    for regions, files in ([("2", 50_100, 50_530)], 2), ([("2", 10, 20), ("scaffold 7", 299_000, 299_010)], 4), ([("3", 0, 10**9)], 0):
        wanted = spark.createDataFrame(regions, "r_chrom string, r_start long, r_end long")
        part = A.read_region_files(spark, str(tmp_path / "sorted"), wanted)
        assert len(part.inputFiles()) <= files < everything
        assert sorted(A.reads_in_regions(part, wanted).collect()) == sorted(A.reads_in_regions(aln, wanted).collect())


def test_sorted_copy_answers_the_region_query(spark, data_root, tmp_path):
    path = os.path.join(data_root, "sf0.001")
    P.sort_alignments(spark, path, str(tmp_path / "sorted"))
    got = P.reads_in_regions(spark, path, str(tmp_path / "sorted")).collect()
    assert got and sorted(got) == sorted(P.reads_in_regions(spark, path).collect())
