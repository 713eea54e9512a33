"""Count files: the aligner's per-unit gene counts and the wide gene x sample matrix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.arrays import array_literal
from .files import finished_path, qualified, write_once

UNIT_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("gene_id", T.StringType()),
        T.StructField("unstranded", T.LongType()),
        T.StructField("forward", T.LongType()),
        T.StructField("reverse", T.LongType()),
    ]
)
SUMMARY_LABELS = ("N_unmapped", "N_multimapping", "N_noFeature", "N_ambiguous")


def _bare(path: Column) -> Column:
    """A local path without its scheme, which is written with one slash or three."""
    return F.regexp_replace(path, "^file:/+", "/")


def read_unit_counts(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Scan one headerless 4-column count file per unit in a single multi-path read.

    ``manifest`` has ``sample, unit, path``.  Rows are tagged by joining the
    file path metadata column to the manifest, so sample identity never comes
    from parsing a file name.  The four summary rows are dropped by label.
    """
    paths = [r["path"] for r in manifest.select("path").distinct().collect()]
    raw = spark.read.csv(paths, sep="\t", schema=UNIT_COUNT_SCHEMA, header=False).withColumn("_path", _bare(F.col("_metadata.file_path")))
    full = spark.createDataFrame([(p, qualified(spark, p)) for p in paths], "path string, _full string")
    m = manifest.join(full, "path").select("sample", "unit", _bare(F.col("_full")).alias("_path"))
    j = raw.join(m, "_path")
    return j.filter(~F.col("gene_id").isin(*SUMMARY_LABELS)).select(
        "sample", "unit", "gene_id", "unstranded", "forward", "reverse"
    )


def write_unit_count_files(spark: SparkSession, per_unit: DataFrame, summary: DataFrame, path: str) -> None:
    """Write one aligner-style count file per unit (four summary lines first), partitioned by unit.

    ``per_unit``: ``sample, unit, gene_id, unstranded, forward, reverse``;
    ``summary``: the same columns with the four ``N_*`` labels as gene_id.
    """
    order = F.when(F.col("gene_id") == SUMMARY_LABELS[0], 0)
    for i, lab in enumerate(SUMMARY_LABELS[1:], start=1):
        order = order.when(F.col("gene_id") == lab, i)
    rows = summary.unionByName(per_unit).withColumn("_o", order.otherwise(len(SUMMARY_LABELS)))
    line = F.concat_ws("\t", "gene_id", "unstranded", "forward", "reverse").alias("value")
    out = rows.repartition("sample", "unit").sortWithinPartitions("sample", "unit", "_o", "gene_id")
    write_once(
        spark,
        path,
        lambda p: out.select("sample", "unit", line).write.partitionBy("sample", "unit").text(p),
    )


def write_count_matrix(spark: SparkSession, arrays: DataFrame, sample_names: Sequence[str], path: str, values: str = "counts") -> None:
    """Write the wide matrix: column ``gene`` then one column of ``values`` per sample, in sheet order.

    Built straight from per-gene arrays (no pivot, no shuffle) as a folder of
    tab-separated parts, each with the header.  Lines are joined here and
    written as one text column named by the whole header, so sample names may
    hold dots or blanks or differ only in case; a tab or line break in a name
    raises.  Nulls are written as ``NA``.  A finished output is kept on rerun.
    """
    bad = [n for n in sample_names if any(c in n for c in "\t\r\n")]
    if bad:
        raise ValueError(f"sample names with a tab or line break cannot be column names: {bad[:5]}")
    cells = F.array_join(F.col(values).cast("array<string>"), "\t", "NA")
    line = F.concat_ws("\t", "gene_id", cells) if sample_names else F.col("gene_id")
    lines = arrays.select(line.alias("\t".join(["gene", *sample_names])))
    verbatim = {"sep": "\u0001", "quote": "", "escapeQuotes": False, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    write_once(spark, path, lambda p: lines.write.csv(p, header=True, **verbatim))


def read_count_matrix(spark: SparkSession, path: str, sample_names: Sequence[str] | None = None) -> DataFrame:
    """Read a wide matrix back as long ``gene_id, sample, count``; sample names are kept verbatim.

    With ``sample_names``, a file with other columns raises.
    """
    lines = spark.read.text(finished_path(spark, path) or path)
    header = lines.filter(F.col("_metadata.file_block_start") == 0).first()["value"]
    names = header.split("\t")[1:]
    if sample_names is not None and names != list(sample_names):
        raise ValueError(f"{path} holds other samples than expected")
    cells = F.split("value", "\t", -1)
    body = lines.filter(F.col("value") != header)
    long = body.select(cells[0].alias("gene_id"), F.posexplode(F.slice(cells, 2, max(len(names), 1))).alias("_i", "_n"))
    return long.select("gene_id", array_literal(names)[F.col("_i")].alias("sample"), F.when(F.col("_n") != "NA", F.col("_n")).cast("long").alias("count"))
