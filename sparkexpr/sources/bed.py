"""BED12 transcript model files and genome-browser coverage tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .files import write_once

BED12_COLUMNS = ("chrom", "start", "end", "name", "score", "strand", "thick_start", "thick_end", "rgb", "block_count", "block_sizes", "block_starts")


def write_bed12(spark: SparkSession, tx: DataFrame, path: str) -> None:
    """Write 12 tab-separated columns, block lists comma-joined, rows ordered by start (then name)."""
    line = F.concat_ws(
        "\t",
        *[F.col(c).cast("string") for c in BED12_COLUMNS[:10]],
        F.array_join(F.col("block_sizes").cast("array<string>"), ","),
        F.array_join(F.col("block_starts").cast("array<string>"), ","),
    ).alias("value")
    out = tx.orderBy("start", "name").select(line)
    write_once(spark, path, lambda p: out.write.text(p))


def write_tracks(spark: SparkSession, runs: DataFrame, path: str) -> None:
    """Write a coverage track per unit: ``chrom, start, end, per_million``, tab-separated, by chromosome name and start.

    ``runs`` also has ``sample, unit``, which name the unit's folder; a large
    track has several parts, in order.
    """
    order = ["sample", "unit", "chrom", "start"]
    line = F.concat_ws("\t", "chrom", "start", "end", "per_million").alias("value")
    out = runs.repartitionByRange(*order).sortWithinPartitions(*order).select("sample", "unit", line)
    write_once(spark, path, lambda p: out.write.partitionBy("sample", "unit").text(p))


def read_bed12(spark: SparkSession, path: str) -> DataFrame:
    """Read a BED12 file back into typed columns."""
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(12)])
    raw = spark.read.csv(path, sep="\t", schema=schema)

    def longs(c):
        return F.transform(F.split(F.regexp_replace(c, ",$", ""), ","), lambda x: x.cast("long"))

    return raw.select(
        F.col("c0").alias("chrom"), F.col("c1").cast("long").alias("start"), F.col("c2").cast("long").alias("end"),
        F.col("c3").alias("name"), F.col("c4").cast("int").alias("score"), F.col("c5").alias("strand"),
        F.col("c6").cast("long").alias("thick_start"), F.col("c7").cast("long").alias("thick_end"), F.col("c8").alias("rgb"),
        F.col("c9").cast("int").alias("block_count"), longs(F.col("c10")).alias("block_sizes"), longs(F.col("c11")).alias("block_starts"),
    )
