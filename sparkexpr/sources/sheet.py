"""Sample sheet readers.

A sheet has one row per sequencing unit (a lane of a sample), keyed by
``(sample, unit)``, with at least ``condition`` and ``fq1`` and optionally
``fq2``, ``strandedness`` and any design covariates.  Every value is a string;
identity comes from the sheet, never from file names.  Stored row order is
kept as ``sheet_pos`` because it decides sample order and "first value"
rules downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_table, with_file_order

SHEET_COLUMNS = ("sample", "unit", "condition", "fq1", "fq2", "strandedness")


def units_from_table(spark: SparkSession, data_dir: str, name: str = "seq_units") -> DataFrame:
    """Load a sheet stored as a Parquet table, with ``sheet_pos`` in stored order."""
    return with_file_order(read_table(spark, data_dir, name))


def read_units(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered tab-separated sheet; every column is a string and empty cells are null."""
    df = spark.read.csv(path, sep="\t", header=True, inferSchema=False, nullValue="", emptyValue=None)
    df = df.select([F.col(c).cast("string").alias(c.strip()) for c in df.columns])
    pos = F.monotonically_increasing_id()
    return df.withColumn("_mid", pos).withColumn(
        "sheet_pos", (F.row_number().over(Window.orderBy("_mid")) - 1).cast("long")
    ).drop("_mid")
