"""Access to a folder of Parquet tables, one file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def with_file_order(df: DataFrame, column: str = "sheet_pos") -> DataFrame:
    """Add the 0-based row position in file order (file path, then row index).

    Only for small tables whose stored order carries meaning (a sample sheet):
    the rank is computed by one un-partitioned window.
    """
    ordered = df.withColumn("_fp", F.col("_metadata.file_path")).withColumn("_ri", F.col("_metadata.row_index"))
    return ordered.withColumn(column, (F.row_number().over(Window.orderBy("_fp", "_ri")) - 1).cast("long")).drop(
        "_fp", "_ri"
    )


def small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows, else leave it for a shuffle join.

    The row count is an action, so use it only on dimension-sized inputs
    (sheets, designs, contrast lists), where it is cheap.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
