"""Save and load named tables (a fitted model, enrichment results, heatmap inputs) as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .files import finished_path, write_once


def save_tables(spark: SparkSession, bundle: dict[str, DataFrame], path: str) -> None:
    """Write each table to ``<path>/<name>``; committed tables are kept on rerun."""
    for name, df in bundle.items():
        write_once(spark, f"{path}/{name}", lambda p, d=df: d.write.parquet(p))


def load_tables(spark: SparkSession, path: str, names: list[str]) -> dict[str, DataFrame]:
    """Read the named committed tables back; a missing or partial table raises."""
    out = {}
    for name in names:
        finished = finished_path(spark, f"{path}/{name}")
        if not finished:
            raise FileNotFoundError(f"table {name} under {path} was not written completely")
        out[name] = spark.read.parquet(finished)
    return out
