"""Intermediate tables in the cluster-shared folder."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkexpr.session import new_output_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    The new frame has no lineage beyond that table: a lost executor costs only
    the tasks that it ran, and branches that read it see the same rows.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_offsets(counts: DataFrame, keys: list[str], order: list[str], count: str, name: str = "before") -> DataFrame:
    """Per group of ``keys``, the sum of ``count`` over the rows earlier in ``order``.

    ``counts`` holds one row per group and task, never one per document.
    """
    window = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn(name, F.coalesce(F.sum(count).over(window), F.lit(0)))


def fresh_name(df: DataFrame, base: str) -> str:
    """``base``, or ``base`` with a number if ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    return next(n for n in itertools.chain([base], (f"{base}_{i}" for i in itertools.count(1))) if n.lower() not in taken)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
