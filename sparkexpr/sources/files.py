"""File-system helpers for job outputs on any Hadoop-compatible store."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ATTEMPT = "attempt-"  # prefix of the folders that hold reruns of a stopped write


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host of its store, as Spark reports file paths."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toUri().toString()


#: Start of a local path with its scheme, which is written with one slash or three.
LOCAL = "^file:/+"


def file_column() -> Column:
    """The file that a row was read from, as :func:`listed_files` writes it."""
    return F.regexp_replace("_metadata.file_path", LOCAL, "/")


def listed_files(spark: SparkSession, table: DataFrame, paths: Sequence[str]) -> list[tuple[str, str]]:
    """``(path, file)`` for every file of ``table`` that is one of ``paths`` or lies below it; a path without any is an error."""
    files = [re.sub(LOCAL, "/", file) for file in table.inputFiles()]
    held = []
    for path in paths:
        full = re.sub(LOCAL, "/", qualified(spark, path)).rstrip("/")
        inside = [(path, file) for file in files if file == full or file.startswith(f"{full}/")]
        if not inside:
            raise FileNotFoundError(f"no file in {path}")
        held += inside
    return held


def committed(spark: SparkSession, path: str) -> bool:
    """True if a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def finished_path(spark: SparkSession, path: str) -> str | None:
    """The folder holding the finished output of ``path``: itself, or the rerun of a stopped write below it."""
    path = path.rstrip("/")
    if committed(spark, path):
        return path
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
    return next((f"{path}/{n}" for n in names if n.startswith(ATTEMPT) and committed(spark, f"{path}/{n}")), None)


def write_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> bool:
    """Run ``write`` unless an earlier run already finished the output of ``path``.

    A finished output (with Spark's ``_SUCCESS`` marker) is kept and the call
    returns False.  Anything else already at ``path``, such as the remains of
    a run stopped part-way, stays untouched: the output then goes to a new
    ``attempt-*`` folder below ``path``, and :func:`finished_path` names the
    folder to read.  Returns True if it wrote.
    """
    if finished_path(spark, path):
        return False
    path = path.rstrip("/")
    write(f"{path}/{ATTEMPT}{uuid.uuid4().hex[:12]}" if exists(spark, path) else path)
    return True


def parquet_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The finished table at ``path``; only without one is ``make()`` called and written (see :func:`write_once`)."""
    write_once(spark, path, lambda p: make().write.parquet(p))
    return spark.read.parquet(finished_path(spark, path))
