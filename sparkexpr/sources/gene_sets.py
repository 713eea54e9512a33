"""Custom gene-set CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REQUIRED = ("entrez_gene", "gs_name")


def read_gene_sets(spark: SparkSession, paths: Sequence[str], descriptions: bool = False) -> DataFrame:
    """Read custom set files, each with ``entrez_gene`` and ``gs_name`` (and ``gs_description`` if asked).

    A file missing a column raises an error naming the file and the columns;
    the files are stacked by name as ``gs_name, entrez_gene, gs_description``.
    """
    need = REQUIRED + (("gs_description",) if descriptions else ())
    out = None
    for p in paths:
        df = spark.read.csv(p, header=True)
        missing = [c for c in need if c not in df.columns]
        if missing:
            raise ValueError(f"gene set file {p} lacks columns: {', '.join(missing)}")
        desc = F.col("gs_description") if "gs_description" in df.columns else F.lit(None).cast("string")
        part = df.select("gs_name", F.col("entrez_gene").cast("long").alias("entrez_gene"), desc.alias("gs_description"))
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("no gene set files given")
    return out
