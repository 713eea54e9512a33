"""SAM text alignments (one file or folder per unit) as the ``aligned_reads`` table shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .files import file_column, listed_files
from .tables import small

SAM_FIELDS = ("qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext", "tlen", "seq", "qual")
INT_FIELDS = {"flag": "int", "pos": "long", "mapq": "int", "pnext": "long", "tlen": "long"}


def read_sam(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Read SAM text files listed in ``manifest`` (``sample, unit, path``) in one scan.

    A path may be a file or a folder, with or without a scheme; one without any
    file is an error.  Header lines (``@``) are dropped; the eleven mandatory
    fields are typed and optional tags are kept tab-joined in ``tags``.  Rows are
    tagged by joining the file path to the manifest, never by parsing file names.
    """
    paths = [r["path"] for r in manifest.select("path").distinct().collect()]
    text = spark.read.text(paths)
    held = listed_files(spark, text, paths)
    m = manifest.join(spark.createDataFrame(held, "path string, _path string"), "path").select("sample", "unit", "_path")
    lines = text.withColumn("_path", file_column()).filter(~F.col("value").startswith("@"))
    parts = F.split("value", "\t")
    cols = [parts[i].cast(INT_FIELDS.get(n, "string")).alias(n) for i, n in enumerate(SAM_FIELDS)]
    tags = F.array_join(F.slice(parts, len(SAM_FIELDS) + 1, 1 << 20), "\t").alias("tags")
    return lines.select("_path", *cols, tags).join(small(m), "_path").select("sample", "unit", *SAM_FIELDS, "tags")
