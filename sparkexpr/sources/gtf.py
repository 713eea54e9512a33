"""GTF text annotation files as the ``gene_annotation`` table shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GTF_SCHEMA = T.StructType(
    [
        T.StructField("seqname", T.StringType()), T.StructField("source", T.StringType()), T.StructField("feature", T.StringType()),
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("score", T.StringType()),
        T.StructField("strand", T.StringType()), T.StructField("frame", T.StringType()), T.StructField("attribute", T.StringType()),
    ]
)


def read_gtf(spark: SparkSession, path: str) -> DataFrame:
    """Nine tab-separated columns, ``#`` comment lines skipped, coordinates as stored (1-based, closed).

    Pass the result to :func:`sparkexpr.operators.annotation.parse_gtf` for typed, merged features.
    """
    return spark.read.csv(path, sep="\t", schema=GTF_SCHEMA, comment="#", quote="\u0000")
