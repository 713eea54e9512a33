"""From raw documents to training sequences.

Each stage is ``(name, function)``; the function takes ``(spark, docs,
data_dir)`` and returns the documents that it keeps, with the same columns.
The last one returns the packed sequences.  ``run`` applies them in order and
writes each result to the cluster-shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkexpr.llm import decontaminate, language, packing, repeats, simhash
from sparkexpr.llm.queries import tokenizer_path
from sparkexpr.llm.staging import stage
from sparkexpr.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit two languages about equally well."""
    found = language.identify_language(docs, language.train_dictionaries(docs.select("text", "lang")))
    return found.where("lang_accepted").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; ``n_chars`` follows the text."""
    return repeats.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return decontaminate.remove_leaks(docs, read_table(spark, data_dir, "benchmark")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
