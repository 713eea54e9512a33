"""Each operator applied to its whole table in a folder of Parquet tables.

Functions take ``(spark, data_dir)``.  Tokenizer files are read from the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkexpr.llm import (
    decontaminate,
    filter_audit,
    infill,
    language,
    licences,
    maintext,
    neighbours,
    packing,
    repeats,
    sharding,
    simhash,
    token_store,
)
from sparkexpr.session import new_output_dir
from sparkexpr.sources.tables import read_table


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, also with other numbers, names or units."""
    leaks = decontaminate.benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return leaks.drop("text_key")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, by weights fitted to pages whose authors marked the article."""
    pages = read_table(spark, data_dir, "pages")
    return maintext.extract_main_text(pages.select("page_id", "url", "html"), maintext.train_weights(pages))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return repeats.repeated_passages(read_table(spark, data_dir, "documents"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents name."""
    return licences.scan_licences(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; the rest is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    dictionaries = language.train_dictionaries(docs.where(~held_out).select("text", "lang"))
    found = language.identify_language(docs.select("doc_id", "text"), dictionaries)
    return found.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in every order, per source, and how many good and toxic documents go with it."""
    faults = filter_audit.document_faults(read_table(spark, data_dir, "documents"))
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = labels.agg(F.max(F.col("quality") == 1).alias("good_lost"), F.max(F.col("toxic") == 1).alias("toxic_lost"))
    return filter_audit.removal_audit(faults.join(labels, "doc_id", "left"), lost=["good_lost", "toxic_lost"])


def infill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the output and of the text restored from it."""
    cut = infill.fill_in_middle(read_table(spark, data_dir, "documents"))
    digests = {"output_sha256": F.col("output"), "restored_sha256": infill.restored_text(F.col("output"), F.col("form"))}
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", *(F.sha2(text.cast("binary"), 256).alias(c) for c, text in digests.items())
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token shards and look each one up again by its id."""
    docs, folder = read_table(spark, data_dir, "documents"), new_output_dir(spark, "token-store")
    token_store.write_token_store(docs, tokenizer_path("word_bpe_49k.json"), folder)
    found = token_store.read_tokens(docs, folder)
    return found.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
