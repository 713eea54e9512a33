"""Language identification by compressed size.

Each language has a raw-content zstandard dictionary of running text.  A text is
encoded as it stands, whole, with each dictionary, and gets the language whose
dictionary makes it smallest.  Close sizes mean that the text fits two
languages about equally well, and such texts can be rejected.  Nothing depends
on words, so scripts without blanks work alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes encoded together; every block of a text counts.
BLOCK_BYTES = 4096
#: Blanks after each block.  They compress to almost nothing, but keep the
#: encoder from storing a short text as it is, whatever the dictionary.
TAIL = b" " * 64
#: Characters of a passage in a dictionary.
PASSAGE = 200
UNKNOWN = "und"


def _smallest_hashes(texts: DataFrame, count: int) -> DataFrame:
    """Per language, the ``count`` smallest hashes of different texts, as ``lang, h``.

    They are picked within shares of each language first, so that a language
    with most of the texts is no single task's work.
    """
    least = texts.select("lang", "h").distinct().withColumn("share", F.pmod("h", F.lit(64)))
    for groups in (["lang", "share"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*groups).orderBy("h"))
        least = least.withColumn("place", place).where(F.col("place") <= count)
    return least.select("lang", "h")


def train_dictionaries(labelled: DataFrame, texts_per_language: int = 300, dictionary_bytes: int = 65_536) -> dict[str, bytes]:
    """Build a dictionary for each language from ``text, lang``.

    Fits on a bounded sample: the ``texts_per_language`` distinct texts with
    the smallest hashes.  A dictionary consists of passages at even distances
    over the whole length of all of them.  Rows with a null text or language
    are ignored.
    """
    usable = labelled.where("text is not null and lang is not null").select("lang", F.lower("text").alias("text"))
    usable = usable.withColumn("h", F.xxhash64("text"))
    # At most `texts_per_language` rows for each language: broadcast, as a shuffle by language would bring most texts into one task.
    sample = usable.join(F.broadcast(_smallest_hashes(usable, texts_per_language)), ["lang", "h"])
    sample = sample.groupBy("lang", "h").agg(F.min("text").alias("text")).withColumn("length", F.length("text"))
    everything = Window.partitionBy("lang")
    placed = sample.select(
        "lang", "h", F.coalesce(F.sum("length").over(everything.orderBy("h").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("at"),
        F.greatest(F.lit(PASSAGE), F.ceil(F.sum("length").over(everything) * PASSAGE / dictionary_bytes)).alias("distance"),
    )
    first, last = F.ceil(F.col("at") / F.col("distance")), F.floor((F.col("at") + F.col("length") - 1) / F.col("distance"))

    def passage(i: Column) -> Column:
        return F.substr("text", (i * F.col("distance") - F.col("at") + 1).cast("int"), F.lit(PASSAGE))

    cut = sample.join(placed, ["lang", "h"]).where(first <= last)
    rows = cut.select("lang", "h", F.concat_ws(" ", F.transform(F.sequence(first, last), passage)).alias("passages")).orderBy("lang", "h").collect()
    found: dict[str, list[str]] = {}
    for row in rows:
        found.setdefault(row["lang"], []).append(row["passages"])
    return {lang: " ".join(passages).encode()[-dictionary_bytes:] for lang, passages in found.items()}


class CompressionClassifier:
    """Chooses among the languages of ``dictionaries``."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = sorted(dictionaries)
        self.encoders = []
        for lang in self.languages:
            content = dictionaries[lang]
            params = zstandard.ZstdCompressionParameters.from_level(
                3, min_match=3, strategy=zstandard.STRATEGY_LAZY, write_content_size=0, dict_size=len(content), source_size=BLOCK_BYTES
            )
            if len(content) < 8:  # zstandard takes no shorter dictionary
                self.encoders.append(zstandard.ZstdCompressor(compression_params=params))
                continue
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(compression_params=params)
            self.encoders.append(zstandard.ZstdCompressor(dict_data=shared, compression_params=params))

    def __call__(self, text: str | None) -> tuple[str, float, float]:
        """Language, score (0 to 1) and margin: by how much the runner-up is larger, as a share of its size."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0, 0.0
        data = text.lower().encode("utf-8", "replace")
        blocks = [data[i : i + BLOCK_BYTES] + TAIL for i in range(0, len(data), BLOCK_BYTES)]
        sizes = np.array([sum(len(encoder.compress(block)) for block in blocks) for encoder in self.encoders], dtype=float)
        order = np.argsort(sizes, kind="stable")
        best = sizes[order[0]]
        score = 1 / np.exp(-60 * (sizes - best) / sizes).sum()
        margin = 1 - best / sizes[order[1]] if len(sizes) > 1 else 1.0
        return self.languages[order[0]], float(score), float(margin)


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.005) -> DataFrame:
    """Add ``lang_pred, lang_score, lang_margin, lang_accepted`` to ``docs (text, ...)``.

    A null text, one without letters, or any text when nothing was learned gets
    ``und`` and is not accepted; nor is a text whose two best sizes are within
    ``min_margin`` of each other.  Columns of those names are replaced.
    """

    @F.pandas_udf("lang_pred string, lang_score double, lang_margin double")
    def classify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = CompressionClassifier(dictionaries)
        for batch in texts:
            yield pd.DataFrame([classifier(t) for t in batch], columns=["lang_pred", "lang_score", "lang_margin"])

    found = docs.withColumn("lang_pred", classify(F.col("text").cast("string")))
    accepted = (F.col("lang_pred.lang_pred") != UNKNOWN) & (F.col("lang_pred.lang_margin") >= min_margin)
    return found.withColumns(
        {
            "lang_score": F.col("lang_pred.lang_score"),
            "lang_margin": F.col("lang_pred.lang_margin"),
            "lang_accepted": accepted,
            "lang_pred": F.col("lang_pred.lang_pred"),
        }
    )
