"""Near-duplicate groups by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits.  Two fingerprints link if at most ``max_bits`` bits
differ.  To find the links without comparing all pairs, the 64 bits are cut
into three segments.  Three differing bits can spoil (put two or more bits
into) only one segment, so two segments always differ in one bit at most.

Each segment, padded to 23 bits, is decoded with the perfect binary Golay code:
every 23-bit word lies within three bits of exactly one codeword.  A word's
own codeword and the codewords at distance four are all that a word one bit
away can decode to.  A pair of decoded segments forms one key.  One side of the
join lists the keys of its own codewords, the other side those of the nearby
codewords too; pairs that meet are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkexpr.llm.components import connected_components
from sparkexpr.llm.staging import stage

#: Generator polynomial of the binary Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
#: First bit and width of the three segments of a fingerprint.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
HASH_SEED = 42


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of the ``words``-word shingles of ``text``, repeats included.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  A shorter text is one shingle; a text without words gives zero.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start : start + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">u8")[0])


@lru_cache(maxsize=1)
def _code() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the 4,096 leading parts, and per remainder the error patterns of up to 4 bits (first: up to 3)."""

    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - 11)
        return word

    leading = np.array([remainder(m << 11) for m in range(4096)], dtype=np.int64)
    patterns: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            word = sum(1 << b for b in bits)
            patterns[int(leading[word >> 11]) ^ (word & 2047)].append(word)
    errors = np.full((2048, max(map(len, patterns))), -1, dtype=np.int64)
    for syndrome, found in enumerate(patterns):
        errors[syndrome, : len(found)] = found
    return leading, errors


def codewords(segment: np.ndarray) -> np.ndarray:
    """Indices (0 to 4095) of the codewords near each 23-bit word: its own first, then those at distance 4; -1 fills."""
    leading, errors = _code()
    near = errors[leading[segment >> 11] ^ (segment & 2047)]
    return np.where(near >= 0, (segment[:, None] ^ near) >> 11, -1)


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Own keys (n x 3) and nearby keys (n x m, -1 fills) of unsigned 64-bit fingerprints."""
    near = [codewords((prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64)) for at, width in SEGMENTS]
    own, wide = [], []
    for number, (i, j) in enumerate(combinations(range(3), 2)):
        pair = near[i][:, :, None] << 12 | near[j][:, None, :] | number << 24
        valid = (near[i][:, :, None] >= 0) & (near[j][:, None, :] >= 0)
        own.append(pair[:, 0, 0])
        wide.append(np.where(valid, pair, -1).reshape(len(prints), -1))
    return np.stack(own, axis=1), np.concatenate(wide, axis=1)


def fingerprint_bits(text: Column, words: int = 3) -> Column:
    """Fingerprint of each text as a signed long."""

    @F.pandas_udf("long")
    def bits(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, words) for t in batch], dtype=np.uint64).view(np.int64))

    return bits(text.cast("string"))


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and the fingerprint (``bits``, a signed long) of each row."""
    return docs.select("doc_id", fingerprint_bits(F.col("text"), words).alias("bits"))


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints in ``prints (bits)`` that differ in 1 to ``max_bits`` bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the segment keys find up to 3 differing bits")

    def keyed(side: int, name: str) -> DataFrame:
        @F.pandas_udf("array<long>")
        def keys(values: pd.Series) -> pd.Series:
            found = segment_keys(values.to_numpy(dtype=np.int64).view(np.uint64))[side]
            return pd.Series([row[row >= 0] for row in found])

        return prints.select(F.col("bits").alias(name), F.explode(keys("bits")).alias("key"))

    # Spark takes either side for as small as `prints` and would send all its keys through the driver.
    met = keyed(0, "a").hint("merge").join(keyed(1, "b"), "key").where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    return met.select("a", "b").distinct()


def _grouped(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """``doc_id, bits``, the group's ``root`` and its smallest ``doc_id`` as ``component_id``, for each row."""
    prints = stage(fingerprints(docs, words), "fingerprints")
    distinct = stage(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("bits"), max_bits))
    labelled = distinct.hint("merge").join(roots, F.col("bits") == F.col("node"), "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    smallest = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = labelled.hint("merge").join(smallest, "root").select("bits", "root", "component_id")
    return prints.hint("merge").join(groups, "bits").select("doc_id", "bits", "root", "component_id")


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Takes ``doc_id, text`` (other columns are ignored) and returns one row per
    row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` of the group.  Equal fingerprints
    collapse before links are sought, so copies never pair up.  A null text is
    an empty one; texts without words share the zero fingerprint.  Rows with a
    null ``doc_id`` are kept and never name a group that has another id.
    """
    return _grouped(docs, words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the smallest ``doc_id``; all columns are kept.

    Of a group's rows that repeat that ``doc_id`` one stays.  Rows without a ``doc_id`` stay.
    """
    groups = stage(_grouped(docs, words, max_bits).where("doc_id is not null"), "groups")
    kept = docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    repeated = stage(repeated, "repeated-ids")
    once = kept.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    # Texts under one id can belong to different groups, so these rows are told apart by fingerprint.
    firsts = groups.where("doc_id = component_id").join(repeated, "doc_id", "left_semi").select(F.col("doc_id").alias("d"), F.col("bits").alias("b"), "root").distinct()
    rows = docs.join(repeated, "doc_id", "left_semi").select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), fingerprint_bits(F.col("text"), words).alias("bits"))
    first = rows.join(firsts, (F.col("id") == F.col("d")) & (F.col("bits") == F.col("b"))).dropDuplicates(["id", "root"])
    return once.unionByName(first.select("row.*"))
