"""Packing documents into training sequences, shortest pack first.

Documents are tokenized and cut into full sequences and one remainder each.
Only the histogram of piece lengths (at most one row per length) is packed:
lengths are placed longest first into the pack with most space left, and packs
of equal contents are kept as one pattern with a count.  Every piece then finds
its pattern by its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkexpr.llm.staging import running_offsets, stage, text_or_empty

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "place")


class ByteLevelEncoder:
    """Ids of a byte-level BPE vocabulary in the ``tokenizers`` JSON format.

    Ordinary texts go through the faster ``tiktoken`` merge loop on the same
    vocabulary; a text that holds one of the file's special tokens goes through
    ``tokenizers`` itself, which gives that token its own id.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.full = Tokenizer.from_file(path)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        as_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(as_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> list[int]:
        if any(s in text for s in self.special):
            return self.full.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenize ``doc_id, text`` and cut each document into full sequences and a remainder.

    ``task`` and ``place`` number the pieces of one length within a task, so
    that ranks need no sort; write the frame before using them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, places = ByteLevelEncoder(tokenizer_path), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column("text")):
                ids = np.array([*encode(text.as_py()), end_id], dtype="<u4")
                for start in range(0, len(ids), size):
                    part = ids[start : start + size]
                    rows.append((row, start, len(part), zlib.crc32(part.tobytes()), len(ids), places[len(part)]))
                    places[len(part)] += 1
            row, start, length, crc, tokens, place = np.array(rows, dtype=np.int64).reshape(-1, 6).T
            columns = [batch.column("doc_id").take(pa.array(row)), start, length, crc, tokens, np.full(len(row), task), place]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=PIECES)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return texts.mapInArrow(cut, ", ".join(f"{name} long" for name in PIECES))


def shortest_pack_first(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack ``length: count`` into patterns ``(lengths, count)`` of at most ``size`` in all.

    Lengths are placed longest first, each into the packs that have most space
    left; packs without room open new ones.
    """
    space: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left, room = histogram[length], size
        while left:
            while room >= length and not space[room]:
                room -= 1
            if room < length:
                space[size - length].append(((length,), left))
                break
            pattern, count = space[room].pop()
            used = min(count, left)
            if count > used:
                space[room].append((pattern, count - used))
            space[room - length].append(((*pattern, length), used))
            left -= used
    return [pack for room in sorted(space) for pack in space[room]]


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """Per pattern and piece in it: ranks ``from_rank`` on, of pieces of ``length``, fill ``count`` sequences at ``offset``."""
    rows, ranks, sequence = [], Counter(), 0
    for lengths, count in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, ranks[length], sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    slots = pd.DataFrame(rows, columns=["length", "from_rank", "sequence", "offset"], dtype="int64")
    return slots.sort_values(["length", "from_rank"], ignore_index=True)


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Takes ``doc_id, text`` (other columns are ignored; a null text is empty)
    and returns one row per piece: ``doc_id``, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` of its little-endian 32-bit
    ids, ``doc_tokens`` (with the end id), ``sequence_id`` and ``offset`` in
    the sequence.  Sequences are numbered from 0 and filled without gaps.  Only
    documents longer than a sequence are cut.  Repeated rows are packed each
    for itself; an empty table gives no rows.
    """
    pieces = stage(token_pieces(docs, tokenizer_path, size, end_id), "token-pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    before = running_offsets(counts, ["length"], ["task"], "pieces").select("length", "task", "before")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}  # at most `size` rows
    slots = _slots(shortest_pack_first(histogram, size))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = 1 << 48  # ranks stay below it
        keys = slots["length"].to_numpy() * shift + slots["from_rank"].to_numpy()
        for batch in batches:
            rank, length = batch.column("rank").to_numpy(), batch.column("length").to_numpy()
            found = slots.iloc[np.searchsorted(keys, length * shift + rank, side="right") - 1]
            sequence = found["sequence"].to_numpy() + rank - found["from_rank"].to_numpy()
            columns = [*batch.columns[:-1], pa.array(sequence), pa.array(found["offset"].to_numpy())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = pieces.join(before, ["length", "task"]).select(*PIECES[:5], (F.col("before") + F.col("place")).alias("rank"))
    return ranked.mapInArrow(place, ", ".join(f"{name} long" for name in (*PIECES[:5], "sequence_id", "offset")))
