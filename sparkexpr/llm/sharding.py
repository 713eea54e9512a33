"""Byte-balanced shards of indivisible groups by Karmarkar-Karp differencing.

A partial partition splits some groups into as many parts as there are shards.
Differencing repeatedly takes the two partial partitions with the largest
spread (largest less smallest part) and adds them in opposite order, large
parts onto small ones.  Tasks difference their own groups first; the few
partial partitions that remain, one per task, are differenced in turn.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from sparkexpr.llm.staging import running_offsets, stage, text_or_empty


def difference(parts: np.ndarray) -> np.ndarray:
    """Combine partial partitions (rows of ``parts``: bytes per part) into one.

    Returns an array like ``parts`` that names the final part of each row's parts.
    """
    count, shards = parts.shape
    if not count:
        return np.zeros_like(parts, dtype=np.int64)
    # Node i < count is a row; each merge adds a node whose two children point to it by a permutation.
    up = np.empty((2 * count - 1, shards), dtype=np.int32)
    parent = np.full(2 * count - 1, -1, dtype=np.int64)
    sums = {i: parts[i].astype(np.int64) for i in range(count)}
    heap = [(-int(row.max() - row.min()), i) for i, row in sums.items()]
    heapq.heapify(heap)
    ranks, node = np.arange(shards, dtype=np.int32), count
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        left, right = sums.pop(a), sums.pop(b)
        falling, rising = np.argsort(-left, kind="stable"), np.argsort(right, kind="stable")
        up[a, falling], up[b, rising] = ranks, ranks
        parent[a] = parent[b] = node
        sums[node] = total = left[falling] + right[rising]
        heapq.heappush(heap, (-int(total.max() - total.min()), node))
        node += 1
    final = np.empty((node, shards), dtype=np.int32)
    final[node - 1] = ranks
    for i in range(node - 2, -1, -1):
        final[i] = final[parent[i]][up[i]]
    return final[:count]


def _single(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Part of each group after differencing groups that start alone in part 0."""
    parts = np.zeros((len(sizes), shards), dtype=np.int64)
    parts[:, 0] = sizes
    return difference(parts)[:, 0].astype(np.int64)


#: Groups differenced at once in a task; bounds its memory whatever the table's size.
BLOCK = 50_000


def _blocks(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in frames of about ``rows`` rows."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pd.concat(held, ignore_index=True)
            held = []
    if held:
        yield pd.concat(held, ignore_index=True)


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Put documents into ``shards`` shards of nearly equal bytes; equal texts stay together.

    Takes ``doc_id, text`` (other columns are ignored).  A document's ``size``
    is the UTF-8 length of its text plus 8; a null text counts as an empty one.
    Returns one row per row: ``doc_id, size, text_crc32, shard, slot``, with
    ``slot`` numbering a shard's rows from 0 without gaps.  A group of equal
    texts is never split, even if it outweighs a shard.  Repeated rows count
    each for themselves.
    """
    text = text_or_empty()
    keyed = stage(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.unhex(F.md5(text.cast("binary"))).alias("group"),
        ),
        "text-keys",
    )
    groups = keyed.groupBy("group").agg(F.sum("size").alias("bytes"))

    def within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, totals = TaskContext.get().partitionId(), np.zeros(shards, dtype=np.int64)
        for frame in _blocks(batches, BLOCK):
            sizes = frame["bytes"].to_numpy()
            part = _single(sizes, shards)
            sums = np.bincount(part, weights=sizes, minlength=shards).astype(np.int64)
            home = np.empty(shards, dtype=np.int64)
            home[np.argsort(sums, kind="stable")] = np.argsort(-totals, kind="stable")
            totals[home] += sums
            yield frame.assign(part=home[part], task=task)

    placed = stage(groups.mapInPandas(within, "group binary, bytes long, part int, task int"), "partial-partitions")
    # One number for each task and part.
    sums = placed.groupBy("task", "part").agg(F.sum("bytes").alias("bytes")).toPandas()
    wide = sums.pivot_table(index="task", columns="part", values="bytes", fill_value=0).reindex(columns=range(shards), fill_value=0)
    final = difference(wide.to_numpy(dtype=np.int64))
    names = [(int(task), part, int(final[i, part])) for i, task in enumerate(wide.index) for part in range(shards)]
    table = docs.sparkSession.createDataFrame(names, "task int, part int, shard int")
    homes = placed.join(table, ["task", "part"]).select("group", "shard")
    return number_rows(keyed.join(homes, "group").drop("group"), "shard", "slot")


def number_rows(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... within each ``key``, by per-task counts instead of a sort."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            keys = batch.column(key).to_pandas()
            place = keys.groupby(keys).cumcount() + keys.map(seen.__getitem__)
            seen.update(keys)
            more = [pa.array(np.full(len(keys), task), pa.int32()), pa.array(place, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], names=[*batch.schema.names, "_task", "_place"])

    schema = StructType([*df.schema, StructField("_task", IntegerType()), StructField("_place", LongType())])
    placed = stage(df.mapInArrow(count, schema), "numbered")
    counts = placed.groupBy(key, "_task").agg(F.count("*").alias("_rows"))
    before = running_offsets(counts, [key], ["_task"], "_rows", "_before").drop("_rows")
    return placed.join(before, [key, "_task"]).select(*df.columns, (F.col("_before") + F.col("_place")).alias(name))
