"""How document filters interact: what each one removes at each place in every order.

A document is reduced to the set of filters that it fails, so a part of the
corpus is described by one count for each of the ``2 ** n`` sets.  From those
follows the removal game: the worth of a coalition of filters is the number of
documents that fail at least one of its members.  Differences between nested
coalitions give what a filter removes after those before it.  The Hart and
Mas-Colell potential of the game, computed from the empty coalition up, gives
the Shapley value: the grand potential minus the potential without the filter.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkexpr.llm.staging import stage, text_or_empty

#: The text filters, in the order of their bits.
FILTERS = "ABCDE"
UPPER = string.ascii_uppercase.encode()
SYMBOLS = b"#$%&*|"


def text_faults(text: bytes) -> int:
    """Bits of the filters that a UTF-8 text fails by itself.

    Bit 0: fewer than 50 words; bit 1: under 65 % of the words are distinct;
    bit 2: over 5 % of the characters are capitals from A to Z; bit 3: it holds
    one of ``#$%&*|``.  Words lie between ASCII white space.
    """
    words = text.split()
    characters = len(text.decode("utf-8", "replace"))
    few = len(words) < 50
    repetitive = 100 * len(set(words)) < 65 * len(words)
    shouting = 100 * (len(text) - len(text.translate(None, UPPER))) > 5 * characters
    symbols = len(text.translate(None, SYMBOLS)) < len(text)
    return few | repetitive << 1 | shouting << 2 | symbols << 3


def document_faults(docs: DataFrame, part: str = "source") -> DataFrame:
    """Which filters each document of ``docs (doc_id, text, <part>)`` fails, as bits of ``faults``.

    Bits 0 to 3 are those of ``text_faults``; bit 4: a row with a smaller
    ``doc_id`` has the same text.  Returns ``doc_id, part, faults``, one row for
    each input row.  A null text is empty, a null part an empty string.  A row
    without an id is nobody's copy.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() for text in batch.column("text")]
            faults = pa.array([text_faults(text) for text in texts], pa.int32())
            digests = pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], faults, digests], names=["doc_id", "part", "faults", "digest"])

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        text_or_empty().cast("binary").alias("text"),
    )
    found = stage(texts.mapInArrow(measure, "doc_id long, part string, faults int, digest binary"), "faults")
    # The firsts are joined by id, so that a text with very many copies never meets in one task.
    firsts = found.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return found.join(firsts, ["doc_id", "digest"], "left").select(
        "doc_id", "part", (F.col("faults") + F.when(copy, 16).otherwise(0)).alias("faults")
    )


def coalition_worth(counts: np.ndarray) -> np.ndarray:
    """Documents that fail any filter of each coalition, from ``counts[..., faults]``; both axes are bit sets."""
    sets = np.arange(counts.shape[-1])
    return counts @ ((sets[:, None] & sets) != 0).astype(np.int64)


def removal_shares(worth: np.ndarray) -> np.ndarray:
    """Shapley value of each filter times ``n!``: its removals summed over all orders.

    The potential ``P(S) = (worth(S) + sum of P(S without i)) / |S|`` is kept
    as the whole number ``|S|! P(S)``.
    """
    filters = worth.shape[-1].bit_length() - 1
    potential = np.zeros_like(worth)
    for members in range(1, worth.shape[-1]):
        smaller = [members ^ (1 << i) for i in range(filters) if members >> i & 1]
        potential[..., members] = math.factorial(len(smaller) - 1) * worth[..., members] + potential[..., smaller].sum(axis=-1)
    everyone = worth.shape[-1] - 1
    without = [everyone ^ (1 << i) for i in range(filters)]
    return potential[..., everyone, None] - filters * potential[..., without]


def removal_audit(faults: DataFrame, filters: str = FILTERS, lost: Sequence[str] = ()) -> DataFrame:
    """Audit every order of ``filters`` on each part of ``faults (part, faults, <lost>)``.

    Bit ``i`` of ``faults`` says that a row fails filter ``i``; each column of
    ``lost`` is a boolean whose rows are counted when they are removed.  Returns
    one row for each part, order of the filters and step in it: ``part,
    filter_order, step, kept`` after the step, ``removed`` in it, ``redundant``
    (fails this filter, but went before), ``unique_fails`` (fails no other
    filter), ``shapley`` (removed by this filter, summed over all orders) and
    the columns of ``lost``.  An empty table gives no rows.
    """
    n = len(filters)
    counted = ["all", *lost]
    orders = np.array(list(itertools.permutations(range(n))))
    after = np.bitwise_or.accumulate(1 << orders, axis=1)
    before = after ^ (1 << orders)
    everyone = (1 << n) - 1
    names = pa.array(["".join(filters[i] for i in order) for order in orders])
    columns = ["kept", "removed", "redundant", "unique_fails", "shapley", *lost]

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                counts = np.zeros((len(counted), everyone + 1), dtype=np.int64)
                for entry in batch.column("counts")[row].as_py():
                    counts[:, entry["faults"]] += [entry[f"n{i}"] for i in range(len(counted))]
                worth = coalition_worth(counts)
                removed = worth[:, after] - worth[:, before]
                total, fails = worth[0], worth[0][1 << orders]
                values = [
                    counts[0].sum() - total[after],
                    removed[0],
                    fails - removed[0],
                    total[everyone] - total[everyone ^ (1 << orders)],
                    removal_shares(total)[orders],
                    *removed[1:],
                ]
                size = orders.size
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([batch.column("part")[row].as_py()] * size, pa.string()),
                        names.take(pa.array(np.repeat(np.arange(len(orders)), n))),
                        pa.array(np.tile(np.arange(1, n + 1), len(orders)), pa.int32()),
                        *(pa.array(v.ravel(), pa.int64()) for v in values),
                    ],
                    names=["part", "filter_order", "step", *columns],
                )

    numbers = [F.count("*").alias("n0"), *(F.count_if(F.col(c)).alias(f"n{i}") for i, c in enumerate(lost, 1))]
    sets = faults.groupBy("part", "faults").agg(*numbers)
    parts = sets.groupBy("part").agg(F.collect_list(F.struct("faults", *(f"n{i}" for i in range(len(counted))))).alias("counts"))
    schema = ", ".join(["part string, filter_order string, step int", *(f"{c} long" for c in columns)])
    return parts.mapInArrow(audit, schema)
