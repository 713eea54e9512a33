"""Passages repeated across documents, found with a sparse suffix array.

A full suffix array holds a suffix for each word of the corpus.  This one
keeps suffixes only where the hash of the next ``SEED`` words is the smallest
in some run of neighbouring positions.  The choice depends on content alone,
so copies of a passage of ``MIN_WORDS`` words keep the same positions in it.
Suffixes are sorted and neighbours compared; a match is then extended to the
right and to the left.  In a run of suffixes that share different parts of their
surroundings with each other, partners need not be neighbours; windows of
``MIN_WORDS`` words that no earlier neighbour explains are matched by hash.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkexpr.llm.staging import stage

MIN_WORDS = 50
SEED = 16
#: Bytes of text whose words are hashed at a time; a longer text is taken alone.
PART = 1 << 20
#: Words compared on either side of a seed: enough to reach every 50-word window around it.
REACH = MIN_WORDS - SEED
_MIX = np.uint64(0x9E3779B97F4A7C15)
CONTEXT = "doc_id long, text_key long, at long, seed long, own long, right binary, left binary"
FOUND = [("start", pa.int64()), ("end", pa.int64()), ("first_doc_id", pa.int64()), ("kept", pa.bool_()), ("window", pa.int64())]
SUFFIX = ["doc_id", "text_key", "at", "seed", "own", "right", "left"]


def word_hashes(words: pa.Array) -> np.ndarray:
    """One 64-bit hash for each word; each distinct one is hashed once."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))[coded.indices.to_numpy()]


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the white-space separated words of all ``texts``, and where each text begins and the last one ends."""
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    return word_hashes(words.flatten()), words.offsets.to_numpy().astype(np.int64)


def text_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in smaller batches, of about ``PART`` bytes of text each."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64)
        starts = np.flatnonzero(np.diff(ends // PART, prepend=-1)).tolist()
        for first, end in zip(starts, [*starts[1:], len(ends)]):
            yield batch.slice(first, end - first)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words."""
    with np.errstate(over="ignore"):
        total, factor = np.zeros(len(words) - length + 1, dtype=np.uint64), np.uint64(1)
        for i in range(length):
            factor = np.uint64((int(factor) * int(_MIX)) & (2**64 - 1))
            total += words[i : i + len(total)] * factor
        total ^= total >> np.uint64(32)
        total *= _MIX
    return total ^ (total >> np.uint64(29))


def _running(values: np.ndarray, length: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest value in each run of ``length`` values."""
    width = 1
    while 2 * width <= length:
        values, width = pick(values[:-width], values[width:]), 2 * width
    rest = length - width
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def kept_suffixes(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text numbers and positions of the suffixes to keep and the hashes of their seeds.

    ``words`` are those of several texts, which begin at ``starts``; its last value is their end.
    """
    if len(words) < MIN_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    seeds, run = window_hashes(words, SEED), REACH + 1
    lowest = _running(seeds, run, np.minimum)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    lowest[text[: len(lowest)] != text[MIN_WORDS - 1 :]] = 0  # from one text into the next
    padded = np.concatenate([np.zeros(run - 1, np.uint64), lowest, np.zeros(run - 1, np.uint64)])
    at = np.flatnonzero(_running(padded, run, np.maximum) == seeds)
    return text[at], at - starts[text[at]], seeds[at]


def _suffix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches):
        row, at, seed = kept_suffixes(*text_words(part.column("text")))
        columns = [part.column(c).take(pa.array(row)) for c in ("doc_id", "text_key")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(at), pa.array(seed.view(np.int64))], names=["doc_id", "text_key", "at", "seed"])


def _own_windows(seeds: np.ndarray, lowest: np.ndarray, at: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Bit ``i`` says that the window starting ``i`` words before a suffix has no smaller seed than the suffix's.

    Every window of a text, which goes from ``first`` to ``end``, belongs to one suffix so, and to the same one in all copies.
    """
    starts = at[:, None] - np.arange(REACH + 1)
    inside = (starts >= first[:, None]) & (starts + MIN_WORDS <= end[:, None])
    own = inside & (lowest[np.where(inside, starts, 0)] == seeds[at][:, None])
    return (own.astype(np.int64) << np.arange(REACH + 1)).sum(axis=1)


def _context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each wanted suffix, 32-bit hashes of the words after its seed and, backwards, of those before it; 0 past an end."""
    for part in text_parts(batches):
        words, starts = text_words(part.column("text"))
        seeds = window_hashes(words, SEED)
        lowest = _running(seeds, REACH + 1, np.minimum)
        text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        padded = np.zeros(len(words) + REACH * len(starts), dtype=np.uint32)
        padded[np.arange(len(words)) + REACH * (text + 1)] = (words >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        wanted = part.column("wanted")
        everything = np.unique(np.repeat(starts[:-1], wanted.value_lengths()) + wanted.flatten().to_numpy())
        for begin in range(0, len(everything), 4096):
            at = everything[begin : begin + 4096]
            row = text[at]
            place = (at + REACH * (row + 1))[:, None]
            right, left = padded[place + SEED + np.arange(REACH)], padded[place - 1 - np.arange(REACH)]
            own = _own_windows(seeds, lowest, at, starts[row], starts[row + 1])
            columns = [part.column(c).take(pa.array(row)) for c in ("doc_id", "text_key")]
            columns += [pa.array(at - starts[row]), pa.array(seeds[at].view(np.int64)), pa.array(own), _binary(right), _binary(left)]
            yield pa.RecordBatch.from_arrays(columns, names=SUFFIX)


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row's bytes as one value, without Python objects for them."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _surrounding_windows(seed: np.ndarray, right: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Hashes of the ``MIN_WORDS``-word windows around each suffix; column ``i`` starts ``i`` words before it."""
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(2 * REACH, _MIX))
        after, before = (
            np.concatenate([np.zeros((len(seed), 1), np.uint64), np.cumsum(words.astype(np.uint64) * power, axis=1)], axis=1)
            for words, power in ((right, powers[:REACH]), (left, powers[REACH:]))
        )
        total = seed[:, None] + before + after[:, ::-1]
        total = (total ^ (total >> np.uint64(32))) * _MIX
    return total ^ (total >> np.uint64(29))


def _equal_words(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many leading words the contexts (REACH words each) of ``one`` and ``other`` share."""
    same = (one == other) & (other != 0)
    return np.where(same.all(axis=-1), REACH, same.argmin(axis=-1))


def _place_order(table: pa.Table) -> np.ndarray:
    """Rank of each suffix by document (null first), text and position; equal places have equal ranks."""
    doc = table.column("doc_id")
    columns = [table.column("at").to_numpy(), table.column("text_key").to_numpy(), pc.fill_null(doc, 0).to_numpy(), pc.is_valid(doc).to_numpy()]
    order = np.lexsort(columns)
    rank = np.zeros(len(order), np.int64)
    rank[order[1:]] = np.cumsum(np.any([c[order[1:]] != c[order[:-1]] for c in columns], axis=0))
    return rank


def _neighbour_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each suffix of a sorted partition with the one before it and with the earliest place of its run.

    A run goes on as long as its suffixes share ``MIN_WORDS`` words or more with
    the earliest place (smallest document, text and position) seen in it.  Yields
    a row for either side of each match; ``kept`` is false on the side that
    repeats the other, earlier one.  Rows with null ``start`` are the suffixes
    that have to meet those of other partitions: the first, the last, and the
    earliest places of the first and the last run.  Rows with a ``window`` are the
    suffix's own windows that no such match shows to repeat an earlier place and
    that another suffix may hold too.
    """
    held, opening = None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        # Before the new rows stand the earliest place of the open run and the last suffix.
        before = 0 if held is None else 1
        table = pa.Table.from_batches([batch] if held is None else [*held, batch]).combine_chunks()
        around = np.stack([np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint32).reshape(-1, REACH) for c in ("right", "left")], axis=1)
        seed, at, place = table.column("seed").to_numpy(), table.column("at").to_numpy(), _place_order(table)
        near, alike = _equal_words(around[:-1], around[1:]), seed[1:] == seed[:-1]
        beside = np.flatnonzero(alike & (near.sum(axis=1) + SEED >= MIN_WORDS) & (place[1:] != place[:-1]))
        beside = beside[beside >= before]

        edges, matches, earliest, shared, shown = [] if before else [0], [], 0, None, set()
        places = place.tolist()
        for i, (words, same_seed) in enumerate(zip(map(tuple, near[before:].tolist()), alike[before:].tolist()), before + 1):
            if earliest == i - 1:
                shared = words
            elif same_seed and (shared is None or words != (REACH, REACH)):
                shared = tuple(_equal_words(around[earliest], around[i]).tolist())
            if not same_seed or sum(shared) + SEED < MIN_WORDS:
                edges += [earliest] if opening else []
                earliest, opening, shown = i, False, set()
            elif places[i] != places[earliest]:
                if earliest != i - 1:
                    matches.append((earliest, i, *shared, shared not in shown or places[i] < places[earliest]))
                    shown.add(shared)
                if places[i] < places[earliest]:
                    earliest, shown = i, set()
        yield from _match_rows(table, edges)

        pairs = np.column_stack([beside, beside + 1, near[beside], np.ones(len(beside), np.int64)])
        one, other, further, back, both = np.concatenate([pairs, np.array(matches, np.int64).reshape(-1, 5)]).T
        first, later = np.where(place[one] < place[other], (one, other), (other, one))
        both = np.flatnonzero(both)
        row, partner = np.concatenate([later, first[both]]), np.concatenate([first, first[both]])
        start, end = at[row] - np.append(back, back[both]), at[row] + SEED + np.append(further, further[both])
        yield from _match_rows(table, row, start, end, table.column("doc_id").take(pa.array(partner)), np.arange(len(row)) >= len(later), None)

        own = table.column("own").to_numpy().copy()
        own[: 2 * before] = 0
        np.bitwise_and.at(own, later, ~((2 << back) - (1 << (REACH - further))))
        some = np.flatnonzero(own)
        row, words_before = np.nonzero(own[some, None] >> np.arange(REACH + 1) & 1)
        window = _surrounding_windows(seed[some].view(np.uint64), around[some, 0], around[some, 1])[row, words_before].view(np.int64)
        # All copies of a window have the same seed, so one seen once has no other unless its seed goes on outside the table.
        _, which, count = np.unique(window, return_inverse=True, return_counts=True)
        wanted = (count[which] > 1) | np.isin(seed[some[row]], seed[[0, -1]])
        row, words_before = some[row[wanted]], words_before[wanted]
        yield from _match_rows(table, row, at[row] - words_before, None, None, None, window[wanted])
        held = [_row(table, earliest), _row(table, table.num_rows - 1)]
    if held is not None:
        yield from _match_rows(pa.Table.from_batches(held), [0, 1])


def _row(table: pa.Table, row: int) -> pa.RecordBatch:
    return table.take(pa.array([row])).combine_chunks().to_batches()[0]


def _match_rows(table: pa.Table, rows: list | np.ndarray, *found: np.ndarray | pa.ChunkedArray | None) -> list[pa.RecordBatch]:
    """Documents of the ``rows`` of ``table`` with the columns ``found`` (None: nulls), or whole suffixes with nulls there."""
    out = table.select(SUFFIX[:2] if found else SUFFIX).take(pa.array(rows, pa.int64())).combine_chunks()
    for name in SUFFIX[2:] if found else ():
        out = out.append_column(name, pa.nulls(len(rows), table.schema.field(name).type))
    for (name, kind), column in zip(FOUND, found or [None] * len(FOUND)):
        if column is None:
            column = pa.nulls(len(rows), kind)
        out = out.append_column(name, column if isinstance(column, pa.ChunkedArray) else pa.array(column, kind))
    return out.combine_chunks().to_batches()


SPAN = ["doc_id", "text_key", "start", "end", "first_doc_id", "kept"]


def repeat_spans(docs: DataFrame) -> DataFrame:
    """Word spans of ``docs (doc_id, text)`` that also occur elsewhere.

    Returns ``doc_id, text_key`` (hash of the text), ``start, end`` (words),
    ``first_doc_id`` (the smaller document of the two that share the span) and
    ``kept``, false where the other one holds the whole span earlier.  A span
    can have rows of both kinds.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    suffixes = stage(texts.mapInArrow(_suffix_rows, "doc_id long, text_key long, at long, seed long"), "suffixes")
    # Written first: a join of two plain exchanges can split a seed that very many documents share.
    shared = stage(suffixes.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed"), "shared-seeds")
    wanted = suffixes.hint("merge").join(shared, "seed").groupBy("doc_id", "text_key").agg(F.collect_list("at").alias("wanted"))
    wanted = wanted.select(F.col("doc_id").alias("d"), F.col("text_key").alias("k"), "wanted")
    chosen = texts.join(wanted, (F.col("text_key") == F.col("k")) & F.col("doc_id").eqNullSafe(F.col("d")))
    contexts = stage(chosen.select("doc_id", "text_key", "text", "wanted").mapInArrow(_context_rows, CONTEXT), "suffix-contexts")

    order = ["seed", "right", "left", "doc_id", "text_key", "at"]
    schema = f"{CONTEXT}, start long, end long, first_doc_id long, kept boolean, window long"
    compared = stage(contexts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbour_matches, schema), "neighbours")
    # At most four suffixes for each partition: they meet their neighbours here.
    borders = compared.where("start is null").select(*SUFFIX).repartition(1).sortWithinPartitions(*order)
    across = borders.mapInArrow(_neighbour_matches, schema)
    neighbours = compared.select(*SPAN).unionByName(across.select(*SPAN)).where("end is not null").distinct()
    return stage(neighbours.unionByName(_window_spans(compared.where("window is not null"))), "matches")


def _window_spans(windows: DataFrame) -> DataFrame:
    """Spans of those ``windows`` that stand in more than one place.

    The earliest place of a window is always among them, as nothing earlier explains it.
    """
    place = F.xxhash64("doc_id", "text_key", "start")
    ends = windows.groupBy("window").agg(F.min(place).alias("one"), F.max(place).alias("other"))
    repeated = stage(ends.where("one <> other").select("window"), "repeated-windows")
    found = stage(windows.select("doc_id", "text_key", "start", "window").hint("merge").join(repeated, "window").distinct(), "window-places")
    place = F.struct("doc_id", "text_key", "start")
    # Written first, so that a join can split a window that very many documents hold.
    firsts = stage(found.groupBy("window").agg(F.min(place).alias("first")), "first-places")
    return found.hint("merge").join(firsts, "window").select(
        "doc_id", "text_key", "start", (F.col("start") + MIN_WORDS).alias("end"), F.col("first.doc_id").alias("first_doc_id"),
        place.eqNullSafe(F.col("first")).alias("kept"),
    )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least ``MIN_WORDS`` words that occur more than once in ``docs (doc_id, text)``.

    Returns one row per passage and document: ``doc_id``, ``start_word`` and
    ``end_word`` (exclusive), ``words``, ``first_doc_id`` (a smallest document
    that shares part of it) and ``kept`` (false if any part of it repeats an
    earlier document).  Overlapping passages are joined.  Words are compared as
    written; white space between them is not.  A repeated row with the same
    ``doc_id`` and text is one document; null texts have no passages.
    """
    per_text = Window.partitionBy("doc_id", "text_key").orderBy("start", "end")
    earlier = F.max("end").over(per_text.rowsBetween(Window.unboundedPreceding, -1))
    spans = repeat_spans(docs).groupBy("doc_id", "text_key", "start", "end").agg(F.min("first_doc_id").alias("first_doc_id"), F.min("kept").alias("kept"))
    joined = spans.withColumn("opens", F.when(earlier >= F.col("start"), 0).otherwise(1))
    numbered = joined.withColumn("passage", F.sum("opens").over(per_text.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        numbered.groupBy("doc_id", "text_key", "passage")
        .agg(
            F.min("start").alias("start_word"),
            F.max("end").alias("end_word"),
            F.min("first_doc_id").alias("first_doc_id"),
            F.min("kept").alias("kept"),
        )
        .select("doc_id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("words"), "first_doc_id", "kept")
    )


def cut_words(text: str, removed: list) -> str:
    """``text`` without the words in ``removed`` spans."""
    words = [m.span() for m in re.finditer(r"\S+", text)]
    gone = np.zeros(len(words) + 1, dtype=bool)
    for start, end in removed:
        gone[start:end] = True
    turns = np.flatnonzero(np.diff(gone, prepend=False))
    out, at = [], 0
    for start, end in zip(turns[::2], turns[1::2]):
        out.append(text[at : words[start][0]])
        at = words[end - 1][1]
    return "".join([*out, text[at:]])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without later occurrences of repeated passages.

    Only words that an earlier place (smaller ``doc_id``, or further up in the
    same text) holds in the same passage are cut.  The earliest place of each
    word stays, so nothing is lost from all documents.  Documents without repeats are
    untouched; one left without words is dropped.  All columns are kept.
    """

    @F.pandas_udf("string")
    def cut(text: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([cut_words(t, [(x["start"], x["end"]) for x in r]) for t, r in zip(text, removed)], dtype=object)

    spans = repeat_spans(docs).where(~F.col("kept")).groupBy(F.col("doc_id").alias("d"), F.col("text_key").alias("k"))
    spans = spans.agg(F.collect_set(F.struct("start", "end")).alias("removed"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64(F.col("text").cast("string")).alias("key"))
    joined = rows.join(spans, (F.col("key") == F.col("k")) & F.col("id").eqNullSafe(F.col("d")), "left")
    whole = joined.where("removed is null").select("row.*")
    shorter = joined.where("removed is not null").select("row", cut("row.text", "removed").alias("left"))
    shorter = shorter.where(F.col("left").rlike(r"\S")).select(F.col("row").withField("text", F.col("left")).alias("row")).select("row.*")
    return whole.unionByName(shorter)
