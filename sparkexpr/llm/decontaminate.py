"""Benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders,
other words into lower case.  Windows of template words are joined by hash.  A
document holds a question if it has most of the question's windows close
together and its slots are consistent: each value of the question stands for
one value in that copy of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkexpr.llm.repeats import text_parts, window_hashes, word_hashes
from sparkexpr.llm.staging import stage

#: Units that may follow a number.
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometers kilometres "
    "mg g kg t oz lb lbs gram grams kilogram kilograms ton tons pound pounds ounce ounces ml l liter liters litre litres "
    "gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
    "dollar dollars cent cents euro euros eur usd percent degree degrees mph kmh"
).split()
#: Words that often open a sentence: capitalised, they are still no names.
OPENERS = frozenset(
    "a about after again all also although altogether an and another any are as assuming at because before below between both but by "
    "calculate can compute consider could determine did do does during each either estimate even every explain few finally find first "
    "for from given had has have he her here his how however i if in initially instead is it its just last later let many more most "
    "my next no not now of on once one only or originally other our out over please second she should show similarly since so solve "
    "some sometimes still such suppose than that the their them then there therefore these they third this those though through thus "
    "to today together two under until up using was we were what when where whether which while who whose why with without "
    "would write yesterday yet you your".split()
)
NUMBER, NAME, UNIT = "\x01", "\x02", "\x03"
#: Starts with a plain set of characters, which lets the search skip all others.
SLOT = re.compile(
    r"[0-9A-ZÀ-Þ](?:(?<=[0-9])(?P<digits>[0-9]*(?:[.,:/][0-9]+)*)(?:\s?(?P<unit>[%°€£$]|(?:"
    + "|".join(sorted(UNITS, key=len, reverse=True))
    + r")\b))?|(?<![^\W_].)(?P<name>[^\W\d_A-ZÀ-Þ]+)\b)"
)
WORD = re.compile(r"[^\W_]+|[\x01\x02\x03]")
PLACEHOLDERS = (NUMBER, NAME, UNIT)
PLACEHOLDER_HASHES = word_hashes(pa.array(PLACEHOLDERS))
#: Entries of the window filter that tasks receive; a fixed size, whatever the benchmark's.
FILTER_BITS = 1 << 22


def template(text: str) -> tuple[str, list[str]]:
    """The text in lower case with placeholders, blanks around each, and the values that they replace.

    A name is any capitalised word that does not commonly open sentences,
    wherever it stands, so that a text gives the same template in any
    surroundings.  A unit is a known word or sign right after a number.
    """
    values: list[str] = []

    def replaced(match: re.Match) -> str:
        if match["name"]:
            if match[0].lower() in OPENERS:
                return match[0]
            values.append(match[0].lower())
            return f" {NAME} "
        values.append(match.string[match.start() : match.end("digits")])
        if not match["unit"]:
            return f" {NUMBER} "
        values.append(match["unit"].lower())
        return f" {NUMBER} {UNIT} "

    for placeholder in PLACEHOLDERS:
        text = text.replace(placeholder, " ")
    return SLOT.sub(replaced, text).lower(), values


def template_words(templates: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all ``templates``, and where each template begins and the last one ends.

    Each distinct piece between blanks is taken apart once.
    """
    pieces = pc.utf8_split_whitespace(pa.array(templates, pa.string()))
    coded = pieces.flatten().dictionary_encode()
    found = [[piece] if piece.isalnum() else WORD.findall(piece) for piece in coded.dictionary.to_numpy(zero_copy_only=False)]
    hashes, sizes = word_hashes(pa.array(chain.from_iterable(found), pa.string())), np.array([len(words) for words in found], np.int64)
    piece = coded.indices.to_numpy()
    size, first = sizes[piece], (np.cumsum(sizes) - sizes)[piece]
    starts = np.append(0, np.cumsum(size))
    return hashes[np.repeat(first - starts[:-1], size) + np.arange(starts[-1])], starts[pieces.offsets.to_numpy()]


def _window_rows(id_column: str, words: int, chosen: np.ndarray | None):
    """Rows ``id, text_key, window, place, slots, windows, length`` for windows with at least two ordinary words.

    ``slots`` are the hashed values in the window; ``windows`` and ``length`` count the text's windows and words.
    With ``chosen``, only windows that its bits let through.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches):
            templates, values = zip(*map(template, part.column("text").to_pylist()))
            tokens, starts = template_words(templates)
            if len(tokens) < words:
                continue
            filled = word_hashes(pa.array(chain.from_iterable(values), pa.string())).view(np.int64)
            before = np.append(0, np.cumsum(np.isin(tokens, PLACEHOLDER_HASHES)))
            length = np.diff(starts)
            text = np.repeat(np.arange(len(length)), length)
            at = np.flatnonzero((text[: len(text) - words + 1] == text[words - 1 :]) & (before[words:] - before[:-words] <= words - 2))
            total = np.bincount(text[at], minlength=len(length))
            window = window_hashes(tokens, words).view(np.int64)[at]
            if chosen is not None:
                low = window & (FILTER_BITS - 1)
                passed = chosen[low >> 3] >> (low & 7) & 1 == 1
                at, window = at[passed], window[passed]
            row = text[at]
            slots = pa.array([filled[a:b] for a, b in zip(before[at], before[at + words])], pa.list_(pa.int64()))
            columns = [part.column(c).take(pa.array(row)) for c in (id_column, "text_key")]
            columns += [pa.array(window), pa.array(at - starts[row]), slots, pa.array(total[row]), pa.array(length[row])]
            yield pa.RecordBatch.from_arrays(columns, names=[id_column, "text_key", "window", "place", "slots", "windows", "length"])

    return rows


def _windows(table: DataFrame, id_column: str, words: int, chosen: np.ndarray | None = None) -> DataFrame:
    text = F.col("text").cast("string")
    rows = table.select(F.col(id_column).cast("long").alias(id_column), F.xxhash64(text).alias("text_key"), text.alias("text")).where("text is not null")
    schema = f"{id_column} long, text_key long, window long, place long, slots array<long>, windows long, length long"
    return rows.mapInArrow(_window_rows(id_column, words, chosen), schema)


def consistent_copies(matches: list[dict], windows: int) -> Iterator[tuple[float, bool]]:
    """Share of the question's windows and whether all values are the same, for each copy that ``matches`` may show.

    Windows of one copy lie equally far from their places in the question, up
    to words put in or left out.  So each distance starts a copy of its own,
    and others join it as long as their values agree with it.
    """
    parts: dict[int, tuple[set, dict]] = {}
    torn = set()
    for match in matches:
        shift = match["place"] - match["asked"]
        asked, values = parts.setdefault(shift, (set(), {}))
        asked.add(match["asked"])
        for given, value in zip(match["given"], match["slots"]):
            if values.setdefault(given, value) != value:
                torn.add(shift)
    whole = sorted(((shift, *part) for shift, part in parts.items() if shift not in torn), key=lambda part: (-len(part[1]), part[0]))
    for start, first, given in whole:
        asked, values = set(first), dict(given)
        for _, more, others in sorted(whole, key=lambda part: (-len(part[1] - first), abs(part[0] - start))):
            if not more <= asked and all(values.get(k, v) == v for k, v in others.items()):
                asked |= more
                values |= others
        yield len(asked) / windows, all(k == v for k, v in values.items())


def _copy_rows(similarity: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, share, same = [], [], []
            for number, (matches, windows) in enumerate(zip(batch.column("matches"), batch.column("windows").to_pylist())):
                held = [copy for copy in consistent_copies(matches.as_py(), windows) if copy[0] >= similarity]
                if held:
                    row.append(number)
                    share.append(max(s for s, _ in held))
                    same.append(any(s for _, s in held))
            columns = [batch.column(c).take(pa.array(row, pa.int64())) for c in ("doc_id", "text_key", "item_id")]
            columns += [pa.array(share, pa.float64()), pa.array(same, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "item_id", "share", "same_values"])

    return rows


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Find the questions of ``benchmark (item_id, text)`` in ``docs (doc_id, text)``.

    Returns ``doc_id, text_key`` (hash of the document's text), ``item_id``,
    ``share`` (of the question's windows, found within twice its length; at
    least ``similarity``) and ``same_values`` (false if numbers, names or units
    were changed).  Null texts and questions of fewer than ``words`` words
    match nothing.  Repeated rows count once.
    """
    # Also in lower case, for documents that write no capitals or only capitals.
    text = F.col("text").cast("string")
    questions = benchmark.select("item_id", F.explode(F.array_distinct(F.array(text, F.lower(text)))).alias("text"))
    items = stage(_windows(questions, "item_id", words), "benchmark-windows")
    low = items.select(F.col("window").bitwiseAND(FILTER_BITS - 1).alias("low")).distinct().toPandas()["low"].to_numpy(dtype=np.int64)
    bits = np.zeros(FILTER_BITS, dtype=np.uint8)
    bits[low] = 1
    found = _windows(docs, "doc_id", words, np.packbits(bits, bitorder="little"))

    asked = items.select("item_id", F.col("text_key").alias("item_key"), "window", F.col("place").alias("asked"), F.col("slots").alias("given"), "windows", "length")
    met = found.drop("windows", "length").join(asked, "window")
    # Blocks twice as long as the question, half overlapping: one of them holds any copy of it whole.
    half = F.floor(F.col("place") / F.col("length"))
    met = met.withColumn("block", F.explode(F.array(half, half - 1)))
    groups = met.groupBy("doc_id", "text_key", "item_id", "item_key", "block").agg(
        F.first("windows").alias("windows"), F.collect_set(F.struct("asked", "place", "given", "slots")).alias("matches")
    )
    likely = groups.where(F.size(F.array_distinct("matches.asked")) / F.col("windows") >= similarity)
    held = likely.select("doc_id", "text_key", "item_id", "windows", "matches").mapInArrow(
        _copy_rows(similarity), "doc_id long, text_key long, item_id long, share double, same_values boolean"
    )
    return held.groupBy("doc_id", "text_key", "item_id").agg(F.max("share").alias("share"), F.max("same_values").alias("same_values"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark question; all columns are kept."""
    leaks = benchmark_leaks(docs, benchmark, words, similarity).select(F.col("doc_id").alias("d"), F.col("text_key").alias("k")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64(F.col("text").cast("string")).alias("key"))
    return rows.join(leaks, (F.col("key") == F.col("k")) & F.col("id").eqNullSafe(F.col("d")), "left_anti").select("row.*")
