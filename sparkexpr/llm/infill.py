"""Fill-in-the-middle training texts: documents cut in three and put in another order.

A text is cut between units (a run of ASCII letters, or any other character).
The cuts are found without decoding it: its UTF-8 bytes are viewed as 64-bit
words, the bytes that end a unit are marked by arithmetic on all eight bytes of
a word at once, and a running count of marks leads to the word that holds the
wanted one, in which the mark is then selected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkexpr.llm.staging import text_or_empty

MARKS = ("<P>", "<S>", "<M>")
#: Bytes of text handled together; a longer text is handled alone.
RUN_BYTES = 4 << 20

TOP = np.uint64(0x8080808080808080)


def _each(byte: int) -> np.uint64:
    return np.uint64(byte * 0x0101010101010101)


def _following(marks: np.ndarray) -> np.ndarray:
    """For each byte, the mark of the next one (none after the last)."""
    after = marks >> np.uint64(8)
    after[:-1] |= marks[1:] << np.uint64(56)
    return after


class MarkedBytes:
    """Marked bytes of a buffer: how many lie before a place, and where the k-th one is."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.until = np.cumsum(np.bitwise_count(marks), dtype=np.int64)

    def rank(self, places: np.ndarray) -> np.ndarray:
        """Number of marks before each byte place."""
        word, shift = places >> 3, (places & 7).astype(np.uint64) << np.uint64(3)
        below = self.marks[word] & ((np.uint64(1) << shift) - np.uint64(1))
        return np.where(word > 0, self.until[word - 1], 0) + np.bitwise_count(below)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Byte place of the marks with these ranks, counted from 0."""
        word = np.minimum(np.searchsorted(self.until, ranks, side="right"), len(self.marks) - 1)
        left = ranks - np.where(word > 0, self.until[word - 1], 0)
        marks = self.marks[word]
        for step in range(7):
            marks = np.where(left > step, marks & (marks - np.uint64(1)), marks)
        lowest = np.bitwise_count((marks & (~marks + np.uint64(1))) - np.uint64(1))
        return (word << 3) + (lowest >> 3)


def mark_units(data: np.ndarray, ends: np.ndarray) -> tuple[MarkedBytes, MarkedBytes]:
    """Bytes of ``data`` that end a unit and bytes that start a character.

    ``data`` holds texts one after the other, padded to whole words with at
    least one byte to spare; ``ends`` are the places after each text.
    """
    words = data.view("<u8")
    low = (words | _each(0x20)) & _each(0x7F)
    letter = (low + _each(0x1F)) & ~(low + _each(0x05)) & ~words & TOP
    inside = words & ~(words << np.uint64(1)) & TOP
    unit_ends = TOP & ~_following(inside) & ~(letter & _following(letter))
    unit_ends.view(np.uint8)[ends[ends > 0] - 1] = 0x80  # the next text cannot prolong a unit
    return MarkedBytes(unit_ends), MarkedBytes(TOP & ~inside)


def _runs(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``RUN_BYTES`` of text, or of one row."""
    row = 0
    while row < len(offsets) - 1:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + RUN_BYTES, side="right")) - 1)
        yield row, stop
        row = stop


def _draw(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2 ** 32 that depend on the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Turn ``docs (doc_id, text)`` into fill-in-the-middle texts.

    Each text is cut at two places drawn from its id, and written as
    ``<P>prefix<S>suffix<M>middle`` (form ``psm``) or, for
    ``suffix_first_percent`` of them, ``<S>suffix<P>prefix<M>middle`` (``spm``).
    ``plain_percent`` of the texts stay as they are (``plain``), and so do empty
    and null ones and any that holds a marker itself.

    Returns ``doc_id, n`` (units of the text), ``form, prefix_chars,
    middle_chars`` (null for plain ones) and ``output``.  Texts of any length are
    handled whole; repeated rows give equal rows, rows without an id are cut as
    if it were empty, and other columns are ignored.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            for first, stop in _runs(offsets):
                yield _rearranged(batch.slice(first, stop - first), texts.buffers()[2], offsets[first : stop + 1])

    first, second, third, fourth = _draw(F.col("doc_id"), seed)
    text = text_or_empty()
    plain = (text == "") | (third % 100 >= 100 - plain_percent)
    for mark in MARKS:
        plain = plain | text.contains(mark)
    form = F.when(plain, "plain").when(fourth % 100 < suffix_first_percent, "spm").otherwise("psm")
    drawn = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), form.alias("form"), first.alias("first"), second.alias("second"), text.alias("text")
    )
    return drawn.mapInArrow(rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def _rearranged(batch: pa.RecordBatch, buffer: pa.Buffer | None, offsets: np.ndarray) -> pa.RecordBatch:
    start, size = int(offsets[0]), int(offsets[-1] - offsets[0])
    data = np.zeros(((size >> 3) + 1) << 3, np.uint8)
    if size:
        data[:size] = np.frombuffer(buffer, np.uint8, size, start)
    begins, ends = offsets[:-1] - start, offsets[1:] - start
    units, characters = mark_units(data, ends)
    before = units.rank(begins)
    n = units.rank(ends) - before
    cuts = np.sort(np.stack([batch.column(c).to_numpy() % (n + 1) for c in ("first", "second")]), axis=0)
    # A cut after no unit lies at the start of the text, any other one after the last byte of its unit.
    places = np.where(cuts > 0, units.select(np.maximum(before + cuts - 1, 0)) + 1, begins)
    counts = np.diff(characters.rank(np.vstack([begins, places])), axis=0)
    forms = batch.column("form").to_pylist()
    raw, outputs = data.tobytes(), []
    for form, begin, left, right, end in zip(forms, begins.tolist(), *places.tolist(), ends.tolist()):
        prefix, middle, suffix = raw[begin:left], raw[left:right], raw[right:end]
        if form == "plain":
            outputs.append(raw[begin:end])
        elif form == "psm":
            outputs.append(b"<P>%b<S>%b<M>%b" % (prefix, suffix, middle))
        else:
            outputs.append(b"<S>%b<P>%b<M>%b" % (suffix, prefix, middle))
    plain = np.array([form == "plain" for form in forms], dtype=bool)
    return pa.RecordBatch.from_arrays(
        [
            batch.column("doc_id"),
            pa.array(n, pa.int64()),
            batch.column("form"),
            *(pa.array(c, pa.int64(), mask=plain) for c in counts),
            pa.array(outputs, pa.binary()).cast(pa.string()),
        ],
        names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
    )


def restored_text(output: Column, form: Column) -> Column:
    """The original text, from an output of ``fill_in_middle`` and its form."""
    parts = F.split(output, "<[PSM]>", -1)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )
