"""Token ids in raw binary shards, with keyed access by a minimal perfect hash.

A store is a folder:

* ``ids/``: shards, each the little-endian unsigned ids of its documents one after
  the other, without header or padding, so that a trainer can map them into
  memory.  An id takes two bytes if the whole vocabulary fits, else four.
  Documents lie in ascending order of their id, across shards too.
* ``shards/``: Parquet, one row per shard: ``shard, file, first`` (ids in all
  shards before it), ``width`` (bytes of an id).
* ``index/``: Parquet, one row per part of the index.

The index stores no keys.  A key's hash names its part; there, a perfect hash
gives each key its own slot, which holds a 32-bit fingerprint, the shard, and
the document's place and length in it.  A key that is not in the store is told by
its fingerprint, but for one in four thousand million.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sparkexpr.llm.staging import running_offsets, stage, text_or_empty

#: Keys in a part of the index, on average; a part is built and searched in one task.
PART_KEYS = 250_000
#: Bits per key in each level of the perfect hash.
ROOM = 2
#: Bytes of ids returned together; a longer document is returned alone.
RUN_BYTES = 8 << 20

#: A word of letters with marks after it, none of which a tokenizer would normalize but for their case.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(folder if re.match(r"\w+:/", folder) else os.path.abspath(folder))


class WordEncoder:
    """Texts to ids, remembering the ids of words.

    If a vocabulary drops white space, words never share a token, and a word is
    encoded only when it is new.  With other vocabularies, texts are encoded as
    they stand.
    """

    def __init__(self, path: str, end_id: int, remembered: int = 500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer, self.remembered, self.known = Tokenizer.from_file(path), remembered, {}
        largest = max(end_id, self.tokenizer.get_vocab_size() - 1)
        self.kind = np.dtype("<u2" if largest < 1 << 16 else "<u4")
        self.end = np.array([end_id], self.kind).tobytes()
        apart, alone, other = self._encode([" a  b\n\t\r", "a", "b"])
        self.by_word = apart == alone + other
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {i: as_bytes.pre_tokenize_str(chr(i))[0][0] for i in range(33, 256)}
        self.merge = self.tokenizer.model.tokenize
        probe = ["Straße,", "GARÇON!?", "x", "({", "ÀÿØ;"]
        self.merges_directly = self.by_word and [self._merged(*PLAIN_WORD.fullmatch(w).groups()) for w in probe] == self._encode(probe)

    def _encode(self, texts: list[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self.kind.char, e.ids).tobytes() for e in encodings]

    def _merged(self, *parts: str) -> bytes:
        """Ids of lower-cased parts of a word, straight from the vocabulary's merges."""
        tokens = (self.merge(part.lower().translate(self.letters)) for part in parts if part)
        return array(self.kind.char, [t.id for part in tokens for t in part]).tobytes()

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of different words; plain ones skip the tokenizer's normalizing if that gives the same."""
        found, others = {}, []
        for word in words:
            if word not in self.known:
                plain = self.merges_directly and PLAIN_WORD.fullmatch(word)
                if plain:
                    found[word] = self._merged(*plain.groups())
                else:
                    others.append(word)
        found.update(zip(others, self._encode(others)))
        ids = [found[w] if w in found else self.known[w] for w in words]
        if len(self.known) + len(found) > self.remembered:
            self.known = {}
        self.known.update((w, i) for w, i in found.items() if len(w) <= 64)
        return ids

    def __call__(self, texts: pa.Array) -> tuple[memoryview, np.ndarray]:
        """Ids of all texts, each with the end id, in one buffer, and the number of ids of each."""
        if not self.by_word:
            ids = [i + self.end for i in self._encode(texts.to_pylist())]
            return memoryview(b"".join(ids)), np.array([len(i) for i in ids], np.int64) // self.kind.itemsize
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids = pa.array([*self._words(words.dictionary.to_pylist()), self.end], pa.large_binary())
        after = np.cumsum(pc.list_value_length(split).to_numpy())
        order = np.insert(words.indices.to_numpy(), after, len(ids) - 1)
        placed = ids.take(pa.array(order))
        bounds = np.frombuffer(placed.buffers()[1], np.int64)[np.concatenate([[0], after + np.arange(1, len(after) + 1)])]
        return memoryview(placed.buffers()[2]), np.diff(bounds) // self.kind.itemsize


@functools.lru_cache(maxsize=1)
def _encoder(path: str, end_id: int) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that its words stay known."""
    return WordEncoder(path, end_id)


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """A different even spread of 64-bit keys for each level (the finalizer of splitmix64)."""
    x = keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers ``n`` different keys from 0 to ``n - 1`` without storing them.

    Level by level, every key that is alone at its place of a bit array is
    settled there, and the others go on to the next level.  A key's number is
    the count of settled places before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        words = np.concatenate([*levels, np.zeros(1, np.uint64)])
        self.until = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            words = ROOM * len(keys) // 64 + 1
            places = _mixed(keys, len(levels)) % np.uint64(64 * words)
            alone = np.bincount(places.astype(np.int64), minlength=64 * words) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[places]]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the keys; of others some number, or -1."""
        numbers, open_rows, first = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, words in enumerate(self.levels):
            places = _mixed(keys[open_rows], level) % np.uint64(64 * len(words))
            word, bit = (places >> np.uint64(6)).astype(np.int64), np.uint64(1) << (places & np.uint64(63))
            here = (words[word] & bit) != 0
            below = np.bitwise_count(words[word] & (bit - np.uint64(1)))
            numbers[open_rows[here]] = (self.until[first + word] + below)[here]
            open_rows, first = open_rows[~here], first + len(words)
        return numbers


class IndexPart:
    """One part of the index: a slot with fingerprint, shard, place and length for each key."""

    FIELDS = {"fingerprint": "<u4", "shard": "<i4", "place": "<i8", "length": "<i8"}
    SCHEMA = "part long, levels array<binary>, " + ", ".join(f"{name} binary" for name in FIELDS)

    def __init__(self, row: dict):
        self.hash = PerfectHash([np.frombuffer(level, "<u8") for level in row["levels"]])
        self.slots = {name: np.frombuffer(row[name], kind) for name, kind in self.FIELDS.items()}

    @staticmethod
    def fingerprints(keys: np.ndarray) -> np.ndarray:
        return (_mixed(keys, -2) >> np.uint64(32)).astype("<u4")

    @classmethod
    def built(cls, part: int, rows: pd.DataFrame) -> dict:
        """The part for ``rows (doc_id, shard, place, length)``, one for each key."""
        keys = rows["doc_id"].to_numpy(np.int64).view(np.uint64)
        numbering = PerfectHash.of(keys)
        order = np.argsort(numbering(keys))
        slots = {"fingerprint": cls.fingerprints(keys), **{name: rows[name].to_numpy() for name in ("shard", "place", "length")}}
        packed = {name: slots[name][order].astype(kind).tobytes() for name, kind in cls.FIELDS.items()}
        return {"part": part, "levels": [level.tobytes() for level in numbering.levels], **packed}

    def find(self, ids: np.ndarray) -> pd.DataFrame:
        """``doc_id, shard, place, length`` of those ids that are in the store."""
        keys = ids.astype(np.int64).view(np.uint64)
        numbers = self.hash(keys)
        known = numbers >= 0
        known[known] = self.slots["fingerprint"][numbers[known]] == self.fingerprints(keys[known])
        return pd.DataFrame({"doc_id": ids[known], **{n: self.slots[n][numbers[known]] for n in ("shard", "place", "length")}})


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(parts))


def write_token_store(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 1) -> None:
    """Encode ``docs (doc_id, text)`` and write a store to the new folder ``folder``.

    ``folder`` is a path or URI that the driver and all executors can reach.  The
    end id follows every document; a null text is empty.  Several rows with one
    id are all written, and its key leads to the first of them in order of text;
    rows without an id come first and have no key.  Other columns are ignored.

    Every task writes a file of its own name, and only files of finished tasks
    enter the tables, so a task can be lost and run again.
    """

    names = ["doc_id", "shard", "file", "width", "place", "length"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, place = _encoder(tokenizer_path, end_id), TaskContext.get().partitionId(), 0
        files, root = _file_system(folder)
        name = f"shard-{shard:06d}-{uuid.uuid4().hex[:8]}.bin"
        files.create_dir(f"{root}/ids")
        with files.open_output_stream(f"{root}/ids/{name}") as out:
            for batch in batches:
                ids, length = encode(batch.column("text"))
                out.write(ids)
                places = place + np.cumsum(length) - length
                place += int(length.sum())
                same = [np.full(len(length), shard), [name] * len(length), np.full(len(length), encode.kind.itemsize)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (*same, places, length))], names=names)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    # The text's hash lets rows with one id spread over several shards.
    order = ["doc_id", F.xxhash64("text"), "text"]
    ordered = texts.repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    placed = stage(ordered.mapInArrow(write, "doc_id long, shard long, file string, width long, place long, length long"), "token-places")

    shards = placed.groupBy("shard", "file", "width").agg(F.sum("length").alias("ids"))
    running_offsets(shards, [], ["shard"], "ids", "first").select("shard", "file", "first", "width").coalesce(1).write.parquet(f"{folder}/shards")

    keyed = placed.where("doc_id is not null").groupBy("doc_id").agg(F.min(F.struct("shard", "place", "length")).alias("at"))
    keyed = keyed.select("doc_id", "at.*")
    parts = placed.count() // PART_KEYS + 1

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([IndexPart.built(rows["part"].iloc[0], rows)])

    keyed.withColumn("part", _part(parts)).groupBy("part").applyInPandas(build, IndexPart.SCHEMA).withColumn(
        "parts", F.lit(parts)
    ).write.parquet(f"{folder}/index")


def read_tokens(keys: DataFrame, folder: str) -> DataFrame:
    """Ids of the documents in ``keys (doc_id)``, by the index of the store in ``folder``.

    Returns ``doc_id, start`` (ids in the store before the document) and ``ids``
    (its little-endian unsigned 32-bit ids as binary), one row for each
    different id that is in the store.
    """
    spark = keys.sparkSession
    index, shards = spark.read.parquet(f"{folder}/index"), spark.read.parquet(f"{folder}/shards")
    first = index.select("parts").first()
    parts = first["parts"] if first else 1

    def find(asked: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        if part.empty or asked.empty:
            return pd.DataFrame({"doc_id": [], "shard": [], "place": [], "length": []}, dtype="int64")
        return IndexPart(part.iloc[0]).find(asked["doc_id"].to_numpy())

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        name, file = None, None
        for batch in batches:
            rows, size = [], 0
            for doc_id, start, file_name, width, place, length in zip(*(c.to_pylist() for c in batch.columns)):
                if file_name != name:
                    name, file = file_name, files.open_input_file(f"{root}/ids/{file_name}")
                ids = np.frombuffer(file.read_at(width * length, width * place), f"<u{width}")
                rows.append((doc_id, start, ids.astype("<u4").tobytes()))
                size += 4 * length
                if size >= RUN_BYTES:
                    yield _token_rows(rows)
                    rows, size = [], 0
            yield _token_rows(rows)

    wanted = keys.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct()
    wanted = wanted.withColumn("part", _part(parts))
    places = wanted.groupBy("part").cogroup(index.groupBy("part")).applyInPandas(find, "doc_id long, shard long, place long, length long")
    located = places.join(shards, "shard").select("doc_id", (F.col("first") + F.col("place")).alias("start"), "file", "width", "place", "length")
    by_file = located.repartition("file").sortWithinPartitions("file", "place")
    return by_file.mapInArrow(fetch, "doc_id long, start long, ids binary")


def _token_rows(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    ids, starts, payloads = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(payloads, pa.binary())], names=["doc_id", "start", "ids"]
    )


class TokenStore:
    """Keyed access to a store without Spark, as a trainer's data loader needs it."""

    def __init__(self, folder: str):
        self.files, self.root = _file_system(folder)
        self.shards = {row["shard"]: (row["file"], row["width"]) for row in pq.read_table(f"{self.root}/shards", filesystem=self.files).to_pylist()}
        counts = pq.read_table(f"{self.root}/index", columns=["parts"], filesystem=self.files)
        self.parts = counts["parts"][0].as_py() if counts.num_rows else 0
        self.read: dict[int, IndexPart] = {}

    def __getitem__(self, doc_id: int) -> np.ndarray:
        """Token ids of a document; raises KeyError if the store does not hold it."""
        if not self.parts:
            raise KeyError(doc_id)
        part = np.uint64(xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)).astype(np.int64) % self.parts
        if part not in self.read:
            rows = pq.read_table(f"{self.root}/index", filters=[("part", "=", part)], filesystem=self.files).to_pylist()
            self.read[part] = IndexPart(rows[0]) if rows else None
        found = self.read[part].find(np.array([doc_id])) if self.read[part] else ()
        if not len(found):
            raise KeyError(doc_id)
        _, shard, place, length = found.iloc[0]
        name, width = self.shards[shard]
        with self.files.open_input_file(f"{self.root}/ids/{name}") as file:
            return np.frombuffer(file.read_at(width * int(length), width * int(place)), f"<u{width}")
