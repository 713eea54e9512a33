import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkexpr.llm import token_store

TEXTS = [None, "", " \n", 'He said "no"!', "It's  12\u00a0o'clock\r\n", "e\u0301 \u0301x ΑΣ İ", "a<|endoftext|>b <|startoftext|>", "x" * 5000, "word " * 3000]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_a_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    for some in (keys, np.arange(5000, dtype=np.uint64) * np.uint64(1 << 20), keys[:1], keys[:0]):
        numbers = token_store.PerfectHash.of(some)(some)
        assert sorted(numbers) == list(range(len(some)))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_come_back_by_key(spark, docs_of, vocabularies, tmp_path, name, monkeypatch):
    monkeypatch.setattr(token_store, "PART_KEYS", 40)
    rng = random.Random(2)
    texts = TEXTS + [" ".join(rng.choices(["the", "Cat's", "HÖHER,", "42", "(x)", "naïve...", "_", "o\u0301!", "Été;:"], k=rng.randint(1, 50))) for _ in range(200)]
    docs = docs_of(texts, first=-3).withColumn("length", F.lit("clash")).repartition(5)
    path, folder = os.path.join(vocabularies, name), f"file://{tmp_path}/store"
    token_store.write_token_store(docs, path, folder)
    full, start = Tokenizer.from_file(path), 0
    got = {r.doc_id: (r.start, list(np.frombuffer(r.ids, "<u4"))) for r in token_store.read_tokens(docs, folder).collect()}
    store = token_store.TokenStore(folder)
    for doc_id, text in enumerate(texts, -3):
        ids = [*full.encode(text or "", add_special_tokens=False).ids, 1]
        assert got.pop(doc_id) == (start, ids)
        assert list(store[doc_id]) == ids
        start += len(ids)
    assert not got
    with pytest.raises(KeyError):
        store[10_000]
    unknown = spark.createDataFrame([(i,) for i in range(9_000, 9_500)], "doc_id long")
    assert token_store.read_tokens(unknown, folder).count() == 0


def test_repeated_ids_null_ids_and_empty_tables(spark, vocabularies, tmp_path):
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    docs = spark.createDataFrame([(None, "a"), (1, "same"), (1, "same"), (2, "b")], "doc_id long, text string")
    token_store.write_token_store(docs, path, f"{tmp_path}/repeats")
    rows = token_store.read_tokens(docs, f"{tmp_path}/repeats").orderBy("doc_id").collect()
    assert [(r.doc_id, r.start) for r in rows] == [(1, 2), (2, 6)]
    token_store.write_token_store(docs.limit(0), path, f"{tmp_path}/none")
    assert token_store.read_tokens(docs, f"{tmp_path}/none").count() == 0
    with pytest.raises(KeyError):
        token_store.TokenStore(f"{tmp_path}/none")[1]
