import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkexpr.llm import packing, sharding

TEXTS = [None, "", "Hello  world, it's 12 o'clock!\n\n ", "naïve café – 東京 🙂", "a <|endoftext|> b", "word " * 700, "x" * 3000]


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_every_id_lies_in_one_piece(docs_of, vocabulary):
    texts = TEXTS + [" ".join(random.Random(i).choices(["the", "cat", "Häuser", "42"], k=40 * i)) for i in range(40)]
    full, size = Tokenizer.from_file(vocabulary), 256
    rows = packing.pack_documents(docs_of(texts), vocabulary, size).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, at = [*full.encode(text or "", add_special_tokens=False).ids, 1], 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size


def test_empty_table_packs_to_nothing(docs_of, vocabulary):
    assert packing.pack_documents(docs_of(["a"]).limit(0), vocabulary).count() == 0


def test_differencing_beats_dealing_in_turn():
    sizes = np.random.default_rng(5).pareto(1.5, 500) * 1000 + 8
    parts = np.bincount(sharding._single(sizes.astype(int), 6), weights=sizes.astype(int), minlength=6)
    turn = np.bincount(np.arange(500) % 6, weights=sizes, minlength=6)
    assert np.ptp(parts) < np.ptp(turn) / 10


def test_equal_texts_share_a_shard(docs_of):
    texts = [None, "", "ä", *["same text"] * 30, *(f"text {i}" * (i % 9) for i in range(200))]
    rows = sharding.assign_shards(docs_of(texts), 5).collect()
    homes, slots = defaultdict(set), defaultdict(list)
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 8, zlib.crc32(text))
        homes[text].add(r.shard)
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) and all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(docs_of(texts).limit(0), 5).count() == 0
