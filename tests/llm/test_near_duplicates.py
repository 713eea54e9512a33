import random

import numpy as np

from sparkexpr.llm import simhash
from sparkexpr.llm.components import connected_components


def test_codewords_cover_every_single_bit_change():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 300)
    near = simhash.codewords(words)
    for bit in range(23):
        own = simhash.codewords(words ^ (1 << bit))[:, 0]
        assert (near == own[:, None]).any(axis=1).all()


def test_links_equal_brute_force(spark):
    rng = random.Random(2)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for p in list(prints):
        for flips in (1, 2, 3, 3, 4):
            prints.append(p ^ sum(1 << b for b in rng.sample(range(64), flips)))
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    got = {(r.a, r.b) for r in simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "bits long")).collect()}
    want = {(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (2**64 - 1)).count("1") <= 3}
    assert got == want


def test_chain_and_loop_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(50, 50), (60, 61), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {got[i] for i in range(2, 41)} == {1} and got[61] == 60 and 50 not in got


def test_odd_rows(docs_of):
    df = docs_of([None, "", "  \n", "one two", "One  TWO", "one two three four five"])
    rows = {r.doc_id: r for r in simhash.near_duplicates(df).collect()}
    assert [rows[i].fingerprint for i in range(3)] == ["0" * 16] * 3 and rows[2].component_id == 0
    assert rows[4].component_id == 3 and rows[5].component_id == 5
    assert simhash.near_duplicates(df.limit(0)).count() == 0
    kept = simhash.drop_near_duplicates(df.unionByName(df), 3, 3)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 5]


def test_each_group_keeps_a_row_if_an_id_has_several_texts(spark):
    a, b, c = "the old mill by the river", "seven ships left port at dawn", "nobody counts sheep in winter"
    rows = [(2, a), (5, a), (5, b), (5, b), (5, c), (7, b), (8, c)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(2, a), (5, b), (5, c)])


def test_keys_of_all_fingerprints_never_pass_through_the_driver(spark):
    # Of a range Spark knows the size, so it would broadcast this one.
    plan = simhash.fingerprint_links(spark.range(5).toDF("bits"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
