"""Overlap joins against the naive comparison of all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from sparkexpr.operators.intervals import binned, overlap_join


def random_intervals(rng, n):
    rows = []
    for i in range(n):
        length = int(2 ** rng.uniform(0, 27)) - rng.randint(0, 1)
        start = rng.choice([rng.randint(0, 1 << 27), (rng.randint(0, 40) << rng.choice([13, 17, 21])) - rng.randint(0, 1)])
        rows.append((i, rng.choice(["1", "X"]), max(start, 0), max(start, 0) + length))
    return rows


@pytest.mark.parametrize("broadcast", [True, False])
def test_every_overlapping_pair_once(spark, broadcast):
    rng = random.Random(3)
    left, right = random_intervals(rng, 400), random_intervals(rng, 300)
    a = spark.createDataFrame([*left, (900, "1", None, None), (901, "unknown", 5, 9)], "a int, chrom string, start long, end long")
    b = spark.createDataFrame(right, "b int, r_chrom string, r_start long, r_end long")
    want = sorted((i, j) for i, c, s, e in left for j, d, t, f in right if c == d and s < f and t < e)
    assert sorted((r.a, r.b) for r in overlap_join(a, b, broadcast_right=broadcast).select("a", "b").collect()) == want
    rows = overlap_join(a, b, "left", broadcast_right=broadcast).select("a", "b").collect()
    assert sorted((r.a, r.b) for r in rows if r.b is not None) == want
    alone = {r.a for r in rows if r.b is None}
    assert alone >= {i for i, *_ in left} - {i for i, _ in want} | {900, 901} and len([r for r in rows if r.b is None]) == len(alone)


def test_an_interval_lies_in_few_bins(spark):
    rows = random_intervals(random.Random(4), 2000) + [(-1, "1", 100, 2_000_100), (-2, "1", 5, 1 << 40)]
    df = spark.createDataFrame(rows, "a int, chrom string, start long, end long")
    assert binned(df, "chrom", "start", "end", "_").groupBy("a").count().agg(F.max("count")).first()[0] <= 8
