"""Complete-linkage hierarchical clustering of gene rows (Euclidean distance).

Exact agglomeration by rounds of reciprocal nearest neighbours: complete
linkage is reducible, so merging every pair of clusters that are each
other's nearest in the same round yields the same hierarchy as merging one
pair at a time.  Each round is one Spark job: the clusters that merged, or whose
nearest cluster did, are spread over tasks, and a task computes their
complete-linkage distance to every other cluster from the broadcast value matrix
in NumPy, emitting only the nearest cluster per cluster.  No pairwise distance table is ever materialized; the
driver keeps only the cluster label of each gene between rounds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_CELLS = 50_000_000  # genes x samples held in the broadcast value matrix
BLOCK_CELLS = 4_000_000  # distances that a task holds at a time
FINISH_CLUSTERS = 256  # below this many clusters, one job returns their distance rows


def _sorted_by_cluster(vectors: np.ndarray, labels: np.ndarray, ids: np.ndarray):
    """Rows in cluster order, where each cluster starts, the cluster labels and the positions of ``ids`` among them."""
    order = np.argsort(labels, kind="stable")
    cluster_ids, starts = np.unique(labels[order], return_index=True)
    return vectors[order], starts, cluster_ids, np.searchsorted(cluster_ids, ids)


def _farthest(xs: np.ndarray, starts: np.ndarray, picked: np.ndarray) -> np.ndarray:
    """Largest distance from any member of each ``picked`` cluster to each cluster, a bounded block of members at a time."""
    sizes = np.diff(np.r_[starts, len(xs)])
    members = np.concatenate([np.arange(starts[c], starts[c] + sizes[c]) for c in picked])
    owners = np.repeat(np.arange(len(picked)), sizes[picked])
    sq = (xs * xs).sum(axis=1)
    far = np.zeros((len(picked), len(starts)))
    rows = max(1, BLOCK_CELLS // len(xs))
    for at in range(0, len(members), rows):
        mem, own = members[at : at + rows], owners[at : at + rows]
        d2 = xs[mem] @ xs.T
        d2 *= -2.0
        d2 += sq[mem, None]
        d2 += sq
        held, first = np.unique(own, return_index=True)
        if len(held) < len(own):
            d2 = np.maximum.reduceat(d2, first, axis=0)
        if len(starts) < len(xs):
            d2 = np.maximum.reduceat(d2, starts, axis=1)
        far[held] = np.maximum(far[held], d2)
    return np.sqrt(far)


def _nearest(vectors: np.ndarray, labels: np.ndarray, ids: np.ndarray):
    """The nearest other cluster of each of ``ids`` and its distance."""
    xs, starts, cluster_ids, picked = _sorted_by_cluster(vectors, labels, ids)
    out_b, out_d = [], []
    rows = max(1, BLOCK_CELLS // len(starts))
    for at in range(0, len(picked), rows):
        own = picked[at : at + rows]
        far = _farthest(xs, starts, own)
        far[np.arange(len(own)), own] = np.inf
        near = far.argmin(axis=1)
        out_b += cluster_ids[near].tolist()
        out_d += far[np.arange(len(own)), near].tolist()
    return out_b, out_d


def _cluster_rows(vectors: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> np.ndarray:
    xs, starts, _, picked = _sorted_by_cluster(vectors, labels, ids)
    return _farthest(xs, starts, picked)


def _finish(dist: np.ndarray, ids: list[int], sizes: dict, merges: list, leaves: dict | None = None) -> None:
    """Agglomerate a small cluster-distance matrix with the complete-linkage (max) update."""
    d = dist.copy()
    np.fill_diagonal(d, np.inf)
    alive = list(range(len(ids)))
    size = [sizes[i] for i in ids]
    while len(alive) > 1:
        sub = d[np.ix_(alive, alive)]
        flat = int(np.argmin(sub))
        i, j = alive[flat // len(alive)], alive[flat % len(alive)]
        h = float(d[i, j])
        d[i, :] = np.maximum(d[i, :], d[j, :])
        d[:, i] = d[i, :]
        d[i, i] = np.inf
        size[i] += size[j]
        alive.remove(j)
        merges.append((h, size[i]))
        if leaves is not None:
            leaves[ids[i]] = leaves[ids[i]] + leaves.pop(ids[j])


def cluster_genes(spark: SparkSession, vectors: DataFrame, key: str = "gene_id", col: str = "vec", max_cells: int = MAX_CELLS) -> DataFrame:
    """Merge steps of complete-linkage clustering: ``step, height, size`` (see :func:`cluster_with_order`)."""
    return cluster_with_order(spark, vectors, key, col, max_cells)[0]


def cluster_with_order(spark: SparkSession, vectors: DataFrame, key: str = "gene_id", col: str = "vec", max_cells: int = MAX_CELLS):
    """Complete-linkage merges (``step, height, size``) and the leaf order (``<key>, row_order``).

    ``vectors`` has one row per gene with a fixed-length ``array<double>``.
    Steps are numbered 1..n-1 by ascending height (then size); ``size`` is the
    number of genes in the merged cluster.  Raises if the value matrix
    exceeds ``max_cells`` rather than clustering a subset.
    """
    schema = "step int, height double, size int"
    order_schema = f"{key} string, row_order int"
    n = vectors.count()
    if n < 2:
        keys = [r[key] for r in vectors.select(key).collect()]
        return spark.createDataFrame([], schema), spark.createDataFrame([(k, i + 1) for i, k in enumerate(keys)], order_schema)
    first = vectors.select(F.size(col).alias("m")).first()["m"]
    if n * max(first, 1) > max_cells:
        raise ValueError(f"{n} genes x {first} values exceed the clustering limit of {max_cells} cells")
    rows = vectors.orderBy(key).select(key, col).collect()
    keys = [r[key] for r in rows]
    x = np.array([r[col] for r in rows], dtype=float)
    leaves = {i: [i] for i in range(n)}
    bx = spark.sparkContext.broadcast(x)
    labels = np.arange(n)
    sizes = {i: 1 for i in range(n)}
    merges = []

    def spread(ids):
        """One row per cluster, over as many tasks as their members keep busy."""
        slices = min(spark.sparkContext.defaultParallelism, sum(sizes[a] for a in ids) // 256, len(ids))
        return spark.sparkContext.parallelize([(int(a),) for a in ids], max(1, slices)).toDF("a long")

    nearest, unknown = {}, sorted(sizes)
    while len(sizes) > FINISH_CLUSTERS:
        blabels = spark.sparkContext.broadcast(labels)

        def task(batches, bx=bx, blabels=blabels):
            for pdf in batches:
                ids = pdf["a"].to_numpy()
                b, d = _nearest(bx.value, blabels.value, ids)
                yield pd.DataFrame({"a": ids, "b": np.array(b, dtype=np.int64), "d": d})

        nearest |= {r["a"]: (r["b"], r["d"]) for r in spread(unknown).mapInPandas(task, "a long, b long, d double").collect()}
        pairs = [(a, b, d) for a, (b, d) in nearest.items() if a < b and nearest[b][0] == a]
        if not pairs:
            a, (b, d) = min(nearest.items(), key=lambda kv: (kv[1][1], kv[0]))
            pairs = [(min(a, b), max(a, b), d)]
        for a, b, d in pairs:
            labels[leaves[b]] = a
            sizes[a] += sizes.pop(b)
            merges.append((d, sizes[a]))
            leaves[a] = leaves[a] + leaves.pop(b)
        # A merge only takes clusters farther away, so a nearest cluster that did not merge stays the nearest.
        merged = {c for a, b, _ in pairs for c in (a, b)}
        nearest = {a: (b, d) for a, (b, d) in nearest.items() if a not in merged and b not in merged}
        unknown = sorted(sizes.keys() - nearest.keys())
        blabels.unpersist()
    if len(sizes) > 1:
        blabels = spark.sparkContext.broadcast(labels)
        active = sorted(sizes)

        def rows_task(batches, bx=bx, blabels=blabels):
            for pdf in batches:
                ids = pdf["a"].to_numpy()
                yield pd.DataFrame({"a": ids, "d": _cluster_rows(bx.value, blabels.value, ids).tolist()})

        got = {r["a"]: r["d"] for r in spread(active).mapInPandas(rows_task, "a long, d array<double>").collect()}
        dist = np.array([got[a] for a in active], dtype=float)
        _finish(dist, active, sizes, merges, leaves)
        blabels.unpersist()
    bx.unpersist()
    merges.sort()
    (final,) = leaves.values()
    order = spark.createDataFrame([(keys[g], i + 1) for i, g in enumerate(final)], order_schema)
    return spark.createDataFrame([(i + 1, float(h), int(s)) for i, (h, s) in enumerate(merges)], schema), order
