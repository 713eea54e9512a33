"""Approximate nearest neighbours by inner product on robust-pruned graphs.

Distinct vectors are dealt into shards.  Each shard gets a directed graph:
vectors are inserted in growing batches, a greedy search from the medoid
proposes neighbours for each, and pruning drops a candidate that lies much
closer to a neighbour already chosen than to the vector itself, which keeps
edges that lead in different directions.  A beam search answers queries on
every shard, and the shards' answers are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkexpr.llm.staging import stage

#: Queries that search a shard in one task.
QUERY_ROWS = 50_000


def _lift(vectors: np.ndarray, radius: float | None = None) -> np.ndarray:
    """Unit vectors with one more component, so that nearest by distance is largest by inner product."""
    norms = np.linalg.norm(vectors, axis=1)
    radius = radius or norms.max()
    scaled = vectors / radius
    return np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (norms / radius) ** 2))[:, None]]).astype(np.float32)


def beam_search(points: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best points found for each query, best first, and their inner products; -1 where fewer exist.

    All queries advance together: each step expands every query's best
    unexpanded point and merges its neighbours into the beam.
    """
    count = len(queries)
    found = np.full((count, beam), -1, dtype=np.int64)
    score = np.full((count, beam), -np.inf, dtype=np.float32)
    done = np.ones((count, beam), dtype=bool)
    found[:, 0], score[:, 0], done[:, 0] = start, queries @ points[start], False
    seen = np.zeros((count, len(points)), dtype=bool)
    seen[:, start] = True
    active = np.arange(count)
    while len(active):
        at = np.argmin(done[active], axis=1)
        done[active, at] = True
        near = graph[found[active, at]]
        fresh = (near >= 0) & ~seen[active[:, None], near]
        rows, columns = np.nonzero(fresh)
        seen[active[rows], near[rows, columns]] = True
        gained = np.full(near.shape, -np.inf, dtype=np.float32)
        gained[rows, columns] = np.einsum("ij,ij->i", queries[active[rows]], points[near[rows, columns]])
        all_scores = np.hstack([score[active], gained])
        order = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
        score[active] = np.take_along_axis(all_scores, order, axis=1)
        found[active] = np.take_along_axis(np.hstack([found[active], np.where(fresh, near, -1)]), order, axis=1)
        done[active] = np.take_along_axis(np.hstack([done[active], ~fresh]), order, axis=1)
        active = active[~done[active].all(axis=1)]
    return found, score


def robust_prune(points: np.ndarray, at: int, candidates: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Up to ``degree`` of ``candidates`` as neighbours of point ``at``.

    The nearest candidate is kept, and those that are ``relax`` times closer to
    it than to ``at`` are dropped; then the next nearest, and so on.
    """
    candidates = np.unique(candidates[(candidates >= 0) & (candidates != at)])
    own = 2 - 2 * points[candidates] @ points[at]
    order = np.argsort(own, kind="stable")
    candidates, own = candidates[order], own[order]
    between = 2 - 2 * points[candidates] @ points[candidates].T
    alive, kept = np.ones(len(candidates), dtype=bool), []
    while len(kept) < degree and alive.any():
        best = int(np.argmax(alive))
        kept.append(best)
        alive &= relax * between[best] > own
        alive[best] = False
    return candidates[kept]


def build_graph(points: np.ndarray, degree: int = 32, beam: int = 64, relax: float = 1.2, seed: int = 0) -> tuple[np.ndarray, int]:
    """Neighbour lists (n x ``degree``, -1 fills) of unit vectors and the point where searches start."""
    count = len(points)
    graph = np.full((count, degree), -1, dtype=np.int64)
    start = int(np.argmax(points @ points.mean(axis=0)))
    order = np.random.default_rng(seed).permutation(count)
    order = np.concatenate([[start], order[order != start]])
    done = 1
    while done < count:
        batch = order[done : done + max(1, min(done, 512))]
        proposed, _ = beam_search(points, graph, start, points[batch], beam)
        back: dict[int, list[int]] = {}
        for at, candidates in zip(batch.tolist(), proposed):
            chosen = robust_prune(points, at, candidates, degree, relax)
            graph[at, : len(chosen)] = chosen
            for other in chosen.tolist():
                back.setdefault(other, []).append(at)
        for at, sources in back.items():
            own = graph[at][graph[at] >= 0]
            if len(own) + len(sources) <= degree:
                graph[at, len(own) : len(own) + len(sources)] = sources
            else:
                chosen = robust_prune(points, at, np.concatenate([own, sources]), degree, relax)
                graph[at] = -1
                graph[at, : len(chosen)] = chosen
        done += len(batch)
    return graph, start


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` (array of double) of the rows whose embedding is finite, without nulls and not zero."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 8192, beam: int = 128
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both take ``vec_id, embedding``.  Returns ``query_id, rank`` (from 1),
    ``vec_id`` and ``score``, the inner product in double precision; ties go to
    the smaller ``vec_id``.  A query never finds its own id.  Rows with a null
    id, or with an embedding that is null, all zero or not finite, take no part;
    vectors of another length than the query's are never its neighbours.

    Every row is indexed.  Equal vectors are one point, which lists its ``k`` +
    1 smallest ids: ties never reach beyond them.  Shards hold about
    ``shard_rows`` points, whatever the table's size.
    """
    rows = stage(usable_vectors(vectors).distinct(), "vectors")
    ties = Window.partitionBy("vector").orderBy("vec_id")
    points = rows.withColumn("n", F.row_number().over(ties)).where(F.col("n") <= k + 1)
    points = stage(points.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "points")
    sizes = points.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("points"))
    shards = sizes.select("width", F.ceil(F.col("points") / shard_rows).cast("int").alias("shards"))

    placed = points.withColumn("width", F.size("vector")).join(shards, "width").withColumn("shard", F.pmod(F.xxhash64("vector"), F.col("shards")).cast("int"))

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        graph, start = build_graph(_lift(np.stack(shard["vector"].to_numpy())))
        return shard.assign(place=np.arange(len(shard)), start=start, edges=list(graph))

    linked = "width int, shard int, vector array<double>, ids array<long>, place int, start int, edges array<int>"
    # A shard is few bytes but much work: spread them over tasks by number, not by size.
    tasks = 2 * (shards.agg(F.sum("shards")).first()[0] or 1)
    graphs = placed.select("width", "shard", "vector", "ids").repartition(tasks, "width", "shard").groupBy("width", "shard").applyInPandas(link, linked)
    graphs = stage(graphs, "graphs")

    asked = stage(usable_vectors(queries).distinct().withColumn("width", F.size("vector")), "queries")
    blocks = math.ceil(asked.count() / QUERY_ROWS) or 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).join(shards, "width")
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))).select("width", "shard", "block", "vec_id", "vector")
    graphs = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def answer(shard: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(shard) and len(asking):
            shard = shard.sort_values("place", ignore_index=True)
            exact, members = np.stack(shard["vector"].to_numpy()), shard["ids"].to_numpy()
            lifted, graph, start = _lift(exact), np.stack(shard["edges"].to_numpy()), int(shard["start"].iloc[0])
            for at in range(0, len(asking), 1024):
                block = asking.iloc[at : at + 1024]
                wanted = np.stack(block["vector"].to_numpy())
                flat = np.hstack([wanted / np.linalg.norm(wanted, axis=1, keepdims=True), np.zeros((len(wanted), 1))])
                found, _ = beam_search(lifted, graph, start, flat.astype(np.float32), beam)
                for query, vector, hits in zip(block["vec_id"], wanted, found):
                    hits = hits[hits >= 0]
                    scores = (exact[hits] * vector).sum(axis=1)
                    best = sorted((-s, i) for s, h in zip(scores, hits) for i in members[h] if i != query)[:k]
                    out += [(query, i, -s) for s, i in best]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    key = ["width", "shard", "block"]
    graphs, asked = graphs.repartition(tasks * blocks, *key), asked.repartition(tasks * blocks, *key)
    found = graphs.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(answer, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
