"""Gene-set enrichment: set catalogues, gene ranking, running-sum scores, permutation tests,
leading edges and pathway tables.

Sets are long (``gs_name, entrez_gene``).  Tested sets have at most
``max_size`` (500) ranked members, so every per-set window is bounded.  The
permutation null is drawn per distinct set size in Arrow-batched NumPy
tasks with the ranked statistics broadcast (one value per ranked gene,
bounded by the annotation); draws are seeded from (seed, size, permutation),
never from partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .results import adjust_bh

SPECIES = ("mouse", "human")
MAX_BROADCAST_GENES = 5_000_000


def load_gene_map(xref: DataFrame, species: str) -> DataFrame:
    """Distinct ``(ensembl_gene_id, external_gene_name, entrezgene_id)`` of one species; others raise."""
    if species not in SPECIES:
        raise ValueError(f"species must be one of {SPECIES}, not {species!r}")
    return xref.filter(F.col("species") == species).select("ensembl_gene_id", "external_gene_name", "entrezgene_id").distinct()


def unique_id_map(xref: DataFrame, species: str = "mouse") -> DataFrame:
    """Genes with exactly one mapping row (repeats count as rows), then rows with a null Entrez id dropped.

    Not keep-first: a gene with two rows, even identical ones, is dropped.
    """
    rows = xref.filter(F.col("species") == species)
    per_gene = rows.groupBy("ensembl_gene_id").agg(
        F.count(F.lit(1)).alias("_n"), F.first("entrezgene_id", ignorenulls=True).alias("entrezgene_id")
    )
    return per_gene.filter((F.col("_n") == 1) & F.col("entrezgene_id").isNotNull()).select("ensembl_gene_id", "entrezgene_id")


def load_set_catalog(members: DataFrame, species: str, categories: Sequence[str]) -> DataFrame:
    """Catalogue rows of the chosen categories (repeats kept); no category gives an empty table."""
    cats = list(categories)
    rows = members.filter((F.col("species") == species) & F.col("gs_cat").isin(*cats)) if cats else members.limit(0)
    return rows.select("gs_name", "entrez_gene", "gs_description")


def combine_gene_sets(*sets: DataFrame) -> DataFrame:
    """Bag union of set tables grouped by name: ``gs_name, genes`` (sorted distinct non-null), ``n_rows``."""
    allrows = sets[0].select("gs_name", "entrez_gene")
    for s in sets[1:]:
        allrows = allrows.unionByName(s.select("gs_name", "entrez_gene"))
    return allrows.groupBy("gs_name").agg(
        F.array_sort(F.collect_set("entrez_gene")).alias("genes"), F.count(F.lit(1)).alias("n_rows")
    )


def rank_genes(stats: DataFrame, id_map: DataFrame) -> DataFrame:
    """Key a per-gene ``stat`` by Entrez id: ``entrez, gene_id, stat, rank``.

    Rows with a null statistic leave; genes keep only if mapped.  Every
    (Entrez, gene) pair is ranked by ``stat`` descending, ties by Entrez id then
    gene id.
    """
    j = stats.dropna(subset=["gene_id", "stat"]).join(
        id_map.select(F.col("ensembl_gene_id").alias("gene_id"), F.col("entrezgene_id").alias("entrez")), "gene_id"
    )
    w = Window.orderBy(F.col("stat").desc(), "entrez", "gene_id")
    return j.select("entrez", "gene_id", "stat").withColumn("rank", F.row_number().over(w).cast("int"))


def entrez_ranking(ranks: DataFrame) -> DataFrame:
    """One row per Entrez id, its best-ranked gene's statistic, re-ranked: ``entrez, stat, rank``."""
    best = ranks.groupBy("entrez").agg(F.min_by("stat", "rank").alias("stat"))
    w = Window.orderBy(F.col("stat").desc(), "entrez")
    return best.withColumn("rank", F.row_number().over(w).cast("int"))


def set_members(members: DataFrame, species: str = "mouse") -> DataFrame:
    """Distinct non-null ``(gs_name, entrez_gene)`` of a species."""
    return members.filter((F.col("species") == species) & F.col("entrez_gene").isNotNull()).select(
        "gs_name", F.col("entrez_gene").alias("entrez")
    ).distinct()


def tested_sets(members: DataFrame, ranking: DataFrame, min_size: int = 15, max_size: int = 500) -> DataFrame:
    """Members present in the ranking of sets with ``min_size <= size <= max_size``: ``gs_name, entrez, stat, rank, size``."""
    hits = members.join(ranking.select("entrez", "stat", "rank"), "entrez")
    sized = hits.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("gs_name")).cast("int"))
    return sized.filter((F.col("size") >= min_size) & (F.col("size") <= max_size))


def running_scores(hits: DataFrame, n_ranked: int) -> DataFrame:
    """Per hit: ``i`` (1-based hit order), ``top`` and ``bottom`` of the weighted running sum."""
    w = Window.partitionBy("gs_name")
    o = w.orderBy("rank")
    total = F.sum(F.abs("stat")).over(w)
    wt = F.when(total > 0, F.abs("stat") / total).otherwise(1.0 / F.col("size"))
    s = hits.withColumn("_w", wt).withColumn("i", F.row_number().over(o))
    miss = (F.col("rank") - F.col("i")) / F.greatest(F.lit(n_ranked) - F.col("size"), F.lit(1))
    s = s.withColumn("top", F.sum("_w").over(o.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - miss)
    return s.withColumn("bottom", F.col("top") - F.col("_w")).drop("_w")


def _es_of(max_top, min_bottom):
    return F.when(F.abs(max_top) > F.abs(min_bottom), max_top).when(F.abs(max_top) < F.abs(min_bottom), min_bottom).otherwise(0.0)


def enrichment_scores(hits: DataFrame, n_ranked: int) -> DataFrame:
    """``gs_name, size, es``: the larger in magnitude of max(top) and min(bottom); 0 on a tie."""
    r = running_scores(hits, n_ranked)
    agg = r.groupBy("gs_name").agg(F.first("size").alias("size"), F.max("top").alias("_t"), F.min("bottom").alias("_b"))
    return agg.select("gs_name", F.col("size").cast("int"), _es_of(F.col("_t"), F.col("_b")).alias("es"))


def leading_edge(hits: DataFrame, n_ranked: int) -> DataFrame:
    """``gs_name, es, leading_edge``: hits up to the peak (es > 0), or from the trough on, reversed (es < 0)."""
    r = running_scores(hits, n_ranked)
    agg = r.groupBy("gs_name").agg(
        F.max("top").alias("_t"),
        F.min("bottom").alias("_b"),
        F.min_by("rank", F.struct(-F.col("top"), F.col("rank"))).alias("_peak"),
        F.min_by("rank", F.struct(F.col("bottom"), F.col("rank"))).alias("_trough"),
        F.array_sort(F.collect_list(F.struct("rank", "entrez"))).alias("_hits"),
    )
    es = _es_of(F.col("_t"), F.col("_b"))
    up = F.transform(F.filter("_hits", lambda h: h["rank"] <= F.col("_peak")), lambda h: h["entrez"])
    down = F.reverse(F.transform(F.filter("_hits", lambda h: h["rank"] >= F.col("_trough")), lambda h: h["entrez"]))
    edge = F.when(es > 0, up).when(es < 0, down).otherwise(F.array().cast("array<bigint>"))
    return agg.select("gs_name", es.alias("es"), edge.alias("leading_edge"))


def enrichment_curves(hits: DataFrame, n_ranked: int, pathways: DataFrame, n: int = 5, by: str = "abs_es") -> DataFrame:
    """Running-score points (``gs_name, rank, top``) of the ``n`` best pathways.

    ``pathways`` has ``gs_name`` and ``es`` (and ``padj`` when ``by='padj'``);
    best is largest ``|es|`` or smallest ``padj``, ties by name.
    """
    order = [F.abs("es").desc(), F.col("gs_name")] if by == "abs_es" else [F.col("padj").asc_nulls_last(), F.col("gs_name")]
    best = pathways.orderBy(*order).limit(n).select("gs_name")
    r = running_scores(hits.join(F.broadcast(best), "gs_name", "left_semi"), n_ranked)
    return r.select("gs_name", F.col("rank").cast("int"), "top")


def _nested_sets(n: int, largest: int, seed: int, perms: range) -> np.ndarray:
    """For each permutation, ``largest`` random ranks in random order: its first ``k`` are a random set of ``k`` genes."""
    return np.array([np.random.default_rng([seed, p]).choice(n, size=largest, replace=False) for p in perms])


def _set_scores(stats_abs: np.ndarray, sets: np.ndarray) -> np.ndarray:
    """Enrichment score of each row of ``sets``, the 0-based ranks of one gene set's members in any order."""
    hits = np.sort(sets, axis=1)
    n, k = len(stats_abs), hits.shape[1]
    w = stats_abs[hits]
    total = w.sum(axis=1, keepdims=True)
    w = np.where(total > 0, w / np.where(total > 0, total, 1.0), 1.0 / k)
    top = np.cumsum(w, axis=1) - (hits - np.arange(k)) / max(n - k, 1)
    high, low = top.max(axis=1), (top - w).min(axis=1)
    return np.where(np.abs(high) > np.abs(low), high, np.where(np.abs(high) < np.abs(low), low, 0.0))


def ranked_vector(ranking: DataFrame) -> np.ndarray:
    """Absolute statistics in rank order, checked against the broadcast bound."""
    n = ranking.count()
    if n > MAX_BROADCAST_GENES:
        raise ValueError(f"{n} ranked genes exceed the broadcast bound of {MAX_BROADCAST_GENES}")
    rows = ranking.orderBy("rank").select("stat").collect()
    return np.abs(np.array([r["stat"] for r in rows], dtype=float))


def null_distribution(spark: SparkSession, stats_abs: np.ndarray, sizes: Sequence[int], n_perm: int = 1000, seed: int = 1, block: int = 20) -> DataFrame:
    """Null enrichment scores ``size, perm, es`` of random sets, one task per block of permutations.

    One draw of the largest size serves every size: smaller sets are its
    beginnings.  Scores of one size are independent of each other, those of one
    permutation are not.
    """
    bstats = spark.sparkContext.broadcast(stats_abs)
    blocks = [(b, min(block, n_perm - b)) for b in range(0, n_perm, block)]
    wanted = sorted(int(s) for s in sizes)

    def draw(batches, bstats=bstats, seed=seed):
        for pdf in batches:
            for first, count in pdf.itertuples(index=False) if wanted else ():
                perms = range(int(first), int(first + count))
                sets = _nested_sets(len(bstats.value), wanted[-1], seed, perms)
                es = np.concatenate([_set_scores(bstats.value, sets[:, :size]) for size in wanted])
                yield pd.DataFrame({"size": np.repeat(np.array(wanted, np.int32), len(perms)), "perm": np.tile(np.array(perms, np.int32), len(wanted)), "es": es})

    slices = max(1, min(len(blocks), spark.sparkContext.defaultParallelism * 4))
    tasks = spark.sparkContext.parallelize(blocks, slices).toDF("first int, count int")
    return tasks.mapInPandas(draw, "size int, perm int, es double")


def enrichment_test(spark: SparkSession, scores: DataFrame, stats_abs: np.ndarray, n_perm: int = 1000, seed: int = 1) -> DataFrame:
    """Permutation p-values and normalized scores per pathway, then BH: ``gs_name, size, es, nes, pval, padj``.

    ``NES = ES / |mean of same-sign null ES|``; ``p = (1 + null as extreme) / (1 + null of the same sign)``.
    """
    sizes = [r["size"] for r in scores.select("size").distinct().collect()]
    null = null_distribution(spark, stats_abs, sizes, n_perm, seed)
    s = scores.select("gs_name", "size", F.col("es").alias("obs"))
    j = s.join(null.withColumnRenamed("es", "null_es"), "size")
    same = F.when(F.col("obs") >= 0, F.col("null_es") >= 0).otherwise(F.col("null_es") <= 0)
    extreme = F.when(F.col("obs") >= 0, F.col("null_es") >= F.col("obs")).otherwise(F.col("null_es") <= F.col("obs"))
    agg = j.groupBy("gs_name", "size", "obs").agg(
        F.count_if(same).alias("_same"),
        F.count_if(extreme).alias("_ext"),
        F.avg(F.when(same, F.col("null_es"))).alias("_mean"),
    )
    out = agg.select(
        "gs_name",
        "size",
        F.col("obs").alias("es"),
        F.when(F.col("_mean") != 0, F.col("obs") / F.abs("_mean")).alias("nes"),
        ((F.col("_ext") + 1.0) / (F.col("_same") + 1.0)).alias("pval"),
        F.col("_ext").alias("n_more_extreme"),
    )
    return adjust_bh(out, p="pval", by=(), tie="gs_name")


def _multilevel_p(stats_abs: np.ndarray, size: int, scores: np.ndarray, sample_size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Multilevel splitting estimates of P(null ES >= es) for each es > 0 in ``scores`` (mirror the statistics for es < 0).

    One ladder of thresholds serves all scores of a set size.  It keeps
    ``sample_size`` random sets; each level raises the threshold to the sample
    median, refills the lower half from the upper and moves all sets by member
    swaps that keep ES above the threshold.  A score is read off at the level
    whose median reaches it.  Returns ``p`` and ``log2err``, NaNs where the
    first median does (the permutation estimate then stands).
    """
    n = len(stats_abs)
    rng = np.random.default_rng([seed, size])
    sets = np.array([rng.choice(n, size=size, replace=False) for _ in range(sample_size)])
    vals = _set_scores(stats_abs, sets)
    log_p, levels = 0.0, 0
    p, err, open_ = np.full(len(scores), np.nan), np.full(len(scores), np.nan), np.ones(len(scores), dtype=bool)
    while True:
        thr = np.median(vals)
        above = vals > thr
        reached = open_ & ((scores <= thr) | (not above.any()))
        if levels:
            frac = np.maximum((vals >= scores[reached, None]).mean(axis=1), 1.0 / (sample_size + 1))
            p[reached] = np.minimum(math.exp(log_p) * frac, 1.0)
            err[reached] = np.sqrt((levels + (1 - frac) / frac) / sample_size) / math.log(2)
        open_ &= ~reached
        if not open_.any():
            return p, err
        log_p += math.log(above.mean())
        levels += 1
        refill = np.flatnonzero(~above)
        source = rng.choice(np.flatnonzero(above), size=len(refill))
        sets[refill], vals[refill] = sets[source], vals[source]
        # Every set moves, one member at a time, so copies drift apart and the whole sample stays random above the threshold.
        rows = np.arange(sample_size)
        for _ in range(size):
            trial = sets.copy()
            new = rng.integers(n, size=sample_size)
            fresh = ~(sets == new[:, None]).any(axis=1)
            trial[rows, rng.integers(size, size=sample_size)] = new
            moved_to = _set_scores(stats_abs, trial)
            moved = fresh & (moved_to > thr)
            sets[moved], vals[moved] = trial[moved], moved_to[moved]


def refine_pvalues(spark: SparkSession, tested: DataFrame, stats_abs: np.ndarray, n_perm: int, sample_size: int = 101, seed: int = 1) -> DataFrame:
    """Refine p-values that hit the permutation floor with a multilevel Monte Carlo estimate.

    ``tested`` is :func:`enrichment_test` output.  Pathways with no null as
    extreme get ``pval`` from the multilevel estimator and a ``log2err``, all
    those of one size and sign from the same ladder; others keep their
    permutation p-value (``log2err`` from its binomial error).  BH is then redone.
    """
    bstats = spark.sparkContext.broadcast(stats_abs)

    def refine(pdf: pd.DataFrame) -> pd.DataFrame:
        pval, es = pdf["pval"].to_numpy(float), pdf["es"].to_numpy(float)
        with np.errstate(divide="ignore", invalid="ignore"):
            err = np.where(pval > 0, np.sqrt((1 - pval) / np.maximum(pval * n_perm, 1e-300)) / math.log(2), np.nan)
        rare = (pdf["n_more_extreme"].to_numpy() == 0) & (es != 0)
        if rare.any():
            stats = bstats.value if es[rare][0] > 0 else bstats.value[::-1].copy()
            p, e = _multilevel_p(stats, int(pdf["size"].iloc[0]), np.abs(es[rare]), sample_size, seed)
            # The permutation p-value counts null scores of the same sign only: pval = 1 / (1 + their number).
            p = np.minimum(p * n_perm / np.maximum(1.0, 1 / pval[rare] - 1), 1.0)
            pval[rare], err[rare] = np.where(np.isfinite(p), p, pval[rare]), e
        return pdf.drop(columns="sign").assign(pval=pval, log2err=err)

    schema = "gs_name string, size int, es double, nes double, pval double, n_more_extreme bigint, log2err double"
    cols = tested.select("gs_name", "size", "es", "nes", "pval", F.col("n_more_extreme").cast("long"), F.signum("es").alias("sign"))
    # By their bytes these few rows would all go to one task, which would climb every ladder by itself.
    cols = cols.repartition(4 * spark.sparkContext.defaultParallelism, "size", "sign")
    return adjust_bh(cols.groupBy("size", "sign").applyInPandas(refine, schema), p="pval", by=(), tie="gs_name")


def describe_pathways(pathways: DataFrame, members: DataFrame, species: str = "mouse") -> DataFrame:
    """Attach distinct descriptions of each pathway's name; two descriptions give two rows."""
    desc = members.filter(F.col("species") == species).select("gs_name", "gs_description").distinct()
    return pathways.join(desc, "gs_name", "left")


def significant_pathways(pathways: DataFrame, xref: DataFrame, alpha: float = 0.05, species: str = "mouse") -> DataFrame:
    """Pathways with ``padj < alpha``; leading-edge Entrez ids mapped back to all matching gene ids."""
    sig = pathways.filter(F.col("padj") < alpha)
    m = xref.filter((F.col("species") == species) & F.col("entrezgene_id").isNotNull()).select(
        F.col("entrezgene_id").alias("entrez"), "ensembl_gene_id"
    ).distinct()
    ex = sig.select("gs_name", F.posexplode_outer("leading_edge").alias("_p", "entrez"))
    mapped = ex.join(m, "entrez", "left").groupBy("gs_name").agg(
        F.array_sort(F.collect_set("ensembl_gene_id")).alias("leading_edge_genes")
    )
    return sig.join(mapped, "gs_name", "left")


def top_pathways(pathways: DataFrame, n: int = 25) -> DataFrame:
    """Up to ``n`` pathways by ``padj`` (ties by name), then rows with nulls dropped, ordered by NES."""
    top = pathways.orderBy(F.col("padj").asc_nulls_last(), "gs_name").limit(n)
    clean = top.dropna(subset=["padj", "nes"])
    w = Window.orderBy(F.col("nes").desc(), "gs_name")
    return clean.withColumn("neg_log10_padj", -F.log10(F.greatest("padj", F.lit(1e-300)))).withColumn(
        "position", F.row_number().over(w).cast("int")
    )
