"""Per-contrast result tables: multiple-testing adjustment, gene lists, MA and volcano tables,
and the exported results table.

A result table ``res`` has ``contrast, gene_id, base_mean, log2_fc, lfc_se,
pvalue, padj``.  Windows are partitioned by contrast: each contrast's genes
(bounded by the annotation, about 10^4 to 10^5) are ranked in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.files import write_once

STAT_COLUMNS = ("base_mean", "log2_fc", "lfc_se", "pvalue", "padj")
EXPORT_NAMES = {"base_mean": "baseMean", "log2_fc": "log2FoldChange", "lfc_se": "lfcSE", "pvalue": "pvalue", "padj": "padj"}
LIST_LFC = math.log2(1.5)  # fold-change bound of the up and down gene lists
PADJ_FLOOR = 1e-300


def adjust_bh(df: DataFrame, p: str = "pvalue", by: Sequence[str] = ("contrast",), out: str = "padj", tie: str = "gene_id") -> DataFrame:
    """Benjamini-Hochberg: ``padj(i) = min(1, min over ranks j >= i of p(j) * n / j)``.

    Null p-values stay null and are not counted in ``n``; equal p-values get
    equal adjusted values.

    The minimum over later ranks is a running minimum in descending order
    (a growing frame, evaluated incrementally); a frame that runs to the end
    of the partition would be re-aggregated for every row.
    """
    by = [c for c in by if c in df.columns]
    part = Window.partitionBy(*by) if by else Window.partitionBy()
    order = part.orderBy(F.col(p).asc_nulls_last(), F.col(tie))
    n = F.count(p).over(part)
    ranked = df.withColumn("_raw", F.col(p) * n / F.row_number().over(order))
    back = part.orderBy(F.col(p).desc_nulls_first(), F.col(tie).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranked.withColumn(out, F.when(F.col(p).isNotNull(), F.least(F.lit(1.0), F.min("_raw").over(back)))).drop("_raw")


def bh_rejections(df: DataFrame, alpha: float, p: str = "pvalue", by: Sequence[str] = ("contrast",), out: str = "rejections") -> DataFrame:
    """Number of Benjamini-Hochberg rejections at ``alpha`` per group, without the adjusted values.

    ``padj(i) < alpha`` holds exactly for the ranks up to the largest ``j``
    with ``p(j) * n / j < alpha``, so the count is that ``j`` (0 if none).
    Null p-values are not counted.  As ``n / j`` is 1 at least, only p-values up
    to ``alpha`` are sorted; the others come after them and just count in ``n``.
    """
    sizes = df.filter(F.col(p).isNotNull()).groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    j = F.row_number().over(Window.partitionBy(*by).orderBy(p))
    small = df.filter(F.col(p) <= alpha).select(*[F.col(c).alias(f"_{c}") for c in by], F.col(p).alias("_p"), j.alias("_j"))
    ranked = small.join(F.broadcast(sizes), reduce(and_, [F.col(f"_{c}").eqNullSafe(F.col(c)) for c in by]))
    hits = ranked.filter(F.col("_p") * F.col("_n") / F.col("_j") < alpha).select(*by, F.col("_j").alias(out))
    none = sizes.select(*by, F.lit(0).alias(out))
    return hits.unionByName(none).groupBy(*by).agg(F.max(out).cast("long").alias(out))


def significant_genes(res: DataFrame, direction: str, alpha: float = 0.05, lfc: float = LIST_LFC, symmetric: bool = False) -> DataFrame:
    """Genes with ``padj < alpha``: ``up`` also needs ``log2_fc > lfc``; ``down`` needs ``log2_fc < lfc``.

    The down bound is not negated unless ``symmetric`` (so a significant gene
    at +0.3 is "down" by default); ``any`` has no bound.
    """
    sig = F.col("padj") < alpha
    if direction == "up":
        cond = sig & (F.col("log2_fc") > lfc)
    elif direction == "down":
        cond = sig & (F.col("log2_fc") < (-lfc if symmetric else lfc))
    elif direction == "any":
        cond = sig
    else:
        raise ValueError(f"direction must be up, down or any, not {direction!r}")
    return res.filter(F.coalesce(cond, F.lit(False)))


def gene_lists(res: DataFrame, alpha: float = 0.05, lfc: float = LIST_LFC, symmetric: bool = False) -> DataFrame:
    """Up, down and any lists stacked with a ``direction`` column."""
    parts = [significant_genes(res, d, alpha, lfc, symmetric).withColumn("direction", F.lit(d)) for d in ("up", "down", "any")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ma_table(res: DataFrame, alpha: float = 0.1, ylim: float = 2.0) -> DataFrame:
    """Table behind the MA plot: ``base_mean`` against fold change clipped to ``[-ylim, ylim]``."""
    return res.filter(F.col("base_mean") > 0).select(
        *[c for c in ("contrast",) if c in res.columns],
        "gene_id",
        "base_mean",
        F.greatest(F.lit(-ylim), F.least(F.lit(ylim), F.col("log2_fc"))).alias("y"),
        (F.abs("log2_fc") > ylim).alias("clipped"),
        F.coalesce(F.col("padj") < alpha, F.lit(False)).alias("significant"),
    )


def volcano_table(res: DataFrame, symbols: DataFrame | None = None, alpha: float = 0.05, lfc: float = 0.6) -> DataFrame:
    """Table behind the volcano plot.

    Rows with any null statistic are dropped.  ``class`` is ``UP``/``DOWN``
    when ``padj < alpha`` and the fold change is strictly beyond ``+/-lfc``,
    else ``NO``; ``label`` (``symbols``: ``gene_id, gene_name``, else the id)
    is kept for hits only.
    """
    clean = res.dropna(subset=list(STAT_COLUMNS))
    cls = (
        F.when((F.col("padj") < alpha) & (F.col("log2_fc") > lfc), "UP")
        .when((F.col("padj") < alpha) & (F.col("log2_fc") < -lfc), "DOWN")
        .otherwise("NO")
    )
    out = clean.withColumn("class", cls).withColumn("neg_log10_padj", -F.log10(F.greatest("padj", F.lit(PADJ_FLOOR))))
    if symbols is not None:
        out = out.join(symbols.select("gene_id", F.col("gene_name").alias("_sym")), "gene_id", "left")
        name = F.coalesce("_sym", "gene_id")
    else:
        name = F.col("gene_id")
    return out.withColumn("label", F.when(F.col("class") != "NO", name)).select(
        "gene_id", "log2_fc", "neg_log10_padj", "class", "label"
    )


def results_positions(res: DataFrame) -> DataFrame:
    """Add ``position``: 1-based rank by ``padj`` ascending, nulls last, ties by gene id, per contrast."""
    w = Window.partitionBy("contrast").orderBy(F.col("padj").asc_nulls_last(), "gene_id")
    return res.withColumn("position", F.row_number().over(w).cast("int"))


def results_table(res: DataFrame, expr: DataFrame) -> DataFrame:
    """Per contrast and gene, the statistics, one expression value per sample and the ``position``.

    ``expr`` is long (``gene_id, sample, value``).  Genes of ``res`` without
    expression keep a null value (the expression side is the outer side).
    """
    ranked = results_positions(res)
    return ranked.join(expr.select("gene_id", "sample", "value"), "gene_id", "left").select(
        "contrast", "gene_id", "sample", "value", *STAT_COLUMNS, "position"
    )


def export_results(spark: SparkSession, table: DataFrame, sample_names: Sequence[str], path: str, gene_names: DataFrame | None = None) -> None:
    """Write one CSV per contrast: ``gene_id, gene_name``, one column per sample, then the
    statistics under their exported names suffixed ``_<contrast>``, rows in ``position`` order."""
    per_gene = table.groupBy("contrast", "gene_id", *STAT_COLUMNS, "position").agg(
        F.map_from_entries(F.collect_list(F.struct("sample", "value"))).alias("_v")
    )
    if gene_names is not None:
        per_gene = per_gene.join(gene_names.select("gene_id", "gene_name"), "gene_id", "left")
    else:
        per_gene = per_gene.withColumn("gene_name", F.lit(None).cast("string"))
    for row in per_gene.select("contrast").distinct().collect():
        c = row["contrast"]
        sub = per_gene.filter(F.col("contrast") == c)
        cols = [F.col("gene_id"), F.coalesce("gene_name", "gene_id").alias("gene_name")]
        cols += [F.col("_v")[s].alias(s) for s in sample_names]
        cols += [F.col(k).alias(f"{EXPORT_NAMES[k]}_{c}") for k in STAT_COLUMNS]
        out = sub.orderBy("position").select(*cols)
        write_once(spark, f"{path}/{c}.csv", lambda p, o=out: o.write.csv(p, header=True, nullValue="NA"))


def export_gene_lists(spark: SparkSession, lists: DataFrame, path: str) -> None:
    """Write the up, down and any lists as CSV folders named by direction."""
    for d in ("up", "down", "any"):
        sub = lists.filter(F.col("direction") == d).orderBy(F.col("padj").asc_nulls_last(), "gene_id")
        cols = ["gene_id", *STAT_COLUMNS] + (["gene_name"] if "gene_name" in lists.columns else [])
        write_once(
            spark, f"{path}/{d}.csv", lambda p, s=sub.select(*cols): s.write.csv(p, header=True, nullValue="NA")
        )


def read_results(spark: SparkSession, path: str, contrast: str | None = None, dropna: bool = False) -> DataFrame:
    """Reload an exported results CSV; suffixed statistic columns are found by their prefix."""
    raw = spark.read.csv(path, header=True, nullValue="NA", inferSchema=False)
    picked = [F.col("gene_id")]
    if "gene_name" in raw.columns:
        picked.append(F.col("gene_name"))
    for k, exported in EXPORT_NAMES.items():
        match = [c for c in raw.columns if c == exported or c.startswith(exported + "_")]
        if not match:
            raise ValueError(f"no column for {exported} in {path}")
        picked.append(F.col(f"`{match[0]}`").cast("double").alias(k))
    out = raw.select(*picked)
    if contrast is not None:
        out = out.withColumn("contrast", F.lit(contrast))
    return out.dropna(subset=list(STAT_COLUMNS)) if dropna else out
