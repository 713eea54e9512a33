"""Exploratory tables over expression values: batch removal, variable genes, sample PCA,
gene z-scores, heatmap input, effect z values and colour breaks.

Expression is long: ``gene_id, sample, value``.  Per-gene steps use windows
partitioned by gene, which reuse the gene partitioning of the count matrix.
PCA sums a sample x sample Gram matrix over gene partitions in Arrow
batches; only that m x m matrix reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def remove_batch_effect(expr: DataFrame, samples: DataFrame, batch: str | None) -> DataFrame:
    """Per gene: ``value - mean of the sample's batch + unweighted mean of the batch means``.

    ``batch`` names a sheet column; None or empty returns values unchanged;
    a name missing from ``samples`` raises.
    """
    if not batch:
        return expr
    if batch not in samples.columns:
        raise ValueError(f"batch column {batch!r} is not in the sample sheet")
    b = F.broadcast(samples.select("sample", F.col(batch).alias("_b")))
    j = expr.join(b, "sample", "left")
    gb = Window.partitionBy("gene_id", "_b")
    g = Window.partitionBy("gene_id")
    j = j.withColumn("_bm", F.avg("value").over(gb)).withColumn("_nb", F.count(F.lit(1)).over(gb))
    centre = F.sum(F.col("_bm") / F.col("_nb")).over(g) / F.size(F.collect_set(F.coalesce(F.col("_b"), F.lit("\u0000"))).over(g))
    return j.withColumn("value", F.col("value") - F.col("_bm") + centre).select(*expr.columns)


def gene_variance(expr: DataFrame) -> DataFrame:
    """Sample variance (n - 1) of each gene's values (null below two values).

    The values are sorted per gene before the two-pass sums, so genes with
    the same multiset of values get bit-identical variances whatever the
    partitioning or arrival order; ranks then break such ties by gene id,
    reproducibly.  A gene's group holds one value per sample.
    """
    v = expr.filter(F.col("value").isNotNull()).groupBy("gene_id").agg(F.array_sort(F.collect_list("value")).alias("_v"))
    n = F.size("_v")
    mean = F.aggregate("_v", F.lit(0.0), lambda a, x: a + x) / n
    ss = F.aggregate("_v", F.lit(0.0), lambda a, x: a + (x - F.col("_mean")) * (x - F.col("_mean")))
    return v.withColumn("_mean", mean).select("gene_id", F.when(n > 1, ss / (n - 1)).alias("variance"))


def top_variable_genes(expr: DataFrame, n: int = 500) -> DataFrame:
    """The ``n`` genes of largest variance (ties by gene id) with ``rank`` 1 for the largest.

    ``orderBy().limit()`` plans as a map-side top-k, so only n rows per
    partition are exchanged.
    """
    top = gene_variance(expr).orderBy(F.col("variance").desc_nulls_last(), "gene_id").limit(n)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("variance").desc_nulls_last(), "gene_id")).cast("int")
    )


def zscore_genes(expr: DataFrame) -> DataFrame:
    """Per gene ``(value - mean) / sd`` with the n - 1 divisor; constant genes give null."""
    g = Window.partitionBy("gene_id")
    sd = F.stddev_samp("value").over(g)
    return expr.withColumn("z", F.when(sd > 0, (F.col("value") - F.avg("value").over(g)) / sd))


def effect_z(res: DataFrame) -> DataFrame:
    """Fold change over its standard error; null when the error is null or 0."""
    return res.withColumn(
        "effect_z", F.when(F.col("lfc_se").isNotNull() & (F.col("lfc_se") != 0), F.col("log2_fc") / F.col("lfc_se"))
    )


def symmetric_breaks(df: DataFrame, column: str = "log2_fc", n: int = 5) -> DataFrame:
    """``n`` evenly spaced values from ``-M`` to ``M``, ``M`` the largest absolute non-null value."""
    m = df.agg(F.max(F.abs(column)).alias("m"))
    return m.select(F.posexplode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_p", "i")).crossJoin(m).select(
        F.col("i").cast("int").alias("i"), (-F.col("m") + F.col("i") * (2.0 * F.col("m") / (n - 1))).alias("value")
    )


def heatmap_table(z: DataFrame, genes: DataFrame, samples: DataFrame) -> DataFrame:
    """Z-scores of the listed genes joined to their fold change and standard error, with sample labels.

    ``genes`` has ``gene_id, log2_fc, lfc_se`` (one row per gene); a sample's
    label is its ``label`` sheet value, else its ``condition``.
    """
    lab = F.coalesce(F.col("label"), F.col("condition")) if "label" in samples.columns else F.col("condition")
    s = F.broadcast(samples.select("sample", lab.alias("label")))
    return z.join(genes.select("gene_id", "log2_fc", "lfc_se"), "gene_id").join(s, "sample").select(
        "gene_id", "sample", "z", "log2_fc", "lfc_se", "label"
    )


def _gram_schema(m: int) -> T.StructType:
    return T.StructType([T.StructField("i", T.IntegerType()), T.StructField("g", T.ArrayType(T.DoubleType()))])


def gram_matrix(centred: DataFrame, m: int) -> np.ndarray:
    """Sum of ``x x'`` over rows of ``centred`` (``vec array<double>`` of length m), as an m x m array.

    Each task adds its rows' outer products in NumPy and emits one row per
    matrix row; a final aggregate sums the partial matrices.
    """

    def partial(batches):
        acc = np.zeros((m, m))
        for pdf in batches:
            if len(pdf):
                x = np.stack(pdf["vec"].to_numpy()).astype(float)
                acc += x.T @ x
        yield pd.DataFrame({"i": np.arange(m, dtype=np.int32), "g": list(acc)})

    parts = centred.select("vec").mapInPandas(partial, _gram_schema(m))
    summed = parts.groupBy("i").agg(
        F.aggregate(
            F.collect_list("g"),
            F.array_repeat(F.lit(0.0), m),
            lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b),
        ).alias("g")
    )
    g = np.zeros((m, m))
    for r in summed.collect():
        g[r["i"]] = r["g"]
    return g


def sample_pca(spark: SparkSession, expr: DataFrame, samples: DataFrame, sample_names: Sequence[str], n_top: int = 500, k: int = 2, covariates: Sequence[str] = ("condition", "individual")) -> DataFrame:
    """Principal components of samples over the ``n_top`` most variable genes (centred, unscaled).

    Returns ``sample, component, score, percent`` and the covariates.  Each
    component's sign makes its largest absolute score positive; ``percent`` is
    ``round(100 x eigenvalue / sum of eigenvalues)``.
    """
    m = len(sample_names)
    top = top_variable_genes(expr, n_top).select("gene_id")
    pos = {s: i for i, s in enumerate(sample_names)}
    idx = F.element_at(F.create_map(*[x for s, i in pos.items() for x in (F.lit(s), F.lit(i))]), F.col("sample"))
    vals = expr.join(F.broadcast(top), "gene_id").withColumn("_i", idx)
    vec = vals.groupBy("gene_id").agg(F.array_sort(F.collect_list(F.struct("_i", "value"))).alias("_s"))
    vec = vec.select(F.transform("_s", lambda s: s["value"]).alias("v"))
    # Repeated into an array, the mean is computed once per gene, not once per sample.
    means = F.array_repeat(F.aggregate("v", F.lit(0.0), lambda a, x: a + x) / F.size("v"), F.size("v"))
    centred = vec.select(F.zip_with("v", means, lambda x, mean: x - mean).alias("vec"))
    g = gram_matrix(centred, m)
    evals, evecs = np.linalg.eigh(g)
    order = np.argsort(evals)[::-1]
    evals, evecs = np.clip(evals[order], 0.0, None), evecs[:, order]
    total = float(evals.sum())
    rows = []
    for c in range(min(k, m)):
        score = evecs[:, c] * np.sqrt(evals[c])
        j = int(np.argmax(np.abs(score)))
        if score[j] < 0:
            score = -score
        pct = int(round(100.0 * evals[c] / total)) if total > 0 else 0
        rows += [(s, c + 1, float(score[i]), pct) for i, s in enumerate(sample_names)]
    schema = "sample string, component int, score double, percent int"
    pcs = spark.createDataFrame(rows, schema)
    cov = [c for c in covariates if c in samples.columns]
    return pcs.join(F.broadcast(samples.select("sample", *cov)), "sample", "left").select("sample", "component", "score", "percent", *cov)
