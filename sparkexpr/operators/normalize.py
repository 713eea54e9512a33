"""Sequencing-depth normalization: median-of-ratios size factors and gene moments.

Input is the per-gene array form of a count matrix (``gene_id, counts``),
partitioned by gene.  The per-gene log means are narrow array expressions;
the only exchange is the per-sample median, whose groups hold one value per
gene (bounded by the annotation, not by the read volume).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import array_literal


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def size_factor_ratios(arrays: DataFrame) -> DataFrame:
    """Per gene with no zero count: ``ln K - mean ln K`` per sample, exploded to ``sample_idx, ratio``."""
    nz = arrays.filter(F.forall("counts", lambda x: x > 0))
    logs = F.transform("counts", lambda x: F.ln(x.cast("double")))
    with_logs = nz.select("gene_id", logs.alias("_l"))
    # Repeated into an array, the mean is computed once per gene; inside the lambda it would be computed for every sample.
    means = F.array_repeat(_sum(F.col("_l")) / F.size("_l"), F.size("_l"))
    ratios = with_logs.select("gene_id", F.zip_with("_l", means, lambda x, mean: x - mean).alias("_r"))
    return ratios.select("gene_id", F.posexplode("_r").alias("sample_idx", "ratio"))


def size_factors(arrays: DataFrame, sample_names: Sequence[str]) -> DataFrame:
    """Median-of-ratios size factor per sample: ``sample, sample_idx, size_factor``.

    ``exp(median over genes with no zero of (ln K - gene mean of ln K))``; an
    even number of genes takes the mean of the two middle values.  Raises if
    every gene has a zero.
    """
    # Sorted lists hold plain numbers; the median function would count every distinct one in a map.
    ratios = size_factor_ratios(arrays).groupBy("sample_idx").agg(F.sort_array(F.collect_list("ratio")).alias("_r"))
    n = F.size("_r")
    middle = [F.element_at("_r", F.floor(k).cast("int")) for k in ((n + 1) / 2, n / 2 + 1)]
    med = ratios.select("sample_idx", ((middle[0] + middle[1]) / 2).alias("_med"))
    names = F.array(*[F.lit(n) for n in sample_names])
    return med.select(
        F.element_at(names, F.col("sample_idx") + 1).alias("sample"),
        F.col("sample_idx").cast("int"),
        F.exp("_med").alias("size_factor"),
    )


def collect_size_factors(sf: DataFrame, n_samples: int) -> list[float]:
    """Size factors as a driver list in sample order (a small global value); raises if undefined."""
    rows = sf.orderBy("sample_idx").collect()
    if len(rows) != n_samples:
        raise ValueError("no gene is free of zero counts, so size factors are undefined")
    return [float(r["size_factor"]) for r in rows]


def normalized(arrays: DataFrame, factors: Sequence[float], out: str = "norm") -> DataFrame:
    """Add ``norm``: counts divided by their sample's size factor (array form)."""
    sf = F.array(*[F.lit(float(s)) for s in factors])
    return arrays.withColumn(out, F.zip_with("counts", sf, lambda k, s: k.cast("double") / s))


def gene_moments(norm: DataFrame, col: str = "norm") -> DataFrame:
    """Per-gene ``base_mean`` (mean of normalized counts) and sample ``variance`` (n - 1)."""
    n = F.size(col)
    mean = _sum(F.col(col)) / n
    with_mean = norm.withColumn("base_mean", mean)
    ss = F.aggregate(col, F.lit(0.0).cast("double"), lambda acc, x: acc + (x - F.col("base_mean")) * (x - F.col("base_mean")))
    return with_mean.withColumn("variance", F.when(n > 1, ss / (n - 1)))


def condition_mean_ratio(
    norm: DataFrame, conditions: Sequence[str], numerator: str, denominator: str, col: str = "norm"
) -> DataFrame:
    """Descriptive ``log2((mean q of numerator samples + 1) / (mean q of denominator samples + 1))``.

    A depth-corrected effect size, not a model fold change.
    """
    cond = F.array(*[F.lit(c) for c in conditions])

    def group_mean(level: str) -> Column:
        picked = F.filter(F.arrays_zip(F.col(col).alias("q"), cond.alias("c")), lambda z: z["c"] == level)
        return _sum(F.transform(picked, lambda z: z["q"])) / F.size(picked)

    return norm.withColumn("ratio", F.log2((group_mean(numerator) + 1.0) / (group_mean(denominator) + 1.0)))


def transcripts_per_million(arrays: DataFrame, lengths: DataFrame, n_samples: int) -> DataFrame:
    """Add ``length`` and ``tpm`` to per-gene ``counts``: each sample's counts per exonic base, scaled to a sum of 10^6.

    A gene without a length has null ``tpm`` and stays out of the sums; a
    sample whose sum is 0 has null ``tpm`` throughout.
    """
    rated = arrays.join(lengths, "gene_id", "left").withColumn("_rates", F.transform("counts", lambda k: k / F.col("length")))
    sums = rated.select(F.posexplode("_rates").alias("i", "rate")).groupBy("i").agg(F.sum("rate").alias("total")).collect()
    totals = {r["i"]: r["total"] for r in sums}
    total = array_literal([totals.get(i) or None for i in range(n_samples)], "double")
    return rated.withColumn("tpm", F.zip_with("_rates", total, lambda r, t: 1e6 * r / t)).drop("_rates")
