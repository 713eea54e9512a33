"""Depth of aligned reads along the genome and along transcripts.

Reads become depth changes at block ends, summed per position before the
shuffle, and depth is a running sum inside fixed-width genome bins.  No task
therefore holds more than one bin's positions, however many reads lie there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .alignments import record_blocks
from .intervals import first_covered

UNIT_CHROM = ("sample", "unit", "chrom")


def binned_runs(placed: DataFrame, bin_size: int) -> DataFrame:
    """Runs of equal depth above 0, cut at bin borders: ``sample, unit, chrom, bin, start, end, depth``.

    ``placed`` comes from :func:`.alignments.placements`.
    """
    blocks = record_blocks(placed).select(*UNIT_CHROM, "n", "start", "end")
    bins = F.sequence(F.floor(F.col("start") / bin_size), F.floor((F.col("end") - 1) / bin_size))
    cut = blocks.filter("end > start").withColumn("bin", F.explode(bins))
    cut = cut.withColumn("start", F.greatest("start", F.col("bin") * bin_size)).withColumn("end", F.least("end", (F.col("bin") + 1) * bin_size))
    changes = F.explode(F.array(F.struct(F.col("start").alias("start"), F.col("n").alias("d")), F.struct(F.col("end").alias("start"), (-F.col("n")).alias("d"))))
    steps = cut.select(*UNIT_CHROM, "bin", changes.alias("c")).groupBy(*UNIT_CHROM, "bin", "c.start").agg(F.sum("c.d").alias("d")).filter("d != 0")
    w = Window.partitionBy(*UNIT_CHROM, "bin").orderBy("start")
    depth = F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return steps.select(*UNIT_CHROM, "bin", "start", F.lead("start").over(w).alias("end"), depth.alias("depth")).filter("depth > 0")


def depth_runs(placed: DataFrame, bin_size: int = 100_000) -> DataFrame:
    """Longest runs of equal depth above 0: ``sample, unit, chrom, start, end, depth`` (0-based, half-open).

    Only runs that touch a bin border can continue in the next bin; those few
    are joined up per chromosome.
    """
    runs = binned_runs(placed, bin_size).drop("bin")
    at_border = (F.col("start") % bin_size == 0) | (F.col("end") % bin_size == 0)
    w = Window.partitionBy(*UNIT_CHROM).orderBy("start")
    continues = (F.lag("end").over(w) == F.col("start")) & (F.lag("depth").over(w) == F.col("depth"))
    border = runs.filter(at_border).withColumn("_new", F.when(continues, 0).otherwise(1))
    border = border.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    joined = border.groupBy(*UNIT_CHROM, "_run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.first("depth").alias("depth")).drop("_run")
    return runs.filter(~at_border).unionByName(joined)


def coverage_track(placed: DataFrame, bin_size: int = 100_000) -> DataFrame:
    """:func:`depth_runs` with ``per_million``: depth per million records of the unit."""
    records = placed.groupBy("sample", "unit").agg(F.sum("n").alias("_records"))
    scaled = depth_runs(placed, bin_size).join(records, ["sample", "unit"])
    return scaled.withColumn("per_million", F.col("depth") * 1e6 / F.col("_records")).drop("_records")


def body_points(features: DataFrame, steps: int = 100) -> DataFrame:
    """Genome positions of the steps from the 5' to the 3' end of transcripts of at least ``steps`` bases:
    ``chrom, pos, step, transcripts`` (how many have that step there).

    ``features`` comes from :func:`.annotation.raw_features`.  Step p is exonic
    base ``ceil(p x length / steps)`` counted from the 5' end.
    """
    key = ["transcript_id", "chrom"]
    tx = features.filter("feature = 'transcript'").select(*key, "strand").distinct()
    exons = features.filter("feature = 'exon'").select(*key, "start", "end").distinct()
    group = Window.partitionBy(*key)
    size = F.col("end") - F.col("start")
    pieces = first_covered(exons, key).select(
        *key, "start", size.alias("size"), F.sum(size).over(group).alias("length"),
        F.coalesce(F.sum(size).over(group.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
    )
    each = pieces.filter(F.col("length") >= steps).join(tx, key).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
    from_five = F.ceil(F.col("step") * F.col("length") / steps)
    nth = F.when(F.col("strand") == "-", F.col("length") + 1 - from_five).otherwise(from_five)
    here = each.withColumn("_nth", nth - F.col("before")).filter((F.col("_nth") >= 1) & (F.col("_nth") <= F.col("size")))
    return here.groupBy("chrom", (F.col("start") + F.col("_nth") - 1).alias("pos"), "step").agg(F.count(F.lit(1)).alias("transcripts"))


def gene_body_coverage(placed: DataFrame, units: DataFrame, features: DataFrame, steps: int = 100, bin_size: int = 1000) -> DataFrame:
    """Reads over each step of all transcripts, per unit: ``sample, unit, step, coverage, scaled``.

    Every row of ``units`` (``sample, unit``) gets all steps.  ``scaled`` runs
    from 0 at the unit's lowest step to 1 at its highest; null if all are equal.
    """
    points = body_points(features, steps).withColumn("bin", F.floor(F.col("pos") / bin_size))
    inside = (F.col("pos") >= F.col("start")) & (F.col("pos") < F.col("end"))
    hits = binned_runs(placed, bin_size).join(points, ["chrom", "bin"]).filter(inside)
    sums = hits.groupBy("sample", "unit", "step").agg(F.sum(F.col("depth") * F.col("transcripts")).alias("coverage"))
    grid = units.select("sample", "unit").distinct().withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
    dense = grid.join(sums, ["sample", "unit", "step"], "left").fillna(0, ["coverage"])
    unit = Window.partitionBy("sample", "unit")
    low, high = F.min("coverage").over(unit), F.max("coverage").over(unit)
    return dense.withColumn("scaled", F.when(high > low, (F.col("coverage") - low) / (high - low)))
