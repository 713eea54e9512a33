"""Exon skipping: how often reads keep an exon and how often they splice over it.

Counts are summed per junction before any join, so a highly expressed gene
brings no more rows than it has junctions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def inner_exons(exons: DataFrame) -> DataFrame:
    """Distinct exons ``gene_id, chrom, start, end`` that lie between two others of some transcript."""
    transcript = Window.partitionBy("gene_id", "chrom", "transcript_id")
    between = (F.min("end").over(transcript) <= F.col("start")) & (F.max("start").over(transcript) >= F.col("end"))
    inner = exons.where("transcript_id is not null").withColumn("inner", between).where("inner")
    return inner.select("gene_id", "chrom", "start", "end").distinct()


def exon_skipping(events: DataFrame, exons: DataFrame, conditions: DataFrame, treated: str, control: str) -> DataFrame:
    """Share of reads that keep each skipped exon, in two conditions.

    ``events``: introns of reads, ``sample, unit, rname, start, end``.
    ``exons``: ``gene_id, transcript_id, chrom, start, end``.  ``conditions``:
    ``sample, unit, condition``; a unit listed under both counts for both.  All
    coordinates are 0-based and half-open.

    An intron that borders on an exon includes it; one that holds the exon and
    joins two others of its gene skips it.  An included exon shows at both its
    ends, hence half of the inclusions count.  Returns a row per exon that is
    skipped at least once: ``gene_id, chrom, start, end``, ``inclusion``,
    ``skipping`` and ``psi`` with the endings ``_treated`` and ``_control``, and
    ``delta_psi``.  Without events of a condition its ``psi`` is null.
    """
    wanted = conditions.where(F.col("condition").isin(treated, control)).select("sample", "unit", "condition").distinct()
    per_unit = events.groupBy("sample", "unit", "rname", "start", "end").agg(F.count("*").alias("n")).join(wanted, ["sample", "unit"])
    sums = {c: F.sum(F.when(F.col("condition") == name, F.col("n")).otherwise(0)) for c, name in (("treated", treated), ("control", control))}
    junctions = per_unit.groupBy(F.col("rname").alias("chrom"), F.col("start").alias("from"), F.col("end").alias("to"))
    junctions = junctions.agg(*(total.alias(c) for c, total in sums.items()))

    inner, exon = inner_exons(exons), ["gene_id", "chrom", "start", "end"]
    ends = exons.select("gene_id", "chrom", F.col("end").alias("from")).distinct()
    starts = exons.select("gene_id", "chrom", F.col("start").alias("to")).distinct()
    joining = junctions.join(ends, ["chrom", "from"]).join(starts, ["gene_id", "chrom", "to"])
    over = joining.join(inner, ["gene_id", "chrom"]).where("`from` <= start and `to` >= end")
    out = over.groupBy(*exon).agg(*(F.sum(c).alias(f"skipping_{c}") for c in sums))
    for side, edge in (("to", "start"), ("from", "end")):
        touching = junctions.groupBy("chrom", F.col(side).alias(edge)).agg(*(F.sum(c).alias(f"{side}_{c}") for c in sums))
        out = out.join(touching, ["chrom", edge], "left")
    for c in sums:
        kept = F.coalesce(F.col(f"to_{c}"), F.lit(0)) + F.coalesce(F.col(f"from_{c}"), F.lit(0))
        out = out.withColumn(f"inclusion_{c}", kept).withColumn(f"psi_{c}", F.try_divide(kept / 2, kept / 2 + F.col(f"skipping_{c}")))
    counts = [f"{kind}_{c}" for c in sums for kind in ("inclusion", "skipping")]
    return out.select(*exon, *counts, "psi_treated", "psi_control", (F.col("psi_treated") - F.col("psi_control")).alias("delta_psi"))
