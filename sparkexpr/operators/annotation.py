"""GTF features, transcript models (BED12) and derived annotation tables.

The annotation grows with the gene count only (about 10^6 rows for a
mammalian genome), so its derived tables are broadcast behind checked
bounds when joined to reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.gtf import attribute, attribute_pairs
from .intervals import first_covered

RECORD_KEY = ("chrom", "feature", "start", "end", "strand", "gene_id", "transcript_id")


def parse_gtf(rows: DataFrame) -> DataFrame:
    """Typed features with parsed attributes; records equal in the key columns merge.

    ``rows`` has the nine GTF columns (``seqname, source, feature, start, end,
    score, strand, frame, attribute``).  ``attrs`` maps each key to its sorted
    distinct values over the merged records; ``source`` is the least; starts
    become 0-based; ``.`` scores and frames become null.  Missing gene or
    transcript rows are not inferred.
    """
    typed = rows.select(
        F.col("seqname").alias("chrom"),
        "source",
        "feature",
        (F.col("start") - 1).cast("long").alias("start"),
        F.col("end").cast("long").alias("end"),
        F.when(F.col("score") != ".", F.col("score").cast("double")).alias("score"),
        "strand",
        F.when(F.col("frame") != ".", F.col("frame").cast("int")).alias("frame"),
        attribute("attribute", "gene_id").alias("gene_id"),
        attribute("attribute", "transcript_id").alias("transcript_id"),
        attribute_pairs("attribute").alias("_pairs"),
    )
    merged = typed.groupBy(*RECORD_KEY).agg(
        F.min("source").alias("source"),
        F.min("score").alias("score"),
        F.min("frame").alias("frame"),
        F.flatten(F.collect_list("_pairs")).alias("_pairs"),
    )
    keys = F.array_sort(F.array_distinct(F.transform("_pairs", lambda p: p["key"])))

    def entry(k):
        values = F.transform(F.filter("_pairs", lambda p: p["key"] == k), lambda p: p["value"])
        return F.struct(k.alias("key"), F.array_sort(F.array_distinct(values)).alias("value"))

    return merged.select(
        "chrom", "source", "feature", "start", "end", "score", "strand", "frame", "gene_id", "transcript_id",
        F.map_from_entries(F.transform(keys, entry)).alias("attrs"),
    )


def raw_features(rows: DataFrame) -> DataFrame:
    """Light projection of GTF rows used by the read jobs: 0-based half-open coordinates and ids."""
    return rows.select(
        F.col("seqname").alias("chrom"),
        "feature",
        (F.col("start") - 1).cast("long").alias("start"),
        F.col("end").cast("long").alias("end"),
        "strand",
        attribute("attribute", "gene_id").alias("gene_id"),
        attribute("attribute", "transcript_id").alias("transcript_id"),
    )


def gene_lengths(rows: DataFrame) -> DataFrame:
    """Distinct exonic bases per gene id (version included): ``gene_id, length``."""
    ex = exons(rows).select("gene_id", "chrom", "start", "end").distinct()
    return first_covered(ex, ["gene_id", "chrom"]).groupBy("gene_id").agg(F.sum(F.col("end") - F.col("start")).alias("length"))


def exons(rows: DataFrame) -> DataFrame:
    """Distinct exon intervals with their gene, transcript and strand."""
    return raw_features(rows).filter(F.col("feature") == "exon").drop("feature").distinct()


def transcript_models(rows: DataFrame) -> DataFrame:
    """One BED12 row per transcript that has a ``transcript`` record.

    Exons (repeats once) ordered by start give the blocks, with starts
    relative to the transcript start; the thick span is the CDS span, or the
    transcript span without CDS.  Output columns follow BED12: ``chrom,
    start, end, name, score, strand, thick_start, thick_end, rgb,
    block_count, block_sizes, block_starts``.
    """
    f = raw_features(rows)
    tx = f.filter(F.col("feature") == "transcript").groupBy("transcript_id").agg(
        F.first("chrom").alias("chrom"), F.min("start").alias("start"), F.max("end").alias("end"), F.first("strand").alias("strand")
    )
    ex = f.filter(F.col("feature") == "exon").select("transcript_id", F.col("start").alias("s"), F.col("end").alias("e")).distinct()
    blocks = ex.groupBy("transcript_id").agg(F.array_sort(F.collect_list(F.struct("s", "e"))).alias("_ex"))
    cds = f.filter(F.col("feature") == "CDS").groupBy("transcript_id").agg(F.min("start").alias("_cs"), F.max("end").alias("_ce"))
    j = tx.join(blocks, "transcript_id", "left").join(cds, "transcript_id", "left")
    exl = F.coalesce(F.col("_ex"), F.array().cast("array<struct<s:bigint,e:bigint>>"))
    return j.select(
        "chrom",
        "start",
        "end",
        F.col("transcript_id").alias("name"),
        F.lit(0).alias("score"),
        "strand",
        F.coalesce("_cs", "start").alias("thick_start"),
        F.coalesce("_ce", "end").alias("thick_end"),
        F.lit("0,0,0").alias("rgb"),
        F.size(exl).cast("int").alias("block_count"),
        F.transform(exl, lambda x: x["e"] - x["s"]).alias("block_sizes"),
        F.transform(exl, lambda x: x["s"] - F.col("start")).alias("block_starts"),
    )


def splice_sites(rows: DataFrame) -> DataFrame:
    """Annotated splice sites: ``chrom, pos, side`` with side ``start`` (0-based intron start = end of
    every exon but the last of its transcript) or ``end`` (start of every exon but the first)."""
    f = raw_features(rows)
    tx = f.filter(F.col("feature") == "transcript").select("transcript_id").distinct()
    ex = f.filter(F.col("feature") == "exon").join(tx, "transcript_id", "left_semi").select("chrom", "transcript_id", "start", "end").distinct()
    w = Window.partitionBy("transcript_id")
    ex = ex.withColumn("_first", F.min("start").over(w)).withColumn("_last", F.max("start").over(w))
    starts = ex.filter(F.col("start") != F.col("_last")).select("chrom", F.col("end").alias("pos"), F.lit("start").alias("side"))
    ends = ex.filter(F.col("start") != F.col("_first")).select("chrom", F.col("start").alias("pos"), F.lit("end").alias("side"))
    return starts.unionByName(ends).distinct()


def annotated_introns(rows: DataFrame) -> DataFrame:
    """``chrom, start, end`` (0-based, half open) of the gaps between neighbouring exons of a transcript."""
    exon = raw_features(rows).filter(F.col("feature") == "exon").select("chrom", "transcript_id", "start", "end").distinct()
    following = F.lead("start").over(Window.partitionBy("chrom", "transcript_id").orderBy("start", "end"))
    return exon.select("chrom", F.col("end").alias("start"), following.alias("end")).filter(F.col("end") > F.col("start")).distinct()


def transcript_spans(rows: DataFrame) -> DataFrame:
    """``r_chrom, r_start, r_end, r_strand, transcript_id`` of transcript records."""
    f = raw_features(rows).filter(F.col("feature") == "transcript")
    return f.select(
        F.col("chrom").alias("r_chrom"), F.col("start").alias("r_start"), F.col("end").alias("r_end"),
        F.col("strand").alias("r_strand"), "transcript_id"
    ).distinct()
