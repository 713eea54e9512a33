"""Alignment quality metrics per unit, as conditional aggregates, histograms and interval joins.

"Usable" records are mapped, primary, not duplicates and not QC-failed
(``flag & 0x704 == 0``).  Every metric is a grouped aggregate keyed by unit
(with partial aggregation before the exchange), so a hot gene or unit never
gathers its reads in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import cigar as CG
from ..session import shared_dir
from .alignments import placements, record_blocks
from .intervals import MAX_BROADCAST_ROWS, overlap_join

STAT_METRICS = (
    "total", "qc_failed", "duplicate", "secondary", "unmapped", "non_unique", "unique",
    "read1", "read2", "reverse", "forward", "spliced", "non_spliced", "proper_pair", "mate_other_chrom",
)


#: Marks a table of records without repeats, see ``records_once``.
ONCE = "repeats_removed"


def records_once(aln: DataFrame) -> DataFrame:
    """Distinct records with the columns that the metrics of this module and the fragment counts read.

    Write the result and give it to several metrics in place of the reads: they
    then neither scan the reads nor remove repeats again.
    """
    once = distinct_records(aln.withColumn("nh", CG.nh_tag("tags")), "seq")
    columns = ("sample", "unit", "qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext", "seq", "nh")
    return once.select(*columns, F.lit(True).alias(ONCE))


def distinct_records(aln: DataFrame, *kept: str) -> DataFrame:
    """Exact repeats once.  Wide columns (sequence, qualities, tags) are compared by a SHA-256 digest
    made before the shuffle; of them only those in ``kept`` come back."""
    if ONCE in aln.columns:
        return aln
    wide = [c for c in ("seq", "qual", "tags") if c in aln.columns]
    short = [c for c in aln.columns if c not in wide or c in kept]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*wide)), 256)) if wide else F.lit(0)
    return aln.select(*short, digest.alias("_digest")).distinct().drop("_digest")


def alignment_stats(aln: DataFrame, min_mapq: int = 30) -> DataFrame:
    """Records per unit by first matching class, and unique records split by mate, strand,
    splicing and pairing: ``sample, unit, metric, records`` (0 when none)."""
    r = distinct_records(aln)
    f = F.col("flag")
    cls = (
        F.when(CG.has_flag(f, CG.QC_FAIL), "qc_failed")
        .when(CG.has_flag(f, CG.DUPLICATE), "duplicate")
        .when(CG.has_flag(f, CG.SECONDARY), "secondary")
        .when(CG.has_flag(f, CG.UNMAPPED), "unmapped")
        .when(F.col("mapq") < min_mapq, "non_unique")
        .otherwise("unique")
    )
    r = r.withColumn("_cls", cls)
    u = F.col("_cls") == "unique"
    conds = {
        "total": F.lit(True),
        "qc_failed": F.col("_cls") == "qc_failed",
        "duplicate": F.col("_cls") == "duplicate",
        "secondary": F.col("_cls") == "secondary",
        "unmapped": F.col("_cls") == "unmapped",
        "non_unique": F.col("_cls") == "non_unique",
        "unique": u,
        "read1": u & CG.has_flag(f, CG.READ1),
        "read2": u & CG.has_flag(f, CG.READ2),
        "reverse": u & CG.has_flag(f, CG.REVERSE),
        "forward": u & ~CG.has_flag(f, CG.REVERSE),
        "spliced": u & F.col("cigar").contains("N"),
        "non_spliced": u & ~F.col("cigar").contains("N"),
        "proper_pair": u & CG.has_flag(f, CG.PROPER),
        "mate_other_chrom": u & (F.col("rnext") != "=") & (F.col("rnext") != "*"),
    }
    wide = r.groupBy("sample", "unit").agg(*[F.count_if(conds[m]).alias(m) for m in STAT_METRICS])
    return wide.unpivot(["sample", "unit"], list(STAT_METRICS), "metric", "records")


def usable_records(aln: DataFrame, min_mapq: int | None = 30, exact_mapq: int | None = None, kept: tuple[str, ...] = ()) -> DataFrame:
    """Usable records (mapped, primary, not duplicate, not QC-failed) passing the MAPQ rule, exact
    repeats once.  The filters look at one row each, so they run before the repeat removal and
    reach the scan; only passing rows are shuffled."""
    r = aln.filter(CG.usable("flag"))
    if exact_mapq is not None:
        r = r.filter(F.col("mapq") == exact_mapq)
    elif min_mapq is not None:
        r = r.filter(F.col("mapq") >= min_mapq)
    return distinct_records(r, *kept)


def gc_histogram(aln: DataFrame, min_mapq: int = 30) -> DataFrame:
    """Usable reads per unit by GC percentage, rounded half away from zero to two decimals."""
    r = usable_records(aln, min_mapq, kept=("seq",))
    gc = F.length("seq") - F.length(F.regexp_replace("seq", "[GCgc]", ""))
    pct = F.round(F.lit(100.0) * gc / F.length("seq"), 2)
    return r.filter(F.length("seq") > 0).groupBy("sample", "unit", pct.alias("gc")).agg(F.count(F.lit(1)).alias("reads"))


def read_duplication(aln: DataFrame, min_mapq: int = 30) -> DataFrame:
    """Copy-number histograms by identical sequence and by identical mapped blocks (strand ignored):
    ``sample, unit, method, copies, n``."""
    r = usable_records(aln, min_mapq, kept=("seq",))
    by_seq = r.groupBy("sample", "unit", "seq").agg(F.count(F.lit(1)).alias("copies")).withColumn("method", F.lit("sequence"))
    pos_key = F.struct(F.col("rname"), CG.blocks("cigar", F.col("pos") - 1))
    by_pos = r.groupBy("sample", "unit", pos_key.alias("_k")).agg(F.count(F.lit(1)).alias("copies")).withColumn("method", F.lit("position"))
    both = by_seq.select("sample", "unit", "method", "copies").unionByName(by_pos.select("sample", "unit", "method", "copies"))
    return both.groupBy("sample", "unit", "method", "copies").agg(F.count(F.lit(1)).alias("n"))


JUNCTION_CLASSES = ("known", "partial_novel", "complete_novel")


def junction_events(aln: DataFrame, min_mapq: int = 255, min_intron: int = 50) -> DataFrame:
    """Introns of usable reads with ``mapq == min_mapq``: ``sample, unit, qname, flag, rname, start, end``
    (one row per event)."""
    r = usable_records(aln, None, exact_mapq=min_mapq)
    ev = r.select("sample", "unit", "qname", "flag", "pos", "rname", F.explode(CG.introns("cigar", F.col("pos") - 1)).alias("iv"))
    ev = ev.select("sample", "unit", "qname", "flag", "pos", "rname", F.col("iv.start").alias("start"), F.col("iv.end").alias("end"))
    return ev.filter(F.col("end") - F.col("start") >= min_intron)


def _broadcast_if_bounded(annotation: DataFrame):
    """``F.broadcast`` when the annotation table is within the broadcast row bound, else a no-op
    (the join then shuffles on its keys)."""
    if annotation.count() <= MAX_BROADCAST_ROWS:
        return F.broadcast
    return lambda df: df


def junction_annotation(aln: DataFrame, sites: DataFrame, min_mapq: int = 255, min_intron: int = 50) -> DataFrame:
    """Splice junctions classed by how many of their ends are annotated splice sites:
    ``sample, unit, class, events, junctions``.  ``sites`` is ``chrom, pos, side``."""
    ev = junction_events(aln, min_mapq, min_intron)
    small = _broadcast_if_bounded(sites)
    s = small(sites.filter(F.col("side") == "start").select(F.col("chrom").alias("_c1"), F.col("pos").alias("_p1"), F.lit(1).alias("_ks")))
    e = small(sites.filter(F.col("side") == "end").select(F.col("chrom").alias("_c2"), F.col("pos").alias("_p2"), F.lit(1).alias("_ke")))
    j = ev.join(s, (F.col("rname") == F.col("_c1")) & (F.col("start") == F.col("_p1")), "left").join(
        e, (F.col("rname") == F.col("_c2")) & (F.col("end") == F.col("_p2")), "left"
    )
    n = F.coalesce("_ks", F.lit(0)) + F.coalesce("_ke", F.lit(0))
    cls = F.when(n == 2, "known").when(n == 1, "partial_novel").otherwise("complete_novel")
    return j.groupBy("sample", "unit", cls.alias("class")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("rname", "start", "end").alias("junctions")
    )


def junction_saturation(aln: DataFrame, introns: DataFrame, min_mapq: int = 255, min_intron: int = 50, step: int = 5, seed: int = 1) -> DataFrame:
    """Junctions seen in nested 5%..100% samples of splice events: ``sample, unit, percent, class, junctions``.

    Each event draws a fixed hash bucket from (seed, its record and intron),
    so a sample at p percent is every event with bucket < p and the
    samples are nested.  A junction is seen at the smallest percent of any of
    its events; running sums over percents give the saturation curve, with a
    row for every step of every unit that has events.  Known means that the
    junction is one of the annotated ``introns (chrom, start, end)``: a
    skipped exon joins two known sites and is still novel.
    """
    ev = junction_events(aln, min_mapq, min_intron)
    bucket = F.pmod(F.xxhash64(F.lit(seed), "sample", "unit", "qname", "flag", "pos", "rname", "start", "end"), F.lit(100))
    ev = ev.withColumn("_pct", ((F.floor(bucket / step) + 1) * step).cast("int"))
    first = ev.groupBy("sample", "unit", "rname", "start", "end").agg(F.min("_pct").alias("percent"))
    pairs = introns.select(F.col("chrom").alias("rname"), "start", "end", F.lit(True).alias("_pair")).distinct()
    known = first.join(_broadcast_if_bounded(pairs)(pairs), ["rname", "start", "end"], "left")
    seen = known.groupBy("sample", "unit", "percent").agg(
        F.count(F.lit(1)).alias("all"), F.count("_pair").alias("known"), F.count_if(F.col("_pair").isNull()).alias("novel")
    )
    steps = seen.select("sample", "unit").distinct().withColumn("percent", F.explode(F.sequence(F.lit(step), F.lit(100), F.lit(step))))
    per = steps.join(seen, ["sample", "unit", "percent"], "left").fillna(0, ["all", "known", "novel"])
    long = per.unpivot(["sample", "unit", "percent"], ["all", "known", "novel"], "class", "n")
    cum = Window.partitionBy("sample", "unit", "class").orderBy("percent").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return long.withColumn("junctions", F.sum("n").over(cum)).select("sample", "unit", "percent", "class", "junctions")


def infer_strandedness(aln: DataFrame, transcripts: DataFrame, min_mapq: int = 30) -> DataFrame:
    """Shares of usable transcript-overlapping records fitting the sense or antisense protocol.

    ``transcripts`` is ``r_chrom, r_start, r_end, r_strand``.  A record over
    transcripts on both strands is undetermined.  Mate 1 (or single-end) on
    the transcript strand, or mate 2 on the opposite strand, fits sense.
    """
    key = ["sample", "unit", "flag", "rname", "pos", "cigar", "n"]
    hits = overlap_join(record_blocks(placements(usable_records(aln, min_mapq), "flag")), transcripts.select("r_chrom", "r_start", "r_end", "r_strand"))
    per = hits.groupBy(*key).agg(F.collect_set("r_strand").alias("_ts"))
    s = CG.read_strand("flag")
    mate2 = CG.has_flag("flag", CG.READ2)
    t = F.col("_ts")[0]
    sense = F.when(mate2, s != t).otherwise(s == t)
    cls = F.when(F.size("_ts") > 1, "undetermined").when(sense, "sense").otherwise("antisense")
    c = per.withColumn("_c", cls)
    agg = c.groupBy("sample", "unit").agg(
        F.sum("n").alias("records"),
        F.sum(F.when(F.col("_c") == "sense", F.col("n")).otherwise(0)).alias("_s"),
        F.sum(F.when(F.col("_c") == "antisense", F.col("n")).otherwise(0)).alias("_a"),
        F.sum(F.when(F.col("_c") == "undetermined", F.col("n")).otherwise(0)).alias("_u"),
    )
    return agg.select(
        "sample", "unit",
        (F.col("_s") / F.col("records")).alias("sense"),
        (F.col("_a") / F.col("records")).alias("antisense"),
        (F.col("_u") / F.col("records")).alias("undetermined"),
        "records",
    )


def inner_distance(aln: DataFrame, exon_models: DataFrame, transcripts: DataFrame, min_mapq: int = 30, lo: int = -250, hi: int = 250, step: int = 5) -> DataFrame:
    """Histogram of mate inner distances per unit: ``sample, unit, bin_start, bin_end, pairs``.

    For each usable properly ordered pair (the leftmost mate, mate on the
    same contig), the inner distance is the gap between the end of the left
    mate's last block and the right mate's start (negative when they
    overlap).  When both ends lie in one transcript, only exonic bases of the
    gap count (``exon_models``: ``transcript_id, r_chrom, r_start, r_end`` of
    exons).  Distances outside ``[lo, hi)`` fall in the edge bins.
    """
    r = usable_records(aln, min_mapq).filter(CG.has_flag("flag", CG.PAIRED) & (F.col("rnext") == "="))
    left = r.filter((F.col("pos") < F.col("pnext")) | ((F.col("pos") == F.col("pnext")) & CG.has_flag("flag", CG.READ1)))
    b = CG.blocks("cigar", F.col("pos") - 1)
    left = left.withColumn("_end", F.element_at(b, -1)["end"]).withColumn("_mstart", F.col("pnext") - 1)
    left = left.select("sample", "unit", "rname", "_end", "_mstart").withColumn("_pid", F.monotonically_increasing_id())
    left = left.withColumn("_gap", F.col("_mstart") - F.col("_end"))
    # Pair ids come from row positions after a shuffle, which a recomputation may reorder; the
    # branches below join on them, so the numbered pairs are written once to the shared folder.
    shared_dir(left.sparkSession)
    left = left.checkpoint(eager=True)
    ends = left.select("_pid", F.col("rname").alias("chrom"), F.col("_end").alias("start"), (F.col("_end") + 1).alias("end"))
    starts = left.select("_pid", F.col("rname").alias("chrom"), F.col("_mstart").alias("start"), (F.col("_mstart") + 1).alias("end"))
    tx = transcripts.select("r_chrom", "r_start", "r_end", "transcript_id")
    in_a = overlap_join(ends, tx).select("_pid", "transcript_id")
    in_b = overlap_join(starts, tx).select("_pid", "transcript_id")
    shared = in_a.join(in_b, ["_pid", "transcript_id"]).groupBy("_pid").agg(F.min("transcript_id").alias("transcript_id"))
    gaps = left.filter(F.col("_gap") > 0).join(shared, "_pid").select(
        "_pid", "transcript_id", F.col("rname").alias("chrom"), F.col("_end").alias("start"), F.col("_mstart").alias("end")
    )
    ex = exon_models.select(F.col("transcript_id").alias("_tx"), "r_chrom", "r_start", "r_end")
    ov = overlap_join(gaps, ex).filter(F.col("_tx") == F.col("transcript_id"))
    exonic = ov.groupBy("_pid").agg(F.sum(F.least("end", "r_end") - F.greatest("start", "r_start")).alias("_exonic"))
    d = left.join(shared.select("_pid", F.lit(True).alias("_same")), "_pid", "left").join(exonic, "_pid", "left")
    dist = F.when(F.col("_same") & (F.col("_gap") > 0), F.coalesce("_exonic", F.lit(0))).otherwise(F.col("_gap"))
    binned = F.least(F.greatest(F.floor((dist - lo) / step), F.lit(0)), F.lit((hi - lo) // step - 1)) * step + lo
    h = d.groupBy("sample", "unit", binned.cast("long").alias("bin_start")).agg(F.count(F.lit(1)).alias("pairs"))
    return h.withColumn("bin_end", F.col("bin_start") + step).select("sample", "unit", "bin_start", "bin_end", "pairs")


def region_classes(features: DataFrame, flanks: Sequence[int] = (1000, 5000, 10000)) -> DataFrame:
    """Genome intervals by class with priority: CDS, 5' UTR, 3' UTR, other (non-coding) exon,
    intron, then upstream and downstream flanks (1, 5, 10 kb) of transcripts: ``r_chrom, r_start, r_end, class, priority``.

    ``features`` is the light GTF projection (``chrom, feature, start, end, strand, transcript_id``).
    """
    def sel(feat, cls, pri):
        return features.filter(F.col("feature") == feat).select(
            F.col("chrom").alias("r_chrom"), F.col("start").alias("r_start"), F.col("end").alias("r_end"),
            F.lit(cls).alias("class"), F.lit(pri).alias("priority"),
        )

    parts = [sel("CDS", "CDS", 0), sel("five_prime_utr", "5UTR", 1), sel("three_prime_utr", "3UTR", 2), sel("exon", "noncoding_exon", 3)]
    tx = features.filter(F.col("feature") == "transcript")
    parts.append(tx.select(F.col("chrom").alias("r_chrom"), F.col("start").alias("r_start"), F.col("end").alias("r_end"), F.lit("intron").alias("class"), F.lit(4).alias("priority")))
    pri = 5
    for k in flanks:
        up_s = F.when(F.col("strand") == "-", F.col("end")).otherwise(F.greatest(F.col("start") - k, F.lit(0)))
        up_e = F.when(F.col("strand") == "-", F.col("end") + k).otherwise(F.col("start"))
        dn_s = F.when(F.col("strand") == "-", F.greatest(F.col("start") - k, F.lit(0))).otherwise(F.col("end"))
        dn_e = F.when(F.col("strand") == "-", F.col("start")).otherwise(F.col("end") + k)
        label = f"{k // 1000}kb"
        parts.append(tx.select(F.col("chrom").alias("r_chrom"), up_s.alias("r_start"), up_e.alias("r_end"), F.lit(f"TSS_up_{label}").alias("class"), F.lit(pri).alias("priority")))
        parts.append(tx.select(F.col("chrom").alias("r_chrom"), dn_s.alias("r_start"), dn_e.alias("r_end"), F.lit(f"TES_down_{label}").alias("class"), F.lit(pri + 1).alias("priority")))
        pri += 2
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("r_end") > F.col("r_start"))


def read_distribution(aln: DataFrame, classes: DataFrame) -> DataFrame:
    """Usable block midpoints assigned to their highest-priority region class:
    ``sample, unit, class, tags, class_bases, tags_per_kb``.

    Intron means inside a transcript but in no exon-derived class; unassigned
    midpoints fall in ``other``.  ``class_bases`` is the genome length where the
    class is the highest-priority one, so tags and bases follow the same rule.
    """
    blocks = record_blocks(placements(usable_records(aln, None)))
    mid = F.floor((F.col("start") + F.col("end")) / 2).cast("long")
    points = blocks.select("sample", "unit", "chrom", mid.alias("start"), (mid + 1).alias("end"), "n")
    shared_dir(classes.sparkSession)
    pieces = exclusive_regions(classes).checkpoint()
    # A point lies in one piece at most, so what no class claims is the rest of the unit's points.
    claimed = overlap_join(points, pieces).groupBy("sample", "unit", "class").agg(F.sum("n").alias("tags"))
    rest = points.select("sample", "unit", F.col("n").alias("tags")).union(claimed.select("sample", "unit", -F.col("tags")))
    other = rest.groupBy("sample", "unit").agg(F.sum("tags").alias("tags")).filter(F.col("tags") > 0).withColumn("class", F.lit("other"))
    j = claimed.unionByName(other).join(F.broadcast(_lengths(pieces)), "class", "left")
    return j.select("sample", "unit", "class", "tags", "class_bases", F.when(F.col("class_bases") > 0, F.col("tags") * 1000.0 / F.col("class_bases")).alias("tags_per_kb"))


def exclusive_regions(classes: DataFrame, span: int = 1_000_000) -> DataFrame:
    """Disjoint pieces of the genome, each with the class of highest priority there: ``r_chrom, r_start, r_end, class``.

    Intervals are cut into spans of the genome.  One task paints a span base by
    base, the highest priority last, and reads off the runs.
    """
    spans = F.explode(F.sequence(F.floor(F.col("r_start") / span), F.floor((F.col("r_end") - 1) / span)))
    cut = classes.select("r_chrom", "r_start", "r_end", "class", "priority", spans.alias("_span")).select(
        "r_chrom", "_span", "class", "priority",
        F.greatest(F.col("r_start") - F.col("_span") * span, F.lit(0)).alias("low"), F.least(F.col("r_end") - F.col("_span") * span, F.lit(span)).alias("high"),
    )

    def paint(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["priority", "class"], ascending=False)
        codes, names = pd.factorize(pdf["class"])
        bases = np.full(span, -1, dtype=np.int16)
        for low, high, code in zip(pdf["low"], pdf["high"], codes):
            bases[low:high] = code
        starts = np.flatnonzero(np.diff(bases, prepend=-2))
        ends, found = np.append(starts[1:], span), bases[starts]
        held, offset = found >= 0, int(pdf["_span"].iloc[0]) * span
        return pd.DataFrame({"r_chrom": pdf["r_chrom"].iloc[0], "r_start": starts[held] + offset, "r_end": ends[held] + offset, "class": names[found[held]]})

    return cut.distinct().groupBy("r_chrom", "_span").applyInPandas(paint, "r_chrom string, r_start long, r_end long, class string")


def _lengths(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("class").agg(F.sum(F.col("r_end") - F.col("r_start")).alias("class_bases"))


def exclusive_length(classes: DataFrame, span: int = 1_000_000) -> DataFrame:
    """Genome length per class without the bases of classes of higher priority: ``class, class_bases``."""
    lengths = classes.select("class").distinct().join(_lengths(exclusive_regions(classes, span)), "class", "left")
    return lengths.fillna(0, ["class_bases"])
