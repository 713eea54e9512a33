"""Aligned reads: parsing, blocks, unmapped reads, coordinate sort, region queries,
per-gene read counting and the aligner's assignment summary.

Scale design: alignments are the largest table.  Work keyed by read
fragment (``sample, unit, qname``) hash-partitions once on that key, after a
map-side partial aggregate, so only small per-fragment rows (never read
sequences or qualities) are shuffled and exact repeated records, which add
nothing to a fragment's gene set, collapse before the exchange.  Annotation tables are
broadcast behind a checked bound through :mod:`.intervals`.  No operator puts
a whole unit in one task: the coordinate sort ranks records with a range
partitioning and per-partition offsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions import cigar as CG
from ..functions.arrays import array_literal
from ..session import shared_dir
from ..sources.files import finished_path, write_once
from .counts import arrays_to_long
from .intervals import overlap_join

CHROM_ORDER = [str(i) for i in range(1, 20)] + ["X", "Y", "MT"]  # reference contig order of the genome


def load_alignments(aln: DataFrame) -> DataFrame:
    """Parsed records, one per input row: 0-based ``start``, ``chrom``/``mate_chrom`` (null for ``*``),
    ``mate_start`` (null when ``pnext`` is 0) and the ``nh`` tag."""
    mapped = F.col("rname") != "*"
    return aln.select(
        "sample",
        "unit",
        F.col("qname").alias("read_id"),
        "flag",
        F.when(mapped, F.col("rname")).alias("chrom"),
        F.when(mapped, F.col("pos") - 1).alias("start"),
        "mapq",
        "cigar",
        F.when(F.col("rnext") == "=", F.col("rname")).when(F.col("rnext") != "*", F.col("rnext")).alias("mate_chrom"),
        F.when(F.col("pnext") != 0, F.col("pnext") - 1).alias("mate_start"),
        "tlen",
        CG.nh_tag("tags").alias("nh"),
    )


def alignment_blocks(aln: DataFrame) -> DataFrame:
    """One row per genome block or intron of each distinct mapped record (``kind``, ``index``, half-open span)."""
    recs = aln.filter(F.col("rname") != "*").select("sample", "unit", "qname", "flag", "rname", "pos", "cigar").dropDuplicates()
    w = recs.withColumn("_w", CG.walk("cigar", F.col("pos") - 1))
    blocks = w.select(
        "sample", "unit", "qname", "flag", "rname", "pos", "cigar", F.lit("block").alias("kind"), F.posexplode("_w.blocks").alias("index", "iv")
    )
    introns = w.select(
        "sample", "unit", "qname", "flag", "rname", "pos", "cigar", F.lit("intron").alias("kind"), F.posexplode("_w.introns").alias("index", "iv")
    )
    return blocks.unionByName(introns).select(
        "sample", "unit", "qname", "flag", F.col("rname").alias("chrom"), "pos", "cigar", "kind",
        F.col("index").cast("int"), F.col("iv.start").alias("start"), F.col("iv.end").alias("end"),
    )


def unmapped_reads(aln: DataFrame) -> DataFrame:
    """Reads that did not map, both mates if either failed, secondary records excluded.

    One row per ``(sample, unit, qname, mate)`` with ``seq`` and ``qual`` as stored (the least
    pair when differing records share a key).
    """
    f = F.col("flag")
    cond = (CG.has_flag(f, CG.UNMAPPED) | (CG.has_flag(f, CG.PAIRED) & CG.has_flag(f, CG.MATE_UNMAPPED))) & ~CG.has_flag(f, CG.SECONDARY)
    rows = aln.filter(cond).select("sample", "unit", "qname", CG.mate_number("flag").alias("mate"), "seq", "qual")
    one = rows.groupBy("sample", "unit", "qname", "mate").agg(F.min(F.struct("seq", "qual")).alias("_r"))
    return one.select("sample", "unit", "qname", "mate", "_r.seq", "_r.qual")


def contig_index(col: str = "rname", order: Sequence[str] = CHROM_ORDER) -> F.Column:
    """Sort position of a contig in header order; unknown contigs after known ones, ``*`` last."""
    m = F.create_map(*[x for i, c in enumerate(order) for x in (F.lit(c), F.lit(i))])
    return F.when(F.col(col) == "*", F.lit(len(order) + 1)).otherwise(F.coalesce(m[F.col(col)], F.lit(len(order))))


SORT_KEY = ("sample", "unit", "_ci", "rname", "pos", "qname", "flag", "cigar")


def sort_alignments(spark: SparkSession, aln: DataFrame, partitions: int | None = None, max_broadcast_groups: int = 1_000_000, contigs: Sequence[str] = CHROM_ORDER) -> DataFrame:
    """Coordinate order per unit as a dense ``rank`` per record (equal rows tie).

    ``contigs`` is the genome's contig order; others follow by name, unplaced
    records come last.

    Distinct sort keys are range-partitioned over the whole table, sorted
    within partitions and checkpointed in the shared folder, so every later
    read sees the same partitions in the same order.  Within a partition a
    unit's keys are contiguous; one aggregate gives each (partition, unit)
    its key count and first row position, the driver turns those small
    counts into offsets, and the rank is the row position plus its group's
    offset, all as built-in expressions.
    """
    keyed = aln.select("sample", "unit", "qname", "flag", "rname", "pos", "cigar").withColumn("_ci", contig_index(order=contigs))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = keyed.select(*SORT_KEY).distinct().repartitionByRange(n, *SORT_KEY).sortWithinPartitions(*SORT_KEY)
    shared_dir(spark)
    keys = keys.checkpoint(eager=True)
    local = keys.withColumn("_pid", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    groups = local.groupBy("_pid", "sample", "unit").agg(F.count(F.lit(1)).alias("n"), F.min("_row").alias("first")).collect()
    running: dict = {}
    bases = []
    for r in sorted(groups, key=lambda r: (r["_pid"], r["first"])):
        k = (r["sample"], r["unit"])
        bases.append((r["_pid"], r["sample"], r["unit"], running.get(k, 0) - r["first"] + 1))
        running[k] = running.get(k, 0) + r["n"]
    base = spark.createDataFrame(bases, "_pid int, sample string, unit string, _base long")
    if len(bases) <= max_broadcast_groups:
        base = F.broadcast(base)
    ranked = local.join(base, ["_pid", "sample", "unit"]).select(*SORT_KEY, (F.col("_row") + F.col("_base")).alias("rank"))
    return keyed.join(ranked, list(SORT_KEY)).select("sample", "unit", "qname", "flag", "rname", "pos", "cigar", "rank")


def write_sorted(spark: SparkSession, aln: DataFrame, path: str, contigs: Sequence[str] = CHROM_ORDER) -> None:
    """Write alignments per unit in coordinate order, and an index of them to ``<path>-regions``.

    The index tells which stretch of each contig a file covers; within a file,
    the row-group statistics of ``pos`` and ``_end`` do the same.
    ``read_region_files`` uses both.
    """
    end = F.element_at(CG.blocks("cigar", F.col("pos") - 1), -1)["end"]
    keyed = aln.withColumns({"_ci": contig_index(order=contigs), "_end": F.when(F.col("rname") != "*", end)})
    out = keyed.repartitionByRange("sample", "unit", "_ci", "rname", "pos").sortWithinPartitions("sample", "unit", "_ci", "rname", "pos", "qname")
    write_once(spark, path, lambda p: out.write.partitionBy("sample", "unit").parquet(p))
    written = spark.read.parquet(finished_path(spark, path)).filter(F.col("rname") != "*")
    files = written.groupBy(F.col("_metadata.file_path").alias("file"), F.col("rname").alias("chrom")).agg(
        (F.min("pos") - 1).alias("start"), F.max("_end").alias("end")
    )
    write_once(spark, f"{path.rstrip('/')}-regions", lambda p: files.write.parquet(p))


def read_region_files(spark: SparkSession, path: str, regions: DataFrame) -> DataFrame:
    """Records that may overlap ``regions (r_chrom, r_start, r_end)``, from those files of a sorted copy that can hold any.

    ``path`` is where ``write_sorted`` wrote.  Only the names of those files
    and one range for each contig reach the driver.
    """
    folder, index = (finished_path(spark, p) for p in (path, f"{path.rstrip('/')}-regions"))
    if not folder or not index:
        raise FileNotFoundError(f"no finished sorted alignments with an index in {path}")
    wanted = regions.select("r_chrom", "r_start", "r_end")
    near = overlap_join(spark.read.parquet(index), wanted).select("file").distinct()
    files = [unquote(r["file"]) for r in near.collect()]
    everything = spark.read.parquet(folder)
    # Folder names are text, even where they look like numbers.
    schema = StructType([StructField(f.name, StringType()) if f.name in ("sample", "unit") else f for f in everything.schema])
    if not files:
        return spark.createDataFrame([], schema)
    ranges = wanted.groupBy("r_chrom").agg(F.min("r_start").alias("start"), F.max("r_end").alias("end")).collect()
    inside = [(F.col("rname") == r["r_chrom"]) & (F.col("pos") <= r["end"]) & (F.col("_end") > r["start"]) for r in ranges]
    return spark.read.schema(schema).option("basePath", folder).parquet(*files).filter(reduce(or_, inside))


def record_blocks(aln: DataFrame, deletion_in_block: bool = True) -> DataFrame:
    """Mapped records with one row per genome block: adds ``chrom, start, end`` (0-based, half-open)."""
    m = aln.filter(F.col("rname") != "*")
    return m.withColumn("_b", F.explode(CG.blocks("cigar", F.col("pos") - 1, deletion_in_block))).withColumn(
        "chrom", F.col("rname")
    ).withColumn("start", F.col("_b.start")).withColumn("end", F.col("_b.end")).drop("_b")


def placements(records: DataFrame, *extra: str) -> DataFrame:
    """Mapped records counted by where and how they align: ``sample, unit, rname, pos, cigar, <extra>, n``.

    Counting starts before the shuffle, so reads piled on one place become one row.
    """
    return records.filter(F.col("rname") != "*").groupBy("sample", "unit", "rname", "pos", "cigar", *extra).agg(F.count(F.lit(1)).alias("n"))


def reads_in_regions(aln: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct mapped records whose aligned blocks overlap any region (``r_chrom, r_start, r_end``), once each."""
    recs = aln.select("sample", "unit", "qname", "flag", "rname", "pos", "cigar").dropDuplicates()
    hits = overlap_join(record_blocks(recs), regions.select("r_chrom", "r_start", "r_end"))
    return hits.select("sample", "unit", "qname", "flag", "rname", "pos", "cigar").distinct()


MODES = ("unstranded", "forward", "reverse")


def fragment_assignments(aln: DataFrame, exons: DataFrame) -> DataFrame:
    """Per fragment (``sample, unit, qname``): mapped?, NH, and the genes hit per strand mode.

    ``exons`` has ``chrom, start, end, strand, gene_id``.  Blocks cover
    ``M``, ``=`` and ``X`` bases only.  The fragment strand is mate 1's
    strand (a mate-2 record contributes the opposite of its own strand;
    single-end reads their own).  ``forward`` counts exons on the fragment
    strand, ``reverse`` exons on the opposite strand.  An exact repeated record
    hits the same genes, so repeats need no separate pass: the per-fragment
    sets absorb them.
    """
    recs = aln.select(
        "sample", "unit", "qname", "flag", "rname", "pos", "cigar", F.col("nh") if "nh" in aln.columns else CG.nh_tag("tags").alias("nh")
    )
    frag_strand = F.when(CG.has_flag("flag", CG.READ2), F.when(CG.has_flag("flag", CG.REVERSE), "+").otherwise("-")).otherwise(
        CG.read_strand("flag")
    )
    is_mapped = F.col("rname") != "*"
    cover = F.when(is_mapped, CG.blocks("cigar", F.col("pos") - 1, deletion_in_block=False))
    blocks = recs.withColumn("_fs", frag_strand).withColumn("_m", is_mapped).select(
        "sample", "unit", "qname", "_m", F.when(F.col("_m"), F.col("nh")).alias("nh"), "_fs",
        F.col("rname").alias("chrom"), F.explode_outer(cover).alias("_b"),
    ).select("sample", "unit", "qname", "_m", "nh", "_fs", "chrom", F.col("_b.start").alias("start"), F.col("_b.end").alias("end"))
    # An exon shared by several transcripts of a gene is one interval here, so the join emits one
    # row per block and gene interval rather than one per transcript.
    ex = exons.select(
        F.col("chrom").alias("r_chrom"), F.col("start").alias("r_start"), F.col("end").alias("r_end"),
        F.col("strand").alias("r_strand"), F.col("gene_id").alias("r_gene")
    ).distinct()
    hits = overlap_join(blocks, ex, how="left")
    hit = F.when(F.col("r_gene").isNotNull(), F.struct(F.col("r_gene").alias("g"), (F.col("r_strand") == F.col("_fs")).alias("same")))
    j = hits.groupBy("sample", "unit", "qname").agg(
        F.max(F.col("_m") & F.col("start").isNotNull()).alias("mapped"), F.max("nh").alias("nh"), F.collect_set(hit).alias("_hits")
    )
    genes = {
        "unstranded": F.array_distinct(F.transform("_hits", lambda h: h["g"])),
        "forward": F.array_distinct(F.transform(F.filter("_hits", lambda h: h["same"]), lambda h: h["g"])),
        "reverse": F.array_distinct(F.transform(F.filter("_hits", lambda h: ~h["same"]), lambda h: h["g"])),
    }
    return j.select(
        "sample", "unit", "qname", "mapped", "nh", *[g.alias(f"genes_{m}") for m, g in genes.items()]
    )


def gene_counts_from_fragments(frags: DataFrame, gene_ids: Sequence[str] | None, genes: DataFrame, units: Sequence[tuple[str, str]]) -> DataFrame:
    """Fragments with NH 1 hitting exactly one gene, counted per unit and gene for each mode.

    Dense: one row per listed unit and per gene of ``genes`` (``gene_id``), zeros included.
    """
    unique = frags.filter(F.col("mapped") & (F.col("nh") == 1))
    parts = []
    for m in MODES:
        c = F.col(f"genes_{m}")
        parts.append(unique.filter(F.size(c) == 1).select("sample", "unit", c[0].alias("gene_id"), F.lit(m).alias("mode")))
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2])
    counted = allp.groupBy("gene_id", "sample", "unit").agg(
        *[F.count_if(F.col("mode") == m).alias(m) for m in MODES]
    )
    keys = [f"{s}\u0000{u}" for s, u in units]
    keyed = counted.select("gene_id", F.concat_ws("\u0000", "sample", "unit").alias("sample"), F.struct(*MODES).alias("count"))
    per_gene = keyed.groupBy("gene_id").agg(F.map_from_entries(F.collect_list(F.struct("sample", "count"))).alias("_m"))
    zero = F.struct(*[F.lit(0).cast("long").alias(m) for m in MODES])
    all_genes = genes.select("gene_id").distinct().join(per_gene, "gene_id", "left")
    dense = all_genes.select("gene_id", F.transform(array_literal(keys), lambda k: F.coalesce(F.col("_m")[k], zero)).alias("counts"))
    long = arrays_to_long(dense, keys, value="counts", out="c")
    parts2 = F.split("sample", "\u0000")
    return long.select(
        parts2[0].alias("sample"), parts2[1].alias("unit"), "gene_id", *[F.col(f"c.{m}").cast("long").alias(m) for m in MODES]
    )


def assignment_summary(frags: DataFrame) -> DataFrame:
    """The aligner's summary per unit: unmapped, multimapping, no-feature and ambiguous fragments
    per strand mode, and the unique mapping rate, as ``sample, unit, metric, mode, value``."""
    uniq = F.col("mapped") & (F.col("nh") == 1)
    aggs = [
        F.count_if(~F.col("mapped")).cast("double").alias("N_unmapped|all"),
        F.count_if(F.col("mapped") & (F.coalesce(F.col("nh"), F.lit(1)) > 1)).cast("double").alias("N_multimapping|all"),
        (F.count_if(uniq) / F.count(F.lit(1))).alias("unique_rate|all"),
    ]
    for m in MODES:
        c = F.size(F.col(f"genes_{m}"))
        aggs.append(F.count_if(uniq & (c == 0)).cast("double").alias(f"N_noFeature|{m}"))
        aggs.append(F.count_if(uniq & (c > 1)).cast("double").alias(f"N_ambiguous|{m}"))
    wide = frags.groupBy("sample", "unit").agg(*aggs)
    names = [c for c in wide.columns if "|" in c]
    long = wide.unpivot(["sample", "unit"], names, "_k", "value")
    k = F.split("_k", r"\|")
    return long.select("sample", "unit", k[0].alias("metric"), k[1].alias("mode"), "value")
