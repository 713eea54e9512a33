"""Jobs over aligned reads and the GTF annotation.

Tables used: ``aligned_reads`` (SAM records with sample and unit),
``gene_annotation`` (GTF rows) and ``seq_units`` (sample sheet).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.gtf import attribute
from ..operators import alignments as A
from ..operators import annotation as AN
from ..operators import coverage as COV
from ..operators import qc as Q
from ..operators import splicing as SP
from ..session import new_output_dir, shared_dir
from ..sources.bed import write_tracks
from ..sources.count_files import write_unit_count_files
from ..sources.files import parquet_once, write_once
from ..sources.tables import read_table


def _aln(spark, data_dir):
    return read_table(spark, data_dir, "aligned_reads")


def _gtf(spark, data_dir):
    return read_table(spark, data_dir, "gene_annotation")


def load_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed alignment records with 0-based starts and the NH tag."""
    return A.load_alignments(_aln(spark, data_dir))


def alignment_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genome blocks and introns of every distinct mapped record."""
    return A.alignment_blocks(_aln(spark, data_dir))


def unmapped_reads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unmapped reads (both mates when either failed); written as FASTQ text per unit and mate."""
    from ..sources.fastq import write_fastq

    reads = A.unmapped_reads(_aln(spark, data_dir))
    write_fastq(spark, reads.withColumnRenamed("qname", "read_id"), out_dir or new_output_dir(spark, "unmapped"))
    return reads


def sort_alignments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coordinate rank of every record within its unit; the sorted records are written per unit."""
    aln = _aln(spark, data_dir)
    A.write_sorted(spark, aln, out_dir or new_output_dir(spark, "sorted"))
    return A.sort_alignments(spark, aln)


def _regions(gtf: DataFrame) -> DataFrame:
    gid = attribute("attribute", "gene_id")
    name = attribute("attribute", "gene_name")
    chosen = gtf.filter((F.col("feature") == "exon") & (name.startswith("mt-") | gid.rlike(r"^[^.]*7(\.|$)")))
    return chosen.select(F.col("seqname").alias("r_chrom"), (F.col("start") - 1).alias("r_start"), F.col("end").alias("r_end")).distinct()


def reads_in_regions(spark: SparkSession, data_dir: str, sorted_dir: str | None = None) -> DataFrame:
    """Records overlapping the exons of a chosen gene set (mitochondrial genes, ids ending in 7).

    With ``sorted_dir``, the output folder of ``sort_alignments``, only those
    parts of the sorted copy are read that can hold such records."""
    regions = _regions(_gtf(spark, data_dir))
    reads = A.read_region_files(spark, sorted_dir, regions) if sorted_dir else _aln(spark, data_dir)
    return A.reads_in_regions(reads, regions)


def _fragments(spark, data_dir):
    exons = AN.exons(_gtf(spark, data_dir))
    return A.fragment_assignments(_aln(spark, data_dir), exons), exons


def reads_per_gene(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count job from alignments: per unit and gene, uniquely assigned fragments for the
    unstranded, forward and reverse rules.

    Writes one aligner-style count file per unit (four summary lines, then
    genes) and the unmapped reads per unit, and returns the dense counts.
    """
    out = out_dir or new_output_dir(spark, "reads-per-gene")
    aln = _aln(spark, data_dir)
    frags, exons = _fragments(spark, data_dir)
    shared_dir(spark)
    frags = frags.checkpoint()
    units = [(r["sample"], r["unit"]) for r in aln.select("sample", "unit").distinct().orderBy("sample", "unit").collect()]
    counts = A.gene_counts_from_fragments(frags, None, exons, units)
    summary = A.assignment_summary(frags)
    lab = summary.filter(F.col("metric").startswith("N_"))
    wide = lab.groupBy("sample", "unit", "metric").pivot("mode", ["all", *A.MODES]).agg(F.first("value"))
    as_counts = wide.select(
        "sample", "unit", F.col("metric").alias("gene_id"),
        *[F.coalesce(F.col(m), F.col("all")).cast("long").alias(m) for m in A.MODES]
    )
    write_unit_count_files(spark, counts, as_counts, f"{out}/counts")
    unmapped_reads(spark, data_dir, f"{out}/unmapped")
    return counts


def assignment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The aligner's four summary counts per strand mode and the unique mapping rate, per unit."""
    frags, _ = _fragments(spark, data_dir)
    return A.assignment_summary(frags)


def alignment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records by first matching class and unique records split by mate, strand, splicing and pairing."""
    return Q.alignment_stats(_aln(spark, data_dir))


def gc_content_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable reads per GC percentage, per unit."""
    return Q.gc_histogram(_aln(spark, data_dir))


def read_duplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy-number histograms by sequence and by mapped position."""
    return Q.read_duplication(_aln(spark, data_dir))


def junction_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splice junctions of usable unique reads classed against annotated splice sites."""
    return Q.junction_annotation(_aln(spark, data_dir), AN.splice_sites(_gtf(spark, data_dir)))


def junction_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known, novel and all junctions in nested 5..100 percent samples of splice events."""
    return Q.junction_saturation(_aln(spark, data_dir), AN.annotated_introns(_gtf(spark, data_dir)))


def exon_skipping(spark: SparkSession, data_dir: str, treated: str = "KO", control: str = "Control") -> DataFrame:
    """How often each exon that some reads skip is kept in KO and in Control samples; coordinates as in the annotation."""
    events, units = Q.junction_events(_aln(spark, data_dir)), read_table(spark, data_dir, "seq_units")
    found = SP.exon_skipping(events, AN.exons(_gtf(spark, data_dir)), units, treated, control)
    named = {c: c.replace("_treated", "_ko") for c in found.columns} | {"chrom": "seqname"}
    return found.withColumn("start", F.col("start") + 1).withColumnsRenamed(named)


def coverage_track(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Depth of uniquely mapped reads along the genome for genome browsers, as runs of equal depth.

    Writes one tab-separated track per unit (chrom, start, end, per_million)
    in genome order and returns the runs with their depth.
    """
    shared_dir(spark)
    placed = A.placements(Q.usable_records(_aln(spark, data_dir), None, exact_mapq=255)).checkpoint()
    runs = COV.coverage_track(placed).checkpoint()
    write_tracks(spark, runs, out_dir or new_output_dir(spark, "coverage"))
    return runs.select("sample", "unit", "chrom", "start", "end", "depth", "per_million")


def gene_body_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read coverage from the 5' to the 3' end of transcripts in 100 steps per unit; a slope tells of degraded RNA."""
    aln = _aln(spark, data_dir)
    return COV.gene_body_coverage(A.placements(Q.usable_records(aln, None)), aln, AN.raw_features(_gtf(spark, data_dir)))


def infer_strandedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sense, antisense and undetermined shares of transcript-overlapping usable reads."""
    return Q.infer_strandedness(_aln(spark, data_dir), AN.transcript_spans(_gtf(spark, data_dir)))


def inner_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of mate inner distances per unit."""
    gtf = _gtf(spark, data_dir)
    ex = AN.exons(gtf).select("transcript_id", F.col("chrom").alias("r_chrom"), F.col("start").alias("r_start"), F.col("end").alias("r_end"))
    return Q.inner_distance(_aln(spark, data_dir), ex, AN.transcript_spans(gtf))


def read_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable block midpoints by region class with tags per kb."""
    return Q.read_distribution(_aln(spark, data_dir), Q.region_classes(AN.raw_features(_gtf(spark, data_dir))))


def parse_gtf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed GTF features with merged attributes."""
    return AN.parse_gtf(_gtf(spark, data_dir))


def gtf_to_bed12(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Annotation job: one BED12 row per transcript, written as a tab-separated file ordered by start."""
    from ..sources.bed import write_bed12

    tx = AN.transcript_models(_gtf(spark, data_dir))
    write_bed12(spark, tx, out_dir or new_output_dir(spark, "bed12"))
    return tx


def qc_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole QC job: the eight alignment metrics, the assignment summary and the trimming report of
    every unit gathered into one long cross-sample table (``sample, unit, module, metric, value``),
    also written wide (one column per metric) as Parquet.

    The reads are scanned once: their distinct records are written to
    ``<out>/records`` and feed every metric."""
    from ..operators import reads as RD
    from ..operators.sheet import distinct_units
    from ..sources.fastq import fastq_manifest, reads_from_records
    from ..sources.sheet import units_from_table

    target = out_dir or new_output_dir(spark, "qc-report")
    aln = parquet_once(spark, f"{target}/records", lambda: Q.records_once(_aln(spark, data_dir)))
    gtf = _gtf(spark, data_dir)
    sites = AN.splice_sites(gtf)
    tx = AN.transcript_spans(gtf)
    ex = AN.exons(gtf).select("transcript_id", F.col("chrom").alias("r_chrom"), F.col("start").alias("r_start"), F.col("end").alias("r_end"))

    def tag(df, module, metric, value):
        return df.select("sample", "unit", F.lit(module).alias("module"), metric.cast("string").alias("metric"), value.cast("double").alias("value"))

    parts = [
        tag(Q.alignment_stats(aln), "alignment_stats", F.col("metric"), F.col("records")),
        tag(Q.gc_histogram(aln), "gc_content", F.format_number("gc", 2), F.col("reads")),
        tag(Q.read_duplication(aln), "duplication", F.concat_ws(":", "method", "copies"), F.col("n")),
        tag(Q.junction_annotation(aln, sites).unpivot(["sample", "unit", "class"], ["events", "junctions"], "kind", "v"),
            "junction_annotation", F.concat_ws(":", "class", "kind"), F.col("v")),
        tag(Q.junction_saturation(aln, AN.annotated_introns(gtf)), "junction_saturation", F.concat_ws(":", "class", "percent"), F.col("junctions")),
        tag(Q.infer_strandedness(aln, tx).unpivot(["sample", "unit"], ["sense", "antisense", "undetermined"], "share", "v"),
            "infer_strandedness", F.col("share"), F.col("v")),
        tag(Q.inner_distance(aln, ex, tx), "inner_distance", F.col("bin_start"), F.col("pairs")),
        tag(Q.read_distribution(aln, Q.region_classes(AN.raw_features(gtf))), "read_distribution", F.col("class"), F.col("tags")),
        tag(A.assignment_summary(A.fragment_assignments(aln, AN.exons(gtf))), "assignment", F.concat_ws(":", "metric", "mode"), F.col("value")),
    ]
    units = distinct_units(units_from_table(spark, data_dir)).filter(F.col("fq1").isNotNull())
    reads = reads_from_records(read_table(spark, data_dir, "fastq_records"), fastq_manifest(units))
    trim = RD.trim_report(RD.passthrough_reads(reads, False))
    parts.append(tag(trim, "trimming", F.concat_ws(":", "metric", "bin"), F.col("value")))
    out = parquet_once(spark, f"{target}/metrics", lambda: reduce(DataFrame.unionByName, parts))
    wide = out.groupBy("sample", "unit").pivot("module").agg(F.map_from_entries(F.collect_list(F.struct("metric", "value"))))
    write_once(spark, f"{target}/summary.parquet", lambda p: wide.write.parquet(p))
    return out
