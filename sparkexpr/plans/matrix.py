"""Sheet and count-matrix jobs over a folder of tables.

Tables used: ``seq_units`` (sample sheet, one row per unit), ``gene_counts``
(aligner count-file lines), ``gene_xref`` (gene id lookups) and
``gene_annotation`` (GTF rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.genes import strip_version
from ..functions.gtf import attribute
from ..operators import annotation as AN
from ..operators import counts as C
from ..operators import normalize as N
from ..operators import sheet as S
from ..session import new_output_dir
from ..sources.count_files import read_count_matrix, write_count_matrix
from ..sources.files import write_once
from ..sources.sheet import units_from_table
from ..sources.tables import read_table


def _units(spark, data_dir):
    return units_from_table(spark, data_dir)


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "gene_counts")


def matrix(spark: SparkSession, data_dir: str) -> C.CountMatrix:
    """The dense count matrix of valid units."""
    return C.CountMatrix(_lines(spark, data_dir), _units(spark, data_dir))


def load_sample_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sample: sheet order, first non-null covariates, unit count, conflicts."""
    return S.sample_table(_units(spark, data_dir))


def validate_sample_sheet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every sheet violation; rows failing a missing-field or strandedness rule are quarantined.

    Writes ``<out>/accepted`` and ``<out>/quarantined`` sheet rows as Parquet
    and returns the violation table.
    """
    units = _units(spark, data_dir)
    violations = S.validate_units(units)
    out = out_dir or new_output_dir(spark, "sheet-check")
    rows, bad = S.distinct_units(units), S.fails_check(units)
    write_once(spark, f"{out}/quarantined", lambda p: rows.filter(bad).write.parquet(p))
    write_once(spark, f"{out}/accepted", lambda p: rows.filter(~bad).write.parquet(p))
    return violations


def load_unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gene lines of every sheet unit's count file, summary lines skipped."""
    return C.unit_count_lines(_lines(spark, data_dir), _units(spark, data_dir))


def select_strand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sheet unit's count column chosen by its strandedness; bad values flagged."""
    return C.select_strand(C.gene_lines(_lines(spark, data_dir)), _units(spark, data_dir))


def assemble_unit_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All genes against all valid units; cells missing from a unit's file stay null."""
    units = _units(spark, data_dir)
    sel = C.selected_counts(C.gene_lines(_lines(spark, data_dir)), units)
    return C.assemble_counts(sel, units)


def sum_technical_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected counts summed over the units of each sample, with the number of units summed."""
    cm = matrix(spark, data_dir)
    return cm.sums.select("gene_id", "sample", "count", "n_units")


def count_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole count-matrix job.

    Validates the sheet (invalid units are quarantined), reads each valid
    unit's count lines, picks the strand column, sums units per sample and
    writes the wide matrix (``gene`` then one column per sample in sheet
    order) to ``<out>/counts.tsv``.  A rerun keeps a committed matrix.
    Returns the long dense matrix read back from the written file.
    """
    out = out_dir or new_output_dir(spark, "count-matrix")
    units = _units(spark, data_dir)
    write_once(spark, f"{out}/quarantined", lambda p: S.quarantined_units(units).write.parquet(p))
    cm = C.CountMatrix(_lines(spark, data_dir), units)
    write_count_matrix(spark, cm.arrays, cm.sample_names, f"{out}/counts.tsv")
    return read_count_matrix(spark, f"{out}/counts.tsv", cm.sample_names)


def count_matrix_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the wide matrix and read it back as the long matrix."""
    out = out_dir or new_output_dir(spark, "count-matrix-roundtrip")
    cm = matrix(spark, data_dir)
    write_count_matrix(spark, cm.arrays, cm.sample_names, f"{out}/counts.tsv")
    return read_count_matrix(spark, f"{out}/counts.tsv")


def tpm_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Transcripts per million of every gene and sample, with count and exonic length.

    Writes the wide matrix (``gene`` then one column per sample in sheet
    order) to ``<out>/tpm.tsv``.
    """
    cm = matrix(spark, data_dir)
    table = N.transcripts_per_million(cm.arrays, AN.gene_lengths(read_table(spark, data_dir, "gene_annotation")), len(cm.sample_names))
    write_count_matrix(spark, table, cm.sample_names, f"{out_dir or new_output_dir(spark, 'tpm-matrix')}/tpm.tsv", "tpm")
    cells = table.select("gene_id", "length", F.arrays_zip("counts", "tpm").alias("cells"))
    long = C.arrays_to_long(cells.select(F.struct("gene_id", "length").alias("gene"), "cells"), cm.sample_names, "gene", "cells", "cell")
    return long.select("gene.gene_id", "sample", F.col("cell.counts").alias("count"), "gene.length", "cell.tpm")


def collapse_replicates(spark: SparkSession, data_dir: str, by: str = "replicate") -> DataFrame:
    """Counts of samples sharing the sheet's ``replicate`` value summed into one group."""
    cm = matrix(spark, data_dir)
    return C.collapse_replicates(cm.long, cm.samples, by)


def filter_low_count_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes whose total over all samples is above 1, with total and zero samples."""
    cm = matrix(spark, data_dir)
    return C.filter_low_counts(cm.arrays).select("gene_id", "total", "zero_samples")


def strip_gene_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct GTF gene ids and their version-stripped forms."""
    gtf = read_table(spark, data_dir, "gene_annotation")
    ids = gtf.select(attribute("attribute", "gene_id").alias("gene_id")).filter(F.col("gene_id").isNotNull()).distinct()
    return ids.withColumn("stripped", strip_version("gene_id"))


def annotate_gene_symbols(spark: SparkSession, data_dir: str, species: str = "mouse") -> DataFrame:
    """A symbol for every counted gene (version stripped); the id itself when no symbol exists."""
    lines = _lines(spark, data_dir).filter(F.col("line_no") >= C.SUMMARY_LINES)
    genes = lines.select(strip_version("gene_id").alias("gene_id")).distinct()
    xref = read_table(spark, data_dir, "gene_xref").filter(F.col("species") == species)
    return C.annotate_symbols(genes, xref).select("gene_id", "gene_name")


def reference_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of condition, individual and batch, control level first."""
    return S.factor_levels(_units(spark, data_dir))


def design_matrix(spark: SparkSession, data_dir: str, terms: tuple[str, ...] = ("individual", "condition")) -> DataFrame:
    """Treatment-coded design of the valid samples, long form, with the full-rank flag."""
    samples = C.valid_sample_table(_units(spark, data_dir))
    design, names, full = S.design_matrix(samples, terms)
    return S.design_long(design, names, full)


def size_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-of-ratios size factors of the low-count-filtered matrix."""
    cm = matrix(spark, data_dir)
    sf = N.size_factors(C.filter_low_counts(cm.arrays), cm.sample_names)
    N.collect_size_factors(sf, len(cm.sample_names))
    return sf.select("sample", "size_factor")


def _normalized(spark, data_dir):
    cm = matrix(spark, data_dir)
    kept = C.filter_low_counts(cm.arrays)
    factors = N.collect_size_factors(N.size_factors(kept, cm.sample_names), len(cm.sample_names))
    return cm, N.normalized(kept, factors)


def normalized_gene_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene: mean and sample variance of depth-normalized counts, and zero samples."""
    _, norm = _normalized(spark, data_dir)
    return N.gene_moments(norm).select("gene_id", "base_mean", "variance", "zero_samples")


def align_sheet_to_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples of the sheet against samples of the count files, with each mismatch visible."""
    sheet = S.sample_table(_units(spark, data_dir)).select("sample", "sample_idx")
    return S.align_samples(sheet, _lines(spark, data_dir).select("sample"))


def contrast_samples(spark: SparkSession, data_dir: str, contrast: tuple[str, str] = ("KO", "Control")) -> DataFrame:
    """The long matrix restricted to samples of the contrast's two conditions."""
    cm = matrix(spark, data_dir)
    return S.contrast_samples(cm.long, cm.samples, contrast).select("gene_id", "sample", "condition", "count")


def depth_normalized_top_genes(
    spark: SparkSession, data_dir: str, numerator: str = "KO", denominator: str = "Control", n: int = 100
) -> DataFrame:
    """The ``n`` genes whose depth-corrected mean ratio between two conditions is largest in magnitude.

    A descriptive ranking (no model): counts are filtered, normalized by
    size factors, averaged per condition and compared as
    ``log2((mean_num + 1) / (mean_den + 1))``; names come from the GTF.
    """
    cm, norm = _normalized(spark, data_dir)
    ratio = N.condition_mean_ratio(norm, cm.column("condition"), numerator, denominator)
    top = ratio.select(strip_version("gene_id").alias("gene_id"), "ratio").orderBy(
        F.abs("ratio").desc(), F.col("gene_id")
    ).limit(n)
    gtf = read_table(spark, data_dir, "gene_annotation")
    names = gtf.select(
        strip_version(attribute("attribute", "gene_id")).alias("gene_id"), attribute("attribute", "gene_name").alias("name")
    ).groupBy("gene_id").agg(F.min("name").alias("name"))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.abs("ratio").desc(), "gene_id")).cast("int"))
    return ranked.join(names, "gene_id", "left").select(
        "gene_id", F.coalesce("name", "gene_id").alias("gene_name"), "ratio", "rank"
    )
