"""Count-file lines to a dense gene x sample count matrix, and matrix edits.

Scale design: the matrix takes one hash exchange of the count lines on
``gene_id``.  Before it, on the map side, summary lines are dropped, units are
checked against the broadcast sheet, the strand column is picked and repeated
lines are merged by a partial set aggregate, so heavily copied lines never
reach one task.  Everything per gene afterwards (unit sums, densifying,
filters, size-factor ratios, model inputs) reuses that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.arrays import array_literal
from ..functions.genes import strip_version
from .sheet import distinct_units, first_non_null, valid_units

SUMMARY_LINES = 4  # aligner count files begin with four summary rows
SUMMARY_LABELS = ("N_unmapped", "N_multimapping", "N_noFeature", "N_ambiguous")


def gene_lines(lines: DataFrame) -> DataFrame:
    """Gene rows of count files: summary rows dropped, exact repeated lines once.

    ``lines`` has ``sample, unit, line_no, gene_id, unstranded, forward, reverse``.
    Copies are merged map-side before the exchange on the line key.
    """
    body = lines.filter(F.col("line_no") >= SUMMARY_LINES)
    return body.dropDuplicates(["gene_id", "sample", "unit", "line_no"])


def strand_column(strandedness: Column | str = "strandedness") -> Column:
    """The count column a unit's strandedness selects (null for an invalid value)."""
    s = F.col(strandedness) if isinstance(strandedness, str) else strandedness
    return (
        F.when(s.isNull() | (s == "none"), F.col("unstranded"))
        .when(s == "yes", F.col("forward"))
        .when(s == "reverse", F.col("reverse"))
    )


def first_unit_rows(units: DataFrame) -> DataFrame:
    """One sheet row per ``(sample, unit)``: the first in sheet order."""
    w = Window.partitionBy("sample", "unit").orderBy("sheet_pos")
    return distinct_units(units).withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def select_strand(lines: DataFrame, units: DataFrame) -> DataFrame:
    """Pick each unit's count column from its strandedness.

    Null or ``none`` picks ``unstranded``, ``yes`` picks ``forward``,
    ``reverse`` picks ``reverse``.  Any other value gives a null count and
    ``error = 'bad_strandedness:<value>'``; lines of units absent from the sheet
    are dropped.
    """
    u = F.broadcast(first_unit_rows(units).select("sample", "unit", "strandedness"))
    j = lines.join(u, ["sample", "unit"])
    ok = F.col("strandedness").isNull() | F.col("strandedness").isin("none", "yes", "reverse")
    return j.select(
        "sample",
        "unit",
        "gene_id",
        F.when(ok, strand_column()).cast("long").alias("count"),
        F.when(~ok, F.concat(F.lit("bad_strandedness:"), F.col("strandedness"))).alias("error"),
    )


def selected_counts(lines: DataFrame, units: DataFrame) -> DataFrame:
    """Selected counts of valid units only: ``sample, unit, gene_id, count``."""
    u = F.broadcast(valid_units(units).select("sample", "unit", "strandedness"))
    return lines.join(u, ["sample", "unit"]).select("sample", "unit", "gene_id", strand_column().cast("long").alias("count"))


def gene_cells(lines: DataFrame, units: DataFrame) -> DataFrame:
    """Per gene, the distinct selected cells of valid units: ``gene_id, cells``.

    ``cells`` is ``array<struct<sheet_pos, line_no, count>>``: a unit is told by
    its place in the sheet, as names would be most of what is shuffled.  Summary
    lines are dropped, units are checked against the broadcast sheet and the
    strand column is picked before the only exchange (on ``gene_id``); the
    set is built partially on the map side, so repeated lines collapse before
    they are shuffled, however many copies one line has.  A gene's set holds
    at most one cell per unit.
    """
    body = lines.filter(F.col("line_no") >= SUMMARY_LINES)
    u = F.broadcast(valid_units(units).select("sample", "unit", "strandedness", "sheet_pos"))
    cell = F.struct("sheet_pos", "line_no", strand_column().cast("long").alias("count"))
    return body.join(u, ["sample", "unit"]).groupBy("gene_id").agg(F.collect_set(cell).alias("cells"))


def sums_from_cells(cells: DataFrame, units: DataFrame) -> DataFrame:
    """Unit sums per ``(gene_id, sample)`` from :func:`gene_cells`; keeps its gene partitioning."""
    samples = F.broadcast(valid_units(units).select("sheet_pos", "sample"))
    flat = cells.select("gene_id", F.inline("cells")).join(samples, "sheet_pos")
    return flat.groupBy("gene_id", "sample").agg(
        F.sum("count").alias("count"), F.count(F.lit(1)).cast("int").alias("n_units")
    )


def sum_units(selected: DataFrame) -> DataFrame:
    """Sum technical replicates (units) sharing a sample: ``gene_id, sample, count, n_units``."""
    return selected.groupBy("gene_id", "sample").agg(
        F.sum("count").alias("count"), F.count(F.lit(1)).cast("int").alias("n_units")
    )


def gene_arrays(sums: DataFrame, sample_names: Sequence[str], fill: int | None = 0, key: str = "gene_id") -> DataFrame:
    """Per gene, one count per sample in ``sample_names`` order: ``gene_id, counts array<long>``.

    Absent cells become ``fill`` (null if ``fill`` is None).  Grouping is by
    gene, so it reuses the gene partitioning of the count lines.  Cells are put
    in order by the position of their sample: looking up each sample in a
    gene's map would read the whole map every time.
    """
    blank = F.lit(fill).cast("long")
    places = sums.sparkSession.range(1).select(F.posexplode(array_literal(sample_names)).alias("_i", "sample"))
    placed = sums.join(F.broadcast(places), "sample", "left")
    cell = F.when(F.col("_i").isNotNull(), F.struct(F.col("_i").alias("key"), F.col("count").cast("long").alias("value")))
    per_gene = placed.groupBy(key).agg(F.map_from_entries(F.collect_list(cell)).alias("_m"))
    absent = F.array_except(array_literal(range(len(sample_names)), "int"), F.map_keys("_m"))
    blanks = F.transform(absent, lambda i: F.struct(i.alias("key"), blank.alias("value")))
    cells = F.sort_array(F.concat(F.map_entries("_m"), blanks))
    return per_gene.select(key, F.transform(cells, lambda c: F.coalesce(c["value"], blank)).alias("counts"))


def arrays_to_long(arrays: DataFrame, sample_names: Sequence[str], key: str = "gene_id", value: str = "counts", out: str = "count") -> DataFrame:
    """Explode per-gene arrays back to ``gene_id, sample, sample_idx, <out>`` rows."""
    names = array_literal(sample_names)
    z = arrays.select(key, F.posexplode(F.arrays_zip(names.alias("s"), F.col(value).alias("v"))).alias("sample_idx", "_z"))
    return z.select(key, F.col("_z.s").alias("sample"), F.col("sample_idx").cast("int"), F.col("_z.v").alias(out))


def assemble_counts(selected: DataFrame, units: DataFrame) -> DataFrame:
    """Every gene (union over units) against every valid unit; absent cells stay null.

    Returns ``gene_id, sample, unit, count``.
    """
    vu = valid_units(units).select("sample", "unit", "sheet_pos").orderBy("sheet_pos").collect()
    keys = [f"{r['sample']}\u0000{r['unit']}" for r in vu]
    keyed = selected.select("gene_id", F.concat_ws("\u0000", "sample", "unit").alias("sample"), "count")
    arrays = gene_arrays(keyed, keys, fill=None)
    long = arrays_to_long(arrays, keys)
    parts = F.split(F.col("sample"), "\u0000")
    return long.select("gene_id", parts[0].alias("sample"), parts[1].alias("unit"), "count")


def valid_sample_table(units: DataFrame, covariates: Sequence[str] = ("condition", "individual", "batch", "replicate", "label")) -> DataFrame:
    """One row per sample with a valid unit, in sheet order, with first non-null covariates over valid units."""
    vu = valid_units(units)
    present = [c for c in covariates if c in vu.columns]
    per = vu.groupBy("sample").agg(F.min("sheet_pos").alias("_first"), *[first_non_null(c).alias(c) for c in present])
    idx = (F.row_number().over(Window.orderBy("_first")) - 1).cast("int")
    return per.withColumn("sample_idx", idx).drop("_first").select("sample", "sample_idx", *present)


class CountMatrix:
    """A dense count matrix of valid units, summed per sample.

    ``long`` is ``gene_id, sample, sample_idx, count`` (zeros included) and
    ``arrays`` is ``gene_id, counts array<long>`` with counts in sample order;
    both are partitioned by gene.  ``samples`` is the sample table and
    ``sample_names`` its names in sheet order (a small driver-side list).
    """

    def __init__(self, lines: DataFrame, units: DataFrame):
        self.units = units
        samples = valid_sample_table(units)
        rows = samples.orderBy("sample_idx").collect()
        # From these rows, as every later job on the samples would go through the whole sheet again.
        self.samples = units.sparkSession.createDataFrame(rows, samples.schema)
        self.sample_rows = rows
        self.sample_names = [r["sample"] for r in rows]
        self.sums = sums_from_cells(gene_cells(lines, units), units)
        self.arrays = gene_arrays(self.sums, self.sample_names)

    @property
    def long(self) -> DataFrame:
        return arrays_to_long(self.arrays, self.sample_names)

    def column(self, name: str) -> list:
        """A sample covariate in sample order."""
        return [r[name] if name in r.asDict() else None for r in self.sample_rows]


def count_matrix(lines: DataFrame, units: DataFrame) -> DataFrame:
    """Long dense count matrix ``gene_id, sample, count`` of valid units (zeros included)."""
    return CountMatrix(lines, units).long.select("gene_id", "sample", "count")


def filter_low_counts(arrays: DataFrame, threshold: int = 1) -> DataFrame:
    """Keep genes whose total over all samples is strictly above ``threshold``.

    Adds ``total`` and ``zero_samples``; works on per-gene arrays, so it is a
    narrow (shuffle-free) step.
    """
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda acc, x: acc + x)
    zeros = F.size(F.filter("counts", lambda x: x == 0)).cast("int")
    return arrays.withColumn("total", total).withColumn("zero_samples", zeros).filter(F.col("total") > threshold)


def collapse_replicates(sums: DataFrame, samples: DataFrame, by: str = "replicate") -> DataFrame:
    """Sum samples sharing the sheet column ``by`` (else their own name) into one group.

    Returns ``gene_id, group, sample`` (the group's first sample in sheet
    order), ``count, n_samples``.
    """
    grp = samples.select(
        "sample", "sample_idx", F.coalesce(F.col(by), F.col("sample")).alias("group")
    )
    first = grp.groupBy("group").agg(
        F.min_by("sample", "sample_idx").alias("first_sample"), F.count(F.lit(1)).cast("int").alias("n_samples")
    )
    keyed = F.broadcast(grp.join(first, "group").select("sample", "group", "first_sample", "n_samples"))
    j = sums.join(keyed, "sample")
    return j.groupBy("gene_id", "group").agg(
        F.first("first_sample").alias("sample"), F.sum("count").alias("count"), F.first("n_samples").alias("n_samples")
    )


def annotate_symbols(genes: DataFrame, gene_map: DataFrame, key: str = "gene_id") -> DataFrame:
    """Attach ``gene_name``: the least non-null symbol of the gene, else the gene id itself.

    ``gene_map`` has ``ensembl_gene_id, external_gene_name``.  An empty string
    is a symbol (and sorts first).  The lookup is aggregated to one row per
    gene before the join, so repeated symbols never multiply rows.
    """
    sym = gene_map.filter(F.col("external_gene_name").isNotNull()).groupBy("ensembl_gene_id").agg(
        F.min("external_gene_name").alias("_sym")
    )
    j = genes.join(sym, genes[key] == sym["ensembl_gene_id"], "left")
    return j.withColumn("gene_name", F.coalesce("_sym", F.col(key))).drop("_sym", "ensembl_gene_id")


def strip_gene_version(df: DataFrame, col: str = "gene_id") -> DataFrame:
    """Replace ``col`` with its version-stripped form; rows are not re-aggregated."""
    return df.withColumn(col, strip_version(col))


def unit_count_lines(lines: DataFrame, units: DataFrame) -> DataFrame:
    """Gene lines of units listed in the sheet, with the three file columns as stored."""
    keys = F.broadcast(distinct_units(units).select("sample", "unit").distinct())
    return gene_lines(lines).join(keys, ["sample", "unit"]).select(
        "sample", "unit", "gene_id", "unstranded", "forward", "reverse"
    )
