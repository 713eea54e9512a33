"""Sample sheet checks, sample tables, factor levels and design matrices.

The sheet is a dimension table (one row per unit), small next to reads or
counts, so the operators here may use un-partitioned windows and collect
level lists and designs to the driver; they never touch per-read data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

VALID_STRANDEDNESS = ("none", "yes", "reverse")
CONTROL_LEVELS = ("control", "Control", "CONTROL")  # preferred baselines, in priority order
REQUIRED_FIELDS = ("sample", "unit", "condition", "fq1")
DESIGN_FIELDS = ("individual", "batch")


def distinct_units(units: DataFrame) -> DataFrame:
    """Exact repeated sheet rows once; the copy keeps its first sheet position."""
    cols = [c for c in units.columns if c != "sheet_pos"]
    return units.groupBy(*cols).agg(F.min("sheet_pos").alias("sheet_pos"))


def strandedness_ok(col: Column | str = "strandedness") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(*VALID_STRANDEDNESS)


def valid_units(units: DataFrame) -> DataFrame:
    """Units that pass the sheet checks the count job needs.

    A unit is valid if its condition is non-null and its strandedness is null
    or exactly ``none``, ``yes`` or ``reverse``.  Other rows are quarantined.
    If two different valid rows name the same ``(sample, unit)``, the first in
    sheet order wins, so a unit is never counted twice.
    """
    ok = distinct_units(units).filter(F.col("condition").isNotNull() & strandedness_ok())
    first = Window.partitionBy("sample", "unit").orderBy("sheet_pos")
    return ok.withColumn("_r", F.row_number().over(first)).filter("_r = 1").drop("_r")


def quarantined_units(units: DataFrame) -> DataFrame:
    """Sheet rows failing a missing-field or strandedness rule."""
    return distinct_units(units).filter(~(F.col("condition").isNotNull() & strandedness_ok()))


def fails_check(units: DataFrame, design_columns: Sequence[str] = DESIGN_FIELDS) -> Column:
    """True for a sheet row with a required or design field missing or a bad strandedness."""
    rules = [F.col(c).isNull() | (F.col(c) == "") if c in units.columns else F.lit(True) for c in REQUIRED_FIELDS]
    rules += [F.col(c).isNull() if c in units.columns else F.lit(True) for c in design_columns]
    if "strandedness" in units.columns:
        rules.append(~strandedness_ok())
    return reduce(Column.__or__, rules)


def first_non_null(col: str, order: str = "sheet_pos") -> Column:
    """Aggregate: the first non-null value of ``col`` in ``order``."""
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(order)))


def sample_table(units: DataFrame, covariates: Sequence[str] = ("condition", "individual", "batch")) -> DataFrame:
    """One row per sample with ``sample_idx`` (0-based first appearance) and first non-null covariates.

    Also reports ``n_units`` (distinct units) and ``conflicting``: units disagree
    on a non-null covariate, or some unit's condition is null while another's
    is not.
    """
    u = distinct_units(units)
    present = [c for c in covariates if c in u.columns]
    aggs = [first_non_null(c).alias(c) for c in present]
    disagree = F.lit(False)
    for c in present:
        disagree = disagree | (F.count_distinct(F.col(c)) > 1)
    if "condition" in present:
        disagree = disagree | ((F.count("condition") > 0) & (F.count("condition") < F.count(F.lit(1))))
    per_sample = u.groupBy("sample").agg(
        F.min("sheet_pos").alias("_first"),
        *aggs,
        F.count_distinct("unit").cast("int").alias("n_units"),
        disagree.alias("conflicting"),
    )
    idx = (F.row_number().over(Window.orderBy("_first")) - 1).cast("int")
    return per_sample.withColumn("sample_idx", idx).drop("_first").select(
        "sample", "sample_idx", *present, "n_units", "conflicting"
    )


def validate_units(units: DataFrame, design_columns: Sequence[str] = DESIGN_FIELDS) -> DataFrame:
    """Every sheet violation, one row per ``(sample, unit, rule)`` with the rows affected.

    Rules: ``missing:<col>`` (required field null or empty, or a design column
    null, or a design column absent from the sheet), ``bad_strandedness`` and
    ``repeated_unit`` (every row after the first with the same key).
    """
    checks = []
    for c in REQUIRED_FIELDS:
        if c in units.columns:
            bad = F.col(c).isNull() | (F.col(c) == "")
            checks.append(F.when(bad, F.struct(F.lit(f"missing:{c}").alias("rule"), F.col(c).cast("string").alias("value"))))
        else:
            checks.append(F.struct(F.lit(f"missing:{c}").alias("rule"), F.lit(None).cast("string").alias("value")))
    for c in design_columns:
        if c in units.columns:
            checks.append(
                F.when(F.col(c).isNull(), F.struct(F.lit(f"missing:{c}").alias("rule"), F.lit(None).cast("string").alias("value")))
            )
        else:
            checks.append(F.struct(F.lit(f"missing:{c}").alias("rule"), F.lit(None).cast("string").alias("value")))
    if "strandedness" in units.columns:
        checks.append(
            F.when(
                ~strandedness_ok(),
                F.struct(F.lit("bad_strandedness").alias("rule"), F.col("strandedness").alias("value")),
            )
        )
    first = Window.partitionBy("sample", "unit").orderBy("sheet_pos")
    units = units.withColumn("_dup", F.row_number().over(first))
    checks.append(
        F.when(
            F.col("_dup") > 1,
            F.struct(F.lit("repeated_unit").alias("rule"), F.col("unit").cast("string").alias("value")),
        )
    )
    flagged = units.select("sample", "unit", F.explode(F.array_compact(F.array(*checks))).alias("v"))
    return flagged.groupBy("sample", "unit", F.col("v.rule").alias("rule")).agg(
        F.min("v.value").alias("value"), F.count(F.lit(1)).alias("n")
    )


def order_levels(levels: Sequence[str], reference: str | None = None) -> list[str]:
    """Baseline first (given reference, else the first present of the control spellings, else the
    least level in byte order); the other levels follow in byte order."""
    present = sorted(set(levels), key=lambda s: s.encode("utf-8"))
    base = None
    if reference is not None and reference in present:
        base = reference
    else:
        base = next((c for c in CONTROL_LEVELS if c in present), present[0] if present else None)
    return ([base] if base is not None else []) + [lv for lv in present if lv != base]


def factor_levels(units: DataFrame, factors: Sequence[str] = ("condition", "individual", "batch")) -> DataFrame:
    """One row per ``(factor, level)`` with ``position`` 0 for the baseline.

    Levels are the distinct non-null values; the baseline rule ranks the
    control spellings first, then every level in byte order.  Expressed as a
    window over the (small) level table, so no level list reaches the driver.
    """
    u = distinct_units(units)
    stacked = None
    for f in factors:
        if f not in u.columns:
            continue
        part = u.select(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level")).filter(F.col("level").isNotNull())
        stacked = part if stacked is None else stacked.unionByName(part)
    lv = stacked.distinct()
    prio = F.coalesce(
        *[F.when(F.col("level") == c, F.lit(i)) for i, c in enumerate(CONTROL_LEVELS)], F.lit(len(CONTROL_LEVELS))
    )
    has_control = F.min(prio).over(Window.partitionBy("factor")) < len(CONTROL_LEVELS)
    is_base_ctrl = prio == F.min(prio).over(Window.partitionBy("factor"))
    key = F.when(has_control & is_base_ctrl, F.lit(0)).otherwise(F.lit(1))
    w = Window.partitionBy("factor").orderBy(key, F.col("level").cast("binary"))
    return lv.withColumn("position", (F.row_number().over(w) - 1).cast("int")).select("factor", "level", "position")


def design_matrix(
    samples: DataFrame, terms: Sequence[str], references: dict | None = None, intercept: bool = True
) -> tuple[DataFrame, list[str], bool]:
    """Treatment-coded design for ``terms`` over a sample table.

    Returns ``(design, coefficients, full_rank)`` where ``design`` has
    ``sample, sample_idx, x array<double>`` in coefficient order.  A numeric
    column is a covariate: one coefficient ``<term>``, the change per unit.  Any
    other column is a factor with one indicator per non-baseline level
    (``<term>_<level>``); without ``intercept``, the first factor has one for
    every level.  Terms given as ``a:b`` are interactions (products).  ``full_rank`` is
    true when the matrix has rank equal to the number of coefficients and
    fewer coefficients than samples.
    """
    references = references or {}
    cols: list[Column] = [F.lit(1.0)] if intercept else []
    names = ["Intercept"] if intercept else []
    numeric = {f.name for f in samples.schema if isinstance(f.dataType, NumericType)}
    whole = None if intercept else next((t for t in terms if t not in numeric and ":" not in t), None)
    indicator: dict[str, list[tuple[str, Column]]] = {}
    for term in terms:
        for part in term.split(":"):
            if part in indicator:
                continue
            if part not in samples.columns:
                raise ValueError(f"design term {part!r} is not a sheet column")
            if part in numeric:
                indicator[part] = [(part, F.col(part).cast("double"))]
                continue
            levels = [r[0] for r in samples.select(part).distinct().collect() if r[0] is not None]
            ordered = order_levels(levels, references.get(part))
            indicator[part] = [
                (f"{part}_{lv}", F.when(F.col(part) == lv, F.lit(1.0)).otherwise(F.lit(0.0)))
                for lv in ordered[0 if part == whole else 1 :]
            ]
    for term in terms:
        parts = term.split(":")
        combos = [("", F.lit(1.0))]
        for part in parts:
            combos = [(f"{n}:{pn}" if n else pn, c * pc) for n, c in combos for pn, pc in indicator[part]]
        for n, c in combos:
            names.append(n)
            cols.append(c)
    gaps = [F.col(c).isNull() | F.isnan(F.col(c).cast("double")) for c in indicator if c in numeric]
    if gaps and not samples.filter(reduce(or_, gaps)).isEmpty():
        raise ValueError("a numeric design term has no value in some samples")
    design = samples.select("sample", "sample_idx", F.array(*cols).alias("x"))
    mat = np.array([r["x"] for r in design.orderBy("sample_idx").collect()], dtype=float)
    m, p = mat.shape if mat.size else (0, len(names))
    full_rank = bool(m > p and np.linalg.matrix_rank(mat) == p)
    return design, names, full_rank


def design_long(design: DataFrame, names: Sequence[str], full_rank: bool) -> DataFrame:
    """Long form of a design: one row per ``(sample, coefficient)``."""
    return design.select(
        "sample",
        F.posexplode("x").alias("_k", "value"),
    ).select(
        "sample",
        F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_k") + 1).alias("coefficient"),
        "value",
        F.lit(full_rank).alias("full_rank"),
    )


def align_samples(sheet_samples: DataFrame, matrix_samples: DataFrame) -> DataFrame:
    """Compare sheet and matrix samples: one row per sample in either set.

    ``sheet_samples`` has ``sample, sample_idx``; ``matrix_samples`` has
    ``sample``.  Rows with ``in_sheet <> in_matrix`` are mismatches that make a
    model fit fail.
    """
    s = sheet_samples.select("sample", "sample_idx", F.lit(True).alias("in_sheet"))
    m = matrix_samples.select("sample").distinct().withColumn("in_matrix", F.lit(True))
    return s.join(m, "sample", "full").select(
        "sample",
        F.coalesce("in_sheet", F.lit(False)).alias("in_sheet"),
        F.coalesce("in_matrix", F.lit(False)).alias("in_matrix"),
        "sample_idx",
    )


def require_aligned(report: DataFrame) -> None:
    """Raise if the sheet and the matrix disagree on any sample."""
    bad = report.filter(F.col("in_sheet") != F.col("in_matrix")).limit(20).collect()
    if bad:
        raise ValueError(f"sheet and count matrix disagree on samples: {[r['sample'] for r in bad]}")


def contrast_samples(counts: DataFrame, samples: DataFrame, contrast: Sequence[str], factor: str = "condition") -> DataFrame:
    """Keep the samples whose ``factor`` is one of the contrast's two levels."""
    keep = F.broadcast(samples.filter(F.col(factor).isin(*contrast)).select("sample", factor))
    return counts.join(keep, "sample")
