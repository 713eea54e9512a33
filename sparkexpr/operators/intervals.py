"""Interval overlap joins by genome bins of several widths.

An interval is listed in bins of the first width that is no shorter than itself,
so it touches at most two of them, and in the wider bins that partners of the
other side may lie in.  Two intervals meet in the bins of the longer one's
width; the overlap test is a post-join predicate, and a pair is kept only in
the bin that holds the later start, so each overlapping pair appears once
without a ``distinct``.  The annotation side is broadcast when its row count is
within a checked bound; otherwise both sides shuffle on ``(chrom, width, bin)`` and
adaptive skew handling splits hot bins (such as a highly expressed
mitochondrial gene).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bin widths as powers of two; the last one holds any contig whole.
WIDTHS = (13, 17, 21, 62)
MAX_BROADCAST_ROWS = 5_000_000


def _level(start: str, end: str) -> Column:
    """Number of the first width that is no shorter than the interval."""
    length = F.col(end) - F.col(start)
    return reduce(lambda rest, i: F.when(length <= 1 << WIDTHS[i], i).otherwise(rest), reversed(range(len(WIDTHS) - 1)), F.lit(len(WIDTHS) - 1))


def _bin(position: Column, level: Column) -> Column:
    """The bin of the numbered width that holds a position."""
    return reduce(lambda rest, i: F.when(level == i, F.shiftright(position, WIDTHS[i])).otherwise(rest), range(len(WIDTHS) - 1), F.lit(0).cast("long"))


def binned(df: DataFrame, chrom: str, start: str, end: str, prefix: str, levels: Sequence[int] = range(len(WIDTHS)), keep_null: bool = False) -> DataFrame:
    """One row for each bin that an interval is listed in: at most two of each width.

    Adds ``<prefix>chrom``, ``<prefix>own`` (the interval's own width),
    ``<prefix>level`` and ``<prefix>bin``.  Wider bins than its own are listed only
    for the widths in ``levels``.  With ``keep_null``, an interval without ends
    has one row of level -1.
    """
    last = F.greatest(F.col(end), F.col(start) + 1) - 1
    own, places = F.col(f"{prefix}own"), []
    for level, width in enumerate(WIDTHS):
        listed = (own <= level) if level in levels else (own == level)
        low, high = F.shiftright(start, width), F.shiftright(last, width)
        places.append(F.when(listed, F.struct(F.lit(level).alias("level"), low.alias("bin"))))
        if width < 62:
            places.append(F.when(listed & (high > low), F.struct(F.lit(level).alias("level"), high.alias("bin"))))
    if keep_null:
        places.append(F.when(F.col(start).isNull() | F.col(end).isNull(), F.struct(F.lit(-1).alias("level"), F.lit(0).cast("long").alias("bin"))))
    rows = df.withColumn(f"{prefix}own", _level(start, end)).withColumn("_at", F.explode(F.array(*places))).filter(F.col("_at").isNotNull())
    return rows.withColumns({f"{prefix}chrom": F.col(chrom), f"{prefix}level": F.col("_at.level"), f"{prefix}bin": F.col("_at.bin")}).drop("_at")


def first_covered(intervals: DataFrame, by: Sequence[str], start: str = "start", end: str = "end") -> DataFrame:
    """Intervals cut to the bases that no earlier interval of the same group ``by`` covers.

    The pieces are disjoint and cover what the group covers; wholly covered
    intervals vanish.  For annotation-sized groups.
    """
    w = Window.partitionBy(*by).orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    cut = intervals.withColumn("_seen", F.max(end).over(w)).withColumn(start, F.greatest(F.col(start), F.col("_seen")))
    return cut.filter(F.col(start) < F.col(end)).drop("_seen")


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    how: str = "inner",
    left_cols: tuple[str, str, str] = ("chrom", "start", "end"),
    right_cols: tuple[str, str, str] = ("r_chrom", "r_start", "r_end"),
    broadcast_right: bool | None = None,
) -> DataFrame:
    """Pairs of rows whose half-open intervals overlap on the same chromosome.

    ``how`` is ``inner`` or ``left``.  With ``left`` every left row appears at
    least once: a row with no overlap appears once with null right columns,
    and a row that overlaps may also carry one such null row, so callers
    aggregate over the non-null right side.  Left rows with a null interval
    are kept (once, unmatched).  Column names of the two sides must be
    disjoint.
    """
    lc, ls, le = left_cols
    rc, rs, re_ = right_cols
    sizes = right.groupBy(_level(rs, re_).alias("own")).count().collect()  # one row for each width
    if broadcast_right is None:
        broadcast_right = sum(r["count"] for r in sizes) * 2 * len(WIDTHS) <= MAX_BROADCAST_ROWS
    lb = binned(left, lc, ls, le, "_l", [r["own"] for r in sizes], keep_null=how == "left")
    rb = binned(right, rc, rs, re_, "_r")
    if broadcast_right:
        rb = F.broadcast(rb)
    longer = F.greatest("_lown", "_rown")
    cond = (
        (F.col("_lchrom") == F.col("_rchrom"))
        & (F.col("_llevel") == F.col("_rlevel"))
        & (F.col("_lbin") == F.col("_rbin"))
        & (F.col("_llevel") == longer)
        & (F.col(ls) < F.col(re_))
        & (F.col(rs) < F.col(le))
        & (F.col("_lbin") == _bin(F.greatest(F.col(ls), F.col(rs)), longer))
    )
    added = [f"{side}{name}" for side in ("_l", "_r") for name in ("own", "chrom", "level", "bin")]
    if how == "inner":
        return lb.join(rb, cond, "inner").drop(*added)
    if how != "left":
        raise ValueError("how must be inner or left")
    first = (F.col("_llevel") == F.col("_lown")) & (F.col("_lbin") == _bin(F.col(ls), F.col("_lown")))
    return lb.join(rb, cond, "left").filter(F.col(rs).isNotNull() | (F.col("_llevel") == -1) | first).drop(*added)
