"""CIGAR and SAM flag expressions, evaluated inside whole-stage code generation.

A CIGAR string is split into ``(length, op)`` pairs with one regular
expression; blocks and introns come from a single ``aggregate`` walk over
those pairs, starting at the 0-based alignment start.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CIGAR_OP = r"(\d+)([MIDNSHP=X])"  # one CIGAR operation: a length and an op letter

PAIRED, PROPER, UNMAPPED, MATE_UNMAPPED, REVERSE = 0x1, 0x2, 0x4, 0x8, 0x10
READ1, READ2, SECONDARY, QC_FAIL, DUPLICATE = 0x40, 0x80, 0x100, 0x200, 0x400
NOT_USABLE = 0x704  # unmapped, secondary, QC-failed or duplicate


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def has_flag(flag: Column | str, bit: int) -> Column:
    return (_c(flag).bitwiseAND(F.lit(bit))) != 0


def usable(flag: Column | str = "flag") -> Column:
    """Mapped, primary, not a duplicate and not QC-failed."""
    return (_c(flag).bitwiseAND(F.lit(NOT_USABLE))) == 0


def cigar_ops(cigar: Column | str) -> Column:
    """``array<struct<n: long, op: string>>`` of the CIGAR's operations."""
    c = _c(cigar)
    lens = F.regexp_extract_all(c, F.lit(CIGAR_OP), 1)
    ops = F.regexp_extract_all(c, F.lit(CIGAR_OP), 2)
    return F.transform(F.arrays_zip(lens.alias("n"), ops.alias("op")), lambda z: F.struct(z["n"].cast("long").alias("n"), z["op"].alias("op")))


_IV = "array<struct<start: bigint, end: bigint>>"


def walk(cigar: Column | str, start0: Column | str, deletion_in_block: bool = True) -> Column:
    """Walk a CIGAR from a 0-based start: ``struct<blocks, introns>`` of half-open intervals.

    ``M``, ``=`` and ``X`` cover reference bases and extend the open block;
    ``D`` advances and extends it (or, with ``deletion_in_block=False``, ends
    it, so blocks hold covered bases only); ``N`` advances and ends the block,
    giving an intron; ``I``, ``S``, ``H`` and ``P`` do nothing.
    """
    empty = F.array().cast(_IV)
    init = F.struct(
        _c(start0).cast("long").alias("pos"),
        F.lit(None).cast("long").alias("open"),
        empty.alias("blocks"),
        empty.alias("introns"),
    )

    def iv(a, b):
        return F.array(F.struct(a.cast("long").alias("start"), b.cast("long").alias("end")))

    def step(acc, e):
        pos, opn, blocks, introns = acc["pos"], acc["open"], acc["blocks"], acc["introns"]
        cover = e["op"].isin("M", "=", "X") | (F.lit(deletion_in_block) & (e["op"] == "D"))
        gap = e["op"] == "N"
        skip = (e["op"] == "D") & F.lit(not deletion_in_block)
        closed = F.when(opn.isNotNull(), F.concat(blocks, iv(opn, pos))).otherwise(blocks)
        return (
            F.when(
                cover,
                F.struct((pos + e["n"]).alias("pos"), F.coalesce(opn, pos).alias("open"), blocks.alias("blocks"), introns.alias("introns")),
            )
            .when(
                gap,
                F.struct(
                    (pos + e["n"]).alias("pos"),
                    F.lit(None).cast("long").alias("open"),
                    closed.alias("blocks"),
                    F.concat(introns, iv(pos, pos + e["n"])).alias("introns"),
                ),
            )
            .when(
                skip,
                F.struct((pos + e["n"]).alias("pos"), F.lit(None).cast("long").alias("open"), closed.alias("blocks"), introns.alias("introns")),
            )
            .otherwise(acc)
        )

    def finish(acc):
        blocks = F.when(acc["open"].isNotNull(), F.concat(acc["blocks"], iv(acc["open"], acc["pos"]))).otherwise(acc["blocks"])
        return F.struct(blocks.alias("blocks"), acc["introns"].alias("introns"))

    return F.aggregate(cigar_ops(cigar), init, step, finish)


def blocks(cigar: Column | str, start0: Column | str, deletion_in_block: bool = True) -> Column:
    return walk(cigar, start0, deletion_in_block)["blocks"]


def introns(cigar: Column | str, start0: Column | str) -> Column:
    return walk(cigar, start0)["introns"]


def nh_tag(tags: Column | str = "tags") -> Column:
    """The integer after ``NH:i:`` in a tab-separated tag string, null if absent."""
    t = _c(tags)
    return F.when(t.rlike(r"(^|\t)NH:i:\d+"), F.regexp_extract(t, r"(?:^|\t)NH:i:(\d+)", 1).cast("int"))


def read_strand(flag: Column | str = "flag") -> Column:
    return F.when(has_flag(flag, REVERSE), F.lit("-")).otherwise(F.lit("+"))


def mate_number(flag: Column | str = "flag") -> Column:
    """1 for 0x40, 2 for 0x80, else 0 (single-end)."""
    return F.when(has_flag(flag, READ1), 1).when(has_flag(flag, READ2), 2).otherwise(0)
