"""GTF attribute expressions (``key "value";`` pairs, keys may repeat)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAIR_PATTERN = r'\s*([^\s";]+)\s+"([^"]*)"'  # one key "value" pair of a GTF attribute column


def attribute(col: Column | str, key: str) -> Column:
    """The first value of ``key`` in a raw attribute string, null if absent."""
    c = F.col(col) if isinstance(col, str) else col
    v = F.regexp_extract(c, r'(?:^|;)\s*' + key + r'\s+"([^"]*)"', 1)
    has = c.rlike(r'(?:^|;)\s*' + key + r'\s+"')
    return F.when(has, v)


def attribute_pairs(col: Column | str) -> Column:
    """All ``(key, value)`` pairs in order, as ``array<struct<key, value>>``."""
    c = F.col(col) if isinstance(col, str) else col
    keys = F.regexp_extract_all(c, F.lit(PAIR_PATTERN), 1)
    values = F.regexp_extract_all(c, F.lit(PAIR_PATTERN), 2)
    return F.arrays_zip(keys.alias("key"), values.alias("value"))
