"""Gene identifier expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VERSION_PATTERN = r"\.\d*"  # a dot followed by any digits, anywhere in the id


def strip_version(col: Column | str) -> Column:
    """Delete every match of a dot plus digits, unanchored (``G1.2_PAR_Y`` -> ``G1_PAR_Y``, ``a.b.3`` -> ``ab``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, VERSION_PATTERN, "")
