"""Long lists of driver-side values as one node of the query plan."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence, element: str = "string") -> Column:
    """``values`` as an array constant; the plan stays small however many there are."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element}>")
