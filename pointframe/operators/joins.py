"""Joins against small lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookup tables (schema catalogues, request options) up to this many rows are broadcast.
BROADCAST_MAX_ROWS = 1_000_000


def sized_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``max_rows`` rows.

    The count is taken first, so what is broadcast has a proven bound; beyond it the frame
    is returned as is and the planner (with AQE's runtime statistics) shuffles instead.
    """
    n = small.count()
    return F.broadcast(small) if n <= max_rows else small


def lookup_join(big: DataFrame, small: DataFrame, on: Sequence[str] | Column, how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` with lookup table ``small``, broadcasting it only when proven small."""
    return big.join(sized_broadcast(small, max_rows), on, how)
