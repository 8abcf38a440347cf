"""Joins against small lookup tables with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are broadcast to every task. Lookups here
# are rule tables or per-file summaries: a few columns of short text, so even
# the limit stays far below executor memory.
BROADCAST_ROW_LIMIT = 200_000


def join_small(big: DataFrame, small: DataFrame, on: Column | str | list, how: str,
               small_rows: int | None = None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` to a lookup table, broadcasting it only when its size is proven small.

    ``small_rows`` is the lookup's row count when the caller already knows it
    (for instance from validating a rule table); otherwise it is counted here.
    Above ``limit`` the join is a regular shuffle join, and adaptive execution
    splits skewed keys.
    """
    rows = small.count() if small_rows is None else small_rows
    side = F.broadcast(small) if rows <= limit else small
    return big.join(side, on, how)
