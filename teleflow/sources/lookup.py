"""Broadcasting small lookup tables only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A three-character number prefix directory has at most 1,000 entries.
PREFIX_DIRECTORY_MAX_ROWS = 1000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    The check is one count over the (small) lookup table.  A larger table is
    returned unmarked, so the planner falls back to a shuffled join instead
    of shipping an unbounded table to every executor.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
