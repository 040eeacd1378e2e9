"""Phone-number derived columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_prefix(phone: Column | str) -> Column:
    """First three characters of the phone exactly as stored; null when shorter or null."""
    col = F.col(phone) if isinstance(phone, str) else phone
    return F.when(F.length(col) >= 3, F.substring(col, 1, 3))


def record_bytes(up: str = "up_flow", down: str = "down_flow") -> Column:
    """Bytes of one record in 64 bits: upstream plus downstream, a null side counting 0."""
    return F.coalesce(F.col(up).cast("bigint"), F.lit(0)) + F.coalesce(F.col(down).cast("bigint"), F.lit(0))


def sum0(name: str) -> Column:
    """64-bit sum of a counter with nulls counting 0 (0 for a group of nulls)."""
    return F.coalesce(F.sum(F.col(name).cast("bigint")), F.lit(0)).alias(name)
