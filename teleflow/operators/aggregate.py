"""Per-key totals of traffic counters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teleflow.operators.parse import TOTALS_ORDER


def flow_totals(
    df: DataFrame,
    keys: Sequence[str] = ("phone",),
    metrics: Sequence[str] = TOTALS_ORDER,
) -> DataFrame:
    """Exact 64-bit sums of ``metrics`` per ``keys``.

    Spark plans a partial aggregation before the shuffle (the combiner), so
    only one row per key and task crosses the network however skewed the
    keys are.  Sums are 64-bit; with ANSI mode an overflow fails the job
    instead of wrapping.
    """
    return df.groupBy(*keys).agg(*[F.sum(F.col(m).cast("bigint")).alias(m) for m in metrics])
