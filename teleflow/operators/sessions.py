"""Cutting time-ordered records into sessions separated by silence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gap_sessions(
    df: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int,
    aggs: Sequence[Column],
) -> DataFrame:
    """One row per session of each ``key``: a new session starts when a record's
    ``ts`` exceeds the previous record's by more than ``gap_seconds``.

    Uses Spark's native ``session_window`` aggregation.  Each record opens a
    window ``[ts, ts + gap]``; windows that touch or overlap merge, so a gap of
    exactly ``gap_seconds`` keeps the session and anything longer splits it.
    Sessions are pre-merged inside each task before the shuffle (see
    :data:`LOCAL_MERGE_CONF`), so a key holding a large share of all records
    moves one row per session and task, not its records.  ``aggs`` are extra
    aggregate columns; ``session_start`` and ``session_end`` are the first and
    last ``ts`` of the session.
    """
    # A window one microsecond longer than the gap makes "exactly gap" touch.
    window = F.session_window(F.col(ts), f"{gap_seconds * 1_000_000 + 1} microseconds")
    grouped = df.groupBy(key, window.alias("_session"))
    return grouped.agg(
        F.min(ts).alias("session_start"),
        F.max(ts).alias("session_end"),
        *aggs,
    ).drop("_session")


LOCAL_MERGE_CONF = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
