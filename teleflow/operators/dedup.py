"""Reducing at-least-once deliveries to one row per record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_arrival(
    df: DataFrame,
    key: str = "event_id",
    arrival: str = "ingest_ts",
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the payload of its earliest ``arrival``.

    A single hash aggregation keyed by ``key`` with a partial step before the
    shuffle, so a record delivered many times crosses the network once per
    task.  ``min_by`` over a struct keeps the whole payload of the first copy
    together (nulls included), so the result is deterministic even if copies
    were to disagree.  Applying it to its own output returns it unchanged.
    """
    payload = [c for c in (payload or df.columns) if c not in (key, arrival)]
    first = F.min_by(F.struct(*[F.col(c) for c in payload]), F.col(arrival))
    reduced = df.groupBy(key).agg(F.min(arrival).alias(arrival), first.alias("_first"))
    ordered = [key, *[c for c in df.columns if c != key]]
    return reduced.select(key, arrival, "_first.*").select(*ordered)
