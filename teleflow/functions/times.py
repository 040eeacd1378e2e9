"""Days and hours in UTC, whatever time zone the session is set to."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(timestamp: Column | str) -> Column:
    """Date of ``timestamp`` in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86_400).cast("int"))


def utc_hour_start(timestamp: Column | str) -> Column:
    """Start of the UTC hour that ``timestamp`` lies in."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3_600) * 3_600)


def utc_hour(timestamp: Column | str) -> Column:
    """Hour of the day in UTC, 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(timestamp) / 3_600), F.lit(24)).cast("int")
