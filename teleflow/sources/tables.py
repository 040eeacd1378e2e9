"""Reading the project's Parquet tables by name from a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLOW_LOG_LINES = "flow_log_lines"
FLOW_EVENTS = "flow_events"
FLOW_TOTALS_LINES = "flow_totals_lines"
NUMBER_PREFIXES = "number_prefixes"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def flow_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FLOW_LOG_LINES)


def flow_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FLOW_EVENTS)


def flow_totals_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FLOW_TOTALS_LINES)


def number_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, NUMBER_PREFIXES)
