"""Reports over the raw traffic log (``flow_log_lines``) and exported totals.

The raw log arrives as one row per line of a landing file; the exported
totals as one row per line of an export file.  Every report here parses the
lines with the shared validity rule, so valid and rejected rows always
partition the input.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teleflow.functions.fields import canonical_phone, report_time, split_fields
from teleflow.functions.routing import hash_bucket, prefix_bucket
from teleflow.functions.times import utc_date
from teleflow.operators.aggregate import flow_totals
from teleflow.operators.custom import flat_map_rows, fold_groups
from teleflow.operators.ordering import DEFAULT_RANK_ORDER, rank_rows
from teleflow.operators.parse import (
    BAD_INTEGER,
    TOO_FEW_FIELDS,
    TOTALS_ORDER,
    LOG_LAYOUT,
    flow_log_rejects,
    flow_totals_rejects,
    parse_flow_log,
    parse_flow_totals,
    with_validation,
)
from teleflow.sources import tables
from teleflow.sources.lookup import PREFIX_DIRECTORY_MAX_ROWS, bounded_broadcast

TOTALS_COLUMNS = ("phone", *TOTALS_ORDER)


def parsed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid log rows, typed; invalid rows are left out."""
    return parse_flow_log(tables.flow_log_lines(spark, tables_dir), on_error="drop")


def log_phone_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-phone 64-bit totals over valid log rows."""
    return flow_totals(parsed_log(spark, tables_dir)).select(*TOTALS_COLUMNS)


def export_phone_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-phone sums over valid exported totals lines."""
    parsed = parse_flow_totals(tables.flow_totals_lines(spark, tables_dir), on_error="drop")
    return flow_totals(parsed).select(*TOTALS_COLUMNS)


def flow_log_parse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid raw log line as a typed record of phone and four counters."""
    return parsed_log(spark, tables_dir)


def flow_log_rejects_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw log line the parser rejects, with the reason."""
    return flow_log_rejects(tables.flow_log_lines(spark, tables_dir))


def flow_totals_parse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid exported totals line as phone and four 64-bit counters."""
    return parse_flow_totals(tables.flow_totals_lines(spark, tables_dir), on_error="drop")


def flow_totals_rejects_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exported totals line the parser rejects, with the reason."""
    return flow_totals_rejects(tables.flow_totals_lines(spark, tables_dir))


def flow_totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four traffic counters totalled per phone over valid log lines."""
    return log_phone_totals(spark, tables_dir)


def flow_ranking_report(spark: SparkSession, tables_dir: str, order=DEFAULT_RANK_ORDER) -> DataFrame:
    """Phones ranked by their log totals, busiest first, ties by phone bytes."""
    ranked = rank_rows(log_phone_totals(spark, tables_dir), order)
    return ranked.select("rank", *TOTALS_COLUMNS)


def bucket_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones and traffic per prefix bucket of the partition job."""
    totals = log_phone_totals(spark, tables_dir).withColumn("bucket", prefix_bucket("phone"))
    return totals.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("phones"), *[F.sum(c).alias(c) for c in TOTALS_ORDER]
    )


def phone_hash_buckets_report(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Every distinct phone of the valid log with its default hash bucket out of ``n``."""
    phones = parsed_log(spark, tables_dir).select("phone").distinct()
    return phones.withColumn("bucket", hash_bucket("phone", n))


def split_directions(batch: pd.DataFrame) -> pd.DataFrame:
    """Row function: one upstream and one downstream row for each traffic record."""
    base = batch[["file_path", "line_no", "phone"]]
    up = base.assign(direction="up", packets=batch["up_packets"], bytes=batch["up_flow"])
    down = base.assign(direction="down", packets=batch["down_packets"], bytes=batch["down_flow"])
    return pd.concat([up, down], ignore_index=True)


DIRECTION_SCHEMA = "file_path string, line_no bigint, phone string, direction string, packets int, bytes int"


def flow_direction_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid log record split into an 'up' row and a 'down' row by a row function."""
    return flat_map_rows(parsed_log(spark, tables_dir), split_directions, DIRECTION_SCHEMA)


FOLD_STATE_SCHEMA = "phone string, records bigint, max_up_flow int, max_down_flow int"


def fold_phone_records(batch: pd.DataFrame) -> pd.DataFrame:
    """Group fold: record count and largest single flows per phone in a batch."""
    grouped = batch.groupby("phone", sort=False, dropna=False)
    return pd.DataFrame(
        {
            "records": grouped.size(),
            "max_up_flow": grouped["up_flow"].max(),
            "max_down_flow": grouped["down_flow"].max(),
        }
    ).reset_index()


def merge_phone_folds(states: pd.DataFrame) -> pd.DataFrame:
    """Combine partial folds of the same phones (associative)."""
    grouped = states.groupby("phone", sort=False, dropna=False)
    return pd.DataFrame(
        {
            "records": grouped["records"].sum(),
            "max_up_flow": grouped["max_up_flow"].max(),
            "max_down_flow": grouped["max_down_flow"].max(),
        }
    ).reset_index()


def phone_group_fold_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per phone: valid record count and largest single up and down flows, by a group fold."""
    rows = parsed_log(spark, tables_dir).select("phone", "up_flow", "down_flow")
    return fold_groups(rows, ["phone"], fold_phone_records, merge_phone_folds, FOLD_STATE_SCHEMA)


def canonical_phone_totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log totals per canonical eleven-digit phone, with the number of raw spellings."""
    parsed = parsed_log(spark, tables_dir).withColumn("canonical", canonical_phone("phone"))
    # Pre-aggregate per raw spelling first: one row per spelling crosses the second shuffle.
    per_raw = parsed.where(F.col("canonical").isNotNull()).groupBy("canonical", "phone").agg(
        *[F.sum(F.col(c).cast("bigint")).alias(c) for c in TOTALS_ORDER]
    )
    return per_raw.groupBy(F.col("canonical").alias("phone")).agg(
        F.count(F.lit(1)).alias("variants"), *[F.sum(c).alias(c) for c in TOTALS_ORDER]
    )


def unknown_prefix_phones_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones of the valid log whose first three characters match no listed prefix."""
    per_phone = parsed_log(spark, tables_dir).groupBy("phone").agg(F.count(F.lit(1)).alias("lines"))
    prefixes = bounded_broadcast(tables.number_prefixes(spark, tables_dir).select("prefix"), PREFIX_DIRECTORY_MAX_ROWS)
    keyed = per_phone.withColumn("prefix", F.when(F.length("phone") >= 3, F.substring("phone", 1, 3)))
    return keyed.join(prefixes, "prefix", "left_anti").select("phone", "lines")


def landing_file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: lines, valid lines, rejects by reason, span of report times."""
    checked = with_validation(tables.flow_log_lines(spark, tables_dir), LOG_LAYOUT)
    checked = checked.withColumn("_ts", F.when(F.col("_reason").isNull(), report_time(split_fields("line"))))
    return checked.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_reason").isNull()).alias("valid_lines"),
        F.count_if(F.col("_reason") == TOO_FEW_FIELDS).alias("too_few_fields"),
        F.count_if(F.col("_reason") == BAD_INTEGER).alias("bad_integer"),
        F.min("_ts").alias("first_report_ts"),
        F.max("_ts").alias("last_report_ts"),
    )


def late_log_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid log lines whose report day is earlier than their landing folder's day."""
    lines = tables.flow_log_lines(spark, tables_dir)
    checked = with_validation(lines, LOG_LAYOUT).where(F.col("_reason").isNull())
    checked = checked.select(
        "file_path",
        "line_no",
        "phone",
        report_time(split_fields("line")).alias("report_ts"),
        F.to_date(F.regexp_extract("file_path", r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)).alias("file_date"),
    )
    late = checked.where(F.col("report_ts").isNotNull() & (utc_date("report_ts") < F.col("file_date")))
    hours = (F.unix_date("file_date") * F.lit(86_400_000_000) - F.unix_micros("report_ts")) / F.lit(3_600_000_000.0)
    return late.withColumn("lateness_hours", hours.cast("double"))


def duplicate_log_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts that occur in two or more rows, with copy and file counts."""
    lines = tables.flow_log_lines(spark, tables_dir)
    per_file = lines.groupBy("line", "file_path").agg(F.count(F.lit(1)).alias("_copies"))
    per_line = per_file.groupBy("line").agg(
        F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("files")
    )
    return per_line.where(F.col("copies") >= 2)


def totals_reconciliation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones whose log totals differ from the exported totals, with the byte gap."""
    log = log_phone_totals(spark, tables_dir).select("phone", *[F.col(c).alias(f"log_{c}") for c in TOTALS_ORDER])
    export = export_phone_totals(spark, tables_dir).select(
        "phone", *[F.col(c).alias(f"exp_{c}") for c in TOTALS_ORDER]
    )
    both = log.join(export, "phone", "full_outer")
    same = None
    for c in TOTALS_ORDER:
        eq = F.col(f"log_{c}").eqNullSafe(F.col(f"exp_{c}"))
        same = eq if same is None else same & eq
    in_log = F.col("log_up_packets").isNotNull()
    in_export = F.col("exp_up_packets").isNotNull()
    status = F.when(~in_export, "missing_in_export").when(~in_log, "missing_in_log").otherwise("mismatch")
    log_bytes = F.when(in_log, F.col("log_up_flow") + F.col("log_down_flow"))
    export_bytes = F.when(in_export, F.col("exp_up_flow") + F.col("exp_down_flow"))
    return both.where(~same).select(
        "phone",
        status.alias("status"),
        log_bytes.alias("log_bytes"),
        export_bytes.alias("export_bytes"),
        (log_bytes - export_bytes).alias("diff_bytes"),
    )
