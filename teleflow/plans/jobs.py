"""The batch jobs over landing and export folders of tab-separated text.

* :func:`flow_count_job` - log files to per-phone totals, one text file;
* :func:`flow_sort_job` - exported totals files to one ranked text file;
* :func:`flow_partition_job` - exported totals files to four prefix buckets;
* :func:`flow_report_job` - log files to totals, ranking and buckets in one run;
* :func:`log_records_job` - log files to a table of all fields by day.

Every job reads its input folder recursively, validates each line with the
shared rule, and either fails on the first invalid line (``on_error='fail'``)
or sets invalid lines aside in a quarantine table with their reason
(``on_error='quarantine'``).  Outputs are tab-separated lines without header
and an existing output folder is refused.  Totals are written in the order
its readers expect: phone, up_packets, down_packets, up_flow, down_flow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.functions.fields import report_time, split_fields
from teleflow.functions.routing import DEFAULT_OTHER_BUCKET, DEFAULT_PREFIX_RULES, prefix_bucket
from teleflow.functions.times import utc_date
from teleflow.operators.ordering import DEFAULT_RANK_ORDER, sort_columns
from teleflow.operators.parse import (
    COUNTERS,
    LOG_LAYOUT,
    TOTALS_LAYOUT,
    TOTALS_ORDER,
    Layout,
    parse_flow_log,
    parse_flow_totals,
    with_validation,
)
from teleflow.sources.fs import refuse_existing, scratch_beside, swap_in
from teleflow.sources.landing import read_lines, read_lines_with_source, read_numbered_lines, with_line_numbers
from teleflow.sources.text_sink import write_tsv, write_tsv_buckets
from teleflow.session import checkpoint_root

TOTALS_COLUMNS = ("phone", *TOTALS_ORDER)
BAD_TIME = "bad_time"
QUARANTINE_COLUMNS = ("file_path", "line_no", "line", "reason")


def _check_on_error(on_error: str, quarantine: str | None) -> None:
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    if on_error == "quarantine" and not quarantine:
        raise ValueError("on_error='quarantine' needs a quarantine path")


def _valid_rows(spark: SparkSession, src: str, layout: Layout, on_error: str, quarantine: str | None) -> DataFrame:
    """Typed valid rows of the text files under ``src``; with quarantine, invalid
    lines (with file, line number and reason) are written first."""
    parse = parse_flow_log if layout is LOG_LAYOUT else parse_flow_totals
    if on_error == "fail":
        # Line numbers are only needed for the quarantine; failing needs no join.
        return parse(read_lines(spark, src).withColumnRenamed("value", "line"), on_error="fail")
    lines = read_numbered_lines(spark, src)
    checked = with_validation(lines, layout)
    refuse_existing(spark, quarantine)
    checked.where(F.col("_reason").isNotNull()).select(
        "file_path", "line_no", "line", F.col("_reason").alias("reason")
    ).write.mode("errorifexists").parquet(quarantine)
    return parse(lines, on_error="drop")


def summed_log(spark: SparkSession, src: str) -> DataFrame:
    """All that totals and quarantine need of the log under ``src``, from one scan.

    Every line counts towards its split of the file.  Valid lines are also
    summed by phone, and each invalid line is kept, so that the numbers of
    invalid lines follow from the sizes of the splits before them.
    """
    checked = with_validation(read_lines_with_source(spark, src), LOG_LAYOUT)
    valid = F.col("_reason").isNull()
    slim = checked.select(
        valid.alias("valid"), "phone", "file_path", "_split_start", "_row_id", *TOTALS_ORDER,
        F.when(~valid, F.col("line")).alias("line"), F.col("_reason").alias("reason"),
    )
    twice = slim.select("*", F.explode(F.array(F.lit("line"), F.lit("split"))).alias("kind"))
    of_split = F.col("kind") == "split"
    by_phone = ~of_split & F.col("valid")
    keys = {
        "kind": F.when(of_split, "split").when(by_phone, "phone").otherwise("invalid"),
        "phone": F.when(by_phone, F.col("phone")),
        "file_path": F.when(~by_phone, F.col("file_path")),
        "_split_start": F.when(~by_phone, F.col("_split_start")),
        "_row_id": F.when(~of_split & ~F.col("valid"), F.col("_row_id")),
    }
    return twice.groupBy(*[key.alias(name) for name, key in keys.items()]).agg(
        *[F.sum(F.when(by_phone, F.col(c).cast("bigint"))).alias(c) for c in TOTALS_ORDER],
        F.count(F.lit(1)).alias("_split_rows"),
        F.min(slim["_row_id"]).alias("_first_row_id"),
        F.first(F.when(~of_split, F.col("line"))).alias("line"),
        F.first(F.when(~of_split, F.col("reason"))).alias("reason"),
    )


def _log_totals(spark: SparkSession, src: str, on_error: str, quarantine: str | None) -> DataFrame:
    """Totals of the phones in the log under ``src``, stored once for all who read them.

    With quarantine, invalid lines are written there from the same scan.
    """
    checkpoint_root(spark)
    if on_error == "fail":
        return phone_totals(_valid_rows(spark, src, LOG_LAYOUT, on_error, quarantine)).checkpoint(eager=True)
    refuse_existing(spark, quarantine)
    summed = summed_log(spark, src).checkpoint(eager=True)
    splits = summed.where("kind = 'split'").select("file_path", "_split_start", "_split_rows", "_first_row_id")
    invalid = summed.where("kind = 'invalid'").select("file_path", "_split_start", "_row_id", "line", "reason")
    with_line_numbers(invalid, splits).select(*QUARANTINE_COLUMNS).write.mode("errorifexists").parquet(quarantine)
    return summed.where("kind = 'phone'").select(*TOTALS_COLUMNS)


def phone_totals(rows: DataFrame) -> DataFrame:
    """64-bit sums of the four counters per exact phone string."""
    return rows.groupBy("phone").agg(*[F.sum(F.col(c).cast("bigint")).alias(c) for c in TOTALS_ORDER])


def flow_count_job(
    spark: SparkSession, src: str, dst: str, on_error: str = "fail", quarantine: str | None = None
) -> None:
    """Total the log lines under ``src`` per phone and write one text file to ``dst``.

    The aggregation runs in parallel with a partial step before the shuffle;
    only the final write of the (phone-ordered) totals is a single file.
    """
    _check_on_error(on_error, quarantine)
    refuse_existing(spark, dst)
    totals = _log_totals(spark, src, on_error, quarantine)
    write_tsv(totals, dst, TOTALS_COLUMNS, order=["phone"], single_file=True)


def flow_sort_job(
    spark: SparkSession,
    src: str,
    dst: str,
    on_error: str = "fail",
    quarantine: str | None = None,
    order: Sequence = DEFAULT_RANK_ORDER,
) -> None:
    """Write every valid exported totals line under ``src`` to one text file in rank order.

    Lines are not merged; the sort is a parallel range sort whose ordered
    ranges are concatenated by the single-file write.
    """
    _check_on_error(on_error, quarantine)
    refuse_existing(spark, dst)
    rows = _valid_rows(spark, src, TOTALS_LAYOUT, on_error, quarantine).select(*TOTALS_COLUMNS)
    write_tsv(rows, dst, TOTALS_COLUMNS, order=sort_columns(order), single_file=True)


def flow_partition_job(
    spark: SparkSession,
    src: str,
    dst: str,
    on_error: str = "fail",
    quarantine: str | None = None,
    rules: Sequence[tuple[str, int]] = DEFAULT_PREFIX_RULES,
    default: int = DEFAULT_OTHER_BUCKET,
) -> None:
    """Route every valid exported totals line to a prefix bucket and write one
    ``bucket=N`` folder per non-empty bucket, each in phone byte order."""
    _check_on_error(on_error, quarantine)
    refuse_existing(spark, dst)
    rows = _valid_rows(spark, src, TOTALS_LAYOUT, on_error, quarantine).select(*TOTALS_COLUMNS)
    write_tsv_buckets(rows.withColumn("bucket", prefix_bucket("phone", rules, default)), dst, TOTALS_COLUMNS)


def flow_report_job(
    spark: SparkSession,
    src: str,
    dst: str,
    on_error: str = "quarantine",
    order: Sequence = DEFAULT_RANK_ORDER,
    rules: Sequence[tuple[str, int]] = DEFAULT_PREFIX_RULES,
    default: int = DEFAULT_OTHER_BUCKET,
) -> dict[str, str]:
    """Totals, ranking and buckets of the log under ``src`` from one read of the log.

    Outputs under ``dst``: ``totals/`` (phone order), ``ranking/`` (one file
    in rank order), ``buckets/bucket=N/`` (phone order) and, with
    quarantine, ``quarantine/`` (Parquet).  The totals - one row per phone -
    are checkpointed to the shared checkpoint folder once, so the three
    outputs reuse them instead of reading the log again, also after a lost
    executor.
    """
    paths = {name: f"{dst.rstrip('/')}/{name}" for name in ("totals", "ranking", "buckets", "quarantine")}
    _check_on_error(on_error, paths["quarantine"])
    refuse_existing(spark, dst)
    totals = _log_totals(spark, src, on_error, paths["quarantine"])
    write_tsv(totals, paths["totals"], TOTALS_COLUMNS, order=["phone"])
    write_tsv(totals, paths["ranking"], TOTALS_COLUMNS, order=sort_columns(order), single_file=True)
    write_tsv_buckets(totals.withColumn("bucket", prefix_bucket("phone", rules, default)), paths["buckets"], TOTALS_COLUMNS)
    return paths


def log_records_job(spark: SparkSession, src: str, table: str, quarantine: str) -> None:
    """Store every traffic record of the log under ``src`` in ``table``, by day of traffic.

    Equal lines are one record sent again: ``copies`` counts them over all
    files.  A record also needs a report time of 1 to 15 digits, in milliseconds.
    Invalid lines go to ``quarantine`` with their file and reason.  A rerun gives
    the same two tables; each takes the place of the old one once it is complete.
    """
    checked = with_validation(read_lines_with_source(spark, src), LOG_LAYOUT)
    reason = F.coalesce("_reason", F.when(report_time(split_fields("line")).isNull(), F.lit(BAD_TIME)))
    rejects = checked.select("file_path", "line", reason.alias("reason")).where(F.col("reason").isNotNull())
    lines = checked.where(reason.isNull()).groupBy("line").agg(F.count(F.lit(1)).alias("copies"))
    # Large days are written by several tasks, small ones by one.
    records = log_records(lines).hint("rebalance", "day")
    for rows, path, keys in ((rejects, quarantine, []), (records, table, ["day"])):
        staged = scratch_beside(path)
        rows.write.partitionBy(*keys).parquet(staged)
        swap_in(spark, staged, path)


def log_records(lines: DataFrame) -> DataFrame:
    """All fields of valid log lines (``line``, ``copies``) under their names and types."""
    fields = with_validation(lines, LOG_LAYOUT).withColumn("fields", split_fields("line"))
    report_ts, device, status = report_time(F.col("fields")), F.get("fields", 2), F.trim(F.get("fields", 10))
    colon = F.instr(device, ":")
    return fields.select(
        utc_date(report_ts).alias("day"),
        report_ts.alias("report_ts"),
        "phone",
        F.substring_index(device, ":", 1).alias("mac"),
        F.when(colon > 0, F.substr(device, colon + 1)).alias("ssid"),
        *[F.get("fields", index).alias(name) for index, name in ((3, "ip"), (4, "host"), (5, "category"))],
        *COUNTERS,
        F.when(status.rlike(r"\A[0-9]{3}\z"), status.cast("int")).alias("status"),
        "copies",
    )


def read_totals_text(spark: SparkSession, path: str) -> DataFrame:
    """Read totals text written by these jobs back as typed rows (plus ``bucket``
    when ``path`` holds bucket folders)."""
    raw = spark.read.option("lineSep", "\n").text(path)
    fields = F.split("value", "\t", -1)
    cols = [fields[0].alias("phone"), *[fields[i + 1].cast("bigint").alias(c) for i, c in enumerate(TOTALS_ORDER)]]
    if "bucket" in raw.columns:
        cols.append(F.col("bucket").cast("int"))
    return raw.select(*cols)


def read_ranking_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a one-file ranking back with ``rank`` = line number."""
    lines = read_numbered_lines(spark, path)
    fields = F.split("line", "\t", -1)
    return lines.select(
        F.col("line_no").alias("rank"),
        fields[0].alias("phone"),
        *[fields[i + 1].cast("bigint").alias(c) for i, c in enumerate(TOTALS_ORDER)],
    )
