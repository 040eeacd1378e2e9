"""Reports over the typed traffic events (``flow_events``).

Events are delivered at least once, so almost every report first reduces
them to one row per ``event_id`` with :func:`distinct_events` (the first
arrival's payload).  Counters sum in 64 bits with nulls counting 0.  Phones
are exact strings; carriers and networks come from the number prefix
directory, which is broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teleflow.functions.fields import clean_label, nfc, normalize_host
from teleflow.functions.phones import number_prefix, record_bytes, sum0
from teleflow.functions.times import utc_date, utc_hour, utc_hour_start
from teleflow.operators.dedup import first_arrival
from teleflow.operators.graph import bipartite_components
from teleflow.operators.ordering import sequence_within_groups
from teleflow.operators.quantiles import exact_percentiles
from teleflow.operators.sessions import LOCAL_MERGE_CONF, gap_sessions
from teleflow.sources import tables
from teleflow.sources.lookup import PREFIX_DIRECTORY_MAX_ROWS, bounded_broadcast

EVENT_COLUMNS = (
    "event_id", "event_ts", "ingest_ts", "phone", "mac", "ip", "host", "category",
    "up_packets", "up_flow", "down_packets", "down_flow", "status",
)
UNKNOWN = "unknown"


def distinct_events(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per traffic record, keeping its first arrival.

    ``columns`` limits the payload carried through the deduplication to what
    the report needs, so the Parquet scan reads only those columns (the
    first-arrival payload travels as one struct, which the optimizer cannot
    prune by itself).
    """
    keep = EVENT_COLUMNS if columns is None else ("event_id", "ingest_ts", *[c for c in columns if c not in ("event_id", "ingest_ts")])
    return first_arrival(tables.flow_events(spark, tables_dir).select(*keep))


def event_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The at-least-once stream reduced to one row per record (first arrival)."""
    return distinct_events(spark, tables_dir)


def _phone_events(spark: SparkSession, tables_dir: str, columns: tuple[str, ...]) -> DataFrame:
    return distinct_events(spark, tables_dir, ("phone", *columns)).where(F.col("phone").isNotNull())


def with_prefix_info(spark: SparkSession, tables_dir: str, events: DataFrame, column: str) -> DataFrame:
    """Add ``column`` (``carrier`` or ``network``) of the phone's number prefix, or 'unknown'."""
    directory = tables.number_prefixes(spark, tables_dir).select("prefix", F.col(column).alias("_info"))
    directory = bounded_broadcast(directory, PREFIX_DIRECTORY_MAX_ROWS)
    keyed = events.withColumn("_prefix", number_prefix("phone"))
    joined = keyed.join(directory, keyed["_prefix"] == directory["prefix"], "left")
    return joined.withColumn(column, F.coalesce(F.col("_info"), F.lit(UNKNOWN))).drop("_prefix", "prefix", "_info")


def event_phone_totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per phone: records and 64-bit counter sums over distinct records."""
    return _phone_events(spark, tables_dir, ("up_packets", "up_flow", "down_packets", "down_flow")).groupBy("phone").agg(
        F.count(F.lit(1)).alias("events"),
        sum0("up_packets"), sum0("up_flow"), sum0("down_packets"), sum0("down_flow"),
    )


def phone_bytes(events: DataFrame) -> DataFrame:
    """Per non-null phone: ``total_bytes`` = sum of up plus down flow."""
    return events.where(F.col("phone").isNotNull()).groupBy("phone").agg(
        F.sum(record_bytes()).alias("total_bytes")
    )


def top_k_by_bytes(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` phones with most ``total_bytes``, ties by phone, ranked 1..k.

    ``orderBy(...).limit(k)`` plans a per-task top-k and one merge of
    ``k`` rows per task, so no task ever sorts all phones.
    """
    top = totals.orderBy(F.col("total_bytes").desc(), F.col("phone").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("total_bytes").desc(), "phone")))
    return ranked.select(F.col("rank").cast("int"), "phone", "total_bytes")


def top_phones_by_bytes_report(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k phones that moved the most bytes over distinct records."""
    return top_k_by_bytes(phone_bytes(distinct_events(spark, tables_dir, ("phone", "up_flow", "down_flow"))), k)


def _traffic_aggs(phones: bool = True):
    aggs = [F.count(F.lit(1)).alias("events")]
    if phones:
        aggs.append(F.count_distinct("phone").alias("phones"))
    return [*aggs, sum0("up_flow"), sum0("down_flow")]


def carrier_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, distinct phones and bytes per carrier of the phone's prefix."""
    events = distinct_events(spark, tables_dir, ("phone", "up_flow", "down_flow"))
    events = with_prefix_info(spark, tables_dir, events, "carrier")
    return events.groupBy("carrier").agg(*_traffic_aggs())


def host_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, distinct phones and bytes per host compared without case or surrounding space."""
    events = distinct_events(spark, tables_dir, ("phone", "host", "up_flow", "down_flow"))
    events = events.withColumn("host", normalize_host("host"))
    return events.where(F.col("host").isNotNull()).groupBy("host").agg(*_traffic_aggs())


def category_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and bytes per cleaned site category.

    Records are first totalled per raw label inside the JVM; only the few
    distinct raw labels then pass through Unicode normalisation, and a second
    small aggregation merges labels that clean to the same text.
    """
    events = distinct_events(spark, tables_dir, ("category", "up_flow", "down_flow"))
    per_raw = events.groupBy("category").agg(_count_as("events"), sum0("up_flow"), sum0("down_flow"))
    cleaned = per_raw.withColumn("category", clean_label(nfc(F.col("category"))))
    return cleaned.groupBy("category").agg(
        F.sum("events").alias("events"), F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow")
    )


def _count_as(name: str):
    return F.count(F.lit(1)).alias(name)


def hourly_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, active phones and bytes per UTC hour of event time."""
    events = distinct_events(spark, tables_dir, ("event_ts", "phone", "up_flow", "down_flow"))
    events = events.withColumn("hour_start", utc_hour_start("event_ts"))
    return events.groupBy("hour_start").agg(*_traffic_aggs())


def daily_phone_usage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each phone's records and counters per UTC day of event time."""
    events = _phone_events(spark, tables_dir, ("event_ts", *("up_packets", "up_flow", "down_packets", "down_flow"))).withColumn("day", utc_date("event_ts"))
    return events.groupBy("phone", "day").agg(
        _count_as("events"), sum0("up_packets"), sum0("up_flow"), sum0("down_packets"), sum0("down_flow")
    )


def network_daily_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, phones and bytes per network generation and UTC day."""
    events = distinct_events(spark, tables_dir, ("event_ts", "phone", "up_flow", "down_flow"))
    events = with_prefix_info(spark, tables_dir, events, "network")
    events = events.withColumn("day", utc_date("event_ts"))
    return events.groupBy("network", "day").agg(*_traffic_aggs())


def phone_activity_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per phone: first and last seen, active days, distinct devices and addresses, records."""
    events = _phone_events(spark, tables_dir, ("event_ts", "mac", "ip"))
    return events.groupBy("phone").agg(
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        F.count_distinct(utc_date("event_ts")).cast("int").alias("active_days"),
        F.count_distinct("mac").alias("devices"),
        F.count_distinct("ip").alias("ips"),
        _count_as("events"),
    )


def top_hosts_per_phone_report(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Each phone's k hosts with the most bytes, ties by host.

    The rank filter over a ``row_number`` window lets Spark cut every task's
    rows to the top k per phone before the shuffle (window group limit).
    """
    events = _phone_events(spark, tables_dir, ("host", "up_flow", "down_flow")).withColumn("host", normalize_host("host"))
    per_host = events.where(F.col("host").isNotNull()).groupBy("phone", "host").agg(
        F.sum(record_bytes()).alias("bytes")
    )
    w = Window.partitionBy("phone").orderBy(F.col("bytes").desc(), F.col("host").asc())
    ranked = per_host.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("phone", F.col("rank").cast("int"), "host", "bytes")


def ingest_lag_by_hour_report(spark: SparkSession, tables_dir: str, late_seconds: int = 600) -> DataFrame:
    """Arrivals, late arrivals, largest lag and redeliveries per UTC hour of event time."""
    events = tables.flow_events(spark, tables_dir)
    lag = (F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    rows = events.select(utc_hour_start("event_ts").alias("hour_start"), "event_id", lag.alias("lag"))
    per_hour = rows.groupBy("hour_start").agg(
        _count_as("arrivals"),
        F.count_if(F.col("lag") > late_seconds).alias("late_arrivals"),
        F.max("lag").cast("double").alias("max_lag_seconds"),
        F.count_distinct("event_id").alias("_records"),
    )
    return per_hour.select(
        "hour_start", "arrivals", "late_arrivals", "max_lag_seconds",
        (F.col("arrivals") - F.col("_records")).alias("redeliveries"),
    )


def phone_sessions_report(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each phone's traffic cut into sessions at silences longer than the gap."""
    spark.conf.set(LOCAL_MERGE_CONF, "true")
    events = _phone_events(spark, tables_dir, ("event_ts", "up_flow", "down_flow"))
    sessions = gap_sessions(
        events, "phone", "event_ts", gap_minutes * 60,
        [_count_as("events"), F.sum(record_bytes()).alias("bytes")],
    )
    return sessions.select("phone", "session_start", "session_end", "events", "bytes")


def shared_devices_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices seen with two or more phones, with the sorted list of phones."""
    pairs = tables.flow_events(spark, tables_dir).where(F.col("phone").isNotNull() & F.col("mac").isNotNull())
    per_mac = pairs.select("mac", "phone").distinct().groupBy("mac").agg(
        _count_as("phone_count"), F.sort_array(F.collect_list("phone")).alias("phones")
    )
    return per_mac.where(F.col("phone_count") >= 2)


def device_phone_components_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones grouped into clusters linked through shared devices."""
    edges = tables.flow_events(spark, tables_dir).where(F.col("phone").isNotNull() & F.col("mac").isNotNull())
    labels = bipartite_components(edges, "phone", "mac")
    sizes = labels.groupBy("component").agg(_count_as("size"))
    return labels.join(sizes, "component").select("phone", "component", "size")


def host_error_rates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: records with a status, error records (status >= 400) and their share."""
    events = distinct_events(spark, tables_dir, ("host", "status")).withColumn("host", normalize_host("host"))
    events = events.where(F.col("status").isNotNull() & F.col("host").isNotNull())
    per_host = events.groupBy("host").agg(
        _count_as("records"), F.count_if(F.col("status") >= 400).alias("errors")
    )
    return per_host.withColumn("error_rate", (F.col("errors") / F.col("records")).cast("double"))


def new_phones_per_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones seen for the first time per UTC day, and phones active that day."""
    phone_days = _phone_events(spark, tables_dir, ("event_ts",)).select("phone", utc_date("event_ts").alias("day")).distinct()
    firsts = phone_days.groupBy("phone").agg(F.min("day").alias("day")).groupBy("day").agg(_count_as("new_phones"))
    active = phone_days.groupBy("day").agg(_count_as("active_phones"))
    return firsts.join(active, "day").select("day", "new_phones", "active_phones")


def phone_busy_hour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each phone's hour of day (UTC) with most bytes, smallest hour on ties."""
    events = _phone_events(spark, tables_dir, ("event_ts", "up_flow", "down_flow"))
    per_hour = events.groupBy("phone", utc_hour("event_ts").alias("hour")).agg(F.sum(record_bytes()).alias("bytes"))
    best = per_hour.groupBy("phone").agg(
        F.max(F.struct(F.col("bytes"), (-F.col("hour")).alias("neg_hour"))).alias("_best"),
        F.sum("bytes").alias("total_bytes"),
    )
    return best.select(
        "phone",
        (-F.col("_best.neg_hour")).cast("int").alias("busy_hour"),
        F.col("_best.bytes").alias("busy_bytes"),
        "total_bytes",
    )


def daily_anomaly_phones_report(spark: SparkSession, tables_dir: str, min_days: int = 3, sigmas: float = 2.0) -> DataFrame:
    """Phone-days with bytes above the phone's daily mean plus ``sigmas`` population deviations."""
    events = _phone_events(spark, tables_dir, ("event_ts", "up_flow", "down_flow"))
    daily = events.groupBy("phone", utc_date("event_ts").alias("day")).agg(F.sum(record_bytes()).alias("bytes"))
    stats = daily.groupBy("phone").agg(
        F.count(F.lit(1)).alias("_days"),
        F.avg("bytes").alias("mean_bytes"),
        F.stddev_pop("bytes").alias("std_bytes"),
    ).where(F.col("_days") >= min_days)
    flagged = daily.join(stats, "phone").where(F.col("bytes") > F.col("mean_bytes") + sigmas * F.col("std_bytes"))
    return flagged.select("phone", "day", "bytes", "mean_bytes", "std_bytes")


def _carrier_record_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = distinct_events(spark, tables_dir, ("phone", "up_flow", "down_flow"))
    events = events.where(F.col("up_flow").isNotNull() & F.col("down_flow").isNotNull())
    events = events.withColumn("bytes", F.col("up_flow").cast("bigint") + F.col("down_flow").cast("bigint"))
    return with_prefix_info(spark, tables_dir, events.select("phone", "bytes"), "carrier")


def bytes_percentiles_by_carrier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank p50, p95 and p99 of single-record bytes per carrier."""
    records = _carrier_record_bytes(spark, tables_dir)
    return exact_percentiles(records, "carrier", "bytes", [50, 95, 99], ["p50", "p95", "p99"])


def event_sequence_per_phone_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each phone's distinct records numbered 1..k by event time, then event id.

    Rows are numbered inside minute slices of event time and shifted by the
    sizes of the phone's earlier slices, so a phone holding a large share of
    all records is numbered by many tasks.
    """
    events = _phone_events(spark, tables_dir, ("event_ts",)).select("phone", "event_id", "event_ts")
    minute = F.floor(F.unix_micros("event_ts") / F.lit(60_000_000)).cast("bigint")
    numbered = sequence_within_groups(events, ["phone"], ["event_ts", "event_id"], minute, "seq")
    return numbered.select("phone", "seq", "event_id", "event_ts")
