"""Running reports over the traffic event stream.

The stream is a folder where event files land (any Spark file source; the
schema is that of ``flow_events``).  Every query keeps its progress in a
checkpoint folder and can be stopped and restarted at any point:

* :func:`start_event_dedup` appends each record once to a Parquet table;
* :func:`start_late_arrivals` appends an alert for every late copy;
* :func:`start_merged_aggregate` keeps a cumulative table (per phone, per
  hour and phone, per carrier and phone, ...) up to date: each micro-batch
  is aggregated once and its partial sums are stored under its batch id, so
  a batch repeated after a failure replaces itself and adds nothing;
* :func:`start_windowed_traffic` and :func:`start_phone_sessions` emit closed
  event-time windows and sessions once the watermark passes them
  (:func:`read_records` reads them).

The deduplicated and the cumulative tables use no watermark: records count
exactly once however late they or their copies arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from teleflow.functions.phones import number_prefix, record_bytes
from teleflow.operators.dedup import first_arrival
from teleflow.sources.fs import exists

# Files count as new by name alone; by default Spark skips those a week older than the newest.
ANY_FILE_AGE = "36500d"


def event_stream(spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Events landing as Parquet files under ``folder`` (recursively), as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    reader = reader.option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def for_new_records(
    events: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, once: bool
) -> StreamingQuery:
    """Call ``handle(records, batch_id)`` with the records of each micro-batch that no earlier one brought.

    The ids of every batch are stored beside the query's progress, and each
    batch is compared with the stored ids of its own id range.  Ids grow with
    time, so that range reaches back only as far as the batch's oldest record,
    and Parquet statistics skip the rest.  However late a copy or a record
    arrives, it counts exactly once, also when a batch is repeated.
    """
    store = f"{checkpoint.rstrip('/')}/event-ids"

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = first_arrival(batch)
        low, high = batch.agg(F.min("event_id"), F.max("event_id")).first()
        if low is not None and exists(spark, store):
            stored = spark.read.schema("event_id bigint, batch bigint").parquet(store)
            earlier = stored.where((F.col("batch") < batch_id) & F.col("event_id").between(low, high))
            records = records.join(earlier, "event_id", "left_anti")
        records = records.persist()
        handle(records, batch_id)
        ids = records.select("event_id").sortWithinPartitions("event_id")
        ids.write.mode("overwrite").parquet(f"{store}/batch={batch_id}")
        records.unpersist()

    return _available_now(events.writeStream.foreachBatch(load), checkpoint, once).start()


def _available_now(writer, checkpoint: str, once: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")


def start_event_dedup(events: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Add each traffic record once to the Parquet table ``out``, one folder for each micro-batch."""

    def write(records: DataFrame, batch_id: int) -> None:
        records.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return for_new_records(events, write, checkpoint, once)


def read_records(spark: SparkSession, out: str) -> DataFrame:
    """The rows that :func:`start_event_dedup` or :func:`append_closed_groups` wrote."""
    return spark.read.parquet(out).drop("batch")


def start_late_arrivals(
    events: DataFrame, out: str, checkpoint: str, threshold_seconds: int = 600, once: bool = True
) -> StreamingQuery:
    """Append an alert row for every arriving copy later than ``threshold_seconds``."""
    lag = (F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    alerts = events.select("event_id", "phone", "event_ts", "ingest_ts", lag.alias("lag_seconds")).where(
        F.col("lag_seconds") > threshold_seconds
    )
    return _available_now(alerts.writeStream.format("parquet").outputMode("append"), checkpoint, once).start(out)


def start_merged_aggregate(
    events: DataFrame,
    table_root: str,
    checkpoint: str,
    keys: Callable[[DataFrame], list],
    values: Callable[[], dict[str, F.Column]],
    once: bool = True,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Keep a cumulative table of summable ``values`` per ``keys``.

    ``keys(df)`` returns the grouping columns (named) and ``values()`` the
    summable aggregate columns by name.  Each micro-batch of deduplicated
    records is grouped and summed once, and the partial sums are written as
    ``table_root/batch=N``; a batch repeated after a failure overwrites its
    own folder, so it is never counted twice.  Writing costs one pass over
    the batch, never a rewrite of the table; :func:`read_merged` adds the
    partial sums up per key.
    """

    def write_partials(records: DataFrame, batch_id: int) -> None:
        if enrich is not None:
            records = enrich(records)
        summed = records.groupBy(*keys(records)).agg(*[total.alias(name) for name, total in values().items()])
        summed.write.mode("overwrite").parquet(f"{table_root}/batch={batch_id}")

    return for_new_records(events, write_partials, checkpoint, once)


def read_merged(spark: SparkSession, table_root: str, keys: list[str], values: list[str]) -> DataFrame:
    """The cumulative table: partial sums of all written batches added up per key."""
    partials = spark.read.parquet(table_root)
    return partials.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])


def count_and_flows() -> dict[str, F.Column]:
    """Summable columns of the per-phone cumulative tables: records and the four counters."""
    return {
        "events": F.count(F.lit(1)),
        "up_packets": F.coalesce(F.sum(F.col("up_packets").cast("bigint")), F.lit(0)),
        "up_flow": F.coalesce(F.sum(F.col("up_flow").cast("bigint")), F.lit(0)),
        "down_packets": F.coalesce(F.sum(F.col("down_packets").cast("bigint")), F.lit(0)),
        "down_flow": F.coalesce(F.sum(F.col("down_flow").cast("bigint")), F.lit(0)),
    }


def count_and_bytes() -> dict[str, F.Column]:
    """Summable columns of the hourly and carrier tables: records and both flows."""
    return {
        "events": F.count(F.lit(1)),
        "up_flow": F.coalesce(F.sum(F.col("up_flow").cast("bigint")), F.lit(0)),
        "down_flow": F.coalesce(F.sum(F.col("down_flow").cast("bigint")), F.lit(0)),
    }


def count_and_bytes_total() -> dict[str, F.Column]:
    """Summable columns of the running byte ranking: bytes moved per key."""
    return {"total_bytes": F.sum(record_bytes())}


def with_carrier(prefixes: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Stream-static enrichment with the carrier of the phone's prefix ('unknown' when none).

    ``prefixes`` is the small prefix directory (checked and broadcast by the caller).
    """

    def enrich(events: DataFrame) -> DataFrame:
        keyed = events.withColumn("_prefix", number_prefix("phone"))
        joined = keyed.join(prefixes, keyed["_prefix"] == prefixes["prefix"], "left")
        return joined.withColumn("carrier", F.coalesce(F.col("carrier"), F.lit("unknown"))).drop("_prefix", "prefix")

    return enrich


def append_closed_groups(
    events: DataFrame,
    out: str,
    checkpoint: str,
    watermark: str,
    once: bool,
    to_groups: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    closes: F.Column,
) -> StreamingQuery:
    """Append groups of records to ``out`` as soon as the watermark reaches the time each one ``closes``.

    The watermark trails the newest record so far by ``watermark``; records that
    arrive behind it are dropped, and each other record counts once.
    ``to_groups`` turns each record into a group of its own and ``merge`` unites
    groups that belong together.  Only groups still open after a micro-batch and
    the ids of its last minutes are kept for the next, so what is kept doesn't
    grow with the batch.  A batch repeated after a failure replaces its own rows.
    """
    ids, still_open = (f"{checkpoint.rstrip('/')}/{name}" for name in ("recent-ids", "open-groups"))
    delay = F.expr(f"INTERVAL '{watermark}'")

    def reached(records: DataFrame) -> F.Column:
        newest = records.agg(F.unix_millis(F.max("event_ts") - delay)).first()[0]
        return F.timestamp_millis(F.lit(newest or 0))

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = batch.select("event_id", "event_ts")
        if batch_id:
            earlier = spark.read.schema(seen.schema).parquet(f"{ids}/batch={batch_id - 1}")
            batch = batch.where(F.col("event_ts") > reached(earlier))
            seen = batch.select("event_id", "event_ts").unionByName(earlier)
        now = reached(seen)
        seen.where(F.col("event_ts") + delay > now).write.mode("overwrite").parquet(f"{ids}/batch={batch_id}")
        records = first_arrival(batch)
        if batch_id:
            records = records.join(earlier, "event_id", "left_anti")
        groups = to_groups(records)
        if batch_id:
            groups = groups.unionByName(spark.read.schema(groups.schema).parquet(f"{still_open}/batch={batch_id - 1}"))
        groups = merge(groups).persist()
        groups.where(closes <= now).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        groups.where(closes > now).write.mode("overwrite").parquet(f"{still_open}/batch={batch_id}")
        groups.unpersist()

    needed = events.select("event_id", "event_ts", "ingest_ts", "phone", "up_flow", "down_flow")
    return _available_now(needed.writeStream.foreachBatch(load), checkpoint, once).start()


def start_windowed_traffic(
    events: DataFrame,
    prefixes: DataFrame,
    out: str,
    checkpoint: str,
    window: str = "5 minutes",
    watermark: str = "10 minutes",
    once: bool = True,
) -> StreamingQuery:
    """Traffic per carrier and event-time window, appended once each window closes.

    Records later than the watermark are dropped; each record counts once.
    """

    def to_windows(records: DataFrame) -> DataFrame:
        timed = with_carrier(prefixes)(records).withColumn("w", F.window("event_ts", window))
        return timed.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "carrier",
            F.lit(1).cast("bigint").alias("events"),
            *[F.coalesce(F.col(c).cast("bigint"), F.lit(0)).alias(c) for c in ("up_flow", "down_flow")],
        )

    def merge(windows: DataFrame) -> DataFrame:
        sums = [F.sum(c).alias(c) for c in ("events", "up_flow", "down_flow")]
        return windows.groupBy("window_start", "window_end", "carrier").agg(*sums)

    return append_closed_groups(events, out, checkpoint, watermark, once, to_windows, merge, F.col("window_end"))


def start_phone_sessions(
    events: DataFrame,
    out: str,
    checkpoint: str,
    gap_minutes: int = 30,
    watermark: str = "10 minutes",
    once: bool = True,
) -> StreamingQuery:
    """Phone sessions closed by ``gap_minutes`` of silence, appended once the
    watermark passes their end; records later than the watermark are dropped."""
    # A microsecond more than the gap, so that silence of exactly the gap doesn't end a session.
    silence = F.expr(f"INTERVAL '{gap_minutes * 60 * 1_000_000 + 1} microseconds'")

    def to_sessions(records: DataFrame) -> DataFrame:
        return records.select(
            "phone", F.col("event_ts").alias("session_start"), F.col("event_ts").alias("session_end"),
            F.lit(1).cast("bigint").alias("events"), record_bytes().alias("bytes"),
        )

    def unite(sessions: DataFrame, key: str | F.Column) -> DataFrame:
        return sessions.groupBy("phone", key).agg(
            F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"), F.sum("bytes").alias("bytes"),
        )

    def merge(sessions: DataFrame) -> DataFrame:
        # What starts within one stretch as long as the gap is one session, so a busy
        # phone has few parts left to put in order.
        stretch = F.floor(F.unix_seconds("session_start") / (gap_minutes * 60)).alias("stretch")
        parts = unite(sessions, stretch).drop("stretch")
        by_start = Window.partitionBy("phone").orderBy("session_start")
        last_end = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
        parts = parts.withColumn("starts", F.when(F.col("session_start") >= last_end + silence, 1).otherwise(0))
        return unite(parts.withColumn("session", F.sum("starts").over(by_start)), "session").drop("session")

    known = events.where(F.col("phone").isNotNull())
    return append_closed_groups(known, out, checkpoint, watermark, once, to_sessions, merge, F.col("session_end") + silence)
