"""One alert for each phone and day whose traffic exceeds its quota.

Traffic is added up in order of arrival.  The query keeps what each phone moved
on each day in earlier micro-batches, so an alert names the record that crossed
the quota however the stream is cut.  Sums and alerts of a micro-batch are
stored under its number: a batch repeated after a stop replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from teleflow.functions.phones import record_bytes
from teleflow.functions.times import utc_date
from teleflow.operators.ordering import running_sum_within_groups
from teleflow.sources.fs import exists
from teleflow.sources.scratch import written_once
from teleflow.streaming.event_streams import for_new_records

DAILY_QUOTA = 200_000
KEYS = ["phone", "day"]
ALERTS_SCHEMA = "phone string, day date, event_id long, alert_ts timestamp, bytes long, batch long"
SUMS_SCHEMA = "phone string, day date, moved long, batch long"


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int, days: tuple) -> DataFrame:
    """Rows that earlier micro-batches stored for a range of days."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).parquet(path)
    return stored.where((F.col("batch") < batch_id) & F.col("day").between(*map(F.lit, days)))


def start_quota_alerts(
    events: DataFrame, out: str, checkpoint: str, quota: int = DAILY_QUOTA, once: bool = True
) -> StreamingQuery:
    """Append an alert to ``out`` when a phone's traffic of a UTC day first exceeds ``quota`` bytes.

    Each record counts once, on the day it happened however late it arrives.
    Records without a phone are left out, missing counters are 0 and negative
    ones lower the sum.  Later records never change an alert.
    """
    sums = f"{checkpoint.rstrip('/')}/moved"

    def raise_alerts(records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        moved = records.where(F.col("phone").isNotNull()).select(
            "phone", utc_date("event_ts").alias("day"), "event_id", "ingest_ts", record_bytes().alias("bytes")
        )
        days = moved.agg(F.min("day"), F.max("day")).first()
        if days[0] is None:
            return
        # Only phones and days that can cross the quota in this batch need their records in order.
        rising = F.sum(F.greatest("bytes", F.lit(0))).alias("rising")
        moved.groupBy(*KEYS).agg(F.sum("bytes").alias("moved"), rising).write.mode("overwrite").parquet(f"{sums}/batch={batch_id}")
        batch_sums = spark.read.schema("phone string, day date, rising long").parquet(f"{sums}/batch={batch_id}")
        known = _earlier(spark, sums, SUMS_SCHEMA, batch_id, days).groupBy(*KEYS).agg(F.sum("moved").alias("moved"))
        before = F.coalesce("moved", F.lit(0))
        near = batch_sums.join(known, KEYS, "left").where(before + F.col("rising") > quota)
        near = near.join(_earlier(spark, out, ALERTS_SCHEMA, batch_id, days), KEYS, "left_anti")
        near = near.select(*KEYS, before.alias("before"))
        minute = F.floor(F.unix_seconds("ingest_ts") / 60)
        with written_once(moved.join(near, KEYS), "near-quota") as near_quota:
            running = running_sum_within_groups(near_quota, KEYS, ["ingest_ts", "event_id"], "bytes", minute)
            over = running.withColumn("total", F.col("before") + F.col("running")).where(F.col("total") > quota)
            alerts = over.groupBy(*KEYS).agg(F.min(F.struct("ingest_ts", "event_id", "total")).alias("first"))
            alerts.select(
                *KEYS, "first.event_id", F.col("first.ingest_ts").alias("alert_ts"), F.col("first.total").alias("bytes")
            ).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    # A micro-batch is read with all columns of the stream, so the others are left out before.
    needed = events.select("event_id", "event_ts", "ingest_ts", "phone", "up_flow", "down_flow")
    return for_new_records(needed, raise_alerts, checkpoint, once)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts raised so far."""
    if not exists(spark, out):
        return spark.createDataFrame([], ALERTS_SCHEMA).drop("batch")
    return spark.read.schema(ALERTS_SCHEMA).parquet(out).drop("batch")
