"""Which device each phone used from when to when, kept up to date batch by batch.

The stored history holds the periods of every phone: unbroken runs of records
from the same device.  A batch may bring late records that extend, split or
join stored periods.  For each phone in the batch, the history is kept up to
its earliest new record and made again from the records after it; these are
stored by day, so only the days since then are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.functions.times import utc_date, utc_hour_start
from teleflow.operators.dedup import first_arrival
from teleflow.operators.ordering import sequence_within_groups
from teleflow.operators.runs import mark_runs
from teleflow.sources import versioned
from teleflow.sources.fs import exists
from teleflow.sources.scratch import written_once

RECORDS_SCHEMA = "event_id long, event_ts timestamp, phone string, mac string, batch long, day date"
PERIODS_SCHEMA = "phone string, event_ts timestamp, event_id long, mac string, records long"
ORDER = ("event_ts", "event_id")


def _new_records(spark: SparkSession, store: str, events: DataFrame, batch: int) -> DataFrame | None:
    """Store the records of ``events`` that no earlier batch brought, and return them."""
    arrived = first_arrival(events.select("event_id", "ingest_ts", "event_ts", "phone", "mac")).drop("ingest_ts")
    # The events aren't read again for their range of ids.
    with written_once(arrived, "arrived") as arrived:
        if exists(spark, store):
            # Ids grow with time, so those of a batch lie in a narrow range that Parquet statistics find.
            low, high = arrived.agg(F.min("event_id"), F.max("event_id")).first()
            known = stored_records(spark, store).where(F.col("event_id").between(low, high) & (F.col("batch") < batch))
            arrived = arrived.join(known, "event_id", "left_anti")
        path = f"{store}/batch={batch}"
        dated = arrived.withColumn("day", utc_date("event_ts"))
        dated.repartition("day", F.pmod("event_id", F.lit(8))).write.mode("overwrite").partitionBy("day").parquet(path)
    new = stored_records(spark, store).where(F.col("batch") == batch)
    return None if new.isEmpty() else new


def stored_records(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(RECORDS_SCHEMA).parquet(store)


def apply_batch(spark: SparkSession, root: str, events: DataFrame) -> None:
    """Merge a batch of ``events`` into the device history at ``root``.

    Each ``event_id`` counts once, as it first arrived; records without a phone
    or device are left out.  The result doesn't depend on how events are cut
    into batches, and applying a batch again changes nothing.  A batch counts
    once the new version of all periods is complete.
    """
    periods, store = f"{root}/periods", f"{root}/records"
    current = versioned.current_version(spark, periods) or 0
    arrived = _new_records(spark, store, events, current + 1)
    if arrived is None:
        return
    new = arrived.dropna(subset=["phone", "mac"])
    old = versioned.read_version(spark, periods) if current else spark.createDataFrame([], PERIODS_SCHEMA)
    old = old.withColumn("start", F.struct(*ORDER))
    with written_once(_changed_phones(old, new), "changed-phones") as changed:
        first_day = changed.agg(F.min("day")).first()[0]
        later = stored_records(spark, store).where((F.col("batch") <= current) & (F.col("day") >= F.lit(first_day)))
        later = later.dropna(subset=["phone", "mac"]).join(changed.select("phone", "since"), "phone")
        later = later.where(F.struct(*ORDER) > F.col("since")).select("phone", *ORDER, "mac")
        with written_once(later, "later-records") as later:
            versioned.write_version(_merged(old, changed, later, new), periods, current + 1)
    versioned.retire_before(spark, periods, current + 1)


def _changed_phones(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row for each phone with ``new`` records: the first of them (``since``) and its ``day``,
    the last period that starts before it and may reach beyond it (``edge``), and the number
    of records in the periods ``after`` that."""
    first = new.groupBy("phone").agg(F.min(F.struct(*ORDER)).alias("since"), F.min("day").alias("day"))
    before = F.col("start") < F.col("since")
    return first.join(old, "phone", "left").groupBy("phone", "since", "day").agg(
        F.max(F.when(before, F.struct("start", "mac", "records"))).alias("edge"),
        F.sum(F.when(~before, F.col("records")).otherwise(0)).alias("after"),
    )


def _merged(old: DataFrame, changed: DataFrame, later: DataFrame, new: DataFrame) -> DataFrame:
    """All periods: ``old`` ones up to the new records, and those made again from there on."""
    columns = ["phone", *ORDER, "mac"]
    counts = later.groupBy("phone").agg(F.count(F.lit(1)).alias("later"))
    beyond = F.coalesce("later", F.lit(0)) - F.col("after")
    heads = changed.where("edge IS NOT NULL").join(counts, "phone", "left").select(
        "phone", "edge.start.*", "edge.mac", (F.col("edge.records") - beyond).alias("records")
    )
    rows = later.union(new.select(*columns)).withColumn("records", F.lit(1).cast("long")).union(heads)
    runs = mark_runs(rows, "phone", ORDER, "mac", utc_hour_start("event_ts"))
    runs = runs.groupBy("phone", "run").agg(F.min("mac").alias("mac"), F.sum("records").alias("records"))
    kept = old.join(changed.select("phone", "since", "edge"), "phone", "left")
    kept = kept.where(F.col("since").isNull() | (F.col("start") < F.col("edge.start")))
    return kept.select(*columns, "records").union(runs.select("phone", "run.*", "mac", "records"))


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods of every phone, numbered from 1 in order of time.

    ``valid_to`` is the start of the phone's next period, null for its last.
    """
    stored = versioned.read_version(spark, f"{root}/periods")
    numbered = sequence_within_groups(stored, ["phone"], ORDER, utc_hour_start("event_ts"), "period_no")
    following = numbered.select("phone", (F.col("period_no") - 1).alias("period_no"), F.col("event_ts").alias("valid_to"))
    return numbered.join(following, ["phone", "period_no"], "left").select(
        "phone", "period_no", "mac", F.col("event_ts").alias("valid_from"), "valid_to", "records"
    )
