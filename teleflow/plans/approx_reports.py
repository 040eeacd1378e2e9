"""Approximate and sampled reports over the traffic events.

Most trade a stated, bounded error for bounded memory per group:
HyperLogLog++ sketches for distinct counts, Greenwald-Khanna summaries for
quantiles and a hash-based sample for quick per-carrier estimates.  All sketches
merge partially before the shuffle.  Phones with similar host sets are found exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.functions.fields import normalize_host
from teleflow.functions.phones import record_bytes
from teleflow.functions.times import utc_date
from teleflow.operators.similarity import similar_pairs
from teleflow.session import checkpoint_root
from teleflow.plans.event_reports import _carrier_record_bytes, distinct_events, with_prefix_info
from teleflow.sources import tables

# Relative standard deviation of the HyperLogLog++ sketches: 1%, so a 5%
# relative error is five standard deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_phones_by_host_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised host: exact distinct records and an HLL estimate of distinct phones."""
    events = tables.flow_events(spark, tables_dir).select("event_id", "phone", normalize_host("host").alias("host"))
    events = events.where(F.col("host").isNotNull())
    # Two aggregations joined on the (small) host key: a sketch per host, and
    # exact distinct records per host.  Computing both in one aggregation
    # would give every (host, event_id) pair its own sketch buffer.
    phones = events.groupBy("host").agg(
        F.approx_count_distinct("phone", DISTINCT_RSD).cast("double").alias("phones_estimate")
    )
    records = events.select("host", "event_id").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("events"))
    return records.join(phones, "host").select("host", "events", "phones_estimate")


def approx_distinct_devices_per_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: HLL estimates of distinct devices and distinct phones."""
    events = tables.flow_events(spark, tables_dir)
    return events.groupBy(utc_date("event_ts").alias("day")).agg(
        F.approx_count_distinct("mac", DISTINCT_RSD).cast("double").alias("devices_estimate"),
        F.approx_count_distinct("phone", DISTINCT_RSD).cast("double").alias("phones_estimate"),
    )


def approx_bytes_quantiles_by_carrier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: exact record count and approximate p50, p95, p99 of record bytes."""
    records = _carrier_record_bytes(spark, tables_dir)
    per_carrier = records.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("bytes", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return per_carrier.select(
        "carrier", "records",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p95"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def approx_heavy_hitter_phones_report(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Phones holding at least ``share`` of all distinct records.

    Counts per phone come from one partially aggregated pass over the
    distinct records, so they are exact (zero error) and each task keeps one
    counter per phone it sees.  ``N`` is summed from the checkpointed
    per-phone counts, so the events are read once.
    """
    events = distinct_events(spark, tables_dir, ("phone",)).select("phone")
    # One row per phone, checkpointed so N and the filter come from one pass.
    checkpoint_root(spark)
    per_phone = events.groupBy("phone").agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)
    total = per_phone.agg(F.sum("_n")).first()[0] or 0
    hitters = per_phone.where(F.col("phone").isNotNull() & (F.col("_n") >= F.lit(share) * F.lit(total)))
    return hitters.select("phone", F.col("_n").cast("double").alias("est_records"))


def similar_phone_pairs_report(
    spark: SparkSession, tables_dir: str, min_hosts: int = 5, threshold: float = 0.9
) -> DataFrame:
    """Pairs of phones (with at least ``min_hosts`` hosts) whose host sets nearly coincide.

    All pairs with a Jaccard similarity of at least ``threshold`` are reported
    with their exact similarity.
    """
    events = tables.flow_events(spark, tables_dir).where(F.col("phone").isNotNull())
    sets = events.select("phone", normalize_host("host").alias("host")).where(F.col("host").isNotNull())
    pairs = similar_pairs(sets, "phone", "host", threshold, min_hosts)
    return pairs.select(F.col("a").alias("phone_a"), F.col("b").alias("phone_b"), "similarity")


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int = 0) -> DataFrame:
    """Rows whose ``key`` hashes into the lowest ``fraction`` of the hash range.

    All copies of a record share the key, so the sample is consistent across
    redeliveries and reruns; it is a filter, so it is pushed into the scan's
    pipeline and reads every file once.
    """
    buckets = 1_000_000
    cut = int(round(fraction * buckets))
    return df.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets)) < cut)


def sampled_carrier_bytes_report(spark: SparkSession, tables_dir: str, fraction: float = 0.01) -> DataFrame:
    """Per carrier, estimates of records and bytes from a ``fraction`` sample of records.

    Records are sampled by a hash of ``event_id`` (each record in or out with
    all its copies), reduced to their first arrival, and the sample totals
    are scaled by ``1 / fraction``.
    """
    sampled = hash_sample(tables.flow_events(spark, tables_dir), "event_id", fraction)
    sampled = sampled.groupBy("event_id").agg(
        F.min_by(F.struct("phone", "up_flow", "down_flow"), "ingest_ts").alias("_r")
    ).select("_r.*")
    enriched = with_prefix_info(spark, tables_dir, sampled, "carrier")
    scale = 1.0 / fraction
    per_carrier = enriched.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("sampled_records"),
        F.sum(record_bytes()).alias("sampled_bytes"),
    )
    return per_carrier.select(
        "carrier",
        "sampled_records",
        (F.col("sampled_records") * scale).alias("est_records"),
        (F.col("sampled_bytes") * scale).alias("est_bytes"),
        F.lit(fraction).alias("fraction"),
    )
