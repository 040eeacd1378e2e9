"""Streaming queries over small event files that land in several steps, and
the learned reports on small built tables."""

import datetime as dt
import json
import os
import random
import time

import pytest

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from teleflow.plans import event_reports
from teleflow.sources import tables
from teleflow.streaming import event_streams as es
from teleflow.streaming import quota_alerts
from teleflow.streaming.landing_stream import read_loaded, start_landing_ingest
from tests.conftest import write_tree
from tests.test_parse import GOLDEN

EVENT_SCHEMA = (
    "event_id bigint, event_ts timestamp, ingest_ts timestamp, phone string, mac string, ip string, host string, "
    "category string, up_packets int, up_flow int, down_packets int, down_flow int, status int"
)
T0 = dt.datetime(2026, 3, 2, 0, 0)


def event(eid, minutes, lag_minutes, phone, up=10, down=20):
    ts = T0 + dt.timedelta(minutes=minutes)
    return (eid, ts, ts + dt.timedelta(minutes=lag_minutes), phone, "m", "ip", "h", "c", 1, up, 1, down, 200)


# Three arrival slices: a redelivery across slices, an exact copy, a record
# 20 hours late and a null phone.
SLICES = [
    [event(1, 0, 1, "p1"), event(2, 5, 1, "p2"), event(2, 5, 1, "p2")],
    [event(1, 0, 5, "p1"), event(3, 10, 1, "p1", up=None), event(4, 12, 1, None)],
    [event(5, 20, 1, "p2"), event(6, 30, 20 * 60, "p3")],
]


def feed(spark, workdir, start, slices=SLICES):
    watched, checkpoint = f"{workdir}/watched", f"{workdir}/ckpt"
    for i, rows in enumerate(slices):
        spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(f"{watched}/slice={i}")
        stream = es.event_stream(spark, watched, spark.createDataFrame([], EVENT_SCHEMA).schema)
        start(stream, checkpoint).awaitTermination()


def test_stream_dedup_appends_each_record_once_across_restarts(spark, workdir):
    out = f"{workdir}/dedup"
    feed(spark, workdir, lambda s, c: es.start_event_dedup(s, out, c))
    assert sorted(r.event_id for r in es.read_records(spark, out).collect()) == [1, 2, 3, 4, 5, 6]


def test_records_and_copies_days_late_count_once(spark, workdir):
    day = 24 * 60
    slices = [
        [event(1, 0, 1, "p1"), event(9, 5 * day, 1, "p1")],
        # Delivered after records of later arrival: a new record and a copy of the first.
        [event(2, 1, 1, "p2"), event(1, 0, 30, "p1")],
        [event(9, 5 * day, 3 * day, "p1"), event(3, 2, 1, "p3")],
    ]
    out, root = f"{workdir}/records", f"{workdir}/totals"
    feed(spark, f"{workdir}/a", lambda s, c: es.start_event_dedup(s, out, c), slices)
    assert sorted(r.event_id for r in es.read_records(spark, out).collect()) == [1, 2, 3, 9]
    feed(spark, f"{workdir}/b", lambda s, c: es.start_merged_aggregate(s, root, c, lambda b: ["phone"], es.count_and_flows), slices)
    totals = es.read_merged(spark, root, ["phone"], ["events"]).collect()
    assert {r.phone: r.events for r in totals} == {"p1": 2, "p2": 1, "p3": 1}


@pytest.mark.parametrize("cuts", [[], [7, 8, 30]])
def test_quota_alerts_are_the_same_however_the_stream_is_cut(spark, workdir, cuts, monkeypatch):
    draw = random.Random(8)
    rows = [
        event(n, draw.choice([n * 40, n * 40, n * 10]), 3_000 + n, draw.choice(["p1", "p2", None]), draw.choice([30, -25, None, 60]))
        for n in range(60)
    ]
    rows = sorted([*rows, *rows[::7]], key=lambda row: row[2])
    sums, expected = {}, {}
    for event_id, happened, arrived, phone, *_, up, _, down, _ in {row[0]: row for row in rows}.values():
        key = (phone, happened.date())
        sums[key] = sums.get(key, 0) + (up or 0) + down
        if phone and sums[key] > 150:
            expected.setdefault(key, (event_id, sums[key]))
    out, write, stops = f"{workdir}/alerts", DataFrameWriter.parquet, []

    def stopping(writer, path, *args, **options):
        # The last micro-batch stops once, after its alerts are stored.
        if path.endswith(f"/moved/batch={len(cuts)}") and not stops:
            stops.append(path)
            raise OSError("stopped")
        return write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)

    def start(stream, checkpoint):
        query = quota_alerts.start_quota_alerts(stream, out, checkpoint, quota=150)
        try:
            query.awaitTermination()
        except StreamingQueryException:
            query = quota_alerts.start_quota_alerts(stream, out, checkpoint, quota=150)
        return query

    feed(spark, workdir, start, [rows[low:high] for low, high in zip([0, *cuts], [*cuts, len(rows)])])
    found = {(r.phone, r.day): (r.event_id, r.bytes) for r in quota_alerts.read_alerts(spark, out).collect()}
    assert found == expected and len(stops) == 1
    assert quota_alerts.read_alerts(spark, out).count() == len(expected) > 1


def test_quota_alerts_read_only_the_columns_they_need(spark, workdir, monkeypatch):
    columns, load = [], quota_alerts.for_new_records

    def observed(events, *args):
        columns.extend(events.columns)
        return load(events, *args)

    monkeypatch.setattr(quota_alerts, "for_new_records", observed)
    # Equal times of arrival, a missing counter and a record without a phone.
    rows = [event(2, 0, 1, "p1"), event(1, 0, 1, "p1", up=None), event(3, 0, 1, None, up=900), event(3, 0, 1, None, up=900)]
    out = f"{workdir}/alerts"
    feed(spark, workdir, lambda s, c: quota_alerts.start_quota_alerts(s, out, c, quota=45), [rows])
    assert [(r.phone, r.event_id, r.bytes) for r in quota_alerts.read_alerts(spark, out).collect()] == [("p1", 2, 50)]
    assert set(columns) == {"event_id", "event_ts", "ingest_ts", "phone", "up_flow", "down_flow"}


def test_stream_totals_count_each_record_once(spark, workdir):
    root = f"{workdir}/totals"
    feed(spark, workdir, lambda s, c: es.start_merged_aggregate(s, root, c, lambda b: ["phone"], es.count_and_flows))
    got = {r.phone: (r.events, r.up_flow, r.down_flow) for r in es.read_merged(spark, root, ["phone"], list(es.count_and_flows())).collect()}
    assert got == {"p1": (2, 10, 40), "p2": (2, 20, 40), "p3": (1, 10, 20), None: (1, 10, 20)}


def test_stream_late_alerts(spark, workdir):
    out = f"{workdir}/late"
    feed(spark, workdir, lambda s, c: es.start_late_arrivals(s, out, c))
    assert [(r.event_id, r.lag_seconds) for r in spark.read.parquet(out).collect()] == [(6, 72000.0)]


# The later records close what came before; the last one stays open.
CLOSING = [
    [event(1, 0, 1, "p1"), event(2, 10, 1, "p1"), event(3, 5, 1, "p2")],
    [event(4, 300, 1, "p9")],
    [event(5, 600, 1, "p9")],
]


def minute(n):
    return T0 + dt.timedelta(minutes=n)


def test_stream_sessions_close_after_silence(spark, workdir):
    out = f"{workdir}/sessions"
    feed(spark, workdir, lambda s, c: es.start_phone_sessions(s, out, c), CLOSING)
    got = spark.read.parquet(out).select("phone", "session_start", "session_end", "events", "bytes").collect()
    assert sorted(map(tuple, got)) == [
        ("p1", minute(0), minute(10), 2, 60), ("p2", minute(5), minute(5), 1, 30), ("p9", minute(300), minute(300), 1, 30)
    ]


def test_stream_windows_close_after_the_watermark(spark, workdir):
    prefixes = spark.createDataFrame([("130", "c1")], "prefix string, carrier string")
    out = f"{workdir}/windows"
    feed(spark, workdir, lambda s, c: es.start_windowed_traffic(s, prefixes, out, c), CLOSING)
    got = spark.read.parquet(out).select("window_start", "window_end", "carrier", "events", "up_flow", "down_flow").collect()
    assert sorted(map(tuple, got)) == [(minute(n), minute(n + 5), "unknown", 1, 10, 20) for n in (0, 5, 10, 300)]


@pytest.mark.parametrize("cuts", [[], [90, 91, 200]])
def test_closing_streams_keep_only_what_is_still_open(spark, workdir, cuts):
    draw = random.Random(5)
    rows = [event(n, n * 7 if n % 3 else n // 3 * 20, 1, draw.choice(["130a", "130b", "9", None])) for n in range(300)]
    # Silence of exactly the gap, then the record that closes everything before it.
    rows += [event(900, 5_000, 1, "130a"), event(901, 5_030, 1, "130a"), event(902, 9_000, 1, "9")]
    rows = sorted([*rows, *rows[::9]], key=lambda row: row[2])
    slices = [rows[low:high] for low, high in zip([0, *cuts], [*cuts, len(rows)])]
    records, newest = {}, None
    for part in slices:
        limit = newest and newest - dt.timedelta(minutes=10)
        records |= {row[0]: row for row in part if limit is None or row[1] > limit}
        newest = max(row[1] for row in part)
    sessions, windows = [], {}
    for phone in ("130a", "130b", "9"):
        previous = None
        for when in sorted(row[1] for row in records.values() if row[3] == phone and row[0] != 902):
            if previous is None or when - previous > dt.timedelta(minutes=30):
                sessions.append([phone, when, when, 0])
            sessions[-1][2:], previous = [when, sessions[-1][3] + 1], when
    for row in records.values():
        key = (row[1] - dt.timedelta(minutes=row[1].minute % 5), "c1" if (row[3] or "").startswith("130") else "unknown")
        if row[0] != 902:
            windows[key] = windows.get(key, 0) + 1
    prefixes = spark.createDataFrame([("130", "c1")], "prefix string, carrier string")
    kept = []

    def observed(query):
        query.awaitTermination()
        kept.extend(state["numRowsTotal"] for done in query.recentProgress for state in json.loads(done.json)["stateOperators"])
        return query

    out = f"{workdir}/out"
    feed(spark, f"{workdir}/a", lambda s, c: observed(es.start_phone_sessions(s, f"{out}-s", c)), slices)
    feed(spark, f"{workdir}/b", lambda s, c: observed(es.start_windowed_traffic(s, prefixes, f"{out}-w", c)), slices)
    got = es.read_records(spark, f"{out}-s").select("phone", "session_start", "session_end", "events").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, sessions))
    got = es.read_records(spark, f"{out}-w").select("window_start", "carrier", "events").collect()
    assert {tuple(r)[:2]: r.events for r in got} == windows and len(got) == len(windows)
    still_open = spark.read.parquet(f"{workdir}/a/ckpt/open-groups/batch={len(cuts)}").count() if not kept else 0
    assert max(kept, default=still_open) <= 5


def test_landing_stream_loads_files_with_old_times(spark, workdir):
    root, target, quarantine, checkpoint = (f"{workdir}/{n}" for n in ("land", "t", "q", "c"))
    data = "".join(line + "\n" for line in GOLDEN).encode()
    for day, name in enumerate(("a+b.log", "a b.log")):
        write_tree(root, {f"/{name}": data})
        age = day * 30 * 86_400
        os.utime(f"{root}/{name}", (time.time() - age, time.time() - age))
        start_landing_ingest(spark, root, target, quarantine, checkpoint).awaitTermination()
    rows = read_loaded(spark, target).groupBy("file_path").count().collect()
    assert {tuple(r) for r in rows} == {("/a+b.log", len(GOLDEN)), ("/a b.log", len(GOLDEN))}


def test_landing_stream_loads_each_file_once(spark, workdir):
    root, target, quarantine, checkpoint = (f"{workdir}/{n}" for n in ("land", "t", "q", "c"))
    data = "".join(line + "\n" for line in GOLDEN).encode()
    write_tree(root, {"/dt=1/a.log": data})
    start_landing_ingest(spark, root, target, quarantine, checkpoint).awaitTermination()
    write_tree(root, {"/dt=2/resend/b.log": data + b"bad\n"})
    start_landing_ingest(spark, root, target, quarantine, checkpoint).awaitTermination()
    start_landing_ingest(spark, root, target, quarantine, checkpoint).awaitTermination()
    rows = read_loaded(spark, target)
    assert rows.count() == 2 * len(GOLDEN)
    assert sorted({r.file_path for r in rows.collect()}) == ["/dt=1/a.log", "/dt=2/resend/b.log"]
    assert spark.read.parquet(quarantine).count() == 1


def build_tables(spark, workdir, rows):
    tables_dir = f"{workdir}/tables"
    spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(f"{tables_dir}/{tables.FLOW_EVENTS}.parquet")
    spark.createDataFrame(
        [("130", "north", "4G", dt.date(2020, 1, 1)), ("131", "south", "5G", dt.date(2020, 1, 1))],
        "prefix string, carrier string, network string, opened date",
    ).write.parquet(f"{tables_dir}/{tables.NUMBER_PREFIXES}.parquet")
    return tables_dir


def test_days_and_hours_are_utc_in_every_session_zone(spark, workdir):
    rows = [event(i, 25 * i, 1, "13000000001") for i in range(200)]
    tables_dir = build_tables(spark, workdir, rows)
    reports = (
        event_reports.daily_phone_usage_report, event_reports.hourly_traffic_report, event_reports.phone_busy_hour_report
    )
    zone, got = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for name in ("UTC", "Asia/Shanghai", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", name)
            got.append([sorted(map(tuple, report(spark, tables_dir).collect())) for report in reports])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got[0][0] and got[0] == got[1] == got[2]
