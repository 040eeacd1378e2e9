"""Device periods against brute force, for several ways to cut the same events into batches."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from teleflow.operators.runs import mark_runs
from teleflow.plans import device_history
from pyspark.sql import functions as F

SCHEMA = "event_id long, event_ts timestamp, ingest_ts timestamp, phone string, mac string, up_flow int"
START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def made_up_events():
    """Records of three phones in order of arrival; some are late by days, some arrive again with another device."""
    draw = random.Random(4)
    rows = []
    for event_id in range(300):
        happened = START + timedelta(minutes=10 * (event_id // 2))
        arrived = happened + timedelta(minutes=draw.choice([0, 0, 0, 50, 3_000]), seconds=event_id)
        phone, mac = draw.choice(["a", "a", "a", "b", "c", None]), draw.choice(["m1", "m1", "m2", None])
        rows.append((event_id, happened, arrived, phone, mac, 1))
        if draw.random() < 0.2:
            rows.append((event_id, happened, arrived + timedelta(hours=30), phone, "other", 1))
    return sorted(rows, key=lambda row: row[2])


def expected_history(rows):
    first = {}
    for row in rows:
        first.setdefault(row[0], row)
    history = set()
    for phone in "abc":
        runs = []
        for _, happened, _, own, mac, _ in sorted(first.values(), key=lambda row: (row[1], row[0])):
            if own == phone and mac:
                if runs and runs[-1][0] == mac:
                    runs[-1][2] += 1
                else:
                    runs.append([mac, happened, 1])
        ends = [start for _, start, _ in runs[1:]] + [None]
        history |= {(phone, n, mac, start, end, count) for n, ((mac, start, count), end) in enumerate(zip(runs, ends), 1)}
    return history


def history_of(spark, root):
    times = [F.col(c) if c not in ("valid_from", "valid_to") else F.unix_seconds(c) for c in device_history.read_history(spark, root).columns]
    rows = device_history.read_history(spark, root).select(*times).collect()
    return {tuple(datetime.fromtimestamp(v, timezone.utc) if k in (3, 4) and v is not None else v for k, v in enumerate(row)) for row in rows}


@pytest.mark.parametrize("cuts", [[], [100, 101, 250], list(range(60, 360, 60))])
def test_history_is_the_same_for_all_batches(spark, workdir, cuts):
    rows = made_up_events()
    cuts = [0, *cuts, len(rows)]
    for low, high in zip(cuts, cuts[1:]):
        for _ in range(2 if low == cuts[1] else 1):
            device_history.apply_batch(spark, workdir, spark.createDataFrame(rows[low:high], SCHEMA))
    assert history_of(spark, workdir) == expected_history(rows)


def test_a_stopped_batch_can_be_applied_again(spark, workdir, monkeypatch):
    rows = made_up_events()
    device_history.apply_batch(spark, workdir, spark.createDataFrame(rows[:200], SCHEMA))
    before = history_of(spark, workdir)

    def stop(*_):
        raise OSError("stopped")

    monkeypatch.setattr(device_history.versioned, "write_version", stop)
    with pytest.raises(OSError):
        device_history.apply_batch(spark, workdir, spark.createDataFrame(rows[200:], SCHEMA))
    monkeypatch.undo()
    assert history_of(spark, workdir) == before
    device_history.apply_batch(spark, workdir, spark.createDataFrame(rows[200:], SCHEMA))
    assert history_of(spark, workdir) == expected_history(rows)


@pytest.mark.parametrize("width", [1, 3, 100])
def test_runs_cross_slices(spark, width):
    draw = random.Random(width)
    rows = [(key, n, draw.choice("aab")) for key in "xy" for n in range(60)]
    expected = {}
    for key, n, value in rows:
        same = n and expected[key, n - 1][1] == value
        expected[key, n] = (expected[key, n - 1][0] if same else n, value)
    marked = mark_runs(spark.createDataFrame(rows, "key string, n long, value string"), "key", ["n"], "value", F.floor(F.col("n") / width))
    assert {(r.key, r.n): (r.run.n, r.value) for r in marked.collect()} == expected


def test_events_of_a_batch_are_read_once(spark, workdir):
    rows = made_up_events()
    device_history.apply_batch(spark, workdir, spark.createDataFrame(rows[:200], SCHEMA))
    read = spark.sparkContext.accumulator(0)

    def count(event_id):
        read.add(1)
        return event_id

    later = spark.createDataFrame(rows[200:], SCHEMA).withColumn("event_id", F.udf(count, "long")("event_id"))
    device_history.apply_batch(spark, workdir, later)
    assert read.value == len(rows) - 200
    assert history_of(spark, workdir) == expected_history(rows)


def test_records_without_phone_or_device_change_no_period(spark, workdir):
    rows = [(1, START, START, "a", "m1", 1), (2, START + timedelta(hours=1), START, "a", "m2", 1)]
    odd = [(3, START, START, None, "m1", 1), (4, START, START, "a", None, 1)]
    for batch in (rows, odd, [], odd, rows):
        device_history.apply_batch(spark, workdir, spark.createDataFrame(batch, SCHEMA))
    assert history_of(spark, workdir) == expected_history(rows)
