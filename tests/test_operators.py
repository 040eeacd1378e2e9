"""Operators without a SQL statement, checked against brute force on small built rows."""

import datetime as dt
import math
import itertools
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from teleflow.functions.routing import hash_bucket
from teleflow.operators.graph import connected_components
from teleflow.operators.custom import flat_map_rows, fold_groups
from teleflow.operators.dedup import first_arrival
from teleflow.operators.graph import bipartite_components
from teleflow.operators.ordering import sequence_within_groups
from teleflow.operators.quantiles import exact_percentiles
from teleflow.operators.sessions import gap_sessions
from teleflow.operators.similarity import similar_pairs


def java_style_hash(text: str) -> int:
    h = 1
    for b in text.encode("utf-8"):
        h = (31 * h + (b - 256 if b > 127 else b)) & 0xFFFFFFFF
    return h


def test_hash_bucket_matches_byte_hash(spark, data_root):
    phones = spark.read.parquet(f"{data_root}/odd/flow_events.parquet").select("phone").distinct()
    extra = spark.createDataFrame([("",), ("é",), ("+8613000000001 ",), ("١٣٠",)], "phone string")
    rows = phones.union(extra).where(F.col("phone").isNotNull()).withColumn("b", hash_bucket("phone", 7)).collect()
    assert rows
    for r in rows:
        assert r.b == (java_style_hash(r.phone) & 0x7FFFFFFF) % 7


def test_first_arrival_keeps_earliest_copy_and_is_idempotent(spark):
    t0 = dt.datetime(2026, 3, 2, 0, 0)
    rows = [(1, t0 + dt.timedelta(minutes=5), "b"), (1, t0, "a"), (2, t0, None), (2, t0, None), (3, t0, "c")]
    df = spark.createDataFrame(rows, "event_id bigint, ingest_ts timestamp, phone string")
    once = first_arrival(df)
    got = sorted(tuple(r) for r in once.collect())
    assert got == [(1, t0, "a"), (2, t0, None), (3, t0, "c")]
    assert sorted(tuple(r) for r in first_arrival(once).collect()) == got


def test_sessions_split_only_after_more_than_the_gap(spark):
    base = dt.datetime(2026, 3, 2, 0, 0)
    offsets = [0, 30 * 60, 60 * 60 + 1, 60 * 60 + 1, 2 * 3600 + 1]  # exactly 30 min, then 30 min + 1 s
    rows = [("p", base + dt.timedelta(seconds=s)) for s in offsets] + [("q", base)]
    df = spark.createDataFrame(rows, "phone string, ts timestamp")
    got = sorted(
        (r.phone, r.session_start, r.session_end, r.n)
        for r in gap_sessions(df, "phone", "ts", 1800, [F.count(F.lit(1)).alias("n")]).collect()
    )
    assert got == [
        ("p", base, base + dt.timedelta(seconds=1800), 2),
        ("p", base + dt.timedelta(seconds=3601), base + dt.timedelta(seconds=3601), 2),
        ("p", base + dt.timedelta(seconds=7201), base + dt.timedelta(seconds=7201), 1),
        ("q", base, base, 1),
    ]


def nearest_rank(values, p):
    values = sorted(values)
    return values[max(1, math.ceil(p / 100 * len(values))) - 1]


def test_exact_percentiles_match_nearest_rank_on_skewed_groups(spark):
    rng = random.Random(3)
    rows = [("hot", rng.randint(-5, 300_000)) for _ in range(5000)]
    rows += [("cold", v) for v in (7, 7, 7, -1)] + [("one", 42)] + [("wide", rng.randint(0, 1 << 33)) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r.g: r for r in exact_percentiles(df, "g", "v", [50, 95, 99], ["p50", "p95", "p99"]).collect()}
    for g in ("hot", "cold", "one", "wide"):
        values = [v for k, v in rows if k == g]
        assert got[g].records == len(values)
        assert (got[g].p50, got[g].p95, got[g].p99) == tuple(nearest_rank(values, p) for p in (50, 95, 99))


def brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for phone, mac in edges:
        a, b = find(("p", phone)), find(("m", mac))
        if a != b:
            parent[a] = b
    groups = {}
    for phone, _ in edges:
        groups.setdefault(find(("p", phone)), set()).add(phone)
    return {p: min(members, key=lambda s: s.encode()) for members in groups.values() for p in members}


def test_components_match_union_find(spark, data_root):
    events = spark.read.parquet(f"{data_root}/odd/flow_events.parquet").where("phone IS NOT NULL AND mac IS NOT NULL")
    chain = [("a1", "m1"), ("a2", "m1"), ("a2", "m2"), ("a3", "m2"), ("a4", "m3")]  # a long chain and an island
    edges = [(r.phone, r.mac) for r in events.select("phone", "mac").collect()] + chain
    df = spark.createDataFrame(edges, "phone string, mac string")
    got = {r.phone: r.component for r in bipartite_components(df, "phone", "mac").collect()}
    assert got == brute_components(edges)


def test_similar_pairs_find_all_close_sets_and_nothing_far(spark):
    rng = random.Random(5)
    universe = [f"h{i}" for i in range(400)]
    sets = {}
    for i in range(60):
        sets[f"p{i:02d}"] = set(rng.sample(universe, 20))
    sets["twin_a"] = set(universe[:30])
    sets["twin_b"] = set(universe[:30])
    sets["near_b"] = set(universe[:29]) | {"x"}  # 29/31 = 0.935 with the twins
    sets["half"] = set(universe[:15]) | set(universe[100:115])
    rows = [(e, t) for e, ts in sets.items() for t in ts]
    got = {(r.a, r.b): r.similarity for r in similar_pairs(spark.createDataFrame(rows, "entity string, token string"), "entity", "token", 0.9).collect()}
    expected = {}
    names = sorted(sets)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.9:
                expected[(a, b)] = j
    assert set(got) == set(expected)
    for pair, j in expected.items():
        assert abs(got[pair] - j) < 1e-12


def test_similar_pairs_of_all_sizes_miss_none_at_low_thresholds(spark):
    rng = random.Random(8)
    sets = {}
    for i in range(60):
        whole = rng.sample(range(500), rng.choice([1, 2, 3, 5, 8, 9, 10, 19, 40, 90]))
        sets[f"s{i:03d}"] = set(whole)
        sets[f"t{i:03d}"] = set(rng.sample(whole, max(1, len(whole) - rng.choice([0, 1, 2, len(whole) // 3])))) | {rng.randrange(500)}
    rows = [(entity, f"h{token}") for entity, tokens in sets.items() for token in tokens]
    df = spark.createDataFrame(rows + rows[:20], "entity string, token string")
    for threshold, least in ((0.5, 1), (2 / 3, 1), (0.9, 5)):
        expected = {}
        for a, b in itertools.combinations(sorted(sets), 2):
            similarity = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if similarity >= threshold and min(len(sets[a]), len(sets[b])) >= least:
                expected[a, b] = similarity
        got = [(r.a, r.b, r.similarity) for r in similar_pairs(df, threshold=threshold, min_tokens=least).collect()]
        assert len(got) == len(expected) > 0
        assert {(a, b): similarity for a, b, similarity in got} == pytest.approx(expected)


def test_sequence_within_groups_matches_row_number(spark):
    base = dt.datetime(2026, 3, 2)
    rows = [("hot", i, base + dt.timedelta(seconds=(i * 37) % 5000)) for i in range(2000)]
    rows += [("cold", i, base + dt.timedelta(seconds=i)) for i in range(5)] + [("tie", 9, base), ("tie", 3, base)]
    df = spark.createDataFrame(rows, "phone string, event_id bigint, ts timestamp")
    minute = F.floor(F.unix_seconds("ts") / 60)
    got = {(r.phone, r.event_id): r.seq for r in sequence_within_groups(df, ["phone"], ["ts", "event_id"], minute).collect()}
    for phone in ("hot", "cold", "tie"):
        ordered = sorted((ts, e) for p, e, ts in rows if p == phone)
        for seq, (_, e) in enumerate(ordered, start=1):
            assert got[(phone, e)] == seq


def test_row_and_group_functions(spark):
    df = spark.createDataFrame([("a", 1), ("a", 5), ("b", 2), (None, 3)] * 50, "k string, v int")

    def twice(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([batch, batch.assign(v=-batch["v"])], ignore_index=True)

    assert flat_map_rows(df, twice, "k string, v int").count() == 400

    def fold(batch: pd.DataFrame) -> pd.DataFrame:
        return batch.groupby("k", dropna=False).agg(n=("v", "size"), top=("v", "max")).reset_index()

    def merge(states: pd.DataFrame) -> pd.DataFrame:
        return states.groupby("k", dropna=False).agg(n=("n", "sum"), top=("top", "max")).reset_index()

    got = {r.k: (r.n, r.top) for r in fold_groups(df.repartition(7), ["k"], fold, merge, "k string, n bigint, top int").collect()}
    assert got == {"a": (100, 5), "b": (50, 2), None: (50, 3)}


def test_components_of_a_long_chain(spark):
    links = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    rows = connected_components(links).collect()
    assert len(rows) == 1001 and {r.component for r in rows} == {0}
