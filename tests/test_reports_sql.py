"""Every report with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from teleflow.plans import approx_reports, event_reports, log_reports
from teleflow.plans import event_reports_sql as ev_sql
from teleflow.plans import log_reports_sql as log_sql
from tests.compare import assert_same_bag, duckdb_over

PAIRS = {
    "flow_log_parse": (log_reports.flow_log_parse_report, log_sql.FLOW_LOG_PARSE_SQL),
    "flow_log_rejects": (log_reports.flow_log_rejects_report, log_sql.FLOW_LOG_REJECTS_SQL),
    "flow_totals_parse": (log_reports.flow_totals_parse_report, log_sql.FLOW_TOTALS_PARSE_SQL),
    "flow_totals_rejects": (log_reports.flow_totals_rejects_report, log_sql.FLOW_TOTALS_REJECTS_SQL),
    "flow_totals": (log_reports.flow_totals_report, log_sql.FLOW_TOTALS_SQL),
    "flow_ranking": (log_reports.flow_ranking_report, log_sql.FLOW_RANKING_SQL),
    "bucket_summary": (log_reports.bucket_summary_report, log_sql.BUCKET_SUMMARY_SQL),
    "flow_direction_rows": (log_reports.flow_direction_rows_report, log_sql.FLOW_DIRECTION_ROWS_SQL),
    "phone_group_fold": (log_reports.phone_group_fold_report, log_sql.PHONE_GROUP_FOLD_SQL),
    "canonical_phone_totals": (log_reports.canonical_phone_totals_report, log_sql.CANONICAL_PHONE_TOTALS_SQL),
    "unknown_prefix_phones": (log_reports.unknown_prefix_phones_report, log_sql.UNKNOWN_PREFIX_PHONES_SQL),
    "landing_file_quality": (log_reports.landing_file_quality_report, log_sql.LANDING_FILE_QUALITY_SQL),
    "late_log_lines": (log_reports.late_log_lines_report, log_sql.LATE_LOG_LINES_SQL),
    "duplicate_log_lines": (log_reports.duplicate_log_lines_report, log_sql.DUPLICATE_LOG_LINES_SQL),
    "totals_reconciliation": (log_reports.totals_reconciliation_report, log_sql.TOTALS_RECONCILIATION_SQL),
}
for _name in (
    "event_dedup", "event_phone_totals", "top_phones_by_bytes", "carrier_traffic", "host_traffic",
    "category_traffic", "hourly_traffic", "daily_phone_usage", "network_daily_traffic", "phone_activity_summary",
    "top_hosts_per_phone", "ingest_lag_by_hour", "phone_sessions", "shared_devices", "host_error_rates",
    "new_phones_per_day", "phone_busy_hour", "daily_anomaly_phones", "bytes_percentiles_by_carrier",
    "event_sequence_per_phone",
):
    PAIRS[_name] = (getattr(event_reports, f"{_name}_report"), getattr(ev_sql, f"{_name.upper()}_SQL"))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_report_matches_sql(spark, data_root, name, folder):
    tables_dir = f"{data_root}/{folder}"
    report, sql = PAIRS[name]
    df = report(spark, tables_dir)
    assert_same_bag(df, duckdb_over(tables_dir), sql, df.columns)


def test_approximate_reports_stay_within_their_bounds(spark, data_root):
    tables_dir = f"{data_root}/odd"
    con = duckdb_over(tables_dir)
    host = f"NULLIF(lower(regexp_replace(host, '^{ev_sql._SPACE}+|{ev_sql._SPACE}+$', '', 'g')), '')"
    exact = dict(con.sql(f"SELECT {host} AS h, count(DISTINCT phone) FROM flow_events WHERE {host} IS NOT NULL GROUP BY 1").fetchall())
    events = dict(con.sql(f"SELECT {host} AS h, count(DISTINCT event_id) FROM flow_events WHERE {host} IS NOT NULL GROUP BY 1").fetchall())
    for r in approx_reports.approx_distinct_phones_by_host_report(spark, tables_dir).collect():
        assert r.events == events[r.host]
        assert abs(r.phones_estimate - exact[r.host]) <= 0.05 * max(exact[r.host], 1)

    values = {}
    for carrier, b in con.sql(
        f"WITH {ev_sql.DISTINCT_EVENTS} SELECT coalesce(p.carrier, 'unknown'), CAST(up_flow AS BIGINT) + down_flow "
        "FROM ev LEFT JOIN number_prefixes p ON length(ev.phone) >= 3 AND substr(ev.phone, 1, 3) = p.prefix "
        "WHERE up_flow IS NOT NULL AND down_flow IS NOT NULL"
    ).fetchall():
        values.setdefault(carrier, []).append(b)
    for r in approx_reports.approx_bytes_quantiles_by_carrier_report(spark, tables_dir).collect():
        ordered = sorted(values[r.carrier])
        n = len(ordered)
        assert r.records == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
            assert any(n * (q - 0.01) <= k <= n * (q + 0.01) for k in ranks)

    counts = dict(con.sql(f"WITH {ev_sql.DISTINCT_EVENTS} SELECT phone, count(*) FROM ev GROUP BY phone").fetchall())
    total = sum(counts.values())
    got = {r.phone: r.est_records for r in approx_reports.approx_heavy_hitter_phones_report(spark, tables_dir).collect()}
    for phone, n in counts.items():
        if phone is not None and n >= 0.01 * total:
            assert abs(got[phone] - n) <= 0.001 * total
    assert all(counts[p] >= 0.009 * total for p in got)


def test_sample_is_consistent_across_copies(spark, data_root):
    tables_dir = f"{data_root}/odd"
    events = spark.read.parquet(f"{tables_dir}/flow_events.parquet")
    sampled = approx_reports.hash_sample(events, "event_id", 0.2)
    in_sample = {r.event_id for r in sampled.select("event_id").distinct().collect()}
    per_id = events.groupBy("event_id").count().collect()
    sampled_rows = sampled.groupBy("event_id").count().collect()
    assert {r.event_id: r["count"] for r in sampled_rows} == {r.event_id: r["count"] for r in per_id if r.event_id in in_sample}
    assert 0.1 < len(in_sample) / len(per_id) < 0.3


def test_lateness_counts_from_midnight_utc_in_every_session_zone(spark, data_root):
    zone, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for name in ("UTC", "Asia/Shanghai"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append(sorted(log_reports.late_log_lines_report(spark, f"{data_root}/sf0.001").collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] and found[0] == found[1]
