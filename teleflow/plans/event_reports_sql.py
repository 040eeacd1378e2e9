"""Reference SQL (DuckDB dialect) for the event reports, used to test them.

Each constant computes the same rows as the report of the same name, over
views named after the project's tables, with the session time zone UTC.
"""

# Surrounding Unicode white space (no-break space included), as a regex class.
_SPACE = r"[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# One row per event_id: the first arrival.
DISTINCT_EVENTS = """
ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) AS rn FROM flow_events
  ) WHERE rn = 1
)"""

HOST = f"NULLIF(lower(regexp_replace(host, '^{_SPACE}+|{_SPACE}+$', '', 'g')), '')"
BYTES = "(coalesce(CAST(up_flow AS BIGINT), 0) + coalesce(CAST(down_flow AS BIGINT), 0))"


def _sum0(col: str) -> str:
    return f"CAST(coalesce(sum({col}), 0) AS BIGINT) AS {col}"


def _with_info(column: str) -> str:
    return f"""
info AS (
  SELECT ev.*, coalesce(p.{column}, 'unknown') AS {column}
  FROM ev LEFT JOIN number_prefixes p ON length(ev.phone) >= 3 AND substr(ev.phone, 1, 3) = p.prefix
)"""


EVENT_DEDUP_SQL = f"WITH {DISTINCT_EVENTS} SELECT * FROM ev"

EVENT_PHONE_TOTALS_SQL = f"""WITH {DISTINCT_EVENTS}
SELECT phone, count(*) AS events, {_sum0('up_packets')}, {_sum0('up_flow')}, {_sum0('down_packets')}, {_sum0('down_flow')}
FROM ev WHERE phone IS NOT NULL GROUP BY phone"""

TOP_PHONES_BY_BYTES_SQL = f"""WITH {DISTINCT_EVENTS},
t AS (SELECT phone, CAST(sum({BYTES}) AS BIGINT) AS total_bytes FROM ev WHERE phone IS NOT NULL GROUP BY phone)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, CAST(phone AS BLOB)) AS INTEGER) AS rank, phone, total_bytes FROM t
) WHERE rank <= 10"""

CARRIER_TRAFFIC_SQL = f"""WITH {DISTINCT_EVENTS}, {_with_info('carrier')}
SELECT carrier, count(*) AS events, count(DISTINCT phone) AS phones, {_sum0('up_flow')}, {_sum0('down_flow')}
FROM info GROUP BY carrier"""

HOST_TRAFFIC_SQL = f"""WITH {DISTINCT_EVENTS}, h AS (SELECT * REPLACE ({HOST} AS host) FROM ev)
SELECT host, count(*) AS events, count(DISTINCT phone) AS phones, {_sum0('up_flow')}, {_sum0('down_flow')}
FROM h WHERE host IS NOT NULL GROUP BY host"""

CATEGORY_TRAFFIC_SQL = f"""WITH {DISTINCT_EVENTS},
c AS (SELECT * REPLACE (coalesce(NULLIF(lower(regexp_replace(nfc_normalize(category), '^{_SPACE}+|{_SPACE}+$', '', 'g')), ''), 'unknown') AS category) FROM ev)
SELECT category, count(*) AS events, {_sum0('up_flow')}, {_sum0('down_flow')} FROM c GROUP BY category"""

HOURLY_TRAFFIC_SQL = f"""WITH {DISTINCT_EVENTS}
SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS events, count(DISTINCT phone) AS phones,
       {_sum0('up_flow')}, {_sum0('down_flow')}
FROM ev GROUP BY 1"""

DAILY_PHONE_USAGE_SQL = f"""WITH {DISTINCT_EVENTS}
SELECT phone, CAST(event_ts AS DATE) AS day, count(*) AS events, {_sum0('up_packets')}, {_sum0('up_flow')},
       {_sum0('down_packets')}, {_sum0('down_flow')}
FROM ev WHERE phone IS NOT NULL GROUP BY 1, 2"""

NETWORK_DAILY_TRAFFIC_SQL = f"""WITH {DISTINCT_EVENTS}, {_with_info('network')}
SELECT network, CAST(event_ts AS DATE) AS day, count(*) AS events, count(DISTINCT phone) AS phones,
       {_sum0('up_flow')}, {_sum0('down_flow')}
FROM info GROUP BY 1, 2"""

PHONE_ACTIVITY_SUMMARY_SQL = f"""WITH {DISTINCT_EVENTS}
SELECT phone, min(event_ts) AS first_seen, max(event_ts) AS last_seen,
       CAST(count(DISTINCT CAST(event_ts AS DATE)) AS INTEGER) AS active_days,
       count(DISTINCT mac) AS devices, count(DISTINCT ip) AS ips, count(*) AS events
FROM ev WHERE phone IS NOT NULL GROUP BY phone"""

TOP_HOSTS_PER_PHONE_SQL = f"""WITH {DISTINCT_EVENTS},
ph AS (SELECT phone, {HOST} AS host, CAST(sum({BYTES}) AS BIGINT) AS bytes FROM ev
       WHERE phone IS NOT NULL AND {HOST} IS NOT NULL GROUP BY 1, 2)
SELECT phone, rank, host, bytes FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY phone ORDER BY bytes DESC, CAST(host AS BLOB)) AS INTEGER) AS rank FROM ph
) WHERE rank <= 3"""

INGEST_LAG_BY_HOUR_SQL = """
SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS arrivals,
       count(*) FILTER (WHERE (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000000.0 > 600) AS late_arrivals,
       CAST(max((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000000.0) AS DOUBLE) AS max_lag_seconds,
       count(*) - count(DISTINCT event_id) AS redeliveries
FROM flow_events GROUP BY 1"""

PHONE_SESSIONS_SQL = f"""WITH {DISTINCT_EVENTS},
p AS (SELECT phone, event_ts, {BYTES} AS b,
             CASE WHEN epoch_us(event_ts) - epoch_us(lag(event_ts) OVER (PARTITION BY phone ORDER BY event_ts)) <= 1800000000
                  THEN 0 ELSE 1 END AS brk
      FROM ev WHERE phone IS NOT NULL),
s AS (SELECT *, sum(brk) OVER (PARTITION BY phone ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid FROM p)
SELECT phone, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       CAST(sum(b) AS BIGINT) AS bytes
FROM s GROUP BY phone, sid"""

SHARED_DEVICES_SQL = """
SELECT mac, count(DISTINCT phone) AS phone_count,
       list_sort(list(DISTINCT phone)) AS phones
FROM flow_events WHERE phone IS NOT NULL AND mac IS NOT NULL
GROUP BY mac HAVING count(DISTINCT phone) >= 2"""

HOST_ERROR_RATES_SQL = f"""WITH {DISTINCT_EVENTS}, h AS (SELECT * REPLACE ({HOST} AS host) FROM ev)
SELECT host, count(*) AS records, count(*) FILTER (WHERE status >= 400) AS errors,
       CAST(count(*) FILTER (WHERE status >= 400) AS DOUBLE) / count(*) AS error_rate
FROM h WHERE status IS NOT NULL AND host IS NOT NULL GROUP BY host"""

NEW_PHONES_PER_DAY_SQL = f"""WITH {DISTINCT_EVENTS},
pd AS (SELECT DISTINCT phone, CAST(event_ts AS DATE) AS day FROM ev WHERE phone IS NOT NULL),
f AS (SELECT day, count(*) AS new_phones FROM (SELECT phone, min(day) AS day FROM pd GROUP BY phone) GROUP BY day),
a AS (SELECT day, count(*) AS active_phones FROM pd GROUP BY day)
SELECT f.day, new_phones, active_phones FROM f JOIN a USING (day)"""

PHONE_BUSY_HOUR_SQL = f"""WITH {DISTINCT_EVENTS},
ph AS (SELECT phone, CAST(hour(event_ts) AS INTEGER) AS h, CAST(sum({BYTES}) AS BIGINT) AS b
       FROM ev WHERE phone IS NOT NULL GROUP BY 1, 2)
SELECT phone, arg_max(h, (b, -h)) AS busy_hour, max(b) AS busy_bytes, CAST(sum(b) AS BIGINT) AS total_bytes
FROM ph GROUP BY phone"""

DAILY_ANOMALY_PHONES_SQL = f"""WITH {DISTINCT_EVENTS},
d AS (SELECT phone, CAST(event_ts AS DATE) AS day, CAST(sum({BYTES}) AS BIGINT) AS bytes
      FROM ev WHERE phone IS NOT NULL GROUP BY 1, 2),
s AS (SELECT phone, avg(bytes) AS mean_bytes, stddev_pop(bytes) AS std_bytes FROM d GROUP BY phone HAVING count(*) >= 3)
SELECT d.phone, day, bytes, mean_bytes, std_bytes FROM d JOIN s USING (phone)
WHERE bytes > mean_bytes + 2 * std_bytes"""

BYTES_PERCENTILES_BY_CARRIER_SQL = f"""WITH {DISTINCT_EVENTS},
b AS (SELECT *, CAST(up_flow AS BIGINT) + CAST(down_flow AS BIGINT) AS bytes FROM ev
      WHERE up_flow IS NOT NULL AND down_flow IS NOT NULL),
info AS (SELECT b.bytes, coalesce(p.carrier, 'unknown') AS carrier FROM b
         LEFT JOIN number_prefixes p ON length(b.phone) >= 3 AND substr(b.phone, 1, 3) = p.prefix),
r AS (SELECT carrier, bytes, row_number() OVER (PARTITION BY carrier ORDER BY bytes) AS rn,
             count(*) OVER (PARTITION BY carrier) AS n FROM info)
SELECT carrier, n AS records,
       max(bytes) FILTER (WHERE rn = (50 * n + 99) // 100) AS p50,
       max(bytes) FILTER (WHERE rn = (95 * n + 99) // 100) AS p95,
       max(bytes) FILTER (WHERE rn = (99 * n + 99) // 100) AS p99
FROM r GROUP BY carrier, n"""

EVENT_SEQUENCE_PER_PHONE_SQL = f"""WITH {DISTINCT_EVENTS}
SELECT phone, row_number() OVER (PARTITION BY phone ORDER BY event_ts, event_id) AS seq, event_id, event_ts
FROM ev WHERE phone IS NOT NULL"""
