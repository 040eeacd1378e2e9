"""Reference SQL (DuckDB dialect) for the log reports, used to test them.

Each constant computes the same rows as the report of the same name, over
views named after the project's tables.  The validity rule is spelled out
once in ``LOG_FIELDS`` / ``TOTALS_FIELDS`` and shared.
"""

from teleflow.functions.fields import ASCII_VALUES, UNICODE_DIGITS


def _sql_str(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_DIGITS = _sql_str(UNICODE_DIGITS)
_VALUES = _sql_str(ASCII_VALUES)


def _int_field(index: int, dtype: str) -> str:
    raw = f"translate(fl[{index + 1}], {_DIGITS}, {_VALUES})"
    return f"CASE WHEN regexp_full_match({raw}, '[+-]?[0-9]+') THEN TRY_CAST({raw} AS {dtype}) END"


# Every log line with its fields, counters and reason (NULL when valid).
LOG_FIELDS = f"""
log_fields AS (
  SELECT file_path, line_no, line, fl[2] AS phone,
         {_int_field(6, 'INTEGER')} AS up_packets,
         {_int_field(7, 'INTEGER')} AS up_flow,
         {_int_field(8, 'INTEGER')} AS down_packets,
         {_int_field(9, 'INTEGER')} AS down_flow,
         len(fl) AS n_fields, fl
  FROM (SELECT *, string_split(line, chr(9)) AS fl FROM flow_log_lines)
),
log_checked AS (
  SELECT *, CASE WHEN n_fields < 10 THEN 'too_few_fields'
                 WHEN up_packets IS NULL OR up_flow IS NULL OR down_packets IS NULL OR down_flow IS NULL
                 THEN 'bad_integer' END AS reason
  FROM log_fields
),
log_valid AS (SELECT * FROM log_checked WHERE reason IS NULL),
log_totals AS (
  SELECT phone, CAST(sum(up_packets) AS BIGINT) AS up_packets, CAST(sum(down_packets) AS BIGINT) AS down_packets,
         CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow
  FROM log_valid GROUP BY phone
)
"""

TOTALS_FIELDS = f"""
totals_fields AS (
  SELECT file_path, line_no, line, fl[1] AS phone,
         {_int_field(1, 'BIGINT')} AS up_packets,
         {_int_field(2, 'BIGINT')} AS down_packets,
         {_int_field(3, 'BIGINT')} AS up_flow,
         {_int_field(4, 'BIGINT')} AS down_flow,
         len(fl) AS n_fields
  FROM (SELECT *, string_split(line, chr(9)) AS fl FROM flow_totals_lines)
),
totals_checked AS (
  SELECT *, CASE WHEN n_fields < 5 THEN 'too_few_fields'
                 WHEN up_packets IS NULL OR up_flow IS NULL OR down_packets IS NULL OR down_flow IS NULL
                 THEN 'bad_integer' END AS reason
  FROM totals_fields
),
totals_valid AS (SELECT * FROM totals_checked WHERE reason IS NULL),
export_totals AS (
  SELECT phone, CAST(sum(up_packets) AS BIGINT) AS up_packets, CAST(sum(down_packets) AS BIGINT) AS down_packets,
         CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow
  FROM totals_valid GROUP BY phone
)
"""

FLOW_LOG_PARSE_SQL = f"""WITH {LOG_FIELDS}
SELECT file_path, line_no, phone, up_packets, up_flow, down_packets, down_flow FROM log_valid"""

FLOW_LOG_REJECTS_SQL = f"""WITH {LOG_FIELDS}
SELECT file_path, line_no, line, reason FROM log_checked WHERE reason IS NOT NULL"""

FLOW_TOTALS_PARSE_SQL = f"""WITH {TOTALS_FIELDS}
SELECT file_path, line_no, phone, up_packets, down_packets, up_flow, down_flow FROM totals_valid"""

FLOW_TOTALS_REJECTS_SQL = f"""WITH {TOTALS_FIELDS}
SELECT file_path, line_no, line, reason FROM totals_checked WHERE reason IS NOT NULL"""

FLOW_TOTALS_SQL = f"""WITH {LOG_FIELDS}
SELECT * FROM log_totals"""

FLOW_RANKING_SQL = f"""WITH {LOG_FIELDS}
SELECT CAST(row_number() OVER (ORDER BY up_packets DESC, down_packets DESC, up_flow DESC, down_flow DESC,
                              CAST(phone AS BLOB)) AS BIGINT) AS rank, *
FROM log_totals"""

BUCKET_OF_PHONE = """CASE WHEN starts_with(phone, '130') THEN 0 WHEN starts_with(phone, '131') THEN 1
                          WHEN starts_with(phone, '132') THEN 2 ELSE 3 END"""

BUCKET_SUMMARY_SQL = f"""WITH {LOG_FIELDS}
SELECT CAST({BUCKET_OF_PHONE} AS INTEGER) AS bucket, count(*) AS phones,
       CAST(sum(up_packets) AS BIGINT) AS up_packets, CAST(sum(down_packets) AS BIGINT) AS down_packets,
       CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow
FROM log_totals GROUP BY 1"""

FLOW_DIRECTION_ROWS_SQL = f"""WITH {LOG_FIELDS}
SELECT file_path, line_no, phone, 'up' AS direction, up_packets AS packets, up_flow AS bytes FROM log_valid
UNION ALL
SELECT file_path, line_no, phone, 'down', down_packets, down_flow FROM log_valid"""

PHONE_GROUP_FOLD_SQL = f"""WITH {LOG_FIELDS}
SELECT phone, count(*) AS records, max(up_flow) AS max_up_flow, max(down_flow) AS max_down_flow
FROM log_valid GROUP BY phone"""

_SPACE = (
    r"[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def canonical_sql(phone: str) -> str:
    """The eleven digits of a phone, without surrounding space and country code, or NULL."""
    digits = f"regexp_replace(regexp_replace({phone}, '^{_SPACE}+|{_SPACE}+$', '', 'g'), '^[+]?86([0-9]{{11}})$', '\\1')"
    return f"CASE WHEN regexp_full_match({digits}, '[0-9]{{11}}') THEN {digits} END"


CANONICAL_PHONE_TOTALS_SQL = f"""WITH {LOG_FIELDS},
canon AS (SELECT *, {canonical_sql("phone")} AS c FROM log_valid)
SELECT c AS phone, count(DISTINCT phone) AS variants,
       CAST(sum(up_packets) AS BIGINT) AS up_packets, CAST(sum(down_packets) AS BIGINT) AS down_packets,
       CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow
FROM canon WHERE c IS NOT NULL GROUP BY c"""

UNKNOWN_PREFIX_PHONES_SQL = f"""WITH {LOG_FIELDS}
SELECT phone, count(*) AS lines FROM log_valid
WHERE length(phone) < 3 OR substr(phone, 1, 3) NOT IN (SELECT prefix FROM number_prefixes)
GROUP BY phone"""

LANDING_FILE_QUALITY_SQL = f"""WITH {LOG_FIELDS}
SELECT file_path, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
       count(*) FILTER (WHERE reason = 'too_few_fields') AS too_few_fields,
       count(*) FILTER (WHERE reason = 'bad_integer') AS bad_integer,
       min(CASE WHEN reason IS NULL AND regexp_full_match(fl[1], '[0-9]{{1,15}}') THEN make_timestamp(CAST(fl[1] AS BIGINT) * 1000) END) AS first_report_ts,
       max(CASE WHEN reason IS NULL AND regexp_full_match(fl[1], '[0-9]{{1,15}}') THEN make_timestamp(CAST(fl[1] AS BIGINT) * 1000) END) AS last_report_ts
FROM log_checked GROUP BY file_path"""

LATE_LOG_LINES_SQL = f"""WITH {LOG_FIELDS},
timed AS (
  SELECT file_path, line_no, phone, make_timestamp(CAST(fl[1] AS BIGINT) * 1000) AS report_ts,
         CAST(regexp_extract(file_path, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS file_date
  FROM log_valid WHERE regexp_full_match(fl[1], '[0-9]{{1,15}}')
)
SELECT *, (epoch_us(CAST(file_date AS TIMESTAMP)) - epoch_us(report_ts)) / 3600000000.0 AS lateness_hours
FROM timed WHERE CAST(report_ts AS DATE) < file_date"""

DUPLICATE_LOG_LINES_SQL = """
SELECT line, count(*) AS copies, count(DISTINCT file_path) AS files
FROM flow_log_lines GROUP BY line HAVING count(*) >= 2"""

TOTALS_RECONCILIATION_SQL = f"""WITH {LOG_FIELDS}, {TOTALS_FIELDS}
SELECT coalesce(l.phone, e.phone) AS phone,
       CASE WHEN e.phone IS NULL THEN 'missing_in_export' WHEN l.phone IS NULL THEN 'missing_in_log'
            ELSE 'mismatch' END AS status,
       l.up_flow + l.down_flow AS log_bytes, e.up_flow + e.down_flow AS export_bytes,
       (l.up_flow + l.down_flow) - (e.up_flow + e.down_flow) AS diff_bytes
FROM log_totals l FULL OUTER JOIN export_totals e ON l.phone = e.phone
WHERE l.phone IS NULL OR e.phone IS NULL OR l.up_packets <> e.up_packets OR l.down_packets <> e.down_packets
   OR l.up_flow <> e.up_flow OR l.down_flow <> e.down_flow"""
