"""Parsing, validation, totals, ranking and routing on hand-written log lines."""

import pytest
from pyspark.sql import functions as F

from teleflow.functions.routing import prefix_bucket
from teleflow.operators.aggregate import flow_totals
from teleflow.operators.ordering import DEFAULT_RANK_ORDER, rank_rows
from teleflow.operators.parse import TOTALS_ORDER, flow_log_rejects, flow_totals_rejects, parse_flow_log, parse_flow_totals

# Golden log: a repeated phone, empty and extra fields, a tie, numeric order,
# a leading zero, a stray quote and a duplicate line.
GOLDEN = [
    "1\t13000000001\ta\tb\tc\td\t1\t100\t2\t200",
    "2\t13000000001\ta\tb\t\t\t3\t300\t4\t400\textra",
    "3\t13100000002\ta\tb\tc\td\t4\t400\t6\t600",
    "4\t13200000003\ta\tb\tc\td\t10\t5\t1\t7",
    "5\t18800000004\ta\tb\tc\td\t9\t90\t8\t80",
    '6\t01000000005\t"a\tb\tc\td\t0\t0\t0\t0',
    "7\t13000000006\ta\tb\tc\td\t1\t10\t2\t20",
    "7\t13000000006\ta\tb\tc\td\t1\t10\t2\t20",
]

# (phone, up_packets, down_packets, up_flow, down_flow, rank, bucket)
EXPECTED = [
    ("13200000003", 10, 1, 5, 7, 1, 2),
    ("18800000004", 9, 8, 90, 80, 2, 3),
    ("13000000001", 4, 6, 400, 600, 3, 0),
    ("13100000002", 4, 6, 400, 600, 4, 1),
    ("13000000006", 2, 4, 20, 40, 5, 0),
    ("01000000005", 0, 0, 0, 0, 6, 3),
]


def lines_df(spark, lines):
    rows = [("/f.log", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def test_golden_log_totals_rank_and_bucket(spark):
    parsed = parse_flow_log(lines_df(spark, GOLDEN))
    totals = flow_totals(parsed)
    ranked = rank_rows(totals, DEFAULT_RANK_ORDER).withColumn("bucket", prefix_bucket("phone"))
    got = {tuple(r) for r in ranked.select("phone", *TOTALS_ORDER, "rank", "bucket").collect()}
    assert got == set(EXPECTED)


def row(fields):
    return "\t".join(fields)


def log_line(up_packets="1", up_flow="1", down_packets="1", down_flow="1", phone="13000000001"):
    return row(["0", phone, "m", "i", "h", "c", up_packets, up_flow, down_packets, down_flow])


@pytest.mark.parametrize(
    "line,reason",
    [
        ("", "too_few_fields"),
        (row(["0"] * 9), "too_few_fields"),
        (log_line(up_packets=""), "bad_integer"),
        (log_line(up_packets="x"), "bad_integer"),
        (log_line(up_flow="12.0"), "bad_integer"),
        (log_line(down_packets=" 12"), "bad_integer"),
        (log_line(down_flow="12 "), "bad_integer"),
        (log_line(down_flow="2147483648"), "bad_integer"),
        (log_line(up_flow="1e3"), "bad_integer"),
        (log_line(up_flow="0x1F"), "bad_integer"),
        (log_line(up_flow="+"), "bad_integer"),
    ],
)
def test_rejected_lines_and_reasons(spark, line, reason):
    df = lines_df(spark, [line])
    assert [r.reason for r in flow_log_rejects(df).collect()] == [reason]
    assert parse_flow_log(df, on_error="drop").count() == 0


@pytest.mark.parametrize(
    "text,value",
    [("+12", 12), ("-5", -5), ("007", 7), ("１２", 12), ("٣", 3), ("2147483647", 2147483647), ("-2147483648", -2147483648)],
)
def test_accepted_integer_forms(spark, text, value):
    parsed = parse_flow_log(lines_df(spark, [log_line(up_packets=text)])).collect()
    assert [r.up_packets for r in parsed] == [value]


def test_invalid_line_fails_the_job_even_when_counters_are_pruned(spark):
    df = lines_df(spark, [log_line(), log_line(up_flow="x")])
    with pytest.raises(Exception, match="invalid flow log line"):
        parse_flow_log(df, on_error="fail").select("phone").count()


def test_sums_are_64_bit_and_empty_phone_is_a_phone(spark):
    df = lines_df(spark, [log_line(up_packets="2147483647", phone=""), log_line(up_packets="1", phone="")])
    totals = flow_totals(parse_flow_log(df)).collect()
    assert [(r.phone, r.up_packets) for r in totals] == [("", 2147483648)]


def test_totals_layout_swaps_middle_counters_and_is_64_bit(spark):
    lines = ["13000000001\t1\t2\t3\t4", "13000000002\t9223372036854775807\t0\t0\t0\tmore", "x\t1\t2\t3", "y\t9223372036854775808\t0\t0\t0"]
    df = lines_df(spark, lines)
    parsed = {r.phone: r for r in parse_flow_totals(df, on_error="drop").collect()}
    assert (parsed["13000000001"].up_packets, parsed["13000000001"].down_packets, parsed["13000000001"].up_flow) == (1, 2, 3)
    assert parsed["13000000002"].up_packets == 9223372036854775807
    assert sorted(r.reason for r in flow_totals_rejects(df).collect()) == ["bad_integer", "too_few_fields"]


def test_parse_and_rejects_partition_the_odd_table(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/flow_log_lines.parquet")
    total = lines.count()
    assert parse_flow_log(lines, on_error="drop").count() + flow_log_rejects(lines).count() == total


def test_rank_is_dense_and_ordered_over_many_partitions(spark):
    rows = [(f"p{i:03d}", i % 7, i % 5, i % 3, i) for i in range(200)]
    df = spark.createDataFrame(rows, "phone string, up_packets bigint, down_packets bigint, up_flow bigint, down_flow bigint")
    ranked = rank_rows(df.repartition(5)).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, 201))
    keys = [(-r.up_packets, -r.down_packets, -r.up_flow, -r.down_flow, r.phone) for r in ranked]
    assert keys == sorted(keys)
