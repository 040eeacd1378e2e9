"""Parsing raw log lines and exported totals lines into typed records.

Two layouts exist, both tab-separated with no header or quoting:

* the traffic log: field 1 is the phone and fields 6, 7, 8, 9 are
  ``up_packets``, ``up_flow``, ``down_packets``, ``down_flow`` (32-bit);
* the exported totals: field 0 is the phone and fields 1, 2, 3, 4 are
  ``up_packets``, ``down_packets``, ``up_flow``, ``down_flow`` (64-bit) -
  note that the middle two counters swap places.

A line is valid when it has enough fields and every counter is a decimal
integer within range (see :func:`teleflow.functions.decimal_field`).  Each
parser reports the reason for every invalid line; the ``on_error`` choice
decides whether invalid lines fail the job, are dropped, or are only marked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teleflow.functions.fields import decimal_field, split_fields

COUNTERS = ("up_packets", "up_flow", "down_packets", "down_flow")
TOTALS_ORDER = ("up_packets", "down_packets", "up_flow", "down_flow")

TOO_FEW_FIELDS = "too_few_fields"
BAD_INTEGER = "bad_integer"


@dataclass(frozen=True)
class Layout:
    """Where the phone and the four counters sit in a tab-separated line."""

    name: str
    min_fields: int
    phone_index: int
    counter_index: dict[str, int]
    counter_type: str


LOG_LAYOUT = Layout(
    name="flow log",
    min_fields=10,
    phone_index=1,
    counter_index={"up_packets": 6, "up_flow": 7, "down_packets": 8, "down_flow": 9},
    counter_type="int",
)

TOTALS_LAYOUT = Layout(
    name="flow totals",
    min_fields=5,
    phone_index=0,
    counter_index={"up_packets": 1, "down_packets": 2, "up_flow": 3, "down_flow": 4},
    counter_type="bigint",
)


def with_validation(lines: DataFrame, layout: Layout, line_col: str = "line") -> DataFrame:
    """Add ``phone``, the four counters, ``_reason`` (null when valid) to ``lines``."""
    fields = split_fields(line_col)
    parsed = lines.withColumn("_fields", fields)
    counters = {name: decimal_field(F.col("_fields"), idx, layout.counter_type) for name, idx in layout.counter_index.items()}
    all_ints = None
    for expr in counters.values():
        all_ints = expr.isNotNull() if all_ints is None else all_ints & expr.isNotNull()
    reason = F.when(F.size("_fields") < layout.min_fields, F.lit(TOO_FEW_FIELDS)).when(~all_ints, F.lit(BAD_INTEGER))
    parsed = parsed.select(
        "*",
        F.get(F.col("_fields"), layout.phone_index).alias("phone"),
        *[expr.alias(name) for name, expr in counters.items()],
        reason.alias("_reason"),
    ).drop("_fields")
    return parsed


def _fail_on_invalid(parsed: DataFrame, layout: Layout, line_col: str) -> DataFrame:
    """Keep the plan as is but make any invalid line fail the job.

    ``assert_true`` inside a filter survives column pruning, so the check runs
    even when later operators read no counter.
    """
    message = F.concat(F.lit(f"invalid {layout.name} line ("), F.col("_reason"), F.lit("): "), F.col(line_col))
    guard = F.when(F.col("_reason").isNotNull(), F.raise_error(message))
    return parsed.where(guard.isNull())


def _parse(lines: DataFrame, layout: Layout, on_error: str, line_col: str, keep: tuple[str, ...]) -> DataFrame:
    if on_error not in ("fail", "drop", "quarantine"):
        raise ValueError("on_error must be 'fail', 'drop' or 'quarantine'")
    parsed = with_validation(lines, layout, line_col)
    if on_error == "fail":
        parsed = _fail_on_invalid(parsed, layout, line_col)
    else:
        parsed = parsed.where(F.col("_reason").isNull())
    counters = COUNTERS if layout is LOG_LAYOUT else TOTALS_ORDER
    return parsed.select(*keep, "phone", *counters)


def _id_columns(lines: DataFrame) -> tuple[str, ...]:
    return tuple(c for c in ("file_path", "line_no") if c in lines.columns)


def parse_flow_log(lines: DataFrame, on_error: str = "fail", line_col: str = "line") -> DataFrame:
    """Typed records ``(file_path, line_no, phone, up_packets, up_flow, down_packets, down_flow)``.

    One row per valid line; repeated lines stay repeated.  ``on_error``:
    ``'fail'`` stops the job at the first invalid line, ``'drop'`` and
    ``'quarantine'`` skip invalid lines (see :func:`flow_log_rejects` for them).
    """
    return _parse(lines, LOG_LAYOUT, on_error, line_col, _id_columns(lines))


def parse_flow_totals(lines: DataFrame, on_error: str = "fail", line_col: str = "line") -> DataFrame:
    """Typed records ``(file_path, line_no, phone, up_packets, down_packets, up_flow, down_flow)``
    from exported totals lines, with 64-bit counters."""
    return _parse(lines, TOTALS_LAYOUT, on_error, line_col, _id_columns(lines))


def _rejects(lines: DataFrame, layout: Layout, line_col: str) -> DataFrame:
    parsed = with_validation(lines, layout, line_col).where(F.col("_reason").isNotNull())
    return parsed.select(*_id_columns(lines), F.col(line_col).alias("line"), F.col("_reason").alias("reason"))


def flow_log_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every log line the parser cannot accept, with ``reason``
    (``'too_few_fields'`` or ``'bad_integer'``); with :func:`parse_flow_log` it
    partitions the input."""
    return _rejects(lines, LOG_LAYOUT, line_col)


def flow_totals_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every exported totals line the parser cannot accept, with ``reason``."""
    return _rejects(lines, TOTALS_LAYOUT, line_col)


def is_valid_log_line(line: Column) -> Column:
    """True for a line :func:`parse_flow_log` accepts."""
    fields = split_fields(line)
    ok = F.size(fields) >= LOG_LAYOUT.min_fields
    for idx in LOG_LAYOUT.counter_index.values():
        ok = ok & decimal_field(fields, idx, LOG_LAYOUT.counter_type).isNotNull()
    return ok
