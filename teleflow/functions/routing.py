"""Routing rules that send phone-keyed rows to numbered buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default prefix routing of the partition job: (phone prefix, bucket), first
# match wins; every other phone - including empty, '+86...' and space-led
# numbers - goes to DEFAULT_OTHER_BUCKET.
DEFAULT_PREFIX_RULES: tuple[tuple[str, int], ...] = (("130", 0), ("131", 1), ("132", 2))
DEFAULT_OTHER_BUCKET = 3


def prefix_bucket(
    phone: Column | str,
    rules: Sequence[tuple[str, int]] = DEFAULT_PREFIX_RULES,
    default: int = DEFAULT_OTHER_BUCKET,
) -> Column:
    """Bucket from a first-match list of ``(prefix, bucket)`` rules on the phone string."""
    col = F.col(phone) if isinstance(phone, str) else phone
    expr = None
    for prefix, bucket in rules:
        cond = col.startswith(prefix)
        expr = F.when(cond, F.lit(bucket)) if expr is None else expr.when(cond, F.lit(bucket))
    if expr is None:
        return F.lit(default).cast("int")
    return expr.otherwise(F.lit(default)).cast("int")


def string_hash32(text: Column | str) -> Column:
    """32-bit polynomial hash of the UTF-8 bytes of ``text``, as an unsigned bigint.

    Starting from h = 1, each byte b (taken as a signed value -128..127) gives
    h = 31 * h + b, wrapping at 32 bits.  Evaluated with Spark's higher-order
    functions in 64-bit arithmetic and masked after every step.
    """
    col = F.col(text) if isinstance(text, str) else text
    byte_hex = F.regexp_extract_all(F.hex(F.encode(col, "UTF-8")), F.lit("([0-9A-F]{2})"), 1)
    signed_bytes = F.transform(
        byte_hex,
        lambda h: F.when(F.conv(h, 16, 10).cast("bigint") > 127, F.conv(h, 16, 10).cast("bigint") - 256).otherwise(
            F.conv(h, 16, 10).cast("bigint")
        ),
    )
    return F.aggregate(
        signed_bytes,
        F.lit(1).cast("bigint"),
        lambda acc, b: F.pmod(acc * 31 + b, F.lit(4294967296)),
    )


def hash_bucket(key: Column | str, n: int) -> Column:
    """Default hash routing: ``(h AND 0x7FFFFFFF) mod n`` with ``h`` from :func:`string_hash32`.

    Equal keys always share a bucket and ``0 <= bucket < n``.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    return F.pmod(string_hash32(key).bitwiseAND(F.lit(2147483647)), F.lit(n)).cast("int")
