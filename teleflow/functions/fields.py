"""Parsing and normalising the text fields of traffic records.

All functions return Spark ``Column`` expressions, so they run inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

import unicodedata

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _unicode_decimal_digits() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value, as two
    equally long strings for ``translate``.  Built from the Unicode database
    rather than listed, since there are several hundred of them."""
    digits = [chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) == "Nd"]
    return "".join(digits), "".join(str(unicodedata.digit(ch)) for ch in digits)


UNICODE_DIGITS, ASCII_VALUES = _unicode_decimal_digits()

# A counter is an optional sign followed by decimal digits and nothing else.
# \A and \z anchor the whole field; "$" would also match before a final line break.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def split_fields(line: Column | str) -> Column:
    """Split a line at every tab, keeping empty fields (a blank line is one field)."""
    return F.split(F.col(line) if isinstance(line, str) else line, "\t", -1)


def decimal_field(fields: Column, index: int, dtype: str = "int") -> Column:
    """Field ``index`` parsed as a signed decimal integer of ``dtype``.

    Accepts an optional ``+``/``-`` and one or more decimal digits (any Unicode
    decimal digit counts, leading zeros allowed); anything else - spaces, dots,
    exponents, hex, an empty field - and values outside the type's range give
    null.  A missing field also gives null.
    """
    raw = F.get(fields, index)
    ascii_digits = F.translate(raw, UNICODE_DIGITS, ASCII_VALUES)
    return F.when(ascii_digits.rlike(INTEGER_PATTERN), ascii_digits.try_cast(dtype))


def report_time(fields: Column) -> Column:
    """Time of the report from field 0, 1 to 15 ASCII digits in epoch milliseconds; else null."""
    raw = F.get(fields, 0)
    return F.when(raw.rlike(r"\A[0-9]{1,15}\z"), F.timestamp_millis(raw.cast("bigint")))


# Characters trimmed from category labels: Unicode white space, which includes
# the no-break space (U+00A0) that Java's \s and Spark's trim leave alone.
_UNICODE_SPACE_CLASS = r"[\p{IsWhite_Space}]"


def strip_unicode_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (no-break space included)."""
    return F.regexp_replace(col, rf"\A{_UNICODE_SPACE_CLASS}+|{_UNICODE_SPACE_CLASS}+\z", "")


def normalize_host(host: Column | str) -> Column:
    """Host compared without case or surrounding white space; null when empty."""
    col = F.col(host) if isinstance(host, str) else host
    cleaned = F.lower(strip_unicode_space(col))
    return F.when(cleaned != "", cleaned)


@F.pandas_udf(StringType())
def nfc(labels: pd.Series) -> pd.Series:
    """Unicode NFC form of each label (nulls stay null).

    Spark has no built-in Unicode normalisation, so this is a vectorised
    Arrow UDF; callers apply it to distinct labels after a first aggregation,
    never to every row.
    """
    return labels.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


def clean_label(label: Column | str) -> Column:
    """A label already in NFC, stripped of surrounding Unicode white space and
    lower-cased; null or empty labels become ``'unknown'``."""
    col = F.col(label) if isinstance(label, str) else label
    lowered = F.lower(strip_unicode_space(col))
    return F.when(lowered.isNull() | (lowered == ""), F.lit("unknown")).otherwise(lowered)


def normalize_category(category: Column | str) -> Column:
    """Category in Unicode NFC, stripped of surrounding Unicode white space and
    lower-cased; null or empty labels become ``'unknown'``.  Accents and scripts
    are kept, so composed and decomposed forms of one label meet after NFC."""
    col = F.col(category) if isinstance(category, str) else category
    return clean_label(nfc(col))


def canonical_phone(phone: Column | str) -> Column:
    """Canonical eleven-digit form of a phone number, or null when there is none.

    Surrounding white space is removed; then a leading ``+86`` or ``86`` is
    dropped only when exactly eleven ASCII digits remain.  The result counts
    only when it is then exactly eleven ASCII digits.
    """
    col = F.col(phone) if isinstance(phone, str) else phone
    trimmed = strip_unicode_space(col)
    without_cc = F.regexp_extract(trimmed, r"\A(?:\+86|86)([0-9]{11})\z", 1)
    candidate = F.when(without_cc != "", without_cc).otherwise(trimmed)
    return F.when(candidate.rlike(r"\A[0-9]{11}\z"), candidate)
