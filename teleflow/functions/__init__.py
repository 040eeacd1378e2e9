"""Column expressions shared by the operators: parsing, normalising and routing."""

from teleflow.functions.fields import (
    canonical_phone,
    decimal_field,
    normalize_category,
    normalize_host,
    split_fields,
)
from teleflow.functions.routing import DEFAULT_PREFIX_RULES, hash_bucket, prefix_bucket, string_hash32

__all__ = [
    "DEFAULT_PREFIX_RULES",
    "canonical_phone",
    "decimal_field",
    "hash_bucket",
    "normalize_category",
    "normalize_host",
    "prefix_bucket",
    "split_fields",
    "string_hash32",
]
