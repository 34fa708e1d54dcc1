"""Reusable Column expressions; all of them run inside the JVM."""

from tablemill.functions.columns import (
    NUMBER_PATTERN,
    clean_label,
    clean_symbol,
    keyed_bucket,
    null_safe_ratio,
    parse_number,
    pearson_corr,
)

__all__ = [
    "NUMBER_PATTERN",
    "clean_label",
    "clean_symbol",
    "keyed_bucket",
    "null_safe_ratio",
    "parse_number",
    "pearson_corr",
]
