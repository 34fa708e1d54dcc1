"""Column expressions shared by the jobs.

Everything here is a built-in Spark SQL expression, so it stays inside
whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A plain decimal number: optional sign, digits with an optional fraction,
#: optional exponent.  Words such as ``nan`` or ``inf`` are not numbers here.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_symbol(c: Column | str) -> Column:
    """Ticker as a key: surrounding white space removed, upper case."""
    return F.upper(F.trim(_col(c)))


def clean_label(c: Column | str) -> Column:
    """Category text as a key: surrounding white space removed, lower case."""
    return F.lower(F.trim(_col(c)))


def parse_number(c: Column | str) -> Column:
    """Text to double when it is a plain number, else null."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.cast("double"))


def keyed_bucket(key: Column | str, seed: int = 1234, buckets: int = 100) -> Column:
    """Reproducible bucket of a key: MD5 of ``'<seed>:<key>'``, first 8 hex digits
    read as an unsigned integer, modulo ``buckets``.

    The bucket depends on the key and seed only, never on row order or
    partitioning, so a split made from it is the same on every run.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (head % F.lit(buckets)).cast("int")


def null_safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; null for a null operand or a zero
    denominator instead of an error or an infinity."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def pearson_corr(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over the rows where both ``x`` and ``y`` are non-null.

    Null when fewer than two such rows exist or either column has zero
    variance over them (Spark's ``corr`` would give NaN there).  The value is
    clamped to [-1, 1] against rounding; it is NaN when a value is NaN.
    """
    xd, yd = _col(x).cast("double"), _col(y).cast("double")
    sxy = F.regr_sxy(yd, xd)
    sxx = F.regr_sxx(yd, xd)
    syy = F.regr_syy(yd, xd)
    n = F.regr_count(yd, xd)
    raw = F.try_divide(sxy, F.sqrt(sxx * syy))
    clamped = F.least(F.greatest(raw, F.lit(-1.0)), F.lit(1.0))
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), F.when(F.isnan(raw), raw).otherwise(clamped))
