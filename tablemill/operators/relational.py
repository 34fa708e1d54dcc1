"""Projection, filter and ordering building blocks.

These are one-liners over the DataFrame API, kept as named operators so jobs
read as the analysis they perform.  Filters stay ``Column`` expressions, so
Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import null_safe_ratio


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order."""
    return df.select(*columns)


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove the named columns; unknown names are ignored."""
    return df.drop(*columns)


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position."""
    return df.toDF(*names)


def ratio_column(df: DataFrame, numerator: str, denominator: str, name: str) -> DataFrame:
    """Append ``numerator / denominator`` as a double; null instead of an
    error or an infinity when the denominator is zero or a side is null."""
    return df.withColumn(name, null_safe_ratio(numerator, denominator))


def threshold_filter(df: DataFrame, column: str, op: str, value: float) -> DataFrame:
    """Rows where ``column`` is strictly below (``<``) or above (``>``) ``value``.

    Nulls and values equal to the threshold drop out; NaN counts as larger
    than every number, so it passes ``>`` and fails ``<``.
    """
    c = F.col(column)
    if op == "<":
        return df.where(c < value)
    if op == ">":
        return df.where(c > value)
    raise ValueError(f"unsupported comparison {op!r}; use '<' or '>'")


def misclassified_rows(df: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """Rows whose prediction differs from the label."""
    return df.where(F.col(label) != F.col(prediction))


def sort_rows(df: DataFrame, keys: Sequence[str | Column], limit: int | None = None) -> DataFrame:
    """Ascending sort, nulls first; with ``limit`` Spark plans a top-k
    (``TakeOrderedAndProject``) instead of a full sort."""
    out = df.orderBy(*keys)
    return out.limit(limit) if limit is not None else out


def preview_rows(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows by a unique key, so the preview is reproducible."""
    return sort_rows(df, order_by, limit=n)
