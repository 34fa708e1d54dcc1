"""Upsert delivered quotes into a current-bars table kept as Parquet.

The table lives in one folder with two month-partitioned parts:

* ``deliveries/`` - every delivered row, only ever appended to;
* ``current/``    - one row per (symbol, trade_date): the newest delivery and
  ``versions``, the number of distinct rows delivered for that key.

A merge appends the incoming rows, then derives the current bars of the months
they touch from the stored deliveries and replaces just those partitions.
The merge is therefore

* safe to interrupt - nothing delivered is ever rewritten, so merging the
  same rows again after a stop at any point gives the same current bars;
* idempotent - a row stored twice still counts as one version;
* order-independent - an older delivery never replaces a newer one, whatever
  order the batches arrive in;
* bounded - its cost follows the months it touches, not the whole table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablemill.operators.current import (
    QUOTE_COLUMNS,
    current_bars_with_versions,
    distinct_deliveries,
    normalize_quotes,
)
from tablemill.sources.tables import DAILY_QUOTES_SCHEMA

PARTITION_COLUMN = "trade_month"

DELIVERY_SCHEMA = T.StructType(
    list(DAILY_QUOTES_SCHEMA.fields) + [T.StructField(PARTITION_COLUMN, T.DateType())])
CURRENT_SCHEMA = T.StructType(
    list(DAILY_QUOTES_SCHEMA.fields)
    + [T.StructField("versions", T.LongType()), T.StructField(PARTITION_COLUMN, T.DateType())])
CURRENT_COLUMNS = QUOTE_COLUMNS + ["versions"]


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, F.trunc("trade_date", "month"))


def _by_month(df: DataFrame) -> DataFrameWriter:
    """A writer of month partitions.

    ``rebalance`` on the month lets adaptive execution size the files: small
    months are coalesced into few files and a month holding a large share of
    the rows is split across tasks, instead of every task writing a small
    file into every month it happens to hold.
    """
    return df.hint("rebalance", PARTITION_COLUMN).write.partitionBy(PARTITION_COLUMN)


class CurrentBarsTable:
    """A current-bars table at ``path``; see the module docstring."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.deliveries_path = f"{self.path}/deliveries"
        self.current_path = f"{self.path}/current"

    @staticmethod
    def _of_months(stored: DataFrame, months: list) -> DataFrame:
        # A literal list of partition values prunes partitions at planning time.
        wanted = F.col(PARTITION_COLUMN).isin([month for month in months if month is not None])
        if None in months:
            wanted = wanted | F.col(PARTITION_COLUMN).isNull()
        return stored.where(wanted)

    def merge(self, quotes: DataFrame) -> list:
        """Merge delivered rows (raw ``daily_quotes`` columns) into the table.

        Returns the months touched (first days of month).  They are collected to
        the driver to prune partitions: one value per calendar month present
        in the batch, so the list is bounded by the calendar, not by the rows.
        """
        incoming = _with_month(normalize_quotes(quotes))
        months = [r[0] for r in incoming.select(PARTITION_COLUMN).distinct().collect()]
        if months:
            self._append_deliveries(incoming)
            self._replace_current(months)
        return months

    def _append_deliveries(self, incoming: DataFrame) -> None:
        _by_month(incoming).mode("append").parquet(self.deliveries_path)

    def _replace_current(self, months: list) -> None:
        deliveries = self.spark.read.schema(DELIVERY_SCHEMA).parquet(self.deliveries_path)
        current = current_bars_with_versions(distinct_deliveries(self._of_months(deliveries, months)))
        (_by_month(_with_month(current)).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(self.current_path))

    def current(self, months: list | None = None) -> DataFrame:
        """The current bars, optionally only those of the given months."""
        try:
            stored = self.spark.read.schema(CURRENT_SCHEMA).parquet(self.current_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            stored = self.spark.createDataFrame([], CURRENT_SCHEMA)
        return stored if months is None else self._of_months(stored, months)


def merge_quotes(spark: SparkSession, quotes: DataFrame, path: str) -> DataFrame:
    """Merge ``quotes`` into the table at ``path`` and return its current bars."""
    table = CurrentBarsTable(spark, path)
    table.merge(quotes)
    return table.current().select(*CURRENT_COLUMNS)


__all__ = ["CURRENT_COLUMNS", "CurrentBarsTable", "merge_quotes"]
