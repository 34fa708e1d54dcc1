"""The raw tables the jobs read, with their declared schemas.

Declared schemas let streaming reads start without inferring types and keep
batch reads from drifting when a file carries an unexpected column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DAILY_QUOTES_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

TEXT_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PASSENGERS_SCHEMA = T.StructType([
    T.StructField("passenger_id", T.LongType()),
    T.StructField("survived", T.IntegerType()),
    T.StructField("pclass", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("sibsp", T.IntegerType()),
    T.StructField("parch", T.IntegerType()),
    T.StructField("ticket", T.StringType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("cabin", T.StringType()),
    T.StructField("embarked", T.StringType()),
])

SPECIMENS_SCHEMA = T.StructType([
    T.StructField("specimen_id", T.LongType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("sepal_length", T.DoubleType()),
    T.StructField("sepal_width", T.DoubleType()),
    T.StructField("petal_length", T.DoubleType()),
    T.StructField("petal_width", T.DoubleType()),
    T.StructField("species", T.StringType()),
    T.StructField("notes", T.StringType()),
])

#: The five raw tables of the price and classifier jobs, in a fixed order.
RAW_TABLES = {
    "daily_quotes": DAILY_QUOTES_SCHEMA,
    "quote_lines": TEXT_LINES_SCHEMA,
    "vector_lines": TEXT_LINES_SCHEMA,
    "passengers": PASSENGERS_SCHEMA,
    "specimens": SPECIMENS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def written(frame: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``frame`` to the new folder ``path`` and read it back.

    Later steps then read the stored result instead of computing it again.
    """
    writer = frame.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path).select(*frame.columns)
