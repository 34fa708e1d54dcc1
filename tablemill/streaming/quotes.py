"""Streaming upsert of delivered quotes and streaming monthly means.

Deliveries arrive as Parquet files in a landing folder, read with the declared
``daily_quotes`` schema.  Each micro-batch is merged into a current-bars table
with :class:`~tablemill.operators.merge.CurrentBarsTable`: only the months in
the batch are rewritten, a late or out-of-order delivery never replaces a
newer one, and merging a batch twice changes nothing.  Because the merge is
idempotent, the at-least-once replay of a batch after a crash or restart
cannot double-count: progress (which files were consumed) lives in the
stream's checkpoint, state lives in the table.

The monthly job recomputes mean close and bar count per (symbol, year, month)
for the months a batch touched, from the current bars of those months, and
replaces those month partitions of its result table.  Restated bars therefore
count once with their newest value, however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablemill.operators.merge import PARTITION_COLUMN, CurrentBarsTable
from tablemill.operators.stats import monthly_mean
from tablemill.sources.tables import DAILY_QUOTES_SCHEMA

MONTHLY_COLUMNS = ["symbol", "year", "month", "mean_close", "n_bars"]


def quote_stream(spark: SparkSession, landing_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(DAILY_QUOTES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _start(stream: DataFrame, on_batch, checkpoint_dir: str, name: str,
           available_now: bool) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint_dir).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_quote_upsert(spark: SparkSession, landing_dir: str, table_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the current-bars table at ``table_dir`` up to date from the files
    arriving in ``landing_dir``."""
    table = CurrentBarsTable(spark, table_dir)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    return _start(quote_stream(spark, landing_dir, max_files_per_trigger), merge_batch,
                  checkpoint_dir, "quote_upsert", available_now)


def start_monthly_mean_close(spark: SparkSession, landing_dir: str, table_dir: str,
                             checkpoint_dir: str, max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Maintain mean close and bar count per symbol, year and month at
    ``table_dir/monthly`` (with the current bars at ``table_dir/bars``)."""
    table = CurrentBarsTable(spark, f"{table_dir}/bars")
    monthly_path = f"{table_dir}/monthly"

    def update_months(batch: DataFrame, batch_id: int) -> None:
        months = table.merge(batch)
        bars = table.current(months)
        result = monthly_mean(bars, "trade_date", "close", by=["symbol"],
                              names=("year", "month", "mean_close"), count_alias="n_bars")
        (result.withColumn(PARTITION_COLUMN, F.make_date("year", "month", F.lit(1)))
         .hint("rebalance", PARTITION_COLUMN)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PARTITION_COLUMN).parquet(monthly_path))

    return _start(quote_stream(spark, landing_dir, max_files_per_trigger), update_months,
                  checkpoint_dir, "monthly_mean_close", available_now)


def read_monthly(spark: SparkSession, table_dir: str) -> DataFrame:
    schema = f"symbol string, year int, month int, mean_close double, n_bars long, {PARTITION_COLUMN} date"
    return spark.read.schema(schema).parquet(f"{table_dir}/monthly").select(*MONTHLY_COLUMNS)
