"""Reads of the input tables and writes of intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablemill.session import run_dir

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows that a Python worker gets at once.  Whole texts are long, and the usual 10,000 of them fill its memory.
TEXTS_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` under the cluster's shared folder and read it back.

    This cuts the lineage at a copy that outlives any executor, and tells the
    optimizer the true size of the table for the joins that follow.
    """
    spark = frame.sparkSession
    path = run_dir(spark, job)
    rows = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(min(int(rows), TEXTS_PER_BATCH) if int(rows) > 0 else TEXTS_PER_BATCH))
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, rows)
    return spark.read.schema(frame.schema).parquet(path)
