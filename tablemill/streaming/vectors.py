"""Streaming ingest of LIBSVM files.

Files arrive in a landing folder as tables of text lines (``file_name,
line_no, line``) and are read with that declared schema, each file once:
the file source records consumed files in the stream's checkpoint.  Each
micro-batch is parsed with the same row-local rules as the batch ingest and
written to the partition ``batch=<id>`` of the examples and quarantine
tables, replacing that partition.  A batch replayed after a stop or crash
rewrites exactly its own partition, so no line is lost or repeated.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablemill.sources.libsvm_lines import classify_vector_lines
from tablemill.sources.tables import TEXT_LINES_SCHEMA

STREAM_EXAMPLE_COLUMNS = ["dataset", "file_name", "line_no", "label", "indices", "values"]
STREAM_EXAMPLE_SCHEMA = ("dataset string, file_name string, line_no long, label double, indices array<int>, "
                         "values array<double>, batch long")


def start_vector_ingest(spark: SparkSession, landing_dir: str, out_dir: str,
                        checkpoint_dir: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(TEXT_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.parquet(landing_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Persisted so the two writes below parse the batch once; a filter on
        # the cached rows cannot be pushed back into the parse.
        tagged = classify_vector_lines(batch).withColumn("batch", F.lit(batch_id)) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        (tagged.where(F.col("kind") == "example").select(*STREAM_EXAMPLE_COLUMNS, "batch")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{out_dir}/examples"))
        (tagged.where(F.col("kind") == "quarantined")
         .select("file_name", "line_no", "line", "reason", "batch")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{out_dir}/quarantine"))
        tagged.unpersist()

    writer = (lines.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir).queryName("vector_ingest"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_stream_examples(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(STREAM_EXAMPLE_SCHEMA).parquet(f"{out_dir}/examples").select(*STREAM_EXAMPLE_COLUMNS)
