"""Streaming species scoring of uploaded specimens.

A species chain fitted beforehand (see
:func:`tablemill.plans.specimens.run_species_model`) is loaded once and held
fixed.  Uploads arrive as Parquet files read with the declared ``specimens``
schema.  Specimens with all four measurements are scored whether or not
their species is known; a specimen already scored gives no new row
(``dropDuplicates`` on ``specimen_id`` keeps the seen ids in the state
store, RocksDB-backed in production sessions).  Rows go to a Parquet sink
whose commit log, together with the checkpoint, makes the output
exactly-once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablemill.operators.learners import scoring_chain
from tablemill.plans.specimens import MEASUREMENTS
from tablemill.sources.tables import SPECIMENS_SCHEMA

SCORED_COLUMNS = ["specimen_id", "site_code", "recorded_at", "predicted_species"]


def start_specimen_scoring(spark: SparkSession, landing_dir: str, chain_path: str,
                           out_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Score arriving specimens once each, however late they are.

    The state remembers every scored id.
    """
    reader = spark.readStream.schema(SPECIMENS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    uploads = reader.parquet(landing_dir)
    complete = F.lit(True)
    for c in MEASUREMENTS:
        complete = complete & F.col(c).isNotNull()
    rows = uploads.where(complete).select("specimen_id", "site_code", "recorded_at",
                                          *MEASUREMENTS)
    rows = rows.dropDuplicates(["specimen_id"])
    scored = scoring_chain(chain_path).transform(rows).select(*SCORED_COLUMNS)
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", out_dir).option("checkpointLocation", checkpoint_dir)
              .queryName("specimen_scoring"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select(*SCORED_COLUMNS)
