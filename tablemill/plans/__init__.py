"""End-to-end batch jobs.  Each query function takes ``(spark, data_dir)`` and
reads the raw Parquet tables of ``data_dir``."""
