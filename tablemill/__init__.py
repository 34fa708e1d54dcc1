"""tablemill: price-table analysis and classifier jobs on Apache Spark.

The package is organised the way a Spark job is written:

* ``sources``   - typed readers: CSV and LIBSVM files, and parsers that turn raw
                  text-line tables into typed rows plus a quarantine of bad lines.
* ``functions`` - reusable ``Column`` expressions (cleaning, keyed hashing,
                  null-safe ratios and correlations).
* ``operators`` - DataFrame -> DataFrame building blocks: current-bar
                  deduplication, profiling, statistics, feature stages,
                  splits, classifier configurations, evaluation and model tables.
* ``plans``     - end-to-end batch jobs over the raw tables, one function per
                  job taking ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the ingest and upsert jobs.

Every job keeps its work inside Spark: the driver only sees plans, fitted
models and one-row results.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
