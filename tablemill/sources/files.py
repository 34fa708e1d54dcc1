"""Readers and writers for text, CSV and LIBSVM files.

These are Spark's own data sources with the options the jobs rely on: a CSV
with a header row and typed columns, and LIBSVM text as (label, sparse
vector) rows.  A declared schema skips CSV type inference, which otherwise
costs a full extra pass over the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all files in ``folder`` and below it, as ``file_name, line_no, line``.

    ``file_name`` is the file's full path.  Large files are read by several tasks, which cannot know
    the numbers of their lines, so ``line_no`` is null.  A carriage return stays part of its line.
    """
    return spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             header: bool = True, **options: str) -> DataFrame:
    """CSV with a header line.  Without ``schema`` the column types are inferred."""
    reader = spark.read.option("header", str(header).lower())
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """LIBSVM text as ``label double, features vector``.

    File indices are 1-based and ascending; omitted entries are zero.  Without
    ``num_features`` the width is the highest index, which costs one pass.
    """
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)


def write_libsvm(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``label, features`` rows as LIBSVM text."""
    df.select("label", "features").write.mode(mode).format("libsvm").save(path)
