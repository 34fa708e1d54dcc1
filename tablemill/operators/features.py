"""Feature preparation and train/test splits.

Dictionaries (label indices, categorical slot codes) are computed as grouped
aggregations whose results are as small as the dictionary itself; only the
ranking inside that small result uses a window.  The same dictionaries are
also available as fitted ``pyspark.ml`` stages for use inside pipelines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemill.functions.columns import keyed_bucket

#: Slots with at most this many distinct values are treated as categorical.
MAX_CATEGORIES = 4


# --- label dictionaries --------------------------------------------------------

def frequency_index(df: DataFrame, value: str | Column, by: Sequence[str] = (),
                    value_name: str = "value", index_name: str = "index",
                    count_name: str = "n") -> DataFrame:
    """Dictionary of the non-null values of ``value``: the most frequent gets
    index 0, then 1, 2, ...; equal counts are ordered by the value's text.

    This is the ordering of ``StringIndexer(stringOrderType="frequencyDesc")``.
    The window runs over the grouped counts (one row per distinct value), not
    over the input rows.
    """
    v = F.col(value) if isinstance(value, str) else value
    counts = (df.where(v.isNotNull()).groupBy(*by, v.alias(value_name))
              .agg(F.count(F.lit(1)).alias(count_name)))
    order = Window.partitionBy(*by).orderBy(F.col(count_name).desc(),
                                            F.col(value_name).cast("string"))
    return counts.withColumn(index_name, (F.row_number().over(order) - 1).cast("double"))


def label_indexer(input_col: str, output_col: str) -> StringIndexer:
    """Label indexer: most frequent label 0, ties alphabetical."""
    return StringIndexer(inputCol=input_col, outputCol=output_col,
                         stringOrderType="frequencyDesc", handleInvalid="error")


def label_decoder(input_col: str, output_col: str, labels: list[str]) -> IndexToString:
    """Maps a predicted index back to its label text."""
    return IndexToString(inputCol=input_col, outputCol=output_col, labels=labels)


def feature_assembler(input_cols: Sequence[str], output_col: str = "features",
                      handle_invalid: str = "error") -> VectorAssembler:
    """Packs numeric columns, in order, into one vector."""
    return VectorAssembler(inputCols=list(input_cols), outputCol=output_col,
                           handleInvalid=handle_invalid)


def category_indexer(input_col: str, output_col: str,
                     max_categories: int = MAX_CATEGORIES) -> VectorIndexer:
    """Treats vector slots with at most ``max_categories`` distinct values as
    categorical and recodes them: 0 first, then ascending values.  A value that
    first appears when scoring gets a code of its own."""
    return VectorIndexer(inputCol=input_col, outputCol=output_col,
                         maxCategories=max_categories, handleInvalid="keep")


# --- categorical slots of sparse examples -------------------------------------

def category_slots(examples: DataFrame, width: Column | int,
                   max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """Category codes of the slots of sparse examples (``indices``, ``values``).

    A slot is a 0-based index below ``width``; an example without an entry
    there has value 0.  Slots with at most ``max_categories`` distinct values
    are categorical: value 0 (when present) gets code 0, the other values
    follow in ascending order.  Returns ``slot, value, n_values, code``.

    Work is proportional to the stored entries: distinct (slot, value) pairs
    and per-slot counts are combined before the shuffle, and only slots that
    turn out categorical (at most ``max_categories`` values each) are ranked.
    """
    n_examples = examples.agg(F.count(F.lit(1)).alias("n_examples"))
    entries = examples.select(F.explode(F.arrays_zip(
        F.col("indices").alias("slot"), F.col("values").alias("value"))).alias("e")) \
        .select(F.col("e.slot").alias("slot"), F.col("e.value").alias("value")) \
        .where(F.col("value") != 0)
    per_value = entries.groupBy("slot", "value").agg(F.count(F.lit(1)).alias("n"))
    per_slot = per_value.groupBy("slot").agg(
        F.count(F.lit(1)).alias("n_nonzero_values"), F.sum("n").alias("n_nonzero_rows"))
    # Every slot below the width, including those with no stored entry.  The
    # width and the example count are single values, so broadcasting them is safe.
    width_col = width if isinstance(width, Column) else F.lit(width)
    all_slots = F.when(width_col > 0, F.sequence(F.lit(0), width_col - 1)) \
        .otherwise(F.array().cast("array<int>"))
    slots = (n_examples.select("n_examples", F.explode(all_slots).alias("slot"))
             .join(per_slot, "slot", "left")
             .select("slot", F.coalesce("n_nonzero_values", F.lit(0)).alias("n_nonzero_values"),
                     (F.col("n_examples") - F.coalesce("n_nonzero_rows", F.lit(0)) > 0)
                     .alias("has_zero")))
    slots = slots.withColumn("n_values", (F.col("n_nonzero_values")
                                          + F.col("has_zero").cast("int")).cast("int"))
    categorical = slots.where(F.col("n_values") <= max_categories)
    nonzero = per_value.join(categorical.select("slot", "n_values"), "slot") \
        .select("slot", "value", "n_values")
    zeros = categorical.where("has_zero").select("slot", F.lit(0.0).alias("value"), "n_values")
    values = nonzero.unionByName(zeros)
    rank = Window.partitionBy("slot").orderBy((F.col("value") != 0), F.col("value"))
    return values.select("slot", "value", "n_values",
                         (F.row_number().over(rank) - 1).cast("int").alias("code"))


# --- splits ---------------------------------------------------------------------

def keyed_split(df: DataFrame, key: str | Column, train_pct: int = 70, seed: int = 1234
                ) -> DataFrame:
    """Adds ``bucket`` (0-99, from the key's MD5) and ``in_train`` (bucket < train_pct).

    The assignment depends only on the key and seed, never on row order or
    partitioning, so repeated runs and different cluster sizes agree.
    """
    return df.withColumn("bucket", keyed_bucket(key, seed)) \
             .withColumn("in_train", F.col("bucket") < train_pct)


def random_split(df: DataFrame, names: Sequence[str] = ("train", "test"),
                 weights: Sequence[float] = (0.7, 0.3), seed: int = 1234) -> DataFrame:
    """Seeded random split: adds ``part``, one of ``names`` with shares like ``weights``.

    ``df`` is a table as read from Parquet files.  The draw of a row is a hash of the
    seed, its file and its place in the file, so the parts stay the same
    however the files are divided among tasks.
    """
    draws = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(draws))
    part, reached = F.lit(names[-1]), sum(weights)
    for name, weight in reversed(list(zip(names[:-1], weights[:-1]))):
        reached -= weights[names.index(name) + 1]
        part = F.when(draw < int(draws * reached / sum(weights)), F.lit(name)).otherwise(part)
    return df.withColumn("part", part)
