"""Parse raw LIBSVM text lines into labelled sparse vectors.

A line reads ``label index:value index:value ...`` with 1-based, strictly
ascending indices; omitted entries are zero.  The input is a table of lines
(``file_name``, ``line_no``, ``line``); the dataset of a line comes from its
file name (``binary-...`` or ``multiclass-...``).

Rules:

* leading and trailing white space is ignored; fields are separated by runs
  of spaces or tabs;
* empty lines and lines starting with ``#`` are skipped;
* the label must be a number (``1.0`` equals ``1``); every entry must be
  ``index:value`` with an integer index >= 1 and a numeric value, indices
  strictly ascending; any other line is quarantined with a reason;
* output indices are 0-based; entries whose value is 0 are dropped;
* the width of a dataset is the highest file index over its valid lines.

Parsing is a row-local projection (no shuffle).  The width is one grouped
``max`` per dataset, whose result has one row per dataset and is broadcast
back; the number of datasets is fixed by the file-name prefixes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablemill.functions.columns import NUMBER_PATTERN

#: File-name prefix -> dataset name.
DATASET_PREFIXES = {"binary-": "binary", "multiclass-": "multiclass"}

_NUMBER_BODY = NUMBER_PATTERN.strip("^$")
#: One well-formed ``index:value`` entry.  Matching entries one at a time keeps the depth of
#: the match constant, so a line may have any number of them.
_ENTRY_PATTERN = f"[ \\t]+[0-9]+:{_NUMBER_BODY}(?=[ \\t]|$)"

EXAMPLE_COLUMNS = ["dataset", "file_name", "line_no", "label", "indices", "values"]


@dataclass
class ParsedVectorLines:
    """Result of :func:`parse_vector_lines`."""

    examples: DataFrame    # dataset, file_name, line_no, label, indices, values, width
    quarantine: DataFrame  # file_name, line_no, line, reason
    widths: DataFrame      # dataset, width


def dataset_of(file_name):
    """Dataset that a file name's prefix stands for; null for other names."""
    base = F.regexp_extract(file_name, r"([^/]*)$", 1)
    expr = None
    for prefix, name in DATASET_PREFIXES.items():
        cond = base.startswith(prefix)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def classify_vector_lines(lines: DataFrame, dataset: str | None = None) -> DataFrame:
    """Row-local parse: adds ``kind`` (example / skipped / quarantined), ``reason``,
    ``dataset``, ``label``, 0-based ``indices``, ``values`` and ``max_index``.

    All lines belong to ``dataset`` if one is named; else each file's name tells its dataset.

    A line is well formed when nothing but its label is left after its
    well-formed entries are removed; indices and values are pulled out with ``regexp_extract_all`` and
    typed with array casts.  Only dropping zero values needs a lambda, so
    almost all of the work is compiled by whole-stage code generation.
    """
    text = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    df = lines.select(
        "file_name", "line_no", "line",
        text.alias("_text"),
        (F.lit(dataset) if dataset else dataset_of(F.col("file_name"))).alias("dataset"),
    )
    label_text = F.regexp_extract("_text", r"^([^ \t]+)", 1)
    shape_ok = F.regexp_replace("_text", _ENTRY_PATTERN, "").rlike(r"^[^ \t]+$")
    idx = F.regexp_extract_all("_text", F.lit(r"[ \t]([0-9]+):"), 1).try_cast("array<int>")
    vals = F.regexp_extract_all("_text", F.lit(r":([^ \t]+)"), 1).try_cast("array<double>")
    df = df.select(
        "*",
        F.when(label_text.rlike(NUMBER_PATTERN), label_text.cast("double")).alias("label"),
        shape_ok.alias("_shape_ok"),
    ).withColumn("_idx", F.when(F.col("_shape_ok"), idx)) \
     .withColumn("_val", F.when(F.col("_shape_ok"), vals))
    skipped = (F.col("_text") == "") | F.col("_text").startswith("#")
    has_overflow = F.size(F.array_compact("_idx")) != F.size("_idx")
    ascending = (F.col("_idx") == F.array_sort("_idx")) & \
        (F.size(F.array_distinct("_idx")) == F.size("_idx"))
    reason = (
        F.when(skipped, F.lit(None).cast("string"))
        .when(F.col("dataset").isNull(), F.lit("unknown_dataset"))
        .when(F.col("label").isNull(), F.lit("bad_label"))
        .when(~F.col("_shape_ok") | has_overflow, F.lit("bad_entry"))
        .when(F.array_min("_idx") < 1, F.lit("index_zero"))
        .when(~ascending, F.lit("not_ascending"))
    )
    kind = (F.when(skipped, F.lit("skipped"))
            .when(reason.isNull(), F.lit("example"))
            .otherwise(F.lit("quarantined")))
    pairs = F.when(F.array_contains("_val", 0.0),
                   F.filter(F.arrays_zip(F.col("_idx").alias("i"), F.col("_val").alias("v")),
                            lambda p: p["v"] != 0)) \
        .otherwise(F.arrays_zip(F.col("_idx").alias("i"), F.col("_val").alias("v")))
    return df.select(
        "dataset", "file_name", "line_no", "line",
        kind.alias("kind"), reason.alias("reason"), "label",
        pairs.alias("_pairs"),
        F.coalesce(F.array_max("_idx"), F.lit(0)).alias("max_index"),
    ).select(
        "dataset", "file_name", "line_no", "line", "kind", "reason", "label",
        F.transform("_pairs", lambda p: p["i"] - 1).alias("indices"),
        F.col("_pairs.v").alias("values"),
        "max_index",
    )


def parse_vector_lines(lines: DataFrame) -> ParsedVectorLines:
    """Parse lines into examples (with their dataset width) and a quarantine.

    The results are lazy views over one classification.  A job that reads
    more than one of them, or filters them, should write the classified lines
    once (as the ingest jobs do): a filter on the kind would otherwise be
    pushed into the scan as a copy of the parse.
    """
    classified = classify_vector_lines(lines)
    good = classified.where(F.col("kind") == "example")
    widths = good.groupBy("dataset").agg(F.max("max_index").cast("int").alias("width"))
    # One row per dataset: the prefixes bound its size, so broadcasting is safe.
    examples = good.join(F.broadcast(widths), "dataset").select(*EXAMPLE_COLUMNS, "width")
    quarantine = classified.where(F.col("kind") == "quarantined").select(
        "file_name", "line_no", "line", "reason")
    return ParsedVectorLines(examples=examples, quarantine=quarantine, widths=widths)


def sparse_vector_struct(size, indices, values):
    """The storage struct of an ML sparse vector (type 0 = sparse)."""
    return F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        size.cast("int").alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )


def materialize_ml_examples(spark: SparkSession, examples: DataFrame, path: str,
                            keep: list[str] | None = None) -> DataFrame:
    """Write examples with a ``features`` sparse vector to ``path`` and read them back.

    The vector is built from its storage struct and stored as Parquet; reading
    it back with a declared ``VectorUDT`` column yields ML vectors without any
    Python per-row code.  The written table also cuts the lineage, so training
    iterations restart from it rather than from the raw text.
    """
    keep = keep or ["file_name", "line_no", "label"]
    out = examples.select(
        *keep,
        sparse_vector_struct(F.col("width"), F.col("indices"), F.col("values")).alias("features"),
    )
    out.write.mode("errorifexists").parquet(path)
    fields = [f for f in out.schema.fields if f.name != "features"]
    schema = T.StructType(fields + [T.StructField("features", VectorUDT(), True)])
    return spark.read.schema(schema).parquet(path)
