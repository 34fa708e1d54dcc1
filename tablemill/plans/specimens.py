"""Species classification from flower measurements submitted by field sites.

The clean table holds one row per specimen (submitted repeats are identical
copies), the species trimmed and lower-cased, and only specimens with a
species and all four measurements.  A perceptron chain (label index,
categorical-slot index, 4-5-4-3 network, label decoder) is fitted on a keyed
70% of the specimens and scored on the rest.

Deduplication by ``specimen_id`` is a grouped aggregation combined on the
map side, so a site that submits a large share of all rows, or a specimen
submitted many times, does not concentrate work in one task.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import clean_label
from tablemill.operators.evaluation import holdout_summary
from tablemill.operators.features import (
    category_indexer,
    feature_assembler,
    frequency_index,
    keyed_split,
    label_decoder,
    label_indexer,
    random_split,
)
from tablemill.operators.learners import dealt_for_fitting, multilayer_perceptron
from tablemill.operators.perceptron import fit_perceptron
from tablemill.operators.profile import describe_columns
from tablemill.session import run_dir
from tablemill.sources.tables import read_table, written

LOG = logging.getLogger("tablemill.specimens")

MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def one_per_specimen(specimens: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per specimen_id, keeping ``columns`` (all when None).

    Submitted copies of a specimen are identical in every column, so a
    ``distinct`` over the kept columns (which include the id) leaves one row
    per id.  It groups on the row itself and needs no aggregation buffer, so
    Spark plans a hash aggregate combined before the shuffle, and the scan
    reads only the kept columns.
    """
    if columns is not None:
        specimens = specimens.select("specimen_id", *[c for c in columns if c != "specimen_id"])
    return specimens.dropDuplicates()


def complete_measurements() -> F.Column:
    cond = F.lit(True)
    for c in MEASUREMENTS:
        cond = cond & F.col(c).isNotNull()
    return cond


def clean_specimens(specimens: DataFrame) -> DataFrame:
    """One row per specimen with a species and all four measurements."""
    return (one_per_specimen(specimens, [*MEASUREMENTS, "species"])
            .withColumn("species", clean_label("species"))
            .where(F.col("species").isNotNull() & complete_measurements()))


# --- tables that need no model -------------------------------------------------------

def describe_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed summary of each measurement over all rows as submitted."""
    return describe_columns(read_table(spark, data_dir, "specimens"), MEASUREMENTS)


def keyed_split_of_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 70/30 assignment of every distinct specimen_id."""
    ids = read_table(spark, data_dir, "specimens").select("specimen_id").distinct()
    return keyed_split(ids, "specimen_id", 70, 1234)


@dataclass
class RandomSplit:
    counts: DataFrame   # part, n_rows
    train: DataFrame
    test: DataFrame


def run_random_split(spark: SparkSession, specimens: DataFrame, out_dir: str,
                     weights=(0.7, 0.3), seed: int = 1234) -> RandomSplit:
    """Seeded random split of all rows, written in one pass with a folder for each part."""
    parts = written(random_split(specimens, ("train", "test"), weights, seed), f"{out_dir}/parts", "part")
    names = spark.createDataFrame([("train",), ("test",)], "part string")
    counts = names.join(parts.groupBy("part").agg(F.count(F.lit(1)).alias("n_rows")), "part", "left").select(
        "part", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
    return RandomSplit(counts=counts, train=parts.where("part = 'train'").drop("part"),
                       test=parts.where("part = 'test'").drop("part"))


def random_split_of_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per part of a seeded 70/30 random split of all specimen rows."""
    specimens = read_table(spark, data_dir, "specimens")
    return run_random_split(spark, specimens, run_dir(spark, "random_split")).counts


@dataclass
class FeatureVectors:
    vectors: DataFrame    # specimen_id, features, species
    n_skipped: int


def specimen_feature_table(specimens: DataFrame) -> FeatureVectors:
    one = one_per_specimen(specimens, [*MEASUREMENTS, "species"])
    complete = complete_measurements()
    counts = one.agg(F.count_if(~complete).alias("skipped")).first()
    vectors = one.where(complete).select(
        "specimen_id", F.array(*[F.col(c).cast("double") for c in MEASUREMENTS]).alias("features"),
        clean_label("species").alias("species"))
    LOG.info("specimen feature vectors: %d specimens skipped for a null measurement",
             int(counts["skipped"]))
    return FeatureVectors(vectors=vectors, n_skipped=int(counts["skipped"]))


def specimen_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four measurements of each complete specimen as one ordered array."""
    return specimen_feature_table(read_table(spark, data_dir, "specimens")).vectors


def species_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned species -> class index, most frequent first, ties alphabetical."""
    one = read_table(spark, data_dir, "specimens") \
        .select("specimen_id", clean_label("species").alias("species")).dropDuplicates()
    return frequency_index(one, "species", value_name="species",
                           index_name="label_index").select("species", "n", "label_index")


# --- submission quality per site ------------------------------------------------------

def site_quality(specimens: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per collection site: rows submitted, distinct specimens, repeated rows,
    specimens missing a measurement, specimens uploaded more than
    ``late_after_days`` after observation, and specimens without a species.

    Specimens are first reduced per (site, specimen) and then per site, both
    aggregations combined on the map side, so a site holding a large share of
    all rows is counted without gathering its rows in one task.
    """
    late = F.col("recorded_at") > F.col("observed_at") + F.expr(f"INTERVAL {late_after_days} DAYS")
    per_specimen = specimens.groupBy("site_code", "specimen_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max((~complete_measurements()).cast("int")).alias("incomplete"),
        F.max(late.cast("int")).alias("late"),
        F.max(F.col("species").isNull().cast("int")).alias("unknown"))
    return per_specimen.groupBy("site_code").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_specimens"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("n_repeated_rows"),
        F.sum("incomplete").cast("bigint").alias("n_incomplete"),
        F.sum("late").cast("bigint").alias("n_late"),
        F.sum("unknown").cast("bigint").alias("n_unknown_species"))


def site_submission_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission quality counts per collection site."""
    return site_quality(read_table(spark, data_dir, "specimens"))


# --- perceptron chain ------------------------------------------------------------------

@dataclass
class SpeciesModel:
    summary: DataFrame       # n_clean, n_skipped, n_train, n_test, accuracy_pct, majority_pct
    predictions: DataFrame   # specimen_id, species, prediction, predicted_species (+ site, measurements)
    dictionary: list[str]
    chain: PipelineModel
    chain_path: str


def fit_species_chain(clean: DataFrame, train: DataFrame, n_train: int, max_iter: int = 200,
                      hidden=(5, 4), seed: int = 1234) -> PipelineModel:
    """Label index and slot index fitted on the clean table, the perceptron
    and the label decoder on ``train``."""
    labels = label_indexer("species", "label").fit(clean)
    assembler = feature_assembler(MEASUREMENTS, "measurements")
    slots = category_indexer("measurements", "features").fit(assembler.transform(clean))
    network = multilayer_perceptron([len(MEASUREMENTS), *hidden, len(labels.labels)],
                                    max_iter=max_iter, seed=seed)
    decoder = label_decoder("prediction", "predicted_species", labels.labels)
    prepared = PipelineModel(stages=[labels, assembler, slots])
    fitted = fit_perceptron(network, prepared.transform(train), n_train)
    return PipelineModel(stages=[*prepared.stages, fitted, decoder])


def run_species_model(spark: SparkSession, specimens: DataFrame, out_dir: str) -> SpeciesModel:
    one = one_per_specimen(specimens, ["site_code", *MEASUREMENTS, "species"]) \
        .withColumn("species", clean_label("species"))
    one_path = f"{out_dir}/specimens"
    keyed_split(one, "specimen_id").write.mode("errorifexists").parquet(one_path)
    one = spark.read.parquet(one_path)
    clean = one.where(F.col("species").isNotNull() & complete_measurements())
    n = one.agg(F.count(F.lit(1)).alias("n_ids"),
                F.count_if(F.col("species").isNotNull() & complete_measurements())
                .alias("n_clean")).first()
    train, test = clean.where("in_train"), clean.where("not in_train")
    n_train = train.count()
    chain = fit_species_chain(clean, dealt_for_fitting(train, n_train, "specimen_id"), n_train)
    chain_path = f"{out_dir}/chain"
    chain.write().save(chain_path)
    predictions = written(chain.transform(test).select(
        "specimen_id", "site_code", *MEASUREMENTS, "species", "label", "prediction",
        "predicted_species"), f"{out_dir}/predictions")
    summary = holdout_summary(predictions, n_train).select(
        F.lit(int(n["n_clean"])).cast("bigint").alias("n_clean"),
        F.lit(int(n["n_ids"]) - int(n["n_clean"])).cast("bigint").alias("n_skipped"),
        "n_train", "n_test",
        (F.col("accuracy") * 100).alias("accuracy_pct"),
        (F.col("majority_share") * 100).alias("majority_pct"))
    return SpeciesModel(summary=summary, predictions=predictions.drop("label"),
                        dictionary=list(chain.stages[0].labels), chain=chain,
                        chain_path=chain_path)


def _species_job(spark: SparkSession, data_dir: str) -> SpeciesModel:
    return run_species_model(spark, read_table(spark, data_dir, "specimens"),
                             run_dir(spark, "specimen_species"))


def specimen_species_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy (percent) of the 4-5-4-3 perceptron chain on specimens."""
    return _species_job(spark, data_dir).summary


def specimen_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out specimens with the predicted species name."""
    return _species_job(spark, data_dir).predictions.select(
        "specimen_id", "species", "prediction", "predicted_species")


def specimen_misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out specimens whose predicted species differs from the recorded one."""
    preds = _species_job(spark, data_dir).predictions
    return preds.where(F.col("predicted_species") != F.col("species")).select(
        "specimen_id", "site_code", *MEASUREMENTS, "species", "predicted_species")


# --- result SQL ----------------------------------------------------------------------------

DESCRIBE_SPECIMENS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
       stddev_samp({c}) AS stddev, min({c}) AS min, max({c}) AS max FROM specimens"""
    for c in MEASUREMENTS)

KEYED_SPLIT_SQL = """
SELECT specimen_id, bucket, bucket < 70 AS in_train FROM (
  SELECT DISTINCT specimen_id,
         CAST(CAST('0x' || substr(md5('1234:' || CAST(specimen_id AS VARCHAR)), 1, 8) AS BIGINT)
              % 100 AS INTEGER) AS bucket
  FROM specimens)"""

_ONE_PER_SPECIMEN_SQL = """one_specimen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY specimen_id) AS rn FROM specimens)
  WHERE rn = 1)"""

SPECIMEN_FEATURE_VECTORS_SQL = f"""WITH {_ONE_PER_SPECIMEN_SQL}
SELECT specimen_id, [sepal_length, sepal_width, petal_length, petal_width] AS features,
       lower(trim(species)) AS species
FROM one_specimen
WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL
  AND petal_length IS NOT NULL AND petal_width IS NOT NULL"""

SPECIES_LABEL_INDEX_SQL = f"""WITH {_ONE_PER_SPECIMEN_SQL},
counts AS (SELECT lower(trim(species)) AS species, count(*) AS n FROM one_specimen
           WHERE species IS NOT NULL GROUP BY 1)
SELECT species, n, CAST(row_number() OVER (ORDER BY n DESC, species) - 1 AS DOUBLE) AS label_index
FROM counts"""

SITE_SUBMISSION_QUALITY_SQL = """
WITH per_specimen AS (
  SELECT site_code, specimen_id, count(*) AS copies,
         max(CASE WHEN sepal_length IS NULL OR sepal_width IS NULL OR petal_length IS NULL
                    OR petal_width IS NULL THEN 1 ELSE 0 END) AS incomplete,
         max(CASE WHEN recorded_at > observed_at + INTERVAL 30 DAY THEN 1 ELSE 0 END) AS late,
         max(CASE WHEN species IS NULL THEN 1 ELSE 0 END) AS unknown
  FROM specimens GROUP BY site_code, specimen_id)
SELECT site_code, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_specimens,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_repeated_rows,
       CAST(sum(incomplete) AS BIGINT) AS n_incomplete,
       CAST(sum(late) AS BIGINT) AS n_late, CAST(sum(unknown) AS BIGINT) AS n_unknown_species
FROM per_specimen GROUP BY site_code"""
