"""Survival prediction from a passenger manifest with a linear SVM.

One row per passenger (manifest repeats are identical copies).  Sex is
trimmed, lower-cased and indexed by frequency; unused columns are dropped and
passengers missing sex, age or fare are skipped and counted.  The features
are ``pclass, age, fare, sex_index``; a keyed 70% of the passengers trains a
hinge-loss linear classifier and the rest are scored.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import clean_label
from tablemill.operators.evaluation import holdout_summary
from tablemill.operators.features import (
    feature_assembler,
    frequency_index,
    keyed_split,
    label_indexer,
)
from tablemill.operators.learners import linear_svm
from tablemill.operators.logistic import fit_logistic
from tablemill.operators.lookup import spread_lookup
from tablemill.operators.medians import grouped_medians
from tablemill.operators.profile import describe_columns
from tablemill.operators.relational import drop_columns
from tablemill.session import run_dir
from tablemill.sources.tables import read_table, written

LOG = logging.getLogger("tablemill.passengers")

NUMERIC_COLUMNS = ["survived", "pclass", "age", "sibsp", "parch", "fare"]
UNUSED_COLUMNS = ["name", "ticket", "cabin", "embarked", "sibsp", "parch"]
FEATURES = ["pclass", "age", "fare", "sex_index"]


def one_per_passenger(passengers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per passenger_id, keeping ``columns`` (all when None).

    Manifest copies of a passenger are identical in every column, so a
    ``distinct`` over the kept columns (which include the id) leaves one row
    per id, as a hash aggregate combined before the shuffle that reads only
    the kept columns.
    """
    if columns is not None:
        passengers = passengers.select(
            "passenger_id", *[c for c in columns if c != "passenger_id"])
    return passengers.dropDuplicates()


def describe_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed summary of each numeric passenger column, one row per passenger."""
    one = one_per_passenger(read_table(spark, data_dir, "passengers"), NUMERIC_COLUMNS)
    return describe_columns(one, NUMERIC_COLUMNS)


def passenger_sex_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sex -> index, most frequent first, ties alphabetical."""
    one = read_table(spark, data_dir, "passengers") \
        .select("passenger_id", clean_label("sex").alias("sex")).dropDuplicates()
    return frequency_index(one, "sex", value_name="sex",
                           index_name="sex_index").select("sex", "n", "sex_index")


@dataclass
class PassengerFeatures:
    table: DataFrame   # passenger_id, survived, pclass, age, fare, sex_index, features (vector)
    n_rows: int        # distinct passengers
    n_skipped: int     # passengers missing sex, age or fare


def prepare_passengers(spark: SparkSession, passengers: DataFrame, out_dir: str
                       ) -> PassengerFeatures:
    """Drop unused columns, index sex (fitted on every passenger with a sex)
    and keep complete rows; the prepared table is written and read back."""
    one = drop_columns(passengers, UNUSED_COLUMNS).dropDuplicates() \
        .withColumn("sex", clean_label("sex"))
    counts = one.agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count_if(F.col("sex").isNull() | F.col("age").isNull()
                                | F.col("fare").isNull()).alias("n_skipped")).first()
    indexer = label_indexer("sex", "sex_index").fit(one.where(F.col("sex").isNotNull()))
    complete = one.where(F.col("sex").isNotNull() & F.col("age").isNotNull()
                         & F.col("fare").isNotNull())
    prepared = feature_assembler(FEATURES).transform(indexer.transform(complete))
    prepared = keyed_split(prepared, "passenger_id").select(
        "passenger_id", "survived", "pclass", "age", "fare", "sex_index", "features",
        "bucket", "in_train")
    LOG.info("passenger features: %d of %d passengers skipped for a null sex, age or fare",
             int(counts["n_skipped"]), int(counts["n_rows"]))
    path = f"{out_dir}/features"
    prepared.write.mode("errorifexists").parquet(path)
    return PassengerFeatures(table=spark.read.parquet(path), n_rows=int(counts["n_rows"]),
                             n_skipped=int(counts["n_skipped"]))


def passenger_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared passenger features (complete rows, sex indexed)."""
    prepared = prepare_passengers(spark, read_table(spark, data_dir, "passengers"),
                                  run_dir(spark, "passenger_features"))
    return prepared.table.select("passenger_id", "survived", "pclass", "age", "fare",
                                 "sex_index", vector_to_array("features").alias("features"))


@dataclass
class SurvivalModel:
    summary: DataFrame      # n_rows, n_skipped, n_train, n_test, accuracy, test_error, majority_share
    predictions: DataFrame  # passenger_id, survived, raw_score, prediction
    weights: DataFrame      # term, weight
    features: PassengerFeatures


def run_survival_svm(spark: SparkSession, passengers: DataFrame, out_dir: str,
                     max_iter: int = 100, reg_param: float = 0.0) -> SurvivalModel:
    prepared = prepare_passengers(spark, passengers, out_dir)
    data = prepared.table.withColumn("label", F.col("survived").cast("double"))
    train, test = data.where("in_train"), data.where("not in_train")
    n_train = train.count()
    model = linear_svm(max_iter=max_iter, reg_param=reg_param).fit(train)
    scored = written(model.transform(test).select(
        "passenger_id", "survived", "label", vector_to_array("rawPrediction")[1].alias("raw_score"),
        "prediction"), f"{out_dir}/predictions")
    coefficients = model.coefficients.toArray().tolist()
    weights = written(spark.createDataFrame(
        [(t, float(w)) for t, w in zip(FEATURES, coefficients)]
        + [("intercept", float(model.intercept))], "term string, weight double"),
        f"{out_dir}/weights")
    summary = holdout_summary(scored, n_train).select(
        F.lit(prepared.n_rows).cast("bigint").alias("n_rows"),
        F.lit(prepared.n_skipped).cast("bigint").alias("n_skipped"),
        "n_train", "n_test", "accuracy", "test_error", "majority_share")
    return SurvivalModel(
        summary=summary,
        predictions=scored.drop("label"),
        weights=weights, features=prepared)


def _survival_job(spark: SparkSession, data_dir: str) -> SurvivalModel:
    return run_survival_svm(spark, read_table(spark, data_dir, "passengers"),
                            run_dir(spark, "passenger_survival"))


def passenger_survival_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and error of the survival SVM, with row counts."""
    return _survival_job(spark, data_dir).summary


def passenger_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out passengers with the SVM's raw score and predicted survival."""
    return _survival_job(spark, data_dir).predictions


def passenger_svm_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients (original feature scale) and intercept of the survival SVM."""
    return _survival_job(spark, data_dir).weights


# --- missing ages and fares -------------------------------------------------------------------

def fill_ages_and_fares(spark: SparkSession, passengers: DataFrame, out_dir: str, keep: tuple[str, ...] = ()
                        ) -> DataFrame:
    """One row per passenger with missing ages and fares replaced by medians of comparable passengers.

    A missing age becomes the median age of the passengers with the same title (such as ``mrs``) in
    the same class, or else of the class; a missing fare becomes the median fare of the class.  Only
    values that the manifest gives enter a median.  ``age_filled`` and ``fare_filled`` mark what was replaced.
    Columns named in ``keep`` follow as stored.
    """
    known = lambda name: F.when(~F.isnan(name), F.col(name)).alias(name)
    title = F.trim(F.regexp_extract("name", r"^[^,]*,([^.]*)\.", 1))
    one = written(one_per_passenger(passengers, ["survived", "pclass", "sex", "name", "age", "fare", *keep]).select(
        "passenger_id", "survived", "pclass", clean_label("sex").alias("sex"),
        F.when(title != "", F.lower(title)).alias("title"), known("age"), known("fare"), *keep),
        f"{out_dir}/passengers")

    no_title = F.lit(None).cast("string")
    entry = lambda column, title: F.struct(
        F.struct(F.lit(column).alias("column"), F.col("pclass"), title.alias("title")).alias("group"),
        F.col(column).alias("value"))
    values = one.select(F.inline(F.array(entry("age", no_title), entry("fare", no_title)))).union(
        one.where("title is not null").select(F.inline(F.array(entry("age", F.col("title"))))))
    medians = written(grouped_medians(values, "group", "value", out_dir).select("group.*", "median"),
                      f"{out_dir}/medians")
    of_title = medians.where("title is not null").select("pclass", "title", F.col("median").alias("title_age"))
    of_class = medians.where("title is null").groupBy("pclass").agg(
        *[F.max(F.when(F.col("column") == name, F.col("median"))).alias(f"class_{name}") for name in ("age", "fare")])

    found = spread_lookup(spread_lookup(one, of_title, ["pclass", "title"], "passenger_id"),
                          of_class, ["pclass"], "passenger_id")
    age = F.coalesce("age", "title_age", "class_age")
    fare = F.coalesce("fare", "class_fare")
    return found.select(
        "passenger_id", "survived", "pclass", "sex", "title", age.alias("age"), fare.alias("fare"),
        (F.col("age").isNull() & age.isNotNull()).alias("age_filled"),
        (F.col("fare").isNull() & fare.isNotNull()).alias("fare_filled"), *keep)


def passenger_filled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest with missing ages and fares filled from comparable passengers."""
    return fill_ages_and_fares(spark, read_table(spark, data_dir, "passengers"),
                               run_dir(spark, "passenger_filled_table"))


# --- odds of survival -------------------------------------------------------------------------

ODDS_TERMS = ["class_2", "class_3", "female", "age", "fare", "family_size"]
ODDS_SCHEMA = ("term string, coefficient double, std_error double, odds_ratio double, odds_low double, "
               "odds_high double")


@dataclass
class SurvivalOdds:
    odds: DataFrame           # one row per term of the regression
    observations: DataFrame   # the passengers used, with the terms' values
    n_used: int
    n_left_out: int           # passengers whose sex, age or fare stays unknown


def run_survival_odds(spark: SparkSession, passengers: DataFrame, out_dir: str) -> SurvivalOdds:
    """Regress survival on class, sex, age, fare and family size, with 95% limits of each term's odds ratio.

    Missing ages and fares are filled first.  All estimates are null where no unique finite ones exist.
    """
    filled = written(fill_ages_and_fares(spark, passengers, f"{out_dir}/filled", keep=("sibsp", "parch")).select(
        "passenger_id", "survived", (F.col("pclass") == 2).cast("int").alias("class_2"),
        (F.col("pclass") == 3).cast("int").alias("class_3"), (F.col("sex") == "female").cast("int").alias("female"),
        "age", "fare", (F.col("sibsp") + F.col("parch")).alias("family_size")), f"{out_dir}/observations")
    used = filled.dropna()
    n_used, n_rows = used.count(), filled.count()
    LOG.info("survival odds: %d passengers used, %d left out", n_used, n_rows - n_used)

    terms, fitted = ["intercept", *ODDS_TERMS], fit_logistic(used, "survived", ODDS_TERMS)
    rows = [(term, *[None] * 5) for term in terms]
    if fitted is not None:
        errors = fitted[1].diagonal() ** 0.5
        rows = [(term, b, e, *[math.exp(min(x, 709.0)) for x in (b, b - 1.96 * e, b + 1.96 * e)])
                for term, b, e in zip(terms, fitted[0].tolist(), errors.tolist())]
    return SurvivalOdds(odds=spark.createDataFrame(rows, ODDS_SCHEMA), observations=used,
                        n_used=n_used, n_left_out=n_rows - n_used)


def passenger_survival_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """How class, sex, age, fare and family size each change the odds of survival."""
    return run_survival_odds(spark, read_table(spark, data_dir, "passengers"),
                             run_dir(spark, "passenger_survival_odds")).odds


# --- result SQL ----------------------------------------------------------------------------

_ONE_PER_PASSENGER_SQL = """one_passenger AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY passenger_id) AS rn FROM passengers)
  WHERE rn = 1)"""

DESCRIBE_PASSENGERS_SQL = f"WITH {_ONE_PER_PASSENGER_SQL} " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean,
       stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max
FROM one_passenger""" for c in NUMERIC_COLUMNS)

PASSENGER_SEX_INDEX_SQL = f"""WITH {_ONE_PER_PASSENGER_SQL},
counts AS (SELECT lower(trim(sex)) AS sex, count(*) AS n FROM one_passenger
           WHERE sex IS NOT NULL GROUP BY 1)
SELECT sex, n, CAST(row_number() OVER (ORDER BY n DESC, sex) - 1 AS DOUBLE) AS sex_index
FROM counts"""

PASSENGER_FEATURE_TABLE_SQL = f"""WITH {_ONE_PER_PASSENGER_SQL},
counts AS (SELECT lower(trim(sex)) AS sex, count(*) AS n FROM one_passenger
           WHERE sex IS NOT NULL GROUP BY 1),
dictionary AS (SELECT sex, CAST(row_number() OVER (ORDER BY n DESC, sex) - 1 AS DOUBLE)
               AS sex_index FROM counts)
SELECT p.passenger_id, p.survived, p.pclass, p.age, p.fare, d.sex_index,
       [CAST(p.pclass AS DOUBLE), p.age, p.fare, d.sex_index] AS features
FROM one_passenger p JOIN dictionary d ON lower(trim(p.sex)) = d.sex
WHERE p.age IS NOT NULL AND p.fare IS NOT NULL"""

PASSENGER_FILLED_TABLE_SQL = f"""WITH {_ONE_PER_PASSENGER_SQL},
known AS (
  SELECT passenger_id, survived, pclass, lower(trim(sex)) AS sex,
         nullif(lower(trim(regexp_extract(name, '^[^,]*,([^.]*)\\.', 1))), '') AS title,
         CASE WHEN NOT isnan(age) THEN age END AS age, CASE WHEN NOT isnan(fare) THEN fare END AS fare
  FROM one_passenger),
of_title AS (SELECT title, pclass, median(age) AS age FROM known WHERE title IS NOT NULL GROUP BY ALL),
of_class AS (SELECT pclass, median(age) AS age, median(fare) AS fare FROM known GROUP BY ALL)
SELECT k.passenger_id, k.survived, k.pclass, k.sex, k.title,
       coalesce(k.age, t.age, c.age) AS age, coalesce(k.fare, c.fare) AS fare,
       k.age IS NULL AND coalesce(t.age, c.age) IS NOT NULL AS age_filled,
       k.fare IS NULL AND c.fare IS NOT NULL AS fare_filled
FROM known k LEFT JOIN of_title t USING (title, pclass) LEFT JOIN of_class c ON c.pclass = k.pclass"""
