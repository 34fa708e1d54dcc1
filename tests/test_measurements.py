"""Measurement checks against the SQL statement of their results, their laws, and made-up specimens."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablemill.plans import measurements
from tablemill.plans.specimens import MEASUREMENTS
from tablemill.sources.tables import read_table
from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import data_dir

TABLES = ["specimens", "measurement_ranges"]
CASES = [(measurements.specimen_unit_errors, measurements.SPECIMEN_UNIT_ERRORS_SQL),
         (measurements.specimen_measurement_cleaning, measurements.SPECIMEN_MEASUREMENT_CLEANING_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, folder, query, sql):
    df = query(spark, data_dir(folder))
    cols, expected = duckdb_result(sql, data_dir(folder), TABLES)
    assert len(expected) > 0
    assert_same_rows(df.collect(), df.columns, expected, cols)


def test_cleaning_twice_changes_nothing_more(spark, scratch_dir):
    specimens, ranges = (read_table(spark, data_dir("odd"), name) for name in TABLES)
    first = measurements.run_measurement_cleaning(spark, specimens, ranges, f"{scratch_dir}/first")
    again = measurements.run_measurement_cleaning(
        spark, first.cleaned.withColumn("species", F.concat(F.lit(" "), F.upper("species"))), ranges.union(ranges),
        f"{scratch_dir}/again")
    assert first.converted.count() == first.cleaned.agg(F.sum("n_converted")).first()[0] > 0
    assert first.unexpected.count() == first.cleaned.agg(F.sum("n_unexpected")).first()[0]
    assert again.converted.isEmpty()
    columns = ["specimen_id", "species", *MEASUREMENTS, "n_unexpected"]
    assert first.cleaned.select(columns).exceptAll(again.cleaned.select(columns)).isEmpty()


def test_made_up_specimens(spark):
    # Two ranges for one measurement, a value between them, NaN, and species without ranges or unknown.
    ranges = spark.createDataFrame([("X ", "petal_width", 1.0, 2.0), ("x", "petal_width", 5.0, 6.0),
                                    ("y", "petal_width", 10.0, 11.0)], "species string, measurement string, low double, high double")
    rows = [(1, "x", 2.0), (2, " X", 3.0), (3, "x", 15.0), (4, "x", float("nan")), (5, "x", 50.0), (6, None, 10.5),
            (7, None, 110.0), (8, "z", 15.0), (9, "x", None), (10, "y", 15.0)]
    specimens = spark.createDataFrame(rows, "specimen_id long, species string, petal_width double").selectExpr(
        "*", "'s' AS site_code", "CAST(15 AS double) AS sepal_length", "CAST(null AS double) AS sepal_width",
        "CAST(null AS double) AS petal_length")
    judged = measurements.judge_measurements(specimens.union(specimens), ranges)
    found = {row.specimen_id: [each.finding for each in row.judged] for row in judged.collect()}
    assert all(each[:3] == [None] * 3 for each in found.values())
    assert [found[number][3] for number in range(1, 11)] == [
        "expected", "unexpected", "millimetres", "unexpected", "millimetres", "expected", "millimetres", None, None,
        "unexpected"]
    listed = {row.specimen_id: (row.measurement, row.value, row.value_cm) for row in measurements.unit_errors(judged).collect()}
    assert listed == {3: ("petal_width", 15.0, 1.5), 5: ("petal_width", 50.0, 5.0), 7: ("petal_width", 110.0, 11.0)}


def test_only_specimens_with_unit_errors_are_shuffled(spark):
    plan = measurements.specimen_unit_errors(spark, data_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter exists(" in plan[plan.index("Aggregate ["):plan.index("Join LeftOuter")]


def test_repeated_specimens_with_unit_errors(spark):
    # Copies are listed once; rows of one specimen that differ in the spelling of the species stay apart.
    ranges = spark.createDataFrame([("x", "petal_width", 1.0, 2.0)], "species string, measurement string, low double, high double")
    specimens = spark.createDataFrame(
        [(1, "x", 15.0), (1, "x", 15.0), (2, "x", 15.0), (2, " X", 15.0), (None, None, 15.0), (None, None, 15.0), (3, "x", 1.5)],
        "specimen_id long, species string, petal_width double").selectExpr(
        "*", "'s' AS site_code", "CAST(null AS double) AS sepal_length", "CAST(null AS double) AS sepal_width",
        "CAST(null AS double) AS petal_length")
    listed = measurements.unit_errors(measurements.judge_measurements(specimens, ranges, measurements.IN_MILLIMETRES))
    every = measurements.unit_errors(measurements.judge_measurements(specimens, ranges))
    assert sorted(row.specimen_id or 0 for row in listed.collect()) == [0, 1, 2, 2]
    assert sorted(map(str, listed.collect())) == sorted(map(str, every.collect()))


def test_a_large_range_table_is_joined_without_gathering_a_species(spark):
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = measurements.specimen_unit_errors(spark, data_dir("sf0.01"))
        cols, expected = duckdb_result(measurements.SPECIMEN_UNIT_ERRORS_SQL, data_dir("sf0.01"), TABLES)
        assert_same_rows(df.collect(), df.columns, expected, cols)
        assert "hashpartitioning(species_key" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
