"""Specimen and passenger tables that need no model, against the SQL statement of the results."""

from __future__ import annotations

import pytest

from tablemill.plans import passengers, specimens
from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import RAW_TABLES, data_dir

CASES = [
    (specimens.describe_specimens, specimens.DESCRIBE_SPECIMENS_SQL),
    (specimens.keyed_split_of_specimens, specimens.KEYED_SPLIT_SQL),
    (specimens.specimen_feature_vectors, specimens.SPECIMEN_FEATURE_VECTORS_SQL),
    (specimens.species_label_index, specimens.SPECIES_LABEL_INDEX_SQL),
    (passengers.describe_passengers, passengers.DESCRIBE_PASSENGERS_SQL),
    (passengers.passenger_sex_index, passengers.PASSENGER_SEX_INDEX_SQL),
    (passengers.passenger_feature_table, passengers.PASSENGER_FEATURE_TABLE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, folder, query, sql):
    df = query(spark, data_dir(folder))
    cols, expected = duckdb_result(sql, data_dir(folder), RAW_TABLES)
    assert_same_rows(df.collect(), df.columns, expected, cols)


def test_random_split_is_complete_and_near_weights(spark, scratch_dir):
    from tablemill.sources.tables import read_table
    rows = read_table(spark, data_dir("sf0.01"), "specimens")
    split = specimens.run_random_split(spark, rows, scratch_dir)
    counts = dict(split.counts.collect())
    n = rows.count()
    assert counts["train"] + counts["test"] == n
    assert abs(counts["train"] - 0.7 * n) <= 4 * (0.21 * n) ** 0.5 + 1
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        again = specimens.run_random_split(spark, rows, scratch_dir + "/again")
        assert again.train.exceptAll(split.train).isEmpty() and dict(again.counts.collect()) == counts
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_site_quality_matches_sql(spark, folder):
    df = specimens.site_submission_quality(spark, data_dir(folder))
    cols, expected = duckdb_result(specimens.SITE_SUBMISSION_QUALITY_SQL, data_dir(folder),
                                   RAW_TABLES)
    assert_same_rows(df.collect(), df.columns, expected, cols)
