"""Exact grouped medians, and the manifest filled with them."""

from __future__ import annotations

import random
import statistics

import pytest

from tablemill.operators.medians import grouped_medians
from tablemill.plans import passengers
from tablemill.sources.tables import PASSENGERS_SCHEMA
from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import RAW_TABLES, data_dir


def test_medians_of_groups_spread_over_many_ranges(spark, scratch_dir):
    rng = random.Random(6)
    values = [("large", rng.random()) for _ in range(30_000)] + [("same", 7.0)] * 5000
    values += [(f"g{size}", float(rng.randrange(20))) for size in range(1, 60) for _ in range(size)]
    values += [("none", None), (None, 1.0), (None, 4.0), ("g1", None)]
    expected = {}
    for group, value in values:
        if value is not None:
            expected.setdefault(group, []).append(value)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")   # keeps all ranges apart
    try:
        medians = grouped_medians(spark.createDataFrame(values, "g string, v double"), "g", "v", scratch_dir)
        got = {row["g"]: row["median"] for row in medians.where("g is not null").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert got == pytest.approx({group: statistics.median(each) for group, each in expected.items() if group})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_filled_table_matches_sql(spark, folder):
    df = passengers.passenger_filled_table(spark, data_dir(folder))
    cols, expected = duckdb_result(passengers.PASSENGER_FILLED_TABLE_SQL, data_dir(folder), RAW_TABLES)
    assert_same_rows(df.collect(), df.columns, expected, cols)


def test_made_up_passengers(spark, scratch_dir):
    def person(number, name, age, fare, pclass=1):
        return (number, 0, pclass, name, " Male", age, 0, 0, "t", fare, None, None)

    rows = [person(1, "A, Mr. X", 20.0, 0.0), person(2, "B, Mr. Y", 40.0, 10.0), person(3, "C, Mr. Z", None, None),
            person(4, "D, Dr. Z", float("nan"), 4.0), person(5, "no title", None, float("nan")),
            person(6, "E, . Z", 90.0, None), person(7, "F, Mr. Z", None, None, 2)]
    filled = passengers.fill_ages_and_fares(spark, spark.createDataFrame(rows + rows[:3], PASSENGERS_SCHEMA), scratch_dir)
    got = {row.passenger_id: (row.title, row.age, row.fare, row.age_filled, row.fare_filled) for row in filled.collect()}
    assert filled.count() == 7
    assert got == {1: ("mr", 20.0, 0.0, False, False), 2: ("mr", 40.0, 10.0, False, False),
                   3: ("mr", 30.0, 4.0, True, True), 4: ("dr", 40.0, 4.0, True, False),
                   5: (None, 40.0, 4.0, True, True), 6: (None, 90.0, 4.0, False, True),
                   7: ("mr", None, None, False, False)}
