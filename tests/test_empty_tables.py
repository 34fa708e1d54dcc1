"""Queries that need no fitted model return what their SQL returns when every table is empty."""

from __future__ import annotations

import pytest

from tablemill.plans import  specimens, vectors
from tablemill.sources.tables import RAW_TABLES

RANGES = "species string, measurement string, low double, high double"


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, schema in {**RAW_TABLES, "measurement_ranges": RANGES}.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_random_split_has_both_parts(spark, empty_dir):
    assert dict(specimens.random_split_of_specimens(spark, empty_dir).collect()) == {"train": 0, "test": 0}
