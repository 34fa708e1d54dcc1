"""CSV and LIBSVM file readers: round trips and hand-made edge files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tablemill.operators.current import current_bars
from tablemill.sources.files import read_csv, read_libsvm, write_libsvm
from tablemill.sources.tables import read_table
from tests.conftest import data_dir


def test_csv_round_trip_keeps_values_and_types(spark, scratch_dir):
    bars = current_bars(read_table(spark, data_dir("sf0.01"), "daily_quotes")) \
        .drop("loaded_at").orderBy("symbol", "trade_date")
    path = os.path.join(scratch_dir, "bars_csv")
    bars.write.option("header", "true").csv(path)
    back = read_csv(spark, path)
    types = dict(back.dtypes)
    assert types["trade_date"] == "date" and types["close"] == "double"
    assert types["volume"] in ("int", "bigint")
    left = bars.select(*[F.col(c) for c in back.columns]).collect()
    right = back.withColumn("volume", F.col("volume").cast("bigint")).collect()
    assert sorted(map(tuple, left), key=repr) == sorted(map(tuple, right), key=repr)


def test_csv_with_dates_and_empty_fields(spark, scratch_dir):
    path = os.path.join(scratch_dir, "edge.csv")
    # A made-up CSV with ISO dates and empty fields.
    with open(path, "w") as fh:
        fh.write("Date,Open,Close\n2016-01-04,1.5,\n2016-01-05,,2.25\n")
    rows = read_csv(spark, path).orderBy("Date").collect()
    assert rows[0].Date == dt.date(2016, 1, 4) and rows[0].Close is None
    assert rows[1].Open is None and rows[1].Close == 2.25


def test_libsvm_round_trip(spark, scratch_dir):
    # Two made-up examples.
    rows = [(1.0, Vectors.sparse(6, [0, 5], [2.0, 7.5])), (0.0, Vectors.sparse(6, [2], [1.0]))]
    df = spark.createDataFrame(rows, ["label", "features"])
    path = os.path.join(scratch_dir, "vectors")
    write_libsvm(df, path)
    back = read_libsvm(spark, path, num_features=6).orderBy(F.desc("label")).collect()
    assert [(r.label, r.features) for r in back] == rows


def test_libsvm_edge_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "edge.libsvm")
    # A made-up LIBSVM file: comment, blank line, trailing space, no final newline.
    with open(path, "w") as fh:
        fh.write("# comment\n\n1 2:3 4:5 \n0 1:1")
    back = read_libsvm(spark, path).orderBy("label").collect()
    assert back[0].features.size == 4
    assert back[1].features == Vectors.sparse(4, [1, 3], [3.0, 5.0])


def test_libsvm_index_zero_is_an_error(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad.libsvm")
    with open(path, "w") as fh:
        fh.write("1 0:3 2:1\n")
    with pytest.raises(Exception):
        read_libsvm(spark, path).collect()
