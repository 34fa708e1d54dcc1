"""Operators on small hand-made rows, including nulls, NaN and edge values."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

from tablemill.functions.columns import keyed_bucket, pearson_corr
from tablemill.operators.evaluation import holdout_summary
from tablemill.operators.features import label_decoder, label_indexer
from tablemill.operators.relational import (
    drop_columns,
    ratio_column,
    rename_columns,
    sort_rows,
    threshold_filter,
)


def test_threshold_filter_nulls_equality_and_nan(spark):
    # Made-up prices around the thresholds.
    df = spark.createDataFrame([(600.0,), (599.99,), (None,), (float("nan"),), (500.0,),
                                (500.01,)], "x double")
    below = sorted(r.x for r in threshold_filter(df, "x", "<", 600).collect())
    assert below == [500.0, 500.01, 599.99]
    above = [r.x for r in threshold_filter(df, "x", ">", 500).collect()]
    assert sorted(v for v in above if not math.isnan(v)) == [500.01, 599.99, 600.0]
    assert sum(math.isnan(v) for v in above) == 1


def test_ratio_is_null_for_zero_or_null(spark):
    df = spark.createDataFrame([(6.0, 3), (1.0, 0), (None, 5), (2.0, None)], "h double, v long")
    got = [r.hv for r in ratio_column(df, "h", "v", "hv").collect()]
    assert got == [2.0, None, None, None]


def test_pearson_edges(spark):
    const = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    assert const.agg(pearson_corr("x", "y")).first()[0] is None
    single = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert single.agg(pearson_corr("x", "y")).first()[0] is None
    line = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (None, 1.0)],
                                 "x double, y double")
    assert math.isclose(line.agg(pearson_corr("x", "y")).first()[0], 1.0)
    anti = spark.createDataFrame([(1.0, 3.0), (2.0, 2.0), (3.0, 1.0)], "x double, y double")
    assert math.isclose(anti.agg(pearson_corr("y", "x")).first()[0], -1.0)


def test_rename_drop_sort(spark):
    df = spark.createDataFrame([(2, "b"), (1, "a"), (None, "c")], "k int, v string")
    assert rename_columns(df, ["x", "y"]).columns == ["x", "y"]
    assert drop_columns(df, ["v", "not_there"]).columns == ["k"]
    assert [r.k for r in sort_rows(df, ["k"]).collect()] == [None, 1, 2]
    assert [r.k for r in sort_rows(df, ["k"], limit=2).collect()] == [None, 1]


def test_holdout_summary_on_empty_and_small_sets(spark):
    empty = spark.createDataFrame([], "label double, prediction double")
    r = holdout_summary(empty, 5).first()
    assert (r.n_train, r.n_test, r.n_wrong) == (5, 0, 0)
    assert r.accuracy is None and r.test_error is None and r.majority_share is None
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0), (0.0, 0.0), (1.0, 1.0)],
                               "label double, prediction double")
    r = holdout_summary(df, 10).first()
    assert (r.n_test, r.n_wrong, r.accuracy, r.majority_share) == (4, 1, 0.75, 0.75)


def test_label_decoder_inverts_indexer(spark):
    df = spark.createDataFrame([("z",), ("z",), ("c",), ("b",)], "s string")
    model = label_indexer("s", "i").fit(df)
    assert list(model.labels) == ["z", "b", "c"]
    back = label_decoder("i", "s2", model.labels).transform(model.transform(df))
    assert all(r.s == r.s2 for r in back.collect())


def test_keyed_bucket_matches_md5(spark):
    keys = [0, 1, 42, 500000000001, 9_000_000_000_000]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k: r.b for r in df.select("k", keyed_bucket("k").alias("b")).collect()}
    for k in keys:
        digest = hashlib.md5(f"1234:{k}".encode()).hexdigest()
        assert got[k] == int(digest[:8], 16) % 100


def test_correlation_with_a_nan_value_is_nan(spark):
    from tablemill.functions.columns import pearson_corr
    rows = spark.createDataFrame([(1.0, 2.0), (2.0, float("nan")), (3.0, 1.0)], "x double, y double")
    assert math.isnan(rows.agg(pearson_corr("x", "y")).first()[0])


def test_long_vector_lines_parse(spark):
    from tablemill.sources.libsvm_lines import classify_vector_lines
    line = "1 " + " ".join(f"{k}:2" for k in range(1, 50_001))
    lines = spark.createDataFrame([("binary-000-0000.libsvm", 1, line), ("binary-000-0000.libsvm", 2, line + " 7")],
                                  "file_name string, line_no long, line string")
    assert [r.kind for r in classify_vector_lines(lines).orderBy("line_no").collect()] == ["example", "quarantined"]
