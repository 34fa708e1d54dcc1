"""Price-analysis queries against the SQL statement of their results, on clean and odd tables."""

from __future__ import annotations

import pytest

from tablemill.plans import prices
from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import RAW_TABLES, data_dir

CASES = [
    (prices.quote_mean_open_close, prices.QUOTE_MEAN_OPEN_CLOSE_SQL, False),
    (prices.quote_volume_extremes, prices.QUOTE_VOLUME_EXTREMES_SQL, False),
    (prices.quote_threshold_counts, prices.QUOTE_THRESHOLD_COUNTS_SQL, False),
    (prices.quote_high_volume_corr, prices.QUOTE_HIGH_VOLUME_CORR_SQL, False),
    (prices.quote_high_volume_corr_by_symbol, prices.QUOTE_HIGH_VOLUME_CORR_BY_SYMBOL_SQL, False),
    (prices.daily_max_high, prices.DAILY_MAX_HIGH_SQL, False),
    (prices.yearly_max_high_by_symbol, prices.YEARLY_MAX_HIGH_BY_SYMBOL_SQL, False),
    (prices.monthly_mean_close, prices.MONTHLY_MEAN_CLOSE_SQL, True),
    (prices.monthly_mean_close_first20, prices.MONTHLY_MEAN_CLOSE_FIRST20_SQL, True),
    (prices.monthly_mean_close_by_symbol, prices.MONTHLY_MEAN_CLOSE_BY_SYMBOL_SQL, True),
    (prices.hv_ratio, prices.HV_RATIO_SQL, False),
    (prices.close_below_600_rows, prices.CLOSE_BELOW_600_ROWS_SQL, False),
    (prices.high_above_500_rows, prices.HIGH_ABOVE_500_ROWS_SQL, False),
    (prices.quote_preview, prices.QUOTE_PREVIEW_SQL, True),
    (prices.quote_describe, prices.QUOTE_DESCRIBE_SQL, False),
    (prices.quote_quality_check, prices.QUOTE_QUALITY_CHECK_SQL, False),
    (prices.quote_latest_merge, prices.QUOTE_LATEST_MERGE_SQL, False),
    (prices.price_report, prices.PRICE_REPORT_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, folder, query, sql, ordered):
    df = query(spark, data_dir(folder))
    rows = df.collect()
    cols, expected = duckdb_result(sql, data_dir(folder), RAW_TABLES)
    assert_same_rows(rows, df.columns, expected, cols, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_raw_table_profile(spark, folder):
    df = prices.raw_table_profile(spark, data_dir(folder))
    cols, expected = duckdb_result(prices.RAW_TABLE_PROFILE_SQL, data_dir(folder), RAW_TABLES)
    assert_same_rows(df.collect(), df.columns, expected, cols)


def test_merge_is_idempotent_and_order_independent(spark, scratch_dir):
    from pyspark.sql import functions as F

    from tablemill.operators.merge import CURRENT_COLUMNS, CurrentBarsTable
    from tablemill.sources.tables import read_table

    quotes = read_table(spark, data_dir("odd"), "daily_quotes")
    late = quotes.where(F.col("loaded_at") >= "2014-01-01")
    early = quotes.where(F.col("loaded_at") < "2014-01-01")
    table = CurrentBarsTable(spark, scratch_dir + "/bars")
    table.merge(late)       # newer deliveries first
    table.merge(early)      # older ones must not replace them
    table.merge(late)       # and a repeat changes nothing
    got = table.current().select(*CURRENT_COLUMNS).collect()
    cols, expected = duckdb_result(prices.QUOTE_LATEST_MERGE_SQL, data_dir("odd"), RAW_TABLES)
    assert_same_rows(got, CURRENT_COLUMNS, expected, cols)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restatements_match_sql(spark, folder):
    df = prices.current_bar_restatements(spark, data_dir(folder))
    cols, expected = duckdb_result(prices.CURRENT_BAR_RESTATEMENTS_SQL, data_dir(folder), RAW_TABLES)
    assert len(expected) > 0
    assert_same_rows(df.collect(), df.columns, expected, cols)


def test_price_report_side_tables(spark, scratch_dir):
    from tablemill.sources.tables import read_table
    quotes = read_table(spark, data_dir("odd"), "daily_quotes")
    report = prices.run_price_report(spark, quotes, scratch_dir)
    profile = report.profile.drop("table_name").orderBy("position").collect()
    expected_profile = prices.raw_table_profile(spark, data_dir("odd"), ("daily_quotes",)) \
        .drop("table_name").orderBy("position").collect()
    assert profile == expected_profile
    cols, expected = duckdb_result(prices.QUOTE_DESCRIBE_SQL, data_dir("odd"), RAW_TABLES)
    assert_same_rows(report.summary.collect(), report.summary.columns, expected, cols)
    cols, expected = duckdb_result(prices.MONTHLY_MEAN_CLOSE_BY_SYMBOL_SQL, data_dir("odd"),
                                   RAW_TABLES)
    assert_same_rows(report.monthly.collect(), report.monthly.columns, expected, cols)
    cols, expected = duckdb_result(prices.DAILY_MAX_HIGH_SQL, data_dir("odd"), RAW_TABLES)
    assert_same_rows(report.daily_max.collect(), report.daily_max.columns, expected, cols)
    cols, expected = duckdb_result(prices.HV_RATIO_SQL, data_dir("odd"), RAW_TABLES)
    bars = report.bars.select("symbol", "trade_date", "high", "volume", "hv_ratio")
    assert_same_rows(bars.collect(), bars.columns, expected, cols)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_lag_matches_sql(spark, folder):
    df = prices.quote_delivery_lag(spark, data_dir(folder))
    cols, expected = duckdb_result(prices.QUOTE_DELIVERY_LAG_SQL, data_dir(folder), RAW_TABLES)
    assert_same_rows(df.collect(), df.columns, expected, cols)
