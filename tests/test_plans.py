"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from tablemill.operators.current import current_bars
from tablemill.operators.relational import threshold_filter
from tablemill.plans import prices, specimens
from tablemill.sources.tables import read_table
from tests.conftest import data_dir

SF = data_dir("sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_bars_combine_before_the_shuffle(spark):
    plan = _plan(current_bars(read_table(spark, SF, "daily_quotes")))
    assert "partial_max" in plan
    assert plan.index("Exchange") < plan.rindex("partial_max")


def test_threshold_filter_reaches_the_scan(spark):
    quotes = read_table(spark, SF, "daily_quotes").select("symbol", "trade_date", "close")
    plan = _plan(threshold_filter(quotes, "close", "<", 600))
    assert "PushedFilters: [IsNotNull(close), LessThan(close,600.0)]" in plan
    assert "ReadSchema: struct<symbol:string,trade_date:date,close:double>" in plan


def test_summary_reads_only_its_columns(spark):
    plan = _plan(prices.quote_describe(spark, SF))
    assert ("ReadSchema: struct<open:double,high:double,low:double,close:double,"
            "adj_close:double,volume:bigint>") in plan


def test_limits_plan_as_top_k(spark):
    assert "TakeOrderedAndProject" in _plan(prices.monthly_mean_close_first20(spark, SF))
    assert "TakeOrderedAndProject" in _plan(prices.quote_preview(spark, SF))


def test_copies_are_deduplicated_by_hash_aggregate(spark):
    plan = _plan(specimens.specimen_feature_vectors(spark, SF))
    assert "SortAggregate" not in plan and "HashAggregate" in plan
