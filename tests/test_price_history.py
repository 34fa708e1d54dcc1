"""Risk and revision reports against the SQL statement of their results, and on small made-up price series."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablemill.plans import price_history
from tablemill.sources.tables import DAILY_QUOTES_SCHEMA, read_table
from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import RAW_TABLES, data_dir

CASES = [(price_history.symbol_risk_report, price_history.SYMBOL_RISK_REPORT_SQL),
         (price_history.monthly_close_revisions, price_history.MONTHLY_CLOSE_REVISIONS_SQL),
         (price_history.monthly_price_bars, price_history.MONTHLY_PRICE_BARS_SQL),
         (price_history.momentum_backtest, price_history.MOMENTUM_BACKTEST_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, folder, query, sql):
    df = query(spark, data_dir(folder))
    cols, expected = duckdb_result(sql, data_dir(folder), RAW_TABLES)
    assert_same_rows(df.collect(), df.columns, expected, cols)


def quotes(spark, rows):
    """Deliveries ``(symbol, date, price, loaded_at)`` whose close and adjusted close are ``price``."""
    return spark.createDataFrame(
        [(symbol, dt.date.fromisoformat(day), 1.0, 1.0, 1.0, price, price, 1, dt.datetime.fromisoformat(loaded))
         for symbol, day, price, loaded in rows], DAILY_QUOTES_SCHEMA)


def test_risk_of_made_up_prices(spark, scratch_dir):
    at = "2015-01-09 00:00"
    rows = [("A", "2015-01-01", 100.0, at), ("A", "2015-01-02", 120.0, at), ("A", "2015-01-05", 60.0, at),
            ("A", "2015-01-06", None, at), ("A", "2015-01-07", float("nan"), at), ("A", "2015-01-08", 0.0, at),
            ("a ", "2015-01-09", 90.0, at), ("B", "2015-01-01", 5.0, at), ("C", "2015-01-01", None, at)]
    report = price_history.run_risk_report(spark, quotes(spark, rows), scratch_dir)
    risk = {row.symbol: row for row in report.summary.collect()}
    assert set(risk) == {"A", "B"}
    a, b = risk["A"], risk["B"]
    assert (a.n_bars, a.last_date) == (4, dt.date(2015, 1, 9))
    assert (a.total_return, a.worst_return, a.max_drawdown) == pytest.approx((-0.1, -0.5, 0.5))
    assert (b.total_return, b.volatility, b.worst_return, b.max_drawdown) == (0, None, None, 0)
    assert report.returns.count() == 5


def test_risk_does_not_depend_on_the_currency(spark, scratch_dir):
    rows = read_table(spark, data_dir("sf0.01"), "daily_quotes")
    scaled = rows.withColumn("adj_close", F.col("adj_close") * 8)
    results = [price_history.run_risk_report(spark, each, f"{scratch_dir}/{place}").summary
               for place, each in enumerate((rows, scaled))]
    assert_same_rows(results[0].collect(), results[0].columns, results[1].collect(), results[1].columns)


def test_only_deliveries_before_the_cut_are_reported(spark):
    rows = [("A", "2015-01-05", 10.0, "2015-01-06 00:00"), ("A", "2015-01-05", 12.0, "2015-02-03 00:00"),
            ("A", "2015-01-06", 20.0, "2015-02-02 23:59:59"), ("A", "2015-01-07", 30.0, "2015-03-01 00:00"),
            ("A", "2015-01-08", None, "2015-01-09 00:00"), ("A", "2015-01-08", None, "2015-02-09 00:00"),
            ("A", "2015-12-31", 1.0, "2016-01-02 00:00"), ("B", "2015-12-31", 1.0, "2016-01-03 00:00")]
    got = {(row.symbol, row.month): tuple(row)[3:] for row in price_history.close_revisions(quotes(spark, rows)).collect()}
    assert got == {("A", 1): (3, 4, 15.0, 62 / 3, 1, 1), ("A", 12): (1, 1, 1.0, 1.0, 0, 0),
                   ("B", 12): (0, 1, None, 1.0, 1, 0)}


def test_monthly_bars_of_made_up_prices(spark):
    at = dt.datetime(2015, 3, 1)
    day = lambda number: dt.date(2015, 1, number)
    rows = [("A", day(2), None, 8.0, 12.0, 10.0, 5.0, None, at),      # no open, high and low swapped
            ("A", day(5), 10.0, 14.0, float("nan"), 12.0, 6.0, 7, at),
            ("A", day(6), 99.0, 99.0, 99.0, 0.0, 9.0, 100, at),       # no valid close
            ("B", day(2), -1.0, None, None, 3.0, 3.0, None, at)]
    bars = {row.symbol: tuple(row)[3:] for row in price_history.monthly_bars(
        spark.createDataFrame(rows, DAILY_QUOTES_SCHEMA)).collect()}
    assert bars == {"A": (2, 5.0, 7.0, 4.0, 6.0, 7), "B": (1, None, 3.0, 3.0, 3.0, None)}


def test_later_prices_never_alter_the_winners(spark, scratch_dir):
    """Eleven made-up symbols over 14 months: two win each month, and one of them is not traded at the end."""
    at = "2020-01-01 00:00"
    months = [f"{2015 + k // 12}-{k % 12 + 1:02d}-15" for k in range(14)]
    rows = [(f"S{s:02d}", day, 100.0 + s * k, at) for s in range(11) for k, day in enumerate(months)
            if not (s == 10 and k == 13)]
    first = price_history.run_momentum_backtest(spark, quotes(spark, rows), f"{scratch_dir}/first")
    (month,) = first.months.collect()
    assert (month.year, month.month, month.n_eligible, month.n_winners) == (2016, 2, 11, 2)
    assert month.winners_return == pytest.approx((0 + (100 + 9 * 13) / (100 + 9 * 12) - 1) / 2)
    assert month.winners_value == pytest.approx(1 + month.winners_return)
    changed = [(s, day, price * 50 if day == months[13] and s == "S00" else price, at) for s, day, price, at in rows]
    second = price_history.run_momentum_backtest(spark, quotes(spark, changed), f"{scratch_dir}/second")
    names = lambda result: {(row.month, row.symbol) for row in result.winners.collect()}
    assert names(first) == names(second) == {(2, "S09"), (2, "S10")}
