"""Analyses that follow each symbol's bars through time: returns and risk, revised monthly means,
monthly bars and a test of buying past winners.

The newest delivery of each bar is chosen first (see :mod:`tablemill.operators.current`).  What is left
of a symbol is at most one row a day, so a window over one symbol stays small even where a symbol
holds most of the delivered rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemill.operators.current import QUOTE_KEY, QUOTE_VALUES, current_bars, normalize_quotes
from tablemill.plans.prices import CURRENT_BARS_SQL
from tablemill.session import run_dir
from tablemill.sources.tables import read_table, written

TRADING_DAYS = 252


def valid_price(price: str) -> Column:
    """Whether a price is a finite number above 0."""
    return F.coalesce((F.col(price) > 0) & (F.col(price) < float("inf")), F.lit(False))


# --- return and risk ---------------------------------------------------------------------

@dataclass
class RiskReport:
    summary: DataFrame   # one row per symbol
    returns: DataFrame   # symbol, trade_date, adj_close, daily_return, drawdown


def daily_returns(bars: DataFrame) -> DataFrame:
    """Each bar's return since the symbol's bar before it, and its distance below the highest price so far."""
    days = Window.partitionBy("symbol").orderBy("trade_date")
    return bars.where(valid_price("adj_close")).select(
        "symbol", "trade_date", "adj_close",
        (F.col("adj_close") / F.lag("adj_close").over(days) - 1).alias("daily_return"),
        (1 - F.col("adj_close") / F.max("adj_close").over(days)).alias("drawdown"))


def run_risk_report(spark: SparkSession, quotes: DataFrame, out_dir: str) -> RiskReport:
    """Write the daily returns of all symbols and summarise them."""
    returns = written(daily_returns(current_bars(quotes)), f"{out_dir}/daily_returns")
    summary = returns.groupBy("symbol").agg(
        F.count("*").alias("n_bars"),
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        (F.max_by("adj_close", "trade_date") / F.min_by("adj_close", "trade_date") - 1).alias("total_return"),
        (F.stddev_samp("daily_return") * F.sqrt(F.lit(TRADING_DAYS))).alias("volatility"),
        F.min("daily_return").alias("worst_return"),
        F.max("drawdown").alias("max_drawdown"))
    return RiskReport(summary=summary, returns=returns)


def symbol_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, yearly volatility and largest drawdown of each symbol's adjusted price."""
    quotes = read_table(spark, data_dir, "daily_quotes")
    return run_risk_report(spark, quotes, run_dir(spark, "symbol_risk_report")).summary


# --- revised monthly means ---------------------------------------------------------------

def close_revisions(quotes: DataFrame, cut_day: int = 3) -> DataFrame:
    """Each symbol's monthly mean close as it was known early next month, and as it is known now.

    A month is reported from what was delivered before ``cut_day`` of the next month, 00:00 UTC.
    One aggregation finds the newest delivery of each bar both before the cut and overall.
    """
    next_month = F.trunc(F.add_months("trade_date", 1), "month")
    cut = (F.unix_date(next_month) + cut_day - 1).cast("long") * 86_400_000_000
    delivery = F.struct("loaded_at", *QUOTE_VALUES)
    bars = normalize_quotes(quotes).groupBy(*QUOTE_KEY).agg(
        F.max(delivery).alias("final"),
        F.max(F.when(F.unix_micros("loaded_at") < cut, delivery)).alias("reported"))
    reported = F.col("reported").isNotNull()
    changed = reported & ~F.col("reported.close").eqNullSafe(F.col("final.close"))
    return bars.groupBy("symbol", F.year("trade_date").alias("year"), F.month("trade_date").alias("month")).agg(
        F.count_if(reported).alias("n_bars_reported"), F.count("*").alias("n_bars_final"),
        F.avg("reported.close").alias("mean_close_reported"), F.avg("final.close").alias("mean_close_final"),
        F.count_if(~reported).alias("n_added"), F.count_if(changed).alias("n_changed"))


def monthly_close_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean closes as first reported and as they stand, with the bars added and changed since."""
    return close_revisions(read_table(spark, data_dir, "daily_quotes"))


# --- monthly bars ------------------------------------------------------------------------

def monthly_bars(quotes: DataFrame) -> DataFrame:
    """Open, high, low, close and volume of each symbol and month, adjusted for splits and dividends.

    Stored prices are scaled by the bar's own ratio of adjusted to stored close.  The extremes are taken over
    all four prices of each bar, so that a bar with high and low swapped does no harm.
    """
    def adjusted(price: str) -> Column:
        return F.when(valid_price(price), F.col(price) * (F.col("adj_close") / F.col("close")))

    names = ["open", "high", "low"]
    bars = current_bars(quotes).where(valid_price("close") & valid_price("adj_close")).select(
        "symbol", "trade_date", "adj_close", "volume", *[adjusted(name).alias(name) for name in names])
    prices = [*names, "adj_close"]
    return bars.groupBy("symbol", F.year("trade_date").alias("year"), F.month("trade_date").alias("month")).agg(
        F.count("*").alias("n_bars"),
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("trade_date"))).alias("open"),
        F.max(F.greatest(*prices)).alias("high"), F.min(F.least(*prices)).alias("low"),
        F.max_by("adj_close", "trade_date").alias("close"), F.sum("volume").alias("volume"))


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly adjusted bars of each symbol, for charts and long-term comparison."""
    return monthly_bars(read_table(spark, data_dir, "daily_quotes"))


# --- buying past winners -----------------------------------------------------------------

@dataclass
class MomentumBacktest:
    months: DataFrame    # one row per month with an eligible symbol
    winners: DataFrame   # year, month, symbol, past_return, gain


def run_momentum_backtest(spark: SparkSession, quotes: DataFrame, out_dir: str) -> MomentumBacktest:
    """Each month, hold the tenth of the symbols that rose most over the past year, and compare with holding all.

    A symbol's past return reaches from thirteen months to one month before; its gain is that of the month
    itself.  Months are counted through from year 0.  Daily bars are reduced to one price a month before any
    window: one window follows a symbol's months, the other ranks the symbols of a month.
    """
    number = (F.year("trade_date") * 12 + F.month("trade_date") - 1).alias("number")
    prices = written(current_bars(quotes).where(valid_price("adj_close")).groupBy("symbol", number).agg(
        F.max_by("adj_close", "trade_date").alias("price")), f"{out_dir}/monthly_prices")
    last = prices.agg(F.max("number")).first()[0]

    months = Window.partitionBy("symbol").orderBy("number")
    at = lambda distance: F.first("price").over(months.rangeBetween(distance, distance))
    eligible = prices.select(
        "symbol", (F.col("number") + 1).alias("number"), (F.col("price") / at(-12) - 1).alias("past_return"),
        F.coalesce(at(1) / F.col("price") - 1, F.lit(0.0)).alias("gain")
    ).where(F.col("past_return").isNotNull() & (F.col("number") <= F.lit(last)))
    symbols = Window.partitionBy("number")
    place = F.row_number().over(symbols.orderBy(F.desc("past_return"), "symbol"))
    ranked = written(eligible.withColumn("winner", place <= F.ceil(F.count("*").over(symbols) / 10)),
                     f"{out_dir}/eligible")

    calendar = [F.floor(F.col("number") / 12).cast("int").alias("year"), (F.col("number") % 12 + 1).alias("month")]
    winners = written(ranked.where("winner").select(*calendar, "symbol", "past_return", "gain"), f"{out_dir}/winners")
    returns = ranked.groupBy("number").agg(
        F.count("*").alias("n_eligible"), F.count_if("winner").alias("n_winners"),
        F.avg(F.when(F.col("winner"), F.col("gain"))).alias("winners_return"), F.avg("gain").alias("all_return"))
    # One row a month is left, so the running products fit one task.
    so_far = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    return MomentumBacktest(winners=winners, months=returns.select(
        *calendar, "n_eligible", "n_winners", "winners_return", "all_return",
        *[F.product(F.col(f"{name}_return") + 1).over(so_far).alias(f"{name}_value") for name in ("winners", "all")]))


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and running results of buying the past year's best symbols, beside those of holding all."""
    return run_momentum_backtest(spark, read_table(spark, data_dir, "daily_quotes"),
                                 run_dir(spark, "momentum_backtest")).months


# --- result SQL --------------------------------------------------------------------------

SYMBOL_RISK_REPORT_SQL = f"""WITH {CURRENT_BARS_SQL},
priced AS (SELECT * FROM current_bars WHERE adj_close > 0 AND isfinite(adj_close)),
moves AS (
  SELECT symbol, trade_date, adj_close,
         adj_close / lag(adj_close) OVER w - 1 AS daily_return,
         1 - adj_close / max(adj_close) OVER w AS drawdown
  FROM priced WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
SELECT symbol, count(*) AS n_bars, min(trade_date) AS first_date, max(trade_date) AS last_date,
       arg_max(adj_close, trade_date) / arg_min(adj_close, trade_date) - 1 AS total_return,
       stddev_samp(daily_return) * sqrt(252) AS volatility, min(daily_return) AS worst_return,
       max(drawdown) AS max_drawdown
FROM moves GROUP BY symbol"""

MONTHLY_CLOSE_REVISIONS_SQL = f"""WITH {CURRENT_BARS_SQL},
known AS (
  SELECT * FROM daily_quotes
  WHERE loaded_at < date_trunc('month', trade_date) + INTERVAL 1 MONTH + INTERVAL 2 DAY),
reported_bars AS ({CURRENT_BARS_SQL.split("AS (", 1)[1].rsplit(")", 1)[0].replace("daily_quotes", "known")})
SELECT f.symbol, CAST(year(f.trade_date) AS INTEGER) AS year, CAST(month(f.trade_date) AS INTEGER) AS month,
       count(r.symbol) AS n_bars_reported, count(*) AS n_bars_final,
       avg(r.close) AS mean_close_reported, avg(f.close) AS mean_close_final,
       count(*) - count(r.symbol) AS n_added,
       count(*) FILTER (WHERE r.symbol IS NOT NULL AND r.close IS DISTINCT FROM f.close) AS n_changed
FROM current_bars f LEFT JOIN reported_bars r USING (symbol, trade_date) GROUP BY ALL"""

MONTHLY_PRICE_BARS_SQL = f"""WITH {CURRENT_BARS_SQL},
adjusted AS (
  SELECT symbol, trade_date, adj_close, volume,
         CASE WHEN open > 0 AND isfinite(open) THEN open * (adj_close / close) END AS open,
         CASE WHEN high > 0 AND isfinite(high) THEN high * (adj_close / close) END AS high,
         CASE WHEN low > 0 AND isfinite(low) THEN low * (adj_close / close) END AS low
  FROM current_bars WHERE close > 0 AND isfinite(close) AND adj_close > 0 AND isfinite(adj_close))
SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, CAST(month(trade_date) AS INTEGER) AS month,
       count(*) AS n_bars, arg_min(open, trade_date) FILTER (WHERE open IS NOT NULL) AS open,
       max(greatest(open, high, low, adj_close)) AS high, min(least(open, high, low, adj_close)) AS low,
       arg_max(adj_close, trade_date) AS close, CAST(sum(volume) AS BIGINT) AS volume
FROM adjusted GROUP BY ALL"""

MOMENTUM_BACKTEST_SQL = f"""WITH {CURRENT_BARS_SQL},
monthly AS (
  SELECT symbol, year(trade_date) * 12 + month(trade_date) - 1 AS number, arg_max(adj_close, trade_date) AS price
  FROM current_bars WHERE adj_close > 0 AND isfinite(adj_close) GROUP BY ALL),
eligible AS (
  SELECT b.symbol, b.number + 1 AS number, b.price / y.price - 1 AS past_return,
         coalesce(m.price / b.price - 1, 0) AS gain
  FROM monthly b JOIN monthly y ON y.symbol = b.symbol AND y.number = b.number - 12
  LEFT JOIN monthly m ON m.symbol = b.symbol AND m.number = b.number + 1
  WHERE b.number < (SELECT max(number) FROM monthly)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY number ORDER BY past_return DESC, symbol)
            <= ceil(count(*) OVER (PARTITION BY number) / 10) AS winner FROM eligible),
returns AS (
  SELECT number, count(*) AS n_eligible, count(*) FILTER (WHERE winner) AS n_winners,
         avg(gain) FILTER (WHERE winner) AS winners_return, avg(gain) AS all_return FROM ranked GROUP BY number)
SELECT CAST(number // 12 AS INTEGER) AS year, CAST(number % 12 + 1 AS INTEGER) AS month, n_eligible, n_winners,
       winners_return, all_return, product(winners_return + 1) OVER w AS winners_value,
       product(all_return + 1) OVER w AS all_value
FROM returns WINDOW w AS (ORDER BY number)"""
