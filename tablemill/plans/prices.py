"""Daily price analysis over delivered quotes.

Every query works on *current bars*: ``daily_quotes`` with the symbol trimmed
and upper-cased, keeping per (symbol, trade_date) the newest delivery (see
:mod:`tablemill.operators.current`).  That deduplication is the one shuffle
these queries need; the statistics on top of it are map-side-combined
aggregations.

Each query is a function of ``(spark, data_dir)`` reading
``<data_dir>/daily_quotes.parquet``.  :func:`run_price_report` is the full
analysis job: it writes the current bars once (with the high/volume ratio)
and derives every statistic from that written table.

The ``*_SQL`` constants state the same results in plain SQL over a view named
``daily_quotes``; the tests run them in DuckDB as an independent check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.operators.current import (
    QUOTE_KEY,
    current_bars,
    current_bars_with_versions,
    distinct_deliveries,
    normalize_quotes,
)
from tablemill.operators.merge import CURRENT_COLUMNS, merge_quotes
from tablemill.operators.profile import describe_columns, profile_and_summary, schema_profile
from tablemill.operators.quality import PASSED, check_bars, rule_counts
from tablemill.operators.relational import preview_rows, ratio_column, threshold_filter
from tablemill.operators.stats import (
    column_extremes,
    conditional_count,
    correlation,
    grouped_max,
    headline_stats,
    monthly_mean,
)
from tablemill.session import run_dir
from tablemill.sources.tables import read_table, written

QUOTE_NUMERIC_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]


def load_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_bars(read_table(spark, data_dir, "daily_quotes"))


# --- single-statistic queries -------------------------------------------------

def quote_mean_open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table mean open and mean close over current bars."""
    bars = load_current_bars(spark, data_dir)
    return bars.agg(F.avg("open").alias("mean_open"), F.avg("close").alias("mean_close"))


def quote_volume_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest and smallest traded volume over current bars (halted days count)."""
    return column_extremes(load_current_bars(spark, data_dir), "volume")


def quote_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars, those closing below 600 and those with a high above 500."""
    counts = conditional_count(load_current_bars(spark, data_dir), {
        "n_close_below_600": F.col("close") < 600,
        "n_high_above_500": F.col("high") > 500,
    })
    return counts.select(
        F.col("n_rows").alias("n_bars"), "n_close_below_600", "n_high_above_500",
        F.try_divide(F.col("n_high_above_500").cast("double"), F.col("n_rows"))
        .alias("share_high_above_500"))


def quote_high_volume_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of daily high and volume over all current bars."""
    return correlation(load_current_bars(spark, data_dir), "high", "volume")


def quote_high_volume_corr_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of daily high and volume per symbol."""
    return correlation(load_current_bars(spark, data_dir), "high", "volume", by=["symbol"])


def daily_max_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest daily high across all symbols for each trade date."""
    return grouped_max(load_current_bars(spark, data_dir), ["trade_date"], "high")


def yearly_max_high_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest daily high per symbol and calendar year, with the bar count."""
    bars = load_current_bars(spark, data_dir)
    return grouped_max(bars, ["symbol", F.year("trade_date").alias("year")], "high",
                       count_alias="n_bars")


def monthly_mean_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean close per calendar year and month over all symbols, in order."""
    bars = load_current_bars(spark, data_dir)
    return monthly_mean(bars, "trade_date", "close").orderBy("Year", "Month")


def monthly_mean_close_first20(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` months of :func:`monthly_mean_close` (a top-k, no full sort)."""
    bars = load_current_bars(spark, data_dir)
    return monthly_mean(bars, "trade_date", "close").orderBy("Year", "Month").limit(n)


def monthly_mean_close_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean close and bar count per symbol, calendar year and month."""
    bars = load_current_bars(spark, data_dir)
    return (monthly_mean(bars, "trade_date", "close", by=["symbol"],
                         names=("year", "month", "mean_close"), count_alias="n_bars")
            .orderBy("symbol", "year", "month"))


def hv_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars with high / volume appended (null for a zero or null side)."""
    bars = load_current_bars(spark, data_dir).select("symbol", "trade_date", "high", "volume")
    return ratio_column(bars, "high", "volume", "hv_ratio")


def close_below_600_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars whose close is strictly below 600."""
    return threshold_filter(load_current_bars(spark, data_dir), "close", "<", 600)


def high_above_500_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars whose high is strictly above 500 (NaN included)."""
    return threshold_filter(load_current_bars(spark, data_dir), "high", ">", 500)


def quote_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` current bars by symbol and trade date."""
    return preview_rows(load_current_bars(spark, data_dir), n, ["symbol", "trade_date"])


def quote_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed summary of each numeric column over all delivered rows."""
    return describe_columns(read_table(spark, data_dir, "daily_quotes"), QUOTE_NUMERIC_COLUMNS)


# --- quality check ------------------------------------------------------------

@dataclass
class QuoteQualityOutputs:
    counts: DataFrame       # rule, n_rows
    clean: DataFrame        # passing rows
    quarantine: DataFrame   # failing rows with their rule


def run_quote_quality_check(spark: SparkSession, quotes: DataFrame, out_dir: str
                            ) -> QuoteQualityOutputs:
    """Tag every delivered row with the first bar rule it breaks and write the
    rows once, partitioned by rule: ``rule=passed`` is the clean table, the
    other partitions form the quarantine.  Counts are read from what was
    written."""
    tagged = written(check_bars(quotes).tagged, f"{out_dir}/checked_quotes", "rule")
    return QuoteQualityOutputs(
        counts=rule_counts(tagged),
        clean=tagged.where(F.col("rule") == PASSED).drop("rule"),
        quarantine=tagged.where(F.col("rule") != PASSED),
    )


def quote_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per bar rule (first rule broken) plus ``passed``; side tables written."""
    quotes = read_table(spark, data_dir, "daily_quotes")
    return run_quote_quality_check(spark, quotes, run_dir(spark, "quote_quality_check")).counts


# --- merge --------------------------------------------------------------------

def quote_latest_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all delivered quotes into a fresh current-bars table and return it."""
    quotes = read_table(spark, data_dir, "daily_quotes")
    return merge_quotes(spark, quotes, run_dir(spark, "quote_latest_merge")).select(*CURRENT_COLUMNS)


# --- restatement audit ----------------------------------------------------------

def restatements(quotes: DataFrame) -> DataFrame:
    """Bars whose newest delivery changed the close or the volume of the
    delivery before it.

    The previous delivery is the newest one loaded strictly before the current
    one.  Every step is an aggregation combined on the map side, or a join on
    the bar key (split by adaptive execution if a key is skewed); no key's
    deliveries are gathered into one task.
    """
    deliveries = distinct_deliveries(quotes)
    newest = current_bars_with_versions(deliveries)
    older = (deliveries.join(newest.select(*QUOTE_KEY, F.col("loaded_at").alias("_newest_at")),
                             QUOTE_KEY)
             .where(F.col("loaded_at") < F.col("_newest_at")).drop("_newest_at"))
    previous = current_bars(older).select(
        *QUOTE_KEY, *[F.col(c).alias(f"previous_{c}") for c in ("loaded_at", "close", "volume")])
    changed = ~F.col("close").eqNullSafe(F.col("previous_close")) | \
        ~F.col("volume").eqNullSafe(F.col("previous_volume"))
    delay = (F.unix_micros("loaded_at") - F.unix_micros("previous_loaded_at")) / F.lit(3.6e9)
    return newest.join(previous, QUOTE_KEY).where(changed).select(
        *QUOTE_KEY, "versions", "previous_loaded_at", "loaded_at",
        delay.alias("delay_hours"), "previous_close", "close", "previous_volume", "volume")


def delivery_lag(quotes: DataFrame, late_after_hours: float = 48.0) -> DataFrame:
    """Per symbol and calendar month: bars, mean and largest delay of each bar's
    first delivery after the start (UTC) of its trade date (hours), and bars first
    delivered more than ``late_after_hours`` late.

    Two hash aggregations, both combined on the map side: the first delivery
    per bar, then the monthly figures.
    """
    first = normalize_quotes(quotes).groupBy(*QUOTE_KEY).agg(
        F.min("loaded_at").alias("first_loaded_at"))
    # Midnight UTC of the trade date, independent of the session time zone.
    start = F.unix_date("trade_date").cast("long") * F.lit(86_400_000_000)
    delay = ((F.unix_micros("first_loaded_at") - start) / F.lit(3.6e9)).alias("delay_hours")
    return (first.select("symbol", F.year("trade_date").alias("year"),
                         F.month("trade_date").alias("month"), delay)
            .groupBy("symbol", "year", "month")
            .agg(F.count(F.lit(1)).alias("n_bars"),
                 F.avg("delay_hours").alias("mean_delay_hours"),
                 F.max("delay_hours").alias("max_delay_hours"),
                 F.count_if(F.col("delay_hours") > late_after_hours).alias("n_late")))


def quote_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly delivery delay of each symbol's bars."""
    return delivery_lag(read_table(spark, data_dir, "daily_quotes"))


def current_bar_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restated bars: newest delivery versus the one before it, with the delay."""
    return restatements(read_table(spark, data_dir, "daily_quotes"))


# --- raw table profile -------------------------------------------------------

def raw_table_profile(spark: SparkSession, data_dir: str,
                      tables: tuple[str, ...] = ("daily_quotes", "quote_lines", "vector_lines",
                                                 "passengers", "specimens")) -> DataFrame:
    """Every column of the raw tables with position, type, nullability and null count."""
    out = None
    for name in tables:
        prof = schema_profile(read_table(spark, data_dir, name), table_name=name)
        out = prof if out is None else out.unionByName(prof)
    return out


# --- the analysis job ----------------------------------------------------------

@dataclass
class PriceReport:
    """Outputs of :func:`run_price_report`; tables are read from where they were written."""

    headline: DataFrame      # one row per symbol
    profile: DataFrame       # column profile of the input
    summary: DataFrame       # typed summary of the numeric input columns
    bars: DataFrame          # current bars with hv_ratio (written)
    monthly: DataFrame       # mean close per symbol, year, month (written)
    daily_max: DataFrame     # highest high per trade date


def run_price_report(spark: SparkSession, quotes: DataFrame, out_dir: str) -> PriceReport:
    """Profile delivered quotes, write current bars with the HV ratio and the
    monthly mean close, and compute the headline statistics per symbol.

    The profile and the numeric summary come from one aggregation over the
    input.  The current bars are computed once (one shuffle) and written;
    every later statistic reads that table.  All side tables are written
    under ``out_dir``.
    """
    profile, summary = profile_and_summary(quotes, QUOTE_NUMERIC_COLUMNS, "daily_quotes")
    profile.write.mode("errorifexists").parquet(f"{out_dir}/input_profile")
    summary.write.mode("errorifexists").parquet(f"{out_dir}/input_summary")
    bars_path = f"{out_dir}/current_bars"
    ratio_column(current_bars(quotes), "high", "volume", "hv_ratio") \
        .write.mode("errorifexists").parquet(bars_path)
    bars = spark.read.parquet(bars_path)
    monthly_path = f"{out_dir}/monthly_mean_close"
    monthly_mean(bars, "trade_date", "close", by=["symbol"],
                 names=("year", "month", "mean_close"), count_alias="n_bars") \
        .write.mode("errorifexists").parquet(monthly_path)
    daily_path = f"{out_dir}/daily_max_high"
    grouped_max(bars, ["trade_date"], "high").write.mode("errorifexists").parquet(daily_path)
    return PriceReport(
        headline=headline_stats(bars, by=["symbol"]),
        profile=spark.read.parquet(f"{out_dir}/input_profile"),
        summary=spark.read.parquet(f"{out_dir}/input_summary"),
        bars=bars,
        monthly=spark.read.parquet(monthly_path),
        daily_max=spark.read.parquet(daily_path),
    )


def price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline statistics per symbol over current bars (side outputs written)."""
    quotes = read_table(spark, data_dir, "daily_quotes")
    return run_price_report(spark, quotes, run_dir(spark, "price_report")).headline


# --- result SQL ----------------------------------------------------------------

#: Current bars in SQL: newest delivery per cleaned key, ties broken by the
#: largest values (the same order as the struct maximum used in Spark).
CURRENT_BARS_SQL = """
current_bars AS (
  SELECT symbol, trade_date, open, high, low, close, adj_close, volume,
         CAST(loaded_at AS TIMESTAMP) AS loaded_at FROM (
    SELECT q.*, row_number() OVER (
      PARTITION BY symbol, trade_date
      ORDER BY loaded_at DESC, open DESC NULLS LAST, high DESC NULLS LAST,
               low DESC NULLS LAST, close DESC NULLS LAST,
               adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM (SELECT upper(trim(symbol)) AS symbol, trade_date, open, high, low, close,
                 adj_close, volume, loaded_at FROM daily_quotes) q)
  WHERE rn = 1)
"""

_CORR_SQL = """CASE WHEN regr_count(volume, high) >= 2 AND regr_sxx(volume, high) > 0
          AND regr_syy(volume, high) > 0
     THEN CASE WHEN isnan(regr_sxy(volume, high)) THEN 'NaN'::DOUBLE
          ELSE greatest(-1.0, least(1.0, regr_sxy(volume, high)
          / sqrt(regr_sxx(volume, high) * regr_syy(volume, high)))) END END"""

QUOTE_MEAN_OPEN_CLOSE_SQL = f"""WITH {CURRENT_BARS_SQL}
SELECT avg(open) AS mean_open, avg(close) AS mean_close FROM current_bars"""

QUOTE_VOLUME_EXTREMES_SQL = f"""WITH {CURRENT_BARS_SQL}
SELECT max(volume) AS max_volume, min(volume) AS min_volume FROM current_bars"""

QUOTE_THRESHOLD_COUNTS_SQL = f"""WITH {CURRENT_BARS_SQL}
SELECT count(*) AS n_bars,
       count(*) FILTER (WHERE close < 600) AS n_close_below_600,
       count(*) FILTER (WHERE high > 500) AS n_high_above_500,
       CASE WHEN count(*) > 0
            THEN (count(*) FILTER (WHERE high > 500))::DOUBLE / count(*) END
         AS share_high_above_500
FROM current_bars"""

QUOTE_HIGH_VOLUME_CORR_SQL = f"""WITH {CURRENT_BARS_SQL}
SELECT count(*) FILTER (WHERE high IS NOT NULL AND volume IS NOT NULL) AS n_pairs,
       {_CORR_SQL} AS corr_high_volume
FROM current_bars"""

QUOTE_HIGH_VOLUME_CORR_BY_SYMBOL_SQL = f"""WITH {CURRENT_BARS_SQL}
SELECT symbol,
       count(*) FILTER (WHERE high IS NOT NULL AND volume IS NOT NULL) AS n_pairs,
       {_CORR_SQL} AS corr_high_volume
FROM current_bars GROUP BY symbol"""

DAILY_MAX_HIGH_SQL = f"""WITH {CURRENT_BARS_SQL}
SELECT trade_date, max(high) AS max_high FROM current_bars GROUP BY trade_date"""

YEARLY_MAX_HIGH_BY_SYMBOL_SQL = f"""WITH {CURRENT_BARS_SQL}
SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, max(high) AS max_high,
       count(*) AS n_bars
FROM current_bars GROUP BY ALL"""

MONTHLY_MEAN_CLOSE_SQL = f"""WITH {CURRENT_BARS_SQL}
SELECT CAST(year(trade_date) AS INTEGER) AS "Year", CAST(month(trade_date) AS INTEGER) AS "Month",
       avg(close) AS "Mean"
FROM current_bars GROUP BY ALL ORDER BY 1, 2"""

MONTHLY_MEAN_CLOSE_FIRST20_SQL = MONTHLY_MEAN_CLOSE_SQL + "\nLIMIT 20"

MONTHLY_MEAN_CLOSE_BY_SYMBOL_SQL = f"""WITH {CURRENT_BARS_SQL}
SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year,
       CAST(month(trade_date) AS INTEGER) AS month,
       avg(close) AS mean_close, count(*) AS n_bars
FROM current_bars GROUP BY ALL ORDER BY 1, 2, 3"""

HV_RATIO_SQL = f"""WITH {CURRENT_BARS_SQL}
SELECT symbol, trade_date, high, volume,
       CASE WHEN volume <> 0 THEN high / volume END AS hv_ratio
FROM current_bars"""

CLOSE_BELOW_600_ROWS_SQL = f"""WITH {CURRENT_BARS_SQL}
SELECT * FROM current_bars WHERE close < 600"""

HIGH_ABOVE_500_ROWS_SQL = f"""WITH {CURRENT_BARS_SQL}
SELECT * FROM current_bars WHERE high > 500"""

QUOTE_PREVIEW_SQL = f"""WITH {CURRENT_BARS_SQL}
SELECT * FROM current_bars ORDER BY symbol, trade_date LIMIT 5"""

QUOTE_DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean,
       stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max
FROM daily_quotes""" for c in QUOTE_NUMERIC_COLUMNS)

QUOTE_QUALITY_CHECK_SQL = """
WITH tagged AS (
  SELECT CASE
    WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
      THEN 'missing_value'
    WHEN high < low THEN 'high_below_low'
    WHEN open < low OR open > high THEN 'open_outside_range'
    WHEN close < low OR close > high THEN 'close_outside_range'
    WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price'
    WHEN volume < 0 THEN 'negative_volume'
    ELSE 'passed' END AS rule
  FROM daily_quotes),
rules(rule) AS (VALUES ('missing_value'), ('high_below_low'), ('open_outside_range'),
  ('close_outside_range'), ('non_positive_price'), ('negative_volume'), ('passed'))
SELECT r.rule, count(t.rule) AS n_rows FROM rules r LEFT JOIN tagged t USING (rule)
GROUP BY r.rule"""

QUOTE_LATEST_MERGE_SQL = f"""WITH {CURRENT_BARS_SQL},
versions AS (
  SELECT symbol, trade_date, count(*) AS versions FROM (
    SELECT DISTINCT upper(trim(symbol)) AS symbol, trade_date, open, high, low, close,
           adj_close, volume, loaded_at FROM daily_quotes) d
  GROUP BY symbol, trade_date)
SELECT c.*, v.versions FROM current_bars c JOIN versions v USING (symbol, trade_date)"""

PRICE_REPORT_SQL = f"""WITH {CURRENT_BARS_SQL}
SELECT symbol, count(*) AS n_bars, avg(open) AS mean_open, avg(close) AS mean_close,
       max(volume) AS max_volume, min(volume) AS min_volume,
       count(*) FILTER (WHERE close < 600) AS n_close_below_600,
       count(*) FILTER (WHERE high > 500) AS n_high_above_500,
       {_CORR_SQL} AS corr_high_volume
FROM current_bars GROUP BY symbol"""


def _raw_profile_sql() -> str:
    from tablemill.sources.tables import RAW_TABLES
    parts = []
    for table, schema in RAW_TABLES.items():
        for pos, f in enumerate(schema.fields, start=1):
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, {pos} AS position, "
                f"'{f.dataType.simpleString()}' AS data_type, true AS nullable, "
                f"count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS null_count, "
                f"count(*) AS n_rows FROM {table}")
    return "\nUNION ALL ".join(parts)


#: Column profile of the five raw tables as stored (every column nullable).
RAW_TABLE_PROFILE_SQL = _raw_profile_sql()


#: Restated bars in SQL: the newest delivery per key against the newest one
#: loaded strictly before it (ties broken by the largest values, as in Spark).
CURRENT_BAR_RESTATEMENTS_SQL = """
WITH d AS (
  SELECT DISTINCT upper(trim(symbol)) AS symbol, trade_date, open, high, low, close,
         adj_close, volume, loaded_at FROM daily_quotes),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY symbol, trade_date
      ORDER BY loaded_at DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
               close DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY symbol, trade_date) AS versions,
    max(loaded_at) OVER (PARTITION BY symbol, trade_date) AS newest_at
  FROM d),
newest AS (SELECT * FROM ranked WHERE rn = 1),
previous AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, trade_date
        ORDER BY loaded_at DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                 close DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS prn
    FROM ranked WHERE loaded_at < newest_at)
  WHERE prn = 1)
SELECT n.symbol, n.trade_date, n.versions, CAST(p.loaded_at AS TIMESTAMP) AS previous_loaded_at,
       CAST(n.loaded_at AS TIMESTAMP) AS loaded_at,
       (epoch_us(n.loaded_at) - epoch_us(p.loaded_at)) / 3.6e9 AS delay_hours,
       p.close AS previous_close, n.close, p.volume AS previous_volume, n.volume
FROM newest n JOIN previous p USING (symbol, trade_date)
WHERE n.close IS DISTINCT FROM p.close OR n.volume IS DISTINCT FROM p.volume"""

#: First delivery delay per bar, summarised per symbol and month.
QUOTE_DELIVERY_LAG_SQL = """
WITH first AS (
  SELECT upper(trim(symbol)) AS symbol, trade_date, min(loaded_at) AS first_loaded_at
  FROM daily_quotes GROUP BY 1, 2),
delays AS (
  SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year,
         CAST(month(trade_date) AS INTEGER) AS month,
         (epoch_us(first_loaded_at) - epoch_us(CAST(trade_date AS TIMESTAMP))) / 3.6e9
           AS delay_hours
  FROM first)
SELECT symbol, year, month, count(*) AS n_bars, avg(delay_hours) AS mean_delay_hours,
       max(delay_hours) AS max_delay_hours,
       count(*) FILTER (WHERE delay_hours > 48) AS n_late
FROM delays GROUP BY ALL"""
