"""Price analysis of a folder of CSV export files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.operators.profile import profile_and_summary
from tablemill.operators.relational import ratio_column
from tablemill.operators.stats import grouped_max, headline_stats, monthly_mean
from tablemill.sources.files import read_text_lines
from tablemill.sources.quote_csv import QUOTE_CSV_FIELDS, classify_quote_lines
from tablemill.sources.tables import written


@dataclass
class PriceFilesAnalysis:
    """Tables written by :func:`analyse_price_files`."""

    headline: DataFrame     # one row over all files
    profile: DataFrame      # name and type of each column of the files
    summary: DataFrame      # count, mean, stddev, min and max of each numeric column
    bars: DataFrame         # bars with hv_ratio
    daily_max: DataFrame    # highest high per trade date
    monthly: DataFrame      # mean close per year and month
    quarantine: DataFrame   # file_name, line, reason


def analyse_price_files(spark: SparkSession, folder: str, out_dir: str) -> PriceFilesAnalysis:
    """Parse all CSV exports in ``folder``, whatever their names, and compute the statistics over all of them.

    Bars that are equal in every value count once within a file.  Different bars of one day and equal
    bars of different files all count.  The lines are parsed once, and every table is written under ``out_dir``.
    """
    parsed = written(classify_quote_lines(read_text_lines(spark, folder)), f"{out_dir}/parsed_lines", "kind")
    quarantine = written(parsed.where("kind = 'quarantined'").select("file_name", "line", "reason"),
                         f"{out_dir}/quarantine")
    bars = parsed.where("kind = 'bar'").select("file_name", "trade_date", *QUOTE_CSV_FIELDS).dropDuplicates()
    bars = written(ratio_column(bars, "high", "volume", "hv_ratio"), f"{out_dir}/bars")
    profile, summary = profile_and_summary(bars.select("trade_date", *QUOTE_CSV_FIELDS), QUOTE_CSV_FIELDS, "price_files")
    headline = headline_stats(bars).withColumn("n_quarantined", F.lit(quarantine.count()).cast("long"))
    return PriceFilesAnalysis(
        headline=headline.select("n_bars", "n_quarantined", "mean_open", "mean_close", "max_volume", "min_volume",
                                 "n_close_below_600", "n_high_above_500", "corr_high_volume"),
        profile=written(profile, f"{out_dir}/profile"),
        summary=written(summary, f"{out_dir}/summary"),
        bars=bars,
        daily_max=written(grouped_max(bars, ["trade_date"], "high"), f"{out_dir}/daily_max_high"),
        monthly=written(monthly_mean(bars, "trade_date", "close"), f"{out_dir}/monthly_mean_close"),
        quarantine=quarantine)
