"""Current daily bars from delivered quotes.

A vendor delivers end-of-day bars more than once: exact repeats, restatements
of the same (symbol, trade_date) loaded later, and late deliveries.  The
current bar of a key is the row with the latest ``loaded_at``; symbols are
compared trimmed and upper-cased.

Both operators are grouped aggregations, not window sorts: ``max`` over a
struct that leads with ``loaded_at`` picks the newest row and is combined
partially on the map side, so a key (or a symbol) holding a large share of
all rows never has to be sorted or buffered in one task.  When rows tie on the
newest ``loaded_at`` the struct ordering picks the largest values, so the
choice is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import clean_symbol

QUOTE_KEY = ["symbol", "trade_date"]
QUOTE_VALUES = ["open", "high", "low", "close", "adj_close", "volume"]
QUOTE_COLUMNS = QUOTE_KEY + QUOTE_VALUES + ["loaded_at"]


def normalize_quotes(quotes: DataFrame) -> DataFrame:
    """Delivered quotes with a cleaned symbol and the standard column order."""
    return quotes.select(clean_symbol("symbol").alias("symbol"),
                         *[c for c in QUOTE_COLUMNS if c != "symbol"])


def _latest(versions: DataFrame, extra_aggs=()) -> DataFrame:
    newest = F.max(F.struct("loaded_at", *QUOTE_VALUES)).alias("_newest")
    grouped = versions.groupBy(*QUOTE_KEY).agg(newest, *extra_aggs)
    cols = [F.col(f"_newest.{c}").alias(c) for c in QUOTE_VALUES + ["loaded_at"]]
    extra = [c for c in grouped.columns if c not in QUOTE_KEY and c != "_newest"]
    return grouped.select(*QUOTE_KEY, *cols, *extra)


def current_bars(quotes: DataFrame) -> DataFrame:
    """One row per (symbol, trade_date): the values of its newest delivery.

    Exact repeats need no special handling: they are the same row.
    """
    return _latest(normalize_quotes(quotes))


def distinct_deliveries(quotes: DataFrame) -> DataFrame:
    """Delivered rows with a cleaned symbol, each distinct row once."""
    return normalize_quotes(quotes).dropDuplicates()


def current_bars_with_versions(deliveries: DataFrame) -> DataFrame:
    """Current bars plus ``versions``: the number of distinct rows delivered
    for the key.  ``deliveries`` must already hold each distinct row once
    (see :func:`distinct_deliveries`)."""
    return _latest(deliveries, [F.count(F.lit(1)).alias("versions")])
