"""Joins of a large table with a small one whose keys may be very unevenly used."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_lookup(rows: DataFrame, table: DataFrame, key: Sequence[str], spread_by: str,
                  copies: int = 64) -> DataFrame:
    """``rows`` with the columns of ``table``, whose ``key`` is unique; null without a match.

    A few keys, such as species or ticket classes, may hold nearly all rows.  Spark broadcasts
    ``table`` where it is small enough.  Where it is not, each key is shuffled as ``copies``
    parts, chosen by a hash of ``spread_by``, so that no key's rows meet in one task.
    """
    copied = table.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    spread = rows.withColumn("_copy", F.pmod(F.xxhash64(spread_by), F.lit(copies)).cast("int"))
    return spread.join(copied, [*key, "_copy"], "left").drop("_copy")
