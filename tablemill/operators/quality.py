"""Basic validity rules for daily price bars.

Each row is assigned the first rule it breaks, in a fixed order; rows that
break none pass.  The rule is a single ``CASE`` expression, so tagging is a
projection, and the per-rule counts are one aggregation whose result is
turned into rows with ``stack``: every rule appears even when it is never
broken, with no join against a rule list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSED = "passed"


def bar_rules() -> list[tuple[str, Column]]:
    """The rules in the order they are checked: (name, broken-when)."""
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    return [
        ("missing_value", o.isNull() | h.isNull() | lo.isNull() | c.isNull() | v.isNull()),
        ("high_below_low", h < lo),
        ("open_outside_range", (o < lo) | (o > h)),
        ("close_outside_range", (c < lo) | (c > h)),
        ("non_positive_price", (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0)),
        ("negative_volume", v < 0),
    ]


def rule_column(rules: list[tuple[str, Column]] | None = None) -> Column:
    rules = rules or bar_rules()
    expr = None
    for name, broken in rules:
        cond = F.coalesce(broken, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(PASSED))


@dataclass
class QualityResult:
    tagged: DataFrame      # input rows plus ``rule``
    clean: DataFrame       # rows that pass every rule
    quarantine: DataFrame  # rows that break a rule, with the rule
    counts: DataFrame      # rule, n_rows (all rules and ``passed``)


def rule_counts(tagged: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Rows per rule of a tagged table, every rule present even when zero."""
    names = names or [name for name, _ in bar_rules()] + [PASSED]
    wide = tagged.agg(*[F.count_if(F.col("rule") == n).alias(f"_n{i}")
                        for i, n in enumerate(names)])
    rows = ", ".join(f"'{n}', _n{i}" for i, n in enumerate(names))
    counts = wide.select(F.expr(f"stack({len(names)}, {rows}) as (rule, n_rows)"))
    return counts.select("rule", F.col("n_rows").cast("bigint").alias("n_rows"))


def check_bars(bars: DataFrame) -> QualityResult:
    tagged = bars.withColumn("rule", rule_column(bar_rules()))
    return QualityResult(
        tagged=tagged,
        clean=tagged.where(F.col("rule") == PASSED).drop("rule"),
        quarantine=tagged.where(F.col("rule") != PASSED),
        counts=rule_counts(tagged),
    )
