"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemill.sources.tables import written


def grouped_medians(values: DataFrame, group: str, value: str, out_dir: str) -> DataFrame:
    """``group, median`` of the non-null ``value`` per ``group``; a struct groups by several columns.

    The median of an even number of values is the mean of the middle two.

    Spark's own exact median keeps all distinct values of a group in one task.  Here, equal values
    are counted first and the counts are written in sorted ranges.  The row totals of the ranges
    tell in which one a group's middle lies, and only that range is searched.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("n"))
    ranges = written(counts.repartitionByRange(group, value).withColumn("part", F.spark_partition_id()),
                     f"{out_dir}/value_counts")
    parts = Window.partitionBy(group).orderBy("part")
    middle = (ranges.groupBy(group, "part").agg(F.sum("n").alias("rows"))
              .withColumn("before", F.sum("rows").over(parts) - F.col("rows"))
              .withColumn("total", F.sum("rows").over(Window.partitionBy(group)))
              # Numbers, from 0, of the middle two values; they are the same for an odd total.
              .select(group, "part", "rows", "before", F.expr("(total - 1) div 2").alias("lower"),
                      F.expr("total div 2").alias("upper"))
              .where("before <= upper and before + rows > lower"))
    within = Window.partitionBy(group, "part").orderBy(value)
    reached = F.col("before") + F.sum("n").over(within)
    return (ranges.join(middle, [group, "part"]).withColumn("reached", reached)
            .where("reached > lower and reached - n <= upper")
            .groupBy(group).agg(((F.min(value) + F.max(value)) / 2).alias("median")))
