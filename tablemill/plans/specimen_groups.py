"""Divides specimens into groups by their measurements alone, and compares the groups with the recorded species."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemill.operators.features import feature_assembler
from tablemill.operators.learners import dealt_for_fitting
from tablemill.operators.lookup import spread_lookup
from tablemill.plans.measurements import lies_within, ranges_by_species, run_measurement_cleaning
from tablemill.plans.specimens import MEASUREMENTS
from tablemill.session import run_dir
from tablemill.sources.tables import read_table, written

#: K-means can end in a poor division, so the best of this many starts is taken.
STARTS = 5


@dataclass
class NaturalGroups:
    groups: DataFrame    # one row per group
    members: DataFrame   # specimen_id, species, the measurements and group_no


def _divided(used: DataFrame, n_groups: int) -> DataFrame:
    """``used`` with the column ``cluster``; fewer different specimens than groups form one group each."""
    if used.select(MEASUREMENTS).distinct().limit(n_groups).count() < n_groups:
        return used.withColumn("cluster", F.xxhash64(*MEASUREMENTS))
    assembler = feature_assembler(MEASUREMENTS)
    # Dealt once for all starts; memory is left to the learner.
    dealt = dealt_for_fitting(used.select("specimen_id", *MEASUREMENTS), used.count(), "specimen_id").persist(
        StorageLevel.DISK_ONLY)
    models = [KMeans(k=n_groups, maxIter=100, tol=1e-6, seed=seed, predictionCol="cluster").fit(
        assembler.transform(dealt)) for seed in range(STARTS)]
    dealt.unpersist()
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(assembler.transform(used)).select(*used.columns, F.col("cluster").cast("long").alias("cluster"))


def run_natural_groups(spark: SparkSession, specimens: DataFrame, ranges: DataFrame, out_dir: str,
                       n_groups: int = 3) -> NaturalGroups:
    """Clean the measurements, leave out specimens with one that no species would have, and divide the rest.

    Groups are numbered by their mean petal length.  The species plays no part in the division.
    """
    cleaned = run_measurement_cleaning(spark, specimens, ranges, f"{out_dir}/cleaning").cleaned
    rows = cleaned.select("specimen_id", "species", *MEASUREMENTS, F.lit("").alias("species_key"))
    possible = F.lit(True)
    for name in MEASUREMENTS:
        possible = possible & lies_within(name, F.col(name))
    used = written(spread_lookup(rows, ranges_by_species(ranges), ["species_key"], "specimen_id").where(possible).select(
        "specimen_id", "species", *MEASUREMENTS), f"{out_dir}/used")
    divided = written(_divided(used, n_groups), f"{out_dir}/divided")

    means = [F.avg(name).alias(f"mean_{name}") for name in MEASUREMENTS]
    species = divided.where("species is not null").groupBy("cluster", "species").agg(F.count("*").alias("n")).groupBy(
        "cluster").agg(F.min(F.struct((-F.col("n")).alias("n"), "species")).alias("main"), F.sum("n").alias("known"))
    # At most n_groups rows are left to number.
    order = Window.orderBy("mean_petal_length", *[f"mean_{name}" for name in MEASUREMENTS])
    groups = written(divided.groupBy("cluster").agg(F.count("*").alias("n_specimens"), *means).join(
        species, "cluster", "left").select(
        F.row_number().over(order).alias("group_no"), "n_specimens", *[f"mean_{name}" for name in MEASUREMENTS],
        F.col("main.species").alias("main_species"), (-F.col("main.n") / F.col("known")).alias("main_species_share"),
        "cluster"), f"{out_dir}/groups")
    members = divided.join(F.broadcast(groups.select("cluster", "group_no")), "cluster").drop("cluster")
    return NaturalGroups(groups=groups.drop("cluster"), members=written(members, f"{out_dir}/members"))


def specimen_natural_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three groups of specimens found from the measurements alone, with the main species of each."""
    return run_natural_groups(spark, read_table(spark, data_dir, "specimens"),
                              read_table(spark, data_dir, "measurement_ranges"),
                              run_dir(spark, "specimen_natural_groups")).groups
