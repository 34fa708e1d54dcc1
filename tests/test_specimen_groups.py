"""Natural groups of specimens against a search from many random starts, and on made-up specimens."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablemill.operators import learners
from tablemill.plans import specimen_groups
from tablemill.plans.specimen_groups import run_natural_groups
from tablemill.plans.specimens import MEASUREMENTS
from tablemill.sources.tables import SPECIMENS_SCHEMA, read_table
from tests.conftest import data_dir

RANGES = "species string, measurement string, low double, high double"


def squared_distances(points, centres):
    return ((points[:, None, :] - centres[None]) ** 2).sum(axis=2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_no_random_start_divides_better(spark, scratch_dir, folder):
    result = run_natural_groups(spark, *(read_table(spark, data_dir(folder), name)
                                         for name in ("specimens", "measurement_ranges")), scratch_dir)
    groups = result.groups.orderBy("group_no").collect()
    members = result.members.toPandas()
    assert [row.group_no for row in groups] == [1, 2, 3]
    assert sum(row.n_specimens for row in groups) == len(members) == members.specimen_id.nunique()
    points = members[MEASUREMENTS].to_numpy(float)
    found = squared_distances(points, np.array([[row[f"mean_{name}"] for name in MEASUREMENTS] for row in groups]))
    rng, costs = np.random.default_rng(1), []
    for _ in range(10):
        centres = points[rng.choice(len(points), 3, replace=False)]
        for _ in range(40):
            nearest = squared_distances(points, centres).argmin(axis=1)
            centres = np.array([points[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k] for k in range(3)])
        costs.append(squared_distances(points, centres).min(axis=1).sum())
    assert found[np.arange(len(points)), members.group_no - 1].sum() <= min(costs) * 1.001


def test_made_up_specimens(spark, scratch_dir):
    ranges = spark.createDataFrame([("rosa", name, 1.0, 9.0) for name in MEASUREMENTS], RANGES)
    values = [(1, 5.0, "Rosa"), (5, 5.0, None), (2, 2.0, None), (3, 950.0, None), (4, None, "rosa")]
    specimens = spark.createDataFrame(
        [{"specimen_id": key, "species": species, **dict.fromkeys(MEASUREMENTS, value)} for key, value, species in values],
        SPECIMENS_SCHEMA)
    few = run_natural_groups(spark, specimens, ranges, f"{scratch_dir}/few").groups
    assert [tuple(row) for row in few.orderBy("group_no").collect()] == [
        (1, 1, 2.0, 2.0, 2.0, 2.0, None, None), (2, 2, 5.0, 5.0, 5.0, 5.0, "rosa", 1.0)]
    assert run_natural_groups(spark, specimens.where(F.lit(False)), ranges, f"{scratch_dir}/none").groups.isEmpty()


def test_no_task_of_the_search_holds_a_large_part_of_the_table(spark, scratch_dir, monkeypatch):
    """The made-up specimens come from one file, which one task would read."""
    monkeypatch.setattr(learners, "FITTED_ROWS", 500)
    fitted, search = [], specimen_groups.KMeans.fit

    def counted(self, points):
        fitted.append(max(row["count"] for row in points.groupBy(F.spark_partition_id()).count().collect()))
        return search(self, points)

    monkeypatch.setattr(specimen_groups.KMeans, "fit", counted)
    columns = [(F.lit(2.0) + F.col("id") % 3 + F.rand(k) / 10).alias(name) for k, name in enumerate(MEASUREMENTS)]
    spark.range(6000).select(F.col("id").alias("specimen_id"), *columns).coalesce(1).write.parquet(f"{scratch_dir}/used")
    divided = specimen_groups._divided(spark.read.parquet(f"{scratch_dir}/used"), 3)
    assert sorted(row["count"] for row in divided.groupBy("cluster").count().collect()) == [2000] * 3
    assert len(fitted) == specimen_groups.STARTS and max(fitted) < 1000
