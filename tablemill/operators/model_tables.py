"""Fitted models as queryable tables.

Tree models are read from their saved form: ``model.save`` writes the nodes
as Parquet (flat for one tree, ``treeID, nodeData`` for an ensemble, plus the
tree weights in ``treesMetadata``), so the node table is produced by a Spark
read rather than by walking JVM objects on the driver.  The save location is
the job's shared folder, reachable by every executor.

:func:`route_to_leaves` scores rows with a node table, which lets a node
table be checked against the model's own predictions and explains each
prediction by the leaf that produced it.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def _saved_nodes(spark: SparkSession, model, path: str) -> tuple[DataFrame, DataFrame | None]:
    model.write().save(path)
    data = spark.read.parquet(f"{path}/data")
    weights = None
    if "treeID" in data.columns:
        nodes = data.select(F.col("treeID").alias("tree_id"), "nodeData.*")
        weights = spark.read.parquet(f"{path}/treesMetadata").select(
            F.col("_1").alias("tree_id"), F.col("_3").alias("tree_weight"))
    else:
        nodes = data.select(F.lit(0).alias("tree_id"), "*")
    return nodes, weights


def tree_nodes(spark: SparkSession, model, path: str) -> DataFrame:
    """All nodes of a tree or tree ensemble, one row per (tree_id, node_id).

    Columns: tree_id, node_id, parent_id (null at a root), depth (0 at a
    root), is_leaf, feature, threshold (continuous splits: rows with value <=
    threshold go left), left_categories (categorical splits: codes going
    left), left_id, right_id, n_train (weighted training rows), impurity,
    prediction, stats (per-class weighted counts, or the regression sums for
    boosted trees) and, for ensembles, tree_weight.
    """
    nodes, weights = _saved_nodes(spark, model, path)
    is_leaf = F.col("leftChild") < 0
    categorical = F.col("split.numCategories") > 0
    table = nodes.select(
        "tree_id",
        F.col("id").alias("node_id"),
        is_leaf.alias("is_leaf"),
        F.when(~is_leaf, F.col("split.featureIndex")).alias("feature"),
        F.when(~is_leaf & ~categorical, F.col("split.leftCategoriesOrThreshold")[0])
        .alias("threshold"),
        F.when(~is_leaf & categorical, F.col("split.leftCategoriesOrThreshold"))
        .alias("left_categories"),
        F.when(~is_leaf, F.col("leftChild")).alias("left_id"),
        F.when(~is_leaf, F.col("rightChild")).alias("right_id"),
        F.col("rawCount").alias("raw_count"),
        F.aggregate("impurityStats", F.lit(0.0), lambda a, b: a + b).alias("n_train"),
        "impurity", "prediction",
        F.col("impurityStats").alias("stats"),
    )
    edges = (table.where(~F.col("is_leaf"))
             .select("tree_id", F.col("node_id").alias("parent_id"),
                     F.explode(F.array("left_id", "right_id")).alias("node_id")))
    table = table.join(edges, ["tree_id", "node_id"], "left")
    # Depth by walking down from the roots; no tree is deeper than the model's limit.
    level = table.where(F.col("parent_id").isNull()).select("tree_id", "node_id",
                                                            F.lit(0).alias("depth"))
    depths = level
    for d in range(1, model.getMaxDepth() + 1):
        level = (edges.join(level.select("tree_id", F.col("node_id").alias("parent_id")),
                            ["tree_id", "parent_id"])
                 .select("tree_id", "node_id", F.lit(d).alias("depth")))
        depths = depths.unionByName(level)
    table = table.join(depths, ["tree_id", "node_id"], "left")
    if weights is not None:
        table = table.join(F.broadcast(weights), "tree_id", "left")
    return table


def route_to_leaves(rows: DataFrame, nodes: DataFrame, features: str, max_depth: int,
                    keys: list[str], n_trees: int = 1) -> DataFrame:
    """Send each row down every tree of ``nodes`` and return
    ``keys + [tree_id, node_id]`` of the leaf it reaches.

    A row goes left when its value is <= the threshold (continuous split) or
    is among ``left_categories`` (categorical split).  Each row is repeated
    once per tree (``n_trees``, a model parameter) and starts at node 0, the
    root of a saved tree; each step is an equi-join with the node table, whose
    size the model's tree count and depth bound, so it is broadcast.
    """
    at = rows.select(*keys, vector_to_array(F.col(features)).alias("_x"),
                     F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree_id"),
                     F.lit(0).alias("node_id"))
    step_nodes = nodes.select("tree_id", "node_id", "is_leaf", "feature", "threshold",
                              "left_categories", "left_id", "right_id")
    for _ in range(max_depth):
        joined = at.join(F.broadcast(step_nodes), ["tree_id", "node_id"])
        value = F.element_at(F.col("_x"), F.col("feature") + 1)
        go_left = F.when(F.col("left_categories").isNotNull(),
                         F.array_contains("left_categories", value)) \
            .otherwise(value <= F.col("threshold"))
        nxt = F.when(F.col("is_leaf"), F.col("node_id")) \
            .when(go_left, F.col("left_id")).otherwise(F.col("right_id"))
        at = joined.select(*keys, "_x", "tree_id", nxt.alias("node_id"))
    return at.select(*keys, "tree_id", "node_id")
