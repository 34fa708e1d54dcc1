"""Near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors with cosine ``c`` or more lie within squared distance ``2 - 2c``.  A rotation spreads
that distance over all coordinates, which are then split into blocks.  In at least
one block a linked pair is within its proportional share of the squared distance.  Pairs that are
so in no block are dropped, and all others are verified in double precision.

The vectors are dealt to parts, and each pair of parts is compared in one task.  So the work grows
with the square of the number of different vectors, but a task's memory does not
grow, and each vector is sent only once for each part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablemill.llm.components import connected_components
from tablemill.llm.storage import read_table, stored

BLOCKS = 4
#: Vector components in one part; more vectors make more parts.
PART_VALUES = 1 << 23
#: Parts of a small table, whose pairs are enough tasks to share the work.
LEAST_PARTS = 4
#: Rows of the one and the other part that are compared at once.
STRIP_ROWS, STRIP_OTHERS = 512, 2048
#: Found links that are grouped at once.
LINKS_TOGETHER = 1_000_000
ROTATION_SEED = 20
SLACK = 1e-6

LINK_SCHEMA = "class_id long, links long, joined long"


def rotation(width: int) -> np.ndarray:
    """A fixed random rotation of vectors of this width."""
    return np.linalg.qr(np.random.default_rng(ROTATION_SEED).normal(size=(width, width)))[0]


def _reach(threshold: float, blocks: int) -> float:
    """Distance within which at least one block of a linked pair lies."""
    return float(np.sqrt((2 - 2 * threshold + SLACK) / blocks))


def _unit_vectors(table: pa.Table, width: int) -> np.ndarray:
    values = table.column("embedding").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, width)
    values /= np.abs(values).max(axis=1, keepdims=True)
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    return values @ rotation(width)


def _join_groups(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Labels after the groups that the links ``x``, ``y`` touch have been joined."""
    while (label[x] != label[y]).any():
        low = np.minimum(label[x], label[y])
        for place in (label[x], label[y], x, y):
            np.minimum.at(label, place, low)
        label = label[label]
    return label


def _compare(threshold: float):
    """Links between the vectors of two parts, or within one."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        width, left, right = (each.as_py() for each in key)
        vectors = _unit_vectors(table, width)
        ids, copies, part = (table.column(name).to_numpy() for name in ("class_id", "copies", "part"))
        firsts, seconds = np.flatnonzero(part == left), np.flatnonzero(part == right)
        blocks = []
        for block in np.array_split(vectors.astype(np.float32), min(BLOCKS, width), axis=1):
            norms, ones = (block * block).sum(1, keepdims=True), np.ones((len(block), 1), np.float32)
            # The product of two such rows is the squared distance of their blocks.
            blocks.append((np.hstack([-2 * block, norms, ones])[firsts], np.hstack([block, ones, norms])[seconds].T))
        limit = np.float32(_reach(threshold, len(blocks)) ** 2 + 1e-5)

        links, label, found = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
        for at in range(0, len(firsts), STRIP_ROWS):
            for start in range(at - at % STRIP_OTHERS if left == right else 0, len(seconds), STRIP_OTHERS):
                near = np.logical_or.reduce([one[at:at + STRIP_ROWS] @ other[:, start:start + STRIP_OTHERS] <= limit
                                             for one, other in blocks])
                a, b = np.nonzero(near)
                a, b = firsts[a + at], seconds[b + start]
                if left == right:
                    a, b = a[a < b], b[a < b]
                for some in range(0, len(a), 100_000):
                    x, y = a[some:some + 100_000], b[some:some + 100_000]
                    linked = np.einsum("ij,ij->i", vectors[x], vectors[y]) >= threshold
                    x, y = x[linked], y[linked]
                    np.add.at(links, x, copies[y])
                    np.add.at(links, y, copies[x])
                    found.append((x, y))
                if sum(len(x) for x, _ in found) > LINKS_TOGETHER:
                    label, found = _join_groups(label, *map(np.concatenate, zip(*found))), []
        if found:
            label = _join_groups(label, *map(np.concatenate, zip(*found)))
        linked = links > 0
        return pa.table({"class_id": ids[linked], "links": links[linked], "joined": ids[label[linked]]})
    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``n_links`` counts the other rows with cosine ``threshold`` or more, ``component_id`` is
    the smallest ``vec_id`` reachable by links, and ``kept`` marks that row.  Vectors that are null,
    empty, zero, or hold a null or non-finite component are linked with nothing, and so are vectors of different
    widths.  Equal vectors are compared once.  Rows with a null ``vec_id`` are left out;
    repeated ones count as separate rows.  Other columns are ignored.
    """
    single = vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType())
    rows = vectors.where("vec_id is not null").select(
        "vec_id", F.col("embedding").cast("array<float>" if single else "array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    # Adding zero makes minus zero plain zero, so that equal vectors are equal keys.
    plain = F.transform("embedding", lambda x: x + F.lit(0).cast("float" if single else "double"))
    rows = rows.withColumn("same", F.when(usable, F.struct(F.xxhash64(plain), F.xxhash64(F.lit(1), plain))))
    classes = stored(rows.where("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("class_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")),
        "vector_join")

    values = classes.agg(F.sum(F.size("embedding").cast("long"))).first()[0] or 0
    parts = max(LEAST_PARTS, -(-values // PART_VALUES))
    part = F.pmod(F.xxhash64("class_id"), F.lit(parts)).cast("int")
    dealt = classes.select(
        "class_id", "copies", "embedding", F.size("embedding").alias("width"), part.alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("other")).select(
        "class_id", "copies", "embedding", "width", "part", F.least("part", "other").alias("left"),
        F.greatest("part", "other").alias("right"))
    # More partitions than pairs of parts, so that few pairs share a task.
    found = stored(dealt.repartition(2 * parts * parts, "width", "left", "right").groupBy(
        "width", "left", "right").applyInArrow(_compare(threshold), LINK_SCHEMA), "vector_join")

    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    grouped = connected_components(found.select(F.col("class_id").alias("a"), F.col("joined").alias("b")),
                                   "vector_join")
    known = classes.drop("embedding").join(links, "class_id", "left").join(
        grouped, F.col("class_id") == F.col("node"), "left").select(
        "same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "class_id").alias("component_id"))
    result = rows.select("vec_id", "same").join(known, "same", "left")
    return result.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_near_duplicates(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
