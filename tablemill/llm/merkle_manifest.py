"""A Merkle manifest of a dataset: one digest that every row can be checked against.

Each row is a leaf.  The leaves of one language, in the order of their ids, form a tree in
which every 8 consecutive nodes get one parent, until one node, the subroot, remains.  The
subroots form a tree of the same kind, whose last node is the root of the dataset.

Only the leaves and every third level above them are stored.  A stored row holds a block of up to
512 consecutive nodes, which is the bottom of an aligned subtree.  Extracting proofs goes from the
root down: each block rebuilds its missing levels from its stored nodes, gives every node its
siblings and drops the rebuilt levels again.  So no task holds more than a few blocks, however
many rows a language has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemill.llm.storage import stored

FANOUT = 8
#: Levels from one stored level to the next.
STORED_EVERY = 3
BLOCK = FANOUT ** STORED_EVERY

LEAF_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_digest(**replaced: Column) -> Column:
    """SHA-256 of a document's fields, each as ``<UTF-8 bytes>:<value>`` or ``-`` for null.

    ``replaced`` gives other values for fields, such as a text to compare.
    """
    fields = []
    for name in LEAF_FIELDS:
        value = replaced.get(name, F.col(name)).cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
                                 F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


# --- places of the leaves --------------------------------------------------------------

def _placed(rows: DataFrame, order: str) -> DataFrame:
    """``rows`` with ``place``: their number within ``tree`` by ``order`` (null first), from 0.

    The rows are written in sorted ranges.  A row's place is then its place in its file plus the
    rows of its tree in earlier files, so no tree is sorted in one task.
    """
    ranges = stored(rows.repartitionByRange("tree", order).sortWithinPartitions("tree", order, "digest"),
                    "merkle_manifest").select("*", F.col("_metadata.file_name").alias("file"),
                                              F.col("_metadata.row_index").alias("row"))
    files = ranges.groupBy("tree", "file").agg(
        F.min("row").alias("first_row"), F.count("*").alias("rows"), F.min(order).alias("first_value"))
    earlier = Window.partitionBy("tree").orderBy("first_value").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("tree", "file", (F.coalesce(F.sum("rows").over(earlier), F.lit(0))
                                          - F.col("first_row")).alias("shift"))
    return ranges.join(files, ["tree", "file"]).select(
        *rows.columns, (F.col("row") + F.col("shift")).alias("place"))


# --- levels ------------------------------------------------------------------------------

def _parents(nodes: str) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda run: F.sha2(F.array_join(
        F.slice(nodes, run * FANOUT + 1, FANOUT), ""), 256))


def _is_top(nodes: str) -> Column:
    """Whether a block's nodes are the one node left of their tree.

    A first block with fewer nodes than it could have is the only block of its tree.
    """
    return (F.col("block") == 0) & (F.size(nodes) == 1)


def _rebuilt(blocks: DataFrame) -> DataFrame:
    """Blocks with ``level_0`` (their stored nodes) to ``level_3`` (the node above them all)."""
    blocks = blocks.withColumn("level_0", F.col("nodes.digest"))
    for depth in range(STORED_EVERY):
        below = f"level_{depth}"
        blocks = blocks.withColumn(f"level_{depth + 1}",
                                   F.when(_is_top(below), F.col(below)).otherwise(_parents(below)))
    return blocks


def _stored_levels(nodes: DataFrame, carried: list[str]) -> tuple[list[DataFrame], DataFrame]:
    """The stored levels from the leaves up, and the last node of every tree."""
    levels = []
    while True:
        blocks = stored(
            nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(
                F.sort_array(F.collect_list(F.struct("place", "digest", *carried))).alias("nodes")),
            "merkle_manifest")
        levels.append(blocks)
        nodes = _rebuilt(blocks).select("tree", F.col("block").alias("place"),
                                        F.col(f"level_{STORED_EVERY}")[0].alias("digest"))
        carried = []
        if not blocks.agg(F.max("block")).first()[0]:
            return levels, nodes


def _step(depth: int, index: Column) -> Column:
    """What stands before and after a node's ancestor ``depth`` levels up, within its run of 8."""
    level, place = f"level_{depth}", F.floor(index / FANOUT ** depth).cast("int")
    within = place % FANOUT
    return F.when(~_is_top(level), F.struct(
        F.array_join(F.slice(level, place - within + 1, within), "").alias("before"),
        F.array_join(F.slice(level, place + 2, FANOUT - 1 - within), "").alias("after")))


def _with_paths(levels: list[DataFrame], tops: DataFrame, carried: list[str]) -> DataFrame:
    """The leaves with ``path``: their siblings level by level, up to the root of the dataset.

    ``tops`` has the last node of every tree: ``tree``, ``place``, ``path`` and columns that all
    leaves of the tree get.
    """
    shared = [name for name in tops.columns if name not in ("tree", "place", "path")]
    above = tops
    for blocks in reversed(levels):
        fields = ["place", "digest", *(carried if blocks is levels[0] else [])]
        joined = _rebuilt(blocks).join(above.withColumnRenamed("place", "block"), ["tree", "block"])
        nodes = F.transform("nodes", lambda node, index: F.struct(
            *[node[name].alias(name) for name in fields],
            F.concat(F.array_compact(F.array(*[_step(depth, index) for depth in range(STORED_EVERY)])),
                     F.col("path")).alias("path")))
        above = joined.select("tree", *shared, F.inline(nodes))
        if blocks is not levels[0]:
            above = above.drop("digest")
    return above


# --- proofs ------------------------------------------------------------------------------

def folded(path: Column | str, leaf: Column | str) -> Column:
    """The root that ``leaf`` leads to along ``path``."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def document_proofs(docs: DataFrame, received: str | None = None) -> DataFrame:
    """Every document with its proof: ``doc_id, lang, leaf, received_leaf, subroot, root, path``.

    ``path`` lists, from the leaf up, the digests ``before`` and ``after`` each ancestor in its run.
    ``received`` names a column with the text as another party holds it; ``received_leaf`` is the
    leaf of the document with that text (the same as ``leaf`` without it).

    Null fields count as null, null ids and languages come first, and repeated rows are
    leaves of their own.  Other columns are ignored.  An empty table has no proofs.
    """
    carried = ["doc_id", "lang", "received_leaf"]
    leaf = leaf_digest()
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), "doc_id", "lang",
        leaf.alias("digest"),
        (leaf_digest(text=F.col(received)) if received else leaf).alias("received_leaf"))
    levels, subroots = _stored_levels(_placed(leaves, "doc_id"), carried)
    tops = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("branch"), "digest"), "branch")
    top_levels, root = _stored_levels(tops, ["branch"])
    root = root.select("tree", "place", F.array().cast("array<struct<before: string, after: string>>")
                       .alias("path"), F.col("digest").alias("root"))
    branches = stored(_with_paths(top_levels, root, ["branch"]).select(
        F.col("branch").alias("tree"), F.lit(0).cast("long").alias("place"), "path", "root",
        F.col("digest").alias("subroot")), "merkle_manifest")
    return _with_paths(levels, branches, carried).select(
        "doc_id", "lang", F.col("digest").alias("leaf"), "received_leaf", "subroot", "root", "path")


def verified_documents(docs: DataFrame, received: str | None = None) -> DataFrame:
    """Whether each document, with its text as received, still leads to the root of the dataset.

    ``proof_sha256`` is the digest of all siblings from the leaf to the root.
    """
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return document_proofs(docs, received).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded("path", "received_leaf").alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
