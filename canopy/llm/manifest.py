"""A hash-tree manifest of a table, with a proof for every row.

Each row is a leaf, and each value of a grouping column has its own tree, in
which every eight neighbours become their common digest until one is left.  The
trees' tops, in the order of their names, form one more tree with the root.

Trees are worked on in superblocks of 512 neighbouring nodes, so no task ever
holds a whole tree.  On the way up, every superblock becomes one node of the
next layer.  On the way down, a superblock's nodes meet the siblings that lie
outside it in one cogroup, which reduces the block once more, joins both parts
of each proof and folds the leaf up to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.llm.rows import written

RUN = 8

NODE = "tree string, position long, size long, node string, below string, below_block long"
OUTER = "tree string, block long, top string, root string, lefts array<string>, rights array<string>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(columns: dict[str, Column]) -> Column:
    """Digest of a row: each value as UTF-8 length, colon and text, or ``-`` for null."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")),
                        F.lit("-")) for c in columns.values()]
    return F.sha2(F.concat(*parts), 256)


def layers(nodes: list[str], size: int, depth: int) -> list[list[str]]:
    """The nodes of a block and the layers above them: up to a single node if the
    block is a whole tree of this ``size``, else ``depth`` of them, as in every full block."""
    whole = size <= RUN ** depth
    found = [nodes]
    while len(found[-1]) > 1 or not whole and len(found) <= depth:
        last = found[-1]
        found.append([digest("".join(last[i:i + RUN])) for i in range(0, len(last), RUN)])
    return found


def siblings(found: list[list[str]], i: int) -> tuple[list[str], list[str]]:
    """Per layer, the joined digests left and right of node ``i`` in its run."""
    lefts, rights = [], []
    for layer in found[:-1]:
        start = i - i % RUN
        lefts.append("".join(layer[start:i]))
        rights.append("".join(layer[i + 1:start + RUN]))
        i //= RUN
    return lefts, rights


def fold(leaf: str, lefts: list[str], rights: list[str]) -> str:
    """The root that ``leaf`` leads to with these siblings."""
    for left, right in zip(lefts, rights):
        leaf = digest(left + leaf + right)
    return leaf


def _numbered(spark: SparkSession, nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their position in their tree and the tree's size.

    Rows are sorted in ranges over all tasks; sums of the ranges' counts make
    the numbers of each range global.
    """
    in_order = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = written(spark, in_order.withColumn("row", F.monotonically_increasing_id()), "ordered")
    rows = rows.withColumn("part", F.shiftright("row", 33))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
              .select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                      F.sum("n").over(Window.partitionBy("tree")).alias("size")))
    return (rows.join(ranges, ["tree", "part"]).withColumn("position", F.col("row") + F.col("shift"))
            .drop("row", "part", "shift"))


def _in_blocks(nodes: DataFrame, depth: int):
    return nodes.withColumn("block", F.floor(F.col("position") / RUN ** depth)).groupBy("tree", "block")


def _climb(spark: SparkSession, nodes: DataFrame, depth: int) -> list[DataFrame]:
    """``nodes`` and the layers of superblocks above them, the last with one node per tree."""
    width = RUN ** depth

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        tree, position, size = block["tree"].iat[0], block["position"].iat[0] // width, block["size"].iat[0]
        node = layers(block["node"].tolist(), size, depth)[-1][0]
        return pd.DataFrame([(tree, position, -(-size // width), node, tree, position)],
                            columns=["tree", "position", "size", "node", "below", "below_block"])

    found = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while len(found) == 1 or largest > 1:
        narrow = found[-1].select("tree", "position", "size", "node")
        found.append(written(spark, _in_blocks(narrow, depth).applyInPandas(top, NODE), "layer"))
        largest = -(-largest // width)
    return found


def _meet(nodes: DataFrame, outer: DataFrame, depth: int, result: Callable, schema) -> DataFrame:
    """Cogroup blocks of ``nodes`` with their ``outer`` siblings.

    ``result`` gets the block, the row of ``outer`` and each node's siblings up to the root.
    """
    def joined(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("position"), above.iloc[0]
        found = layers(block["node"].tolist(), block["size"].iat[0], depth)
        far = list(above["lefts"]), list(above["rights"])
        near = (siblings(found, i) for i in range(len(block)))
        return result(block, above, [(left + far[0], right + far[1]) for left, right in near])

    return _in_blocks(nodes, depth).cogroup(outer.groupBy("tree", "block")).applyInPandas(joined, schema)


def _outer(nodes: DataFrame, outer: DataFrame, depth: int, tops: bool = False) -> DataFrame:
    """For each node, what lies outside the block below it.  ``tops``: the nodes are tops of trees."""
    def result(block, above, paths):
        return pd.DataFrame({"tree": block["below"], "block": block["below_block"],
                             "top": block["node"] if tops else above["top"], "root": above["root"],
                             "lefts": [p[0] for p in paths], "rights": [p[1] for p in paths]})
    return _meet(nodes, outer, depth, result, OUTER)


def prove(spark: SparkSession, rows: DataFrame, columns: list[str], received: dict[str, Column] | None = None,
          key: str = "doc_id", by: str = "lang", keep_siblings: bool = False, depth: int = 3) -> DataFrame:
    """Leaf, tree top, root and checked proof of every row of ``rows``.

    A leaf covers ``columns``.  Trees are split by ``by`` and ordered by ``key``; rows
    with equal keys follow in the order of their digests.  Nulls are values of
    their own and come first, and repeated rows are leaves of their own.
    ``received`` gives columns as a recipient got them: their digest is folded
    with the original siblings, and ``verified`` tells whether the root comes out.
    A superblock is ``depth`` layers high.

    Returns ``key``, leaf, subroot, root, proof_sha256 (digest of all siblings from
    the leaf up), folded_root, verified and, if asked, the siblings themselves as
    ``lefts`` and ``rights``, one text per layer.  An empty table gives no rows.
    """
    original = {c: F.col(f"`{c}`") for c in columns}
    name = F.col(f"`{by}`").cast("string")
    leaves = written(spark, rows.select(
        F.col(f"`{key}`").alias("key"), F.when(name.isNull(), "").otherwise(F.concat(F.lit("="), name)).alias("tree"),
        row_digest(original).alias("node"), row_digest(original | (received or {})).alias("received")), "leaves")
    trees = _climb(spark, _numbered(spark, leaves, ["key", "node"]), depth)
    tops = trees[-1].select(F.lit("").alias("tree"), "node", F.col("tree").alias("below"), F.lit(0).cast("long").alias("below_block"))
    crown = _climb(spark, _numbered(spark, tops, ["below"]), depth)

    none = F.array().cast("array<string>")
    outer = crown[-1].select("tree", F.col("below_block").alias("block"), F.lit(None).cast("string").alias("top"),
                             F.col("node").alias("root"), none.alias("lefts"), none.alias("rights"))
    for layer in crown[-2:0:-1]:
        outer = _outer(layer, outer, depth)
    outer = _outer(crown[0], outer, depth, tops=True)
    for layer in trees[-2:0:-1]:
        outer = _outer(layer, outer, depth)

    def proofs(block, above, paths):
        folded = [fold(leaf, *path) for leaf, path in zip(block["received"], paths)]
        shown = ["".join(left + right for left, right in zip(*path)) for path in paths]
        found = pd.DataFrame({key: block["key"], "leaf": block["node"], "subroot": above["top"], "root": above["root"],
                              "proof_sha256": [digest(s) for s in shown], "folded_root": folded,
                              "verified": [f == above["root"] for f in folded]})
        return found.assign(lefts=[p[0] for p in paths], rights=[p[1] for p in paths]) if keep_siblings else found

    texts = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
    schema = T.StructType([T.StructField(key, rows.schema[key].dataType)] + [T.StructField(c, T.StringType()) for c in texts]
                          + [T.StructField("verified", T.BooleanType())]
                          + [T.StructField(c, T.ArrayType(T.StringType())) for c in ("lefts", "rights")[:2 * keep_siblings]])
    return _meet(trees[0], outer, depth, proofs, schema)
