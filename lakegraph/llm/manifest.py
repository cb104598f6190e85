"""Merkle manifest of a dataset, with a version of the tree for every changed document.

Documents are leaves, one tree for each language; the roots of these trees are the leaves of the
tree over the whole dataset. A node is the hash of its two children, or of one where the last has
no partner. Leaves are dealt to tasks in aligned blocks of 256: a block's subtree needs nothing
else, and the roots of the blocks are the leaves of the next round, until one block is left.

The tree is persistent. A changed leaf makes a version that copies the nodes from the leaf to the
root and shares all others with the tree as it was: first within its block, then along the path of
its block. So the size of a version grows with the tree's height, not with the dataset.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakegraph.sources.store import materialize

BITS = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "top string, left array<string>, right array<string>, copied array<string>"


def leaf_digest(**changed: Column) -> Column:
    """Lowercase hex SHA-256 of a document's fields, each ``-`` if null, else byte count, ``:`` and value.

    ``changed`` gives other values in place of columns.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def numbered(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """df with ``pos``, each row's place in its group from 0 on, nulls first.

    The rows are sorted into ranges; only the ranges' row counts are added up in one place per group.
    """
    placed = materialize(df.repartitionByRange(*group, *order).withColumn("_part", F.spark_partition_id()), "manifest-order")
    counts = placed.groupBy("_part", *group).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*group).orderBy("_part")) - F.col("_n")
    starts = counts.select(F.col("_part").alias("_p"), before.alias("_before"), *[F.col(g).alias(f"_{g}") for g in group])
    same = F.col("_part") == F.col("_p")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    place = F.row_number().over(Window.partitionBy("_part", *group).orderBy(*order))
    return (placed.withColumn("_place", place).join(starts, same)
            .select(*df.columns, (F.col("_before") + F.col("_place") - 1).alias("pos")))


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _block(table: pa.Table) -> pa.Table:
    """One block's subtree: its root, each leaf's siblings by level, and the nodes copied for a changed leaf."""
    table = table.sort_by("pos")
    size = table["size"][0].as_py()
    levels = [table["digest"].to_pylist()]
    for _ in range(BITS if size > 1 << BITS else (size - 1).bit_length()):
        below = levels[-1]
        levels.append([_hash("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    lefts, rights, copies = [], [], []
    for i, node in enumerate(table["changed"].to_pylist()):
        left = [level[(i >> n) - 1] if i >> n & 1 else "" for n, level in enumerate(levels[:-1])]
        right = ["".join(level[(i >> n) + 1:(i >> n) + 2]) if not i >> n & 1 else "" for n, level in enumerate(levels[:-1])]
        copied = None if node is None else []
        if node is not None:
            for before, after in zip(left, right):
                node = _hash(before + node + after)
                copied.append(node)
        lefts.append(left)
        rights.append(right)
        copies.append(copied)
    many = pa.list_(pa.string())
    made = [pa.array([levels[-1][0]] * len(table), pa.string()), *[pa.array(c, many) for c in (lefts, rights, copies)]]
    for name, column in zip(("top", "left", "right", "copied"), made):
        table = table.append_column(name, column)
    return table


def _climb(start: Column, left: str, right: str) -> Column:
    """The nodes from ``start`` upwards, itself first, given the siblings of each level."""
    step = lambda path, pair: F.concat(path, F.array(F.sha2(F.concat(pair[left], F.element_at(path, -1), pair[right]), 256)))
    return F.aggregate(F.arrays_zip(left, right), F.array(start), step)


def _joined(lower: DataFrame, upper: DataFrame, on: list[str]) -> DataFrame:
    """Paths of ``lower`` continued by those of the trees above, which hold their tops as leaves."""
    above = upper.select(*on, F.col("top").alias("_top"), F.col("left").alias("_left"), F.col("right").alias("_right"))
    reached = F.coalesce(F.try_element_at("copied", F.lit(-1)), "changed")
    further = F.slice(_climb(reached, "_left", "_right"), 2, F.size("_left") + 1)
    return lower.join(above, on).select(
        *[c for c in lower.columns if c not in ("top", "left", "right", "copied")], F.col("_top").alias("top"),
        F.concat("left", "_left").alias("left"), F.concat("right", "_right").alias("right"),
        F.when(F.col("changed").isNotNull(), F.concat("copied", further)).alias("copied"))


def _paths(nodes: DataFrame) -> DataFrame:
    """Leaves (``tree``, ``size`` of the tree, ``pos``, ``digest``, ``changed``, others) with their paths to the root."""
    schema = StructType([*nodes.schema.fields, *StructType.fromDDL(STEPS).fields])
    blocks = materialize(nodes.groupBy("tree", F.shiftright("pos", BITS).alias("block")).applyInArrow(_block, schema), "manifest-blocks")
    if blocks.where(F.col("size") > 1 << BITS).isEmpty():
        return blocks
    blocks = blocks.withColumn("block", F.shiftright("pos", BITS))
    tops = blocks.where(F.col("pos") % (1 << BITS) == 0).select(
        "tree", F.shiftright(F.col("size") + ((1 << BITS) - 1), BITS).alias("size"), F.col("block").alias("pos"),
        F.col("top").alias("digest"), F.lit(None).cast("string").alias("changed"))
    return _joined(blocks, _paths(tops).withColumnRenamed("pos", "block"), ["tree", "block"]).drop("block")


def tree_versions(leaves: DataFrame) -> DataFrame:
    """The manifest of leaves (``doc_id``, ``lang``, ``leaf``, ``changed``: the digest as it is now, or null).

    Adds ``subroot`` and ``root``; ``left`` and ``right``, the siblings at each level from the leaf
    upwards, empty where there is none; ``copied``, the nodes of the version that a changed leaf
    makes, null for others; ``folded_root``, recomputed from the leaf as it is now; and ``verified``,
    whether that is the root. Rows that share an id are leaves of their own, in order of their
    digests; null ids and languages come first. No leaves give no rows.
    """
    placed = numbered(leaves.select("doc_id", "lang", "leaf", "changed"), ["lang"], ["doc_id", "leaf", "changed"])
    trees = numbered(leaves.groupBy("lang").agg(F.count("*").alias("size")), [], ["lang"])
    trees = trees.select(F.col("lang").alias("_lang"), "size", F.col("pos").alias("tree"))
    own = _paths(placed.join(trees, F.col("lang").eqNullSafe(F.col("_lang")))
                 .select("tree", "size", "pos", F.col("leaf").alias("digest"), "changed", "doc_id", "lang"))
    tops = own.where("pos = 0").select(F.col("tree").alias("pos"), F.col("top").alias("digest"))
    above = _paths(tops.select(F.lit(0).cast("long").alias("tree"), F.lit(trees.count()).cast("long").alias("size"), "pos", "digest",
                               F.lit(None).cast("string").alias("changed")))
    whole = _joined(own.withColumn("subroot", F.col("top")), above.drop("tree").withColumnRenamed("pos", "tree"), ["tree"])
    folded = F.when(F.col("changed").isNull(), F.element_at(_climb(F.col("digest"), "left", "right"), -1)).otherwise(
        F.coalesce(F.try_element_at("copied", F.lit(-1)), "changed"))
    return whole.select("doc_id", "lang", F.col("digest").alias("leaf"), "changed", "subroot", F.col("top").alias("root"),
                        "left", "right", "copied", folded.alias("folded_root"), (folded == F.col("top")).alias("verified"))


def dataset_manifest(docs: DataFrame) -> DataFrame:
    """The manifest of documents as they are: ``tree_versions`` without changes."""
    return tree_versions(docs.select("doc_id", "lang", leaf_digest().alias("leaf"), F.lit(None).cast("string").alias("changed")))
