"""Merkle manifest of a dataset: one root for all rows, and a witness for each.

The rows of a group are the leaves of a binary tree, and the roots of all
groups those of a last one. Leaves are appended in order. An appended leaf
opens a tree of its own; two open trees of equal height complete one another,
and the root of each is what the witnesses of the other's leaves still lacked.
A task appends an aligned block of leaves. The roots of blocks are then
appended in the same way, and their witnesses extend those of the leaves.

Digests are SHA-256 of the joined lower-case hexadecimal digests below. A tree
without a partner on its level is hashed alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from creditflow.llm.grouped import stored
from creditflow.operators.ordering import in_order

# A task appends blocks of 2 ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 12
WITNESS = ArrayType(StructType().add("left", "string").add("right", "string"))
ALONE = {"left": None, "right": None}


def row_digest(*columns: str) -> Column:
    """SHA-256 of a row: `-` for each null, else the value's length in UTF-8 bytes, a colon and the value."""
    values = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values)), 256)


class OpenTrees:
    """Complete trees of falling height, and the witness so far of each leaf below them."""

    def __init__(self) -> None:
        self.trees: list[tuple[int, str, int]] = []  # height, root, first leaf
        self.witnesses: list[list[dict]] = []

    def append(self, leaf: str) -> None:
        self.trees.append((0, leaf, len(self.witnesses)))
        self.witnesses.append([])
        self._complete()

    def _complete(self) -> None:
        """Join the last trees while they are of equal height."""
        while len(self.trees) > 1 and self.trees[-1][0] == self.trees[-2][0]:
            (height, left, first), (_, right, middle) = self.trees[-2:]
            self._extend(first, middle, {"left": None, "right": right})
            self._extend(middle, len(self.witnesses), {"left": left, "right": None})
            self.trees[-2:] = [(height + 1, sha256((left + right).encode()).hexdigest(), first)]

    def _extend(self, first: int, end: int, sibling: dict) -> None:
        for witness in self.witnesses[first:end]:
            witness.append(sibling)

    def close(self, height: int) -> str:
        """Root of all leaves, at the given height or higher."""
        while len(self.trees) > 1 or self.trees[0][0] < height:
            low, root, first = self.trees.pop()
            self._extend(first, len(self.witnesses), ALONE)
            self.trees.append((low + 1, sha256(root.encode()).hexdigest(), first))
            self._complete()
        return self.trees[0][1]


def _append_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Witness of every row in its block, and the root of the block."""
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))

    def appended(block: pa.Table) -> Iterator[pa.RecordBatch]:
        trees, members = OpenTrees(), block["members"][0].as_py()
        for leaf in block["digest"].to_pylist():
            trees.append(leaf)
        root = trees.close(min(BLOCK_LEVELS, (members - 1).bit_length()))
        table = block.append_column("witness", pa.array(trees.witnesses, kind)).append_column("root", pa.array([root] * len(block)))
        yield from table.combine_chunks().to_batches()

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        starts = np.flatnonzero(table["place"].to_numpy() % (1 << BLOCK_LEVELS) == 0)
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            yield from appended(table.slice(start, end - start))
        held = table.slice(starts[-1])
    if held is not None:
        yield from appended(held)


def witnesses(leaves: DataFrame, group: str) -> DataFrame:
    """Add `witness` and `root` to leaves with `digest`, `place` and `members` of their group.

    Every pass leaves one row of each block of the last one, so a few passes
    are enough for any number of leaves.
    """
    spark = leaves.sparkSession
    block = F.shiftright("place", BLOCK_LEVELS)
    levels = []
    while True:
        dealt = leaves.withColumn("block", block).repartition(group, "block").sortWithinPartitions(group, "place")
        schema = StructType([*dealt.schema.fields]).add("witness", WITNESS).add("root", "string")
        levels.append(stored(dealt.mapInArrow(_append_blocks, schema), spark, "witnesses"))
        if levels[-1].where(F.col("members") > 1 << BLOCK_LEVELS).isEmpty():
            break
        leaves = (levels[-1].where(F.col("place") % (1 << BLOCK_LEVELS) == 0)
                  .select(group, F.col("root").alias("digest"), F.col("block").alias("place"),
                          F.ceil(F.col("members") / (1 << BLOCK_LEVELS)).alias("members")))
    found = levels.pop()
    while levels:
        upper = found.select(F.col(group).alias("upper_group"), F.col("place").alias("upper_place"),
                             F.col("witness").alias("upper_witness"), F.col("root").alias("upper_root"))
        found = levels.pop()
        found = (found.join(upper, found[group].eqNullSafe(F.col("upper_group")) & (F.col("block") == F.col("upper_place")))
                 .withColumn("witness", F.concat("witness", "upper_witness")).withColumn("root", F.col("upper_root"))
                 .select(found.columns))
    return found.drop("block")


def manifest(rows: DataFrame, group: str, order: list[str], digest: str = "leaf") -> DataFrame:
    """Add `subroot` (of the row's group), `root` (of all groups) and `witness` to rows with a digest.

    `witness` holds, from the leaf up to the root, the sibling on each level:
    `left` or `right` of the path, both null where there is none. Leaves are
    ordered by `order`, then by digest, and groups by their name, nulls first.
    Repeated rows are leaves of their own. A table without rows has no root.
    Columns called subroot, root or witness are replaced; all others stay.
    """
    rows = rows.drop("subroot", "root", "witness")
    packed = rows.select(F.col(group).alias("group"), F.col(digest).alias("digest"), F.struct(*order).alias("order"),
                         F.struct(*rows.columns).alias("row"))
    leaves = witnesses(in_order(packed, "group", ["order", "digest"], "leaves").drop("order"), "group")
    tops = leaves.where("place = 0").select("group", F.col("root").alias("digest"), F.lit(0).alias("all"))
    tops = witnesses(in_order(tops, "all", ["group"], "subroots"), "all").select(
        F.col("group").alias("top"), F.col("witness").alias("top_witness"), F.col("root").alias("top_root"))
    return (leaves.join(tops, F.col("group").eqNullSafe(F.col("top")))
            .select("row.*", F.col("root").alias("subroot"), F.col("top_root").alias("root"),
                    F.concat("witness", "top_witness").alias("witness")))


def folded(leaf: Column, witness: str = "witness") -> Column:
    """The root that a leaf and the siblings of its witness lead to."""
    def above(node: Column, sibling: Column) -> Column:
        return F.sha2(F.concat(F.coalesce(sibling["left"], F.lit("")), node, F.coalesce(sibling["right"], F.lit(""))), 256)

    return F.aggregate(witness, leaf, above)


def proof_digest(witness: str = "witness") -> Column:
    """SHA-256 of all siblings of a witness, from the leaf up."""
    return F.sha2(F.array_join(F.transform(witness, lambda s: F.coalesce(s["left"], s["right"], F.lit(""))), ""), 256)
