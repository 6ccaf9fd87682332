"""Witnesses of small trees, also over several levels of blocks."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from creditflow.llm import merkle


def plain_root(level):
    while len(level) > 1:
        level = [sha256("".join(level[i:i + 2]).encode()).hexdigest() for i in range(0, len(level), 2)]
    return level[0]




@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 7, 8, 9, 13, 64])
def test_open_trees_close_to_the_plain_root(count):
    leaves, trees = [f"{i:064x}" for i in range(count)], merkle.OpenTrees()
    for leaf in leaves:
        trees.append(leaf)
    assert trees.close((count - 1).bit_length()) == plain_root(leaves)


def test_blocks_of_blocks(spark):
    """More leaves than one block holds, in groups of very different size."""
    rows = (spark.range(9000).withColumn("name", F.when(F.col("id") < 8500, "large").when(F.col("id") < 8501, None).otherwise("small"))
            .withColumn("leaf", F.sha2(F.col("id").cast("string"), 256)).withColumn("root", F.lit("clash")))
    found = merkle.manifest(rows, "name", ["id"]).withColumn("again", merkle.folded(F.col("leaf"))).collect()
    leaves = {name: [r.leaf for r in sorted(found, key=lambda r: r.id) if r.name == name] for name in (None, "large", "small")}
    assert len(found) == 9000 and {r.name: r.subroot for r in found} == {k: plain_root(v) for k, v in leaves.items()}
    assert {r.root for r in found} == {r.again for r in found} == {plain_root([plain_root(v) for v in leaves.values()])}


def test_odd_rows(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "b", None), (None, None, ""), (None, None, "y" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("leaf", merkle.row_digest("doc_id", "text"))
    found = merkle.manifest(docs, "lang", ["doc_id"]).withColumn("again", merkle.folded(F.col("leaf"))).collect()
    assert len(found) == 5 and all(r.again == r.root for r in found) and len({r.root for r in found}) == 1
    assert merkle.manifest(docs.limit(0), "lang", ["doc_id"]).collect() == []
