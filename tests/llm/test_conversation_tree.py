"""Tree nodes against a dictionary of all prefixes."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from creditflow.llm import conversation_tree as module


def plain_tree(convs):
    """Rows of the tree of {conv_id: [(role, text), ...]}, from every prefix of every conversation."""
    members, ends = {}, {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[b] for b in below) if below else 1
        saved[node] = sum(saved[b] for b in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    return [(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children.get(node, [])), leaves[node], saved[node],
             len(ends.get(node, [])), sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest())
            for node, m in members.items()]


def check(spark, convs, **sizes):
    rows = [(c, i, role, text) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("clash"))
    found = module.conversation_tree(turns, spark.createDataFrame([(c,) for c in convs], "conv_id long"), **sizes)
    assert sorted(map(tuple, found.collect())) == sorted(plain_tree(convs))


def made_up_conversations():
    """Invented turns of few words, so that many conversations begin alike."""
    rng = random.Random(5)
    convs = {c: [(rng.choice("ua"), rng.choice(["yes", "no", "é"])) for _ in range(rng.choice([0, 1, 2, 3, 3, 9]))] for c in range(-5, 400)}
    long = [("u", f"t{i}") for i in range(30)]
    return convs | {500: long, 501: long, 502: long[:16], 503: long[:17] + [("a", "x")] * 9, 7: long[:20]}


def test_nodes_equal_all_prefixes(spark):
    check(spark, made_up_conversations())


def test_long_conversations_in_small_sections_and_shards(spark):
    check(spark, made_up_conversations(), section_turns=4, shard_size=16)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, None, None, None), (1, 0, "u", "x" * 50_000), (2, 3, "", ""), (2, 3, "", "")]
    found = module.conversation_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.depth, r.n_convs, r.n_ends) for r in found) == [(0, 2, 0), (1, 2, 0), (2, 2, 1), (3, 1, 1)]
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert module.conversation_tree(empty).collect() == []
    check(spark, {1: []})
