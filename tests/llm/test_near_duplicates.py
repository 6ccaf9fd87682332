"""Near-duplicate components against a comparison of all pairs."""

import random
import re

from pyspark.sql import functions as F

from creditflow.llm.grouped import components
from creditflow.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string"


def word_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows):
    sets = {i: word_shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def made_up_corpus(seed, families, copies):
    """Invented word sequences with exact copies, edited copies and a common passage."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    common = rng.choices(words, k=40)
    rows = []
    for family in range(families):
        base = rng.choices(words, k=rng.randint(20, 200)) + (common if family % 2 else [])
        for copy in range(copies if family else copies * 12):
            text = list(base)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append(" ".join(text).upper() if copy % 5 == 0 else " ".join(text))
    rng.shuffle(rows)
    return list(enumerate(rows))


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_components_equal_all_pairs(spark):
    rows = made_up_corpus(5, 25, 6)
    rows += [(1000, None), (1001, ""), (1002, " \n"), (1003, "one two"), (1004, "ONE\ttwo"), (1005, "two one")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("root", F.lit("clash")).withColumn("node", F.lit(1))
    assert result(near_duplicates(docs)) == all_pairs(rows)


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    from creditflow.llm import near_duplicates as module
    monkeypatch.setattr(module, "PART_ROWS", 8)
    rows = made_up_corpus(6, 8, 5)
    assert result(near_duplicates(spark.createDataFrame(rows, SCHEMA))) == all_pairs(rows)


def test_repeated_and_missing_ids(spark):
    text = "a b c d e f g h"
    rows = [(1, text), (1, text), (2, text), (None, text), (None, None)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (0, 1, True), (1, 1, True), (1, 1, True), (2, 1, False)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_long_chain(spark):
    chain = list(range(60))
    random.Random(2).shuffle(chain)
    edges = spark.createDataFrame([*zip(chain[:-1], chain[1:], strict=True), (100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components(edges, spark, "chain").collect()}
    assert found == {**{i: 0 for i in range(1, 60)}, 101: 100}
