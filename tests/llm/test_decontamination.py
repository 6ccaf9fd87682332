"""Benchmark passages: recall on edited copies, exact edit counts, odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from creditflow.llm import decontamination
from creditflow.llm.decontamination import mark_leaks


def edit_distance(item, text):
    """Fewest edits between the item and any prefix of the text."""
    row = list(range(len(text) + 1))
    for i, word in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j - 1] + (word != other), row[j] + 1, new[j - 1] + 1))
        row = new
    return min(row)


def planted(edits_of):
    """Made-up items and documents that hold each item with a number of edits."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(3000)] + ["the", "of", "and"] * 500
    items = [(n, rng.choices(words, k=rng.randint(16, 60))) for n in range(150)]
    docs = []
    for n, item in items:
        copy = list(item)
        for _ in range(edits_of(len(item))):
            place = rng.randrange(len(copy))
            copy[place:place + 1] = rng.choice([[], [rng.choice(words)], [copy[place], rng.choice(words)]])
        docs.append((n, " ".join(rng.choices(words, k=rng.randint(0, 300)) + copy + rng.choices(words, k=100)).title()))
    docs += [(1000 + n, " ".join(rng.choices(words, k=400))) for n in range(100)]
    return items, docs


def leaks(spark, items, docs):
    found = mark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame([(n, " ".join(w)) for n, w in items], "item_id long, text string"))
    return {r.doc_id: {e.item_id: (e.start, e.edits) for e in r.leaks} for r in found.collect()}


def test_verbatim_passages_are_all_found(spark):
    items, docs = planted(lambda size: 0)
    found = leaks(spark, items, docs)
    assert {n: set(hits) for n, hits in found.items()} == {n: {n} if n < 1000 else set() for n, _ in docs}
    assert all(e == 0 for hits in found.values() for _, e in hits.values())


def test_edited_passages_are_found_and_measured(spark):
    items, docs = planted(lambda size: size // 12)
    found, texts = leaks(spark, items, docs), dict(docs)
    assert sum(n in found[n] for n, _ in items) >= 0.95 * len(items)
    for n, item in items:
        if n in found[n]:
            start, edits = found[n][n]
            assert edits == edit_distance(item, texts[n].lower().split()[start:start + 2 * len(item)]) <= 0.15 * len(item)
    assert not any(found[n] for n in found if n >= 1000)


@pytest.mark.parametrize("size", [8, 12, 20, 40, 80, 160, 320])
def test_items_of_any_length_are_found_at_the_limit(size):
    rng = random.Random(size)
    words = [f"w{i}" for i in range(3000)] + ["the", "of", "and"] * 200
    items = [rng.choices(words, k=size) for _ in range(60)]
    texts = []
    for item in items:
        copy = list(item)
        for _ in range(size * 15 // 100):
            place = rng.randrange(len(copy))
            copy[place:place + 1] = rng.choice([[], [rng.choice(words)], [copy[place], rng.choice(words)]])
        texts.append(" ".join(rng.choices(words, k=50) + copy + rng.choices(words, k=50)))
    found = decontamination.ItemIndex.build([(n, " ".join(item)) for n, item in enumerate(items)]).find(texts)
    assert sum(n in hits for n, hits in enumerate(found)) >= 0.9 * len(items)


def test_odd_rows_and_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 2)
    text = "one two three four five six seven eight nine ten"
    items = [(1, text.split()), (1, text.split()), (2, text.upper().split()), (3, ["short"]), (None, text.split())]
    found = leaks(spark, items, [(1, text), (2, None), (3, ""), (4, f"{text} {text}"), (5, "short")])
    assert found == {1: {1: (0, 0), 2: (0, 0)}, 2: {}, 3: {}, 4: {1: (0, 0), 2: (0, 0)}, 5: {3: (0, 0)}}
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string").withColumn("leaks", F.lit("clash"))
    empty = mark_leaks(docs, spark.createDataFrame([], "item_id long, text string")).collect()
    assert [r.leaks for r in empty] == [[]]
