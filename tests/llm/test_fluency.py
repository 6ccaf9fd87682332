"""Character model: probabilities add up to one, shards agree, junk stands out."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditflow.llm import fluency

TEXTS = ["the cat sat on the mat", "the dog sat on the cat", "a cat and a dog", "", None, "the mat"]


@pytest.fixture(scope="module")
def model(spark):
    return fluency.learn_model(spark.createDataFrame([(t,) for t in TEXTS], "text string")).cache()


def test_probabilities_add_up_to_one(model):
    shards = fluency.write_shards(model)
    assert shards.count == 1
    shard = fluency.read_shard(shards, 0)
    letters = sorted({c for t in TEXTS for c in t or ""})
    for context in ("", "th", "the ", "a cat", "zz", "xthe"):
        before = shard.sums([context])[0]
        after = np.exp(shard.sums([context + c for c in [*letters, "€"]]) - before)
        assert after.sum() == pytest.approx(1)


def test_shards_give_the_same_perplexity(spark, model, monkeypatch):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, "qqq ÿ", "x" * 9000])], "n int, text string")
    whole = {r.n: r.perplexity for r in fluency.perplexity(docs, model).collect()}
    monkeypatch.setattr(fluency, "SHARD_ROWS", 60)
    monkeypatch.setattr(fluency, "WINDOW_BYTES", 100)
    parts = {r.n: r.perplexity for r in fluency.perplexity(docs.withColumn("level", F.lit(1)), model).collect()}
    assert whole[3] is None and whole[4] is None
    assert {n: p and pytest.approx(p) for n, p in whole.items()} == parts
    assert whole[0] < 6 < whole[6] and all(p is None or math.isfinite(p) for p in whole.values())


def plain_perplexity(learned, text):
    """Perplexity by the definition: interpolated orders 5 to 1, three discounts each."""
    def grams(t):
        padded = fluency.BEGIN * 4 + t
        return [padded[i:i + 5] for i in range(len(t))]

    counts = {5: Counter(g for t in learned for g in grams(t or ""))}
    for size in range(4, 0, -1):
        counts[size] = Counter(g[1:] for g in counts[size + 1])
    discounts = {}
    for size, table in counts.items():
        n = [sum(v == i for v in table.values()) for i in range(5)]
        y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5
        # Where no gram is seen so often or once more, half of its count is taken.
        discounts[size] = [0, *(min(max(i - (i + 1) * y * n[i + 1] / n[i], 0.1), i - 0.1) if n[i] * n[i + 1] else i / 2 for i in (1, 2, 3))]

    def chance(gram):
        if not gram:
            return 1 / (len(counts[1]) + 1)
        size = len(gram)
        after = {g: n for g, n in counts[size].items() if g[:-1] == gram[:-1]}
        if not after:
            return chance(gram[1:])
        taken = {g: discounts[size][min(n, 3)] for g, n in after.items()}
        own = after[gram] - taken[gram] if gram in after else 0
        return (own + sum(taken.values()) * chance(gram[1:])) / sum(after.values())

    return math.exp(-sum(math.log(chance(g)) for g in grams(text)) / len(text))


def test_perplexity_matches_the_definition(spark):
    rng = random.Random(2)
    learned = [*TEXTS, *("".join(rng.choices("abcdefgh é😀", [30, 20, 9, 5, 3, 2, 1, 1, 9, 1, 1], k=rng.randrange(60))) for _ in range(60))]
    model = fluency.learn_model(spark.createDataFrame([(t,) for t in learned], "text string").repartition(3))
    asked = [*filter(None, learned[:20]), "zzz", "a", "bad cab 😀€", "the cat sat " * 5]
    found = fluency.perplexity(spark.createDataFrame([(t,) for t in asked], "text string"), model).collect()
    assert {r.text: r.perplexity for r in found} == pytest.approx({t: plain_perplexity(learned, t) for t in asked})


def test_junk_is_rejected_by_language(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        words = ["house", "garden", "water", "the", "over"] if i % 2 else ["maison", "jardin", "eau", "le", "sur"]
        junk = i % 20 == 0
        rows.append((i, "".join(rng.choices("#$%qzx0", k=80)) if junk else " ".join(rng.choices(words, k=20)), "en" if i % 2 else "fr", junk))
    rows += [(900, None, "en", True), (901, "the house", None, False), (902, "the water", "xx", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, junk boolean")
    found = {r.doc_id: r.kept for r in fluency.judge_fluency(docs, docs.where("not junk and doc_id < 300")).collect()}
    assert not any(found[i] for i, _, _, junk in rows if junk)
    # The limit of few judges is their maximum, which one in 25 new documents exceeds.
    assert sum(not found[i] for i, _, _, junk in rows if not junk) <= 30


def test_texts_of_ids(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in [*range(5000), 7, None]], "doc_id long, text string")
    ids = spark.createDataFrame([(i,) for i in [*range(0, 9000, 7), None]], "doc_id long")
    found = fluency.texts_of(docs, ids)
    assert sorted(r.doc_id for r in found.collect()) == sorted([*range(0, 5000, 7), 7])
    assert fluency.texts_of(docs, ids.limit(0)).count() == 0
