"""Removed passages against a count of all windows."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from creditflow.llm import repeated_passages as module
from creditflow.llm.grouped import join_spread


def plain(rows):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    times = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    out = []
    for (key, _), words in zip(rows, split, strict=True):
        gone = {i + k for i in range(len(words) - 34) if times[tuple(words[i:i + 35])] > 1 for k in range(35)}
        out.append((key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


def found(spark, rows):
    cut, whole = module.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").withColumn("words", F.lit("clash")))
    return (sorted(map(tuple, cut.collect()), key=str), {(r.doc_id, r.n_words, r.kept_sha256) for r in whole.collect()})


def check(spark, rows):
    from hashlib import sha256
    cut, whole = found(spark, rows)
    expected = plain(rows)
    assert cut == [r for r in expected if r[2]]
    assert whole == {(k, n, sha256(t.encode()).hexdigest()) for k, n, gone, t in expected if not gone}


def made_up_rows():
    """Invented texts with shared passages, copies, near copies and periodic runs."""
    rng = random.Random(9)
    words = [f"w{i}" for i in range(400)] + ["the"] * 200
    passages = [rng.choices(words, k=n) for n in (34, 35, 36, 60, 120)]
    rows = []
    for i in range(150):
        text = rng.choices(words, k=rng.randint(0, 150))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(text))
            text[at:at] = rng.choice(passages)
        rows.append((i, " \n".join(text)))
    rows += [(200, rows[0][1]), (201, rows[1][1] + " more"), (202, "a " * 500), (203, "a b c " * 30), (204, "x " * 36), (205, "y " * 35)]
    return rows


def test_removed_words_equal_window_counts(spark):
    check(spark, made_up_rows())


def test_large_buckets_are_counted_window_by_window(spark, monkeypatch):
    monkeypatch.setattr(module, "LARGEST_BUCKET", 3)
    check(spark, made_up_rows())


def test_odd_rows(spark):
    text = " ".join(f"v{i}" for i in range(40))
    check(spark, [(1, text), (1, text), (2, None), (3, ""), (None, text + " end"), (None, None), (4, "short")])
    assert found(spark, []) == ([], set())


def test_rows_of_a_heavy_key_are_spread(spark):
    rows = spark.range(5000).select((F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1500)).alias("key"), "id")
    counts = rows.groupBy("key").count().where("count > 1")
    joined = join_spread(rows, counts, ["key"])
    assert joined.columns == ["key", "id", "count"]
    assert sorted(joined.collect()) == sorted(rows.join(counts, "key").collect())
    assert join_spread(rows.limit(0), counts.limit(0), ["key"]).count() == 0
