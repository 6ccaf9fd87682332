"""Text statistics against plain counting, and rules learned from made-up labels."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from creditflow.llm.quality_rules import learn_rules, rule_number, text_statistics, with_measures

WORD = r"[^\x20\x09-\x0D]+"


def plain_statistics(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_plain_counts(spark):
    rng = random.Random(1)
    parts = ["a", "b", "the", "é🎉", "#", "|", " ", " ", "\n", "\t", "\x0b", "\r\n", " ", "\x1c"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(800)]
    texts += [None, "", "a b c", "a a a", "a a a a", "x y z " * 3000, "one\none\n\n \none"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("words", F.lit("clash"))
    found = {r.doc_id: tuple(r)[1:] for r in text_statistics(df).collect()}
    assert found == {i: plain_statistics(t) for i, t in enumerate(texts)}


def test_rules_separate_labelled_documents(spark):
    rng = random.Random(2)
    rows = []
    for i in range(900):
        words = [rng.choice(["alpha", "beta", "gamma", "delta", "eps"]) + str(rng.randint(0, 99)) for _ in range(80)]
        bad = i % 3 == 0
        rows.append((i, " ".join(w + "###" * (bad and i % 2) for w in words) + ("\nsame line" * 20 if bad and i % 2 == 0 else ""), int(not bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    measured = with_measures(text_statistics(docs))
    rules = learn_rules(measured, docs.select("doc_id", "quality"))
    judged = measured.withColumn("rule", rule_number(rules)).join(docs.select("doc_id", "quality"), "doc_id")
    assert judged.where((F.col("rule").isNull()) != (F.col("quality") == 1)).count() <= 9
    assert learn_rules(measured, docs.select("doc_id", "quality").limit(0)) == []
