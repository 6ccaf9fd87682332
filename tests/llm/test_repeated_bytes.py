"""Removed bytes against a count of all windows."""

import random
import tracemalloc
from collections import Counter
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import functions as F

from creditflow.llm import repeated_bytes as module


def plain(rows):
    texts = [(t or "").encode() for _, t in rows]
    times = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    out = []
    for (key, _), text in zip(rows, texts, strict=True):
        gone, spans, end = bytearray(len(text)), 0, -1
        for i in range(len(text) - 199):
            if times[text[i:i + 200]] > 1:
                spans += i > end
                end = i + 200
                gone[i:end] = b"\1" * 200
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        out.append((key, sha256(text).hexdigest(), len(text), sum(gone), spans, kept if sum(gone) else None))
    return sorted(out, key=str)


def check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("clash"))
    found = [(r.doc_id, r.digest, r.n_bytes, r.n_removed, r.n_spans, None if r.kept is None else bytes(r.kept))
             for r in module.repeated_bytes(docs).collect()]
    assert sorted(found, key=str) == plain(rows)


def made_up_rows():
    """Invented texts with shared passages, copies, near copies and periodic runs."""
    rng = random.Random(3)
    letters = "abcdefgh éß\0"
    passages = ["".join(rng.choices(letters, k=n)) for n in (150, 190, 200, 230, 700)]
    rows = []
    for i in range(120):
        text = "".join(rng.choices(letters, k=rng.randint(0, 900)))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(text))
            text = text[:at] + rng.choice(passages) + text[at:]
        rows.append((i, text))
    long = "".join(rng.choices(letters, k=3000))
    rows += [(200 + i, long[:i * 90] + "X" + long[i * 90 + i % 2:]) for i in range(30)]
    return rows + [(300, rows[5][1]), (301, "a" * 900), (302, "ab" * 300), (303, "x" * 200), (304, "x" * 199), (305, "a" * 201 + "\0" * 400),
                   (306, "line of text\n" * 50)]


def test_removed_bytes_equal_window_counts(spark):
    check(spark, made_up_rows())


def test_large_buckets_are_counted_window_by_window(spark, monkeypatch):
    monkeypatch.setattr(module, "LARGEST_BUCKET", 2)
    check(spark, made_up_rows())


def test_odd_rows(spark):
    text = "".join(map(str, range(200)))
    check(spark, [(1, text), (1, text), (2, None), (3, ""), (None, text + " end"), (None, None), (4, "short")])
    check(spark, [])


def test_very_long_texts_are_read_in_sections(spark):
    rng = random.Random(8)
    long, passage = "".join(rng.choices("abcdefghij", k=2_300_000)), "".join(rng.choices("klmnop", k=900))
    rows = [(1, long[:999_500] + passage + long[999_500:]), (2, "y" * 2_500_000), (3, "start " + passage)]
    found = {r.doc_id: (r.n_removed, r.n_spans) for r in module.repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (900, 1), 2: (2_500_000, 1), 3: (900, 1)}


def test_splitting_texts_needs_little_memory():
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefghij", k=2000)).encode() for _ in range(1500)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts, pa.binary())], ["doc_id", "text"])
    tracemalloc.start()
    try:
        rows = sum(len(part) for part in module._split(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == len(texts)
    assert peak < 50_000_000, peak
