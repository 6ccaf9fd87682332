"""Removal of passages that occur more than once, found by word windows.

A window is a run of `WINDOW_WORDS` words. Equal windows have the same
minimiser, the least scrambled hash of their shorter word runs, so they meet
in one bucket; consecutive windows around one minimiser travel there as one
packed string of words. Three facts save most of that travel without losing a
window: a minimiser that occurs once has no repeated window; one whose strings
are all equal has only repeated ones; and the windows of a very frequent
minimiser with different strings are counted one by one, by a sum that is
taken before rows are exchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.grouped import join_spread, stored, whole_groups
from creditflow.llm.pieces import spans
from creditflow.llm.shingles import MIX, hash_words, rolling, scramble

WINDOW_WORDS = 35
MINIMISER_WORDS = 8
# A bucket with more strings than this is not sorted in one task.
LARGEST_BUCKET = 20_000
SECOND = np.uint64(0xA0761D6478BD642F)
PLACES = pa.list_(pa.struct([("minimiser", pa.int64()), ("content", pa.int64()), ("start", pa.int32()), ("windows", pa.int32())]))


def strings_of(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first window and number of windows of each packed string of a text."""
    runs = rolling(hashes, MINIMISER_WORDS)
    # The low bits hold the place, so equal runs in a window leave the first one.
    low = np.uint64((1 << len(runs).bit_length()) - 1)
    least = (runs & ~low) | np.arange(len(runs), dtype=np.uint64)
    size, wanted = 1, WINDOW_WORDS - MINIMISER_WORDS + 1
    while size < wanted:
        step = min(size, wanted - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    least = (least & low).astype(np.int64)
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    return runs[least[starts]], starts, np.diff(np.append(starts, len(least)))


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64."""
    up = np.full(count, MIX)
    down = np.full(count, np.uint64(pow(int(MIX), -1, 1 << 64)))
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word count, digest of all words, and packed strings of each text."""
    up, down = _powers(10_000)
    for batch in batches:
        for begin in range(0, len(batch), 1000):
            part = batch.slice(begin, 1000)
            counts, digests, sizes, columns = [], [], [], []
            for text in part.column("text"):
                words = (text.as_py() or b"").split()
                counts.append(len(words))
                digests.append(_digest(words))
                sizes.append(0)
                if len(words) >= WINDOW_WORDS:
                    hashes = hash_words(words)
                    minimiser, start, windows = strings_of(hashes)
                    if len(words) >= len(up):
                        up, down = _powers(2 * len(words))
                    # The words of a string are the digits of a number, cut out of that of the text.
                    sums = np.append(np.uint64(0), np.cumsum(hashes * up[:len(hashes)]))
                    content = scramble((sums[start + windows + WINDOW_WORDS - 1] - sums[start]) * down[start])
                    sizes[-1] = len(start)
                    columns.append((minimiser.view(np.int64), content.view(np.int64), start, windows))
            flat = [np.concatenate(c) for c in zip(*columns, strict=True)] if columns else [np.zeros(0, np.int64)] * 4
            structs = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(flat, PLACES.value_type, strict=True)],
                                                 fields=list(PLACES.value_type))
            offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column("row_key"), part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
                 pa.ListArray.from_arrays(offsets, structs)], ["row_key", "doc_id", "n_words", "kept_sha256", "strings"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each string that must be compared, as hashes."""
    for batch in batches:
        for begin in range(0, len(batch), 1000):
            part = batch.slice(begin, 1000)
            places = part.column("places")
            row = np.repeat(np.arange(len(part)), places.value_lengths().to_numpy())
            minimiser, start, windows, uniform, frequent = (
                c.to_numpy(zero_copy_only=False) for c in places.flatten().flatten())
            words, kept = [], np.flatnonzero(~uniform)
            for text, first, end in zip(part.column("text"), *np.searchsorted(row[kept], [range(len(part)), range(1, len(part) + 1)]), strict=True):
                hashes = hash_words(text.as_py().split())
                words += [hashes[s:e].tobytes() for s, e in zip(
                    start[kept[first:end]].tolist(), (start + windows + WINDOW_WORDS - 1)[kept[first:end]].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(minimiser[kept]), pa.array(part.column("row_key").to_numpy()[row[kept]]), pa.array(start[kept]),
                 pa.array(frequent[kept]), pa.array(words, pa.binary())], ["minimiser", "row_key", "start", "frequent", "words"])


def _windows(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Two independent hashes of every window, its row in the table and its number in the row."""
    raw = table["words"].to_pylist()
    sizes = np.array([len(w) // 8 for w in raw])
    flat = np.frombuffer(b"".join(raw), np.uint64)
    counts = sizes - WINDOW_WORDS + 1
    at = spans(np.cumsum(sizes) - sizes, counts)
    row = np.repeat(np.arange(len(raw)), counts)
    number = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
    return rolling(flat, WINDOW_WORDS)[at], rolling(scramble(flat + SECOND), WINDOW_WORDS)[at], row, number


def _count_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of the windows that occur twice or more in their bucket."""
    for table in whole_groups(batches, ["minimiser"], 20_000):
        first, second, row, number = _windows(table)
        order = np.lexsort((second, first))
        equal = (first[order][1:] == first[order][:-1]) & (second[order][1:] == second[order][:-1])
        found = np.sort(order[np.append(False, equal) | np.append(equal, False)])
        key, start = table["row_key"].to_numpy()[row[found]], table["start"].to_numpy()[row[found]] + number[found]
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(start, pa.int32()), pa.array(np.ones(len(key)), pa.int32())],
                                         ["row_key", "start", "windows"])


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, len(batch), 5000):
            part = batch.slice(begin, 5000)
            first, second, row, number = _windows(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(first.view(np.int64)), pa.array(second.view(np.int64)), pa.array(part["row_key"].to_numpy()[row]),
                 pa.array(part["start"].to_numpy()[row] + number, pa.int32())], ["first", "second", "row_key", "start"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words that repeated windows cover."""
    for batch in batches:
        for begin in range(0, len(batch), 1000):
            part = batch.slice(begin, 1000)
            found = part.column("found")
            ends = np.append(0, np.cumsum(found.value_lengths().to_numpy()))
            start, windows = (c.to_numpy() for c in found.flatten().flatten())
            counts, removed, texts = [], [], []
            for i, text in enumerate(part.column("text")):
                words = text.as_py().split()
                here = slice(ends[i], ends[i + 1])
                change = np.bincount(start[here], minlength=len(words) + 1)
                change -= np.bincount(start[here] + windows[here] + WINDOW_WORDS - 1, minlength=len(words) + 1)
                keep = np.cumsum(change[:-1]) == 0
                counts.append(len(words))
                removed.append(len(words) - int(np.count_nonzero(keep)))
                texts.append(b" ".join(compress(words, keep.tolist())))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])


def repeated_passages(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `docs` (doc_id, text) into texts with and without repeated windows.

    The first table has doc_id, n_words, n_removed and kept (the words that
    stay, joined by one space) of every text with a window that also starts
    elsewhere, in another row or the same one. The second has doc_id, n_words
    and kept_sha256 (of all words, joined by one space) of all other rows.

    Words are separated by ASCII white space and compared as they are. Null and
    empty texts have no words. Repeated rows repeat each other's windows. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    rows = stored(texts.mapInArrow(_split, "row_key long, doc_id long, n_words long, kept_sha256 string, "
                                   "strings array<struct<minimiser:long,content:long,start:int,windows:int>>"), spark, "strings")
    strings = rows.select("row_key", F.explode("strings").alias("one")).select("row_key", "one.*")
    buckets = stored(strings.groupBy("minimiser")
                     .agg(F.count("*").alias("times"), (F.min("content") == F.max("content")).alias("uniform")).where("times > 1")
                     .select("minimiser", "uniform", (F.col("times") > LARGEST_BUCKET).alias("frequent")), spark, "buckets")
    places = (strings.drop("content").join(buckets, "minimiser").groupBy("row_key")
              .agg(F.collect_list(F.struct("minimiser", "start", "windows", "uniform", "frequent")).alias("places")))
    doubtful = stored(texts.join(places, "row_key"), spark, "doubtful-texts")

    packed = stored(doubtful.where(F.exists("places", lambda p: ~p["uniform"])).select("row_key", "text", "places")
                    .mapInArrow(_pack, "minimiser long, row_key long, start int, frequent boolean, words binary"), spark, "packed")
    sorted_buckets = (packed.where("not frequent").repartition("minimiser").sortWithinPartitions("minimiser")
                      .select("minimiser", "row_key", "start", "words")
                      .mapInArrow(_count_sorted, "row_key long, start int, windows int"))
    single = packed.where("frequent").mapInArrow(_single_windows, "first long, second long, row_key long, start int")
    often = stored(single.groupBy("first", "second").count().where("count > 1"), spark, "frequent-windows")
    whole = (doubtful.select("row_key", F.explode("places").alias("one")).where("one.uniform")
             .select("row_key", "one.start", "one.windows"))
    found = (sorted_buckets.union(join_spread(single, often, ["first", "second"]).select("row_key", "start", F.lit(1)))
             .union(whole).groupBy("row_key").agg(F.collect_set(F.struct("start", "windows")).alias("found")))
    found = stored(found, spark, "repeated-windows")
    cut = (doubtful.drop("places").join(found, "row_key").select("doc_id", "text", "found")
           .mapInArrow(_remove, "doc_id long, n_words long, n_removed long, kept binary")
           .withColumn("kept", F.col("kept").cast("string")))
    return cut, rows.join(found, "row_key", "left_anti").select("doc_id", "n_words", "kept_sha256")
