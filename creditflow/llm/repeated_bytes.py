"""Removal of byte strings that occur more than once, found by sorting suffixes.

A window is a run of WINDOW bytes. Equal windows have the same anchor, the
least scrambled run of ANCHOR bytes in them, at the same place. So consecutive
windows around one anchor travel as one string to the bucket of that anchor,
and the strings of a bucket are lined up at it. Their suffixes are then sorted
column by column, from the last to the first: every round puts one more byte
before each string's suffix. The bytes, read in the order of the suffixes, are
that column's part of the collection's Burrows-Wheeler transform; a stable sort
by them gives the next order, and the common prefix of two neighbours follows
from the least one between them in the order before. Two windows are equal if
their common prefix is as long as a window.

Whole texts that are equal, and equal strings, need no sorting: all their
windows are repeated, and one of them stands for all in the bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.grouped import stored, whole_groups
from creditflow.llm.pieces import blocks, spans
from creditflow.llm.shingles import MIX, scramble

WINDOW = 200
ANCHOR = 16
# Runs of ANCHOR bytes in a window; an anchor lies at most REACH - 1 bytes behind the start of its window.
REACH = WINDOW - ANCHOR + 1
# A bucket with more different strings than this is not sorted in one task.
LARGEST_BUCKET = 20_000
# A task needs about a hundred times as much memory for its arrays.
BLOCK_BYTES = 250_000
SECOND = np.uint64(0xA0761D6478BD642F)
STRING = [("anchor", pa.int64()), ("content", pa.int64()), ("place", pa.int64())]
RUN = [("start", pa.int32()), ("windows", pa.int32())]


def run_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ANCHOR bytes from each position on."""
    raw, count = data.tobytes(), len(data) - 7
    eight = np.empty(max(count, 0), np.uint64)
    for shift in range(min(8, max(count, 0))):
        eight[shift::8] = np.frombuffer(raw, "<u8", (count - shift + 7) // 8, shift)
    return scramble(eight[:-8] * MIX ^ scramble(eight[8:])) if count > 8 else np.zeros(0, np.uint64)


class Sums:
    """Hashes of any stretch of an array, from one sum over its start."""

    def __init__(self, values: np.ndarray) -> None:
        up, down = (np.full(len(values) + 1, np.uint64(base)) for base in (int(MIX), pow(int(MIX), -1, 1 << 64)))
        up[0] = down[0] = 1
        self.down = np.multiply.accumulate(down)
        self.sums = np.append(np.uint64(0), np.cumsum(values * np.multiply.accumulate(up)[:-1]))

    def stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return scramble((self.sums[end] - self.sums[start]) * self.down[start])


def strings_of(data: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
    """Strings of texts that lie one after the other: text, start in `data`, windows, and anchor."""
    runs = run_hashes(data)
    windows = np.maximum(sizes - WINDOW + 1, 0)
    places = spans(np.cumsum(sizes) - sizes, windows)
    if not len(places):
        return {k: np.zeros(0, np.int64) for k in ("text", "start", "windows", "behind", "anchor", "content")}
    # The place in the low half leaves the first of equal runs.
    least = (runs & ~np.uint64(0xFFFFFFFF)) | np.arange(len(runs), dtype=np.uint64)
    width = 1
    while width < REACH:
        step = min(width, REACH - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least[places] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(sizes)), windows)
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
    start, count = places[first], np.diff(np.append(first, len(places)))
    return {"text": text[first], "start": start, "windows": count, "behind": anchor[first] - start,
            "anchor": runs[anchor[first]].view(np.int64),
            "content": Sums(runs).stretch(start, start + count + REACH - 1).view(np.int64)}


def _in_sections(data: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
    """`strings_of` in steps of BLOCK_BYTES windows, if there is but one long text."""
    if len(sizes) != 1 or len(data) <= 2 * BLOCK_BYTES:
        return strings_of(data, sizes)
    parts = []
    for start in range(0, len(data) - WINDOW + 1, BLOCK_BYTES):
        section = data[start:start + BLOCK_BYTES + WINDOW - 1]
        parts.append(strings_of(section, np.array([len(section)])))
        parts[-1]["start"] += start
    return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}


def pack(start: np.ndarray, windows: np.ndarray, behind: np.ndarray) -> np.ndarray:
    """Start, windows (at most REACH) and way to the anchor of a string in one number."""
    return start << 16 | windows << 8 | behind


def unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return place >> 16, place >> 8 & 255, place & 255


def _lists(columns: list[np.ndarray], kinds: list, per_row: np.ndarray) -> pa.ListArray:
    structs = pa.StructArray.from_arrays([pa.array(c).cast(k) for c, (_, k) in zip(columns, kinds, strict=True)], names=[n for n, _ in kinds])
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(per_row)).astype(np.int32)), structs)


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each text, its different strings, and runs of windows that it repeats itself."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        for begin, end in blocks(lengths, BLOCK_BYTES):
            part, sizes = batch.slice(begin, end - begin), lengths[begin:end]
            texts = part["text"].to_pylist()
            found = _in_sections(np.frombuffer(b"".join(texts), np.uint8), sizes)
            found["start"] -= (np.cumsum(sizes) - sizes)[found["text"]]
            order = np.lexsort([found[k] for k in ("start", "windows", "content", "anchor", "text")])
            same = np.ones(max(len(order) - 1, 0), bool)
            for key in ("text", "anchor", "content", "windows"):
                same &= found[key][order][1:] == found[key][order][:-1]
            first, again = np.sort(order[np.append(True, ~same)[:len(order)]]), np.zeros(len(order), bool)
            again[order] = (np.append(False, same) | np.append(same, False))[:len(order)]
            text, start, windows = (found[k][again] for k in ("text", "start", "windows"))
            opens = np.append(True, (text[1:] != text[:-1]) | (start[1:] > start[:-1] + windows[:-1]))[:len(text)]
            head = np.flatnonzero(opens)
            last = np.append(head[1:], len(text))[:len(head)] - 1
            found["place"] = pack(found["start"], found["windows"], found["behind"])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([sha256(t).hexdigest() for t in texts]),
                 _lists([found[n][first] for n, _ in STRING], STRING, np.bincount(found["text"][first], minlength=len(part))),
                 _lists([start[head], start[last] + windows[last] - start[head]], RUN, np.bincount(text[head], minlength=len(part)))],
                ["doc_id", "digest", "strings", "own"])


def _cut_out(batches: Iterator[pa.RecordBatch], frequent: bool) -> Iterator[pa.RecordBatch]:
    """The bytes of each string that must be compared, in frequent buckets or in all others."""
    for batch in batches:
        for begin in range(0, len(batch), 500):
            part = batch.slice(begin, 500)
            row = np.repeat(np.arange(len(part)), part["places"].value_lengths().to_numpy())
            places = part["places"].flatten()
            kept = np.flatnonzero(places.field("frequent").to_numpy(zero_copy_only=False) == frequent)
            row, place = row[kept], places.field("place").to_numpy()[kept]
            start, windows, _ = unpack(place)
            texts = part["text"].to_pylist()
            data = [texts[r][s:e] for r, s, e in zip(row.tolist(), start.tolist(), (start + windows + WINDOW - 1).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part["number"].take(pa.array(row)), places.field("anchor").take(pa.array(kept)), pa.array(place), pa.array(data, pa.binary())],
                ["number", "anchor", "place", "data"])


def repeated_windows(data: list[bytes], behind: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For each column and string whether the window that starts there occurs in another string too.

    Strings are lined up so that their anchors begin in column REACH - 1.
    """
    count, sizes = len(data), np.array([len(d) for d in data])
    first = REACH - 1 - behind
    table = np.zeros((count, REACH - 1 + WINDOW), np.uint8)
    table.ravel()[spans(np.arange(count) * table.shape[1] + first, sizes)] = np.frombuffer(b"".join(data), np.uint8)
    columns = np.ascontiguousarray(table.T)
    found = np.zeros((REACH, count), bool)
    order, common = np.arange(count), np.zeros(count + 1, np.uint8)
    for column in range(len(columns) - 1, -1, -1):
        before = columns[column][order]
        turn = np.argsort(before, kind="stable")
        before = before[turn]
        # Of two neighbours with the same new byte, the least common prefix between their old places.
        between = np.minimum.reduceat(common, turn + 1)[:-1]
        common = np.zeros(count + 1, np.uint8)
        common[1:-1] = np.where(before[1:] == before[:-1], np.minimum(between, WINDOW - 1) + 1, 0)
        order = order[turn]
        if column < REACH and (common >= WINDOW).any():
            group = np.cumsum(common[:-1] < WINDOW) - 1
            starts = (first[order] <= column) & (column < (first + windows)[order])
            found[column, order] = starts & (np.bincount(group, starts)[group] > 1)
    return found


def _sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows in the strings of whole buckets."""
    for table in whole_groups(batches, ["anchor"], LARGEST_BUCKET):
        start, windows, behind = unpack(table["place"].to_numpy())
        found = repeated_windows(table["data"].to_pylist(), behind, windows).T
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        string, begin = np.nonzero(edge == 1)
        end = np.nonzero(edge == -1)[1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(table["number"].to_numpy()[string]), pa.array((start + behind)[string] + begin - REACH + 1, pa.int32()),
             pa.array(end - begin, pa.int32())], ["number", "start", "windows"])


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two independent hashes of every window."""
    for batch in batches:
        for begin in range(0, len(batch), 2000):
            part = batch.slice(begin, 2000)
            start, windows, _ = unpack(part["place"].to_numpy())
            runs = run_hashes(np.frombuffer(b"".join(part["data"].to_pylist()), np.uint8))
            sizes = windows + WINDOW - 1
            at = spans(np.cumsum(sizes) - sizes, windows)
            row = np.repeat(np.arange(len(part)), windows)
            keys = [Sums(values).stretch(at, at + REACH).view(np.int64) for values in (runs, scramble(runs + SECOND))]
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, keys), part["number"].take(pa.array(row)), pa.array(spans(start, windows), pa.int32())],
                ["one", "two", "number", "start"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes that repeated windows cover."""
    for batch in batches:
        for begin in range(0, len(batch), 500):
            part = batch.slice(begin, 500)
            removed, runs, kept = [], [], []
            for text, found in zip(part["text"].to_pylist(), part["found"].to_pylist(), strict=True):
                stay, end, count, gone = [], 0, 0, 0
                for start, stop in sorted((f["start"], f["start"] + f["windows"] + WINDOW - 1) for f in found):
                    if start > end or not count:
                        stay.append(text[end:start])
                        count += 1
                    gone += max(stop - max(start, end), 0)
                    end = max(end, stop)
                removed.append(gone)
                runs.append(count)
                kept.append(b"".join([*stay, text[end:]]))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["digest"], pa.array([len(t) for t in part["text"].to_pylist()], pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(runs, pa.int64()), pa.array(kept, pa.binary())], ["doc_id", "digest", "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_bytes(docs: DataFrame) -> DataFrame:
    """What stays of each text of `docs` (doc_id, text) without its repeated windows.

    Returns doc_id, digest (SHA-256 of the text), n_bytes, n_removed, n_spans
    (runs of removed bytes) and kept: the remaining bytes, which may begin or
    end within a character, or null if the whole text stays.

    Texts are compared as UTF-8 bytes. A window is repeated if it also starts
    anywhere else, in another row or the same one. Null texts count as empty.
    Repeated rows repeat each other. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = (docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
             .withColumn("n_bytes", F.length("text").cast("long")))
    runs = "array<struct<start:int,windows:int>>"
    different = (texts.where(F.col("n_bytes") >= WINDOW).select("doc_id", "text")
                 .mapInArrow(_split, f"doc_id long, digest string, strings array<struct<anchor:long,content:long,place:long>>, own {runs}")
                 .groupBy("digest").agg(F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("doc_id", "strings", "own"))))
    different = stored(different.withColumn("number", F.monotonically_increasing_id()), spark, "different-texts")

    # Only strings whose anchor occurs more than once can hold a repeated window.
    strings = different.select("number", F.explode("strings").alias("one")).select("number", "one.*")
    shared = strings.groupBy("anchor").agg(F.count("*").alias("times"), (F.min("content") != F.max("content")).alias("mixed")).where("times > 1")
    strings = stored(strings.join(shared.drop("times"), "anchor"), spark, "shared-strings")
    contents = stored(strings.where("mixed").groupBy("anchor", "content").agg(
        F.count("*").alias("times"), F.min(F.struct("number", "place")).alias("first")), spark, "contents")
    frequent = contents.groupBy("anchor").agg((F.count("*") > LARGEST_BUCKET).alias("frequent"))
    compared = (contents.join(frequent, "anchor").groupBy("first.number")
                .agg(F.collect_list(F.struct("anchor", "first.place", "frequent")).alias("places")))
    equal = (strings.where("not mixed").select("number", "place")
             .union(strings.join(contents.where("times > 1"), ["anchor", "content"]).select("number", "place"))
             .groupBy("number").agg(F.collect_list(F.struct(F.shiftright("place", 16).cast("int").alias("start"),
                                                            (F.shiftright("place", 8) % 256).cast("int").alias("windows"))).alias("equal")))
    wanted = (different.select("number", "digest", F.col("doc_id").alias("doc"), "copies", "own")
              .join(compared, "number", "left").join(equal, "number", "left")
              .withColumn("known", F.concat("own", F.coalesce("equal", F.array().cast(runs))))
              .where("places is not null or copies = 1 and size(known) > 0").drop("own", "equal"))
    keyed = texts.where(F.col("n_bytes") >= WINDOW).withColumn("sha", F.sha2("text", 256))
    doubtful = stored(keyed.join(wanted, (F.col("sha") == F.col("digest")) & F.col("doc_id").eqNullSafe(F.col("doc"))).drop("sha", "doc"),
                      spark, "doubtful-texts")

    def cut_out(frequent: bool) -> DataFrame:
        return (doubtful.where(F.exists("places", lambda p: p["frequent"] == frequent)).select("number", "text", "places")
                .mapInArrow(partial(_cut_out, frequent=frequent), "number long, anchor long, place long, data binary"))

    sorted_buckets = (cut_out(False).repartition("anchor").sortWithinPartitions("anchor")
                      .mapInArrow(_sort_buckets, "number long, start int, windows int"))
    single = cut_out(True).mapInArrow(_single_windows, "one long, two long, number long, start int")
    often = single.groupBy("one", "two").count().where("count > 1").drop("count")
    found = (sorted_buckets.union(single.join(often, ["one", "two"]).select("number", "start", F.lit(1)))
             .groupBy("number").agg(F.collect_set(F.struct("start", "windows")).alias("compared")))
    found = stored(doubtful.where("copies = 1").select("number", "digest", "known").join(found, "number", "left")
                   .select("number", "digest", F.concat("known", F.coalesce("compared", F.array().cast(runs))).alias("found"))
                   .where("size(found) > 0"), spark, "repeated-runs")
    cut = (doubtful.where("copies = 1").select("number", "doc_id", "digest", "text").join(found.select("number", "found"), "number")
           .mapInArrow(_remove, "doc_id long, digest string, n_bytes long, n_removed long, n_spans long, kept binary"))

    changed = different.where("copies > 1").select("digest", F.lit(True).alias("copied")).union(found.select("digest", F.lit(False)))
    others = (texts.select("doc_id", F.sha2("text", 256).alias("digest"), "n_bytes").join(changed, "digest", "left")
              .where(F.coalesce("copied", F.lit(True))))
    return cut.unionByName(others.select(
        "doc_id", "digest", "n_bytes", F.when(F.col("copied"), F.col("n_bytes")).otherwise(0).alias("n_removed"),
        F.when(F.col("copied"), 1).otherwise(0).cast("long").alias("n_spans"), F.when(F.col("copied"), F.lit(b"")).alias("kept")))
