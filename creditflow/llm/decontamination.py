"""Benchmark passages in documents, also with edited words.

A window of a text that differs from a part of a benchmark item by a few
inserted, deleted or replaced words is brought into place by a random walk
(Chakraborty, Goldenberg and Koucky, 2016): both sequences are read by a
pointer that advances or stays as a random bit of the step and the word at hand
decides. After an edit the two walks soon meet again, so edit distance becomes
Hamming distance, and a few sampled steps of both walks agree with fair
probability. This is repeated with new random bits and for overlapping parts of
the item, so that at least one sample agrees for nearly every true pair,
however long the item is. The exact edit distance of the whole item then
decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from creditflow.llm.pieces import blocks, spans
from creditflow.llm.shingles import MIX, rolling, scramble

# An item is found if at most this share of its words was edited.
EDITED_PERCENT = 15
# Walks compare parts of so many words; shorter items are found only word for word.
PART_WORDS = 8
PART_STEP = 3
SAMPLED_STEPS = 4
REPETITIONS = 16
# So many benchmark items are held in memory at once; more take more passes.
ITEMS_PER_PASS = 50_000
BLOCK_BYTES = 4_000_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def walk(words: np.ndarray, starts: np.ndarray, steps: np.ndarray, seed: int) -> np.ndarray:
    """The words under the pointer at the given steps, hashed into one key per start."""
    place = starts.copy()
    key = np.zeros(len(starts), np.uint64)
    for step in range(int(steps[-1]) + 1):
        word = words[place]
        if step in steps:
            key = (key ^ word) * MIX
            key ^= key >> np.uint64(32)
        turn = (seed * 100_003 + step + 1) * 0xD6E8FEB86659FD93 & (1 << 64) - 1
        bit = (word + np.uint64(turn)) * MIX
        place += (bit >> np.uint64(63)).astype(np.int64)
    return key


@dataclass(frozen=True)
class Parts:
    """Keys of parts of items: of one sampled walk, or of whole short items."""

    keys: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    heads: np.ndarray  # which first 20 bits of a key occur

    @classmethod
    def of(cls, keys: np.ndarray, item: np.ndarray, offset: np.ndarray) -> Parts:
        order, heads = np.argsort(keys, kind="stable"), np.zeros(1 << 20, bool)
        heads[keys >> np.uint64(44)] = True
        return cls(keys[order], item[order], offset[order], heads)

    def matches(self, key: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items with an equal key, and where in the text each would begin."""
        likely = np.flatnonzero(self.heads[key >> np.uint64(44)])
        key, starts = key[likely], starts[likely]
        low, high = np.searchsorted(self.keys, key), np.searchsorted(self.keys, key, side="right")
        at = np.flatnonzero(high > low)
        part = spans(low[at], (high - low)[at])
        return self.item[part], np.repeat(starts[at], (high - low)[at]) - self.offset[part]


@dataclass(frozen=True)
class ItemIndex:
    vocabulary: dict[bytes, int]
    words: list[np.ndarray]
    ids: np.ndarray
    steps: list[np.ndarray]
    walks: list[Parts]
    short: dict[int, Parts]

    @classmethod
    def build(cls, items: list[tuple[int, str]]) -> ItemIndex:
        split = [(i, words) for i, t in items if (words := words_of(t))]
        vocabulary = {w: n for n, w in enumerate(sorted({w for _, words in split for w in words}), 1)}
        words = [scramble(np.array([vocabulary[w] for w in ws], np.uint64)) for _, ws in split]
        sizes = np.array([len(w) for w in words], np.int64)
        flat, begins = np.concatenate([*words, np.zeros(2 * PART_WORDS, np.uint64)]), np.cumsum(sizes) - sizes
        short = {}
        for size in np.unique(sizes[sizes < PART_WORDS]).tolist():
            item = np.flatnonzero(sizes == size)
            short[size] = Parts.of(rolling(flat, size)[begins[item]], item, np.zeros(len(item), np.int64))
        # Parts begin every few words; the last one ends with the item.
        places = [np.unique([*range(0, n - PART_WORDS, PART_STEP), n - PART_WORDS]) if n >= PART_WORDS else np.zeros(0, np.int64)
                  for n in sizes.tolist()]
        item, offset = np.repeat(np.arange(len(words)), [len(p) for p in places]), np.concatenate([*places, np.zeros(0, np.int64)]).astype(np.int64)
        rng, steps, walks = np.random.default_rng(1), [], []
        for seed in range(REPETITIONS if len(item) else 0):
            steps.append(np.sort(rng.choice(PART_WORDS * 3 // 2, SAMPLED_STEPS, replace=False)))
            walks.append(Parts.of(walk(flat, begins[item] + offset, steps[-1], seed), item, offset))
        return cls(vocabulary, words, np.array([i for i, _ in split]), steps, walks, short)

    def candidates(self, flat: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items that may begin near a place of the text: item numbers and places.

        `known` counts the benchmark words before each position. Where fewer
        than half of a part's words are such words, no part is looked for.
        """
        last = len(flat) - 2 * PART_WORDS
        found = [(np.zeros(0, np.int64),) * 2]
        for size, parts in self.short.items():
            starts = np.flatnonzero(known[size:last + size] - known[:last] == size)
            found.append(parts.matches(rolling(flat, size)[starts], starts))
        starts = np.flatnonzero(known[PART_WORDS:last + PART_WORDS] - known[:last] >= PART_WORDS / 2)
        for seed, (steps, parts) in enumerate(zip(self.steps, self.walks, strict=True)):
            found.append(parts.matches(walk(flat, starts, steps, seed), starts))
        item, place = (np.concatenate(x) for x in zip(*found, strict=True))
        return item, place

    def edits(self, flat: np.ndarray, number: int, places: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits that turn an item into some text that begins up to `slack` words off each place, and where that begins."""
        item = self.words[number]
        width = len(item) + 3 * slack
        text = flat[places[:, None] - slack + np.arange(width)]
        # Edits in the high part of each number, the start in the low one.
        one, line = 1 << 32, np.arange(width + 1)
        row = np.repeat(line[None], len(places), 0)
        for word in item:
            new = np.concatenate([row[:, :1] + one, np.minimum(row[:, :-1] + (text != word) * one, row[:, 1:] + one)], 1)
            row = np.minimum.accumulate(new - line * one, axis=1) + line * one
        best = row.min(axis=1)
        return best >> 32, places - slack + (best & one - 1)

    def find(self, texts: list[str | None]) -> list[dict[int, tuple[int, int]]]:
        """For each text the items it holds, with the edits and the start word of the best place."""
        found: list[dict[int, tuple[int, int]]] = [{} for _ in texts]
        split = [words_of(t) for t in texts]
        # Unknown words between the texts keep every item within one of them.
        gap = 2 * max((len(w) for w in self.words), default=0) + 2 * PART_WORDS
        sizes = np.array([len(w) + gap for w in split])
        begins = np.cumsum(sizes) - sizes + gap
        flat = np.zeros(int(sizes.sum()) + 2 * gap, np.uint64)
        for begin, words in zip(begins, split, strict=True):
            flat[begin:begin + len(words)] = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint64, len(words))
        known = np.append(0, np.cumsum(flat > 0))
        flat = scramble(flat)
        item, place = self.candidates(flat, known)
        order = np.lexsort((place, item))
        item, place = item[order], place[order]
        for low, high in pairwise(np.flatnonzero(np.append(True, np.append(item[1:] != item[:-1], True)))) if len(item) else ():
            number = item[low]
            size = len(self.words[number])
            slack = size * EDITED_PERCENT // 100
            # Places within the slack of each other are judged together.
            places, hits = np.unique(place[low:high] // (slack + 1), return_counts=True)
            # A true place is hit several times by each part on average, a chance one hardly by half of them.
            places = places[hits >= max((size - PART_WORDS) // PART_STEP // 2, 1)] * (slack + 1)
            # An item needs most of its words, so places with fewer benchmark words are out.
            held = known[places + size + 2 * slack] - known[places - slack]
            places = places[held >= size - slack]
            for start in range(0, len(places), step := max(2_000_000 // (size + 3 * slack), 1)):
                edits, begin = self.edits(flat, number, places[start:start + step], slack)
                near = edits <= slack
                text = np.searchsorted(begins, begin[near] + slack, side="right") - 1
                for t, e, at in zip(text, edits[near], begin[near], strict=True):
                    hit, name = (int(e), max(int(at - begins[t]), 0)), int(self.ids[number])
                    found[t][name] = min(found[t].get(name, hit), hit)
        return found


def mark_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", leaks: str = "leaks") -> DataFrame:
    """Add the column `leaks`: the items of `benchmark` (item_id, text) that each text holds.

    An entry has the item_id, its number of words, the word at which the passage
    starts and the number of edited words. Words are separated by ASCII white
    space and A-Z are read as a-z. Items of fewer than PART_WORDS words may be
    ordinary phrases; whether they matter is for the caller to say. Null and
    empty texts hold nothing; items without id or words are not looked for, and
    repeated items count once. Memory grows with the longest item, as a gap of
    twice its length parts the texts of a block. The benchmark is read in passes of ITEMS_PER_PASS items, so
    what a task holds is bounded. A column called `leaks` is replaced.
    """
    docs = docs.drop(leaks)
    columns = docs.columns
    at = columns.index(text)
    entry = StructType().add("item_id", LongType()).add("words", IntegerType()).add("start", IntegerType()).add("edits", IntegerType())
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("words", pa.int32()), ("start", pa.int32()), ("edits", pa.int32())]))
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()

    def marked(df: DataFrame, index: ItemIndex) -> DataFrame:
        lengths = {int(i): len(w) for i, w in zip(index.ids, index.words, strict=True)}

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = batch.column(at).cast(pa.binary()).fill_null(b"").to_pandas().str.len().to_numpy()
                for start, end in blocks(sizes, BLOCK_BYTES):
                    part = batch.slice(start, end - start)
                    rows = [[{"item_id": i, "words": lengths[i], "start": place, "edits": e} for i, (e, place) in sorted(hits.items())]
                            for hits in index.find(part.column(at).to_pylist())]
                    if len(part.columns) > len(columns):
                        rows = [old + new for old, new in zip(part.column(len(columns)).to_pylist(), rows, strict=True)]
                    yield pa.RecordBatch.from_arrays([*part.columns[:len(columns)], pa.array(rows, kind)], [*columns, leaks])
        return df.mapInArrow(run, StructType([*docs.schema.fields]).add(leaks, ArrayType(entry)))

    held, out = [], docs
    for row in items.toLocalIterator():
        held.append((row.item_id, row.text))
        if len(held) == ITEMS_PER_PASS:
            out, held = marked(out, ItemIndex.build(held)), []
    return marked(out, ItemIndex.build(held)) if held or out is docs else out
