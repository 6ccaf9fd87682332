"""Language identification with piece probabilities summed over all segmentations.

A word can be cut into pieces of a fixed public vocabulary in many ways. Its
probability in a language is the sum over all of them, which a forward pass
along the word gives. Piece probabilities are learned per language by
expectation maximisation: each piece is counted as often as the segmentations,
weighted by their probability, use it.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditflow.llm.pieces import SPACE, PieceModel, blocks

UNDETERMINED = "und"
# Probability of a letter that is no piece of its own.
STRANGE = 1e-7
# At most about so many distinct labelled texts of each language are learned from.
TRAINING_DOCS = 1000
TRAINING_ROUNDS = 4
# Longer words are learned from in parts of so many letters.
LEARNED_LETTERS = 31
BLOCK_BYTES = 2_000_000
WORDS = re.compile(r"[^\W\d_]+")
# Signs such as ² or ½ count as word characters but are no letters.
NUMBER_SIGNS = {n: " " for n in range(sys.maxunicode + 1) if (c := chr(n)).isalnum() and not c.isalpha() and not c.isdecimal()}
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[str]:
    """Lower-cased runs of letters."""
    words = WORDS.findall(text.lower())
    return words if all(map(str.isalpha, words)) else WORDS.findall(text.lower().translate(NUMBER_SIGNS))


def _key(text: str) -> int:
    value = 0
    for letter in text:
        value = ((value + ord(letter) + 1) * int(FACTOR)) & (1 << 64) - 1
    return value


@dataclass(frozen=True)
class Words:
    """Distinct words, longest first, and the piece of each of their substrings."""

    starts: np.ndarray
    sizes: np.ndarray
    pieces: np.ndarray  # [position, length - 1]; number of pieces: no piece


def cut_words(words: list[str], keys: np.ndarray, longest: int) -> tuple[Words, np.ndarray]:
    """Look up all substrings of up to `longest` letters; also returns the order into which words were brought."""
    sizes = np.array([len(w) + 1 for w in words])
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    flat = np.frombuffer("".join(SPACE + words[i] for i in order).encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts = np.cumsum(sizes) - sizes
    left = np.repeat(starts + sizes, sizes) - np.arange(len(flat))
    pieces = np.full((len(flat), longest), len(keys), np.int32)
    at, value = np.arange(len(flat)), np.zeros(len(flat), np.uint64)
    heads = np.zeros(1 << 20, bool)  # which first 20 bits of a key occur
    heads[keys >> np.uint64(44)] = True
    for length in range(1, longest + 1):
        fits = left[at] >= length
        at = at[fits]
        value = (value[fits] + flat[at + length - 1] + np.uint64(1)) * FACTOR
        likely = np.flatnonzero(heads[value >> np.uint64(44)])
        place = np.minimum(np.searchsorted(keys, value[likely]), len(keys) - 1)
        found = keys[place] == value[likely]
        pieces[at[likely[found]], length - 1] = place[found]
    return Words(starts, sizes, pieces), order


def forward(words: Words, chances: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language: chances[piece, language]."""
    count, languages, longest = len(words.sizes), chances.shape[1], words.pieces.shape[1]
    recent = np.zeros((longest, count, languages))
    recent[0] = 1
    scale = np.zeros((count, languages))
    result = np.zeros((count, languages))
    for end in range(1, int(words.sizes.max(initial=0)) + 1):
        live = int(np.searchsorted(-words.sizes, -end, side="right"))
        now = np.zeros((live, languages))
        for length in range(1, min(longest, end) + 1):
            piece = words.pieces[words.starts[:live] + end - length, length - 1]
            if length == 1:
                now += recent[(end - 1) % longest, :live] * (chances[piece] + STRANGE * (piece == len(chances) - 1)[:, None])
            else:  # few longer substrings are pieces
                known = np.flatnonzero(piece < len(chances) - 1)
                now[known] += recent[(end - length) % longest, known] * chances[piece[known]]
        recent[end % longest, :live] = now
        if end % 16 == 0:  # keeps long words from vanishing
            most = recent[:, :live].max(axis=0)
            recent[:, :live] /= most
            scale[:live] += np.log(most)
        over = slice(int(np.searchsorted(-words.sizes, -end)), live)
        result[over] = np.log(recent[end % longest, over]) + scale[over]
    return result


def learn_chances(counts: Counter, keys: np.ndarray, longest_piece: int) -> np.ndarray:
    """Piece probabilities of one language from its word counts."""
    parts: Counter = Counter()
    for word, times in counts.items():
        for start in range(0, len(word), LEARNED_LETTERS):
            parts[word[start:start + LEARNED_LETTERS]] += times
    counts = parts
    words, order = cut_words(list(counts), keys, longest_piece)
    weight = np.array(list(counts.values()), float)[order]
    count, longest = len(weight), int(words.sizes.max(initial=0))
    chances = np.append(np.full(len(keys), 1 / len(keys)), 0)
    for _ in range(TRAINING_ROUNDS):
        ahead, back = np.zeros((2, count, longest + 1))
        ahead[:, 0] = 1
        back[np.arange(count), words.sizes] = 1
        steps = []
        for end in range(1, longest + 1):
            live = int(np.searchsorted(-words.sizes, -end, side="right"))
            for length in range(1, min(longest_piece, end) + 1):
                piece = words.pieces[words.starts[:live] + end - length, length - 1]
                chance = chances[piece] + (STRANGE if length == 1 else 0) * (piece == len(keys))
                steps.append((end, length, piece, chance))
                ahead[:live, end] += ahead[:live, end - length] * chance
        for end, length, piece, chance in reversed(steps):
            back[:len(piece), end - length] += back[:len(piece), end] * chance
        total = weight / np.maximum(ahead[np.arange(count), words.sizes], 1e-300)
        used = np.full(len(keys) + 1, 0.01)
        for end, length, piece, chance in steps:
            live = len(piece)
            used += np.bincount(piece, ahead[:live, end - length] * chance * back[:live, end] * total[:live], len(used))
        used[-1] = 0
        chances = used / used.sum()
    return chances


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    keys: np.ndarray
    longest_piece: int
    chances: np.ndarray

    def scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of each text in each language, and its number of words."""
        found = [words_of(t) for t in texts]
        counts = np.array([len(f) for f in found])
        number, distinct = pd.factorize(pd.Series([w for f in found for w in f], dtype=object))
        if not len(number):
            return np.zeros((len(texts), len(self.languages))), counts
        words, order = cut_words(list(distinct), self.keys, self.longest_piece)
        each = np.empty((len(order), len(self.languages)))
        each[order] = forward(words, self.chances)
        owner = np.repeat(np.arange(len(texts)), counts)
        return np.stack([np.bincount(owner, each[number, i], len(texts)) for i in range(len(self.languages))], 1), counts


def learn_languages(docs: DataFrame, training: Column, path: str | None = None) -> LanguageModel:
    """Learn piece probabilities from the text and lang of `training` rows.

    Rows without letters or lang teach nothing, and copies of a text no more than
    one of them. Of a language with more than TRAINING_DOCS distinct texts a
    share fixed by a hash of the text is taken, so what reaches the driver has
    a fixed bound for texts of usual length.
    """
    labelled = docs.where(training & F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    sizes = labelled.groupBy(F.col("lang").alias("name")).agg(F.count_distinct(F.xxhash64("text")).alias("texts"))
    share = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("texts") < F.lit(TRAINING_DOCS * 1_000_000)
    counts: dict[str, Counter] = {}
    chosen = (labelled.join(F.broadcast(sizes), F.col("lang") == F.col("name")).where(share)
              .select("lang", "text").distinct())
    for row in chosen.toLocalIterator():
        counts.setdefault(row.lang, Counter()).update(words_of(row.text))
    names = sorted(name for name, words in counts.items() if words)
    pieces = {p for p in PieceModel.load(path).ids
              if p == p.lower() and (p.removeprefix(SPACE) or "a").isalpha()}
    keys = np.unique(np.array([_key(p) for p in pieces], np.uint64))
    longest = max(map(len, pieces))
    chances = [learn_chances(counts[name], keys, longest) for name in names]
    return LanguageModel(names, keys, longest, np.stack(chances, 1) if names else np.zeros((len(keys) + 1, 0)))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred and score (its probability, 0 to 1) by the text alone.

    A text that is null or has no letter, and any text if the model knows no
    language, is `und` with score 0. Equal scores go to the first name. Columns
    called lang_pred or score are replaced; all others stay.
    """
    docs = docs.drop("lang_pred", "score")
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            sizes = batch.column(at).cast(pa.binary()).fill_null(b"").to_pandas().str.len().to_numpy()
            for start, end in blocks(sizes, BLOCK_BYTES):
                part = batch.slice(start, end - start)
                best, score = np.full(len(part), -1), np.zeros(len(part))
                if model.languages:
                    logs, words = model.scores([t or "" for t in part.column(at).to_pylist()])
                    best = np.where(words > 0, logs.argmax(1), -1)
                    score = np.where(words > 0, 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1), 0)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
                    [*part.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields]).add("lang_pred", "string").add("score", "double"))
