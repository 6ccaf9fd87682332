"""Encoding and decoding with a byte-pair SentencePiece model, in numpy.

All texts of a block are one flat array of symbols. It is cut where no piece
of the vocabulary spans two characters, so that the distinct cuts ("words")
are encoded once each. Every round finds the best-ranked pair of each word,
merges its occurrences from the left, and closes the gaps, until no word has
a pair left.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

SPACE = "▁"
# Symbols of characters that are no piece themselves start here.
CHARACTERS = 1 << 21
NONE = np.iinfo(np.int32).max
BLOCK_CHARACTERS = 500_000


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary of a SentencePiece model: piece texts, scores and kinds by id."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    NORMAL, UNKNOWN, CONTROL, OWN, UNUSED, BYTE = 1, 2, 3, 4, 5, 6

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Read a byte-pair model with byte fallback and unchanged characters."""
        from sentencepiece import sentencepiece_model_pb2 as proto
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        model = proto.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        spec = model.normalizer_spec
        if (model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback
                or spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix):
            raise ValueError("only byte-pair models with byte fallback and an identity normaliser are read")
        return cls([p.piece for p in model.pieces], [p.score for p in model.pieces],
                   [p.type for p in model.pieces])

    @cached_property
    def ids(self) -> dict[str, int]:
        return {p: i for i, (p, kind) in enumerate(zip(self.pieces, self.kinds, strict=True))
                if kind == self.NORMAL}

    @cached_property
    def rank(self) -> np.ndarray:
        """Merge order of each id: equal scores have equal ranks."""
        return np.unique(-np.array(self.scores), return_inverse=True)[1].astype(np.int32)

    @cached_property
    def symbol_of(self) -> np.ndarray:
        """Symbol of each code point."""
        table = np.arange(0x110000, dtype=np.int32) + CHARACTERS
        for piece, i in self.ids.items():
            if len(piece) == 1:
                table[ord(piece)] = i
        return table

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash table from two symbols to the piece they merge into."""
        def symbol(text: str) -> int | None:
            return int(self.symbol_of[ord(text)]) if len(text) == 1 else self.ids.get(text)

        found = {}
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    found[left << 22 | right] = i
        keys = np.full(1 << 20, -1, np.int64)
        merged = np.full(1 << 20, -1, np.int32)
        for key, i in found.items():
            place = (key * 0x9E3779B97F4A7C15 & (1 << 64) - 1) >> 44
            while keys[place] >= 0:
                place = (place + 1) % len(keys)
            keys[place], merged[place] = key, i
        return keys, merged

    @cached_property
    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """Class of each code point, and which classes stand side by side in a piece."""
        group = np.zeros(0x110000, np.int32)
        letters = sorted({c for piece in self.ids for c in piece})
        group[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        beside = np.zeros((len(letters) + 1,) * 2, bool)
        for piece in self.ids:
            classes = group[[ord(c) for c in piece]]
            beside[classes[:-1], classes[1:]] = True
        return group, beside

    @cached_property
    def byte_ids(self) -> np.ndarray:
        found = {int(p[1:-1], 16): i for i, (p, kind) in enumerate(zip(self.pieces, self.kinds, strict=True))
                 if kind == self.BYTE}
        return np.array([found[b] for b in range(256)], np.int32)

    @cached_property
    def surfaces(self) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 text that each id stands for: all bytes, and where each id's begin."""
        texts = []
        for piece, kind in zip(self.pieces, self.kinds, strict=True):
            texts.append(bytes([int(piece[1:-1], 16)]) if kind == self.BYTE
                         else b"" if kind == self.CONTROL
                         else " ⁇ ".encode() if kind == self.UNKNOWN
                         else piece.replace(SPACE, " ").encode())
        return (np.frombuffer(b"".join(texts), np.uint8),
                np.concatenate([[0], np.cumsum([len(t) for t in texts])]))

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each two symbols merge into, or -1."""
        keys, merged = self.pairs
        key = left.astype(np.int64) << 22 | right
        place = (key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)
        out = np.full(len(key), -1, np.int32)
        open_ = np.arange(len(key))
        while len(open_):
            held = keys[place[open_]]
            hit = held == key[open_]
            out[open_[hit]] = merged[place[open_[hit]]]
            open_ = open_[~hit & (held >= 0)]
            place[open_] = (place[open_] + 1) % len(keys)
        return out


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every span, one span after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def merge_rounds(model: PieceModel, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the pairs of each word (its number for each symbol, ascending) in order of rank."""
    rank_of = np.append(model.rank, NONE)

    def rank(at: np.ndarray, left: np.ndarray, right: np.ndarray, same: np.ndarray) -> tuple:
        piece = np.full(len(at), -1, np.int32)
        piece[same] = model.merge(left[same], right[same])
        return piece, rank_of[piece]

    done: list[tuple[np.ndarray, np.ndarray]] = []
    last = np.append(word[1:] != word[:-1], True)
    piece, order = rank(symbols, symbols, np.append(symbols[1:], 0), ~last)
    while len(symbols):
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        sizes = np.diff(np.append(starts, len(word)))
        best = np.repeat(np.minimum.reduceat(order, starts), sizes)
        alive = best < NONE
        if not alive.all():
            done.append((word[~alive], symbols[~alive]))
            word, symbols, piece, order, best = (x[alive] for x in (word, symbols, piece, order, best))
            if not len(word):
                break
        chosen = order == best
        at = np.flatnonzero(chosen)
        # Of overlapping pairs every second one merges, counted from the left.
        run = np.flatnonzero(np.append(True, np.diff(at) != 1))
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
        new = piece[at]
        first = np.append(True, word[at[1:]] != word[at[:-1]])
        if not first.all():
            # A new piece may at once merge with a neighbour before the next
            # occurrence does; such words merge their first occurrence only.
            before, after = np.maximum(at - 1, 0), np.minimum(at + 2, len(word) - 1)
            left = symbols[before].copy()
            close = np.flatnonzero(np.diff(at) == 2) + 1
            left[close] = new[close - 1]
            early = ((rank(at, left, new, (word[before] == word[at]) & (at > 0))[1] <= order[at])
                     | (rank(at, new, symbols[after], (word[after] == word[at]) & (at + 2 < len(word)))[1] <= order[at]))
            if early.any():
                keep = first | ~np.isin(word[at], word[at[early]])
                at, new = at[keep], new[keep]
        symbols[at] = new
        stay = np.ones(len(word), bool)
        stay[at + 1] = False
        shift = at - np.arange(len(at))
        word, symbols, piece, order = (x[stay] for x in (word, symbols, piece, order))
        near = np.zeros(len(word), bool)
        near[shift] = True
        near[shift[shift > 0] - 1] = True
        touched = np.flatnonzero(near)
        after = np.minimum(touched + 1, len(word) - 1)
        piece[touched], order[touched] = rank(
            touched, symbols[touched], symbols[after], (word[after] == word[touched]) & (after > touched))
    if not done:
        return word, symbols
    word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
    order = np.argsort(word, kind="stable")
    return word[order], symbols[order]


def encode_texts(model: PieceModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, one after the other, and the number of ids of each text."""
    lengths = np.array([len(t) for t in texts], np.int64)
    whole = "".join(texts)
    if not whole:
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    codes = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
    group, beside = model.joined
    kind = group[codes]
    cut = np.append(True, ~beside[kind[:-1], kind[1:]])
    begins = np.cumsum(lengths) - lengths
    cut[begins[lengths > 0]] = True
    starts = np.flatnonzero(cut)
    sizes = np.diff(np.append(starts, len(codes)))

    width = np.ones(len(codes), np.int32)
    for bound in (0x80, 0x800, 0x10000):
        width += codes >= bound
    offsets = np.append(0, np.cumsum(width))[np.append(starts, len(codes))].astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(whole.encode())])
    number = words.dictionary_encode().indices.to_numpy()
    sample = np.zeros(number.max() + 1, np.int64)
    sample[number] = np.arange(len(number))

    taken = spans(starts[sample], sizes[sample])
    word, symbols = merge_rounds(model, model.symbol_of[codes[taken]], np.repeat(np.arange(len(sample)), sizes[sample]))
    word, ids = _bytes_of_unknown(model, word, symbols)
    per_word = np.bincount(word, minlength=len(sample))
    first = np.cumsum(per_word) - per_word
    counts = per_word[number]
    text = np.searchsorted(np.cumsum(lengths), starts, side="right")
    return ids[spans(first[number], counts)], np.bincount(text, counts, len(texts)).astype(np.int64)


def _bytes_of_unknown(model: PieceModel, word: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters that are no piece by the pieces of their UTF-8 bytes."""
    unknown = np.flatnonzero(symbols >= CHARACTERS)
    if not len(unknown):
        return word, symbols
    raw = [chr(c).encode("utf-8") for c in symbols[unknown] - CHARACTERS]
    repeat = np.ones(len(symbols), np.int64)
    repeat[unknown] = [len(b) for b in raw]
    place = np.cumsum(repeat) - repeat
    out = np.repeat(symbols, repeat)
    out[spans(place[unknown], repeat[unknown])] = model.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
    return np.repeat(word, repeat), out


def decode_ids(model: PieceModel, ids: np.ndarray, counts: np.ndarray) -> list[str]:
    """Texts of id sequences that lie one after the other."""
    surface, begins = model.surfaces
    sizes = np.diff(begins)[ids]
    flat = surface[spans(begins[ids], sizes)].tobytes()
    ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))]
    out = []
    for start, end in zip(ends[:-1], ends[1:], strict=True):
        text = flat[start:end]
        out.append(text.removeprefix(b" ").decode("utf-8", "replace"))
    return out


def _sections(text: str) -> Iterator[str]:
    """Parts of a long text, cut before a space that follows another character.

    No piece spans such a place, so the parts are encoded independently.
    """
    start = 0
    while len(text) - start > BLOCK_CHARACTERS:
        cut = text.find(SPACE, start + BLOCK_CHARACTERS)
        while cut > 0 and text[cut - 1] == SPACE:
            cut = text.find(SPACE, cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def blocks(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose sizes add up to about `most`."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if len(sizes) > start:
        yield start, len(sizes)


def encode(df: DataFrame, text: str = "text", ids: str = "ids", path: str | None = None, decoded: str | None = None) -> DataFrame:
    """Add the column `ids` (array<int>): the pieces of each text.

    With `decoded`, a column of this name gets the text that the ids stand for.

    Equal to SentencePiece's own encoding without begin and end ids. Null and
    empty texts have no ids. A column called `ids` is replaced; all others stay.
    """
    model = PieceModel.load(path)
    spaced = all(SPACE not in piece.lstrip(SPACE) for piece in model.ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(text)
            for start, end in blocks(column.cast(pa.binary()).fill_null(b"").to_pandas().str.len().to_numpy(), BLOCK_CHARACTERS):
                parts, owner = [], []
                for row, value in enumerate(column.slice(start, end - start).to_pylist()):
                    if value:
                        value = SPACE + value.replace(" ", SPACE)
                        for part in _sections(value) if spaced else [value]:
                            parts.append(part)
                            owner.append(row)
                flat, counts = [], np.zeros(end - start, np.int64)
                for low, high in blocks(np.array([len(p) for p in parts]), BLOCK_CHARACTERS):
                    found, each = encode_texts(model, parts[low:high])
                    flat.append(found)
                    np.add.at(counts, owner[low:high], each)
                offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(flat or [np.zeros(0)]), pa.int32()))
                again = [pa.array(decode_ids(model, lists.values.to_numpy(), counts), pa.string())] if decoded else []
                yield pa.RecordBatch.from_arrays([*batch.slice(start, end - start).columns, lists, *again],
                                                 [*batch.schema.names, *added.names])

    df = df.drop(ids, decoded or ids)
    added = StructType().add(ids, ArrayType(IntegerType()))
    if decoded:
        added = added.add(decoded, "string")
    return df.mapInArrow(run, StructType([*df.schema.fields, *added.fields]))


def decode(df: DataFrame, ids: str = "ids", text: str = "decoded", path: str | None = None) -> DataFrame:
    """Add the column `text`: the text that each list of ids stands for (null: empty).

    Bytes that are no UTF-8 become U+FFFD. A column called `text` is replaced.
    """
    model = PieceModel.load(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.nan_to_num(batch.column(ids).value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            for start, end in blocks(counts, BLOCK_CHARACTERS):
                part = batch.slice(start, end - start)
                flat = part.column(ids).flatten().to_numpy(zero_copy_only=False)
                texts = decode_ids(model, flat, counts[start:end])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, text])

    df = df.drop(text)
    return df.mapInArrow(run, StructType([*df.schema.fields]).add(text, "string"))


def id_digest(ids: str) -> Column:
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>"), ","), 256)
