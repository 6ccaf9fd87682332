"""Perplexity of documents under a character model learned from trusted text.

The model is an interpolated n-gram model with modified Kneser-Ney discounts
(Chen and Goodman, 1999). Its counts, contexts and lower orders are tables that
grouped sums and joins build from all trusted text. For scoring, the finished
model is cut into shards of bounded size by the characters that end a context,
so that one shard knows all orders of the places it is responsible for; each
shard is joined with the documents on its own, and the shards' sums make the
perplexity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.dataset import dataset, field
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from creditflow.llm.grouped import stored
from creditflow.llm.pieces import blocks
from creditflow.llm.shingles import MIX, scramble
from creditflow.llm.warc import reach
from creditflow.session import work_dir

ORDER = 5
BEGIN = "\x02"
SHARD_ROWS = 4_000_000
FILES = 16  # of a shard, each written by one task
BLOCK_BYTES = 2_000_000
# Bytes of documents that a task holds while it goes through the shards.
WINDOW_BYTES = 1 << 25
# Bits of the map that tells most untrusted documents before their texts are moved: 8 MB.
ID_BITS = 1 << 26
# Share of held-out trusted documents of a language that stays below its limit.
QUANTILE = 0.995


def _padded(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """All texts in one, the place of every character, and the text it belongs to."""
    whole = "".join(BEGIN * (ORDER - 1) + t for t in texts)
    sizes = np.array([len(t) for t in texts], np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    return whole, np.arange(len(owner)) + (owner + 1) * (ORDER - 1), owner


def _keys(codes: np.ndarray, ends: np.ndarray, size: int, level: int) -> np.ndarray:
    """Hash of the `size` characters up to each end; `level` tells tables apart."""
    first = ends - size + 1
    few = 4 * len(ends) < len(codes)  # else it is faster to hash all places in order
    count = len(ends) if few else len(codes) - size + 1
    key = np.full(count, level, np.uint64)
    for start in range(size):
        key += codes[first + start] if few else codes[start:start + count]
        key += np.uint64(1)
        key *= MIX
    return scramble(key if few else key[first])


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)


def _gram_counts(codes: np.ndarray, ends: np.ndarray) -> Iterator[tuple[list[str], np.ndarray]]:
    """Different grams up to the given ends, and how often each occurs.

    A gram is one number in the base of the alphabet's size. Where that would
    not fit 64 bits, each half of the ends is counted with its own alphabet.
    """
    if not len(ends):
        return
    used = codes[ends[0] - ORDER + 1:ends[-1] + 1].astype(np.int64)
    seen = np.zeros(int(used.max()) + 1, bool)
    seen[used] = True
    alphabet = np.flatnonzero(seen)
    base = len(alphabet)
    if base ** ORDER >= 1 << 64:
        half = len(ends) // 2
        yield from _gram_counts(codes, ends[:half])
        yield from _gram_counts(codes, ends[half:])
        return
    digits = (np.cumsum(seen) - 1).astype(np.uint64)[used]
    count = len(digits) - ORDER + 1
    number = np.zeros(count, np.uint64)
    for start in range(ORDER):
        number *= np.uint64(base)
        number += digits[start:start + count]
    number = np.sort(number[ends - ends[0]])
    first = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]]))
    number, letters = number[first], np.empty((len(first), ORDER), np.uint32)
    for place in range(ORDER - 1, -1, -1):
        number, digit = np.divmod(number, np.uint64(base))
        letters[:, place] = alphabet[digit.astype(np.int64)]
    whole = letters.tobytes().decode("utf-32-le")
    yield [whole[i:i + ORDER] for i in range(0, len(whole), ORDER)], np.diff(first, append=len(ends))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for start, end in blocks(np.array([len(t) for t in texts]), BLOCK_BYTES):
            whole, ends, _ = _padded(texts[start:end])
            for grams, times in _gram_counts(_codes(whole), ends):
                yield pa.RecordBatch.from_arrays([pa.array(grams, pa.string()), pa.array(times, pa.int64())], ["gram", "n"])


def _discounts(counts: DataFrame) -> list[float]:
    """Discounts of grams seen once, twice and more often."""
    row = counts.agg(*(F.count(F.when(F.col("n") == i, 1)).alias(f"n{i}") for i in range(1, 5))).first()
    n = [0, *row]
    share = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5
    return [min(max(i - (i + 1) * share * n[i + 1] / n[i], 0.1), i - 0.1) if n[i] and n[i + 1] else i * 0.5 for i in (1, 2, 3)]


def learn_model(texts: DataFrame) -> DataFrame:
    """Model table from all rows of `texts` (text): level, gram and value.

    Positive levels hold the log-probability of a gram's last character after
    the others; negative ones the log-weight that the context `gram` leaves to
    the next shorter order. Level 0 is the probability of an unknown character.
    """
    spark = texts.sparkSession
    counts = (texts.where("text is not null").select("text").mapInArrow(_count, "gram string, n long")
              .groupBy("gram").agg(F.sum("n").alias("n")))
    levels = {ORDER: stored(counts, spark, "gram-counts")}
    for size in range(ORDER - 1, 0, -1):  # of shorter grams the different left neighbours count
        longer = levels[size + 1].groupBy(F.substring("gram", 2, size).alias("gram")).agg(F.count("*").alias("n"))
        levels[size] = stored(longer, spark, "gram-counts")
    letters = levels[1].count() + 1
    lower = spark.createDataFrame([("", 1.0 / letters)], "shorter string, below double")
    model = lower.select(F.lit(0).alias("level"), F.col("shorter").alias("gram"), F.log("below").alias("value"))
    for size in range(1, ORDER + 1):
        once, twice, more = _discounts(levels[size])
        taken = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
        grams = levels[size].withColumn("context", F.substring("gram", 1, size - 1)).withColumn("taken", taken)
        contexts = grams.groupBy("context").agg(F.sum("n").alias("total"), F.sum("taken").alias("left"))
        chances = (grams.join(contexts, "context").withColumn("shorter", F.substring("gram", 2, size - 1) if size > 1 else F.lit(""))
                   .join(lower, "shorter")
                   .select("gram", ((F.col("n") - F.col("taken") + F.col("left") * F.col("below")) / F.col("total")).alias("chance")))
        chances = stored(chances, spark, "gram-chances")
        model = (model.union(chances.select(F.lit(size), "gram", F.log("chance")))
                 .union(contexts.select(F.lit(-size), "context", F.log(F.col("left") / F.col("total")))))
        lower = chances.select(F.col("gram").alias("shorter"), F.col("chance").alias("below"))
    return stored(model, spark, "gram-model")


class Shard:
    """A part of the model as a hash table from the key of a gram to its value."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, number: int, count: int) -> None:
        self.number, self.count = number, count
        self.unknown = float(values[keys == _keys(np.zeros(0, np.uint64), np.array([-1]), 0, 0)][0])
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.uint64).max)  # ends every search
        self.values = np.append(values[order], np.nan)

    @cached_property
    def table(self) -> np.ndarray:
        """Row of the first key for each value of the leading bits."""
        self.bits = int(np.log2(len(self.keys))) + 2
        return np.searchsorted(self.keys >> np.uint64(64 - self.bits), np.arange((1 << self.bits) + 1)).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Value of each key, NaN if there is none."""
        row = self.table[(keys >> np.uint64(64 - self.bits)).astype(np.int64)]
        held = self.keys[row]
        out = np.where(held == keys, self.values[row], np.nan)
        open_ = np.flatnonzero(held < keys)
        while len(open_):
            row[open_] += 1
            at = row[open_]
            held = self.keys[at]
            hit = held == keys[open_]
            out[open_[hit]] = self.values[at[hit]]
            open_ = open_[held < keys[open_]]
        return out

    def sums(self, texts: list[str]) -> np.ndarray:
        """Log-probability of the characters of each text that this shard answers for."""
        whole, ends, owner = _padded(texts)
        codes = _codes(whole)
        if self.count > 1:
            mine = _keys(codes, ends - 1, 2, 0) % np.uint64(self.count) == self.number
            ends, owner = ends[mine], owner[mine]
        total, open_ = np.zeros(len(ends)), np.arange(len(ends))
        for size in range(ORDER, 0, -1):
            value = self.find(_keys(codes, ends[open_], size, size))
            known = ~np.isnan(value)
            total[open_[known]] += value[known]
            open_ = open_[~known]
            total[open_] += np.nan_to_num(self.find(_keys(codes, ends[open_] - 1, size - 1, -size % 64)))
        total[open_] += self.unknown
        return np.bincount(owner, total, len(texts)).astype(float)


@dataclass(frozen=True)
class Shards:
    """Parts of a model in a folder that all tasks can read."""
    folder: str
    count: int


def write_shards(model: DataFrame) -> Shards:
    """Cut a model into parts of about SHARD_ROWS rows.

    Grams and contexts of two characters or more belong to the shard of the
    last two characters of their context; shorter ones are in every shard.
    Of each row only the gram's key and the value are written.
    """
    count = -(-model.count() // SHARD_ROWS)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels, grams = batch["level"].to_numpy(), batch["gram"].to_pylist()
            keys, shards = np.zeros(len(grams), np.uint64), np.full(len(grams), -1, np.int32)
            for level in np.unique(levels).tolist():
                at = np.flatnonzero(levels == level)
                size = abs(level) - (level < 0)
                codes, ends = _codes("".join(grams[i] for i in at)), np.arange(1, len(at) + 1) * size - 1
                keys[at] = _keys(codes, ends, size, level % 64)
                if size - (level > 0) >= 2:
                    shards[at] = _keys(codes, ends - (level > 0), 2, 0) % np.uint64(count)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch["value"], pa.array(shards)],
                                             ["key", "value", "shard"])

    folder = work_dir(model.sparkSession, "model-shards")
    rows = model.mapInArrow(keyed, "key long, value double, shard int")
    rows.repartition("shard", F.pmod("key", F.lit(FILES))).write.partitionBy("shard").parquet(folder)
    return Shards(folder, count)


@lru_cache(maxsize=1)
def read_shard(shards: Shards, number: int) -> Shard:
    """One part of the model; a process holds no more than one."""
    system, folder = reach(shards.folder)
    rows = dataset(folder, filesystem=system, format="parquet", partitioning="hive")
    part = rows.to_table(["key", "value"], filter=field("shard").isin([-1, number]))
    return Shard(part["key"].to_numpy().view(np.uint64), part["value"].to_numpy(), number, shards.count)


def _windows(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[list[pa.RecordBatch]]:
    """Batches in groups of about `most` bytes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= most:
            yield held
            held = []
    if held:
        yield held


def perplexity(docs: DataFrame, model: DataFrame, text: str = "text") -> DataFrame:
    """Add `perplexity` per character; null for null and empty texts. All other columns stay.

    Tasks read the model's shards one after the other for every WINDOW_BYTES
    of documents, so neither they nor the driver ever hold the whole model.
    """
    docs = docs.drop("perplexity", "log_chance")
    names, at = docs.columns, docs.columns.index(text)
    schema = StructType([*docs.schema.fields]).add("log_chance", DoubleType())
    shards = write_shards(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for window in _windows(batches, WINDOW_BYTES):
            sums = [np.zeros(len(batch)) for batch in window]
            for number in range(shards.count):
                shard = read_shard(shards, number)
                for batch, total in zip(window, sums, strict=True):
                    texts = batch.column(at)
                    sizes = texts.cast(pa.binary()).fill_null(b"").to_pandas().str.len().to_numpy()
                    for start, end in blocks(sizes, BLOCK_BYTES):
                        total[start:end] += shard.sums([t or "" for t in texts[start:end].to_pylist()])
            for batch, total in zip(window, sums, strict=True):
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(total)], [*names, "log_chance"])

    size = F.length(text)
    return (docs.mapInArrow(run, schema)
            .withColumn("perplexity", F.when(size > 0, F.exp(-F.col("log_chance") / size))).drop("log_chance"))


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of `docs` whose doc_id is in `ids`.

    A map of ID_BITS bits, of the same size for any number of ids, is broadcast
    and drops most other rows; the exact join then shuffles few texts in vain.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(ID_BITS))
    bit = F.bitmap_bit_position(place)
    maps = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    cell = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (F.col("bucket") == F.bitmap_bucket_number(place)) & (F.getbit(cell, (bit % 8).cast("int")) == 1)
    return docs.join(F.broadcast(maps), marked, "left_semi").join(ids, "doc_id", "left_semi")


def judge_fluency(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """doc_id, lang, perplexity, threshold and kept of each row of `docs` (doc_id, text, lang).

    `trusted` lists the doc_id of documents known to be good. Four fifths of
    them teach the model; the others give the limit of each language, the
    QUANTILE of their perplexities. A language without such documents, and a
    null one, has the limit of all together. Without any limit all texts are
    kept; null and empty texts never are.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", "lang")
    known = trusted.select("doc_id").distinct().withColumn("judges", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = learn_model(texts_of(docs, known.where("not judges")))
    scored = stored(perplexity(docs, model).drop("text"), spark, "perplexities")
    limit: Column = F.percentile_approx("perplexity", QUANTILE, 10_000)
    judges = scored.join(known.where("judges"), "doc_id", "left_semi")
    limits = judges.where("lang is not null").groupBy("lang").agg(limit.alias("own"))
    everyone = judges.agg(limit.alias("threshold")).first()[0]
    return (scored.join(limits, "lang", "left")
            .withColumn("threshold", F.coalesce("own", F.lit(everyone).cast("double"))).drop("own")
            .withColumn("kept", F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)))
            .select("doc_id", "lang", "perplexity", "threshold", "kept"))
