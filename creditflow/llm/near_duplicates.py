"""Near-duplicate documents from an inverted index over min-hash signatures.

Every document gets a signature of 64 coordinates. It is posted under its
coordinate-value pairs, rarest first. Two signatures that agree in at least
`MATCHES` coordinates must share one of the first 64 - MATCHES + 1, so the
most frequent pairs of each document are skipped: a line that half of the
corpus repeats brings no one together. Documents that meet under a pair are
compared by their whole signatures, and families of likely copies are then
compared by their full shingle sets, which alone decide about a link.

At a similarity of 0.75 two signatures agree in 48 coordinates on average and
in fewer than 28 about once in ten million cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.grouped import (components, group_starts, least_linked, pair_blocks, stored,
                                    whole_groups)
from creditflow.llm.shingles import coordinate_factors, shingle_set, signature

COORDINATES = 64
MATCHES = 28
SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
# Largest part of a group that one task compares with another part.
PART_ROWS = 1024
PART_SHINGLES = 1_000_000


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = coordinate_factors(COORDINATES)
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            counts, keys, signs = [], [], []
            for text in part.column("text"):
                shingles = shingle_set(text.as_py(), SHINGLE_WORDS)
                counts.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                signs.append(signature(shingles, factors))
            flat = pa.array(np.concatenate(signs), pa.int32())
            offsets = pa.array(np.arange(len(part) + 1, dtype=np.int32) * COORDINATES)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.ListArray.from_arrays(offsets, flat)], ["doc_id", "n_shingles", "set_key", "sign"])


def _likely_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join documents of a posting whose signatures agree often enough."""
    keys = ["slot", "part_a", "part_b"]
    for table in whole_groups(batches, keys, 16_384):
        table = table.combine_chunks()
        node = table["node"].to_numpy()
        size = table["n_shingles"].to_numpy()
        signs = table["sign"].chunk(0).flatten().to_numpy().reshape(-1, COORDINATES)
        starts = group_starts(table, keys)
        end = np.repeat(starts[1:], np.diff(starts))
        here, gap, left, right = np.arange(len(node)), 0, [], []
        while True:
            gap += 1
            here = here[here + gap < end[here]]
            if not len(here):
                break
            there = here + gap
            near = (np.minimum(size[here], size[there]) * 100
                    >= np.maximum(size[here], size[there]) * SIMILAR_PERCENT)
            a, b = here[near], there[near]
            alike = np.count_nonzero(signs[a] == signs[b], axis=1) >= MATCHES
            left.append(a[alike])
            right.append(b[alike])
        if left:
            yield _forest(node, np.concatenate(left), np.concatenate(right))


def _forest(node: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """At most one edge for each row: to the first row it is linked with."""
    least = least_linked(len(node), left, right)
    linked = np.flatnonzero(least != np.arange(len(node)))
    return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[least[linked]])], ["a", "b"])


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            sets = [shingle_set(text.as_py(), SHINGLE_WORDS).tobytes() for text in part.column("text")]
            yield pa.RecordBatch.from_arrays(
                [part.column("root"), part.column("node"), part.column("parts"), pa.array(sets, pa.binary())],
                ["root", "node", "parts", "shingles"])


def common_counts(sets: list[np.ndarray], step: int = 512) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, by matrix products."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    place = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), step):
        low, high = np.searchsorted(column, [start, start + step])
        held = np.zeros((len(sets), step), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        total += held @ held.T
    return total.astype(np.int64)


def _true_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join documents of a family whose full shingle sets are similar enough."""
    keys = ["root", "part_a", "part_b"]
    for table in whole_groups(batches, keys, 2000):
        node = table["node"].to_numpy()
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"]]
        size = np.array([len(s) for s in sets])
        starts, left, right = group_starts(table, keys), [], []
        for low, high in zip(starts[:-1], starts[1:], strict=True):
            if high - low < 2:
                continue
            both = common_counts(sets[low:high])
            either = size[low:high, None] + size[None, low:high] - both
            a, b = np.nonzero(np.triu(100 * both >= SIMILAR_PERCENT * either, 1))
            left.append(a + low)
            right.append(b + low)
        if left:
            yield _forest(node, np.concatenate(left), np.concatenate(right))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of near-equal texts for each row of `docs` (doc_id, text).

    Documents are linked if 100 * common >= 75 * all of their distinct
    five-word shingles. Returns doc_id, n_shingles, component_id (the smallest
    doc_id reachable by links) and kept (true for that document). Other
    columns are ignored.

    * Null, empty or blank text: no shingles, linked with nothing.
    * Fewer than five words: the whole word sequence is the only shingle.
    * Repeated doc_id: one document that has the links of all its texts; each
      row is returned.
    * Null doc_id: the row is returned, kept; its component is that of its
      equal texts, if any has an id.
    """
    spark = docs.sparkSession
    signs = stored(docs.select("doc_id", F.col("text").cast("binary").alias("text"))
                   .mapInArrow(_sign, "doc_id long, n_shingles long, set_key binary, sign array<int>"),
                   spark, "signatures")
    worded = signs.where("n_shingles > 0")
    classes = stored(worded.groupBy("set_key").agg(F.min("doc_id").alias("node"),
                                                   F.any_value("n_shingles").alias("n_shingles"),
                                                   F.any_value("sign").alias("sign"))
                     .where("node is not null"), spark, "text-classes")

    family = components(_likely_edges(classes), spark, "families")
    family = family.union(family.select("root", "root").distinct())
    parts = (family.join(classes.select("node", "n_shingles"), "node").groupBy("root")
             .agg(F.greatest(F.ceil(F.sum("n_shingles") / PART_SHINGLES), F.ceil(F.count("*") / PART_ROWS))
                  .alias("parts")))
    members = (docs.select(F.col("doc_id").alias("node"), F.col("text").cast("binary").alias("text"))
               .join(family.join(parts, "root"), "node")
               .mapInArrow(_shingle_rows, "root long, node long, parts long, shingles binary"))
    links = (pair_blocks(members, "root", "node", F.col("parts")).select("root", "part_a", "part_b", "node", "shingles")
             .mapInArrow(_true_links, "a long, b long"))
    found = components(links, spark, "links")

    known = (worded.select("doc_id", "n_shingles", "set_key")
             .join(classes.select("set_key", "node"), "set_key", "left")
             .join(found, "node", "left")
             .select("doc_id", "n_shingles", F.coalesce("root", "node").alias("component_id")))
    alone = signs.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (known.union(alone)
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _likely_edges(classes: DataFrame) -> DataFrame:
    """Edges between documents that meet in the index and agree often enough."""
    postings = (classes.select("node", F.posexplode("sign").alias("place", "value"))
                .select("node", (F.shiftleft(F.col("place").cast("long"), 32)
                                 + F.col("value").cast("long") + F.lit(1 << 31)).alias("slot"))
                .repartition("slot"))
    shared = postings.join(postings.groupBy("slot").agg(F.count("*").alias("times")).where("times > 1"), "slot")
    # Pairs that no one shares come first in a document's order and bring no
    # candidates, so only the shared ones that follow them are posted.
    first = F.greatest(F.lit(0), F.size("pairs") - F.lit(MATCHES - 1))
    rarest = (shared.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("times", "slot"))).alias("pairs"))
              .where(F.size("pairs") >= MATCHES)
              .select("node", F.slice("pairs", F.lit(1), first).alias("pairs")))
    posted = (rarest.join(classes.select("node", "n_shingles", "sign"), "node")
              .select("node", "n_shingles", "sign", F.explode("pairs").alias("pair"))
              .select("node", "n_shingles", "sign", "pair.slot", "pair.times"))
    return (pair_blocks(posted, "slot", "node", F.ceil(F.col("times") / PART_ROWS))
            .select("slot", "part_a", "part_b", "node", "n_shingles", "sign")
            .mapInArrow(_likely_links, "a long, b long"))
