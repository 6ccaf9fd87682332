"""Tree of the shared beginnings of conversations.

A node stands for a distinct sequence of first turns; its members are the
conversations that begin with it. Tasks take shards of conversations and index
them vertically: for every position and turn, a bitset of the conversations
that have this turn there. A node's bitset, intersected with a posting of the
next position, is a child; the count of its bits is the number of members, and
the members that end there are listed. Equal nodes of different shards are
then merged.

Long conversations are cut into sections. The shards of a later section start
from the nodes that their conversations have reached, so no task holds more
than a shard of conversations with a section of turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.llm.grouped import stored
from creditflow.operators.ordering import in_order

SHARD_CONVERSATIONS = 1024
SECTION_TURNS = 256
PARTIAL = ("high long, low long, parent_high long, parent_low long, depth long, letters long, conv_id long, "
           "n_convs long, n_ends long, ends string")
MERGED = ("high long, low long, parent_high long, parent_low long, depth long, letters long, conv_id long, "
          "n_convs long, n_ends long, ends_sha256 string")


def _set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1


def shard_nodes(before: int, convs: list[dict]) -> Iterator[tuple]:
    """Nodes of one section of a shard, which begins after `before` turns, as PARTIAL rows.

    Each of `convs` has conv_id, size (all its turns), start (key of what came
    before the section) and turns (high, low, letters). A node's key is the
    exclusive or of its turns' hashes, which hold the positions.
    """
    postings: dict[tuple, int] = {}
    longest = max(len(conv["turns"]) for conv in convs)
    going = [0] * (longest + 1)
    ended = [0] * (longest + 1)
    starts: dict[tuple, int] = {}
    for i, conv in enumerate(convs):
        bit = 1 << i
        starts[conv["start"]] = starts.get(conv["start"], 0) | bit
        for position, (high, low, _) in enumerate(conv["turns"]):
            postings[position, high, low] = postings.get((position, high, low), 0) | bit
            going[position] |= bit
        if conv["size"] == before + len(conv["turns"]):
            ended[len(conv["turns"])] |= bit

    def node(position: int, members: int, key: tuple, parent: tuple, letters: int) -> tuple:
        ends = [convs[i]["conv_id"] for i in _set_bits(members & ended[position])]
        return (*key, *parent, before + position, letters, convs[next(_set_bits(members))]["conv_id"],
                members.bit_count(), len(ends), ",".join(map(str, ends)))

    open_ = [(0, members, key) for key, members in starts.items()]
    if not before:
        yield from (node(0, members, key, (None, None), 0) for _, members, key in open_)
    while open_:
        position, members, key = open_.pop()
        left = members & going[position]
        while left:
            high, low, letters = convs[next(_set_bits(left))]["turns"][position]
            child = left & postings[position, high, low]
            left ^= child
            below = (key[0] ^ high, key[1] ^ low)
            yield node(position + 1, child, below, key, letters)
            open_.append((position + 1, child, below))


def _to_batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in ddl.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int64() if k == "long" else pa.string()) for c, k in zip(columns, kinds, strict=True)], names)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            yield from batch.slice(start, 1000).to_pylist()


def _search(batches: Iterator[pa.RecordBatch], section_turns: int, shard_size: int) -> Iterator[pa.RecordBatch]:
    """Nodes of the sections, which come sorted by section and conv_id."""
    def searched(shard: list[dict]) -> pa.RecordBatch:
        convs = [{"conv_id": r["conv_id"], "size": r["size"], "start": (r["start_high"], r["start_low"]),
                  "turns": [(t["high"], t["low"], t["letters"]) for t in r["turns"]]} for r in shard]
        return _to_batch(list(shard_nodes(shard[0]["section"] * section_turns, convs)), PARTIAL)

    for _, rows in groupby(_rows(batches), lambda r: r["section"]):
        shard = []
        for row in rows:
            shard.append(row)
            if len(shard) == shard_size:
                yield searched(shard)
                shard = []
        if shard:
            yield searched(shard)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node from those of all shards, which come sorted by key and conv_id.

    The digest of a node's ends is taken as they pass by, so a node may have any number.
    """
    done = []
    for _, parts in groupby(_rows(batches), lambda r: (r["high"], r["low"])):
        digest, first, convs, ends = sha256(), None, 0, 0
        for part in parts:
            first = first or part
            if part["n_ends"]:
                digest.update((("," if ends else "") + part["ends"]).encode())
            convs, ends = convs + part["n_convs"], ends + part["n_ends"]
        done.append((first["high"], first["low"], first["parent_high"], first["parent_low"], first["depth"], first["letters"],
                     first["conv_id"], convs, ends, digest.hexdigest()))
        if len(done) == 10_000:
            yield _to_batch(done, MERGED)
            done = []
    yield _to_batch(done, MERGED)


def _sum_paths(batches: Iterator[pa.RecordBatch], section_turns: int) -> Iterator[pa.RecordBatch]:
    """What each conversation's own nodes add to every node on its path."""
    names = ["high", "low", "n_children", "n_leaves", "saved_tokens"]
    for batch in batches:
        for begin in range(0, len(batch), 1000):
            out = []
            for row in batch.slice(begin, 1000).to_pylist():
                turns, own = row["turns"], row["own"] or []
                keys = np.zeros((len(turns) + 1, 2), np.int64)
                keys[0] = row["start_high"], row["start_low"]
                keys[1:] = np.array([(t["high"], t["low"]) for t in turns], np.int64).reshape(-1, 2)
                keys = np.bitwise_xor.accumulate(keys)
                added = np.zeros((len(keys) + 1, 3), np.int64)  # children, leaves, saved letters of the own node at each place
                for node in own:
                    added[node["depth"] - row["section"] * section_turns] = 1, node["leaf"], node["saved"]
                below = np.cumsum(added[::-1, 1:], axis=0)[::-1][:-1] + [row["later_leaves"], row["later_saved"]]
                # The first node of a later section is the last one of the section before.
                first = 1 if row["section"] else 0
                out.append(np.column_stack([keys, added[1:, 0], below])[first:])
                if first:
                    out.append(np.array([[*keys[0], added[1, 0], 0, 0]]))
            table = np.concatenate(out) if out else np.zeros((0, 5), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in table.T.copy()], names)


def _sections(turns: DataFrame, conversations: DataFrame | None, section_turns: int) -> DataFrame:
    """Turns of each section in order, the size of the conversation and the key it starts from."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    said = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(1), text, role).alias("two"),
                        F.length(text).cast("long").alias("letters"))
    placed = in_order(said, "conv_id", ["turn", "one", "two"], "turns")
    turn = F.struct("place", F.xxhash64("place", "one", "two").alias("high"), F.xxhash64("two", "place", "one").alias("low"), "letters")
    parts = (placed.withColumn("turn", turn).groupBy("conv_id", F.floor(F.col("place") / section_turns).alias("section"))
             .agg(F.first("members").alias("size"), F.array_sort(F.collect_list("turn")).alias("turns")))
    if conversations is not None:
        silent = conversations.select("conv_id").distinct().join(parts.select("conv_id").distinct(), "conv_id", "left_anti")
        parts = parts.unionByName(silent.select("conv_id", F.lit(0).cast("long").alias("section"), F.lit(0).cast("long").alias("size"),
                                                F.array().cast(parts.schema["turns"].dataType).alias("turns")))

    def started(key: str) -> Column:
        own = F.aggregate("turns", F.lit(0).cast("long"), lambda k, t: k.bitwiseXOR(t[key]))
        before = Window.partitionBy("conv_id").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.bit_xor(own).over(before), F.lit(0).cast("long")).alias(f"start_{key}")

    return parts.select("*", started("high"), started("low"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None,
                      section_turns: int = SECTION_TURNS, shard_size: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row per node of the tree that `turns` (conv_id, turn, role, text) form.

    conv_id is the smallest member, and the node's last turn is turn number
    `depth` of that conversation; the root has depth 0. parent_conv_id is the
    parent's conv_id. n_convs counts members, n_children children and n_leaves
    the childless nodes at or below the node. saved_tokens is what storing each
    node once saves, in code points: the letters of the last turn for every
    member but one, summed over the node and all below. n_ends members end at
    the node; ends_sha256 is the digest of their ids, ascending and joined by
    commas.

    Turns are ordered by `turn`, nulls first, and equal ones by a hash of
    their content. A null role or text counts as empty. Repeated rows are turns
    of their own. `conversations` may name conv_ids without any turn; they end
    at the root. Other columns are ignored. No conversations make no tree.
    """
    spark = turns.sparkSession
    sections = stored(_sections(turns, conversations, section_turns), spark, "sections")
    keys = ["section", "conv_id"]
    found = (sections.repartitionByRange(*keys).sortWithinPartitions(*keys)
             .mapInArrow(partial(_search, section_turns=section_turns, shard_size=shard_size), PARTIAL))
    nodes = stored(found.repartition("high", "low").sortWithinPartitions("high", "low", "conv_id").mapInArrow(_merge, MERGED), spark, "nodes")

    # Every node is counted on the path of its smallest member, so that sums over conversations are sums over nodes.
    own = (nodes.where("depth > 0").groupBy("conv_id", F.floor((F.col("depth") - 1) / section_turns).alias("section"))
           .agg(F.collect_list(F.struct("depth", (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaf"),
                                        ((F.col("n_convs") - 1) * F.col("letters")).alias("saved"))).alias("own")))
    later = Window.partitionBy("conv_id").orderBy(F.desc("section")).rowsBetween(Window.unboundedPreceding, -1)

    def in_later(name: str) -> Column:
        here = F.aggregate(F.coalesce("own", F.array().cast(own.schema["own"].dataType)), F.lit(0).cast("long"), lambda s, n: s + n[name])
        return F.coalesce(F.sum(here).over(later), F.lit(0).cast("long"))

    sums = (sections.join(own, keys, "left").withColumn("later_leaves", in_later("leaf")).withColumn("later_saved", in_later("saved"))
            .where("own is not null or later_leaves + later_saved > 0")
            .mapInArrow(partial(_sum_paths, section_turns=section_turns), "high long, low long, n_children long, n_leaves long, saved_tokens long")
            .groupBy("high", "low").agg(*(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens"))))
    parents = nodes.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"))
    counted = nodes.join(sums, ["high", "low"], "left").join(parents, ["parent_high", "parent_low"], "left")
    alone = (F.col("depth") == 0) & (F.col("n_ends") == F.col("n_convs"))  # a root without any turn below is the only leaf
    return counted.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(alone, 1).otherwise(F.col("n_leaves")).cast("long").alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"), "n_ends", "ends_sha256")
