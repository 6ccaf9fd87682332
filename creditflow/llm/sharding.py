"""Shards of near-equal size through a fixed number of virtual slots.

Records are hashed into thousands of slots that never change. A small table
maps each slot to a shard; it is made from the bytes that each slot holds, and
each later version moves only as many slots as a new balance needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 4096


def hashed(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text plus 1), text_crc32 and virtual_slot of each row.

    A null text has size 1 and the checksum of an empty one; a null doc_id is a value like any other.
    """
    return (docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
            .withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int")))


def _to_lightest(loads: Column, slots: Column) -> Column:
    """Shard of each (bytes, virtual_slot) in turn: always the one with the least load so far."""
    def place(state: Column, slot: Column) -> Column:
        shard = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        return F.struct(
            F.transform(state["loads"], lambda load, i: F.when(i == shard, load + slot["bytes"]).otherwise(load)).alias("loads"),
            F.concat(state["shards"], F.array(shard)).alias("shards"))

    start = F.struct(loads.alias("loads"), F.array().cast("array<int>").alias("shards"))
    return F.aggregate(slots, start, place, lambda state: state["shards"])


def _placed(slots: DataFrame, loads: Column, version: int) -> DataFrame:
    largest_first = F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "rows")), asc=False)
    return (slots.agg(largest_first.alias("slots"), loads.alias("loads"))
            .select(F.explode(F.arrays_zip("slots", _to_lightest(F.col("loads"), F.col("slots")).alias("shard"))).alias("one"))
            .select("one.slots.virtual_slot", "one.shard", "one.slots.bytes", "one.slots.rows", F.lit(version).alias("version")))


def _filled(records: DataFrame, slots: int) -> DataFrame:
    """Bytes and rows of every virtual slot, also of empty ones."""
    held = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(F.broadcast(held), "virtual_slot", "left").fillna(0, ["bytes", "rows"])


def slot_map(records: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """First version of the map: virtual_slot, shard, bytes, rows, version. One row for each slot."""
    slots = _filled(records, slots)
    return _placed(slots, F.array_repeat(F.lit(0).cast("long"), shards), 1)


def rebalanced(current: DataFrame, records: DataFrame, shards: int) -> DataFrame:
    """Next version of the map for the records and shard count of now.

    A shard keeps slots, smallest first, up to its fair share of all bytes;
    only the rest, and slots of shards that no longer exist, are placed anew.
    """
    now = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    known = (current.select("virtual_slot", "shard", "version").join(F.broadcast(now), "virtual_slot", "left")
             .fillna(0, ["bytes", "rows"]))
    share = F.sum("bytes").over(Window.partitionBy()) / F.lit(shards)
    held = F.sum("bytes").over(Window.partitionBy("shard").orderBy("bytes", "virtual_slot")
                               .rowsBetween(Window.unboundedPreceding, 0))
    known = (known.withColumn("version", F.max("version").over(Window.partitionBy()) + 1)
             .withColumn("stays", F.coalesce((F.col("shard") < shards) & (held <= share), F.lit(False))))
    loads = F.array(*(F.coalesce(F.sum(F.when(F.col("stays") & (F.col("shard") == i), F.col("bytes"))), F.lit(0)).cast("long")
                      for i in range(shards)))
    loads = known.agg(loads.alias("loads"), F.max("version").alias("next"))
    moved = (known.where("not stays").agg(F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "rows")), asc=False).alias("slots"))
             .join(F.broadcast(loads))
             .select("next", F.explode(F.arrays_zip("slots", _to_lightest(F.col("loads"), F.col("slots")).alias("shard"))).alias("one"))
             .select("one.slots.virtual_slot", "one.shard", "one.slots.bytes", "one.slots.rows", F.col("next").alias("version")))
    return known.where("stays").select("virtual_slot", "shard", "bytes", "rows", "version").union(moved)


def in_shards(records: DataFrame, mapped: DataFrame) -> DataFrame:
    """Add to each record its shard and its place in the shard: 0, 1, ... without gaps.

    The map may be older than the records. Rows of a slot are ordered by
    doc_id, so only the rows of one slot are sorted together. Equal rows get
    places of their own.
    """
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("rows")
    held = records.groupBy("virtual_slot").agg(F.count("*").alias("rows"))
    mapped = F.broadcast(held.join(F.broadcast(mapped.select("virtual_slot", "shard")), "virtual_slot")
                         .select("virtual_slot", "shard", before.alias("before")))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (records.withColumn("place", place).join(mapped, "virtual_slot")
            .withColumn("slot", (F.col("before") + F.col("place") - 1).cast("long")).drop("before", "place"))
