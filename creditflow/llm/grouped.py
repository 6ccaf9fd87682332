"""Helpers for work on sorted groups of rows and on graphs of linked rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.session import work_dir


# Parts to which the rows of a very frequent key are dealt.
SPREAD = 64


def stored(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """The rows of `df`, written once to the shared work folder and read back.

    Later steps read the files, so a lost executor never repeats earlier ones.
    """
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_spread(rows: DataFrame, counts: DataFrame, keys: list[str]) -> DataFrame:
    """Join `rows` with `counts` (one row for each of `keys`, with its `count` of `rows`), no key's rows in one task.

    A key that holds over a thousandth of the counted rows is dealt to SPREAD
    parts. There are fewer than a thousand such keys, so they can be broadcast
    whatever the input's size. `counts` is read several times.
    """
    total = counts.agg(F.sum("count")).first()[0] or 0
    heavy = F.col("count") * 1000 > total
    marked = rows.join(F.broadcast(counts.where(heavy).select(*keys, F.lit(True).alias("heavy"))), keys, "left")
    part = F.when(F.col("heavy"), F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD))).otherwise(0)
    parts = F.when(heavy, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    return (marked.withColumn("part", part.cast("int")).drop("heavy")
            .join(counts.withColumn("part", F.explode(parts)), [*keys, "part"]).drop("part"))


def pair_blocks(df: DataFrame, group: str, member: str, blocks: Column) -> DataFrame:
    """Deal each group into blocks so that every two members meet in some block pair.

    A group of `blocks` parts becomes one task group for each pair of parts
    (`part_a` <= `part_b`); a small group stays whole. Rows come sorted by group.
    """
    keys = [group, "part_a", "part_b"]
    return (df.withColumn("part_count", blocks.cast("int"))
            .withColumn("part", F.pmod(F.xxhash64(member), F.col("part_count")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("part_count") - 1)))
            .withColumn("part_a", F.least("part", "other"))
            .withColumn("part_b", F.greatest("part", "other"))
            .drop("part", "other", "part_count")
            .repartition(*keys).sortWithinPartitions(*keys))


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Positions at which a new group of equal keys begins, and the row count."""
    change = np.zeros(max(len(table) - 1, 0), bool)
    for key in keys:
        values = table[key].to_numpy()
        change |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(change) + 1, [len(table)]])


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[pa.Table]:
    """Tables of about `rows` rows that never split a group of the sorted input."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        for start in range(0, len(batch), rows):
            held.append(batch.slice(start, rows))
            count += len(held[-1])
            if count >= rows:
                table = pa.Table.from_batches(held)
                cut = int(group_starts(table, keys)[-2])
                if cut:
                    yield table.slice(0, cut)
                held = table.slice(cut).combine_chunks().to_batches()
                count = len(table) - cut
    if count:
        yield pa.Table.from_batches(held)


def least_linked(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of `size` positions the smallest position it is linked with."""
    label = np.arange(size)
    while True:
        before = label.copy()
        least = np.minimum(label[left], label[right])
        np.minimum.at(label, left, least)
        np.minimum.at(label, right, least)
        np.minimum.at(label, before, label)
        label = label[label]
        if np.array_equal(before, label):
            return label


def components(edges: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """(node, root) for every node of the edges (a, b): root is the least node reachable.

    Alternates two star contractions: each node first hands its larger
    neighbours, then its smaller ones, to the least node it knows. Every step
    is a grouped minimum and a join, so no node's neighbours meet in one task.
    The result holds no row for a node without an edge to another one.
    """
    def hand_over(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        return pairs.join(least, "a")

    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), spark, name)
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = (hand_over(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .where("a <> b").distinct())
        small = hand_over(large)
        edges = stored(small.select("a", F.col("root").alias("b"))
                       .union(small.select(F.col("b").alias("a"), F.col("root").alias("b")))
                       .where("a <> b").distinct(), spark, name)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
