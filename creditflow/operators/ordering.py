"""Positions in an order, without one task that sorts everything."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.session import work_dir
from creditflow.sources.sinks import write_table


def in_order(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add `place` (0, 1, ... in each group by `order`, nulls first) and `members` (rows of the group).

    Rows are dealt out by ranges of group and order, so a group of any size is
    spread over tasks; only the number of rows that each task holds of a group
    is summed up afterwards. The sorted rows are written to the job folder
    `name` once, so their places never change. Rows with equal keys get places
    in any order.
    """
    keys = [group, *order, "tie"]
    rows = (df.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
            .drop("tie").withColumn("number", F.monotonically_increasing_id()).withColumn("part", F.shiftright("number", 33)))
    rows = write_table(rows, work_dir(df.sparkSession, name))
    whole = Window.partitionBy("group_key")
    before = F.coalesce(F.sum("rows").over(whole.orderBy("part_key").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = (rows.groupBy(F.col(group).alias("group_key"), F.col("part").alias("part_key"))
             .agg(F.count("*").alias("rows"), F.min("number").alias("first"))
             .select("group_key", "part_key", (before - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("members")))
    return (rows.join(parts, rows[group].eqNullSafe(parts["group_key"]) & (rows["part"] == parts["part_key"]))
            .withColumn("place", F.col("number") + F.col("shift")).select(*df.columns, "place", "members"))
