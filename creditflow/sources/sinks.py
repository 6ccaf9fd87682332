"""Writing job outputs as tables and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, order_by: list[str] | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as Parquet at a fresh `path` and return the written table.

    With `order_by` the files hold the rows in that order (range-partitioned
    sort, so no single task sorts everything). Reading the written table back
    also cuts the lineage of the job that made it.
    """
    out = df.orderBy(*order_by) if order_by else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
