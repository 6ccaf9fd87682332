"""The daily applicant counter: one row per (store, day), upserted by addition.

Parquet has no MERGE, so the counter is kept as a sequence of immutable
snapshot versions under one root, with a small commit log naming the live
version. Each version holds two tables:

* ``counter``: id, loja_id, dt_carga, qnd_cpf_consultados, create_date, update_date
* ``hourly``:  the hourly counts (hora, id_loja, qtd_cpf) already applied

Applying a batch of recomputed hourly counts adds only their difference from
what was applied before, so replaying an hour, a response or a whole
micro-batch leaves the counter unchanged, and a late proposal that changes an
hour's count corrects the day by exactly that change. Nothing is overwritten
in place: a new version is written and then committed, so a failed run leaves
the previous version live and a reader never sees a half-written table.

The counter and hourly tables are aggregates (stores x days, stores x
hours), far smaller than the proposals they summarise.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditflow.sources.tables import read_state

COUNTER_DDL = ("id bigint, loja_id bigint, dt_carga date, qnd_cpf_consultados bigint, "
               "create_date timestamp, update_date timestamp")
HOURLY_DDL = "hora timestamp, id_loja bigint, qtd_cpf bigint"
STAGING_DDL = ("id_loja bigint, dt_carga date, hora timestamp, qtd_cpf_consultado bigint, "
               "create_date timestamp, update_date timestamp, run_id string")


def assign_ids(rows: DataFrame, order_cols: list[str], start_after, bucket_col: str,
               id_col: str = "id") -> DataFrame:
    """Consecutive ids start_after+1, +2, ... in order of `order_cols`.

    Two levels, so no single task sorts every row: rows are counted per
    `bucket_col` value (the first ordering column), the small per-bucket
    counts give each bucket its offset, and rows are numbered within their
    bucket only. `start_after` is a Column or a number.
    """
    start = start_after if not isinstance(start_after, (int, float)) else F.lit(start_after)
    sizes = rows.groupBy(bucket_col).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(
            Window.orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy(bucket_col).orderBy(*order_cols)
    return (rows.join(offsets.select(bucket_col, "_off"), bucket_col, "inner")
            .withColumn(id_col, (start + F.col("_off") + F.row_number().over(within)).cast("bigint"))
            .drop("_off"))


def merge_by_addition(counter: DataFrame, increments: DataFrame, now) -> DataFrame:
    """Upsert daily increments (loja_id, dt_carga, delta) into `counter`.

    A matching (loja_id, dt_carga) adds the delta and keeps its id and
    creation time; a new one is inserted with an id above every existing id.
    update_date moves only when the count changes."""
    now = F.lit(now) if not hasattr(now, "_jc") else now
    inc = increments.groupBy("loja_id", "dt_carga").agg(F.sum("delta").alias("delta"))
    inc = inc.where(F.col("delta") != 0)
    max_id = counter.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    joined = counter.join(inc, ["loja_id", "dt_carga"], "full")
    changed = F.coalesce(F.col("delta"), F.lit(0)) != 0
    existing = (joined.where(F.col("id").isNotNull())
                .select("id", "loja_id", "dt_carga",
                        (F.col("qnd_cpf_consultados") + F.coalesce("delta", F.lit(0)))
                        .alias("qnd_cpf_consultados"),
                        "create_date",
                        F.when(changed, now).otherwise(F.col("update_date")).alias("update_date")))
    fresh = (joined.where(F.col("id").isNull())
             .select("loja_id", "dt_carga", F.col("delta").alias("qnd_cpf_consultados")))
    fresh = (assign_ids(fresh, ["dt_carga", "loja_id"], int(max_id), "dt_carga")
             .select("id", "loja_id", "dt_carga", "qnd_cpf_consultados",
                     now.alias("create_date"), now.alias("update_date")))
    return existing.unionByName(fresh).where(F.col("qnd_cpf_consultados") != 0)


class DailyCounterStore:
    """Versioned daily counter under `root` (a folder on shared storage)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits_path(self) -> str:
        return f"{self.root}/_commits"

    def _version_path(self, version: int, table: str) -> str:
        return f"{self.root}/v{version:08d}/{table}"

    def live_version(self) -> int:
        log = read_state(self.spark, self._commits_path(), "version bigint, committed_at timestamp")
        row = log.agg(F.max("version")).first()
        return int(row[0]) if row and row[0] is not None else 0

    def _read(self, table: str, ddl: str, version: int | None = None) -> DataFrame:
        version = self.live_version() if version is None else version
        if version == 0:
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).parquet(self._version_path(version, table))

    def counter(self) -> DataFrame:
        return self._read("counter", COUNTER_DDL)

    def hourly(self) -> DataFrame:
        return self._read("hourly", HOURLY_DDL)

    def staging(self) -> DataFrame:
        return read_state(self.spark, f"{self.root}/staging", STAGING_DDL)

    def seed(self, counter: DataFrame, hourly: DataFrame) -> None:
        """Start the store from an existing counter and its applied hours."""
        self._commit(self.live_version() + 1, counter, hourly)

    def apply(self, hourly_counts: DataFrame, hours: DataFrame | None = None,
              now: dt.datetime | None = None, days: DataFrame | None = None) -> DataFrame:
        """Apply recomputed counts (hora, id_loja, qtd_cpf) for `hours`.

        `hours` (one column, hora) lists the hours whose counts were
        recomputed in full; by default, the hours present in `hourly_counts`.
        Alternatively `days` (one column, dia) lists whole event days that
        were recomputed. Returns the new live counter.
        """
        now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        version = self.live_version()
        old_hourly = self._read("hourly", HOURLY_DDL, version)
        old_counter = self._read("counter", COUNTER_DDL, version)
        if days is not None:
            in_days = old_hourly.withColumn("dia", F.to_date("hora")).join(days, "dia", "left_semi")
            hours = (in_days.select("hora").unionByName(hourly_counts.select("hora")).distinct())
        elif hours is None:
            hours = hourly_counts.select("hora").distinct()
        old_touched = old_hourly.join(hours, "hora", "left_semi")
        delta = (hourly_counts.select("hora", "id_loja", F.col("qtd_cpf").alias("new"))
                 .join(old_touched.withColumnRenamed("qtd_cpf", "old"), ["hora", "id_loja"], "full")
                 .select("hora", "id_loja",
                         (F.coalesce("new", F.lit(0)) - F.coalesce("old", F.lit(0))).alias("delta"))
                 .where(F.col("delta") != 0)
                 .withColumn("dt_carga", F.to_date("hora")))
        run_id = uuid.uuid4().hex
        stage = delta.select("id_loja", "dt_carga", "hora",
                             F.col("delta").alias("qtd_cpf_consultado"),
                             F.lit(now).alias("create_date"), F.lit(now).alias("update_date"),
                             F.lit(run_id).alias("run_id"))
        stage.write.mode("append").parquet(f"{self.root}/staging")
        increments = (self.staging().where(F.col("run_id") == F.lit(run_id))
                      .select(F.col("id_loja").alias("loja_id"), "dt_carga",
                              F.col("qtd_cpf_consultado").alias("delta")))
        counter = merge_by_addition(old_counter, increments, now)
        new_hourly = (old_hourly.join(hours, "hora", "left_anti")
                      .unionByName(hourly_counts.select("hora", "id_loja", "qtd_cpf"))
                      .where(F.col("qtd_cpf") > 0))
        self._commit(version + 1, counter, new_hourly)
        return self.counter()

    def _commit(self, version: int, counter: DataFrame, hourly: DataFrame) -> None:
        counter.write.mode("errorifexists").parquet(self._version_path(version, "counter"))
        hourly.write.mode("errorifexists").parquet(self._version_path(version, "hourly"))
        (self.spark.createDataFrame(
            [(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
            "version bigint, committed_at timestamp")
         .write.mode("append").parquet(self._commits_path()))
