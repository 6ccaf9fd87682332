"""Streaming twin of the intake job.

Both landed-response folders are read as file streams (oldest files first).
Listing items and variable items are grouped by operation code; Spark's state
store holds the earliest landing of both for every code. When items of a
proposal arrive, what is now known of it goes on, and it is withdrawn from the
times that other listings gave. Each micro-batch then

1. appends its changes to the table of proposals, partitioned by event day,
2. counts the event days it touched anew, from those days' partitions alone,
3. applies them to the daily counter by difference (`DailyCounterStore.apply`),
   so a replayed micro-batch or a restart changes nothing, and a late row
   corrects its own hour by exactly the correction,
4. commits its number last; a batch already committed is skipped.

The work of a batch therefore follows its own keys and days, not all history.
Failed responses are quarantined by a second query over the same folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from creditflow.functions.timefmt import parse_service_ts
from creditflow.plans.intake import first_proposal_per_hour, hourly_store_counts, store_map
from creditflow.sources import responses as R
from creditflow.sources.counter import DailyCounterStore
from creditflow.sources.tables import read_state, read_table, schema_of

LISTED = ["codigoProposta", "instante", "instanteFim", "nomePolitica", "resultado"]
CHANGE_DDL = ("codigooperacao string, codigoproposta string, instante_txt string, instantefim_txt string, "
              "nomepolitica string, resultado string, cpftitular string, codigoloja string, ativa boolean")
CHANGE_COLUMNS = [c.split()[0] for c in CHANGE_DDL.split(", ")]
# The state grows with every proposal ever seen, so it lies on disk, with a fixed share of memory.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def landed_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema_of(table)).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(folder).select("id_resposta", "recebido_em", "corpo"))


def response_items(listing: DataFrame, variables: DataFrame, names: tuple[str, ...] = (R.CPF_VARIABLE, R.STORE_VARIABLE)) -> DataFrame:
    """Every item of the readable responses: operation code, kind, landing order and fields as text.

    `names` lists the variables to take from each proposal."""
    entries = F.col("it.proposta.entradas")
    fields = {"cabecalho": (R.parse_body(listing, R.LISTING_SCHEMA), [F.col(f"it.{f}") for f in LISTED]),
              "variaveis": (R.parse_body(variables, R.VARIABLES_SCHEMA),
                            [R.last_variable(entries, name) for name in names])}
    kinds = [parsed.where("ok").select("id_resposta", "recebido_em", F.posexplode("j.propostas").alias("pos", "it"))
             .select(F.col("it.codigoOperacao").alias("codigooperacao"), F.lit(kind).alias("tipo"),
                     F.array(F.unix_micros("recebido_em"), "id_resposta", F.col("pos").cast("bigint")).alias("ordem"),
                     F.array(*columns).alias("campos"))
             .where(F.col("codigooperacao").isNotNull()) for kind, (parsed, columns) in fields.items()]
    return kinds[0].unionByName(kinds[1])


def failed_items(listing: DataFrame, variables: DataFrame) -> DataFrame:
    """Every landing of a failed response of either kind."""
    return R.failed_responses(R.parse_body(listing, R.LISTING_SCHEMA), "cabecalho").unionByName(
        R.failed_responses(R.parse_body(variables, R.VARIABLES_SCHEMA), "variaveis"))


def start_all(spark: SparkSession, writers: list[DataStreamWriter], available_now: bool) -> list[StreamingQuery]:
    """Start queries that keep their state on disk, unless the session names another store.

    A query takes the session's settings when it starts; they are put back afterwards."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    ours = {key: value for key, value in STATE_STORE.items() if spark.conf.get(key, None) is None}
    for key, value in ours.items():
        spark.conf.set(key, value)
    try:
        return [writer.trigger(**trigger).start() for writer in writers]
    finally:
        for key in ours:
            spark.conf.unset(key)


def finish(queries: list[StreamingQuery]) -> None:
    """Wait until all queries have processed their input; raise what stopped one."""
    for query in queries:
        query.awaitTermination()
        if query.exception():
            raise query.exception()


def proposal_changes(items: DataFrame, columns: list[str] = CHANGE_COLUMNS) -> DataFrame:
    """Every proposal that has new items and both kinds of them, joined from the first landing of each kind.

    Listings of one proposal may differ in their time. The other times get a
    row each that is not active, to withdraw the proposal from their days."""
    first = [F.min(F.when(F.col("tipo") == kind, F.struct("ordem", "campos"))).alias(kind) for kind in ("cabecalho", "variaveis")]
    time = LISTED.index("instante")
    times = F.collect_set(F.when(F.col("tipo") == "cabecalho", F.col("campos")[time])).alias("instantes")
    known = (items.groupBy("codigooperacao").agg(*first, times).where("cabecalho is not null and variaveis is not null")
             .withColumn("atual", F.col("cabecalho.campos")[time])
             .withColumn("instante", F.explode(F.array_union(F.array("atual"), "instantes"))))
    fields = [F.col("cabecalho.campos")[i] for i in range(len(LISTED))]
    fields[time] = F.col("instante")
    fields += [F.col("variaveis.campos")[i] for i in range(len(columns) - len(LISTED) - 2)]
    fields = ["codigooperacao", *fields, F.col("instante").eqNullSafe(F.col("atual"))]
    return known.select(*(F.col(f).alias(c) if isinstance(f, str) else f.alias(c) for f, c in zip(fields, columns, strict=True)))


class IntakeStream:
    """State and sinks of one streaming intake deployment under `state_root`."""

    def __init__(self, spark: SparkSession, root: str, state_root: str):
        self.spark = spark
        self.state = state_root.rstrip("/")
        self.counter = DailyCounterStore(spark, f"{self.state}/counter")
        crosswalk = {n: read_table(spark, root, n) for n in ("de_para_filial", "dominio")}
        self.stores = store_map(crosswalk)

    # ------------------------------------------------------------ state tables
    def rejects(self) -> DataFrame:
        """Failed responses, each once, at its earliest landing."""
        landed = read_state(self.spark, f"{self.state}/rejects", "origem string, id_resposta bigint, recebido_em timestamp, errormessage string")
        return (landed.groupBy("origem", "id_resposta").agg(F.min_by("errormessage", "recebido_em").alias("errormessage"),
                                                            F.min("recebido_em").alias("recebido_em"))
                .select("origem", "id_resposta", "recebido_em", "errormessage"))

    def committed(self, epoch: int) -> bool:
        return not read_state(self.spark, f"{self.state}/_epochs", "epoch bigint").where(F.col("epoch") == epoch).isEmpty()

    def proposals(self, days: list[dt.date]) -> DataFrame:
        """Joined proposals of some event days, as last known; only their partitions are read."""
        changes = read_state(self.spark, f"{self.state}/proposals", f"{CHANGE_DDL}, epoch bigint, dia date")
        known = F.struct(*(c for c in CHANGE_COLUMNS if c != "codigooperacao"))
        last = (changes.where(F.col("dia").isin(days)).groupBy("dia", "codigooperacao")
                .agg(F.max_by(known, F.struct("epoch", "ativa")).alias("p")).where("p.ativa"))
        return last.select("codigooperacao", "p.codigoproposta", parse_service_ts("p.instante_txt").alias("instante"),
                           parse_service_ts("p.instantefim_txt").alias("instantefim"), "p.nomepolitica", "p.resultado",
                           "p.cpftitular", "p.codigoloja")

    # ------------------------------------------------------------ one micro-batch
    def process(self, changes: DataFrame, epoch: int) -> None:
        """Count the days anew that the changed proposals of a micro-batch touch."""
        if self.committed(epoch):
            changes.write.format("noop").mode("overwrite").save()  # the state store needs every batch to run
            return
        batch = f"{self.state}/batches/{epoch}"
        (changes.withColumn("epoch", F.lit(epoch).cast("bigint")).withColumn("dia", F.to_date(parse_service_ts("instante_txt")))
         .where(F.col("dia").isNotNull()).write.mode("overwrite").parquet(batch))
        rows = self.spark.read.schema(f"{CHANGE_DDL}, epoch bigint, dia date").parquet(batch)
        rows.repartition("dia").write.mode("append").partitionBy("dia").parquet(f"{self.state}/proposals")
        touched = rows.select("dia").distinct()
        days = [r.dia for r in touched.collect()]
        if days:
            # The recomputed counts feed both the staged increments and the new hourly table.
            counts = hourly_store_counts(first_proposal_per_hour(self.proposals(days)), self.stores).cache()
            self.counter.apply(counts, days=touched, now=dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
            counts.unpersist()
        self.spark.createDataFrame([(epoch,)], "epoch bigint").write.mode("append").parquet(f"{self.state}/_epochs")

    # ------------------------------------------------------------ the queries
    def start(self, listing_folder: str, variables_folder: str, checkpoint: str,
              files_per_batch: int = 1, available_now: bool = True) -> list[StreamingQuery]:
        """Start the counting query and the quarantine of failed responses."""
        listing = landed_stream(self.spark, listing_folder, "propostas_cabecalho", files_per_batch)
        variables = landed_stream(self.spark, variables_folder, "propostas_variaveis", files_per_batch)
        changes = proposal_changes(response_items(listing, variables))
        writers = [changes.writeStream.outputMode("update").foreachBatch(self.process).option("checkpointLocation", f"{checkpoint}/counts"),
                   failed_items(listing, variables).writeStream.format("parquet").option("path", f"{self.state}/rejects")
                   .option("checkpointLocation", f"{checkpoint}/rejects")]
        return start_all(self.spark, writers, available_now)

    def run_to_end(self, listing_folder: str, variables_folder: str, checkpoint: str,
                   files_per_batch: int = 1) -> None:
        finish(self.start(listing_folder, variables_folder, checkpoint, files_per_batch))


def daily_counter(stream: IntakeStream) -> DataFrame:
    return stream.counter.counter().select("loja_id", "dt_carga", "qnd_cpf_consultados")


def hourly_applicants(stream: IntakeStream) -> DataFrame:
    return stream.counter.hourly().select("hora", "id_loja", "qtd_cpf")
