import datetime as dt

from pyspark.sql import functions as F

from creditflow.plans import intake as I
from creditflow.session import work_dir
from creditflow.sources.tables import read_table
from creditflow.streaming.intake_stream import (
    CHANGE_DDL, STATE_STORE, IntakeStream, daily_counter, failed_items, finish, hourly_applicants, proposal_changes,
    response_items, start_all)


def _land(spark, root, table, out, cut=None, after=False):
    """Write landed responses as a stream input folder, optionally only the
    rows landed before (or from) `cut`."""
    df = read_table(spark, root, table)
    if cut is not None:
        cond = F.col("recebido_em") >= F.lit(cut) if after else F.col("recebido_em") < F.lit(cut)
        df = df.where(cond)
    df.repartition(3).write.mode("append").parquet(out)


def test_stream_equals_batch_across_restart_and_replay(spark, sf_small):
    state = work_dir(spark, "stream_test")
    cab, var = f"{state}/in/cab", f"{state}/in/var"
    cut = dt.datetime(2018, 9, 1)
    _land(spark, sf_small, "propostas_cabecalho", cab, cut)
    _land(spark, sf_small, "propostas_variaveis", var, cut)
    stream = IntakeStream(spark, sf_small, f"{state}/state")
    stream.run_to_end(cab, var, f"{state}/ckpt", files_per_batch=1)
    # the job stops; later landings arrive, then it restarts from its checkpoint
    _land(spark, sf_small, "propostas_cabecalho", cab, cut, after=True)
    _land(spark, sf_small, "propostas_variaveis", var, cut, after=True)
    restarted = IntakeStream(spark, sf_small, f"{state}/state")
    restarted.run_to_end(cab, var, f"{state}/ckpt", files_per_batch=2)

    batch_hourly = I.build_hourly_store_applicants(I.load_intake_tables(spark, sf_small))
    got = hourly_applicants(restarted)
    assert got.exceptAll(batch_hourly).count() == 0 and batch_hourly.exceptAll(got).count() == 0
    batch_daily = I.daily_increments(batch_hourly).withColumnRenamed("delta", "qnd_cpf_consultados")
    daily = daily_counter(restarted)
    assert daily.exceptAll(batch_daily).count() == 0 and batch_daily.exceptAll(daily).count() == 0

    rejects = I.build_rejects(I.load_intake_tables(spark, sf_small))
    assert sorted(restarted.rejects().collect(), key=str) == sorted(rejects.select(restarted.rejects().columns).collect(), key=str)

    # responses that land again, and a micro-batch delivered again, change nothing
    before = sorted(daily_counter(restarted).collect())
    _land(spark, sf_small, "propostas_cabecalho", cab)
    restarted.run_to_end(cab, var, f"{state}/ckpt", files_per_batch=50)
    assert sorted(daily_counter(restarted).collect()) == before
    changes = spark.read.parquet(f"{restarted.state}/batches/0").drop("epoch", "dia")
    assert changes.count() > 0
    restarted.process(changes, epoch=0)
    assert sorted(daily_counter(restarted).collect()) == before


def test_late_batch_reads_only_its_own_days(spark, sf_small):
    state = work_dir(spark, "stream_days")
    stream = IntakeStream(spark, sf_small, f"{state}/state")
    # Made-up proposals on two days, then a late one on the first.
    rows = [(str(i), "p", f"0{1 + i % 2}/09/2018 10:00:00.000", None, "CARTAO_P1", "APROVADO", f"{i:011d}", "001", True) for i in range(20)]
    stream.process(spark.createDataFrame(rows, CHANGE_DDL), 0)
    late = [("99", "p", "01/09/2018 10:30:00.000", None, "CARTAO_P1", "APROVADO", "00000000099", "001", True)]
    stream.process(spark.createDataFrame(late, CHANGE_DDL), 1)
    day = stream.proposals([dt.date(2018, 9, 1)])
    assert day.count() == 11
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "dia#" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_earlier_landing_replaces_what_was_known(spark):
    state = work_dir(spark, "stream_landings")
    ddl = "codigooperacao string, tipo string, ordem array<bigint>, campos array<string>"
    seen = []

    def changes(*items):
        """What a micro-batch of made-up items changes, after all earlier ones."""
        spark.createDataFrame([("7", *item) for item in items], ddl).coalesce(1).write.mode("append").parquet(f"{state}/items")
        stream = proposal_changes(spark.readStream.schema(ddl).parquet(f"{state}/items"))
        seen.clear()
        (stream.writeStream.outputMode("update").foreachBatch(lambda batch, _: seen.extend(map(list, batch.collect())))
         .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start().awaitTermination())
        return sorted(seen, key=str)

    listed, variables = ["p", "t1", None, "CARTAO_P1", "x"], ["cpf", "001"]
    earlier, later = (["p", time, None, "CARTAO_P1", "x"] for time in ("t0", "t2"))
    assert changes(("cabecalho", [5, 1, 0], listed)) == []
    assert changes(("variaveis", [6, 1, 0], variables)) == [["7", *listed, *variables, True]]
    assert changes(("cabecalho", [9, 1, 0], later)) == [["7", *listed, *variables, True], ["7", *later, *variables, False]]
    assert changes(("cabecalho", [4, 1, 0], earlier)) == [
        ["7", *earlier, *variables, True], ["7", *listed, *variables, False], ["7", *later, *variables, False]]


def test_each_body_is_parsed_once(spark, sf_small):
    landed = [read_table(spark, sf_small, name) for name in ("propostas_cabecalho", "propostas_variaveis")]
    for rows in (response_items(*landed), failed_items(*landed)):
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json") == len(landed)


def test_stream_state_lies_on_disk_and_settings_are_put_back(spark):
    state = work_dir(spark, "stream_store")
    spark.range(10).write.parquet(f"{state}/in")
    counts = spark.readStream.schema("id bigint").parquet(f"{state}/in").groupBy("id").count()
    writer = counts.writeStream.outputMode("update").format("noop").option("checkpointLocation", f"{state}/checkpoint")
    queries = start_all(spark, [writer], available_now=True)
    finish(queries)
    store = queries[0].recentProgress[0]["stateOperators"][0]
    assert store["numRowsTotal"] == 10 and any(name.startswith("rocksdb") for name in store["customMetrics"])
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE)
