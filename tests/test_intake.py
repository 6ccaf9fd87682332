import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from creditflow.plans import intake as I
from creditflow.session import work_dir
from creditflow.sources.counter import DailyCounterStore
from creditflow.sources.delimited import read_delimited
from oracle import check_against_sql

SQL_CHECKED = ["proposal_listing_flatten", "proposal_variables_extract", "proposal_enrichment_join",
               "intake_response_rejects", "first_proposal_per_hour", "store_resolution",
               "hourly_store_applicants", "intake_unmapped_codes", "daily_counter_merge",
               "store_daily_intake_report", "intake_policy_mix", "store_approval_rate"]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_matches_sql_on_odd_tables(spark, odd_root, name):
    check_against_sql(spark, odd_root, I, name)


def _responses(spark, listing, variables):
    """Invented landed responses: lists of (id, landing time, body)."""
    cab = spark.createDataFrame(
        [(i, "x", "y", ts, body) for i, ts, body in listing],
        "id_resposta bigint, periodo_inicio string, periodo_fim string, recebido_em timestamp, corpo string")
    var = spark.createDataFrame(variables, "id_resposta bigint, recebido_em timestamp, corpo string")
    return cab, var


def _item(code, instante, policy="CARTAO_P1"):
    return {"codigoOperacao": code, "codigoProposta": "P" + code, "instante": instante,
            "instanteFim": instante, "nomePolitica": policy, "resultado": "APROVADO"}


def _tables(spark, items, entries):
    t0 = dt.datetime(2018, 6, 1, 12)
    cab, var = _responses(
        spark, [(1, t0, json.dumps({"errorMessage": None, "propostas": items}))],
        [(2, t0, json.dumps({"errorMessage": None, "propostas": [
            {"codigoOperacao": c, "proposta": {"entradas": e}} for c, e in entries]}))])
    crosswalk = spark.createDataFrame([("001", "CENTRO"), ("002", "JAÇANA")], "codigoloja string, filial string")
    dom = spark.createDataFrame([("LOJA", 1, "CENTRO"), ("LOJA", 2, "JACANA")],
                                "tabela string, id bigint, descricao string")
    return {"propostas_cabecalho": cab, "propostas_variaveis": var, "de_para_filial": crosswalk,
            "dominio": dom}


def test_operating_hour_bounds(spark):
    times = ["01/06/2018 06:59:59.999", "01/06/2018 07:00:00.000", "01/06/2018 22:59:59.999",
             "01/06/2018 23:00:00.000"]
    items = [_item(str(i), t) for i, t in enumerate(times)]
    entries = [(str(i), [{"PROP_CPF_TITULAR": f"c{i}", "PROP_COD_LOJA": "001"}]) for i in range(4)]
    first = I.first_proposal_per_hour(I.build_enriched_proposals(_tables(spark, items, entries)))
    assert sorted(r["codigooperacao"] for r in first.collect()) == ["1", "2"]


def test_last_variable_wins_and_absent_is_null(spark):
    items = [_item("1", "01/06/2018 10:00:00.000"), _item("2", "01/06/2018 10:00:00.000")]
    entries = [("1", [{"PROP_CPF_TITULAR": "a"}, {"X": "1"}, {"PROP_CPF_TITULAR": "b", "PROP_COD_LOJA": "001"}]),
               ("2", [{"PROP_COD_LOJA": "002"}])]
    got = {r["codigooperacao"]: r for r in I.build_variables(_tables(spark, items, entries)).collect()}
    assert got["1"]["cpftitular"] == "b" and got["1"]["codigoloja"] == "001"
    assert got["2"]["cpftitular"] is None and got["2"]["codigoloja"] == "002"


def test_applicant_counted_once_per_hour_at_first_store(spark):
    items = [_item("1", "01/06/2018 10:05:00.000"), _item("2", "01/06/2018 10:10:00.000"),
             _item("3", "01/06/2018 11:00:00.000")]
    entries = [("1", [{"PROP_CPF_TITULAR": "a", "PROP_COD_LOJA": "002"}]),
               ("2", [{"PROP_CPF_TITULAR": "a", "PROP_COD_LOJA": "001"}]),
               ("3", [{"PROP_CPF_TITULAR": "a", "PROP_COD_LOJA": "002"}])]
    hourly = I.build_hourly_store_applicants(_tables(spark, items, entries))
    rows = sorted((r["hora"].hour, r["id_loja"], r["qtd_cpf"]) for r in hourly.collect())
    assert rows == [(10, 2, 1), (11, 2, 1)]  # the branch spelled with Ç still maps to store 2


def test_counter_replay_changes_nothing(spark, sf_small):
    store_root = work_dir(spark, "counter_test")
    first = I.run_intake(spark, sf_small, store_root).collect()
    again = I.run_intake(spark, sf_small, store_root).collect()
    key = lambda r: (r["loja_id"], r["dt_carga"])
    assert sorted(first, key=key) == sorted(again, key=key)
    batch = I.build_hourly_store_applicants(I.load_intake_tables(spark, sf_small))
    daily = {(r[0], r[1]): r[2] for r in I.daily_increments(batch).collect()}
    assert {key(r): r["qnd_cpf_consultados"] for r in first} == daily
    ids = [r["id"] for r in first]
    assert len(set(ids)) == len(ids) and min(ids) > 0


def test_late_correction_changes_the_day_by_the_difference(spark):
    store = DailyCounterStore(spark, work_dir(spark, "counter_late"))
    h = "hora timestamp, id_loja bigint, qtd_cpf bigint"
    t = dt.datetime(2018, 6, 1, 10)
    store.apply(spark.createDataFrame([(t, 1, 3), (t + dt.timedelta(hours=1), 1, 2)], h))
    created = {r["loja_id"]: r for r in store.counter().collect()}
    store.apply(spark.createDataFrame([(t, 1, 4)], h))
    after = {r["loja_id"]: r for r in store.counter().collect()}
    assert after[1]["qnd_cpf_consultados"] == 6
    assert after[1]["id"] == created[1]["id"]
    assert after[1]["create_date"] == created[1]["create_date"]
    assert after[1]["update_date"] >= after[1]["create_date"]


def test_hourly_files_round_trip(spark, sf_small):
    out = work_dir(spark, "hourly_files_test")
    listed = I.hourly_proposal_files_job(spark, sf_small, out)
    rows = listed.orderBy("hora").collect()
    assert rows and all(r["arquivo"] == "propostas" + r["hora"].strftime("%Y%m%d_%H") + ".csv" for r in rows)
    one = rows[0]
    back = read_delimited(spark, f"{out}/{one['arquivo']}",
                          "codigoOperacao string, codigoProposta string, instante string, "
                          "instanteFim string, nomePolitica string, resultado string, "
                          "CPFTitular string, codigoLoja string")
    assert back.count() == one["n_linhas"]
    enriched = I.build_enriched_proposals(I.load_intake_tables(spark, sf_small))
    want = enriched.where(F.date_trunc("hour", "instante") == F.lit(one["hora"])).count()
    assert want == one["n_linhas"]
    header = spark.read.text(f"{out}/{one['arquivo']}").first()[0]
    assert header == "codigoOperacao;codigoProposta;instante;instanteFim;nomePolitica;resultado;CPFTitular;codigoLoja"


def test_no_hour_is_lost_under_a_record_limit(spark, sf_small):
    out = work_dir(spark, "record_limit_test")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 1)
    try:
        listed = {r["arquivo"]: r["n_linhas"] for r in I.hourly_proposal_files_job(spark, sf_small, out).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    enriched = I.build_enriched_proposals(I.load_intake_tables(spark, sf_small)).where("instante is not null")
    want = {r[0]: r[1] for r in enriched.groupBy(I.file_name_of_hour(F.col("instante"))).count().collect()}
    assert listed == want and max(want.values()) > 1


def test_response_bodies_are_not_exchanged(spark, sf_small):
    plan = I.hourly_store_applicants_job(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "min_by(corpo" not in plan


def test_first_proposal_keeps_its_null_store(spark):
    # Made-up proposals: the applicant's first proposal of the hour has no store code.
    ts = dt.datetime
    rows = [("op2", ts(2018, 6, 20, 17, 11), "CARTAO_P1", "111", None),
            ("op1", ts(2018, 6, 20, 17, 15), "CARTAO_P1", "111", "031"),
            ("op3", ts(2018, 6, 20, 18, 5), "CARTAO_P1", "111", "031")]
    enriched = spark.createDataFrame(
        rows, "codigooperacao string, instante timestamp, nomepolitica string, cpftitular string, "
              "codigoloja string")
    first = {r["hora"].hour: r for r in I.first_proposal_per_hour(enriched).collect()}
    assert first[17]["codigooperacao"] == "op2" and first[17]["codigoloja"] is None
    stores = spark.createDataFrame([("031", "X", 31)], "codigoloja string, filial string, id_loja bigint")
    counts = {r["hora"].hour: r["qtd_cpf"]
              for r in I.hourly_store_counts(I.first_proposal_per_hour(enriched), stores).collect()}
    assert counts == {18: 1}


def test_daily_report_change_counts_a_missing_day_as_zero(spark):
    # Made-up hourly counts: store 1 has a gap on the 3rd; store 2 has no name.
    ts = dt.datetime
    hourly = spark.createDataFrame(
        [(ts(2018, 6, 1, 9), 1, 2), (ts(2018, 6, 1, 15), 1, 3), (ts(2018, 6, 2, 10), 1, 4),
         (ts(2018, 6, 4, 8), 1, 1), (ts(2018, 6, 2, 12), 2, 7)],
        "hora timestamp, id_loja bigint, qtd_cpf bigint")
    stores = spark.createDataFrame([("001", "A", 1), ("101", "A", 1), ("002", "B", 2)],
                                   "codigoloja string, filial string, id_loja bigint")
    dominio = spark.createDataFrame([("LOJA", 1, "LOJA UM")], "tabela string, id bigint, descricao string")
    got = {(r["loja_id"], r["dt_carga"].day): r for r in
           I.store_daily_report(I.daily_store_totals(hourly), stores, dominio).collect()}
    totals = {}
    for h, s, n in [(1, 1, 2), (1, 1, 3), (2, 1, 4), (4, 1, 1), (2, 2, 7)]:
        totals[(s, h)] = totals.get((s, h), 0) + n
    assert set(got) == set(totals)
    for (s, d), n in totals.items():
        r = got[(s, d)]
        assert r["qnd_cpf_consultados"] == n
        assert r["variacao"] == n - totals.get((s, d - 1), 0)
    assert got[(1, 1)]["codigos"] == "001,101" and got[(1, 1)]["loja"] == "LOJA UM"
    assert got[(2, 2)]["loja"] is None and got[(2, 2)]["codigos"] == "002"


def test_batch_queries_parse_each_body_once(spark, sf_small):
    plan = I.build_enriched_proposals(I.load_intake_tables(spark, sf_small))._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("from_json") == 2
