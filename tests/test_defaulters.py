"""Reports on the defaulter cohort: against SQL, and against the cohort itself."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from creditflow.plans import defaulters as D
from creditflow.plans.cohorts import fpd_cohort_job
from creditflow.sources import tables
from oracle import check_against_sql


@pytest.mark.parametrize("folder", ["odd_root", "sf_mid"])
@pytest.mark.parametrize("name", ["defaulter_statement", "defaulter_exclusion_steps"])
def test_matches_sql(spark, request, folder, name):
    check_against_sql(spark, request.getfixturevalue(folder), D, name)


def test_last_balance_is_the_amount_owed(spark, sf_mid):
    rows = D.defaulter_statement_job(spark, sf_mid).collect()
    last = {}
    for r in sorted(rows, key=lambda r: (r.datalancamento is None, r.datalancamento or dt.date.min, r.idlancamentocobrancacredit)):
        last[r.idclientetitularpessoafisica, r.datainicioatraso] = r.saldo
    cohort = fpd_cohort_job(spark, sf_mid).collect()
    assert {(r.idclientetitularpessoafisica, r.datainicioatraso): r.vlr_entrada for r in cohort} == last
    steps = D.defaulter_exclusion_steps_job(spark, sf_mid).orderBy("etapa").collect()
    assert len(steps) == 10 and steps[-1].n_titulares == len({r.idclientetitularpessoafisica for r in cohort})


def test_running_balance_over_many_entries_a_day(spark):
    rng = random.Random(2)
    days = [None, *(dt.date(2018, 1, d) for d in range(1, 5))]
    rows = [(i, i % 3, 1, days[3], rng.choice(days), rng.choice([None, -5, 7, 100])) for i in range(300)]
    entries = spark.createDataFrame(rows, "idlancamentocobrancacredit long, idclientecobranca long, idclientetitularpessoafisica long, "
                                          "datainicioatraso date, datalancamento date, valor int").withColumn("valor", F.col("valor").cast("decimal(18,2)"))
    found = {r.idlancamentocobrancacredit: r.saldo for r in D.running_balance(entries).collect()}
    total = None
    for r in sorted(rows, key=lambda r: (r[4] is None, r[4] or dt.date.min, r[0])):
        total = total if r[5] is None else (total or 0) + r[5]
        assert found[r[0]] == total


def test_listed_keys_reach_the_scan_or_are_joined(spark, sf_small):
    keys = spark.createDataFrame([(3,), (5,), (5,), (None,), (-1,)], "idclientetitularpessoafisica long")
    short = tables.read_table(spark, sf_small, "titular", ["datacadastro", "idclientetitularpessoafisica"], keys)
    assert short.columns == ["datacadastro", "idclientetitularpessoafisica"]
    plan = short._jdf.queryExecution().executedPlan().toString()
    assert "In(idclientetitularpessoafisica" in plan.split("PushedFilters")[1] and "Join" not in plan
    joined = tables.with_listed_keys(tables.read_table(spark, sf_small, "titular"), keys, max_keys=1)
    assert sorted(r[0] for r in joined.select("idclientetitularpessoafisica").collect()) == sorted(r[1] for r in short.collect())
    assert tables.with_listed_keys(short, keys.limit(0)).count() == 0
