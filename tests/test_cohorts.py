import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditflow.plans import cohorts as C
from oracle import check_against_sql

SQL_CHECKED = ["customer_master", "fpd_cohort", "good_standing_cohort", "never_paid_report",
               "never_paid_holders", "holders_without_collections", "case_entry_totals",
               "limit_duplicates_audit", "holder_payment_profile", "cohort_size_by_month",
               "collection_aging_report", "portfolio_vintage_curve"]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_matches_sql_on_odd_tables(spark, odd_root, name):
    check_against_sql(spark, odd_root, C, name)


@pytest.mark.parametrize("name", ["fpd_cohort", "good_standing_cohort", "holder_payment_profile",
                                  "cohort_size_by_month", "collection_aging_report"])
def test_matches_sql_at_sf001(spark, sf_mid, name):
    check_against_sql(spark, sf_mid, C, name)


def _tables(spark):
    """Small invented operational tables for the cohort rules."""
    D = dt.date
    people = spark.createDataFrame(
        [(i, f"{i:011d}", f"P{i}", "F", 5, 3, "SP", "X", D(2010, 1, 1), 1, 1, 1, 1, 1 if i != 7 else 99)
         for i in range(1, 9)],
        "idpessoafisica bigint, cpf string, nome string, sexo string, tempoempregado int, "
        "tempomoradiaanos int, estadonatal string, cidadenatal string, dataadmissaoprofissao date, "
        "idescolaridade bigint, idestadocivil bigint, idprofissao bigint, idmoradia bigint, "
        "idocupacao bigint")
    holders = spark.createDataFrame([(i, 1, None, 2, "S", D(2018, 1, 1)) for i in range(1, 9)],
                                    "idclientetitularpessoafisica bigint, idlojacadastro bigint, "
                                    "num_dependentes int, num_filhos int, possuiveiculo string, "
                                    "datacadastro date")
    limits = spark.createDataFrame(
        [(i, 1000.0, None) for i in range(1, 9)] + [(5, 1000.0, None)],
        "idclientetitularpessoafisica bigint, limiteaplicado double, dataatualizacao timestamp") \
        .withColumn("limiteaplicado", F.col("limiteaplicado").cast("decimal(18,2)"))
    as_of = C.AS_OF
    cases = spark.createDataFrame([
        (101, 1, "A", as_of - dt.timedelta(days=90)),   # exactly 90 days: out
        (102, 2, "A", as_of - dt.timedelta(days=91)),   # 91 days: in
        (103, 3, "I", as_of - dt.timedelta(days=200)),  # inactive: out
        (104, 4, None, as_of - dt.timedelta(days=200)),  # null status: out
        (105, 5, "A", as_of - dt.timedelta(days=200)),  # in, limit row repeated
        (106, 6, "A", as_of - dt.timedelta(days=200)),  # no entries: out
        (107, 7, "A", as_of - dt.timedelta(days=200)),  # unknown lookup id: out
    ], "idclientecobranca bigint, idclientetitularpessoafisica bigint, status string, "
       "datainicioatraso date")
    entries = spark.createDataFrame(
        [(1, 101, 10.0, None), (2, 102, 20.0, None), (3, 103, 1.0, None), (4, 104, 1.0, None),
         (5, 105, 100.0, None), (5, 105, 100.0, None), (7, 107, 1.0, None)],
        "idlancamentocobrancacredit bigint, idclientecobranca bigint, valor double, "
        "datalancamento date").withColumn("valor", F.col("valor").cast("decimal(18,2)"))
    payments = spark.createDataFrame(
        [(1, 2, "N", "C", dt.datetime(2018, 2, 1), None)],
        "idpagamento bigint, idclientetitularpessoafisica bigint, status string, "
        "meiotransacao string, datapagamento timestamp, valor double")
    slips = spark.createDataFrame([], "idpagamentoboleto bigint, idclientetitularpessoafisica bigint, "
                                      "status string, datavencimento date, valor double")
    dom = spark.createDataFrame(
        [(t, 1, f"{t} um, dois") for t in ["ESCOLARIDADE", "ESTADOCIVIL", "PROFISSAO", "MORADIA",
                                           "OCUPACAO", "LOJA"]],
        "tabela string, id bigint, descricao string")
    return {"pessoa_fisica": people, "titular": holders, "limite_credito": limits, "cobranca": cases,
            "lancamento_cobranca": entries, "pagamento": payments, "pagamento_boleto": slips,
            "dominio": dom}


def test_defaulter_rules(spark):
    rows = {r["idclientetitularpessoafisica"]: r for r in C.build_fpd_cohort(_tables(spark)).collect()}
    assert set(rows) == {2, 5}
    assert float(rows[5]["vlr_entrada"]) == 100.0  # copies and repeated limit rows count once
    assert rows[2]["dias_atraso"] == 91
    assert rows[2]["profissao"] == "PROFISSAO um / dois"
    assert rows[2]["num_dependentes"] == 0


def test_channel_c_payment_does_not_count_as_paid(spark):
    t = _tables(spark)
    assert 2 in {r[0] for r in C.build_never_paid_holders(t).collect()}


def test_cohorts_are_disjoint(spark, sf_mid):
    t = C.load_tables(spark, sf_mid)
    fpd = C.build_fpd_cohort(t).select("idclientetitularpessoafisica")
    good = C.build_good_standing_cohort(t).select("idclientetitularpessoafisica")
    assert fpd.intersect(good).count() == 0


def test_only_inactive_case_is_in_neither_cohort(spark):
    t = _tables(spark)
    fpd = {r[0] for r in C.build_fpd_cohort(t).select("idclientetitularpessoafisica").collect()}
    good = {r[0] for r in C.build_good_standing_cohort(t).select("idclientetitularpessoafisica").collect()}
    assert 3 not in fpd and 3 not in good
    assert 8 in good


def test_fpd_job_writes_ordered_table(spark, sf_small):
    df = C.fpd_cohort_job(spark, sf_small)
    dates = [r[0] for r in df.select("datacadastro").collect()]
    assert df.count() > 0
    assert dates == sorted(dates)


def test_payment_profile_flag_matches_never_paid_holders(spark, sf_mid):
    profile = C.holder_payment_profile_job(spark, sf_mid)
    flagged = profile.where("nunca_pagou").select(C.HOLDER)
    never = (C.never_paid_holders_job(spark, sf_mid).select(C.HOLDER)
             .where(F.col(C.HOLDER).isNotNull()).distinct())
    assert flagged.exceptAll(never).count() == 0 and never.exceptAll(flagged).count() == 0
    assert profile.count() == profile.select(C.HOLDER).distinct().count()


def test_aging_bands_cover_every_open_case(spark, odd_root):
    t = C.load_tables(spark, odd_root)
    report = C.build_collection_aging_report(t)
    open_cases = (t["cobranca"].where(F.col("status") != "I")
                  .join(t["lancamento_cobranca"].select("idclientecobranca").distinct(),
                        "idclientecobranca", "left_semi"))
    stores_per_holder = t["titular"].select(C.HOLDER, "idlojacadastro").distinct() \
        .groupBy(C.HOLDER).count()
    expected = (open_cases.join(stores_per_holder, C.HOLDER, "left")
                .select(F.sum(F.coalesce("count", F.lit(1)))).first()[0])
    assert report.select(F.sum("n_casos")).first()[0] == expected
