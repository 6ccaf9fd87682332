"""Score bands, input drift and later months against plain Python."""

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from creditflow.plans import monitoring as M
from creditflow.plans import preparation as P


def test_bands_hold_equal_shares_of_the_ranking(spark):
    rng = random.Random(4)
    rows = [(i, int(rng.random() < 0.3), round(rng.random(), 2)) for i in range(1003)]
    found = M.cutoff_table(spark.createDataFrame(rows, "id_linha long, flg_naopagou int, prob double")).orderBy("faixa").collect()
    ranked, n = sorted(rows, key=lambda r: (-r[2], r[0])), len(rows)
    bad, caught, spared = sum(r[1] for r in rows), 0, 0
    assert [r.faixa for r in found] == list(range(1, 11))
    for band in found:
        inside = [r for p, r in enumerate(ranked, 1) if math.ceil(10 * p / n) == band.faixa]
        caught, spared = caught + sum(r[1] for r in inside), spared + sum(1 - r[1] for r in inside)
        assert (band.n_linhas, band.n_inadimplente) == (len(inside), sum(r[1] for r in inside))
        assert (band.prob_max, band.prob_min) == (inside[0][2], inside[-1][2])
        assert band.captura == pytest.approx(caught / bad) and band.ks == pytest.approx(caught / bad - spared / (n - bad))


def test_bands_of_few_rows_and_one_label(spark):
    rows = spark.createDataFrame([(1, 0, 0.5), (2, 0, 0.4)], "id_linha long, flg_naopagou int, prob double")
    assert [(r.faixa, r.n_linhas, r.captura, r.ks) for r in M.cutoff_table(rows).orderBy("faixa").collect()] == [(5, 1, None, None), (10, 1, None, None)]
    assert M.cutoff_table(rows.limit(0)).collect() == []


def plain_drift(older, recent, numeric):
    """Groups and stability index of one column, from all its values."""
    limits = []
    if numeric:
        base = sorted(v for v in older if v is not None)
        limits = sorted({base[-(-k * len(base) // 10) - 1] for k in range(1, 10)}) if base else []

    def group(v):
        return v if v is None or not numeric else sum(limit < v for limit in limits)

    b, r = Counter(map(group, older)), Counter(map(group, recent))
    shares = [(b[g] / len(older) or 0.0001, r[g] / len(recent) or 0.0001) for g in set(b) | set(r)]
    return len(shares), sum((y - x) * math.log(y / x) for x, y in shares)


def test_drift_of_every_input_equals_the_plain_index(spark, sf_mid):
    found = {r.coluna: (r.n_grupos, r.psi) for r in M.input_drift_report_job(spark, sf_mid).collect()}
    dates = dict(spark.read.parquet(f"{sf_mid}/base_analitica.parquet").select("id_linha", "datacadastro").collect())
    rows = P.prepare_features_job(spark, sf_mid)
    kinds, rows = dict(rows.dtypes), rows.collect()
    older, recent = ([r for r in rows if (dates[r.id_linha] >= M.CUT) == late] for late in (False, True))
    assert set(found) == set(kinds) - {"id_linha", "flg_naopagou"}
    for column, (groups, psi) in found.items():
        expected = plain_drift([r[column] for r in older], [r[column] for r in recent], kinds[column] == "double")
        assert (groups, psi) == (expected[0], pytest.approx(expected[1], abs=1e-9)), column


def test_drift_without_recent_rows_is_unknown(spark):
    rows = spark.createDataFrame([(1.0, "a", False), (None, None, False)], "x double, y string, recente boolean")
    assert {(r.coluna, r.n_grupos, r.psi) for r in M.input_drift(rows).collect()} == {("x", 2, None), ("y", 2, None)}


def test_later_months_are_judged_by_a_model_of_the_past(spark, sf_mid):
    found = M.out_of_time_validation_job(spark, sf_mid).collect()
    months = {r.mes: r for r in found}
    total = months.pop(None)
    assert total.n == sum(r.n for r in months.values()) > 0 and min(months) >= M.CUT
    assert total.n_inadimplente == sum(r.n_inadimplente for r in months.values())
    kept = {r.id_linha for r in P.tenure_income_filter_job(spark, sf_mid).collect()}
    dates = spark.read.parquet(f"{sf_mid}/base_analitica.parquet").where(F.col("datacadastro") >= dt.date(2018, 1, 1))
    assert total.n == sum(r.id_linha in kept for r in dates.select("id_linha").collect())
    assert total.auc > 0.65
