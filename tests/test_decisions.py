"""Reasons for declining: typical values by hand, and each reason scored again on its own."""

from collections import Counter
from statistics import median

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from creditflow.plans import decisions, modelling, preparation
from creditflow.session import work_dir
from creditflow.sources.tables import read_table


def test_reasons_hold_when_scored_one_by_one(spark, sf_small):
    out = work_dir(spark, "reasons_test")
    reasons = decisions.decline_reasons_job(spark, sf_small, out).collect()
    probs = {r.id_linha: r.prob for r in spark.read.parquet(f"{out}/scores").where("previsao = 1").collect()}
    assert reasons and all(r.prob == probs[r.id_linha] > r.prob_tipica for r in reasons)
    lines = {}
    for r in sorted(reasons, key=lambda r: (r.id_linha, r.ordem)):
        lines.setdefault(r.id_linha, []).append(r)
    for rows in lines.values():
        assert [r.ordem for r in rows] == list(range(1, len(rows) + 1))
        assert rows == sorted(rows, key=lambda r: (r.prob_tipica - r.prob, r.coluna))

    fills, scored = modelling.saved_network(spark, f"{out}/model")
    prepared = preparation.apply_preparation(read_table(spark, sf_small, "base_analitica"), fills, filter_rows=False)
    split = modelling.train_test_split_job(spark, sf_small).where("conjunto = 'treino' and flg_naopagou = 0")
    payers = prepared.join(split.select("id_linha"), "id_linha", "left_semi").toPandas()
    typical = {c: median(payers[c].dropna()) for c in preparation.NUMERIC_INPUTS}
    for c in preparation.CATEGORICAL_INPUTS:
        counts = Counter(payers[c].dropna())
        typical[c] = min(counts, key=lambda v: (-counts[v], v.encode()))

    # Every detail of a few declined applicants is made typical by hand, one row each.
    some = sorted(probs)[:5]
    rows, of = [], {}
    for r in prepared.where(F.col("id_linha").isin(some)).collect():
        for c in {decisions.MADE_FROM.get(c, c) for c in typical}:
            changed = {k: typical[k] if k in typical and decisions.MADE_FROM.get(k, k) == c else v for k, v in r.asDict().items()}
            of[len(rows)] = (r.id_linha, c)
            rows.append({**changed, "id_linha": len(rows)})
    again = scored(spark.createDataFrame(rows, prepared.schema)).select("id_linha", vector_to_array("probability")[1].alias("p"))
    expected = {of[r.id_linha]: r.p for r in again.collect() if r.p < probs[of[r.id_linha][0]] - 1e-12}
    found = {(r.id_linha, r.coluna): r.prob_tipica for r in reasons if r.id_linha in some and r.prob_tipica < r.prob - 1e-12}
    assert found == pytest.approx(expected)
