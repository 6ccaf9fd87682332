from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditflow.operators import stats as S
from creditflow.plans import profiling as PR
from creditflow.sources.tables import read_table
from oracle import check_against_sql

SQL_CHECKED = ["missing_value_report", "frequency_table", "describe_numeric", "describe_categorical",
               "column_mode", "iqr_outliers", "outliers_by_label", "box_stats", "histogram",
               "correlation_matrix", "label_counts_by_level"]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_matches_sql_on_odd_tables(spark, odd_root, name):
    check_against_sql(spark, odd_root, PR, name)


def test_quartiles_and_fences(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    q = S.quartiles(S.numeric_long(df, ["x"])).first()
    assert (q["q1"], q["q3"], q["superior"]) == (1.75, 4.75, 9.25)


def test_describe_matches_numpy(spark):
    rng = np.random.default_rng(1)
    xs = rng.normal(size=501).round(3).tolist() + [None, float("nan")]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    d = S.describe(S.numeric_long(df, ["x"])).first()
    arr = np.array([x for x in xs if x is not None and not np.isnan(x)])
    assert d["n"] == len(arr)
    assert d["desvio"] == pytest.approx(arr.std(ddof=1))
    for name, p in zip(S.PCT_NAMES, S.PERCENTILES):
        assert d[name] == pytest.approx(np.percentile(arr, p * 100))


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "a double, b double")
    r = S.pair_correlations(df, ["a", "b"]).first()
    assert r["n"] == 3 and r["r"] is None


def test_frequency_share_counts_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "c string")
    counts = {r["valor"]: r["n"] for r in S.value_counts(df, ["c"]).collect()}
    assert counts == {"a": 2, "b": 1}


def test_approx_quantiles_rank_error(spark, sf_mid):
    approx = {r["coluna"]: r for r in PR.approx_numeric_quantiles_job(spark, sf_mid).collect()}
    base = spark.read.parquet(f"{sf_mid}/base_analitica.parquet")
    for col in ["tempoempregado", "score_bv", "limite"]:
        vals = sorted(float(r[0]) for r in base.select(col).collect()
                      if r[0] is not None and not (isinstance(r[0], float) and np.isnan(r[0])))
        n = len(vals)
        row = approx[col]
        assert row["n"] == n
        for name, p in zip(S.PCT_NAMES, S.PERCENTILES):
            v = row[name]
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(i - (n - 1) * p) for i in ranks) <= 0.01 * n


def test_column_roles(spark, sf_small):
    roles = {r["coluna"]: (r["tipo"], r["papel"]) for r in PR.column_roles_job(spark, sf_small).collect()}
    assert roles["id_linha"][1] == "identificador"
    assert roles["flg_naopagou"] == ("int", "qualitativo")
    assert roles["limite"] == ("decimal(18,2)", "quantitativo")
    assert roles["sexo"][1] == "qualitativo"


def test_integer_downcast(spark, sf_small):
    plan = {r["coluna"]: r for r in PR.integer_downcast_plan_job(spark, sf_small).collect()}
    assert plan["flg_naopagou"]["tipo"] == "tinyint"
    assert plan["score_bv"]["tipo"] == "double"
    assert plan["prop_valor_renda_bruta"]["tipo"] == "double"


def test_near_constant_columns(spark):
    # Made-up columns: one value in 995 or 994 of 1,000 rows, gaps, NaN, no value at all, all different.
    nan = float("nan")
    rows = [(i, "a" if i >= 5 else f"b{i}", "a" if i >= 6 else None if i > 3 else "b", 1.5 if i % 2 else nan, None, " x" if i < 994 else "y")
            for i in range(1000)]
    df = spark.createDataFrame(rows, "each int, most string, gaps string, half double, none string, less string").repartition(5)
    found = {r.coluna: tuple(r)[1:] for r in PR.near_constant_columns(df, df.columns).collect()}
    assert found == {"most": (1000, "a", 0.995), "gaps": (998, "a", 994 / 998), "half": (500, "1.5", 1.0), "none": (0, None, None)}
    assert {r.coluna for r in PR.near_constant_columns(df.limit(0), df.columns).collect()} == set(df.columns)


def test_low_information_columns_match_a_full_count(spark, odd_root):
    df = read_table(spark, odd_root, "base_analitica").drop("id_linha")
    expected = {}
    for column in zip(*df.select(*[F.when(~F.isnan(c) if t == "double" else F.lit(True), F.col(c)).cast("string") for c, t in df.dtypes]).collect()):
        values = Counter(v for v in column if v is not None)
        expected[df.columns[len(expected)]] = (values.total(), *(values.most_common(1) or [(None, 0)])[0])
    expected = {c: (n, top, times / n if n else None) for c, (n, top, times) in expected.items() if times >= 0.995 * n}
    assert {r.coluna: tuple(r)[1:] for r in PR.low_information_columns_job(spark, odd_root).collect()} == expected


def test_correlation_matches_brute_force_with_gaps(spark):
    # Made-up rows: gaps, a NaN, a side constant only where the other is present.
    rows = [(1.0, 2.0, 5.0), (2.0, None, 5.0), (3.0, 7.0, None), (4.0, 1.0, 5.0),
            (float("nan"), 3.0, 9.0), (6.0, 8.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(3)
    got = {(r["coluna_a"], r["coluna_b"]): (r["n"], r["r"])
           for r in S.pair_correlations(df, ["a", "b", "c"]).collect()}
    import math

    def pearson(x, y):
        both = [(u, v) for u, v in zip(x, y)
                if u is not None and v is not None and not math.isnan(u) and not math.isnan(v)]
        n = len(both)
        if n < 2:
            return n, None
        mu = sum(u for u, _ in both) / n
        mv = sum(v for _, v in both) / n
        sxx = sum((u - mu) ** 2 for u, _ in both)
        syy = sum((v - mv) ** 2 for _, v in both)
        sxy = sum((u - mu) * (v - mv) for u, v in both)
        return n, (sxy / math.sqrt(sxx * syy) if sxx > 0 and syy > 0 else None)

    cols = list(zip(*rows))
    for i, a in enumerate("abc"):
        for j in range(i + 1, 3):
            n, r = pearson(cols[i], cols[j])
            gn, gr = got[(a, "abc"[j])]
            assert gn == n
            assert (gr is None) == (r is None)
            if r is not None:
                assert abs(gr - r) < 1e-12


def test_percentiles_match_numpy_with_outliers_and_few_buckets(spark):
    rng = np.random.default_rng(3)
    groups = {"a": [*rng.normal(size=200).round(1), 1e9], "b": [5.0] * 7, "c": [1.0, 2.0], "d": [4.0]}
    df = spark.createDataFrame([(k, float(x)) for k, xs in groups.items() for x in xs], "coluna string, valor double")
    points = {"p0": 0.0, "p10": 0.1, "p50": 0.5, "p99": 0.99, "p100": 1.0}
    for row in S.exact_percentiles(df, points, buckets=4).collect():
        assert row["n"] == len(groups[row["coluna"]])
        for name, p in points.items():
            assert row[name] == pytest.approx(np.percentile(groups[row["coluna"]], p * 100))


def test_column_roles_follow_the_stored_file(spark, tmp_path):
    spark.createDataFrame([(1, 2.0)], "id_linha bigint, coluna_nova double").write.parquet(f"{tmp_path}/base_analitica.parquet")
    roles = [tuple(r) for r in PR.column_roles_job(spark, str(tmp_path)).collect()]
    assert sorted(roles) == [("coluna_nova", "double", "quantitativo"), ("id_linha", "bigint", "identificador")]
