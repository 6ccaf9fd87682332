import pytest
from pyspark.sql import functions as F

from creditflow.functions.text import (binary_to_flag, clean_category, count_to_flag,
                                       normalise_tax_id, parse_decimal_comma, postal_prefix)
from creditflow.plans import preparation as P
from oracle import check_against_sql

SQL_CHECKED = ["tenure_income_filter", "income_band", "postal_prefix", "bureau_registry_flags",
               "name_match_flags", "category_cleanup", "ordinal_encoding", "fill_missing",
               "mean_fill", "mode_fill"]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_matches_sql_on_odd_tables(spark, odd_root, name):
    check_against_sql(spark, odd_root, P, name)


def _values(spark, expr, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_decimal_comma(spark):
    assert _values(spark, parse_decimal_comma, ["1234,56", "1.234,56", None, "abc"]) == [1234.56, None, None, None]


def test_postal_prefix(spark):
    got = _values(spark, postal_prefix, ["1310100", "13101000", "1310100.0", None, "", "123456789", "12a"])
    assert got == ["0131", "1310", "0131", None, None, None, None]


def test_flags(spark):
    assert _values(spark, count_to_flag, [0, 2, None, -1], "v int") == ["NAO", "SIM", None, None]
    assert _values(spark, binary_to_flag, [0, 2, None], "v int") == ["NAO", "SIM", "SIM"]


def test_clean_category_is_idempotent(spark):
    vals = ["  SEGUIR - A" + " " * 240, "\tx\n", "   ", None, "a  b"]
    once = _values(spark, clean_category, vals)
    assert once == ["SEGUIR - A", "x", None, None, "a  b"]
    assert _values(spark, clean_category, once) == once


def test_tax_id_normalisation(spark):
    assert _values(spark, normalise_tax_id, ["123.456.789-01", "1234", "", None]) == \
        ["12345678901", "00000001234", None, None]


def test_income_band_edges(spark):
    df = spark.createDataFrame([(1199.98,), (1199.99,), (1999.99,)], "r double")
    assert [r[0] for r in df.select(P.income_band("r")).collect()] == [0, 1, 2]


def test_tenure_bounds(spark):
    df = spark.createDataFrame([(40, 49, "1,0"), (41, 1, "1,0"), (None, 1, "1,0"), (1, 50, "1,0")],
                               "tempoempregado int, tempomoradiaanos int, prop_valor_renda_bruta string")
    kept, _ = P.kept_rows(df)
    assert [(r[0], r[1]) for r in kept.select("tempoempregado", "tempomoradiaanos").collect()] == [(40, 49)]


def test_prepared_rows_have_the_inputs_and_no_leaks(spark, sf_small):
    df, fitted = P.prepare(spark, sf_small)
    assert df.columns[:2] == ["id_linha", "flg_naopagou"]
    assert set(P.NUMERIC_INPUTS + P.CATEGORICAL_INPUTS) <= set(df.columns)
    for leak in ["vlr_entrada", "dias_atraso", "datainicioatraso", "cpf", "log_dh_inicio"]:
        assert leak not in df.columns
    assert fitted.score_mean is not None
    for c in P.FLX + P.GTWR_TEXT + P.RGR_KEPT:
        assert df.where(F.col(c).isNull()).count() == 0
