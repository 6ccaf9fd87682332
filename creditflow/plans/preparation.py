"""Cleaning recipe of the wide analysis extract.

Order: tenure filters, income parsing and mean fill, income cap, income band,
postal prefix, bureau-score mean fill, category cleanup, fixed fills, name
and bureau flags, ordinal scales. Fill statistics are learned by `fit`
(means and modes, a handful of scalars that reach the driver) and applied by
`apply_preparation` to any table, so the same fitted values score new rows.
Everything else is a per-row native expression: the whole recipe is one
narrow stage after the statistics are known.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.text import (binary_to_flag, clean_category, count_to_flag,
                                       ordinal_map, parse_decimal_comma, postal_prefix)
from creditflow.session import work_dir
from creditflow.sources.sinks import write_table
from creditflow.sources.tables import read_table

FLX = ["flx_acsp_verificacao_end", "flx_anatel", "flx_boavistanet", "flx_irpf", "flx_principal",
       "flx_receita_federal_pf", "flx_restricao_interna"]
GTWR_TEXT = ["gtwr_0001_situacao_cadastral", "gtwr_0021_situacao_declaracao", "gtwr_0021_tem_debs",
             "gtwr_0021_tem_restituicao", "gtwr_0182_existe_ndac_docs_solics"]
# Rule outcomes kept as model inputs.
RGR_KEPT = ["rgr_acsp_cadastro_localiz", "rgr_acsp_cep_confere", "rgr_acsp_cpf_tem_restricao",
            "rgr_acsp_dt_nasc_confere", "rgr_acsp_nome_mae_existe", "rgr_anatel_prof_nulo",
            "rgr_irpf_nao_declarado", "rgr_irpf_renda_maior_que_piso", "rgr_nat_ocup_sem_tel_prof",
            "rgr_rfpf_nome_confere", "rgr_ri_ddd_cli_igual_uf_res", "rgr_thsystem_cep_confere"]
PROFILE_CATEGORIES = ["sexo", "estadocivil", "moradia", "ocupacao", "possuiveiculo"]
CLEANED = PROFILE_CATEGORIES + ["escolaridade", "case_score_x_loja"] + FLX + GTWR_TEXT + RGR_KEPT

# Bureau counts that become yes/no flags, and the flag names.
BUREAU_FLAGS = [
    ("gtwr_0182_qtde_scpc_cred_cartao_credito", "teve_reg_cartao_credito"),
    ("gtwr_0182_qtde_scpc_cred_direto", "teve_reg_credito_direto"),
    ("gtwr_0182_qtde_scpc_cred_pessoal", "teve_reg_credito_pessoal"),
    ("gtwr_0182_qtde_scpc_outros", "teve_reg_outros"),
]
NAME_MATCHES = ["nome_igual_receita", "nome_igual_boavista"]

SEGUIR_A = "SEGUIR - A"
MISSING = "MISSING"

# Fixed fill values of the preparation spec.
FIXED_FILLS: dict[str, object] = {
    "num_dependentes": 0.0, "num_filhos": 0.0, "gtwr_0182_qtde_scpc_tot_psgs": 0.0,
    "gtwr_0001_situacao_cadastral": "REGULAR",
    **{c: MISSING for c in GTWR_TEXT[1:] + RGR_KEPT},
    "flx_acsp_verificacao_end": SEGUIR_A, "flx_anatel": SEGUIR_A, "flx_restricao_interna": SEGUIR_A,
    "flx_boavistanet": MISSING, "flx_irpf": MISSING, "flx_principal": MISSING,
    "flx_receita_federal_pf": MISSING,
    "case_score_x_loja": "A",
    **{flag: "NAO" for _, flag in BUREAU_FLAGS},
}

# Ordinal scales: column -> (value given to nulls before encoding, level -> rank).
ORDINAL_SCALES: dict[str, tuple[str | None, dict[str, float]]] = {
    "case_score_x_loja": ("A", {"F": 1, "E": 1, "D-": 1.5, "D": 2, "C": 3, "B-": 3.5, "B": 4,
                                "A": 5}),
    "flx_acsp_verificacao_end": (SEGUIR_A, {"SEGUIR - P": 1, "SEGUIR - A": 2, "SEGUIR-ALM": 3}),
    "flx_anatel": (SEGUIR_A, {"SEGUIR - P": 1, "SEGUIR - A": 2}),
    "flx_boavistanet": (MISSING, {"MISSING": 1, "PARAR - R": 2, "SEGUIR - P": 3, "SEGUIR - A": 4,
                                  "SEGUIR-ALM": 5}),
    "flx_irpf": (MISSING, {"MISSING": 1, "SEGUIR - F": 2, "SEGUIR - P": 3, "SEGUIR - A": 4}),
    "flx_principal": (MISSING, {"MISSING": 1, "R": 2, "P": 3, "M": 3, "A": 5}),
    "flx_receita_federal_pf": (MISSING, {"MISSING": 1, "PARAR - R": 2, "SEGUIR - F": 3,
                                         "SEGUIR - P": 4, "SEGUIR - A": 5}),
    "flx_restricao_interna": (SEGUIR_A, {"PARAR - R": 1, "SEGUIR - P": 2, "SEGUIR - A": 3}),
    "escolaridade": (None, {"Até 1º grau completo": 1, "Até 2º grau completo": 2,
                            "Superior (Incompleto)": 3, "Outros": 3, "Superior (Completo)": 4}),
}

# Row filters: years employed at most 40, years at address below 50, income at most 10000.
MAX_YEARS_EMPLOYED = 40
MAX_YEARS_AT_ADDRESS_EXCLUSIVE = 50
MAX_INCOME = 10000.0
# Income band edges; an edge belongs to the upper band.
INCOME_BAND_EDGES = [1199.99, 1999.99]
MODE_FILLED = ["case_score_x_loja", "gtwr_0001_situacao_cadastral", "flx_acsp_verificacao_end",
               "flx_anatel", "flx_restricao_interna"]

NUMERIC_INPUTS = (["tempoempregado", "tempomoradiaanos", "num_dependentes", "num_filhos", "limite",
                   "score_bv", "faixa_renda_bruta"] + [f"enc_{c}" for c in ORDINAL_SCALES])
CATEGORICAL_INPUTS = (PROFILE_CATEGORIES + FLX + GTWR_TEXT + RGR_KEPT + ["cep3"] + NAME_MATCHES)


@dataclass
class FittedPreparation:
    """Fill statistics learned from the kept rows."""
    renda_mean: float | None
    score_mean: float | None
    modes: dict[str, str | None] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps({"renda_mean": self.renda_mean, "score_mean": self.score_mean,
                           "modes": self.modes}, ensure_ascii=False)

    @staticmethod
    def from_json(text: str) -> "FittedPreparation":
        d = json.loads(text)
        return FittedPreparation(d["renda_mean"], d["score_mean"], d["modes"])


def income(df: DataFrame) -> Column:
    return parse_decimal_comma("prop_valor_renda_bruta")


def missing_double(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | F.isnan(c)


def tenure_filter(df: DataFrame) -> DataFrame:
    return df.where(F.col("tempoempregado").isNotNull()
                    & (F.col("tempoempregado") <= MAX_YEARS_EMPLOYED)
                    & F.col("tempomoradiaanos").isNotNull()
                    & (F.col("tempomoradiaanos") < MAX_YEARS_AT_ADDRESS_EXCLUSIVE))


def income_band(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    lo, hi = INCOME_BAND_EDGES
    return F.when(c < lo, 0).when(c < hi, 1).when(c >= hi, 2)


def kept_rows(base: DataFrame, renda_mean: float | None = None) -> tuple[DataFrame, float | None]:
    """Rows kept by the tenure and income rules, with `renda` filled.

    The income mean is taken over the tenure-filtered rows before the cap,
    large values included (unless a fitted mean is given)."""
    step1 = tenure_filter(base).withColumn("renda", income(base))
    if renda_mean is None:
        renda_mean = step1.agg(F.avg("renda")).first()[0]
    filled = step1.withColumn("renda", F.coalesce("renda", F.lit(renda_mean).cast("double")))
    return filled.where(F.col("renda") <= MAX_INCOME), renda_mean


def cleaned(df: DataFrame, columns=CLEANED) -> DataFrame:
    return df.select(*[clean_category(c).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def with_bureau_flags(df: DataFrame) -> DataFrame:
    for src, flag in BUREAU_FLAGS:
        df = df.withColumn(flag, count_to_flag(src))
    return df


def with_name_flags(df: DataFrame) -> DataFrame:
    for c in NAME_MATCHES:
        df = df.withColumn(c, binary_to_flag(c))
    return df


def fixed_fills(df: DataFrame) -> DataFrame:
    """Nulls of the listed columns replaced by the spec's fixed values;
    text columns must already be cleaned."""
    out = []
    for c in df.columns:
        if c in FIXED_FILLS:
            v = FIXED_FILLS[c]
            if isinstance(v, float):
                out.append(F.coalesce(F.col(c).cast("double"), F.lit(v)).alias(c))
            else:
                out.append(F.coalesce(F.col(c), F.lit(v)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def ordinal_columns(df: DataFrame) -> list[Column]:
    """enc_<column> of the nine scales; text must already be cleaned."""
    cols = []
    for c, (null_as, scale) in ORDINAL_SCALES.items():
        v = F.col(c) if null_as is None else F.coalesce(F.col(c), F.lit(null_as))
        cols.append(ordinal_map(v, scale).alias(f"enc_{c}"))
    return cols


def column_modes(df: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value per column, ties to the smallest value.

    One pass: the columns are unpivoted, counted per (column, value) with a
    map-side partial count, and reduced to one row per column."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("coluna"),
                                                 F.col(c).cast("string").alias("valor"))
                                        for c in columns])).alias("kv")).select("kv.*")
    counts = long.where(F.col("valor").isNotNull()).groupBy("coluna", "valor").count()
    top = counts.groupBy("coluna").agg(
        F.min_by("valor", F.struct(-F.col("count"), F.col("valor"))).alias("valor"))
    found = {r["coluna"]: r["valor"] for r in top.collect()}
    return {c: found.get(c) for c in columns}


def fit(base: DataFrame, with_modes: bool = False) -> FittedPreparation:
    """Fill values of the kept rows. `apply_preparation` needs no modes, so
    they are counted only on request."""
    kept, renda_mean = kept_rows(base)
    score_mean = (kept.where(~missing_double("score_bv")).agg(F.avg("score_bv")).first()[0])
    modes = column_modes(cleaned(kept.select(*MODE_FILLED), MODE_FILLED), MODE_FILLED) if with_modes else {}
    return FittedPreparation(renda_mean, score_mean, modes)


def apply_preparation(base: DataFrame, fitted: FittedPreparation,
                      filter_rows: bool = True) -> DataFrame:
    """Model-ready rows: one per kept line, 16 numeric and 32 text inputs.

    With `filter_rows=False` the rows are taken as already chosen (for
    example a training split) and only the fitted values are applied."""
    if filter_rows:
        kept, _ = kept_rows(base, fitted.renda_mean)
    else:
        kept = base.withColumn("renda", F.coalesce(income(base),
                                                   F.lit(fitted.renda_mean).cast("double")))
    df = cleaned(kept)
    score = F.when(missing_double("score_bv"), F.lit(fitted.score_mean).cast("double")) \
        .otherwise(F.col("score_bv"))
    df = (df.withColumn("score_bv", score)
          .withColumn("faixa_renda_bruta", income_band("renda").cast("double"))
          .withColumn("cep3", postal_prefix("prop_cep_residencial")))
    df = with_name_flags(with_bureau_flags(df))
    enc = ordinal_columns(df)
    df = fixed_fills(df.select("*", *enc))
    numeric = [F.col(c).cast("double").alias(c) for c in NUMERIC_INPUTS]
    return df.select("id_linha", "flg_naopagou", *numeric, *CATEGORICAL_INPUTS)


# ---------------------------------------------------------------- jobs

def _base(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "base_analitica")


def tenure_income_filter_job(spark: SparkSession, root: str) -> DataFrame:
    kept, _ = kept_rows(_base(spark, root))
    return kept.select("id_linha", "tempoempregado", "tempomoradiaanos", "renda")


def income_band_job(spark: SparkSession, root: str) -> DataFrame:
    kept, _ = kept_rows(_base(spark, root))
    return kept.select("id_linha", "renda", income_band("renda").alias("faixa_renda_bruta"))


def postal_prefix_job(spark: SparkSession, root: str) -> DataFrame:
    return _base(spark, root).select("id_linha", postal_prefix("prop_cep_residencial").alias("cep3"))


def bureau_registry_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return _base(spark, root).select("id_linha", *[count_to_flag(s).alias(f) for s, f in BUREAU_FLAGS])


def name_match_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return _base(spark, root).select("id_linha", *[binary_to_flag(c).alias(c) for c in NAME_MATCHES])


def category_cleanup_job(spark: SparkSession, root: str) -> DataFrame:
    return _base(spark, root).select("id_linha", *[clean_category(c).alias(c) for c in CLEANED])


def ordinal_encoding_job(spark: SparkSession, root: str) -> DataFrame:
    df = cleaned(_base(spark, root))
    return df.select("id_linha", *ordinal_columns(df))


def fill_missing_job(spark: SparkSession, root: str) -> DataFrame:
    df = fixed_fills(with_bureau_flags(cleaned(_base(spark, root))))
    cols = (["num_dependentes", "num_filhos", "gtwr_0182_qtde_scpc_tot_psgs"] + GTWR_TEXT + RGR_KEPT
            + FLX + ["case_score_x_loja"] + [f for _, f in BUREAU_FLAGS])
    return df.select("id_linha", *cols)


def mean_fill_job(spark: SparkSession, root: str) -> DataFrame:
    kept, _ = kept_rows(_base(spark, root))
    media = kept.where(~missing_double("score_bv")).agg(F.avg("score_bv")).first()[0]
    media_col = F.lit(media).cast("double")
    return kept.select("id_linha",
                       F.when(missing_double("score_bv"), media_col).otherwise(F.col("score_bv"))
                       .alias("score_bv"), media_col.alias("media"))


def mode_fill_job(spark: SparkSession, root: str) -> DataFrame:
    kept, _ = kept_rows(_base(spark, root))
    df = cleaned(kept.select("id_linha", *MODE_FILLED), MODE_FILLED)
    modes = column_modes(df, MODE_FILLED)
    return df.select("id_linha", *[F.coalesce(F.col(c), F.lit(modes[c]).cast("string")).alias(c)
                                   for c in MODE_FILLED])


def prepare(spark: SparkSession, root: str, with_modes: bool = False) -> tuple[DataFrame, FittedPreparation]:
    base = _base(spark, root)
    fitted = fit(base, with_modes)
    return apply_preparation(base, fitted), fitted


def prepare_features_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the prepared table and the fitted fill values beside it."""
    out = out or work_dir(spark, "prepare_features")
    df, fitted = prepare(spark, root, with_modes=True)
    spark.createDataFrame([(fitted.to_json(),)], "fill_values string") \
        .write.mode("errorifexists").text(f"{out}/fill_values")
    return write_table(df, f"{out}/rows")


def load_fitted(spark: SparkSession, path: str) -> FittedPreparation:
    return FittedPreparation.from_json(spark.read.text(path).first()[0])


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the same tables, used by the tests as an independent
# statement of what each job returns.

def _clean_sql(c: str) -> str:
    return f"NULLIF(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')"


def _lit(v) -> str:
    return "'" + str(v).replace("'", "''") + "'"


_RENDA_SQL = ("CASE WHEN regexp_full_match(trim(replace(prop_valor_renda_bruta, ',', '.')), "
              "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
              "THEN CAST(trim(replace(prop_valor_renda_bruta, ',', '.')) AS DOUBLE) END")

_KEPT_SQL = f"""
    (WITH s1 AS (SELECT *, {_RENDA_SQL} AS renda0 FROM base_analitica
                 WHERE tempoempregado IS NOT NULL AND tempoempregado <= 40
                   AND tempomoradiaanos IS NOT NULL AND tempomoradiaanos < 50)
     SELECT *, coalesce(renda0, (SELECT avg(renda0) FROM s1)) AS renda FROM s1
     WHERE coalesce(renda0, (SELECT avg(renda0) FROM s1)) <= 10000)
"""

TENURE_INCOME_FILTER_SQL = f"SELECT id_linha, tempoempregado, tempomoradiaanos, renda FROM {_KEPT_SQL}"

INCOME_BAND_SQL = f"""
SELECT id_linha, renda,
       CASE WHEN renda < 1199.99 THEN 0 WHEN renda < 1999.99 THEN 1 ELSE 2 END AS faixa_renda_bruta
FROM {_KEPT_SQL}
"""

POSTAL_PREFIX_SQL = """
SELECT id_linha,
       CASE WHEN regexp_full_match(regexp_replace(trim(prop_cep_residencial), '\\.0$', ''), '[0-9]{1,8}')
            THEN substr(lpad(regexp_replace(trim(prop_cep_residencial), '\\.0$', ''), 8, '0'), 1, 4) END AS cep3
FROM base_analitica
"""

BUREAU_REGISTRY_FLAGS_SQL = "SELECT id_linha, " + ", ".join(
    f"CASE WHEN {s} = 0 THEN 'NAO' WHEN {s} >= 1 THEN 'SIM' END AS {f}" for s, f in BUREAU_FLAGS
) + " FROM base_analitica"

NAME_MATCH_FLAGS_SQL = "SELECT id_linha, " + ", ".join(
    f"CASE WHEN {c} = 0 THEN 'NAO' ELSE 'SIM' END AS {c}" for c in NAME_MATCHES
) + " FROM base_analitica"

CATEGORY_CLEANUP_SQL = "SELECT id_linha, " + ", ".join(
    f"{_clean_sql(c)} AS {c}" for c in CLEANED) + " FROM base_analitica"


def _ordinal_sql(c: str) -> str:
    null_as, scale = ORDINAL_SCALES[c]
    v = _clean_sql(c) if null_as is None else f"coalesce({_clean_sql(c)}, {_lit(null_as)})"
    whens = " ".join(f"WHEN {_lit(k)} THEN {float(r)}" for k, r in scale.items())
    return f"CAST(CASE {v} {whens} END AS DOUBLE) AS enc_{c}"


ORDINAL_ENCODING_SQL = "SELECT id_linha, " + ", ".join(_ordinal_sql(c) for c in ORDINAL_SCALES) \
    + " FROM base_analitica"


def _fill_sql(c: str) -> str:
    v = FIXED_FILLS[c]
    if isinstance(v, float):
        return f"coalesce(CAST({c} AS DOUBLE), {v}) AS {c}"
    flag = {f: s for s, f in BUREAU_FLAGS}
    if c in flag:
        s = flag[c]
        return f"coalesce(CASE WHEN {s} = 0 THEN 'NAO' WHEN {s} >= 1 THEN 'SIM' END, {_lit(v)}) AS {c}"
    return f"coalesce({_clean_sql(c)}, {_lit(v)}) AS {c}"


FILL_MISSING_SQL = "SELECT id_linha, " + ", ".join(_fill_sql(c) for c in (
    ["num_dependentes", "num_filhos", "gtwr_0182_qtde_scpc_tot_psgs"] + GTWR_TEXT + RGR_KEPT + FLX
    + ["case_score_x_loja"] + [f for _, f in BUREAU_FLAGS])) + " FROM base_analitica"

MEAN_FILL_SQL = f"""
WITH k AS {_KEPT_SQL},
m AS (SELECT avg(score_bv) AS media FROM k WHERE score_bv IS NOT NULL AND NOT isnan(score_bv))
SELECT id_linha, CASE WHEN score_bv IS NULL OR isnan(score_bv) THEN m.media ELSE score_bv END AS score_bv,
       m.media
FROM k, m
"""


def _mode_sql(c: str) -> str:
    return (f"coalesce({_clean_sql(c)}, (SELECT v FROM (SELECT {_clean_sql(c)} AS v, count(*) AS n FROM k "
            f"WHERE {_clean_sql(c)} IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1))) AS {c}")


MODE_FILL_SQL = f"WITH k AS {_KEPT_SQL} SELECT id_linha, " + ", ".join(
    _mode_sql(c) for c in MODE_FILLED) + " FROM k"
