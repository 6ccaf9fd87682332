"""Profiling jobs over the analysis extract: null report, frequencies,
numeric summaries, outliers, box plots, histograms, correlations, near-
constant columns, default rate per level, column roles and type narrowing.
They are the numbers behind the exploratory charts, as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from creditflow.functions.text import parse_decimal_comma
from creditflow.operators import stats as S
from creditflow.sources.tables import read_table, table_path

# Free-text, identifier, date-like and number-like text columns left out of
# the categorical profiles.
NOT_CATEGORICAL = ["cpf", "nome", "prop_cpf_titular", "prop_cep_residencial",
                   "prop_data_nascimento_titular", "prop_valor_renda_bruta", "prop_ns_lim_cp",
                   "prop_ns_lim_lp", "log_dh_inicio"]
# Columns examined for outliers; renda is the parsed gross income.
OUTLIER_COLUMNS = ["tempoempregado", "tempomoradiaanos", "renda", "score_bv", "limite"]
DECIMAL_COMMA_TEXT = ["prop_valor_renda_bruta", "prop_ns_lim_cp", "prop_ns_lim_lp"]
FENCE_K = 1.5
MAX_BINS = 50
LOW_INFO_MAX_SHARE = 0.995
# Values that the search for a column's frequent value keeps in memory.
TRACKED_VALUES = 64
ROLE_OVERRIDES = {"id_linha": "identificador", "cpf": "identificador",
                  "prop_cpf_titular": "identificador", "flg_naopagou": "qualitativo",
                  "nome_igual_receita": "qualitativo", "nome_igual_boavista": "qualitativo"}


def _base(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "base_analitica")


def categorical_columns(df: DataFrame) -> list[str]:
    return S.string_columns(df, NOT_CATEGORICAL)


def described_numeric(df: DataFrame) -> list[str]:
    return S.numeric_columns(df, exclude=("id_linha",))


def with_income(df: DataFrame) -> DataFrame:
    return df.withColumn("renda", parse_decimal_comma("prop_valor_renda_bruta"))


def outlier_long(df: DataFrame, keep=()) -> DataFrame:
    return S.numeric_long(with_income(df), OUTLIER_COLUMNS, keep)


def flagged_outliers(df: DataFrame, keep=()) -> DataFrame:
    """Long values of the outlier columns with their fences and a flag;
    fences come from all rows and are joined as a column-count-sized table."""
    long = outlier_long(df, keep)
    fences = S.quartiles(long, FENCE_K).select("coluna", "inferior", "superior")
    out = long.join(F.broadcast(fences), "coluna", "inner")
    return out.withColumn("fora", (F.col("valor") < F.col("inferior"))
                          | (F.col("valor") > F.col("superior")))


def box_numbers(long: DataFrame, by=("coluna",)) -> DataFrame:
    q = S.quartiles(long, FENCE_K, by)
    joined = long.join(F.broadcast(q) if by == ("coluna",) else q, list(by), "inner")
    inside = (F.col("valor") >= F.col("inferior")) & (F.col("valor") <= F.col("superior"))
    agg = joined.groupBy(*by).agg(
        F.min(F.when(inside, F.col("valor"))).alias("bigode_inf"),
        F.max(F.when(inside, F.col("valor"))).alias("bigode_sup"),
        F.count(F.when(~inside, F.lit(1))).alias("n_outliers"))
    return q.join(agg, list(by), "inner").select(*by, "n", "q1", "mediana", "q3", "bigode_inf",
                                                 "bigode_sup", "n_outliers")


# ---------------------------------------------------------------- jobs

def missing_value_report_job(spark: SparkSession, root: str) -> DataFrame:
    df = _base(spark, root)
    fields = df.schema.fields

    def missing(f):
        c = F.col(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()

    wide = df.agg(F.count(F.lit(1)).alias("_linhas"),
                  *[F.count(F.when(missing(f), F.lit(1))).alias(f"m{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("coluna"),
                              F.lit(f.dataType.simpleString()).alias("tipo"),
                              F.col(f"m{i}").alias("nulos")) for i, f in enumerate(fields)])
    return (wide.select("_linhas", F.inline(rows)).where(F.col("nulos") > 0)
            .select("coluna", "tipo", "nulos", F.col("_linhas").alias("linhas"),
                    (F.lit(100.0) * F.col("nulos") / F.col("_linhas")).alias("pct")))


def frequency_table_job(spark: SparkSession, root: str) -> DataFrame:
    df = _base(spark, root)
    counts = S.value_counts(df, categorical_columns(df))
    total = df.count()
    return counts.select("coluna", "valor", "n", (F.lit(100.0) * F.col("n") / F.lit(total)).alias("pct"))


def describe_numeric_job(spark: SparkSession, root: str) -> DataFrame:
    df = _base(spark, root)
    cols = described_numeric(df)
    stats = S.describe(S.numeric_long(df, cols))
    return (S.column_names(df, cols).join(stats, "coluna", "left")
            .select("coluna", F.coalesce("n", F.lit(0)).alias("n"), "media", "desvio", "minimo",
                    *S.PCT_NAMES, "maximo"))


def describe_categorical_job(spark: SparkSession, root: str) -> DataFrame:
    df = _base(spark, root)
    cols = categorical_columns(df)
    top = S.top_value(S.value_counts(df, cols))
    return (S.column_names(df, cols).join(top, "coluna", "left")
            .select("coluna", F.coalesce("n", F.lit(0)).alias("n"),
                    F.coalesce("niveis", F.lit(0)).alias("niveis"), "topo", "freq"))


def column_mode_job(spark: SparkSession, root: str) -> DataFrame:
    df = _base(spark, root)
    ints = [f.name for f in df.schema.fields if f.dataType.simpleString() == "int"]
    counts = S.value_counts(df, categorical_columns(df) + ints)
    best = counts.groupBy("coluna").agg(F.max("n").alias("n"))
    return counts.join(best, ["coluna", "n"], "inner").select("coluna", "valor", "n")


def iqr_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    out = flagged_outliers(_base(spark, root), keep=("id_linha",))
    return out.where("fora").select("id_linha", "coluna", "valor", "inferior", "superior")


def outliers_by_label_job(spark: SparkSession, root: str) -> DataFrame:
    df = _base(spark, root)
    out = flagged_outliers(df, keep=("flg_naopagou",))
    agg = out.groupBy("coluna", "flg_naopagou").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("fora"), F.lit(1))).alias("outliers"))
    grid = (df.select("flg_naopagou").distinct()
            .select("flg_naopagou", F.explode(F.array(*[F.lit(c) for c in OUTLIER_COLUMNS]))
                    .alias("coluna")))
    res = grid.join(agg, ["coluna", "flg_naopagou"], "left")
    n = F.coalesce("n", F.lit(0))
    return res.select("coluna", "flg_naopagou", n.alias("n"),
                      F.coalesce("outliers", F.lit(0)).alias("outliers"),
                      F.when(n > 0, F.lit(100.0) * F.coalesce("outliers", F.lit(0)) / n).alias("pct"))


def box_stats_job(spark: SparkSession, root: str) -> DataFrame:
    df = _base(spark, root)
    box = box_numbers(outlier_long(df))
    return (S.column_names(df, OUTLIER_COLUMNS).join(box, "coluna", "left")
            .select("coluna", F.coalesce("n", F.lit(0)).alias("n"), "q1", "mediana", "q3",
                    "bigode_inf", "bigode_sup", F.coalesce("n_outliers", F.lit(0)).alias("n_outliers")))


def histogram_job(spark: SparkSession, root: str) -> DataFrame:
    long = outlier_long(_base(spark, root))
    st = (long.groupBy("coluna").agg(F.min("valor").alias("a"), F.max("valor").alias("b"))
          .join(S.exact_percentiles(long, {"q1": 0.25, "q3": 0.75}), "coluna"))
    w = F.lit(2.0) * (F.col("q3") - F.col("q1")) / F.pow(F.col("n").cast("double"), F.lit(1.0 / 3))
    m = (F.when((w <= 0) | (F.col("a") == F.col("b")), F.lit(1))
         .otherwise(F.least(F.lit(MAX_BINS), F.greatest(F.lit(1), F.ceil((F.col("b") - F.col("a")) / w)
                                                         .cast("int")))))
    st = F.broadcast(st.select("coluna", "a", "b", m.alias("m")))
    span = F.col("b") - F.col("a")
    binned = (long.join(st, "coluna", "inner")
              .withColumn("bin", F.when(span == 0, F.lit(1)).otherwise(
                  F.least(F.col("m"), (F.floor((F.col("valor") - F.col("a")) * F.col("m") / span) + 1)
                          .cast("int"))))
              .groupBy("coluna", "bin").agg(F.count(F.lit(1)).alias("n")))
    bins = st.select("coluna", "a", "b", "m", F.explode(F.sequence(F.lit(1), F.col("m"))).alias("bin"))
    return (bins.join(binned, ["coluna", "bin"], "left")
            .select("coluna", F.col("bin").cast("int").alias("bin"),
                    (F.col("a") + span * (F.col("bin") - 1) / F.col("m")).alias("inicio"),
                    (F.col("a") + span * F.col("bin") / F.col("m")).alias("fim"),
                    F.coalesce("n", F.lit(0)).alias("n")))


def correlation_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    df = _base(spark, root)
    return S.pair_correlations(df, described_numeric(df))


def near_constant_columns(df: DataFrame, columns: list[str], max_share: float = LOW_INFO_MAX_SHARE) -> DataFrame:
    """Columns in which one value fills at least `max_share` (over a half) of the filled rows, or all rows are empty.

    A sketch of frequent values finds the only value of each column that can
    reach such a share; a second scan counts it exactly. No values are shuffled."""
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    texts = df.select(*[(F.when(~F.isnan(c), F.col(c)) if c in doubles else F.col(c)).cast("string").alias(c) for c in columns])
    found = texts.agg(*[F.expr(f"approx_top_k(`{c}`, 1, {TRACKED_VALUES})").alias(c) for c in columns]).first()
    top = {c: found[c][0]["item"] if found[c] else None for c in columns}
    counts = texts.agg(*[F.struct(F.lit(c).alias("coluna"), F.count(c).alias("n"), F.lit(top[c]).cast("string").alias("topo"),
                                  F.count_if(F.col(c) == F.lit(top[c])).alias("vezes")).alias(c) for c in columns])
    share = F.col("vezes") / F.nullif("n", F.lit(0))
    return (counts.select(F.inline(F.array(*columns))).where((F.col("n") == 0) | (share >= max_share))
            .select("coluna", "n", "topo", share.alias("share")))


def low_information_columns_job(spark: SparkSession, root: str) -> DataFrame:
    df = _base(spark, root)
    return near_constant_columns(df, [c for c in df.columns if c != "id_linha"])


def label_counts_by_level_job(spark: SparkSession, root: str) -> DataFrame:
    df = _base(spark, root)
    long = S.unpivot(df, categorical_columns(df), lambda c: F.col(c), keep=("flg_naopagou",))
    agg = (long.where(F.col("valor").isNotNull()).groupBy("coluna", "valor")
           .agg(F.count(F.lit(1)).alias("n"),
                F.count(F.when(F.col("flg_naopagou") == 1, F.lit(1))).alias("n_inadimplente")))
    return agg.withColumn("taxa", F.col("n_inadimplente") / F.col("n"))


def column_roles_job(spark: SparkSession, root: str) -> DataFrame:
    """Role of every column that the stored extract has, by its stored type."""
    df = spark.read.parquet(table_path(root, "base_analitica"))
    numeric = set(S.numeric_columns(df))
    rows = [(f.name, f.dataType.simpleString(),
             ROLE_OVERRIDES.get(f.name, "quantitativo" if f.name in numeric else "qualitativo"))
            for f in df.schema.fields]
    return spark.createDataFrame(rows, "coluna string, tipo string, papel string")


def integer_downcast_plan_job(spark: SparkSession, root: str) -> DataFrame:
    df = _base(spark, root)
    cols = described_numeric(df)
    parsed = df.select(*[S.present_double(c).alias(c) for c in cols],
                       *[parse_decimal_comma(c).alias(c) for c in DECIMAL_COMMA_TEXT])
    names = cols + DECIMAL_COMMA_TEXT
    long = S.unpivot(parsed, names, lambda c: F.col(c)).where(F.col("valor").isNotNull())
    agg = long.groupBy("coluna").agg(F.min("valor").alias("minimo"), F.max("valor").alias("maximo"),
                                     F.bool_and(F.col("valor") == F.floor("valor")).alias("inteiro"))
    res = S.column_names(df, names).join(agg, "coluna", "left")
    lo, hi, whole = F.col("minimo"), F.col("maximo"), F.coalesce(F.col("inteiro"), F.lit(True))

    def within(a, b):
        return (lo >= a) & (hi <= b)

    tipo = (F.when(lo.isNull(), F.lit("tinyint"))
            .when(whole & within(-128, 127), F.lit("tinyint"))
            .when(whole & within(-32768, 32767), F.lit("smallint"))
            .when(whole & within(-2147483648, 2147483647), F.lit("int"))
            .when(whole & within(-9.223372036854776e18, 9.223372036854776e18), F.lit("bigint"))
            .otherwise(F.lit("double")))
    return res.select("coluna", "minimo", "maximo", whole.alias("inteiro"), tipo.alias("tipo"))


def approx_numeric_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    df = _base(spark, root)
    cols = described_numeric(df)
    q = S.approx_quantiles(S.numeric_long(df, cols))
    return (S.column_names(df, cols).join(q, "coluna", "left")
            .select("coluna", F.coalesce("n", F.lit(0)).alias("n"), *S.PCT_NAMES))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the same tables, used by the tests as an independent
# statement of what each job returns. Column lists come from the declared
# schema of the extract.

def _declared() -> list[tuple[str, str]]:
    from creditflow.sources.tables import SCHEMA_DDL
    return [tuple(part.split(" ", 1)) for part in SCHEMA_DDL["base_analitica"].split(", ")]


_NUMERIC_KINDS = ("int", "bigint", "double", "decimal(18,2)")
_COLS = _declared()
_STRINGS = [c for c, t in _COLS if t == "string" and c not in NOT_CATEGORICAL]
_NUMERICS = [c for c, t in _COLS if t in _NUMERIC_KINDS and c != "id_linha"]
_DOUBLES = {c for c, t in _COLS if t == "double"}


def _present(c: str) -> str:
    v = f"CAST({c} AS DOUBLE)"
    return f"CASE WHEN NOT isnan({v}) THEN {v} END"


def _lit(s: str) -> str:
    return "'" + s + "'"


def _long_strings(cols, extra="") -> str:
    return " UNION ALL ".join(f"SELECT {_lit(c)} AS coluna, CAST({c} AS VARCHAR) AS valor{extra} "
                              f"FROM base_analitica" for c in cols)


def _long_numeric(cols, source="base_analitica", keep="") -> str:
    return " UNION ALL ".join(f"SELECT {_lit(c)} AS coluna, {_present(c)} AS valor{keep} FROM {source}"
                              for c in cols)


MISSING_VALUE_REPORT_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT {_lit(c)} AS coluna, {_lit(t)} AS tipo, "
    f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if t == 'double' else ''}) AS nulos, "
    f"count(*) AS linhas, 100.0 * count(*) FILTER (WHERE {c} IS NULL"
    f"{' OR isnan(' + c + ')' if t == 'double' else ''}) / count(*) AS pct FROM base_analitica"
    for c, t in _COLS) + ") WHERE nulos > 0"

FREQUENCY_TABLE_SQL = f"""
SELECT coluna, valor, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM base_analitica) AS pct
FROM ({_long_strings(_STRINGS)}) WHERE valor IS NOT NULL GROUP BY 1, 2
"""

DESCRIBE_NUMERIC_SQL = f"""
WITH l AS ({_long_numeric(_NUMERICS)}),
names AS (SELECT * FROM (VALUES {", ".join(f"({_lit(c)})" for c in _NUMERICS)}) t(coluna))
SELECT names.coluna, count(valor) AS n, avg(valor) AS media,
       CASE WHEN count(valor) >= 2 THEN stddev_samp(valor) END AS desvio, min(valor) AS minimo,
       quantile_cont(valor, 0.25) AS p25, quantile_cont(valor, 0.5) AS p50,
       quantile_cont(valor, 0.75) AS p75, quantile_cont(valor, 0.9) AS p90,
       quantile_cont(valor, 0.95) AS p95, quantile_cont(valor, 0.99) AS p99, max(valor) AS maximo
FROM names LEFT JOIN (SELECT * FROM l WHERE valor IS NOT NULL) l USING (coluna)
GROUP BY names.coluna
"""

DESCRIBE_CATEGORICAL_SQL = f"""
WITH c AS (SELECT coluna, valor, count(*) AS n FROM ({_long_strings(_STRINGS)})
           WHERE valor IS NOT NULL GROUP BY 1, 2),
names AS (SELECT * FROM (VALUES {", ".join(f"({_lit(c)})" for c in _STRINGS)}) t(coluna))
SELECT names.coluna, coalesce(sum(c.n), 0) AS n, count(c.valor) AS niveis,
       arg_min(c.valor, (-c.n, c.valor)) AS topo, max(c.n) AS freq
FROM names LEFT JOIN c USING (coluna) GROUP BY names.coluna
"""

_INTS = [c for c, t in _COLS if t == "int"]

COLUMN_MODE_SQL = f"""
WITH c AS (SELECT coluna, valor, count(*) AS n FROM ({_long_strings(_STRINGS + _INTS)})
           WHERE valor IS NOT NULL GROUP BY 1, 2)
SELECT coluna, valor, n FROM c WHERE n = (SELECT max(n) FROM c c2 WHERE c2.coluna = c.coluna)
"""

def _renda_sql() -> str:
    return ("CASE WHEN regexp_full_match(trim(replace(prop_valor_renda_bruta, ',', '.')), "
            "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            "THEN CAST(trim(replace(prop_valor_renda_bruta, ',', '.')) AS DOUBLE) END")


_WITH_RENDA = f"(SELECT *, {_renda_sql()} AS renda FROM base_analitica)"
_OUTLIER_LONG = _long_numeric(OUTLIER_COLUMNS, _WITH_RENDA, ", id_linha, flg_naopagou")
_FENCES = f"""
    l AS (SELECT * FROM ({_OUTLIER_LONG}) WHERE valor IS NOT NULL),
    q AS (SELECT coluna, count(*) AS n, quantile_cont(valor, 0.25) AS q1, quantile_cont(valor, 0.5) AS mediana,
                 quantile_cont(valor, 0.75) AS q3 FROM l GROUP BY 1),
    f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS inferior, q3 + 1.5 * (q3 - q1) AS superior FROM q)
"""

IQR_OUTLIERS_SQL = f"""
WITH {_FENCES}
SELECT l.id_linha, l.coluna, l.valor, f.inferior, f.superior
FROM l JOIN f USING (coluna) WHERE l.valor < f.inferior OR l.valor > f.superior
"""

OUTLIERS_BY_LABEL_SQL = f"""
WITH {_FENCES},
grid AS (SELECT DISTINCT b.flg_naopagou, c.coluna FROM base_analitica b,
         (VALUES {", ".join(f"({_lit(c)})" for c in OUTLIER_COLUMNS)}) c(coluna))
SELECT grid.coluna, grid.flg_naopagou, count(l.valor) AS n,
       count(*) FILTER (WHERE l.valor < f.inferior OR l.valor > f.superior) AS outliers,
       CASE WHEN count(l.valor) > 0 THEN 100.0 * count(*) FILTER (WHERE l.valor < f.inferior OR l.valor > f.superior)
            / count(l.valor) END AS pct
FROM grid LEFT JOIN l ON l.coluna = grid.coluna AND l.flg_naopagou = grid.flg_naopagou
LEFT JOIN f ON f.coluna = grid.coluna
GROUP BY 1, 2
"""

BOX_STATS_SQL = f"""
WITH {_FENCES},
names AS (SELECT * FROM (VALUES {", ".join(f"({_lit(c)})" for c in OUTLIER_COLUMNS)}) t(coluna))
SELECT names.coluna, coalesce(f.n, 0) AS n, f.q1, f.mediana, f.q3,
       (SELECT min(valor) FROM l WHERE l.coluna = names.coluna AND valor >= f.inferior AND valor <= f.superior) AS bigode_inf,
       (SELECT max(valor) FROM l WHERE l.coluna = names.coluna AND valor >= f.inferior AND valor <= f.superior) AS bigode_sup,
       (SELECT count(*) FROM l WHERE l.coluna = names.coluna AND (valor < f.inferior OR valor > f.superior)) AS n_outliers
FROM names LEFT JOIN f USING (coluna)
"""

HISTOGRAM_SQL = f"""
WITH l AS (SELECT * FROM ({_OUTLIER_LONG}) WHERE valor IS NOT NULL),
s AS (SELECT coluna, count(*) AS n, min(valor) AS a, max(valor) AS b,
             2.0 * (quantile_cont(valor, 0.75) - quantile_cont(valor, 0.25)) / pow(count(*), 1.0 / 3) AS w
      FROM l GROUP BY 1),
m AS (SELECT coluna, a, b, CASE WHEN w <= 0 OR a = b THEN 1
                                ELSE least(50, greatest(1, CAST(ceil((b - a) / w) AS INTEGER))) END AS m FROM s),
bins AS (SELECT coluna, a, b, m, unnest(range(1, m + 1)) AS bin FROM m),
c AS (SELECT l.coluna, CASE WHEN m.b = m.a THEN 1
                            ELSE least(m.m, CAST(floor((l.valor - m.a) * m.m / (m.b - m.a)) + 1 AS INTEGER)) END AS bin,
             count(*) AS n
      FROM l JOIN m USING (coluna) GROUP BY 1, 2)
SELECT bins.coluna, CAST(bins.bin AS INTEGER) AS bin, a + (b - a) * (bins.bin - 1) / m AS inicio,
       a + (b - a) * bins.bin / m AS fim, coalesce(c.n, 0) AS n
FROM bins LEFT JOIN c ON c.coluna = bins.coluna AND c.bin = bins.bin
"""

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT {_lit(a)} AS coluna_a, {_lit(b)} AS coluna_b, "
    f"count(*) FILTER (WHERE {_present(a)} IS NOT NULL AND {_present(b)} IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {_present(a)} IS NOT NULL AND {_present(b)} IS NOT NULL) >= 2 "
    f"AND regr_sxx({_present(b)}, {_present(a)}) > 0 AND regr_syy({_present(b)}, {_present(a)}) > 0 "
    f"THEN greatest(-1.0, least(1.0, regr_sxy({_present(b)}, {_present(a)}) / "
    f"sqrt(regr_sxx({_present(b)}, {_present(a)}) * regr_syy({_present(b)}, {_present(a)})))) END AS r "
    f"FROM base_analitica"
    for i, a in enumerate(_NUMERICS) for b in _NUMERICS[i + 1:])

LABEL_COUNTS_BY_LEVEL_SQL = f"""
SELECT coluna, valor, count(*) AS n, count(*) FILTER (WHERE flg_naopagou = 1) AS n_inadimplente,
       (count(*) FILTER (WHERE flg_naopagou = 1)) / count(*) AS taxa
FROM ({_long_strings(_STRINGS, ", flg_naopagou")}) WHERE valor IS NOT NULL GROUP BY 1, 2
"""
