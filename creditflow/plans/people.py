"""Jobs about the people behind tax ids: what declined applicants change when
they apply again, which tax ids lose or confuse links, and an analysis extract
in which nobody can be recognised."""

from __future__ import annotations

import hashlib
import hmac
import secrets
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.text import normalise_tax_id
from creditflow.operators.ordering import in_order
from creditflow.plans import preparation as P
from creditflow.plans.applicants import EXTRACT_VARIABLES, _tax_id_sql, typed_variables
from creditflow.plans.intake import (
    _ENRICHED_SQL, _ORDER, _VARIABLES_SQL, _items_sql, _last_var, build_enriched_proposals, build_variables, load_intake_tables,
    parsed_variables)
from creditflow.session import work_dir
from creditflow.sources.sinks import write_table
from creditflow.sources.tables import read_table

DECLINED = "REPROVADO"
COMPARED = ("prop_valor_renda_bruta", "prop_data_nascimento_titular", "prop_cep_residencial")
# Fewest people who may share a combination of sex, decade of birth and region.
CROWD = 5
# Session setting with the key of the pseudonyms; Spark hides settings with "secret" in their name.
SECRET_SETTING = "spark.creditflow.pseudonym.secret"
EXTRACT_COLUMNS = ("limite", "score_bv", "faixa_renda_bruta", "enc_case_score_x_loja", *(f"enc_{c}" for c in P.FLX))


# ---------------------------------------------------------------- repeated applications

def reapplication_changes(proposals: DataFrame) -> DataFrame:
    """Each declined proposal that the same person followed by another, and what differs between the two.

    `proposals` has the columns of the enriched proposals and those of COMPARED.
    The next proposal is found by its place in the person's order, so a tax id
    with very many proposals is spread over tasks like any other.
    """
    digits = F.regexp_replace("prop_cep_residencial", "[^0-9]", "")
    rows = (proposals.where(F.col("instante").isNotNull()).withColumn("cpf", normalise_tax_id("cpftitular")).where(F.col("cpf").isNotNull())
            .select("cpf", "instante", "codigooperacao", "resultado", F.col("codigoloja").alias("loja"),
                    F.col("prop_valor_renda_bruta").alias("renda"), F.col("prop_data_nascimento_titular").alias("nascimento"),
                    F.when(digits != "", F.regexp_replace(digits, "^0+", "")).alias("cep")))
    placed = in_order(rows, "cpf", ["instante", "codigooperacao"], "proposals_in_order").where("members > 1").drop("members")
    declined = placed.where(F.col("resultado") == DECLINED).withColumn("place", F.col("place") + 1).alias("a")

    def changed(column: str) -> Column:
        return (F.col(f"a.{column}") != F.col(f"b.{column}")).alias(f"mudou_{column}")

    seconds = F.expr("(unix_micros(b.instante) - unix_micros(a.instante)) div 1000000")
    return declined.join(placed.alias("b"), ["cpf", "place"]).select(
        "cpf", "a.codigooperacao", F.col("b.codigooperacao").alias("proxima_operacao"), F.col("b.resultado").alias("proximo_resultado"),
        seconds.alias("segundos"), F.col("a.renda").alias("renda_antes"), F.col("b.renda").alias("renda_depois"),
        changed("nascimento"), changed("cep"), changed("loja"))


def reapplication_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """What declined applicants declare differently when they apply again."""
    t = load_intake_tables(spark, root)
    variables = typed_variables(parsed_variables(t), {c: EXTRACT_VARIABLES[c] for c in COMPARED})
    return reapplication_changes(build_enriched_proposals(t).join(variables, "codigooperacao"))


# ---------------------------------------------------------------- tax ids as links

def valid_tax_id(cpf: str) -> Column:
    """True if the normalised tax id has 11 digits, not all equal, and both check digits fit."""
    def check(length: int) -> Column:
        total = sum((F.substring(cpf, i + 1, 1).cast("int") * (length + 1 - i) for i in range(length)), F.lit(0))
        return (total * 10 % 11 % 10) == F.substring(cpf, length + 1, 1).cast("int")

    same = F.col(cpf) == F.repeat(F.substring(cpf, 1, 1), F.lit(11))
    return F.when(F.length(cpf) == 11, ~same & check(9) & check(10)).otherwise(False)


def tax_id_problems(people: DataFrame, proposals: DataFrame) -> DataFrame:
    """Tax ids of `people` and `proposals` (id, texto) that are missing, invalid, held by several people or misspelt."""
    people, proposals = (
        df.select(F.lit(origin).alias("origem"), "id", "texto", normalise_tax_id("texto").alias("cpf"))
        for origin, df in (("pessoa", people), ("proposta", proposals)))
    holders = people.where(F.col("cpf").isNotNull()).groupBy(F.col("cpf").alias("link")).agg(F.count("*").alias("n_pessoas"))
    # Rows without a tax id get a link of their own, or they would all meet in one task.
    values = people.union(proposals).withColumn("link", F.coalesce("cpf", F.concat(F.lit("?"), "origem", F.coalesce("id", F.lit("")))))
    problem = (F.when(F.col("cpf").isNull(), "ausente").when(~valid_tax_id("cpf"), "invalido")
               .when(F.col("n_pessoas") > 1, "repetido").when(F.col("texto") != F.col("cpf"), "reescrito"))
    return (values.join(holders, "link", "left").withColumn("motivo", problem).where(F.col("motivo").isNotNull())
            .select("origem", "id", "cpf", F.coalesce("n_pessoas", F.lit(0)).alias("n_pessoas"), "motivo"))


def tax_id_link_audit_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Missing, invalid, shared or misspelt tax ids of people and proposals, written as a table."""
    people = read_table(spark, root, "pessoa_fisica", ["idpessoafisica", "cpf"])
    proposals = build_variables(load_intake_tables(spark, root))
    found = tax_id_problems(people.select(F.col("idpessoafisica").cast("string").alias("id"), F.col("cpf").alias("texto")),
                            proposals.select(F.col("codigooperacao").alias("id"), F.col("cpftitular").alias("texto")))
    return write_table(found, out or work_dir(spark, "tax_id_problems"))


# ---------------------------------------------------------------- extract without identities

def with_pseudonyms(df: DataFrame, column: str, secret: bytes) -> DataFrame:
    """Replace the text of `column` by its keyed SHA-256 as `pseudonimo`; null stays null.

    The key is part of the function, not of an expression, so that neither a
    query plan nor an event log shows it.
    """
    @F.pandas_udf("string")
    def pseudonym(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda text: hmac.new(secret, text.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return df.withColumn("pseudonimo", pseudonym(column)).drop(column)


def place_in_crowds(rows: DataFrame, out: str, crowd: int = CROWD) -> DataFrame:
    """Add `regiao`, the longest start of `cep3` that at least `crowd` people of the same sex and decade share.

    Longer starts are tried first, and each round counts only the rows not yet
    placed. Rows that find no crowd, and rows without a pseudonym, are left out.
    Each round is written below `out`, so that the next one starts from a table.
    """
    left, placed = write_table(rows.where(F.col("pseudonimo").isNotNull()), f"{out}/all"), None
    for digits in (4, 3, 2, 1, 0):
        start = F.substring("cep3", 1, digits) if digits else F.lit("")
        tried = left.withColumn("regiao", start)
        crowds = (tried.where(F.col("regiao").isNotNull()).groupBy("sexo", "decada", "regiao")
                  .agg(F.count_distinct("pseudonimo").alias("people")).where(F.col("people") >= crowd)
                  .select(F.col("sexo").alias("s"), F.col("decada").alias("d"), F.col("regiao").alias("r")))
        match = F.col("sexo").eqNullSafe(F.col("s")) & F.col("decada").eqNullSafe(F.col("d")) & (F.col("regiao") == F.col("r"))
        tried = write_table(tried.join(crowds, match, "left").drop("s", "d"), f"{out}/start_{digits}")
        found = tried.where(F.col("r").isNotNull()).drop("r")
        placed = found if placed is None else placed.union(found)
        left = tried.where(F.col("r").isNull()).drop("r", "regiao")
    return placed


def shareable_extract_job(spark: SparkSession, root: str, out: str | None = None, secret: str | None = None) -> DataFrame:
    """Model-ready rows under pseudonyms, with at least five people behind each sex, decade of birth and region.

    Extracts made with the same key (`secret`, else the session setting) give a
    person the same pseudonym. Without a key each run draws its own and forgets it.
    """
    out = out or work_dir(spark, "shareable_extract")
    secret = secret or spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    prepared, _ = P.prepare(spark, root)
    year = F.year(F.try_to_timestamp("prop_data_nascimento_titular", F.lit("dd/MM/yyyy")))
    people = (read_table(spark, root, "base_analitica", ["id_linha", "cpf", "prop_data_nascimento_titular"])
              .select("id_linha", normalise_tax_id("cpf").alias("cpf"), (year - year % 10).alias("decada")))
    rows = with_pseudonyms(people, "cpf", secret.encode()).join(
        prepared.select("id_linha", "sexo", "cep3", "flg_naopagou", *EXTRACT_COLUMNS), "id_linha")
    placed = place_in_crowds(rows, f"{out}/rounds")
    return write_table(placed.select("id_linha", "pseudonimo", "sexo", "decada", "regiao", "flg_naopagou", *EXTRACT_COLUMNS), f"{out}/extract")


# ---------------------------------------------------------------- reference SQL

_DIGITS_SQL = "regexp_replace(cep, '[^0-9]', '', 'g')"
_COMPARED_SQL = f"""
    (SELECT json_extract_string(it, '$.codigoOperacao') AS codigooperacao,
            arg_min_null({_last_var('PROP_VALOR_RENDA_BRUTA')}, {_ORDER}) AS renda,
            arg_min_null({_last_var('PROP_DATA_NASCIMENTO_TITULAR')}, {_ORDER}) AS nascimento,
            arg_min_null({_last_var('PROP_CEP_RESIDENCIAL')}, {_ORDER}) AS cep
     FROM {_items_sql('propostas_variaveis')} GROUP BY 1)
"""
REAPPLICATION_CHANGES_SQL = f"""
WITH p AS (SELECT {_tax_id_sql('cpftitular')} AS cpf, codigooperacao, resultado, instante, codigoloja,
                  TRY_CAST(replace(renda, ',', '.') AS DOUBLE) AS renda, try_strptime(nascimento, '%d/%m/%Y') AS nascimento,
                  CASE WHEN {_DIGITS_SQL} <> '' THEN ltrim({_DIGITS_SQL}, '0') END AS cep
           FROM {_ENRICHED_SQL} JOIN {_COMPARED_SQL} USING (codigooperacao) WHERE instante IS NOT NULL),
n AS (SELECT p.*, lead(p) OVER (PARTITION BY cpf ORDER BY instante, codigooperacao) AS b FROM p WHERE cpf IS NOT NULL)
SELECT cpf, codigooperacao, b.codigooperacao AS proxima_operacao, b.resultado AS proximo_resultado,
       (epoch_us(b.instante) - epoch_us(instante)) // 1000000 AS segundos, renda AS renda_antes, b.renda AS renda_depois,
       nascimento <> b.nascimento AS mudou_nascimento, cep <> b.cep AS mudou_cep, codigoloja <> b.codigoloja AS mudou_loja
FROM n WHERE resultado = 'REPROVADO' AND b.codigooperacao IS NOT NULL
"""


def _check_digit_sql(length: int) -> str:
    total = " + ".join(f"{length + 1 - i} * TRY_CAST(cpf[{i + 1}] AS INT)" for i in range(length))
    return f"(({total}) * 10 % 11 % 10 = TRY_CAST(cpf[{length + 1}] AS INT))"


TAX_ID_LINK_AUDIT_SQL = f"""
WITH v AS (SELECT 'pessoa' AS origem, CAST(idpessoafisica AS VARCHAR) AS id, cpf AS texto, {_tax_id_sql('cpf')} AS cpf FROM pessoa_fisica
           UNION ALL
           SELECT 'proposta', codigooperacao, cpftitular, {_tax_id_sql('cpftitular')} FROM {_VARIABLES_SQL}),
c AS (SELECT v.*, (SELECT count(*) FROM v p WHERE p.origem = 'pessoa' AND p.cpf = v.cpf) AS n_pessoas FROM v),
m AS (SELECT *, CASE WHEN cpf IS NULL THEN 'ausente'
                     WHEN length(cpf) <> 11 OR cpf = repeat(cpf[1], 11) OR NOT {_check_digit_sql(9)} OR NOT {_check_digit_sql(10)} THEN 'invalido'
                     WHEN n_pessoas > 1 THEN 'repetido' WHEN texto <> cpf THEN 'reescrito' END AS motivo FROM c)
SELECT origem, id, cpf, n_pessoas, motivo FROM m WHERE motivo IS NOT NULL
"""
