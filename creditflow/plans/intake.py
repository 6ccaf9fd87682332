"""Hourly intake job: how many distinct card applicants each store sent.

Landed listing responses give the proposals of each polled hour; landed
variable responses give each proposal's applicant tax id and store code.
The job keeps proposals of the counted policy made in operating hours
(07:00-22:59), keeps each applicant's first proposal per hour, resolves the
store code to a store id through the branch crosswalk, counts applicants per
store and hour, archives the enriched proposals as one delimited file per
hour, and accumulates the counts in a daily counter upserted by addition.

Shuffles: one on operation
code (first listing per proposal, then the listing/variables join reuses that
partitioning), one on (hour, applicant) and one on (hour, store). The
crosswalk and store lookup are fixed-size and broadcast after a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.text import replace_text
from creditflow.functions.timefmt import (FILE_HOUR_FORMAT, event_hour, format_service_ts,
                                          in_operating_hours)
from creditflow.session import work_dir
from creditflow.sources import responses as R
from creditflow.sources.counter import DailyCounterStore, assign_ids, merge_by_addition
from creditflow.sources.delimited import write_hourly_files
from creditflow.sources.sinks import write_table
from creditflow.sources.tables import bounded_broadcast, read_table

# Decision policy whose applicants are counted.
COUNTED_POLICY = "CARTAO_P1"
# Cut between the seeded counter and the merged increments of daily_counter_merge.
MERGE_CUTOFF = dt.datetime(2018, 9, 1, 12, 0, 0)

INTAKE = ["propostas_cabecalho", "propostas_variaveis", "de_para_filial", "dominio"]


def load_intake_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in INTAKE}


# ---------------------------------------------------------------- builders

def parsed_listing(t) -> DataFrame:
    return R.parse_body(t["propostas_cabecalho"], R.LISTING_SCHEMA)


def parsed_variables(t) -> DataFrame:
    return R.parse_body(t["propostas_variaveis"], R.VARIABLES_SCHEMA)


def build_listing(t) -> DataFrame:
    return R.listing_items(parsed_listing(t))


def build_variables(t) -> DataFrame:
    return R.variable_items(parsed_variables(t))


def enrich(listing: DataFrame, variables: DataFrame) -> DataFrame:
    """Listed proposals with their applicant and store code (inner join)."""
    return (listing.drop("id_resposta").join(variables, "codigooperacao", "inner")
            .select("codigooperacao", "codigoproposta", "instante", "instantefim",
                    "nomepolitica", "resultado", "cpftitular", "codigoloja"))


def build_enriched_proposals(t) -> DataFrame:
    return enrich(build_listing(t), build_variables(t))


def build_rejects(t) -> DataFrame:
    return (R.rejects(parsed_listing(t), "cabecalho")
            .unionByName(R.rejects(parsed_variables(t), "variaveis")))


def first_proposal_per_hour(enriched: DataFrame, policy: str = COUNTED_POLICY) -> DataFrame:
    """Each applicant's first counted-policy proposal in each operating hour."""
    kept = enriched.where((F.col("nomepolitica") == policy) & F.col("cpftitular").isNotNull()
                          & in_operating_hours("instante"))
    order = F.struct("instante", "codigooperacao")
    return (kept.withColumn("hora", event_hour("instante"))
            .groupBy("hora", "cpftitular")
            .agg(F.min_by(F.struct("codigooperacao", "instante", "codigoloja"), order).alias("p"))
            .select("hora", "cpftitular", "p.codigooperacao", "p.instante", "p.codigoloja"))


def repaired_crosswalk(de_para_filial: DataFrame) -> DataFrame:
    """Store code -> branch, with 'Ç' spelled 'C' and repeats dropped."""
    return (de_para_filial.select("codigoloja", replace_text("filial", "Ç", "C").alias("filial"))
            .dropDuplicates(["codigoloja", "filial"]))


def store_map(t) -> DataFrame:
    """(codigoloja, filial, id_loja) for every code that reaches a store."""
    stores = (t["dominio"].where(F.col("tabela") == "LOJA")
              .select(F.col("descricao").alias("filial"), F.col("id").alias("id_loja"))
              .dropDuplicates(["filial", "id_loja"]))
    return bounded_broadcast(repaired_crosswalk(t["de_para_filial"])
                             .join(bounded_broadcast(stores), "filial", "inner")
                             .select("codigoloja", "filial", "id_loja"))


def build_store_resolution(t) -> DataFrame:
    codes = build_variables(t).where(F.col("codigoloja").isNotNull()).select("codigoloja").distinct()
    return codes.join(store_map(t), "codigoloja", "inner")


def hourly_store_counts(first: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct applicants per (hour, store) at the store of each first proposal."""
    return (first.join(stores, "codigoloja", "inner")
            .groupBy("hora", "id_loja").agg(F.count(F.lit(1)).alias("qtd_cpf")))


def build_hourly_store_applicants(t) -> DataFrame:
    return hourly_store_counts(first_proposal_per_hour(build_enriched_proposals(t)), store_map(t))


def daily_store_totals(hourly: DataFrame) -> DataFrame:
    """(id_loja, dt_carga, qnd_cpf_consultados): the daily counter's content,
    the sum over each day's hours of the hourly distinct counts."""
    return (hourly.groupBy("id_loja", F.to_date("hora").alias("dt_carga"))
            .agg(F.sum("qtd_cpf").alias("qnd_cpf_consultados")))


def store_daily_report(daily: DataFrame, stores: DataFrame, dominio: DataFrame) -> DataFrame:
    """Daily applicant totals per store with the store name, the intake codes
    that resolve to it, and the change against the previous calendar day
    (a day without a row counts as zero).

    The previous day is found by joining the totals to themselves shifted by
    one day on (store, day), so no window gathers a store's whole history;
    the store lookups are bounded by the crosswalk and broadcast.
    """
    names = bounded_broadcast(dominio.where(F.col("tabela") == "LOJA")
                              .select(F.col("id").alias("id_loja"), F.col("descricao").alias("loja"))
                              .distinct())
    codes = bounded_broadcast(stores.groupBy("id_loja").agg(
        F.concat_ws(",", F.array_sort(F.collect_set("codigoloja"))).alias("codigos")))
    prev = daily.select("id_loja", F.date_add("dt_carga", 1).alias("dt_carga"),
                        F.col("qnd_cpf_consultados").alias("qnd_dia_anterior"))
    out = daily.join(prev, ["id_loja", "dt_carga"], "left")
    anterior = F.coalesce("qnd_dia_anterior", F.lit(0)).cast("bigint")
    return (out.join(names, "id_loja", "left").join(codes, "id_loja", "left")
            .select(F.col("id_loja").alias("loja_id"), "loja", "codigos", "dt_carga",
                    F.col("qnd_cpf_consultados").cast("bigint").alias("qnd_cpf_consultados"),
                    anterior.alias("qnd_dia_anterior"),
                    (F.col("qnd_cpf_consultados") - anterior).cast("bigint").alias("variacao")))


def build_store_daily_intake_report(t) -> DataFrame:
    return store_daily_report(daily_store_totals(build_hourly_store_applicants(t)), store_map(t),
                              t["dominio"])


def build_intake_policy_mix(t) -> DataFrame:
    """Listed proposals per event hour, policy and decision result, each
    proposal once (its first listing), with its share of the hour's listed
    proposals: how much of the flow the counted policy is and how often each
    policy approves. Proposals without an event time form a null hour."""
    listing = build_listing(t)
    counts = (listing.groupBy(event_hour("instante").alias("hora"), "nomepolitica", "resultado")
              .agg(F.count(F.lit(1)).alias("n_propostas")))
    per_hour = (counts.groupBy(F.col("hora").alias("_hora"))
                .agg(F.sum("n_propostas").alias("_total")))
    return (counts.join(per_hour, F.col("hora").eqNullSafe(F.col("_hora")))
            .select("hora", "nomepolitica", "resultado", "n_propostas",
                    (F.col("n_propostas") / F.col("_total")).alias("participacao")))


def build_store_approval_rate(t, policy: str = COUNTED_POLICY) -> DataFrame:
    """Approved share of the policy's proposals per store and day, at any hour,
    to spot stores whose applicants are declined more often. Proposals without
    a decision stay in the total."""
    rows = build_enriched_proposals(t).where((F.col("nomepolitica") == policy) & F.col("instante").isNotNull())
    stores = bounded_broadcast(store_map(t).select("codigoloja", "id_loja").distinct())
    return (rows.join(stores, "codigoloja").groupBy(F.to_date("instante").alias("dia"), "id_loja")
            .agg(F.count(F.lit(1)).alias("n_propostas"),
                 F.count(F.when(F.col("resultado") == "APROVADO", 1)).alias("n_aprovadas"),
                 F.count(F.when(F.col("resultado") == "REPROVADO", 1)).alias("n_reprovadas"))
            .withColumn("taxa_aprovacao", F.col("n_aprovadas") / F.col("n_propostas")))


def build_unmapped_codes(t) -> DataFrame:
    first = first_proposal_per_hour(build_enriched_proposals(t))
    lost = first.join(store_map(t).select("codigoloja"), "codigoloja", "left_anti")
    known = bounded_broadcast(repaired_crosswalk(t["de_para_filial"]).select("codigoloja")
                              .distinct().withColumn("tem_filial", F.lit(True)))
    motivo = (F.when(F.col("codigoloja").isNull(), F.lit("sem_codigo"))
              .when(F.col("tem_filial").isNull(), F.lit("sem_filial"))
              .otherwise(F.lit("sem_loja")))
    return (lost.join(known, "codigoloja", "left")
            .groupBy("codigoloja", motivo.alias("motivo"))
            .agg(F.count(F.lit(1)).alias("n_linhas")))


def daily_increments(hourly: DataFrame) -> DataFrame:
    return (hourly.groupBy(F.col("id_loja").alias("loja_id"), F.to_date("hora").alias("dt_carga"))
            .agg(F.sum("qtd_cpf").alias("delta")))


def build_daily_counter_merge(t, cutoff: dt.datetime = MERGE_CUTOFF) -> DataFrame:
    """Seed a counter with the hours before `cutoff`, then merge the rest."""
    hourly = build_hourly_store_applicants(t)
    seed = daily_increments(hourly.where(F.col("hora") < F.lit(cutoff)))
    counter = (assign_ids(seed, ["dt_carga", "loja_id"], 0, "dt_carga")
               .select("id", "loja_id", "dt_carga",
                       F.col("delta").alias("qnd_cpf_consultados"),
                       F.lit(None).cast("timestamp").alias("create_date"),
                       F.lit(None).cast("timestamp").alias("update_date")))
    merged = merge_by_addition(counter, daily_increments(hourly.where(F.col("hora") >= F.lit(cutoff))),
                               F.lit(None).cast("timestamp"))
    return merged.select("id", "loja_id", "dt_carga", "qnd_cpf_consultados")


def archive_rows(enriched: DataFrame) -> DataFrame:
    """Rows of the hourly archive, in the service's own column names and time format."""
    return (enriched.where(F.col("instante").isNotNull())
            .withColumn("hora", event_hour("instante"))
            .select("hora",
                    F.col("codigooperacao").alias("codigoOperacao"),
                    F.col("codigoproposta").alias("codigoProposta"),
                    format_service_ts("instante").alias("instante"),
                    format_service_ts("instantefim").alias("instanteFim"),
                    F.col("nomepolitica").alias("nomePolitica"),
                    F.col("resultado"),
                    F.col("cpftitular").alias("CPFTitular"),
                    F.col("codigoloja").alias("codigoLoja")))


def file_name_of_hour(hora) -> F.Column:
    return F.concat(F.lit("propostas"), F.date_format(hora, FILE_HOUR_FORMAT), F.lit(".csv"))


# ---------------------------------------------------------------- jobs

def proposal_listing_flatten_job(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per listed proposal."""
    return build_listing(load_intake_tables(spark, root))


def proposal_variables_extract_job(spark: SparkSession, root: str) -> DataFrame:
    """Applicant tax id and store code per proposal."""
    return build_variables(load_intake_tables(spark, root))


def proposal_enrichment_join_job(spark: SparkSession, root: str) -> DataFrame:
    return build_enriched_proposals(load_intake_tables(spark, root))


def intake_response_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of failed responses of both response tables."""
    return build_rejects(load_intake_tables(spark, root))


def first_proposal_per_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return first_proposal_per_hour(build_enriched_proposals(load_intake_tables(spark, root)))


def store_resolution_job(spark: SparkSession, root: str) -> DataFrame:
    return build_store_resolution(load_intake_tables(spark, root))


def hourly_store_applicants_job(spark: SparkSession, root: str) -> DataFrame:
    return build_hourly_store_applicants(load_intake_tables(spark, root))


def intake_unmapped_codes_job(spark: SparkSession, root: str) -> DataFrame:
    return build_unmapped_codes(load_intake_tables(spark, root))


def store_daily_intake_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily applicants per store, named, with the day-over-day change."""
    return build_store_daily_intake_report(load_intake_tables(spark, root))


def intake_policy_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Listed proposals per hour by policy and decision result."""
    return build_intake_policy_mix(load_intake_tables(spark, root))


def store_approval_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Approved share of proposals per store and day."""
    return build_store_approval_rate(load_intake_tables(spark, root))


def daily_counter_merge_job(spark: SparkSession, root: str) -> DataFrame:
    return build_daily_counter_merge(load_intake_tables(spark, root))


def hourly_proposal_files_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Archive the enriched proposals as one ';' file per event hour."""
    t = load_intake_tables(spark, root)
    rows = archive_rows(build_enriched_proposals(t)).withColumn("arquivo", file_name_of_hour("hora"))
    return write_hourly_files(rows.drop("hora"), out or work_dir(spark, "hourly_proposal_files"))


def run_intake(spark: SparkSession, root: str, store_root: str, now: dt.datetime | None = None):
    """One run of the intake job over every landed response.

    Parses the responses with declared schemas, writes failed ones to a
    quarantine table, archives the hourly files, computes the hourly counts
    and applies them to the daily counter under `store_root`. Running it
    again over the same responses leaves the counter unchanged.
    """
    run = work_dir(spark, "intake_run")
    t = load_intake_tables(spark, root)
    write_table(build_rejects(t), f"{run}/rejects")
    enriched = write_table(build_enriched_proposals(t), f"{run}/proposals")
    write_hourly_files(archive_rows(enriched).withColumn("arquivo", file_name_of_hour("hora"))
                       .drop("hora"), f"{run}/files")
    hourly = write_table(hourly_store_counts(first_proposal_per_hour(enriched), store_map(t)),
                         f"{run}/hourly")
    return DailyCounterStore(spark, store_root).apply(hourly, now=now)


def hourly_store_intake_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The intake job end to end; returns the daily counter."""
    counter = run_intake(spark, root, store_root or work_dir(spark, "daily_counter"))
    return counter.select("id", "loja_id", "dt_carga", "qnd_cpf_consultados", "create_date",
                          "update_date")


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the same tables, used by the tests as an independent
# statement of what each job returns.

def _responses_sql(table: str) -> str:
    return f"""(SELECT id_resposta, min(recebido_em) AS recebido_em, arg_min_null(corpo, recebido_em) AS corpo
               FROM {table} GROUP BY id_resposta)"""


def _ok_sql(table: str) -> str:
    return f"""(SELECT * FROM {_responses_sql(table)}
               WHERE json_valid(corpo) AND json_type(corpo) = 'OBJECT'
                 AND json_extract_string(corpo, '$.errorMessage') IS NULL
                 AND json_type(corpo, '$.propostas') = 'ARRAY')"""


def _items_sql(table: str) -> str:
    return f"""(SELECT r.id_resposta, r.recebido_em, i.pos,
                       json_extract(r.corpo, '$.propostas[' || i.pos || ']') AS it
               FROM {_ok_sql(table)} r,
                    LATERAL (SELECT unnest(range(CAST(json_array_length(r.corpo, '$.propostas') AS BIGINT))) AS pos) i)"""


_TS = "try_strptime(json_extract_string(it, '$.{f}'), '%d/%m/%Y %H:%M:%S.%g')"
_ORDER = "(recebido_em, id_resposta, pos)"

_LISTING_SQL = f"""
    (SELECT json_extract_string(it, '$.codigoOperacao') AS codigooperacao,
            arg_min_null(json_extract_string(it, '$.codigoProposta'), {_ORDER}) AS codigoproposta,
            arg_min_null({_TS.format(f='instante')}, {_ORDER}) AS instante,
            arg_min_null({_TS.format(f='instanteFim')}, {_ORDER}) AS instantefim,
            arg_min_null(json_extract_string(it, '$.nomePolitica'), {_ORDER}) AS nomepolitica,
            arg_min_null(json_extract_string(it, '$.resultado'), {_ORDER}) AS resultado,
            arg_min_null(id_resposta, {_ORDER}) AS id_resposta
     FROM {_items_sql('propostas_cabecalho')}
     WHERE json_extract_string(it, '$.codigoOperacao') IS NOT NULL
     GROUP BY 1)
"""


def _last_var(name: str) -> str:
    entries = "CAST(json_extract(it, '$.proposta.entradas') AS JSON[])"
    holding = f"list_filter({entries}, lambda x: json_extract(x, '$.{name}') IS NOT NULL)"
    return f"json_extract_string(list_extract({holding}, -1), '$.{name}')"


_VARIABLES_SQL = f"""
    (SELECT json_extract_string(it, '$.codigoOperacao') AS codigooperacao,
            arg_min_null({_last_var('PROP_CPF_TITULAR')}, {_ORDER}) AS cpftitular,
            arg_min_null({_last_var('PROP_COD_LOJA')}, {_ORDER}) AS codigoloja
     FROM {_items_sql('propostas_variaveis')}
     WHERE json_extract_string(it, '$.codigoOperacao') IS NOT NULL
     GROUP BY 1)
"""

_ENRICHED_SQL = f"""
    (SELECT l.codigooperacao, l.codigoproposta, l.instante, l.instantefim, l.nomepolitica, l.resultado,
            v.cpftitular, v.codigoloja
     FROM {_LISTING_SQL} l JOIN {_VARIABLES_SQL} v USING (codigooperacao))
"""

_FIRST_SQL = f"""
    (SELECT date_trunc('hour', instante) AS hora, cpftitular,
            arg_min_null(codigooperacao, (instante, codigooperacao)) AS codigooperacao,
            min(instante) AS instante,
            arg_min_null(codigoloja, (instante, codigooperacao)) AS codigoloja
     FROM {_ENRICHED_SQL}
     WHERE nomepolitica = 'CARTAO_P1' AND cpftitular IS NOT NULL AND hour(instante) BETWEEN 7 AND 22
     GROUP BY 1, 2)
"""

_STORE_MAP_SQL = """
    (SELECT DISTINCT x.codigoloja, x.filial, d.id AS id_loja
     FROM (SELECT DISTINCT codigoloja, replace(filial, 'Ç', 'C') AS filial FROM de_para_filial) x
     JOIN (SELECT DISTINCT id, descricao FROM dominio WHERE tabela = 'LOJA') d ON d.descricao = x.filial)
"""

PROPOSAL_LISTING_FLATTEN_SQL = f"SELECT * FROM {_LISTING_SQL}"
PROPOSAL_VARIABLES_EXTRACT_SQL = f"SELECT * FROM {_VARIABLES_SQL}"
PROPOSAL_ENRICHMENT_JOIN_SQL = f"SELECT * FROM {_ENRICHED_SQL}"
FIRST_PROPOSAL_PER_HOUR_SQL = f"SELECT * FROM {_FIRST_SQL}"

INTAKE_RESPONSE_REJECTS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"""SELECT '{origem}' AS origem, id_resposta, recebido_em,
               CASE WHEN json_valid(corpo) AND json_type(corpo) = 'OBJECT'
                    THEN json_extract_string(corpo, '$.errorMessage') END AS errormessage
        FROM {_responses_sql(table)}
        WHERE NOT (json_valid(corpo) AND json_type(corpo) = 'OBJECT'
                   AND json_extract_string(corpo, '$.errorMessage') IS NULL
                   AND coalesce(json_type(corpo, '$.propostas') = 'ARRAY', false))"""
    for origem, table in [("cabecalho", "propostas_cabecalho"), ("variaveis", "propostas_variaveis")]) + ")"

STORE_RESOLUTION_SQL = f"""
SELECT m.codigoloja, m.filial, m.id_loja
FROM (SELECT DISTINCT codigoloja FROM {_VARIABLES_SQL} WHERE codigoloja IS NOT NULL) c
JOIN {_STORE_MAP_SQL} m USING (codigoloja)
"""

HOURLY_STORE_APPLICANTS_SQL = f"""
SELECT f.hora, m.id_loja, count(*) AS qtd_cpf
FROM {_FIRST_SQL} f JOIN {_STORE_MAP_SQL} m USING (codigoloja)
GROUP BY 1, 2
"""

INTAKE_UNMAPPED_CODES_SQL = f"""
SELECT f.codigoloja,
       CASE WHEN f.codigoloja IS NULL THEN 'sem_codigo'
            WHEN f.codigoloja NOT IN (SELECT codigoloja FROM de_para_filial) THEN 'sem_filial'
            ELSE 'sem_loja' END AS motivo,
       count(*) AS n_linhas
FROM {_FIRST_SQL} f
WHERE f.codigoloja IS NULL OR f.codigoloja NOT IN (SELECT codigoloja FROM {_STORE_MAP_SQL})
GROUP BY 1, 2
"""

_HOURLY_SQL = f"""
    (SELECT f.hora, m.id_loja, count(*) AS qtd_cpf
     FROM {_FIRST_SQL} f JOIN {_STORE_MAP_SQL} m USING (codigoloja) GROUP BY 1, 2)
"""

DAILY_COUNTER_MERGE_SQL = f"""
WITH h AS {_HOURLY_SQL},
seed AS (SELECT id_loja AS loja_id, CAST(hora AS DATE) AS dt_carga, sum(qtd_cpf) AS q
         FROM h WHERE hora < TIMESTAMP '2018-09-01 12:00:00' GROUP BY 1, 2),
seeded AS (SELECT row_number() OVER (ORDER BY dt_carga, loja_id) AS id, * FROM seed),
inc AS (SELECT id_loja AS loja_id, CAST(hora AS DATE) AS dt_carga, sum(qtd_cpf) AS q
        FROM h WHERE hora >= TIMESTAMP '2018-09-01 12:00:00' GROUP BY 1, 2),
fresh AS (SELECT (SELECT coalesce(max(id), 0) FROM seeded) + row_number() OVER (ORDER BY dt_carga, loja_id) AS id,
                 inc.* FROM inc ANTI JOIN seeded USING (loja_id, dt_carga))
SELECT s.id, s.loja_id, s.dt_carga, s.q + coalesce(i.q, 0) AS qnd_cpf_consultados
FROM seeded s LEFT JOIN inc i USING (loja_id, dt_carga)
UNION ALL
SELECT id, loja_id, dt_carga, q FROM fresh
"""

STORE_DAILY_INTAKE_REPORT_SQL = f"""
WITH d AS (SELECT id_loja, CAST(hora AS DATE) AS dt_carga, sum(qtd_cpf) AS qnd
           FROM ({HOURLY_STORE_APPLICANTS_SQL}) GROUP BY 1, 2)
SELECT d.id_loja AS loja_id, n.descricao AS loja,
       (SELECT string_agg(codigoloja, ',' ORDER BY codigoloja)
        FROM (SELECT DISTINCT codigoloja, id_loja FROM {_STORE_MAP_SQL}) m WHERE m.id_loja = d.id_loja) AS codigos,
       d.dt_carga, CAST(d.qnd AS BIGINT) AS qnd_cpf_consultados,
       CAST(coalesce(p.qnd, 0) AS BIGINT) AS qnd_dia_anterior,
       CAST(d.qnd - coalesce(p.qnd, 0) AS BIGINT) AS variacao
FROM d
LEFT JOIN d p ON p.id_loja = d.id_loja AND p.dt_carga = d.dt_carga - INTERVAL 1 DAY
LEFT JOIN (SELECT DISTINCT id, descricao FROM dominio WHERE tabela = 'LOJA') n ON n.id = d.id_loja
"""

STORE_APPROVAL_RATE_SQL = f"""
SELECT CAST(e.instante AS DATE) AS dia, m.id_loja, count(*) AS n_propostas,
       count(*) FILTER (WHERE e.resultado = 'APROVADO') AS n_aprovadas,
       count(*) FILTER (WHERE e.resultado = 'REPROVADO') AS n_reprovadas,
       count(*) FILTER (WHERE e.resultado = 'APROVADO') / count(*) AS taxa_aprovacao
FROM {_ENRICHED_SQL} e JOIN (SELECT DISTINCT codigoloja, id_loja FROM {_STORE_MAP_SQL}) m USING (codigoloja)
WHERE e.nomepolitica = 'CARTAO_P1' AND e.instante IS NOT NULL
GROUP BY 1, 2
"""

INTAKE_POLICY_MIX_SQL = f"""
WITH c AS (SELECT date_trunc('hour', instante) AS hora, nomepolitica, resultado, count(*) AS n_propostas
           FROM {_LISTING_SQL} GROUP BY 1, 2, 3)
SELECT hora, nomepolitica, resultado, n_propostas,
       n_propostas / sum(n_propostas) OVER (PARTITION BY hora) AS participacao
FROM c
"""
