"""Reports that let the defaulter cohort be checked: the entries behind each
amount owed, and how many holders each of its rules removes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditflow.operators.collections import (
    HOLDER, PERSON_LOOKUPS, settled_card_payments, settled_slips, unsettled_cases)
from creditflow.plans.cohorts import (
    AS_OF, FPD_COHORT_SQL, FPD_SINCE, MIN_DAYS_OVERDUE, _SETTLED_SQL, build_fpd_cohort, load_tables)
from creditflow.session import work_dir
from creditflow.sources.sinks import write_table
from creditflow.sources.tables import bounded_broadcast, read_table

CASE = "idclientecobranca"
ENTRY = "idlancamentocobrancacredit"
ACCOUNT = [HOLDER, "datainicioatraso"]

# Rules of the defaulter cohort in the order in which they are reported.
COHORT_RULES = ["pessoa", "cadastro", "loja", "limite", "dominios", "caso", "lancamento", "atraso", "nunca_pagou"]


def running_balance(entries: DataFrame) -> DataFrame:
    """Add `saldo`: the sum of the account's amounts up to and including each entry.

    An account is a holder and overdue date. Entries are ordered by date, those
    without one last, then by id. Each account's days are summed first and
    carried forward, so that a task sorts the entries of one account and day,
    never those of a whole account. The balance is null until there is an amount.
    """
    days = Window.partitionBy(*ACCOUNT).orderBy(F.asc_nulls_last("datalancamento")).rowsBetween(Window.unboundedPreceding, -1)
    opening = (entries.groupBy(*ACCOUNT, "datalancamento").agg(F.sum("valor").alias("total"))
               .select(*(F.col(c).alias(f"{c}_abertura") for c in [*ACCOUNT, "datalancamento"]), F.sum("total").over(days).alias("abertura")))
    today = Window.partitionBy(*ACCOUNT, "datalancamento").orderBy(ENTRY).rowsBetween(Window.unboundedPreceding, 0)
    same_day = [entries[c].eqNullSafe(opening[f"{c}_abertura"]) for c in [*ACCOUNT, "datalancamento"]]
    so_far = F.col("no_dia").isNotNull() | F.col("abertura").isNotNull()
    balance = F.coalesce("abertura", F.lit(0)) + F.coalesce("no_dia", F.lit(0))
    return (entries.withColumn("no_dia", F.sum("valor").over(today)).join(opening, same_day)
            .select(*entries.columns, F.when(so_far, balance).cast("decimal(28,2)").alias("saldo")))


def defaulter_statement_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every collection entry of the defaulters' cases with a running balance, written as a table.

    The last balance of a holder and overdue date is the amount owed in the
    defaulter cohort. Only the entries of the cases found are read.
    """
    t = load_tables(spark, root)
    holders = build_fpd_cohort(t).select(HOLDER).distinct()
    cases = (unsettled_cases(t["cobranca"], AS_OF, MIN_DAYS_OVERDUE).join(holders, HOLDER, "left_semi")
             .select(CASE, *ACCOUNT))
    cases = write_table(cases, work_dir(spark, "defaulter_cases"))
    entries = read_table(spark, root, "lancamento_cobranca", [ENTRY, CASE, "datalancamento", "valor"], cases.select(CASE))
    entries = (entries.dropDuplicates([ENTRY]).join(cases, CASE)
               .select(ENTRY, CASE, *ACCOUNT, "datalancamento", "valor"))
    return write_table(running_balance(entries), out or work_dir(spark, "defaulter_statement"))


def rule_checks(t: dict[str, DataFrame], as_of: dt.date = AS_OF, since: dt.date = FPD_SINCE) -> DataFrame:
    """One row per holder with a flag for each of COHORT_RULES."""
    def known(lookup: str, key: str) -> DataFrame:
        return bounded_broadcast(t["dominio"].where(F.col("tabela") == lookup)
                                 .select(F.col("id").alias(key), F.lit(True).alias(f"tem_{key}")).distinct())

    people = t["pessoa_fisica"].select(F.col("idpessoafisica").alias(HOLDER), F.lit(True).alias("pessoa"), *(c for c, _, _ in PERSON_LOOKUPS))
    for key, lookup, _ in PERSON_LOOKUPS:
        people = people.join(known(lookup, key), key, "left")
    decoded = F.lit(True)
    for key, _, _ in PERSON_LOOKUPS:
        decoded &= F.coalesce(f"tem_{key}", F.lit(False))
    people = people.select(HOLDER, "pessoa", decoded.alias("dominios"))
    entered = t["lancamento_cobranca"].select(CASE, F.lit(True).alias("lancamento")).distinct()
    late = F.col("datainicioatraso") < F.date_sub(F.lit(as_of), MIN_DAYS_OVERDUE)
    cases = (unsettled_cases(t["cobranca"]).join(entered, CASE, "left").groupBy(HOLDER)
             .agg(F.lit(True).alias("caso"), F.max("lancamento").alias("lancamento"), F.max(F.col("lancamento") & late).alias("atraso")))
    paid = settled_card_payments(t["pagamento"]).union(settled_slips(t["pagamento_boleto"])).distinct().withColumn("pagou", F.lit(True))
    limits = t["limite_credito"].select(HOLDER, F.lit(True).alias("limite")).distinct()
    rows = t["titular"].join(known("LOJA", "idlojacadastro"), "idlojacadastro", "left")
    for side in (people, limits, cases, paid):
        rows = rows.join(side, HOLDER, "left")

    rows = (rows.withColumn("cadastro", F.col("datacadastro") >= F.lit(since))
            .withColumn("loja", F.col("tem_idlojacadastro")).withColumn("nunca_pagou", F.col("pagou").isNull()))
    return rows.select(HOLDER, *(F.coalesce(rule, F.lit(False)).alias(rule) for rule in COHORT_RULES))


def defaulter_exclusion_steps_job(spark: SparkSession, root: str) -> DataFrame:
    """Card holders left and removed after each rule of the defaulter cohort, in order.

    Every holder is judged once: what counts is how many rules it passes in a
    row, so all ten lines come from one grouped count.
    """
    first_failed = F.array_position(F.array(*COHORT_RULES), False)
    passed = F.when(first_failed == 0, len(COHORT_RULES)).otherwise(first_failed - 1)
    reached = (rule_checks(load_tables(spark, root)).groupBy(HOLDER).agg(F.max(passed).alias("passou"))
               .groupBy("passou").agg(F.count("*").alias("n")))
    steps = spark.createDataFrame(list(enumerate(["todos", *COHORT_RULES])), "etapa int, regra string")

    def holders(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return (steps.join(F.broadcast(reached), F.col("passou") >= F.col("etapa") - 1, "left").groupBy("etapa", "regra")
            .agg(holders(F.col("passou") >= F.col("etapa")).alias("n_titulares"),
                 holders(F.col("passou") == F.col("etapa") - 1).alias("n_removidos")))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the same tables, used by the tests as an independent
# statement of what each job returns.

DEFAULTER_STATEMENT_SQL = f"""
WITH casos AS (SELECT idclientecobranca, idclientetitularpessoafisica, datainicioatraso FROM cobranca
               WHERE status <> 'I' AND DATE '2018-11-24' - datainicioatraso > 90
                 AND idclientetitularpessoafisica IN (SELECT idclientetitularpessoafisica FROM ({FPD_COHORT_SQL})))
SELECT e.idlancamentocobrancacredit, e.idclientecobranca, c.idclientetitularpessoafisica, c.datainicioatraso,
       e.datalancamento, e.valor,
       sum(e.valor) OVER (PARTITION BY c.idclientetitularpessoafisica, c.datainicioatraso
                          ORDER BY e.datalancamento NULLS LAST, e.idlancamentocobrancacredit ROWS UNBOUNDED PRECEDING) AS saldo
FROM (SELECT DISTINCT ON (idlancamentocobrancacredit) * FROM lancamento_cobranca) e JOIN casos c USING (idclientecobranca)
"""

_CASE_SQL = "SELECT 1 FROM cobranca c {join} WHERE c.idclientetitularpessoafisica = t.idclientetitularpessoafisica AND c.status <> 'I'"
_ENTERED = "JOIN lancamento_cobranca e ON e.idclientecobranca = c.idclientecobranca"
_PERSON_SQL = "SELECT 1 FROM pessoa_fisica p WHERE p.idpessoafisica = t.idclientetitularpessoafisica"
_RULES_SQL = {
    "pessoa": f"EXISTS ({_PERSON_SQL})",
    "cadastro": "t.datacadastro >= DATE '2017-01-01'",
    "loja": "t.idlojacadastro IN (SELECT id FROM dominio WHERE tabela = 'LOJA')",
    "limite": "EXISTS (SELECT 1 FROM limite_credito l WHERE l.idclientetitularpessoafisica = t.idclientetitularpessoafisica)",
    "dominios": f"EXISTS ({_PERSON_SQL} " + " ".join(
        f"AND p.{key} IN (SELECT id FROM dominio WHERE tabela = '{lookup}')" for key, lookup, _ in PERSON_LOOKUPS) + ")",
    "caso": f"EXISTS ({_CASE_SQL.format(join='')})",
    "lancamento": f"EXISTS ({_CASE_SQL.format(join=_ENTERED)})",
    "atraso": f"EXISTS ({_CASE_SQL.format(join=_ENTERED)} AND DATE '2018-11-24' - c.datainicioatraso > 90)",
    "nunca_pagou": _SETTLED_SQL,
}
_LEFT_SQL = " UNION ALL ".join(
    f"SELECT {n} AS etapa, '{rule}' AS regra, (SELECT count(DISTINCT idclientetitularpessoafisica) FROM titular t WHERE "
    + " AND ".join(["true", *(_RULES_SQL[r] for r in COHORT_RULES[:n])]) + ") AS n_titulares"
    for n, rule in enumerate(["todos", *COHORT_RULES]))
DEFAULTER_EXCLUSION_STEPS_SQL = f"""
SELECT etapa, regra, n_titulares, coalesce(lag(n_titulares) OVER (ORDER BY etapa) - n_titulares, 0) AS n_removidos FROM ({_LEFT_SQL})
"""
