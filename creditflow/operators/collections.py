"""Building blocks of the cohort jobs: the decoded customer master,
collection cases and their entries, and the payment history checks.

Join layout: every large table is keyed by holder id or case id, so the
joins are sort-merge joins on those keys and consecutive joins on the same
key reuse one partitioning. Lookups (`dominio`) are fixed-size and are
broadcast behind a row-count check. Entries are cut to the qualifying cases
by a semi-join and aggregated per case before any join, so the largest table
never meets the holder tables unreduced; the case holding a tenth of all
entries collapses to one row per map task in the partial aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.text import replace_text
from creditflow.sources.tables import bounded_broadcast

HOLDER = "idclientetitularpessoafisica"

# Lookup id column of pessoa_fisica -> (dominio tabela, output column).
PERSON_LOOKUPS = [
    ("idescolaridade", "ESCOLARIDADE", "escolaridade"),
    ("idestadocivil", "ESTADOCIVIL", "estadocivil"),
    ("idprofissao", "PROFISSAO", "profissao"),
    ("idmoradia", "MORADIA", "moradia"),
    ("idocupacao", "OCUPACAO", "ocupacao"),
]

PROFILE_COLUMNS = [
    "cpf", "nome", "sexo", "tempoempregado", "tempomoradiaanos", "estadonatal", "cidadenatal",
    "escolaridade", "estadocivil", "profissao", "moradia", "ocupacao", "dataadmissaoprofissao",
    "num_dependentes", "num_filhos", "possuiveiculo",
]


def _dominio_table(dominio: DataFrame, tabela: str, id_col: str, desc_col: str) -> DataFrame:
    # Repeated lookup rows are exact copies, so a plain distinct suffices.
    return bounded_broadcast(
        dominio.where(F.col("tabela") == tabela)
        .select(F.col("id").alias(id_col), F.col("descricao").alias(desc_col))
        .distinct())


def distinct_limits(limite_credito: DataFrame) -> DataFrame:
    """One row per (holder, applied limit); a null limit is one value and an
    exact repeat of a limit row does not multiply the cohort rows."""
    return (limite_credito.select(HOLDER, F.col("limiteaplicado").alias("limite"))
            .dropDuplicates([HOLDER, "limite"]))


def registered_holders(pessoa_fisica: DataFrame, titular: DataFrame, dominio: DataFrame,
                       since: dt.date | None = None, decode_person: bool = True) -> DataFrame:
    """Holders with a person row and a known registering store.

    With `decode_person`, the five person lookups are decoded too and a null
    or unknown lookup id drops the holder.
    """
    t = titular
    if since is not None:
        t = t.where(F.col("datacadastro") >= F.lit(since))
    people = pessoa_fisica.withColumnRenamed("idpessoafisica", HOLDER)
    df = t.join(people, HOLDER, "inner")
    stores = _dominio_table(dominio, "LOJA", "idlojacadastro", "loja")
    df = df.join(stores, "idlojacadastro", "inner")
    if decode_person:
        for id_col, tabela, out in PERSON_LOOKUPS:
            df = df.join(_dominio_table(dominio, tabela, id_col, out), id_col, "inner")
        df = df.withColumn("profissao", replace_text("profissao", ",", " /"))
    return (df.withColumn("num_dependentes", F.coalesce("num_dependentes", F.lit(0)))
            .withColumn("num_filhos", F.coalesce("num_filhos", F.lit(0))))


def customer_master(pessoa_fisica: DataFrame, titular: DataFrame, limite_credito: DataFrame,
                    dominio: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Decoded master: one row per qualifying holder and distinct limit."""
    holders = registered_holders(pessoa_fisica, titular, dominio, since)
    return holders.join(distinct_limits(limite_credito), HOLDER, "inner")


def entry_totals(lancamento_cobranca: DataFrame) -> DataFrame:
    """Per case: distinct entries, their summed amount (null when every
    amount is null), reversals and first/last entry dates.

    Rows loaded twice share an entry id and are counted once.
    """
    entries = lancamento_cobranca.dropDuplicates(["idlancamentocobrancacredit"])
    return (entries.groupBy("idclientecobranca")
            .agg(F.count(F.lit(1)).alias("n_lancamentos"),
                 F.sum("valor").alias("valor_total"),
                 F.count(F.when(F.col("valor") < 0, F.lit(1))).alias("n_estornos"),
                 F.min("datalancamento").alias("primeiro_lancamento"),
                 F.max("datalancamento").alias("ultimo_lancamento")))


def unsettled_cases(cobranca: DataFrame, as_of: dt.date | None = None, min_days: int | None = None) -> DataFrame:
    """Cases with a non-null status other than exactly 'I'; with `min_days`,
    only those more than `min_days` days overdue at `as_of`."""
    cases = cobranca.where(F.col("status").isNotNull() & (F.col("status") != "I"))
    if min_days is not None:
        cases = cases.where(F.col("datainicioatraso") < F.date_sub(F.lit(as_of), min_days))
    return cases


def open_cases(cobranca: DataFrame, entries: DataFrame, as_of: dt.date | None = None,
               min_days: int | None = None) -> DataFrame:
    """Cases with a non-null status other than exactly 'I' and at least one
    entry, with the summed amount of their entries; with `min_days`, only
    those more than `min_days` days overdue at `as_of`.

    The overdue rule is written on the raw date so it reaches the scan, and
    entries are first cut to the qualifying cases (a semi-join, broadcast
    when the cases are few) so only their entries are deduplicated and
    summed."""
    cases = unsettled_cases(cobranca, as_of, min_days)
    relevant = entries.join(cases.select("idclientecobranca"), "idclientecobranca", "left_semi")
    totals = entry_totals(relevant).select("idclientecobranca", "valor_total")
    return cases.join(totals, "idclientecobranca", "inner")


def holder_case_amounts(cases: DataFrame) -> DataFrame:
    """Sum of entry amounts per (holder, overdue date) over qualifying cases."""
    return (cases.groupBy(HOLDER, "datainicioatraso")
            .agg(F.sum("valor_total").cast("decimal(18,2)").alias("vlr_entrada")))


def settled_card_payments(pagamento: DataFrame) -> DataFrame:
    """Card payments that count as paid: status exactly 'N' and a known
    channel other than 'C' (a null channel never counts)."""
    return pagamento.where((F.col("status") == "N") & F.col("meiotransacao").isNotNull()
                           & (F.col("meiotransacao") != "C")).select(HOLDER)


def settled_slips(pagamento_boleto: DataFrame) -> DataFrame:
    return pagamento_boleto.where(F.col("status") == "N").select(HOLDER)


def never_paid(df: DataFrame, pagamento: DataFrame, pagamento_boleto: DataFrame) -> DataFrame:
    """Rows of `df` whose holder has no settled card payment and no settled slip."""
    return (df.join(settled_card_payments(pagamento), HOLDER, "left_anti")
            .join(settled_slips(pagamento_boleto), HOLDER, "left_anti"))


def without_collections(df: DataFrame, cobranca: DataFrame) -> DataFrame:
    """Rows of `df` whose holder never had a collection case of any status."""
    return df.join(cobranca.select(HOLDER), HOLDER, "left_anti")
