"""Cohort jobs: who defaulted on the first payment and who is in good standing.

`fpd_cohort` (label 1) selects recent holders with an open collection case
more than 90 days overdue who never settled a card payment or a slip;
`good_standing_cohort` (label 0) selects recent holders never placed in
collections. Both share the decoded customer master. `labelled_base` joins
one row per cohort holder to the first intake proposal made with the same
tax id, the seed of the analysis extract.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditflow.operators.collections import (
    HOLDER, PROFILE_COLUMNS, customer_master, distinct_limits, entry_totals,
    holder_case_amounts, never_paid, open_cases, registered_holders, without_collections)
from creditflow.functions.text import normalise_tax_id
from creditflow.session import work_dir
from creditflow.sources.sinks import write_table
from creditflow.sources.tables import bounded_broadcast, read_table

AS_OF = dt.date(2018, 11, 24)
FPD_SINCE = dt.date(2017, 1, 1)
REPORT_SINCE = dt.date(2018, 1, 1)
MIN_DAYS_OVERDUE = 90
# Card payment channels as recorded in the payment table.
PAYMENT_CHANNELS = ["D", "C", "P", "T"]

COHORT_COLUMNS = [HOLDER] + PROFILE_COLUMNS + [
    "vlr_entrada", "datacadastro", "datainicioatraso", "limite", "dias_atraso"]

OPERATIONAL = ["pessoa_fisica", "titular", "limite_credito", "cobranca", "lancamento_cobranca",
               "pagamento", "pagamento_boleto", "dominio"]


def load_tables(spark: SparkSession, root: str, names=OPERATIONAL) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


# ---------------------------------------------------------------- builders

def build_customer_master(t: dict[str, DataFrame]) -> DataFrame:
    df = customer_master(t["pessoa_fisica"], t["titular"], t["limite_credito"], t["dominio"])
    return df.select(HOLDER, *PROFILE_COLUMNS, "datacadastro", "idlojacadastro", "loja", "limite")


def build_fpd_cohort(t: dict[str, DataFrame], as_of: dt.date = AS_OF, since: dt.date = FPD_SINCE,
                     min_days: int = MIN_DAYS_OVERDUE, extra=()) -> DataFrame:
    cases = open_cases(t["cobranca"], t["lancamento_cobranca"], as_of, min_days)
    amounts = holder_case_amounts(cases)
    master = customer_master(t["pessoa_fisica"], t["titular"], t["limite_credito"], t["dominio"],
                             since)
    df = never_paid(master.join(amounts, HOLDER, "inner"), t["pagamento"], t["pagamento_boleto"])
    df = df.withColumn("dias_atraso", F.datediff(F.lit(as_of), "datainicioatraso"))
    return df.select(*COHORT_COLUMNS, *extra)


def build_good_standing_cohort(t: dict[str, DataFrame], since: dt.date = FPD_SINCE,
                               extra=()) -> DataFrame:
    master = customer_master(t["pessoa_fisica"], t["titular"], t["limite_credito"], t["dominio"],
                             since)
    df = without_collections(master, t["cobranca"])
    df = (df.withColumn("vlr_entrada", F.lit(None).cast("decimal(18,2)"))
          .withColumn("datainicioatraso", F.lit(None).cast("date"))
          .withColumn("dias_atraso", F.lit(None).cast("int")))
    return df.select(*COHORT_COLUMNS, *extra)


def build_never_paid_report(t: dict[str, DataFrame], as_of: dt.date = AS_OF,
                            since: dt.date = REPORT_SINCE) -> DataFrame:
    cases = open_cases(t["cobranca"], t["lancamento_cobranca"])
    amounts = holder_case_amounts(cases)
    holders = registered_holders(t["pessoa_fisica"], t["titular"], t["dominio"], since,
                                 decode_person=False)
    df = holders.join(distinct_limits(t["limite_credito"]), HOLDER, "inner")
    df = never_paid(df.join(amounts, HOLDER, "inner"), t["pagamento"], t["pagamento_boleto"])
    return df.select(HOLDER, "idlojacadastro", F.col("loja").alias("nomefantasia"), "cpf", "nome",
                     "vlr_entrada", "datacadastro", "datainicioatraso", "limite",
                     F.datediff(F.lit(as_of), "datainicioatraso").alias("dias_atraso"))


def build_never_paid_holders(t: dict[str, DataFrame]) -> DataFrame:
    holders = t["titular"].select(HOLDER)
    card = t["pagamento"].groupBy(HOLDER).agg(F.count(F.lit(1)).alias("n_pagamentos"))
    slips = t["pagamento_boleto"].groupBy(HOLDER).agg(F.count(F.lit(1)).alias("n_boletos"))
    df = never_paid(holders, t["pagamento"], t["pagamento_boleto"])
    df = df.join(card, HOLDER, "left").join(slips, HOLDER, "left")
    return df.select(HOLDER, F.coalesce("n_pagamentos", F.lit(0)).alias("n_pagamentos"),
                     F.coalesce("n_boletos", F.lit(0)).alias("n_boletos"))


def build_holders_without_collections(t: dict[str, DataFrame]) -> DataFrame:
    holders = t["titular"].select(HOLDER, "datacadastro", "idlojacadastro")
    return without_collections(holders, t["cobranca"])


def build_case_entry_totals(t: dict[str, DataFrame]) -> DataFrame:
    totals = entry_totals(t["lancamento_cobranca"])
    known = t["cobranca"].select("idclientecobranca", F.lit(True).alias("tem_caso"))
    return (totals.join(known, "idclientecobranca", "left")
            .select("idclientecobranca", "n_lancamentos", "valor_total", "n_estornos",
                    "primeiro_lancamento", "ultimo_lancamento",
                    F.coalesce("tem_caso", F.lit(False)).alias("tem_caso")))


def build_limit_duplicates_audit(t: dict[str, DataFrame]) -> DataFrame:
    lim = t["limite_credito"]
    # First collapse exact copies (same value in every column), then roll up per
    # holder; both steps aggregate partially on the map side.
    copies = (lim.groupBy(HOLDER, "limiteaplicado", "dataatualizacao")
              .agg(F.count(F.lit(1)).alias("n")))
    return (copies.groupBy(HOLDER)
            .agg(F.sum("n").alias("n_linhas"),
                 F.count_distinct("limiteaplicado").alias("n_limites"),
                 F.max(F.col("limiteaplicado").isNull()).alias("tem_nulo"),
                 F.max(F.col("n") >= 2).alias("repetido"))
            .where(F.col("n_linhas") >= 2))


def build_cohort_size_by_month(t: dict[str, DataFrame]) -> DataFrame:
    """Defaulter and good-standing holders per registration month and store,
    with the share of defaulters, to follow the default rate of each intake
    month. A holder counts once per (month, store) however many limit rows
    it has; the rows are made distinct on the holder key first, so the
    grouped counts never hold a store's holders in one task."""
    extra = ["idlojacadastro", "loja"]
    keys = [HOLDER, F.trunc("datacadastro", "month").alias("mes_cadastro"), *extra]
    rows = (build_fpd_cohort(t, extra=extra).select(*keys, F.lit(1).alias("inadimplente"))
            .unionByName(build_good_standing_cohort(t, extra=extra)
                         .select(*keys, F.lit(0).alias("inadimplente")))
            .distinct())
    counts = rows.groupBy("mes_cadastro", *extra).agg(
        F.sum("inadimplente").cast("bigint").alias("n_inadimplentes"),
        F.sum(1 - F.col("inadimplente")).cast("bigint").alias("n_em_dia"))
    total = F.col("n_inadimplentes") + F.col("n_em_dia")
    return counts.select("mes_cadastro", *extra, "n_inadimplentes", "n_em_dia",
                         (F.col("n_inadimplentes") / total).alias("taxa_inadimplencia"))


def build_holder_payment_profile(t: dict[str, DataFrame]) -> DataFrame:
    """Per card holder: counts and sums of card payments and payment slips by
    status, settled card payments by channel, the latest settled dates, and
    whether the holder never paid under the cohort rule (no settled card
    payment on a known channel other than C, no settled slip).

    Both payment tables are aggregated per holder before they meet the
    holders, so the joins are one row per holder on each side and share the
    holder partitioning. Holders without payments get zero counts."""
    pg, pb = t["pagamento"], t["pagamento_boleto"]
    status, channel = F.col("status"), F.col("meiotransacao")
    settled = status == "N"

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    cards = pg.groupBy(HOLDER).agg(
        F.count(F.lit(1)).alias("pagamentos"),
        n(settled).alias("pagamentos_liquidados"),
        n(status == "E").alias("pagamentos_estornados"),
        n(status == "C").alias("pagamentos_cancelados"),
        *[n(settled & (channel == c)).alias(f"liquidados_canal_{c.lower()}") for c in PAYMENT_CHANNELS],
        n(settled & channel.isNotNull() & (channel != "C")).alias("pagamentos_validos"),
        F.sum(F.when(settled, F.col("valor"))).alias("valor_pago"),
        F.max(F.when(settled, F.col("datapagamento"))).alias("ultimo_pagamento"))
    slips = pb.groupBy(HOLDER).agg(
        F.count(F.lit(1)).alias("boletos"),
        n(settled).alias("boletos_liquidados"),
        n(status == "P").alias("boletos_pendentes"),
        n(status == "E").alias("boletos_estornados"),
        F.sum(F.when(settled, F.col("valor"))).alias("valor_boletos_pago"),
        F.max(F.when(settled, F.col("datavencimento"))).alias("ultimo_boleto_liquidado"))
    holders = t["titular"].select(HOLDER).where(F.col(HOLDER).isNotNull()).distinct()
    out = holders.join(cards, HOLDER, "left").join(slips, HOLDER, "left")
    counts = ["pagamentos", "pagamentos_liquidados", "pagamentos_estornados", "pagamentos_cancelados",
              *[f"liquidados_canal_{c.lower()}" for c in PAYMENT_CHANNELS], "pagamentos_validos",
              "boletos", "boletos_liquidados", "boletos_pendentes", "boletos_estornados"]
    out = out.select(HOLDER, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                     "valor_pago", "valor_boletos_pago", "ultimo_pagamento", "ultimo_boleto_liquidado")
    return out.withColumn("nunca_pagou",
                          (F.col("pagamentos_validos") == 0) & (F.col("boletos_liquidados") == 0))


def overdue_band(days: F.Column) -> F.Column:
    """Aging band of a case from its days overdue; a case without an overdue
    date gets its own band."""
    return (F.when(days.isNull(), "sem_data").when(days <= 30, "ate_30").when(days <= 60, "31_60")
            .when(days <= 90, "61_90").otherwise("mais_90"))


def build_collection_aging_report(t: dict[str, DataFrame], as_of: dt.date = AS_OF) -> DataFrame:
    """Open collection cases (status other than I, at least one entry) per
    registration store and aging band at `as_of`: case count, distinct
    holders and summed entry amounts. The last band is the one the defaulter
    cohort draws from.

    Entries are summed per case before the join, and a case whose holder is
    unknown stays in the report under a null store, so the bands add up to
    every open case."""
    cases = open_cases(t["cobranca"], t["lancamento_cobranca"])
    band = overdue_band(F.datediff(F.lit(as_of), "datainicioatraso"))
    stores = t["titular"].select(HOLDER, "idlojacadastro").distinct()
    names = bounded_broadcast(t["dominio"].where(F.col("tabela") == "LOJA")
                              .select(F.col("id").alias("idlojacadastro"),
                                      F.col("descricao").alias("loja")).distinct())
    rows = (cases.select(HOLDER, "valor_total", band.alias("faixa"))
            .join(stores, HOLDER, "left").join(names, "idlojacadastro", "left"))
    return rows.groupBy("idlojacadastro", "loja", "faixa").agg(
        F.count(F.lit(1)).alias("n_casos"), F.count_distinct(HOLDER).alias("n_titulares"),
        F.sum("valor_total").alias("valor_total"))


def build_portfolio_vintage_curve(t: dict[str, DataFrame], as_of: dt.date = AS_OF) -> DataFrame:
    """Share of each registration month's holders who had fallen overdue after
    so many months, to compare how fast the months go bad. A holder counts from
    the first overdue date on or after registration, whatever became of the case."""
    def month(c) -> F.Column:
        return F.year(c) * 12 + F.month(c)

    holders = (t["titular"].where(F.col("datacadastro") <= F.lit(as_of))
               .select(HOLDER, "datacadastro", F.trunc("datacadastro", "month").alias("safra")))
    late = (t["cobranca"].where(F.col("datainicioatraso") <= F.lit(as_of)).select(HOLDER, "datainicioatraso")
            .join(holders, HOLDER).where(F.col("datainicioatraso") >= F.col("datacadastro"))
            .groupBy(HOLDER, "safra").agg(F.min("datainicioatraso").alias("atraso"))
            .groupBy("safra", (month("atraso") - month("safra")).alias("meses")).agg(F.count(F.lit(1)).alias("novos")))
    curve = (holders.groupBy("safra").agg(F.count(F.lit(1)).alias("n_titulares"))
             .withColumn("meses", F.explode(F.sequence(F.lit(0), month(F.lit(as_of)) - month("safra")))))
    so_far = F.sum("novos").over(Window.partitionBy("safra").orderBy("meses"))
    return (curve.join(late, ["safra", "meses"], "left").withColumn("n_em_atraso", F.coalesce(so_far, F.lit(0)))
            .select("safra", "meses", "n_titulares", "n_em_atraso",
                    (F.col("n_em_atraso") / F.col("n_titulares")).alias("taxa")))


def one_row_per_holder(fpd: DataFrame, good: DataFrame, columns: tuple[str, ...] = ("cpf",)) -> DataFrame:
    """Defaulters keep their earliest overdue date then lowest limit; the
    others their lowest limit (nulls last in both)."""
    def pick(df: DataFrame, keys: list[str], label: int) -> DataFrame:
        order = F.struct(*[x for k in keys for x in (F.col(k).isNull(), F.col(k))])
        return (df.groupBy(HOLDER).agg(F.min_by(F.struct(*columns), order).alias("row"))
                .select(HOLDER, "row.*", F.lit(label).alias("flg_naopagou")))
    return pick(fpd, ["datainicioatraso", "limite"], 1).unionByName(pick(good, ["limite"], 0))


def build_labelled_base(t: dict[str, DataFrame], proposals: DataFrame, profile: tuple[str, ...] = ()) -> DataFrame:
    """Cohort holders with the first proposal made with their tax id.

    `proposals` are the enriched intake proposals (operation code, time,
    policy, result, tax id, store code). `profile` names further cohort
    columns to keep."""
    holders = one_row_per_holder(build_fpd_cohort(t), build_good_standing_cohort(t), ("cpf", *profile))
    holders = (holders.withColumn("cpf", normalise_tax_id("cpf")).where(F.col("cpf").isNotNull()))
    order = F.struct(F.col("instante").isNull(), F.col("instante"), F.col("codigooperacao"))
    first = (proposals.withColumn("cpf", normalise_tax_id("cpftitular"))
             .where(F.col("cpf").isNotNull())
             .groupBy("cpf")
             .agg(F.min_by(F.struct("codigooperacao", "instante", "nomepolitica", "resultado",
                                    "codigoloja"), order).alias("p")))
    return (holders.join(first, "cpf", "inner")
            .select(HOLDER, "cpf", "flg_naopagou", "p.codigooperacao", "p.instante",
                    "p.nomepolitica", "p.resultado", "p.codigoloja", *profile))


# ---------------------------------------------------------------- jobs

def portfolio_vintage_curve_job(spark: SparkSession, root: str) -> DataFrame:
    """Overdue share of each registration month by months since registration."""
    return build_portfolio_vintage_curve(load_tables(spark, root, ["titular", "cobranca"]))


def customer_master_job(spark: SparkSession, root: str) -> DataFrame:
    """Decoded customer master shared by the cohort jobs."""
    return build_customer_master(load_tables(spark, root))


def fpd_cohort_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Defaulter cohort, written as a table ordered by registration date."""
    df = build_fpd_cohort(load_tables(spark, root))
    return write_table(df, out or work_dir(spark, "fpd_cohort"),
                       order_by=["datacadastro", HOLDER, "datainicioatraso", "limite"])


def good_standing_cohort_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Good-standing cohort, written as a table ordered by registration date."""
    df = build_good_standing_cohort(load_tables(spark, root))
    return write_table(df, out or work_dir(spark, "good_standing_cohort"),
                       order_by=["datacadastro", HOLDER, "limite"])


def never_paid_report_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Earlier never-paid report with store name, written ordered by registration date."""
    df = build_never_paid_report(load_tables(spark, root))
    return write_table(df, out or work_dir(spark, "never_paid_report"),
                       order_by=["datacadastro", HOLDER, "datainicioatraso", "limite"])


def never_paid_holders_job(spark: SparkSession, root: str) -> DataFrame:
    return build_never_paid_holders(load_tables(spark, root, ["titular", "pagamento",
                                                              "pagamento_boleto"]))


def holders_without_collections_job(spark: SparkSession, root: str) -> DataFrame:
    return build_holders_without_collections(load_tables(spark, root, ["titular", "cobranca"]))


def case_entry_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return build_case_entry_totals(load_tables(spark, root, ["lancamento_cobranca", "cobranca"]))


def limit_duplicates_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return build_limit_duplicates_audit(load_tables(spark, root, ["limite_credito"]))


def cohort_size_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return build_cohort_size_by_month(load_tables(spark, root))


def holder_payment_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return build_holder_payment_profile(load_tables(spark, root, ["titular", "pagamento",
                                                                  "pagamento_boleto"]))


def collection_aging_report_job(spark: SparkSession, root: str) -> DataFrame:
    return build_collection_aging_report(load_tables(spark, root, ["cobranca", "lancamento_cobranca",
                                                                   "titular", "dominio"]))


def labelled_base_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Labelled cohort holders with their first intake proposal, written as a table."""
    from creditflow.plans.intake import build_enriched_proposals, load_intake_tables
    proposals = build_enriched_proposals(load_intake_tables(spark, root))
    df = build_labelled_base(load_tables(spark, root), proposals)
    return write_table(df, out or work_dir(spark, "labelled_base"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the same tables, used by the tests as an independent
# statement of what each job returns.

_MASTER_SQL = """
    titular t
    JOIN pessoa_fisica p ON p.idpessoafisica = t.idclientetitularpessoafisica
    JOIN (SELECT DISTINCT id, descricao FROM dominio WHERE tabela = 'LOJA') lj ON lj.id = t.idlojacadastro
    JOIN (SELECT DISTINCT id, descricao FROM dominio WHERE tabela = 'ESCOLARIDADE') e ON e.id = p.idescolaridade
    JOIN (SELECT DISTINCT id, descricao FROM dominio WHERE tabela = 'ESTADOCIVIL') ec ON ec.id = p.idestadocivil
    JOIN (SELECT DISTINCT id, descricao FROM dominio WHERE tabela = 'PROFISSAO') pr ON pr.id = p.idprofissao
    JOIN (SELECT DISTINCT id, descricao FROM dominio WHERE tabela = 'MORADIA') m ON m.id = p.idmoradia
    JOIN (SELECT DISTINCT id, descricao FROM dominio WHERE tabela = 'OCUPACAO') o ON o.id = p.idocupacao
    JOIN (SELECT DISTINCT idclientetitularpessoafisica, limiteaplicado FROM limite_credito) l
      ON l.idclientetitularpessoafisica = t.idclientetitularpessoafisica
"""

_PROFILE_SQL = """
    t.idclientetitularpessoafisica, p.cpf, p.nome, p.sexo, p.tempoempregado, p.tempomoradiaanos,
    p.estadonatal, p.cidadenatal, e.descricao AS escolaridade, ec.descricao AS estadocivil,
    replace(pr.descricao, ',', ' /') AS profissao, m.descricao AS moradia, o.descricao AS ocupacao,
    p.dataadmissaoprofissao, coalesce(t.num_dependentes, 0) AS num_dependentes,
    coalesce(t.num_filhos, 0) AS num_filhos, t.possuiveiculo
"""

CUSTOMER_MASTER_SQL = f"""
SELECT {_PROFILE_SQL}, t.datacadastro, t.idlojacadastro, lj.descricao AS loja, l.limiteaplicado AS limite
FROM {_MASTER_SQL}
"""

_SETTLED_SQL = """
    NOT EXISTS (SELECT 1 FROM pagamento pg WHERE pg.idclientetitularpessoafisica = t.idclientetitularpessoafisica
                AND pg.status = 'N' AND pg.meiotransacao <> 'C')
    AND NOT EXISTS (SELECT 1 FROM pagamento_boleto pb WHERE pb.idclientetitularpessoafisica = t.idclientetitularpessoafisica
                    AND pb.status = 'N')
"""

_CASE_TOTALS_SQL = """
    (SELECT idclientecobranca, sum(valor) AS valor_total
     FROM (SELECT DISTINCT ON (idlancamentocobrancacredit) * FROM lancamento_cobranca)
     GROUP BY idclientecobranca)
"""

FPD_COHORT_SQL = f"""
SELECT {_PROFILE_SQL}, CAST(sum(ct.valor_total) AS DECIMAL(18,2)) AS vlr_entrada, t.datacadastro,
       c.datainicioatraso, l.limiteaplicado AS limite,
       CAST(DATE '2018-11-24' - c.datainicioatraso AS INTEGER) AS dias_atraso
FROM {_MASTER_SQL}
    JOIN cobranca c ON c.idclientetitularpessoafisica = t.idclientetitularpessoafisica
    JOIN {_CASE_TOTALS_SQL} ct ON ct.idclientecobranca = c.idclientecobranca
WHERE c.status <> 'I' AND t.datacadastro >= DATE '2017-01-01'
  AND DATE '2018-11-24' - c.datainicioatraso > 90
  AND {_SETTLED_SQL}
GROUP BY ALL
"""

GOOD_STANDING_COHORT_SQL = f"""
SELECT {_PROFILE_SQL}, CAST(NULL AS DECIMAL(18,2)) AS vlr_entrada, t.datacadastro,
       CAST(NULL AS DATE) AS datainicioatraso, l.limiteaplicado AS limite, CAST(NULL AS INTEGER) AS dias_atraso
FROM {_MASTER_SQL}
WHERE t.datacadastro >= DATE '2017-01-01'
  AND NOT EXISTS (SELECT 1 FROM cobranca c WHERE c.idclientetitularpessoafisica = t.idclientetitularpessoafisica)
"""

NEVER_PAID_REPORT_SQL = f"""
SELECT t.idclientetitularpessoafisica, t.idlojacadastro, lj.descricao AS nomefantasia, p.cpf, p.nome,
       CAST(sum(ct.valor_total) AS DECIMAL(18,2)) AS vlr_entrada, t.datacadastro, c.datainicioatraso,
       l.limiteaplicado AS limite, CAST(DATE '2018-11-24' - c.datainicioatraso AS INTEGER) AS dias_atraso
FROM titular t
    JOIN pessoa_fisica p ON p.idpessoafisica = t.idclientetitularpessoafisica
    JOIN (SELECT DISTINCT id, descricao FROM dominio WHERE tabela = 'LOJA') lj ON lj.id = t.idlojacadastro
    JOIN (SELECT DISTINCT idclientetitularpessoafisica, limiteaplicado FROM limite_credito) l
      ON l.idclientetitularpessoafisica = t.idclientetitularpessoafisica
    JOIN cobranca c ON c.idclientetitularpessoafisica = t.idclientetitularpessoafisica
    JOIN {_CASE_TOTALS_SQL} ct ON ct.idclientecobranca = c.idclientecobranca
WHERE c.status <> 'I' AND t.datacadastro >= DATE '2018-01-01' AND {_SETTLED_SQL}
GROUP BY ALL
"""

NEVER_PAID_HOLDERS_SQL = f"""
SELECT t.idclientetitularpessoafisica,
       (SELECT count(*) FROM pagamento pg WHERE pg.idclientetitularpessoafisica = t.idclientetitularpessoafisica) AS n_pagamentos,
       (SELECT count(*) FROM pagamento_boleto pb WHERE pb.idclientetitularpessoafisica = t.idclientetitularpessoafisica) AS n_boletos
FROM titular t
WHERE {_SETTLED_SQL}
"""

HOLDERS_WITHOUT_COLLECTIONS_SQL = """
SELECT t.idclientetitularpessoafisica, t.datacadastro, t.idlojacadastro
FROM titular t
WHERE NOT EXISTS (SELECT 1 FROM cobranca c WHERE c.idclientetitularpessoafisica = t.idclientetitularpessoafisica)
"""

CASE_ENTRY_TOTALS_SQL = """
SELECT e.idclientecobranca, count(*) AS n_lancamentos, sum(e.valor) AS valor_total,
       count(*) FILTER (WHERE e.valor < 0) AS n_estornos,
       min(e.datalancamento) AS primeiro_lancamento, max(e.datalancamento) AS ultimo_lancamento,
       bool_or(c.idclientecobranca IS NOT NULL) AS tem_caso
FROM (SELECT DISTINCT ON (idlancamentocobrancacredit) * FROM lancamento_cobranca) e
LEFT JOIN cobranca c ON c.idclientecobranca = e.idclientecobranca
GROUP BY e.idclientecobranca
"""

LIMIT_DUPLICATES_AUDIT_SQL = """
SELECT idclientetitularpessoafisica, count(*) AS n_linhas, count(DISTINCT limiteaplicado) AS n_limites,
       bool_or(limiteaplicado IS NULL) AS tem_nulo,
       count(*) > count(DISTINCT (limiteaplicado, dataatualizacao)) AS repetido
FROM limite_credito
GROUP BY idclientetitularpessoafisica
HAVING count(*) >= 2
"""

COHORT_SIZE_BY_MONTH_SQL = f"""
WITH c AS (SELECT DISTINCT idclientetitularpessoafisica, date_trunc('month', datacadastro) AS mes_cadastro,
                  idlojacadastro, loja, inadimplente
           FROM (SELECT f.*, 1 AS inadimplente FROM ({FPD_COHORT_SQL.replace("t.datacadastro,", "t.datacadastro, t.idlojacadastro, lj.descricao AS loja,", 1)}) f
                 UNION ALL
                 SELECT g.*, 0 AS inadimplente FROM ({GOOD_STANDING_COHORT_SQL.replace("t.datacadastro,", "t.datacadastro, t.idlojacadastro, lj.descricao AS loja,", 1)}) g))
SELECT CAST(mes_cadastro AS DATE) AS mes_cadastro, idlojacadastro, loja,
       CAST(sum(inadimplente) AS BIGINT) AS n_inadimplentes, CAST(sum(1 - inadimplente) AS BIGINT) AS n_em_dia,
       sum(inadimplente) / count(*) AS taxa_inadimplencia
FROM c GROUP BY 1, 2, 3
"""

HOLDER_PAYMENT_PROFILE_SQL = """
WITH p AS (SELECT idclientetitularpessoafisica AS h, count(*) AS pagamentos,
                  count(*) FILTER (WHERE status = 'N') AS pagamentos_liquidados,
                  count(*) FILTER (WHERE status = 'E') AS pagamentos_estornados,
                  count(*) FILTER (WHERE status = 'C') AS pagamentos_cancelados,
                  count(*) FILTER (WHERE status = 'N' AND meiotransacao = 'D') AS liquidados_canal_d,
                  count(*) FILTER (WHERE status = 'N' AND meiotransacao = 'C') AS liquidados_canal_c,
                  count(*) FILTER (WHERE status = 'N' AND meiotransacao = 'P') AS liquidados_canal_p,
                  count(*) FILTER (WHERE status = 'N' AND meiotransacao = 'T') AS liquidados_canal_t,
                  count(*) FILTER (WHERE status = 'N' AND meiotransacao <> 'C') AS pagamentos_validos,
                  sum(valor) FILTER (WHERE status = 'N') AS valor_pago,
                  max(datapagamento) FILTER (WHERE status = 'N') AS ultimo_pagamento
           FROM pagamento GROUP BY 1),
     b AS (SELECT idclientetitularpessoafisica AS h, count(*) AS boletos,
                  count(*) FILTER (WHERE status = 'N') AS boletos_liquidados,
                  count(*) FILTER (WHERE status = 'P') AS boletos_pendentes,
                  count(*) FILTER (WHERE status = 'E') AS boletos_estornados,
                  sum(valor) FILTER (WHERE status = 'N') AS valor_boletos_pago,
                  max(datavencimento) FILTER (WHERE status = 'N') AS ultimo_boleto_liquidado
           FROM pagamento_boleto GROUP BY 1)
SELECT t.idclientetitularpessoafisica,
       coalesce(pagamentos, 0) AS pagamentos, coalesce(pagamentos_liquidados, 0) AS pagamentos_liquidados,
       coalesce(pagamentos_estornados, 0) AS pagamentos_estornados,
       coalesce(pagamentos_cancelados, 0) AS pagamentos_cancelados,
       coalesce(liquidados_canal_d, 0) AS liquidados_canal_d, coalesce(liquidados_canal_c, 0) AS liquidados_canal_c,
       coalesce(liquidados_canal_p, 0) AS liquidados_canal_p, coalesce(liquidados_canal_t, 0) AS liquidados_canal_t,
       coalesce(pagamentos_validos, 0) AS pagamentos_validos, coalesce(boletos, 0) AS boletos,
       coalesce(boletos_liquidados, 0) AS boletos_liquidados, coalesce(boletos_pendentes, 0) AS boletos_pendentes,
       coalesce(boletos_estornados, 0) AS boletos_estornados, valor_pago, valor_boletos_pago,
       ultimo_pagamento, ultimo_boleto_liquidado,
       coalesce(pagamentos_validos, 0) = 0 AND coalesce(boletos_liquidados, 0) = 0 AS nunca_pagou
FROM (SELECT DISTINCT idclientetitularpessoafisica FROM titular WHERE idclientetitularpessoafisica IS NOT NULL) t
LEFT JOIN p ON p.h = t.idclientetitularpessoafisica
LEFT JOIN b ON b.h = t.idclientetitularpessoafisica
"""

COLLECTION_AGING_REPORT_SQL = f"""
WITH c AS (SELECT c.idclientetitularpessoafisica, ct.valor_total,
                  DATE '2018-11-24' - c.datainicioatraso AS dias
           FROM cobranca c JOIN {_CASE_TOTALS_SQL} ct USING (idclientecobranca)
           WHERE c.status <> 'I'),
     s AS (SELECT DISTINCT idclientetitularpessoafisica, idlojacadastro FROM titular)
SELECT s.idlojacadastro, n.descricao AS loja,
       CASE WHEN dias IS NULL THEN 'sem_data' WHEN dias <= 30 THEN 'ate_30' WHEN dias <= 60 THEN '31_60'
            WHEN dias <= 90 THEN '61_90' ELSE 'mais_90' END AS faixa,
       count(*) AS n_casos, count(DISTINCT c.idclientetitularpessoafisica) AS n_titulares,
       sum(valor_total) AS valor_total
FROM c LEFT JOIN s ON s.idclientetitularpessoafisica = c.idclientetitularpessoafisica
LEFT JOIN (SELECT DISTINCT id, descricao FROM dominio WHERE tabela = 'LOJA') n ON n.id = s.idlojacadastro
GROUP BY 1, 2, 3
"""

PORTFOLIO_VINTAGE_CURVE_SQL = """
WITH h AS (SELECT idclientetitularpessoafisica AS id, datacadastro, CAST(date_trunc('month', datacadastro) AS DATE) AS safra
           FROM titular WHERE datacadastro <= DATE '2018-11-24'),
late AS (SELECT h.id, h.safra, min(c.datainicioatraso) AS atraso
         FROM h JOIN cobranca c ON c.idclientetitularpessoafisica = h.id
         WHERE c.datainicioatraso BETWEEN h.datacadastro AND DATE '2018-11-24' GROUP BY 1, 2),
s AS (SELECT safra, count(*) AS n_titulares FROM h GROUP BY 1),
g AS (SELECT safra, n_titulares, unnest(range(0, datediff('month', safra, DATE '2018-11-24') + 1)) AS meses FROM s)
SELECT g.safra, CAST(g.meses AS INTEGER) AS meses, g.n_titulares, count(late.id) AS n_em_atraso,
       count(late.id) / g.n_titulares AS taxa
FROM g LEFT JOIN late ON late.safra = g.safra AND datediff('month', late.safra, late.atraso) <= g.meses
GROUP BY 1, 2, 3
"""
