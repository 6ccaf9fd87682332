"""Declared schemas of the operational, intake and analysis tables, and readers.

Tables are read with their declared schema, never inferred, so a drifted
file fails loudly instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Column lists of every table the jobs read, in file order.
SCHEMA_DDL = {
    "pessoa_fisica": (
        "idpessoafisica bigint, cpf string, nome string, sexo string, tempoempregado int, "
        "tempomoradiaanos int, estadonatal string, cidadenatal string, dataadmissaoprofissao date, "
        "idescolaridade bigint, idestadocivil bigint, idprofissao bigint, idmoradia bigint, "
        "idocupacao bigint"),
    "titular": (
        "idclientetitularpessoafisica bigint, idlojacadastro bigint, num_dependentes int, "
        "num_filhos int, possuiveiculo string, datacadastro date"),
    "limite_credito": (
        "idclientetitularpessoafisica bigint, limiteaplicado decimal(18,2), dataatualizacao timestamp"),
    "cobranca": (
        "idclientecobranca bigint, idclientetitularpessoafisica bigint, status string, "
        "datainicioatraso date"),
    "lancamento_cobranca": (
        "idlancamentocobrancacredit bigint, idclientecobranca bigint, valor decimal(18,2), "
        "datalancamento date"),
    "pagamento": (
        "idpagamento bigint, idclientetitularpessoafisica bigint, status string, "
        "meiotransacao string, datapagamento timestamp, valor decimal(18,2)"),
    "pagamento_boleto": (
        "idpagamentoboleto bigint, idclientetitularpessoafisica bigint, status string, "
        "datavencimento date, valor decimal(18,2)"),
    "dominio": "tabela string, id bigint, descricao string",
    "de_para_filial": "codigoloja string, filial string",
    "propostas_cabecalho": (
        "id_resposta bigint, periodo_inicio string, periodo_fim string, recebido_em timestamp, "
        "corpo string"),
    "propostas_variaveis": "id_resposta bigint, recebido_em timestamp, corpo string",
    "base_analitica": (
        "id_linha bigint, cpf string, nome string, sexo string, tempoempregado int, "
        "tempomoradiaanos int, estadonatal string, cidadenatal string, escolaridade string, "
        "estadocivil string, profissao string, moradia string, ocupacao string, "
        "dataadmissaoprofissao date, num_dependentes int, num_filhos int, possuiveiculo string, "
        "vlr_entrada decimal(18,2), datacadastro date, datainicioatraso date, limite decimal(18,2), "
        "dias_atraso int, flg_naopagou int, nome_igual_receita int, nome_igual_boavista int, "
        "prop_cpf_titular string, prop_cep_residencial string, prop_valor_renda_bruta string, "
        "prop_data_nascimento_titular string, prop_ns_score int, prop_ns_lim_cp string, "
        "prop_ns_lim_lp string, score_bv double, case_score_x_loja string, "
        "gtwr_0182_qtde_scpc_cred_cartao_credito int, gtwr_0182_qtde_scpc_cred_direto int, "
        "gtwr_0182_qtde_scpc_cred_pessoal int, gtwr_0182_qtde_scpc_outros int, "
        "gtwr_0182_qtde_scpc_tot_psgs int, flx_acsp_verificacao_end string, flx_anatel string, "
        "flx_boavistanet string, flx_irpf string, flx_principal string, "
        "flx_receita_federal_pf string, flx_restricao_interna string, "
        "gtwr_0001_situacao_cadastral string, gtwr_0021_situacao_declaracao string, "
        "gtwr_0021_tem_debs string, gtwr_0021_tem_restituicao string, "
        "gtwr_0182_existe_ndac_docs_solics string, rgr_acsp_cadastro_localiz string, "
        "rgr_acsp_cep_confere string, rgr_acsp_cpf_tem_restricao string, "
        "rgr_acsp_dt_nasc_confere string, rgr_acsp_nome_mae_existe string, "
        "rgr_anatel_prof_nulo string, rgr_irpf_nao_declarado string, "
        "rgr_irpf_renda_maior_que_piso string, rgr_nat_ocup_sem_tel_prof string, "
        "rgr_rfpf_nome_confere string, rgr_ri_ddd_cli_igual_uf_res string, "
        "rgr_thsystem_cep_confere string, rgr_acsp_doc_roubado string, "
        "rgr_acsp_dt_nasc_existe string, rgr_carencia string, rgr_irpf_sist_responde string, "
        "rgr_nome_mae_confere string, rgr_rfpf_cpf_cancelado string, "
        "rgr_rfpf_cpf_encontrado string, rgr_rfpf_cpf_pendente string, "
        "rgr_rfpf_cpf_suspenso string, rgr_thsystem_end_confere string, log_dh_inicio string, "
        "log_nm_politica string, gtwr_0021_status string, gtwr_0182_qtde_ocrs_deb_tits_prots int, "
        "gtwr_0182_qtde_out_atv_ecs int, gtwr_0182_qtde_registrado int, "
        "gtwr_0182_qtde_scpc_cred_chq int, gtwr_0182_qtde_scpc_cred_veiculos int, "
        "gtwr_0304_chq_fnd_bacen_qtde_ int, gtwr_0304_pends_fins_qtde_ int, "
        "gtwr_0304_pends_fins_vl_tot_ double"),
}

# Lookup tables whose size does not grow with the business; they may be
# broadcast once their row count has been checked against this bound.
LOOKUP_MAX_ROWS = 100_000
# Longest list of keys that is sent to the file scan as a filter.
KEY_LIST_MAX = 1_000


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMA_DDL[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None,
               keys: DataFrame | None = None) -> DataFrame:
    """Parquet table `name` under `root`, read with its declared schema.

    `columns` lists the columns to read. `keys` is a table with one column:
    only rows whose value in the column of that name is listed are returned.
    """
    df = spark.read.schema(schema_of(name)).parquet(table_path(root, name))
    if keys is not None:
        df = with_listed_keys(df, keys)
    return df.select(*columns) if columns else df


def with_listed_keys(df: DataFrame, keys: DataFrame, max_keys: int = KEY_LIST_MAX) -> DataFrame:
    """Rows of `df` whose key is listed; null keys never are.

    A short list becomes a filter that the file scan itself applies. A list of
    more than `max_keys` is joined, after the scan has left out what lies
    outside its range.
    """
    key = keys.columns[0]
    keys = keys.where(F.col(key).isNotNull()).distinct()
    short = [row[0] for row in keys.limit(max_keys + 1).collect()]
    if len(short) <= max_keys:
        return df.where(F.col(key).isin(short))
    least, most = keys.agg(F.min(key), F.max(key)).first()
    return df.where(F.col(key).between(least, most)).join(keys, key, "left_semi")


def read_state(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Parquet rows under `path`; none if it does not exist yet. Any other
    failure is raised, so that it never looks like an empty history."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)


def bounded_broadcast(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a lookup side, only after checking its row count.

    Beyond the bound the hint is withheld and the planner falls back to a
    shuffle join, so a lookup that grows never exhausts executor memory.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
