"""Landed responses of the credit-decision service.

The service is polled hourly for the proposals of the previous clock hour
(the listing) and then, 20 proposals at a time, for each proposal's input
variables. Each response lands as one row holding its JSON body. These
readers parse the bodies with declared schemas where they lie, so only the few
needed fields are exchanged, drop repeated landings of the same response, and
split off failed responses for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

CORRUPT = "_corrupt_record"

LISTING_FIELDS = ["codigoOperacao", "codigoProposta", "instante", "instanteFim", "nomePolitica",
                  "resultado"]


def _s(name, dtype=StringType()):
    return StructField(name, dtype, True)


LISTING_SCHEMA = StructType([
    _s("errorMessage"), _s("quantidadeTotal"),
    _s("propostas", ArrayType(StructType([_s(f) for f in LISTING_FIELDS]))),
    _s(CORRUPT)])

VARIABLES_SCHEMA = StructType([
    _s("errorMessage"),
    _s("propostas", ArrayType(StructType([
        _s("codigoOperacao"),
        _s("proposta", StructType([_s("entradas", ArrayType(MapType(StringType(), StringType())))])),
    ]))),
    _s(CORRUPT)])

# Variable names carrying the applicant's tax id and the store code.
CPF_VARIABLE = "PROP_CPF_TITULAR"
STORE_VARIABLE = "PROP_COD_LOJA"


def parse_body(df: DataFrame, schema: StructType) -> DataFrame:
    """Adds `j`, the parsed body, and `ok`: parsed, no error, a proposal list.

    Each body is parsed once: a filter on `ok` cannot move below the explode,
    where it would parse the body again for each of its conditions."""
    j = F.from_json("corpo", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    df = df.select("*", F.explode(F.array(j)).alias("j"))
    readable = F.col("j").isNotNull() & F.col(f"j.{CORRUPT}").isNull()
    ok = readable & F.col("j.errorMessage").isNull() & F.col("j.propostas").isNotNull()
    return (df.withColumn("readable", readable)
            .withColumn("ok", F.coalesce(ok, F.lit(False))))


def failed_responses(df: DataFrame, origem: str) -> DataFrame:
    """Every landing of a failed response of one parsed table: unreadable, errors, no list."""
    return (df.where(~F.col("ok"))
            .select(F.lit(origem).alias("origem"), "id_resposta", "recebido_em",
                    F.when(F.col("readable"), F.col("j.errorMessage")).alias("errormessage")))


def rejects(df: DataFrame, origem: str) -> DataFrame:
    """Failed responses of one parsed table.

    Rows sharing an id are copies of one response; its earliest landing counts."""
    return (failed_responses(df, origem)
            .groupBy("id_resposta").agg(F.min("recebido_em").alias("recebido_em"),
                                        F.min_by("errormessage", "recebido_em").alias("errormessage"))
            .select(F.lit(origem).alias("origem"), "id_resposta", "recebido_em", "errormessage"))


def _first_by_landing(items: DataFrame, value: Column) -> DataFrame:
    """One row per operation code: the item from the earliest-landed
    response, then lowest response id, then first position in its list.
    The minimum is taken before rows are exchanged, so a repeated code never
    gathers in one task."""
    order = F.struct("recebido_em", "id_resposta", "pos")
    return (items.where(F.col("codigooperacao").isNotNull())
            .groupBy("codigooperacao")
            .agg(F.min_by(value, order).alias("v")))


def listing_items(parsed: DataFrame) -> DataFrame:
    """Flattened listing: one typed row per operation code."""
    from creditflow.functions.timefmt import parse_service_ts
    items = (parsed.where("ok")
             .select("id_resposta", "recebido_em", F.posexplode("j.propostas").alias("pos", "it"))
             .withColumn("codigooperacao", F.col("it.codigoOperacao")))
    value = F.struct(F.col("it.codigoProposta").alias("codigoproposta"),
                     F.col("it.instante").alias("instante"),
                     F.col("it.instanteFim").alias("instantefim"),
                     F.col("it.nomePolitica").alias("nomepolitica"),
                     F.col("it.resultado").alias("resultado"),
                     F.col("id_resposta"))
    first = _first_by_landing(items, value)
    return first.select("codigooperacao", "v.codigoproposta",
                        parse_service_ts("v.instante").alias("instante"),
                        parse_service_ts("v.instantefim").alias("instantefim"),
                        "v.nomepolitica", "v.resultado", "v.id_resposta")


def last_variable(entries: Column, name: str) -> Column:
    """Value of the last occurrence of `name` over a list of small maps,
    every map included; null when no map holds the name."""
    holding = F.filter(entries, lambda m: F.map_contains_key(m, F.lit(name)))
    return F.try_element_at(F.try_element_at(holding, F.lit(-1)), F.lit(name))


def named_variables(parsed: DataFrame, names: dict[str, str]) -> DataFrame:
    """Any number of variables per operation code, as text, in one pass.

    `names` maps each output column to the name of its variable."""
    items = (parsed.where("ok")
             .select("id_resposta", "recebido_em", F.posexplode("j.propostas").alias("pos", "it"))
             .withColumn("codigooperacao", F.col("it.codigoOperacao")))
    entries = F.col("it.proposta.entradas")
    value = F.struct(*(last_variable(entries, name).alias(column) for column, name in names.items()))
    return _first_by_landing(items, value).select("codigooperacao", *(f"v.{column}" for column in names))


def variable_items(parsed: DataFrame) -> DataFrame:
    """Applicant tax id and store code per operation code."""
    return named_variables(parsed, {"cpftitular": CPF_VARIABLE, "codigoloja": STORE_VARIABLE})
