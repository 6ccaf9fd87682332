"""Why the chosen model declines an applicant: the details that raised the risk, and by how much."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditflow.operators import stats as S
from creditflow.plans import modelling as MD
from creditflow.plans import preparation as P
from creditflow.session import work_dir
from creditflow.sources.sinks import write_table
from creditflow.sources.tables import read_table

KEY, LABEL = MD.KEY, MD.LABEL
# The column of the analysis extract behind each prepared column that has another name.
MADE_FROM = {"faixa_renda_bruta": "prop_valor_renda_bruta", "cep3": "prop_cep_residencial",
             **{f"enc_{c}": c for c in P.ORDINAL_SCALES}}


def typical_values(prepared: DataFrame) -> dict[str, float | str]:
    """Median of each numeric and most frequent value of each text input; nulls don't count."""
    medians = S.exact_percentiles(S.numeric_long(prepared, P.NUMERIC_INPUTS), {"tipico": 0.5}).select("coluna", "tipico")
    modes = S.top_value(S.value_counts(prepared, P.CATEGORICAL_INPUTS)).select("coluna", "topo")
    return dict([tuple(r) for r in medians.collect()] + [tuple(r) for r in modes.collect()])


def with_one_typical(prepared: DataFrame, typical: dict[str, float | str]) -> DataFrame:
    """Each row once for every applicant's detail `coluna` that is not typical, with that detail made typical.

    A detail may feed several prepared columns, which then change together."""
    value = {c: F.lit(typical.get(c)).cast("double" if c in P.NUMERIC_INPUTS else "string")
             for c in P.NUMERIC_INPUTS + P.CATEGORICAL_INPUTS}
    unusual: dict[str, Column] = {}
    for c, usual in value.items():
        source = MADE_FROM.get(c, c)
        unusual[source] = unusual.get(source, F.lit(False)) | ~F.col(c).eqNullSafe(usual)
    changes = F.array_compact(F.array(*(F.when(differs, F.lit(source)) for source, differs in unusual.items())))
    rows = prepared.withColumn("coluna", F.explode(changes))
    return rows.withColumns({c: F.when(F.col("coluna") == MADE_FROM.get(c, c), usual).otherwise(F.col(c)) for c, usual in value.items()})


def decline_reasons_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Details of each declined applicant that raised the probability of default above that of a typical payer's detail."""
    out = out or work_dir(spark, "decline_reasons")
    declined = MD.score_base_job(spark, root, out).where("previsao = 1").select(KEY, "prob")
    fills, scored = MD.saved_network(spark, f"{out}/model")
    base, split = MD.modelling_rows(spark, root)
    payers = base.join(split.where((F.col("conjunto") == "treino") & (F.col(LABEL) == 0)).select(KEY), KEY, "left_semi")
    typical = typical_values(P.apply_preparation(payers, fills, filter_rows=False))
    prepared = P.apply_preparation(read_table(spark, root, "base_analitica"), fills, filter_rows=False).join(declined, KEY)
    changed = (scored(with_one_typical(prepared, typical), "coluna", "prob")
               .select(KEY, "coluna", "prob", vector_to_array("probability")[1].alias("prob_tipica")).where("prob_tipica < prob"))
    # A line has at most as many rows as there are inputs.
    order = Window.partitionBy(KEY).orderBy((F.col("prob") - F.col("prob_tipica")).desc(), "coluna")
    reasons = changed.withColumn("ordem", F.row_number().over(order)).select(KEY, "coluna", "ordem", "prob", "prob_tipica")
    return write_table(reasons, f"{out}/reasons")
