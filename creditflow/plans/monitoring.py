"""Is the default model still good, and where should it decline? Score bands
for choosing a cut-off, drift of the model's inputs, and a validation on
registrations that came after those it learned from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditflow.operators import metrics as M
from creditflow.operators import sampling as SM
from creditflow.operators.ordering import in_order
from creditflow.operators.stats import column_names, numeric_columns, string_columns, unpivot
from creditflow.plans import modelling as MD
from creditflow.plans import preparation as P
from creditflow.session import work_dir
from creditflow.sources.sinks import write_table
from creditflow.sources.tables import read_table

KEY, LABEL = MD.KEY, MD.LABEL
BANDS = 10
# Registrations before this day are the known past; later ones are judged.
CUT = dt.date(2018, 1, 1)
# Share that stands for none at all, so that its logarithm exists.
NO_SHARE = 0.0001


def cutoff_table(scored: DataFrame, bands: int = BANDS) -> DataFrame:
    """Bands of equal size by falling `prob`, with default rate, share of all defaulters caught so far and KS distance.

    Each row's exact position decides its band. Only the sums of the bands
    are accumulated in one task.
    """
    placed = in_order(scored.select(KEY, LABEL, "prob", (-F.col("prob")).alias("risco"), F.lit(0).alias("todos")),
                      "todos", ["risco", KEY], "scores_in_order")
    band = F.expr(f"cast(({bands} * (place + 1) + members - 1) div members as int)").alias("faixa")
    sums = placed.groupBy(band).agg(
        F.count("*").alias("n_linhas"), F.count_if(F.col(LABEL) == 1).alias("n_inadimplente"),
        F.min("prob").alias("prob_min"), F.max("prob").alias("prob_max"))
    everything, so_far = Window.partitionBy(), Window.orderBy("faixa")
    payers = F.col("n_linhas") - F.col("n_inadimplente")

    def caught(count) -> F.Column:
        total = F.sum(count).over(everything)
        return F.when(total > 0, F.sum(count).over(so_far) / total)

    return sums.select(
        "faixa", "n_linhas", "n_inadimplente", "prob_min", "prob_max", (F.col("n_inadimplente") / F.col("n_linhas")).alias("taxa"),
        caught(F.col("n_inadimplente")).alias("captura"), (caught(F.col("n_inadimplente")) - caught(payers)).alias("ks"))


def credit_cutoff_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Ten risk bands of all applicants scored by the chosen model."""
    labels = read_table(spark, root, "base_analitica", [KEY, LABEL])
    return cutoff_table(MD.score_base_job(spark, root).select(KEY, "prob").join(labels, KEY))


def input_drift(rows: DataFrame, bands: int = BANDS) -> DataFrame:
    """Population stability index of every column of `rows` but `recente`, which tells the two periods apart.

    The groups of a number are cut where the older period's values have their
    tenths; those limits are then applied to both periods. All columns are
    counted in shared scans.
    """
    numbers = numeric_columns(rows)
    texts = string_columns(rows)
    values = unpivot(rows, numbers, lambda c: F.when(~F.isnan(c), F.col(c)), keep=("recente",))
    older = in_order(values.where(~F.col("recente") & F.col("valor").isNotNull()).drop("recente"), "coluna", ["valor"], "older_values")
    # The k-th limit stands at position k * members / bands, rounded up.
    position = F.col("place") + 1
    k = F.floor(position * bands / F.col("members"))
    is_limit = (k >= 1) & (k < bands) & (F.expr(f"(floor((place + 1) * {bands} / members) * members + {bands - 1}) div {bands}") == position)
    limits = older.where(is_limit).groupBy("coluna").agg(F.collect_set("valor").alias("limites"))
    group = F.size(F.filter(F.coalesce("limites", F.array().cast("array<double>")), lambda limit: limit < F.col("valor")))
    grouped = (values.join(F.broadcast(limits), "coluna", "left")
               .select("coluna", "recente", F.when(F.col("valor").isNotNull(), group.cast("string")).alias("grupo")))
    levels = unpivot(rows, texts, lambda c: F.col(c), keep=("recente",)).select("coluna", "recente", F.col("valor").alias("grupo"))
    counts = grouped.union(levels).groupBy("coluna", "grupo").agg(
        F.count_if(~F.col("recente")).alias("antes"), F.count_if("recente").alias("depois"))
    n_before, n_after = rows.agg(F.count_if(~F.col("recente")), F.count_if("recente")).first()

    def share(count: str, total: int) -> F.Column:
        return F.when(F.col(count) > 0, F.col(count) / total).otherwise(NO_SHARE) if total else F.lit(None).cast("double")

    b, r = share("antes", n_before), share("depois", n_after)
    index = counts.groupBy("coluna").agg(
        F.count("*").alias("n_grupos"), F.sum((r - b) * F.ln(r / b)).alias("psi"))
    return (column_names(rows, numbers + texts).join(index, "coluna", "left")
            .select("coluna", F.coalesce("n_grupos", F.lit(0)).alias("n_grupos"), "psi"))


def input_drift_report_job(spark: SparkSession, root: str, cut: dt.date = CUT) -> DataFrame:
    """How far each model input has moved between older and recent registrations."""
    prepared, _ = P.prepare(spark, root)
    recent = read_table(spark, root, "base_analitica", [KEY, "datacadastro"]).select(KEY, (F.col("datacadastro") >= F.lit(cut)).alias("recente"))
    return input_drift(prepared.drop(LABEL).join(recent, KEY).drop(KEY))


def monthly_quality(scored: DataFrame) -> DataFrame:
    """Rows, defaulters, default rate and AUC of each `mes`, and of all months together (null `mes`)."""
    rows = scored.select(F.explode(F.array(F.struct("mes"), F.struct(F.lit(None).cast("date").alias("mes")))).alias("de"),
                         F.col(LABEL).alias("real"), F.col("prob").alias("score")).select("de.mes", "real", "score")
    # A null month is a group of its own, which a join on equal months would lose.
    rows = rows.withColumn("grupo", F.coalesce(F.col("mes").cast("string"), F.lit("todos")))
    counts = rows.groupBy("grupo", "mes").agg(F.count("*").alias("n"), F.count_if(F.col("real") == 1).alias("n_inadimplente"))
    return (counts.join(M.roc_auc(rows, by=("grupo",)), "grupo", "left")
            .select("mes", "n", "n_inadimplente", (F.col("n_inadimplente") / F.col("n")).alias("taxa"), "auc"))


def out_of_time_validation_job(spark: SparkSession, root: str, cut: dt.date = CUT, out: str | None = None) -> DataFrame:
    """Train the chosen network on registrations before `cut` and judge it on every later one, month by month.

    Fills, levels, segments, scaling, feature selection and network are fitted
    on the older rows only. They are saved and loaded again for the scoring,
    so that nothing of the later rows can reach them.
    """
    out = out or work_dir(spark, "out_of_time_validation")
    base = read_table(spark, root, "base_analitica")
    kept, _ = P.kept_rows(base)
    base = write_table(base.join(kept.select(KEY), KEY, "left_semi"), f"{out}/rows")
    older = base.where(F.col("datacadastro") < F.lit(cut))
    training = SM.downsample_majority(older.select(KEY, LABEL), LABEL, KEY, MD.SEED).withColumn("conjunto", F.lit("treino"))
    spec = MD.ModelSpec()
    trained = MD.train_forest_and_select(spark, root, spec, rows=(older, training))
    MD.save_models(spark, f"{out}/model", trained, {"mlp": MD.fit_model("mlp", trained, spec)})
    later = base.where(F.col("datacadastro") >= F.lit(cut))
    months = later.select(KEY, F.trunc("datacadastro", "month").alias("mes"))
    scored = MD.saved_network_scores(spark, f"{out}/model", later).join(months, KEY)
    return monthly_quality(write_table(scored, f"{out}/scores"))
