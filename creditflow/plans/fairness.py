"""What the chosen model's scores mean and whom they hit: true default
probabilities from scores of unseen rows, the treatment of groups of people,
and whether one model's lead over another is more than chance."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.text import clean_category
from creditflow.operators import sampling as SM
from creditflow.operators.ordering import in_order
from creditflow.plans import modelling as MD
from creditflow.plans import preparation as P
from creditflow.session import work_dir
from creditflow.sources.sinks import write_table
from creditflow.sources.tables import read_table

KEY, LABEL = MD.KEY, MD.LABEL
FOLDS = 3
DECLINED_ABOVE = 0.5
# Half the width of a 95 % interval in standard errors.
INTERVAL = 1.96


# ---------------------------------------------------------------- calibration

def unseen_scores(spark: SparkSession, root: str, out: str, folds: int = FOLDS) -> DataFrame:
    """Probability `prob_bruta` of every kept row under a network that learned from the other folds only."""
    base = read_table(spark, root, "base_analitica")
    kept, _ = P.kept_rows(base)
    base = base.join(kept.select(KEY), KEY, "left_semi")
    dealt = SM.stratified_folds(base.select(KEY, LABEL), LABEL, KEY, folds, MD.SEED, "dobra")
    base = write_table(base.join(dealt.select(KEY, (F.col("dobra") + 1).alias("dobra")), KEY), f"{out}/rows")
    scored, spec = None, MD.ModelSpec()
    for fold in range(1, folds + 1):
        others = base.where(F.col("dobra") != fold).drop("dobra")
        training = SM.downsample_majority(others.select(KEY, LABEL), LABEL, KEY, MD.SEED).withColumn("conjunto", F.lit("treino"))
        trained = MD.train_forest_and_select(spark, root, spec, rows=(others, training))
        path = f"{out}/model_{fold}"
        MD.save_models(spark, path, trained, {"mlp": MD.fit_model("mlp", trained, spec)})
        part = (MD.saved_network_scores(spark, path, base.where(F.col("dobra") == fold).drop("dobra"))
                .select(KEY, LABEL, F.lit(fold).alias("dobra"), F.col("prob").alias("prob_bruta")))
        scored = part if scored is None else scored.union(part)
    return write_table(scored, f"{out}/scores")


def calibrated(scored: DataFrame, path: str) -> DataFrame:
    """Add `prob_calibrada`, the non-decreasing function of `prob_bruta` that fits the label best.

    Equal scores are summed up first. The fitted steps are saved at `path`, and
    the saved copy does the scoring, as it will for later rows.
    """
    points = scored.groupBy("prob_bruta").agg(F.avg(F.col(LABEL).cast("double")).alias("share"), F.count("*").cast("double").alias("rows"))
    IsotonicRegression(featuresCol="prob_bruta", labelCol="share", weightCol="rows", predictionCol="prob_calibrada").fit(points).save(path)
    return IsotonicRegressionModel.load(path).transform(scored)


def calibrated_default_scores_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw score and true default probability of every kept row; saves the calibration."""
    out = out or work_dir(spark, "calibrated_default_scores")
    return write_table(calibrated(unseen_scores(spark, root, out), f"{out}/calibration"), f"{out}/calibrated")


# ---------------------------------------------------------------- groups of people

def group_treatment(people: DataFrame) -> DataFrame:
    """Declined payers and accepted defaulters by sex, marital status, education and age.

    `people` has `prob_bruta`, the label and the columns of the analysis extract.
    """
    born = F.try_to_timestamp("prop_data_nascimento_titular", F.lit("dd/MM/yyyy")).cast("date")
    # Dates read as the number yyyymmdd: full years are the difference's ten thousands.
    days = [F.date_format(d, "yyyyMMdd").cast("int") for d in (F.col("datacadastro"), born)]
    years = F.when(born <= F.col("datacadastro"), F.floor((days[0] - days[1]) / 10000))
    groups = {c: clean_category(c) for c in ("sexo", "estadocivil", "escolaridade")}
    groups |= {"idade": (years - years % 10).cast("string"), "todos": F.lit(None).cast("string")}
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("coluna"), value.alias("grupo")) for name, value in groups.items())))
    rows = people.select(each.alias("de"), (F.col(LABEL) == 1).alias("mau"), (F.col("prob_bruta") > DECLINED_ABOVE).alias("recusado"))
    mau, recusado = F.col("mau"), F.col("recusado")
    return rows.groupBy("de.coluna", "de.grupo").agg(
        F.count("*").alias("n"), F.count_if(mau).alias("n_inadimplente"), F.count_if(recusado).alias("n_recusados"),
        F.try_divide(F.count_if(~mau & recusado), F.count_if(~mau)).alias("recusa_bons"),
        F.try_divide(F.count_if(mau & ~recusado), F.count_if(mau)).alias("aceite_maus"))


def score_group_fairness_job(spark: SparkSession, root: str) -> DataFrame:
    """How often the chosen model declines good payers, and accepts bad ones, in each group of people."""
    people = read_table(spark, root, "base_analitica",
                        [KEY, "sexo", "estadocivil", "escolaridade", "prop_data_nascimento_titular", "datacadastro"])
    return group_treatment(calibrated_default_scores_job(spark, root).join(people, KEY))


# ---------------------------------------------------------------- leads between models

def places_among_others(scored: DataFrame) -> DataFrame:
    """Add `lugar`: the share of rows of the other label that the model ranks on the right side of the row, ties half.

    The rows of the other label below a score are all rows below it without
    those of the own label, so two orderings give them, whatever their number.
    """
    counts = scored.groupBy("modelo").agg(F.count_if(F.col("real") == 1).alias("maus"), F.count_if(F.col("real") == 0).alias("bons"))
    own = F.concat_ws(":", "modelo", "real")

    def middle(group: F.Column, name: str) -> DataFrame:
        placed = in_order(scored.select("modelo", "real", "score", group.alias("grupo")), "grupo", ["score"], name)
        return placed.groupBy("grupo", "score").agg(F.avg("place").alias(name))

    rows = (scored.withColumn("grupo", own).join(middle(own, "own_place"), ["grupo", "score"]).drop("grupo").withColumnRenamed("modelo", "grupo")
            .join(middle(F.col("modelo"), "any_place"), ["grupo", "score"]).withColumnRenamed("grupo", "modelo").join(counts, "modelo"))
    below = F.col("any_place") - F.col("own_place")
    place = F.when(F.col("real") == 1, F.try_divide(below, F.col("bons"))).otherwise(1 - F.try_divide(below, F.col("maus")))
    return rows.select("modelo", KEY, "real", place.alias("lugar"))


def model_leads(scored: DataFrame) -> DataFrame:
    """Difference in AUC of every two models on the same rows, with its 95 % interval.

    `scored` has modelo, id_linha, real and score. Both models judge the same
    people, so the error is that of each row's difference in place.
    """
    rows = places_among_others(scored).groupBy(KEY, "real").agg(F.collect_list(F.struct("modelo", "lugar")).alias("models"))
    pairs = (rows.select("real", "models", F.explode("models").alias("a")).select("real", "a", F.explode("models").alias("b"))
             .where("a.modelo < b.modelo"))
    d, bad, good = F.col("a.lugar") - F.col("b.lugar"), F.col("real") == 1, F.col("real") == 0
    sums = pairs.groupBy(F.col("a.modelo").alias("modelo_a"), F.col("b.modelo").alias("modelo_b")).agg(
        F.avg(F.when(bad, F.col("a.lugar"))).alias("auc_a"), F.avg(F.when(bad, F.col("b.lugar"))).alias("auc_b"),
        F.var_samp(F.when(bad, d)).alias("var_bad"), F.var_samp(F.when(good, d)).alias("var_good"),
        F.count_if(bad).alias("n_bad"), F.count_if(good).alias("n_good"))
    lead = F.col("auc_a") - F.col("auc_b")
    error = F.when((F.col("n_bad") > 1) & (F.col("n_good") > 1),
                   F.sqrt(F.col("var_bad") / F.col("n_bad") + F.col("var_good") / F.col("n_good")))
    return sums.select("modelo_a", "modelo_b", "auc_a", "auc_b", lead.alias("diferenca"), error.alias("erro_padrao"),
                       (lead - INTERVAL * error).alias("inferior"), (lead + INTERVAL * error).alias("superior"))


def model_lead_test_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether the lead of one default model over another on the hold-out rows is more than chance."""
    spec = MD.ModelSpec()
    trained = MD.train_forest_and_select(spark, root, spec)
    return model_leads(write_table(MD.hold_out_scores(trained, MD.fit_models(trained, spec)), work_dir(spark, "hold_out_scores")))
