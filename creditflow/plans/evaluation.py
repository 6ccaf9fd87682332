"""Evaluation jobs with fixed stand-in scorers over the analysis extract.

A stand-in scorer turns a bureau score column into a probability-like score
and a hard prediction, so the metric code can be checked on the extract
without fitting a model first, and so several scorers can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.operators import metrics as M
from creditflow.plans.preparation import ORDINAL_SCALES, cleaned, ordinal_map
from creditflow.sources.tables import read_table

# Stand-in cut-offs: a bureau score below 400 predicts default; a store grade
# rank of 2 or less predicts default.
SCORE_CUTOFF = 400
GRADE_CUTOFF = 2.0


def ns_score_scored(base: DataFrame) -> DataFrame:
    """real, score = (1000 - prop_ns_score) / 1000, previsto = score below cut-off."""
    s = F.col("prop_ns_score")
    return base.where(s.isNotNull()).select(
        F.col("flg_naopagou").alias("real"), ((1000 - s) / 1000.0).alias("score"),
        F.when(s < SCORE_CUTOFF, 1).otherwise(0).alias("previsto"))


def score_bv_scored(base: DataFrame) -> DataFrame:
    s = F.col("score_bv")
    return base.where(s.isNotNull() & ~F.isnan(s)).select(
        F.col("flg_naopagou").alias("real"), ((1000 - s) / 1000.0).alias("score"),
        F.when(s < SCORE_CUTOFF, 1).otherwise(0).alias("previsto"))


def grade_scored(base: DataFrame) -> DataFrame:
    null_as, scale = ORDINAL_SCALES["case_score_x_loja"]
    df = cleaned(base.select("flg_naopagou", "case_score_x_loja"), ["case_score_x_loja"])
    g = ordinal_map(F.coalesce(F.col("case_score_x_loja"), F.lit(null_as)), scale)
    return df.select(F.col("flg_naopagou").alias("real"), ((6 - g) / 5).alias("score"),
                     F.when(g <= GRADE_CUTOFF, 1).otherwise(0).alias("previsto"))


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return ns_score_scored(read_table(spark, root, "base_analitica"))


def accuracy_score_job(spark: SparkSession, root: str) -> DataFrame:
    return M.accuracy(_scored(spark, root))


def confusion_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return M.confusion_long(_scored(spark, root))


def roc_auc_job(spark: SparkSession, root: str) -> DataFrame:
    return M.roc_auc(_scored(spark, root))


def hard_label_auc_job(spark: SparkSession, root: str) -> DataFrame:
    return M.roc_auc(_scored(spark, root), score="previsto").select("auc")


def classification_report_job(spark: SparkSession, root: str) -> DataFrame:
    return M.classification_report(_scored(spark, root))


def error_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return M.error_metrics(_scored(spark, root))


def model_leaderboard_job(spark: SparkSession, root: str) -> DataFrame:
    base = read_table(spark, root, "base_analitica")
    scored = (ns_score_scored(base).withColumn("modelo", F.lit("ns_score"))
              .unionByName(score_bv_scored(base).withColumn("modelo", F.lit("score_bv")))
              .unionByName(grade_scored(base).withColumn("modelo", F.lit("grade"))))
    return M.leaderboard(scored)


# ---------------------------------------------------------------- reference SQL

_NS_SCORED_SQL = """
    (SELECT flg_naopagou AS real, (1000 - prop_ns_score) / 1000.0 AS score,
            CASE WHEN prop_ns_score < 400 THEN 1 ELSE 0 END AS previsto
     FROM base_analitica WHERE prop_ns_score IS NOT NULL)
"""

ACCURACY_SCORE_SQL = f"""
SELECT count(*) AS n, count(*) FILTER (WHERE previsto = real) AS acertos,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE previsto = real)) / count(*) END AS acuracia
FROM {_NS_SCORED_SQL}
"""

CONFUSION_COUNTS_SQL = f"""
SELECT c.real, c.previsto, count(s.real) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) c(real, previsto)
LEFT JOIN {_NS_SCORED_SQL} s ON s.real = c.real AND s.previsto = c.previsto
GROUP BY 1, 2
"""

ROC_AUC_SQL = f"""
WITH s AS {_NS_SCORED_SQL},
pairs AS (
  SELECT p.score AS ps, count(*) AS cnt FROM s p WHERE p.real = 1 GROUP BY 1
)
SELECT (SELECT count(*) FROM s WHERE real = 1) AS n_pos,
       (SELECT count(*) FROM s WHERE real = 0) AS n_neg,
       CASE WHEN (SELECT count(*) FROM s WHERE real = 1) > 0 AND (SELECT count(*) FROM s WHERE real = 0) > 0 THEN
       (SELECT sum(pairs.cnt * ((SELECT count(*) FROM s n WHERE n.real = 0 AND n.score < pairs.ps)
                               + 0.5 * (SELECT count(*) FROM s n WHERE n.real = 0 AND n.score = pairs.ps)))
        FROM pairs)
       / ((SELECT count(*) FROM s WHERE real = 1) * (SELECT count(*) FROM s WHERE real = 0)) END AS auc
"""

HARD_LABEL_AUC_SQL = f"""
WITH c AS (SELECT count(*) FILTER (WHERE real = 1 AND previsto = 1) AS tp,
                  count(*) FILTER (WHERE real = 1 AND previsto = 0) AS fn,
                  count(*) FILTER (WHERE real = 0 AND previsto = 0) AS tn,
                  count(*) FILTER (WHERE real = 0 AND previsto = 1) AS fp FROM {_NS_SCORED_SQL})
SELECT CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS auc FROM c
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS (SELECT count(*) FILTER (WHERE real = 1 AND previsto = 1) AS tp,
                  count(*) FILTER (WHERE real = 1 AND previsto = 0) AS fn,
                  count(*) FILTER (WHERE real = 0 AND previsto = 0) AS tn,
                  count(*) FILTER (WHERE real = 0 AND previsto = 1) AS fp FROM {_NS_SCORED_SQL}),
k AS (SELECT '0' AS classe, CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END AS precisao,
             CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS revocacao, tn + fp AS suporte FROM c
      UNION ALL
      SELECT '1', CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END, tp + fn FROM c),
f AS (SELECT *, CASE WHEN precisao + revocacao > 0 THEN 2 * precisao * revocacao / (precisao + revocacao) END AS f1 FROM k)
SELECT classe, precisao, revocacao, f1, suporte FROM f
UNION ALL
SELECT 'media_ponderada',
       sum(coalesce(precisao, 0) * suporte) / sum(suporte), sum(coalesce(revocacao, 0) * suporte) / sum(suporte),
       sum(coalesce(f1, 0) * suporte) / sum(suporte), sum(suporte) FROM f
"""

ERROR_METRICS_SQL = f"""
SELECT avg((real - previsto) * (real - previsto)) AS mse,
       CASE WHEN var_pop(real) * count(*) > 0
            THEN 1 - sum((real - previsto) * (real - previsto)) / (var_pop(real) * count(*)) END AS r2
FROM {_NS_SCORED_SQL}
"""
