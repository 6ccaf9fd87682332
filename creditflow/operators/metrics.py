"""Classifier evaluation over any table of (real, previsto, score).

All metrics take optional grouping columns (for example the model name), so
several scorers are evaluated in the same pass.

The area under the ROC curve counts, for every positive, the negatives with
a lower score plus half of those with an equal score. Scores are first
reduced to one row per distinct score with class counts; the running count
of negatives below each score is then computed in two levels so no single
task orders every distinct score: scores are cut into equal-width buckets,
bucket totals get prefix offsets (a table of at most `buckets` rows per
group), and the running sum is taken only inside each bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confusion(scored: DataFrame, by=()) -> DataFrame:
    """tn, fp, fn, tp and n per group, empty cells as 0."""
    r, p = F.col("real"), F.col("previsto")
    cell = lambda a, b: F.count(F.when((r == a) & (p == b), F.lit(1)))
    return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), cell(0, 0).alias("tn"),
                                   cell(0, 1).alias("fp"), cell(1, 0).alias("fn"),
                                   cell(1, 1).alias("tp"))


def confusion_long(scored: DataFrame, by=()) -> DataFrame:
    """Exactly four rows per group: (real, previsto, n)."""
    c = confusion(scored, by)
    cells = F.array(*[F.struct(F.lit(a).alias("real"), F.lit(b).alias("previsto"),
                               F.col(name).alias("n"))
                      for a, b, name in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]])
    return c.select(*by, F.inline(cells))


def accuracy(scored: DataFrame, by=()) -> DataFrame:
    hits = F.count(F.when(F.col("real") == F.col("previsto"), F.lit(1)))
    return (scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), hits.alias("acertos"))
            .withColumn("acuracia", F.when(F.col("n") > 0, F.col("acertos") / F.col("n"))))


def balanced_accuracy(c: DataFrame) -> F.Column:
    """(tp/(tp+fn) + tn/(tn+fp)) / 2, the AUC of hard 0/1 predictions."""
    ok = ((F.col("tp") + F.col("fn")) > 0) & ((F.col("tn") + F.col("fp")) > 0)
    return F.when(ok, (F.col("tp") / (F.col("tp") + F.col("fn"))
                       + F.col("tn") / (F.col("tn") + F.col("fp"))) / 2)


def roc_auc(scored: DataFrame, score: str = "score", by=(), buckets: int = 1024) -> DataFrame:
    """n_pos, n_neg and tie-aware AUC of `score` against `real`, per group."""
    by = list(by)
    s = (scored.where(F.col(score).isNotNull() & F.col("real").isin(0, 1))
         .groupBy(*by, F.col(score).alias("s"))
         .agg(F.count(F.when(F.col("real") == 1, F.lit(1))).alias("pos"),
              F.count(F.when(F.col("real") == 0, F.lit(1))).alias("neg")))
    rng = s.groupBy(*by).agg(F.min("s").alias("lo"), F.max("s").alias("hi"))
    if by:
        s = s.join(rng, by, "inner")
    else:
        lo, hi = rng.first() or (None, None)
        s = s.withColumn("lo", F.lit(lo).cast("double")).withColumn("hi", F.lit(hi).cast("double"))
    span = F.col("hi") - F.col("lo")
    s = s.withColumn("b", F.when(span > 0, F.least(F.lit(buckets - 1),
                                                   F.floor((F.col("s") - F.col("lo")) / span * buckets)
                                                   .cast("int"))).otherwise(F.lit(0)))
    per_bucket = s.groupBy(*by, "b").agg(F.sum("neg").alias("bneg"))
    wb = Window.partitionBy(*by).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("off", F.coalesce(F.sum("bneg").over(wb), F.lit(0)))
    wi = Window.partitionBy(*by, "b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    s = (s.join(offsets.select(*by, "b", "off"), by + ["b"], "inner")
         .withColumn("below", F.col("off") + F.coalesce(F.sum("neg").over(wi), F.lit(0))))
    agg = s.groupBy(*by).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("below") + F.col("neg") * 0.5)).alias("_wins"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_wins") / (F.col("n_pos") * F.col("n_neg")))
    return agg.select(*by, "n_pos", "n_neg", auc.alias("auc"))


def classification_report(scored: DataFrame) -> DataFrame:
    """Per class precision, recall, F1, support, plus the weighted average."""
    c = confusion(scored)

    def per_class(label: str, hit: str, pred_other: str, real_other: str):
        predicted = F.col(hit) + F.col(pred_other)
        actual = F.col(hit) + F.col(real_other)
        prec = F.when(predicted > 0, F.col(hit) / predicted)
        rec = F.when(actual > 0, F.col(hit) / actual)
        return prec, rec, actual

    p0, r0, s0 = per_class("0", "tn", "fn", "fp")
    p1, r1, s1 = per_class("1", "tp", "fp", "fn")

    def f1(p, r):
        return F.when((p + r) > 0, 2 * p * r / (p + r))

    wide = c.select(p0.alias("p0"), r0.alias("r0"), s0.alias("s0"), p1.alias("p1"), r1.alias("r1"),
                    s1.alias("s1"))
    wide = wide.withColumn("f0", f1(F.col("p0"), F.col("r0"))).withColumn("f1", f1(F.col("p1"), F.col("r1")))
    tot = F.col("s0") + F.col("s1")

    def wavg(a, b):
        return F.when(tot > 0, (F.coalesce(F.col(a), F.lit(0.0)) * F.col("s0")
                                + F.coalesce(F.col(b), F.lit(0.0)) * F.col("s1")) / tot)

    rows = F.array(
        F.struct(F.lit("0").alias("classe"), F.col("p0").alias("precisao"), F.col("r0").alias("revocacao"),
                 F.col("f0").alias("f1"), F.col("s0").alias("suporte")),
        F.struct(F.lit("1").alias("classe"), F.col("p1").alias("precisao"), F.col("r1").alias("revocacao"),
                 F.col("f1").alias("f1"), F.col("s1").alias("suporte")),
        F.struct(F.lit("media_ponderada").alias("classe"), wavg("p0", "p1").alias("precisao"),
                 wavg("r0", "r1").alias("revocacao"), wavg("f0", "f1").alias("f1"),
                 tot.alias("suporte")))
    return wide.select(F.inline(rows))


def error_metrics(scored: DataFrame) -> DataFrame:
    """MSE and R squared of the 0/1 predictions against the label."""
    err = (F.col("real") - F.col("previsto")).cast("double")
    agg = scored.agg(F.avg(err * err).alias("mse"), F.sum(err * err).alias("sse"),
                     F.var_pop(F.col("real").cast("double")).alias("v"), F.count(F.lit(1)).alias("n"))
    sst = F.col("v") * F.col("n")
    return agg.select("mse", F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"))


def leaderboard(scored: DataFrame, by: str = "modelo") -> DataFrame:
    """n, confusion counts, accuracy, AUC of the score and AUC of the hard labels."""
    c = confusion(scored, [by])
    c = c.withColumn("acuracia", F.when(F.col("n") > 0, (F.col("tn") + F.col("tp")) / F.col("n"))) \
         .withColumn("auc_rotulo", balanced_accuracy(c))
    auc = roc_auc(scored, "score", [by]).select(by, "auc")
    return c.join(auc, by, "left").select(by, "n", "tn", "fp", "fn", "tp", "acuracia", "auc",
                                          "auc_rotulo")
