"""Column profiling in shared scans.

Profiling many columns one at a time costs one pass (and one shuffle) per
column. Here the columns are unpivoted into (coluna, value) pairs and every
statistic is a single grouped aggregate keyed by column name, with map-side
partial aggregation; the number of jobs does not grow with the number of
columns. Exact percentiles count distinct values and find the needed ranks
through bucket totals, so no task holds all values of a column;
`approx_quantiles` is the faster choice where a small rank error is fine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, IntegerType, LongType

NUMERIC_TYPES = (IntegerType, LongType, DoubleType, FloatType, DecimalType)
PERCENTILES = [0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
PCT_NAMES = ["p25", "p50", "p75", "p90", "p95", "p99"]


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def string_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields
            if f.dataType.simpleString() == "string" and f.name not in exclude]


def present_double(c) -> Column:
    """Column as double, with NaN turned into null (missing)."""
    v = (F.col(c) if isinstance(c, str) else c).cast("double")
    return F.when(~F.isnan(v), v)


def unpivot(df: DataFrame, columns: list[str], value: callable, keep=()) -> DataFrame:
    """(keep..., coluna, valor) with one row per input row and column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("coluna"), value(c).alias("valor")) for c in columns])
    return df.select(*keep, F.inline(pairs))


def column_names(df: DataFrame, columns: list[str]) -> DataFrame:
    """A small table of the profiled column names, so columns without any
    value still get a row; its size is the column count."""
    spark = df.sparkSession
    return F.broadcast(spark.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                             "coluna string, ordem int"))


def numeric_long(df: DataFrame, columns: list[str], keep=()) -> DataFrame:
    long = unpivot(df, columns, present_double, keep)
    return long.where(F.col("valor").isNotNull())


def exact_percentiles(long: DataFrame, points: dict[str, float], by=("coluna",), buckets: int = 64) -> DataFrame:
    """Per group: n and the linearly interpolated percentile of each point.

    Equal values are counted first. A quantile sketch of the different values
    deals them into buckets of about equal size, whatever their spread. The
    buckets' running totals tell which of them hold a needed rank; values are
    ordered only within those."""
    by = list(by)
    counts = long.groupBy(*by, "valor").agg(F.count(F.lit(1)).alias("vezes"))
    limits = F.percentile_approx("valor", [i / buckets for i in range(1, buckets)], 20 * buckets)
    ends = counts.groupBy(*by).agg(F.sum("vezes").alias("n"), limits.alias("limites"))
    below = F.size(F.filter("limites", lambda limit: limit < F.col("valor")))
    placed = counts.join(ends, by).withColumn("faixa", below).drop("limites")

    def position(p: float) -> Column:
        return (F.col("n") - 1) * F.lit(float(p))

    def holds(rank: Column, size: str) -> Column:
        return (rank >= F.col("ate") - F.col(size)) & (rank < F.col("ate"))

    ranks = {(name, side): end(position(p)) for name, p in points.items()
             for side, end in (("abaixo", F.floor), ("acima", F.ceil))}
    totals = (placed.groupBy(*by, "faixa", "n").agg(F.sum("vezes").alias("total"))
              .withColumn("ate", F.sum("total").over(Window.partitionBy(*by).orderBy("faixa"))))
    needed = F.lit(False)
    for rank in ranks.values():
        needed = needed | holds(rank, "total")
    inside = totals.where(needed).select(*by, "faixa", (F.col("ate") - F.col("total")).alias("antes"))
    ordered = (placed.join(inside, [*by, "faixa"])
               .withColumn("ate", F.col("antes") + F.sum("vezes").over(Window.partitionBy(*by, "faixa").orderBy("valor"))))
    found = ordered.groupBy(*by, "n").agg(*[F.max(F.when(holds(rank, "vezes"), F.col("valor"))).alias(f"{name}_{side}")
                                            for (name, side), rank in ranks.items()])
    return found.select(*by, "n", *[
        (F.col(f"{name}_abaixo") + (F.col(f"{name}_acima") - F.col(f"{name}_abaixo"))
         * (position(p) - F.floor(position(p)))).alias(name) for name, p in points.items()])


def describe(long: DataFrame, by=("coluna",)) -> DataFrame:
    """n, mean, sample deviation, extremes and exact linear percentiles."""
    agg = (long.groupBy(*by)
           .agg(F.avg("valor").alias("media"), F.stddev_samp("valor").alias("desvio"),
                F.min("valor").alias("minimo"), F.max("valor").alias("maximo")))
    pct = exact_percentiles(long, dict(zip(PCT_NAMES, PERCENTILES)), by)
    return agg.join(pct, list(by)).select(*by, "n", "media", "desvio", "minimo", *PCT_NAMES, "maximo")


def quartiles(long: DataFrame, k: float = 1.5, by=("coluna",)) -> DataFrame:
    """Per group: n, q1, median, q3 and the fences q1 - k*iqr, q3 + k*iqr."""
    q = exact_percentiles(long, {"q1": 0.25, "mediana": 0.5, "q3": 0.75}, by)
    iqr = F.col("q3") - F.col("q1")
    return (q.withColumn("inferior", F.col("q1") - F.lit(k) * iqr)
            .withColumn("superior", F.col("q3") + F.lit(k) * iqr))


def approx_quantiles(long: DataFrame, accuracy: int = 10000, by=("coluna",)) -> DataFrame:
    """Percentiles within rank error n/accuracy, in fixed memory per group."""
    pct = F.percentile_approx("valor", [float(p) for p in PERCENTILES], accuracy)
    agg = long.groupBy(*by).agg(F.count("valor").alias("n"), pct.alias("pct"))
    return agg.select(*by, "n", *[F.col("pct")[i].alias(n) for i, n in enumerate(PCT_NAMES)])


def value_counts(df: DataFrame, columns: list[str], keep=()) -> DataFrame:
    """Counts per (coluna, valor) of non-null values, as stored, as text."""
    long = unpivot(df, columns, lambda c: F.col(c).cast("string"), keep)
    return long.where(F.col("valor").isNotNull()).groupBy("coluna", "valor", *keep).count() \
        .withColumnRenamed("count", "n")


def top_value(counts: DataFrame) -> DataFrame:
    """Per column: non-null count, distinct levels, most frequent value
    (ties to the smallest) and its count."""
    return counts.groupBy("coluna").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("niveis"),
        F.min_by("valor", F.struct(-F.col("n"), F.col("valor"))).alias("topo"),
        F.max("n").alias("freq"))


def pair_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r and pair count for every (a, b), a before b, on the rows
    where both are present. A side that is constant on those rows gives
    null, never an error.

    A wide aggregate of count and co-moments for every pair grows with the
    square of the column count and outgrows whole-stage codegen. Instead
    each partition reduces its rows to Gram matrices with numpy (pair counts,
    per-pair sums, sums of squares and cross products, all matrix products
    of the value and presence matrices) plus per-pair minima and maxima, and
    emits one row per pair; a grouped sum merges the partitions. Values are
    shifted by their column mean (one cheap aggregate first) so the sums do
    not cancel, and a side is constant exactly when its minimum equals its
    maximum on the pair's rows.
    """
    k = len(columns)
    if k < 2:
        return df.sparkSession.createDataFrame([], "coluna_a string, coluna_b string, n long, r double")
    vals = df.select(*[present_double(c).alias(f"v{i}") for i, c in enumerate(columns)])
    means = vals.agg(*[F.avg(f"v{i}") for i in range(k)]).first()
    shift = np.array([0.0 if m is None else float(m) for m in means])
    upper = np.triu_indices(k, 1)

    def gram(batches):
        n = np.zeros((k, k)); sa = np.zeros((k, k)); saa = np.zeros((k, k)); sab = np.zeros((k, k))
        lo = np.full((k, k), np.inf); hi = np.full((k, k), -np.inf)
        seen = False
        for pdf in batches:
            if len(pdf) == 0:
                continue
            seen = True
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            m = ~np.isnan(x)
            mf = m.astype("float64")
            z = np.where(m, x - shift, 0.0)
            n += mf.T @ mf
            sa += z.T @ mf
            saa += (z * z).T @ mf
            sab += z.T @ z
            for p in range(k):
                both = m[:, [p]] & m
                lo[p] = np.minimum(lo[p], np.where(both, x, np.inf).min(axis=0))
                hi[p] = np.maximum(hi[p], np.where(both, x, -np.inf).max(axis=0))
        if not seen:
            return
        a, b = upper
        yield pd.DataFrame({
            "i": a.astype("int32"), "j": b.astype("int32"), "n": n[a, b].astype("int64"),
            "sa": sa[a, b], "sb": sa[b, a], "saa": saa[a, b], "sbb": saa[b, a], "sab": sab[a, b],
            "lo_a": lo[b, a], "hi_a": hi[b, a], "lo_b": lo[a, b], "hi_b": hi[a, b]})

    schema = ("i int, j int, n long, sa double, sb double, saa double, sbb double, sab double, "
              "lo_a double, hi_a double, lo_b double, hi_b double")
    parts = vals.mapInPandas(gram, schema)
    merged = parts.groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")],
        F.min("lo_a").alias("lo_a"), F.max("hi_a").alias("hi_a"),
        F.min("lo_b").alias("lo_b"), F.max("hi_b").alias("hi_b"))
    n = F.col("n")
    sxx = F.col("saa") - F.col("sa") * F.col("sa") / n
    syy = F.col("sbb") - F.col("sb") * F.col("sb") / n
    sxy = F.col("sab") - F.col("sa") * F.col("sb") / n
    varies = (F.col("lo_a") < F.col("hi_a")) & (F.col("lo_b") < F.col("hi_b")) & (sxx > 0) & (syy > 0)
    r = F.when((n >= 2) & varies, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy))))
    names = column_names(df, columns)
    pairs = [(i, j) for i in range(k) for j in range(i + 1, k)]
    grid = df.sparkSession.createDataFrame(pairs, "i int, j int")
    out = F.broadcast(grid).join(merged, ["i", "j"], "left")
    return (out.join(names.select(F.col("ordem").alias("i"), F.col("coluna").alias("coluna_a")), "i")
            .join(names.select(F.col("ordem").alias("j"), F.col("coluna").alias("coluna_b")), "j")
            .select("coluna_a", "coluna_b", F.coalesce(n, F.lit(0)).alias("n"), r.alias("r")))
