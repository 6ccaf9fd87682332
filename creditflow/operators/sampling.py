"""Exact, repeatable sampling by seeded hash order.

`randomSplit` and `sampleBy` give approximate sizes and depend on
partitioning. Here every row gets the md5 of (seed, salt, key), a value that
depends only on its key; "the n lowest hashes" is then an exact sample that
is the same on every run and for any partitioning. Different salts make the
balancing sample, the split and the folds independent of each other.

Finding the n-th lowest hash avoids a global sort: rows are counted per
3-hex-digit hash prefix (4096 counts, small enough for the driver), and the
prefix that holds the boundary is counted by three more digits, until it has
at most BOUNDARY_ROWS rows. Only those are ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREFIX_DIGITS = 3
HASH_DIGITS = 32
# Most hashes that are brought to the driver to find the boundary.
BOUNDARY_ROWS = 10_000


def seeded_hash(key, seed: int, salt: str) -> Column:
    key = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), key.cast("string")))


def nth_hash(df: DataFrame, hash_col: str, n: int, most: int = BOUNDARY_ROWS) -> str | None:
    """The n-th smallest value of `hash_col` (1-based); None when n <= 0.

    Above every hash when there are fewer than n rows."""
    start, left = "", n
    while left > 0 and len(start) < HASH_DIGITS:
        inside = df.where(F.col(hash_col).startswith(start))
        prefix = F.substring(hash_col, 1, len(start) + PREFIX_DIGITS)
        counts = sorted(tuple(r) for r in inside.groupBy(prefix).agg(F.count(F.lit(1))).collect())
        for start, size in counts:
            if size >= left:
                break
            left -= size
        else:
            return "g" if counts else None
        if size <= most:
            rows = df.where(F.col(hash_col).startswith(start)).select(hash_col).orderBy(hash_col).limit(left)
            return rows.collect()[-1][0]
    return start or None


def lowest(df: DataFrame, n: int, key: str, seed: int, salt: str) -> DataFrame:
    """Exactly the n rows of `df` with the lowest seeded hash of `key`
    (all rows when n exceeds the count; keys are assumed unique)."""
    h = df.withColumn("_h", seeded_hash(key, seed, salt))
    cut = nth_hash(h, "_h", n)
    if cut is None:
        return h.where(F.lit(False)).drop("_h")
    return h.where(F.col("_h") <= F.lit(cut)).drop("_h")


def downsample_majority(df: DataFrame, label: str, key: str, seed: int = 42) -> DataFrame:
    """Every row of the minority label and as many majority rows, drawn
    without replacement; on a tie nothing is dropped."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    if len(counts) < 2:
        return df
    (minor, n_min), (major, n_maj) = sorted(counts.items(), key=lambda kv: (kv[1], str(kv[0])))[:2]
    if n_min == n_maj:
        return df
    keep = lowest(df.where(F.col(label) == major), n_min, key, seed, "balance")
    return df.where(F.col(label) != major).unionByName(keep)


def split_train_test(df: DataFrame, key: str, test_share: float = 0.3, seed: int = 42,
                     out_col: str = "conjunto") -> DataFrame:
    """Unstratified split with exactly ceil(test_share * n) test rows."""
    import math
    n = df.count()
    n_test = math.ceil(test_share * n - 1e-9)
    h = df.withColumn("_h", seeded_hash(key, seed, "split"))
    cut = nth_hash(h, "_h", n_test)
    test = F.lit(False) if cut is None else (F.col("_h") <= F.lit(cut))
    return h.withColumn(out_col, F.when(test, F.lit("teste")).otherwise(F.lit("treino"))).drop("_h")


def stratified_folds(df: DataFrame, label: str, key: str, k: int, seed: int = 42,
                     out_col: str = "fold") -> DataFrame:
    """Fold 0..k-1 per row, dealt in hash order within each label, so fold
    sizes per label differ by at most one. Ranks are computed in two levels
    (per hash prefix, then inside each prefix)."""
    h = df.withColumn("_h", seeded_hash(key, seed, "folds")) \
          .withColumn("_p", F.substring("_h", 1, PREFIX_DIGITS))
    sizes = h.groupBy(label, "_p").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(label).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    within = Window.partitionBy(label, "_p").orderBy("_h")
    ranked = (h.join(offsets, [label, "_p"], "inner")
              .withColumn("_r", F.col("_off") + F.row_number().over(within) - 1))
    return ranked.withColumn(out_col, (F.col("_r") % k).cast("int")).drop("_h", "_p", "_off", "_r")
