import math

from pyspark.sql import functions as F

from creditflow.operators import sampling as SM


def _rows(spark, n_pos, n_neg):
    data = [(i, 1) for i in range(n_pos)] + [(10_000 + i, 0) for i in range(n_neg)]
    return spark.createDataFrame(data, "id_linha bigint, flg_naopagou int")


def test_balanced_sample_is_exact_and_repeatable(spark):
    df = _rows(spark, 37, 400)
    a = SM.downsample_majority(df, "flg_naopagou", "id_linha", 42)
    b = SM.downsample_majority(df.repartition(7), "flg_naopagou", "id_linha", 42)
    counts = {r[0]: r[1] for r in a.groupBy("flg_naopagou").count().collect()}
    assert counts == {0: 37, 1: 37}
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    assert a.select("id_linha").distinct().count() == 74


def test_tie_keeps_everything(spark):
    df = _rows(spark, 5, 5)
    assert SM.downsample_majority(df, "flg_naopagou", "id_linha").count() == 10


def test_split_sizes_and_independence_of_partitioning(spark):
    df = _rows(spark, 50, 53)
    a = SM.split_train_test(df, "id_linha", 0.3, 42)
    b = SM.split_train_test(df.repartition(5), "id_linha", 0.3, 42)
    test = {r[0] for r in a.where("conjunto = 'teste'").collect()}
    assert len(test) == math.ceil(0.3 * 103)
    assert test == {r[0] for r in b.where("conjunto = 'teste'").collect()}
    assert a.count() == 103


def test_boundary_is_found_through_longer_prefixes(spark):
    df = _rows(spark, 300, 0).withColumn("h", SM.seeded_hash("id_linha", 1, "x"))
    ordered = sorted(r["h"] for r in df.collect())
    for n in (1, 150, 300):
        assert SM.nth_hash(df, "h", n, most=0) == SM.nth_hash(df, "h", n) == ordered[n - 1]
    assert SM.nth_hash(df, "h", 301) > ordered[-1] and SM.nth_hash(df, "h", 0) is None


def test_stratified_folds(spark):
    df = _rows(spark, 31, 44)
    folds = SM.stratified_folds(df, "flg_naopagou", "id_linha", 5)
    per = folds.groupBy("flg_naopagou", "fold").count().collect()
    for label in (0, 1):
        sizes = [r["count"] for r in per if r["flg_naopagou"] == label]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    assert folds.count() == 75 and folds.select("id_linha").distinct().count() == 75
