"""Shards: balance, gapless places, and slots that stay where they are."""

from pyspark.sql import functions as F

from creditflow.llm.sharding import hashed, in_shards, rebalanced, slot_map


def made_up_records(spark, rows):
    return hashed(spark.range(rows).select(F.col("id").alias("doc_id"), F.expr("repeat('é', int(id * 37 % 400))").alias("text")))


def loads(mapped):
    return [r.bytes for r in mapped.groupBy("shard").agg(F.sum("bytes").alias("bytes")).orderBy("shard").collect()]


def test_shards_have_near_equal_bytes_and_gapless_places(spark):
    records = made_up_records(spark, 5000)
    found = in_shards(records, slot_map(records, 8)).collect()
    assert len(found) == 5000 and all(r["size"] == 2 * (r.doc_id * 37 % 400) + 1 for r in found)
    sizes = [sum(r["size"] for r in found if r.shard == s) for s in range(8)]
    assert max(sizes) - min(sizes) < 0.01 * sum(sizes) / 8
    for shard in range(8):
        places = sorted(r.slot for r in found if r.shard == shard)
        assert places == list(range(len(places)))


def test_rebalancing_moves_few_slots(spark):
    records = made_up_records(spark, 5000)
    first = slot_map(records, 8).cache()
    for shards, moved in ((9, 0.2), (7, 0.3), (8, 0.05)):
        later = rebalanced(first, records, shards).cache()
        assert later.count() == first.count() and later.select("version").distinct().collect()[0][0] == 2
        assert len(loads(later)) == shards and max(loads(later)) < 1.02 * sum(loads(later)) / shards
        changed = later.alias("a").join(first.alias("b"), "virtual_slot").where("a.shard <> b.shard")
        assert changed.count() <= moved * first.count()


def test_later_records_get_places_of_their_own(spark):
    mapped = slot_map(made_up_records(spark, 500), 8).cache()
    found = in_shards(made_up_records(spark, 5000), mapped).collect()
    assert len(found) == 5000
    for shard in range(8):
        places = sorted(r.slot for r in found if r.shard == shard)
        assert places == list(range(len(places)))


def test_odd_rows(spark):
    rows = [(1, None), (1, None), (2, ""), (None, "x"), (None, None), (3, "x" * 100_000)]
    records = hashed(spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("clash")))
    found = in_shards(records, slot_map(records, 3)).collect()
    assert sorted(r["size"] for r in found) == [1, 1, 1, 1, 2, 100_001]
    assert {r.text_crc32 for r in found if r["size"] == 1} == {0}
    empty = hashed(spark.createDataFrame([], "doc_id long, text string"))
    assert in_shards(empty, slot_map(empty, 3)).collect() == []
