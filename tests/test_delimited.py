"""Delimited text: nothing is lost, and files are read in parts where their values allow it."""

from creditflow.plans.extract import analysis_extract_roundtrip_job
from creditflow.session import work_dir
from creditflow.sources.delimited import has_line_breaks, read_delimited, write_delimited
from creditflow.sources.tables import read_table


def test_extract_round_trip_loses_nothing(spark, odd_root):
    base = read_table(spark, odd_root, "base_analitica")
    back = analysis_extract_roundtrip_job(spark, odd_root)
    assert back.schema.simpleString() == base.schema.simpleString()
    assert back.count() == base.count() > 0
    assert base.exceptAll(back).count() == back.exceptAll(base).count() == 0


def test_files_without_line_breaks_are_read_in_parts(spark):
    # Made-up values with quotes, separators, edges of white space, nulls and empty text.
    values = ['say "so"', '"', "a;b", " padded ", "", None, "\\N?", "ação"]
    rows = [(i, values[i % len(values)]) for i in range(5000)]
    flat = spark.createDataFrame(rows, "n int, v string").coalesce(1)
    broken = spark.createDataFrame([*rows, (-1, 'two\nlines'), (-2, '"\r\n"')], "n int, v string").coalesce(1)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        for df, breaks in ((flat, False), (broken, True)):
            path = work_dir(spark, "delimited")
            write_delimited(df, path)
            assert has_line_breaks(spark, path) == breaks
            back = read_delimited(spark, path, df.schema)
            assert (back.rdd.getNumPartitions() > 1) != breaks
            assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
