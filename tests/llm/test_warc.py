"""Archives: exact round trip, revisits and look-ups through the index."""

import base64
import hashlib

from pyspark.sql import functions as F

from creditflow.llm import warc

DATE = "2024-01-01T00:00:00Z"


def test_round_trip_of_odd_pages(spark):
    pages = [(1, "http://a.example.com/x", "<p>é\r\n\r\nWARC/1.1</p>"), (2, "http://b.example.com/", "same"), (3, None, "same"),
             (4, "no url\n at\tall", None), (5, "http://[broken", ""), (6, "http://a.example.com/x", "z" * 200_000), (None, "http://c.d/", "lone")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    found = {r.page_id: r for r in warc.read_archive(spark, warc.write_archive(df, DATE)).collect()}
    assert len(found) == 7
    response = {2: 3, 4: 5}
    for page_id, _, html in pages:
        row, payload = found[page_id], (html or "").encode()
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.refers_to == response.get(page_id)
        assert row.record_type == ("revisit" if page_id in response else "response")
        assert row.payload == (None if page_id in response else payload)


def test_look_up_by_url(spark, monkeypatch):
    monkeypatch.setattr(warc, "LINES_PER_BLOCK", 7)
    urls = [f"https://h{i % 23}.example.org/{i % 90}" for i in range(400)]
    df = spark.createDataFrame([(i, u, f"page {i}") for i, u in enumerate(urls)], "page_id long, url string, html string")
    archive = warc.write_archive(df, DATE)
    for url in [*urls[::40], "https://h5.example.org/none", "https://zz.example.zz/"]:
        found = warc.look_up(archive, url)
        assert sorted(r["page_id"] for r in found) == [i for i, u in enumerate(urls) if u == url]
    assert warc.url_key("http://WWW.Example.com:80/a?b#c") == "com,example,www)/a?b"


def test_records_are_read_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(warc, "READ_BYTES", 5000)
    df = spark.range(200).select(F.col("id").alias("page_id"), F.lit("http://a.b/").alias("url"), F.sha2(F.col("id").cast("string"), 512).alias("html"))
    found = warc.read_archive(spark, warc.write_archive(df, DATE)).withColumn("task", F.spark_partition_id())
    assert found.select("page_id").distinct().count() == found.count() == 200
    assert found.select("task").distinct().count() > 4


def test_object_storage_is_reached_by_either_name(monkeypatch):
    asked = []
    monkeypatch.setattr(warc, "fs", type("Files", (), {"FileSystem": type("Store", (), {"from_uri": staticmethod(asked.append)})}))
    for folder in ("s3a://bucket/x", "s3://bucket/x", "file:///s3a://x"):
        warc.reach(folder)
    assert asked == ["s3://bucket/x", "s3://bucket/x", "file:///s3a://x"]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    archive = warc.write_archive(empty, DATE)
    assert warc.read_archive(spark, archive).collect() == [] and warc.look_up(archive, "http://a.b/") == []
