"""Jobs over the `documents` and `pages` tables below a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm import (decontamination, fluency, languages, near_duplicates, pieces, quality_rules,
                            repeated_bytes, repeated_passages, secrets, sharding, warc)
from creditflow.llm.grouped import stored
from creditflow.sources.tables import table_path


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def held_out_fifth() -> Column:
    """True for the fifth of documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_documents(spark, root)
    model = languages.learn_languages(docs, ~held_out_fifth())
    found = languages.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out_fifth().alias("held_out"), "lang_pred", "score")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Component of near-equal texts of every document."""
    return near_duplicates.near_duplicates(read_documents(spark, root))


def piece_round_trip_job(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    ids = pieces.encode(read_documents(spark, root).select("doc_id", "text")).drop("text")
    return pieces.decode(ids).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), pieces.id_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_spans_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and positions of the secrets in every document."""
    found = secrets.scan_secrets(read_documents(spark, root).select("doc_id", "text")).drop("text")
    base = [rule.kind for rule in secrets.BASE_RULES]

    def listed(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(counted(kind) for kind in base),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed("secrets").alias("spans"))


def benchmark_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds: where it starts and how many words were edited."""
    benchmark = spark.read.parquet(table_path(root, "benchmark"))
    found = decontamination.mark_leaks(read_documents(spark, root).select("doc_id", "text"), benchmark)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def shards_job(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Shard of every document, with near-equal bytes in each."""
    records = sharding.hashed(read_documents(spark, root))
    mapped = stored(sharding.slot_map(records, shards), spark, "slot-map")
    return sharding.in_shards(records, mapped).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document, and whether fixed limits and learned rules keep it."""
    measured = stored(quality_rules.with_measures(quality_rules.text_statistics(read_documents(spark, root))), spark, "statistics")
    rules = quality_rules.learn_rules(measured, spark.read.parquet(table_path(root, "labels")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.withColumn("base_failed", failed).withColumn("rule", quality_rules.rule_number(rules))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule"))


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat a passage found elsewhere, and a digest of the rest."""
    cut, whole = repeated_passages.repeated_passages(read_documents(spark, root))
    return (cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
            .union(whole.select("doc_id", "n_words", F.lit(0).cast("long"), "kept_sha256")))


def repeated_bytes_job(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document that repeat a string found elsewhere, and a digest of the rest."""
    return repeated_bytes.repeated_bytes(read_documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.coalesce(F.sha2("kept", 256), F.col("digest")).alias("kept_sha256"))


def archive_round_trip_job(spark: SparkSession, root: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write every page to web archives and report what the archives hold."""
    archive = warc.write_archive(spark.read.parquet(table_path(root, "pages")), date)
    return warc.read_archive(spark, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def fluency_job(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of the good, harmless ones, and the limit of its language."""
    trusted = spark.read.parquet(table_path(root, "labels")).where("quality = 1 and toxic = 0")
    return fluency.judge_fluency(read_documents(spark, root), trusted)
