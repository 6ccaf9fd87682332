"""Cleaning of a text corpus in five stages, from raw documents to piece ids.

Each stage takes (spark, docs, root) and returns the documents it keeps, with
their columns; the last one returns the encoded documents. `run` writes what a
stage returns and hands the written rows to the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm import decontamination, languages, near_duplicates, pieces, secrets
from creditflow.llm.grouped import stored
from creditflow.llm.jobs import held_out_fifth, read_documents
from creditflow.sources.tables import table_path


def renamed(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """Other names for all columns but `used`, so that those an operator adds can't clash, and the columns as they were."""
    names = {c: c if c in used else f"document_{i}" for i, c in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), [F.col(new).alias(old) for old, new in names.items()]


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language can't be told: no text or no letters."""
    model = languages.learn_languages(docs, ~held_out_fifth())
    docs, columns = renamed(docs, "text")
    return languages.identify_languages(docs, model).where(F.col("lang_pred") != languages.UNDETERMINED).select(columns)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Of repeated rows one stays. A document without an id goes if another one has the same text.
    """
    docs, columns = renamed(docs, "doc_id", "text")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    repeated = (docs.groupBy(digest.alias("digest")).agg(F.count("*").alias("rows"), F.count_distinct("doc_id").alias("ids"))
                .where("rows > ids").select("digest", "ids"))
    kept = docs.join(copies, "doc_id", "left_anti").withColumn("digest", digest).join(repeated, "digest", "left")
    once = kept.where("ids = 0 or doc_id is not null and ids > 0").dropDuplicates(["doc_id", "digest"])
    return kept.where("ids is null").union(once).select(columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item, with a few edited words or none.

    Items of a few words are ordinary phrases and drop nothing.
    """
    docs, columns = renamed(docs, "text")
    leaked = F.exists("leaks", lambda leak: leak["words"] >= decontamination.PART_WORDS)
    return decontamination.mark_leaks(docs, spark.read.parquet(table_path(root, "benchmark"))).where(~leaked).select(columns)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    docs, columns = renamed(docs, "text")
    found = secrets.scan_secrets(docs, mask="<secret>").select(columns)
    return found.withColumn("n_chars", F.length("text").cast("long"))


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of each document, and whether they decode to its text again."""
    found = pieces.encode(docs.select("doc_id", "lang", "source", "text"), decoded="decoded")
    return found.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"),
                        (F.col("decoded") == F.translate("text", pieces.SPACE, " ")).alias("restored"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("pieces", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the `documents` table below `root`."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), spark, name.replace(" ", "-"))
    return docs
