"""The cleaning pipeline on invented documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from creditflow.llm import pieces


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    rng = random.Random(1)
    words = {"en": ["the", "house", "and", "garden", "of", "water", "with"], "de": ["das", "haus", "und", "der", "garten", "mit"]}
    item = " ".join(f"question{i}" for i in range(30))
    rows = []
    for i in range(60):
        lang = "de" if i % 3 == 0 else "en"
        rows.append((i, " ".join(rng.choice(words[lang]) + rng.choice(["", "", "s"]) for _ in range(80)), lang))
    rows += [(100, rows[0][1] + " ende", "de"), (101, rows[1][1] + " " + item, "en"), (102, None, "en"), (103, "12 34", None),
             (104, rows[2][1][::-1] + " token = abcdef0123456789", None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    (spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
     .write.parquet(f"{folder}/documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_drop_and_mend_what_they_should(spark, root):
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    assert set(found) == {*range(60), 104}
    assert all(r.restored and r.n_tokens == len(r.ids) for r in found.values())
    model = pieces.PieceModel.load()
    text = pieces.decode_ids(model, pieces.np.array(found[104].ids), pieces.np.array([found[104].n_tokens]))[0]
    assert text.endswith(" <secret>")


def test_empty_corpus(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root)
    assert docs.collect() == []


def test_repeated_rows_null_ids_and_clashing_names(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").where("doc_id < 40")
    odd = docs.where("doc_id = 5").union(docs.where("doc_id in (6, 7)").withColumn("doc_id", F.lit(None).cast("long")))
    nameless = docs.where("doc_id = 8").withColumns({"doc_id": F.lit(None).cast("long"), "text": F.lit("das wasser und der garten hat kein kennzeichen")})
    docs = docs.union(odd).union(nameless).union(nameless)
    names = ["secrets", "score", "leaks", "lang_pred", "digest", "ids"]
    docs = docs.select("*", *(F.lit("own").alias(n) for n in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns[-6:] == names and docs.select(names).distinct().collect() == [("own",) * 6], name
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in docs.collect()) == [-1, *range(40)]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, root).where("restored").count() == 41
