"""Language identification: exact sums, held-out accuracy and odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditflow.llm import languages
from creditflow.llm.jobs import held_out_fifth
from creditflow.llm.pieces import SPACE


def test_forward_pass_sums_all_segmentations():
    pieces = ["a", "b", "ab", "ba", SPACE, SPACE + "a"]
    keys = np.array(sorted(languages._key(p) for p in pieces), np.uint64)
    chance = dict(zip(sorted(pieces, key=languages._key), np.arange(1, 7) / 21, strict=True))

    def total(text):
        return 1 if not text else sum(chance[text[:n]] * total(text[n:])
                                      for n in range(1, len(text) + 1) if text[:n] in chance)

    words = ["ab", "abba", "a" * 14, "b", "bab" * 7]
    cut, order = languages.cut_words(words, keys, 2)
    table = np.append(np.arange(1, 7) / 21, 0)[:, None]
    found = np.exp(languages.forward(cut, table))[:, 0]
    assert found == pytest.approx([total(SPACE + words[i]) for i in order])


def test_held_out_accuracy(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    model = languages.learn_languages(docs, ~held_out_fifth())
    found = languages.identify_languages(docs.where(held_out_fifth() & (F.length("text") > 20)), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_copies_of_a_text_teach_as_much_as_one(spark):
    texts = [("the house and the garden", "en"), ("the river is wide", "en"), ("das Haus und der Garten", "de")]
    once = spark.createDataFrame(texts, "text string, lang string")
    copies = once.crossJoin(spark.range(40_000)).drop("id")
    few, many = (languages.learn_languages(df, F.lit(True)) for df in (once, copies))
    assert many.languages == few.languages == ["de", "en"]
    assert np.allclose(many.chances, few.chances)


def test_odd_rows(spark):
    rows = [("the house and the garden", "en"), ("das Haus und der Garten", "de"), (None, "en"), ("x", None)]
    model = languages.learn_languages(spark.createDataFrame(rows * 3, "text string, lang string"), F.lit(True))
    odd = ["THE garden", None, "", "12 !?", "haus" * 5000, "漢字"]
    df = spark.createDataFrame(list(enumerate(odd)), "n int, text string").withColumn("score", F.lit("clash"))
    found = languages.identify_languages(df, model).orderBy("n").collect()
    assert [r.lang_pred for r in found][:5] == ["en", "und", "und", "und", "de"]
    assert all(0 <= r.score <= 1 for r in found)
    empty = spark.createDataFrame([], "text string, lang string")
    nothing = languages.learn_languages(empty, F.lit(True))
    assert {r.lang_pred for r in languages.identify_languages(df, nothing).collect()} == {"und"}


def test_languages_with_no_or_only_long_words(spark):
    rows = [("the house and the garden", "en"), ("12 34 !?", "xx"), ("² ½", "yy"), ("donaudampfschifffahrtsgesellschaftskapitän" * 2, "de")]
    model = languages.learn_languages(spark.createDataFrame(rows, "text string, lang string"), F.lit(True))
    assert model.languages == ["de", "en"]
    odd = spark.createDataFrame([(0, "5² ½"), (1, "Ⅷ ①"), (2, "dampfschifffahrt"), (3, "the garden")], "n int, text string")
    assert [r.lang_pred for r in languages.identify_languages(odd, model).orderBy("n").collect()] == ["und", "und", "de", "en"]
