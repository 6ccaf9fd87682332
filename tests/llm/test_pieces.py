"""Encoding and decoding against the SentencePiece library."""

import os
import random

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from creditflow.llm import pieces

ALPHABET = "aaabbbc  ▁\n\tthe é漢字🎉\x00eE<0x0A></s>=-"


def odd_texts():
    rng = random.Random(4)
    texts = ["".join(rng.choices(ALPHABET, k=rng.randint(0, 40))) for _ in range(1500)]
    return [*texts, None, "", " ", "  x", "▁", "a" * 3000, "ab" * 999, "=\"" * 99, "hahaha" * 50, "the same", "the same"]


def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_ids_and_texts_equal_the_library(spark, monkeypatch):
    texts, known = odd_texts(), library()
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string").withColumn("ids", F.lit("clash"))
    found = pieces.decode(pieces.encode(df)).orderBy("n").collect()
    assert [r.ids for r in found] == [known.encode(t or "", num_threads=1) for t in texts]
    assert [r.decoded for r in found] == [known.decode(r.ids) for r in found]


def test_long_texts_are_encoded_in_sections(monkeypatch):
    monkeypatch.setattr(pieces, "BLOCK_CHARACTERS", 50)
    text = pieces.SPACE + "some words   and more of them, again and again ".replace(" ", pieces.SPACE) * 20
    parts = list(pieces._sections(text))
    assert len(parts) > 5 and "".join(parts) == text
    model = pieces.PieceModel.load()
    whole, split = (pieces.encode_texts(model, t)[0] for t in ([text], parts))
    assert np.array_equal(whole, split)


def test_decoding_ids_of_any_kind(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, None), (3, []), (4, [3 + 0xE9])], "n int, ids array<int>")
    assert [r.decoded for r in pieces.decode(df).orderBy("n").collect()] == ["", "", "", "�"]
