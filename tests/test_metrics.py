import random

import pytest

from creditflow.operators import metrics as M
from creditflow.plans import evaluation as E
from oracle import check_against_sql

SQL_CHECKED = ["accuracy_score", "confusion_counts", "roc_auc", "hard_label_auc",
               "classification_report", "error_metrics"]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_matches_sql_on_odd_tables(spark, odd_root, name):
    check_against_sql(spark, odd_root, E, name)


def _from_matrix(spark, tn, fp, fn, tp):
    rows = [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn + [(1, 1)] * tp
    return spark.createDataFrame([(r, p, float(p)) for r, p in rows], "real int, previsto int, score double")


def test_recorded_forest_metrics(spark):
    df = _from_matrix(spark, 1686, 792, 587, 1863)
    assert M.accuracy(df).first()["acuracia"] == pytest.approx(0.7202, abs=5e-5)
    assert M.roc_auc(df, "previsto").first()["auc"] == pytest.approx(0.7204, abs=5e-5)


def test_auc_matches_pairwise_count(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 1), 0, float(rnd.randint(0, 20))) for _ in range(300)]
    df = spark.createDataFrame(rows, "real int, previsto int, score double")
    pos = [s for r, _, s in rows if r == 1]
    neg = [s for r, _, s in rows if r == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert M.roc_auc(df, buckets=4).first()["auc"] == pytest.approx(wins / (len(pos) * len(neg)))


def test_leaderboard_has_three_scorers(spark, sf_small):
    board = {r["modelo"]: r for r in E.model_leaderboard_job(spark, sf_small).collect()}
    assert set(board) == {"ns_score", "score_bv", "grade"}
    for r in board.values():
        assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == r["n"]
