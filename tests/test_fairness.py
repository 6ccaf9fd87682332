"""Calibration, treatment of groups and leads between models, on made-up scores and one whole run."""

import datetime as dt
import random
from itertools import combinations
from statistics import mean, variance

import pytest
from pyspark.sql import functions as F

from creditflow.plans import fairness
from creditflow.session import work_dir


def pooled(points):
    """Non-decreasing least-squares fit of (score, label), by pooling neighbours that fall."""
    by_score = {}
    for score, label in points:
        by_score.setdefault(score, []).append(label)
    blocks = []
    for score in sorted(by_score):
        blocks.append(([score], by_score[score]))
        while len(blocks) > 1 and mean(blocks[-2][1]) >= mean(blocks[-1][1]):
            scores, labels = blocks.pop()
            blocks[-1] = (blocks[-1][0] + scores, blocks[-1][1] + labels)
    return {score: mean(labels) for scores, labels in blocks for score in scores}


def test_calibration_is_the_best_rising_fit(spark):
    rng = random.Random(5)
    rows = [(i, int(rng.random() < s / 60), s / 40) for i in range(600) for s in [rng.randrange(41)]]
    scored = spark.createDataFrame(rows, "id_linha long, flg_naopagou int, prob_bruta double")
    expected = pooled([(p, y) for _, y, p in rows])
    got = fairness.calibrated(scored, work_dir(spark, "calibration")).collect()
    assert len(got) == 600
    for r in got:
        assert r.prob_calibrada == pytest.approx(expected[r.prob_bruta])


def test_groups_of_people(spark):
    day = dt.date(2018, 2, 28)
    rows = [("F ", "CASADO", None, "29/02/1988", day, 0, 0.7), ("F", None, "Outros", "28/02/1988", day, 0, 0.2),
            ("M", "CASADO", " ", "01/01/2020", day, 1, 0.5), (None, "SOLTEIRO", "Outros", "1988", day, 1, 0.9)]
    people = spark.createDataFrame(rows, "sexo string, estadocivil string, escolaridade string, prop_data_nascimento_titular string, "
                                   "datacadastro date, flg_naopagou int, prob_bruta double")
    got = {(r.coluna, r.grupo): tuple(r)[2:] for r in fairness.group_treatment(people).collect()}
    assert got["todos", None] == (4, 2, 2, 0.5, 0.5)
    assert got["sexo", "F"] == (2, 0, 1, 0.5, None)
    # Born on a leap day: not yet thirty on 28 February.
    assert got["idade", "20"] == (1, 0, 1, 1.0, None) and got["idade", "30"] == (1, 0, 0, 0.0, None)
    assert got["idade", None] == (2, 2, 1, None, 0.5) and got["escolaridade", None] == (2, 1, 1, 1.0, 1.0)
    for column in ("sexo", "estadocivil", "escolaridade", "idade"):
        assert [sum(v[i] for k, v in got.items() if k[0] == column) for i in range(3)] == [4, 2, 2]


def place(row, others):
    right = [(o < row[1]) if row[0] else (o > row[1]) for o in others]
    return (sum(right) + sum(o == row[1] for o in others) / 2) / len(others)


def test_leads_match_plain_counts(spark):
    rng = random.Random(9)
    labels = [int(rng.random() < 0.4) for _ in range(80)]
    models = {name: [round(rng.random() + y * lift, 1) for y in labels] for name, lift in (("a", 0.5), ("b", 0.2), ("c", 0.0))}
    rows = [(m, i, labels[i], s) for m, scores in models.items() for i, s in enumerate(scores)]
    got = {(r.modelo_a, r.modelo_b): r for r in fairness.model_leads(
        spark.createDataFrame(rows, "modelo string, id_linha long, real int, score double")).collect()}
    assert set(got) == set(combinations("abc", 2))
    places = {m: [place((y, s), [o for o, z in zip(scores, labels) if z != y]) for y, s in zip(labels, scores)] for m, scores in models.items()}
    for (a, b), r in got.items():
        apart = [[x - y for x, y, z in zip(places[a], places[b], labels) if z == label] for label in (0, 1)]
        error = sum(variance(d) / len(d) for d in apart) ** 0.5
        assert r.auc_a == pytest.approx(mean(p for p, y in zip(places[a], labels) if y))
        assert r.diferenca == pytest.approx(mean(apart[0])) == pytest.approx(mean(apart[1]))
        assert (r.erro_padrao, r.superior) == pytest.approx((error, r.diferenca + 1.96 * error))


def test_one_label_gives_no_numbers(spark):
    rows = [(m, i, 0, i / 3) for m in "ab" for i in range(3)]
    row = fairness.model_leads(spark.createDataFrame(rows, "modelo string, id_linha long, real int, score double")).first()
    assert tuple(row) == ("a", "b", None, None, None, None, None, None)


def test_every_row_is_scored_by_a_model_that_did_not_see_it(spark, sf_mid):
    scored = fairness.calibrated_default_scores_job(spark, sf_mid)
    total = scored.agg(F.count("*").alias("n"), F.count_distinct("id_linha").alias("ids"), F.avg("flg_naopagou").alias("rate"),
                       F.avg("prob_calibrada").alias("mean")).first()
    assert total.n == total.ids > 0 and total.mean == pytest.approx(total.rate)
    for label in (0, 1):
        sizes = [r["count"] for r in scored.where(F.col("flg_naopagou") == label).groupBy("dobra").count().collect()]
        assert len(sizes) == 3 and max(sizes) - min(sizes) <= 1
