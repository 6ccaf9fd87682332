import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from creditflow.operators import metrics as M
from creditflow.plans import modelling as MD
from creditflow.plans import preparation as P


@pytest.fixture(scope="module")
def trained(spark, sf_mid):
    return MD.train_forest_and_select(spark, sf_mid)


def _auc(df, score="prob"):
    s = df.select(F.col("flg_naopagou").alias("real"), F.col(score).alias("score"),
                  F.col("previsao").alias("previsto"))
    return M.roc_auc(s).first()["auc"]


def test_importances_are_a_distribution_without_the_label(trained):
    names = [n for n, _ in trained.importance]
    total = sum(v for _, v in trained.importance)
    assert abs(total - 1.0) < 1e-6
    assert len(names) == len(set(names))
    for leak in ["flg_naopagou", "vlr_entrada", "dias_atraso", "datainicioatraso"]:
        assert not any(n == leak or n.startswith(leak + "_") for n in names)
    assert any(n.startswith("CLUSTER_") for n in names)
    assert trained.selected and all(trained.importance[i][1] >= MD.IMPORTANCE_THRESHOLD
                                    for i in trained.selected)


def test_label_is_rejected_as_input(spark, sf_small):
    prepared, _ = P.prepare(spark, sf_small)
    from creditflow.operators.features import fit_one_hot
    with pytest.raises(ValueError):
        fit_one_hot(prepared, ["flg_naopagou"])


def test_segments_are_a_fixed_point(trained):
    st = trained.state
    feats = trained.feats
    train = feats.where("conjunto = 'treino'")
    centers = st.kmeans.clusterCenters()
    rows = train.select(vector_to_array("raw").alias("x"), "cluster").collect()
    label_of = st.segment_of_center
    by_label = {lab: [] for lab in label_of}
    for r in rows:
        by_label[r["cluster"]].append(np.array(r["x"]))
    for i, lab in enumerate(label_of):
        pts = np.stack(by_label[lab])
        assert np.allclose(pts.mean(axis=0), centers[i], rtol=1e-6, atol=1e-6)
    norms = sorted((float(np.linalg.norm(c)), label_of[i]) for i, c in enumerate(centers))
    assert [lab for _, lab in norms] == sorted(label_of)


def test_models_beat_the_floors(trained):
    spec = MD.ModelSpec()
    test = trained.feats.where("conjunto = 'teste'")
    assert _auc(MD.score("random_forest_all", trained.forest_all, test, trained)) >= 0.70
    for kind, floor in [("random_forest_selected", 0.70), ("logistic", 0.70), ("decision_tree", 0.65),
                        ("svm", 0.70)]:
        model = MD.fit_model(kind, trained, spec)
        scored = MD.score(kind, model, test, trained)
        assert _auc(scored, "margem" if kind == "svm" else "prob") >= floor, kind


def test_split_rows_never_leak_into_training(trained):
    train = {r[0] for r in trained.feats.where("conjunto = 'treino'").select("id_linha").collect()}
    test = {r[0] for r in trained.feats.where("conjunto = 'teste'").select("id_linha").collect()}
    assert train and test and not (train & test)


def test_saved_state_scores_identically(spark, trained, tmp_path_factory):
    from pyspark.ml.classification import DecisionTreeClassificationModel
    from creditflow.session import work_dir
    spec = MD.ModelSpec()
    tree = MD.fit_model("decision_tree", trained, spec)
    out = work_dir(spark, "saved_state_test")
    MD.save_models(spark, out, trained, {"decision_tree": tree})
    state, selected = MD.load_state(spark, out)
    loaded = DecisionTreeClassificationModel.load(f"{out}/decision_tree")
    assert selected == trained.selected
    test = trained.feats.where("conjunto = 'teste'")
    a = {r["id_linha"]: r["prob"] for r in MD.score("decision_tree", tree, test, trained).collect()}
    b = {r["id_linha"]: r["prob"] for r in MD.score("decision_tree", loaded, test, trained).collect()}
    assert a == b
    assert len(set(a.values())) <= 8


def test_feature_vectors_match_their_names(trained):
    size = trained.feats.select(F.size(vector_to_array("features"))).first()[0]
    assert size == len(trained.state.names)


def test_feature_matrix_width_and_one_hot_agree(spark, sf_small):
    fm = MD.feature_matrix_job(spark, sf_small)
    oh = MD.one_hot_encoding_job(spark, sf_small)
    width = fm.select(F.size("features")).distinct().collect()
    n_features = oh.select("indice").distinct().count()
    assert len(width) == 1 and width[0][0] == len(P.NUMERIC_INPUTS) + n_features
    row = fm.first()
    ones = sorted(r["indice"] for r in oh.where(F.col("id_linha") == row["id_linha"]).collect())
    got = [i - len(P.NUMERIC_INPUTS) for i, v in enumerate(row["features"])
           if i >= len(P.NUMERIC_INPUTS) and v == 1.0]
    assert got == ones


def test_training_partitions_follow_the_setting_alone(spark):
    for rows in (10, 5000):
        df = spark.range(rows).withColumnRenamed("id", MD.KEY)
        assert MD.spread_training_rows(df).rdd.getNumPartitions() == int(MD.TRAINING_PARTITIONS)


def test_partitions_of_large_training_tables_stay_bounded(spark, monkeypatch):
    monkeypatch.setattr(MD, "PARTITION_ROWS", 100)
    spread = MD.spread_training_rows(spark.range(5000).withColumnRenamed("id", MD.KEY))
    sizes = spread.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 50 and max(r["count"] for r in sizes) < 200 and sum(r["count"] for r in sizes) == 5000


def test_fits_read_stored_rows_instead_of_the_plan_that_made_them(trained):
    plan = trained.feats._jdf.queryExecution().analyzed().toString()
    assert "UDF" not in plan and "Join" not in plan
    assert not any(f.metadata for f in trained.feats.schema)


def test_segments_vectorise_only_rows_of_the_split_and_keep_them_in_memory(spark, sf_small):
    _, split = MD.modelling_rows(spark, sf_small)
    segments = MD.customer_segments(P.prepare(spark, sf_small)[0], split)
    assert segments.count() == split.count()
    assert "InMemoryRelation" in segments._jdf.queryExecution().withCachedData().toString()


def test_boosting_search_judges_on_every_training_row(spark, trained, monkeypatch):
    monkeypatch.setattr(MD, "SEARCH_ROWS", 150)
    rows = trained.feats.where("conjunto = 'treino'")
    train = MD.SM.stratified_folds(rows, MD.LABEL, MD.KEY, 5, MD.SEED, "fold")
    sizes = {r["fold"]: r["count"] for r in train.groupBy("fold").count().collect()}
    grid = [(name, params) for name, params in MD.GBT_GRID if params["rounds"] == 10 and params["depth"] == 3]
    found = MD.boosting_search(spark, train, grid, 5)
    assert len(found) == 5 * len(grid) and min(sizes.values()) > 150 / 5
    hits = [accuracy * sizes[fold] for _, fold, accuracy in found]
    assert np.allclose(hits, np.round(hits), atol=1e-6)


def test_boosting_search_covers_the_grid(spark, trained):
    rows = MD.grid_search(spark, "", "gbt", tm=trained).collect()
    assert len({r["parametros"] for r in rows}) == len(rows) == 48
    assert sum(r["melhor"] for r in rows) == 1
    assert max(r["media"] for r in rows) == next(r["media"] for r in rows if r["melhor"]) > 0.6


def test_segment_boxes_use_prepared_values(spark, sf_small):
    segments = {r["id_linha"]: r["cluster"] for r in MD.kmeans_segments_job(spark, sf_small).collect()}
    prepared = {r["id_linha"]: r["score_bv"] for r in P.prepare(spark, sf_small)[0].collect()}
    for r in MD.box_stats_by_cluster_job(spark, sf_small).where("coluna = 'score_bv'").collect():
        values = [prepared[i] for i, c in segments.items() if c == r["cluster"]]
        assert r["n"] == len(values) and r["q1"] == pytest.approx(np.percentile(values, 25))
