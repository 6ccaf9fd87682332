"""Default-model training: balance, split, encode, segment, scale, select,
fit seven classifiers and compare them on the hold-out rows.

Every fitted step learns from the training rows only: the fill values of
the preparation recipe, the one-hot levels, the k-means segments, the
scaling, the forest used for feature selection and the models. Only small
statistics (means, deviations, levels, centroids, importances) and model
weights reach the driver; scoring is a distributed `transform`.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC,
                                       LogisticRegression, MultilayerPerceptronClassifier,
                                       RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions import boosting as B
from creditflow.functions import kernels as K
from creditflow.operators import features as FT
from creditflow.operators import metrics as M
from creditflow.operators import sampling as SM
from creditflow.operators import support_vectors as SV
from creditflow.plans import preparation as P
from creditflow.session import work_dir
from creditflow.sources.sinks import write_table
from creditflow.sources.tables import read_table

LABEL = "flg_naopagou"
KEY = "id_linha"
SEED = 42
K_SEGMENTS = 3
SEGMENT_LABELS = ["A", "B", "C"]
IMPORTANCE_THRESHOLD = 0.01
LOGISTIC_C = 10.0
SVM_C = 1.0
# Random Fourier features approximating the Gaussian kernel of the SVM.
RFF_COMPONENTS = 512
TEST_SHARE = 0.3
# Session setting for the fewest partitions of the training tables, and its default.
# On a cluster, set it to about the number of cores.
PARTITIONS_SETTING = "spark.creditflow.trainingPartitions"
TRAINING_PARTITIONS = "4"
# Most rows of a partition, about. A forest holds one number per row and feature in
# memory, 40 KB a row with ten thousand postal prefixes.
PARTITION_ROWS = 10_000
# Most training rows that the boosting search learns from; it is judged on all of them.
SEARCH_ROWS = 20_000


@dataclass
class ModelSpec:
    """Hyper-parameters of the default models."""
    forest_trees: int = 100
    forest_depth: int = 3
    forest_features_per_split: str = "5"
    tree_depth: int = 3
    mlp_hidden: tuple = (30, 30, 30)
    mlp_max_iter: int = 200
    gbt_rounds: int = 500
    gbt_depth: int = 2
    gbt_rate: float = 0.01


# ---------------------------------------------------------------- rows

def modelling_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(base table, split rows: id_linha, flg_naopagou, conjunto)."""
    base = read_table(spark, root, "base_analitica")
    kept, _ = P.kept_rows(base)
    out = work_dir(spark, "modelling_rows")
    labels = write_table(kept.select(KEY, LABEL), f"{out}/labels")
    balanced = SM.downsample_majority(labels, LABEL, KEY, SEED)
    return base, write_table(SM.split_train_test(balanced, KEY, TEST_SHARE, SEED), f"{out}/split")


def balanced_sample_job(spark: SparkSession, root: str) -> DataFrame:
    prepared, _ = P.prepare(spark, root)
    return SM.downsample_majority(prepared.select(KEY, LABEL), LABEL, KEY, SEED)


def train_test_split_job(spark: SparkSession, root: str) -> DataFrame:
    _, split = modelling_rows(spark, root)
    return split.select(KEY, LABEL, "conjunto")


# ---------------------------------------------------------------- fitted state

@dataclass
class FittedFeatures:
    prep: P.FittedPreparation
    onehot: object
    names: list[str]
    kmeans: object = None
    segment_of_center: list[str] = field(default_factory=list)
    scaling: FT.Scaling | None = None


def prepared_split(spark: SparkSession, root: str, base: DataFrame, split: DataFrame,
                   refit: bool = True):
    """Prepared rows of the split, with fills fitted on the training rows."""
    rows = base.join(split.select(KEY, "conjunto"), KEY, "inner")
    train_base = rows.where(F.col("conjunto") == "treino").drop("conjunto")
    fitted = P.fit(train_base) if refit else P.fit(base)
    prepared = P.apply_preparation(rows.drop("conjunto"), fitted, filter_rows=False)
    return prepared.join(split.select(KEY, "conjunto"), KEY, "inner"), fitted


def fit_segments(train_raw: DataFrame, k: int = K_SEGMENTS, seed: int = SEED):
    """K-means on the unscaled training vectors, run until no centroid moves by
    more than rounding, with segments labelled by increasing centroid norm."""
    km = KMeans(k=k, seed=seed, maxIter=1000, tol=1e-6, featuresCol="raw",
                predictionCol="_center").fit(train_raw)
    norms = [float(np.linalg.norm(c)) for c in km.clusterCenters()]
    order = sorted(range(len(norms)), key=lambda i: (norms[i], i))
    label_of = [""] * len(norms)
    for rank, i in enumerate(order):
        label_of[i] = SEGMENT_LABELS[rank] if rank < len(SEGMENT_LABELS) else f"S{rank}"
    return km, label_of


def assign_segments(df: DataFrame, km, label_of: list[str]) -> DataFrame:
    pairs = []
    for i, lab in enumerate(label_of):
        pairs += [F.lit(i), F.lit(lab)]
    out = km.transform(df).withColumn("cluster", F.element_at(F.create_map(*pairs), F.col("_center")))
    rank = {lab: r for r, lab in enumerate(sorted(label_of))}
    rpairs = []
    for lab, r in rank.items():
        rpairs += [F.lit(lab), F.lit(float(r))]
    return out.withColumn("_cluster_idx", F.element_at(F.create_map(*rpairs), F.col("cluster"))) \
              .drop("_center")


def fit_feature_state(train: DataFrame, fitted_prep: P.FittedPreparation) -> FittedFeatures:
    """Levels, segments and scaling learned from prepared training rows."""
    onehot = FT.fit_one_hot(train, P.CATEGORICAL_INPUTS)
    names = P.NUMERIC_INPUTS + FT.one_hot_names(onehot, P.CATEGORICAL_INPUTS)
    raw = FT.raw_vectors(train, onehot, P.NUMERIC_INPUTS, P.CATEGORICAL_INPUTS, out="raw")
    km, label_of = fit_segments(raw)
    state = FittedFeatures(fitted_prep, onehot, names + [f"CLUSTER_{lab}" for lab in sorted(label_of)],
                           km, label_of)
    enc = _indicators(train, state)
    state.scaling = FT.Scaling.fit(enc, P.NUMERIC_INPUTS, "_ind")
    return state


def _indicators(prepared: DataFrame, state: FittedFeatures) -> DataFrame:
    """Rows with the raw vector, segment and the indicator vector `_ind`
    (one-hot levels followed by the three segment indicators)."""
    raw = FT.raw_vectors(prepared, state.onehot, P.NUMERIC_INPUTS, P.CATEGORICAL_INPUTS, out="raw")
    seg = assign_segments(raw, state.kmeans, state.segment_of_center)
    k = len(state.segment_of_center)
    seg = seg.withColumn("_cluster_vec", _one_hot_index("_cluster_idx", k))
    enc = state.onehot.transform(seg.fillna(0.0, subset=P.NUMERIC_INPUTS))
    ind_cols = [FT._vec(c) for c in P.CATEGORICAL_INPUTS]
    return VectorAssembler(inputCols=ind_cols + ["_cluster_vec"], outputCol="_ind").transform(enc)


def _one_hot_index(col: str, size: int):
    from pyspark.ml.functions import array_to_vector
    return array_to_vector(F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                                       lambda i: F.when(i == F.col(col).cast("int"), 1.0).otherwise(0.0)))


def featurize(prepared: DataFrame, state: FittedFeatures, also: tuple[str, ...] = ()) -> DataFrame:
    """Scaled feature vectors of any prepared rows under a fitted state; columns listed in `also` stay."""
    prepared = prepared.select("*", *[F.col(c).alias(f"orig_{c}") for c in P.NUMERIC_INPUTS])
    enc = _indicators(prepared, state)
    feats = state.scaling.transform(enc, "_ind", "features")
    keep = [c for c in (KEY, LABEL, "conjunto", *also) if c in prepared.columns]
    return feats.select(*keep, "cluster", "features", "raw",
                        *[f"orig_{c}" for c in P.NUMERIC_INPUTS])


def build_features(spark: SparkSession, root: str, spec: ModelSpec | None = None,
                   rows: tuple[DataFrame, DataFrame] | None = None):
    """Split rows with scaled feature vectors and the fitted state. `rows` are
    those of `modelling_rows`, unless another base table and split are given."""
    base, split = rows or modelling_rows(spark, root)
    prepared, fitted_prep = prepared_split(spark, root, base, split)
    prepared = spread_training_rows(prepared).cache()
    state = fit_feature_state(prepared.where(F.col("conjunto") == "treino"), fitted_prep)
    feats = featurize(prepared, state).cache()
    return feats, state, feats.select(KEY, "conjunto", "cluster", "raw")


# ---------------------------------------------------------------- models

def _prob(df: DataFrame) -> DataFrame:
    prob = vector_to_array("probability")[1]
    return df.select(KEY, LABEL, prob.alias("prob"),
                     F.when(prob > 0.5, 1).when(prob < 0.5, 0).otherwise(
                         F.col("prediction").cast("int")).alias("previsao"))


def spread_training_rows(df: DataFrame) -> DataFrame:
    """Rows dealt out by key to partitions of bounded size, in key order.

    Forest bagging depends on the partitions, so their number follows from the
    setting and the number of rows alone, never from earlier steps."""
    least = int(df.sparkSession.conf.get(PARTITIONS_SETTING, TRAINING_PARTITIONS))
    parts = max(least, math.ceil(df.count() / PARTITION_ROWS))
    return df.repartition(parts, KEY).sortWithinPartitions(KEY)


def stored_training_rows(df: DataFrame, name: str) -> DataFrame:
    """Training rows written once, read back, spread and cached.

    A fit runs hundreds of short jobs. Each would carry the whole plan that made
    the rows, with every encoder and the name of every vector element."""
    plain = df.select([F.col(c).alias(c, metadata={}) for c in df.columns])
    return spread_training_rows(write_table(plain, work_dir(df.sparkSession, name))).cache()


def fit_forest(train: DataFrame, spec: ModelSpec, features: str = "features"):
    return RandomForestClassifier(featuresCol=features, labelCol=LABEL, numTrees=spec.forest_trees,
                                  maxDepth=spec.forest_depth,
                                  featureSubsetStrategy=spec.forest_features_per_split,
                                  impurity="gini", seed=SEED).fit(train)


def importances(model, names: list[str]) -> list[tuple[str, float]]:
    imp = model.featureImportances.toArray()
    return [(names[i], float(imp[i])) for i in range(len(names))]


def select_features(df: DataFrame, indices: list[int]) -> DataFrame:
    return VectorSlicer(inputCol="features", outputCol="selected", indices=indices).transform(df)


def random_fourier(df: DataFrame, dim: int, gamma: float, components: int = RFF_COMPONENTS,
                   seed: int = SEED, col: str = "selected", out: str = "rff") -> DataFrame:
    return K.random_fourier(df, dim, gamma, components, seed, col, out)


@dataclass
class TrainedModels:
    feats: DataFrame
    state: FittedFeatures
    forest_all: object
    importance: list[tuple[str, float]]
    selected: list[int]
    models: dict = field(default_factory=dict)


def train_forest_and_select(spark: SparkSession, root: str, spec: ModelSpec | None = None,
                            rows: tuple[DataFrame, DataFrame] | None = None):
    spec = spec or ModelSpec()
    feats, state, _ = build_features(spark, root, spec, rows)
    train = feats.where(F.col("conjunto") == "treino")
    forest = fit_forest(train, spec)
    imp = importances(forest, state.names)
    selected = [i for i, (_, v) in enumerate(imp) if v >= IMPORTANCE_THRESHOLD]
    feats = stored_training_rows(select_features(feats, selected), "training_rows")
    return TrainedModels(feats, state, forest, imp, selected)


def fit_model(kind: str, tm: TrainedModels, spec: ModelSpec, train: DataFrame | None = None,
              params: dict | None = None):
    """Fit one classifier on the selected features of `train`."""
    params = params or {}
    train = tm.feats.where(F.col("conjunto") == "treino") if train is None else train
    n = train.count()
    d = len(tm.selected)
    if kind == "random_forest_selected":
        return fit_forest(train, spec, "selected")
    if kind == "logistic":
        c = params.get("C", LOGISTIC_C)
        return LogisticRegression(featuresCol="selected", labelCol=LABEL, regParam=1.0 / (c * n),
                                  elasticNetParam=0.0, standardization=False, maxIter=200).fit(train)
    if kind == "decision_tree":
        return DecisionTreeClassifier(featuresCol="selected", labelCol=LABEL, maxDepth=spec.tree_depth,
                                      impurity="gini", seed=SEED).fit(train)
    if kind == "mlp":
        hidden = list(params.get("hidden", spec.mlp_hidden))
        return MultilayerPerceptronClassifier(featuresCol="selected", labelCol=LABEL,
                                              layers=[d] + hidden + [2], seed=SEED,
                                              maxIter=spec.mlp_max_iter).fit(train)
    if kind == "svm":
        c = params.get("C", SVM_C)
        kernel = params.get("kernel", "rbf")
        col = "selected"
        if kernel == "rbf":
            train = random_fourier(train, d, 1.0 / d)
            col = "rff"
        return (kernel, LinearSVC(featuresCol=col, labelCol=LABEL, regParam=1.0 / (c * n),
                                  standardization=False, maxIter=200).fit(train))
    if kind == "gbt":
        return GBTClassifier(featuresCol="selected", labelCol=LABEL,
                             maxIter=params.get("rounds", spec.gbt_rounds),
                             maxDepth=params.get("depth", spec.gbt_depth),
                             stepSize=params.get("rate", spec.gbt_rate),
                             minInstancesPerNode=params.get("min_node", 1),
                             subsamplingRate=params.get("subsample", 1.0),
                             lossType="logistic", seed=SEED).fit(train)
    raise ValueError(kind)


def score(kind: str, model, rows: DataFrame, tm: TrainedModels) -> DataFrame:
    """id_linha, flg_naopagou, prob (or margem for the SVM), previsao."""
    if kind == "random_forest_all":
        return _prob(model.transform(rows))
    if kind == "svm":
        kernel, svm = model
        d = len(tm.selected)
        x = random_fourier(rows, d, 1.0 / d) if kernel == "rbf" else rows
        col = "rff" if kernel == "rbf" else "selected"
        out = svm.setFeaturesCol(col).transform(x)
        margin = vector_to_array("rawPrediction")[1]
        return out.select(KEY, LABEL, margin.alias("margem"),
                          F.when(margin > 0, 1).otherwise(0).alias("previsao"))
    return _prob(model.transform(rows))


def _hold_out(tm: TrainedModels) -> DataFrame:
    return tm.feats.where(F.col("conjunto") == "teste")


def _model_job(kind: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        spec = ModelSpec()
        tm = train_forest_and_select(spark, root, spec)
        if kind == "random_forest_all":
            return score(kind, tm.forest_all, _hold_out(tm), tm)
        return score(kind, fit_model(kind, tm, spec), _hold_out(tm), tm)
    job.__name__ = f"{kind}_job"
    job.__doc__ = f"Fit the default {kind.replace('_', ' ')} on the training rows; score the hold-out."
    return job


random_forest_default_job = _model_job("random_forest_all")
random_forest_selected_job = _model_job("random_forest_selected")
logistic_default_job = _model_job("logistic")
decision_tree_default_job = _model_job("decision_tree")
mlp_default_job = _model_job("mlp")
svm_default_job = _model_job("svm")
gbt_default_job = _model_job("gbt")


def feature_importances_job(spark: SparkSession, root: str) -> DataFrame:
    tm = train_forest_and_select(spark, root)
    return spark.createDataFrame(tm.importance, "feature string, importancia double")


def importance_selection_job(spark: SparkSession, root: str) -> DataFrame:
    tm = train_forest_and_select(spark, root)
    rows = [tm.importance[i] for i in tm.selected]
    return spark.createDataFrame(rows, "feature string, importancia double")


def customer_segments(prepared: DataFrame, split: DataFrame) -> DataFrame:
    """id_linha, conjunto and cluster of the split rows, by the vectors of the
    feature matrix; the centroids come from the training rows."""
    onehot = FT.fit_one_hot(prepared, P.CATEGORICAL_INPUTS)
    rows = prepared.join(split.select(KEY, "conjunto"), KEY)
    raw = FT.raw_vectors(rows, onehot, P.NUMERIC_INPUTS, P.CATEGORICAL_INPUTS, out="raw").select(KEY, "conjunto", "raw")
    raw = raw.cache()
    km, label_of = fit_segments(raw.where(F.col("conjunto") == "treino"))
    return assign_segments(raw, km, label_of).select(KEY, "conjunto", "cluster")


def kmeans_segments_job(spark: SparkSession, root: str) -> DataFrame:
    _, split = modelling_rows(spark, root)
    prepared = write_table(_prepared(spark, root), work_dir(spark, "kmeans_segments"))
    return customer_segments(prepared, split)


def box_stats_by_cluster_job(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of the prepared values in each customer segment."""
    from creditflow.operators.stats import unpivot
    from creditflow.plans.profiling import box_numbers
    _, split = modelling_rows(spark, root)
    prepared = write_table(_prepared(spark, root), work_dir(spark, "box_stats_by_cluster"))
    rows = prepared.join(customer_segments(prepared, split).select(KEY, "cluster"), KEY)
    cols = ["limite", "score_bv", "tempoempregado", "tempomoradiaanos"]
    long = unpivot(rows, cols, lambda c: F.col(c), keep=("cluster",)).where(F.col("valor").isNotNull())
    return box_numbers(long, by=("cluster", "coluna"))


MODEL_KINDS = ["random_forest_all", "random_forest_selected", "logistic", "decision_tree", "mlp",
               "svm", "gbt"]


def hold_out_scores(tm: TrainedModels, fitted: dict) -> DataFrame:
    """modelo, id_linha, real, score (probability or margin) and previsto of every hold-out row under every model."""
    test = _hold_out(tm)
    scored = None
    for kind in MODEL_KINDS:
        model = tm.forest_all if kind == "random_forest_all" else fitted[kind]
        s = score(kind, model, test, tm)
        sc = "margem" if kind == "svm" else "prob"
        s = s.select(F.lit(kind).alias("modelo"), KEY, F.col(LABEL).alias("real"),
                     F.col(sc).alias("score"), F.col("previsao").alias("previsto"))
        scored = s if scored is None else scored.unionByName(s)
    return scored


def compare_models(tm: TrainedModels, fitted: dict) -> DataFrame:
    scored = write_table(hold_out_scores(tm, fitted), work_dir(tm.feats.sparkSession, "hold_out_scores"))
    return M.leaderboard(scored.drop(KEY)).withColumnRenamed("n", "n_teste")


def fit_models(tm: TrainedModels, spec: ModelSpec) -> dict:
    """Every model but the forest on all features, fitted at the same time: each one's many short jobs leave cores idle."""
    kinds = [kind for kind in MODEL_KINDS if kind != "random_forest_all"]
    with ThreadPoolExecutor(max_workers=len(kinds)) as pool:
        return dict(zip(kinds, pool.map(lambda kind: fit_model(kind, tm, spec), kinds), strict=True))


def train_default_model_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The modelling job end to end; saves the fitted models and writes the leaderboard."""
    out = out or work_dir(spark, "train_default_model")
    spec = ModelSpec()
    tm = train_forest_and_select(spark, root, spec)
    fitted = fit_models(tm, spec)
    save_models(spark, out, tm, fitted)
    board = compare_models(tm, fitted)
    return write_table(board, f"{out}/leaderboard")


def save_models(spark: SparkSession, out: str, tm: TrainedModels, fitted: dict) -> None:
    """Fitted preparation values, encoders, segments, scaling and models."""
    import json
    st = tm.state
    meta = {"prep": json.loads(st.prep.to_json()), "names": st.names, "selected": tm.selected,
            "segments": st.segment_of_center, "numeric_scaling": st.scaling.numeric,
            "indicator_std": st.scaling.indicator_std}
    spark.createDataFrame([(json.dumps(meta, ensure_ascii=False),)], "state string") \
        .write.text(f"{out}/state")
    st.onehot.save(f"{out}/onehot")
    st.kmeans.save(f"{out}/kmeans")
    tm.forest_all.save(f"{out}/random_forest_all")
    for kind, model in fitted.items():
        if kind == "svm":
            model[1].save(f"{out}/svm_{model[0]}")
        else:
            model.save(f"{out}/{kind}")


# ---------------------------------------------------------------- encodings of the prepared table

def _prepared(spark: SparkSession, root: str) -> DataFrame:
    prepared, _ = P.prepare(spark, root)
    return prepared


def one_hot_levels_table(prepared: DataFrame) -> DataFrame:
    """(coluna, valor, feature, indice) of every level, columns in input
    order and levels in binary order. Its size is the number of distinct
    levels, which the 4-digit postal prefix bounds to ten thousand."""
    from creditflow.operators.stats import unpivot
    from creditflow.sources.tables import bounded_broadcast
    order = {c: i for i, c in enumerate(P.CATEGORICAL_INPUTS)}
    pairs = []
    for c, i in order.items():
        pairs += [F.lit(c), F.lit(i)]
    long = unpivot(prepared, P.CATEGORICAL_INPUTS, lambda c: F.col(c))
    levels = (long.where(F.col("valor").isNotNull()).select("coluna", "valor").distinct()
              .withColumn("_o", F.element_at(F.create_map(*pairs), F.col("coluna"))))
    from pyspark.sql import Window
    w = Window.orderBy("_o", "valor")
    levels = levels.withColumn("indice", (F.row_number().over(w) - 1).cast("int")) \
        .withColumn("feature", F.concat_ws("_", "coluna", "valor")).drop("_o")
    return bounded_broadcast(levels.cache())


def one_hot_encoding_job(spark: SparkSession, root: str) -> DataFrame:
    """The indicator set to 1 for each (row, categorical input) with a value."""
    from creditflow.operators.stats import unpivot
    prepared = _prepared(spark, root)
    levels = one_hot_levels_table(prepared)
    long = unpivot(prepared, P.CATEGORICAL_INPUTS, lambda c: F.col(c), keep=(KEY,))
    return (long.where(F.col("valor").isNotNull()).join(levels, ["coluna", "valor"], "inner")
            .select(KEY, "coluna", "feature", "indice"))


def standardize_numeric_job(spark: SparkSession, root: str) -> DataFrame:
    """z of each numeric input with the mean and population deviation of all prepared rows."""
    from creditflow.operators.stats import unpivot
    prepared = _prepared(spark, root)
    z = FT.Scaling.fit_numeric(prepared, P.NUMERIC_INPUTS)
    scaled = FT.Scaling(z, []).zscores(prepared.select(KEY, *P.NUMERIC_INPUTS))
    return unpivot(scaled, P.NUMERIC_INPUTS, lambda c: F.col(c), keep=(KEY,)) \
        .select(KEY, "coluna", F.col("valor").alias("z"))


def feature_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Unscaled numeric inputs (null as 0) then the indicators, as a list of doubles."""
    prepared = _prepared(spark, root)
    onehot = FT.fit_one_hot(prepared, P.CATEGORICAL_INPUTS)
    raw = FT.raw_vectors(prepared, onehot, P.NUMERIC_INPUTS, P.CATEGORICAL_INPUTS, out="raw")
    return raw.select(KEY, LABEL, vector_to_array("raw").alias("features"))


# ---------------------------------------------------------------- saved model scoring

def load_state(spark: SparkSession, path: str) -> tuple[FittedFeatures, list[int]]:
    import json
    from pyspark.ml import PipelineModel
    from pyspark.ml.clustering import KMeansModel
    meta = json.loads(spark.read.text(f"{path}/state").first()[0])
    prep = P.FittedPreparation(meta["prep"]["renda_mean"], meta["prep"]["score_mean"],
                               meta["prep"]["modes"])
    scaling = FT.Scaling({k: tuple(v) for k, v in meta["numeric_scaling"].items()},
                         meta["indicator_std"])
    state = FittedFeatures(prep, PipelineModel.load(f"{path}/onehot"), meta["names"],
                           KMeansModel.load(f"{path}/kmeans"), meta["segments"], scaling)
    return state, meta["selected"]


def saved_network(spark: SparkSession, path: str) -> tuple[P.FittedPreparation, Callable[..., DataFrame]]:
    """Fill values and scoring function of the network saved at `path`.

    The function takes prepared rows and the names of other columns to keep."""
    from pyspark.ml.classification import MultilayerPerceptronClassificationModel
    state, selected = load_state(spark, path)
    model = MultilayerPerceptronClassificationModel.load(f"{path}/mlp")

    def scored(prepared: DataFrame, *also: str) -> DataFrame:
        return model.transform(select_features(featurize(prepared, state, also), selected))

    return state.prep, scored


def saved_network_scores(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """id_linha, flg_naopagou, prob and previsao of analysis rows under the network saved at `path`."""
    fills, scored = saved_network(spark, path)
    return _prob(scored(P.apply_preparation(rows, fills, filter_rows=False)))


def score_base_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit the chosen network, save it, load it back and score every prepared row."""
    out = out or work_dir(spark, "score_base")
    spec = ModelSpec()
    tm = train_forest_and_select(spark, root, spec)
    mlp = fit_model("mlp", tm, spec)
    save_models(spark, f"{out}/model", tm, {"mlp": mlp})
    base = read_table(spark, root, "base_analitica")
    rows = base.join(_prepared(spark, root).select(KEY), KEY, "left_semi")
    scored = saved_network_scores(spark, f"{out}/model", rows).select(KEY, "prob", "previsao")
    return write_table(scored, f"{out}/scores")


# ---------------------------------------------------------------- grid searches

MLP_GRID = [("camadas=1", {"hidden": (1,)}), ("camadas=5", {"hidden": (5,)}),
            ("camadas=10", {"hidden": (10,)}), ("camadas=5,5", {"hidden": (5, 5)})]
GBT_GRID = [(f"arvores={t},profundidade={d},min_divisao={m},taxa={r},amostra={s}",
             {"rounds": t, "depth": d, "min_node": max(1, m // 2), "rate": r, "subsample": float(s)})
            for t in (10, 100, 300) for d in (3, 10) for m in (2, 10) for r in (0.001, 0.1)
            for s in (0.5, 1)]
SVM_GRID = [(f"kernel={k},C={c}", {"kernel": k, "C": float(c)})
            for k in ("rbf", "linear") for c in (10, 1000)]
SEARCHES = {"mlp": ("mlp", MLP_GRID, 3), "gbt": ("gbt", GBT_GRID, 5), "svm": ("svm", SVM_GRID, 5)}


def _fold_accuracy(kind, tm, spec, params, train, held) -> float:
    pred = fit_model(kind, tm, spec, train=train, params=params).transform(held)
    row = pred.agg(F.avg((F.col("prediction") == F.col(LABEL)).cast("double"))).first()
    return float(row[0])


def support_vector_search(train: DataFrame, dim: int, grid: list, k: int) -> list[tuple[str, int, float]]:
    """Fold accuracies (setting, fold, accuracy) of all support vector settings, fitted together on all rows.

    `train` has the fold of every training row."""
    fourier = K.fourier_weights(dim, 1.0 / dim, RFF_COMPONENTS, SEED)
    tasks = [(name, SV.Machine(p["kernel"], p["C"], f)) for name, p in grid for f in range(k)]
    machines = [m for _, m in tasks]
    blocks = SV.row_blocks(train, "selected", LABEL)
    SV.fit_together(blocks, machines, fourier)
    accuracies = SV.fold_accuracies(blocks, machines, fourier)
    blocks.unpersist()
    return [(name, m.fold, accuracy) for (name, m), accuracy in zip(tasks, accuracies, strict=True)]


def boosting_search(spark: SparkSession, train: DataFrame, grid: list, k: int) -> list[tuple[str, int, float]]:
    """Fold accuracies (setting, fold, accuracy) of all boosting settings.

    `train` has the fold of every training row. Settings that differ only in
    the number of trees share one fit. Each fit is one task and learns from the
    rows of the other folds among the same SEARCH_ROWS; every row of its fold
    is then scored, wherever it lies."""
    train = train.select(KEY, LABEL, "fold", vector_to_array("selected").alias("x")).cache()
    sample = SM.lowest(train, SEARCH_ROWS, KEY, SEED, "search").toPandas().sort_values(KEY)
    values, label, fold = np.stack(sample["x"]), sample[LABEL].to_numpy(), sample["fold"].to_numpy()
    cuts = B.bin_cuts(values)
    bins = B.binned(values, cuts)
    rounds = sorted({p["rounds"] for _, p in grid})
    shared = ["depth", "min_node", "rate", "subsample"]
    models = sorted({tuple(p[c] for c in shared) for _, p in grid})
    tasks = spark.createDataFrame([(i, f) for i in range(len(models)) for f in range(k)], "model int, fold int")

    def fit(batches):
        for batch in batches:
            for m in batch.itertuples(index=False):
                learn = fold != m.fold
                trees = B.boosted_trees(bins[learn], label[learn], rounds[-1], *models[m.model], SEED)
                yield pd.DataFrame({"model": [m.model], "fold": [m.fold], "trees": [pickle.dumps(trees)]})

    fitted = tasks.repartition(len(models) * k).mapInPandas(fit, "model int, fold int, trees binary").cache()
    fitted.count()  # all at once, not model by model
    names = {(*(p[c] for c in shared), p["rounds"]): name for name, p in grid}
    results = []
    for i, model in enumerate(models):
        trees = {r["fold"]: bytes(r["trees"]) for r in fitted.where(F.col("model") == i).collect()}

        def score(batches, trees=trees, depth=model[0]):
            loaded = {f: pickle.loads(t) for f, t in trees.items()}
            for batch in batches:
                for f, held in batch.groupby("fold"):
                    hits = B.boosted_hits(loaded[f], B.binned(np.stack(held["x"]), cuts), held[LABEL].to_numpy(),
                                          rounds, depth)
                    yield pd.DataFrame({"fold": f, "rounds": rounds, "hits": hits, "n": len(held)})

        scored = train.select(LABEL, "fold", "x").mapInPandas(score, "fold int, rounds int, hits long, n long")
        results += [(names[(*model, r["rounds"])], r["fold"], r["hits"] / r["n"])
                    for r in scored.groupBy("fold", "rounds").agg(F.sum("hits").alias("hits"), F.sum("n").alias("n")).collect()]
    fitted.unpersist()
    train.unpersist()
    return results


def grid_search(spark: SparkSession, root: str, search: str, parallelism: int = 8,
                tm: TrainedModels | None = None) -> DataFrame:
    """Stratified k-fold accuracy of every setting on the training rows, then
    a refit of the best setting on all of them, which is saved. Fits run
    concurrently from a thread pool, each itself a distributed job; those of
    boosting are tasks of one job, and support vector machines take their steps
    together."""
    kind, grid, k = SEARCHES[search]
    spec = ModelSpec()
    tm = tm or train_forest_and_select(spark, root, spec)
    rows = tm.feats.where(F.col("conjunto") == "treino")
    train = stored_training_rows(SM.stratified_folds(rows.select(KEY, LABEL, "selected"), LABEL, KEY, k, SEED, "fold"), "folds")
    tasks = [(name, params, f) for name, params in grid for f in range(k)]

    def run(task):
        name, params, f = task
        return name, f, _fold_accuracy(kind, tm, spec, params, train.where(F.col("fold") != f),
                                       train.where(F.col("fold") == f))

    if kind == "gbt":
        results = boosting_search(spark, train, grid, k)
    elif kind == "svm":
        results = support_vector_search(train, len(tm.selected), grid, k)
    else:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            results = list(pool.map(run, tasks))
    train.unpersist()
    rows = []
    for name, _ in grid:
        accs = [a for n, _, a in results if n == name]
        mean = float(np.mean(accs))
        rows.append((name, mean, float(np.std(accs))))
    best = max(range(len(rows)), key=lambda i: (rows[i][1], -i))
    model = fit_model(kind, tm, spec, params=grid[best][1])
    (model[1] if kind == "svm" else model).save(f"{work_dir(spark, 'grid_search')}/{kind}")
    return spark.createDataFrame([(n, m, s, i == best) for i, (n, m, s) in enumerate(rows)],
                                 "parametros string, media double, desvio double, melhor boolean")


def grid_search_mlp_job(spark: SparkSession, root: str) -> DataFrame:
    return grid_search(spark, root, "mlp")


def grid_search_gbt_job(spark: SparkSession, root: str) -> DataFrame:
    return grid_search(spark, root, "gbt")


def grid_search_svm_job(spark: SparkSession, root: str) -> DataFrame:
    return grid_search(spark, root, "svm")


def cv_report_job(spark: SparkSession, root: str) -> DataFrame:
    """All three searches in one report with a two-deviation band.

    They run at the same time: each one's many short jobs leave cores idle."""
    tm = train_forest_and_select(spark, root)
    with ThreadPoolExecutor(max_workers=len(SEARCHES)) as pool:
        found = list(pool.map(lambda search: grid_search(spark, root, search, tm=tm).withColumn("busca", F.lit(search)), SEARCHES))
    out = found[0].unionByName(found[1]).unionByName(found[2])
    return out.select("busca", "parametros", "media",
                      (F.col("media") - 2 * F.col("desvio")).alias("inferior"),
                      (F.col("media") + 2 * F.col("desvio")).alias("superior"), "melhor")
