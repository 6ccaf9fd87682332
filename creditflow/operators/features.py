"""Feature encoding with MLlib stages, fitted on training rows only.

* One-hot: `StringIndexer` (alphabetical, so levels sort in binary order,
  with an extra slot for null and unseen values) followed by `OneHotEncoder`
  that drops only that extra slot: one indicator per level, none dropped,
  null or unseen gives all zeros.
* Standardisation: the numeric block is centred and divided by the
  population deviation of the training rows; the indicator block is only
  divided by its deviation, which keeps those vectors sparse. For every
  model here the missing shift is absorbed by an intercept or bias (trees
  are unaffected), so the fitted models are those of full z-scores.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL = "flg_naopagou"


def _idx(c):
    return f"_{c}_idx"


def _vec(c):
    return f"_{c}_ohe"


def fit_one_hot(train: DataFrame, categorical: list[str]) -> PipelineModel:
    if LABEL in categorical:
        raise ValueError("the label cannot be a model input")
    indexer = StringIndexer(inputCols=categorical, outputCols=[_idx(c) for c in categorical],
                            stringOrderType="alphabetAsc", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[_idx(c) for c in categorical],
                            outputCols=[_vec(c) for c in categorical], dropLast=True,
                            handleInvalid="error")
    return Pipeline(stages=[indexer, encoder]).fit(train)


def one_hot_names(model: PipelineModel, categorical: list[str]) -> list[str]:
    """Feature names coluna_level, in vector order."""
    labels = model.stages[0].labelsArray
    return [f"{c}_{level}" for c, levels in zip(categorical, labels) for level in levels]


def one_hot_levels(model: PipelineModel, categorical: list[str]) -> list[tuple[str, str]]:
    labels = model.stages[0].labelsArray
    return [(c, level) for c, levels in zip(categorical, labels) for level in levels]


def raw_vectors(df: DataFrame, onehot: PipelineModel, numeric: list[str],
                categorical: list[str], extra_vectors=(), out: str = "raw") -> DataFrame:
    """Numeric inputs (null as 0) followed by the indicators, one vector."""
    if LABEL in numeric:
        raise ValueError("the label cannot be a model input")
    filled = df.fillna(0.0, subset=numeric)
    enc = onehot.transform(filled)
    asm = VectorAssembler(inputCols=numeric + [_vec(c) for c in categorical] + list(extra_vectors),
                          outputCol=out)
    return asm.transform(enc).drop(*[_idx(c) for c in categorical], *[_vec(c) for c in categorical])


def as_array(df: DataFrame, vec: str, out: str) -> DataFrame:
    return df.withColumn(out, vector_to_array(vec))


@dataclass
class Scaling:
    """Training means and population deviations: per numeric column, and per
    dimension of the indicator vector."""
    numeric: dict[str, tuple[float, float]]
    indicator_std: list[float]

    @staticmethod
    def fit_numeric(train: DataFrame, numeric: list[str]) -> dict[str, tuple[float, float]]:
        """Mean and population deviation of the non-null values of each column."""
        aggs = []
        for c in numeric:
            aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
        row = train.agg(*aggs).first()
        return {c: (row[f"m_{c}"] or 0.0, row[f"s_{c}"] or 0.0) for c in numeric}

    @staticmethod
    def fit(train: DataFrame, numeric: list[str], indicators: str) -> "Scaling":
        num = Scaling.fit_numeric(train, numeric)
        summ = train.select(Summarizer.metrics("variance", "count")
                            .summary(F.col(indicators)).alias("s")).first()["s"]
        n = summ["count"]
        factor = (n - 1) / n if n > 1 else 0.0
        std = [math.sqrt(max(v * factor, 0.0)) for v in summ["variance"].toArray()]
        return Scaling(num, std)

    def zscores(self, df: DataFrame) -> DataFrame:
        """(value - mean) / deviation; 0 for a constant column; null stays null."""
        cols = []
        for c, (m, s) in self.numeric.items():
            z = (F.col(c) - F.lit(m)) / F.lit(s) if s > 0 else F.col(c) * F.lit(0.0)
            cols.append(z.alias(c))
        return df.select(*[c for c in df.columns if c not in self.numeric], *cols)

    def transform(self, df: DataFrame, indicators: str, out: str = "features") -> DataFrame:
        """z-scored numeric block followed by the deviation-scaled indicators."""
        inv = [1.0 / s if s > 0 else 0.0 for s in self.indicator_std]
        scaled = ElementwiseProduct(scalingVec=Vectors.dense(inv), inputCol=indicators,
                                    outputCol="_ind_scaled").transform(self.zscores(df))
        numeric = list(self.numeric)
        scaled = scaled.fillna(0.0, subset=numeric)
        return (VectorAssembler(inputCols=numeric + ["_ind_scaled"], outputCol=out)
                .transform(scaled).drop("_ind_scaled"))
