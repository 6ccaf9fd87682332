"""Random Fourier features: an explicit map whose inner products approximate
the Gaussian kernel exp(-gamma * |x - y|^2) (Rahimi and Recht, 2007), so a
linear SVM on the mapped vectors stands in for a kernel SVM at any scale."""

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fourier_weights(dim: int, gamma: float, components: int, seed: int):
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(dim, components))
    b = rng.uniform(0.0, 2 * math.pi, size=components)
    return w, b


def random_fourier(df: DataFrame, dim: int, gamma: float, components: int, seed: int,
                   col: str, out: str) -> DataFrame:
    """Adds `out` = sqrt(2/D) cos(W x + b) of vector column `col`.

    W and b are broadcast once; each Arrow batch is one matrix product."""
    w, b = fourier_weights(dim, gamma, components, seed)
    scale = math.sqrt(2.0 / components)
    weights = df.sparkSession.sparkContext.broadcast((w, b))

    @F.pandas_udf("array<double>")
    def project(xs: pd.Series) -> pd.Series:
        w_, b_ = weights.value
        if len(xs) == 0:
            return pd.Series([], dtype=object)
        x = np.stack(xs.to_numpy())
        z = scale * np.cos(x @ w_ + b_)
        return pd.Series(list(z))

    return (df.withColumn("_arr", vector_to_array(col))
            .withColumn(out, array_to_vector(project("_arr"))).drop("_arr"))
