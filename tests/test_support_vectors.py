import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from creditflow.plans import modelling as MD


@pytest.fixture(scope="module")
def rows(spark):
    """Two inputs whose sum tells the label, with some labels turned over, and a third without meaning."""
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 3))
    label = (x[:, 0] + x[:, 1] > 0.3) ^ (rng.random(600) < 0.1)
    made = [(i, int(y), i % 5, v.tolist()) for i, (v, y) in enumerate(zip(x, label, strict=True))]
    df = spark.createDataFrame(made, f"{MD.KEY} long, {MD.LABEL} int, fold int, x array<double>")
    return df.withColumn("selected", array_to_vector("x")).repartition(3).cache()


def test_search_takes_its_steps_together(spark, rows):
    sc = spark.sparkContext
    sc.setJobGroup("support_vector_search", "")
    found = MD.support_vector_search(rows, 3, MD.SVM_GRID, 5)
    jobs = len(sc.statusTracker().getJobIdsForGroup("support_vector_search"))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted((name, fold) for name, fold, _ in found) == sorted((name, f) for name, _ in MD.SVM_GRID for f in range(5))
    assert jobs < 200  # twenty fits on their own take thousands
    linear = [accuracy for name, _, accuracy in found if "linear" in name]
    assert min(linear) > 0.75 and all(round(a * 120, 6).is_integer() for a in linear)
    assert np.mean([accuracy for _, _, accuracy in found]) > 0.7
