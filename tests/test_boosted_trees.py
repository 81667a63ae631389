"""Boosted trees against MLlib's, and how many passes tuning takes."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from tickforge.operators import modeling

FEATURES = ["x1", "x2", "x3"]


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows with three unrelated features of at most 32 values, so that every value has its own bin."""
    x = np.random.default_rng(5).integers(-15, 16, size=(500, 3)) / 8
    y = 3 * x[:, 0] + np.sin(3 * x[:, 1]) + x[:, 1] * x[:, 2] + 100
    data = [(i, *map(float, v), float(label)) for i, (v, label) in enumerate(zip(x, y))]
    return spark.createDataFrame(data, "position long, x1 double, x2 double, x3 double, label double").cache()


def test_trees_predict_what_mllib_predicts(spark, rows):
    ours = modeling.fit_pipeline(rows, FEATURES, modeling.gbt_estimator("label", 3, 8)).transform(rows)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    theirs = GBTRegressor(maxDepth=3, maxIter=8, seed=42).fit(vectors).transform(vectors)
    found, expected = ({r.position: r.prediction for r in df.collect()} for df in (ours, theirs))
    assert found == pytest.approx(expected, rel=1e-9)


def test_all_folds_and_depths_grow_in_the_same_passes(spark, rows):
    spark.sparkContext.setJobGroup("tuning", "tuning")
    try:
        tuned = modeling.tune_gbt(rows, FEATURES, modeling.ModelSpec(max_depths=(2, 3), max_iters=(2, 10), cv_folds=5))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(tuned.avg_rmse) == 4 and tuned.avg_rmse[3] == min(tuned.avg_rmse)
    # One pass for each level of the deepest tree, and a few to sort rows into bins and to read the errors.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("tuning")) <= 10 * 3 + 15
