"""Pooled regressors of the next price on the indicators.

Both families are fitted over every row they are given, distributed over the
cluster: elastic-net linear regression (intercept, standardisation, squared
error), tuned by an exact solver, and gradient-boosted trees (squared loss, step
0.1, 32 bins, all features and rows per tree), of which all folds and depths grow
together.  Cross-validation uses a fold column, so folds are repeatable; by default
a row's fold is its position in its series mod k.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators import boosted_trees, elastic_net
from tickforge.operators.boosted_trees import BoostedTrees, TreeRegressor
from tickforge.operators.moments import collected_moments

LINEAR = "LinearRegression"
TREES = "GBTRegressor"
MODEL_ORDER = (LINEAR, TREES)


@dataclass(frozen=True)
class ModelSpec:
    """Search grids and training settings of both model families."""

    reg_params: tuple[float, ...] = (0.01, 0.1)
    elastic_net_params: tuple[float, ...] = (0.0, 0.5)
    max_depths: tuple[int, ...] = (3, 5)
    max_iters: tuple[int, ...] = (20, 50)
    cv_folds: int = 3
    gbt_seed: int = 42
    #: Has no effect: all fits of a search share their passes over the rows.
    parallelism: int = 4

    def __post_init__(self) -> None:
        if self.cv_folds < 2:
            raise ValueError("cv_folds must be at least 2")
        if not self.reg_params or not self.elastic_net_params or not self.max_depths or not self.max_iters:
            raise ValueError("every search grid needs at least one value")


DEFAULT_MODELS = ModelSpec()


def assembler(feature_cols: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(feature_cols), outputCol="features", handleInvalid="skip")


def assemble_features(rows: DataFrame, feature_cols: Sequence[str], keys: Sequence[str] = ("asset_id",), label_col: str = "label") -> DataFrame:
    """Each row's indicators as one ordered ``array<double>`` next to its label (rows with null/NaN skipped)."""
    packed = assembler(feature_cols).transform(rows)
    return packed.select(*keys, "ts", vector_to_array("features").alias("features"), label_col)


def linear_estimator(label_col: str = "label", reg_param: float = 0.0, elastic_net_param: float = 0.0) -> LinearRegression:
    return LinearRegression(featuresCol="features", labelCol=label_col, regParam=reg_param, elasticNetParam=elastic_net_param)


def gbt_estimator(label_col: str = "label", max_depth: int = 5, max_iter: int = 20, seed: int = 42) -> TreeRegressor:
    """Boosted trees over all features and rows.  No step of such a fit is random, so every ``seed`` gives the same trees."""
    return TreeRegressor(label_col, max_depth, max_iter)


def fit_pipeline(train: DataFrame, feature_cols: Sequence[str], estimator: LinearRegression | TreeRegressor) -> PipelineModel | BoostedTrees:
    if isinstance(estimator, TreeRegressor):
        return estimator.fit(train, feature_cols)
    return Pipeline(stages=[assembler(feature_cols), estimator]).fit(train)


def linear_terms(spark: SparkSession, model: PipelineModel | elastic_net.LinearModel, feature_cols: Sequence[str]) -> DataFrame:
    """The fitted linear model as ``term, coefficient`` rows: 'intercept', then one per feature."""
    lr = model.stages[-1] if isinstance(model, PipelineModel) else model
    rows = [("intercept", float(lr.intercept))] + [(c, float(w)) for c, w in zip(feature_cols, np.asarray(lr.coefficients))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def with_folds(train: DataFrame, folds: int, position_col: str = "position", fold_col: str = "fold") -> DataFrame:
    return train.withColumn(fold_col, (F.col(position_col) % F.lit(folds)).cast("int"))


class TooFewFoldsError(ValueError):
    """Raised when the training rows fill fewer than two folds."""


@dataclass
class Tuned:
    model: elastic_net.LinearModel | BoostedTrees
    grid: list[dict]
    avg_rmse: list[float]
    best_index: int


def tune_linear(train: DataFrame, feature_cols: Sequence[str], spec: ModelSpec = DEFAULT_MODELS, label_col: str = "label") -> Tuned:
    """Cross-validate ``regParam x elasticNetParam`` (regParam varying slowest); refit the best on all rows.

    Folds without rows are left out of the mean error.
    """
    parts = collected_moments(with_folds(train, spec.cv_folds), "fold", feature_cols, label_col)
    if len(parts) < 2:
        raise TooFewFoldsError("cross-validation needs complete training rows in at least two folds")
    grid = [{"regParam": float(r), "elasticNetParam": float(e)} for r in spec.reg_params for e in spec.elastic_net_params]
    errors = []
    for point in grid:
        folds = [
            elastic_net.fit([m for k, m in parts.items() if k != held_out], feature_cols, *point.values()).rmse(parts[held_out])
            for held_out in parts
        ]
        errors.append(sum(folds) / len(folds))
    best = min(range(len(grid)), key=lambda i: (errors[i], i))
    return Tuned(elastic_net.fit(parts.values(), feature_cols, *grid[best].values()), grid, errors, best)


def tune_gbt(train: DataFrame, feature_cols: Sequence[str], spec: ModelSpec = DEFAULT_MODELS, label_col: str = "label") -> Tuned:
    """Cross-validate ``maxDepth x maxIter`` (depth varying slowest); refit the best on all rows.

    Boosting adds one tree after another, so the first trees of a long run are the
    shorter run.  Each fold and depth is fitted once with the most trees, and the
    error after each tree count is read from that fit.  The fits on all rows grow in
    the same passes.  Folds without rows are left out of the mean error.
    """
    depths, counts = [int(x) for x in spec.max_depths], [int(x) for x in spec.max_iters]
    squared, models = boosted_trees.fit_folds(with_folds(train, spec.cv_folds), "fold", feature_cols, label_col, depths, max(counts))
    if not models:
        raise TooFewFoldsError("cross-validation needs complete training rows in at least two folds")
    errors = np.sqrt(squared[:, :, [n - 1 for n in counts]]).mean(axis=1).ravel().tolist()
    grid = [{"maxDepth": d, "maxIter": n} for d in depths for n in counts]
    best = min(range(len(grid)), key=lambda i: (errors[i], i))
    return Tuned(models[best // len(counts)].first(grid[best]["maxIter"]), grid, errors, best)


def cv_table(spark: SparkSession, tuned: Tuned, kind: str) -> DataFrame:
    """The cross-validation scores as a table, one row per grid point."""
    if kind == LINEAR:
        rows = [(i, float(g["regParam"]), float(g["elasticNetParam"]), m) for i, (g, m) in enumerate(zip(tuned.grid, tuned.avg_rmse))]
        schema = "grid_index int, reg_param double, elastic_net_param double, avg_rmse double"
        return spark.createDataFrame(rows, schema)
    rows = [(int(g["maxDepth"]), int(g["maxIter"]), m, i == tuned.best_index) for i, (g, m) in enumerate(zip(tuned.grid, tuned.avg_rmse))]
    return spark.createDataFrame(rows, "max_depth int, max_iter int, avg_rmse double, chosen boolean")


def params_text(tuned: Tuned, kind: str) -> str:
    g = tuned.grid[tuned.best_index]
    if kind == LINEAR:
        return f"regParam={float(g['regParam'])},elasticNetParam={float(g['elasticNetParam'])}"
    return f"maxDepth={int(g['maxDepth'])},maxIter={int(g['maxIter'])}"


def score(model: PipelineModel | elastic_net.LinearModel | BoostedTrees, rows: DataFrame, keep: Sequence[str], label_col: str | None = "label") -> DataFrame:
    """Rows the assembler accepts, with ``prediction``."""
    cols = [*keep] + ([label_col] if label_col else []) + ["prediction"]
    return model.transform(rows).select(*cols)

