"""Splitting, training, tuning and scoring jobs over the feature table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators import indicators, modeling
from tickforge.operators.indicators import DEFAULT_SPEC, FeatureSpec
from tickforge.operators.metrics import regression_metrics
from tickforge.operators.modeling import DEFAULT_MODELS, LINEAR, MODEL_ORDER, TREES, ModelSpec
from tickforge.operators.splitting import TEST, TRAIN, chrono_split
from tickforge.plans.feature_jobs import FEATURE_TABLE_SQL, clean_for_windows
from tickforge.session import fresh_job_dir
from tickforge.sinks.writers import read_metrics_json, write_metrics_json, write_table
from tickforge.sources.tables import read_price_points, require_rows

log = logging.getLogger(__name__)
KEYS = ("asset_id",)
TRAIN_FRACTION = 0.8


class EmptyTestSetError(RuntimeError):
    """Raised when a split leaves no rows to score."""


def split_features(raw: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Feature rows with ``position``, ``series_rows`` and ``split`` per asset."""
    return split_series(clean_for_windows(raw), spec, train_fraction)


def split_series(
    clean: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, train_fraction: float = TRAIN_FRACTION, job: str = "feature_rows"
) -> DataFrame:
    """:func:`split_features` for series that are already clean.

    The feature rows are stored on the way, in a folder named after ``job``, and read
    from there.  Training, which reads them several times, therefore needs no further
    copy of the split table, and a lost executor never replays cleaning and indicators.
    """
    return chrono_split(indicators.feature_rows_with_position(clean, spec, KEYS, job=job), train_fraction)


def _split_for(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    return split_series(clean_for_windows(read_price_points(spark, tables_dir)), job=job)


def chrono_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset's feature rows split 0.8 by time: position and 'train' or 'test'."""
    return split_features(read_price_points(spark, tables_dir)).select("asset_id", "ts", "position", "split")


SPLIT_CTE = f"""ft AS ({FEATURE_TABLE_SQL}),
sp AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY asset_id ORDER BY ts) - 1 AS BIGINT) AS position,
        count(*) OVER (PARTITION BY asset_id) AS n
    FROM ft
),
split AS (
    SELECT *, CASE WHEN position < greatest(1, CAST(floor(n * CAST(0.8 AS DOUBLE)) AS BIGINT)) THEN 'train' ELSE 'test' END AS split
    FROM sp
)"""

CHRONO_SPLIT_SQL = f"WITH {SPLIT_CTE}\nSELECT asset_id, ts, position, split FROM split"


def assemble_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature row's twelve indicators as one ordered array, next to its label."""
    rows = indicators.feature_table(clean_for_windows(read_price_points(spark, tables_dir)), DEFAULT_SPEC, KEYS)
    return modeling.assemble_features(rows, DEFAULT_SPEC.vector_columns)


ASSEMBLE_FEATURES_SQL = (
    f"WITH ft AS ({FEATURE_TABLE_SQL})\nSELECT asset_id, ts, [{', '.join(DEFAULT_SPEC.vector_columns)}] AS features, label FROM ft"
)


def _naive(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == F.lit(TEST)).withColumn("prediction", F.col("price"))


def rmse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of the naive forecast (next price = current price) over all test rows."""
    return regression_metrics(_naive(split_features(read_price_points(spark, tables_dir)))).select("rows", "rmse")


RMSE_SQL = f"WITH {SPLIT_CTE}\nSELECT count(*) AS rows, sqrt(avg((label - price) * (label - price))) AS rmse FROM split WHERE split = 'test'"


def mae_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE of the naive forecast over all test rows."""
    return regression_metrics(_naive(split_features(read_price_points(spark, tables_dir)))).select("rows", "mae")


MAE_SQL = f"WITH {SPLIT_CTE}\nSELECT count(*) AS rows, avg(abs(label - price)) AS mae FROM split WHERE split = 'test'"


def naive_forecast_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset, RMSE, MAE and R² of the naive forecast on its test rows."""
    scored = _naive(split_features(read_price_points(spark, tables_dir)))
    return regression_metrics(scored, KEYS)


NAIVE_FORECAST_METRICS_SQL = f"""WITH {SPLIT_CTE}
SELECT asset_id, count(*) AS rows, sqrt(avg((label - price) ^ 2)) AS rmse, avg(abs(label - price)) AS mae,
    CASE WHEN max(label) > min(label) THEN 1 - sum((label - price) ^ 2) / (var_pop(label) * count(*)) END AS r2
FROM split WHERE split = 'test' GROUP BY asset_id"""


def _train(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == F.lit(TRAIN))


def _test(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == F.lit(TEST))


def fit_linear_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic-net linear regression (lambda 0.01, alpha 0) on all assets' training rows, as term coefficients."""
    train = _train(_split_for(spark, tables_dir, "fit_linear"))
    cols = DEFAULT_SPEC.vector_columns
    model = modeling.fit_pipeline(train, cols, modeling.linear_estimator("label", 0.01, 0.0))
    return modeling.linear_terms(spark, model, cols)


def fit_gbt_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees (20 trees, depth 3, seed 42) on all training rows; their fitted predictions."""
    train = _train(_split_for(spark, tables_dir, "fit_gbt")).persist(StorageLevel.MEMORY_AND_DISK)
    cols = DEFAULT_SPEC.vector_columns
    model = modeling.fit_pipeline(train, cols, modeling.gbt_estimator("label", 3, 20, 42))
    return modeling.score(model, train, ["asset_id", "ts"])


def cross_validate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean 3-fold validation RMSE of the linear model for each grid point."""
    train = _train(_split_for(spark, tables_dir, "cross_validate"))
    tuned = modeling.tune_linear(train, DEFAULT_SPEC.vector_columns)
    return modeling.cv_table(spark, tuned, LINEAR)


def tune_linear_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The linear grid point with the lowest cross-validated RMSE, refitted on all training rows."""
    train = _train(_split_for(spark, tables_dir, "tune_linear"))
    tuned = modeling.tune_linear(train, DEFAULT_SPEC.vector_columns)
    g = tuned.grid[tuned.best_index]
    return modeling.linear_terms(spark, tuned.model, DEFAULT_SPEC.vector_columns).select(
        "term", "coefficient",
        F.lit(float(g["regParam"])).alias("reg_param"),
        F.lit(float(g["elasticNetParam"])).alias("elastic_net_param"),
    )


def tune_gbt_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated RMSE of each boosted-tree depth and tree count; the chosen one is refitted."""
    train = _train(_split_for(spark, tables_dir, "tune_gbt"))
    tuned = modeling.tune_gbt(train, DEFAULT_SPEC.vector_columns)
    return modeling.cv_table(spark, tuned, TREES)


@dataclass
class TrainedModels:
    linear: modeling.Tuned
    trees: modeling.Tuned
    train: DataFrame
    test: DataFrame
    feature_cols: list[str]
    label_col: str = "label"


def train_models(split: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, models: ModelSpec = DEFAULT_MODELS) -> TrainedModels:
    """Tune both families on the same training rows; keep both models and both sets for scoring."""
    train, test = _train(split), _test(split)
    cols = spec.vector_columns
    lin = modeling.tune_linear(train, cols, models, spec.label_col)
    gbt = modeling.tune_gbt(train, cols, models, spec.label_col)
    return TrainedModels(lin, gbt, train, test, cols, spec.label_col)


def split_counts(split: DataFrame) -> tuple[int, int]:
    """Training and test row counts of a split table, from one aggregation."""
    r = split.agg(
        F.count(F.when(F.col("split") == F.lit(TRAIN), F.lit(1))).alias("train_rows"),
        F.count(F.when(F.col("split") == F.lit(TEST), F.lit(1))).alias("test_rows"),
    ).first()
    return int(r["train_rows"]), int(r["test_rows"])


def train_models_job(spark: SparkSession, tables_dir: str, models: ModelSpec = DEFAULT_MODELS) -> DataFrame:
    """Both families tuned on one split: row counts and the chosen grid point per family."""
    split = _split_for(spark, tables_dir, "train_models")
    trained = train_models(split, models=models)
    train_rows, test_rows = split_counts(split)
    rows = [
        (LINEAR, train_rows, test_rows, modeling.params_text(trained.linear, LINEAR)),
        (TREES, train_rows, test_rows, modeling.params_text(trained.trees, TREES)),
    ]
    return spark.createDataFrame(rows, "model string, train_rows bigint, test_rows bigint, params string")


def score_both(trained: TrainedModels, rows: DataFrame, keep=("asset_id", "ts")) -> DataFrame:
    """Predictions of both tuned models on ``rows``, with a ``model`` column."""
    lin = modeling.score(trained.linear.model, rows, keep, trained.label_col).withColumn("model", F.lit(LINEAR))
    gbt = modeling.score(trained.trees.model, rows, keep, trained.label_col).withColumn("model", F.lit(TREES))
    return lin.unionByName(gbt)


def _model_order(df: DataFrame) -> DataFrame:
    rank = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model"))
    return df.orderBy(rank)


def compare_models_from(trained: TrainedModels) -> DataFrame:
    if trained.test.isEmpty():
        raise EmptyTestSetError("the split left no test rows to score")
    scored = score_both(trained, trained.test)
    metrics = regression_metrics(scored, ["model"], trained.label_col, with_rows=False)
    return _model_order(metrics).select("model", "rmse", "mae", "r2")


def predict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every test row scored with the tuned linear model."""
    split = _split_for(spark, tables_dir, "predict")
    tuned = modeling.tune_linear(_train(split), DEFAULT_SPEC.vector_columns)
    return modeling.score(tuned.model, _test(split), ["asset_id", "ts"])


def predict_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-price forecast after each asset's latest clean point, with the tuned linear model."""
    clean = clean_for_windows(read_price_points(spark, tables_dir))
    rows = chrono_split(indicators.feature_rows_with_position(clean, with_latest=True, job="predict_latest"), TRAIN_FRACTION)
    tuned = modeling.tune_linear(_train(rows.where("label is not null")), DEFAULT_SPEC.vector_columns)
    return modeling.score(tuned.model, rows.where("label is null"), ["asset_id", "ts", "price"], label_col=None)


def compare_models_job(spark: SparkSession, tables_dir: str, models: ModelSpec = DEFAULT_MODELS) -> DataFrame:
    """RMSE, MAE and R² of both tuned families on the same test rows."""
    return compare_models_from(train_models(_split_for(spark, tables_dir, "compare_models"), models=models))


def per_asset_error_report_job(spark: SparkSession, tables_dir: str, models: ModelSpec = DEFAULT_MODELS) -> DataFrame:
    """Per asset and family, test error of the pooled tuned models."""
    trained = train_models(_split_for(spark, tables_dir, "per_asset_error_report"), models=models)
    scored = score_both(trained, trained.test)
    return regression_metrics(scored, ["asset_id", "model"]).select("asset_id", "model", "rows", "rmse", "mae", "r2")


def forecast_from_series(
    spark: SparkSession,
    clean: DataFrame,
    output_dir: str,
    spec: FeatureSpec = DEFAULT_SPEC,
    models: ModelSpec = DEFAULT_MODELS,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """The forecasting run from clean series on: ``position, model, train_rows, test_rows, rmse, mae, r2``.

    Writes the feature table (replacing), splits each asset by time, fails when no
    test rows remain, tunes both families, scores both on the test rows, writes
    ``{"metrics": [...]}`` in model order and returns what that document holds.
    """
    split = split_series(clean, spec, train_fraction)
    write_table(split.drop("position", "series_rows", "split"), f"{output_dir}/features")
    train_rows, test_rows = split_counts(split)
    if not test_rows:
        raise EmptyTestSetError("the split left no test rows to score")
    write_metrics_json(compare_models_from(train_models(split, spec, models)), f"{output_dir}/metrics", MODEL_ORDER)
    records = read_metrics_json(spark, f"{output_dir}/metrics").collect()
    for r in records:
        log.info("%-18s RMSE=%.4f MAE=%.4f R2=%s", r["model"], r["rmse"], r["mae"], r["r2"])
    rows = [(i, r["model"], train_rows, test_rows, r["rmse"], r["mae"], r["r2"]) for i, r in enumerate(records, 1)]
    return spark.createDataFrame(rows, "position int, model string, train_rows long, test_rows long, rmse double, mae double, r2 double")


def forecast_run(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    spec: FeatureSpec = DEFAULT_SPEC,
    models: ModelSpec = DEFAULT_MODELS,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Whole forecasting job over the stored points, which fails when there are none."""
    clean = clean_for_windows(require_rows(read_price_points(spark, tables_dir), "points"))
    out = output_dir or fresh_job_dir(spark, "forecast_run")
    found = forecast_from_series(spark, clean, out, spec, models, train_fraction)
    return found.orderBy("position").select("model", "rmse", "mae", "r2")


def forecast_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_run(spark, tables_dir)
