"""Whole training, scoring and configuration jobs on small grids and small tables."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from tickforge.operators import indicators, modeling
from tickforge.operators.modeling import ModelSpec
from tickforge.plans import feature_jobs, model_jobs
from tickforge.sources.tables import ASSETS_SCHEMA, RUN_CONFIGS_SCHEMA
from tests.support import tables_dir

SMALL = ModelSpec(max_depths=(2,), max_iters=(1, 3), cv_folds=2)
FEATURES = model_jobs.DEFAULT_SPEC.vector_columns


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory):
    """Made-up daily prices of a long, a short and a tiny series, and configurations over them."""
    folder = str(tmp_path_factory.mktemp("tables"))
    points = [(name, t * 86_400_000, str(20 + 5 * math.sin(t)), None, 1) for name, n in (("long", 60), ("short", 10), ("tiny", 8)) for t in range(n)]
    points = spark.createDataFrame(points, "asset_id string, time long, priceUsd string, date string, batch_id long")
    points.withColumn("ingested_at", F.current_timestamp()).write.parquet(f"{folder}/price_points.parquet")
    start = datetime.datetime(1970, 1, 1)
    assets = [(name, None, name, i, "d1", start, None, None, []) for i, name in enumerate(("long", "short", "tiny"))]
    spark.createDataFrame(assets, ASSETS_SCHEMA).write.parquet(f"{folder}/assets.parquet")
    configs = [
        (i, name, asset, "d1", days, datetime.datetime(1970, 3, 2), [7, 30], 14, list(range(1, 8)), 14, 0.8, "label", folds, [0.01], [0.0], [2], [2], 1)
        for i, (name, asset, days, folds) in enumerate([("all", None, 60, 2), ("one training row", "short", 60, 2), ("no rows", "long", 5, 2), ("bad", None, 60, 1)])
    ]
    spark.createDataFrame(configs, RUN_CONFIGS_SCHEMA).write.parquet(f"{folder}/run_configs.parquet")
    return folder


def test_error_after_each_tree_is_that_of_a_shorter_run(spark, small_tables):
    split = model_jobs._split_for(spark, small_tables, "trees").where("split = 'train'")
    tuned = modeling.tune_gbt(split, FEATURES, SMALL)
    rows = modeling.with_folds(split, 2)
    for point, error in zip(tuned.grid, tuned.avg_rmse):
        found = []
        for fold in (0, 1):
            model = modeling.fit_pipeline(rows.where(F.col("fold") != fold), FEATURES, modeling.gbt_estimator("label", point["maxDepth"], point["maxIter"]))
            scored = model.transform(rows.where(F.col("fold") == fold))
            found.append(scored.agg(F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2)))).first()[0])
        assert error == pytest.approx(sum(found) / 2)


def test_feature_rows_are_stored_once_for_training(spark, small_tables, monkeypatch):
    written, write = [], indicators.write_table

    def noted(df, path):
        written.append(df.columns)
        write(df, path)

    for module in (indicators, model_jobs):
        monkeypatch.setattr(module, "write_table", noted)
    assert model_jobs._split_for(spark, small_tables, "once").count() == 54
    assert sum("label" in columns for columns in written) == 1


def test_training_and_comparing_both_families(spark, small_tables):
    found = model_jobs.train_models_job(spark, small_tables, SMALL).collect()
    assert [r.model for r in found] == ["LinearRegression", "GBTRegressor"]
    assert {(r.train_rows, r.test_rows) for r in found} == {(42, 12)}  # 41 + 1 and 11 + 1 of 52 + 2 rows
    assert found[1].params in ("maxDepth=2,maxIter=1", "maxDepth=2,maxIter=3")

    compared = model_jobs.compare_models_job(spark, small_tables, SMALL).collect()
    assert [r.model for r in compared] == ["LinearRegression", "GBTRegressor"]
    scored = model_jobs.predict_job(spark, small_tables).toPandas()
    error = scored["label"] - scored["prediction"]
    assert compared[0].mae == pytest.approx(error.abs().mean(), rel=0.05)  # the grids are the same, the folds are not

    per_asset = {(r.asset_id, r.model): r.rows for r in model_jobs.per_asset_error_report_job(spark, small_tables, SMALL).collect()}
    assert per_asset == {(a, m): n for a, n in (("long", 11), ("short", 1)) for m in ("LinearRegression", "GBTRegressor")}


def test_forecast_after_the_latest_point(spark, small_tables):
    found = {r.asset_id: r for r in model_jobs.predict_latest_job(spark, small_tables).collect()}
    assert {a: r.ts.toordinal() - datetime.date(1970, 1, 1).toordinal() for a, r in found.items()} == {"long": 59, "short": 9, "tiny": 7}
    terms = {r.term: r.coefficient for r in model_jobs.tune_linear_job(spark, small_tables).collect()}
    rows = feature_jobs.indicators.indicator_rows(feature_jobs.clean_for_windows(spark.read.parquet(f"{small_tables}/price_points.parquet")))
    for row in rows.where("label is null").collect():
        expected = terms["intercept"] + sum(terms[c] * row[c] for c in FEATURES)
        assert found[row.asset_id].prediction == pytest.approx(expected) and found[row.asset_id].price == row.price


def test_numbering_reads_the_points_once(spark):
    table = feature_jobs.feature_table_job(spark, tables_dir("sf0.001"))
    table.collect()
    final = table._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan parquet") == 1 and "ReusedExchange" in final


def test_approximate_reports_are_close_to_exact_ones(spark):
    folder = tables_dir("sf0.001")
    changes = feature_jobs.pct_change_job(spark, folder).where("pct_change is not null").toPandas().groupby("asset_id")["pct_change"]
    report = feature_jobs.approx_return_quantiles_job(spark, folder).toPandas().set_index("asset_id")
    for asset, values in changes:
        ranks = [(values <= q).mean() for q in report.loc[asset, report.columns[-3:]]]
        assert ranks == pytest.approx([0.01, 0.5, 0.99], abs=0.02 + 1 / len(values))
