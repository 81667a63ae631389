"""The service's answers, the run that starts from them, and the audit against landed points.

All response bodies are made up for the tests.
"""

import glob
import json
import math

import pytest

from tickforge.operators.modeling import ModelSpec
from tickforge.operators.reconciliation import price_differences
from tickforge.plans.history_jobs import fetch_forecast_run, history_source_job
from tickforge.plans.model_jobs import EmptyTestSetError
from tickforge.sources.history import bodies_of_answers, plan_history_slices, stored_history
from tickforge.sources.tables import NoPointsError
from tests.support import tables_dir

DAY = 86_400_000
SMALL = ModelSpec(reg_params=(0.01,), elastic_net_params=(0.0,), max_depths=(2,), max_iters=(1, 2), cv_folds=2)


def _bodies(spark, *bodies):
    return spark.createDataFrame([("coin", "d1", i, i + 1, body) for i, body in enumerate(bodies)], "asset_id string, interval string, start_ms long, end_ms long, body string")


def _body(days):
    return json.dumps({"data": [{"priceUsd": str(50 + 9 * math.sin(t)), "time": t * DAY} for t in days]})


def test_slices_get_their_answers_and_a_missing_one_stops_the_job(spark):
    assets = spark.createDataFrame([("a", "h1")], "asset_id string, interval string")
    slices = plan_history_slices(assets, as_of_ms=10 * DAY, history_days=4, slice_days=2)
    stored = [(f"/assets/a/history?interval=h1&start={s * DAY}&end={(s + 2) * DAY}", f"body {s}") for s in (2, 6, 8)]
    responses = spark.createDataFrame(stored, "request string, body string")
    found = bodies_of_answers(stored_history(slices, responses)).orderBy("start_ms").collect()
    assert [(r.start_ms // DAY, r.body) for r in found] == [(6, "body 6"), (8, "body 8")]

    answers = stored_history(slices, responses.where("body <> 'body 8'"))
    assert {(r.start_ms // DAY, r.http_status) for r in answers.collect()} == {(6, 200), (8, 404)}
    with pytest.raises(Exception, match="status 404: a from 691200000"):
        bodies_of_answers(answers).count()


def test_every_listed_asset_has_its_year(spark):
    found = history_source_job(spark, tables_dir("sf0.001")).groupBy("asset_id").count()
    assert {r["count"] for r in found.collect()} == {13}


def test_run_from_bodies_to_the_written_metrics(spark, tmp_path):
    out = str(tmp_path)
    for last in (40, 60):  # the second run replaces what the first one wrote
        found = fetch_forecast_run(spark, _bodies(spark, _body(range(30)), _body(range(30, last)), '{"data":null}'), out, SMALL).collect()
        rows = last - 8
        assert [(r.position, r.model, r.train_rows, r.test_rows) for r in found] == [
            (1, "LinearRegression", int(rows * 0.8), rows - int(rows * 0.8)),
            (2, "GBTRegressor", int(rows * 0.8), rows - int(rows * 0.8)),
        ]
        (document,) = [json.loads(open(f, encoding="utf-8").read()) for f in glob.glob(f"{out}/metrics/part-*")]
        assert document == {"metrics": [{"model": r.model, "rmse": r.rmse, "mae": r.mae, "r2": r.r2} for r in found]}
        assert all(0 <= r.mae <= r.rmse and r.r2 <= 1 for r in found)
        assert spark.read.parquet(f"{out}/features").count() == rows


def test_run_stops_without_points_without_test_rows_and_on_broken_bodies(spark, tmp_path):
    with pytest.raises(NoPointsError):
        fetch_forecast_run(spark, _bodies(spark, '{"data":[]}', "{}"), str(tmp_path), SMALL)
    with pytest.raises(EmptyTestSetError):
        fetch_forecast_run(spark, _bodies(spark, _body(range(9))), str(tmp_path), SMALL)
    with pytest.raises(Exception, match="JSON"):
        fetch_forecast_run(spark, _bodies(spark, _body(range(30)), "busy"), str(tmp_path), SMALL)


def test_differences_of_two_sources(spark):
    schema = "asset_id string, ts long, price double"
    landed = spark.createDataFrame([("a", 1, 5.0), ("a", 2, 5.0), ("a", 3, 5.0), ("b", 1, 5.0)], schema)
    served = spark.createDataFrame([("a", 1, 5.0), ("a", 2, 5.5), ("b", 2, 7.0), ("b", 1, 5.0)], schema)
    found = {tuple(r) for r in price_differences(landed, served).collect()}
    assert found == {("a", 2, "price_differs", 5.0, 5.5), ("a", 3, "not_served", 5.0, None), ("b", 2, "not_landed", None, 7.0)}
