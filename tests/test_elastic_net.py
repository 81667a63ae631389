"""The exact elastic net on nearly collinear features."""

import numpy as np
import pytest

from tickforge.operators import elastic_net, modeling
from tickforge.operators.moments import Moments, collected_moments, grouped_moments

FEATURES = ("a", "b", "c", "d")


def _collinear(n=400):
    rng = np.random.default_rng(5)
    walk = np.cumsum(rng.normal(size=n)) + 100
    x = np.column_stack([walk, walk + 1e-3 * rng.normal(size=n), walk + 1e-2 * rng.normal(size=n), np.full(n, 7.0)])
    return x, walk * 1.5 + rng.normal(size=n) * 0.1


@pytest.mark.parametrize("mixing", [0.0, 0.5, 1.0])
def test_solution_meets_optimality_conditions(spark, mixing):
    x, y = _collinear()
    rows = spark.createDataFrame([(i % 3, *map(float, v), float(t)) for i, (v, t) in enumerate(zip(x, y))], ["fold", *FEATURES, "label"])
    parts = collected_moments(rows, "fold", FEATURES, "label")
    model = elastic_net.fit(parts.values(), FEATURES, 0.01, mixing)
    s, s_y = x.std(axis=0), y.std()
    left = y - model.intercept - x @ model.coefficients
    pull = (x - x.mean(axis=0)).T @ left / len(y)
    ridge = 0.01 * (1 - mixing) / s_y * s**2 * model.coefficients
    for j in range(3):
        edge = 0.01 * mixing * s[j]
        if model.coefficients[j]:
            assert pull[j] - ridge[j] == pytest.approx(edge * np.sign(model.coefficients[j]), abs=1e-6)
        else:
            assert abs(pull[j]) <= edge + 1e-6
    assert model.coefficients[3] == 0
    assert abs(left.mean()) < 1e-8
    scored = model.transform(rows).select("prediction").toPandas()["prediction"].to_numpy()
    assert np.sort(scored) == pytest.approx(np.sort(model.intercept + x @ model.coefficients))


def test_tuning_takes_the_point_with_the_lowest_validation_error(spark):
    x, y = _collinear()
    rows = spark.createDataFrame([(i, *map(float, v), float(t)) for i, (v, t) in enumerate(zip(x, y))], ["position", *FEATURES, "label"])
    tuned = modeling.tune_linear(rows, FEATURES)
    fold = np.arange(len(y)) % 3
    for point, error in zip(tuned.grid, tuned.avg_rmse):
        errors = []
        for k in range(3):
            part = rows.where(f"position % 3 <> {k}").selectExpr("0 as fold", *FEATURES, "label")
            model = elastic_net.fit(collected_moments(part, "fold", FEATURES, "label").values(), FEATURES, *point.values())
            errors.append(np.sqrt(np.mean((y - model.intercept - x @ model.coefficients)[fold == k] ** 2)))
        assert error == pytest.approx(np.mean(errors), rel=1e-6)
    assert tuned.best_index == int(np.argmin(tuned.avg_rmse))


def test_moments_of_groups_equal_those_of_their_rows(spark):
    x, y = _collinear(300)
    rows = [(f"g{i % 7}" if i % 7 else None, *map(float, v), float(t)) for i, (v, t) in enumerate(zip(x, y))]
    rows += [("g1", None, 1.0, 1.0, 1.0, 1.0), ("g1", 1.0, float("nan"), 1.0, 1.0, 1.0)]
    spread = spark.createDataFrame(rows, ["name", *FEATURES, "label"]).repartition(5)
    found = {r.name: Moments.read(r.n, r.mean, r.cov) for r in grouped_moments(spread, ["name"], FEATURES, "label").collect()}
    values = np.column_stack([x, y])
    assert set(found) == {None, *(f"g{i}" for i in range(1, 7))}
    for i in range(7):
        part, moments = values[i::7], found[f"g{i}" if i else None]
        assert moments.n == len(part)
        assert moments.mean == pytest.approx(part.mean(axis=0))
        assert moments.cov == pytest.approx(np.cov(part.T, bias=True), abs=1e-9)
        assert moments.mean[3] == 7.0 and not moments.cov[3].any()
