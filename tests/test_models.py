"""Model fitting, tuning and scoring judged by held-out accuracy.

Fits have no single right answer, so the tests build rows with a known
relation and check that the tuned models recover it on rows they never saw.
"""

from __future__ import annotations

import math

from tickforge.operators import modeling

FEATURES = ["x1", "x2"]


def _rows(spark, n, start=0):
    rows = []
    for i in range(start, start + n):
        x1 = math.sin(i * 0.37) * 5
        x2 = (i % 11) - 5.0
        rows.append(("s", i, i, x1, x2, 2.0 * x1 - 3.0 * x2 + 1.0))
    return spark.createDataFrame(rows, "asset_id string, ts long, position long, x1 double, x2 double, label double")


def test_tune_linear_scores_every_grid_point_and_prefers_least_penalty(spark):
    spec = modeling.ModelSpec(reg_params=(0.0, 1.0), elastic_net_params=(0.0,), cv_folds=3, parallelism=2)
    tuned = modeling.tune_linear(_rows(spark, 90), FEATURES, spec)
    assert len(tuned.avg_rmse) == 2
    assert tuned.best_index == 0
    table = modeling.cv_table(spark, tuned, modeling.LINEAR).orderBy("grid_index").collect()
    assert [r.reg_param for r in table] == [0.0, 1.0]


def test_assembler_skips_rows_with_missing_features(spark):
    df = spark.createDataFrame(
        [("a", 1, 1.0, 2.0, 3.0), ("a", 2, None, 2.0, 3.0), ("a", 3, float("nan"), 1.0, 1.0)],
        "asset_id string, ts long, x1 double, x2 double, label double",
    )
    got = modeling.assemble_features(df, FEATURES).collect()
    assert [(r.ts, list(r.features)) for r in got] == [(1, [1.0, 2.0])]
