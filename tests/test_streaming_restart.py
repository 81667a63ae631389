"""A streaming job that stops between its writes loses nothing, and a run with nothing new changes nothing."""

import datetime

import pytest

from tickforge.sources.tables import PRICE_POINTS_SCHEMA
from tickforge.streaming import points

HOUR = 3_600_000
START = 1_704_067_200_000
JOBS = [points.ingest_points, points.refresh_features, points.hourly_highs, points.quality_counts, points.latest_prices]


def land(spark, folder, batches):
    """Made-up points of two assets over two months; each load batch also corrects a price of the one before."""
    for batch in batches:
        rows = []
        for asset in ("left", "right"):
            for i in range(20 * batch - (batch > 0), 20 * batch + 20):
                rows.append({
                    "asset_id": asset, "time": START + i * 40 * HOUR, "priceUsd": str(100 + i % 7 + batch), "batch_id": batch,
                    "ingested_at": datetime.datetime(2024, 1, 1 + batch),
                })
        full = [tuple(map(row.get, PRICE_POINTS_SCHEMA.names)) for row in rows]
        spark.createDataFrame(full, PRICE_POINTS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_stop_and_restart(spark, tmp_path, monkeypatch, job):
    landing = str(tmp_path / "landing")
    land(spark, landing, [0])
    folders = landing, str(tmp_path / "out"), str(tmp_path / "progress")
    job(spark, *folders)
    land(spark, landing, [1, 2])
    write = points.write_epoch

    def write_and_stop(*args):
        write(*args)
        raise OSError("stopped after a write")

    monkeypatch.setattr(points, "write_epoch", write_and_stop)
    with pytest.raises(Exception, match="stopped after a write"):
        job(spark, *folders)
    monkeypatch.undo()
    resumed = rows_of(job(spark, *folders))
    assert resumed == rows_of(job(spark, *folders))
    assert resumed == rows_of(job(spark, landing, str(tmp_path / "out-2"), str(tmp_path / "progress-2")))
    assert resumed


def test_feature_refresh_stores_the_months_to_recompute(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(spark, landing, [0, 1])
    points.refresh_features(spark, landing, out, str(tmp_path / "progress"))
    assert [r.asset_id for r in spark.read.parquet(f"{out}/regions").orderBy("asset_id").collect()] == ["left", "right"]
    assert {r.asset_id for r in spark.read.parquet(f"{out}/changed_months").collect()} == {"left", "right"}
