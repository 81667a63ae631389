"""The fetch report on hand-written response bodies, made up for the test."""

import datetime

from tickforge.sources import payloads


def test_only_missing_null_and_empty_data_count_as_empty(spark):
    bodies = ['{}', '{"data":null}', '{"data":[]}', '{"data":{}}', '{"data":"x"}', '{"data":[{"priceUsd":"1.5","time":1700000000000}]}']
    now = datetime.datetime(2025, 1, 1)
    rows = spark.createDataFrame(
        [(i, 1, "coin", "d1", 0, 1, now, 200, body) for i, body in enumerate(bodies)],
        "request_id long, attempt int, asset_id string, interval string, start_ms long, end_ms long, fetched_at timestamp, http_status int, body string",
    )
    got = payloads.payload_fetch_report(rows).first()
    assert (got.requests, got.points, got.empty_responses) == (6, 1, 3)
