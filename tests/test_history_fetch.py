"""Planned slices are fetched from stored responses, and a missing response stops the job."""

import os

import pytest

from tickforge.sources.history import fetch_history, plan_history_slices, stored_response_path


def test_fetch_from_stored_responses(spark, tmp_path):
    assets = spark.createDataFrame([("a b", "h1"), ("c", "d1")], "asset_id string, interval string")
    slices = plan_history_slices(assets, as_of_ms=10 * 86_400_000, history_days=5, slice_days=2)
    expected = {}
    for row in slices.collect():
        path = stored_response_path(str(tmp_path), *row)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        # Made-up response bodies.
        expected[tuple(row)] = f'{{"data": [], "start": {row["start_ms"]}}}'
        with open(path, "w", encoding="utf-8") as response:
            response.write(expected[tuple(row)])
    found = fetch_history(slices, f"file:{tmp_path}", requests_at_once=2).collect()
    assert {tuple(row)[:4]: row["body"] for row in found} == expected
    assert len(found) == 6

    os.remove(path)
    with pytest.raises(Exception, match="FileNotFoundError"):
        fetch_history(slices, f"file:{tmp_path}", requests_at_once=2).collect()
