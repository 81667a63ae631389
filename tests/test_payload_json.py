"""Rules for reading response bodies, on hand-written bodies that are made up for the test."""

import datetime

import pytest

from tickforge.sources import payloads

SCHEMA = (
    "request_id long, attempt int, asset_id string, interval string, start_ms long, end_ms long, "
    "fetched_at timestamp, http_status int, body string"
)


def _responses(spark, *bodies, status=200):
    now = datetime.datetime(2025, 1, 1)
    return spark.createDataFrame([(i, 1, "coin", "d1", 0, 1, now, status, body) for i, body in enumerate(bodies)], SCHEMA)


def test_the_last_of_repeated_keys_counts(spark):
    body = '{"data":[{"priceUsd":"1","time":5,"time":6,"priceUsd":2}],"data":[{"priceUsd":"3","time":7,"priceUsd":"4"}]}'
    rows = _responses(spark, body, '{"data":[{"priceUsd":"8","time":9}]}')
    assert sorted((r.time, r.price) for r in payloads.coerce_points(rows).collect()) == [(7, 4.0), (9, 8.0)]
    assert payloads.explode_payload(rows).count() == 2


@pytest.mark.parametrize("body", ['{"data":[', "busy", '{"data":[NaN]}', '{"data":[],"data":[}'])
def test_a_body_that_is_not_json_fails_the_job(spark, body):
    with pytest.raises(Exception):
        payloads.explode_payload(_responses(spark, body)).collect()
    assert payloads.explode_payload(_responses(spark, body, status=503)).count() == 0


def test_only_integers_and_digit_texts_are_times(spark):
    times = {"1700000000000": True, '"1700000000001"': True, "1700000000000.0": False, "1.7e12": False, '"1.7e12"': False, "null": False, "true": False, "-5": True}
    bodies = [f'{{"data":[{{"priceUsd":"1","time":{text}}}]}}' for text in times]
    found = {r.request_id for r in payloads.coerce_points(_responses(spark, *bodies)).collect()}
    assert found == {i for i, accepted in enumerate(times.values()) if accepted}
