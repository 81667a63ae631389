"""Correlated assets equal a plain loop over all pairs, however the assets are dealt."""

import numpy as np
import pytest

from tickforge.operators.peers import closest_peers

SCHEMA = "asset_id string, day int, change double"


def _returns():
    rng = np.random.default_rng(5)
    market = rng.normal(size=80)
    series = {f"a{i:02}": {d: float(market[d] * rng.random() + rng.normal() * 0.5) for d in range(80) if rng.random() < 0.8} for i in range(14)}
    series["copy"] = dict(series["a03"])
    series["flat"] = {d: 0.25 for d in range(80)}
    series["flat at first"] = {d: 0.1 if d < 40 else float(rng.normal()) for d in range(80)}
    series["first half"] = {d: float(rng.normal()) for d in range(40)}
    series["short"] = {d: float(rng.normal()) for d in range(29)}
    return series


def _expected(series, count):
    found = {}
    for a, mine in series.items():
        pairs = []
        for b, other in series.items():
            days = sorted(mine.keys() & other.keys())
            x, y = [mine[d] for d in days], [other[d] for d in days]
            if a != b and len(days) >= 30 and len(set(x)) > 1 and len(set(y)) > 1:
                pairs.append((-round(np.corrcoef(x, y)[0, 1], 12), b, len(days)))
        found |= {(a, rank): pair for rank, pair in enumerate(sorted(pairs)[:count], 1)}
    return found


@pytest.mark.parametrize("block_assets", [3, 256])
def test_peers_equal_all_pairs(spark, block_assets):
    series = _returns()
    table = spark.createDataFrame([(a, d, c) for a, days in series.items() for d, c in days.items()], SCHEMA)
    found = {(r.asset_id, r.peer_rank): r for r in closest_peers(table, block_assets=block_assets).collect()}
    expected = _expected(series, 5)
    assert found.keys() == expected.keys()
    for key, (correlation, peer, days) in expected.items():
        assert (found[key].peer_id, found[key].shared_days) == (peer, days)
        assert found[key].correlation == pytest.approx(-correlation, abs=1e-10)
    assert ("flat", 1) not in found and ("short", 1) not in found
    both = {(r.asset_id, r.peer_id): r.correlation for r in found.values()}
    assert all(both.get((b, a), c) == c for (a, b), c in both.items())


def test_no_returns_give_no_peers(spark):
    assert closest_peers(spark.createDataFrame([], SCHEMA)).isEmpty()
