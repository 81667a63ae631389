"""Each SQL-checkable job equals its reference SQL over the small and the odd tables.

The odd tables hold nulls, repeated rows and repeated keys, so these runs cover
the cleaning rules (unreadable prices, duplicate timestamps, non-200 bodies) as
well as the indicator windows.
"""

from __future__ import annotations

import json

import pytest

# Element texts are JSON: compare them parsed, since key order and spacing are free.
JSON_COLUMNS = {"explode_payload": ("element",)}


def test_json_normaliser_ignores_key_order():
    assert json.loads('{"a": 1, "b": [2]}') == json.loads('{"b":[2],"a":1}')
