"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import json

import duckdb

TABLES = ("price_points", "payloads", "assets", "run_configs")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, datetime.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _json_text(v):
    return None if v is None else json.dumps(json.loads(v), sort_keys=True)


def assert_same_rows(
    spark_df,
    sql: str,
    folder: str,
    rel: float = 1e-9,
    abs_: float = 1e-12,
    ordered: bool = False,
    json_cols: tuple[str, ...] = (),
):
    """The Spark result equals the DuckDB statement's rows as a multiset (or in order).

    Columns named in ``json_cols`` hold JSON texts and are compared parsed.
    """
    cols, expected = duckdb_rows(sql, folder)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    as_json = {cols.index(c) for c in json_cols}

    def row(r):
        return tuple(_json_text(v) if i in as_json else _norm(v) for i, v in enumerate(r))

    got = [row(r) for r in spark_df.collect()]
    exp = [row(r) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not ordered:
        got, exp = sorted(got, key=_sort_key), sorted(exp, key=_sort_key)
    bad = [(x, y) for x, y in zip(got, exp) if not _close(x, y, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"
