"""SQL fragments (DuckDB dialect) that state the cleaning and indicator rules.

They are shared by the reference statements beside each job.  Views are named
after the stored tables: ``price_points``, ``payloads``, ``assets``, ``run_configs``.
"""

from __future__ import annotations

from tickforge.operators.indicators import FeatureSpec

# Price text read as a number: trimmed decimal text, or the special words for NaN and the infinities.
PRICE_SQL = r"""CASE
    WHEN regexp_full_match(regexp_replace({t}, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN TRY_CAST(regexp_replace({t}, '^\s+|\s+$', '', 'g') AS DOUBLE)
    WHEN lower(regexp_replace({t}, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE)
    WHEN lower(regexp_replace({t}, '^\s+|\s+$', '', 'g')) IN ('infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE)
    WHEN lower(regexp_replace({t}, '^\s+|\s+$', '', 'g')) = '-infinity' THEN CAST('-Infinity' AS DOUBLE)
END"""

VALID_SQL = "({p} IS NOT NULL AND NOT isnan({p}) AND isfinite({p}) AND {p} > 0)"

TYPED_CTE = f"""typed AS (
    SELECT asset_id, epoch_ms(time) AS ts, {PRICE_SQL.format(t='priceUsd')} AS price
    FROM price_points
)"""

VALID_CTE = f"""valid AS (
    SELECT asset_id, ts, price FROM typed WHERE ts IS NOT NULL AND {VALID_SQL.format(p='price')}
)"""

CLEAN_CTE = """clean AS (
    SELECT asset_id, ts, CAST(ts AS DATE) AS date, max(price) AS price FROM valid GROUP BY asset_id, ts
)"""

CLEAN_PREFIX = f"WITH {TYPED_CTE},\n{VALID_CTE},\n{CLEAN_CTE}"


def indicator_ctes(spec: FeatureSpec, source: str = "clean", name: str = "ind", keys: str = "asset_id") -> str:
    """CTEs ``{name}_a`` (offsets and moving averages) and ``{name}`` (all indicators, complete flag)."""
    w = f"PARTITION BY {keys} ORDER BY ts"
    smas = ",\n        ".join(
        f"avg(price) OVER ({w} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS sma_{n}" for n in spec.sma_windows
    )
    lags = ",\n        ".join(f"lag(price, {k}) OVER ({w}) AS lag_{k}" for k in spec.lag_periods)
    p, v = spec.rsi_period, spec.volatility_window
    cols = [*spec.table_columns, spec.label_col]
    done = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in cols)
    return f"""{name}_a AS (
    SELECT *,
        (price - lag(price) OVER ({w})) / lag(price) OVER ({w}) AS pct_change,
        CASE WHEN price - lag(price) OVER ({w}) > 0 THEN price - lag(price) OVER ({w}) ELSE 0.0 END AS gain,
        CASE WHEN price - lag(price) OVER ({w}) < 0 THEN lag(price) OVER ({w}) - price ELSE 0.0 END AS loss,
        {smas},
        {lags},
        lead(price, {spec.label_horizon}) OVER ({w}) AS {spec.label_col}
    FROM {source}
),
{name} AS (
    SELECT *,
        stddev_samp(pct_change) OVER ({w} ROWS BETWEEN {v - 1} PRECEDING AND CURRENT ROW) AS {spec.vol_col},
        100.0 - 100.0 / (1.0 + avg(gain) OVER ({w} ROWS BETWEEN {p - 1} PRECEDING AND CURRENT ROW)
            / CASE WHEN avg(loss) OVER ({w} ROWS BETWEEN {p - 1} PRECEDING AND CURRENT ROW) = 0 THEN {spec.rsi_epsilon!r}
                   ELSE avg(loss) OVER ({w} ROWS BETWEEN {p - 1} PRECEDING AND CURRENT ROW) END) AS {spec.rsi_col},
        ({done}) AS is_complete
    FROM {name}_a
)"""


def feature_select(spec: FeatureSpec, source: str = "ind") -> str:
    cols = ", ".join(["asset_id", "ts", "date", "price", *spec.table_columns, spec.label_col])
    return f"SELECT {cols} FROM {source} WHERE is_complete"
