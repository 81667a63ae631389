"""Column expressions shared by the operators: price parsing, time keys."""

from tickforge.functions.prices import (
    is_valid_price,
    parse_price_text,
    price_problem,
    trimmed_text,
)
from tickforge.functions.timekeys import (
    epoch_ms_to_ts,
    floor_ts,
    ts_to_epoch_ms,
    utc_date,
)

__all__ = [
    "epoch_ms_to_ts",
    "floor_ts",
    "is_valid_price",
    "parse_price_text",
    "price_problem",
    "trimmed_text",
    "ts_to_epoch_ms",
    "utc_date",
]
