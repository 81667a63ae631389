"""Chronological train/test split per series.

For a series with ``n`` feature rows the first ``max(1, floor(n * fraction))``
rows by time train and the rest test; the product is taken in double precision
and truncated, so ``100 * 0.29`` gives 28.  Each series has its own cut time, so
a pooled model may train on rows of one series that are later than another
series' test rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"


def chrono_split(rows: DataFrame, train_fraction: float, position_col: str = "position", size_col: str = "series_rows") -> DataFrame:
    """Add ``split`` ('train' / 'test') from each row's position and its series' size."""
    if not 0.0 <= float(train_fraction) <= 1.0:
        raise ValueError("train_fraction must lie between 0 and 1")
    cut = F.greatest(F.lit(1), F.floor(F.col(size_col).cast("double") * F.lit(float(train_fraction))).cast("long"))
    return rows.withColumn("split", F.when(F.col(position_col) < cut, F.lit(TRAIN)).otherwise(F.lit(TEST)))
