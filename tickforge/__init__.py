"""tickforge: price time-series cleaning, indicators and forecasting on Spark.

Every operator is a DataFrame-in, DataFrame-out function that can be chained
with ``DataFrame.transform``.  Series are keyed (by default by ``asset_id``) and
ordered by a timestamp; the time-ordered windows are computed per key in
position-bounded chunks, so one very long series never lands in a single task.
"""

__version__ = "0.1.0"
