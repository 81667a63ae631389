"""Technical indicators and the next-price label over clean series.

With ``p[t]`` the price at 0-based position ``t`` of a series (frames count rows,
not time, and are partial at the start of a series):

* ``pct_change`` = ``(p[t] - p[t-1]) / p[t-1]`` -- a fraction; null at ``t = 0``;
* ``sma_n`` = mean of ``p[t-n+1 .. t]``;
* ``lag_k`` = ``p[t-k]``;
* ``vol_w`` = sample standard deviation of the non-null ``pct_change`` in the
  last ``w`` rows (null with fewer than two);
* ``rsi_p`` = ``100 - 100 / (1 + G / L')`` with ``G``, ``L`` the simple means of
  gain ``max(d, 0)`` and loss ``max(-d, 0)`` over the last ``p`` rows
  (``d = p[t] - p[t-1]``, both 0 at ``t = 0``) and ``L' = L`` or ``1e-10`` when
  ``L = 0``;
* ``label`` = ``p[t + horizon]``, the price a forecast must predict.

The feature table keeps the rows where every feature and the label are neither
null nor NaN.  All windows run through :mod:`tickforge.operators.sequencing`, so
one long series is split into bounded chunks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickforge.operators import sequencing as seq
from tickforge.session import fresh_job_dir
from tickforge.sinks.writers import write_table

KEYS = ("asset_id",)


def _unique(values: Sequence[int]) -> tuple[int, ...]:
    seen: list[int] = []
    for v in values:
        if int(v) not in seen:
            seen.append(int(v))
    return tuple(seen)


@dataclass(frozen=True)
class FeatureSpec:
    """Indicator parameters.  Repeated window sizes or lags count once."""

    sma_windows: tuple[int, ...] = (7, 30)
    lag_periods: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7)
    rsi_period: int = 14
    volatility_window: int = 14
    label_horizon: int = 1
    label_col: str = "label"
    #: Name of a further column for the time of the point whose price is the label.
    label_time_col: str | None = None
    #: Horizons of further labels, whose columns end in the horizon (``label_7``).
    further_horizons: tuple[int, ...] = ()
    rsi_epsilon: float = 1e-10
    _checked: bool = field(default=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "sma_windows", _unique(self.sma_windows))
        object.__setattr__(self, "lag_periods", _unique(self.lag_periods))
        problems = []
        if not self.sma_windows or min(self.sma_windows) < 1:
            problems.append("sma_windows must be non-empty and at least 1")
        if not self.lag_periods or min(self.lag_periods) < 1:
            problems.append("lag_periods must be non-empty and at least 1")
        if self.rsi_period is None or self.rsi_period < 1:
            problems.append("rsi_period must be at least 1")
        if self.volatility_window is None or self.volatility_window < 2:
            problems.append("volatility_window must be at least 2")
        if self.label_horizon < 1:
            problems.append("label_horizon must be at least 1")
        if not self.label_col or not self.label_col.strip():
            problems.append("label_col must not be empty")
        if problems:
            raise ValueError("invalid feature spec: " + "; ".join(problems))

    @property
    def sma_cols(self) -> list[str]:
        return [f"sma_{n}" for n in self.sma_windows]

    @property
    def lag_cols(self) -> list[str]:
        return [f"lag_{k}" for k in self.lag_periods]

    @property
    def further_label_cols(self) -> list[str]:
        """The labels at ``further_horizons``, each followed by its time where labels have one."""
        names = [self.label_col, *([self.label_time_col] if self.label_time_col else [])]
        return [f"{name}_{h}" for h in self.further_horizons for name in names]

    @property
    def rsi_col(self) -> str:
        return f"rsi_{self.rsi_period}"

    @property
    def vol_col(self) -> str:
        return f"vol_{self.volatility_window}"

    @property
    def table_columns(self) -> list[str]:
        """Indicator columns in table order (volatility before RSI)."""
        return ["pct_change", *self.sma_cols, *self.lag_cols, self.vol_col, self.rsi_col]

    @property
    def vector_columns(self) -> list[str]:
        """Indicator columns in model-vector order (RSI before volatility)."""
        return ["pct_change", *self.sma_cols, *self.lag_cols, self.rsi_col, self.vol_col]

    @property
    def lookback(self) -> int:
        """Rows before a point that its indicators read."""
        return max(max(self.sma_windows) - 1, max(self.lag_periods), self.volatility_window, self.rsi_period)


DEFAULT_SPEC = FeatureSpec()


def indicator_layers(spec: FeatureSpec, price_col: str = "price") -> "callable":
    """Window layers computing every indicator and the label over a window spec ``w``."""

    def layers(w: WindowSpec) -> list[dict[str, Column]]:
        p = F.col(price_col)
        first: dict[str, Column] = {"_prev": F.lag(p, 1).over(w)}
        for n, name in zip(spec.sma_windows, spec.sma_cols):
            first[name] = F.avg(p).over(w.rowsBetween(-(n - 1), 0))
        for k, name in zip(spec.lag_periods, spec.lag_cols):
            first[name] = F.lag(p, k).over(w)
        first[spec.label_col] = F.lead(p, spec.label_horizon).over(w)
        if spec.label_time_col:
            first[spec.label_time_col] = F.lead("ts", spec.label_horizon).over(w)
        for h in spec.further_horizons:
            first[f"{spec.label_col}_{h}"] = F.lead(p, h).over(w)
            if spec.label_time_col:
                first[f"{spec.label_time_col}_{h}"] = F.lead("ts", h).over(w)
        d = p - F.col("_prev")
        moves = {
            "pct_change": F.try_divide(d, F.col("_prev")),
            "_gain": F.when(d > 0, d).otherwise(F.lit(0.0)),
            "_loss": F.when(d < 0, -d).otherwise(F.lit(0.0)),
        }
        rsi_frame = w.rowsBetween(-(spec.rsi_period - 1), 0)
        avg_loss = F.avg("_loss").over(rsi_frame)
        safe_loss = F.when(avg_loss == 0, F.lit(spec.rsi_epsilon)).otherwise(avg_loss)
        frames = {
            spec.vol_col: F.stddev_samp("pct_change").over(w.rowsBetween(-(spec.volatility_window - 1), 0)),
            spec.rsi_col: F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.avg("_gain").over(rsi_frame) / safe_loss),
        }
        return [first, moves, frames]

    return layers


def complete(cols: Sequence[str]) -> Column:
    """True when none of ``cols`` is null or NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def indicator_rows(
    clean: DataFrame,
    spec: FeatureSpec = DEFAULT_SPEC,
    keys: Sequence[str] = KEYS,
    chunk_rows: int = seq.DEFAULT_CHUNK_ROWS,
    bucket_ms: int = seq.DEFAULT_BUCKET_MS,
    keep_chunk: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Every clean row with its indicators and label (incomplete rows included)."""
    keys = list(keys)
    if "date" not in clean.columns:
        from tickforge.functions.timekeys import utc_date

        clean = clean.withColumn("date", utc_date("ts"))
    positioned = seq.add_positions(clean, keys, "ts", "_pos", bucket_ms)
    out = seq.windowed(
        positioned,
        keys,
        "ts",
        indicator_layers(spec),
        lookback=spec.lookback,
        lookahead=max(spec.label_horizon, *spec.further_horizons, 0),
        position_col="_pos",
        chunk_rows=chunk_rows,
        keep_chunk=keep_chunk,
        tasks=tasks,
    )
    return out.drop("_prev", "_gain", "_loss", seq.BUCKET)


def _ordered(df: DataFrame, spec: FeatureSpec, keys: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    label_time = [spec.label_time_col] if spec.label_time_col else []
    return df.select(*keys, "ts", "date", "price", *spec.table_columns, spec.label_col, *label_time, *spec.further_label_cols, *extra)


def feature_table(
    clean: DataFrame,
    spec: FeatureSpec = DEFAULT_SPEC,
    keys: Sequence[str] = KEYS,
    chunk_rows: int = seq.DEFAULT_CHUNK_ROWS,
    bucket_ms: int = seq.DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Indicators and label for every clean row that has them all.

    An asset with ``N`` clean rows keeps ``max(0, N - max(max_lag, 2) - horizon)``
    rows unless an indicator is NaN.
    """
    rows = indicator_rows(clean, spec, keys, chunk_rows, bucket_ms)
    return _ordered(rows.where(complete([*spec.table_columns, spec.label_col])), spec, keys)


def _written(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def feature_rows_with_position(
    clean: DataFrame,
    spec: FeatureSpec = DEFAULT_SPEC,
    keys: Sequence[str] = KEYS,
    chunk_rows: int = seq.DEFAULT_CHUNK_ROWS,
    bucket_ms: int = seq.DEFAULT_BUCKET_MS,
    with_latest: bool = False,
    job: str = "feature_rows",
) -> DataFrame:
    """The feature table plus ``position`` (0-based rank among the key's feature rows) and ``series_rows``.

    The rank is a running count inside each chunk (same partitioning as the
    indicator pass, so no new shuffle) plus the chunk's offset from the small
    table of per-chunk counts.  The ranked rows and the offsets are written once
    under the session's checkpoint folder, in a folder named after ``job``.  Counting
    the chunks reads that copy instead of windowing the whole series a second time, and
    Spark knows the true size of the offsets, so the join with them need not shuffle the
    rows.

    ``with_latest`` also keeps the rows at the end of a series that have all features
    but no label yet.  They take the next positions and do not count in ``series_rows``.
    """
    keys = list(keys)
    tasks = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = indicator_rows(clean, spec, keys, chunk_rows, bucket_ms, keep_chunk=True, tasks=tasks)
    done = rows.where(complete(spec.table_columns if with_latest else [*spec.table_columns, spec.label_col]))
    running = Window.partitionBy(*keys, seq.CHUNK).orderBy("ts")
    path = fresh_job_dir(clean.sparkSession, job)
    ranked = _written(done.withColumn("_rank", F.row_number().over(running)), f"{path}/ranked")
    per_chunk = ranked.groupBy(*keys, seq.CHUNK).agg(F.count(spec.label_col).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(seq.CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(
        *keys,
        seq.CHUNK,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy(*keys)).alias("series_rows"),
    )
    offsets = _written(offsets, f"{path}/offsets")
    out = (
        ranked.join(offsets, on=[*keys, seq.CHUNK], how="inner")
        .withColumn("position", (F.col("_off") + F.col("_rank") - 1).cast("long"))
        .withColumn("series_rows", F.col("series_rows").cast("long"))
    )
    return _ordered(out, spec, keys, extra=("position", "series_rows"))
