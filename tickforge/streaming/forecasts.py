"""A journal of next-price forecasts, written while points stream in.

A model trained beforehand forecasts each asset's next price whenever a load batch
brings a later point than any before.  A forecast only reads the newest points of its
asset, so the state between micro-batches is a few rows per asset, however long the
series.  Forecasts never change once written; only the price that followed is added.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.operators import elastic_net, indicators, modeling
from tickforge.operators.elastic_net import LinearModel
from tickforge.operators.indicators import DEFAULT_SPEC, FeatureSpec
from tickforge.operators.moments import collected_moments
from tickforge.plans.feature_jobs import build_features
from tickforge.sinks.writers import write_table
from tickforge.streaming.points import foreach_batch, read_point_stream, valid_batch_points
from tickforge.streaming.tables import read_epochs, read_if_exists, write_epoch

FORECAST_SCHEMA = "batch_id bigint, asset_id string, ts timestamp, price double, prediction double"
ACTUAL_SCHEMA = "asset_id string, ts timestamp, following struct<ts: timestamp, negative_price: double>"
_KNOWN = "asset_id string, ms bigint, price double"
_TERMS = "term string, coefficient double"


def train_model(history: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, reg_param: float = 0.01) -> LinearModel:
    """The linear model of the next price over all feature rows of raw points."""
    rows = build_features(history, spec).withColumn("_all", F.lit(0))
    moments = collected_moments(rows, "_all", spec.vector_columns, spec.label_col)
    if not moments:
        raise ValueError("the history has no complete feature rows to train on")
    return elastic_net.fit(moments.values(), spec.vector_columns, reg_param, 0.0)


def saved_model(spark: SparkSession, path: str, feature_cols: list[str]) -> LinearModel | None:
    """The linear model stored at ``path``, or None if none was stored completely."""
    table = read_if_exists(spark, path, _TERMS)
    terms = {} if table is None else {r["term"]: r["coefficient"] for r in table.collect()}
    if terms.keys() != {"intercept", *feature_cols}:
        return None
    return LinearModel(tuple(feature_cols), np.array([terms[c] for c in feature_cols]), terms["intercept"])


def _newest(points: DataFrame, keys: list[str], size: int) -> DataFrame:
    """The ``size`` latest times of each key, with the highest price at each."""
    best = points.groupBy(*keys, "ms").agg(F.max("price").alias("price"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("ms").desc()))
    return best.withColumn("_rank", rank).where(F.col("_rank") <= size).drop("_rank")


def newest_after_each_batch(known: DataFrame, points: DataFrame, size: int) -> DataFrame:
    """``asset_id, batch_id, ms, price``: an asset's ``size`` newest points after each load batch that brought a later one.

    ``known`` holds the newest points before these load batches.  A task takes at most
    ``size`` points of each load batch of an asset.
    """

    def snapshots(frame: pd.DataFrame) -> pd.DataFrame:
        earlier = frame["batch_id"].isna()
        series = dict(zip(frame["ms"][earlier], frame["price"][earlier], strict=True))
        found = [frame.iloc[:0]]
        for _, rows in frame[~earlier].groupby("batch_id"):
            latest = max(series, default=None)
            for ms, price in zip(rows["ms"], rows["price"], strict=True):
                series[ms] = max(price, series.get(ms, price))
            series = dict(sorted(series.items())[-size:])
            if latest is None or max(series) > latest:
                keys = {"asset_id": rows["asset_id"].iloc[0], "batch_id": rows["batch_id"].iloc[0]}
                found.append(pd.DataFrame({**keys, "ms": list(series), "price": list(series.values())}))
        return pd.concat(found)

    recent = _newest(points, ["asset_id", "batch_id"], size)
    both = recent.unionByName(known.withColumn("batch_id", F.lit(None).cast("long")))
    return both.groupBy("asset_id").applyInPandas(snapshots, "asset_id string, batch_id long, ms long, price double")


def forecasts(snapshots: DataFrame, model: LinearModel, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """The model's next price after the last point of each snapshot; none where an indicator is missing."""
    rows = snapshots.withColumn("ts", F.timestamp_millis("ms"))
    for layer in indicators.indicator_layers(spec)(Window.partitionBy("asset_id", "batch_id").orderBy("ts")):
        rows = rows.withColumns(layer)
    return model.transform(rows.where(F.col(spec.label_col).isNull())).select("batch_id", "asset_id", "ts", "price", "prediction")


def following_prices(made: DataFrame, points: DataFrame) -> DataFrame:
    """For each forecast time, the earliest later one of ``points`` and the highest price there.

    A forecast's own point ends the wait of the forecast before it, so each point
    follows only the last forecast before it.
    """
    times = made.groupBy("asset_id").agg(F.collect_set("ts").alias("times"))
    before = F.array_max(F.filter("times", lambda t: t < F.col("point_ts")))
    waited = points.select("asset_id", F.timestamp_millis("ms").alias("point_ts"), "price").join(times, "asset_id").withColumn("ts", before)
    following = F.min(F.struct(F.col("point_ts").alias("ts"), (-F.col("price")).alias("negative_price")))
    return waited.where("ts is not null").groupBy("asset_id", "ts").agg(following.alias("following"))


def read_journal(spark: SparkSession, output_dir: str) -> DataFrame:
    """All forecasts with the price that followed, or null while none is known."""
    made = read_if_exists(spark, f"{output_dir}/forecasts", FORECAST_SCHEMA)
    columns = ["batch_id", "asset_id", "ts", "price", "prediction"]
    if made is None:
        return spark.createDataFrame([], f"{FORECAST_SCHEMA}, actual double")
    settled = read_epochs(spark, f"{output_dir}/actuals", ACTUAL_SCHEMA).groupBy("asset_id", "ts").agg(F.min("following").alias("following"))
    return made.join(settled, ["asset_id", "ts"], "left").select(*columns, (-F.col("following.negative_price")).alias("actual"))


def forecast_journal(
    spark: SparkSession,
    history: DataFrame,
    landing: str,
    output_dir: str,
    checkpoint_dir: str,
    spec: FeatureSpec = DEFAULT_SPEC,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Forecast each asset's next price as load batches arrive in ``landing``, and settle the forecasts.

    The first run trains on ``history``, the raw points of all earlier load batches, and
    stores the model under ``<output_dir>/model``; every run scores with the stored one.
    The forecasts of a micro-batch are written before the next one is read.  They depend
    only on the points up to their own load batch, however files are grouped into triggers.
    """
    size, model_path = spec.lookback + 1, f"{output_dir}/model"
    if saved_model(spark, model_path, spec.vector_columns) is None:
        known = valid_batch_points(history).select("asset_id", F.unix_millis("ts").alias("ms"), "price")
        write_epoch(_newest(known, ["asset_id"], size), f"{output_dir}/known", -1)
        write_table(modeling.linear_terms(spark, train_model(history, spec), spec.vector_columns), model_path)
    model = saved_model(spark, model_path, spec.vector_columns)

    def step(batch: DataFrame, epoch_id: int) -> None:
        points = valid_batch_points(batch).select("asset_id", "batch_id", F.unix_millis("ts").alias("ms"), "price")
        known = spark.read.schema(_KNOWN).parquet(f"{output_dir}/known/epoch={epoch_id - 1}")
        write_epoch(forecasts(newest_after_each_batch(known, points, size), model, spec), f"{output_dir}/forecasts", epoch_id)
        write_epoch(_newest(known.unionByName(points.drop("batch_id")), ["asset_id"], size), f"{output_dir}/known", epoch_id)
        made = read_epochs(spark, f"{output_dir}/forecasts", FORECAST_SCHEMA)
        write_epoch(following_prices(made, points), f"{output_dir}/actuals", epoch_id)

    foreach_batch(read_point_stream(spark, landing, max_files_per_trigger), step, checkpoint_dir)
    return read_journal(spark, output_dir)
