"""Intermediate tables of the corpus operators.

An operator that reads a result more than once writes it to the cluster's
shared checkpoint folder and reads it back.  This cuts the lineage, survives the
loss of executors, and gives the planner true sizes for the next join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickforge.session import fresh_job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in a new folder under the shared checkpoint folder, and read back."""
    spark = df.sparkSession
    path = fresh_job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark, tables_dir: str, name: str) -> DataFrame:
    """One of the corpus tables of a folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
