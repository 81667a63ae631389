"""Counts, means and covariances of feature rows, per group.

Least-squares fits and their errors need nothing else of the rows.  Each task adds
up one small matrix per group that it meets, and these partial matrices are then
merged by group, so a group that holds a third of all rows still spreads over all
tasks and only small matrices are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Groups that a task keeps at a time before it hands on their partial matrices.
GROUPS_IN_MEMORY = 5_000

MOMENT_FIELDS = [
    T.StructField("n", T.LongType()),
    T.StructField("mean", T.ArrayType(T.DoubleType())),
    T.StructField("cov", T.ArrayType(T.DoubleType())),
]


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariances of the features, with the label last.

    A column whose values are all equal keeps exactly that mean and covariance 0.
    """

    n: int
    mean: np.ndarray
    cov: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        gap = other.mean - self.mean
        cov = (self.n * self.cov + other.n * other.cov) / n + np.outer(gap, gap) * (self.n * (other.n / n) / n)
        return Moments(n, self.mean + gap * (other.n / n), cov)

    @staticmethod
    def of(values: np.ndarray) -> Moments:
        from_first = values - values[0]
        shift = from_first.mean(axis=0)
        centred = from_first - shift
        return Moments(len(values), values[0] + shift, centred.T @ centred / len(values))

    @staticmethod
    def read(n: int, mean: Sequence[float], cov: Sequence[float]) -> Moments:
        """From the columns of :func:`grouped_moments`."""
        return Moments(int(n), np.asarray(mean, float), np.asarray(cov, float).reshape(len(mean), -1))

    def fields(self) -> tuple[int, np.ndarray, np.ndarray]:
        return self.n, self.mean, self.cov.ravel()


def all_known(columns: Sequence[str]) -> Column:
    """True where none of the columns is null or NaN."""
    return reduce(and_, [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in columns])


def grouped_moments(rows: DataFrame, keys: Sequence[str], feature_cols: Sequence[str], label_col: str) -> DataFrame:
    """One row of ``keys, n, mean, cov`` per group, over its rows without a missing value.

    ``mean`` and ``cov`` (row by row) hold the features in order and the label last.
    """
    keys, columns = list(keys), [*feature_cols, label_col]
    values = rows.where(all_known(columns)).select(*keys, *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(columns)])
    schema = T.StructType([*[values.schema[k] for k in keys], *MOMENT_FIELDS])
    names = schema.names

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple, Moments] = {}
        for frame in frames:
            if frame.empty:
                continue
            group = frame.groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
            order = np.argsort(group, kind="stable")
            x = frame.iloc[:, len(keys) :].to_numpy(float)
            for at in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
                key, more = tuple(frame.iloc[at[0], : len(keys)]), Moments.of(x[at])
                found[key] = found[key] + more if key in found else more
            if len(found) > GROUPS_IN_MEMORY:
                yield pd.DataFrame([(*k, *m.fields()) for k, m in found.items()], columns=names)
                found = {}
        yield pd.DataFrame([(*k, *m.fields()) for k, m in found.items()], columns=names)

    def merged(parts: pd.DataFrame) -> pd.DataFrame:
        total = reduce(Moments.__add__, map(Moments.read, parts["n"], parts["mean"], parts["cov"]))
        return pd.DataFrame([(*parts.loc[0, keys], *total.fields())], columns=names)

    return values.mapInPandas(partial, schema).groupBy(*keys).applyInPandas(merged, schema)


def collected_moments(rows: DataFrame, group_col: str, feature_cols: Sequence[str], label_col: str) -> dict[int, Moments]:
    """The moments of a few groups, such as folds or months, by group."""
    found = grouped_moments(rows, [group_col], feature_cols, label_col).collect()
    return {group: Moments.read(*moments) for group, *moments in sorted(found)}
