"""Elastic-net linear regression solved to its optimality conditions.

Every fit and every validation error follows from the small matrices of
:mod:`tickforge.operators.moments`, so a parameter grid costs one pass over the
rows.  An active-set search solves each fit exactly, which iterative solvers do
not reach on nearly collinear features such as price lags.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.operators.moments import Moments, all_known


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model over named columns."""

    feature_cols: tuple[str, ...]
    coefficients: np.ndarray
    intercept: float

    def transform(self, rows: DataFrame) -> DataFrame:
        """Rows whose features are all present, with ``prediction``."""
        total = F.lit(self.intercept)
        for name, weight in zip(self.feature_cols, self.coefficients, strict=True):
            total = total + F.col(name) * F.lit(float(weight))
        return rows.where(all_known(self.feature_cols)).withColumn("prediction", total)

    def rmse(self, moments: Moments) -> float:
        """Root mean squared error over the rows that the moments describe."""
        signs = np.append(self.coefficients, -1.0)
        return float(np.sqrt(max(0.0, signs @ moments.cov @ signs + (self.intercept + signs @ moments.mean) ** 2)))


def solve(gram: np.ndarray, target: np.ndarray, l1: float, l2: float) -> np.ndarray:
    """The ``u`` that minimises ``u.G.u / 2 - t.u + l1 |u|_1 + l2 |u|^2 / 2``.

    Features enter one at a time by the size of their violation.  The system of
    the active ones is solved directly; where a sign would change, the step stops
    at zero and that feature leaves.
    """
    full = gram + l2 * np.eye(len(gram))
    if l1 == 0:
        return np.linalg.lstsq(full, target, rcond=None)[0]
    u, sign = np.zeros(len(gram)), np.zeros(len(gram))
    slack = 1e-10 * max(1.0, float(np.abs(target).max()))
    for _ in range(1_000):
        pull = target - full @ u
        waiting = np.where(sign == 0, np.abs(pull), 0)
        enters = int(np.argmax(waiting))
        if waiting[enters] <= l1 + slack:
            break
        sign[enters] = np.sign(pull[enters])
        while True:
            active = np.flatnonzero(sign)
            goal = np.linalg.lstsq(full[np.ix_(active, active)], target[active] - l1 * sign[active], rcond=None)[0]
            crossing = np.flatnonzero(goal * sign[active] < 0)
            if not len(crossing):
                u[active] = goal
                break
            now = u[active]
            steps = now[crossing] / (now[crossing] - goal[crossing])
            step, leaves = steps.min(), active[crossing[np.argmin(steps)]]
            u[active] = now + step * (goal - now)
            u[leaves] = sign[leaves] = 0
    return u


def fit(parts: Iterable[Moments], feature_cols: Sequence[str], reg_param: float, elastic_net_param: float) -> LinearModel:
    """The elastic net over all rows of ``parts``, with the penalty on standardised features.

    A constant feature gets weight 0, and so do all features of a constant label.
    """
    all_rows = reduce(Moments.__add__, parts)
    spread = np.sqrt(np.diag(all_rows.cov))
    used = np.flatnonzero(spread[:-1] > 0)
    weights = np.zeros(len(feature_cols))
    if len(used) and spread[-1] > 0:
        gram = all_rows.cov[np.ix_(used, used)] / np.outer(spread[used], spread[used])
        target = all_rows.cov[used, -1] / spread[used] / spread[-1]
        l1, l2 = reg_param * elastic_net_param / spread[-1], reg_param * (1 - elastic_net_param) / spread[-1]
        weights[used] = solve(gram, target, l1, l2) * spread[-1] / spread[used]
    return LinearModel(tuple(feature_cols), weights, float(all_rows.mean[-1] - weights @ all_rows.mean[:-1]))
