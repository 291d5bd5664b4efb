"""Least-squares fits computed as distributed aggregates.

A straight-line fit needs only the count, the means and the (co)variances of
its inputs, which Spark computes with numerically stable partial aggregates
(``regr_slope``, ``covar_pop``...).  A multi-variable fit aggregates the
covariance matrix of the predictors in one pass; the resulting small system
(one equation per predictor) is solved on the driver, then refined by fitting
the residuals in a second pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.sources.tables import literal_rows


class UndeterminedFit(ValueError):
    """The rows don't determine all coefficients of a fit."""


#: A predictor counts as a combination of others if so little of its variation is its own.
LEAST_OWN_SHARE = 1e-11


def line_fit(df: DataFrame, y: str, x: str) -> DataFrame:
    """One row: ``intercept``, ``slope`` and ``n`` of ``y = intercept + slope * x``.

    Rows where either value is null are left out, as in SQL's ``regr_*``.
    """
    return df.agg(
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_count(F.col(y), F.col(x)).cast("long").alias("n"),
    )


def grouped_line_forecast(
    df: DataFrame, group: Sequence[str], y: str, x: str, ahead: int = 1
) -> DataFrame:
    """Per group, the fitted line evaluated ``ahead`` steps after the largest ``x``.

    Groups with fewer than two distinct ``x`` values have no line and give no
    row.  Every group is reduced by partial aggregates, so a group holding a
    large share of the rows costs no more than a small one.
    """
    pair = F.col(y).isNotNull() & F.col(x).isNotNull()
    rows = df.where(pair)
    fitted = rows.groupBy(*group).agg(
        F.regr_intercept(F.col(y), F.col(x)).alias("_a"),
        F.regr_slope(F.col(y), F.col(x)).alias("_b"),
        F.min(x).alias("_first"),
        F.max(x).alias("_last"),
    )
    target = (F.col("_last") + F.lit(ahead)).cast("int")
    return fitted.where(F.col("_first") < F.col("_last")).select(
        *group,
        target.alias("year"),
        (F.col("_a") + F.col("_b") * target.cast("double")).alias("forecast"),
    )


def _centred_solution(df: DataFrame, y: str, names: list[str]) -> tuple[float, np.ndarray]:
    """One aggregate pass and a solve of the centred normal equations."""
    aggs = [F.count("*").alias("n"), F.avg(y).alias("m_y")]
    aggs += [F.avg(p).alias(f"m_{i}") for i, p in enumerate(names)]
    aggs += [F.covar_pop(p, y).alias(f"c_{i}_y") for i, p in enumerate(names)]
    for i, p in enumerate(names):
        for j in range(i, len(names)):
            aggs.append(F.covar_pop(p, names[j]).alias(f"c_{i}_{j}"))
    stats = df.agg(*aggs).first()
    k = len(names)
    if stats["n"] <= k:
        raise UndeterminedFit(f"{stats['n']} rows are too few to fit {k + 1} coefficients")
    cov = np.empty((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = stats[f"c_{i}_{j}"]
    rhs = np.array([stats[f"c_{i}_y"] for i in range(k)])
    means = np.array([stats[f"m_{i}"] for i in range(k)])
    spread = np.sqrt(np.diag(cov))
    constant = [p for p, s, m in zip(names, spread, means) if s <= 1e-14 * abs(m)]
    if constant:
        raise UndeterminedFit(f"always the same value: {', '.join(constant)}")
    if np.linalg.eigvalsh(cov / np.outer(spread, spread))[0] < LEAST_OWN_SHARE:
        raise UndeterminedFit(f"one of these follows from the others: {', '.join(names)}")
    coef = np.linalg.solve(cov, rhs)
    return float(stats["m_y"] - coef @ means), coef


def least_squares(
    df: DataFrame,
    y: str,
    predictors: Sequence[str],
    intercept: str = "intercept",
    significant_digits: int | None = None,
    refinements: int = 1,
) -> DataFrame:
    """Coefficients of ``y = intercept + sum(b_i * x_i)`` fitted by least squares.

    One aggregate pass collects the means, the predictors' covariance matrix
    and their covariances with ``y``; the normal equations of the centred
    problem are then solved for the coefficients.  Each of ``refinements``
    further passes fits the residuals of the current solution the same way
    and adds that correction (iterative refinement), which removes most of
    the rounding error of the first solve.  Output: one row per term,
    ``(term, coef)``, intercept first.  ``significant_digits`` rounds the
    reported coefficients.  Rows that don't determine all coefficients raise
    an :class:`UndeterminedFit`.
    """
    names = list(predictors)
    b0, coef = _centred_solution(df, y, names)
    for _ in range(refinements):
        fitted = F.lit(b0)
        for p, c in zip(names, coef):
            fitted = fitted + F.col(p) * F.lit(float(c))
        residuals = df.select(*names, (F.col(y) - fitted).alias("_residual"))
        d0, dcoef = _centred_solution(residuals, "_residual", names)
        b0, coef = b0 + d0, coef + dcoef
    values = [b0, *[float(c) for c in coef]]
    if significant_digits is not None:
        values = [float(f"{v:.{significant_digits}g}") for v in values]
    rows = list(zip([intercept, *names], values))
    schema = T.StructType(
        [T.StructField("term", T.StringType()), T.StructField("coef", T.DoubleType())]
    )
    return literal_rows(df.sparkSession, rows, schema)
