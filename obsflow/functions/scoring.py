"""Scoring formulas as native column expressions.

Every function maps columns to a column, so a formula runs inside whole-stage
code generation over any table or stream and never goes through Python rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow.schemas import MEASURES

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class LinearCoefficients:
    """Coefficients of the linear predictor.

    The defaults are the project's fixed literals: ``dr`` and ``ug`` share one
    coefficient, and the intercept is added last.
    """

    dr: float = 0.01457
    tg: float = 0.00154
    ug: float = 0.01457
    intercept: float = 0.0008124


@dataclass(frozen=True)
class RatioCoefficients:
    """Coefficients of the ratio formula ``(a*tg + b*ug) / (c*dr + d)``."""

    tg: float = 0.15461
    ug: float = 0.8954
    dr: float = 0.0000451
    offset: float = 0.0004487


LINEAR = LinearCoefficients()
RATIO = RatioCoefficients()

_UNDEFINED_MODES = ("ieee", "null")


def _check_mode(undefined: str) -> None:
    if undefined not in _UNDEFINED_MODES:
        raise ValueError(f"undefined must be one of {_UNDEFINED_MODES}, got {undefined!r}")


def zero_if_null(c: ColumnOrName, kind: str = "double") -> Column:
    """A null number read as zero, as a typed record binding does."""
    return F.coalesce(_col(c), F.lit(0).cast(kind))


def linear_predictor(
    dr: ColumnOrName = "dr",
    tg: ColumnOrName = "tg",
    ug: ColumnOrName = "ug",
    coefficients: LinearCoefficients = LINEAR,
) -> Column:
    """``x = ((dr*b_dr + tg*b_tg) + ug*b_ug) + intercept`` in double precision.

    The additions happen in this order; near the pole of :func:`log_response`
    a different order changes the last digits of the score.
    """
    c = coefficients
    return (
        (_col(dr) * F.lit(c.dr) + _col(tg) * F.lit(c.tg)) + _col(ug) * F.lit(c.ug)
    ) + F.lit(c.intercept)


def linear_predictor_filled(coefficients: LinearCoefficients = LINEAR) -> Column:
    """The linear predictor over the store's measures, a null measure counting as 0."""
    dr, tg, ug = (zero_if_null(m) for m in MEASURES)
    return linear_predictor(dr, tg, ug, coefficients)


def log_response(x: ColumnOrName, undefined: str = "ieee") -> Column:
    """The response ``1 / (1 + ln x)``; it is not a sigmoid.

    ``undefined="ieee"`` gives the values of IEEE double arithmetic: NaN for
    ``x < 0``, -0.0 for ``x = 0`` and +Infinity where ``1 + ln x`` is zero.
    ``undefined="null"`` gives NULL in those three cases instead.
    """
    _check_mode(undefined)
    x = _col(x)
    denominator = F.lit(1.0) + F.ln(x)
    if undefined == "null":
        return F.try_divide(F.lit(1.0), denominator)
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(x < 0, F.lit(float("nan")))
        .when(x == 0, F.lit(-0.0))
        .when(denominator == 0, F.lit(float("inf")))
        .otherwise(F.lit(1.0) / denominator)
    )


def ieee_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Double division with IEEE results for a zero denominator.

    ANSI mode raises on division by zero, so the zero case is spelled out:
    a positive numerator gives +Infinity, a negative one -Infinity and zero or
    NaN gives NaN.  A zero denominator computed by addition is +0.0.
    """
    n, d = _col(numerator), _col(denominator)
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d != 0, n / d)
        .when(n > 0, F.lit(float("inf")))
        .when(n < 0, F.lit(float("-inf")))
        .otherwise(F.lit(float("nan")))
    )


def ratio_predictor(
    dr: ColumnOrName = "dr",
    tg: ColumnOrName = "tg",
    ug: ColumnOrName = "ug",
    coefficients: RatioCoefficients = RATIO,
    undefined: str = "ieee",
) -> Column:
    """``(a*tg + b*ug) / (c*dr + d)``; null if any measure is null.

    ``undefined`` chooses what a zero denominator gives, as in
    :func:`log_response`.
    """
    _check_mode(undefined)
    c = coefficients
    numerator = F.lit(c.tg) * _col(tg) + F.lit(c.ug) * _col(ug)
    denominator = F.lit(c.dr) * _col(dr) + F.lit(c.offset)
    if undefined == "null":
        return F.try_divide(numerator, denominator)
    return ieee_divide(numerator, denominator)


def sigmoid(x: ColumnOrName) -> Column:
    """The logistic function ``1 / (1 + exp(-x))``, always within [0, 1]."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(x)))


def score(coefficients: LinearCoefficients = LINEAR, undefined: str = "null") -> Column:
    """The project's score: the log response of the filled linear predictor."""
    return log_response(linear_predictor_filled(coefficients), undefined)
