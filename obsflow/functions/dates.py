"""Calendar dates from the three integers an observation is dated by."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Epoch days (days since 1970-01-01) of 0001-01-01 and 9999-12-31, the range
# of dates this library returns.
_FIRST_EPOCH_DAY = -719162
_LAST_EPOCH_DAY = 2932896


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(float(b))).cast("long")


def first_of_month_epoch_day(yyyy: ColumnOrName, mm: ColumnOrName) -> Column:
    """Epoch day of the first of month ``mm`` (1 to 12) of proleptic Gregorian year ``yyyy``.

    Pure BIGINT arithmetic over 400-year cycles, valid for any INT year, so a
    year outside the range of a DATE cannot raise an error.
    """
    m = _col(mm).cast("long")
    y = _col(yyyy).cast("long") - F.when(m <= 2, F.lit(1)).otherwise(F.lit(0))
    era = _floor_div(y, 400)
    year_of_era = y - era * 400
    month_from_march = (m + 9) % 12
    day_of_year = _floor_div(month_from_march * 153 + 2, 5)
    day_of_era = year_of_era * 365 + _floor_div(year_of_era, 4) - _floor_div(year_of_era, 100) + day_of_year
    return era * 146097 + day_of_era - 719468


def counter_date(yyyy: ColumnOrName = "yyyy", mm: ColumnOrName = "mm", dd: ColumnOrName = "dd") -> Column:
    """The date ``dd - 1`` days after the first of month ``mm`` of year ``yyyy``.

    A day past the month end is read as a running counter, so 2018-01-32 is
    2018-02-01.  Null when the month is not 1 to 12, the day is below 1 or the
    resulting date falls outside years 1 to 9999.
    """
    m, d = _col(mm), _col(dd)
    epoch_day = first_of_month_epoch_day(yyyy, m) + (d.cast("long") - 1)
    in_range = epoch_day.between(_FIRST_EPOCH_DAY, _LAST_EPOCH_DAY)
    return F.when(
        m.between(1, 12) & (d >= 1) & in_range, F.date_from_unix_date(epoch_day.cast("int"))
    )
