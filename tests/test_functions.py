"""Column functions on small hand-made rows, including edge values."""

from __future__ import annotations

import datetime
import math

import pytest

from obsflow.functions import scoring as S
from obsflow.functions.dates import counter_date
from obsflow.functions.parsing import consumption_fields, parse_observations
from obsflow.functions.text import first_letter, round_to_bucket

# dr, tg, ug, x, score (1/(1+ln x)), ratio: the formulas evaluated by hand.
SCORE_CASES = [
    (10, 100, 80, 1.4661124, 0.723268, 96802.267422),
    (-1, 40, 90, 1.3591424, 0.765196, 214991.080278),
    (0, 0, 0, 0.0008124, -0.163518, 0.0),
    (0, 0, 25, 0.3650624, -130.090082, 49888.566971),
    (0, 0, 26, 0.3796324, 31.798386, 51884.109650),
    (0, -50, 0, -0.0761876, float("nan"), -17228.660575),
]


def _close(a, b, tol=1e-6):
    if isinstance(b, float) and math.isnan(b):
        return a is not None and math.isnan(a)
    return a is not None and abs(a - b) <= tol * max(1.0, abs(b))


@pytest.mark.parametrize("dr,tg,ug,x,score,ratio", SCORE_CASES)
def test_formulas_golden_values(spark, dr, tg, ug, x, score, ratio):
    df = spark.createDataFrame([(float(dr), float(tg), float(ug))], "dr double, tg double, ug double")
    row = df.select(
        S.linear_predictor().alias("x"),
        S.log_response(S.linear_predictor(), "ieee").alias("ieee"),
        S.log_response(S.linear_predictor(), "null").alias("null"),
        S.ratio_predictor().alias("ratio"),
    ).first()
    assert _close(row.x, x, 1e-9)
    assert _close(row.ieee, score)
    assert _close(row.ratio, ratio)
    if math.isnan(score):
        assert row.null is None
    else:
        assert _close(row.null, score)


def test_log_response_edges(spark):
    pole = math.exp(-1)
    df = spark.createDataFrame([(0.0,), (pole,), (-1.0,), (None,)], "x double")
    got = [r.r for r in df.select(S.log_response("x", "ieee").alias("r")).collect()]
    assert got[0] == 0.0 and math.copysign(1.0, got[0]) == -1.0
    assert got[1] == float("inf")
    assert math.isnan(got[2])
    assert got[3] is None
    nulls = [r.r for r in df.select(S.log_response("x", "null").alias("r")).collect()]
    assert nulls == [None, None, None, None]


def test_null_measures_count_as_zero_in_the_score(spark):
    df = spark.createDataFrame([(None, None, None)], "dr double, tg double, ug double")
    row = df.select(S.linear_predictor_filled().alias("x"), S.score().alias("s")).first()
    assert row.x == pytest.approx(0.0008124)
    assert row.s == pytest.approx(-0.163518, abs=1e-6)


def test_ratio_zero_denominator_ieee(spark):
    # 0.0000451 * dr + 0.0004487 is exactly zero for no double dr, so the
    # division is checked on a constructed pair of columns instead.
    df = spark.createDataFrame([(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (None, 0.0)], "n double, d double")
    got = [r.q for r in df.select(S.ieee_divide("n", "d").alias("q")).collect()]
    assert got[0] == float("inf") and got[1] == float("-inf") and math.isnan(got[2])
    assert got[3] is None


def test_sigmoid_is_bounded(spark):
    df = spark.createDataFrame([(-1000.0,), (0.0,), (1000.0,)], "x double")
    got = [r.s for r in df.select(S.sigmoid("x").alias("s")).collect()]
    assert got == [0.0, 0.5, 1.0]


# Message values and whether each is a valid observation.
MESSAGE_CASES = [
    ("7,2021,3,14,10,100,80", True),
    ("7,2021,3,14,10,100,80,extra", True),
    ("7,2021,1,400,10,100,80", True),
    (",2021,3,14,10,100,80", True),
    ("7,2021,3,14, 1.5 ,1e2,80", True),
    ("7,+2021,-3,0014,.5,5.,-1E-2", True),
    ("7,2147483647,3,14,10,100,80", True),
    ("7,0000000000002021,3,14,10,100,80", True),
    ("7, 2021,3,14,10,100,80", False),
    ("7,2021,3.5,14,10,100,80", False),
    ("7,99999999999,3,14,10,100,80", False),
    ("7,2147483648,3,14,10,100,80", False),
    ("7,2021,3,14,10,100", False),
    ("7,2021,3,14,,100,80", False),
    ('"a,b",2021,3,14,10,100,80', False),
    ("7;2021;3;14;10;100;80", False),
    ("7,2021,3,14,1.5d,100,80", False),
    ("7,2021,3,14,NaN,100,80", False),
    ("", False),
    (None, False),
]


def test_message_validity(spark):
    rows = [(i, v.encode() if v is not None else None) for i, (v, _) in enumerate(MESSAGE_CASES)]
    df = spark.createDataFrame(rows, "i int, value binary")
    for strict in (False, True):
        parsed = parse_observations(df, keep=("i",), strict=strict).orderBy("i").collect()
        assert [r.valid for r in parsed] == [ok for _, ok in MESSAGE_CASES]


def test_message_fields(spark):
    df = spark.createDataFrame([(b"7,2021,3,14, 1.5 ,1e2,80,x",), (b"",), (b"a,2021,3.5,x",)], "value binary")
    rows = parse_observations(df, strict=True).collect()
    assert tuple(rows[0])[:7] == ("7", 2021, 3, 14, 1.5, 100.0, 80.0)
    assert rows[1].loc == "" and rows[1].yyyy is None and not rows[1].valid
    assert rows[2].loc == "a" and rows[2].yyyy == 2021 and rows[2].mm is None and not rows[2].valid


def test_consumption_fields(spark):
    lines = ["1991,10885", "1992,11503\r", "Year,Consumption", "1993,n/a", " 1994,5", "1995,5.5",
             "1996;7", "1997,8,est", "1998", ""]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r) for r in df.select(*consumption_fields("line")).collect()]
    assert got == [(1991, 10885), (1992, 11503), (None, None), (1993, None), (None, 5),
                   (1995, None), (None, None), (1997, 8), (1998, None), (None, None)]


def test_first_letter_and_bucket(spark):
    df = spark.createDataFrame(
        [("Oak", 4999), ("", 5000), (None, 25000), ("\tÉcho", -5000), (" x", None)], "name string, pop int"
    )
    rows = df.select(first_letter("name").alias("i"), round_to_bucket("pop").alias("b")).collect()
    assert [r.i for r in rows] == ["O", "", None, "\t", " "]
    assert [r.b for r in rows] == [0, 10000, 30000, -10000, None]


def test_counter_date(spark):
    df = spark.createDataFrame(
        [(2018, 1, 32), (2018, 1, 413), (2020, 2, 30), (2021, 13, 1), (2021, 1, 0), (9999, 12, 31),
         (9999, 12, 32), (0, 1, 1), (2021, 1, 2147483647)],
        "yyyy int, mm int, dd int",
    )
    got = [r.d for r in df.select(counter_date().alias("d")).collect()]
    assert got == [datetime.date(2018, 2, 1), datetime.date(2019, 2, 17), datetime.date(2020, 3, 1),
                   None, None, datetime.date(9999, 12, 31), None, None, None]


def test_counter_date_matches_the_calendar(spark):
    import random

    random.seed(3)
    cases = [(random.randint(-3000, 12000), random.randint(0, 13), random.randint(-3, 800))
             for _ in range(3000)]
    cases += [(0, 12, 400), (0, 12, 31), (1, 1, 1), (10000, 1, 1), (9999, 12, 31), (-1, 1, 1),
              (2147483647, 12, 2147483647), (-2147483648, 1, 1), (2000, 2, 29), (1900, 3, 0)]
    df = spark.createDataFrame(cases, "yyyy int, mm int, dd int")
    got = [r.d for r in df.select(counter_date().alias("d")).collect()]
    for (y, m, d), value in zip(cases, got):
        want = None
        if 1 <= m <= 12 and d >= 1:
            # Days from 0001-01-01 to the first of the month, in the proleptic calendar.
            years = y - 1
            days = years * 365 + years // 4 - years // 100 + years // 400
            days += (datetime.date(2001 if m > 2 else 2001, m, 1) - datetime.date(2001, 1, 1)).days
            leap = (y % 4 == 0 and y % 100 != 0) or y % 400 == 0
            days += 1 if leap and m > 2 else 0
            ordinal = days + d
            if 1 <= ordinal <= datetime.date(9999, 12, 31).toordinal():
                want = datetime.date.fromordinal(ordinal)
        assert value == want, (y, m, d)


def test_no_python_evaluation_in_column_functions(spark):
    df = spark.createDataFrame([(b"7,2021,3,14,10,100,80",)], "value binary")
    parsed = parse_observations(df, strict=True).select("*", S.score().alias("s"))
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
