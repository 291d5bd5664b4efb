"""Properties on generated input: message validity against a brute-force check
in Python, and the row index against Python's own ordering.

The generated values are made up for the test: fragments of well-formed
fields mixed with blanks, signs, separators and junk.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from obsflow.functions.parsing import parse_observations

BLANKS = "[ \t\n\x0b\f\r]*"
DECIMAL = re.compile(BLANKS + r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?" + BLANKS)
INTEGER = re.compile(r"[+-]?[0-9]+")


def brute_force_parse(text):
    """(valid, yyyy, dr) by the rules, written plainly."""
    if text is None:
        return False, None, None
    fields = text.split(",")
    ints = [int(f) if INTEGER.fullmatch(f) and -2**31 <= int(f) < 2**31 else None
            for f in fields[1:4]]
    doubles = [float(f) if DECIMAL.fullmatch(f) else None for f in fields[4:7]]
    valid = len(fields) >= 7 and None not in ints and None not in doubles
    return valid, (ints[0] if ints else None), (doubles[0] if doubles else None)


FIELD = st.one_of(
    st.integers(-2**33, 2**33).map(str),
    st.sampled_from(["", " ", "1.5", " 2 ", "+7", "-0", "1e3", ".5", "5.", "1.5d", "NaN", "0x10",
                     "00000000000042", "2147483647", "-2147483648", "2147483648", "\t3\t", "4\n",
                     "x", ";", '"q', "é"]),
    st.text(alphabet="0123456789+-.eE \t,;x", max_size=6),
)
MESSAGE = st.one_of(
    st.none(),
    st.lists(FIELD, min_size=0, max_size=9).map(",".join),
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(MESSAGE, min_size=1, max_size=40))
def test_validity_matches_the_rules(spark, values):
    rows = [(i, v.encode() if v is not None else None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "i int, value binary")
    for strict in (False, True):
        parsed = parse_observations(df, keep=("i",), strict=strict).orderBy("i").collect()
        for row, value in zip(parsed, values):
            valid, yyyy, dr = brute_force_parse(value)
            assert row.valid == valid, value
            if valid or strict:
                assert row.yyyy == yyyy, value
                assert row.dr == dr, value


ROW = st.tuples(
    st.sampled_from(["", "1", "10", "2", "É", "a", None]),
    st.one_of(st.none(), st.integers(-3, 3)),
    st.one_of(st.none(), st.floats(-2, 2, allow_nan=False, width=32)),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=0, max_size=60), st.integers(1, 6))
def test_row_index_numbers_rows_in_order(spark, rows, partitions):
    from obsflow.operators.indexing import with_row_index

    df = spark.createDataFrame(rows, "s string, i int, d double").repartition(partitions)
    got = with_row_index(df, ["s", "i", "d"], num_partitions=partitions).orderBy("idx").collect()
    assert [r.idx for r in got] == list(range(len(rows)))

    def key(row):
        return tuple((v is not None, v) for v in row)

    assert [key((r.s, r.i, r.d)) for r in got] == sorted(key(r) for r in rows)
