"""Property tests: expressions agree with plain Python on generated inputs."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions import expr
from starloom.operators.keys import add_surrogate_key


def python_date(v):
    if v is None or not 10000000 <= v <= 99999999:
        return None
    try:
        return dt.date(v // 10000, v // 100 % 100, v % 100)
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-10**9, 10**9), st.integers(18991231, 21000101)), min_size=1, max_size=300))
def test_parse_int_date_matches_calendar(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [r[0] for r in df.select(expr.parse_int_date("v")).collect()]
    assert got == [python_date(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 20)), st.text("ab ", max_size=3)), min_size=0, max_size=200),
       st.integers(1, 9))
def test_surrogate_keys_follow_the_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b string")
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    keyed = [(r.k, r.a, r.b) for r in add_surrogate_key(df, "k", order, partitions=parts).orderBy("k").collect()]
    assert [k for k, _, _ in keyed] == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: ((r[0] is not None, r[0] or 0), r[1]))
    assert [(a, b) for _, a, b in keyed] == expected
