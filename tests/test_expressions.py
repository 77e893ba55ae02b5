import datetime as dt

from pyspark.sql import functions as F

from starloom.functions import expr


def one(spark, column, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(column).collect()]


def test_int_div_truncates_toward_zero(spark):
    rows = [(-7, 2), (7, 2), (7, 0), (None, 2), (-25, 2)]
    assert one(spark, expr.int_div("a", "b"), rows, "a int, b int") == [-3, 3, None, None, -12]


def test_int_mean_ignores_nulls(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    assert df.agg(expr.int_mean("x")).first()[0] == 1


def test_calendar_gaps_count_boundaries(spark):
    rows = [(dt.date(2000, 12, 31), dt.date(2001, 1, 1)), (dt.date(2000, 1, 31), dt.date(2000, 2, 1))]
    df = spark.createDataFrame(rows, "a date, b date")
    got = df.select(expr.year_gap("a", "b"), expr.month_gap("a", "b")).collect()
    assert [tuple(r) for r in got] == [(1, 1), (0, 1)]


def test_parse_int_date(spark):
    rows = [(20000229,), (0,), (5489,), (None,), (20000230,), (-20000101,), (20991231,), (200002291,)]
    got = one(spark, expr.parse_int_date("d"), rows, "d int")
    assert got == [dt.date(2000, 2, 29), None, None, None, None, None, dt.date(2099, 12, 31), None]


def test_parse_iso_date(spark):
    rows = [(" 2001-02-03 ",), ("2001/02/03",), ("2001-02-30",), ("",), (None,), ("2001-2-03",), ("2004-02-29",)]
    got = one(spark, expr.parse_iso_date("d"), rows, "d string")
    assert got == [dt.date(2001, 2, 3), None, None, None, None, None, dt.date(2004, 2, 29)]


def test_decode_closed_list(spark):
    rows = [(" f ",), ("M",), ("x",), ("",), (None,), ("\tF",)]
    got = one(spark, expr.decode("g", {"F": "Female", "M": "Male"}), rows, "g string")
    assert got == ["Female", "Male", "n/a", "n/a", "n/a", "n/a"]


def test_standardize_open_list(spark):
    rows = [("DE",), ("usa ",), (" ",), (None,), (" Peru ",), ("germany",)]
    got = one(spark, expr.standardize("c", {"DE": "Germany", "US": "United States", "USA": "United States"}), rows, "c string")
    assert got == ["Germany", "United States", "n/a", "n/a", "Peru", "germany"]


def test_without_prefix(spark):
    rows = [("NASAW01",), ("nasAW01",), ("AW01",), (None,)]
    assert one(spark, expr.without_prefix("c", "NAS"), rows, "c string") == ["AW01", "AW01", "AW01", None]


def test_concat_nullsafe(spark):
    rows = [("a", "b"), (None, None), ("a", None)]
    got = one(spark, expr.concat_nullsafe("x", F.lit(" "), "y"), rows, "x string, y string")
    assert got == ["a b", " ", "a "]


def test_share_rounding_and_label(spark):
    rows = [(1, 4), (1, 8), (314, 10000), (1, 3), (2, 3), (1005, 100000), (-1, 8), (5, 0)]
    df = spark.createDataFrame(rows, "a long, b long").select(expr.round_half_away_ratio("a", "b", 4).alias("h"))
    hs = [r[0] for r in df.collect()]
    assert hs == [2500, 1250, 314, 3333, 6667, 101, -1250, None]
    labels = [r[0] for r in df.select(expr.percent_label("h")).collect()]
    assert labels == ["25%", "12.5%", "3.14%", "33.33%", "66.67%", "1.01%", "-12.5%", None]
