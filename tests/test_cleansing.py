import datetime as dt

from pyspark.sql import functions as F

from starloom.operators.cleanse import repair_measures
from starloom.operators.dedupe import close_validity, replicate_rows
from starloom.operators.quality import bad_measures
from starloom.plans.silver import clean_customers, clean_demographics, clean_locations, clean_products

LOADED = dt.datetime(2002, 1, 1, 8, 0, 0)
AS_OF = dt.date(2002, 1, 1)

# (amount, qty, price) -> (new amount, new price, still invalid)
REPAIRS = [
    ((20, 2, 10), (20, 10, False)),
    ((None, 2, 10), (20, 10, False)),
    ((-20, 2, 10), (20, 10, False)),
    ((25, 2, 10), (20, 10, False)),
    ((20, 2, None), (20, 10, False)),
    ((20, 2, -10), (20, 10, False)),
    ((25, 2, None), (25, 12, True)),
    ((25, 2, -10), (20, 12, True)),
    ((20, 2, 0), (0, 10, True)),
    ((None, 2, -10), (20, None, True)),
    ((-25, 2, None), (None, -12, True)),
    ((20, 0, None), (20, None, True)),
]


def test_repair_measures_reads_raw_values(spark):
    df = spark.createDataFrame([r[0] for r in REPAIRS], "a int, q int, p int")
    fixed = repair_measures(df, "a", "q", "p")
    got = fixed.select("a", "p", bad_measures(F.col("a"), F.col("q"), F.col("p"))).collect()
    assert [tuple(r) for r in got] == [r[1] for r in REPAIRS]


def raw_customers(spark, rows):
    schema = ("cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
              "cst_marital_status string, cst_gndr string, cst_create_date string")
    return spark.createDataFrame(rows, schema)


def test_clean_customers_keeps_newest_record(spark):
    rows = [
        (1, "AW1", " Ann ", "Old", "s", "f", "2000-01-01"),
        (1, "AW1", "Ann", "New ", " M ", " F", "2000-02-01"),
        (1, "AW1", "Ann", "Undated", "S", "F", None),
        (None, "XX9", None, None, None, None, "2000-03-01"),
        (2, "AW2", "Bo", None, "D", "", "2001/01/01"),
        (2, "AW2", "Bo", None, "D", "", "2001/01/01"),
        (3, "AW3", "Cy", "B", "S", "M", "2001-01-01"),
        (3, "AW3", "Cy", "A", "S", "M", "2001-01-01"),
    ]
    out = {r.cst_id: r for r in clean_customers(raw_customers(spark, rows), LOADED).collect()}
    assert set(out) == {1, 2, 3}
    assert (out[1].cst_lastname, out[1].cst_marital_status, out[1].cst_gndr) == ("New", "Married", "Female")
    assert out[1].cst_create_date == dt.date(2000, 2, 1)
    assert (out[2].cst_marital_status, out[2].cst_gndr, out[2].cst_create_date) == ("n/a", "n/a", None)
    assert out[3].cst_lastname == "A"
    assert out[1].dwh_create_date == LOADED


def raw_products(spark, rows):
    schema = ("prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
              "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def test_clean_products_rebuilds_ranges_on_full_key(spark):
    def t(year):
        return dt.datetime(year, 7, 1)

    rows = [
        (1, "AA-BB-X-100", "p", None, "M ", t(1992), t(1990)),
        (2, "AA-BB-X-100", "p", 10, "r", t(1993), None),
        (3, "AA-BB-X-100", "p", 10, None, t(1994), None),
        (4, "CC-DD-X-100", "q", 5, "zz", t(1992), None),
        (5, "EE-FF-Y", "y", 1, "T ", t(1995), None),
        (5, "EE-FF-Y", "y", 1, "T ", t(1995), None),
        (5, "EE-FF-Y", "y", 1, "T ", t(1995), None),
    ]
    out = clean_products(raw_products(spark, rows), LOADED).orderBy("prd_id", "prd_end_dt").collect()
    ends = [(r.prd_id, r.prd_end_dt) for r in out]
    assert ends == [
        (1, dt.date(1993, 6, 30)), (2, dt.date(1994, 6, 30)), (3, None), (4, None),
        (5, None), (5, dt.date(1995, 6, 30)), (5, dt.date(1995, 6, 30)),
    ]
    first = out[0]
    assert (first.cat_id, first.prd_key, first.prd_cost, first.prd_line) == ("AA_BB", "X-100", 0, "Mountain")
    assert [r.prd_line for r in out[1:4]] == ["Road", "n/a", "n/a"]
    assert out[3].prd_key == "X-100"


def test_replicate_rows_large_counts_are_spread(spark):
    df = spark.createDataFrame([("a", 5), ("b", 130001)], "k string, n long")
    out = replicate_rows(df, "n", chunk=1000)
    counts = {r.k: (r.c, r.lo, r.hi) for r in out.groupBy("k").agg(
        F.count(F.lit(1)).alias("c"), F.min("_copy").alias("lo"), F.max("_copy").alias("hi")).collect()}
    assert counts == {"a": (5, 1, 5), "b": (130001, 1, 130001)}
    assert out.select("k", "_copy").distinct().count() == 130006


def test_close_validity_without_copies(spark):
    df = spark.createDataFrame([("k", 1, dt.date(2000, 1, 1)), ("k", 2, dt.date(2000, 1, 1))], "key string, id int, s date")
    out = close_validity(df.withColumn("e", F.lit(None).cast("date")), "key", "s", "id", "e", start_as_date=False)
    assert sorted((r.id, r.e) for r in out.collect()) == [(1, dt.date(1999, 12, 31)), (2, None)]


def test_clean_demographics_and_locations(spark):
    demo = spark.createDataFrame(
        [("NASAW01", dt.date(2002, 1, 1), " female"), ("nasAW02", dt.date(2002, 1, 2), "MALE"),
         ("AW03", dt.date(1916, 1, 1), "X"), ("AW04", None, None)], "cid string, bdate date, gen string")
    out = clean_demographics(demo, AS_OF, LOADED).collect()
    assert [(r.cid, r.bdate, r.gen) for r in out] == [
        ("AW01", dt.date(2002, 1, 1), "Female"), ("AW02", None, "Male"),
        ("AW03", dt.date(1916, 1, 1), "n/a"), ("AW04", None, "n/a")]
    loc = spark.createDataFrame([("AW-01", "DE"), ("AW-0-2", " Norge "), ("AW03", None), ("AW04", "usa")], "cid string, cntry string")
    got = [(r.cid, r.cntry) for r in clean_locations(loc, LOADED).collect()]
    assert got == [("AW01", "Germany"), ("AW02", "Norge"), ("AW03", "n/a"), ("AW04", "United States")]


def test_close_validity_with_a_hot_key_matches_a_window(spark):
    from pyspark.sql import Window

    rows = [("hot", i, dt.date(2000, 1, 1) + dt.timedelta(days=i // 3)) for i in range(2000)]
    rows += [("cold", i, dt.date(2001, 1, 1)) for i in range(5)] + [("hot", 7, dt.date(2000, 1, 3))] * 3
    df = spark.createDataFrame(rows, "k string, id int, s date").withColumn("e", F.lit(None).cast("date"))
    got = close_validity(df, "k", "s", "id", "e", start_as_date=False)
    w = Window.partitionBy("k").orderBy("s", "id")
    expected = df.withColumn("e", F.date_sub(F.lead("s").over(w), 1))
    assert got.count() == len(rows)
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
