import datetime as dt

from pyspark.sql import functions as F

from starloom.operators import trends
from starloom.operators.segments import band, band_from_top, spending_segment
from starloom.plans import rules
from starloom.plans.gold import report_customers, report_products

AS_OF = dt.date(2002, 1, 1)
FACT = ("order_number string, product_key bigint, customer_key bigint, order_date date, shipping_date date, "
        "due_date date, sales_amount int, quantity int, price int")


def test_bands(spark):
    costs = spark.createDataFrame([(v,) for v in [99, 100, 500, 501, 1000, 1001, None]], "c int")
    got = [r[0] for r in costs.select(band("c", rules.COST_BANDS, rules.COST_BAND_DEFAULT)).collect()]
    assert got == ["Below 100", "100-500", "100-500", "500-1000", "500-1000", "Above 1000", "Above 1000"]
    ages = spark.createDataFrame([(v,) for v in [19, 20, 49, 50, None]], "a int")
    got = [r[0] for r in ages.select(band("a", rules.AGE_BANDS, rules.AGE_BAND_DEFAULT)).collect()]
    assert got == ["Under 20", "20-29", "40-49", "Above 50", "Above 50"]
    sales = spark.createDataFrame([(v,) for v in [9999, 10000, 50000, 50001, None]], "s long")
    got = [r[0] for r in sales.select(band_from_top("s", rules.PRODUCT_SEGMENTS, rules.PRODUCT_SEGMENT_DEFAULT)).collect()]
    assert got == ["Low-Performer", "Mid-Range", "Mid-Range", "High-Performer", "Low-Performer"]


def test_segments(spark):
    df = spark.createDataFrame([(12, 5001), (12, 4999), (12, 5000), (11, 9000), (None, 9000)], "m int, s long")
    got = [r[0] for r in df.select(spending_segment(F.col("m"), F.col("s"), 12, 5000)).collect()]
    assert got == ["VIP", "Regular", "New", "New", "New"]


def test_report_customers_counts_lines(spark):
    d = dt.date(2001, 3, 5)
    fact = spark.createDataFrame([("SO1", 1, 7, d, None, None, 10, 1, 10), ("SO1", 2, 7, d, None, None, 15, 1, 15),
                                  ("SO2", 1, None, d, None, None, 5, 1, 5), ("SO3", 1, 7, None, None, None, 99, 1, 99)], FACT)
    customers = spark.createDataFrame([(7, "AW7", "Ann", None, dt.date(1980, 12, 31))],
                                      "customer_key bigint, customer_number string, first_name string, last_name string, birthdate date")
    rows = {r.customer_key: r for r in report_customers(fact, customers, AS_OF).collect()}
    r = rows[7]
    assert (r.total_orders, r.total_sales, r.average_order_value, r.avg_monthly_spend) == (2, 25, 12, 0)
    assert (r.customer_name, r.customer_age, r.age_group, r.recency, r.total_products) == ("Ann ", 22, "20-29", 10, 2)
    assert rows[None].customer_name == " " and rows[None].age_group == "Above 50"


def test_report_products_price_rounds_half_away(spark):
    d = dt.date(2001, 1, 1)
    fact = spark.createDataFrame([("SO1", 1, 7, d, None, None, 1, 4, 1), ("SO2", 1, 8, dt.date(2001, 3, 1), None, None, 0, 0, 0),
                                  ("SO2", 1, 8, d, None, None, None, 2, 1)], FACT)
    products = spark.createDataFrame([(1, "P", "C", "S", 10)],
                                     "product_key bigint, product_name string, category string, subcategory string, cost int")
    r = report_products(fact, products, AS_OF).first()
    assert r.average_selling_price == 0.3  # only the 1/4 line qualifies: 0.25 rounds to 0.3
    assert (r.total_customers, r.customer_lifespan_with_website, r.average_order_revenue, r.average_monthly_revenue) == (2, 2, 0, 0)


def test_report_products_counts_without_multiplying_lines(spark):
    day = dt.date(2001, 1, 5)
    rows = [("A", 1, 7, day), ("A", 1, 7, day), ("B", 1, 7, day), ("B", 1, None, day), ("C", None, 8, day), ("C", None, 9, day), (None, 2, None, day)]
    fact = spark.createDataFrame([(o, p, c, d, d, d, 10, 1, 10) for o, p, c, d in rows], FACT)
    products = spark.createDataFrame([(1, "P", "C", "S", 5)], "product_key bigint, product_name string, category string, subcategory string, cost int")
    out = report_products(fact, products, AS_OF)
    found = {r["product_key"]: (r["total_quantity_sold"], r["total_customers"], r["average_order_revenue"]) for r in out.collect()}
    assert found == {1: (4, 1, 20), None: (2, 2, 20), 2: (1, 0, 0)}
    assert "Expand" not in out._jdf.queryExecution().executedPlan().toString()


def test_report_customers_counts_products_apart_from_sums(spark):
    day = dt.date(2001, 1, 5)
    rows = [("A", 1, 7, day), ("A", 1, 7, day), ("A", None, 7, day), ("B", 2, 7, None), ("C", 3, None, day), ("C", 4, None, day), ("D", None, 8, day)]
    fact = spark.createDataFrame([(o, p, c, d, d, d, 10, 1, 10) for o, p, c, d in rows], FACT)
    customers = spark.createDataFrame([(7, "AW7", "Ann", None, None)], "customer_key bigint, customer_number string, first_name string, last_name string, birthdate date")
    out = report_customers(fact, customers, AS_OF)
    assert {r["customer_key"]: (r["total_orders"], r["total_sales"], r["total_products"]) for r in out.collect()} == {7: (3, 30, 1), None: (2, 20, 2), 8: (1, 10, 0)}
    # Sums kept per customer and product would take a row for nearly every line.
    assert "count(distinct" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_period_comparisons(spark):
    years = spark.createDataFrame([("p", 1995, 10), ("p", 1997, 11)], "name string, y int, s long")
    out = trends.period_over_period(trends.compare_to_average(years, "name", "s"), ["name"], "y", "s", "py")
    got = [(r.avg_sales, r.avg_change, r.py_change) for r in out.orderBy("y").collect()]
    assert got == [(10, "Avg", "No Change"), (10, "Above Avg", "Increase")]


def test_part_to_whole_labels(spark):
    groups = spark.createDataFrame([("a", 1), ("b", 3), (None, None)], "category string, total_sales long")
    got = {r.category: (r.overall_sales, r.share, r.percentage_of_total) for r in trends.part_to_whole(groups, "total_sales").collect()}
    assert got == {"a": (4, 25.0, "25%"), "b": (4, 75.0, "75%"), None: (4, None, None)}


def test_running_totals(spark):
    months = spark.createDataFrame([(dt.date(2000, 11, 1), 1), (dt.date(2000, 12, 1), 2), (dt.date(2001, 1, 1), 4)], "m date, s long")
    plain = [r.r for r in trends.running_total(months, "m", "s", "r").orderBy("m").collect()]
    reset = [r.r for r in trends.running_total(months, "m", "s", "r", reset=F.year("m")).orderBy("m").collect()]
    assert plain == [1, 3, 7] and reset == [1, 3, 4]


def test_band_null_label(spark):
    ages = spark.createDataFrame([(19,), (None,)], "a int")
    got = [r[0] for r in ages.select(band("a", rules.AGE_BANDS, rules.AGE_BAND_DEFAULT, null_label="Unknown")).collect()]
    assert got == ["Under 20", "Unknown"]


def test_cube_does_not_multiply_lines(spark, data_dir):
    from starloom.plans.insights import sales_by_subset
    from starloom.plans.warehouse import SalesWarehouse

    totals = sales_by_subset(SalesWarehouse(spark, f"{data_dir}/sf0.001", "2025-01-01"))
    assert "Expand" not in totals._jdf.queryExecution().optimizedPlan().toString()
