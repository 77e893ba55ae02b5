"""Customer, product and layer analytics that go beyond the star's reports.

Each job takes ``(spark, source_dir)``, an optional ``as_of`` date and an
optional prepared ``warehouse``.  Facts are reduced on their keys before any
join or window, so what is shuffled follows customers, products and days
rather than sales lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.baskets import items_together
from starloom.operators.cleanse import parse_int_dates, repair_measures
from starloom.operators.joins import interval_lookup, left_lookup_ids
from starloom.operators.ranking import add_rows_below
from starloom.plans import gold, loads
from starloom.plans.analytics import _dated, _monthly_sales, _sum_long, _wh
from starloom.operators.trends import running_total

FORECAST_MONTHS = 12
#: Years of history that the monthly pattern of all products is taken from.
SEASON_YEARS = 3


def products_bought_together(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Pairs of products that share orders, with how much more often than chance (``lift``)."""
    lines = _wh(spark, source_dir, as_of, warehouse).raw("crm_sales_details")
    found = items_together(lines, "sls_ord_num", "sls_prd_key")
    return found.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b", "together": "orders_together", "baskets_a": "orders_a", "baskets_b": "orders_b"})


def customer_cohort_retention(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Per year of a customer's first order and year of orders: customers still buying, their share and what they spend."""
    fact = _dated(_wh(spark, source_dir, as_of, warehouse).fact_sales).filter(F.col("customer_key").isNotNull())
    years = fact.groupBy("customer_key", F.year("order_date").alias("order_year")).agg(_sum_long("sales_amount").alias("sales"))
    # One row per customer, with as many entries as it has years of orders.
    customers = years.groupBy("customer_key").agg(F.min("order_year").alias("cohort_year"), F.collect_list(F.struct("order_year", "sales")).alias("years"))
    active = customers.select("cohort_year", F.explode("years").alias("y")).groupBy("cohort_year", "y.order_year").agg(F.count("*").alias("active_customers"), F.sum("y.sales").alias("total_sales"))
    first = F.when(F.col("order_year") == F.col("cohort_year"), F.col("active_customers"))
    whole = active.withColumn("cohort_customers", F.max(first).over(Window.partitionBy("cohort_year")))
    return whole.select("cohort_year", "order_year", "cohort_customers", "active_customers", (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "total_sales")


def customer_rfm_scores(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Each customer's last order, orders and sales, rated from 1 to 5 against all other customers."""
    fact = _dated(_wh(spark, source_dir, as_of, warehouse).fact_sales).filter(F.col("customer_key").isNotNull())
    totals = fact.groupBy("customer_key").agg(F.max("order_date").alias("last_order_date"), F.count_distinct("order_number").alias("total_orders"), _sum_long("sales_amount").alias("total_sales")).checkpoint()
    n = totals.count()
    out = totals
    for measure, below in (("last_order_date", "_r"), ("total_orders", "_f"), ("total_sales", "_m")):
        out = add_rows_below(out, measure, below)
    score = lambda below, name: F.expr(f"cast(1 + 5 * {below} div {max(n, 1)} as int)").alias(name)
    return out.select(*totals.columns, score("_r", "recency_score"), score("_f", "frequency_score"), score("_m", "monetary_score"))


def customer_report_distinct_orders(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """The customer report with ``total_orders`` counting orders, not their lines."""
    w = _wh(spark, source_dir, as_of, warehouse)
    return gold.report_customers(w.fact_sales, w.dim_customers, w.as_of, distinct_orders=True)


def running_total_reset_literal(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Monthly sales with a running total that restarts every month, so that it equals the month's total."""
    months = _monthly_sales(_wh(spark, source_dir, as_of, warehouse))
    return running_total(months, "order_date", "total_sales", "running_total_sales", reset=F.col("order_date"))


def product_yearly_profit(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Yearly sales, cost and gross profit per product, at the cost valid on each order date.

    Sales are summed per product and day first, so the join with the validity
    ranges meets one row per day instead of every line.
    """
    w = _wh(spark, source_dir, as_of, warehouse)
    complete = w.sales.dropna(subset=["sls_order_dt", "sls_sales", "sls_quantity"])
    days = complete.groupBy("sls_prd_key", "sls_order_dt").agg(_sum_long("sls_sales").alias("sales"), _sum_long("sls_quantity").alias("quantity"))
    versions = w.products.select(F.col("prd_key").alias("_pk"), "prd_start_dt", "prd_end_dt", "cat_id", F.col("prd_cost").cast("long").alias("cost"))
    priced = interval_lookup(days, versions, "sls_prd_key", "sls_order_dt", "_pk", "prd_start_dt", "prd_end_dt")
    years = priced.groupBy(F.col("cat_id").alias("category_id"), F.col("sls_prd_key").alias("product_number"), F.year("sls_order_dt").alias("order_year")).agg(
        F.sum("sales").alias("total_sales"), F.sum("quantity").alias("total_quantity"), F.sum(F.col("quantity") * F.col("cost")).alias("total_cost")
    )
    return years.withColumn("gross_profit", F.col("total_sales") - F.col("total_cost"))


def reconcile_sales_layers(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Lines and amounts per year in raw, silver and gold sales, and what repair and fan-out change.

    Raw and silver come from one scan, as a line's year is known only once it is
    cleansed; the fact is scanned once more.  Only yearly rows are combined.
    """
    w = _wh(spark, source_dir, as_of, warehouse)
    raw = w.raw("crm_sales_details").select("sls_order_dt", F.col("sls_sales").alias("raw"), "sls_sales", "sls_quantity", "sls_price")
    silver = repair_measures(parse_int_dates(raw, ["sls_order_dt"]), "sls_sales", "sls_quantity", "sls_price")
    none = F.lit(None).cast("long")
    names = ["silver_lines", "fact_lines", "raw_amount", "silver_amount", "fact_amount"]
    by_year = lambda df, date, *measures: df.groupBy(F.year(date).alias("order_year")).agg(*[m.alias(n) for m, n in zip(measures, names)])
    lines = by_year(silver, "sls_order_dt", F.count("*"), F.sum(none), _sum_long("raw"), _sum_long("sls_sales"), F.sum(none))
    facts = by_year(w.fact_sales, "order_date", F.sum(none), F.count("*"), F.sum(none), F.sum(none), _sum_long("sales_amount"))
    years = lines.unionByName(facts).groupBy("order_year").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
    return years.select("order_year", *names, (F.col("silver_amount") - F.col("raw_amount")).alias("repair_difference"), (F.col("fact_amount") - F.col("silver_amount")).alias("fanout_difference"))


CUBE_KEYS, CUBE_FLAGS = ["order_year", "country", "category"], ["all_years", "all_countries", "all_categories"]


def _subset(left_out: tuple[bool, ...]) -> Callable[[Column], Column]:
    """What a year, country and category become in one subset: those left out are NULL, and their flag is true."""
    def of(combination: Column) -> Column:
        values = [F.when(F.lit(not out), combination[k]).alias(k) for k, out in zip(CUBE_KEYS, left_out)]
        return F.struct(*values, *[F.lit(out).alias(f) for f, out in zip(CUBE_FLAGS, left_out)])

    return of


def sales_by_subset(w) -> DataFrame:
    """Sales, units, orders and customers for all eight subsets of order year, country and category.

    Lines are summed up by year, country and category before they are grouped
    by subset.  For distinct orders (and customers), the combinations of each
    are gathered, and orders with the same combinations are counted together;
    only these few kinds of orders are then spread over the subsets.
    """
    fact = _dated(w.fact_sales).select(F.year("order_date").alias("order_year"), "customer_key", "product_key", "order_number", "sales_amount", "quantity")
    lines = left_lookup_ids(fact, w.dim_customers.select(F.col("customer_key").alias("_ck"), "country"), "customer_key", "_ck", lookup_rows=w.dimension_rows.get("dim_customers"))
    lines = left_lookup_ids(lines, w.dim_products.select(F.col("product_key").alias("_pk"), "category"), "product_key", "_pk", lookup_rows=w.dimension_rows.get("dim_products"))
    keys, names = CUBE_KEYS, ["total_sales", "total_quantity", "total_orders", "total_customers"]
    none = F.lit(None).cast("long")
    subsets = [_subset(left_out) for left_out in product([False, True], repeat=len(keys))]

    def by_subset(df: DataFrame, found: Column, measures: dict) -> DataFrame:
        return df.select(F.explode(found).alias("s"), *[measures.get(n, none).alias(n) for n in names]).select("s.*", *names)

    def members(member: str, name: str) -> DataFrame:
        held = lines.filter(F.col(member).isNotNull()).select(member, *keys).distinct()
        kinds = held.groupBy(member).agg(F.sort_array(F.collect_list(F.struct(keys))).alias("held")).groupBy("held").agg(F.count("*").alias("n"))
        each = F.flatten(F.array(*[F.array_distinct(F.transform("held", subset)) for subset in subsets]))
        return by_subset(kinds, each, {name: F.col("n")})

    sums = lines.groupBy(keys).agg(_sum_long("sales_amount").alias("total_sales"), _sum_long("quantity").alias("total_quantity"))
    parts = by_subset(sums, F.array(*[subset(F.struct(keys)) for subset in subsets]), {n: F.col(n) for n in names[:2]})
    parts = parts.unionByName(members("order_number", "total_orders")).unionByName(members("customer_key", "total_customers"))
    totals = parts.groupBy(*keys, *CUBE_FLAGS).agg(*[F.sum(n).alias(n) for n in names])
    return totals.fillna(0, names[2:])


def sales_cube(spark, source_dir, as_of=None, *, warehouse=None, root=None) -> DataFrame:
    """Writes the totals of all subsets of year, country and category as a gold table, for dashboards."""
    return loads.publish_gold_extra(spark, source_dir, root, "sales_cube", sales_by_subset(_wh(spark, source_dir, as_of, warehouse)))


def forecast_product_demand(spark, source_dir, as_of=None, *, start: dt.date | str = dt.date(2024, 7, 1), warehouse=None) -> DataFrame:
    """Monthly units per product for the year from ``start``: sold, sold a year before, and forecast.

    The forecast is the product's monthly mean over the two years before
    ``start``, times the growth of all sales from the first of these years to
    their mean, times the weight that the calendar month has had in all
    sales.  Nothing ordered from ``start`` on enters it.
    """
    start = dt.date.fromisoformat(start) if isinstance(start, str) else start
    ago = lambda years: F.add_months(F.lit(start), -12 * years)
    sales = _wh(spark, source_dir, as_of, warehouse).sales.filter(F.col("sls_order_dt").isNotNull())
    months = sales.groupBy(F.col("sls_prd_key").alias("product_number"), F.trunc("sls_order_dt", "month").alias("month")).agg(F.coalesce(_sum_long("sls_quantity"), F.lit(0)).alias("units")).checkpoint()
    known = months.filter(F.col("month") < F.lit(start))

    # One row with the growth, and one per calendar month.
    total = lambda first, end: F.coalesce(F.sum(F.when((F.col("month") >= first) & (F.col("month") < end), F.col("units"))), F.lit(0))
    last, both = known.agg(total(ago(1), F.lit(start)), total(ago(2), F.lit(start))).first()
    growth = 2 * last / both if both > 0 else 1.0
    season = dict(map(tuple, known.filter(F.col("month") >= ago(SEASON_YEARS)).groupBy(F.month("month")).agg(F.sum("units")).collect()))
    mean = sum(season.values()) / 12
    weight = F.create_map(*[F.lit(x) for m in range(1, 13) for x in (m, season.get(m, 0) / mean if mean > 0 else 1.0)])

    at = lambda shift: F.add_months(F.lit(start), shift)
    level = F.greatest(F.coalesce(F.sum(F.when(F.col("month") >= ago(2), F.col("units"))), F.lit(0)) / 24.0, F.lit(0.0))
    products = known.groupBy("product_number").agg(level.alias("level"))
    grid = products.select("product_number", "level", F.explode(F.array(*[at(i) for i in range(FORECAST_MONTHS)])).alias("order_month"))
    # Months of both years meet the grid in one aggregate, each under the month it is shown in.
    shown = months.filter((F.col("month") >= ago(1)) & (F.col("month") < at(FORECAST_MONTHS)))
    before = F.col("month") < F.lit(start)
    sold = shown.select("product_number", F.when(before, F.add_months("month", 12)).otherwise(F.col("month")).alias("order_month"), F.when(~before, F.col("units")).alias("actual"), F.when(before, F.col("units")).alias("last_year"))
    none = F.lit(None)
    rows = grid.select("product_number", "order_month", none.cast("long").alias("actual"), none.cast("long").alias("last_year"), "level").unionByName(sold.withColumn("level", none.cast("double")))
    out = rows.groupBy("product_number", "order_month").agg(F.sum("actual").alias("actual"), F.sum("last_year").alias("last_year"), F.max("level").alias("level")).filter("level is not null")
    return out.select("product_number", "order_month", F.coalesce("actual", F.lit(0)).alias("actual_quantity"), F.coalesce("last_year", F.lit(0)).alias("last_year_quantity"), (F.col("level") * growth * F.element_at(weight, F.month("order_month"))).alias("forecast_quantity"))
