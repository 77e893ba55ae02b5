"""Named analytics over the star schema.

Every function takes ``(spark, source_dir)`` plus an optional ``as_of`` and
an optional prepared ``warehouse``; all of them aggregate the fact on its
surrogate keys first and attach dimension attributes afterwards, so the large
shuffles carry narrow rows and the NULL-key group shrinks on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.expr import decode, int_mean, month_gap, parse_iso_date, standardize
from starloom.operators import explore, trends
from starloom.operators.cleanse import prefer_source, preview_changes, repair_measures
from starloom.operators.dedupe import dedupe_latest
from starloom.operators.joins import interval_lookup, left_lookup
from starloom.operators.quality import bad_measures, repeated_rows, source_conflicts, text_length
from starloom.operators.quality import profile_columns as profile
from starloom.operators.segments import band, band_counts, spending_segment
from starloom.plans import rules
from starloom.plans.silver import customer_survivor_order
from starloom.plans.warehouse import SalesWarehouse
from starloom.sources.schemas import TABLE_NAMES, TEXT_LIMIT


def _wh(spark: SparkSession, source_dir: str, as_of, warehouse: SalesWarehouse | None) -> SalesWarehouse:
    return warehouse or SalesWarehouse(spark, source_dir, as_of)


def _dated(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("order_date").isNotNull())


def _sum_long(c: str) -> Column:
    return F.sum(F.col(c).cast("long"))


def by_product_attribute(fact: DataFrame, products: DataFrame, attrs: list[str], keys: list[Column], measure: str) -> DataFrame:
    """Sum ``measure`` per product key (and ``keys``), then attach product attributes."""
    per_key = fact.groupBy("product_key", *keys).agg(_sum_long(measure).alias("_m"))
    return per_key.join(products.select("product_key", *attrs), "product_key", "left")


def by_customer_attribute(fact: DataFrame, customers: DataFrame, attrs: list[str], keys: list[Column], measures: dict[str, str]) -> DataFrame:
    """Sum measures per customer key (and ``keys``), then attach customer attributes."""
    per_key = fact.groupBy("customer_key", *keys).agg(*[_sum_long(src).alias(out) for out, src in measures.items()])
    return per_key.join(customers.select("customer_key", *attrs), "customer_key", "left")


# ---- exploration -----------------------------------------------------------

def profile_columns(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Type, position, NULLs, distinct values and range of every raw column."""

    w = _wh(spark, source_dir, as_of, warehouse)
    parts = [profile(w.raw(t), t) for t in TABLE_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_countries(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Distinct countries of the customer dimension (NULL is one value)."""
    return explore.distinct_values(_wh(spark, source_dir, as_of, warehouse).dim_customers, ["country"])


def category_hierarchy(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Distinct category, subcategory and product name, sorted NULL first."""
    return explore.hierarchy(_wh(spark, source_dir, as_of, warehouse).dim_products, ["category", "subcategory", "product_name"])


def order_date_range(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """First and last order date and the calendar years between them."""
    fact = _wh(spark, source_dir, as_of, warehouse).fact_sales
    return explore.date_range(fact, "order_date", "first_order_date", "last_order_date", "order_range_years")


def customer_age_extremes(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Oldest and youngest customer birthdates with their ages in calendar years."""
    w = _wh(spark, source_dir, as_of, warehouse)
    return explore.age_extremes(w.dim_customers, "birthdate", w.as_of)


def kpi_summary(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Six headline measures as (measure_name, measure_value) rows; one scan per table."""
    w = _wh(spark, source_dir, as_of, warehouse)
    fact_row = w.fact_sales.agg(
        _sum_long("sales_amount").alias("sales"),
        _sum_long("quantity").alias("quantity"),
        int_mean("price").alias("price"),
        F.count_distinct("order_number").alias("orders"),
    )
    fact_rows = explore.measures_to_rows(
        fact_row,
        {"sales": "Total Sales", "quantity": "Total Quantity", "price": "Average Price", "orders": "Total No. of Orders"},
    )
    products = explore.measures_to_rows(
        w.dim_products.agg(F.count("product_name").alias("products")), {"products": "Total No. of Products"}
    )
    customers = explore.measures_to_rows(
        w.dim_customers.agg(F.count("customer_key").alias("customers")), {"customers": "Total No. of Customers"}
    )
    return fact_rows.unionByName(products).unionByName(customers)


def customers_by_country(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Customers per country, largest first."""
    dim = _wh(spark, source_dir, as_of, warehouse).dim_customers
    return explore.magnitude(dim, ["country"], F.count("customer_key"), "total_customers")


def customers_by_gender(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Customers per gender, largest first."""
    dim = _wh(spark, source_dir, as_of, warehouse).dim_customers
    return explore.magnitude(dim, ["gender"], F.count("customer_key"), "total_customers")


def products_by_category(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Distinct product names per category, largest first."""
    dim = _wh(spark, source_dir, as_of, warehouse).dim_products
    return explore.magnitude(dim, ["category"], F.count_distinct("product_name"), "total_products")


def avg_cost_by_category(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Average product cost per category, truncated to whole units, largest first."""
    dim = _wh(spark, source_dir, as_of, warehouse).dim_products
    return explore.magnitude(dim, ["category"], int_mean("cost"), "avg_cost")


def revenue_by_category(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Total revenue per product category (no product or category: one NULL group)."""
    w = _wh(spark, source_dir, as_of, warehouse)
    per = by_product_attribute(w.fact_sales, w.dim_products, ["category"], [], "sales_amount")
    return explore.magnitude(per, ["category"], F.sum("_m"), "total_revenue")


def revenue_by_customer(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Total revenue per customer with names, largest first."""
    w = _wh(spark, source_dir, as_of, warehouse)
    per = by_customer_attribute(w.fact_sales, w.dim_customers, ["first_name", "last_name"], [], {"_m": "sales_amount"})
    return explore.magnitude(per, ["customer_key", "first_name", "last_name"], F.sum("_m"), "total_revenue")


def items_by_country(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Units sold per customer country, largest first."""
    w = _wh(spark, source_dir, as_of, warehouse)
    per = by_customer_attribute(w.fact_sales, w.dim_customers, ["country"], [], {"_m": "quantity"})
    return explore.magnitude(per, ["country"], F.sum("_m"), "total_sold_items")


def _revenue_by_product_name(w: SalesWarehouse) -> DataFrame:
    return by_product_attribute(w.fact_sales, w.dim_products, ["product_name"], [], "sales_amount")


def top_products_by_revenue(spark, source_dir, as_of=None, *, warehouse=None, n: int = 5) -> DataFrame:
    """The product names with the highest revenue (a top-k report)."""
    per = _revenue_by_product_name(_wh(spark, source_dir, as_of, warehouse))
    return explore.top_n(per, "product_name", F.sum("_m"), "total_revenue", n)


def bottom_products_by_revenue(spark, source_dir, as_of=None, *, warehouse=None, n: int = 5) -> DataFrame:
    """The sold product names with the lowest revenue (a bottom-k report)."""
    per = _revenue_by_product_name(_wh(spark, source_dir, as_of, warehouse))
    return explore.top_n(per, "product_name", F.sum("_m"), "total_revenue", n, bottom=True)


def ranked_top_products(spark, source_dir, as_of=None, *, warehouse=None, n: int = 5) -> DataFrame:
    """The best product names by revenue with a 1..n rank."""
    per = _revenue_by_product_name(_wh(spark, source_dir, as_of, warehouse))
    return explore.rank_top_n(per, "product_name", F.sum("_m"), "total_revenue", "rank_products", n)


def ordering_customers(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Distinct customers with at least one order."""
    fact = _wh(spark, source_dir, as_of, warehouse).fact_sales
    return fact.agg(F.count_distinct("customer_key").cast("long").alias("total_customers"))


# ---- change over time ----------------------------------------------------------

def _three(w: SalesWarehouse, grain: str) -> DataFrame:
    return trends.trend(w.fact_sales, "order_date", grain, trends.sales_measures())


def sales_by_day(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Sales per order day."""
    fact = _wh(spark, source_dir, as_of, warehouse).fact_sales
    return trends.trend(fact, "order_date", "day", [_sum_long("sales_amount").alias("total_sales")])


def sales_by_year(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Sales, distinct customers and units per order year."""
    return _three(_wh(spark, source_dir, as_of, warehouse), "year")


def seasonality_by_month(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Sales, distinct customers and units per month of the year, years pooled."""
    return _three(_wh(spark, source_dir, as_of, warehouse), "month_of_year")


def sales_by_year_month(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Sales, distinct customers and units per year and month number."""
    return _three(_wh(spark, source_dir, as_of, warehouse), "year_month")


def sales_by_month(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Sales, distinct customers and units per month, keyed by its first day."""
    return _three(_wh(spark, source_dir, as_of, warehouse), "month")


def sales_by_month_label(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Sales, distinct customers and units per 'yyyy-Mon' label, in label order."""
    return _three(_wh(spark, source_dir, as_of, warehouse), "month_label").orderBy("order_date")


def new_customers_by_year(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Customers by the year their record was created (NULL date: one group)."""
    dim = _wh(spark, source_dir, as_of, warehouse).dim_customers
    return trends.new_entities(dim, "customer_key", "create_date", "create_year", "total_customer")


def _monthly_sales(w: SalesWarehouse) -> DataFrame:
    return trends.trend(w.fact_sales, "order_date", "month_start", [_sum_long("sales_amount").alias("total_sales")])


def running_total_monthly(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Monthly sales with the cumulative total over all months so far."""
    months = _monthly_sales(_wh(spark, source_dir, as_of, warehouse))
    return trends.running_total(months, "order_date", "total_sales", "running_total_sales")


def running_total_yearly_reset(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Monthly sales with a cumulative total restarting each calendar year."""
    months = _monthly_sales(_wh(spark, source_dir, as_of, warehouse))
    return trends.running_total(months, "order_date", "total_sales", "running_total_sales", reset=F.year("order_date"))


def running_total_by_category(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Monthly sales per category with a cumulative total per category."""
    w = _wh(spark, source_dir, as_of, warehouse)
    per = by_product_attribute(_dated(w.fact_sales), w.dim_products, ["category"],
                               [F.trunc("order_date", "month").alias("order_month")], "sales_amount")
    months = per.groupBy("category", "order_month").agg(F.sum("_m").alias("total_sales"))
    return trends.running_total(months, "order_month", "total_sales", "running_total_sales", by=["category"])


def running_average_price(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Yearly sales with the cumulative total and cumulative mean of yearly average prices."""
    fact = _wh(spark, source_dir, as_of, warehouse).fact_sales
    years = trends.trend(
        fact, "order_date", "year_start",
        [_sum_long("sales_amount").alias("total_sales"), int_mean("price").alias("avg_price")],
    )
    out = trends.running_total(years, "order_date", "total_sales", "running_total_sales")
    out = trends.running_mean(out, "order_date", "avg_price", "moving_average_price")
    return out.select("order_date", "total_sales", "running_total_sales", "moving_average_price")


def product_yearly_performance(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Each product name's yearly sales against its own mean year and its previous year."""
    w = _wh(spark, source_dir, as_of, warehouse)
    per = by_product_attribute(_dated(w.fact_sales), w.dim_products, ["product_name"],
                               [F.year("order_date").alias("order_year")], "sales_amount")
    years = per.groupBy("order_year", "product_name").agg(F.sum("_m").alias("current_sales"))
    out = trends.compare_to_average(years, "product_name", "current_sales")
    out = trends.period_over_period(out, ["product_name"], "order_year", "current_sales", "py")
    return out.select("order_year", "product_name", "current_sales", "avg_sales", "diff_avg", "avg_change",
                      "py_sales", "diff_py", "py_change")


def product_month_over_month(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Each product name's monthly sales against its previous month with sales."""
    w = _wh(spark, source_dir, as_of, warehouse)
    per = by_product_attribute(_dated(w.fact_sales), w.dim_products, ["product_name"],
                               [F.trunc("order_date", "month").alias("order_month")], "sales_amount")
    months = per.groupBy("order_month", "product_name").agg(F.sum("_m").alias("current_sales"))
    out = trends.period_over_period(months, ["product_name"], "order_month", "current_sales", "pm")
    return out.select("order_month", "product_name", "current_sales", "pm_sales", "diff_pm", "pm_change")


def sales_month_over_month(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """All sales per calendar month against the previous month with sales."""
    months = _monthly_sales(_wh(spark, source_dir, as_of, warehouse)).withColumnRenamed("order_date", "order_month")
    months = months.withColumnRenamed("total_sales", "current_sales")
    out = trends.period_over_period(months, [], "order_month", "current_sales", "pm")
    return out.select("order_month", "current_sales", "pm_sales", "diff_pm", "pm_change")


def category_year_over_year(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Each category's yearly sales against its previous year with sales."""
    w = _wh(spark, source_dir, as_of, warehouse)
    per = by_product_attribute(_dated(w.fact_sales), w.dim_products, ["category"],
                               [F.year("order_date").alias("order_year")], "sales_amount")
    years = per.groupBy("category", "order_year").agg(F.sum("_m").alias("current_sales"))
    out = trends.period_over_period(years, ["category"], "order_year", "current_sales", "py")
    return out.select("category", "order_year", "current_sales", "py_sales", "diff_py", "py_change")


def category_share_of_sales(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Each category's sales, the overall sales and its percentage share."""
    w = _wh(spark, source_dir, as_of, warehouse)
    per = by_product_attribute(w.fact_sales, w.dim_products, ["category"], [], "sales_amount")
    groups = per.groupBy("category").agg(F.sum("_m").alias("total_sales"))
    return trends.part_to_whole(groups, "total_sales")


def country_yearly_sales(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Sales, distinct customers and units per customer country and order year."""
    w = _wh(spark, source_dir, as_of, warehouse)
    per = by_customer_attribute(_dated(w.fact_sales), w.dim_customers, ["country"],
                                [F.year("order_date").alias("order_year")],
                                {"_s": "sales_amount", "_q": "quantity"})
    return per.groupBy("country", "order_year").agg(
        F.sum("_s").alias("total_sales"),
        F.count("customer_key").alias("total_customers"),
        F.sum("_q").alias("total_quantity"),
    )


def approx_distinct_customers_by_month(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog++, 1% standard error)."""
    fact = _dated(_wh(spark, source_dir, as_of, warehouse).fact_sales)
    return trends.approx_distinct_by(fact, [F.trunc("order_date", "month").alias("order_month")], "customer_key", "est_customers")


def approx_sales_quantiles_by_year(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Estimated median, 90th and 99th percentile of line amounts per year."""
    fact = _dated(_wh(spark, source_dir, as_of, warehouse).fact_sales)
    out = trends.approx_quantiles_by(fact, [F.year("order_date").alias("order_year")], "sales_amount",
                                     [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return out.select("order_year", *[F.col(c).cast("int").alias(c) for c in ["p50", "p90", "p99"]])


# ---- segmentation -------------------------------------------------------------------

def customer_segments(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Customers per spending segment over all sales (no date filter)."""
    w = _wh(spark, source_dir, as_of, warehouse)
    per = w.fact_sales.groupBy("customer_key").agg(
        _sum_long("sales_amount").alias("sales"),
        month_gap(F.min("order_date"), F.max("order_date")).alias("lifespan"),
    )
    seg = spending_segment(F.col("lifespan"), F.col("sales"), rules.SEGMENT_MIN_MONTHS, rules.SEGMENT_SPEND)
    return per.groupBy(seg.alias("customer_segment")).agg(F.count("customer_key").alias("total_customers"))


def product_cost_bands(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Products per cost band."""
    dim = _wh(spark, source_dir, as_of, warehouse).dim_products
    label = band("cost", rules.COST_BANDS, rules.COST_BAND_DEFAULT)
    return band_counts(dim, label, "cost_range", None, "total_product_count")


def customers_by_age_group(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Reported customers and their sales per age group and segment."""
    rep = _wh(spark, source_dir, as_of, warehouse).report_customers
    return rep.groupBy("age_group", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_sales").alias("total_sales")
    )


def segment_revenue_by_country(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Revenue, customers and units per customer segment and country."""
    w = _wh(spark, source_dir, as_of, warehouse)
    rep = w.report_customers.filter(F.col("customer_key").isNotNull())
    joined = rep.join(w.dim_customers.select("customer_key", "country"), "customer_key", "left")
    return joined.groupBy("customer_segment", "country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_sales").alias("total_sales"),
        F.sum("total_quantity_purchased").alias("total_quantity"),
    )


# ---- joins over silver ---------------------------------------------------------------

def sales_with_valid_product_version(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Each silver sales line with the product version valid on its order date."""
    w = _wh(spark, source_dir, as_of, warehouse)
    versions = w.products.select(
        F.col("prd_key").alias("_pk"), "prd_start_dt", "prd_end_dt", "prd_id", "cat_id", F.col("prd_cost").alias("version_cost")
    )
    sales = w.sales.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales")
    joined = interval_lookup(sales, versions, "sls_prd_key", "sls_order_dt", "_pk", "prd_start_dt", "prd_end_dt")
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"),
        "prd_id",
        "cat_id",
        "version_cost",
    )


def gender_source_conflicts(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Each distinct CRM and ERP gender pair with the merged value and its rows."""
    w = _wh(spark, source_dir, as_of, warehouse)
    demo = w.demographics.select(F.col("cid").alias("_cid"), F.col("gen").alias("erp_gender"))
    joined = left_lookup(w.customers.select("cst_key", F.col("cst_gndr").alias("crm_gender")), demo, "cst_key", "_cid")
    return source_conflicts(joined, "crm_gender", "erp_gender").select(
        "crm_gender", "erp_gender", prefer_source("crm_gender", "erp_gender", rules.UNKNOWN).alias("gender"), "rows"
    )


def customer_record_history(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Per customer id with several raw records: record counts, date span and the kept last name.

    Copies are counted first, so a record repeated many times is reduced on the
    map side; the survivor is the one the silver load keeps.
    """
    w = _wh(spark, source_dir, as_of, warehouse)
    raw = w.raw("crm_cust_info").filter(F.col("cst_id").isNotNull())
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    dated = distinct.withColumn("_date", parse_iso_date("cst_create_date"))
    stats = dated.groupBy("cst_id").agg(
        F.sum("_copies").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.min("_date").alias("first_create_date"),
        F.max("_date").alias("last_create_date"),
    ).filter(F.col("records") > 1)
    order = [F.col("_date").desc_nulls_last()] + customer_survivor_order()[1:]
    kept = dedupe_latest(dated, ["cst_id"], order).select("cst_id", F.trim("cst_lastname").alias("kept_lastname"))
    return stats.join(kept, "cst_id", "left").select(
        "cst_id", F.col("records").cast("long"), F.col("distinct_records").cast("long"),
        "first_create_date", "last_create_date", "kept_lastname",
    )


def duplicate_sales_lines(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Raw sales lines delivered more than once, with their number of copies."""
    raw = _wh(spark, source_dir, as_of, warehouse).raw("crm_sales_details")
    return repeated_rows(raw)


def preview_cleansing_changes(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Each distinct raw code beside the value the cleansing rules give it."""
    w = _wh(spark, source_dir, as_of, warehouse)
    cust = w.raw("crm_cust_info")
    parts = [
        preview_changes(cust, "cst_marital_status", lambda c: decode(c, rules.MARITAL_STATUS_CODES, rules.UNKNOWN),
                        "crm_cust_info.cst_marital_status"),
        preview_changes(cust, "cst_gndr", lambda c: decode(c, rules.CRM_GENDER_CODES, rules.UNKNOWN), "crm_cust_info.cst_gndr"),
        preview_changes(w.raw("crm_prd_info"), "prd_line", lambda c: decode(c, rules.PRODUCT_LINE_CODES, rules.UNKNOWN),
                        "crm_prd_info.prd_line"),
        preview_changes(w.raw("erp_cust_az12"), "gen", lambda c: decode(c, rules.ERP_GENDER_CODES, rules.UNKNOWN),
                        "erp_cust_az12.gen"),
        preview_changes(w.raw("erp_loc_a101"), "cntry", lambda c: standardize(c, rules.COUNTRY_ALIASES, rules.UNKNOWN),
                        "erp_loc_a101.cntry"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def measure_repair_audit(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Lines breaking the amount rule before and after the silver repair (one scan)."""
    raw = _wh(spark, source_dir, as_of, warehouse).raw("crm_sales_details")
    m = raw.select("sls_sales", "sls_quantity", "sls_price")
    fixed = repair_measures(m.select("*", F.col("sls_sales").alias("_a"), F.col("sls_quantity").alias("_q"),
                                     F.col("sls_price").alias("_p")), "sls_sales", "sls_quantity", "sls_price")
    return fixed.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(bad_measures(F.col("_a"), F.col("_q"), F.col("_p"))).alias("failing_before"),
        F.count_if(bad_measures(F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price"))).alias("failing_after"),
    )


def text_length_violations(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Per raw text column: values over the declared 50-character limit and the longest length."""
    w = _wh(spark, source_dir, as_of, warehouse)
    parts = [text_length(w.raw(t), t, TEXT_LIMIT) for t in TABLE_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
