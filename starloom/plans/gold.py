"""Gold layer: the star schema (two dimensions, one fact) and the two reports.

Dimensions get dense surrogate keys (see ``operators.keys``) and are
checkpointed, so the fact and the reports read one fixed numbering.  Lookups of
the fact go through ``left_lookup``: broadcast when the key map is provably
small, a salted shuffle otherwise; customer ids are packed before that.  Reports aggregate the fact by key first and
attach dimension attributes afterwards, so wide columns never cross a shuffle
and the NULL-key group is reduced on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.expr import concat_nullsafe, int_div, month_gap, year_gap
from starloom.operators.cleanse import current_rows, prefer_source, rename_columns
from starloom.operators.joins import enrich, left_lookup, left_lookup_ids
from starloom.operators.keys import keyed_with_count
from starloom.operators.segments import band, band_from_top, spending_segment
from starloom.plans import rules


def customer_enrichment(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers left-joined to ERP demographics and locations on the
    exact customer number; k and m matches give max(k,1)*max(m,1) rows."""
    demo = demographics.select(F.col("cid").alias("_demo_cid"), F.col("bdate"), F.col("gen").alias("_erp_gen"))
    loc = locations.select(F.col("cid").alias("_loc_cid"), F.col("cntry"))
    return enrich(customers, [(demo, "cst_key", "_demo_cid"), (loc, "cst_key", "_loc_cid")])


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension with a dense key in order of id, birthdate, country, gender."""
    return customer_dimension(customers, demographics, locations)[0]


def customer_dimension(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> tuple[DataFrame, int]:
    """The customer dimension and its row count."""
    joined = customer_enrichment(customers, demographics, locations)
    rows = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source("cst_gndr", "_erp_gen", rules.UNKNOWN).alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )
    order = [
        F.col(c).asc_nulls_first()
        for c in ["customer_id", "birthdate", "country", "gender", "customer_number",
                  "first_name", "last_name", "marital_status", "create_date"]
    ]
    return keyed_with_count(rows, "customer_key", order)


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension over current versions, keyed in order of start date and number."""
    return product_dimension(products, categories)[0]


def product_dimension(products: DataFrame, categories: DataFrame) -> tuple[DataFrame, int]:
    """The product dimension and its row count."""
    current = current_rows(products, "prd_end_dt")
    cats = categories.select(
        F.col("id").alias("_cat_id"), F.col("cat"), F.col("subcat"), F.col("maintenance")
    )
    joined = enrich(current, [(cats, "cat_id", "_cat_id")])
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    order = [
        F.col(c).asc_nulls_first()
        for c in ["start_date", "product_number", "product_id", "category", "subcategory", "maintenance",
                  "product_name", "category_id", "cost", "product_line"]
    ]
    return keyed_with_count(rows, "product_key", order)


def fact_sales(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    product_rows: int | None = None,
    customer_rows: int | None = None,
) -> DataFrame:
    """Every sales line with the surrogate keys of its current product and its customer.

    The dimension row counts, when known, decide between broadcasting a key
    map and a salted shuffle without another pass over the dimension."""
    prod = products.select(F.col("product_number").alias("_pn"), F.col("product_key"))
    cust = customers.select(F.col("customer_id").alias("_cid"), F.col("customer_key"))
    f = left_lookup(sales, prod, "sls_prd_key", "_pn", lookup_rows=product_rows)
    f = left_lookup_ids(f, cust, "sls_cust_id", "_cid", serial="customer_key", lookup_rows=customer_rows)
    return rename_columns(f, {
        "sls_ord_num": "order_number",
        "product_key": "product_key",
        "customer_key": "customer_key",
        "sls_order_dt": "order_date",
        "sls_ship_dt": "shipping_date",
        "sls_due_dt": "due_date",
        "sls_sales": "sales_amount",
        "sls_quantity": "quantity",
        "sls_price": "price",
    })


def add_distinct_count(totals: DataFrame, lines: DataFrame, key: str, member: str, name: str) -> DataFrame:
    """Adds how many different non-NULL values of ``member`` the lines of each ``key`` hold; a NULL key is one of its own.

    Only the two columns are grouped, so no task holds the sums once per member."""
    pairs = lines.filter(F.col(member).isNotNull()).select(F.col(key).alias("_key"), member).distinct()
    counts = pairs.groupBy("_key").agg(F.count(F.lit(1)).alias("_members"))
    joined = totals.join(counts, totals[key].eqNullSafe(counts["_key"]), "left")
    return joined.withColumn(name, F.coalesce("_members", F.lit(0))).drop("_key", "_members")


def customer_totals(fact: DataFrame, dated_only: bool = True) -> DataFrame:
    """Per customer key (NULL one group): lines, sales, units, products, first and last order."""
    f = fact.filter(F.col("order_date").isNotNull()) if dated_only else fact
    totals = f.groupBy("customer_key").agg(
        F.count("order_number").alias("total_orders"),
        F.sum(F.col("sales_amount").cast("long")).alias("total_sales"),
        F.sum(F.col("quantity").cast("long")).alias("total_quantity_purchased"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return add_distinct_count(totals, f, "customer_key", "product_key", "total_products")


def report_customers(fact: DataFrame, customers: DataFrame, as_of: dt.date, distinct_orders: bool = False) -> DataFrame:
    """One row per customer with dated sales: age band, segment, totals, recency,
    lifespan and averages.  ``total_orders`` counts lines unless ``distinct_orders``."""
    totals = customer_totals(fact)
    if distinct_orders:
        totals = add_distinct_count(totals, fact.filter(F.col("order_date").isNotNull()), "customer_key", "order_number", "total_orders")
    attrs = customers.select("customer_key", "customer_number", "first_name", "last_name", "birthdate")
    joined = totals.join(attrs, "customer_key", "left")
    age = year_gap(F.col("birthdate"), F.lit(as_of))
    lifespan = month_gap("first_order_date", "last_order_date")
    sales = F.col("total_sales")
    return joined.select(
        F.col("customer_key"),
        F.col("customer_number"),
        concat_nullsafe("first_name", F.lit(" "), "last_name").alias("customer_name"),
        age.alias("customer_age"),
        band(age, rules.AGE_BANDS, rules.AGE_BAND_DEFAULT).alias("age_group"),
        spending_segment(lifespan, sales, rules.SEGMENT_MIN_MONTHS, rules.SEGMENT_SPEND).alias("customer_segment"),
        F.col("total_orders").cast("long").alias("total_orders"),
        sales.alias("total_sales"),
        F.col("total_quantity_purchased"),
        F.col("total_products").cast("long").alias("total_products"),
        F.col("last_order_date"),
        month_gap(F.col("last_order_date"), F.lit(as_of)).alias("recency"),
        lifespan.alias("customer_lifespan"),
        F.when(sales == 0, F.lit(0).cast("long")).otherwise(int_div(sales, "total_orders")).alias("average_order_value"),
        F.when(lifespan == 0, F.lit(0).cast("long")).otherwise(int_div(sales, lifespan)).alias("avg_monthly_spend"),
    )


def report_products(fact: DataFrame, products: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per product with dated sales: revenue segment, totals, price,
    lifespan, recency and averages."""
    f = fact.filter(F.col("order_date").isNotNull())
    usable = F.col("quantity").isNotNull() & (F.col("quantity") != 0) & F.col("sales_amount").isNotNull()
    unit = F.when(usable, F.col("sales_amount").cast("decimal(20,0)") / F.col("quantity").cast("decimal(10,0)"))
    totals = f.groupBy("product_key").agg(
        F.sum(F.col("sales_amount").cast("long")).alias("_sales"),
        F.sum(F.col("quantity").cast("long")).alias("total_quantity_sold"),
        F.avg(unit).alias("_unit_price"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("last_order_date"),
    )
    totals = add_distinct_count(totals, f, "product_key", "order_number", "_orders")
    totals = add_distinct_count(totals, f, "product_key", "customer_key", "total_customers")
    attrs = products.select("product_key", "product_name", "category", "subcategory", "cost")
    joined = totals.join(attrs, "product_key", "left")
    lifespan = month_gap("_first", "last_order_date")
    sales = F.col("_sales")
    return joined.select(
        F.col("product_key"),
        F.col("product_name"),
        F.col("category"),
        F.col("subcategory"),
        F.col("cost"),
        F.col("last_order_date"),
        band_from_top(sales, rules.PRODUCT_SEGMENTS, rules.PRODUCT_SEGMENT_DEFAULT).alias("product_segments"),
        F.col("total_quantity_sold"),
        F.col("total_customers").cast("long").alias("total_customers"),
        F.round(F.round(F.col("_unit_price"), 9), 1).cast("double").alias("average_selling_price"),
        lifespan.alias("customer_lifespan_with_website"),
        month_gap(F.col("last_order_date"), F.lit(as_of)).alias("recency"),
        F.when(F.col("_orders") == 0, F.lit(0).cast("long")).otherwise(int_div(sales, "_orders")).alias("average_order_revenue"),
        F.when(lifespan == 0, F.lit(0).cast("long")).otherwise(int_div(sales, lifespan)).alias("average_monthly_revenue"),
    )
