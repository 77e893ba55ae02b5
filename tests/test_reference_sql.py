"""Every query that has reference SQL returns the same bag of rows as DuckDB."""

import datetime as dt
import decimal

import duckdb
import pytest

from starloom.plans import analytics, checks, deliveries, incremental, insights, loads
from starloom.plans.reference_sql import reference_sql
from starloom.sources.schemas import TABLE_NAMES
from starloom.streaming import sales_stream

PUBLISHED = {
    "dim_customers": loads.publish_dim_customers,
    "dim_products": loads.publish_dim_products,
    "fact_sales": loads.publish_fact_sales,
    "report_customers": loads.publish_report_customers,
    "report_products": loads.publish_report_products,
}
ON_ODD_ROWS = ["dim_customers", "dim_products", "fact_sales", "report_customers", "report_products",
               "customer_record_history", "run_silver_checks", "run_gold_checks", "missing_references",
               "category_share_of_sales", "product_yearly_performance", "check_whitespace", "value_domains",
               "orphan_sales_by_reason", "products_bought_together", "customer_cohort_retention", "customer_rfm_scores",
               "customer_report_distinct_orders", "product_yearly_profit", "reconcile_sales_layers", "sales_cube",
               "quarantine_sales_lines", "stream_sales_to_fact"]


# Listings whose row order is part of the result.
ORDERED = {
    "customers_by_country", "customers_by_gender", "products_by_category", "avg_cost_by_category",
    "revenue_by_category", "revenue_by_customer", "items_by_country", "top_products_by_revenue",
    "bottom_products_by_revenue", "ranked_top_products", "category_hierarchy", "sales_by_month_label",
    "check_sales_measures",
}


def query_function(name):
    if name in PUBLISHED:
        return PUBLISHED[name]
    for module in (analytics, checks, insights, deliveries, loads, incremental, sales_stream):
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


def normalise(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def bag(rows):
    rows = [tuple(normalise(v) for v in r) for r in rows]
    return sorted(rows, key=lambda r: tuple((0, "") if v is None else (1, repr(v)) for v in r))


def duck(sf_dir, sql):
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


@pytest.fixture(scope="module")
def warehouse_dir(spark, tmp_path_factory):
    spark.conf.set("spark.starloom.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
    yield
    spark.conf.unset("spark.starloom.warehouse.dir")


def check(spark, sf_dir, name):
    fn = query_function(name)
    assert fn is not None, name
    df = fn(spark, sf_dir)
    cols, rows = duck(sf_dir, reference_sql()[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = df.collect()
    assert bag(got) == bag(rows)
    if name in ORDERED:
        assert [tuple(normalise(v) for v in r) for r in got] == [tuple(normalise(v) for v in r) for r in rows]


@pytest.mark.parametrize("name", sorted(n for n in reference_sql() if n != "read_source_csv"))
def test_matches_reference_sql(spark, data_dir, warehouse_dir, name):
    check(spark, f"{data_dir}/sf0.001", name)


@pytest.mark.parametrize("name", ON_ODD_ROWS)
def test_matches_reference_sql_on_odd_rows(spark, data_dir, warehouse_dir, name):
    check(spark, f"{data_dir}/odd", name)


@pytest.mark.parametrize("name", ["fact_sales", "sales_with_valid_product_version", "orphan_facts", "orphan_sales_by_reason",
                                  "report_products"])
def test_matches_reference_sql_on_the_salted_shuffle_path(spark, data_dir, warehouse_dir, name):
    spark.conf.set("spark.starloom.broadcastRows", "0")
    try:
        check(spark, f"{data_dir}/odd", name)
    finally:
        spark.conf.unset("spark.starloom.broadcastRows")
