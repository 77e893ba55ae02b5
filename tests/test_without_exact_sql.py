"""Queries whose output has no exact statement: approximations are held to
their error bounds, stamped tables are compared without the stamp."""

import duckdb
import pytest
from pyspark.sql import functions as F

from starloom.plans import analytics, incremental, loads
from starloom.plans.reference_sql import WAREHOUSE_CTES
from starloom.plans.warehouse import SalesWarehouse
from starloom.sources.schemas import TABLE_NAMES
from starloom.streaming import sales_stream

from tests.test_reference_sql import bag

AS_OF = "2025-01-01"
SILVER_CTE = {
    "crm_cust_info": "s_cust", "crm_prd_info": "s_prd", "crm_sales_details": "s_sales",
    "erp_cust_az12": "s_demo", "erp_loc_a101": "s_loc", "erp_px_cat_g1v2": "s_cat",
}
PUBLISH = {
    "crm_cust_info": loads.publish_clean_customers, "crm_prd_info": loads.publish_clean_products,
    "crm_sales_details": loads.publish_clean_sales, "erp_cust_az12": loads.publish_clean_demographics,
    "erp_loc_a101": loads.publish_clean_locations, "erp_px_cat_g1v2": loads.publish_clean_categories,
}


def duck_rows(sf_dir, sql):
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.fixture(scope="module")
def warehouse_dir(spark, tmp_path_factory):
    spark.conf.set("spark.starloom.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
    yield
    spark.conf.unset("spark.starloom.warehouse.dir")


@pytest.mark.parametrize("table", TABLE_NAMES)
def test_silver_tables_match_the_rules(spark, data_dir, warehouse_dir, table):
    sf = f"{data_dir}/odd"
    df = PUBLISH[table](spark, sf)
    assert df.columns[-1] == "dwh_create_date"
    assert df.select("dwh_create_date").distinct().count() == 1
    expected = duck_rows(sf, WAREHOUSE_CTES + f"SELECT * FROM {SILVER_CTE[table]}")
    assert bag(df.drop("dwh_create_date").collect()) == bag(expected)


@pytest.mark.parametrize("job", [sales_stream.stream_sales_to_silver, incremental.incremental_sales_load])
def test_streamed_and_batched_sales_equal_silver_sales(spark, data_dir, warehouse_dir, job):
    sf = f"{data_dir}/sf0.001"
    expected = duck_rows(sf, WAREHOUSE_CTES + "SELECT * FROM s_sales")
    for _ in range(2):
        df = job(spark, sf)
        assert bag(df.drop("dwh_create_date").collect()) == bag(expected)


def test_load_audits_count_rows(spark, data_dir, warehouse_dir):
    sf = f"{data_dir}/sf0.001"
    bronze = {r.table_name: r.rows_loaded for r in loads.load_bronze(spark, sf).collect()}
    silver = {r.table_name: r.rows_loaded for r in loads.load_silver(spark, sf, AS_OF).collect()}
    for t in TABLE_NAMES:
        assert bronze[t] == len(duck_rows(sf, f"SELECT 1 FROM {t}"))
        assert silver[t] == len(duck_rows(sf, WAREHOUSE_CTES + f"SELECT 1 FROM {SILVER_CTE[t]}"))


def test_approximate_distinct_customers(spark, data_dir):
    w = SalesWarehouse(spark, f"{data_dir}/sf0.01", AS_OF)
    est = analytics.approx_distinct_customers_by_month(spark, None, warehouse=w)
    exact = w.fact_sales.filter(F.col("order_date").isNotNull()).groupBy(
        F.trunc("order_date", "month").alias("order_month")).agg(F.count_distinct("customer_key").alias("n"))
    rows = est.join(exact, "order_month", "full").collect()
    good = [r for r in rows if r.n is not None and r.est_customers is not None
            and abs(r.est_customers - r.n) <= (1 if r.n < 20 else 0.05 * r.n)]
    assert len(good) >= 0.95 * len(rows)


def test_approximate_quantiles_are_within_rank_error(spark, data_dir):
    w = SalesWarehouse(spark, f"{data_dir}/sf0.01", AS_OF)
    q = {r.order_year: r for r in analytics.approx_sales_quantiles_by_year(spark, None, warehouse=w).collect()}
    lines = w.fact_sales.filter(F.col("order_date").isNotNull() & F.col("sales_amount").isNotNull())
    by_year = {}
    for r in lines.select(F.year("order_date").alias("y"), "sales_amount").collect():
        by_year.setdefault(r.y, []).append(r.sales_amount)
    assert set(q) == set(by_year)
    for year, values in by_year.items():
        values.sort()
        n = len(values)
        row = q[year]
        assert row.p50 <= row.p90 <= row.p99
        for p, got in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            lo = next(i for i, v in enumerate(values) if v == got) + 1
            hi = max(i for i, v in enumerate(values) if v == got) + 1
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1, (year, p, got)
