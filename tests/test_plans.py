"""The physical plans keep to built-in expressions, push work down and avoid
single-task or all-pairs steps over raw rows."""

import contextlib
import datetime as dt
import io
import re

from pyspark.sql import functions as F

from starloom.plans import analytics, gold
from starloom.plans.checks import silver_check_counts
from starloom.plans.incremental import batch_filter
from starloom.plans.silver import clean_sales
from starloom.plans.warehouse import SalesWarehouse
from starloom.sources.schemas import BRONZE_SCHEMAS, TABLE_NAMES
from starloom.sources.tables import read_extract

AS_OF = "2025-01-01"
FORBIDDEN = ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan(df, mode: str | None = None) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_gold_plans_use_built_in_expressions_only(spark, data_dir):
    w = SalesWarehouse(spark, f"{data_dir}/sf0.001", AS_OF)
    for df in [w.fact_sales, w.report_customers, w.report_products, w.dim_customers, w.dim_products]:
        text = plan(df)
        assert not [f for f in FORBIDDEN if f in text], text


def test_java_compiles_the_method_that_cleanses_lines_and_finds_their_keys(spark, tmp_path):
    line = ("SO1", "A", 65, 20240131, 20240202, 20240230, None, 2, -7)
    spark.createDataFrame([line], BRONZE_SCHEMAS["crm_sales_details"]).write.parquet(f"{tmp_path}/sales")
    products = spark.createDataFrame([("A", 1)], "product_number string, product_key bigint")
    customers = spark.createDataFrame([(64, 1), (65, 2)], "customer_id int, customer_key bigint")
    sales = clean_sales(spark.read.parquet(f"{tmp_path}/sales"), dt.datetime(2025, 1, 1))
    fact = gold.fact_sales(sales, products, customers, 1, 2_000_001)  # more customers than are broadcast one by one
    assert [tuple(r) for r in fact.collect()] == [("SO1", 1, 2, dt.date(2024, 1, 31), dt.date(2024, 2, 2), None, 14, 2, None)]
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plan(fact, "codegen"))]
    assert sizes and max(sizes) < 8000


def test_newest_record_is_limited_before_the_shuffle(spark, data_dir):
    text = plan(SalesWarehouse(spark, f"{data_dir}/sf0.001", AS_OF).customers)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_windows_run_over_aggregated_periods(spark, data_dir):
    w = SalesWarehouse(spark, f"{data_dir}/sf0.001", AS_OF)
    text = plan(analytics.product_yearly_performance(spark, None, warehouse=w))
    assert text.index("Window") < text.index("HashAggregate")


def test_unused_columns_are_pruned_from_the_scan(spark, data_dir):
    w = SalesWarehouse(spark, f"{data_dir}/sf0.001", AS_OF)
    text = plan(analytics.sales_by_year(spark, None, warehouse=w))
    sales_scan = [line for line in text.splitlines() if "crm_sales_details" in line and "ReadSchema" in line][0]
    assert "sls_ship_dt" not in sales_scan and "sls_order_dt" in sales_scan


def test_batch_filter_reaches_the_parquet_scan(spark, data_dir):
    raw = read_extract(spark, f"{data_dir}/sf0.001", "crm_sales_details")
    text = plan(raw.filter(batch_filter(F.col("sls_order_dt"), "2013")))
    assert "PushedFilters: [IsNotNull(sls_order_dt), GreaterThanOrEqual(sls_order_dt,20130000)" in text


def test_the_silver_suite_scans_each_table_once(spark, data_dir):
    text = plan(silver_check_counts(SalesWarehouse(spark, f"{data_dir}/sf0.001", AS_OF)))
    for table in TABLE_NAMES:
        scans = [line for line in text.splitlines() if "FileScan" in line and table in line]
        # Locations have no rule, and product versions are checkpointed when their ranges are rebuilt.
        assert len(scans) == (table not in ("erp_loc_a101", "crm_prd_info")), (table, scans)
