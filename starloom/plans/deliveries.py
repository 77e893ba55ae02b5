"""Deliveries that come after a table was first loaded, and loads that split off what doesn't fit.

Each job takes the delivered rows as a DataFrame and a warehouse root, and can
be repeated: loading a delivery again leaves the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.expr import parse_int_date
from starloom.operators.cleanse import exact_measures
from starloom.operators.joins import left_lookup, left_lookup_ids
from starloom.operators.keys import keyed_with_count
from starloom.operators.quality import bad_measures
from starloom.plans.loads import _new_gold_layer
from starloom.plans.silver import clean_customers, clean_locations, clean_sales
from starloom.plans.warehouse import SalesWarehouse
from starloom.session import warehouse_root
from starloom.sources.schemas import SILVER_SCHEMAS
from starloom.sources.tables import append_rows, full_refresh, publish_gold, published_gold, read_table, table_path

INT_MIN, INT_MAX = -(1 << 31), (1 << 31) - 1
CUSTOMER_MASTER = "customer_master"


def append_locations(spark: SparkSession, root: str, raw: DataFrame, delivery: str) -> DataFrame:
    """Cleanse a later delivery of customer locations and add it to the silver table; returns the whole table.

    Columns are matched by name.  The files of earlier deliveries stay as they
    are, load time included.
    """
    rows = clean_locations(raw, dt.datetime.now())
    append_rows(rows, table_path(root, "silver", "erp_loc_a101"), delivery, SILVER_SCHEMAS["erp_loc_a101"].names)
    return read_table(spark, root, "silver", "erp_loc_a101")


def start_locations(spark: SparkSession, root: str, raw: DataFrame) -> None:
    """Replace the silver location table by the cleansed rows of a first delivery."""
    full_refresh(clean_locations(raw, dt.datetime.now()), table_path(root, "silver", "erp_loc_a101"))


def load_sales_reporting_overflow(spark: SparkSession, root: str, raw: DataFrame) -> DataFrame:
    """Load silver sales with every line, and return the lines whose repaired amount or price exceeds 32 bits.

    Such a value is NULL in silver; the report beside it keeps the delivered
    measures and both repaired values as 64-bit numbers.
    """
    full_refresh(clean_sales(raw, dt.datetime.now()), table_path(root, "silver", "crm_sales_details"))
    amount, price = exact_measures("sls_sales", "sls_quantity", "sls_price")
    exact = raw.select("sls_ord_num", "sls_prd_key", "sls_sales", "sls_quantity", "sls_price", amount.alias("exact_sales"), price.alias("exact_price"))
    outside = lambda c: F.coalesce(~F.col(c).between(INT_MIN, INT_MAX), F.lit(False))
    full_refresh(exact.filter(outside("exact_sales") | outside("exact_price")), table_path(root, "rejected", "overflowing_sales"))
    return read_table(spark, root, "rejected", "overflowing_sales")


def merge_customers(spark: SparkSession, root: str, raw: DataFrame) -> DataFrame:
    """Merge a delivery of customer records into the customer master, and return the new master.

    Known customers keep their ``customer_key``, and take over the delivered
    attributes only if their record was created later (a missing date is the
    earliest).  New ones get the next keys, in order of their id.  ``change``
    says what this delivery did: ``new``, ``updated`` or ``kept``.  The master
    is written beside the previous one, which readers keep until it is complete.
    """
    names = {"cst_id": "customer_id", "cst_key": "customer_number", "cst_firstname": "first_name", "cst_lastname": "last_name", "cst_marital_status": "marital_status", "cst_gndr": "gender", "cst_create_date": "create_date"}
    delivered = clean_customers(raw, dt.datetime.now()).select(*[F.col(a).alias(b) for a, b in names.items()])
    attributes = [c for c in names.values() if c != "customer_id"]
    if CUSTOMER_MASTER in published_gold(spark, root):
        master = read_table(spark, root, "gold", CUSTOMER_MASTER)
        last_key = master.agg(F.max("customer_key")).first()[0] or 0
        both = master.join(delivered.select("customer_id", F.struct(attributes).alias("found")), "customer_id", "left")
        later = F.coalesce(F.col("found.create_date") > F.col("create_date"), F.col("create_date").isNull() & F.col("found.create_date").isNotNull(), F.lit(False))
        differs = ~F.struct(attributes).eqNullSafe(F.col("found"))
        known = both.withColumn("later", later).select(
            "customer_key", "customer_id", *[F.when(F.col("later"), F.col(f"found.{c}")).otherwise(F.col(c)).alias(c) for c in attributes],
            F.when(F.col("later") & differs, "updated").otherwise("kept").alias("change"),
        )
        fresh = delivered.join(master.select("customer_id"), "customer_id", "left_anti")
    else:
        last_key, known, fresh = 0, None, delivered
    added, _ = keyed_with_count(fresh, "customer_key", [F.col("customer_id")])
    merged = added.withColumn("customer_key", F.col("customer_key") + last_key).withColumn("change", F.lit("new"))
    merged = merged.select("customer_key", "customer_id", *attributes, "change")
    layer = _new_gold_layer()
    (merged if known is None else known.unionByName(merged)).write.parquet(table_path(root, layer, CUSTOMER_MASTER))
    publish_gold(spark, root, layer, [CUSTOMER_MASTER])
    return read_table(spark, root, "gold", CUSTOMER_MASTER)


def quarantine_sales_lines(spark: SparkSession, source_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Split silver sales into accepted and quarantined lines, and return the latter with their faults.

    One pass writes both, each to a folder of its own: ``sales/accepted=true``
    and ``sales/accepted=false`` under ``<root>/quarantine``.
    """
    root = root or warehouse_root(spark, source_dir)
    w = SalesWarehouse(spark, source_dir, as_of)
    dates = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
    raw = w.raw("crm_sales_details")
    # The raw dates travel beside the lines, as they tell a lost date from a missing one.
    amount, price = (c.try_cast("int") for c in exact_measures("sls_sales", "sls_quantity", "sls_price"))
    lines = raw.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", amount.alias("amount"), "sls_quantity", price.alias("price"),
        *[parse_int_date(c).alias(c) for c in dates], *[F.col(c).isNotNull().alias(f"has_{c}") for c in dates],
    )
    products = w.products.select(F.col("prd_key").alias("_pk")).distinct().withColumn("_product", F.lit(True))
    customers = w.customers.select(F.col("cst_id").alias("_ck")).distinct().withColumn("_customer", F.lit(True))
    lines = left_lookup_ids(left_lookup(lines, products, "sls_prd_key", "_pk"), customers, "sls_cust_id", "_ck")

    either = lambda tests: F.coalesce(F.array_max(F.array(*tests)), F.lit(False))
    plausible = lambda c: F.coalesce(F.col(c).between(F.lit(dt.date(1900, 1, 1)), F.lit(dt.date(2050, 1, 1))), F.lit(False))
    faults = {
        "bad_date": either([F.col(f"has_{c}") & ~plausible(c) for c in dates]),
        "bad_date_order": either([F.col("sls_order_dt") > F.col(c) for c in dates[1:]]),
        "bad_measures": bad_measures(F.col("amount"), F.col("sls_quantity"), F.col("price")),
        "no_product": F.col("_product").isNull(),
        "no_customer": F.col("_customer").isNull(),
    }
    judged = lines.select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"), F.col("sls_cust_id").alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"), F.col("sls_ship_dt").alias("shipping_date"), F.col("sls_due_dt").alias("due_date"),
        F.col("amount").alias("sales_amount"), F.col("sls_quantity").alias("quantity"), "price", *[test.alias(name) for name, test in faults.items()],
    )
    path = table_path(root, "quarantine", "sales")
    judged.withColumn("accepted", ~either([F.col(name) for name in faults])).write.partitionBy("accepted").mode("overwrite").parquet(path)
    return spark.read.schema(judged.schema).parquet(f"{path}/accepted=false").drop("shipping_date", "due_date")
