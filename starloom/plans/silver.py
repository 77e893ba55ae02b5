"""Silver jobs: one cleansing plan per raw extract.

No silver table reads another, so the six plans are independent.  Customers
and product versions each shuffle once on their key; the other four are pure
projections.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.expr import parse_iso_date
from starloom.operators.cleanse import (
    fill_default,
    map_codes,
    null_future_dates,
    parse_int_dates,
    remove_separator,
    repair_measures,
    split_key,
    standardize_values,
    strip_prefix,
    trim_columns,
)
from starloom.operators.dedupe import close_validity, dedupe_latest
from starloom.plans import rules
from starloom.sources.schemas import SILVER_SCHEMAS, conform_schema
from starloom.sources.tables import add_load_timestamp


def _finish(df: DataFrame, table: str, loaded_at: dt.datetime, keep: Sequence[str] = ()) -> DataFrame:
    stamped = add_load_timestamp(df, loaded_at)
    schema = SILVER_SCHEMAS[table]
    return conform_schema(stamped, StructType([*schema.fields, *[stamped.schema[c] for c in keep]]) if keep else schema)


def customer_survivor_order() -> list:
    """Newest record first (a NULL date loses), then the least raw attributes."""
    return [
        F.col("cst_create_date").desc_nulls_last(),
        F.col("cst_key").asc_nulls_first(),
        F.col("cst_firstname").asc_nulls_first(),
        F.col("cst_lastname").asc_nulls_first(),
        F.col("cst_marital_status").asc_nulls_first(),
        F.col("cst_gndr").asc_nulls_first(),
    ]


def clean_customers(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """One record per customer id: the newest, with trimmed names and decoded codes.

    Rows without an id are dropped; the create date is parsed before choosing
    the survivor, and the customer number is left as delivered.
    """
    df = raw.filter(F.col("cst_id").isNotNull()).withColumn("cst_create_date", parse_iso_date("cst_create_date"))
    df = dedupe_latest(df, ["cst_id"], customer_survivor_order())
    df = trim_columns(df, ["cst_firstname", "cst_lastname"])
    df = map_codes(df, "cst_marital_status", rules.MARITAL_STATUS_CODES, rules.UNKNOWN)
    df = map_codes(df, "cst_gndr", rules.CRM_GENDER_CODES, rules.UNKNOWN)
    return _finish(df, "crm_cust_info", loaded_at)


def clean_products(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Product versions with split keys, defaulted cost, decoded line and rebuilt ranges.

    The delivered end date is unusable and is rebuilt from the next version's
    start, within the *full* delivered key, before the key is shortened.
    """
    df = close_validity(raw, "prd_key", "prd_start_dt", "prd_id", "prd_end_dt")
    df = split_key(df, "prd_key", "cat_id", rules.CATEGORY_ID_LENGTH, rules.PRODUCT_NUMBER_FROM)
    df = fill_default(df, {"prd_cost": 0})
    df = map_codes(df, "prd_line", rules.PRODUCT_LINE_CODES, rules.UNKNOWN)
    cols = ["prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"]
    return _finish(df.select(*cols), "crm_prd_info", loaded_at)


def clean_sales(raw: DataFrame, loaded_at: dt.datetime, keep: Mapping[str, Column] | None = None) -> DataFrame:
    """Every sales line, with parsed dates and repaired amount and price; ``keep`` adds columns made from the raw line."""
    keep = keep or {}
    df = parse_int_dates(raw.withColumns(dict(keep)) if keep else raw, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"])
    df = repair_measures(df, "sls_sales", "sls_quantity", "sls_price")
    return _finish(df, "crm_sales_details", loaded_at, list(keep))


def clean_demographics(raw: DataFrame, as_of: dt.date, loaded_at: dt.datetime) -> DataFrame:
    """ERP demographics: customer number without its prefix, no future birthdates, decoded gender."""
    df = strip_prefix(raw, "cid", rules.ERP_CUSTOMER_PREFIX)
    df = null_future_dates(df, "bdate", as_of)
    df = map_codes(df, "gen", rules.ERP_GENDER_CODES, rules.UNKNOWN)
    return _finish(df, "erp_cust_az12", loaded_at)


def clean_locations(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """ERP locations: customer number without dashes and standard country names."""
    df = remove_separator(raw, "cid", rules.LOCATION_SEPARATOR)
    df = standardize_values(df, "cntry", rules.COUNTRY_ALIASES, rules.UNKNOWN)
    return _finish(df, "erp_loc_a101", loaded_at)


def clean_categories(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """ERP categories copied unchanged."""
    return _finish(raw, "erp_px_cat_g1v2", loaded_at)


SILVER_JOBS = {
    "crm_cust_info": lambda raw, as_of, t: clean_customers(raw, t),
    "crm_prd_info": lambda raw, as_of, t: clean_products(raw, t),
    "crm_sales_details": lambda raw, as_of, t: clean_sales(raw, t),
    "erp_cust_az12": lambda raw, as_of, t: clean_demographics(raw, as_of, t),
    "erp_loc_a101": lambda raw, as_of, t: clean_locations(raw, t),
    "erp_px_cat_g1v2": lambda raw, as_of, t: clean_categories(raw, t),
}
