"""Declared schemas of the six extracts (bronze) and their cleansed tables (silver).

Schemas are fixed and declared, never inferred.  Every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _schema(columns: str) -> StructType:
    """A nullable schema from ``"name type, name type"`` with the types above."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


# Raw extracts as the source systems deliver them.
BRONZE_SCHEMAS: dict[str, StructType] = {
    "crm_cust_info": _schema(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date string"
    ),
    "crm_prd_info": _schema(
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_cust_az12": _schema("cid string, bdate date, gen string"),
    "erp_loc_a101": _schema("cid string, cntry string"),
    "erp_px_cat_g1v2": _schema("id string, cat string, subcat string, maintenance string"),
}

# Cleansed tables; each ends with the load timestamp dwh_create_date.
SILVER_SCHEMAS: dict[str, StructType] = {
    "crm_cust_info": _schema(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date, dwh_create_date timestamp_ntz"
    ),
    "crm_prd_info": _schema(
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, "
        "sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, dwh_create_date timestamp_ntz"
    ),
    "erp_cust_az12": _schema("cid string, bdate date, gen string, dwh_create_date timestamp_ntz"),
    "erp_loc_a101": _schema("cid string, cntry string, dwh_create_date timestamp_ntz"),
    "erp_px_cat_g1v2": _schema(
        "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp_ntz"
    ),
}

TABLE_NAMES = list(BRONZE_SCHEMAS)

# The declared text limit of every string column in the source systems.
TEXT_LIMIT = 50


def conform_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Force the declared column order and types (a projection of casts)."""
    if isinstance(schema, str):
        schema = _schema(schema)
    cols = []
    for field in schema.fields:
        dtype: DataType = field.dataType
        c = F.col(field.name)
        cols.append((c if df.schema[field.name].dataType == dtype else c.cast(dtype)).alias(field.name))
    return df.select(*cols)
