"""Data-quality checks of the sales warehouse and the two check suites.

Single checks return the offending rows or listings.  The suites fuse row
rules into one aggregate per table and return one violation count per check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.expr import is_padded
from starloom.operators import quality
from starloom.operators.cleanse import current_rows
from starloom.operators.joins import left_lookup, left_lookup_ids, missing_keys
from starloom.plans import rules
from starloom.plans.silver import clean_sales
from starloom.plans.warehouse import SalesWarehouse


def _wh(spark, source_dir, as_of, warehouse) -> SalesWarehouse:
    return warehouse or SalesWarehouse(spark, source_dir, as_of)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_primary_keys(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Raw customer and product-version ids that repeat or are NULL."""
    w = _wh(spark, source_dir, as_of, warehouse)
    return _union([
        quality.check_primary_key(w.raw("crm_cust_info"), "cst_id", "crm_cust_info"),
        quality.check_primary_key(w.raw("crm_prd_info"), "prd_id", "crm_prd_info"),
    ])


def check_whitespace(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Raw names, keys and category attributes with leading or trailing spaces."""
    w = _wh(spark, source_dir, as_of, warehouse)
    return _union([
        quality.check_whitespace(w.raw("crm_cust_info"), ["cst_key", "cst_firstname", "cst_lastname"], "crm_cust_info"),
        quality.check_whitespace(w.raw("crm_prd_info"), ["prd_nm"], "crm_prd_info"),
        quality.check_whitespace(w.raw("erp_px_cat_g1v2"), ["cat", "subcat", "maintenance"], "erp_px_cat_g1v2"),
    ])


def value_domains(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Distinct values and counts of every decoded silver column."""
    w = _wh(spark, source_dir, as_of, warehouse)
    return _union([
        quality.check_domain(w.customers, ["cst_marital_status", "cst_gndr"], "crm_cust_info"),
        quality.check_domain(w.products, ["prd_line"], "crm_prd_info"),
        quality.check_domain(w.demographics, ["gen"], "erp_cust_az12"),
        quality.check_domain(w.locations, ["cntry"], "erp_loc_a101"),
        quality.check_domain(w.categories, ["maintenance"], "erp_px_cat_g1v2"),
    ])


def check_product_cost(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Silver product versions with a negative or missing cost."""
    products = _wh(spark, source_dir, as_of, warehouse).products
    return quality.check_non_negative(products, "prd_cost").select("prd_id", "prd_key", "prd_cost")


def check_version_order(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Silver product versions whose rebuilt end precedes their start."""
    products = _wh(spark, source_dir, as_of, warehouse).products
    return quality.check_date_order(products, "prd_start_dt", ["prd_end_dt"]).select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt"
    )


def check_sales_date_order(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Silver sales lines ordered after they shipped or fell due."""
    sales = _wh(spark, source_dir, as_of, warehouse).sales
    return quality.check_date_order(sales, "sls_order_dt", ["sls_ship_dt", "sls_due_dt"]).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt"
    )


def check_raw_dates(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Raw integer sales dates that are not plausible ``yyyyMMdd`` values."""
    raw = _wh(spark, source_dir, as_of, warehouse).raw("crm_sales_details")
    return quality.check_int_dates(raw, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"], rules.RAW_DATE_MIN, rules.RAW_DATE_MAX)


def check_sales_measures(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Distinct silver amount, quantity and price triples breaking the amount rule."""
    sales = _wh(spark, source_dir, as_of, warehouse).sales
    return quality.check_measures(sales, "sls_sales", "sls_quantity", "sls_price")


def check_birthdates(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Distinct silver birthdates that are implausibly old or in the future."""
    w = _wh(spark, source_dir, as_of, warehouse)
    lo = dt.date.fromisoformat(rules.OLDEST_PLAUSIBLE_BIRTHDATE)
    return quality.check_date_range(w.demographics, "bdate", lo, w.as_of)


def check_surrogate_keys(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Surrogate keys on more than one dimension row."""
    w = _wh(spark, source_dir, as_of, warehouse)
    parts = []
    for table, key in [("dim_customers", "customer_key"), ("dim_products", "product_key")]:
        dups = quality.check_unique(w.gold(table), key)
        parts.append(dups.select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "duplicate_count"))
    return _union(parts)


def check_join_fanout(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Master keys that the enrichment joins of the dimensions duplicated."""
    w = _wh(spark, source_dir, as_of, warehouse)
    parts = []
    for table, key in [("dim_customers", "customer_id"), ("dim_products", "product_number")]:
        dups = quality.check_unique(w.gold(table), key, "row_count")
        parts.append(dups.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"), "row_count"))
    return _union(parts)


def missing_values(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Silver values that are NULL or the unknown marker, per column."""
    w = _wh(spark, source_dir, as_of, warehouse)
    return _union([
        quality.missing_counts(w.customers, ["cst_marital_status", "cst_gndr", "cst_create_date"], "crm_cust_info", rules.UNKNOWN),
        quality.missing_counts(w.products, ["prd_line"], "crm_prd_info", rules.UNKNOWN),
        quality.missing_counts(w.demographics, ["bdate", "gen"], "erp_cust_az12", rules.UNKNOWN),
        quality.missing_counts(w.locations, ["cntry"], "erp_loc_a101", rules.UNKNOWN),
    ])


def missing_references(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Silver keys that point to nothing in the table they join to."""
    w = _wh(spark, source_dir, as_of, warehouse)
    checks = [
        ("product_category", w.products, "cat_id", w.categories, "id"),
        ("sales_product", w.sales, "sls_prd_key", w.products, "prd_key"),
        ("sales_customer", w.sales, "sls_cust_id", w.customers, "cst_id"),
        ("demographics_customer", w.demographics, "cid", w.customers, "cst_key"),
        ("location_customer", w.locations, "cid", w.customers, "cst_key"),
    ]
    parts = [
        missing_keys(child, parent, ck, pk).select(
            F.lit(name).alias("check_name"), F.col("missing_key").cast("string").alias("missing_key"), F.col("rows")
        )
        for name, child, ck, parent, pk in checks
    ]
    return _union(parts)


def fact_dimension_flags(w: SalesWarehouse) -> DataFrame:
    """Fact rows with flags telling whether their product and customer keys resolve."""
    prods = w.dim_products.select(F.col("product_key").alias("_pk")).distinct().withColumn("_has_product", F.lit(True))
    custs = w.dim_customers.select(F.col("customer_key").alias("_ck")).distinct().withColumn("_has_customer", F.lit(True))
    fact = w.fact_sales  # builds the dimensions, whose row counts are known from then on
    f = left_lookup_ids(fact, prods, "product_key", "_pk", lookup_rows=w.dimension_rows.get("dim_products"))
    f = left_lookup_ids(f, custs, "customer_key", "_ck", lookup_rows=w.dimension_rows.get("dim_customers"))
    return f.withColumn("_has_product", F.coalesce("_has_product", F.lit(False))).withColumn(
        "_has_customer", F.coalesce("_has_customer", F.lit(False))
    )


def orphan_facts(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Fact rows lacking a product, a customer or both."""
    f = fact_dimension_flags(_wh(spark, source_dir, as_of, warehouse))
    missing = (
        F.when(~F.col("_has_product") & ~F.col("_has_customer"), F.lit("both"))
        .when(~F.col("_has_product"), F.lit("product"))
        .when(~F.col("_has_customer"), F.lit("customer"))
    )
    return f.withColumn("missing", missing).filter(F.col("missing").isNotNull()).select(
        "order_number", "product_key", "customer_key", "order_date", "sales_amount", "missing"
    )


def orphan_sales_by_reason(spark, source_dir, as_of=None, *, warehouse=None) -> DataFrame:
    """Sales lines that would reach the fact without a product or customer, by cause.

    A line counts once for each side that fails.  The product number fails as
    ``null``, ``padded`` (surrounding spaces) or ``unknown`` (no current
    version carries it; every product number has a current version, since
    each validity range closes only when a newer version starts); the
    customer id as ``null``, ``negative`` or ``unknown``.  The key sets are small lookups
    joined by size; the causes are grouped after a partial aggregation, so a
    cause holding most lines never gathers its rows in one task.
    """
    w = _wh(spark, source_dir, as_of, warehouse)
    current = current_rows(w.products, "prd_end_dt").select(F.col("prd_key").alias("_cur")).distinct()
    custs = w.customers.select(F.col("cst_id").alias("_cid")).filter(F.col("_cid").isNotNull()).distinct()
    s = w.sales.select("sls_prd_key", "sls_cust_id", "sls_sales")
    s = left_lookup(s, current.withColumn("_is_current", F.lit(True)), "sls_prd_key", "_cur")
    s = left_lookup(s, custs.withColumn("_is_customer", F.lit(True)), "sls_cust_id", "_cid")
    prd, cust = F.col("sls_prd_key"), F.col("sls_cust_id")
    product_cause = (
        F.when(prd.isNull(), F.lit("null"))
        .when(F.col("_is_current").isNotNull(), F.lit(None))
        .when(is_padded(prd), F.lit("padded"))
        .otherwise(F.lit("unknown"))
    )
    customer_cause = (
        F.when(cust.isNull(), F.lit("null"))
        .when(F.col("_is_customer").isNotNull(), F.lit(None))
        .when(cust < 0, F.lit("negative"))
        .otherwise(F.lit("unknown"))
    )
    failures = F.filter(
        F.array(
            F.struct(F.lit("product").alias("failing_key"), product_cause.alias("reason"), prd.alias("key")),
            F.struct(F.lit("customer").alias("failing_key"), customer_cause.alias("reason"),
                     cust.cast("string").alias("key")),
        ),
        lambda x: x["reason"].isNotNull(),
    )
    lines = s.select(F.explode(failures).alias("f"), "sls_sales").select("f.*", "sls_sales")
    return lines.groupBy("failing_key", "reason").agg(
        F.count(F.lit(1)).alias("sales_lines"),
        F.countDistinct("key").alias("distinct_keys"),
        F.sum("sls_sales").cast("bigint").alias("sales_amount"),
    )


# ---- suites -----------------------------------------------------------------------

def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")


def _stacked(row: DataFrame) -> DataFrame:
    """One row per column of a one-row table of counts."""
    return row.select(F.explode(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("violations")) for c in row.columns])).alias("r")).select("r.*")


def _key_and_row_rules(df: DataFrame, key: str, name: str, rules_: dict[str, Column]) -> DataFrame:
    """Keys that repeat or are NULL, and rows breaking each rule, from one scan: rules are counted per key first."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(rule).alias(rule_name) for rule_name, rule in rules_.items()])
    return _stacked(per_key.agg(F.count_if((F.col("_n") > 1) | F.col(key).isNull()).alias(name), *[F.coalesce(F.sum(r), F.lit(0)).alias(r) for r in rules_]))


def silver_check_counts(w: SalesWarehouse) -> DataFrame:
    """The silver suite: one violation count per check, one scan per table.

    Checks that count distinct values count them among the rows that break the
    rule, in the same aggregate as the others.  The raw due dates come from
    the same scan as silver sales where silver is derived on the fly.
    """
    order, measures = F.col("sls_order_dt"), ["sls_sales", "sls_quantity", "sls_price"]
    bad_due = F.count_if(quality.bad_int_date(F.col("raw_due"), rules.RAW_DATE_MIN, rules.RAW_DATE_MAX)).alias("raw_due_date_invalid")
    sales_rules = [
        F.count_if((order > F.col("sls_ship_dt")) | (order > F.col("sls_due_dt"))).alias("sales_date_order"),
        F.count_distinct(F.when(quality.bad_measures(*map(F.col, measures)), F.struct(measures))).alias("sales_measures"),
    ]
    if w.silver_root is None:
        sales = [_stacked(clean_sales(w.raw("crm_sales_details"), w.loaded_at, keep={"raw_due": F.col("sls_due_dt")}).agg(bad_due, *sales_rules))]
    else:
        sales = [_stacked(w.raw("crm_sales_details").withColumn("raw_due", F.col("sls_due_dt")).agg(bad_due)), _stacked(w.sales.agg(*sales_rules))]
    born = F.col("bdate")
    implausible = (born < F.lit(dt.date.fromisoformat(rules.OLDEST_PLAUSIBLE_BIRTHDATE))) | (born > F.lit(w.as_of))
    return _union([
        _key_and_row_rules(w.customers, "cst_id", "cust_id_key", {"cust_key_spaces": is_padded("cst_key")}),
        _key_and_row_rules(w.products, "prd_id", "prd_id_key", {
            "prd_nm_spaces": is_padded("prd_nm"),
            "prd_cost_invalid": F.col("prd_cost").isNull() | (F.col("prd_cost") < 0),
            "prd_end_before_start": F.col("prd_end_dt") < F.col("prd_start_dt"),
        }),
        *sales,
        _stacked(w.demographics.agg(F.count_distinct(F.when(implausible, born)).alias("birthdate_range"))),
        _stacked(w.categories.agg(F.count_if(is_padded("cat") | is_padded("subcat") | is_padded("maintenance")).alias("category_spaces"))),
    ])


def gold_check_counts(w: SalesWarehouse) -> DataFrame:
    """The gold suite: key uniqueness, join fan-out and fact-to-dimension integrity."""
    def repeats(df: DataFrame, key: str, name: str) -> DataFrame:
        return _count(quality.check_unique(df, key), name)

    flags = fact_dimension_flags(w)
    integrity = quality.count_rows_matching(flags, {
        "facts_missing_dimension": ~F.col("_has_product") | ~F.col("_has_customer"),
    })
    return _union([
        repeats(w.dim_customers, "customer_key", "customer_key_repeats"),
        repeats(w.dim_products, "product_key", "product_key_repeats"),
        repeats(w.dim_customers, "customer_id", "customer_fanout"),
        repeats(w.dim_products, "product_number", "product_fanout"),
        integrity,
    ]).select("check_name", F.col("violations").cast("long"))
