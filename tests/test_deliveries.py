"""Later deliveries, rejected values, baskets, ranks and forecasts, each against a plain version or a law."""

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starloom.functions.expr import parse_iso_date
from starloom.operators.baskets import items_together
from starloom.operators.ranking import add_rows_below
from starloom.plans import deliveries, insights
from starloom.plans.silver import clean_customers, clean_locations, clean_sales
from starloom.sources.schemas import BRONZE_SCHEMAS
from starloom.sources.tables import read_extract, read_table


def test_a_later_location_delivery_leaves_the_first_as_it_is(spark, data_dir, scratch):
    raw = read_extract(spark, f"{data_dir}/odd", "erp_loc_a101")
    first, later = raw.filter("cid like '%-%'"), raw.filter("cid not like '%-%'").select("cntry", "cid")
    deliveries.start_locations(spark, scratch, first)
    before = read_table(spark, scratch, "silver", "erp_loc_a101").collect()
    for _ in range(2):
        whole = deliveries.append_locations(spark, scratch, later, "second")
    stamp = before[0]["dwh_create_date"]
    assert sorted(whole.filter(F.col("dwh_create_date") == F.lit(stamp)).collect(), key=repr) == sorted(before, key=repr)
    assert whole.filter(F.col("dwh_create_date") < F.lit(stamp)).isEmpty() and later.count() > 0
    expected = clean_locations(raw, stamp).drop("dwh_create_date")
    assert whole.count() == raw.count() and whole.drop("dwh_create_date").exceptAll(expected).isEmpty()


def test_merged_customers_keep_their_keys_and_equal_one_load(spark, data_dir, scratch):
    raw = read_extract(spark, f"{data_dir}/odd", "crm_cust_info")
    early = F.coalesce(F.month(parse_iso_date("cst_create_date")) <= 6, F.lit(False))
    first = {r["customer_id"]: r["customer_key"] for r in deliveries.merge_customers(spark, scratch, raw.filter(early)).collect()}
    merged = deliveries.merge_customers(spark, scratch, raw.filter(~early)).collect()
    keys = {r["customer_id"]: r["customer_key"] for r in merged}
    assert first.items() <= keys.items() and sorted(keys.values()) == list(range(1, len(merged) + 1))
    assert [k for c, k in sorted(keys.items()) if c not in first] == list(range(len(first) + 1, len(merged) + 1))
    assert {r["change"] for r in merged} == {"new", "updated", "kept"} and all((r["change"] == "new") == (r["customer_id"] not in first) for r in merged)
    attributes = lambda rows, skip: sorted((tuple(r)[skip : skip + 7] for r in rows), key=repr)
    assert attributes(merged, 1) == attributes(clean_customers(raw, dt.datetime.now()).collect(), 0)
    again = deliveries.merge_customers(spark, scratch, raw.filter(~early)).collect()
    assert sorted(tuple(r)[:8] for r in again if r["create_date"]) == sorted(tuple(r)[:8] for r in merged if r["create_date"]) and {r["change"] for r in again} == {"kept"}


def test_values_beyond_32_bits_are_reported_and_null_in_silver(spark, scratch):
    # Made-up lines: an amount and a price that don't fit, one that just fits, and missing values.
    big = 2_000_000_000
    rows = [("A", 2, big, None), ("B", 1, 2**31 - 1, None), ("C", None, None, None), ("D", 3, big, 5), ("D", 3, big, 5)]
    raw = spark.createDataFrame([(o, "P", 1, 20110105, 20110106, 20110107, a, q, p) for o, q, p, a in rows], BRONZE_SCHEMAS["crm_sales_details"])
    found = deliveries.load_sales_reporting_overflow(spark, scratch, raw)
    assert sorted((r["sls_ord_num"], r["exact_sales"], r["exact_price"]) for r in found.collect()) == [("A", 2 * big, big), ("D", 3 * big, big), ("D", 3 * big, big)]
    silver = {r["sls_ord_num"]: r["sls_sales"] for r in read_table(spark, scratch, "silver", "crm_sales_details").collect()}
    assert silver == {"A": None, "B": 2**31 - 1, "C": None, "D": None}


def test_accepted_and_quarantined_lines_are_all_lines(spark, data_dir, scratch):
    bad = deliveries.quarantine_sales_lines(spark, f"{data_dir}/odd", "2025-01-01", scratch)
    good = spark.read.parquet(f"{scratch}/quarantine/sales/accepted=true")
    columns = ["order_number", "product_number", "customer_id", "order_date", "sales_amount", "quantity", "price"]
    clean = clean_sales(read_extract(spark, f"{data_dir}/odd", "crm_sales_details"), dt.datetime.now())
    whole = clean.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales", "sls_quantity", "sls_price")
    both = good.select(columns).unionAll(bad.select(columns))
    assert both.exceptAll(whole).isEmpty() and whole.exceptAll(both).isEmpty() and not good.isEmpty()


@pytest.mark.parametrize("block", [100, 3])
def test_items_of_baskets_are_paired_whatever_their_blocks(spark, block):
    # Made-up baskets: a large one, repeated lines, a single item and missing values.
    lines = [("big", f"i{k:02d}") for k in range(25)] + [("b", "i01"), ("b", "i02"), ("b", "i02"), ("c", "i02"), (None, "i01"), ("c", None)]
    baskets = {}
    for b, i in lines:
        if b and i:
            baskets.setdefault(b, set()).add(i)
    together = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    alone = Counter(i for items in baskets.values() for i in items)
    found = items_together(spark.createDataFrame(lines, "o string, p string"), "o", "p", block).collect()
    assert {tuple(r)[:5] for r in found} == {(a, b, n, alone[a], alone[b]) for (a, b), n in together.items()} and len(found) == len(together)
    assert all(r["lift"] == pytest.approx(r["together"] * 3 / (r["baskets_a"] * r["baskets_b"])) for r in found)


def test_rows_below_count_ties_once_and_nulls_lowest(spark):
    values = [5, 5, None, 1, 9, None, 3]
    found = add_rows_below(spark.createDataFrame([(v,) for v in values], "v int"), "v", "below").collect()
    assert sorted(tuple(r) for r in found if r["v"] is not None) == [(1, 2), (3, 3), (5, 4), (5, 4), (9, 6)]
    assert [r["below"] for r in found if r["v"] is None] == [0, 0]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_forecasts_beat_last_year_and_see_no_later_sales(spark, data_dir, tables):
    source = f"{data_dir}/{tables}"
    rows = insights.forecast_product_demand(spark, source).collect()
    error = lambda name: sum((r[name] - r["actual_quantity"]) ** 2 for r in rows)
    assert error("forecast_quantity") <= 0.7 * error("last_year_quantity") and min(r["forecast_quantity"] for r in rows) >= 0
    assert len(rows) == 12 * len({r["product_number"] for r in rows})

    class Earlier:
        sales = clean_sales(read_extract(spark, source, "crm_sales_details"), dt.datetime.now()).filter("sls_order_dt < '2024-07-01'")

    key = lambda r: (r["product_number"], r["order_month"])
    assert {key(r): round(r["forecast_quantity"], 9) for r in rows} == {key(r): round(r["forecast_quantity"], 9) for r in insights.forecast_product_demand(spark, source, warehouse=Earlier).collect()}
