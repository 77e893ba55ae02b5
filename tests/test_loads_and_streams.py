import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.plans import loads
from starloom.plans.incremental import load_in_batches, loaded_sales, plan_batches
from starloom.plans.silver import clean_sales
from starloom.plans.warehouse import SalesWarehouse
from starloom.sources.csv import read_source_csv
from starloom.sources.schemas import BRONZE_SCHEMAS
from starloom.sources.tables import append_rows, full_refresh, read_extract, read_table, table_path
from starloom.streaming.sales_stream import daily_totals, latest_daily_totals, sales_stream, sales_to_fact, sales_to_silver

AS_OF = dt.date(2025, 1, 1)
SILVER_ROW = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
              "sls_sales", "sls_quantity", "sls_price"]


def test_refresh_is_idempotent_and_audited(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001"
    first = loads.refresh_warehouse(spark, src, scratch, AS_OF)
    second = loads.refresh_warehouse(spark, src, scratch, AS_OF)
    assert first == second
    counts = {(layer, t): n for layer, t, n in first}
    assert counts[("bronze", "crm_sales_details")] == read_extract(spark, src, "crm_sales_details").count()
    assert counts[("gold", "fact_sales")] >= counts[("silver", "crm_sales_details")]
    audit = spark.read.parquet(f"{scratch}/audit/loads")
    assert audit.filter(F.col("error").isNotNull()).count() == 0
    checks = {r.check_name: r.violations for r in spark.read.parquet(f"{scratch}/checks/gold").collect()}
    assert checks["customer_key_repeats"] == 0 and checks["product_key_repeats"] == 0


def test_written_tables_are_compressed_well(spark, scratch):
    assert loads.write_counted(spark.range(3), f"{scratch}/t") == (3, None)
    files = [f"{scratch}/t/{f}" for f in os.listdir(f"{scratch}/t") if f.endswith(".parquet")]
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files if pq.ParquetFile(f).metadata.num_rows} == {"ZSTD"}


def test_failed_load_is_recorded_then_raised(spark, scratch):
    with pytest.raises(loads.LoadError) as err:
        loads.load_bronze_tables(spark, f"{scratch}/no-such-folder", scratch)
    assert err.value.audit[0][1] is None
    assert spark.read.parquet(f"{scratch}/audit/loads").filter(F.col("error").isNotNull()).count() == 6


def deliver_sales(spark, rows, folder):
    """Append one delivery (one part file) to the sales extract folder."""
    frame = spark.createDataFrame(rows, BRONZE_SCHEMAS["crm_sales_details"]).coalesce(1)
    frame.write.mode("append").parquet(f"{folder}/crm_sales_details.parquet")


SALES = [
    ("SO1", "P-1", 1, 20110105, 20110110, 20110120, 20, 2, 10),
    ("SO1", "P-1", 1, 20110105, 20110110, 20110120, 20, 2, 10),
    ("SO2", "P-2", 2, 20120230, 0, None, -25, 2, None),
    ("SO3", "P-2", None, 5489, 20130101, 20130102, None, 2, -10),
    ("SO4", "P-3", 3, 20250601, 20250602, 20250603, 25, 2, -10),
]
LATE = [("SO9", "P-1", 4, 20110105, 20110106, 20110107, 7, 1, 7)]


def test_streams_survive_restart(spark, scratch):
    # Two deliveries of made-up sales lines: the second one arrives after a restart.
    landing = f"{scratch}/landing"
    deliver_sales(spark, SALES, landing)
    sink, cp = f"{scratch}/silver_sales", f"{scratch}/cp_silver"
    days, dcp = f"{scratch}/daily", f"{scratch}/cp_daily"
    sales_to_silver(sales_stream(spark, landing), sink, cp).awaitTermination()
    daily_totals(sales_stream(spark, landing), days, dcp).awaitTermination()
    deliver_sales(spark, LATE, landing)
    for _ in range(2):
        sales_to_silver(sales_stream(spark, landing), sink, cp).awaitTermination()
        daily_totals(sales_stream(spark, landing), days, dcp).awaitTermination()
    raw = spark.createDataFrame(SALES + LATE, BRONZE_SCHEMAS["crm_sales_details"])
    expected = clean_sales(raw, dt.datetime(2000, 1, 1)).select(*SILVER_ROW)
    got = spark.read.parquet(sink).select(*SILVER_ROW)
    assert got.count() == 6
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    totals = {r.order_date: (r.lines, r.total_sales, r.total_quantity) for r in latest_daily_totals(spark, days).collect()}
    assert totals == {dt.date(2011, 1, 5): (3, 47, 5), dt.date(2025, 6, 1): (1, 20, 2)}


def test_incremental_load_skips_loaded_batches(spark, scratch):
    deliver_sales(spark, SALES + LATE, scratch)
    raw = read_extract(spark, scratch, "crm_sales_details")
    assert plan_batches(raw) == ["2011", "2012", "2025", "other"]
    target, ledger = f"{scratch}/inc", f"{scratch}/ledger"
    source = f"{scratch}/crm_sales_details.parquet"
    assert load_in_batches(spark, source, target, ledger) == ["2011", "2012", "2025", "other"]
    assert load_in_batches(spark, source, target, ledger) == []
    got = spark.read.parquet(target).select(*SILVER_ROW)
    expected = clean_sales(raw, dt.datetime(2000, 1, 1)).select(*SILVER_ROW)
    assert got.count() == 6 and got.exceptAll(expected).count() == 0


def test_csv_reader_binds_by_position_and_fails_on_bad_lines(spark, scratch):
    # Made-up customer extract lines: padded values, an empty field and a renamed header.
    good = "ID,KEY,FIRST,LAST,MARITAL,GENDER,CREATED\r\n1,CN1 , Ann,Lee,S,,2001-01-01\r\n,XX2,,,,,\r\n1,CN1 , Ann,Lee,S,,2001-01-01"
    with open(f"{scratch}/good.csv", "w", newline="") as f:
        f.write(good)
    rows = read_source_csv(spark, f"{scratch}/good.csv", BRONZE_SCHEMAS["crm_cust_info"]).collect()
    assert [tuple(r) for r in rows] == [
        (1, "CN1 ", " Ann", "Lee", "S", None, "2001-01-01"),
        (None, "XX2", None, None, None, None, None),
        (1, "CN1 ", " Ann", "Lee", "S", None, "2001-01-01"),
    ]
    for name, line in [("long", "1,CN1,x,y,S,M,2001-01-01,extra"), ("short", "1,CN1,x,y,S,M")]:
        with open(f"{scratch}/{name}.csv", "w", newline="") as f:
            f.write("a,b,c,d,e,f,g\r\n" + line + "\r\n")
        with pytest.raises(Exception):
            read_source_csv(spark, f"{scratch}/{name}.csv", BRONZE_SCHEMAS["crm_cust_info"]).collect()


def test_analytics_over_published_gold_equal_the_lazy_build(spark, data_dir, scratch):
    from starloom.plans import analytics
    from tests.test_reference_sql import bag

    src = f"{data_dir}/sf0.001"
    loads.refresh_warehouse(spark, src, scratch, AS_OF)
    published = SalesWarehouse(spark, as_of=AS_OF, silver_root=scratch, gold_root=scratch)
    lazy = SalesWarehouse(spark, src, AS_OF)
    for job in (analytics.product_yearly_performance, analytics.customer_segments, analytics.kpi_summary):
        assert bag(job(spark, None, warehouse=published).collect()) == bag(job(spark, None, warehouse=lazy).collect())


def test_lines_that_arrive_late_for_a_loaded_year_are_added_once(spark, scratch):
    # Made-up sales lines: the second delivery holds a line of a year that is loaded already.
    landing, target, ledger = f"{scratch}/landing", f"{scratch}/sales", f"{scratch}/ledger"
    source = f"{landing}/crm_sales_details.parquet"
    deliver_sales(spark, SALES, landing)
    assert load_in_batches(spark, source, target, ledger)
    deliver_sales(spark, LATE, landing)
    assert load_in_batches(spark, source, target, ledger) == ["2011", "other"]
    assert load_in_batches(spark, source, target, ledger) == []
    orders = sorted(r["sls_ord_num"] for r in spark.read.parquet(target).collect())
    assert orders == sorted(r[0] for r in SALES + LATE)


def test_bronze_loads_from_csv_and_rejects_wrong_field_counts(spark, data_dir, scratch):
    for name in loads.TABLE_NAMES:
        raw = read_extract(spark, f"{data_dir}/sf0.001", name)
        raw.select(*[F.col(c).cast("string") for c in raw.columns]).write.option("header", True).option("quote", "").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/in/{name}.csv")
    rows = {r["table_name"]: r["rows_loaded"] for r in loads.load_bronze(spark, f"{scratch}/in", f"{scratch}/wh", delivered_as="csv").collect()}
    assert rows["crm_sales_details"] == read_extract(spark, f"{data_dir}/sf0.001", "crm_sales_details").count()
    # Made-up lines with too few and too many fields.
    spark.createDataFrame([("id,cat,subcat,maintenance",), ("AA_BB,x",), ("AA_BC,x,y,Yes,z",)], "value string").coalesce(1).write.text(f"{scratch}/short")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_source_csv(spark, f"{scratch}/short", BRONZE_SCHEMAS["erp_px_cat_g1v2"]).select("id").collect()


def test_readers_keep_the_previous_star_when_a_gold_table_fails(spark, data_dir, scratch, monkeypatch):
    loads.build_gold(spark, f"{data_dir}/sf0.001", AS_OF, scratch)
    before = {n: read_table(spark, scratch, "gold", n).inputFiles() for n in loads.GOLD_TABLES}

    def fail(*_):
        raise RuntimeError("no fact")

    monkeypatch.setattr(loads.gold, "fact_sales", fail)
    with pytest.raises(loads.LoadError):
        loads.build_gold_tables(spark, scratch, AS_OF)
    assert {n: read_table(spark, scratch, "gold", n).inputFiles() for n in loads.GOLD_TABLES} == before


def test_a_file_replaced_under_its_own_name_is_loaded_anew(spark, scratch):
    # Made-up sales lines: one file of two is delivered again with other lines, the other one is withdrawn later.
    source, target, ledger = f"{scratch}/crm_sales_details.parquet", f"{scratch}/sales", f"{scratch}/ledger"
    frame = lambda rows: spark.createDataFrame(rows, BRONZE_SCHEMAS["crm_sales_details"]).toPandas()
    os.makedirs(source)

    def deliver(name, rows):
        table = pa.Table.from_pandas(frame(rows), preserve_index=False).cast(pa.schema([(f.name, pa.string() if f.dataType.typeName() == "string" else pa.int64() if f.dataType.typeName() == "long" else pa.int32()) for f in BRONZE_SCHEMAS["crm_sales_details"].fields]))
        pq.write_table(table, f"{source}/{name}.parquet")

    orders = lambda: sorted(r["sls_ord_num"] for r in loaded_sales(spark, source, target, ledger).collect())
    deliver("a", SALES[:2])
    deliver("b", SALES[4:])
    load_in_batches(spark, source, target, ledger)
    assert orders() == ["SO1", "SO1", "SO4"]
    deliver("a", [*SALES[:1], *LATE, *LATE])
    for _ in range(2):
        load_in_batches(spark, source, target, ledger)
        assert orders() == ["SO1", "SO4", "SO9", "SO9"]
    os.remove(f"{source}/b.parquet")
    load_in_batches(spark, source, target, ledger)
    assert orders() == ["SO1", "SO9", "SO9"]


def test_rows_are_appended_by_column_list_and_only_once(spark, scratch):
    path = table_path(scratch, "silver", "t")
    full_refresh(spark.createDataFrame([(0, "w")], "id int, name string"), path)
    before = {f: os.stat(f"{path}/{f}").st_mtime_ns for f in os.listdir(path)}
    for _ in range(2):  # the second time as after a failure
        append_rows(spark.createDataFrame([(1, "x", "extra")], "id int, name string, more string"), path, "a", ["id", "name"])
        append_rows(spark.createDataFrame([("y", 2)], "name string, id int"), path, "b", ["id", "name"])
    assert sorted(map(tuple, read_table(spark, scratch, "silver", "t").collect())) == [(0, "w"), (1, "x"), (2, "y")]
    assert before == {f: os.stat(f"{path}/{f}").st_mtime_ns for f in before}


@pytest.mark.parametrize("name, publish", [("dim_customers", loads.publish_dim_customers), ("dim_products", loads.publish_dim_products), ("fact_sales", loads.publish_fact_sales), ("report_customers", loads.publish_report_customers), ("report_products", loads.publish_report_products)])
def test_a_table_published_alone_reaches_readers_and_fits_the_others(spark, data_dir, scratch, name, publish):
    read = lambda table: SalesWarehouse(spark, as_of=AS_OF, silver_root=scratch, gold_root=scratch).gold(table)
    publish(spark, f"{data_dir}/sf0.001", AS_OF, scratch)
    assert read(name).count() > 0
    loads.build_gold(spark, f"{data_dir}/sf0.001", AS_OF, scratch)
    before = {t: read(t).inputFiles() for t in loads.GOLD_TABLES}
    publish(spark, f"{data_dir}/sf0.001", AS_OF, scratch)
    assert {t for t in loads.GOLD_TABLES if read(t).inputFiles() != before[t]} == {name}
    # Other extracts number the dimensions anew, so every table follows.
    publish(spark, f"{data_dir}/odd", AS_OF, scratch)
    lines = read("fact_sales").join(read("dim_customers"), "customer_key").join(read("dim_products"), "product_key")
    expected = SalesWarehouse(spark, f"{data_dir}/odd", AS_OF)
    known = expected.fact_sales.join(expected.dim_customers, "customer_key").join(expected.dim_products, "product_key")
    measure = [F.count("*"), F.sum(F.xxhash64("order_number", "customer_number", "product_number").cast("decimal(38,0)"))]
    assert lines.agg(*measure).first() == known.agg(*measure).first()


def test_streamed_sales_keep_their_keys_across_restarts(spark, scratch):
    # Made-up star: product P-1 has two current versions, so each of its lines gives two fact rows.
    landing, star = f"{scratch}/landing", f"{scratch}/star"

    def sources(customer):
        made = {
            "crm_cust_info": [(c, f"CN{c}", "A", "B", "S", "F", "2020-01-01") for c in customer],
            "crm_prd_info": [(1, "AA-BB-P-1", "One", 5, "M", dt.datetime(2010, 7, 1), None), (2, "CC-DD-P-1", "Two", 6, "M", dt.datetime(2010, 7, 1), None)],
            "erp_cust_az12": [], "erp_loc_a101": [], "erp_px_cat_g1v2": [],
        }
        for name, rows in made.items():
            spark.createDataFrame(rows, BRONZE_SCHEMAS[name]).write.mode("overwrite").parquet(f"{landing}/{name}.parquet")
        return SalesWarehouse(spark, landing, AS_OF)

    deliver_sales(spark, SALES, landing)
    sales_to_fact(sales_stream(spark, landing), sources([2, 3]), star).awaitTermination()
    deliver_sales(spark, LATE, landing)
    for _ in range(2):  # customer 1 is new, but the keys stay those of the first start
        sales_to_fact(sales_stream(spark, landing), sources([1, 2, 3]), star).awaitTermination()
    rows = sorted((r["order_number"], r["product_key"], r["customer_key"]) for r in read_table(spark, star, "gold", "fact_sales").fillna(-1).collect())
    assert rows == [*[("SO1", p, -1) for p in (1, 1, 2, 2)], ("SO2", -1, 1), ("SO3", -1, -1), ("SO4", -1, 2), ("SO9", 1, -1), ("SO9", 2, -1)]


def test_folded_daily_totals_equal_the_whole_change_log(spark, scratch):
    landing, sink, cp = f"{scratch}/landing", f"{scratch}/daily", f"{scratch}/cp"
    for _ in range(5):
        deliver_sales(spark, SALES, landing)
        daily_totals(sales_stream(spark, landing), sink, cp, fold_every=2).awaitTermination()
    assert sorted(os.listdir(f"{sink}/_folded")) == ["_SUCCESS", "until=1", "until=3"] or sorted(os.listdir(f"{sink}/_folded")) == ["until=1", "until=3"]
    shutil.move(f"{sink}/batch_id=0", f"{scratch}/unused")  # folded batches aren't read any more
    totals = {r.order_date: r.lines for r in latest_daily_totals(spark, sink).collect()}
    assert totals == {dt.date(2011, 1, 5): 10, dt.date(2025, 6, 1): 5}


def test_a_value_of_another_type_fails_the_csv_load(spark, scratch):
    # Made-up extracts: one line per table, the categories with more than one.
    text = {
        "crm_cust_info": "1,CN1,A,B,S,F,2020-01-01", "crm_prd_info": "1,AA-BB-P,One,5,M,2010-07-01T00:00:00,", "crm_sales_details": "SO1,P,1,20110105,20110106,20110107,10,1,10",
        "erp_cust_az12": "CN1,1980-01-01,F", "erp_loc_a101": "CN-1,US", "erp_px_cat_g1v2": "AA_BB,Bikes, ,Yes\nCC_DD,,,No",
    }
    for name, lines in text.items():
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write(",".join(BRONZE_SCHEMAS[name].names) + "\n" + lines + "\n")
    audit = {r["table_name"]: (r["rows_loaded"], r["values_loaded"]) for r in loads.load_bronze_from_csv(spark, scratch, f"{scratch}/wh").collect()}
    assert audit == {"crm_cust_info": (1, 7), "crm_prd_info": (1, 6), "crm_sales_details": (1, 9), "erp_cust_az12": (1, 3), "erp_loc_a101": (1, 2), "erp_px_cat_g1v2": (2, 6)}
    assert len(loads.load_silver_tables(spark, f"{scratch}/wh", AS_OF)) == 6
    with open(f"{scratch}/crm_sales_details.csv", "a") as f:
        f.write("SO2,P,one,20110105,20110106,20110107,10,1,10\n")
    with pytest.raises(loads.LoadError, match="crm_sales_details"):
        loads.load_bronze_from_csv(spark, scratch, f"{scratch}/wh")
