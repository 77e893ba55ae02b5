"""Layer loads of the sales warehouse and the jobs that publish single tables.

Every load fully replaces its target, so a rerun (or a restart after a stop)
leaves the same tables.  Loads return one audit row per table; a failing
table is recorded in the audit log and then fails the job.  Row counts come
from an observation on the write itself, so no table is scanned twice.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from starloom.plans import checks, gold
from starloom.plans.silver import SILVER_JOBS
from starloom.plans.warehouse import GOLD_TABLES, SalesWarehouse, default_as_of
from starloom.session import warehouse_root
from starloom.sources.schemas import TABLE_NAMES
from starloom.functions.expr import parse_iso_date
from starloom.sources.tables import delete_where, file_versions, publish_gold, publish_view, published_gold, read_extract, read_table, retype_column, table_path

AUDIT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("rows_loaded", LongType()),
    StructField("seconds", DoubleType()),
])


class LoadError(RuntimeError):
    """A table failed to load; ``audit`` holds the rows recorded so far."""

    def __init__(self, message: str, audit: list[tuple]):
        super().__init__(message)
        self.audit = audit


def write_counted(df: DataFrame, path: str, count_values: bool = False) -> tuple[int, int | None]:
    """Replace the table at ``path`` and return the rows written and, if asked for, the values that are neither NULL nor empty text."""
    obs = Observation()
    columns = df.schema.fields if count_values else []
    filled = [F.count(F.nullif(F.col(c.name), F.lit("")) if c.dataType == StringType() else F.col(c.name)).alias(f"v{i}") for i, c in enumerate(columns)]
    df.observe(obs, F.count(F.lit(1)).alias("rows"), *filled).write.mode("overwrite").option("compression", "zstd").parquet(path)
    found = obs.get
    return found["rows"], sum(found[f"v{i}"] for i in range(len(columns))) if count_values else None


def _record(spark: SparkSession, root: str, layer: str, rows: list[tuple], error: str | None) -> None:
    """Append the audit rows of one load run to ``<root>/audit/loads``."""
    stamp = dt.datetime.now().replace(microsecond=0)
    data = [(layer.split("/")[0], name, n, s, error if n is None else None, stamp) for name, n, s, _ in rows]
    schema = "layer string, table_name string, rows_loaded bigint, seconds double, error string, run_at timestamp_ntz"
    spark.createDataFrame(data, schema).write.mode("append").parquet(f"{root}/audit/loads")


def _run_tables(spark: SparkSession, root: str, layer: str, jobs: dict[str, Callable[[], DataFrame]], count_values: bool = False) -> list[tuple]:
    """Write the independent tables of one layer as concurrent Spark jobs.

    Tables of one layer never read each other, so their jobs share the
    cluster at once.  Every table's outcome is audited (name, rows, seconds and
    counted values); if any failed, the audit is recorded with the first error
    and the load raises.
    """

    def one(name: str) -> tuple:
        start = time.monotonic()
        try:
            rows, values = write_counted(jobs[name](), table_path(root, layer, name), count_values)
            return (name, rows, round(time.monotonic() - start, 3), values), None
        except Exception as exc:
            return (name, None, round(time.monotonic() - start, 3), None), exc

    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        results = list(pool.map(one, list(jobs)))
    audit = [row for row, _ in results]
    errors = [(row[0], exc) for row, exc in results if exc is not None]
    if errors:
        name, exc = errors[0]
        _record(spark, root, layer, audit, f"{name}: {type(exc).__name__}: {exc}")
        raise LoadError(f"{layer} load of {name} failed: {exc}", audit) from exc
    _record(spark, root, layer, audit, None)
    return audit


def load_bronze_tables(spark: SparkSession, source_dir: str, root: str, delivered_as: str = "parquet") -> list[tuple]:
    """Copy the six extracts, Parquet or CSV, with their declared schemas, into ``<root>/bronze``."""
    jobs = {name: (lambda n=name: read_extract(spark, source_dir, n, delivered_as=delivered_as)) for name in TABLE_NAMES}
    return _run_tables(spark, root, "bronze", jobs, count_values=delivered_as == "csv")


def load_silver_tables(spark: SparkSession, root: str, as_of: dt.date, loaded_at: dt.datetime | None = None) -> list[tuple]:
    """Cleanse each bronze table into ``<root>/silver``; one load time for the whole run."""
    loaded_at = loaded_at or dt.datetime.now().replace(microsecond=0)
    jobs = {
        name: (lambda n=name: SILVER_JOBS[n](read_table(spark, root, "bronze", n), as_of, loaded_at))
        for name in TABLE_NAMES
    }
    return _run_tables(spark, root, "silver", jobs)


def build_gold_tables(spark: SparkSession, root: str, as_of: dt.date, warehouse: SalesWarehouse | None = None, snapshot: str | None = None) -> list[tuple]:
    """Publish dimensions, fact and reports from one silver snapshot into ``<root>/gold``.

    Silver is read from ``root`` unless a ``warehouse`` gives it.
    The dimensions are written first and read back, the fact is built from
    the written dimensions, and the reports from the written fact, so every
    gold table shares one set of surrogate keys.  All five go to a new folder,
    and readers switch to it only when it is complete, so a failed run leaves
    them the previous star.  Earlier folders stay; delete those that no reader
    uses any more.  The published tables are
    also registered as temporary views under their own names for SQL users.
    """
    w = warehouse or SalesWarehouse(spark, as_of=as_of, silver_root=root)
    layer = _new_gold_layer()

    def gold_read(name: str) -> DataFrame:
        return read_table(spark, root, layer, name)

    audit = _run_tables(spark, root, layer, {"dim_customers": lambda: w.dim_customers, "dim_products": lambda: w.dim_products})
    rows = {name: n for name, n, *_ in audit}
    audit += _run_tables(spark, root, layer, {
        "fact_sales": lambda: gold.fact_sales(
            w.sales, gold_read("dim_products"), gold_read("dim_customers"), rows["dim_products"], rows["dim_customers"]
        )
    })
    audit += _run_tables(spark, root, layer, {
        "report_customers": lambda: _gold_report(w, gold_read, "customers"),
        "report_products": lambda: _gold_report(w, gold_read, "products"),
    })
    publish_gold(spark, root, layer, GOLD_TABLES, snapshot)
    for name in GOLD_TABLES:
        publish_view(gold_read(name), name)
    return [(name, n) for name, n, *_ in audit]


def _new_gold_layer() -> str:
    return f"gold/{dt.datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _gold_report(w: SalesWarehouse, read, which: str) -> DataFrame:
    if which == "customers":
        return gold.report_customers(read("fact_sales"), read("dim_customers"), w.as_of)
    return gold.report_products(read("fact_sales"), read("dim_products"), w.as_of)


def run_check_suites(spark: SparkSession, root: str, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """Run both suites over the written layers and write their results under ``<root>/checks``."""
    w = SalesWarehouse(spark, as_of=as_of, silver_root=root, gold_root=root)
    checks.silver_check_counts(w).write.mode("overwrite").parquet(f"{root}/checks/silver")
    checks.gold_check_counts(w).write.mode("overwrite").parquet(f"{root}/checks/gold")
    return read_table(spark, root, "checks", "silver"), read_table(spark, root, "checks", "gold")


def refresh_warehouse(spark: SparkSession, source_dir: str, root: str, as_of: dt.date) -> list[tuple]:
    """Bronze, silver and gold loads in order, then both check suites.

    A stage starts only after the previous one succeeded; the first failure
    stops the run with its error recorded in the audit log.
    """
    rows: list[tuple] = []
    rows += [("bronze", n, c) for n, c, *_ in load_bronze_tables(spark, source_dir, root)]
    rows += [("silver", n, c) for n, c, *_ in load_silver_tables(spark, root, as_of)]
    rows += [("gold", n, c) for n, c in build_gold_tables(spark, root, as_of)]
    run_check_suites(spark, root, as_of)
    return rows


# ---- entry points taking (spark, source_dir) ---------------------------------------

def _root(spark: SparkSession, source_dir: str, root: str | None) -> str:
    return root or warehouse_root(spark, source_dir)


def load_bronze(spark: SparkSession, source_dir: str, root: str | None = None, delivered_as: str = "parquet") -> DataFrame:
    """Load the six extracts (``delivered_as`` parquet or csv) into bronze; one audit row per table."""
    audit = load_bronze_tables(spark, source_dir, _root(spark, source_dir, root), delivered_as)
    return spark.createDataFrame([row[:3] for row in audit], AUDIT_SCHEMA)


def load_bronze_from_csv(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load the six delivered ``<name>.csv`` into bronze; audit rows also count the values that are filled.

    A line with the wrong number of fields or a value of another type than
    declared is recorded and fails the load.
    """
    audit = load_bronze_tables(spark, source_dir, _root(spark, source_dir, root), "csv")
    return spark.createDataFrame([(name, rows, values, seconds) for name, rows, seconds, values in audit], "table_name string, rows_loaded bigint, values_loaded bigint, seconds double")


def load_silver(spark: SparkSession, source_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Rebuild the six silver tables from bronze.

    Bronze is reloaded from the extracts first, so silver always reflects the
    extracts as they are now; the returned audit rows are those of silver.
    """
    root = _root(spark, source_dir, root)
    load_bronze_tables(spark, source_dir, root)
    audit = load_silver_tables(spark, root, default_as_of(as_of))
    return spark.createDataFrame([row[:3] for row in audit], AUDIT_SCHEMA)


def build_gold(spark: SparkSession, source_dir: str, as_of=None, root: str | None = None, reload: bool = True) -> DataFrame:
    """Publish the star schema and both reports from silver, which is loaded from the extracts first unless ``reload`` is off."""
    root = _root(spark, source_dir, root)
    as_of = default_as_of(as_of)
    snapshot = None
    if reload:
        snapshot = sources_snapshot(spark, source_dir, as_of)
        load_bronze_tables(spark, source_dir, root)
        load_silver_tables(spark, root, as_of)
    audit = build_gold_tables(spark, root, as_of, snapshot=snapshot)
    return spark.createDataFrame(audit, "table_name string, rows_loaded bigint")


def warehouse_refresh(spark: SparkSession, source_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Run the whole load end to end and return every written table's row count."""
    root = _root(spark, source_dir, root)
    rows = refresh_warehouse(spark, source_dir, root, default_as_of(as_of))
    return spark.createDataFrame(rows, "layer string, table_name string, rows_loaded bigint")


def table_inventory(spark: SparkSession, source_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Every warehouse table with its layer and row count after a full load."""
    root = _root(spark, source_dir, root)
    refresh_warehouse(spark, source_dir, root, default_as_of(as_of))
    parts = []
    for layer, names in [("bronze", TABLE_NAMES), ("silver", TABLE_NAMES), ("gold", GOLD_TABLES)]:
        for name in names:
            parts.append(read_table(spark, root, layer, name).agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_silver_checks(spark: SparkSession, source_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Run the silver suite over freshly cleansed tables; results are written under the root."""
    root = _root(spark, source_dir, root)
    w = SalesWarehouse(spark, source_dir, as_of)
    checks.silver_check_counts(w).write.mode("overwrite").parquet(f"{root}/checks/silver")
    return read_table(spark, root, "checks", "silver")


def run_gold_checks(spark: SparkSession, source_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Run the gold suite over freshly built dimensions and fact; results are written under the root."""
    root = _root(spark, source_dir, root)
    w = SalesWarehouse(spark, source_dir, as_of)
    checks.gold_check_counts(w).write.mode("overwrite").parquet(f"{root}/checks/gold")
    return read_table(spark, root, "checks", "gold")


def _publish(spark: SparkSession, source_dir: str, layer: str, name: str, df: DataFrame, root: str | None) -> DataFrame:
    path = table_path(_root(spark, source_dir, root), layer, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _publish_silver(spark, source_dir, as_of, root, name: str) -> DataFrame:
    """Cleanse one extract and replace its silver table."""
    w = SalesWarehouse(spark, source_dir, as_of)
    return _publish(spark, source_dir, "silver", name, w.silver(name), root)


def publish_clean_customers(spark, source_dir, as_of=None, root=None) -> DataFrame:
    """Silver customers: one cleansed record per id, replacing the earlier table."""
    return _publish_silver(spark, source_dir, as_of, root, "crm_cust_info")


def publish_clean_products(spark, source_dir, as_of=None, root=None) -> DataFrame:
    """Silver product versions with rebuilt validity ranges, replacing the earlier table."""
    return _publish_silver(spark, source_dir, as_of, root, "crm_prd_info")


def publish_clean_sales(spark, source_dir, as_of=None, root=None) -> DataFrame:
    """Silver sales lines with parsed dates and repaired measures, replacing the earlier table."""
    return _publish_silver(spark, source_dir, as_of, root, "crm_sales_details")


def publish_clean_demographics(spark, source_dir, as_of=None, root=None) -> DataFrame:
    """Silver ERP demographics, replacing the earlier table."""
    return _publish_silver(spark, source_dir, as_of, root, "erp_cust_az12")


def publish_clean_locations(spark, source_dir, as_of=None, root=None) -> DataFrame:
    """Silver ERP locations, replacing the earlier table."""
    return _publish_silver(spark, source_dir, as_of, root, "erp_loc_a101")


def publish_clean_categories(spark, source_dir, as_of=None, root=None) -> DataFrame:
    """Silver ERP categories, replacing the earlier table."""
    return _publish_silver(spark, source_dir, as_of, root, "erp_px_cat_g1v2")


def sources_snapshot(spark: SparkSession, source_dir: str, as_of: dt.date) -> str:
    """A digest of the extracts' files and the run date: equal digests give equal gold tables, surrogate keys included."""
    files = file_versions(spark, [f"{source_dir.rstrip('/')}/{name}.parquet" for name in TABLE_NAMES])
    count, digest = files.agg(F.count("*"), F.sum(F.xxhash64("file", "size", "modified").cast("decimal(38, 0)"))).first()
    return f"{as_of}/{count}/{digest}"


def _publish_gold(spark, source_dir, as_of, root, name: str) -> DataFrame:
    """Build one gold table and publish it for readers of gold.

    Tables published earlier from other extracts, or for another date, number
    customers and products differently; then all five are built again, so that
    keys always agree across tables.
    """
    root = _root(spark, source_dir, root)
    w = SalesWarehouse(spark, source_dir, as_of)
    snapshot = sources_snapshot(spark, source_dir, w.as_of)
    others = {table: built_from for table, (_, built_from) in published_gold(spark, root).items() if table in GOLD_TABLES and table != name}
    if set(others.values()) - {snapshot}:
        build_gold_tables(spark, root, w.as_of, w, snapshot)
    else:
        layer = _new_gold_layer()
        w.gold(name).write.option("compression", "zstd").parquet(table_path(root, layer, name))
        publish_gold(spark, root, layer, [name], snapshot)
    return read_table(spark, root, "gold", name)


def publish_gold_extra(spark: SparkSession, source_dir: str, root: str | None, name: str, df: DataFrame) -> DataFrame:
    """Write a table that is derived from the star and publish it beside the star's own."""
    root, layer = _root(spark, source_dir, root), _new_gold_layer()
    df.write.parquet(table_path(root, layer, name))
    publish_gold(spark, root, layer, [name])
    return read_table(spark, root, "gold", name)


def publish_dim_customers(spark, source_dir, as_of=None, root=None) -> DataFrame:
    """The customer dimension, replacing the previously published one."""
    return _publish_gold(spark, source_dir, as_of, root, "dim_customers")


def publish_dim_products(spark, source_dir, as_of=None, root=None) -> DataFrame:
    """The product dimension, replacing the previously published one."""
    return _publish_gold(spark, source_dir, as_of, root, "dim_products")


def publish_fact_sales(spark, source_dir, as_of=None, root=None) -> DataFrame:
    """The sales fact, replacing the previously published one."""
    return _publish_gold(spark, source_dir, as_of, root, "fact_sales")


def publish_report_customers(spark, source_dir, as_of=None, root=None) -> DataFrame:
    """The customer report, replacing the previously published one."""
    return _publish_gold(spark, source_dir, as_of, root, "report_customers")


def publish_report_products(spark, source_dir, as_of=None, root=None) -> DataFrame:
    """The product report, replacing the previously published one."""
    return _publish_gold(spark, source_dir, as_of, root, "report_products")


def retype_create_date(spark, source_dir, as_of=None, root=None) -> DataFrame:
    """Rewrite the raw customer table with its create date stored as a date, at a new location."""
    raw = read_extract(spark, source_dir, "crm_cust_info")
    out = retype_column(raw, "cst_create_date", parse_iso_date("cst_create_date"))
    return _publish(spark, source_dir, "rewrites", "crm_cust_info_dated", out, root)


def purge_null_customer_ids(spark, source_dir, as_of=None, root=None) -> DataFrame:
    """Rewrite the raw customer table without records lacking an id, at a new location."""
    raw = read_extract(spark, source_dir, "crm_cust_info")
    out = delete_where(raw, F.col("cst_id").isNull())
    return _publish(spark, source_dir, "rewrites", "crm_cust_info_with_ids", out, root)
