"""Incremental load of silver sales in yearly batches.

A delivery is the set of source files, or new versions of them, that no earlier run has taken.  It is
written down before its load begins, so a run that starts after a stop first
finishes that same delivery.  The lines of a delivery are split by the year of
their integer order date (lines without an eight-digit date form one last
batch).  Each batch is cleansed and added in a folder of its own, then recorded
in a ledger; recorded batches are never written again, and lines that arrive
late for a loaded year come in with their own delivery.
"""

from __future__ import annotations

import datetime as dt
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.silver import clean_sales
from starloom.session import checkpoint_dir, warehouse_root
from starloom.sources.schemas import BRONZE_SCHEMAS, SILVER_SCHEMAS
from starloom.sources.tables import file_versions, recorded

OTHER_BATCH = "other"


def order_year(c: Column) -> Column:
    """Year of an eight-digit ``yyyyMMdd`` integer, else NULL."""
    return F.when(c.between(10000000, 99999999), F.call_function("div", c, F.lit(10000)))


def batch_filter(c: Column, batch: str) -> Column:
    """Rows of one batch, as a range predicate that the Parquet scan can push down."""
    if batch == OTHER_BATCH:
        return c.isNull() | (c < 10000000) | (c > 99999999)
    y = int(batch)
    return (c >= y * 10000) & (c <= y * 10000 + 9999)


def plan_batches(raw: DataFrame, col: str = "sls_order_dt") -> list[str]:
    """Batch names in load order: ascending years, then the other batch.

    Only distinct years reach the driver (at most one per calendar year).
    """
    years = raw.select(order_year(F.col(col)).alias("y")).filter(F.col("y").isNotNull()).distinct().collect()
    return [str(r["y"]) for r in sorted(years, key=lambda r: r["y"])] + [OTHER_BATCH]


FILES = "delivery string, number int, file string, size long, modified timestamp"
BATCHES = "delivery string, batch string, loaded_at timestamp_ntz"


def load_in_batches(spark: SparkSession, source: str, target: str, ledger: str, col: str = "sls_order_dt") -> list[str]:
    """Add the lines of all files at ``source`` not taken before; returns the batches loaded by this run.

    A file is known by its path, size and time of change, so one that was
    replaced under its own name is loaded again.
    """
    version = ["file", "size", "modified"]
    files = recorded(spark, f"{ledger}/deliveries", FILES)
    new = file_versions(spark, [source]).join(files.select(version), version, "left_anti").checkpoint()
    if not new.isEmpty():
        number = files.agg(F.coalesce(F.max("number") + 1, F.lit(0))).first()[0]
        new.select(F.lit(uuid.uuid4().hex).alias("delivery"), F.lit(number).alias("number"), *version).coalesce(1).write.mode("append").parquet(f"{ledger}/deliveries")
        files = recorded(spark, f"{ledger}/deliveries", FILES)
    done = recorded(spark, f"{ledger}/batches", BATCHES)
    open_ones = files.join(done.filter(F.col("batch") == OTHER_BATCH), "delivery", "left_anti")  # the last batch of a delivery
    deliveries: dict[tuple[int, str], list[str]] = {}
    for r in open_ones.select("number", "delivery", "file").collect():  # only files that wait
        deliveries.setdefault((r["number"], r["delivery"]), []).append(unquote(r["file"]))
    loaded = []
    for (_, delivery), paths in sorted(deliveries.items()):
        lines = spark.read.schema(BRONZE_SCHEMAS["crm_sales_details"]).parquet(*paths)
        finished = {r["batch"] for r in done.filter(F.col("delivery") == delivery).collect()}  # at most one per year
        for batch in plan_batches(lines, col):
            if batch in finished:
                continue
            stamp = dt.datetime.now().replace(microsecond=0)
            chosen = lines.filter(batch_filter(F.col(col), batch))
            part = clean_sales(chosen, stamp, keep={"source_file": F.col("_metadata.file_path")})
            part.write.mode("overwrite").parquet(f"{target}/delivery={delivery}/batch={batch}")
            spark.createDataFrame([(delivery, batch, stamp)], BATCHES).write.mode("append").parquet(f"{ledger}/batches")
            loaded.append(batch)
    return loaded


def loaded_sales(spark: SparkSession, source: str, target: str, ledger: str) -> DataFrame:
    """The loaded lines of all files that are at ``source`` now; those of replaced and withdrawn files stay hidden."""
    lines = spark.read.parquet(target)
    past = recorded(spark, f"{ledger}/deliveries", FILES).join(file_versions(spark, [source]), ["file", "size", "modified"], "left_anti")
    past = past.select("delivery", F.col("file").alias("source_file")).checkpoint()
    if not past.isEmpty():
        lines = lines.join(past, ["delivery", "source_file"], "left_anti")
    return lines.select(SILVER_SCHEMAS["crm_sales_details"].names)


def incremental_sales_load(spark: SparkSession, source_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Load the sales lines that are new since the last run, year by year, and return the full table."""
    root = root or warehouse_root(spark, source_dir)
    checkpoint_dir(spark)
    source = f"{source_dir.rstrip('/')}/crm_sales_details.parquet"
    target, ledger = f"{root}/incremental/sales", f"{root}/incremental/_sales_ledger"
    load_in_batches(spark, source, target, ledger)
    return loaded_sales(spark, source, target, ledger)
