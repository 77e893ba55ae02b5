"""Streaming loads of sales lines.

Sales lines arrive as Parquet files.  ``sales_to_silver`` cleanses each
micro-batch with the silver row rules and appends it to the silver sales table
through the file sink, whose commit log together with the checkpoint gives
exactly-once output across restarts.  ``daily_totals`` keeps running totals
per order day in streaming state (no watermark, so late lines of any age still
update their day; the state holds one row per calendar day) and writes each
micro-batch's updated days to its own folder, so a replayed batch overwrites
itself; the current totals are the latest row of each day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import gold
from starloom.plans.silver import clean_sales
from starloom.plans.warehouse import SalesWarehouse
from starloom.session import warehouse_root
from starloom.sources.schemas import BRONZE_SCHEMAS
from starloom.sources.tables import append_rows, full_refresh, publish_gold, published_gold, read_table, recorded, table_path

DAILY_TOTALS = "order_date date, lines long, total_sales long, total_quantity long"
DIMENSIONS = ["dim_products", "dim_customers"]


def sales_stream(spark: SparkSession, source_dir: str, name: str = "crm_sales_details", files_per_batch: int | None = None) -> DataFrame:
    """Stream the delivered sales files of ``<source_dir>/<name>.parquet``.

    The file source watches a folder; the pattern matches exactly the
    extract's name, whether it is one file or a folder of part files, and new
    files that land there are picked up by later micro-batches.  A batch takes
    all files that wait, unless ``files_per_batch`` sets a limit.
    """
    pattern = f"{source_dir.rstrip('/')}/{name}.parque[t]"
    reader = spark.readStream.schema(BRONZE_SCHEMAS[name]).option("basePath", source_dir)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


def clean_sales_stream(raw: DataFrame) -> DataFrame:
    """Silver row rules for streamed lines, stamped with the micro-batch time."""
    return clean_sales(raw, F.current_timestamp())


def sales_to_silver(raw: DataFrame, sink: str, checkpoint: str):
    """Start the cleansing stream into ``sink``; runs until the input available now is done."""
    return (
        clean_sales_stream(raw)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )


def daily_totals(raw: DataFrame, sink: str, checkpoint: str, fold_every: int = 100):
    """Start the daily-totals stream; each micro-batch writes its updated days to ``sink/batch_id=N``.

    Every ``fold_every`` batches the current totals are written as one table, and
    readers leave out the batches before it.
    """
    clean = clean_sales_stream(raw).filter(F.col("sls_order_dt").isNotNull())
    totals = clean.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("sls_sales").cast("long")).alias("total_sales"),
        F.sum(F.col("sls_quantity").cast("long")).alias("total_quantity"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        if (batch_id + 1) % fold_every == 0:
            # One row per calendar day, in one file, so readers see all of it or nothing.
            folded = _latest_changes(batch.sparkSession, sink)
            folded.coalesce(1).write.mode("overwrite").parquet(f"{sink}/_folded/until={batch_id}")

    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _latest_changes(spark: SparkSession, sink: str) -> DataFrame:
    """For each day, the row of the latest micro-batch that updated it; batches folded before are read as one."""
    folded = recorded(spark, f"{sink}/_folded", f"{DAILY_TOTALS}, changed_in int, until int")
    until = folded.agg(F.max("until")).first()[0]
    changes = spark.read.parquet(sink).withColumnRenamed("batch_id", "changed_in")
    if until is not None:
        changes = changes.filter(F.col("changed_in") > until).unionByName(folded.filter(F.col("until") == until).drop("until"))
    measures = ["lines", "total_sales", "total_quantity"]
    latest = changes.groupBy("order_date").agg(F.max_by(F.struct(measures), "changed_in").alias("_t"), F.max("changed_in").alias("changed_in"))
    return latest.select("order_date", *[f"_t.{m}" for m in measures], "changed_in")


def latest_daily_totals(spark: SparkSession, sink: str) -> DataFrame:
    """Current totals per day."""
    return _latest_changes(spark, sink).drop("changed_in")


def sales_to_fact(raw: DataFrame, warehouse: SalesWarehouse, star: str):
    """Start the stream that cleanses sales lines, gives them surrogate keys and appends them to the fact under ``star``.

    Both dimensions are written before the first line and read from there ever
    after, so a restarted stream gives the same keys.  A micro-batch has a
    folder of its own; one that is replayed after a stop replaces itself.
    """
    spark = warehouse.spark
    if "dim_customers" not in published_gold(spark, star):
        for name in DIMENSIONS:
            full_refresh(warehouse.gold(name), table_path(star, "gold/stream", name))
        publish_gold(spark, star, "gold/stream", [*DIMENSIONS, "fact_sales"])
    products, customers = (read_table(spark, star, "gold", name) for name in DIMENSIONS)
    rows = products.count(), customers.count()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = gold.fact_sales(clean_sales(batch, dt.datetime.now()), products, customers, *rows)
        append_rows(lines, table_path(star, "gold/stream", "fact_sales"), f"batch-{batch_id}")

    return (
        raw.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{star}/_checkpoints/fact_sales")
        .trigger(availableNow=True)
        .start()
    )


def stream_sales_to_silver(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, root: str | None = None) -> DataFrame:
    """Cleanse streamed sales lines into the silver sales stream table and return it."""
    root = root or warehouse_root(spark, source_dir)
    sink, cp = f"{root}/streams/silver_sales", f"{root}/streams/_checkpoints/silver_sales"
    sales_to_silver(sales_stream(spark, source_dir), sink, cp).awaitTermination()
    return spark.read.parquet(sink)


def stream_sales_by_day(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, root: str | None = None) -> DataFrame:
    """Keep daily sales totals from streamed lines and return the current totals."""
    root = root or warehouse_root(spark, source_dir)
    sink, cp = f"{root}/streams/daily_totals", f"{root}/streams/_checkpoints/daily_totals"
    daily_totals(sales_stream(spark, source_dir), sink, cp).awaitTermination()
    return latest_daily_totals(spark, sink)


def stream_sales_to_fact(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, root: str | None = None) -> DataFrame:
    """Carry streamed sales lines into a sales fact of their own star and return it."""
    star = f"{root or warehouse_root(spark, source_dir)}/streams/star"
    sales_to_fact(sales_stream(spark, source_dir), SalesWarehouse(spark, source_dir, as_of), star).awaitTermination()
    return read_table(spark, star, "gold", "fact_sales")
