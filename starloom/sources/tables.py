"""Reading extracts and layer tables, and the table writers of the warehouse.

Tables are Parquet folders under a warehouse root: ``<root>/<layer>/<name>``.
Writers never modify a table that is being read: rewrites go to a new location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.sources.csv import read_source_csv
from starloom.sources.schemas import BRONZE_SCHEMAS


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def read_extract(spark: SparkSession, source_dir: str, name: str, schema: StructType | None = None, delivered_as: str = "parquet") -> DataFrame:
    """Scan one delivered extract (``<source_dir>/<name>.parquet``, or ``.csv``) with its declared schema."""
    schema = schema or BRONZE_SCHEMAS[name]
    if delivered_as == "csv":
        return read_source_csv(spark, f"{source_dir.rstrip('/')}/{name}.csv", schema)
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """Scan a table of one warehouse layer with all deliveries appended to it; of gold, as last published."""
    if layer == "gold":
        layer = published_gold(spark, root)[name][0]
    return spark.read.option("recursiveFileLookup", True).parquet(table_path(root, layer, name))


PUBLICATION = "table_name string, layer string, snapshot string, published_at timestamp"


def recorded(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of records; empty before the first one is written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def publish_gold(spark: SparkSession, root: str, layer: str, names: list[str], snapshot: str | None = None) -> None:
    """Make readers of these gold tables use those under ``<root>/<layer>`` from now on.

    One file records all of them, so readers switch to all at once.
    ``snapshot`` names the state of the sources that they were built from.
    """
    rows = spark.createDataFrame([(n, layer, snapshot) for n in names], "table_name string, layer string, snapshot string")
    rows.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/gold/_published")


def published_gold(spark: SparkSession, root: str) -> dict[str, tuple[str, str | None]]:
    """For each gold table, the folder it was published in last and the snapshot it was built from."""
    log = recorded(spark, f"{root.rstrip('/')}/gold/_published", PUBLICATION)
    latest = log.groupBy("table_name").agg(F.max_by(F.struct("layer", "snapshot"), "published_at").alias("last"))
    return {r["table_name"]: (r["last"]["layer"], r["last"]["snapshot"]) for r in latest.collect()}


def file_versions(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``file``, ``size`` and ``modified`` of the files at the given paths; their content isn't read."""
    of = "_metadata.file_{}"
    return spark.read.format("binaryFile").load(paths).select(F.col(of.format("path")).alias("file"), F.col(of.format("size")).alias("size"), F.col(of.format("modification_time")).alias("modified"))


def full_refresh(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``; a rerun never adds duplicates."""
    df.write.mode("overwrite").parquet(path)


def append_rows(df: DataFrame, path: str, delivery: str, columns: list[str] | None = None) -> None:
    """Insert rows into a table by column list, without touching the rows already there.

    The rows go to a folder of their own, named for their delivery, so loading
    a delivery again replaces its rows instead of repeating them.
    """
    out = df.select(*columns) if columns else df
    out.write.mode("overwrite").parquet(f"{path.rstrip('/')}/delivery-{delivery}")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` under ``name`` for SQL users, replacing an earlier view."""
    df.createOrReplaceTempView(name)
    return df


def add_load_timestamp(df: DataFrame, loaded_at: dt.datetime | Column, name: str = "dwh_create_date") -> DataFrame:
    """Stamp every row with its load time: a fixed time for a whole batch run,
    or an expression such as the micro-batch time of a stream."""
    value = loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at)
    return df.withColumn(name, value.cast("timestamp_ntz"))


def retype_column(df: DataFrame, column: str, to_type: str | Column) -> DataFrame:
    """Convert one column to another type in place in the projection (bad values become NULL)."""
    if isinstance(to_type, Column):
        new = to_type
    else:
        new = F.col(column).try_cast(to_type)
    return df.select(*[(new.alias(c) if c == column else F.col(c)) for c in df.columns])


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Drop the rows where ``predicate`` is true; rows where it is NULL stay."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))
