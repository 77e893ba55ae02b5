"""Ranks over a whole table without a window that holds it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import left_lookup
from starloom.session import checkpoint_dir


def add_rows_below(df: DataFrame, value: str, name: str) -> DataFrame:
    """Adds the number of rows with a strictly lower ``value``; NULL is the lowest of all.

    Rows are counted per distinct value first.  The values are cut into ranges,
    each range sums up its counts by itself, and one total per range passes
    through the driver to shift the next ones.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    order = F.col(value).asc_nulls_first()
    counted = df.groupBy(value).agg(F.count("*").alias("n"))
    ranges = counted.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), order).withColumn("part", F.spark_partition_id()).checkpoint()
    totals = sorted(map(tuple, ranges.groupBy("part").agg(F.sum("n"), F.count("*")).collect()))
    offsets, below = [], 0
    for part, rows, _ in totals:
        offsets.append((part, below))
        below += rows
    before = Window.partitionBy("part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    shifts = F.broadcast(spark.createDataFrame(offsets, "part int, shift long"))
    ranks = ranges.join(shifts, "part").select(F.col(value).alias("_value"), (F.coalesce(F.sum("n").over(before), F.lit(0)) + F.col("shift")).alias(name))
    ranked = left_lookup(df, ranks.filter("_value is not null"), value, "_value", lookup_rows=sum(t[2] for t in totals))
    return ranked.withColumn(name, F.coalesce(name, F.lit(0)))
