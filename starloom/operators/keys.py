"""Dense surrogate keys without a single-partition window.

A global ``row_number()`` moves every row to one task.  Here the rows are
range-partitioned on the key order, sorted inside each partition and
checkpointed, which pins the partition boundaries.  Counting rows per
partition gives one row per partition; their running sum is the offset of
each partition, and the key is that offset plus the row's position inside its
partition.  The offset table is bounded by the partition count, so bringing
it to the driver and broadcasting it back is always safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpoint_dir


def _default_partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200") or "200"
    try:
        return max(1, int(conf))
    except ValueError:
        return 200


def add_surrogate_key(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column],
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows 1..N without gaps in the global order ``order_by``.

    ``order_by`` should make the order total (end it with enough columns to
    break ties), otherwise equal rows get their keys in an arbitrary order.
    The new key column is placed first.
    """
    return keyed_with_count(df, name, order_by, partitions)[0]


def keyed_with_count(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column],
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """``add_surrogate_key`` that also returns the number of rows.

    The per-partition counts (one row per partition, so bounded by the
    partition count) come to the driver, where their running sum gives each
    partition's offset; the offsets go back as a small broadcast table.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or _default_partitions(df)
    cols = df.columns
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_pos"),
    ).checkpoint(eager=True)
    counts = sorted(
        (r["_part"], r["_rows"], r["_first"])
        for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")).collect()
    )
    offsets, running = [], 0
    for part, rows, first in counts:
        offsets.append((part, first, running))
        running += rows
    table = spark.createDataFrame(offsets, "_part int, _first long, _offset long")
    key = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long")
    keyed = tagged.join(F.broadcast(table), "_part").select(key.alias(name), *cols)
    return keyed, running
