"""Deduplication and version-range operators.

Both are written so that a hot key cannot pin the job to one task:
``dedupe_latest`` is a ``row_number() == 1`` filter, which Spark plans with a
partial group limit *before* the shuffle, and ``close_validity`` collapses
repeated rows into counted versions and links each version to the next one
through a dense numbering instead of a window over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import add_surrogate_key


def dedupe_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first in ``order_by`` (e.g. newest date first,
    then tie-breakers).  Spark applies the limit per key on the map side, so a
    key with millions of rows ships only one row per task through the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def replicate_rows(df: DataFrame, count_col: str, index_col: str = "_copy", chunk: int = 65536) -> DataFrame:
    """Turn a counted row back into ``count`` rows numbered 1..count in ``index_col``.

    Rows with small counts explode in place.  Rows whose count exceeds
    ``chunk`` are first cut into chunk descriptors that are hash-distributed,
    so a row repeated a billion times is regenerated by many tasks.
    """
    n = F.col(count_col)
    small = df.filter(n <= chunk).withColumn(index_col, F.explode(F.sequence(F.lit(1), n.cast("long"))))
    big = (
        df.filter(n > chunk)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.call_function("div", n.cast("long") - 1, F.lit(chunk)))))
        .repartition("_chunk")
        .withColumn(
            index_col,
            F.explode(
                F.sequence(
                    F.col("_chunk") * chunk + 1,
                    F.least((F.col("_chunk") + 1) * chunk, n.cast("long")),
                )
            ),
        )
        .drop("_chunk")
    )
    return small.unionByName(big)


def close_validity(
    df: DataFrame,
    key: str,
    start: str,
    tie: str,
    end_name: str,
    start_as_date: bool = True,
) -> DataFrame:
    """Rebuild validity ranges: within each key, ordered by ``start`` then ``tie``,
    a row ends one day before the next row's start; the last row's end is NULL.

    Repeated rows are consecutive, so all but one copy of a repeated row end the
    day before their own start.  Copies are first counted (a partial aggregate
    on the map side).  The distinct versions are then numbered densely in
    (key, start, tie) order, and each version meets the version numbered one
    higher through an equi-join on that number: no window partition holds a
    whole key, so a key with a third of all versions still spreads over many
    tasks.  Finally the copies are regenerated, keeping every input row.
    """
    cols = df.columns
    versions = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    order = [F.col(key).asc_nulls_first(), F.col(start).asc_nulls_first(), F.col(tie).asc_nulls_first()]
    numbered = add_surrogate_key(versions, "_seq", order)
    following = numbered.select(
        (F.col("_seq") - 1).alias("_seq"), F.col(key).alias("_next_key"), F.col(start).alias("_next_start")
    )
    linked = numbered.join(following, "_seq", "left").withColumn(
        "_next", F.when(F.col("_next_key").eqNullSafe(F.col(key)), F.col("_next_start"))
    )
    rows = replicate_rows(linked.drop("_seq", "_next_key", "_next_start"), "_copies")
    start_d = F.col(start).cast("date")
    end = F.when(F.col("_copy") < F.col("_copies"), F.date_sub(start_d, 1)).otherwise(
        F.date_sub(F.col("_next").cast("date"), 1)
    )
    out = rows.withColumn(end_name, end)
    if start_as_date:
        out = out.withColumn(start, start_d)
    keep = [c for c in cols if c != end_name]
    return out.select(*keep, end_name)
