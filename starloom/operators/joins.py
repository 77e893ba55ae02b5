"""Joins of the star schema, written for skewed keys.

* ``enrich`` is a chain of left joins from a master table.
* ``left_lookup`` joins a large table to a lookup table.  The lookup is
  broadcast only after its rows and bytes have been checked against bounds; above
  the bound the join shuffles, and keys that hold a large share of the large
  side (and its NULL keys, which never match) are salted across several tasks
  while the matching lookup rows are replicated once per salt.
* ``left_lookup_ids`` is the same join for integer keys.  A lookup too large to
  broadcast is packed first, a bit per key, so the large table rarely shuffles.
* ``missing_keys`` is an anti join that counts the keys it leaves.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, IntegralType, StructField, StructType

# A lookup with at most this many rows and bytes is broadcast.  The session
# setting below overrides the number of rows.
BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 128 << 20
BROADCAST_ROWS_CONF = "spark.starloom.broadcastRows"

# Keys holding more than this share of the large side, or than an average partition, are split over salts.
HOT_KEY_SHARE = 0.01
MAX_HOT_KEYS = 100

# Rows meet all intervals of their key if no key has more than this many, one for each day of a month.
FEW_INTERVALS = 31


def enrich(master: DataFrame, lookups: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Left-join each ``(lookup, master_key, lookup_key)`` to the master in turn.

    Every master row is kept and a repeated lookup key fans out; each step is
    a ``left_lookup`` (size-checked broadcast or salted shuffle).
    """
    out = master
    for lookup, master_key, lookup_key in lookups:
        out = left_lookup(out, lookup, master_key, lookup_key)
    return out


def fits_broadcast(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has at most ``rows`` rows, which take at most ``BROADCAST_BYTES``."""
    sizes = [F.coalesce(F.octet_length(f.name), F.lit(0)) if f.dataType.typeName() == "string" else F.lit(0) for f in df.schema.fields]
    count, text = df.agg(F.count("*"), F.coalesce(F.sum(sum(sizes, F.lit(0)).cast("long")), F.lit(0))).first()
    return count <= rows and text + 8 * len(sizes) * count <= BROADCAST_BYTES


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE, limit: int = MAX_HOT_KEYS) -> tuple[list[tuple], int]:
    """Non-NULL key values holding more than ``share`` of the rows, with their
    row counts, and the total row count.

    One query: key counts are a partial aggregate, the total is a scalar
    subquery over the same counts, and at most ``limit`` values reach the
    driver (a top-k), so the list is bounded whatever the data.
    """
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counted.select(F.sum("_n")).scalar()
    top = (
        counted.filter(F.col(key).isNotNull() & (F.col("_n") > total * F.lit(share)))
        .select(key, "_n", total.alias("_total"))
        .orderBy(F.col("_n").desc())
        .limit(limit)
        .collect()
    )
    return [(r[0], r[1]) for r in top], (top[0]["_total"] if top else 0)


def _shuffle_partitions(df: DataFrame) -> int:
    try:
        return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200") or "200"))
    except ValueError:
        return 200


def _broadcast_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(BROADCAST_ROWS)) or BROADCAST_ROWS)


def left_lookup(
    big: DataFrame,
    lookup: DataFrame,
    big_key: str,
    lookup_key: str,
    extra: Callable[[DataFrame, DataFrame], Column] | None = None,
    broadcast_rows: int | None = None,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Left join ``big`` to ``lookup`` on ``big_key == lookup_key`` (plus ``extra``).

    Every ``big`` row is kept; several matches multiply it.  The lookup's key
    column is dropped from the output.  ``lookup_rows`` is the lookup's row
    count when it is already known; otherwise it is checked with a bounded
    count.  The broadcast bound is ``broadcast_rows``, else the session
    setting ``spark.starloom.broadcastRows``, else two million rows.
    """
    if broadcast_rows is None:
        broadcast_rows = _broadcast_rows(big)
    small_enough = lookup_rows <= broadcast_rows if lookup_rows is not None else fits_broadcast(lookup, broadcast_rows)
    if small_enough:
        small = F.broadcast(lookup)
        cond = big[big_key] == small[lookup_key]
        if extra is not None:
            cond = cond & extra(big, small)
        return big.join(small, cond, "left").drop(small[lookup_key])
    return salted_left_join(big, lookup, big_key, lookup_key, extra)


def left_lookup_ids(big: DataFrame, lookup: DataFrame, big_key: str, lookup_key: str, serial: str | None = None, lookup_rows: int | None = None) -> DataFrame:
    """``left_lookup`` for integer keys; the rows of ``lookup`` must differ.

    Unless ``lookup_rows`` is known to be small, the lookup is packed: 64
    neighbouring keys with equal columns take one row, with a bit for each.
    ``serial`` names an integer column that mostly rises with the key, such as
    a surrogate key; the row keeps its first value, and counting bits gives the
    others.  Dense keys thus take about a 64th of the rows, which can be
    broadcast; scattered ones take as many as before, and the join shuffles.
    """
    if lookup_rows is not None and lookup_rows <= _broadcast_rows(big):
        return left_lookup(big, lookup, big_key, lookup_key, lookup_rows=lookup_rows)
    place = lambda key: key.cast("long").bitwiseAND(F.lit(63)).cast("int")
    bit = lambda key: F.call_function("shiftleft", F.lit(1).cast("long"), place(key))
    before = lambda mask, key: F.bit_count(mask.bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), place(key)))))
    block = lambda key: F.shiftright(key.cast("long"), 6)

    own, added = F.col(lookup_key), [c for c in lookup.columns if c != lookup_key]
    rows = lookup.filter(own.isNotNull()).withColumn("_lblock", block(own))
    if serial:
        rows = rows.withColumn("_present", F.bit_or(bit(own)).over(Window.partitionBy("_lblock")))
        rows = rows.withColumn(serial, F.col(serial) - before(F.col("_present"), own))
    packed = rows.groupBy("_lblock", *(["_present"] if serial else []), *added).agg(F.bit_or(bit(own)).alias("_holders"))
    found = left_lookup(big.withColumn("_block", block(F.col(big_key))), packed, "_block", "_lblock", extra=lambda b, v: v["_holders"].bitwiseAND(bit(b[big_key])) != 0)
    if serial:
        found = found.withColumn(serial, F.col(serial) + before(F.col("_present"), F.col(big_key)))
    return found.select(*big.columns, *added)


def salted_left_join(
    big: DataFrame,
    lookup: DataFrame,
    big_key: str,
    lookup_key: str,
    extra: Callable[[DataFrame, DataFrame], Column] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Shuffle left join that splits hot keys and NULL keys over many tasks.

    A hot key holding ``n`` of ``total`` rows is split into
    ``ceil(n * partitions / total)`` salts, so each piece is about the size of
    an average partition; its lookup rows are replicated once per salt.  Rows
    take their salt from their position, so even a group of identical copies
    spreads out, and any salt finds the replicated lookup rows, which keeps the
    join exact however a retried task numbers its rows.  NULL keys never
    match, so they are spread over every partition without replication.
    Other keys keep salt 0 and join as usual.
    """
    parts = partitions or _shuffle_partitions(big)
    # A key is hot when it holds more than an average partition; at most ``parts`` keys do.
    hot, total = hot_keys(big, big_key, min(HOT_KEY_SHARE, 1 / parts), max(MAX_HOT_KEYS, parts))
    salts = {k: max(2, min(parts, math.ceil(n * parts / total))) for k, n in hot}
    position = F.monotonically_increasing_id()
    schema = StructType([StructField("_hot", big.schema[big_key].dataType), StructField("_salts", IntegerType())])
    hot_table = F.broadcast(big.sparkSession.createDataFrame(list(salts.items()), schema))  # at most one row per partition
    salted_big = big.join(hot_table, F.col(big_key) == F.col("_hot"), "left")
    spread = F.when(F.col(big_key).isNull(), F.lit(parts)).otherwise(F.coalesce("_salts", F.lit(1)))
    salted_big = salted_big.withColumn("_salt", F.pmod(position, spread).cast("long")).drop("_hot", "_salts")
    salted_lookup = lookup.join(hot_table, F.col(lookup_key) == F.col("_hot"), "left")
    salted_lookup = salted_lookup.withColumn("_lsalt", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_salts", F.lit(1)).cast("long") - 1))).drop("_hot", "_salts")
    cond = (salted_big[big_key] == salted_lookup[lookup_key]) & (salted_big["_salt"] == salted_lookup["_lsalt"])
    if extra is not None:
        cond = cond & extra(salted_big, salted_lookup)
    joined = salted_big.join(salted_lookup, cond, "left")
    return joined.drop(salted_lookup[lookup_key]).drop("_salt", "_lsalt")


def interval_lookup(
    big: DataFrame,
    intervals: DataFrame,
    big_key: str,
    point: str,
    lookup_key: str,
    start: str,
    end: str,
) -> DataFrame:
    """Left join each ``big`` row to the intervals of its key that contain its point.

    An interval matches when ``lookup_key == big_key``, ``start <= point`` and
    ``end`` is NULL or ``end >= point``; rows without a match (a NULL point
    included) keep NULL interval columns.  The result is exact for any
    intervals; the bound on candidates below holds when the intervals of one
    chain do not overlap, as rebuilt validity ranges do.

    Empty intervals (end before start) can never match and are dropped.  While
    no key has more than ``FEW_INTERVALS`` others, rows join on the key plus the
    containment test, so the lookup stays as small as the intervals.  Otherwise
    no step pairs every row of a key with every interval of that key:
    closed intervals are split into the calendar months they cover; each
    open-ended interval is paired only with the distinct months in which its
    key has rows.  Rows then join on (key, month) plus the containment test,
    so each row meets at most one interval per day of its month and chain,
    whatever the size of the key, and the join itself is a ``left_lookup``
    (size-checked broadcast or salted shuffle).
    """
    month = F.trunc(F.col(point), "month")

    def bucket_of(key: Column, m: Column) -> Column:
        return F.when(key.isNotNull() & m.isNotNull(), F.concat(key.cast("string"), F.lit("|"), m.cast("string")))

    def contains(b: DataFrame, v: DataFrame) -> Column:
        return (v[start] <= b[point]) & (v[end].isNull() | (v[end] >= b[point]))

    usable = intervals.filter(F.col(end).isNull() | (F.col(end) >= F.col(start)))
    most = usable.filter(F.col(lookup_key).isNotNull()).groupBy(lookup_key).agg(F.count("*").alias("_n")).agg(F.max("_n")).first()[0]
    if (most or 0) <= FEW_INTERVALS:
        return left_lookup(big, usable, big_key, lookup_key, extra=contains)

    first = F.trunc(F.col(start), "month")
    closed = usable.filter(F.col(end).isNotNull()).withColumn(
        "_month", F.explode(F.sequence(first, F.trunc(F.col(end), "month"), F.expr("interval 1 month")))
    )
    sale_months = (
        big.select(F.col(big_key).alias("_sale_key"), month.alias("_month"))
        .filter(F.col("_sale_key").isNotNull() & F.col("_month").isNotNull())
        .distinct()
    )
    opened = usable.filter(F.col(end).isNull())
    open_rows = sale_months.join(opened, sale_months["_sale_key"] == opened[lookup_key], "inner").filter(
        F.col("_month") >= F.trunc(F.col(start), "month")
    ).drop("_sale_key")
    lookup = closed.unionByName(open_rows).withColumn("_lbucket", bucket_of(F.col(lookup_key), F.col("_month")))
    lookup = lookup.drop("_month", lookup_key)
    probe = big.withColumn("_bucket", bucket_of(F.col(big_key), month))
    return left_lookup(probe, lookup, "_bucket", "_lbucket", extra=contains).drop("_bucket")


def missing_keys(
    child: DataFrame, parent: DataFrame, child_key: Column | str, parent_key: Column | str
) -> DataFrame:
    """Child keys that match no parent key, with the number of child rows holding each.

    NULL child keys are skipped; a NULL parent key hides nothing.  Only missing
    keys are counted, so no task holds the keys that are found.
    """
    ck = F.col(child_key) if isinstance(child_key, str) else child_key
    pk = F.col(parent_key) if isinstance(parent_key, str) else parent_key
    keys = child.filter(ck.isNotNull()).select(ck.alias("_key"))
    parents = parent.filter(pk.isNotNull()).select(pk.alias("_parent"))
    if all(isinstance(df.schema[0].dataType, IntegralType) for df in (keys, parents)):
        known = left_lookup_ids(keys, parents.distinct().withColumn("_known", F.lit(True)), "_key", "_parent")
        missing = known.filter(F.col("_known").isNull())
    else:
        small = F.broadcast(parents) if fits_broadcast(parents, _broadcast_rows(child)) else parents
        missing = keys.join(small, F.col("_key") == F.col("_parent"), "left_anti")
    return missing.groupBy(F.col("_key").alias("missing_key")).agg(F.count(F.lit(1)).alias("rows"))
