"""Items that occur together in baskets, counted without ever holding a large basket in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import left_lookup
from starloom.session import checkpoint_dir

#: Baskets of more items than this are dealt into blocks of about this many.
BLOCK_ITEMS = 100


def _pairs_in(members: Column) -> Column:
    """All pairs (a before b) of a sorted array of ``item`` and ``block``."""
    return F.flatten(F.transform(members, lambda x, i: F.transform(F.slice(members, i + 2, F.size(members)), lambda y: F.struct(x.alias("x"), y.alias("y")))))


def items_together(lines: DataFrame, basket: str, item: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``item_a``, ``item_b``, ``together``, ``baskets_a``, ``baskets_b`` and ``lift`` of all pairs that share a basket.

    A basket holds an item once, however many lines repeat it; rows without a
    basket or an item are left out.  ``item_a`` is the lesser one.  ``lift``
    compares ``together`` with what independent items would give.

    The items of a basket are paired inside one row.  A basket of n items above
    ``block_items`` is dealt into blocks, and each pair of blocks is a row of
    its own, so even one huge basket spreads over many tasks.
    """
    checkpoint_dir(lines.sparkSession)
    held = lines.filter(F.col(basket).isNotNull() & F.col(item).isNotNull()).select(F.col(basket).alias("basket"), F.col(item).alias("item")).distinct().checkpoint()
    sizes = held.groupBy("basket").agg(F.count("*").alias("n"))
    n_baskets, n_large = sizes.agg(F.count("*"), F.count_if(F.col("n") > block_items)).first()
    dealt = held.withColumn("blocks", F.lit(1))
    if n_large:
        large = sizes.filter(F.col("n") > block_items).select(F.col("basket").alias("_large"), F.ceil(F.col("n") / block_items).cast("int").alias("_blocks"))
        dealt = left_lookup(dealt, large, "basket", "_large", lookup_rows=n_large).withColumn("blocks", F.coalesce("_blocks", "blocks"))
    dealt = dealt.withColumn("block", F.pmod(F.hash("item"), F.col("blocks")))
    rows = dealt.select("basket", "item", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    rows = rows.groupBy("basket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(F.sort_array(F.collect_list(F.struct("item", "block"))).alias("members"))
    pairs = rows.filter(F.size("members") > 1).select("low", "high", F.explode(_pairs_in(F.col("members"))).alias("p"))
    # Between two blocks only the pairs that cross count; those inside a block have a row of their own.
    pairs = pairs.filter((F.col("low") == F.col("high")) | (F.col("p.x.block") != F.col("p.y.block")))
    together = pairs.groupBy(F.col("p.x.item").alias("item_a"), F.col("p.y.item").alias("item_b")).agg(F.count("*").alias("together"))
    single = held.groupBy("item").agg(F.count("*").alias("baskets")).checkpoint()
    n_items = single.count()
    for side in ("a", "b"):
        counts = single.select(F.col("item").alias("_item"), F.col("baskets").alias(f"baskets_{side}"))
        together = left_lookup(together, counts, f"item_{side}", "_item", lookup_rows=n_items)
    lift = F.col("together").cast("double") * n_baskets / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return together.select("item_a", "item_b", "together", "baskets_a", "baskets_b", lift.alias("lift"))
