"""Ranking of linked lists given as tables, for lists that no task could hold.

Each round tosses a coin per element.  An element that shows heads and follows
one that shows tails is taken out, and the one before it takes over its weight:
about a quarter of the list goes, wherever its elements lie.  What one task can
hold is summed up there, and the elements taken out come back in reverse order.
Work over all rounds is a few times that of the first.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that one task ranks by itself.
IN_ONE_TASK = 50_000


def sums_along(lists: list[np.ndarray]) -> np.ndarray:
    """For elements given as id, next (-1: none) and weights: the weights' sums over all elements before each."""
    ids, after, weights = lists[0], lists[1], np.stack(lists[2:], 1)
    order = np.argsort(ids)
    follower = np.where(after < 0, -1, order[np.minimum(np.searchsorted(ids[order], after), len(ids) - 1)])
    before = np.full(len(ids), -1)
    before[follower[follower >= 0]] = np.flatnonzero(follower >= 0)
    total = np.where(before[:, None] >= 0, weights[before], 0)
    while (before >= 0).any():
        total = total + np.where(before[:, None] >= 0, total[before], 0)
        before = np.where(before >= 0, before[before], -1)
    return total


def rank_list(elements: DataFrame, weights: Sequence[str], in_one_task: int = IN_ONE_TASK) -> DataFrame:
    """``id`` and, for each of ``weights``, its sum over all elements that come before.

    ``elements`` holds ``id`` (a number from 0), ``next`` (null at the end) and
    the weights, as longs; an id occurs once and is the next of one other at
    most.  Several lists may lie in one table.  The session needs a checkpoint
    folder.
    """
    sums = [F.col(w) for w in weights]
    left = elements.select("id", F.coalesce("next", F.lit(-1)).alias("next"), *sums).checkpoint()
    taken = []
    while left.count() > in_one_task:
        heads = lambda c: F.xxhash64(c, F.lit(len(taken))) % 2 != 0
        stay = left.filter(~heads("id"))
        go = left.filter(heads("id")).select(*[F.col(c).alias(f"_{c}") for c in left.columns])
        # Those that stay meet their followers; what has no partner remains as it is.
        both = stay.join(go, F.col("next") == F.col("_id"), "full_outer").checkpoint()
        merged = [F.when(F.col("_id").isNull(), F.col(w)).when(F.col("id").isNull(), F.col(f"_{w}")).otherwise(F.col(w) + F.col(f"_{w}")).alias(w) for w in weights]
        left = both.select(F.coalesce("id", "_id").alias("id"), F.coalesce("_next", "next").alias("next"), *merged)
        taken.append(both.filter("id is not null and _id is not null").select(F.col("_id").alias("id"), F.col("id").alias("before"), *sums))

    names = ["id", *weights]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if table := [b for b in batches if b.num_rows]:
            columns = [np.concatenate([b.column(i).to_numpy() for b in table]) for i in range(2 + len(weights))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (columns[0], *sums_along(columns).T)], names=names)

    ranked = left.repartition(1).mapInArrow(rank, ", ".join(f"{n} long" for n in names))
    for level in reversed(taken):
        ranked = ranked.checkpoint()
        back = level.join(ranked.withColumnsRenamed({n: f"_{n}" for n in names}), F.col("before") == F.col("_id"))
        ranked = ranked.unionByName(back.select("id", *[(F.col(w) + F.col(f"_{w}")).alias(w) for w in weights]))
    return ranked
