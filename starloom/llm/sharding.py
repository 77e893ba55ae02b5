"""Shards of documents along a Hilbert curve.

Each metadata dimension is cut at its quantiles into a few hundred steps.  A
Hilbert curve through the grid of all dimensions visits neighbours one after
another, so runs of the curve cover small boxes: files cut from it have
narrow value ranges in every dimension, and readers skip most of them
whichever dimension they filter on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from starloom.operators.keys import keyed_with_count
from starloom.operators.ranking import add_rows_below


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of points given as one column per dimension.

    Coordinates lie in [0, 2**bits).  Inverts and exchanges the low bits of
    the coordinates level by level, then Gray-codes and interleaves them.
    """
    x = points.astype(np.int64).copy()
    dims = x.shape[1]
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for d in range(dims):
            upper = (x[:, d] & bit) != 0
            swap = np.where(upper, 0, (x[:, 0] ^ x[:, d]) & low)
            x[:, 0] ^= np.where(upper, low, swap)
            x[:, d] ^= swap
    for d in range(1, dims):
        x[:, d] ^= x[:, d - 1]
    flip = np.zeros(len(x), np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[:, -1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip[:, None]
    index = np.zeros(len(x), np.int64)
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            index = (index << 1) | ((x[:, d] >> level) & 1)
    return index


def shard_by_curve(docs: DataFrame, dimensions: Sequence[str], shards: int = 8, id_col: str = "doc_id", text_col: str = "text", bits: int = 8) -> DataFrame:
    """One row per row of ``docs``: its id, ``size`` (UTF-8 bytes plus 1),
    ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard``.

    The rows are sorted along the curve through ``dimensions`` (numbers, dates
    or texts, which count by their rank among all rows; at most 62 // ``bits``
    of them, or the curve would be longer than a number can tell) and cut into ``shards`` runs whose row counts
    differ by one at most: the law ``rows``.  ``slot`` counts the rows of a
    shard from 0 in curve order.  ``grown_shard`` is null, as it has a meaning
    only where ids decide.  Ties follow the text's checksum, then the id, so
    copies of a text with equal metadata stay neighbours and no group of equal
    rows is tied to one task.  A null text counts as empty; nulls in a
    dimension come first; other columns are ignored.
    """
    if not 1 <= len(dimensions) * bits <= 62:
        raise ValueError(f"the curve takes 1 to {62 // bits} dimensions of {bits} bits")
    steps = (1 << bits) - 1
    text = F.coalesce(F.col(text_col), F.lit(""))
    measures = [F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("crc")]
    slim = docs.select(*measures, *[F.col(c).alias(f"v{i}") for i, c in enumerate(dimensions)])
    for i in range(len(dimensions)):
        if isinstance(slim.schema[f"v{i}"].dataType, StringType):
            slim = add_rows_below(slim, f"v{i}", f"r{i}").drop(f"v{i}").withColumnRenamed(f"r{i}", f"v{i}")
        elif isinstance(slim.schema[f"v{i}"].dataType, DateType):
            slim = slim.withColumn(f"v{i}", F.unix_date(f"v{i}"))
    slim = slim.select("id", "size", "crc", *[F.coalesce(F.col(f"v{i}").cast("double"), F.lit(-math.inf)).alias(f"d{i}") for i in range(len(dimensions))])
    cuts = slim.agg(*[F.percentile_approx(f"d{i}", [k / steps for k in range(1, steps)], 10 * steps).alias(f"d{i}") for i in range(len(dimensions))]).first()
    edges = [np.unique(np.array(c or [], float)) for c in cuts]  # a few hundred numbers per dimension

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            grid = np.stack([np.searchsorted(e, b.column(3 + i).to_numpy(), "right") for i, e in enumerate(edges)], axis=1)
            yield pa.RecordBatch.from_arrays([*b.columns[:3], pa.array(hilbert_index(grid, bits), pa.int64())], names=["id", "size", "crc", "curve"])

    kind = docs.schema[id_col].dataType.simpleString()
    placed = slim.mapInArrow(place, f"id {kind}, size long, crc long, curve long")
    numbered, rows = keyed_with_count(placed, "place", [F.col(c) for c in ("curve", "crc", "id", "size")])
    rank = F.col("place") - 1
    shard = F.expr(f"(place - 1) * {shards} div {max(rows, 1)}")
    first = F.expr(f"(shard * {max(rows, 1)} + {shards - 1}) div {shards}")
    return numbered.select("id", "size", "crc", rank.alias("rank"), shard.alias("shard"), "place").select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        (F.col("rank") - first).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight shards of all documents by source, language and length."""
    return shard_by_curve(spark.read.parquet(f"{sf_dir}/documents.parquet"), ["source", "lang", "n_chars"])
