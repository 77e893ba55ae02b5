"""Near-duplicate vectors by cosine, within cells of a spherical k-means.

A vector belongs to the cell of its most similar centre.  Near the border of
another cell it also visits that one: whenever its distance to the border is
at most the distance that two linked vectors can have.  So both vectors of any
linked pair meet in the cells of both, and every pair is found, whatever the
centres are.  Cells are compared in blocks of bounded size as matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.session import checkpoint_dir

#: At most this many vectors are sampled, by a hash of their ids, to place the centres.
SAMPLE_VECTORS = 20_000
#: Vectors per cell aimed at, and per side of a compared block.
CELL, BLOCK = 2000, 1500


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spherical_centres(x: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Unit centres of ``k`` cells of unit vectors; a cell that runs empty keeps its centre."""
    centres = x[np.linspace(0, len(x) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        cell = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, x)
        size = np.linalg.norm(sums, axis=1)
        centres[size > 1e-9] = sums[size > 1e-9] / size[size > 1e-9, None]
    return np.unique(centres, axis=0)


def groups_of(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and each column reaches through the links of a block."""
    r, c = np.nonzero(linked)
    by_row, by_column = np.flatnonzero(np.r_[True, r[1:] != r[:-1]]), np.argsort(c, kind="stable")
    r2, c2 = r[by_column], c[by_column]
    column_starts = np.flatnonzero(np.r_[True, c2[1:] != c2[:-1]])
    rows, columns = rows.copy(), columns.copy()
    while len(r):
        before = columns.copy()
        rows[r[by_row]] = np.minimum(rows[r[by_row]], np.minimum.reduceat(columns[c], by_row))
        columns[c2[column_starts]] = np.minimum(columns[c2[column_starts]], np.minimum.reduceat(rows[r2], column_starts))
        if (columns == before).all():
            break
    return rows, columns


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links`` (other vectors with the
    same label and at least this cosine), ``component_id`` (the smallest id
    reachable by links, its own included) and ``kept`` (whether that is its own).

    Vectors with a null label or id, and those that are null, empty, zero or
    hold null or non-finite numbers, are linked with nothing; so are vectors of
    different lengths.  Equal vectors are compared once and count as often as
    they occur.  Ids must be integers; other columns are ignored.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & ~odd & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    classes = rows.filter("usable").groupBy("label", "v").agg(F.min("id").alias("class"), F.count("*").alias("copies")).checkpoint()

    total = classes.count()
    sample = classes.select("label", "v", "class").orderBy(F.xxhash64("class"), "class").limit(SAMPLE_VECTORS).select("label", "v").toPandas()
    centres = {}
    for (label, size), part in sample.groupby(["label", sample["v"].map(len)]) if len(sample) else ():
        k = min(len(part) // 8, -(-len(part) * total // (len(sample) * CELL)))
        if k > 1:
            centres[label, size] = spherical_centres(unit(np.stack(part["v"])), k)
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-9

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            labels, data = b.column(0).to_pylist(), b.column(1)
            ends, flat = data.offsets.to_numpy(), data.values.to_numpy()
            sizes = np.diff(ends)
            out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for kind in set(zip(labels, sizes.tolist(), strict=True)):
                at = np.array([i for i, x in enumerate(zip(labels, sizes.tolist(), strict=True)) if x == kind])
                if kind not in centres:
                    out.append((at, np.zeros(len(at), int), np.ones(len(at), bool)))
                    continue
                c = centres[kind]
                near = unit(flat[ends[at][:, None] + np.arange(kind[1])]) @ c.T
                own = near.argmax(axis=1)
                apart = np.linalg.norm(c[:, None] - c[None], axis=2) + np.eye(len(c))
                visits = (near[np.arange(len(at)), own][:, None] - near) / apart[own] <= reach
                i, cell = np.nonzero(visits)
                out.append((at[i], cell, cell == own[i]))
            at, cell, own = (np.concatenate(x) for x in zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays([*b.take(pa.array(at)).columns, pa.array(cell.astype("i4")), pa.array(own)], names=["label", "v", "class", "copies", "cell", "own"])

    members = classes.mapInArrow(assign, "label string, v array<double>, class long, copies long, cell int, own boolean")
    members = members.withColumn("size", F.size("v")).checkpoint()
    cells = ["label", "size", "cell"]
    sizes = members.groupBy(cells).agg(F.ceil(F.sum(F.col("own").cast("int")) / BLOCK).cast("int").alias("rows"), F.ceil(F.count("*") / BLOCK).cast("int").alias("columns"))
    # Every own vector as a row meets every vector of the cell as a column, in blocks.
    place = lambda n: F.pmod(F.xxhash64("class"), F.col(n)).cast("int")
    placed = members.join(sizes.filter("rows > 0"), cells)
    whole = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    as_rows = placed.filter("own").select(*cells, "v", "class", "copies", F.lit(True).alias("row"), place("rows").alias("r"), F.explode(whole("columns")).alias("c"))
    as_columns = placed.select(*cells, "v", "class", "copies", F.lit(False).alias("row"), F.explode(whole("rows")).alias("r"), place("columns").alias("c"))

    def compare(block: pa.Table) -> pa.Table:
        data = block.column("v").combine_chunks()
        x = unit(data.values.to_numpy()[data.offsets.to_numpy()[0] :][: block.num_rows * block.column("size")[0].as_py()].reshape(block.num_rows, -1))
        row, ids, copies = (block.column(n).to_numpy() for n in ("row", "class", "copies"))
        row = row.astype(bool)
        linked = x[row] @ x[~row].T >= cosine
        near_rows, near_columns = groups_of(linked, ids[row], ids[~row])
        n = linked @ copies[~row]
        return pa.table({"class": np.r_[ids[row], ids[~row]], "n_links": np.r_[n, np.zeros(len(near_columns), np.int64)].astype(np.int64), "near": np.r_[near_rows, near_columns]})

    found = as_rows.unionByName(as_columns).groupBy(*cells, "r", "c").applyInArrow(compare, "class long, n_links long, near long").groupBy("class", "near").agg(F.sum("n_links").alias("n_links")).checkpoint()
    counts = found.groupBy("class").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(found, "class", "near").withColumnRenamed("node", "class")
    of_class = classes.join(counts, "class").join(components, "class", "left").select("label", "v", F.lit(True).alias("usable"), "n_links", F.coalesce("component", "class").alias("component"))
    joined = rows.join(of_class, ["label", "v", "usable"], "left")
    component = F.coalesce("component", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce(F.col("n_links") - 1, F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings of the same label."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
