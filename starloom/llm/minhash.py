"""Near-duplicate documents by word shingles.

Every document gets a signature of b-bit minhashes.  Two documents are
candidates if their signatures differ in few places, which a multi-index join
finds: a signature is split into chunks, and by the pigeonhole principle two
signatures that differ in less than twice as many places as there are chunks
differ in at most one place of some chunk.  So each chunk is looked up once
per place that may be wrong, with that place left out.

The documents of one key gather around its leader, the one that shares most
with others.  As a leader heads most keys of its group, a document belongs to
few circles though it has many keys.  Each document is compared with its
leaders first, and what isn't linked to a leader with the rest of the circle,
in blocks of bounded size that hold the full sets of shingles.  A block gives
no more links than it has documents, so no step writes out the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.hashing import FACTOR, SpanHasher, mix
from starloom.llm.storage import stored

#: Chunks of a signature, and 16-bit minhashes in each.
CHUNKS, PLACES = 10, 5
#: Documents in one half of a block; one of that many shingles counts as two, one of twice as many as three.
BLOCK, LONG = 125, 2000
#: Sides of a block: rows of one are compared with those of the other, rows of BOTH with each other.
ONE, OTHER, BOTH = 0, 1, 2
#: Up to so many documents with candidates (about 100 bytes each) are broadcast; beyond, both sides are shuffled.
BROADCAST_ROWS = 300_000
#: All minhashes of a document, and how many of them two linked ones share at least. At a
#: similarity of 0.75 they share 72 on average, and less than 55 once in some ten thousand cases.
MARKS, LEAST_EQUAL = 96, 55
LEAST_PERCENT = 75  # the similarity that the chunks and the bound above are made for
SEEDS = mix(np.arange(1, 2 * MARKS + 1, dtype=np.uint64) * np.uint64(FACTOR))
FLIPS, FACTORS = SEEDS[:MARKS, None], SEEDS[MARKS:, None] | np.uint64(1)


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; of a shorter text, of all its words."""
    words = text.encode().lower().split()  # bytes: only A-Z change case, only ASCII white space splits
    if not words:
        return np.zeros(0, np.uint64)
    data = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    starts, ends = np.r_[0, spaces + 1], np.r_[spaces, len(data)]
    size = min(size, len(words))
    return np.unique(SpanHasher(data).spans(starts[: len(starts) - size + 1], ends[size - 1 :]))


def signature(shingles: np.ndarray, places: int = MARKS) -> np.ndarray:
    """The first ``places`` 16-bit minhashes of a non-empty set."""
    least = np.full(places, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(least, ((shingles[at : at + 2048] ^ FLIPS[:places]) * FACTORS[:places]).min(axis=1), out=least)
    return mix(least) >> np.uint64(48)


def chunk_keys(marks: np.ndarray) -> np.ndarray:
    """For each chunk and each place in it, a hash of the chunk without that place."""
    marks = marks.reshape(-1, CHUNKS, PLACES)
    keys = [np.zeros(marks.shape[:2], np.uint64) for _ in range(PLACES)]
    for wrong in range(PLACES):
        for place in range(PLACES):
            if place != wrong:
                keys[wrong] = keys[wrong] << np.uint64(16) | marks[:, :, place]
        keys[wrong] = mix(mix(keys[wrong]) + (np.arange(CHUNKS) * PLACES + wrong + 1).astype(np.uint64))
    return np.stack(keys, axis=2).reshape(len(marks), -1).view(np.int64)


def marks_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, MARKS)


def alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    if len(x) > len(y):
        x, y = y, x
    if 100 * len(x) < percent * len(y):
        return False
    both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
    return 100 * both >= percent * (len(x) + len(y) - both)


def links_in_block(rows: pa.Table, percent: int) -> pa.Table:
    """Links that join the documents of a block; none between those that others have joined already."""
    node, component, side = (rows.column(n).to_numpy().copy() for n in ("class", "component", "side"))
    marks, sets = marks_of(rows.column("marks")), [np.frombuffer(x, np.uint64) for x in rows.column("shingles").to_pylist()]
    found = []
    for i in range(len(node) - 1):
        later = i + 1 + np.flatnonzero((component[i + 1 :] != component[i]) & ((side[i + 1 :] != side[i]) | (side[i] == BOTH)))
        for j in later[(marks[later] == marks[i]).sum(axis=1) >= LEAST_EQUAL]:
            if component[i] != component[j] and alike(sets[i], sets[j], percent):
                found.append(sorted((node[i], node[j])))
                component[component == component[j]] = component[i]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def near_duplicates(docs: DataFrame, percent: int = 75, shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles``, ``component_id`` (the
    smallest id reachable by links, its own included) and ``kept`` (whether that
    is its own).

    Two documents are linked if their sets of shingles share at least
    ``percent`` of their union.  Words are runs of anything but ASCII white
    space, A-Z in lower case.  A document without words is linked with nothing.
    Documents with equal sets are found by a hash of the set and go on as one.
    Rows that share an id are one document to the links.  A null id stays
    unlinked and kept.  Other columns are ignored.  Of pairs at exactly
    ``percent``, less than one in ten thousand escapes the signatures, of more
    alike ones far fewer.

    Ids must be integers, and ``percent`` 75 or more, as the signatures are made for that.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"percent must be {LEAST_PERCENT} at least: signatures would miss many pairs that are less alike")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = [shingle_set(t, shingle_words) for t in b.column(1).to_pylist()]
            keys = [chunk_keys(signature(s, CHUNKS * PLACES))[0] if len(s) else None for s in sets]
            sums = [[int(mix(s ^ np.uint64(seed)).sum(dtype=np.uint64).view(np.int64)) for s in sets] for seed in (1, 2)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([len(s) for s in sets], pa.int64()), *[pa.array(x, pa.int64()) for x in sums], pa.array(keys, pa.list_(pa.int64()))], names=["id", "n_shingles", "s1", "s2", "keys"])

    described = stored(texts.mapInArrow(describe, "id long, n_shingles long, s1 long, s2 long, keys array<long>"))
    classes = described.filter("n_shingles > 0").groupBy("s1", "s2").agg(F.min("id").alias("class"), F.first("keys").alias("keys"), F.first("n_shingles").alias("size")).filter("class is not null")

    # Keys that at least two classes share.
    keyed = classes.select("class", F.expr(f"1 + size div {LONG}").alias("load"), F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").checkpoint()
    keyed = keyed.join(shared, "key").checkpoint()
    # The original of many copies meets them under most of its keys, so it leads these.
    known = keyed.groupBy("class").agg(F.sum("n").alias("met")).checkpoint()
    lookup = F.broadcast if known.count() <= BROADCAST_ROWS else lambda df: df  # for tables with one row per class at most
    leaders = keyed.join(lookup(known), "class").groupBy("key").agg(F.max(F.struct("met", "class"))["class"].alias("leader")).checkpoint()
    circles = keyed.join(leaders, "key").filter("class != leader").groupBy("leader", "class").agg(F.max("load").alias("load")).checkpoint()

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [(i, s) for i, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True) if len(s := shingle_set(t, shingle_words))]
            columns = [[i for i, _ in rows], [int(mix(s).sum(dtype=np.uint64).view(np.int64)) for _, s in rows], [signature(s).astype(np.uint8).tobytes() for _, s in rows], [s.tobytes() for _, s in rows]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()), strict=True)], names=["class", "digest", "marks", "shingles"])

    sets = stored(texts.join(lookup(known.select(F.col("class").alias("id"))), "id", "left_semi").mapInArrow(sets_of, "class long, digest long, marks binary, shingles binary").dropDuplicates(["class", "digest"]).drop("digest"))

    def links_of(dealt: DataFrame) -> DataFrame:
        return dealt.join(sets.hint("merge"), "class").groupBy("block").applyInArrow(lambda rows: links_in_block(rows, percent), "a long, b long").distinct().checkpoint()

    # Leaders against their circles.
    number = lambda parts: F.pmod(F.xxhash64("class"), F.greatest(parts, F.lit(1))).cast("int")
    halves = lambda load: F.ceil(F.coalesce(F.sum(load), F.lit(0)) / BLOCK).cast("int")
    parts = circles.groupBy("leader").agg(halves("load").alias("parts")).checkpoint()
    members = circles.join(lookup(parts), "leader").select("leader", "class", number("parts").alias("part"), F.lit(OTHER).alias("side"))
    heads = parts.select("leader", F.col("leader").alias("class"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(ONE).alias("side"))
    to_leaders = links_of(heads.unionByName(members).select("class", F.col("class").alias("component"), "side", F.xxhash64("leader", "part").alias("block")))

    # The others of each circle against all of it.  Parts of those linked to the
    # leader come last and don't meet each other.
    ends = [F.least("leader", "class").alias("a"), F.greatest("leader", "class").alias("b")]
    circles = circles.select("*", *ends).join(to_leaders.withColumn("linked", F.lit(True)), ["a", "b"], "left").select("leader", "class", "load", F.coalesce("linked", F.lit(False)).alias("linked")).checkpoint()
    parts = circles.groupBy("leader").agg(F.count("*").alias("n"), halves(F.when(~F.col("linked"), F.col("load"))).alias("free"), halves(F.when(F.col("linked"), F.col("load"))).alias("tied")).filter("free > 0 and n > 1").checkpoint()
    dealt = circles.join(lookup(parts), "leader").withColumn("part", F.when(F.col("linked"), F.col("free") + number("tied")).otherwise(number("free")))
    dealt = dealt.withColumn("met", F.explode(F.sequence(F.lit(0), F.when(F.col("linked"), F.col("free") - 1).otherwise(F.col("free") + F.col("tied") - 1))))
    side = F.when(F.col("part") == F.col("met"), BOTH).when(F.col("part") < F.col("met"), ONE).otherwise(OTHER)
    among_others = links_of(dealt.select("class", F.when(F.col("linked"), F.col("leader")).otherwise(F.col("class")).alias("component"), side.alias("side"), F.xxhash64("leader", F.least("part", "met"), F.greatest("part", "met")).alias("block")))

    components = connected_components(to_leaders.unionByName(among_others)).withColumnRenamed("node", "class")
    reached = classes.select("s1", "s2", "class").join(components, "class", "left").select("s1", "s2", F.coalesce("component", "class").alias("class")).checkpoint()
    joined = described.select("id", "n_shingles", "s1", "s2").join(reached, ["s1", "s2"], "left")
    component = F.when(F.col("id").isNull() | (F.col("n_shingles") == 0), F.col("id")).otherwise(F.col("class"))
    return joined.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word shingles, three quarters shared."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
