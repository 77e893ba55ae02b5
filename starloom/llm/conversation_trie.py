"""The trie of conversation prefixes, with what sharing each prefix would save.

Every different sequence of first turns is a node.  A tour enters and leaves
each node once, children in the order of their smallest conversation.  Ranking
the tour's arcs gives the sums of leaves and savings before each arc, and what
lies between a node's two arcs is its subtree, however deep or wide it is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.hashing import FACTOR
from starloom.llm.list_ranking import rank_list
from starloom.operators.keys import keyed_with_count
from starloom.session import checkpoint_dir

NODE = ["node1", "node2"]
PARENT = ["parent1", "parent2"]


class Walk:
    """Numbers turns inside their conversations and hashes all prefixes, batch after batch."""

    def __init__(self, conv: int | None = None, at: int = 0, sums: tuple[int, int] = (0, 0)):
        self.conv, self.at, self.sums = conv, at, np.array(sums, np.uint64)

    def go(self, convs: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each turn's number from 1, and the hashes of the prefixes that end with it and before it."""
        place = np.arange(len(convs))
        new = np.r_[convs[0] != self.conv, convs[1:] != convs[:-1]]
        start = np.maximum.accumulate(np.where(new, place, -1))
        going_on = start < 0
        at = np.where(going_on, place + self.at, place - start) + 1
        terms = codes * (np.uint64(FACTOR) ** at.astype(np.uint64))[:, None]
        sums = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(terms, axis=0)])
        until = sums[1:] - sums[np.maximum(start, 0)] + np.where(going_on[:, None], self.sums, np.uint64(0))
        self.conv, self.at, self.sums = int(convs[-1]), int(at[-1]), until[-1]
        return at, until, until - terms


def number_turns(turns: DataFrame, keep: Sequence[str] = (), id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_id``, ``at`` (the turn's place in its conversation, from 1), ``n_bytes``
    of its text, hashes of the prefix that ends there and of its parent, and ``keep``.

    Turns follow their number, null first, then role and text; a null role or
    text is empty, and rows without a conversation are left out.  All turns
    are sorted together, so a conversation may span many tasks; only one
    row per task, with what its last conversation has come to, passes through
    the driver.
    """
    spark = turns.sparkSession
    checkpoint_dir(spark)
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    clean = turns.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lined_up = clean.repartitionByRange(tasks, *order).sortWithinPartitions(*order).select(
        F.spark_partition_id().alias("part"), "conv_id", F.xxhash64("role", "text").alias("code1"), F.xxhash64(F.md5("text"), "role").alias("code2"),
        F.octet_length("text").cast("long").alias("n_bytes"), *keep,
    ).checkpoint()

    def columns(b: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return b.column(1).to_numpy(), np.stack([b.column(2).to_numpy(), b.column(3).to_numpy()], 1).view(np.uint64)

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk, first, part = Walk(), None, None
        for b in batches:
            if b.num_rows:
                convs, codes = columns(b)
                first, part = (int(convs[0]), b.column(0)[0].as_py()) if part is None else (first, part)
                walk.go(convs, codes)
        if part is not None:
            row = [part, first, walk.conv, walk.at, *walk.sums.view(np.int64).tolist()]
            yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in row], names=["part", "first", "conv", "at", "sum1", "sum2"])

    begun, state = {}, (None, 0, (0, 0))
    for r in sorted(lined_up.select("part", "conv_id", "code1", "code2").mapInArrow(last, "part long, first long, conv long, at long, sum1 long, sum2 long").collect()):
        begun[r["part"]] = state
        at, sums = r["at"], [r[c] % (1 << 64) for c in ("sum1", "sum2")]
        if r["first"] == r["conv"] == state[0]:  # nothing but more turns of the conversation before
            sums = [(old + pow(FACTOR, state[1], 1 << 64) * s) % (1 << 64) for old, s in zip(state[2], sums)]
            at += state[1]
        state = (r["conv"], at, tuple(sums))

    names = ["conv_id", "at", "n_bytes", *NODE, *PARENT]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = None
        for b in batches:
            if b.num_rows:
                walk = walk or Walk(*begun[b.column(0)[0].as_py()])
                at, until, before = walk.go(*columns(b))
                found = [pa.array(np.ascontiguousarray(c)) for c in (at, *until.view(np.int64).T, *before.view(np.int64).T)]
                yield pa.RecordBatch.from_arrays([b.column(1), found[0], b.column(4), *found[1:], *b.columns[5:]], names=[*names, *keep])

    kept = "".join(f", {c} {clean.schema[c].dataType.simpleString()}" for c in keep)
    return lined_up.mapInArrow(number, ", ".join(f"{n} long" for n in names) + kept)


def digest_ids(ends: DataFrame, tasks: int) -> DataFrame:
    """``ends_sha256`` of each node's ``conv_id``, ascending and comma-joined; a node's ids are joined where they lie and only hashed in one task."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                a, c, ids = (x.to_numpy() for x in b.columns)
                cuts = np.r_[0, np.flatnonzero((a[1:] != a[:-1]) | (c[1:] != c[:-1])) + 1]
                texts = [",".join(map(str, part.tolist())) for part in np.split(ids, cuts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(x[cuts]) for x in (a, c, ids)] + [pa.array(texts)], names=[*NODE, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, hashed = None, sha256()
        row = lambda: pa.RecordBatch.from_pylist([{"node1": node[0], "node2": node[1], "ends_sha256": hashed.hexdigest()}])
        for b in batches:
            done = []
            for a, c, ids in zip(*(b.column(i).to_pylist() for i in (0, 1, 3))):
                if (a, c) == node:
                    hashed.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, hashed.hexdigest()))
                    node, hashed = (a, c), sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names=[*NODE, "ends_sha256"])
        if node:
            yield row()

    order = [*NODE, "conv_id"]
    joined = ends.select(order).repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInArrow(join, "node1 long, node2 long, first long, ids string")
    return joined.repartition(tasks, *NODE).sortWithinPartitions(*NODE, "first").mapInArrow(digest, "node1 long, node2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per different sequence of first turns (role and text), the empty one included.

    ``conv_id`` (the smallest conversation that starts so), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes of the
    subtree without children), ``saved_tokens`` (over the subtree, the bytes
    of each node's last text once for every conversation but one),
    ``ends_sha256`` (of the ids of the conversations that end there) and
    ``enter`` and ``leave``, the node's places in the tour: a subtree lies
    between those of its top.

    ``conversations`` may add ids that have no turns; they end at the root.
    Turns are taken in the order that ``number_turns`` describes, and repeated
    rows are turns of their own.  Ids are whole numbers.  Without any
    conversation there is no node.  Other columns are ignored.
    """
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = number_turns(turns, (), id_col, turn_col, role_col, text_col)
    ids = steps.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv_id")))
    none = F.lit(0).cast("long")
    roots = ids.distinct().select("conv_id", *[none.alias(c) for c in ("at", "n_bytes", *NODE)], *[F.lit(None).cast("long").alias(c) for c in PARENT])
    steps = steps.unionByName(roots)

    last = steps.groupBy("conv_id").agg(F.max_by(F.struct(NODE), "at").alias("last")).select("last.*", "conv_id")
    nodes = steps.groupBy(NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.first(c).alias(c) for c in ("at", "n_bytes", *PARENT)])
    # Numbered by parent, then by conversation: siblings are neighbours.
    nodes, _ = keyed_with_count(nodes, "num", [F.col("parent1").asc_nulls_first(), F.col("parent2").asc_nulls_first(), F.col("conv_id")])
    families = nodes.filter("parent1 is not null").groupBy(PARENT).agg(F.min("num").alias("eldest"), F.max("num").alias("youngest"), F.count("*").alias("n_children"))
    nodes = nodes.join(families.withColumnsRenamed(dict(zip(PARENT, NODE))), NODE, "left").checkpoint()
    parents = nodes.filter("eldest is not null").select(F.col("node1").alias("parent1"), F.col("node2").alias("parent2"), F.col("num").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("youngest").alias("last_sibling"))
    nodes = nodes.drop("youngest").join(parents, PARENT, "left").checkpoint()

    # Arc 2n enters node n and arc 2n + 1 leaves it.
    down = F.when(F.col("eldest").isNotNull(), 2 * F.col("eldest")).otherwise(2 * F.col("num") + 1)
    on = F.when(F.col("num") < F.col("last_sibling"), 2 * F.col("num") + 2).otherwise(2 * F.col("parent") + 1)
    leaf, saved = F.col("eldest").isNull().cast("long"), (F.col("n_convs") - 1) * F.col("n_bytes")
    one = F.lit(1).cast("long")
    arc = lambda i, after, *weights: F.struct(i.alias("id"), after.alias("next"), *[w.alias(n) for w, n in zip(weights, ("place", "leaves", "saved"))])
    arcs = nodes.select(F.explode(F.array(arc(2 * F.col("num"), down, one, leaf, saved), arc(2 * F.col("num") + 1, on, one, none, none))).alias("arc")).select("arc.*")
    ranked = rank_list(arcs, ["place", "leaves", "saved"])
    between = lambda c: (F.max(c) - F.min(c))
    subtrees = ranked.groupBy(F.expr("id div 2").alias("num")).agg(between("leaves").alias("n_leaves"), between("saved").alias("saved_tokens"), F.min("place").alias("enter"), F.max("place").alias("leave"))

    return nodes.join(subtrees, "num").join(digest_ids(last, tasks), NODE, "left").select(
        "conv_id", F.col("at").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", none).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"), "enter", "leave",
    )
