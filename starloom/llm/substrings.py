"""Exact removal of byte strings that occurred before, across all documents.

Every string of the given length is filed under its anchor: the smallest hash
among the short strings inside it.  Equal strings have equal anchors, and
neighbouring strings mostly share one, so a document becomes a list of
stretches, each holding the strings of one anchor.  Most anchors occur once
and are done.  Stretches that are equal as a whole are settled by their first
occurrence.  The others are compared by anchor: their text is sorted by
suffixes, and a breadth-first backward extension over its Burrows-Wheeler
transform derives the common prefixes of neighbours in increasing order.  It
stops at the minimum length; neighbours without a value by then share a
string of that length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.llm.hashing import SpanHasher, gram_hashes
from starloom.llm.storage import stored

#: Long texts are anchored in parts of so many bytes.
PART = 1 << 20
#: Bytes of stretches compared in one go, and stretches of one anchor up to which that is done.
BLOCK_BYTES, CROWD = 1 << 20, 4000
#: Up to so many removed runs are broadcast to the documents; beyond, both are shuffled.
BROADCAST_RUNS = 1_000_000
SEPARATOR = 0xFF  # a byte that UTF-8 never holds


def gram_size(length: int) -> int:
    """Bytes of the short strings that anchor strings of ``length`` bytes: about a third."""
    return max(8, 1 << ((length // 3).bit_length() - 1))


def stretches(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, digest, start and number of strings of each stretch of a text."""
    gram, out = gram_size(length), []
    for base in range(0, len(data) - length + 1, PART):
        part = data[base : base + PART + length - 1]
        grams = gram_hashes(np.frombuffer(part, np.uint8), gram)
        place = np.uint64((1 << 24) - 1)
        least, width, window = grams & ~place | np.arange(len(grams), dtype=np.uint64), 1, length - gram + 1
        while 2 * width <= window:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < window:
            least = np.minimum(least[: width - window], least[window - width :])
        at = (least & place).astype(np.int64)
        start = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        count = np.diff(np.r_[start, len(at)])
        digest = SpanHasher(part).spans(start, start + count + length - 1)
        out.append((grams[at[start]].view(np.int64), digest.view(np.int64), start + base, count))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.zeros(0, np.int64),) * 4


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` bytes at least, by prefix doubling."""
    padded = np.r_[text, np.full(8, SEPARATOR, np.uint8)].astype(np.uint64)
    key, width = np.zeros(len(text), np.uint64), 8
    for i in range(8):
        key = key << np.uint64(8) | padded[i : i + len(text)]
    while True:
        order = np.argsort(key)
        if width >= depth:
            return order
        rank = np.empty(len(text), np.uint64)
        rank[order] = np.cumsum(np.r_[False, key[order[1:]] != key[order[:-1]]])
        key = rank * np.uint64(len(text) + 1)
        key[:-width] += rank[width:] + np.uint64(1)
        width *= 2


def long_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in order, whether it shares at least ``length`` bytes with the one before.

    Starts from the interval of all suffixes, that of the empty string.  In
    each round the strings found last are extended by one byte to the left.
    The suffix after the end of a new interval shares exactly the length of
    the string before extension, unless a smaller value is known; only
    intervals that give a new value go on.
    """
    n = len(text)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    before = place[order - 1]  # where the suffix that is one byte longer stands
    first = text[order]
    known = np.zeros(n + 1, bool)
    known[0] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        size = high - low
        entry = np.repeat(low - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum())
        longer = before[entry]
        by = np.argsort(longer)
        longer, source = longer[by], np.repeat(np.arange(len(low)), size)[by]
        begins = np.r_[True, (longer[1:] != longer[:-1] + 1) | (source[1:] != source[:-1]) | (first[longer[1:]] != first[longer[:-1]])]
        starts = np.flatnonzero(begins)
        low, high = longer[starts], longer[np.r_[starts[1:] - 1, len(longer) - 1]] + 1
        new = ~known[high]
        known[high] = True
        low, high = low[new], high[new]
        if not len(low):
            break
    return ~known[:n]


def repeated_starts(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each string of ``length`` bytes that also starts earlier, as its piece and start, and those of its first occurrence."""
    sizes = np.array([len(p) + 1 for p in pieces])
    text = np.frombuffer(bytes([SEPARATOR]).join(pieces) + bytes([SEPARATOR]), np.uint8)
    order = suffix_array(text, length)
    group = np.cumsum(~long_prefixes(text, order, length))
    ends = np.cumsum(sizes)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    whole = (order + length < ends[piece[order]])  # strings that don't reach beyond their piece
    order, group = order[whole], group[whole]
    if not len(order):
        return (np.zeros(0, np.int64),) * 4
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    earliest = np.repeat(np.minimum.reduceat(order, starts), np.diff(np.r_[starts, len(order)]))
    later = order > earliest
    order, earliest, begin = order[later], earliest[later], ends - sizes
    return piece[order], order - begin[piece[order]], piece[earliest], earliest - begin[piece[earliest]]


def with_partners(pieces: list[bytes], anchors: np.ndarray, length: int) -> np.ndarray:
    """Which stretches can share a string of ``length`` bytes with another one of their anchor.

    Such a string reaches beyond the anchor by half of the rest at least, on
    one side or the other, so both stretches are equal that far.
    """
    gram = gram_size(length)
    reach = -(-(length - gram) // 2)
    sizes = np.array([len(p) for p in pieces])
    ends, data = np.cumsum(sizes), b"".join(pieces)
    owner = np.repeat(np.arange(len(pieces)), sizes)
    at = np.flatnonzero(gram_hashes(np.frombuffer(data, np.uint8), gram).view(np.int64) == anchors[owner[: len(data) - gram + 1]])
    piece = owner[at]
    hasher, found = SpanHasher(data), np.zeros(len(pieces), bool)
    for low, high in ((at - reach, at + gram), (at, at + gram + reach)):
        inside = (low >= (ends - sizes)[piece]) & (high <= ends[piece])
        _, which, times = np.unique(hasher.spans(low[inside], high[inside]), return_inverse=True, return_counts=True)
        found[piece[inside][times[which] > 1]] = True
    return found


def remove_repeated_strings(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] | None = None) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept_sha256`` (of the remaining bytes).

    With a list of columns to ``carry`` (it may be empty), these follow as they
    are, under ``carried``, and ``text`` holds what remains, without characters
    of which only a part does.

    A byte goes if a string of ``length`` bytes (UTF-8) covers it that also
    starts earlier: in a document with a smaller id, or before in the same one.
    Texts that are null or shorter than ``length`` stay whole.  Rows that share
    an id don't lose text to each other, and documents without an id only
    lose text to themselves.  Ids must be integers; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # ``variant`` tells texts under one id apart.
    columns = [F.col(id_col).cast("long").alias("id"), F.pmod(F.xxhash64(text), F.lit(1 << 16)).cast("int").alias("variant"), text.alias("text")]
    texts = docs.select(columns)

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                b = whole.slice(at, 500)
                found = [stretches(t.encode(), length) for t in b.column(2).to_pylist()]
                row = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                anchor, digest, start, count = (np.concatenate(x) for x in zip(*found, strict=True))
                same = np.lexsort((start, digest, anchor, row))
                again = np.zeros(len(row), bool)  # equal to an earlier stretch of the document
                again[same[1:]] = (row[same[1:]] == row[same[:-1]]) & (anchor[same[1:]] == anchor[same[:-1]]) & (digest[same[1:]] == digest[same[:-1]])
                place = b.column(1).to_numpy().astype(np.int64)[row] << 47 | start << 16 | count << 1 | again
                yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(row)), *map(pa.array, (anchor, digest, place))], names=["id", "anchor", "digest", "place"])

    found = texts.filter(F.octet_length("text") >= length).mapInArrow(anchored, "id long, anchor long, digest long, place long")
    repeated = stored(found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"), F.min("id").alias("owner")).filter("n > 1").select("anchor", "owner", (F.col("low") != F.col("high")).alias("mixed")))  # a plain table, so that Spark can split the join at common anchors
    again = F.col("place").bitwiseAND(1) == 1
    hits = found.join(repeated.hint("merge"), "anchor").filter(F.col("mixed") | again | (F.col("id") > F.col("owner")))
    # Where all stretches of an anchor are equal, the place alone is needed from here on.
    hits = stored(hits.select("id", "place", *[F.when(F.col("mixed"), F.col(c)).alias(c) for c in ("anchor", "digest")]))

    mixed = hits.filter("anchor is not null")
    owners = stored(mixed.groupBy("anchor", "digest").agg(F.min("id").alias("owner")))  # plain as well
    crowds = stored(owners.groupBy("anchor").agg(F.count("*").alias("stretches")).filter(F.col("stretches") > CROWD))
    n_crowds = crowds.count()
    settled = F.when(again | (F.col("id") > F.col("owner")), 0).when(F.col("stretches").isNull(), 1).otherwise(2)
    mixed = stored(mixed.join(owners.hint("merge"), ["anchor", "digest"]).join(F.broadcast(crowds) if n_crowds <= BROADCAST_RUNS else crowds, "anchor", "left").select("id", "place", "anchor", settled.alias("how")))
    variant, start, count = F.expr("cast(shiftright(place, 47) as int)"), F.expr("shiftright(place, 16) & 2147483647"), F.expr("shiftright(place, 1) & 32767")
    located = lambda df: df.select("id", variant.alias("variant"), start.alias("start"), count.cast("long").alias("count"), *[c for c in ("anchor", "how") if c in df.columns])
    gone = located(hits.filter("anchor is null").select("id", "place").unionByName(mixed.filter("how = 0").select("id", "place")))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The text of stretches; of crowded anchors, a digest of every single string."""
        for b in batches:
            rows = []
            for i, v, t, parts in zip(*(c.to_pylist() for c in b.columns), strict=True):
                data = t.encode()
                for p in parts:
                    s, n = p["start"], p["count"]
                    if p["how"] == 1:
                        rows.append((i, v, s, p["anchor"], data[s : s + n + length - 1]))
                    else:
                        at = np.arange(n)
                        rows += [(i, v, s + k, d, None) for k, d in enumerate(SpanHasher(data[s : s + n + length - 1]).spans(at, at + length).view(np.int64).tolist())]
            yield pa.RecordBatch.from_pylist([dict(zip(cut_schema.names, r, strict=True)) for r in rows], schema=cut_schema)

    cut_schema = pa.schema([("id", pa.int64()), ("variant", pa.int32()), ("start", pa.int64()), ("anchor", pa.int64()), ("piece", pa.binary())])
    open_ones = located(mixed.filter("how > 0"))
    blocks = max(1, -(-mixed.filter("how = 1").count() * (length * 3 // 2) // BLOCK_BYTES))
    wanted = open_ones.groupBy("id", "variant").agg(F.collect_set(F.struct("start", "count", "anchor", "how")).alias("parts"))
    pieces = stored(texts.join(wanted, ["id", "variant"]).dropDuplicates(["id", "variant"]).select("id", "variant", "text", "parts").mapInArrow(cut_out, "id long, variant int, start long, anchor long, piece binary"))

    def compare(block: pa.Table) -> pa.Table:
        block = block.filter(pa.array(with_partners(block.column("piece").to_pylist(), block.column("anchor").to_numpy(), length)))
        if not block.num_rows:
            return pa.table({n: pa.array([], pa.int32() if n == "variant" else pa.int64()) for n in ("id", "variant", "start", "count")})
        block = block.sort_by([("id", "ascending"), ("variant", "ascending"), ("start", "ascending")])
        ids, variants, begins = (block.column(c).to_numpy() for c in ("id", "variant", "start"))
        p, s, first, _ = repeated_starts(block.column("piece").to_pylist(), length)
        lost = (ids[p] > ids[first]) | (variants[p] == variants[first])
        p, s = p[lost], s[lost]
        by = np.lexsort((s, p))
        p, s = p[by], s[by]
        run = np.flatnonzero(np.r_[True, (p[1:] != p[:-1]) | (s[1:] != s[:-1] + 1)][: len(p)])
        return pa.table({"id": ids[p[run]], "variant": variants[p[run]], "start": begins[p[run]] + s[run], "count": np.diff(np.r_[run, len(p)]).astype(np.int64)})

    compared = pieces.filter("piece is not null").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(blocks)).alias("block")).applyInArrow(compare, "id long, variant int, start long, count long")
    single = pieces.filter("piece is null").drop("piece")
    firsts = single.groupBy("anchor").agg(F.min(F.struct("id", "start")).alias("owner"), F.count("*").alias("n")).filter("n > 1").select("anchor", "owner")
    crowded = single.join(firsts, "anchor").filter("id > owner.id or id = owner.id and start > owner.start").select("id", "variant", "start", F.lit(1).cast("long").alias("count"))
    strings = gone.unionByName(compared).unionByName(crowded).groupBy("id", "variant").agg(F.sort_array(F.collect_set(F.struct("start", "count"))).alias("strings"))

    def joined_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The maximal runs of bytes that overlapping or touching strings cover."""
        for b in batches:
            begins, ends = [], []
            for row in b.column(2):
                start, count = row.values.field("start").to_numpy(), row.values.field("count").to_numpy()
                end = np.maximum.accumulate(start + count + length - 1)
                new = np.flatnonzero(start[1:] > end[:-1]) + 1
                begins.append(start[np.r_[0, new]])
                ends.append(end[np.r_[new - 1, len(end) - 1]])
            yield pa.RecordBatch.from_arrays([*b.columns[:2], pa.array(begins, pa.list_(pa.int64())), pa.array(ends, pa.list_(pa.int64()))], names=["id", "variant", "begins", "ends"])

    removed = stored(strings.mapInArrow(joined_runs, "id long, variant int, begins array<long>, ends array<long>"))
    runs = removed.agg(F.sum(F.size("begins") + 4)).first()[0] or 0
    removed = removed.hint("broadcast" if runs <= BROADCAST_RUNS else "merge")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                b, out = whole.slice(at, 500), []
                for t, begins, ends in zip(*(c.to_pylist() for c in b.columns[1:4]), strict=True):
                    data = t.encode()
                    kept = b"".join(data[x:y] for x, y in zip([0, *ends], [*begins, len(data)], strict=True)) if begins else data
                    out.append((len(data), len(data) - len(kept), len(begins or ()), sha256(kept).hexdigest(), kept))
                sizes, removed_bytes, spans, digests, kept = zip(*out, strict=True)
                columns = [b.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed_bytes, spans)), pa.array(digests)]
                names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
                if b.num_columns > 4:
                    columns, names = [*columns, pa.array([k.decode(errors="ignore") for k in kept]), b.column(4)], [*names, "text", "carried"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    carried = [] if carry is None else [F.struct(F.lit(0).alias("_"), *carry).alias("carried")]
    result = docs.select(*columns, *carried).join(removed, ["id", "variant"], "left").select("id", "text", "begins", "ends", *["carried"] * len(carried))
    schema = StructType().add("id", "long").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept_sha256", "string")
    if carried:
        schema = schema.add("text", "string").add(result.schema["carried"])
    return result.mapInArrow(keep, schema).withColumnRenamed("id", id_col)


def documents_without_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of all documents without 100-byte strings that occurred before."""
    return remove_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
