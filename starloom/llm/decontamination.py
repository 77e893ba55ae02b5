"""Benchmark passages inside documents, found by winnowing.

Words are compared in lower case, without punctuation.  Of every few
consecutive word groups only the one with the smallest hash is kept as a
fingerprint, with its position.  Whatever surrounds it, a span as long as a
window keeps the same fingerprint in both texts, so a join of the
fingerprints meets every shared span of that length.  Each meeting is then
extended: all windows of the benchmark item around it are compared word by
word with the document.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import checkpoint_dir

#: The low bits of a fingerprint hold its position, the others the hash.
POSITION_BITS = 28
#: Begins the name given to items that have none.
UNNAMED = "\0"
#: Tables of at most this many rows are broadcast, larger ones are joined by shuffles.
BROADCAST_ROWS = 500_000


def words_of(text: Column) -> Column:
    """The words of a text: runs of letters, digits and characters beyond ASCII, A-Z in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def named(value: Column, body) -> Column:
    """``body(value)``, with the value computed once."""
    return F.transform(F.array(value), body)[0]


def fingerprints(words: Column, group: int, window: int) -> Column:
    """The smallest hash, with its position, of every ``window`` consecutive groups of ``group`` words."""

    def of(w: Column) -> Column:
        groups = F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - (group - 1), F.lit(0))),
            lambda x, i: F.shiftleft(F.xxhash64(x, *[F.get(w, i + k) for k in range(1, group)]), POSITION_BITS).bitwiseOR(i.cast("long")),
        )
        if window == 1:
            return groups
        return named(groups, lambda g: F.array_distinct(F.transform(F.slice(g, 1, F.greatest(F.size(g) - (window - 1), F.lit(0))), lambda x, i: F.least(x, *[F.get(g, i + k) for k in range(1, window)]))))

    return named(words, of)


def sized(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has few rows."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, span: int = 10, group: int = 5, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_hit`` (words inside
    any occurrence of ``span`` consecutive words of an item), ``n_items``,
    ``items`` (the ids of those items as texts, sorted), ``contaminated`` and
    ``text_key`` (a hash of id and text).

    An item of fewer than ``span`` words counts where it occurs whole.  Items
    without an id count for the words that are hit, but aren't listed.  Texts
    that are null or hold no words hit nothing and are hit by nothing; repeated
    rows each get their result; documents that share an id but not the text are
    told apart by a hash of the text; other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    key = F.xxhash64("id", "text")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("key", key)
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(item_text_col)).alias("item_words")).filter("size(item_words) > 0")
    items = items.withColumn("item", F.coalesce("item", F.concat(F.lit(UNNAMED), F.xxhash64("item_words").cast("string")))).distinct().checkpoint()
    items = items.withColumn("length", F.least(F.size("item_words"), F.lit(span)))
    sizes = items.groupBy("length").agg(F.count("*").alias("n"), F.sum(F.size("item_words")).alias("n_words")).collect()  # at most ``span`` rows
    counts = {r["length"]: max(r["n"], r["n_words"] // 8) for r in sizes}  # a long item takes the space of several

    position = (1 << POSITION_BITS) - 1
    met = None
    for length in sorted(counts):
        size = min(group, length) if length == span else length
        window = length - size + 1
        item_prints = items.filter(F.col("length") == length).select("item", F.explode(fingerprints(F.col("item_words"), size, window)).alias("print"))
        item_prints = item_prints.select("item", F.shiftright("print", POSITION_BITS).alias("hash"), F.col("print").bitwiseAND(position).alias("item_at")).checkpoint()
        doc_prints = texts.select("key", F.explode(fingerprints(words_of(F.col("text")), size, window)).alias("print"))
        doc_prints = doc_prints.select("key", F.shiftright("print", POSITION_BITS).alias("hash"), F.col("print").bitwiseAND(position).alias("at"))
        found = doc_prints.join(sized(item_prints, item_prints.count()), "hash").select("key", "at", "item", "item_at", F.lit(length).alias("length"), F.lit(window).alias("window"))
        met = found if met is None else met.unionByName(found)
    counted = texts.select("id", "key", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    if met is None:
        none = F.lit(0).cast("long")
        return counted.select(F.col("id").alias(id_col), "n_words", none.alias("n_hit"), none.alias("n_items"), F.array().cast("array<string>").alias("items"), F.lit(False).alias("contaminated"), F.col("key").alias("text_key"))

    met = met.distinct().checkpoint()
    # The words around each meeting, cut from the document in one pass over it.
    per_doc = met.groupBy("key").agg(F.collect_list(F.struct("at", "item", "item_at", "length", "window")).alias("meetings"))
    around = (
        texts.select("key", "text").join(sized(per_doc, met.count()), "key").dropDuplicates(["key"])
        .select("key", named(words_of(F.col("text")), lambda w: F.transform("meetings", lambda m: F.struct(m["item"].alias("item"), m["at"].alias("at"), m["item_at"].alias("item_at"), m["length"].alias("length"), m["window"].alias("window"), F.greatest(m["at"] - m["window"] + 1, F.lit(0)).alias("from"), F.slice(w, F.greatest(m["at"] - m["window"] + 2, F.lit(1)).cast("int"), 2 * span).alias("near")))).alias("m"))
        .select("key", F.explode("m").alias("m")).select("key", "m.*")
    )
    # Extension: each window of the item that covers the meeting, by its start ``s`` in the document.
    back = F.least("at", "item_at", F.col("window") - 1).cast("int")
    ahead = F.least(F.lit(0), F.size("item_words") - F.col("length") - F.col("item_at")).cast("int")
    starts = F.when(-back <= ahead, F.sequence(-back, ahead))
    same = lambda d: F.slice("near", (F.col("at") + d - F.col("from") + 1).cast("int"), F.col("length")) == F.slice("item_words", (F.col("item_at") + d + 1).cast("int"), F.col("length"))
    items_side = sized(items.select("item", "item_words", F.col("length").alias("item_length")), sum(counts.values()))
    windows = around.join(items_side, "item").filter("length = item_length").select("key", "item", "at", "length", F.explode(F.filter(starts, same)).alias("d"))
    hit_words = windows.select("key", "item", F.explode(F.sequence(F.col("at") + F.col("d"), F.col("at") + F.col("d") + F.col("length") - 1)).alias("word"))
    # First per item, then per document: rows of a document meet only as distinct words and items.
    n_hit = hit_words.select("key", "word").distinct().groupBy("key").agg(F.count("*").alias("n_hit"))
    of_items = windows.select("key", "item").distinct().groupBy("key").agg(F.sort_array(F.collect_list("item")).alias("items"))
    hits = n_hit.join(of_items, "key").checkpoint()
    joined = counted.join(sized(hits, hits.count()), "key", "left")
    items_found = F.filter(F.coalesce("items", F.array().cast("array<string>")), lambda item: ~item.startswith(UNNAMED))
    return joined.select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.size(items_found).cast("long").alias("n_items"), items_found.alias("items"), F.col("n_hit").isNotNull().alias("contaminated"), F.col("key").alias("text_key"))


def document_benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages of ten or more words in all documents, with a digest of the items' ids."""
    hits = benchmark_hits(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return hits.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
