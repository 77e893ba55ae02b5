"""Removal of repeated passages, sentence by sentence.

The shortest runs from every sentence on and up to every sentence are hashed
that hold at least two sentences and a given number of words.  Together they
cover every longer run.  A global join of the hashes finds runs that occur
more than once; the sentences of all but the first occurrence go.

Very long sentences, such as lists without stops, are cut into pieces that
count as sentences.  The words themselves decide where, so a passage is cut
alike whatever surrounds it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import checkpoint_dir

#: A sentence: text up to a run of stops or line ends, with the white space that follows.
SENTENCE = re.compile(r"[^.!?\n。！？]*[.!?\n。！？]+\s*|[^.!?\n。！？]+")
#: Characters of scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Chinese and Japanese.
UNSPACED = "\u0e00-\u109f\u1780-\u17ff\u2e80-\u2fdf\u3001-\u312f\u31a0-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
CHARACTER, WORD = re.compile(f"[{UNSPACED}]"), re.compile(rf"[{UNSPACED}]|[^\s{UNSPACED}]+")
#: Words from which on a sentence is cut, and consecutive words of which one begins a piece.
LONG, WINDOW = 50, 8


def split_sentences(text: str) -> tuple[list[str], list[list[str]], list[float]]:
    """Sentences and pieces of long ones, their words, and their lengths in words.

    Where words aren't spaced, each character stands alone and counts as half a word.
    """
    spaced = text.isascii() or not CHARACTER.search(text)
    length = len if spaced else lambda some: len(some) - sum(CHARACTER.match(w) is not None for w in some) / 2
    parts, words = [], []
    for s in SENTENCE.findall(text):
        found = s.split() if spaced else WORD.findall(s)
        if length(found) <= LONG:
            parts.append(s)
            words.append(found)
            continue
        codes = np.array([crc32(w.encode()) for w in found])
        least = np.lib.stride_tricks.sliding_window_view(codes, WINDOW).argmin(axis=1)
        cuts = [0, *[i for i in np.unique(least + np.arange(len(least))).tolist() if i], len(found)]
        starts = [0, *[m.start() for m in WORD.finditer(s)][1:], len(s)]
        parts += [s[starts[i] : starts[j]] for i, j in pairwise(cuts)]
        words += [found[i:j] for i, j in pairwise(cuts)]
    return parts, words, [length(w) for w in words]


def runs(text: str, sentences: int, words: int) -> list[tuple[int, int, int]]:
    """(first, last, hash) of the shortest runs from and up to each sentence that hold enough sentences and words.

    White space doesn't count: sentences are compared by their words.
    """
    _, parts, lengths = split_sentences(text)
    ends, n = np.cumsum([0, *lengths]), len(parts)
    first = np.arange(n)
    last = np.maximum(np.searchsorted(ends, ends[:-1] + words, "left"), first + sentences)
    start = np.minimum(np.searchsorted(ends, ends[1:] - words, "right") - 1, first + 1 - sentences)
    found = {*zip(first.tolist(), last.tolist(), strict=True), *zip(start.tolist(), (first + 1).tolist(), strict=True)}
    joined = [" ".join(p).encode() for p in parts]
    return [(i, j, xxhash.xxh3_64_intdigest(b" ".join(joined[i:j])) - (1 << 63)) for i, j in sorted(found) if i >= 0 and j <= n and parts[i]]


def remove_repeated_sentences(docs: DataFrame, sentences: int = 2, words: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_sentences``, ``n_removed`` and the ``text`` that is left.

    Both numbers count the pieces of a long sentence one by one.
    The first occurrence of a run, by id and place, stays.  A null text counts
    as empty and stays empty; documents without an id lose nothing to others;
    rows that share an id count as one document, so neither loses to the other;
    other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("key", F.xxhash64("id", "text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                found = [runs(t, sentences, words) for t in batch.column(1).to_pylist()]
                row = np.repeat(np.arange(len(found)), [len(f) for f in found])
                first, last, digest = np.array([x for f in found for x in f], np.int64).reshape(-1, 3).T
                _, earliest = np.unique(np.stack([row, digest]), axis=1, return_index=True) if len(row) else (None, [])
                again = np.ones(len(row), bool)
                again[earliest] = False  # a run that repeats inside its document needs no other one
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), batch.column(2).take(pa.array(row)), *map(pa.array, (digest, first.astype("i4"), last.astype("i4"), again))], names=["id", "key", "digest", "first", "last", "again"])

    spans = texts.mapInArrow(hashed, f"id {kind}, key long, digest long, first int, last int, again boolean")
    # A plain table, so that Spark can split the join at common runs.
    owners = spans.groupBy("digest").agg(F.min("id").alias("owner"), F.count("*").alias("n")).filter("n > 1").drop("n").checkpoint()
    later = spans.join(owners, "digest").filter("again or id > owner")
    marked = later.groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                counts, removed, left = [], [], []
                for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                    parts = split_sentences(text)[0]
                    gone = {i for s in spans or () for i in range(s["first"], s["last"])}
                    counts.append(len(parts))
                    removed.append(len(gone))
                    left.append("".join(p for i, p in enumerate(parts) if i not in gone) if gone else text)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.string())], names=["id", "n_sentences", "n_removed", "text"])

    joined = texts.join(marked, "key", "left").select("id", "text", "spans")
    return joined.mapInArrow(cut, f"id {kind}, n_sentences long, n_removed long, text string").withColumnRenamed("id", id_col)


def documents_without_repeated_sentences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without passages that occurred before."""
    return remove_repeated_sentences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
