"""Preparation of a raw text corpus for model training.

The stages run in the order of ``STAGES``.  Each takes the documents that the
one before has kept and returns documents with the same columns; the last
returns token ids.  ``run`` applies them all.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.bpe import encode_documents
from starloom.llm.decontamination import benchmark_hits
from starloom.llm.minhash import near_duplicates
from starloom.llm.quality import classify
from starloom.llm.substrings import remove_repeated_strings
from starloom.session import checkpoint_dir


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose hash of id and text isn't among the ``text_key`` of ``rejected``."""
    return docs.join(rejected.select("text_key").distinct(), F.xxhash64(docs["doc_id"], docs["text"]) == F.col("text_key"), "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops junk and toxic documents, judged by a classifier and the record of their source."""
    checkpoint_dir(spark)
    return without(docs, classify(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).filter("not keep"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps of each group of near-duplicates the document with the smallest id, and of repeated rows one."""
    checkpoint_dir(spark)
    judged = near_duplicates(docs)
    kept = docs.join(judged.filter("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
    repeated = judged.filter("kept").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates()
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(again)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes every passage of 100 bytes or more that an earlier document, or the same one, already had."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    left = remove_repeated_strings(docs, carry=others).select("doc_id", "text", *[F.col("carried")[c].alias(c) for c in others], F.char_length("text").cast("long").alias("n_chars"))
    return left.select(docs.columns)


def keep_unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item, or a whole shorter one."""
    return without(docs, benchmark_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).filter("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmarks", keep_unseen_by_benchmarks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of the prepared documents; what each stage keeps is written to the shared checkpoint folder."""
    root = f"{checkpoint_dir(spark)}/corpus-{spark.sparkContext.applicationId}-{os.urandom(6).hex()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
