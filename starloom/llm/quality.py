"""Quality and toxicity of documents, with the evidence of their site.

A small classifier per target is fitted on a bounded sample of labelled
documents.  Its probabilities are then summed per path and per host, and each
sum is shrunk towards the level above it: a path with few documents takes its
host's rate, a host with few documents the global one.  How strongly is
estimated from how much sites differ.  A document's own
evidence and the posterior of its path add up as log-odds.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starloom.llm.storage import stored

WORD = re.compile(r"[^\W\d_]+")
#: At most this many labelled documents are sampled, by a hash of their ids, to fit the classifiers.
SAMPLE_DOCS = 5000


def traits(text: str) -> list[float]:
    """Shares that tell prose from junk: signs, capitals, digits, distinct words and lines, word length, odd word ends."""
    words, n = text.split(), max(1, len(text))
    letters = sum(map(str.isalpha, text)) / n
    lines = text.split("\n")
    plain = [w for w in words if w[-1].isalnum() or w[-1] in ",.;:?)\"'"]
    count = max(1, len(words))
    return [
        1 - letters - len(words) / n, sum(w.isupper() and len(w) > 1 for w in words) / count, sum(w.isdigit() for w in words) / count,
        len(set(words)) / count**0.8, len(set(lines)) / len(lines), min(20, n / count) / 20, 1 - len(plain) / count, min(1, 20 / count), min(1, text.count("|") * 8 / n),
    ]


def word_codes(text: str) -> list[int]:
    """Codes of the distinct words and word beginnings, in lower case."""
    words = set(WORD.findall(text.lower()))
    return [zlib.crc32(w.encode()) for w in words | {f"{w[:5]}-" for w in words if len(w) > 5}]


@dataclass
class Classifier:
    """Logistic regression over the traits and the presence of telling words and word beginnings."""

    mean: np.ndarray
    scale: np.ndarray
    words: list[int]
    weights: np.ndarray

    def log_odds(self, shares: np.ndarray, present: np.ndarray) -> np.ndarray:
        x = np.clip((shares - self.mean) / self.scale, -5, 5)
        return np.clip(np.column_stack([np.ones(len(x)), x, x**2, present]) @ self.weights, -12, 12)


def fit(shares: np.ndarray, codes: Sequence[Sequence[int]], target: np.ndarray, most_words: int = 80, least_z: float = 6.0) -> Classifier:
    """Adds the word that best explains what is still unexplained, one by one, as long as it is significant."""
    flat, row = np.concatenate([np.asarray(c, np.uint32) for c in codes]), np.repeat(np.arange(len(codes), dtype=np.int32), [len(c) for c in codes])
    vocabulary, found = np.unique(flat, return_counts=True)
    vocabulary = vocabulary[found >= 5]  # rarer words can't be significant
    column = np.searchsorted(vocabulary, flat).astype(np.int32)
    column[column == len(vocabulary)] = 0
    usable = vocabulary[column] == flat if len(vocabulary) else np.zeros(len(flat), bool)
    flat, row, column = flat[usable], row[usable], column[usable]
    model = Classifier(shares.mean(0), shares.std(0) + 1e-6, [], np.zeros(1 + 2 * shares.shape[1]))
    present = np.zeros((len(codes), 0))
    while True:
        x = np.clip((shares - model.mean) / model.scale, -5, 5)
        x = np.column_stack([np.ones(len(x)), x, x**2, present])
        w, ridge = np.zeros(x.shape[1]), np.r_[1e-3, np.full(x.shape[1] - 1, 0.3)]
        for _ in range(15):  # Newton steps
            p = 1 / (1 + np.exp(-np.clip(x @ w, -12, 12)))
            w += np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(ridge), x.T @ (target - p) - ridge * w)
        model.weights = w
        if len(model.words) == most_words or not len(flat):
            return model
        p = 1 / (1 + np.exp(-np.clip(x @ w, -12, 12)))
        gain = np.bincount(column, (target - p)[row], len(vocabulary))
        z = gain / np.sqrt(np.bincount(column, (p * (1 - p))[row], len(vocabulary)) + 0.5)
        best = int(np.argmax(z))
        if z[best] < least_z or int(vocabulary[best]) in model.words:
            return model
        model.words.append(int(vocabulary[best]))
        extra = np.zeros(len(codes))
        extra[row[column == best]] = 1
        present = np.column_stack([present, extra])


def fit_on_sample(docs: DataFrame, labels: DataFrame, targets: dict[str, Column], id_col: str, text_col: str, sample_docs: int = SAMPLE_DOCS) -> dict[str, Classifier]:
    """A classifier per target, from at most ``sample_docs`` labelled documents."""
    chosen = labels.select(F.col(id_col).alias("id"), *[t.cast("double").alias(n) for n, t in targets.items()]).dropna().groupBy("id").agg(*[F.max(n).alias(n) for n in targets]).orderBy(F.xxhash64("id"), "id").limit(sample_docs)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    names = list(targets)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            t = b.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array([traits(x) for x in t], pa.list_(pa.float64())), pa.array([word_codes(x) for x in t], pa.list_(pa.uint32())).cast(pa.list_(pa.int64())), *b.columns[1:]], names=["shares", "codes", *names])

    sample = texts.join(F.broadcast(chosen), "id").select("text", *targets).mapInArrow(describe, "shares array<double>, codes array<long>, " + ", ".join(f"{n} double" for n in targets)).toArrow()
    if not sample.num_rows:
        return {n: Classifier(np.zeros(9), np.ones(9), [], np.zeros(19)) for n in targets}
    shares = np.array(sample.column("shares").to_pylist())
    codes = [c.values.to_numpy() for c in sample.column("codes")]
    return {n: fit(shares, codes, sample.column(n).to_numpy()) for n in targets}


def shrinkage(level: Row, rate: str) -> tuple[float, float]:
    """How many documents the level above counts as, for a host and for a path.

    Both are the variance of documents over that of their sites, estimated by
    a nested analysis of variance: where sites hardly differ beyond chance,
    the level above outweighs them.  It counts as one document at least.
    """
    n, paths, hosts = level["n"], level["paths"], level["hosts"]
    squares, by_path, by_host, overall = level[f"{rate}_squares"], level[f"{rate}_by_path"], level[f"{rate}_by_host"], level[f"{rate}_sum"] ** 2 / n
    within = max(0.0, squares - by_path) / max(1, n - paths)
    of_paths = max(0.0, by_path - by_host - (paths - hosts) * within) / max(1e-9, n - level["path_in_host"])
    chance = (hosts - 1) * within + of_paths * (level["path_in_host"] - level["path_in_all"])
    of_hosts = max(0.0, by_host - overall - chance) / max(1e-9, n - level["host_in_all"])
    count = lambda spread, between: min(1e9, max(1.0, spread / max(between, 1e-12)))
    return count(within + of_paths, of_hosts), count(within, of_paths)


def with_site_posteriors(scored: DataFrame, rates: Sequence[str], host: str = "host", path: str = "path") -> DataFrame:
    """``scored`` with ``{rate}_shift``: the log-odds of its site's shrunk mean rate over the global ones.

    The means are those of the other documents of the path and the host, so
    none counts as evidence for itself.  Counts and sums are partial
    aggregates, and the sites are written out before they are joined, so that
    a host with most of the rows is split over tasks.
    """
    sums = [F.sum(F.col(r) ** power).alias(f"{r}_{name}") for r in rates for name, power in (("sum", 1), ("squares", 2))]
    paths = scored.groupBy(F.col(host).alias("_host"), F.col(path).alias("_path")).agg(F.count("*").alias("path_n"), *sums)
    hosts = paths.groupBy(F.col("_host").alias("_of")).agg(F.sum("path_n").alias("host_n"), F.count("*").alias("host_paths"), *[F.sum(f"{r}_sum").alias(f"{r}_host_sum") for r in rates])
    sites = stored(paths.join(hosts, F.col("_host").eqNullSafe(F.col("_of"))).drop("_of"))
    once = 1 / F.col("host_paths")  # what a host counts per path
    n, host_n = F.col("path_n"), F.col("host_n")
    level = sites.agg(
        F.sum(n).alias("n"), F.count("*").alias("paths"), F.sum(once).alias("hosts"), F.sum(n * n / host_n).alias("path_in_host"), (F.sum(n * n) / F.sum(n)).alias("path_in_all"), (F.sum(host_n * host_n * once) / F.sum(n)).alias("host_in_all"),
        *[F.sum(f"{r}_{c}").alias(f"{r}_{c}") for r in rates for c in ("sum", "squares")],
        *[F.sum(F.col(f"{r}_sum") ** 2 / n).alias(f"{r}_by_path") for r in rates],
        *[F.sum(F.col(f"{r}_host_sum") ** 2 / host_n * once).alias(f"{r}_by_host") for r in rates],
    ).first()
    if not level["n"]:
        return scored.select("*", *[F.lit(0.0).alias(f"{r}_shift") for r in rates])
    odds, shifts = lambda p: F.log((p + 1e-6) / (1 - p + 1e-6)), []
    for r in rates:
        base, (of_host, of_path) = F.lit(level[f"{r}_sum"] / level["n"]), shrinkage(level, r)
        others = lambda total: F.greatest(F.lit(0.0), F.col(total) - F.col(r))
        host_rate = (others(f"{r}_host_sum") + of_host * base) / (host_n - 1 + of_host)
        path_rate = (others(f"{r}_sum") + of_path * host_rate) / (n - 1 + of_path)
        shifts.append((odds(path_rate) - odds(base)).alias(f"{r}_shift"))
    joined = scored.join(sites, F.col(host).eqNullSafe(F.col("_host")) & F.col(path).eqNullSafe(F.col("_path")))
    return joined.select(*[scored[c] for c in scored.columns], *shifts)


def classify(docs: DataFrame, labels: DataFrame, host_col: str = "source", path_col: str = "lang", id_col: str = "doc_id", text_col: str = "text", limit: float = 0.5, site_weight: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: its id, ``text_key`` (a hash of id and text),
    the probabilities ``p_junk`` and ``p_toxic``, and ``keep`` (both below ``limit``).

    ``labels`` holds ids with ``quality`` (0 is junk) and ``toxic`` (1 is
    toxic); rows with nulls are left out of the sample, of labels that disagree
    the worst counts, and without any usable label nothing is rejected.  Null hosts and paths form groups of their own.
    A null text counts as empty; other columns are ignored.  ``site_weight``
    is how much a site's posterior counts beside the document's own evidence.
    """
    targets = {"junk": 1 - F.col("quality"), "toxic": F.col("toxic")}
    models = fit_on_sample(docs, labels, targets, id_col, text_col)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"), F.col(path_col).cast("string").alias("path"), F.xxhash64(id_col, text_col).alias("text_key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {w: i for i, w in enumerate(dict.fromkeys(w for m in models.values() for w in m.words))}
        for b in batches:
            texts = b.column(4).to_pylist()
            shares, present = np.array([traits(t) for t in texts]).reshape(-1, 9), np.zeros((len(texts), len(place)))
            for i, t in enumerate(texts):
                present[i, [place[c] for c in word_codes(t) if c in place]] = 1
            scores = [m.log_odds(shares, present[:, [place[w] for w in m.words]]) for m in models.values()]
            yield pa.RecordBatch.from_arrays([*b.columns[:4], *map(pa.array, scores)], names=["id", "host", "path", "text_key", *[f"{n}_odds" for n in models]])

    scored = rows.mapInArrow(score, f"id {kind}, host string, path string, text_key long, " + ", ".join(f"{n}_odds double" for n in models))
    out = with_site_posteriors(stored(scored.select("*", *[(1 / (1 + F.exp(-F.col(f"{n}_odds")))).alias(n) for n in models])), [*models])
    final = [(1 / (1 + F.exp(-(F.col(f"{n}_odds") + site_weight * F.col(f"{n}_shift"))))).alias(f"p_{n}") for n in models]
    return out.select(F.col("id").alias(id_col), "text_key", *final).withColumn("keep", (F.col("p_junk") < limit) & (F.col("p_toxic") < limit) if any(m.weights.any() for m in models.values()) else F.lit(True))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Junk and toxicity of all documents; hosts are sources, paths the languages within them."""
    spark_docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return classify(spark_docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).drop("text_key")
