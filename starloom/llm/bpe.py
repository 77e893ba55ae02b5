"""Byte-pair encoding and decoding of whole texts by speculation and verification.

For each new word a greedy longest match proposes tokens.  A proposal is the
true encoding exactly when every two neighbours are compatible, that is when
no merge across their border would have come before the merges that built
them; numpy checks all neighbours of all new words at once.  Only words that
fail go through exact merging.  Words repeat, so each task keeps the packed
ids of those it has met, up to a bound.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern that byte-level vocabularies of this kind are published with.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in such vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encodes and decodes texts as the vocabulary file's own library does."""

    def __init__(self, vocabulary_file: str, remembered_words: int = 700_000):
        with open(vocabulary_file, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        self.ids = {bytes(letters[c] for c in word): i for word, i in spec["model"]["vocab"].items() if all(c in letters for c in word)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.texts = {i: w for w, i in self.ids.items()} | {i: s.encode() for s, i in self.special.items()}
        self.single = [self.ids[bytes([b])] for b in range(256)]
        self.longest = max(map(len, self.ids))
        self.special_words = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = [tuple(self.ids[bytes(letters[c] for c in part)] for part in m) for m in merges]
        self.merges = {p: (rank, self.ids[self.texts[p[0]] + self.texts[p[1]]]) for rank, p in enumerate(pairs)}
        self.packed = {p: rank << 32 | token for p, (rank, token) in self.merges.items()}
        # By token: the merge that makes it, as a rank and two parts; bytes come before all merges.
        size = max(self.texts) + 1
        self.rank, self.left, self.right = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
        for (a, b), (rank, token) in self.merges.items():
            if self.rank[token] < 0:
                self.rank[token], self.left[token], self.right[token] = rank, a, b
        codes = np.array([a * size + b for a, b in pairs], np.int64)
        order = np.argsort(codes)
        self.codes, self.code_ranks, self.size = codes[order], order, size
        self.known: dict[str, bytes] = {}
        self.bound = remembered_words

    def cross_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the merge of each a and b; very large where there is none."""
        want = a * self.size + b
        at = np.minimum(np.searchsorted(self.codes, want), len(self.codes) - 1)
        return np.where(self.codes[at] == want, self.code_ranks[at], 1 << 60)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether tokens a and b, side by side, stay as they are.

        Undoes the merges beside the border from the last to the first.  Each
        state stood until the merge undone before it; a border merge of a
        lower rank would have come first.  Of equal ranks, the leftmost does.
        """
        ok = self.cross_rank(a, b) == 1 << 60
        a, b, live = a.copy(), b.copy(), np.flatnonzero(ok)
        while len(live):
            x, y = a[live], b[live]
            undo_left = self.rank[x] > self.rank[y]
            until = np.where(undo_left, self.rank[x], self.rank[y])
            going = until >= 0
            live, x, y, undo_left, until = live[going], x[going], y[going], undo_left[going], until[going]
            x, y = np.where(undo_left, self.right[x], x), np.where(undo_left, y, self.left[y])
            cross = self.cross_rank(x, y)
            bad = np.where(undo_left, cross < until, cross <= until)
            ok[live[bad]] = False
            a[live], b[live] = x, y
            live = live[~bad]
        return ok

    def propose(self, word: bytes) -> list[int]:
        """Tokens by greedy longest match."""
        out, at, n, ids = [], 0, len(word), self.ids
        while at < n:
            end = min(n, at + self.longest)
            while (token := ids.get(word[at:end])) is None:
                end -= 1
            out.append(token)
            at = end
        return out

    def merge(self, word: bytes) -> list[int]:
        """Exact merging: always the leftmost pair of the lowest rank."""
        if len(word) <= 64:
            return self._merge_short(word)
        tokens: list[int | None] = [self.ids[word[i : i + 1]] for i in range(len(word))]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        queue = [(self.merges[p][0], i, *p) for i, p in enumerate(zip(tokens, tokens[1:])) if p in self.merges]
        heapq.heapify(queue)
        while queue:
            _, i, a, b = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != a or j >= len(word) or tokens[j] != b:
                continue
            tokens[i], tokens[j], after[i] = self.merges[a, b][1], None, after[j]
            if after[i] < len(word):
                before[after[i]] = i
            for k, m in ((before[i], i), (i, after[i])):
                if k >= 0 and m < len(word) and (found := self.merges.get((tokens[k], tokens[m]))):
                    heapq.heappush(queue, (found[0], k, tokens[k], tokens[m]))
        return [t for t in tokens if t is not None]

    def _merge_short(self, word: bytes) -> list[int]:
        """The same without a queue, which is faster for words of usual length."""
        single, found, none = self.single, self.packed.get, 1 << 60
        tokens = [single[b] for b in word]
        pairs = [found(p, none) for p in zip(tokens, tokens[1:])]
        while pairs and (best := min(pairs)) != none:
            i = pairs.index(best)
            tokens[i : i + 2] = [token := best & 0xFFFFFFFF]
            del pairs[i]
            if i:
                pairs[i - 1] = found((tokens[i - 1], token), none)
            if i < len(pairs):
                pairs[i] = found((token, tokens[i + 1]), none)
        return tokens

    def learn(self, words: list[str]) -> None:
        """Encodes new words and keeps their ids, packed."""
        proposed = [self.propose(w.encode()) for w in words]
        flat = np.array([t for p in proposed for t in p], np.int64)
        ends = np.cumsum([len(p) for p in proposed])
        ok = np.ones(len(flat), bool)
        pairs, which = np.unique(flat[:-1] * self.size + flat[1:], return_inverse=True)
        ok[:-1] = self.compatible(pairs // self.size, pairs % self.size)[which]
        ok[ends - 1] = True  # the next token belongs to another word
        failed = np.add.reduceat(~ok, np.r_[0, ends[:-1]]) > 0
        for i in np.flatnonzero(failed):
            proposed[i] = self.merge(words[i].encode())
        self.known.update((w, np.array(p, "<u4").tobytes()) for w, p in zip(words, proposed, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [self._words(t) for t in texts]
        if len(self.known) > self.bound:
            self.known.clear()
        if new := list({w for words in split for w in words if isinstance(w, str)} - self.known.keys()):
            self.learn(new)
        known = self.known
        return [b"".join([known[w] if isinstance(w, str) else w for w in words]) if special else b"".join(map(known.__getitem__, words)) for words, special in zip(split, (self.special_words and self.special_words.search(t) for t in texts), strict=True)]

    def _words(self, text: str) -> list:
        if not self.special_words or not self.special_words.search(text):
            return WORDS.findall(text)
        out, at = [], 0
        for m in self.special_words.finditer(text):
            out += [*WORDS.findall(text[at : m.start()]), np.array([self.special[m[0]]], "<u4").tobytes()]
            at = m.end()
        return out + WORDS.findall(text[at:])

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def shared_codec(vocabulary_file: str) -> BytePairCodec:
    """One codec per worker process, so that later tasks know the words of earlier ones."""
    return BytePairCodec(vocabulary_file)


def encode_documents(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_tokens``, ``ids_sha256``,
    ``decoded_sha256`` and, unless ``with_ids`` is off, the tokens' ``ids`` as
    packed little-endian unsigned 32-bit integers.

    A null text counts as empty and has no tokens.  Ids may be null or repeat;
    other columns are ignored.  Special tokens written out in a text become
    their ids, as the vocabulary's library does by default.  Texts pass in
    slices of a few megabytes, so memory follows the longest text.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(vocabulary_file)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                packed = codec.encode([t or "" for t in batch.column(1).to_pylist()])
                columns = [
                    batch.column(0),
                    pa.array([len(p) // 4 for p in packed], pa.int64()),
                    pa.array([sha256(p).hexdigest() for p in packed]),
                    pa.array([sha256(codec.decode(p).encode()).hexdigest() for p in packed]),
                ]
                names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(packed, pa.binary())] * with_ids, names=names + ["ids"] * with_ids)

    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * with_ids
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def document_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of all documents' ids and decoded texts with the 50k byte-level vocabulary of ``TOKENIZER_DIR``."""
    return encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=False)
