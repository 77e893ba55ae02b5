"""Token counts of whole texts with a sentence-piece model.

Huge documents are encoded as overlapping chunks, which keeps the cost
proportional to the length.  Neighbouring chunks are spliced at a boundary
inside their overlap that is proven stable: merges only ever build pieces of
the vocabulary, so where no piece holds the two characters beside a boundary
next to each other, no merge crosses it in any context, and the tokens on
either side don't depend on the other side.  An overlap without such a
boundary is widened until it has one or the text ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"  # how the model's pieces write a space


class ChunkedCounter:
    """Counts the tokens of texts, chunk by chunk where they are long."""

    def __init__(self, model_file: str, chunk_chars: int = 8000, overlap_chars: int = 128):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.chunk, self.overlap = chunk_chars, overlap_chars
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        plain = [not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i)) for i in range(len(pieces))]
        self.joined = {p[i : i + 2] for p, ok in zip(pieces, plain, strict=True) if ok for i in range(len(p) - 1)}
        # Characters per token: of a character spelled in byte tokens, only the first byte counts.
        self.chars = np.array([len(p) if ok else int(not 0x80 <= int(p[3:5], 16) < 0xC0) if self.model.is_byte(i) else 1 for i, (p, ok) in enumerate(zip(pieces, plain, strict=True))])

    def stable(self, text: str, at: int) -> bool:
        """Whether no token can cover the characters on both sides of ``at``."""
        return text[at - 1 : at + 1].replace(" ", SPACE) not in self.joined

    def plan(self, text: str) -> list[tuple[int, int, int, int]]:
        """Chunks as (first, last, from, to): characters encoded, and the part whose tokens count."""
        chunks, first, begin, n = [], 0, 0, len(text)
        while n - first > self.chunk:
            low, width = first + self.chunk - self.overlap, self.overlap
            low = max(low, begin + 1)
            high = low + width
            splice = None
            while splice is None and high < n:
                splice = next((i for i in range(high - 1, low, -1) if self.stable(text, i)), None)
                if splice is None:
                    width *= 2
                    high = low + width
            if splice is None:
                break
            chunks.append((first, high, begin, splice))
            first, begin = low, splice
        return [*chunks, (first, n, begin, n)]

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text, as the model gives them for the whole text."""
        plans = [self.plan(t) for t in texts]
        ids = iter(self.model.encode([t[a:b] for t, plan in zip(texts, plans, strict=True) for a, b, _, _ in plan], num_threads=1))
        return [self._spliced(text, plan, [next(ids) for _ in plan]) for text, plan in zip(texts, plans, strict=True)]

    def _spliced(self, text: str, plan: list[tuple[int, int, int, int]], encoded: list[list[int]]) -> int:
        if len(plan) == 1:
            return len(encoded[0])
        total = 0
        for (first, last, begin, end), ids in zip(plan, encoded, strict=True):
            # The model puts a space before each chunk, so offsets start one character early.
            offsets = np.cumsum(self.chars[ids]) + (first - 1)
            low = 0 if begin == 0 else np.searchsorted(offsets, begin, "left") + 1
            high = len(ids) if end == len(text) else np.searchsorted(offsets, end, "left") + 1
            for cut, edge, at in ((begin > 0, begin, low), (end < len(text), end, high)):
                if cut and offsets[at - 1] != edge:
                    return len(self.model.encode(text))  # the chunks don't align: widen to the whole text
            total += high - low
        return int(total)


def count_tokens(docs: DataFrame, model_file: str, token_limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``token_limit`` tokens).

    A null text counts as empty and an empty text has no tokens.  Ids may be
    null or repeat; other columns are ignored.  ``model_file`` must be readable
    at the same path by every executor.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = ChunkedCounter(model_file)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(counter.count(texts), pa.int64())], names=["id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > token_limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents with the 32k-piece model of ``TOKENIZER_DIR``."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
