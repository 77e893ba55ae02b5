"""Periodic runs of words inside documents: a stretch that repeats itself at least twice in a row.

Every run starts over at a Lyndon root: a word sequence smaller than all its own
suffixes, under an order of the words or under its reverse.  The grouping phase
of Baier's suffix sorter gives the longest Lyndon sequence at each position
directly, without sorting suffixes; those that repeat are extended to both sides
as far as the text matches itself (longest common extensions, found in hashes).

Words of a run occur in a group that the same text holds again, so only
stretches covered by repeated groups go through this; no run is lost by that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.hashing import FACTOR, INVERSE, SpanHasher, mix

#: Bytes that separate words: space, tab and the ASCII line breaks.
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Texts are handled together up to about this many bytes; a longer one by itself.
SLICE_BYTES = 4_000_000


def lyndon_lengths(letters: list[int]) -> list[int]:
    """For each position, the length of the longest Lyndon sequence that starts there.

    ``letters`` are ranks from 0 without gaps.  Positions begin grouped by letter.  Groups are taken from the
    highest down; what is left of a taken position, past all positions taken,
    grows by the taken group's sequence, once for each that follows it in a row,
    and moves to a new group right above its old one.
    """
    n = len(letters)
    left, right = list(range(-1, n)), list(range(1, n + 2))
    length, group = [1] * n, list(letters)
    members: list[list[int]] = [[] for _ in range(max(letters, default=-1) + 1)]
    for i, g in enumerate(letters):
        members[g].append(i)
    top = len(members) - 1
    below, above = list(range(-1, top)), list(range(1, top + 2))
    while top >= 0:
        grown: list[list[int]] = []  # positions left of taken ones, and how many of those follow in a row
        size = 0
        for i in members[top]:
            if group[i] == top:
                size = length[i]
                j, k = left[i], right[i]
                if k < n:
                    left[k] = j
                if j >= 0:
                    right[j] = k
                    if grown and grown[-1][0] == j:
                        grown[-1][1] += 1
                    else:
                        grown.append([j, 1])
        if len(grown) > 1:
            grown.sort(key=lambda x: -x[1])  # the more that follow, the higher the new group
        made: dict[tuple[int, int], int] = {}
        for j, times in grown:
            old = group[j]
            new = made.get((old, times))
            if new is None:
                new = made[old, times] = len(members)
                up = above[old]
                members.append([])
                above.append(up)
                below.append(old)
                above[old] = below[up] = new
            members[new].append(j)
            group[j] = new
            length[j] += times * size
        top = below[top]
    return length


def extension(sums: np.ndarray, powers: np.ndarray, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words from a and from b > a on are equal; with ``back``, how many before a and before b."""
    low, high = np.zeros(len(a), np.int64), a.copy() if back else len(sums) - 1 - b
    while (low < high).any():
        middle = (low + high + 1) // 2
        x, y = (a - middle, b - middle) if back else (a, b)
        same = (sums[x + middle] - sums[x]) * powers[b - a] == sums[y + middle] - sums[y]
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def runs_of(words: np.ndarray, least: int) -> np.ndarray:
    """Start, length and period of all runs of at least ``least`` words, given the words' hashes."""
    n = len(words)
    letters = np.unique(words, return_inverse=True)[1]
    powers = np.full(n + 1, FACTOR, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    sums = np.r_[np.uint64(0), np.cumsum(words * powers[:n])]
    found = []
    for order in (letters, letters.max() - letters):
        period = np.array(lyndon_lengths(order.tolist()))
        at = np.arange(n)
        after, before = np.minimum(at + period, n - 1), np.maximum(at - 1, 0)
        repeats = (at + period < n) & (words[at] == words[after]) | (at > 0) & (words[before] == words[at + period - 1])
        at, period = at[repeats], period[repeats]
        start = at - extension(sums, powers, at, at + period, back=True)
        length = at + period + extension(sums, powers, at, at + period) - start
        found.append(np.stack([start, length, period], 1)[length >= np.maximum(least, 2 * period)])
    return np.unique(np.concatenate(found), axis=0)


def find_runs(texts: list[bytes], least: int) -> list[tuple[np.ndarray, bytes]]:
    """Each text's runs, by start and period, and its words without the repetitions, joined by single spaces."""
    data = b" ".join([*texts, b""])
    blank = BLANKS[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    words = SpanHasher(data).spans(starts, ends)
    first = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))

    # Any two copies in a run hold a common group of this size, and all groups that repeat cover the run.
    size = least // 2
    groups = words
    for k in range(1, size):
        groups = groups[:-1] * np.uint64(FACTOR) + words[k:]
    whole = text_of[: len(groups)] == text_of[size - 1 :]
    groups = mix(groups + text_of[: len(groups)].astype(np.uint64) * np.uint64(INVERSE))[whole]
    ordered = np.sort(groups)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    found: dict[int, list[np.ndarray]] = {}
    if len(twice):
        again = np.flatnonzero(whole)[twice[np.minimum(np.searchsorted(twice, groups), len(twice) - 1)] == groups]
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, again, 1)
        np.add.at(steps, again + size, -1)
        covered = np.r_[0, np.where(np.cumsum(steps)[:-1] > 0, text_of + 1, 0), 0]
        change = np.flatnonzero(np.diff(covered))
        for a, b in zip(change, change[1:]):
            if covered[a + 1] and b - a >= least and len(runs := runs_of(words[a:b], least)):
                text = int(text_of[a])
                found.setdefault(text, []).append(runs + [a - first[text], 0, 0])
    out = []
    for i, text in enumerate(texts):
        parts = text.split()
        runs = np.concatenate(found[i]) if i in found else np.zeros((0, 3), np.int64)
        if len(runs):
            steps = np.zeros(len(parts) + 1, np.int64)
            np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
            np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
            parts = [parts[k] for k in np.flatnonzero(np.cumsum(steps)[:-1] == 0)]
        out.append((runs[np.lexsort((runs[:, 2], runs[:, 0]))], b" ".join(parts)))
    return out


def slices(texts: list[bytes], most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``most`` bytes."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= most:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def periodic_runs(docs: DataFrame, least: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``runs`` and ``collapsed``.

    A run is a stretch of at least ``least`` words, and of at least twice its
    smallest period, that no neighbouring word extends with that period.
    ``runs`` holds start (a word number from 0), length and period, ordered by
    start, then period.  ``collapsed`` is the text without the words that a run
    holds after its first period, joined by single spaces.  A null text and one
    without words have no runs and collapse to nothing.  Repeated rows each get
    their result; other columns are ignored.  Texts pass in slices of a few
    megabytes, so memory follows the longest text.  ``least`` is 2 or more.
    """
    if least < 2:
        raise ValueError("a run holds at least two words")
    kind = docs.schema[id_col].dataType.simpleString()
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            for a, b in slices(texts):
                found = find_runs(texts[a:b], least)
                ends = np.cumsum([0] + [len(runs) for runs, _ in found], dtype=np.int32)
                flat = np.concatenate([runs for runs, _ in found]).astype(np.int64)
                runs = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(c) for c in flat.T], fields=list(run_type.value_type)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), runs, pa.array([text for _, text in found], pa.binary())], names=["id", "runs", "collapsed"])

    found = docs.select(F.col(id_col).alias("id"), F.encode(text_col, "UTF-8").alias("text")).mapInArrow(search, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return found.select(F.col("id").alias(id_col), "runs", F.decode("collapsed", "UTF-8").alias("collapsed"))


def run_report(docs: DataFrame, least: int = 12) -> DataFrame:
    """Per document: the number of runs, the longest one (of equals the first, then that of the least period), and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    found = periodic_runs(docs, least).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
