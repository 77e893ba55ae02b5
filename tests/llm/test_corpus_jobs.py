"""Each job against a plain version of itself, on small made-up rows with odd ones among them."""

import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm import bpe, components, decontamination, minhash, quality, sentence_spans, sharding, substrings, tokens, vectors

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, anchor string, key string"
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: prose with copies, near copies, shared passages, ties, nulls and a very long one."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["th", "er", "é", "on", "漢", "st", "a"]) for _ in range(rng.randrange(1, 5)))
    prose = lambda n: " ".join(word() + rng.choice(["", "", "", ".", ",", "\n"]) for _ in range(n))
    shared = prose(60)
    texts = [None, "", " ", "a", "a b", "x" * 300, "A  b", "<|endoftext|> a", prose(9000), shared]
    texts += [prose(rng.randrange(1, 120)) for _ in range(30)]
    texts += [f"{prose(10)} {shared} {prose(10)}" for _ in range(8)] + texts[10:18]
    for t in texts[10:25]:
        words = t.split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    return [*enumerate(texts), (None, "no id"), (None, None), (3, "a")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with further columns whose names clash with those used inside the jobs."""
    return spark.createDataFrame([(i, t, None if (i or 0) % 7 == 0 else "en", f"s{(i or 0) % 3}", len(t or ""), "x", None, "y") for i, t in rows], SCHEMA)


def same(df, columns, expected):
    order = lambda rows: sorted(map(tuple, rows), key=repr)
    assert order(df.select(*columns).collect()) == order(expected)


def test_token_counts_equal_those_of_whole_texts(docs, rows):
    model = SentencePieceProcessor(model_file=PIECES)
    same(tokens.count_tokens(docs, PIECES, 10), ["doc_id", "n_bytes", "n_tokens", "over_limit"], [(i, len((t or "").encode()), n := len(model.encode(t or "")), n > 10) for i, t in rows])
    chunked = tokens.ChunkedCounter(PIECES, 40, 4)
    texts = [t or "" for _, t in rows] + ["a" * 500, "▁ " * 90]
    assert chunked.count(texts) == [len(x) for x in model.encode(texts)]


def test_bytes_encode_and_decode_as_in_the_library(docs, rows):
    library = Tokenizer.from_file(BYTES)
    ids = {(r["doc_id"], r["n_tokens"], bytes(r["ids"])) for r in bpe.encode_documents(docs, BYTES).collect()}
    assert ids == {(i, len(x := library.encode(t or "", add_special_tokens=False).ids), np.array(x, "<u4").tobytes()) for i, t in rows}
    codec = bpe.BytePairCodec(BYTES)
    odd = ["".join(map(chr, range(a, a + 400))) for a in range(0, 0xD000, 400)] + ["zq" * 500]
    assert codec.encode(odd) == [np.array(x.ids, "<u4").tobytes() for x in library.encode_batch(odd, add_special_tokens=False)]
    assert [codec.decode(x) for x in codec.encode(odd)] == odd


def test_repeated_strings_go(docs, rows):
    seen, expected = set(), []
    for i, t in sorted((r for r in rows[:-1] if r[0] is not None), key=lambda r: r[0]):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 99):
            gone[s : s + 100] |= data[s : s + 100] in seen
            seen.add(data[s : s + 100])
        expected.append((i, len(data), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]][: len(gone)]).sum())))
    same(substrings.remove_repeated_strings(docs).filter("doc_id is not null").distinct(), ["doc_id", "n_bytes", "n_removed", "n_spans"], expected)


def test_strings_whose_digests_begin_alike_stay(spark):
    """Made-up texts of 100 bytes with one anchor, whose digests share the upper 32 bits."""
    start = "Both texts begin with these words, which hold the anchor; then: "
    texts = [start + f"{n:036d}" for n in (167806, 171193)]
    (a, x), (b, y) = [[int(c[0]) for c in substrings.stretches(t.encode(), 100)[:2]] for t in texts]
    assert a == b and x != y and x >> 32 == y >> 32
    same(substrings.remove_repeated_strings(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")), ["doc_id", "n_removed"], [(0, 0), (1, 0)])


@pytest.mark.parametrize("block", [minhash.BLOCK, 3])
def test_near_duplicates_are_grouped(docs, rows, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)  # with 3, most circles are dealt over several blocks
    sets = {}
    for i, t in rows:
        words = (t or "").encode().lower().split()
        n = min(5, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
    group = {i: i for i in sets if i is not None}
    for _ in range(5):
        for a in group:
            for b in group:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    same(minhash.near_duplicates(docs).filter("doc_id is not null").distinct(), ["doc_id", "n_shingles", "component_id", "kept"], [(i, len(sets[i]), g, i == g) for i, g in group.items()])


def test_a_large_group_of_near_copies_is_one_component(spark):
    """Made-up copies of one text, each with its own changed word: far more pairs than documents."""
    words = [f"w{i}" for i in range(80)]
    texts = [" ".join(words)] + [" ".join([*words[:k], f"x{k}", *words[k + 1 :]]) for k in range(60)] + ["another text of its own"]
    found = minhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    same(found, ["doc_id", "component_id"], [*[(i, 0) for i in range(61)], (61, 61)])


def test_similarities_that_signatures_would_miss_are_refused(docs):
    with pytest.raises(ValueError, match="percent"):
        minhash.near_duplicates(docs, percent=74)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 140)}}


def test_vectors_link_by_cosine_within_labels(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", 30)
    monkeypatch.setattr(vectors, "BLOCK", 20)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 8))
    data = [(i, (base[i % 60] + rng.normal(size=8) * 0.08).tolist(), i % 2) for i in range(300)]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [None] * 8, 1), (904, data[0][1], None), (905, data[0][1], 0)]
    x = np.array([v for _, v, _ in data] + [data[0][1]])
    ids, label = np.array([*range(300), 905]), np.array([*(l for _, _, l in data), 0])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.98) & (label[:, None] == label)
    group = ids.copy()
    for _ in range(50):
        group = np.where(linked, group, 10**6).min(axis=1)
    expected = [(int(i), int(n) - 1, int(g)) for i, n, g in zip(ids, linked.sum(axis=1), group, strict=True)] + [(i, 0, i) for i in range(900, 905)]
    same(vectors.near_duplicate_vectors(spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, label int")), ["vec_id", "n_links", "component_id"], expected)


def test_benchmark_windows_are_found(spark, docs, rows):
    long = rows[8][1].split()
    items = [(1, " ".join(long[40:55])), (2, "a b"), (3, None), (4, "?!"), (5, " ".join(long[90:100])), (None, " ".join(long[200:230]))]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = []
    for i, t in rows:
        words, hit, found = split(t), set(), set()
        for item, text in items:
            w = split(text)
            n = min(10, len(w))
            windows = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if w else set()
            for k in range(len(words) - n + 1) if w else ():
                if tuple(words[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= {str(item)} - {"None"}  # items without an id are hit, but not listed
        expected.append((i, len(words), len(hit), sorted(found)))
    same(decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string")), ["doc_id", "n_words", "n_hit", "items"], expected)


def test_repeated_sentences_lose_all_but_the_first(spark):
    passage = "One two three four five six seven. Eight nine ten eleven twelve thirteen. More words to be long enough here. "
    df = spark.createDataFrame([(1, f"First start. {passage}"), (2, f"{passage}Own end."), (3, None), (4, ""), (2, "Other text.")], "doc_id long, text string")
    same(sentence_spans.remove_repeated_sentences(df), ["doc_id", "text"], [(1, f"First start. {passage}"), (2, "Own end."), (3, ""), (4, ""), (2, "Other text.")])


def test_repeated_passages_go_up_to_their_end(spark):
    """Made-up passages, each followed by something else: short last sentences, one long sentence, and one without spaces."""
    numbered = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    short_end = "".join(f"{numbered(x, n)}. " for x, n in (("a", 25), ("b", 25), ("c", 6), ("d", 6)))
    unspaced = "".join(map(chr, range(0x4E00, 0x4E19))) + "。" + "".join(map(chr, range(0x5000, 0x5019))) + "。"
    endless = numbered("e", 60)
    texts = [f"{short_end}Own end.", f"{short_end}Another one.", f"{unspaced}一。", f"{unspaced}二。", f"{endless} stays here", f"before it {endless} comes another end"]
    left = dict(sentence_spans.remove_repeated_sentences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).select("doc_id", "text").collect())
    assert [left[i] for i in range(5)] == [texts[0], "Another one.", texts[2], "二。", texts[4]]
    assert left[5].startswith("before it ") and left[5].endswith("comes another end") and len(re.findall(r"e\d+", left[5])) < 2 * sentence_spans.WINDOW


def test_shards_are_even_and_slots_gapless(docs, rows):
    found = sharding.shard_by_curve(docs, ["source", "lang", "n_chars"], 8).collect()
    slots = [sorted(r["slot"] for r in found if r["shard"] == s) for s in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1 and len(found) == len(rows)
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    assert (np.abs(np.diff(grid[np.argsort(sharding.hilbert_index(grid, 3))], axis=0)).sum(axis=1) == 1).all()


def test_quality_on_held_out_labels(spark, data_dir):
    """Nearly all clean documents stay, and most others go, among those that the sample leaves out."""
    source = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{source}/labels.parquet")
    judged = quality.classify(spark.read.parquet(f"{source}/documents.parquet"), labels.filter("doc_id % 3 > 0")).join(labels.filter("doc_id % 3 = 0"), "doc_id")
    clean = judged.groupBy((F.col("quality") == 1) & (F.col("toxic") == 0)).agg(F.avg(F.col("keep").cast("int"))).collect()
    rates = dict(map(tuple, clean))
    assert rates[True] > 0.98 and rates[False] < 0.15


def test_site_posteriors_leave_the_document_out(spark):
    """Made-up rates of a large host, small ones and a null one, against sums over all other documents."""
    rng = random.Random(4)
    sites = [("a", "x", 0.6, 60), ("a", "y", 0.4, 30), ("b", "x", 0.1, 20), ("b", None, 0.2, 8), ("c", "z", 0.5, 1), (None, None, 0.05, 12)]
    data = [(i, h, p, min(1.0, max(0.0, rng.gauss(r, 0.1)))) for i, (h, p, r) in enumerate((h, p, r) for h, p, r, n in sites for _ in range(n))]
    mean = lambda x: sum(x) / len(x)
    of = lambda *site: [r for _, h, p, r in data if (h, p)[: len(site)] == site]
    hosts, paths, n, base = [*dict.fromkeys(s[:1] for s in sites)], [s[:2] for s in sites], len(data), mean([r for *_, r in data])
    within = sum((r - mean(of(*p))) ** 2 for p in paths for r in of(*p)) / (n - len(paths))
    path_in_host = sum(len(of(*p)) ** 2 / len(of(p[0])) for p in paths)
    of_paths = max(0, sum(len(of(*p)) * (mean(of(*p)) - mean(of(p[0]))) ** 2 for p in paths) - (len(paths) - len(hosts)) * within) / (n - path_in_host)
    between = sum(len(of(*h)) * (mean(of(*h)) - base) ** 2 for h in hosts) - (len(hosts) - 1) * within - of_paths * (path_in_host - sum(len(of(*p)) ** 2 for p in paths) / n)
    of_hosts = between / (n - sum(len(of(*h)) ** 2 for h in hosts) / n)
    assert within and of_paths > 0 and of_hosts > 0
    k_host, k_path = max(1, (within + of_paths) / of_hosts), max(1, within / of_paths)
    odds, expected = lambda p: math.log((p + 1e-6) / (1 - p + 1e-6)), {}
    for i, h, p, r in data:
        host_rate = (sum(of(h)) - r + k_host * base) / (len(of(h)) - 1 + k_host)
        expected[i] = odds((sum(of(h, p)) - r + k_path * host_rate) / (len(of(h, p)) - 1 + k_path)) - odds(base)
    found = quality.with_site_posteriors(spark.createDataFrame(data, "id long, host string, path string, junk double"), ["junk"])
    assert dict(found.select("id", "junk_shift").collect()) == pytest.approx(expected)


def test_signs_are_counted_in_the_whole_text():
    """Made-up rows of 80 characters that all begin with a sign: their share is the same in a long text."""
    row = "| " + "word " * 15 + "ab\n"
    assert len(row) == 80 and quality.traits(row * 4000)[0] == pytest.approx(quality.traits(row * 10)[0])


def test_every_pipeline_stage_takes_effect(spark, data_dir):
    """Each filter drops documents, the removal of passages only shortens them, and most documents stay."""
    source = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    size = lambda df: df.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    sizes = [size(docs)]
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, source).checkpoint()
        assert kept.columns == docs.columns
        sizes.append(size(kept))
        docs = kept
    (n0, _), (n1, _), (n2, b2), (n3, b3), (n4, _) = sizes
    assert n0 > n1 > n2 == n3 > n4 > 600 and b3 < b2
