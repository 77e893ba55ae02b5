"""Conversation tries, periodic runs, quality rules and list ranking against plain versions, on made-up rows."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from starloom.llm import conversation_trie, list_ranking, quality_rules, sharding, word_runs

TURNS = "conv_id long, turn long, role string, text string, node1 string, at int"


def test_lists_are_ranked_whatever_one_task_holds(spark):
    rng = random.Random(2)
    ids = rng.sample(range(5000), 900)
    rows = [(x, ids[i + 1] if i % 300 != 299 else None, 1, rng.randrange(5)) for i, x in enumerate(ids)]  # three lists
    expected, sums = {}, (0, 0)
    for x, after, one, w in rows:
        expected[x] = sums
        sums = (sums[0] + one, sums[1] + w) if after is not None else (0, 0)
    for held in (50, 10_000):
        found = list_ranking.rank_list(spark.createDataFrame(rows, "id long, next long, n long, w long"), ["n", "w"], held)
        assert {r["id"]: (r["n"], r["w"]) for r in found.collect()} == expected


def plain_trie(conversations):
    nodes, children = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        for k in range(len(conversations[c]) + 1):
            nodes[tuple(conversations[c][:k])].append(c)
    for n in nodes:
        if n:
            children[n[:-1]].append(n)
    leaves, saved = {}, {}
    for n in sorted(nodes, key=len, reverse=True):
        leaves[n] = sum(leaves[k] for k in children[n]) or 1
        saved[n] = sum(saved[k] for k in children[n]) + ((len(nodes[n]) - 1) * len(n[-1][1].encode()) if n else 0)
    ends = lambda n: sha256(",".join(str(c) for c in nodes[n] if len(conversations[c]) == len(n)).encode()).hexdigest()
    return sorted((m[0], len(n), nodes[n[:-1]][0] if n else -1, len(m), len(children[n]), leaves[n], saved[n], ends(n)) for n, m in nodes.items())


def test_prefixes_of_conversations_form_a_trie(spark):
    """Shared beginnings, copies, a very long conversation, repeated and null turns, nulls in roles and texts, and ids without turns."""
    rng = random.Random(4)
    rows = [(c, k, "user" if k % 2 == 0 else "bot", rng.choice(["ja", "né", "hm"])) for c in range(60) for k in range(rng.randrange(1, 7))]
    rows += [(70, k, "user", str(k % 3)) for k in range(700)] + [(c, k, "user", "same") for c in range(80, 120) for k in range(3)]
    rows += [(130, None, None, None), (130, None, "a", None), (130, 1, None, "x"), (130, 1, None, "x"), (None, 1, "user", "lost")]
    conversations = {c: [] for c in (*{r[0] for r in rows if r[0] is not None}, 500)}
    for c, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if c is not None:
            conversations[c].append((role or "", text or ""))
    turns = spark.createDataFrame([(*r, "clash", 1) for r in rows], TURNS)
    found = conversation_trie.prefix_trie(turns, spark.createDataFrame([(500,), (70,), (None,)], "conv_id long")).collect()
    assert sorted(tuple(-1 if v is None else v for v in r[:8]) for r in found) == plain_trie(conversations)
    assert all(r["leave"] - r["enter"] == 1 for r in found if not r["n_children"]) and {r["enter"] for r in found} | {r["leave"] for r in found} == set(range(2 * len(found)))
    assert conversation_trie.prefix_trie(turns.limit(0)).count() == 0


def plain_runs(words, least):
    found, n = [], len(words)
    for p in range(1, n // 2 + 1):
        i = 0
        while i + p < n:
            start = i
            while i + p < n and words[i] == words[i + p]:
                i += 1
            length = i + p - start
            if length >= max(least, 2 * p) and not any(all(words[k] == words[k + q] for k in range(start, start + length - q)) for q in range(1, p)):
                found.append((start, length, p))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [2, 12])
def test_periodic_runs_equal_those_found_by_trying_all_periods(spark, least):
    rng = random.Random(6)
    texts = [None, "", " \n ", "a", "la " * 50, "A a " * 9, "x y " * 12]
    for _ in range(150):
        words = [rng.choice("abcdefghij"[: rng.choice([1, 2, 3, 10])]) for _ in range(rng.randrange(40))]
        texts.append(rng.choice([" ", "\t\n"]).join(words + words[:5] * rng.randrange(6) + ["é"]))
    texts.append(" ".join(f"w{i % 1500}" for i in range(4000)))
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    docs = spark.createDataFrame([(None if i == 9 else i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in word_runs.periodic_runs(docs, least).collect()}
    for i, words in enumerate(split):
        runs = plain_runs(words, least) if len(words) < 1000 else [(0, 4000, 1500)]
        dropped = {k for start, length, p in runs for k in range(start + p, start + length)}
        assert found[None if i == 9 else i] == (runs, " ".join(w for k, w in enumerate(words) if k not in dropped)), texts[i]
    assert word_runs.run_report(docs.limit(0)).count() == 0


def test_rules_measure_whole_texts(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choice(["the", "of", "über", "cat", "und", "tree", "x#", "la", "green", "stone", "water"]) + str(rng.randrange(40)) * (rng.random() < 0.7) for _ in range(n))
    texts = [None, "", "\n\n", "one", "a b c a b c", "same line\nsame line\n \nsame line ", "$%& " * 80, prose(30), prose(400), (prose(60) + "\n") * 3, prose(20_000), "- item\n" * 70]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    for r in quality_rules.judge_by_rules(rows).collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [*zip(words, words[1:], words[2:])]
        times = Counter(windows)
        repeated = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 3)}
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len({*lines}), len(repeated))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words)) and r["kept"] == (not r["reasons"]) and (r["kept"] or r["doc_id"] not in (8, 10))
    assert quality_rules.judge_by_rules(rows.limit(0)).count() == 0


def test_most_shards_hold_no_row_of_a_source_whatever_its_name_begins_with(spark):
    sources = [f"https://example.org/section/{i:02d}" for i in range(50)]  # made up
    rows = [(i, f"text {i}", sources[i * 7919 % 50]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    shards, source = defaultdict(set), {i: s for i, _, s in rows}
    for r in sharding.shard_by_curve(docs, ["source"]).collect():
        shards[source[r["doc_id"]]].add(r["shard"])
    assert sum(map(len, shards.values())) / 50 < 1.3
    with pytest.raises(ValueError, match="dimensions"):
        sharding.shard_by_curve(docs, ["source"] * 8)
