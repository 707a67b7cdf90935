"""Ranked search, conversation tries and phrase fingerprints against brute force, on rows that the tests make up."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stowage.llm import lexical_search, phrases, prefix_trie


def _terms(text):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return [t.translate(low) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def _ranked(texts, queries, k):
    counts = [(i, collections.Counter(_terms(t))) for i, t in texts]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    with_term = collections.Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * with_term[t] + 1))) for t in set(_terms(text))}
        scores = []
        for i, c in counts:
            part = 10 + 90 * c.total() * n // total
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * part)) for t, w in weight.items() if c[t]), i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return out


@pytest.mark.parametrize("block", [4, 1024])
def test_search_equals_scoring_everything(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block)
    monkeypatch.setattr(lexical_search, "SHARD_DOCS", 50)
    rng = random.Random(5)
    words = [f"{c}{k}" for k in range(40) for c in "aé"]
    prose = lambda n: " ".join(rng.choices(words, [1 / (1 + k) for k in range(len(words))], k=n))
    texts = [(i, prose(rng.randint(0, 40)).title()) for i in range(300)] + [(400, None), (401, "--"), (402, "A0 " * 700), (None, "É7,a9")]
    texts += [(500 + i, texts[9][1]) for i in range(30)]  # copies, whose scores tie
    queries = [(i, prose(8)) for i in range(12)] + [(50, None), (51, "unseen"), (52, texts[9][1]), (53, "é7 a9")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(3)
    index = lexical_search.build_index(docs)
    found = lexical_search.search(index, spark.createDataFrame(queries, "item_id long, text string"), 10).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == _ranked(texts, queries, 10)


def test_search_in_nothing_and_for_nothing(spark):
    docs, items = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    one = lambda c: spark.createDataFrame([(1, "a b")], f"{c} long, text string")
    assert lexical_search.search(lexical_search.build_index(docs), one("item_id")).count() == 0
    assert lexical_search.search(lexical_search.build_index(one("doc_id")), items).count() == 0


def test_packed_numbers_come_back():
    values = np.array([1, 127, 128, 16383, 16384, 5, 2**31 - 1, 1])
    data, ends = lexical_search.packed(values)
    assert lexical_search.unpacked(data).tolist() == values.tolist() and ends[-1] == len(data)


def _trie(conversations):
    """All nodes by listing every beginning: (conv_id, depth, parent, members, children, leaves, saved, ends)."""
    members = collections.defaultdict(list)
    for c, path in conversations.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    children = collections.defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        saved[p] = sum(saved[c] for c in children[p]) + (len(members[p]) - 1) * (len(p[-1][1].encode()) if p else 0)
    ends = lambda p: hashlib.sha256(",".join(str(c) for c in sorted(members[p]) if conversations[c] == p).encode()).hexdigest()
    return collections.Counter(
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p], ends(p))
        for p, m in members.items()
    )


@pytest.mark.parametrize("limit", [1, 6, 1000])
def test_trie_nodes(spark, limit):
    """The turns are made up for this test."""
    rng = random.Random(limit)
    made = {c: tuple((rng.choice("ua"), rng.choice(["yes", "nö", ""])) for _ in range(rng.randint(1, 6))) for c in range(150)}
    made |= {200 + c: (("u", "long"),) * 30 for c in range(40)}  # many equal ones, and one that goes on
    made[300] = made[200] + (("a", "end"),)
    rows = [(c, n or None, role, text or None, "clash") for c, path in made.items() for n, (role, text) in enumerate(path)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").repartition(4)
    paths = prefix_trie.turn_paths(table)
    paths = paths.union(spark.createDataFrame([(900, []), (None, [])], paths.schema))  # no turns; no id
    got = collections.Counter(map(tuple, prefix_trie.prefix_nodes(paths, limit).collect()))
    assert got == _trie(made | {900: ()})


def test_trie_of_nothing(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_nodes(prefix_trie.turn_paths(table)).count() == 0


def test_phrases_are_the_shortest_new_runs_of_words():
    words, seen, phrase = "a b a b a b c a b c".encode().split(), set(), ()
    for w in words:
        phrase += (w,)
        if phrase not in seen:
            seen.add(phrase)
            phrase = ()
    assert seen == {(b"a",), (b"b",), (b"a", b"b"), (b"a", b"b", b"c")}
    assert len(phrases.phrases_of(b" ".join(words))) == len(seen)
    assert len(phrases.phrases_of("日本語".encode() * 2000)) > 100  # no spaces: read byte by byte


def test_fingerprints_estimate_shared_phrases(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    made = [(i, text, text + " " + prose(rng.randint(1, 900)), i, {"k": i}) for i, text in enumerate(prose(rng.randint(1, 900)) for _ in range(60))]
    made += [(100, None, "", 0, None), (101, "x" * 90_000, prose(3), 0, None), (102, " \n", None, 0, None), (100, None, "", 0, None)]
    docs = spark.createDataFrame(made, "doc_id long, text string, other string, prints long, facts map<string,int>").repartition(3)
    prints = phrases.with_fingerprints(docs, ["text", "other"])
    assert prints.columns == docs.columns
    found = {r.doc_id: r for r in prints.withColumn("near", phrases.likeness("text", "other")).collect()}
    assert len(found) == 63 and found[100].near == found[102].near == 1 and found[101].near == 0
    for i, text, other, n, facts in made[:60]:
        a, b = (phrases.phrases_of(t.encode()) for t in (text, other))
        assert abs(found[i].near - len(a & b) / len(a | b)) < 0.2 and (found[i].prints, found[i].facts) == (n, facts)
    assert phrases.with_fingerprints(docs.limit(0), ["text"]).count() == 0
