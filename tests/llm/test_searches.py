"""Prefix tries, ranked search and similar documents, each against a brute-force version.

All conversations and texts here are made up for the tests.
"""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from panelcast.llm import prefix_trie, ranked_search, signature_trees

TURNS = "conv_id long, turn long, role string, text string, depth string"
DOCS = "doc_id long, text string, n int"


def trie_by_brute_force(conversations):
    """Expected rows from {conv_id: [(role, text), ...]}."""
    members = collections.defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(o) == len(n) + 1 and o[:len(n)] == n for o in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(node))
        rows.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own),
                  sum(len(n) == len(node) + 1 for n in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard", [10, 500_000])
def test_prefix_trie_matches_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD_PREFIXES", shard)
    choose = random.Random(3)
    talks = {c: [(choose.choice(["user", ""]), choose.choice(["hi", "é!", ""])) for _ in range(choose.randint(0, 5))] for c in range(-5, 120)}
    talks |= {c: [("user", "same"), ("bot", "copy")] for c in range(200, 240)}
    rows = [(c, None if i == 0 else i, role or None, text or None, "extra") for c, own in talks.items() for i, (role, text) in enumerate(own)]
    members = spark.createDataFrame([(c,) for c in talks] + [(None,)], "conv_id long")
    got = prefix_trie.prefix_trie(spark.createDataFrame([*rows, (None, 1, "user", "no key", "")], TURNS), members).collect()
    assert {tuple(r) for r in got} == trie_by_brute_force(talks) and len(got) == len(set(got))


def test_prefix_trie_without_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).isEmpty()


def test_slots_are_dense_and_checked():
    digests = np.random.default_rng(1).integers(0, 2**63, (1000, 2), dtype=np.uint64)
    slots = prefix_trie.SlotTable(digests[:900])
    assert sorted(slots.find(digests[:900])) == list(range(900)) and (slots.find(digests[900:]) == -1).all()


def best_by_brute_force(docs, items, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(doc, own) for doc, text in docs if (own := collections.Counter(terms(text)))]
    count, length = len(held), sum(own.total() for _, own in held)
    found = []
    for item in {i for i, _ in items}:
        scores = []
        for doc, own in held:
            m = 10 + 90 * own.total() * count // length
            score = 0
            for term in {t for i, text in items if i == item for t in terms(text)}:
                df = sum(term in other for _, other in held)
                score += math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1))) * (10**9 * own[term] // (1000 * own[term] + 8 * m))
            if score:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("cells,group", [(1_000_000, 512), (50, 3)])
def test_ranked_search_matches_brute_force(spark, monkeypatch, cells, group):
    monkeypatch.setattr(ranked_search, "TABLE_CELLS", cells)
    monkeypatch.setattr(ranked_search, "GROUP_ITEMS", group)
    choose = random.Random(5)
    words = ["Alpha", "beta", "gamma7", "é", "ñu", "x", "y", "z", "rare"] + [f"w{i}" for i in range(40)]
    text = lambda size: choose.choice([" ", "_", "-"]).join(choose.choices(words, k=size))
    docs = [(i, text(choose.randint(1, 30))) for i in range(300)] + [(300, None), (301, ""), (302, "?!"), (303, "beta"), (304, "BETA")]
    items = [(i, text(6)) for i in range(20)] + [(30, None), (31, "..."), (32, "absent"), (33, "beta"), (33, "é")]
    got = ranked_search.ranked_search(spark.createDataFrame([(*d, 0) for d in docs], DOCS),
                                      spark.createDataFrame(items, "item_id long, text string"), 4)
    assert sorted(map(tuple, got.collect())) == best_by_brute_force(docs, items, 4)


def test_ranked_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", 0)], DOCS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.ranked_search(docs.where("false"), items).isEmpty()
    assert ranked_search.ranked_search(docs, items.where("false")).isEmpty()


@pytest.mark.parametrize("block", [250_000, 400])
def test_similar_documents_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(signature_trees, "BLOCK_RUNS", block)
    choose = random.Random(7)
    texts = {}
    for group in range(8):
        own = [f"w{choose.randint(0, 5000)}" for _ in range(choose.choice([9, 40, 150]))]
        for copy in range(14):
            changed = list(own)
            for place in choose.sample(range(len(own)), choose.randint(0, 1 + len(own) // 40)):
                changed[place] = f"new{copy}"
            texts[len(texts)] = " ".join(changed[:len(own) - copy % 3])
    texts |= {200: None, 201: "", 202: "Two words", 203: "two\twords", 204: "one"}
    sets = {}
    for doc, text in texts.items():
        own = (text or "").lower().split()
        sets[doc] = {tuple(own[i:i + 3]) for i in range(max(1, len(own) - 2))} if own else set()
    label = {d: d for d in sets}
    for _ in range(20):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    rows = [(d, t, 0) for d, t in texts.items()] + [(None, "no key", 0), (204, "one", 0)]
    got = signature_trees.similar_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got if r["doc_id"] is not None} == {
        (d, len(sets[d]), label[d]) for d in sets}
    assert len(got) == len(rows) and signature_trees.similar_documents(spark.createDataFrame([], DOCS)).isEmpty()
