"""Sketch links, conversation trees and whitening against plain versions, on rows made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlake.llm import sketch_links, turn_trie, whitening


def plain_components(texts, width=3, percent=85):
    sets = {}
    for doc, text in texts.items():
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {doc: doc for doc in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {doc: low if r == high else r for doc, r in root.items()}
    return {doc: (len(sets[doc]), root[doc]) for doc in texts}


def test_sketch_links_equal_all_pairs(spark, prose, monkeypatch):
    monkeypatch.setattr(sketch_links, "BLOCK", 8)
    r, texts = random.Random(3), {}
    for family in range(4):  # copies that drift away from each other, some just past the threshold
        words = prose(family, 150).split()
        for k in range(20):
            words = words.copy()
            for _ in range(r.randrange(3)):
                words[r.randrange(len(words))] = f"new{r.random()}"
            texts[family * 20 + k] = " ".join(words)
    texts |= {100 + k: prose(50 + k, 40) for k in range(10)} | {200: texts[0].upper(), 201: "one two", 202: "One  two", 203: None, 204: " \n"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = sketch_links.link_by_sketches(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_components(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_sketch_links_take_odd_and_no_documents(odd_documents, no_documents):
    found = sketch_links.link_by_sketches(odd_documents).collect()
    assert len(found) == odd_documents.count()
    assert {r.component_id for r in found if r.doc_id in (6, 7)} == {6}
    assert sketch_links.link_by_sketches(no_documents).count() == 0


def plain_tree(conversations):
    members, nodes = defaultdict(list), {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)

    def below(top):
        return [n for n in members if n[: len(top)] == top]

    for node, own in members.items():
        children = [n for n in below(node) if len(n) == len(node) + 1]
        leaves = sum(all(len(conversations[c]) == len(n) for c in members[n]) for n in below(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below(node) if n)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        nodes[min(own), len(node)] = parent, len(own), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()
    return nodes


@pytest.mark.parametrize("sizes", [{}, {"shard_turns": 20, "band_depth": 2}])
def test_turn_trie_equals_a_plain_one(spark, sizes):
    r = random.Random(8)
    conversations = {c: [(r.choice(["user", ""]), r.choice(["hi", "né", ""])) for _ in range(r.randrange(7))] for c in range(-5, 60)}
    conversations[70] = conversations[71] = [("user", "again")] * 40
    turns = [(c, k if k else None, a or None, t or None, 1) for c, ts in conversations.items() for k, (a, t) in enumerate(ts)]
    turns.append((None, 1, "user", "nobody's", 1))
    r.shuffle(turns)
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, depth int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = {tuple(n)[:2]: tuple(n)[2:] for n in turn_trie.build_turn_trie(table, ids, **sizes).collect()}
    assert found == plain_tree(conversations)


def test_turn_trie_of_no_conversation(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_trie.build_turn_trie(nothing, nothing).count() == 0
    assert turn_trie.build_turn_trie(nothing).count() == 0


def test_node_slots_are_minimal_and_know_strangers():
    r = np.random.default_rng(1)
    digests = r.integers(0, 2**63, (5000, 2), dtype=np.uint64)
    table = turn_trie.NodeSlots(digests)
    assert sorted(table.find(digests)) == list(range(5000))
    assert (table.find(digests[:, ::-1].copy()) == -1).all()


def test_whitened_vectors_have_unit_covariance_and_exact_axes(spark):
    r = np.random.default_rng(4)
    values = r.normal(0, 1, (300, 6)) @ np.diag([9, 5, 3, 1, 1e-3, 0]) @ np.linalg.qr(r.normal(0, 1, (6, 6)))[0] + 1000
    rows = [(k, v.tolist(), "own") for k, v in enumerate(values)]
    odd = [(900, None, "x"), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (902, [float("nan")] * 6, "x"), (903, [1.0], "x"), (904, [], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>, whitened string")
    model = whitening.fit_whitening(table)
    want = np.sort(np.linalg.eigvalsh(np.cov(values.T, bias=True)))[::-1]
    assert model.n == 300 and len(model.variances) == 5
    assert model.variances == pytest.approx(want[:5], rel=1e-6)
    found = whitening.whiten(table, model).orderBy("vec_id").collect()
    white = np.array([f.whitened for f in found])
    assert [f.vec_id for f in found] == list(range(300))
    assert np.abs(np.cov(white.T, bias=True) - np.eye(5)).max() < 1e-6


def test_whitening_of_nothing_and_of_copies(spark):
    copies = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(5)], "vec_id long, vector array<double>")
    for table, rows in ((copies, 5), (copies.limit(0), 0), (copies.withColumn("vector", F.array().cast("array<double>")), 5)):
        model = whitening.fit_whitening(table)
        assert len(model.variances) == 0
        assert [len(r.whitened) for r in whitening.whiten(table, model).collect()] == [0] * rows
