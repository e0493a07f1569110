"""Near copies, fingerprints, repeated lines, leaks and the source mix against plain versions."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from stationlake.llm import mixing
from stationlake.llm.components import components
from stationlake.llm.fingerprints import containment, fingerprint_documents
from stationlake.llm.leaks import find_leaks
from stationlake.llm.mixing import mix_sources, settle
from stationlake.llm.ngram_join import link_near_copies, overlaps
from stationlake.llm.site_lines import drop_repeated_lines


def shingles(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_components(spark):
    edges = [(k, k + 1) for k in range(30)] + [(100, 7), (50, 51), (51, 50), (60, 60), (None, 3)]
    found = {tuple(r) for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {(k, 0) for k in [*range(31), 100]} | {(50, 50), (51, 50)}


def test_near_copies_match_all_pairs(spark, prose):
    r = random.Random(1)
    texts = ["", None, "one two", "One TWO", "x"]
    for group in range(12):
        words = prose(group, 60).split()
        for _ in range(12):
            copy = list(words)
            for _ in range(r.randrange(5)):
                copy[r.randrange(60)] = f"new{r.randrange(999)}"
            texts.append(" ".join(copy))
    texts += [f"{prose(99, 30)} {prose(200 + k, 40)}" for k in range(20)]  # a passage that many share
    ids = r.sample(range(10_000), len(texts))
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    while True:
        low = [min([root[i], *(root[j] for j in range(len(texts)) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))]) for i in range(len(texts))]
        if low == root:
            break
        root = low
    groups = defaultdict(list)
    for i, k in enumerate(root):
        groups[k].append(ids[i])
    want = {ids[i]: (len(sets[i]), min(groups[k])) for i, k in enumerate(root)}
    got = link_near_copies(spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string")).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in got} == want and len(got) == len(texts)


def test_overlaps_sum_over_fragments():
    random_ = np.random.default_rng(3)
    has = random_.random((6, 9000)) < 0.3
    texts, columns = np.nonzero(has)
    assert (overlaps(texts, columns, 6) == has.astype(int) @ has.T.astype(int)).all()


def test_fingerprints_of_edited_texts(spark, prose):
    texts = {k: prose(k, 5 + 40 * (k % 7)) for k in range(0, 60, 2)} | {7: None, 9: "é", 11: prose(8, 45), 13: prose(8, 5 + 40 * (8 % 7))}
    rows = {r.doc_id: r for r in fingerprint_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    order = sorted(texts)
    for k, after in zip(order, order[1:] + order[:1], strict=True):
        text, half = texts[k] or "", len(texts[k] or "") // 2
        edited = text[: len(text) - half] + (texts[after] or "")[:half]
        assert (rows[k].n_chars, rows[k].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        true = len(shingles(text) & shingles(edited)) / max(1, len(shingles(text) | shingles(edited)))
        assert len(shingles(text)) < 80 or abs(true - rows[k].near_edited) < 0.25
    assert rows[13].fingerprint == rows[8].fingerprint != rows[10].fingerprint and containment(rows[8].fingerprint, rows[8].fingerprint) == 1


def test_repeated_lines_go_but_for_one_copy(spark):
    menu, passage = "Home | About", " ".join(f"w{k}" for k in range(60))
    rows = [(k, f"own {k}\n{menu}\n\n{passage if k % 2 else 'x' + str(k)}", f"site{k % 2}") for k in range(40)]
    rows += [(100, f"{menu}\nrare", "site2"), (101, None, "site2")]
    out = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(out) == 42 and out[101].text is None
    assert out[0].text == rows[0][1] and out[2].text == "own 2\n\nx2"
    assert out[1].text == f"own 1\n\n{passage}" and out[3].text == "own 3\n" and out[3].dropped_lines == 2
    assert out[100].text == f"{menu}\nrare"  # common elsewhere, not on its own site


def test_passages_of_several_lines_go_but_for_one_copy(spark, prose):
    passage = [prose(k, n) for k, n in enumerate((20, 25, 15, 5))]
    rows = [(k, "\n".join([f"own {k}", *passage[:2], *[""] * (k % 2), *passage[2:], f"end {k}"]), f"site{k}") for k in range(4)]
    rows += [(10 + k, f"\nown {k}\n".join(passage), f"site{k}") for k in range(4)]  # the lines, but not next to each other
    rows += [(20 + k, prose(50, 60), f"site{k}") for k in range(2)]  # on two pages only
    out = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [out[k].text for k in range(4)] == [rows[0][1], "own 1\n\nend 1", "own 2\nend 2", "own 3\n\nend 3"]
    assert all(out[k].text == text for k, text, _ in rows[4:])


def test_leaks_with_other_values(spark):
    # Questions made up for the test.
    item = "One day Anna walked along the river for 12 km while Anna counted all the boats that came past."
    rows = [
        (1, f"Some text before. {item} And after."),
        (2, item.replace("Anna", "Boris").replace("12", "40").lower().replace("boris", "Boris")),
        (3, item.replace("Anna", "Boris", 1).replace("Anna", "Clara")),  # one name stands for two
        (4, "Nothing of that kind stands in this quite ordinary text about nothing in particular."),
        (5, None),
    ]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(9, item), (8, None), (7, "short")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.verbatim) for r in found.collect()} == {(1, 9, True), (2, 9, False)}


def test_leaks_with_one_value_changed_or_in_small_letters(spark):
    # Questions made up for the test.
    item = "One day Anna walked along the river for 12 km while Anna counted all the boats that came past."
    names = "Anna Boris and Clara asked Dora whether Emil or Frida had seen Gustav near Hamburg with Ida."
    rows = [(1, item.replace("Anna", "Boris", 1)), (2, f"so they say {names.lower()}"), (2, "another text of the same document, one that is quite ordinary"), (None, item)]
    rows += [(3, "In summer they walked along the river for 12 km and then went home to have supper with all the others.")]
    docs, items = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(8, item), (9, names)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.verbatim) for r in find_leaks(docs, items).collect()} == {(1, 8, True), (2, 9, True)}


def test_dropped_lines_equal_a_plain_version(spark):
    r = random.Random(5)
    # Single words, so that no passage of fifty words arises; one document has many thousand lines.
    texts = ["\n".join(r.choice(["", f"menu{r.randrange(30)}", f"own{k}x{j}"]) for j in range(r.randrange(1, 12))) for k in range(200)]
    texts += ["\n".join(f"{'menu' if j % 2 else 'long'}{j}" for j in range(20_000))]
    rows = [(k, text, f"site{k % 3}") for k, text in enumerate(texts)]
    have, pages = defaultdict(set), defaultdict(int)
    for k, text, site in rows:
        pages[site] += 1
        for line in text.split("\n"):
            have[line].add((site, k))
    def goes(line, k, site):
        here = sum(s == site for s, _ in have[line])
        return line.strip() and here >= 5 and here >= 0.01 * pages[site] and k != min(i for _, i in have[line])
    want = {k: "\n".join(line for line in text.split("\n") if not goes(line, k, site)) for k, text, site in rows}
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {x.doc_id: x.text for x in got} == want and sum(x.dropped_lines for x in got) > 100


def test_mix_meets_targets(spark, prose):
    rows = [(k, prose(k, 5 + k % 90), [None, "a", "b", "c"][min(3, k % 7)]) for k in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs).collect()
    assert sorted(got) == sorted(mix_sources(docs.repartition(5)).collect()) and len(got) == 700
    source = {k: s for k, _, s in rows}
    taken, size, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r.taken in (0, r.size, 2 * r.size)
        taken[source[r.doc_id]] += r.taken
        size[source[r.doc_id]] += r.size
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) < 95 and target[s] <= 2 * size[s] for s in size)
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1


def test_mix_of_cut_and_of_many_sources(spark, monkeypatch):
    # One source of 3,000 documents, cut into 75 pieces and so settled on three levels, and 400 small ones.
    monkeypatch.setattr(mixing, "PIECE", 40)
    monkeypatch.setattr(mixing, "FAN", 10)
    docs = spark.range(4000).selectExpr(
        "id doc_id", "repeat('word ', cast(1 + id % 37 as int)) text", "if(id < 3000, 'large', concat('s', id % 400)) source"
    )
    source = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
    taken, largest, target = defaultdict(int), defaultdict(int), {}
    rows = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(4000))
    for r in rows:
        s = source[r.doc_id]
        assert r.taken in (0, r.size, 2 * r.size)
        taken[s], largest[s], target[s] = taken[s] + r.taken, max(largest[s], r.size), r.target
    assert len(target) == 401 and all(abs(taken[s] - target[s]) <= largest[s] for s in target)


def test_settle_keeps_the_sum():
    r = np.random.default_rng(2)
    size, part = r.integers(1, 50, 200), r.random(200)
    out = settle(size, part, r)
    assert ((out > 0) & (out < 1)).sum() <= 1 and abs((size * out).sum() - (size * part).sum()) < 1e-6


def test_odd_and_no_rows(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    for run in (link_near_copies, fingerprint_documents, drop_repeated_lines, mix_sources):
        assert run(odd_documents).count() == 10 and run(no_documents).count() == 0
    assert find_leaks(odd_documents, items).count() == find_leaks(no_documents, items.limit(0)).count() == 0
    assert link_near_copies(odd_documents).where(F.col("doc_id") == 7).first().component_id == 6
