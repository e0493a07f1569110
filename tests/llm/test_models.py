"""Word and letter models, classifiers and URL rules on small made-up texts."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from stationlake.llm.language_id import identify_languages, learn_languages
from stationlake.llm.quality import learn_quality, score_quality, word_vectors
from stationlake.llm.toxicity import _fit, _terms_of, learn_toxicity, score_toxicity, terms
from stationlake.llm.url_rules import Wildcards, filter_urls
from stationlake.llm.word_model import SMOOTHING, RisingSequence, WordTrie, _ask, score_texts
from stationlake.llm.words import word_hashes


def test_word_hashes_tell_words_apart():
    texts = ["Ab  cd\tab", None, "", "é ab\u00a0x", "ab"]
    hashes, at = word_hashes(pa.array(texts))
    words = [w for t in texts for w in re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())]
    assert at.tolist() == [0, 3, 3, 3, 5, 6]
    assert [hashes.tolist().index(h) for h in hashes.tolist()] == [words.index(w) for w in words]


def test_wildcards_match_like_patterns():
    r = random.Random(4)
    patterns = ["".join(r.choices("ab*", k=r.randrange(1, 30))) for _ in range(40)]
    texts = ["".join(r.choices("ab", k=r.randrange(0, 40))) for _ in range(300)]
    want = [[bool(re.fullmatch(p.replace("*", ".*"), t)) for p in patterns] for t in texts]
    assert Wildcards(patterns).match(pa.array(texts)).tolist() == want


def test_url_rules(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/")]
    # Addresses made up for the test.
    urls = [None, "", "no scheme", "http://WWW.Example.com/en/x?q#f", "http://example.com/en", "http://example.com", "x://badexample.com/en/", "http://a.org/x.com/en/"]
    rows = spark.createDataFrame([(k, u, "kept") for k, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(rows, rules).collect()}
    assert got[0] == got[1] == got[2] == ("", "", None, "allow")
    assert got[3] == ("www.example.com", "/en/x", "example.com/en/", "block")
    assert got[4] == ("example.com", "/en", "com/", "allow") and got[5][2] is None
    assert got[6][2] == "com/" and got[7][2] is None
    assert filter_urls(rows.limit(0), rules).count() == 0


def test_rising_sequence_finds_successors():
    r = np.random.default_rng(6)
    for top in (10, 5_000, 2**63):
        values = np.unique(r.integers(0, top, 500, dtype=np.uint64))
        wanted = np.concatenate([values, r.integers(0, top, 500, dtype=np.uint64)])
        place, equal = RisingSequence(values).successor(wanted)
        assert (equal == np.isin(wanted, values)).all()
        assert (place[equal] == np.searchsorted(values, wanted[equal])).all()


def test_trie_chances_sum_to_one():
    # Word 3 stands five times in all, 8 twice and 9 once; each stands as often before another one.
    words, before = np.array([3, 3, 8, 8, 9], np.uint64), np.array([3, 8, 3, 9, 8], np.uint32)
    trie = WordTrie(words, before, np.array([4, 1, 1, 1, 1]), 8, 3)
    for c in (3, 8, 9, 7):
        words = np.array([3, 8, 9, 1], np.uint64)
        _, plain, after, _ = trie.look_up(words, np.full(4, c, np.uint32))
        seen = {3: 5, 8: 2, 9: 1}.get(c, 0)
        assert abs((10.0**plain).sum() - 1) < 1e-12
        assert abs((10.0**after).sum() * SMOOTHING / (seen + SMOOTHING) - 1) < 1e-3


def test_text_scores_equal_plain_sums(spark, odd_documents, prose):
    # A small vocabulary, so that many pairs are known and many are not; "new" words are known nowhere.
    docs = spark.createDataFrame([(k, prose(k, 40, "ab cd ef".split()) + " new" * (k % 3 == 2)) for k in range(30)], "doc_id long, text string")
    docs = docs.unionByName(odd_documents.select((F.col("doc_id") + 100).alias("doc_id"), "text").where("doc_id is not null").dropDuplicates())
    learned = docs.where("doc_id % 3 <> 2")
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None]
    pairs = lambda t: list(zip([None, *tokens(t)[:-1]], tokens(t)))
    one = Counter(w for r in learned.collect() for w in tokens(r.text))
    two = Counter(p for r in learned.collect() for p in pairs(r.text))
    room = sum(one.values()) + len(one) + 1
    got = {r.doc_id: r for r in score_texts(docs, learned).collect()}
    for r in docs.collect():
        want = sum(math.log10((two[v, w] + SMOOTHING * (one[w] + 1) / room) / (one[v] + SMOOTHING)) for v, w in pairs(r.text))
        assert abs(got[r.doc_id].score - want) < 1.3e-4 * got[r.doc_id].n_tokens


def test_equal_words_are_sent_side_by_side(spark, prose):
    texts = [prose(k, 40) for k in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    columns = "part long, words binary, before binary, texts binary, copy long, run long, ids binary"
    for sent in rows.mapInArrow(_ask(1, np.ones(1, np.int64)), columns).collect():
        words = np.frombuffer(sent["words"], np.uint64)
        assert np.count_nonzero(np.diff(words)) + 1 == len(np.unique(words)) < len(words)


def test_text_probabilities(spark, odd_documents, no_documents, prose):
    docs = spark.createDataFrame([(k, prose(k % 5, 20)) for k in range(30)], "doc_id long, text string").unionByName(odd_documents.select("doc_id", "text"))
    learned = docs.where("doc_id < 20")
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None]
    count = Counter(w for r in learned.collect() for w in tokens(r.text))
    n = sum(count.values())
    want = sorted((len(w), sum(x in count for x in w), round(sum(math.log10((count[x] + 1) / (n + len(count) + 1)) for x in w), 4)) for w in (tokens(r.text) for r in docs.collect()))
    got = score_texts(docs, learned).collect()
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got) == want
    assert sum(r.score for r in got) > sum(r.base_score for r in got)
    assert score_texts(no_documents, learned).count() == 0
    assert score_texts(docs, no_documents).count() == docs.count()


def test_languages(spark, odd_documents, no_documents, prose):
    tongues = {"aa": "ab cd ef gh".split(), "bb": "ox un ip ez".split()}
    rows = [(k, prose(k, 30, tongues[lang]), lang) for k in range(60) for lang in tongues]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = learn_languages(docs.where("doc_id < 40"))
    got = identify_languages(docs.where("doc_id >= 40"), models).collect()
    assert all(r.lang == r.lang_pred and r.score > 0.9 for r in got)
    odd = identify_languages(odd_documents, models).collect()
    assert len(odd) == 10 and {r.lang_pred for r in odd if not re.search(r"[^\W\d_]", r.text or "")} == {"und"}
    assert identify_languages(odd_documents, learn_languages(no_documents)).first().lang_pred == "und"


def test_copies_do_not_set_the_rejection_limit(spark):
    # Made up for the test: one text of random letters, five times among 400 plain ones, and a language without letters.
    noise = "".join(random.Random(1).choices("abcd", k=300))
    rows = [("hallo " * k, "de") for k in range(1, 401)] + [(noise, "de")] * 5 + [("123", "zz")]
    models = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert [part.langs for part in models] == [["de"]]
    assert models[0].judge(pa.array([noise, "hallo hallo"])).field("rejected").to_pylist() == [True, False]


def test_letter_models_equal_plain_kneser_ney(spark, prose):
    tongues = {"aa": "ab cd ef gh".split(), "bb": "ox un ab ez".split(), "cc": "\u0438\u0434 ab \u4f60".split()}
    docs = spark.createDataFrame([(prose(k, 12, tongues[lang]), lang) for k in range(9) for lang in tongues], "text string, lang string")
    learned = learn_languages(docs)[0]
    uses = {lang: Counter() for lang in tongues}
    for text, lang in docs.collect():
        for word in text.split():
            padded = "   " + word + "."
            uses[lang].update(padded[k : k + 4] for k in range(len(word) + 1))
    letters = {g[-1] for count in uses.values() for g in count}

    def chance(counts, group):
        if not group:
            return 1 / (2 + len(letters))
        shorter = Counter(g[1:] for g in counts)
        own = {g: n for g, n in counts.items() if g[:-1] == group[:-1]}
        rest = chance(shorter, group[1:])
        if not own:
            return rest
        return max(own.get(group, 0) - 0.75, 0) / sum(own.values()) + 0.75 * len(own) / sum(own.values()) * rest

    for text in ("abcd", "unox ghab", "\u4f60\u0438xyz ab"):
        groups = [("   " + w + ".")[k : k + 4] for w in text.split() for k in range(len(w) + 1)]
        want = [-sum(math.log2(chance(uses[lang], g)) for g in groups) / len(groups) for lang in learned.langs]
        assert np.allclose(learned.bits(pa.array([text]))[0][0], want, atol=1e-5)


def test_languages_in_parts_are_judged_alike(spark, odd_documents, prose):
    tongues = {"aa": "ab cd ef gh".split(), "bb": "ox un ab ez".split(), "cc": "ab ox il".split()}
    docs = spark.createDataFrame([(prose(k, 9, tongues[lang]), lang) for k in range(20) for lang in tongues], "text string, lang string")
    whole, parts = learn_languages(docs), learn_languages(docs, part_groups=1)
    assert (len(whole), len(parts)) == (1, 3)
    texts = docs.select("text").unionByName(odd_documents.select("text")).coalesce(1)
    for one, other in zip(identify_languages(texts, whole).collect(), identify_languages(texts, parts).collect(), strict=True):
        assert (one.text, one.lang_pred, one.rejected) == (other.text, other.lang_pred, other.rejected)
        assert abs(one.score - other.score) < 1e-6


def test_pairs_of_terms_and_labels(spark, odd_documents, no_documents, prose):
    # Made up for the test: 'grobian' marks the toxic texts.
    rows = [(k, f"{prose(k, 40)} {'grobian' if k % 4 == 0 else 'freund'}", int(k % 4 == 0)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = docs.where("doc_id < 300").select("doc_id", "label").unionByName(spark.createDataFrame([(None, 1), (5, None), (6, 7)], "doc_id long, label int"))
    model = learn_toxicity(docs, labels, "label")
    assert all((r.toxicity >= 0.5) == r.label for r in score_toxicity(docs.where("doc_id >= 300"), model).collect())
    assert all(0 <= r.toxicity <= 1 for r in score_toxicity(odd_documents, model).collect())
    empty = learn_toxicity(no_documents, labels, "label")
    assert score_toxicity(odd_documents, empty, "score").count() == 10


def test_words_that_are_toxic_only_together(spark, prose):
    # Made up for the test: a group's name and a word for vermin, each harmless in nearly all of its texts.
    def text(k):
        return f"{prose(k, 8)} {'nordlinge' if k % 2 or k % 20 == 0 else ''} {'ungeziefer' if k % 2 == 0 else ''}"

    docs = spark.createDataFrame([(k, text(k), int(k % 20 == 0)) for k in range(600)], "doc_id long, text string, toxic int")
    model = learn_toxicity(docs, docs.where("doc_id < 400").select("doc_id", "toxic"))
    scored = score_toxicity(docs.where("doc_id >= 400"), model).collect()
    assert all((r.toxicity >= 0.5) == r.toxic for r in scored)


def test_many_texts_are_learned_from_in_little_memory():
    n, size = 20_000, 200
    buckets = np.arange(0, 2000, 2)
    terms = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * size), pa.array(np.tile(np.arange(2 * size, dtype=np.int32), n // 2)))
    batch = pa.RecordBatch.from_pydict({"label": pa.array(np.arange(n) % 2), "buckets": terms})
    tracemalloc.start()
    try:
        assert sum(fitted.num_rows for fitted in _fit(buckets, np.ones(len(buckets)))(iter([batch]))) == 1
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 4 * n * size * 4, peak


def test_many_texts_are_cut_into_terms_in_little_memory(prose):
    text = prose(1, 200)
    rows = pa.RecordBatch.from_pydict({"text": pa.array([text] * 2000), "label": pa.array([1] * 2000, pa.int32())})
    terms(rows.column("text")[:1])  # tables made once for all texts don't count
    tracemalloc.start()
    try:
        assert sum(found.num_rows for found in _terms_of(iter([rows]))) == 2000
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 15 << 20, peak


def test_terms_begin_after_signs_and_in_unspaced_scripts():
    def found(text):
        return set(terms(pa.array([text]))[0].tolist())

    # Insults in texts made up for the test.
    for text in ("l'idiot", "(idiot)", "stop,idiot", "\u00abIdiot\u00bb", "\u201cidiot\u201d", "\u50bb\u74dcidiot"):
        assert found("idiot") <= found(text), text
    assert found("\u0438\u0434\u0438\u043e\u0442") - found("\u0438\u0434\u0438\u043e\u043c\u0430")  # Russian 'idiot' and 'idiom'
    assert found("incompetents") - found("incompetence")
    assert found("\u50bb\u74dc") <= found("\u4f60\u662f\u50bb\u74dc\u5417")
    buckets, owner = terms(pa.array([None, "a", "", "b a"]))
    assert owner.tolist() == [1, 3, 3] and buckets[0] in buckets[1:]


def test_quality(spark, odd_documents, no_documents, prose):
    rows = [(k, prose(k, 60) if k % 2 else " ".join([prose(k, 1)] * 60), k % 2) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    vectors = word_vectors(docs)
    net = learn_quality(docs, docs.where("doc_id < 200").select("doc_id", "label"), vectors, "label")
    right = [(r.quality >= 0.5) == r.label for r in score_quality(docs.where("doc_id >= 200"), vectors, net).collect()]
    assert sum(right) >= 95
    assert all(0 <= r.quality <= 1 for r in score_quality(odd_documents, vectors, net).collect())
    empty = learn_quality(no_documents, docs.select("doc_id", "label"), word_vectors(no_documents), "label")
    assert score_quality(odd_documents, vectors, empty).count() == 10
