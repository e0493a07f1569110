"""Every step of the corpus pipeline on a few documents made up for the test."""

import pytest

import corpus_pipeline
from stationlake.llm.components import components

QUESTION = "One day Anna walked along the river for 12 km while Anna counted all the boats that came past."


@pytest.fixture()
def tables(spark, tmp_path):
    """Labels and benchmark questions as the steps look them up."""
    # 'grobian' marks the toxic texts.
    spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def corpus(spark, prose):
    texts = {k: f"{prose(k, 40)} {'grobian' if k % 4 == 0 else 'freund'}\nHome | About" for k in range(300)}
    texts |= {301: texts[1], 302: texts[1].replace("freund", "freund x"), 303: f"{prose(900, 30)}\n{QUESTION}", 304: None, 305: ""}
    rows = [(k, text, "en", "ab"[k % 2], len(text or ""), 5, None) for k, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copies int, part string")


def test_every_step_takes_effect(spark, tables, prose):
    docs = corpus(spark, prose)
    docs.write.parquet(f"{tables}/documents.parquet")
    steps = dict(corpus_pipeline.STAGES)
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    everything = ids(docs)

    assert everything - ids(steps["toxicity"](spark, docs, tables)) == set(range(0, 300, 4))
    lines = steps["line dedup"](spark, docs, tables)
    assert ids(lines) == everything and lines.where("text like '%Home%'").count() == 1
    assert everything - ids(steps["near copies"](spark, docs, tables)) == {301, 302}
    assert everything - ids(steps["benchmark decontamination"](spark, docs, tables)) == {303}
    mixed = steps["source mix"](spark, docs, tables)
    assert mixed.columns.count("copies") == 1 and {r.copies for r in mixed.collect()} <= {1, 2}
    for name, step in corpus_pipeline.STAGES[:-1]:
        assert step(spark, docs, tables).columns == docs.columns, name

    left = ids(corpus_pipeline.run(spark, tables))
    assert left and not left & {*range(0, 300, 4), 301, 302, 303}


def test_odd_and_no_documents(spark, tables, odd_documents, no_documents):
    for name, step in corpus_pipeline.STAGES:
        assert step(spark, no_documents, tables).count() == 0, name
        kept = step(spark, odd_documents, tables)
        assert 0 < kept.count() <= odd_documents.count() and set(odd_documents.columns) <= set(kept.columns), name


def test_components_join_by_shuffle(spark, monkeypatch):
    """The same components where nothing is small enough for a broadcast."""
    monkeypatch.setattr("stationlake.llm.components.broadcast_if_small", lambda df: df)
    edges = [(0, k) for k in range(1, 200)] + [(k, k + 1) for k in range(300, 330)]
    found = {tuple(r) for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {(k, 0) for k in range(200)} | {(k, 300) for k in range(300, 331)}
