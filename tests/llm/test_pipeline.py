"""Stages of the corpus pipeline on small made-up documents."""

import numpy as np

import corpus_pipeline
from encore.llm import jobs, language


def texts(rows):
    return {(r.doc_id, r.text) for r in rows.collect()}


def test_copies_go_by_id_and_text(spark):
    rows = [(1, "a b c d e f g"), (2, "a b c d e f g"), (2, "quite another text with words"), (None, "A b c d e f g"), (None, "a third text without any id"), (None, "a third text without  any id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert kept.count() == 3
    found = texts(kept)
    assert {(1, "a b c d e f g"), (2, "quite another text with words")} < found
    assert {" ".join(t.split()) for i, t in found if i is None} == {"a third text without any id"}


def test_mix_keeps_documents_without_id(spark):
    rows = [(i if i % 2 else None, " ".join(f"w{i}x{k}" for k in range(320)), "s") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert texts(corpus_pipeline.mix_sources(spark, docs, "")) == {r[:2] for r in rows}


def test_extra_columns_stay_as_they_are(spark, monkeypatch):
    """Columns that are named like a stage's own."""
    names = ["key", "copy", "times", "row", "row_id", "taken_id", "taken_hash", "id", "size", "component_id", "lang_pred", "score", "kept", "n_bytes"]
    made = [(i, " ".join(f"word{i}x{k}" for k in range(320)), "s", *[f"{n}{i}" for n in names]) for i in range(3)]
    docs = spark.createDataFrame(made, ["doc_id", "text", "source", *names])
    network = language.Network(["a", "b"])
    network.weights[2][:], network.weights[3][:] = 0, np.array([3, 0])
    monkeypatch.setattr(jobs, "language_network", lambda docs: network)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and set(map(tuple, kept.collect())) == set(made)
        assert stage(spark, docs.limit(0), "").collect() == []


def test_texts_near_chance_are_in_no_language(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "some words"), (2, "12 34")], "doc_id long, text string")
    for odds, kept in ((0, set()), (0.5, set()), (3, {1})):
        network = language.Network(["a", "b"])
        network.weights[2][:], network.weights[3][:] = 0, np.array([odds, 0])
        monkeypatch.setattr(jobs, "language_network", lambda docs, network=network: network)
        assert {i for i, _ in texts(corpus_pipeline.identify_languages(spark, docs, ""))} == kept
