"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import corpus_pipeline


def test_documents_without_any_language_code_are_kept(spark):
    schema = "doc_id long, text string, lang string"
    rows = [(1, "the house", None), (2, "12 !?", None), (3, None, None), (4, "\u6f22\u5b57", None)]
    docs = spark.createDataFrame(rows, schema)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert {(r.doc_id, r.lang) for r in kept} == {(1, "und"), (4, "und")}
    labelled = docs.union(spark.createDataFrame([(5, "the garden", "en"), (6, "?", "en")], schema))
    kept = corpus_pipeline.keep_known_languages(spark, labelled, "").collect()
    assert {(r.doc_id, r.lang) for r in kept} == {(1, "en"), (4, "en"), (5, "en")}
