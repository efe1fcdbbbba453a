"""The corpus pipeline on made-up rows."""

from __future__ import annotations

import corpus_pipeline
from dunlin.llm.language import languages
from dunlin.sources.files import read_table


def test_stages_keep_columns_and_take_effect(spark, odd_documents, no_documents):
    docs, left = odd_documents, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == odd_documents.columns
        left.append({r["doc_id"] for r in docs.collect()})
    assert left[0] == set(range(3, 13))
    assert left[1] == left[0] - {8} and left[2] == left[1] - {4, 7, 10}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r["doc_id"] for r in packed.collect()} == left[3]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_documents, "").count() == 0


def test_unlabelled_corpus_passes_the_language_stage(spark, odd_documents):
    docs = odd_documents.selectExpr("doc_id", "text", "CAST(NULL AS string) AS lang", "source")
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == set(range(3, 13))


def test_language_stage_rejects_other_languages_and_fills_labels(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "text", "lang")
    others = ["Это русский текст о городе и море в солнечный день, и его никто не учил.",
              "これは日本語の文章です。町と海について書かれています。"]
    unlabelled = docs.where("doc_id % 10 = 3").selectExpr("doc_id", "text", "CAST(NULL AS string) AS lang")
    rows = docs.where("doc_id % 10 != 3").unionByName(unlabelled).unionByName(
        spark.createDataFrame([(-1 - k, text, None) for k, text in enumerate(others)], docs.schema))
    stay = {r["doc_id"]: r["lang"] for r in corpus_pipeline.keep_known_languages(spark, rows, "").collect()}
    assert not {-1, -2} & set(stay)
    labels = {r["doc_id"]: r["lang"] for r in docs.where(docs.text.rlike(r"\p{L}")).collect()}
    assert len(set(labels) & set(stay)) > 0.97 * len(labels)
    filled = [i for i in stay if i % 10 == 3]
    assert sum(stay[i] == labels.get(i) for i in filled) > 0.95 * len(filled)


def test_any_other_columns_pass_through(spark, odd_documents):
    docs = odd_documents.selectExpr("*", "1 AS _id", "'x' AS _lang", "2 AS `a.b`", "3 AS known_id", "4 AS `q``r`")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert {tuple(r)[-5:] for r in kept.collect()} == {(1, "x", 2, 3, 4)}


def test_documents_with_a_confirmed_label_stay(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    found = {r["id"]: r["lang_pred"] for r in languages(docs).collect()}
    stay = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert {r["doc_id"] for r in docs.collect() if r["lang"] and r["lang"] == found[r["doc_id"]]} <= stay
