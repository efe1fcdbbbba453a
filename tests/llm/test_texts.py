"""License scans, page texts, learned labels and mixing."""

from __future__ import annotations

import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dunlin.llm import mixing
from dunlin.llm.language import ByteTagger, languages, languages_job
from dunlin.llm.licenses import PHRASES, license_labels
from dunlin.llm.mixing import CLOSE, TEMPER, _profiles, mixed_documents, rake, reachable, sample_to_targets
from dunlin.llm.page_text import main_text, page_texts
from dunlin.llm.quality import fit, quality_scores, quality_scores_job, score
from dunlin.llm.stored import stored
from dunlin.sources.files import read_table


def test_license_phrases_equal_a_plain_search(spark, odd_documents):
    texts = ["ALL RIGHTS reserved, all rights. Reserved cc-by CC BY", "General public license general public",
             "Licensed under the Apache License, Version 2.0.", "Released under the MIT License",
             "permission is hereby granted, free of charge, to any person getting a copy of this software", "cc", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(
        odd_documents.selectExpr("doc_id + 100 AS doc_id", "text"))
    found = {r["id"]: r for r in license_labels(docs).collect()}
    for doc in docs.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), doc["text"] or ""))
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        row = found[doc["doc_id"]]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert (row["first_word"], row["last_word"]) == \
            ((min(places)[0], max(places)[0]) if places else (None, None))
    assert [found[i]["labels"] for i in range(7)] == ["cc-by,reserved", "gpl", "apache-2.0", "mit", "mit", "", ""]


def test_main_text_of_a_made_up_page():
    page = """<body><div class="cookie-notice">We use cookies</div><header><h1>Site</h1></header>
        <div id="main"><h2>Title</h2><p>Hello&nbsp;<i>big</i> world of text, long enough.
        <p>Second &amp; third part<br>of it.<ul><li>one<li>two</ul></div>
        <div class="sidebar"><a href="x">link</a></div>
        <div class="comments"><p>Nice article! I liked it very much, all of it.</div><footer>end</footer>"""
    assert main_text(page).split("\n\n") == [
        "Title", "Hello big world of text, long enough.", "Second & third part of it.", "one", "two"]


PARAGRAPHS = ["The river rose in the night and by morning it had reached the lower fields and the old mill.",
              "Nobody in the village could remember a spring with so much water, and many came to look at it.",
              "By the evening the rain had stopped, and the first families went back to see to their houses."]
BODY = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)


@pytest.mark.parametrize("wrapper", ["{}", "<div><div>{}</div></div>"])
@pytest.mark.parametrize("article", ["<div><h1>Flood</h1>{0}</div>", "<div><h1>Flood</h1>{0}</div><div>{0}</div>"])
def test_density_tells_the_article_from_plainly_named_blocks(wrapper, article):
    around = ("<div><ul><li><a href=a>Home</a><li><a href=b>News</a></ul></div><div>Buy a new boat today.</div>",
              "<div><div><b>Ann</b><p>Good to read.</p></div><div><b>Bo</b><p>I was there too.</p></div></div>"
              "<div>We keep small files on your device.</div>")
    page = "<body>" + wrapper.format(around[0] + article.format(BODY) + around[1]) + "</body>"
    assert main_text(page).split("\n\n") == ["Flood", *PARAGRAPHS * article.count("{0}")]


@pytest.mark.parametrize("before", [
    "<head><title>Flood</title><meta charset=utf-8><body>", "<svg viewBox='0 0 1 1'/>",
    f"<img src=\"data:image/png;base64,{'A' * 9000}\">", f"<div data-state='{'[1>0]' * 2000}'></div>"])
def test_markup_before_an_article_neither_hides_nor_enters_it(before):
    assert main_text(f"{before}<div>{BODY}</div>").split("\n\n") == PARAGRAPHS


@pytest.mark.parametrize("page", [
    "<form action=x><div>{}</div></form>", "<div class='content has-sidebar'><article>{}</article></div>",
    "<div class=no-comments>{}</div>", "<form><div class='sidebar'>Short</div><main>{}</main></form>",
    "<article><div class='with share'>{}</div></article><div class=comments><p>" + "Me too. " * 90 + "</p></div>"])
def test_forms_and_telling_names_do_not_hide_the_article(page):
    assert main_text(page.format(BODY)).split("\n\n") == PARAGRAPHS


@pytest.mark.parametrize("page", [None, "", "<", "<p", "<!-- never closed", "<script>x", "<nav><a>m</a></nav>",
                                  "</div></p>"])
def test_pages_without_text(page):
    assert main_text(page) in ("", "<")


@pytest.mark.parametrize("page", [
    "<b>x<p>two words</p>" * 50_000, "<div>" * 50_000 + "text", "<p><div>" + "<b><div>a</div>" * 50_000,
    "<form class=menu>a" * 50_000, "<i>" * 50_000 + "</u>" * 50_000, "<header>h</header><div>" * 50_000])
def test_very_long_pages_take_time_in_proportion(page):
    start = time.process_time()
    main_text(page)
    assert time.process_time() - start < 15


def test_articles_are_found_without_telling_elements_and_names(spark, sf001):
    pages = [r["html"] for r in read_table(spark, sf001, "pages").select("html").where("html IS NOT NULL").collect()]
    same = 0
    for page in pages:
        plain = re.sub(r"<(/?)(article|main)\b", r"<\1div", page)
        plain = re.sub(r"\s(class|id|role)=(\"[^\"]*\"|'[^']*'|[^\s>]+)", "", plain)
        same += main_text(plain) == main_text(page)
    assert same >= 0.97 * len(pages)


def test_page_texts_of_an_empty_table(spark):
    assert page_texts(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_page_texts_replace_clashing_columns(spark):
    pages = spark.createDataFrame([(1, "<p>Text of it</p>", "old", 5), (2, None, "old", 5)],
                                  "page_id long, html string, text string, n_chars int")
    assert [tuple(r) for r in page_texts(pages).orderBy("page_id").collect()] == [(1, "Text of it", 10), (2, "", 0)]


def test_network_gradients_equal_differences():
    rng = np.random.default_rng(0)
    tagger = ByteTagger(3)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    runs, lengths, labels = rng.integers(97, 110, (6, 24)), np.array([7, 5, 5, 3, 2, 1]), np.array([0, 1, 2, 0, 1, 2])
    slopes, _ = tagger.gradients(runs, lengths, labels)
    for name, weights in tagger.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape)
        losses = []
        for step in (1e-4, -2e-4):
            weights[at] += step
            losses.append(tagger.gradients(runs, lengths, labels)[1])
        weights[at] += 1e-4
        assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-4, rel=1e-2)


def test_held_out_languages(spark, sf001):
    found = languages_job(spark, sf001).where("held_out").join(read_table(spark, sf001, "documents"), "doc_id")
    assert found.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.97


def test_languages_of_odd_rows(odd_documents, no_documents):
    rows = {r["id"]: r["lang_pred"] for r in languages(odd_documents).collect()}
    assert {i for i, lang in rows.items() if lang == "und"} == {0, 1, 2, 13}
    assert languages(no_documents).count() == 0
    assert {r["lang_pred"] for r in languages(odd_documents.selectExpr("doc_id", "text", "NULL AS lang")).collect()} == \
        {"und"}


def test_held_out_quality(spark, sf001):
    rows = (quality_scores_job(spark, sf001).where("held_out").join(read_table(spark, sf001, "labels"), "doc_id")
            .select("score", "quality").dropna().toPandas())
    good, bad = rows.score[rows.quality == 1].to_numpy(), rows.score[rows.quality == 0].to_numpy()
    assert (good[:, None] > bad).mean() > 0.97


def test_quality_of_odd_rows(spark, odd_documents, no_documents):
    no_labels = spark.createDataFrame([(1, None), (3, 7)], "doc_id long, quality int")
    rows = quality_scores(odd_documents, no_labels).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert quality_scores(no_documents, no_labels).count() == 0
    weights, bias = fit(pa.array(["good words here", "bad !!! text"] * 20), np.array([1, 0] * 20))
    assert np.diff(score(pa.array(["bad !!!", "good here"]), weights, bias))[0] > 0


def test_raking_reads_no_table_more_than_twice_at_once(spark, monkeypatch):
    read = []

    def watched(df, name):
        read.append(len(re.findall(r"Relation|LogicalRDD", df._jdf.queryExecution().optimizedPlan().toString())))
        return stored(df, name)

    monkeypatch.setattr(mixing, "stored", watched)
    cells = spark.createDataFrame([("a", "x", "0", 60), ("b", "x", "1", 30), ("b", "y", "0", 10)],
                                  "source string, lang string, topic string, tokens long")
    targets = {m: cells.groupBy(m).agg((F.sum("tokens") / 2).alias("target")) for m in ("source", "lang", "topic")}
    assert rake(cells, targets, rounds=1).columns == [*cells.columns, "probability"]
    assert max(read) <= 1 + len(targets)


def test_raked_margins_meet_their_targets(spark):
    cells = spark.createDataFrame([("a", "x", 90), ("a", "y", 10), ("b", "x", 20), ("b", "y", 80)],
                                  "source string, lang string, tokens long")
    targets = {"source": {"a": 14.0, "b": 6.0}, "lang": {"x": 8.0, "y": 12.0}}
    fitted = rake(cells, {m: spark.createDataFrame(list(t.items()), f"{m} string, target double")
                          for m, t in targets.items()}, start=0.1, close=1e-5).toPandas()
    assert fitted.probability.between(0, 1).all()
    for margin, wanted in targets.items():
        expected = (fitted.tokens * fitted.probability).groupby(fitted[margin]).sum()
        assert expected.to_dict() == pytest.approx(wanted, abs=0.002)


def test_targets_that_cannot_be_reached_are_shared_out(spark):
    values = spark.createDataFrame([("a", 10.0, 0.3), ("b", 500.0, 0.3), ("c", 500.0, 0.1), ("d", 40.0, 0.3)],
                                   "source string, tokens double, share double")
    found = {r["source"]: r["target"] for r in reachable(values, 450).collect()}
    assert found == pytest.approx({"a": 10, "b": 300, "c": 100, "d": 40})


def test_expected_shares_of_all_documents_are_the_targets(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    rows = mixed_documents(docs).toPandas()
    expected, total = rows.tokens * rows.probability, rows.tokens.sum()
    assert expected.sum() == pytest.approx(0.7 * total, rel=0.01)
    for margin in ("source", "lang", "topic"):
        tokens = rows.groupby(margin).tokens.sum()
        wanted = reachable(spark.createDataFrame([(k, float(v), float(v)**TEMPER) for k, v in tokens.items()],
                                                 "name string, tokens double, share double"), 0.7 * total)
        got = expected.groupby(rows[margin]).sum()
        for row in wanted.collect():
            assert got[row["name"]] / total == pytest.approx(row["target"] / total, abs=CLOSE), (margin, row)


def test_mixing_odd_rows(odd_documents, no_documents):
    rows = mixed_documents(odd_documents).collect()
    assert len(rows) == odd_documents.count() and all(0 < r["probability"] <= 1 for r in rows)
    assert {r["source"] for r in rows} == {"a", "unknown"}
    assert sample_to_targets(odd_documents).columns == odd_documents.columns
    assert mixed_documents(no_documents).count() == 0


def test_mixing_weighs_texts_without_spaces_by_their_tokens():
    texts = ["町と海について書かれた長い文章です。" * 50, "one two", None]
    rows = pa.record_batch([pa.array([1, 2, 3]), *[pa.array(["a"] * 3)] * 2, pa.array(texts)], ["id", "source", "lang", "text"])
    tokens = [n for batch in _profiles(iter([rows])) for n in batch["tokens"].to_pylist()]
    assert tokens[0] > 500 and tokens[1:] == [3, 1]
