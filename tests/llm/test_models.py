"""Learned operators on held-out rows, and their answers for odd ones."""

from __future__ import annotations

import os

import numpy as np

from tests.llm.samples import ODD, documents
from tollway.llm.html_text import BlockReader, block_features, extract_text, fit_field, page_texts, train_field
from tollway.llm.language_id import document_languages, fit_languages, identify_languages, with_known_language
from tollway.llm.quality import document_quality, score_quality
from tollway.llm.tables import labels
from tollway.sources.tables import documents as read_documents


def test_languages_of_held_out_documents(spark, sf001):
    found = document_languages(spark, sf001).join(read_documents(spark, sf001).select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_language_of_odd_texts_and_foreign_scripts(spark, sf001):
    models = fit_languages(read_documents(spark, sf001))
    docs = documents(spark, ODD + [(50, "Съешь же ещё этих мягких французских булок да выпей чаю", None, None)])
    got = {r.doc_id: r for r in identify_languages(docs, models).collect()}
    assert {i for i, r in got.items() if r.lang_pred == "und"} == {1, 2, 3, 10}
    assert not got[50].accepted and not got[1].accepted
    assert identify_languages(documents(spark, []), models).count() == 0
    nothing = fit_languages(documents(spark, []))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}
    assert with_known_language(documents(spark, [])).count() == 0


def test_small_language_keeps_its_runs_beside_a_large_alphabet(spark):
    # Made-up texts: random signs give over two million different runs, the small language has one sentence.
    signs = np.random.default_rng(3).integers(0x4E00, 0x9F00, (240, 10_000)).astype("<u2")
    small = "quick brown foxes jump over lazy dogs"
    rows = [(i, row.tobytes().decode("utf-16-le"), "aa", "a") for i, row in enumerate(signs)] + [(999, small, "zz", "a")]
    models = fit_languages(documents(spark, rows))
    assert models.languages == ["aa", "zz"]
    (found,) = identify_languages(documents(spark, [(1, "lazy foxes jump", None, None)]), models).collect()
    assert found.lang_pred == "zz" and found.accepted


def test_quality_of_held_out_documents(spark, sf001):
    found = document_quality(spark, sf001).join(labels(spark, sf001), "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in found) >= 0.93 * len(found)


def test_quality_of_odd_texts_and_without_labels(spark, sf001):
    docs = documents(spark, ODD)
    none = labels(spark, sf001).limit(0)
    assert [r.score for r in score_quality(docs, none).collect()] == [0.5] * len(ODD)
    trusted = spark.createDataFrame([(4, 1), (6, 1), (10, 0), (5, None)], "doc_id bigint, quality int")
    assert all(0 <= r.score <= 1 for r in score_quality(docs, trusted).collect())


def test_good_texts_score_higher_than_their_words_in_another_order(spark):
    # Made-up language: each word may be followed by four others.
    rng = np.random.default_rng(5)
    follows = rng.integers(0, 300, (300, 4))

    def text() -> list[str]:
        at, out = int(rng.integers(300)), []
        for turn in rng.integers(0, 4, 120).tolist():
            out.append(f"w{at}")
            at = int(follows[at, turn])
        return out

    texts = [text() for _ in range(900)]
    rows = [(i, " ".join(t if i % 3 else rng.permutation(t)), None, None) for i, t in enumerate(texts)]
    pairs = [(10_000 + 2 * i + k, " ".join(t if k else rng.permutation(t)), None, None) for i, t in enumerate(text() for _ in range(60)) for k in (0, 1)]
    trusted = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)], "doc_id bigint, quality int")
    score = {r.doc_id: r.score for r in score_quality(documents(spark, rows + pairs), trusted, "doc_id < 10000").collect()}
    assert sum(score[10_001 + 2 * i] > score[10_000 + 2 * i] for i in range(60)) >= 57


# A made-up page without article element, with the parts that must go.
PAGE = """<html><body class="has-sidebar"><div id="top-menu"><a href=/>Home</a> <a href=x>News</a></div><div class="wrap">
<h1>Caf&eacute; &amp; more</h1><div>This is a long   first paragraph with several words,<br>and it ends in a sentence. It goes on.</div>
<div>Another paragraph of the text, which <b>also</b> has a number of words in it, as they do.</div></div>
<div class="cookie-notice">We use cookies on this site, and you agree to that.</div>
<div class=comments><article class=comment><p>Nice text, I liked it a lot and will read it again soon.</p></article></div>
<form>Your mail <input></form><script>var x = "<p>no</p>";</script><footer>me &copy; 2020</footer>"""


def test_main_text_without_article_element(spark, sf001):
    field = train_field(spark.read.parquet(os.path.join(sf001, "pages.parquet")))
    odd = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>< <b")], "page_id bigint, url string, html string")
    got = {r.page_id: r for r in extract_text(odd, field).collect()}
    assert got[1].text == (
        "Café & more\nThis is a long first paragraph with several words, and it ends in a sentence. It goes on.\n"
        "Another paragraph of the text, which also has a number of words in it, as they do."
    )
    assert got[1].n_chars == len(got[1].text)
    assert got[2].text == got[3].text == ""
    assert extract_text(odd.limit(0), fit_field([])).count() == 0


def test_main_text_of_pages_is_their_article(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(os.path.join(sf001, "pages.parquet")).collect()}
    for r in page_texts(spark, sf001).collect():
        inside = pages[r.page_id].split("<article>")[1].split("</article>")[0]
        assert r.text == "\n".join(b.text for b in BlockReader.read(inside))


def test_features_of_no_blocks():
    assert block_features([]).shape[0] == 0 and fit_field([]).main_blocks(block_features([])) == []

