"""Main text of pages with misleading names, and the field's search. All pages are made up for the tests."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from tollway.llm.html_text import FEATURES, TextField, extract_text, fit_field

STORY = "<h1>The bridge opens</h1><p>The new bridge opens on Monday, said the mayor.</p><p>It took three years to build, one more than planned.</p>"
TEXT = "The bridge opens\nThe new bridge opens on Monday, said the mayor.\nIt took three years to build, one more than planned."
MENU = "<nav><a href='/'>Home</a> <a href='/news'>News</a></nav>"
COMMENTS = "<div class='comments'><article class='comment-body'><p>I do not like this bridge, it is far too long.</p></article></div>"


@pytest.mark.parametrize(
    "html",
    [
        f"<html><head><title>x</title></head><body>{MENU}<div class='has-sidebar'><article>{STORY}</article></div>{COMMENTS}</body></html>",
        f"<html><head><title>x</title></head><body>{MENU}<article id='search-result'>{STORY}</article><div class='sidebar'><p>Most read this week.</p></div></body></html>",
        f"<html><head><title>x</title><body>{MENU}<div class='page-with-menu'><main>{STORY}</main></div>{COMMENTS}</body></html>",
    ],
)
def test_text_is_found_inside_badly_named_wrappers(spark, html):
    pages = spark.createDataFrame([(1, "u", html), (2, "u", None)], "page_id bigint, url string, html string")
    assert {r.page_id: r.text for r in extract_text(pages, fit_field([])).collect()} == {1: TEXT, 2: ""}


def test_the_chosen_labels_are_the_best_of_all():
    rng = np.random.default_rng(2)
    for n in range(1, 9):
        field = TextField(rng.normal(size=len(FEATURES)), rng.normal(size=(2, 2)))
        features = rng.integers(0, 2, (n, len(FEATURES))).astype(float)
        scores = features @ field.features

        def worth(labels):
            return sum(s for s, inside in zip(scores, labels) if inside) + sum(field.changes[a, b] for a, b in zip(labels, labels[1:]))

        best = max(itertools.product((0, 1), repeat=n), key=worth)
        assert [int(x) for x in field.main_blocks(features)] == list(best)
