"""URL verdicts, nearest neighbours and token counts against plain Python."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from tests.llm.samples import ODD, documents, words
from tollway.llm.neighbours import nearest
from tollway.llm.token_counts import document_lengths, read_ranks, read_token_files, token_counts
from tollway.llm.url_filter import judge_urls

URLS = {
    "http://A.example.NET/en/5?x=/de/": ("a.example.net", "/en/5", "example.net/en/", "allow"),
    "https://x.net": ("x.net", "", None, "allow"),
    "https://x.net/": ("x.net", "/", "net/", "block"),
    "https://mynet/a": ("mynet", "/a", None, "allow"),
    "ftp://example.com/de/#top": ("example.com", "/de/", "example.com/de/", "block"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "http://É.org/fr/é": ("É.org", "/fr/é", "org/fr/", "allow"),
    "http://a.b?c://d/e": ("a.b", "", None, "allow"),
    "no url": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_rules_and_odd_urls(spark):
    urls = list(URLS)
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, *urls])], "page_id bigint, url string, host string")
    got = judge_urls(df).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == URLS[urls[r.page_id % len(urls)]]
    assert judge_urls(df.limit(0)).count() == 0


def test_template_of_known_bad_urls_is_rejected(spark):
    from tollway.llm.url_filter import Rule

    # All known pages of the shop are blocked one by one; a new one of the same form goes too, the news stay.
    bad = [f"http://h.com/shop/item{i}" for i in range(80)]
    rules = [Rule("h.com", f"/shop/item{i}", "block") for i in range(10, 80)] + [Rule("h.com", f"/shop/item{i}x", "allow") for i in range(3)]
    urls = bad[10:] + ["http://h.com/shop/item5", "http://h.com/news/5"]
    got = {r.path: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), rules).collect()}
    assert got["/shop/item5"].rule is None and got["/shop/item5"].verdict == "block"
    assert got["/news/5"].verdict == "allow"


def _verdicts(spark, urls, rules):
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), rules).collect()
    return {r.path: r.verdict for r in rows}


def test_pages_without_a_rule_do_not_speak_for_a_template(spark):
    from tollway.llm.url_filter import Rule

    # Half of the shop's pages have a rule, and all of those are blocked.
    urls = [f"http://h.com/shop/item-{a}{b}" for a in "abcdefghij" for b in "abcdefghij"] + [f"http://h.com/news/{i}" for i in range(100)]
    got = _verdicts(spark, urls, [Rule("h.com", f"/shop/item-{a}", "block") for a in "abcde"])
    assert {v for path, v in got.items() if path.startswith("/shop/")} == {"block"}
    assert {v for path, v in got.items() if path.startswith("/news/")} == {"allow"}


@pytest.mark.parametrize("sections", [3, 60])
def test_a_bad_section_is_told_apart_among_any_number_of_sections(spark, sections):
    from tollway.llm.url_filter import Rule

    names = [f"{a}{b}" for a in "abcdefgh" for b in "abcdefgh"][:sections]
    urls = [f"http://h.com/bad/{i}" for i in range(1_200)] + [f"http://h.com/{name}/{i}" for name in names for i in range(25)]
    got = _verdicts(spark, [*urls, "http://h.com/bad/new"], [Rule("h.com", f"/bad/{i}", "block") for i in range(1, 10)])
    assert {v for path, v in got.items() if path.startswith("/bad/")} == {"block"}
    assert {v for path, v in got.items() if not path.startswith("/bad/")} == {"allow"}


def test_branches_are_told_apart_at_any_depth(spark):
    from tollway.llm.url_filter import Rule

    urls = [f"http://h.com/a/b/c/d/{name}/{i}" for name in ("bad", "good") for i in range(200)]
    got = _verdicts(spark, urls, [Rule("h.com", f"/a/b/c/d/bad/{i}", "block") for i in range(1, 10)])
    assert {v for path, v in got.items() if "/bad/" in path} == {"block"}
    assert {v for path, v in got.items() if "/good/" in path} == {"allow"}


def test_no_task_takes_all_paths_of_a_host(spark):
    from tollway.llm import url_filter

    schema = "host string, node array<string>, segments array<string>, urls bigint, ruled bigint, bad bigint"
    rows = [("h.com", [], [name, "x"], n, 0, 0) for name, n in (("a", 30), ("b", 40), ("c", 1), ("d", 2))]
    branches = url_filter._branches(spark.createDataFrame(rows, schema), 0)
    plan = branches._jdf.queryExecution().toString()
    assert "Window" not in plan and "collect_" not in plan
    # The rare children share the wildcard; all look alike, so they form one branch.
    assert {(r.segment, r.name, r.urls) for r in branches.collect()} == {(s, "*", 73) for s in "abcd"}


def test_branches_merge_unless_their_children_or_blocked_shares_differ(spark):
    from tollway.llm import url_filter

    schema = "host string, node array<string>, segments array<string>, urls bigint, ruled bigint, bad bigint"
    rows = [("h.com", [], [name, "page"], 100, bad, bad) for name, bad in (("a", 40), ("b", 45), ("c", 0), ("d", 0))]
    rows += [("h.com", [], ["a", "rare"], 1, 0, 0), ("h.com", [], ["d", "page", "x"], 30, 0, 0), ("h.com", [], ["d", "other"], 60, 0, 0)]
    # Titles that occur once each tell nothing about a branch.
    rows += [("h.com", [], [name, f"{name}-title-{i}"], 1, 0, 0) for name in ("news", "blog") for i in range(50)]
    names = {r.segment: r.name for r in url_filter._branches(spark.createDataFrame(rows, schema), 0).collect()}
    assert names == {"a": "a", "b": "a", "c": "c", "d": "d", "news": "blog", "blog": "blog"}


def test_neighbours_reach_recall_and_handle_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3_000, 16)) * rng.uniform(0.5, 2, size=(3_000, 1))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5_000, None), (5_020, [0.0] * 16), (5_040, [None] + [1.0] * 15), (5_060, [math.nan] * 16), (5_080, [math.inf] * 16), (5_100, [1.0])]
    found = {}
    for r in nearest(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>"), "vec_id % 20 = 0").orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 3_000, 20))
    hits = 0
    for q, got in found.items():
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3_000), -scores))[:20]
        hits += len({v for v, _ in got} & set(best.tolist()))
        assert len(got) == 20 and got == sorted(got, key=lambda x: (-x[1], x[0]))
        assert all(abs(s - scores[v]) < 1e-9 for v, s in got)
    assert hits >= 0.9 * 20 * len(found)
    few = spark.createDataFrame(rows[:5], "vec_id bigint, embedding array<double>")
    assert nearest(few, "vec_id = 0").count() == 4
    assert nearest(few.limit(0), "vec_id = 0").count() == 0


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))


def test_token_counts_hold_across_blocks(spark, ranks):
    import tiktoken

    from tollway.llm.token_counts import SPLIT_PATTERN

    encoding = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = ODD + [(100 + i, words(i, i % 50) + " <|endoftext|>", "en", "a") for i in range(200)]
    want = sorted((r[0], len(encoding.encode_ordinary(r[1] or ""))) for r in rows)
    for block in (64, 1 << 18):
        got = token_counts(documents(spark, rows), ranks, block).collect()
        assert sorted((r.doc_id, r.n_tokens) for r in got) == want
    assert token_counts(documents(spark, []), ranks).count() == 0


def test_raw_token_files(spark, scratch_dir):
    lengths = [0, 5, 1, 0, 40, 3]
    tokens = np.concatenate([np.append(np.arange(n), 999) for n in lengths] + [np.arange(4)]).astype("<u2")
    tokens.tofile(os.path.join(scratch_dir, "part.bin"))
    got = document_lengths(read_token_files(spark, scratch_dir, block_tokens=7), 999).orderBy("ordinal").collect()
    assert [r.n_tokens for r in got] == lengths
    assert [r.start for r in got] == [0, 1, 7, 9, 10, 51]
