"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re

from tests.llm.samples import ODD, documents, words
from tollway.llm.exact_dedup import exact_duplicates, without_exact_duplicates
from tollway.llm.near_duplicates import near_duplicates, without_near_duplicates
from tollway.llm.tables import stored

UPPER = {c: c + 32 for c in range(65, 91)}


def _exact(rows):
    folded = [((r[1] or "").translate(UPPER), r[0]) for r in rows]
    best = {t: max(i for u, i in folded if u == t) for t, _ in folded}
    return sorted((i, best[t], sum(u == t for u, _ in folded), hashlib.sha256(t.encode()).hexdigest()) for t, i in folded)


def test_exact_duplicates_match_brute_force_even_when_tables_overflow(spark):
    docs = stored(documents(spark, ODD + [(20 + i, words(i % 7, 50), "en", "a") for i in range(60)]), "docs")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    for table_bytes in (1 << 20, 300):
        got = exact_duplicates(docs, table_bytes=table_bytes).collect()
        assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == _exact(rows)
        assert sum(r.kept for r in got) == len({(t or "").translate(UPPER) for _, t in rows})


def test_of_repeated_rows_one_stays_with_all_columns(spark):
    docs = stored(documents(spark, ODD), "docs")
    kept = without_exact_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 6, 7, 8, 9, 10]


def _shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} if len(found) > 4 else {tuple(found)} - {()}


def _components(rows):
    sets = [_shingles(t) for _, t in rows]
    label = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(len(rows)):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and label[a] > label[b]:
                    label[a], changed = label[b], True
    return sorted((rows[k][0], len(sets[k]), label[k]) for k in range(len(rows)))


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    rows = list(ODD)
    for base in range(6):
        text = words(1_000 * base, 80).split()
        for copy in range(12):
            edited = list(text)
            for _ in range(rng.randrange(5)):
                edited[rng.randrange(len(edited))] = f"x{rng.randrange(9)}"
            rows.append((100 * base + 30 + copy, " ".join(edited), "en", "a"))
    # A passage that many otherwise different texts share links none of them.
    rows += [(2_000 + i, words(50_000 + 100 * i, 60) + " " + words(9_000, 30), "en", "a") for i in range(30)]
    docs = stored(documents(spark, rows), "docs")
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(docs).collect())
    assert got == _components([(r[0], r[1]) for r in rows])
    left = without_near_duplicates(docs)
    assert left.schema == docs.schema
    assert left.count() == len({c for _, n, c in got if n}) + sum(n == 0 for _, n, _ in got)


def test_unrelated_texts_under_one_id_both_stay(spark):
    rows = [(1, words(0, 40), "en", "a"), (1, words(500, 40), "en", "a"), (2, words(0, 41), "en", "a"), (3, words(500, 41), "en", "a")]
    docs = stored(documents(spark, rows), "docs")
    assert sorted((r.doc_id, r.text) for r in without_near_duplicates(docs).collect()) == sorted((i, t) for i, t, _, _ in rows[:2])


def test_texts_with_one_prefix_link_past_the_first_of_them(spark):
    rows = []
    for k in range(60):
        middle = words(20 * k, 9)
        # The second and third text link; the first, with two words changed, links with neither.
        rows += [(3 * k + i, f"{head}{k} {middle} {tail}{k}", "en", "a") for i, (head, tail) in enumerate(["ab", "cd", "ed"])]
    docs = stored(documents(spark, rows).coalesce(1), "docs")
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(docs).collect())
    assert got == _components([(r[0], r[1]) for r in rows])
    assert len({c for _, _, c in got}) == 120


def test_empty_tables_stay_empty(spark):
    docs = documents(spark, [])
    assert exact_duplicates(docs).count() == near_duplicates(docs).count() == 0
    assert without_exact_duplicates(docs).count() == without_near_duplicates(docs).count() == 0
