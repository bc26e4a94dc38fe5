"""Removal of repeated passages against a brute-force search for every string."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.samples import ODD, documents, words
from tollway.llm.repeated_text import string_runs, without_repeated_text
from tollway.llm.tables import stored


def _kept(rows, size):
    """(doc_id, spans, kept bytes) of every row by brute force."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, t in texts:
        for p in range(len(t) - size + 1):
            first[t[p : p + size]] = min(i, first.get(t[p : p + size], i))
    out = []
    for i, t in texts:
        gone = np.zeros(len(t) + 2, dtype=bool)
        for p in range(len(t) - size + 1):
            if first[t[p : p + size]] < i:
                gone[p + 1 : p + 1 + size] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        out.append((i, len(t), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(t, gone[1:]) if not g)))
    return sorted(out)


@pytest.mark.parametrize("size", [50, 7])
def test_kept_text_matches_brute_force(spark, size):
    rng = random.Random(9)
    shared = [words(10_000 + 50 * k, 12) for k in range(5)]
    rows = [(i, t) for i, t, *_ in ODD]
    for i in range(700):
        parts = [words(rng.randrange(3_000), rng.randrange(1, 12)) for _ in range(3)]
        if i % 3 == 0:
            parts.insert(rng.randrange(4), rng.choice(shared))
        rows.append((20 + i * 7 % 701, " ".join(parts)))
    rows += [(2_000 + i, "abc" * (20 + i)) for i in range(20)] + [(3_000, "é" * 60), (3_001, "xé" + "é" * 30)]
    rows += [(4_000 + i, rows[40][1]) for i in range(30)]
    docs = stored(documents(spark, [(i, t, "en", "a") for i, t in rows]).repartition(3), "docs")
    got = sorted((r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in without_repeated_text(docs, size).collect())
    assert got == _kept(rows, size)


def test_runs_cover_every_string_within_a_text_once():
    rng = np.random.default_rng(1)
    data = rng.integers(97, 100, 5_000).astype(np.uint8)
    offsets = np.array([0, 0, 3, 60, 1_000, 1_049, 5_000])
    starts, lengths, _ = string_runs(offsets, data, 50)
    covered = sorted(p for s, n in zip(starts.tolist(), lengths.tolist()) for p in range(s, s + n))
    assert covered == [p for a, b in zip(offsets[:-1], offsets[1:]) for p in range(a, b - 49)]


def test_an_empty_table_stays_empty(spark):
    assert without_repeated_text(documents(spark, [])).count() == 0
