"""The burst trie against a trie of dictionaries. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from tollway.llm.conversation_trie import conversation_turns, prefix_trie, with_shared_openings
from tollway.llm.tables import conversations

SCHEMA = "conv_id bigint, turn int, role string, text string, key string, depth int"


def _rebuilt(rows):
    turns = defaultdict(list)
    for c, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        turns[c].append((role or "", text or ""))
    heads = {c: zlib.crc32(str(c).encode()) % 9 for c in turns}
    return {c: turns.get(c - c % 5, [])[:h] + turns[c][h:] for c, h in heads.items()}


def _trie(convs):
    """Every node by brute force, as the sorted rows that the operator returns."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(convs.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for key in members:
        if key:
            children[key[:-1]] += 1
    for key, own in members.items():
        spared = (len(own) - 1) * len(key[-1][1].encode()) if key else 0
        for d in range(len(key) + 1):
            saved[key[:d]] += spared
            leaves[key[:d]] += not children[key]
    digest = lambda key: hashlib.sha256(",".join(map(str, ends[key])).encode()).hexdigest()
    up = lambda key: members[key[:-1]][0] if key else -1
    return sorted((m[0], len(k), up(k), len(m), children[k], leaves[k], saved[k], digest(k)) for k, m in members.items())


def _rows(frame):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in frame.collect())


@pytest.mark.parametrize("container", [1, 7, 4_096])
def test_nodes_match_brute_force_whatever_bursts(spark, container):
    rng = random.Random(11)
    rows = []
    for c in range(300):
        rows += [(c, t, "user" if t % 2 == 0 else "bot", rng.choice(["a", "bé", "", "cc"]), "k", 3) for t in range(rng.randrange(1, 6))]
    rows += [(c, t, "user", "the same again", "k", 3) for c in range(1_000, 1_080) for t in range(4)]
    rows += [(2_000, t, "user", f"turn {t}", "k", 3) for t in range(400)]
    rows += [(3_000, None, None, None, None, None), (3_001, None, "user", "x", "k", 3), (3_001, 0, None, "y", "k", 3)]
    # A single short turn that its family's missing first conversation leaves empty.
    rows += [(c, 0, "user", "gone", "k", 3) for c in range(4_001, 4_005)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = prefix_trie(with_shared_openings(conversation_turns(frame)), container)
    assert _rows(got) == _trie(_rebuilt(rows))


def test_stored_conversations_match_brute_force(spark, sf0001):
    rows = [tuple(r) for r in conversations(spark, sf0001).select("conv_id", "turn", "role", "text").collect()]
    got = prefix_trie(with_shared_openings(conversation_turns(conversations(spark, sf0001))))
    assert _rows(got) == _trie(_rebuilt(rows))


def test_conversations_without_turns_end_at_the_root(spark):
    frame = spark.createDataFrame([(c, 0, "user", "gone", "k", 1) for c in range(1, 5)], SCHEMA)
    rebuilt = _rebuilt([(c, 0, "user", "gone") for c in range(1, 5)])
    assert _rows(prefix_trie(with_shared_openings(conversation_turns(frame)))) == _trie(rebuilt)
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(with_shared_openings(conversation_turns(empty))).count() == 0
