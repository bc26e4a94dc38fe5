"""Source mixing and sequence packing: targets, limits and exact coverage."""

from __future__ import annotations

from collections import defaultdict

from tests.llm.samples import ODD, documents, words
from tollway.llm.mixing import Mixture, mixed_documents, mixed_sizes
from tollway.llm.packing import LENGTHS, pack_documents, packed_sequences
from tollway.llm.tables import stored


def _targets(sizes):
    """Share everything by weight, move what is above three times a source to the others, until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        unit = rest / max(sum(weight[s] for s in names if s not in full), 1)
        above = {s for s in names if s not in full and unit * weight[s] > 3 * sizes[s]}
        if not above:
            return {s: 3.0 * sizes[s] if s in full else unit * weight[s] for s in names}
        full |= above


def test_mix_meets_targets_and_repeats(spark):
    rows = ODD + [(100 + i, words(i, 50 + i % 90), "en", "abcd"[i % 7 % 4]) for i in range(900)]
    docs = stored(documents(spark, rows), "docs")
    got = mixed_sizes(docs).join(docs.select("doc_id", "source").distinct(), "doc_id").collect()
    assert len(got) == len(rows)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r.taken <= 3 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
    want = _targets(sizes)
    for source, target in want.items():
        assert abs(targets[source] - target) < 1e-6 * max(target, 1)
        assert abs(taken[source] - target) <= 0.02 * target + 300
    assert sorted(got) == sorted(mixed_sizes(docs).join(docs.select("doc_id", "source").distinct(), "doc_id").collect())
    mixed = mixed_documents(docs)
    assert mixed.schema == docs.schema
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(taken.values())


def test_small_sources_get_all_their_passes_over_many_shards(spark):
    rows = [(i, words(i, 100), "en", f"s{i:02}") for i in range(30)] + [(100 + i, words(i, 1_000), "en", "t") for i in range(60)]
    docs = stored(documents(spark, rows), "docs")
    pieces = Mixture(docs, weights=(1.0,), shard_slots=16).pieces.collect()
    taken, slots = defaultdict(int), defaultdict(set)
    for r in pieces:
        taken[r.place] += r.n_words
        slots[r.shard].add((r.place, r.slot))
    assert [taken[place] for place in range(30)] == [300] * 30
    assert len(slots) > 20 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_counts_per_shard_are_drawn_and_totals_exact(spark):
    # Two sources of 640 blocks each, taken once, over 20 shards.
    rows = [(i, words(i, 1_280), "en", "ab"[i % 2]) for i in range(128)]
    slots = Mixture(stored(documents(spark, rows), "docs"), weights=(1.0,), shard_slots=64).pieces.select("shard", "place", "slot").distinct()
    counts = defaultdict(lambda: [0, 0])
    for r in slots.collect():
        counts[r.shard][r.place] += 1
    assert len(counts) == 20 and {sum(c) for c in counts.values()} == {64}
    assert sum(c[0] for c in counts.values()) == 640
    # The variance of a draw of 64 with even odds is 16, less 5 % for drawing without return.
    assert 5 < sum((c[0] - 32) ** 2 for c in counts.values()) / 20 < 35


def test_packing_covers_every_word_once_within_the_lengths(spark):
    docs = stored(documents(spark, ODD + [(100 + i, words(i, 1 + 37 * i % 700), "en", "a") for i in range(300)]), "docs")
    sequences = defaultdict(list)
    covered = defaultdict(int)
    for r in pack_documents(docs).collect():
        sequences[r.sequence_id, r.length].append((r.offset, r.n_words))
        covered[r.doc_id] += r.n_words
    for (_, length), parts in sequences.items():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at <= length and length == min(x for x in LENGTHS if x >= at)
    expected = defaultdict(int)
    for r in docs.collect():
        expected[r.doc_id] += len((r.text or "").split())
    assert covered == {k: v for k, v in expected.items() if v}
    assert len({s for s, _ in sequences}) == len(sequences)
    texts = packed_sequences(docs).collect()
    assert all(len(r.text.split()) == r.n_words <= r.length for r in texts)
    assert sum(r.n_words for r in texts) == sum(expected.values())


def test_empty_tables_stay_empty(spark):
    docs = documents(spark, [])
    assert mixed_sizes(docs).count() == mixed_documents(docs).count() == 0
    assert pack_documents(docs).count() == packed_sequences(docs).count() == 0
