"""Groups of linked rows by contraction."""

from __future__ import annotations

from tollway.llm import components


def test_a_chain_and_a_star_are_one_group_each_after_few_rounds(spark, monkeypatch):
    written = []
    store = components.stored
    monkeypatch.setattr(components, "stored", lambda df, name: written.append(name) or store(df, name))
    links = [(i, i + 1) for i in range(3_000)] + [(9_000, 5_000 + i) for i in range(500)] + [(7_000, 7_000)]
    rows = components.link_groups(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.group, set()).add(r.member)
    assert sorted(groups.values(), key=len) == [{9_000, *range(5_000, 5_500)}, set(range(3_001))]
    assert written.count("merged") <= 18
    assert components.link_groups(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
