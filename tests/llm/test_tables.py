"""Row numbers and the operators that join on them, read by clusters that split the files differently."""

from __future__ import annotations

import pytest

from tests.llm.samples import ODD, documents, words
from tollway.llm.exact_dedup import exact_duplicates, without_exact_duplicates
from tollway.llm.language_id import with_known_language
from tollway.llm.mixing import mixed_documents
from tollway.llm.near_duplicates import near_duplicates, without_near_duplicates
from tollway.llm.packing import packed_sequences
from tollway.llm.tables import ROW, numbered, stored


@pytest.fixture()
def splits(spark):
    """Sets how many parts the input files are read in."""
    names = ("spark.sql.files.minPartitionNum", "spark.sql.files.openCostInBytes")

    def read_in(parts: int) -> None:
        for name, value in zip(names, (parts, 1)):
            spark.conf.set(name, value)

    yield read_in
    for name in names:
        spark.conf.unset(name)


def _docs(spark):
    rows = ODD + [(100 + i, words(i % 40, 30), "en", "ab"[i % 2]) for i in range(200)]
    return stored(documents(spark, rows).repartition(5), "docs")


def test_row_numbers_do_not_depend_on_the_splits(spark, splits):
    rows = numbered(_docs(spark)).select(ROW, "doc_id", "text")
    splits(1)
    first = sorted(rows.collect(), key=lambda r: r[ROW])
    splits(17)
    assert sorted(rows.collect(), key=lambda r: r[ROW]) == first
    assert len({r[ROW] for r in first}) == len(first)


@pytest.mark.parametrize(
    "operator",
    [exact_duplicates, near_duplicates, with_known_language, without_exact_duplicates, without_near_duplicates, mixed_documents, packed_sequences],
)
def test_results_stay_whole_when_the_splits_change_between_two_reads(spark, splits, operator):
    docs = _docs(spark)
    splits(1)
    same = sorted(map(str, operator(docs).collect()))
    result = operator(docs)
    splits(17)
    assert sorted(map(str, result.collect())) == same
