"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, root) and returns a DataFrame. The result is
written as Parquet before the next stage reads it as its documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollway.llm.exact_dedup import without_exact_duplicates
from tollway.llm.language_id import with_known_language
from tollway.llm.mixing import mixed_documents
from tollway.llm.near_duplicates import without_near_duplicates
from tollway.llm.packing import packed_sequences
from tollway.llm.tables import stored
from tollway.sources.tables import documents


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text is in one of the languages the corpus is labelled with."""
    return with_known_language(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents, or parts of them, that a mix of the sources by weight takes, once per pass."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences with their text and the documents in them."""
    return packed_sequences(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of the ``documents`` table under ``root``."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
