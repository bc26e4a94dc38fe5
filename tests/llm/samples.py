"""Small document tables for the tests, odd rows included. All texts are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n int, size string, pass int, class string, target double"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(doc_id, text, lang, source) rows with extra columns whose names operators use themselves."""
    full = [(i, t, lang, source, len(t or ""), 7, "size", 8, "class", 0.5) for i, t, lang, source in rows]
    return spark.createDataFrame(full, SCHEMA)


def words(start: int, n: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + n))


ODD = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \n\t ", "en", "a"),
    (4, "One two", "en", "b"),
    (5, "one TWO", None, "b"),
    (5, "one TWO", None, "b"),
    (6, words(0, 9_000), "en", None),
    (7, words(0, 9_000) + " end", "en", "a"),
    (8, "É é ß", "fr", "é"),
    (9, "é é ß", "fr", "é"),
    (10, "12 34 !!", "de", "b"),
]
