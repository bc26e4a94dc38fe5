"""Word count over text lines, split on single spaces.

A line made only of spaces gives no words. Any other line loses its trailing
spaces and is split on every single space, so leading or doubled spaces give
empty words and an empty line gives one empty word. Matching is exact: no case
folding, and tabs or other white space are ordinary characters.

Words are counted with a grouped count whose map-side combine keeps frequent
words (the empty word among them) from piling up in one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import tables


def text_lines(documents: DataFrame, column: str = "text") -> DataFrame:
    """One row per line of each document, splitting on newlines; null text gives no lines."""
    return documents.select(F.explode(F.split(F.col(column), "\n", -1)).alias("value"))


def count_words(lines: DataFrame, column: str = "value") -> DataFrame:
    """Occurrences of each word over all lines: word, n."""
    line = F.col(column)
    trimmed = F.rtrim(line, F.lit(" "))
    kept = lines.where((line == "") | (trimmed != ""))
    words = kept.select(F.explode(F.split(trimmed, " ", -1)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over every line of every document."""
    return count_words(text_lines(tables.documents(spark, root)))


# Reference SQL: word counts over document lines.
WORD_COUNT_SQL = """
WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS v FROM documents WHERE text IS NOT NULL),
kept AS (SELECT rtrim(v, ' ') AS t FROM lines WHERE v = '' OR rtrim(v, ' ') <> '')
SELECT word, COUNT(*) AS n FROM (SELECT unnest(string_split(t, ' ')) AS word FROM kept) GROUP BY 1"""
