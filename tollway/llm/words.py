"""Words as SQL expressions: runs of anything but the six ASCII white space characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WORD_AND_GAP = WORD + r"[\x20\x09-\x0D]*"


def word_count(text: Column) -> Column:
    """How many words ``text`` has; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def words_with_gaps(text: Column) -> Column:
    """The words of ``text``, each with the white space that follows it."""
    return F.regexp_extract_all(text, F.lit(WORD_AND_GAP), F.lit(0))


def words_from(words: Column, start: Column, n: Column) -> Column:
    """The text of ``n`` words from the 0-based word ``start`` of ``words_with_gaps``."""
    return F.array_join(F.slice(words, start.cast("int") + 1, n.cast("int")), "")
