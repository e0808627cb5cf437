"""Column helpers for whole texts, built from Spark SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Java patterns: the ASCII white space that separates words, and a word with the space before it.
SPACE = r"[ \t-\r]+"
SPACED_WORD = r"[ \t-\r]*[^ \t-\r]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text between ASCII white space; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all else as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def removed(text: Column, characters: str) -> Column:
    """How many characters of the text are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def numbers(start: Column | int, count: Column) -> Column:
    """``count`` consecutive numbers from ``start``; none if the count is below one."""
    first = F.lit(start) if isinstance(start, int) else start
    return F.when(count > 0, F.sequence(first, first + count - 1)).otherwise(F.slice(F.array(first), 1, 0))
