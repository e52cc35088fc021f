"""Column helpers for work inside one row: words of a text, runs of words, covered lengths."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column named inside a lambda may be inlined there by the optimizer and
    then be evaluated for every element; a lambda variable never is.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column, gap: str = WHITE_SPACE) -> Column:
    """The words of ``text`` between runs of ``gap``; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gap), "")


def hashes(items: Column) -> Column:
    return F.transform(items, lambda w: F.xxhash64(w))


def grams(hashed: Column, length: int) -> Column:
    """A hash for each run of ``length`` neighbours in an array of hashes (none if it is shorter)."""
    starts = F.when(F.size(hashed) >= length, F.sequence(F.lit(1), F.size(hashed) - (length - 1)))
    return F.coalesce(
        F.transform(starts, lambda i: F.xxhash64(F.slice(hashed, i, length))),
        F.array().cast("array<bigint>"),
    )


def covered(starts: Column, length: int) -> Column:
    """How many positions the runs of ``length`` at the ascending, distinct ``starts`` cover together."""
    reach = F.transform(
        starts,
        lambda p, i: F.least(F.lit(length), F.coalesce(F.get(starts, i + 1) - p, F.lit(length))).cast("long"),
    )
    return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)
