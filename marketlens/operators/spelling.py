"""Finds spellings that differ by one slip, without comparing all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import reliable_checkpoint


def _without_one_letter(value: Column) -> Column:
    """Hashes of a text and of the texts that leave out one of its characters."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: F.xxhash64(F.concat(F.substring(value, 1, i - 1), F.substring(value, i + 1, F.length(value)))))
    return F.array_distinct(F.array_append(shorter, F.xxhash64(value)))


def _swapped(a: Column, b: Column) -> Column:
    """Whether two neighbouring characters trade places between texts of one length."""
    x, y = F.split(a, ""), F.split(b, "")
    at = F.filter(F.sequence(F.lit(0), F.length(a) - 1), lambda i: F.get(x, i) != F.get(y, i))
    first, second = F.get(at, F.lit(0)), F.get(at, F.lit(1))
    crossed = (F.get(x, first) == F.get(y, second)) & (F.get(x, second) == F.get(y, first))
    return (F.length(a) == F.length(b)) & (F.size(at) == 2) & (second == first + 1) & crossed


def near_spellings(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Pairs of distinct values that one inserted, deleted, replaced or swapped character turns into each other.

    Two such values share a text that is left when a character is taken out of either, so values are
    joined on the hashes of those texts and only then compared. Returns ``by``, variant, likely, variant_rows and
    likely_rows: likely is the value in more rows, or the first by code point. Null and empty values are left out.
    """
    by = list(by)
    counts = df.where(F.col(value) != "").groupBy(*by, F.col(value).alias("value")).agg(F.count("*").alias("rows"))
    keyed = reliable_checkpoint(counts).withColumn("_key", F.explode(_without_one_letter(F.col("value"))))
    other = keyed.select(*by, "_key", F.col("value").alias("other"), F.col("rows").alias("other_rows"))
    pairs = keyed.join(other, [*by, "_key"]).where(F.col("value") < F.col("other")).drop("_key").distinct()
    edits = F.levenshtein("value", "other", 2)
    near = pairs.where((edits == 1) | ((edits == 2) & _swapped(F.col("value"), F.col("other"))))
    keeps = F.col("rows") >= F.col("other_rows")  # value comes first by code point
    return near.select(
        *by, F.when(keeps, F.col("other")).otherwise(F.col("value")).alias("variant"), F.when(keeps, F.col("value")).otherwise(F.col("other")).alias("likely"),
        F.least("rows", "other_rows").alias("variant_rows"), F.greatest("rows", "other_rows").alias("likely_rows"),
    )
