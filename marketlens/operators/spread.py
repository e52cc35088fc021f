"""Spread of values per group from saved quantile sketches that can be merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.core import group_figures, join_null_safe, ratio

SKETCH_SIZE = 4000  # ranks are off by about 0.13% of the rows; up to so many values are kept exactly


def value_summaries(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """One row per ``by`` group, to be saved: rows and a quantile sketch of ``value``.

    With a period among ``by``, new periods are added without reading old ones, and any range of
    periods can be answered by merging their sketches. Rows without a value are left out.
    """
    return df.where(F.col(value).isNotNull()).groupBy(*by).agg(F.count("*").alias("rows"), F.kll_sketch_agg_double(F.col(value).cast("double"), SKETCH_SIZE).alias("sketch"))


def quartiles(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows and approximate quartiles (``q1``, ``median``, ``q3``) per ``by`` group, each a value that occurs."""
    merged = summaries.groupBy(*by).agg(F.sum("rows").alias("rows"), F.kll_merge_agg_double("sketch").alias("_sketch"))
    # One call for all three: merging is random, so a second one could disagree.
    found = merged.withColumn("_q", F.kll_sketch_get_quantile_double("_sketch", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))))
    return found.select(*by, "rows", *[F.col("_q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))])


def unusual_values(df: DataFrame, summaries: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Quartiles per group from ``summaries``, and how many rows of ``df`` lie beyond 1.5 times their distance.

    The counts are exact for the fences returned. The quartiles are stored first, so that rows are
    counted against the same fences that are reported.
    """
    by = list(by)
    step = 1.5 * (F.col("q3") - F.col("q1"))
    fences = group_figures(quartiles(summaries, by).withColumns({"lower_fence": F.col("q1") - step, "upper_fence": F.col("q3") + step}))
    beyond = join_null_safe(df.select(*by, value), fences.select(*by, "lower_fence", "upper_fence"), by).groupBy(*by).agg(
        F.count_if(F.col(value) < F.col("lower_fence")).alias("low_rows"), F.count_if(F.col(value) > F.col("upper_fence")).alias("high_rows")
    )
    out = join_null_safe(fences, beyond, by, "left").fillna(0, ["low_rows", "high_rows"])
    return out.withColumn("unusual_share", ratio(F.col("low_rows") + F.col("high_rows"), "rows"))
