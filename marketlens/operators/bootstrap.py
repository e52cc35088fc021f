"""Confidence intervals for means and medians that assume no distribution."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from math import exp, factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.core import group_figures, join_null_safe
from marketlens.operators.ordered import ordered_prefix
from marketlens.session import reliable_checkpoint

DRAWS = 1000  # the 2.5th percentile of so many draws is off by half a percentile (standard error)
LEAST_UNITS = 30
BAND = 4  # standard deviations around the median within which values are kept apart


def _weight(unit: str, draw: str) -> Column:
    """How often a draw takes a unit: Poisson with mean 1, the same in every run."""
    chance = F.shiftrightunsigned(F.xxhash64(unit, draw), 11) / float(2**53)
    weight = None
    for times, below in enumerate(accumulate(exp(-1) / factorial(k) for k in range(16))):
        weight = F.when(chance < below, times) if weight is None else weight.when(chance < below, times)
    return weight.otherwise(16)


def _middle(before: str, rows: Column, value: str) -> Column:
    """Interpolated median from distinct values and the number of rows below each."""
    return (F.max(F.when(F.col(before) <= F.floor((rows - 1) / 2), F.col(value))) + F.max(F.when(F.col(before) <= F.floor(rows / 2), F.col(value)))) / 2


def bootstrap_intervals(df: DataFrame, unit: str, value: str, by: Sequence[str] = (), draws: int = DRAWS, level: float = 0.95) -> DataFrame:
    """Mean and median of ``value`` per ``by`` group with percentile bootstrap intervals.

    ``df`` holds one row for each ``unit``, such as a user. Returns a row per group and ``statistic``
    ('mean', 'median'): units, value, low and high. The ends are null in groups of fewer than 30 units. Rows
    without a value are left out. Reruns agree, as a unit's weight in a draw follows from the unit.

    All draws are made in one pass. Only values that can be the median of a draw, a number that
    grows with the square root of the group, are counted apart; those below and above share two cells. So no
    task sorts a group.
    """
    by = list(by)
    v = F.col(value).cast("double")
    data = reliable_checkpoint(df.where(v.isNotNull()).select(*by, F.col(unit).alias("_unit"), v.alias("_v")))
    ranked = ordered_prefix(data.groupBy(*by, "_v").agg(F.count("*").alias("_n")), "_v", ["_n"], by)
    n, before = F.col("total__n"), F.col("before__n")
    reach = BAND * F.sqrt(n) / 2 + 1
    figures = group_figures(ranked.groupBy(*by).agg(
        F.sum("_n").alias("units"), (F.sum(F.col("_n") * F.col("_v")) / F.sum("_n")).alias("_mean"), _middle("before__n", n, "_v").alias("_median"),
        F.coalesce(F.max(F.when(before <= n / 2 - reach, F.col("_v"))), F.min("_v")).alias("_lo"),
        F.coalesce(F.min(F.when(before >= n / 2 + reach, F.col("_v"))), F.max("_v")).alias("_hi"),
    ).where(F.col("units") > 0))

    drawn = join_null_safe(data, figures.where(F.col("units") >= LEAST_UNITS), by)
    cell = F.greatest("_lo", F.least("_v", "_hi")).alias("_cell")
    drawn = drawn.select(*by, "_unit", "_v", cell, F.explode(F.sequence(F.lit(1), F.lit(draws))).alias("_draw"))
    drawn = drawn.withColumn("_w", _weight("_unit", "_draw")).where(F.col("_w") > 0)
    cells = drawn.groupBy(*by, "_draw", "_cell").agg(F.sum("_w").alias("_w"), F.sum(F.col("_w") * F.col("_v")).alias("_sum"))
    draw = Window.partitionBy(*by, "_draw")
    below = F.sum("_w").over(draw.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1))
    cells = cells.withColumns({"_below": F.coalesce(below, F.lit(0)), "_all": F.sum("_w").over(draw)})
    each = cells.groupBy(*by, "_draw").agg((F.sum("_sum") / F.sum("_w")).alias("_mean"), _middle("_below", F.col("_all"), "_cell").alias("_median"))
    ends = F.array(F.lit((1 - level) / 2), F.lit((1 + level) / 2))
    intervals = each.groupBy(*by).agg(F.percentile("_mean", ends).alias("_mean_ends"), F.percentile("_median", ends).alias("_median_ends"))

    rows = F.array(*[
        F.struct(F.lit(s).alias("statistic"), F.col(f"_{s}").alias("value"), F.col(f"_{s}_ends")[0].alias("low"), F.col(f"_{s}_ends")[1].alias("high"))
        for s in ("mean", "median")
    ])
    return join_null_safe(figures, intervals, by, "left").select(*by, "units", F.inline(rows))
