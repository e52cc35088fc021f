"""How many different users any range of days reached, from one saved summary a day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.calendar import dense_periods

SKETCH_BITS = 14  # a sketch has 2^14 registers: a standard error of about 0.8%


def daily_summaries(df: DataFrame, day: str, user: str) -> DataFrame:
    """One row a day: rows and a sketch of its distinct users, to be saved.

    Sketches of several days can be merged without counting anybody twice, so any range of days
    can be answered from the saved rows alone. New days are added without reading old ones.
    """
    return df.where(F.col(day).isNotNull()).groupBy(day).agg(F.count("*").alias("rows"), F.hll_sketch_agg(user, F.lit(SKETCH_BITS)).alias("users"))


def rolling_reach(summaries: DataFrame, day: str, widths: Sequence[int]) -> DataFrame:
    """Rows and approximate distinct users of the last so many days, for every calendar day.

    Returns ``rows_{n}d`` and ``users_{n}d`` for each width; null until a range is
    full. A day without rows appears with the figures of the days before it.
    """
    bounds = summaries.agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    days = dense_periods(bounds.where(F.col("_lo").isNotNull()), "_lo", "_hi", "day", day)
    later = F.sequence(F.lit(0), F.lit(max(widths) - 1))
    spread = summaries.select(F.col(day).alias("_of"), "rows", "users", F.explode(later).alias("_age"))
    spread = spread.select(F.date_add("_of", F.col("_age")).alias(day), "_age", "rows", "users")
    figures = []
    for n in widths:
        inside = F.col("_age") < n
        figures += [
            F.sum(F.when(inside, F.col("rows"))).alias(f"rows_{n}d"),
            F.hll_sketch_estimate(F.hll_union_agg(F.when(inside, F.col("users")))).alias(f"users_{n}d"),
        ]
    out = days.join(spread.groupBy(day).agg(*figures), day, "left").crossJoin(F.broadcast(bounds))
    full = {n: F.datediff(day, "_lo") >= n - 1 for n in widths}
    return out.select(day, *[
        F.when(full[n], F.coalesce(f"{kind}_{n}d", F.lit(0))).cast("long").alias(f"{kind}_{n}d") for n in widths for kind in ("rows", "users")
    ])
