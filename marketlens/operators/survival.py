"""Time until something ends, with what hasn't ended yet counted as unfinished."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.core import join_null_safe, ratio

ROUNDING = 1e-9


def time_to_event(df: DataFrame, time: Column, ended: Column, by: Sequence[str] = (), at: Mapping[str, float] | None = None) -> DataFrame:
    """The Kaplan-Meier estimate of the share that lasts longer than t, per ``by`` group.

    At each time u at which some rows end, the share shrinks by those among all that lasted
    until u, unfinished ones included. Returns rows, unfinished, median_time (the least time at which
    the share is one half or less, else null) and, for each name in ``at``, the share at that time.
    Rows without a time are left out. Rows are first counted per distinct time.
    """
    by = list(by)
    data = df.select(*by, time.cast("double").alias("_time"), ended.alias("_ended")).where(F.col("_time").isNotNull())
    counts = data.groupBy(*by, "_time").agg(F.count("*").alias("_rows"), F.count_if("_ended").alias("_ends"))
    lasted = Window.partitionBy(*by).orderBy("_time").rowsBetween(0, Window.unboundedFollowing)
    left = 1 - F.col("_ends") / F.sum("_rows").over(lasted)
    # A product of shares as a sum of logarithms; none left is minus infinity.
    log = F.when(left > 0, F.log(left)).otherwise(F.lit(float("-inf")))
    until = Window.partitionBy(*by).orderBy("_time").rowsBetween(Window.unboundedPreceding, 0)
    curve = counts.withColumn("_log", log).withColumn("_share", F.exp(F.sum("_log").over(until)))
    shares = [F.coalesce(F.min(F.when(F.col("_time") <= t, F.col("_share"))), F.lit(1.0)).alias(name) for name, t in (at or {}).items()]
    return curve.groupBy(*by).agg(
        F.sum("_rows").alias("rows"), (F.sum("_rows") - F.sum("_ends")).alias("unfinished"),
        F.min(F.when((F.col("_share") <= 0.5 + ROUNDING) & (F.col("_ends") > 0), F.col("_time"))).alias("median_time"), *shares,
    )


def cohort_survival(df: DataFrame, by: Sequence[str], last_age: Column, end_age: Column) -> DataFrame:
    """The share of each cohort that is left at every age from 0 to ``last_age``.

    ``end_age`` is the first whole age at which a row no longer counts, null if it always does, and
    ``last_age`` depends on ``by`` alone. Returns age, members, left and survival.
    """
    by = list(by)
    rows = df.select(*by, last_age.cast("int").alias("_last"), F.when(end_age.isNotNull(), F.greatest(end_age, F.lit(0))).cast("int").alias("age"))
    cells = rows.groupBy(*by, "_last", "age").agg(F.count("*").alias("_rows"))
    cohorts = cells.groupBy(*by, "_last").agg(F.sum("_rows").alias("members"))
    grid = cohorts.where(F.col("_last") >= 0).withColumn("age", F.explode(F.sequence(F.lit(0), F.col("_last"))))
    out = join_null_safe(grid.drop("_last"), cells.drop("_last"), [*by, "age"], "left")
    gone = F.coalesce(F.sum("_rows").over(Window.partitionBy(*by).orderBy("age")), F.lit(0))
    return out.withColumn("left", F.col("members") - gone).withColumn("survival", ratio("left", "members")).drop("_rows")
