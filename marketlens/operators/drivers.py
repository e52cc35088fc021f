"""What drives the change of a total from one period to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.calendar import next_period, period_start


def change_drivers(df: DataFrame, time: str | Column, category: str, value: str, grain: str = "month") -> DataFrame:
    """Split each category's change of summed ``value`` since the period before into three effects.

    ``volume_effect``: more or fewer rows in all; ``preference_effect``: another share of them in this
    category; ``value_effect``: another value per row. They add up to ``change``. A row per period but the first,
    and per category with rows in it or in the period before; a null category is one of its own. A
    category that is new or gone changes by volume and preference only.
    """
    cells = df.groupBy(period_start(time, grain).alias("period"), category).agg(F.count("*").alias("n"), F.sum(value).cast("double").alias("v"))
    everything = Window.partitionBy()  # one row per period and category
    cells = cells.withColumns({"_first": F.min("period").over(everything), "_last": F.max("period").over(everything)})
    none = [F.lit(0).cast("long"), F.lit(0.0)]
    names = ("period", "n2", "v2", "n1", "v1")
    now = [F.col("period"), F.col("n"), F.col("v"), *none]
    later = [next_period("period", grain), *none, F.col("n"), F.col("v")]
    both = F.array(*[F.struct(*[c.alias(name) for c, name in zip(row, names, strict=True)]) for row in (now, later)])
    pairs = cells.select(category, "_first", "_last", F.inline(both)).where((F.col("period") > F.col("_first")) & (F.col("period") <= F.col("_last")))
    pairs = pairs.groupBy("period", category).agg(*[F.sum(c).alias(c) for c in names[1:]])

    period = Window.partitionBy("period")
    pairs = pairs.withColumns({"_all1": F.sum("n1").over(period), "_all2": F.sum("n2").over(period)})
    share1, share2 = (F.coalesce(F.try_divide(f"n{i}", f"_all{i}"), F.lit(0.0)) for i in (1, 2))
    mean1, mean2 = F.try_divide("v1", "n1"), F.try_divide("v2", "n2")
    mean1, mean2 = F.coalesce(mean1, mean2), F.coalesce(mean2, mean1)
    return pairs.select(
        "period", category, F.col("v2").alias("total"), (F.col("v2") - F.col("v1")).alias("change"),
        ((F.col("_all2") - F.col("_all1")) * share1 * mean1).alias("volume_effect"),
        (F.col("_all2") * (share2 - share1) * mean1).alias("preference_effect"),
        (F.col("_all2") * share2 * (mean2 - mean1)).alias("value_effect"),
    )
