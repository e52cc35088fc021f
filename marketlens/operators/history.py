"""What was known at earlier dates, from all versions of each record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.calendar import next_period, period_start
from marketlens.operators.clean import deduplicate


def known_versions(df: DataFrame, key: str, time: str, order_by: Sequence[Column], grain: str = "year") -> DataFrame:
    """The versions of each ``key`` that were its latest at the start of some period.

    Adds ``known_from``, the first such date (strictly after ``time``, when the version appeared), and ``known_until``, the first
    date on which a later version had replaced it (null if none has). ``order_by`` decides which version is the latest.
    Versions without a time are left out. They are reduced to one per key and period before any are put in order.
    """
    dated = df.where(F.col(time).isNotNull()).withColumn("known_from", next_period(period_start(time, grain), grain))
    latest = deduplicate(dated, [key, "known_from"], order_by)
    return latest.withColumn("known_until", F.lead("known_from").over(Window.partitionBy(key).orderBy("known_from")))
