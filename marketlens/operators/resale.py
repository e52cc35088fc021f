"""Price indices from items that were offered more than once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.calendar import period_start
from marketlens.operators.ordered import sequence_within


def _levels(earlier: np.ndarray, later: np.ndarray, pairs: np.ndarray, rises: np.ndarray, size: int) -> np.ndarray:
    """Least-squares level of each period, 0 for the first; NaN if no chain of pairs links it to the first."""
    between = np.zeros((size, size))
    np.add.at(between, (earlier, later), pairs)
    between += between.T
    linked = np.zeros(size, bool)
    linked[0] = True
    while (reached := linked | (between[linked] > 0).any(axis=0)).sum() > linked.sum():
        linked = reached
    rise = np.zeros(size)
    np.add.at(rise, later, rises)
    np.add.at(rise, earlier, -rises)
    free = np.flatnonzero(linked)[1:]
    levels = np.full(size, np.nan)
    levels[0] = 0.0
    levels[free] = np.linalg.solve((np.diag(between.sum(axis=1)) - between)[np.ix_(free, free)], rise[free])
    return levels


def resale_index(df: DataFrame, item: str, time: str, tie: str, price: str, grain: str = "quarter") -> DataFrame:
    """Price index per period from neighbouring offers of the same ``item`` in different periods.

    The first period is 100. Levels fit the logarithms of all price changes best (least squares), so neither another mix of
    items nor items offered once play a part. ``pairs`` counts the changes that begin or end in the period; the index is
    null where no chain of them leads to the first period. Offers are ordered by ``time``, then ``tie``; prices are positive.

    Offers are sorted within an item's year only. One row per pair of periods, as many as the calendar allows, reaches
    the task that solves for the levels.
    """
    offers = df.select(item, time, tie, F.log(price).alias("_price"), period_start(time, grain).alias("_period"))
    offers = sequence_within(offers, [item], [time, tie], F.year(time), carry=["_price", "_period"])
    changes = offers.where(F.col("prev__period") != F.col("_period")).groupBy(F.col("prev__period").alias("earlier"), F.col("_period").alias("later"))
    moments = changes.agg(F.count("*").alias("pairs"), F.sum(F.col("_price") - F.col("prev__price")).alias("rise"))

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        periods = sorted({*rows["earlier"], *rows["later"]})
        number = {period: i for i, period in enumerate(periods)}
        earlier, later = (rows[c].map(number).to_numpy() for c in ("earlier", "later"))
        pairs = np.bincount(earlier, rows["pairs"], len(periods)) + np.bincount(later, rows["pairs"], len(periods))
        index = 100 * np.exp(_levels(earlier, later, rows["pairs"].to_numpy(), rows["rise"].to_numpy(), len(periods)))
        return pd.DataFrame({"period": periods, "pairs": pairs.astype("int64"), "price_index": index})

    found = moments.groupBy().applyInPandas(solve, "period date, pairs long, price_index double")
    return found.withColumn("price_index", F.when(~F.isnan("price_index"), F.col("price_index")))
