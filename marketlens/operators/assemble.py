"""Joins and dataset assembly: dimension enrichment, as-of rates and one-row-per-entity datasets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.core import broadcast_if_small


def enrich(
    fact: DataFrame,
    dims: Sequence[tuple[DataFrame, str | Sequence[str]]],
    how: str = "left",
    matched: str | None = None,
) -> DataFrame:
    """Attach attributes of dimension tables whose join keys are unique.

    Each dimension is broadcast when its checked size allows, otherwise
    joined by shuffle. With ``matched`` a boolean column tells whether the
    last dimension found a row.
    """
    out = fact
    for i, (dim, on) in enumerate(dims):
        keys = [on] if isinstance(on, str) else list(on)
        d = dim
        if matched and i == len(dims) - 1:
            d = dim.withColumn("_matched", F.lit(True))
        out = out.join(broadcast_if_small(d), keys, how)
    if matched:
        out = out.withColumn(matched, F.coalesce(F.col("_matched"), F.lit(False))).drop("_matched")
    return out


def rate_calendar(rates: DataFrame, key: str, valid_from: str, value: str) -> tuple[DataFrame, DataFrame]:
    """Daily validity calendar of a rate table, and the latest rate per key.

    The calendar has one row per key and day from the key's first to its
    last rate date, carrying the latest rate at or before that day; its size
    is keys × days of the rate table, independent of the facts. The second
    frame extends the last rate beyond the calendar.
    """
    r = rates.where(F.col(valid_from).isNotNull()).dropDuplicates([key, valid_from])
    w = Window.partitionBy(key).orderBy(valid_from)
    spans = r.withColumn("__asof_next", F.lead(valid_from).over(w))
    calendar = spans.select(
        key,
        F.col(valid_from).alias("__asof_from"),
        F.col(value).alias("__asof_rate"),
        F.explode(
            F.sequence(F.col(valid_from), F.coalesce(F.date_sub("__asof_next", 1), F.col(valid_from)))
        ).alias("__asof_day"),
    )
    latest = r.groupBy(key).agg(
        F.max(valid_from).alias("__asof_last_date"), F.max_by(value, valid_from).alias("__asof_last_rate")
    )
    return calendar, latest


def asof_lookup(
    facts: DataFrame,
    rates: DataFrame,
    key: str,
    fact_date: Column,
    valid_from: str,
    value: str,
    out_rate: str = "rate",
    out_date: str = "rate_date",
) -> DataFrame:
    """Attach the latest ``value`` of ``rates`` at or before each fact's date, by ``key``.

    An as-of join expressed as two equi-joins against small tables (the
    daily calendar and the latest rate), both broadcast after a size check;
    facts before a key's first rate get null.
    """
    calendar, latest = rate_calendar(rates, key, valid_from, value)
    f = facts.withColumn("__asof_day", fact_date)
    joined = f.join(broadcast_if_small(calendar), [key, "__asof_day"], "left").join(broadcast_if_small(latest), [key], "left")
    beyond = F.col("__asof_day") > F.col("__asof_last_date")
    joined = joined.withColumn(
        out_rate, F.when(F.col("__asof_rate").isNotNull(), F.col("__asof_rate")).when(beyond, F.col("__asof_last_rate"))
    ).withColumn(
        out_date, F.when(F.col("__asof_rate").isNotNull(), F.col("__asof_from")).when(beyond, F.col("__asof_last_date"))
    )
    return joined.drop("__asof_day", "__asof_rate", "__asof_from", "__asof_last_date", "__asof_last_rate")


def restate_amounts(
    df: DataFrame,
    rates: DataFrame,
    key: str,
    time: str,
    amounts: Sequence[str],
    valid_from: str = "valid_from",
    rate: str = "rate",
    suffix: str = "_restated",
    home: str | None = None,
) -> DataFrame:
    """Multiply amounts by the rate valid at each row's date (null when none).

    Adds ``rate`` and ``rate_date``. Rows whose key is ``home`` keep their
    amounts: their rate is 1 and has no date.
    """
    out = asof_lookup(df, rates, key, F.to_date(F.col(time)), valid_from, rate, out_rate="rate", out_date="rate_date")
    if home is not None:
        at_home = F.col(key) == home
        out = out.withColumns({
            "rate": F.when(at_home, F.lit(1.0)).otherwise(F.col("rate")),
            "rate_date": F.when(at_home, F.lit(None).cast("date")).otherwise(F.col("rate_date")),
        })
    return out.withColumns({f"{a}{suffix}": F.col(a) * F.col("rate") for a in amounts})


def build_dataset(
    entities: DataFrame,
    key: str,
    facts: Mapping[str, tuple[DataFrame, str, Sequence[Column]]],
    fill: Mapping[str, object] | None = None,
) -> DataFrame:
    """One row per entity with measures from several fact tables.

    ``facts`` maps a name to (fact frame, its key column, aggregate
    expressions). Each fact table is aggregated to one row per key before
    joining, so a fact never multiplies another's rows.
    """
    out = entities
    for _, (fact, fact_key, aggs) in facts.items():
        agg = fact.groupBy(F.col(fact_key).alias(key)).agg(*aggs)
        out = out.join(agg, key, "left")
    if fill:
        out = out.fillna(dict(fill))
    return out
