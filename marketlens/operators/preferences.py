"""Preferences, categories and devices: popularity, favourites, shifts, switching, devices, calendars, lift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.core import join_null_safe, rank_expr, ratio, with_share, with_total


def popular_categories(
    df: DataFrame,
    category: str,
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
    k: int | None = None,
    ties: str = "dense_rank",
    rank_on: Sequence[str] | None = None,
) -> DataFrame:
    """Aggregate ``measures`` per category (within ``by``) and rank on each of ``rank_on``, largest first.

    Adds ``<measure>_rank`` per ranked measure (ties by ``ties``: row_number,
    rank or dense_rank). With ``k`` only rows ranked ≤ k on the first ranked
    measure remain.
    """
    by = list(by)
    out = df.groupBy(*by, category).agg(*[m.alias(n) for n, m in measures.items()])
    ranked = list(rank_on or measures.keys())
    for name in ranked:
        # Ties share a rank under rank and dense_rank; row_number breaks them by category.
        order = [F.col(name).desc_nulls_last()]
        if ties == "row_number":
            order.append(F.col(category).asc_nulls_last())
        w = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(1))).orderBy(*order)
        out = out.withColumn(f"{name}_rank", rank_expr(ties).over(w))
    if k is not None:
        out = out.where(F.col(f"{ranked[0]}_rank") <= k)
    return out


def user_preferences(df: DataFrame, user: str, category: str, by: Sequence[str] = ()) -> DataFrame:
    """Each user's most frequent category (ties: smallest), its share and the number of categories used.

    Events are counted per (user, category) first, so the per-user step sees
    one row per category the user touched.
    """
    by = list(by)
    cells = df.groupBy(*by, user, category).agg(F.count("*").alias("_n"))
    fav = F.min_by(F.col(category), F.struct(-F.col("_n"), F.col(category)))
    out = cells.groupBy(*by, user).agg(
        fav.alias("favourite"), F.max("_n").alias("_top"), F.count("*").alias("types"), F.sum("_n").alias("orders")
    )
    return out.withColumn("favourite_share", ratio("_top", "orders")).drop("_top")


def preference_shift(
    df: DataFrame,
    category: str,
    time: str,
    before: tuple[str, str],
    after: tuple[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Each category's share and rank in two date ranges and the change in both.

    Ranges are half-open ``[start, end)``. A category absent from a range has
    share 0 and no rank; ranks order counts descending, ties by category
    ascending with nulls last.
    """
    by = list(by)
    t = F.col(time)

    def in_range(r):
        return (t >= F.lit(r[0]).cast("timestamp_ntz")) & (t < F.lit(r[1]).cast("timestamp_ntz"))

    counts = df.groupBy(*by, category).agg(
        F.count_if(in_range(before)).alias("n_before"), F.count_if(in_range(after)).alias("n_after")
    ).where((F.col("n_before") > 0) | (F.col("n_after") > 0))
    counts = with_share(with_share(counts, "n_before", by, "share_before"), "n_after", by, "share_after")
    counts = counts.fillna({"share_before": 0.0, "share_after": 0.0})
    for side in ("before", "after"):
        w = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(1))).orderBy(
            F.col(f"n_{side}").desc(), F.col(category).asc_nulls_last()
        )
        counts = counts.withColumn(f"rank_{side}", F.when(F.col(f"n_{side}") > 0, F.rank().over(w)))
    return counts.withColumn("share_change", F.col("share_after") - F.col("share_before")).withColumn(
        "rank_change", F.col("rank_before") - F.col("rank_after")
    )


def preference_switching(
    df: DataFrame, user: str, category: str, time: str, before: tuple[str, str], after: tuple[str, str]
) -> DataFrame:
    """Users moving between favourite categories of two date ranges; new and lapsed users included."""
    t = F.col(time)

    def favs(r, name):
        part = df.where((t >= F.lit(r[0]).cast("timestamp_ntz")) & (t < F.lit(r[1]).cast("timestamp_ntz")))
        return user_preferences(part, user, category).select(user, F.col("favourite").alias(name))

    both = favs(before, "fav_before").join(favs(after, "fav_after"), user, "full")
    moves = both.groupBy("fav_before", "fav_after").agg(F.count("*").alias("users"))
    return with_share(moves, "users", [])


def device_activity(df: DataFrame, user: str, device: str, order: str, revenue: str, by: Sequence[str] = ()) -> DataFrame:
    """Per device: orders, buyers, orders per buyer, revenue and shares of orders and revenue.

    ``df`` holds one row per order.
    """
    by = list(by)
    out = df.groupBy(*by, device).agg(
        F.count(order).alias("orders"), F.count_distinct(user).alias("buyers"), F.sum(revenue).alias("revenue")
    )
    out = out.withColumn("orders_per_buyer", ratio("orders", "buyers"))
    return with_share(with_share(out, "orders", by, "order_share"), "revenue", by, "revenue_share")


def activity_calendar(df: DataFrame, user: str, time: str, by: Sequence[str] = ()) -> DataFrame:
    """Events and users per ISO weekday (1 Monday .. 7 Sunday) and hour, all 168 cells, weekend flag."""
    by = list(by)
    t = F.col(time)
    cells = df.where(t.isNotNull()).groupBy(
        *by, (F.weekday(t) + 1).alias("weekday"), F.hour(t).alias("hour")
    ).agg(F.count("*").alias("events"), F.count_distinct(user).alias("users"))
    spark = df.sparkSession
    grid = spark.range(1, 8).select(F.col("id").cast("int").alias("weekday")).crossJoin(
        spark.range(0, 24).select(F.col("id").cast("int").alias("hour"))
    )
    if by:
        grid = cells.select(*by).distinct().crossJoin(F.broadcast(grid))
    out = join_null_safe(grid, cells, by + ["weekday", "hour"], "left").fillna({"events": 0, "users": 0})
    out = out.withColumn("is_weekend", F.col("weekday") >= 6)
    return with_share(out, "events", by, "event_share")


def promotion_targets(df: DataFrame, audience: str, category: str, min_rows: int = 50, k: int = 3) -> DataFrame:
    """Top-k categories per audience by lift = share within the audience / overall share.

    Only cells with at least ``min_rows`` rows compete; ties by cell size
    descending, then category ascending.
    """
    cells = df.groupBy(audience, category).agg(F.count("*").alias("cell_rows"))
    cells = with_share(cells, "cell_rows", [audience], "audience_share")
    # The category's share of all rows, from window sums over the cells.
    cells = with_total(with_total(cells, "cell_rows", [category], "_cat"), "cell_rows", [], "_all")
    cells = cells.withColumn("overall_share", ratio("_cat", "_all")).drop("_cat", "_all")
    out = cells.withColumn("lift", ratio("audience_share", "overall_share"))
    out = out.where(F.col("cell_rows") >= min_rows)
    w = Window.partitionBy(audience).orderBy(F.col("lift").desc(), F.col("cell_rows").desc(), F.col(category).asc())
    return out.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
