"""Usage and product metrics: format mix, overlap, active users, cohorts, lifetime value, revenue, sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.calendar import hour_start, period_start
from marketlens.operators.core import group_sets, ratio, with_share


def consumption_by_format(df: DataFrame, user: str, fmt: str, duration: str, by: Sequence[str] = ()) -> DataFrame:
    """Per format (within ``by``): rows, users, total time, time per user and share of time."""
    by = list(by)
    agg = df.groupBy(*by, fmt).agg(
        F.count("*").alias("rows"), F.count_distinct(user).alias("users"), F.sum(duration).alias("total")
    )
    agg = agg.withColumn("per_user", ratio("total", "users"))
    return with_share(agg, "total", by)


def format_overlap(df: DataFrame, user: str, fmt: str, a: str, b: str, by: Sequence[str] = ()) -> DataFrame:
    """Users of only format ``a``, only ``b``, or both, per ``by`` group, with shares."""
    by = list(by)
    flags = df.groupBy(*by, user).agg(
        F.bool_or(F.col(fmt) == a).alias("_a"), F.bool_or(F.col(fmt) == b).alias("_b")
    ).where(F.col("_a") | F.col("_b"))
    seg = (
        F.when(F.col("_a") & F.col("_b"), F.lit("both"))
        .when(F.col("_a"), F.lit(f"{a}_only"))
        .otherwise(F.lit(f"{b}_only"))
    )
    counts = flags.groupBy(*by, seg.alias("segment")).agg(F.count("*").alias("users"))
    return with_share(counts, "users", by)


def active_users(df: DataFrame, user: str, time: str | Column) -> DataFrame:
    """Per active day: daily, calendar-week and calendar-month distinct users and stickiness (DAU / MAU)."""
    t = F.col(time) if isinstance(time, str) else time
    days = df.select(F.col(user).alias("_u"), F.to_date(t).alias("day")).where(F.col("day").isNotNull()).distinct()
    days = days.withColumn("_week", period_start("day", "week")).withColumn("_month", period_start("day", "month"))
    dau = days.groupBy("day", "_week", "_month").agg(F.count("*").alias("dau"))
    wau = days.groupBy("_week").agg(F.count_distinct("_u").alias("wau"))
    mau = days.groupBy("_month").agg(F.count_distinct("_u").alias("mau"))
    out = dau.join(F.broadcast(wau), "_week").join(F.broadcast(mau), "_month")
    return out.select("day", "dau", "wau", "mau", ratio("dau", "mau").alias("stickiness"))


def _user_periods(
    df: DataFrame, user: str, time: str | Column, grain: str, value: str | None = None, started: str | None = None
) -> DataFrame:
    """One row per user and active period (with the period's summed ``value`` and earliest ``started``), aggregated map-side.

    Rows without a user or time cannot be followed over periods and are left out.
    """
    t = F.col(time) if isinstance(time, str) else time
    aggs = [F.sum(value).alias("_value")] if value else []
    if started:
        aggs.append(F.min_by(started, t).alias(started))
    return (
        df.where(t.isNotNull() & F.col(user).isNotNull())
        .groupBy(F.col(user).alias("_u"), period_start(t, grain).alias("_p"))
        .agg(F.count("*").alias("_rows"), *aggs)
    )


def _age(cohort: Column, period: Column, grain: str) -> Column:
    if grain == "day":
        return F.datediff(period, cohort)
    if grain == "week":
        return (F.datediff(period, cohort) / 7).cast("int")
    months = F.months_between(period, cohort).cast("int")
    return {"month": months, "quarter": (months / 3).cast("int"), "year": (months / 12).cast("int")}[grain]


def _cohort_cells(user_periods: DataFrame, grain: str, aggs: Sequence[Column] = (), split: Sequence[str] = ()) -> DataFrame:
    """Dense (cohort, age) cells with ``cohort_size``, ``active`` users and ``aggs`` of their user-periods.

    A user's cohort is their first active period, taken as a window minimum
    over that user's period rows (at most one row per period, so a busy
    account stays small). Every user is active in their own cohort period,
    so the age-0 cell gives the cohort size. The grid runs from age 0 to the
    last period observed anywhere; cells without activity hold nulls. ``split``
    names columns that divide the cohorts; they are never null and the same in all of a user's rows.
    """
    keys = ["cohort", *split]
    up = user_periods.withColumn("cohort", F.min("_p").over(Window.partitionBy("_u")))
    cells = up.groupBy(*keys, _age(F.col("cohort"), F.col("_p"), grain).alias("age")).agg(
        F.count("*").alias("active"), F.max("_p").alias("_last"), *aggs
    )
    # One row per cohort and age: the overall last period is a maximum over these few rows.
    cells = cells.withColumn("_last", F.max("_last").over(Window.partitionBy()))
    sizes = cells.where(F.col("age") == 0).select(
        *keys, F.col("active").alias("cohort_size"), F.explode(F.sequence(F.lit(0), _age(F.col("cohort"), F.col("_last"), grain))).alias("age")
    )
    return sizes.join(cells.drop("_last"), [*keys, "age"], "left")


def cohort_retention(df: DataFrame, user: str, time: str | Column, grain: str = "week", started: str | None = None) -> DataFrame:
    """Share of each first-activity cohort active exactly n periods later; observable empty cells are 0.

    ``started`` divides cohorts by the value of that column in a user's earliest row, such as the
    product they began with. It is never null.
    """
    periods = _user_periods(df, user, time, grain, started=started)
    if started:
        periods = periods.withColumn(started, F.min_by(started, "_p").over(Window.partitionBy("_u")))
    out = _cohort_cells(periods, grain, split=[started] if started else []).fillna({"active": 0})
    return out.withColumn("retention", ratio("active", "cohort_size"))


def lifetime_value(df: DataFrame, user: str, time: str | Column, revenue: str, grain: str = "week") -> DataFrame:
    """Cohort revenue by age, its running sum and the running sum per original cohort member.

    Cohorts count every active user; revenue sums the non-null amounts.
    """
    up = _user_periods(df, user, time, grain, revenue)
    out = _cohort_cells(up, grain, [F.sum("_value").alias("revenue")]).drop("active").fillna({"revenue": 0.0})
    w = Window.partitionBy("cohort").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    out = out.withColumn("cum_revenue", F.sum("revenue").over(w))
    return out.withColumn("ltv", ratio("cum_revenue", "cohort_size"))


def revenue_metrics(
    df: DataFrame, user: str, order: str | None, revenue: str, by: Sequence[str] = (), units: str | None = None,
    sets: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Revenue, orders, buyers, average order value, revenue and orders per buyer (and units per order).

    Without ``order`` every row is an order of its own. ``sets`` adds subtotals
    with their ``level`` (see ``group_sets``).
    """
    orders = F.count_distinct(order) if order else F.count("*")
    aggs = [F.sum(revenue).alias("revenue"), orders.alias("orders"), F.count_distinct(user).alias("buyers")]
    if units:
        aggs.append(F.avg(units).alias("units_per_order"))
    return group_sets(df, by, sets, aggs).withColumns({
        "aov": ratio("revenue", "orders"),
        "revenue_per_buyer": ratio("revenue", "buyers"),
        "orders_per_buyer": ratio("orders", "buyers"),
    })


def sessions(df: DataFrame, user: str, time: str, tie: str, gap_seconds: int, bucket: Column | None = None) -> DataFrame:
    """Sessions of each user's events: a pause strictly longer than ``gap_seconds`` starts a new one.

    Returns per session: ``session_no`` (1, 2, ... in time order),
    ``session_start``, ``session_end`` and ``events``. Events are ordered by
    time, then ``tie``; events without a user or time are left out.

    One sort pass: events are sorted within (user, hour) sub-ranges only, so
    an account with a large share of all events is spread over many tasks.
    Inside a sub-range, every event but the first knows from its predecessor
    whether it starts a session. A small summary per sub-range (first and
    last time, starts counted) then settles each sub-range's first event
    against the previous sub-range's last one and gives the number of
    sessions begun before it; joined back, these turn the local running count
    into the user's session number.
    """
    bucket = hour_start(time) if bucket is None else bucket
    # Interval arithmetic keeps wall-clock semantics for timestamps without zone.
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    d = df.where(F.col(user).isNotNull() & F.col(time).isNotNull()).select(user, time, tie).withColumn("_sb", bucket)
    w = Window.partitionBy(user, "_sb").orderBy(time, tie)
    prev = F.lag(time).over(w)
    d = d.withColumn("_f", F.coalesce((F.col(time) > prev + gap).cast("int"), F.lit(0)))
    d = d.withColumn("_lcum", F.sum("_f").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    summary = d.groupBy(user, "_sb").agg(
        F.min(time).alias("_first"), F.max(time).alias("_last"), F.sum("_f").alias("_nf")
    )
    ws = Window.partitionBy(user).orderBy("_sb")
    prev_last = F.lag("_last").over(ws)
    summary = summary.withColumn("_ff", F.when(prev_last.isNull() | (F.col("_first") > prev_last + gap), 1).otherwise(0))
    summary = summary.withColumn(
        "_off", F.coalesce(F.sum(F.col("_nf") + F.col("_ff")).over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    numbered = d.join(summary.select(user, "_sb", "_ff", "_off"), [user, "_sb"])
    session_no = (F.col("_off") + F.col("_ff") + F.col("_lcum")).cast("int")
    return numbered.groupBy(user, session_no.alias("session_no")).agg(
        F.min(time).alias("session_start"), F.max(time).alias("session_end"), F.count("*").alias("events")
    )


__all__ = [
    "active_users",
    "cohort_retention",
    "consumption_by_format",
    "format_overlap",
    "lifetime_value",
    "revenue_metrics",
    "sessions",
]
