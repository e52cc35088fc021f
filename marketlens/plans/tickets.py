"""Event-ticket jobs over ticket orders, show events and exchange rates.

Orders can be delivered twice as exact copies, so analyses work on distinct
``order_id``. Device labels arrive with mixed case and stray spaces and are
cleaned. Amounts in tenge and Belarusian roubles are restated in roubles at
the latest rate on or before the order date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.calendar import period_start, seconds_between
from marketlens.functions.text import clean_lower
from marketlens.operators.assemble import enrich, restate_amounts
from marketlens.operators.core import broadcast_if_small, ratio, small_tasks
from marketlens.operators.explore import period_coverage
from marketlens.operators.inference import adjust_p_values, independence_test, proportion_test, rank_sum_test, t_test
from marketlens.operators.market import market_concentration, moving_average
from marketlens.operators.marts import dashboard_mart, pivot_table, refresh_mart
from marketlens.operators.preferences import (
    activity_calendar,
    device_activity as device_activity_op,
    popular_categories,
    preference_shift,
    preference_switching,
    promotion_targets as promotion_targets_op,
    user_preferences,
)
from marketlens.operators.reach import daily_summaries, rolling_reach
from marketlens.operators.usage import cohort_retention, lifetime_value, revenue_metrics, sessions
from marketlens.session import new_work_dir
from marketlens.sources.sinks import write_dataset
from marketlens.sources.tables import load

# The local currency; every other currency is converted with fx_rates.
HOME_CURRENCY = "rub"
SUMMER = ("2024-06-01", "2024-09-01")
AUTUMN = ("2024-09-01", "2024-11-01")
LATE_HOURS = 24
EVENT_COLUMNS = ["event_type_main", "region_name", "city_name", "venue_id", "age_limit"]


def raw_orders(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "ticket_orders")


def distinct_orders(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """One row per order_id with the named ``columns``.

    Re-delivered copies are identical, so the selected columns are too. Distinct
    rows are found by hashing and only these columns are read and shuffled.
    """
    return raw_orders(spark, base).select("order_id", *columns).distinct()


def with_device(df: DataFrame) -> DataFrame:
    return df.withColumn("device", clean_lower("device_type"))


def rub_rates(spark: SparkSession, base: str) -> DataFrame:
    """Roubles per unit of each foreign currency by rate date."""
    fx = load(spark, base, "fx_rates")
    return fx.select(
        F.lower("currency_code").alias("_cur"), "rate_date", (F.col("rate_rub") / F.col("nominal")).alias("_unit_rate")
    )


def with_rub(df: DataFrame, spark: SparkSession, base: str) -> DataFrame:
    """Add ``revenue_rub``, and ``total_rub`` if there is a total, at the rate valid on the order date.

    ``rate`` is in roubles per unit (1 for roubles) and ``rate_date`` its date; amounts are null when no rate exists yet.
    """
    amounts = [c for c in ("revenue", "total") if c in df.columns]
    d = df.withColumn("_cur", F.lower("currency_code"))
    rates = rub_rates(spark, base)
    return restate_amounts(d, rates, "_cur", "created_ts", amounts, "rate_date", "_unit_rate", "_rub", HOME_CURRENCY).drop("_cur")


def events(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "show_events").select("event_id", *EVENT_COLUMNS)


def with_events(df: DataFrame, spark: SparkSession, base: str, how: str = "left") -> DataFrame:
    """Attach event attributes by event_id (a unique key of show_events)."""
    return enrich(df, [(events(spark, base), "event_id")], how=how)


def revenue_in_rub(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered order row with its rouble rate and restated amounts."""
    r = with_rub(raw_orders(spark, base), spark, base)
    return r.select("order_id", "currency_code", "rate_date", "rate", "revenue_rub", "total_rub")


def orders_with_events(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered order row with event type, region, city and venue."""
    o = raw_orders(spark, base).select("order_id", "event_id")
    e = events(spark, base).withColumn("_found", F.lit(True))
    j = o.join(broadcast_if_small(e), "event_id", "left")
    return j.select("order_id", "event_id", *EVENT_COLUMNS, F.coalesce("_found", F.lit(False)).alias("matched"))


def ticket_orders_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """Distinct delivered rows: one per order."""
    return raw_orders(spark, base).distinct()


def rolling_buyer_reach(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Orders and approximate distinct buyers of the last 7 and 28 days, from saved daily summaries.

    The summaries stay below ``out_dir``; any other range of days can be answered from them
    too (see ``operators.reach``).
    """
    path = f"{out_dir or new_work_dir(spark, 'rolling_buyer_reach')}/daily_buyers"
    orders = distinct_orders(spark, base, "user_id", "created_ts").withColumn("day", F.to_date("created_ts"))
    daily_summaries(orders, "day", "user_id").write.mode("overwrite").parquet(path)
    reach = rolling_reach(spark.read.parquet(path), "day", [7, 28])
    return reach.select("day", *[F.col(f"{old}_{n}d").alias(f"{new}_{n}d") for n in (7, 28) for old, new in (("rows", "orders"), ("users", "buyers"))])


INGEST_COLUMNS = [
    "order_id", "user_id", "created_ts", "order_date", "device", "currency_code", "revenue_rub", "total_rub",
    "tickets_count", "service_name", "event_id", "event_type_main", "region_name", "city_name",
]


def ingested_orders(spark: SparkSession, base: str) -> DataFrame:
    """Distinct orders with clean device, rouble amounts, order date and event attributes."""
    o = raw_orders(spark, base).select(
        "order_id", "user_id", "created_ts", "device_type", "currency_code", "revenue", "total", "tickets_count",
        "service_name", "event_id",
    )
    # Nearly every order is kept whole while copies are dropped.
    o = with_device(o.repartition(small_tasks(o.count() * len(o.columns)), "order_id").distinct())
    o = with_rub(o, spark, base).withColumn("order_date", F.to_date("created_ts"))
    e = events(spark, base).select("event_id", "event_type_main", "region_name", "city_name").withColumn("_known", F.lit(True))
    return o.join(broadcast_if_small(e), "event_id", "left")


def orders_ingest_job(spark: SparkSession, base: str, out_dir: str) -> dict:
    """Write the ingested orders partitioned by order date, plus counts of dropped copies and gaps."""
    path = f"{out_dir}/orders"
    write_dataset(ingested_orders(spark, base).select(*INGEST_COLUMNS, "_known", "rate"), path, partition_by=["order_date"])
    written = spark.read.parquet(path)
    stats = written.agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("_known").isNull()).alias("unknown_events"),
        F.count_if(F.col("rate").isNull()).alias("missing_rates"),
    ).crossJoin(raw_orders(spark, base).agg(F.count("*").alias("delivered_rows")))
    stats = stats.withColumn("dropped_copies", F.col("delivered_rows") - F.col("orders"))
    stats.write.mode("overwrite").parquet(f"{out_dir}/ingest_stats")
    return {"orders": path, "stats": f"{out_dir}/ingest_stats"}


def ticket_orders_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Ingested orders as written by the ingest job."""
    paths = orders_ingest_job(spark, base, out_dir or new_work_dir(spark, "ticket_orders_ingest"))
    return spark.read.parquet(paths["orders"]).select(*INGEST_COLUMNS)


DASHBOARD_SETS = {
    "day": ["order_date"],
    "day_type": ["order_date", "event_type_main"],
    "day_device": ["order_date", "device"],
    "day_region": ["order_date", "region_name"],
    "day_type_device": ["order_date", "event_type_main", "device"],
}


def dashboard(orders: DataFrame) -> DataFrame:
    mart = dashboard_mart(
        orders,
        DASHBOARD_SETS,
        [
            F.count("*").alias("orders"),
            F.count_distinct("user_id").alias("buyers"),
            F.sum("tickets_count").alias("tickets"),
            F.sum("revenue_rub").alias("revenue_rub"),
        ],
        dims=["order_date", "event_type_main", "device", "region_name"],
    )
    return mart.select(
        "level", "order_date", "event_type_main", "device", "region_name", "orders", "buyers", "tickets",
        "revenue_rub", ratio("revenue_rub", "orders").alias("avg_revenue"),
    )


def ticket_dashboard_mart(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Daily dashboard mart with subtotals, written partitioned by order date and read back."""
    path = f"{out_dir or new_work_dir(spark, 'ticket_dashboard_mart')}/dashboard"
    # Each order is repeated per grouping set and its buyer kept until the day's buyers are counted.
    tasks = small_tasks(raw_orders(spark, base).count() * len(DASHBOARD_SETS))
    orders = ingested_orders(spark, base).repartition(tasks, "order_date", "user_id")
    write_dataset(dashboard(orders), path, partition_by=["order_date"])
    cols = ["level", "order_date", "event_type_main", "device", "region_name", "orders", "buyers", "tickets", "revenue_rub", "avg_revenue"]
    return spark.read.parquet(path).select(*cols)


def preference_report(spark: SparkSession, base: str) -> DataFrame:
    o = with_device(with_events(distinct_orders(spark, base, "event_id", "device_type", "created_ts"), spark, base, how="inner"))
    o = o.withColumn("scope", F.explode(F.array(F.lit("all"), F.col("device"))))
    s = preference_shift(o, "event_type_main", "created_ts", SUMMER, AUTUMN, by=["scope"])
    return s.select(
        "scope", "event_type_main",
        F.col("n_before").alias("orders_summer"), F.col("n_after").alias("orders_autumn"),
        F.col("share_before").alias("share_summer"), F.col("share_after").alias("share_autumn"),
        F.col("rank_before").cast("int").alias("rank_summer"), F.col("rank_after").cast("int").alias("rank_autumn"),
        "share_change", F.col("rank_change").cast("int"),
    )


def ticket_preference_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Event-type shares and ranks, summer against autumn, overall and per device (written, read back)."""
    path = f"{out_dir or new_work_dir(spark, 'ticket_preference_report')}/preference_report"
    preference_report(spark, base).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def order_day_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per calendar day of the order range: delivered rows, first and last time, empty and edge flags."""
    c = period_coverage(raw_orders(spark, base), "created_ts", "day")
    return c.select(
        F.col("period").alias("day"), F.col("rows").alias("orders"), F.col("first_time").alias("first_ts"),
        F.col("last_time").alias("last_ts"), "is_empty", "is_edge",
    )


def service_concentration(spark: SparkSession, base: str) -> DataFrame:
    """Herfindahl index, top-3 share and top seller of revenue per region."""
    o = with_events(distinct_orders(spark, base, "event_id", "service_name", "revenue"), spark, base, how="inner").where(F.col("revenue") > 0)
    c = market_concentration(o, "service_name", "revenue", ["region_name"], k=3)
    return c.select(
        "region_name", F.col("players").alias("sellers"), F.col("total").alias("revenue"), "hhi",
        F.col("top_share").alias("top3_share"), F.col("top_player").alias("top_seller"),
    )


def _rub_orders(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Distinct orders with their time, rouble revenue and the named ``columns``."""
    return with_rub(distinct_orders(spark, base, "created_ts", "currency_code", "revenue", *columns), spark, base)


def ticket_revenue_moving_average(spark: SparkSession, base: str) -> DataFrame:
    """Daily rouble revenue over a dense day range, seven-day trailing mean and ratio to it."""
    o = _rub_orders(spark, base).withColumn("_rev", F.coalesce("revenue_rub", F.lit(0.0)))
    ma = moving_average(o, F.to_date("created_ts"), "_rev", "day", width=7, name="ma7")
    return ma.select(F.col("period").alias("day"), F.col("total").alias("revenue_rub"), "ma7", "ratio")


def buyer_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Weekly retention of buyers by the week of their first order."""
    r = cohort_retention(distinct_orders(spark, base, "user_id", "created_ts"), "user_id", "created_ts", "week")
    return r.select(F.col("cohort").alias("cohort_week"), F.col("age").cast("int"), "cohort_size", "active", "retention")


def buyer_lifetime_value(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative rouble revenue per original cohort member by weekly cohort and age."""
    r = lifetime_value(_rub_orders(spark, base, "user_id"), "user_id", "created_ts", "revenue_rub", "week")
    return r.select(
        F.col("cohort").alias("cohort_week"), F.col("age").cast("int"), "cohort_size", F.col("revenue").cast("double"),
        "cum_revenue", "ltv",
    )


def ticket_revenue_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue, orders, buyers and per-buyer metrics per device and for all devices."""
    o = with_device(_rub_orders(spark, base, "user_id", "device_type", "tickets_count")).withColumn("month", period_start("created_ts", "month"))
    m = revenue_metrics(
        o, "user_id", None, "revenue_rub", ["month", "device"], "tickets_count", sets=[["month", "device"], ["month"]]
    )
    return m.select(
        "month", F.when(F.col("level") == 1, F.lit("all")).otherwise(F.col("device")).alias("device"), "revenue", "orders",
        "buyers", "aov", "revenue_per_buyer", "orders_per_buyer", F.col("units_per_order").alias("tickets_per_order"),
    )


def purchase_sessions(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """Each buyer's orders grouped into sessions split by pauses longer than ``gap_minutes``."""
    s = sessions(distinct_orders(spark, base, "user_id", "created_ts"), "user_id", "created_ts", "order_id", gap_minutes * 60)
    return s.select("user_id", "session_no", "session_start", "session_end", F.col("events").alias("orders"))


def popular_event_types(spark: SparkSession, base: str) -> DataFrame:
    """Orders, buyers and rouble revenue per region and event type with dense ranks within the region."""
    o = with_events(_rub_orders(spark, base, "event_id", "user_id"), spark, base, how="inner")
    p = popular_categories(
        o, "event_type_main",
        {"orders": F.count("*"), "buyers": F.count_distinct("user_id"), "revenue": F.sum("revenue_rub")},
        by=["region_name"], ties="dense_rank",
    )
    return p.select(
        "region_name", "event_type_main", "orders", "buyers", "revenue",
        F.col("orders_rank").cast("int").alias("order_rank"), F.col("buyers_rank").cast("int").alias("buyer_rank"),
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
    )


def _typed_orders(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Distinct orders with a known event of known type and the named ``columns``."""
    orders = distinct_orders(spark, base, "event_id", *columns)
    return with_events(orders, spark, base, how="inner").where(F.col("event_type_main").isNotNull())


def user_favourite_type(spark: SparkSession, base: str) -> DataFrame:
    """Each buyer's most frequent event type, its share and how many types they buy."""
    p = user_preferences(_typed_orders(spark, base, "user_id"), "user_id", "event_type_main")
    return p.select("user_id", "favourite", "favourite_share", "types", "orders")


def favourite_type_switching(spark: SparkSession, base: str) -> DataFrame:
    """Buyers moving between favourite event types from summer to autumn."""
    s = preference_switching(_typed_orders(spark, base, "user_id", "created_ts"), "user_id", "event_type_main", "created_ts", SUMMER, AUTUMN)
    return s.select(F.col("fav_before").alias("summer_favourite"), F.col("fav_after").alias("autumn_favourite"), "users", "share")


def buyer_device_switching(spark: SparkSession, base: str) -> DataFrame:
    """Buyers moving between their most used devices from summer to autumn, new and lapsed buyers included.

    A buyer's device in a period is the one with most orders (ties: first
    alphabetically); a buyer without orders in a period has no device there.
    """
    o = with_device(distinct_orders(spark, base, "user_id", "device_type", "created_ts"))
    s = preference_switching(o, "user_id", "device", "created_ts", SUMMER, AUTUMN)
    return s.select(F.col("fav_before").alias("summer_device"), F.col("fav_after").alias("autumn_device"), "users", "share")


def device_activity(spark: SparkSession, base: str) -> DataFrame:
    """Orders, buyers, orders per buyer, rouble revenue and shares per device."""
    d = device_activity_op(with_device(_rub_orders(spark, base, "user_id", "device_type")), "user_id", "device", "order_id", "revenue_rub")
    return d.select("device", "orders", "buyers", "orders_per_buyer", "revenue", "order_share", "revenue_share")


def order_activity_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Orders and buyers per ISO weekday and hour of day."""
    c = activity_calendar(distinct_orders(spark, base, "user_id", "created_ts"), "user_id", "created_ts")
    return c.select(
        "weekday", "hour", "is_weekend", F.col("events").cast("bigint").alias("orders"),
        F.col("users").cast("bigint").alias("buyers"), F.col("event_share").alias("order_share"),
    )


def promotion_targets(spark: SparkSession, base: str, min_orders: int = 50, k: int = 3) -> DataFrame:
    """Top event types to promote per region by lift over the overall share."""
    p = promotion_targets_op(_typed_orders(spark, base), "region_name", "event_type_main", min_orders, k)
    return p.select(
        "region_name", F.col("rank").cast("int"), "event_type_main", F.col("cell_rows").alias("cell_orders"),
        F.col("audience_share").alias("region_share"), "overall_share", "lift",
    )


def _single_device_buyers(spark: SparkSession, base: str) -> DataFrame:
    """Per buyer: order count and their device when all orders used one device (else null)."""
    o = with_device(distinct_orders(spark, base, "user_id", "device_type"))
    return o.groupBy("user_id").agg(
        F.count("*").alias("orders"), F.count_distinct("device").alias("_devices"), F.min("device").alias("_device")
    ).withColumn("group", F.when(F.col("_devices") == 1, F.col("_device")))


def device_order_count_rank_test(spark: SparkSession, base: str) -> DataFrame:
    """Mann–Whitney test of order counts of mobile-only against desktop-only buyers."""
    users = _single_device_buyers(spark, base)
    test = rank_sum_test(users, "group", "orders", "mobile", "desktop")
    dropped = users.agg(F.count_if(F.col("_devices") > 1).alias("dropped"))
    return test.crossJoin(dropped).select(
        F.coalesce("n_a", F.lit(0)).cast("bigint").alias("n_a"), F.coalesce("n_b", F.lit(0)).cast("bigint").alias("n_b"),
        "dropped", "u", "z", "p_value", "reject",
    )


def repeat_buyer_proportion_test(spark: SparkSession, base: str) -> DataFrame:
    """Two-sample z test of the repeat-buyer rate, mobile-only against desktop-only buyers."""
    users = _single_device_buyers(spark, base).where(F.col("group").isNotNull())
    t = proportion_test(users, "group", F.col("orders") >= 2, "mobile", "desktop")
    return t.select("n_a", "x_a", "rate_a", "n_b", "x_b", "rate_b", "z", "p_value", "reject")


def device_event_type_independence(spark: SparkSession, base: str) -> DataFrame:
    """χ² test of independence between device and event type, with Cramér's V."""
    o = with_device(_typed_orders(spark, base, "device_type"))
    t = independence_test(o, "device", "event_type_main")
    return t.select(
        "n", F.col("rows").cast("int"), F.col("cols").cast("int"), "chi2", F.col("dof").cast("int"), "p_value",
        "cramers_v", "reject",
    )


def region_p_value_adjust(spark: SparkSession, base: str) -> DataFrame:
    """Per region Welch test of rouble revenue per order, mobile against desktop, with Holm and BH adjustment."""
    o = with_device(with_events(_rub_orders(spark, base, "event_id", "device_type"), spark, base, how="inner"))
    t = t_test(o.where(F.col("revenue_rub").isNotNull()), "device", "revenue_rub", "mobile", "desktop", by=["region_name"], both_vary=True)
    adj = adjust_p_values(t, "p_value", ("holm", "bh"), tie="region_name")
    return adj.select(
        "region_name", "n_a", "n_b", "t", "df", "p_value", "p_holm", "p_bh",
        (F.col("p_holm") < 0.05).alias("reject_holm"),
    )


# The two event types compared by the revenue-per-ticket test.
TYPE_A, TYPE_B = "концерты", "театр"


def revenue_per_ticket_t_test(spark: SparkSession, base: str) -> DataFrame:
    """Welch test of rouble revenue per ticket, concerts against theatre."""
    o = with_events(_rub_orders(spark, base, "event_id", "tickets_count"), spark, base, how="inner")
    units = o.where((F.col("tickets_count") > 0) & F.col("revenue_rub").isNotNull()).withColumn(
        "_per_ticket", F.col("revenue_rub") / F.col("tickets_count")
    )
    t = t_test(units, "event_type_main", "_per_ticket", TYPE_A, TYPE_B)
    return t.select("n_a", "n_b", "mean_a", "mean_b", "t", "df", "p_value", "reject")


PIVOT_DEVICES = ["mobile", "desktop"]


def revenue_month_device_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Month by device cross-table of orders and rouble revenue."""
    o = with_device(_rub_orders(spark, base, "device_type")).where(F.col("device").isin(*PIVOT_DEVICES))
    o = o.withColumn("month", period_start("created_ts", "month"))
    p = pivot_table(
        o, ["month"], "device", PIVOT_DEVICES,
        {"orders": (F.count("order_id"), 0), "revenue": (F.coalesce(F.sum("revenue_rub"), F.lit(0.0)), 0.0)},
    )
    return p.select(
        "month", F.col("mobile_orders").cast("bigint"), F.col("desktop_orders").cast("bigint"),
        F.col("mobile_revenue").cast("double"), F.col("desktop_revenue").cast("double"),
    )


def approx_daily_buyers(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Daily orders (exact) and distinct buyers estimated by HyperLogLog++."""
    o = distinct_orders(spark, base, "user_id", "created_ts")
    return o.groupBy(F.to_date("created_ts").alias("order_date")).agg(
        F.count("*").alias("orders"), F.approx_count_distinct("user_id", rsd).alias("buyers")
    )


def late_orders(spark: SparkSession, base: str) -> DataFrame:
    o = distinct_orders(spark, base, "created_ts", "loaded_at", "currency_code", "revenue")
    delay = seconds_between("created_ts", "loaded_at") / 3600.0
    o = o.withColumn("_delay", delay).withColumn("_late", F.col("_delay") > LATE_HOURS)
    home = F.lower("currency_code") == HOME_CURRENCY
    out = o.groupBy(F.to_date("created_ts").alias("order_date")).agg(
        F.count("*").alias("orders"),
        F.count_if("_late").alias("late_orders"),
        F.max("_delay").alias("max_delay_hours"),
        F.coalesce(F.sum(F.when(F.col("_late") & home, F.col("revenue"))), F.lit(0.0)).alias("late_revenue"),
    )
    return out.select("order_date", "orders", "late_orders", ratio("late_orders", "orders").alias("late_share"), "max_delay_hours", "late_revenue")


def late_orders_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Per order day: orders, late arrivals, their share, the longest delay and rouble revenue of late orders."""
    path = f"{out_dir or new_work_dir(spark, 'late_orders_report')}/late_orders"
    late_orders(spark, base).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Orders loaded before this moment build the initial daily mart; later loads refresh it.
REFRESH_CUTOFF = "2024-10-15"


def daily_mart(orders: DataFrame) -> DataFrame:
    """Per order date and device: distinct orders, distinct buyers and revenue (currency ignored)."""
    o = with_device(orders).select("order_id", "device", "user_id", "revenue", F.to_date("created_ts").alias("order_date")).distinct()
    return o.groupBy("order_date", "device").agg(
        F.count("*").alias("orders"), F.count_distinct("user_id").alias("buyers"), F.sum("revenue").alias("revenue")
    )


def mart_refresh_job(spark: SparkSession, base: str, out_dir: str, cutoff: str = REFRESH_CUTOFF) -> str:
    """Build the daily mart from early loads, then rewrite only the days touched by later loads."""
    path = f"{out_dir}/daily_mart"
    rows = raw_orders(spark, base)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    initial = rows.where(F.col("loaded_at") < cut)
    write_dataset(daily_mart(initial), path, partition_by=["order_date"])
    later = rows.where(F.col("loaded_at") >= cut).withColumn("order_date", F.to_date("created_ts"))
    first, last = later.agg(F.min("order_date"), F.max("order_date")).first()
    start, end = (F.lit(day).cast("date").cast("timestamp_ntz") for day in (first, last))
    # The scan skips files whose orders all lie outside the changed days.
    near = (F.col("created_ts") >= start) & (F.col("created_ts") < end + F.expr("INTERVAL 1 DAY"))
    source = rows.where(near).withColumn("order_date", F.to_date("created_ts"))
    refresh_mart(path, later, "order_date", lambda df: daily_mart(df.drop("order_date")), source)
    return path


def ticket_mart_refresh(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The daily mart after an incremental refresh of the changed days."""
    path = mart_refresh_job(spark, base, out_dir or new_work_dir(spark, "ticket_mart_refresh"))
    return spark.read.parquet(path).select("order_date", "device", "orders", "buyers", "revenue")


__all__ = [
    "approx_daily_buyers",
    "buyer_cohort_retention",
    "buyer_lifetime_value",
    "buyer_device_switching",
    "device_activity",
    "device_event_type_independence",
    "device_order_count_rank_test",
    "favourite_type_switching",
    "late_orders_report",
    "order_activity_calendar",
    "order_day_coverage",
    "orders_with_events",
    "popular_event_types",
    "promotion_targets",
    "purchase_sessions",
    "region_p_value_adjust",
    "repeat_buyer_proportion_test",
    "revenue_in_rub",
    "revenue_month_device_pivot",
    "revenue_per_ticket_t_test",
    "service_concentration",
    "ticket_dashboard_mart",
    "ticket_mart_refresh",
    "ticket_orders_dedupe",
    "ticket_orders_ingest",
    "ticket_preference_report",
    "ticket_revenue_metrics",
    "ticket_revenue_moving_average",
    "user_favourite_type",
]


# Equivalent SQL (DuckDB dialect, tables as views under their names) stating what
# each job returns; the test suite compares the Spark jobs with it.
_WS = r"[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]"
_DEVICE = r"lower(regexp_replace(device_type, '^" + _WS + "+|" + _WS + r"+$', '', 'g'))"
# Distinct orders with the rouble rate valid on the order date (as-of join on fx_rates).
RUB_ORDERS_CTE = r"""
fx AS (SELECT DISTINCT lower(currency_code) AS cur, rate_date, rate_rub / nominal AS r FROM fx_rates),
od AS (SELECT *, lower(currency_code) AS cur, CAST(created_ts AS DATE) AS d FROM (SELECT DISTINCT * FROM ticket_orders)),
orub AS (SELECT od.* EXCLUDE (cur, d), """ + _DEVICE + r""" AS device, CAST(od.created_ts AS DATE) AS order_date,
                CASE WHEN od.cur = 'rub' THEN 1.0 ELSE fx.r END AS rate,
                od.revenue * CASE WHEN od.cur = 'rub' THEN 1.0 ELSE fx.r END AS revenue_rub,
                od.total * CASE WHEN od.cur = 'rub' THEN 1.0 ELSE fx.r END AS total_rub
         FROM od ASOF LEFT JOIN fx ON od.cur = fx.cur AND od.d >= fx.rate_date)"""
TYPED_ORDERS_CTE = r"""
typed AS (SELECT o.*, """ + _DEVICE + r""" AS device, e.event_type_main, e.region_name
          FROM (SELECT DISTINCT * FROM ticket_orders) o JOIN show_events e ON e.event_id = o.event_id
          WHERE e.event_type_main IS NOT NULL)"""

RUB_RATES_SQL = r"""
WITH fx AS (SELECT DISTINCT lower(currency_code) AS cur, rate_date, rate_rub / nominal AS r FROM fx_rates),
o AS (SELECT *, lower(currency_code) AS cur, CAST(created_ts AS DATE) AS d FROM ticket_orders)
SELECT o.order_id, o.currency_code,
       CASE WHEN o.cur = 'rub' THEN NULL ELSE fx.rate_date END AS rate_date,
       CASE WHEN o.cur = 'rub' THEN 1.0 ELSE fx.r END AS rate,
       o.revenue * CASE WHEN o.cur = 'rub' THEN 1.0 ELSE fx.r END AS revenue_rub,
       o.total * CASE WHEN o.cur = 'rub' THEN 1.0 ELSE fx.r END AS total_rub
FROM o ASOF LEFT JOIN fx ON o.cur = fx.cur AND o.d >= fx.rate_date
"""

ORDER_EVENTS_SQL = r"""
SELECT o.order_id, o.event_id, e.event_type_main, e.region_name, e.city_name, e.venue_id, e.age_limit,
       e.event_id IS NOT NULL AS matched
FROM ticket_orders o LEFT JOIN show_events e ON e.event_id = o.event_id
"""

DISTINCT_ORDERS_SQL = "SELECT DISTINCT * FROM ticket_orders"

INGESTED_ORDERS_SQL = "WITH " + RUB_ORDERS_CTE + r"""
SELECT orub.order_id, user_id, created_ts, order_date, device, currency_code, revenue_rub, total_rub, tickets_count,
       service_name, orub.event_id, e.event_type_main, e.region_name, e.city_name
FROM orub LEFT JOIN show_events e ON e.event_id = orub.event_id
"""

DASHBOARD_SQL = "WITH " + RUB_ORDERS_CTE + r""",
i AS (SELECT orub.*, e.event_type_main, e.region_name FROM orub LEFT JOIN show_events e ON e.event_id = orub.event_id),
g AS (SELECT order_date, event_type_main, device, region_name, count(*) AS orders, count(DISTINCT user_id) AS buyers,
             sum(tickets_count) AS tickets, sum(revenue_rub) AS revenue_rub,
             grouping(order_date, event_type_main, device, region_name) AS gid
      FROM i GROUP BY GROUPING SETS ((order_date), (order_date, event_type_main), (order_date, device),
                                     (order_date, region_name), (order_date, event_type_main, device)))
SELECT CASE gid WHEN 7 THEN 'day' WHEN 3 THEN 'day_type' WHEN 5 THEN 'day_device' WHEN 6 THEN 'day_region'
                WHEN 1 THEN 'day_type_device' END AS level,
       order_date, event_type_main, device, region_name, orders, buyers, CAST(tickets AS BIGINT) AS tickets,
       revenue_rub, revenue_rub / orders AS avg_revenue
FROM g
"""

PREFERENCE_SHIFT_SQL = r"""
WITH j AS (SELECT o.created_ts, e.event_type_main, """ + _DEVICE.replace("device_type", "o.device_type") + r""" AS device
           FROM (SELECT DISTINCT * FROM ticket_orders) o JOIN show_events e ON e.event_id = o.event_id),
s AS (SELECT 'all' AS scope, event_type_main, created_ts FROM j UNION ALL SELECT device, event_type_main, created_ts FROM j),
c AS (SELECT scope, event_type_main,
             count(*) FILTER (WHERE created_ts >= TIMESTAMP '2024-06-01' AND created_ts < TIMESTAMP '2024-09-01') AS n_s,
             count(*) FILTER (WHERE created_ts >= TIMESTAMP '2024-09-01' AND created_ts < TIMESTAMP '2024-11-01') AS n_a
      FROM s GROUP BY 1, 2),
k AS (SELECT *, coalesce(n_s / nullif(sum(n_s) OVER (PARTITION BY scope), 0), 0) AS share_summer,
              coalesce(n_a / nullif(sum(n_a) OVER (PARTITION BY scope), 0), 0) AS share_autumn,
              CASE WHEN n_s > 0 THEN rank() OVER (PARTITION BY scope ORDER BY n_s DESC, event_type_main ASC NULLS LAST) END AS rank_summer,
              CASE WHEN n_a > 0 THEN rank() OVER (PARTITION BY scope ORDER BY n_a DESC, event_type_main ASC NULLS LAST) END AS rank_autumn
      FROM c WHERE n_s > 0 OR n_a > 0)
SELECT scope, event_type_main, n_s AS orders_summer, n_a AS orders_autumn, share_summer, share_autumn,
       CAST(rank_summer AS INTEGER) AS rank_summer, CAST(rank_autumn AS INTEGER) AS rank_autumn,
       share_autumn - share_summer AS share_change, CAST(rank_summer - rank_autumn AS INTEGER) AS rank_change
FROM k
"""

DAILY_MART_SQL = r"""
SELECT CAST(created_ts AS DATE) AS order_date, """ + _DEVICE + r""" AS device, count(*) AS orders,
       count(DISTINCT user_id) AS buyers, sum(revenue) AS revenue
FROM (SELECT DISTINCT * FROM ticket_orders) GROUP BY 1, 2
"""

DAY_COVERAGE_SQL = r"""
WITH d AS (SELECT CAST(created_ts AS DATE) AS day, count(*) AS orders, min(created_ts) AS first_ts, max(created_ts) AS last_ts
           FROM ticket_orders WHERE created_ts IS NOT NULL GROUP BY 1),
r AS (SELECT min(day) AS lo, max(day) AS hi FROM d),
days AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM r)
SELECT days.day, coalesce(d.orders, 0) AS orders, d.first_ts, d.last_ts, coalesce(d.orders, 0) = 0 AS is_empty,
       days.day = r.lo OR days.day = r.hi AS is_edge
FROM days CROSS JOIN r LEFT JOIN d ON d.day = days.day
"""

SELLER_CONCENTRATION_SQL = r"""
WITH j AS (SELECT e.region_name, o.service_name, o.revenue FROM (SELECT DISTINCT * FROM ticket_orders) o
           JOIN show_events e ON e.event_id = o.event_id WHERE o.revenue > 0),
p AS (SELECT region_name, service_name, sum(revenue) AS v FROM j GROUP BY 1, 2),
s AS (SELECT *, v / sum(v) OVER (PARTITION BY region_name) AS sh,
             row_number() OVER (PARTITION BY region_name ORDER BY v DESC, service_name ASC NULLS LAST) AS r FROM p)
SELECT region_name, count(service_name) AS sellers, sum(v) AS revenue, sum(sh * sh) AS hhi,
       sum(sh) FILTER (WHERE r <= 3) AS top3_share, max(service_name) FILTER (WHERE r = 1) AS top_seller
FROM s GROUP BY 1
"""

REVENUE_MOVING_AVERAGE_SQL = "WITH " + RUB_ORDERS_CTE + r""",
d AS (SELECT order_date AS day, sum(coalesce(revenue_rub, 0)) AS rev FROM orub GROUP BY 1),
r AS (SELECT min(day) AS lo, max(day) AS hi FROM d),
days AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM r),
s AS (SELECT days.day, coalesce(d.rev, 0.0) AS revenue_rub FROM days LEFT JOIN d ON d.day = days.day),
m AS (SELECT day, revenue_rub, CASE WHEN count(*) OVER w = 7 THEN avg(revenue_rub) OVER w END AS ma7
      FROM s WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT day, revenue_rub, ma7, revenue_rub / nullif(ma7, 0) AS ratio FROM m
"""

_COHORTS = r"""
up AS (SELECT DISTINCT user_id AS u, CAST(date_trunc('week', created_ts) AS DATE) AS p FROM (SELECT DISTINCT * FROM ticket_orders)),
c AS (SELECT u, min(p) AS cohort FROM up GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n FROM c GROUP BY 1),
grid AS (SELECT cohort, n, unnest(range(0, (SELECT max(p) FROM up) - cohort + 1, 7)) // 7 AS age FROM sizes)"""

COHORT_RETENTION_SQL = "WITH " + _COHORTS + r""",
act AS (SELECT c.cohort, (up.p - c.cohort) // 7 AS age, count(*) AS active FROM up JOIN c ON c.u = up.u GROUP BY 1, 2)
SELECT grid.cohort AS cohort_week, CAST(grid.age AS INTEGER) AS age, grid.n AS cohort_size,
       coalesce(act.active, 0) AS active, coalesce(act.active, 0) / grid.n AS retention
FROM grid LEFT JOIN act ON act.cohort = grid.cohort AND act.age = grid.age
"""

LIFETIME_VALUE_SQL = "WITH " + RUB_ORDERS_CTE + "," + _COHORTS + r""",
money AS (SELECT user_id AS u, CAST(date_trunc('week', created_ts) AS DATE) AS p, sum(revenue_rub) AS v
          FROM orub WHERE revenue_rub IS NOT NULL GROUP BY 1, 2),
rev AS (SELECT c.cohort, (money.p - c.cohort) // 7 AS age, sum(v) AS revenue FROM money JOIN c ON c.u = money.u GROUP BY 1, 2),
g AS (SELECT grid.cohort, grid.age, grid.n, coalesce(rev.revenue, 0.0) AS revenue
      FROM grid LEFT JOIN rev ON rev.cohort = grid.cohort AND rev.age = grid.age)
SELECT cohort AS cohort_week, CAST(age AS INTEGER) AS age, n AS cohort_size, revenue,
       sum(revenue) OVER (PARTITION BY cohort ORDER BY age ROWS UNBOUNDED PRECEDING) AS cum_revenue,
       sum(revenue) OVER (PARTITION BY cohort ORDER BY age ROWS UNBOUNDED PRECEDING) / n AS ltv
FROM g
"""

MONTHLY_REVENUE_SQL = "WITH " + RUB_ORDERS_CTE + r"""
SELECT CAST(date_trunc('month', created_ts) AS DATE) AS month,
       CASE WHEN grouping(device) = 1 THEN 'all' ELSE device END AS device,
       sum(revenue_rub) AS revenue, count(*) AS orders, count(DISTINCT user_id) AS buyers,
       sum(revenue_rub) / count(*) AS aov, sum(revenue_rub) / count(DISTINCT user_id) AS revenue_per_buyer,
       count(*) / count(DISTINCT user_id) AS orders_per_buyer, avg(tickets_count) AS tickets_per_order
FROM orub GROUP BY GROUPING SETS ((CAST(date_trunc('month', created_ts) AS DATE), device), (CAST(date_trunc('month', created_ts) AS DATE)))
"""

PURCHASE_SESSIONS_SQL = r"""
WITH o AS (SELECT DISTINCT user_id, order_id, created_ts FROM ticket_orders),
g AS (SELECT *, CASE WHEN lag(created_ts) OVER w IS NULL OR created_ts - lag(created_ts) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS st
      FROM o WINDOW w AS (PARTITION BY user_id ORDER BY created_ts, order_id)),
n AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY created_ts, order_id ROWS UNBOUNDED PRECEDING) AS sn FROM g)
SELECT user_id, CAST(sn AS INTEGER) AS session_no, min(created_ts) AS session_start, max(created_ts) AS session_end,
       count(*) AS orders
FROM n GROUP BY 1, 2
"""

POPULAR_TYPES_SQL = "WITH " + RUB_ORDERS_CTE + r""",
j AS (SELECT e.region_name, e.event_type_main, orub.user_id, orub.revenue_rub FROM orub JOIN show_events e ON e.event_id = orub.event_id),
g AS (SELECT region_name, event_type_main, count(*) AS orders, count(DISTINCT user_id) AS buyers, sum(revenue_rub) AS revenue
      FROM j GROUP BY 1, 2)
SELECT region_name, event_type_main, orders, buyers, revenue,
       CAST(dense_rank() OVER (PARTITION BY region_name ORDER BY orders DESC NULLS LAST) AS INTEGER) AS order_rank,
       CAST(dense_rank() OVER (PARTITION BY region_name ORDER BY buyers DESC NULLS LAST) AS INTEGER) AS buyer_rank,
       CAST(dense_rank() OVER (PARTITION BY region_name ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM g
"""

_FAVOURITES = r"""
fav_{name} AS (
  SELECT user_id, event_type_main AS fav FROM (
    SELECT user_id, event_type_main, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, event_type_main) AS rk
    FROM typed WHERE {cond} GROUP BY 1, 2) WHERE rk = 1)"""

FAVOURITE_TYPE_SQL = "WITH " + TYPED_ORDERS_CTE + r""",
c AS (SELECT user_id, event_type_main, count(*) AS n FROM typed GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, event_type_main) AS rk,
             sum(n) OVER (PARTITION BY user_id) AS tot, count(*) OVER (PARTITION BY user_id) AS types FROM c)
SELECT user_id, event_type_main AS favourite, n / tot AS favourite_share, types, CAST(tot AS BIGINT) AS orders FROM r WHERE rk = 1
"""

FAVOURITE_SWITCHING_SQL = "WITH " + TYPED_ORDERS_CTE + "," + _FAVOURITES.format(
    name="s", cond="created_ts >= TIMESTAMP '2024-06-01' AND created_ts < TIMESTAMP '2024-09-01'"
) + "," + _FAVOURITES.format(
    name="a", cond="created_ts >= TIMESTAMP '2024-09-01' AND created_ts < TIMESTAMP '2024-11-01'"
) + r"""
SELECT fav_s.fav AS summer_favourite, fav_a.fav AS autumn_favourite, count(*) AS users,
       count(*) / sum(count(*)) OVER () AS share
FROM fav_s FULL OUTER JOIN fav_a ON fav_s.user_id = fav_a.user_id GROUP BY 1, 2
"""

DEVICE_ACTIVITY_SQL = "WITH " + RUB_ORDERS_CTE + r"""
SELECT device, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers,
       count(DISTINCT order_id) / count(DISTINCT user_id) AS orders_per_buyer, sum(revenue_rub) AS revenue,
       count(DISTINCT order_id) / sum(count(DISTINCT order_id)) OVER () AS order_share,
       sum(revenue_rub) / sum(sum(revenue_rub)) OVER () AS revenue_share
FROM orub GROUP BY 1
"""

ACTIVITY_CALENDAR_SQL = r"""
WITH o AS (SELECT DISTINCT * FROM ticket_orders),
c AS (SELECT isodow(created_ts) AS weekday, hour(created_ts) AS hour, count(*) AS orders, count(DISTINCT user_id) AS buyers
      FROM o GROUP BY 1, 2),
grid AS (SELECT w.range AS weekday, h.range AS hour FROM range(1, 8) w CROSS JOIN range(0, 24) h)
SELECT CAST(grid.weekday AS INTEGER) AS weekday, CAST(grid.hour AS INTEGER) AS hour, grid.weekday >= 6 AS is_weekend,
       coalesce(c.orders, 0) AS orders, coalesce(c.buyers, 0) AS buyers,
       coalesce(c.orders, 0) / sum(coalesce(c.orders, 0)) OVER () AS order_share
FROM grid LEFT JOIN c ON c.weekday = grid.weekday AND c.hour = grid.hour
"""

PROMOTION_LIFT_SQL = "WITH " + TYPED_ORDERS_CTE + r""",
cells AS (SELECT region_name, event_type_main, count(*) AS n FROM typed GROUP BY 1, 2),
s AS (SELECT *, n / sum(n) OVER (PARTITION BY region_name) AS region_share,
             sum(n) OVER (PARTITION BY event_type_main) / sum(n) OVER () AS overall_share FROM cells),
q AS (SELECT *, region_share / overall_share AS lift FROM s WHERE n >= 50)
SELECT region_name, CAST(row_number() OVER (PARTITION BY region_name ORDER BY lift DESC, n DESC, event_type_main) AS INTEGER) AS rank,
       event_type_main, n AS cell_orders, region_share, overall_share, lift
FROM q QUALIFY rank <= 3
"""

MONTH_DEVICE_PIVOT_SQL = "WITH " + RUB_ORDERS_CTE + r"""
SELECT CAST(date_trunc('month', created_ts) AS DATE) AS month,
       count(*) FILTER (WHERE device = 'mobile') AS mobile_orders, count(*) FILTER (WHERE device = 'desktop') AS desktop_orders,
       coalesce(sum(revenue_rub) FILTER (WHERE device = 'mobile'), 0.0) AS mobile_revenue,
       coalesce(sum(revenue_rub) FILTER (WHERE device = 'desktop'), 0.0) AS desktop_revenue
FROM orub WHERE device IN ('mobile', 'desktop') GROUP BY 1
"""

LATE_ORDERS_SQL = r"""
WITH d AS (SELECT *, (epoch_us(loaded_at) - epoch_us(created_ts)) / 3.6e9 AS delay FROM (SELECT DISTINCT * FROM ticket_orders))
SELECT CAST(created_ts AS DATE) AS order_date, count(*) AS orders, count(*) FILTER (WHERE delay > 24) AS late_orders,
       count(*) FILTER (WHERE delay > 24) / count(*) AS late_share, max(delay) AS max_delay_hours,
       coalesce(sum(revenue) FILTER (WHERE delay > 24 AND lower(currency_code) = 'rub'), 0.0) AS late_revenue
FROM d GROUP BY 1
"""

DEVICE_SWITCHING_SQL = r"""
WITH o AS (SELECT user_id, created_ts, """ + _DEVICE + r""" AS device FROM (SELECT DISTINCT * FROM ticket_orders)),
fav_s AS (SELECT user_id, device AS fav FROM (
  SELECT user_id, device, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, device) AS rk
  FROM o WHERE created_ts >= TIMESTAMP '2024-06-01' AND created_ts < TIMESTAMP '2024-09-01' GROUP BY 1, 2) WHERE rk = 1),
fav_a AS (SELECT user_id, device AS fav FROM (
  SELECT user_id, device, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, device) AS rk
  FROM o WHERE created_ts >= TIMESTAMP '2024-09-01' AND created_ts < TIMESTAMP '2024-11-01' GROUP BY 1, 2) WHERE rk = 1)
SELECT fav_s.fav AS summer_device, fav_a.fav AS autumn_device, count(*) AS users, count(*) / sum(count(*)) OVER () AS share
FROM fav_s FULL OUTER JOIN fav_a ON fav_s.user_id = fav_a.user_id GROUP BY 1, 2
"""
