"""Ticket jobs on what buyers choose, what they are worth and what moves revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.calendar import period_start
from marketlens.operators.drivers import change_drivers
from marketlens.operators.inference import adjust_p_values, compare_rates
from marketlens.operators.ordered import rank_scores
from marketlens.operators.spread import unusual_values, value_summaries
from marketlens.plans.tickets import AUTUMN, RUB_ORDERS_CTE, SUMMER, TYPED_ORDERS_CTE, distinct_orders, with_events, with_rub
from marketlens.session import new_work_dir, reliable_checkpoint


def seller_order_value_spread(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Approximate quartiles of rouble order values per seller, and how many orders lie far outside them.

    A summary per seller and month stays below ``out_dir``; quartiles of any range of months can be
    read from these (see ``operators.spread``).
    """
    path = f"{out_dir or new_work_dir(spark, 'seller_order_value_spread')}/monthly_order_values"
    orders = with_rub(distinct_orders(spark, base, "created_ts", "currency_code", "total", "service_name"), spark, base)
    values = reliable_checkpoint(orders.where(F.col("total_rub").isNotNull()).select("service_name", "total_rub", period_start("created_ts", "month").alias("month")))
    value_summaries(values, ["service_name", "month"], "total_rub").write.mode("overwrite").parquet(path)
    found = unusual_values(values, spark.read.parquet(path), ["service_name"], "total_rub")
    return found.select(
        "service_name", F.col("rows").alias("orders"), "q1", "median", "q3", "lower_fence", "upper_fence",
        F.col("low_rows").alias("low_orders"), F.col("high_rows").alias("high_orders"), "unusual_share",
    )


def ticket_revenue_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Each month's change in revenue per event type: more orders, a shift in preferences, or more revenue per order.

    Orders without a rouble rate are left out; those of unknown events form a type of their own.
    """
    orders = with_rub(distinct_orders(spark, base, "created_ts", "currency_code", "revenue", "event_id"), spark, base)
    typed = with_events(orders.where(F.col("revenue_rub").isNotNull()), spark, base)
    found = change_drivers(typed, "created_ts", "event_type_main", "revenue_rub", "month")
    return found.select(F.col("period").alias("month"), "event_type_main", F.col("total").alias("revenue_rub"), "change", "volume_effect", "preference_effect", "value_effect")


def _within(period: tuple[str, str]) -> Column:
    start, end = (F.lit(day).cast("timestamp_ntz") for day in period)
    return (F.col("created_ts") >= start) & (F.col("created_ts") < end)


def autumn_preference_test(spark: SparkSession, base: str) -> DataFrame:
    """Which event types autumn buyers choose more often than summer buyers (one-sided tests, Holm-adjusted).

    A buyer chooses the type of their first order. Buyers of both seasons are left out, so that the
    groups are independent.
    """
    orders = with_events(distinct_orders(spark, base, "user_id", "created_ts", "event_id"), spark, base, how="inner")
    orders = orders.where(F.col("event_type_main").isNotNull() & (_within(SUMMER) | _within(AUTUMN)))
    buyers = orders.groupBy("user_id").agg(
        F.min_by("event_type_main", F.struct("created_ts", "order_id")).alias("event_type_main"),
        F.bool_or(_within(SUMMER)).alias("_summer"), F.bool_or(_within(AUTUMN)).alias("_autumn"),
    ).where(F.col("_summer") != F.col("_autumn"))
    types = buyers.groupBy("event_type_main").agg(F.count_if("_autumn").alias("x_a"), F.count_if("_summer").alias("x_b"))
    every = Window.partitionBy()  # one row per event type
    tests = compare_rates(types.withColumns({"n_a": F.sum("x_a").over(every), "n_b": F.sum("x_b").over(every)}), "greater")
    adjusted = adjust_p_values(tests, "p_value", ("holm",), tie="event_type_main")
    # The result names the earlier season first.
    seasons = [F.col(f"{figure}_{of}").alias(f"{figure}_{name}") for of, name in (("b", "a"), ("a", "b")) for figure in ("n", "x", "rate")]
    return adjusted.select("event_type_main", *seasons, "z", "p_value", "p_holm", (F.col("p_holm") < 0.05).alias("rose"))


def buyer_rfm_segments(spark: SparkSession, base: str) -> DataFrame:
    """Buyers scored from 1 to 5 by how recently, how often and for how much they bought, to choose audiences."""
    orders = with_rub(distinct_orders(spark, base, "user_id", "created_ts", "currency_code", "revenue"), spark, base)
    users = orders.groupBy("user_id").agg(
        F.to_date(F.max("created_ts")).alias("_last"), F.count("*").alias("orders"), F.round(F.coalesce(F.sum("revenue_rub"), F.lit(0.0)), 2).alias("revenue_rub")
    )
    users = reliable_checkpoint(users)
    users = users.crossJoin(F.broadcast(users.agg(F.max("_last").alias("_latest")))).withColumn("recency_days", F.datediff("_latest", "_last"))
    scored = rank_scores(users, {"r_score": -F.col("recency_days"), "f_score": F.col("orders"), "m_score": F.col("revenue_rub")}, 5)
    return scored.select("user_id", "recency_days", "orders", "revenue_rub", "r_score", "f_score", "m_score", F.concat("r_score", "f_score", "m_score").alias("segment"))


# What the jobs return, as SQL (DuckDB dialect).
REVENUE_DRIVERS_SQL = "WITH " + RUB_ORDERS_CTE + r""",
c AS (SELECT CAST(date_trunc('month', created_ts) AS DATE) AS m, event_type_main AS t, count(*) AS n, sum(revenue_rub) AS r
      FROM orub LEFT JOIN show_events e ON e.event_id = orub.event_id WHERE revenue_rub IS NOT NULL GROUP BY 1, 2),
months AS (SELECT CAST(unnest(generate_series((SELECT min(m) FROM c), (SELECT max(m) FROM c), INTERVAL 1 MONTH)) AS DATE) AS m),
g AS (SELECT months.m, t.t, coalesce(b.n, 0) AS n1, coalesce(b.r, 0) AS r1, coalesce(a.n, 0) AS n2, coalesce(a.r, 0) AS r2
      FROM months CROSS JOIN (SELECT DISTINCT t FROM c) t
      LEFT JOIN c a ON a.m = months.m AND a.t IS NOT DISTINCT FROM t.t
      LEFT JOIN c b ON b.m = months.m - INTERVAL 1 MONTH AND b.t IS NOT DISTINCT FROM t.t
      WHERE months.m > (SELECT min(m) FROM c)),
s AS (SELECT *, sum(n1) OVER w AS all1, sum(n2) OVER w AS all2, coalesce(r1 / nullif(n1, 0), r2 / nullif(n2, 0)) AS v1,
             coalesce(r2 / nullif(n2, 0), r1 / nullif(n1, 0)) AS v2 FROM g WINDOW w AS (PARTITION BY m))
SELECT m AS month, t AS event_type_main, CAST(r2 AS DOUBLE) AS revenue_rub, CAST(r2 - r1 AS DOUBLE) AS change,
       CAST((all2 - all1) * coalesce(n1 / nullif(all1, 0), 0) * v1 AS DOUBLE) AS volume_effect,
       CAST(all2 * (coalesce(n2 / nullif(all2, 0), 0) - coalesce(n1 / nullif(all1, 0), 0)) * v1 AS DOUBLE) AS preference_effect,
       CAST(all2 * coalesce(n2 / nullif(all2, 0), 0) * (v2 - v1) AS DOUBLE) AS value_effect
FROM s WHERE n1 + n2 > 0
"""

BUYER_SEGMENTS_SQL = "WITH " + RUB_ORDERS_CTE + r""",
u AS (SELECT user_id, CAST(max(created_ts) AS DATE) AS d, count(*) AS orders, round(coalesce(sum(revenue_rub), 0), 2) AS revenue_rub FROM orub GROUP BY 1),
s AS (SELECT *, CAST((SELECT max(d) FROM u) - d AS INTEGER) AS recency_days, count(*) OVER () AS n,
             CAST(1 + 5 * (rank() OVER (ORDER BY d) - 1) // count(*) OVER () AS INTEGER) AS r_score,
             CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS f_score,
             CAST(1 + 5 * (rank() OVER (ORDER BY revenue_rub) - 1) // count(*) OVER () AS INTEGER) AS m_score FROM u)
SELECT user_id, recency_days, orders, revenue_rub, r_score, f_score, m_score, concat(r_score, f_score, m_score) AS segment FROM s
"""

SEASON_CHOICES_SQL = "WITH " + TYPED_ORDERS_CTE + r""",
o AS (SELECT *, created_ts >= DATE '2024-09-01' AS autumn FROM typed WHERE created_ts >= DATE '2024-06-01' AND created_ts < DATE '2024-11-01'),
b AS (SELECT user_id, arg_min(event_type_main, (created_ts, order_id)) AS t, bool_or(autumn) AS autumn FROM o GROUP BY 1
      HAVING bool_or(autumn) != bool_or(NOT autumn)),
c AS (SELECT t, count(*) FILTER (WHERE NOT autumn) AS x_a, count(*) FILTER (WHERE autumn) AS x_b FROM b GROUP BY 1)
SELECT t AS event_type_main, CAST(sum(x_a) OVER () AS BIGINT) AS n_a, x_a, CAST(sum(x_b) OVER () AS BIGINT) AS n_b, x_b FROM c
"""
