"""Recommended actions drawn from each domain's segment metrics.

Every domain contributes one metrics table (one row per segment) and a list
of rules. A rule is a named condition on the metrics row with an action, a
priority (1 is the most urgent) and the metric that supports it. The output
has one row per segment and matching rule, so analysts can sort by priority
and see the number behind each recommendation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.core import ratio, with_share, with_total
from marketlens.operators.marts import recommend
from marketlens.plans import books, realty, startups, tickets

OUTPUT = ["project", "segment", "rule", "action", "priority", "metric_value"]


def _realty(spark: SparkSession, base: str) -> DataFrame:
    seg = realty.segment_report(spark, base).withColumn("_weighted", F.col("avg_price_per_sqm") * F.col("ads"))
    # Ad-weighted mean price per m² of the segment's area group, as window sums over the segment rows.
    seg = with_total(with_total(seg, "_weighted", ["area_group"], "_gw"), "ads", ["area_group"], "_ga")
    m = seg.withColumn("_group_price", ratio("_gw", "_ga")).withColumn("segment", F.concat_ws(" / ", "area_group", "band"))
    rules = [
        ("fast_seller", (F.col("band") == "1-30") & (F.col("share") >= 0.15), "promote listings in this segment: ads sell within a month", 2, F.col("share")),
        ("slow_seller", (F.col("band") == "366+") & (F.col("share") >= 0.05), "review pricing: many ads stay listed over a year", 1, F.col("share")),
        ("premium_price", F.col("avg_price_per_sqm") > 1.1 * F.col("_group_price"), "position as premium segment", 3, F.col("avg_price_per_sqm")),
    ]
    return recommend(m, ["segment"], rules).withColumn("project", F.lit("realty"))


def _startups(spark: SparkSession, base: str) -> DataFrame:
    rep = startups.funding_report(spark, base)
    m = with_share(rep, "raised_usd", [], "_share").withColumn("segment", F.coalesce("category", F.lit("(unknown)")))
    rules = [
        ("core_market", F.col("_share") >= 0.1, "keep as core investment focus: large share of funding", 2, F.col("_share")),
        ("exit_friendly", F.col("acquired_share") >= 0.2, "favour for exit-oriented investors: frequent acquisitions", 2, F.col("acquired_share")),
        ("high_failure", F.col("closed_share") >= 0.1, "apply stricter due diligence: many closures", 1, F.col("closed_share")),
    ]
    return recommend(m, ["segment"], rules).withColumn("project", F.lit("startups"))


def _books(spark: SparkSession, base: str) -> DataFrame:
    met = with_total(with_total(books.usage_metrics(spark, base), "hours", [], "_all_hours"), "users", [], "_all_users")
    m = met.withColumn("_hpu", ratio("_all_hours", "_all_users")).withColumn("segment", F.coalesce("city", F.lit("(unknown)")))
    rules = [
        ("audio_heavy", F.col("audio_hours_share") >= 0.4, "expand the audiobook catalogue and promote it", 2, F.col("audio_hours_share")),
        ("low_engagement", F.col("hours_per_user") < 0.8 * F.col("_hpu"), "run an engagement campaign: time per user below average", 1, F.col("hours_per_user")),
    ]
    return recommend(m, ["segment"], rules).withColumn("project", F.lit("books"))


def _tickets(spark: SparkSession, base: str) -> DataFrame:
    pref = tickets.preference_report(spark, base).where(F.col("scope") == "all")
    m = pref.withColumn("segment", F.coalesce("event_type_main", F.lit("(unknown)")))
    rules = [
        ("rising_type", F.col("share_change") > 0.02, "extend promotions for this event type: share is growing", 2, F.col("share_change")),
        ("falling_type", F.col("share_change") < -0.02, "offer discounts to win back this event type", 1, F.col("share_change")),
    ]
    return recommend(m, ["segment"], rules).withColumn("project", F.lit("tickets"))


def segment_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Recommended actions with priorities for segments of all four domains."""
    parts = [_realty(spark, base), _startups(spark, base), _books(spark, base), _tickets(spark, base)]
    out = parts[0].select(*OUTPUT)
    for p in parts[1:]:
        out = out.unionByName(p.select(*OUTPUT))
    return out
