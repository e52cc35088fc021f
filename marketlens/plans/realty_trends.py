"""Real-estate jobs on what moves prices and how the market develops over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.calendar import dense_periods
from marketlens.operators.core import join_null_safe
from marketlens.operators.market import open_stock, season_adjusted
from marketlens.operators.regression import least_squares
from marketlens.operators.resale import resale_index
from marketlens.operators.survival import time_to_event
from marketlens.plans.realty import accepted_ads, area_group

BASE_YEAR = 2014


def _grouped_ads(spark: SparkSession, base: str) -> DataFrame:
    return accepted_ads(spark, base).withColumn("area_group", area_group())


def _removal_day():
    """Days on the market count from the first day; fractions are dropped."""
    return F.date_add("first_day_exposition", F.col("days_exposition").cast("int"))


def flat_price_factors(spark: SparkSession, base: str) -> DataFrame:
    """How area, rooms, floor and listing year each move prices when the others are held equal.

    Explains the logarithm of the price by least squares, separately for the capital and the region.
    """
    terms = {
        "ln_area": F.log("total_area"), "rooms": F.col("rooms"), "floor": F.col("floor"),
        "year": F.year("first_day_exposition") - BASE_YEAR,
    }
    fits = least_squares(_grouped_ads(spark, base), F.log("last_price"), terms, ["area_group"])
    return fits.select("area_group", "term", F.col("rows").alias("ads"), "coefficient", "std_error", "t", "r2")


def flat_resale_price_index(spark: SparkSession, base: str) -> DataFrame:
    """Quarterly price index from flats advertised more than once, free of changes in what kind of flats are on offer."""
    index = resale_index(accepted_ads(spark, base), "flat_id", "first_day_exposition", "ad_id", "last_price")
    return index.withColumnRenamed("period", "quarter")


def time_on_market_survival(spark: SparkSession, base: str) -> DataFrame:
    """Median time until an ad is removed per area group and rooms, open ads counted as unfinished."""
    ads = _grouped_ads(spark, base)
    latest = F.broadcast(ads.agg(F.max("first_day_exposition").alias("_latest")))
    days = F.coalesce("days_exposition", F.datediff("_latest", "first_day_exposition"))
    shares = {f"open_{n}": n for n in (90, 180, 365)}
    found = time_to_event(ads.crossJoin(latest), days, F.col("days_exposition").isNotNull(), ["area_group", "rooms"], shares)
    return found.select(
        "area_group", "rooms", F.col("rows").alias("ads"), F.col("unfinished").alias("open_ads"), F.col("median_time").alias("median_days"), *shares
    )


def ads_open_daily(spark: SparkSession, base: str) -> DataFrame:
    """Ads and flats on offer on each day, with new and removed ads and the mean asking price per square metre."""
    removed = F.greatest(_removal_day(), F.col("first_day_exposition"))
    removed = F.when(F.col("days_exposition").isNotNull(), removed)
    price = F.col("last_price") / F.col("total_area")
    stock = open_stock(_grouped_ads(spark, base), F.col("first_day_exposition"), removed, "flat_id", price, ["area_group"])
    return stock.select(
        "area_group", "day", "added", "removed", F.col("open_rows").alias("open_ads"), F.col("open_items").alias("open_flats"),
        F.col("avg_value").alias("avg_price_per_sqm"),
    )


def realty_season_adjusted(spark: SparkSession, base: str, first_year: int = 2015, last_year: int = 2018) -> DataFrame:
    """Monthly ad activity split into trend and season, so that growth is not taken for a peak."""
    dated = accepted_ads(spark, base).select(F.inline(F.array(
        F.struct(F.lit("published").alias("activity"), F.col("first_day_exposition").alias("day")),
        F.struct(F.lit("removed").alias("activity"), _removal_day().alias("day")),
    )))
    counts = dated.groupBy("activity", F.trunc("day", "month").alias("month")).agg(F.count("*").alias("ads"))
    ends = spark.sql(f"SELECT explode(array('published', 'removed')) AS activity, DATE'{first_year}-01-01' AS lo, DATE'{last_year}-12-01' AS hi")
    series = join_null_safe(dense_periods(ends, "lo", "hi", "month", "month"), counts, ["activity", "month"], "left").fillna({"ads": 0})
    series = series.withColumn("ads_per_day", F.col("ads") / F.dayofmonth(F.last_day("month")))
    return season_adjusted(series, ["activity"], "month", "ads_per_day").select(
        "activity", "month", "ads", "ads_per_day", "trend", "season_index", F.col("adjusted").alias("adjusted_per_day")
    )


# Equivalent SQL (DuckDB dialect) of the ads that all jobs here use, and of each job that SQL can state.
_ADS = r"""
ads AS (SELECT a.*, f.total_area, f.rooms, f.floor, CASE WHEN f.locality_id = 1 THEN 'capital' ELSE 'region' END AS area_group
        FROM flat_ads a JOIN flats f USING (flat_id)
        WHERE a.last_price > 0 AND f.total_area > 0 AND (f.living_area IS NULL OR f.living_area <= f.total_area)
          AND (f.floors_total IS NULL OR f.floor <= f.floors_total))"""

MARKET_SURVIVAL_SQL = "WITH" + _ADS + r""",
t AS (SELECT area_group, rooms, days_exposition IS NOT NULL AS ended,
             coalesce(days_exposition, (SELECT max(first_day_exposition) FROM ads) - first_day_exposition) AS u FROM ads),
s AS (SELECT e.area_group, e.rooms, e.u,
             (SELECT count(*) FROM t WHERE t.area_group = e.area_group AND t.rooms IS NOT DISTINCT FROM e.rooms AND t.u >= e.u) AS n, e.d
      FROM (SELECT area_group, rooms, u, count(*) AS d FROM t WHERE ended GROUP BY ALL) e),
c AS (SELECT area_group, rooms, u, product(1 - d / n) OVER (PARTITION BY area_group, rooms ORDER BY u) AS s FROM s)
SELECT t.area_group, t.rooms, count(*) AS ads, count(*) FILTER (NOT ended) AS open_ads,
       (SELECT min(u) FROM c WHERE c.area_group = t.area_group AND c.rooms IS NOT DISTINCT FROM t.rooms AND s <= 0.5 + 1e-9) AS median_days,
       coalesce((SELECT min(s) FROM c WHERE c.area_group = t.area_group AND c.rooms IS NOT DISTINCT FROM t.rooms AND u <= 90), 1.0) AS open_90,
       coalesce((SELECT min(s) FROM c WHERE c.area_group = t.area_group AND c.rooms IS NOT DISTINCT FROM t.rooms AND u <= 180), 1.0) AS open_180,
       coalesce((SELECT min(s) FROM c WHERE c.area_group = t.area_group AND c.rooms IS NOT DISTINCT FROM t.rooms AND u <= 365), 1.0) AS open_365
FROM t GROUP BY t.area_group, t.rooms
"""

OPEN_ADS_SQL = "WITH" + _ADS + r""",
j AS (SELECT *, CASE WHEN days_exposition IS NOT NULL
                     THEN CAST(first_day_exposition + greatest(0, CAST(trunc(days_exposition) AS INTEGER)) AS DATE) END AS gone FROM ads),
d AS (SELECT g.area_group, CAST(r.range AS DATE) AS day FROM (SELECT DISTINCT area_group FROM ads) g,
      range((SELECT min(first_day_exposition) FROM ads)::TIMESTAMP, (SELECT max(first_day_exposition) + 1 FROM ads)::TIMESTAMP, INTERVAL 1 DAY) r)
SELECT d.area_group, d.day, count(*) FILTER (j.first_day_exposition = d.day) AS added, count(*) FILTER (j.gone = d.day) AS removed,
       count(*) FILTER (j.ad_id IS NOT NULL AND (j.gone IS NULL OR j.gone > d.day)) AS open_ads,
       count(DISTINCT j.flat_id) FILTER (j.ad_id IS NOT NULL AND (j.gone IS NULL OR j.gone > d.day)) AS open_flats,
       avg(j.last_price / j.total_area) FILTER (j.ad_id IS NOT NULL AND (j.gone IS NULL OR j.gone > d.day)) AS avg_price_per_sqm
FROM d LEFT JOIN j ON j.area_group = d.area_group AND j.first_day_exposition <= d.day AND (j.gone IS NULL OR j.gone >= d.day)
GROUP BY 1, 2
"""

SEASON_ADJUSTED_SQL = "WITH" + _ADS + r""",
e AS (SELECT 'published' AS activity, first_day_exposition AS day FROM ads UNION ALL
      SELECT 'removed', CAST(first_day_exposition + CAST(trunc(days_exposition) AS INTEGER) AS DATE) FROM ads WHERE days_exposition IS NOT NULL),
m AS (SELECT a.activity, CAST(r.range AS DATE) AS month FROM (VALUES ('published'), ('removed')) a(activity),
      range(TIMESTAMP '2015-01-01', TIMESTAMP '2019-01-01', INTERVAL 1 MONTH) r),
c AS (SELECT m.activity, m.month, count(e.day) AS ads, count(e.day) / day(last_day(m.month)) AS x
      FROM m LEFT JOIN e ON e.activity = m.activity AND date_trunc('month', e.day) = m.month GROUP BY 1, 2),
t AS (SELECT c.*, (SELECT CASE WHEN count(*) = 13 THEN sum(CASE WHEN abs(datediff('month', o.month, c.month)) = 6 THEN o.x / 2 ELSE o.x END) / 12 END
                   FROM c o WHERE o.activity = c.activity AND abs(datediff('month', o.month, c.month)) <= 6) AS trend FROM c),
r AS (SELECT activity, month(month) AS k, avg(x / trend) FILTER (trend > 0) AS raw FROM t GROUP BY 1, 2),
s AS (SELECT activity, k, CASE WHEN count(raw) OVER (PARTITION BY activity) = 12 THEN raw / nullif(avg(raw) OVER (PARTITION BY activity), 0) END AS i FROM r)
SELECT t.activity, t.month, t.ads, t.x AS ads_per_day, t.trend, s.i AS season_index, t.x / nullif(s.i, 0) AS adjusted_per_day
FROM t JOIN s ON s.activity = t.activity AND s.k = month(t.month)
"""

REPEATED_ADS_SQL = "WITH" + _ADS + r""",
n AS (SELECT date_trunc('quarter', first_day_exposition) AS later, ln(last_price) AS price,
             lag(date_trunc('quarter', first_day_exposition)) OVER w AS earlier, lag(ln(last_price)) OVER w AS before
      FROM ads WINDOW w AS (PARTITION BY flat_id ORDER BY first_day_exposition, ad_id))
SELECT CAST(earlier AS DATE) AS earlier, CAST(later AS DATE) AS later, price - before AS rise FROM n WHERE earlier != later
"""
