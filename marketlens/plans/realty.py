"""Real-estate market jobs over sale ads (``flat_ads``), flats and localities.

Each public function takes the Spark session and the folder that holds the
raw tables and returns the result as a DataFrame. Jobs that persist tables
write below a fresh folder under the session's checkpoint root (or an
explicit ``out_dir``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import locality_key
from marketlens.operators.clean import bucketize, fill_missing, filter_rows, handle_outliers, normalize_text, to_long
from marketlens.operators.core import broadcast_if_small, join_null_safe, ratio, top_k, with_share
from marketlens.operators.explore import profile_columns
from marketlens.operators.market import duration_band, period_growth, seasonal_indices, seasonal_peaks, segment_summary, time_on_market
from marketlens.operators.funding import correlations
from marketlens.operators.marts import box_summary, histogram
from marketlens.operators.ordered import quantiles, quantiles_of
from marketlens.session import new_work_dir
from marketlens.sources.sinks import write_dataset
from marketlens.sources.sql import run_sql
from marketlens.sources.tables import SCHEMAS, load, table_path, validate_schema

CAPITAL_LOCALITY = 1


def area_group(locality_id: Column | str = "locality_id") -> Column:
    """'capital' for the capital locality, 'region' for every other (null included)."""
    c = F.col(locality_id) if isinstance(locality_id, str) else locality_id
    return F.when(c == CAPITAL_LOCALITY, F.lit("capital")).otherwise(F.lit("region"))


def _ads_flats(spark: SparkSession, base: str, flat_cols: list[str]) -> DataFrame:
    """Ads joined to their flat (inner join: ads without a flat are dropped)."""
    ads = load(spark, base, "flat_ads")
    flats = load(spark, base, "flats").select("flat_id", *flat_cols)
    return ads.join(flats, "flat_id", "inner")


def valid_ads(spark: SparkSession, base: str, flat_cols: list[str] | None = None) -> DataFrame:
    """Ads with a matching flat, a positive price and a positive total area."""
    cols = sorted(set(["total_area", "locality_id"] + list(flat_cols or [])))
    return _ads_flats(spark, base, cols).where((F.col("last_price") > 0) & (F.col("total_area") > 0))


def _localities(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "localities").select(
        "locality_id", locality_key("locality_name").alias("locality_name"), "settlement_type"
    )


# Validation rules of an ad, in the order they are checked.
def ad_rules() -> list[tuple[str, Column]]:
    return [
        ("flat_exists", F.col("_flat_found")),
        ("price_positive", F.col("last_price") > 0),
        ("area_positive", F.col("total_area") > 0),
        ("living_fits", F.col("living_area").isNull() | (F.col("living_area") <= F.col("total_area"))),
        ("floor_fits", F.col("floors_total").isNull() | (F.col("floor") <= F.col("floors_total"))),
    ]


def _labelled_ads(spark: SparkSession, base: str, validate: bool = False) -> DataFrame:
    ads = load(spark, base, "flat_ads", validate=validate)
    flats = load(spark, base, "flats", validate=validate).select(
        "flat_id", "locality_id", "total_area", "living_area", "rooms", "floor", "floors_total", "balcony",
        F.lit(True).alias("_flat_found"),
    )
    joined = ads.join(flats, "flat_id", "left").withColumn("_flat_found", F.coalesce("_flat_found", F.lit(False)))
    return filter_rows(joined, ad_rules(), keep_rejected=True)


def accepted_ads(spark: SparkSession, base: str) -> DataFrame:
    """Ads that pass every validation rule, with the attributes of their flats."""
    return _labelled_ads(spark, base).where("passed")


CLEAN_AD_COLUMNS = [
    "ad_id", "flat_id", "locality_name", "settlement_type", "listed_on", "removed_on", "is_open",
    "last_price", "total_area", "rooms", "price_per_sqm",
]


def clean_ads(spark: SparkSession, base: str, validate: bool = False) -> DataFrame:
    """Ads passing every validation rule, with locality attributes and derived dates."""
    labelled = _labelled_ads(spark, base, validate).where(F.col("passed"))
    locs = broadcast_if_small(_localities(spark, base))
    out = labelled.join(locs, "locality_id", "left")
    days = F.col("days_exposition")
    return out.select(
        "ad_id",
        "flat_id",
        "locality_name",
        "settlement_type",
        F.col("first_day_exposition").alias("listed_on"),
        F.date_add("first_day_exposition", days.cast("int")).alias("removed_on"),
        days.isNull().alias("is_open"),
        "last_price",
        "total_area",
        "rooms",
        ratio("last_price", "total_area").alias("price_per_sqm"),
    )


def ads_ingest_job(spark: SparkSession, base: str, out_dir: str) -> dict:
    """Validate input schemas, then write the clean ads, the rejected ads and reject counts per rule."""
    for name in ("flat_ads", "flats", "localities"):
        stored = spark.read.parquet(table_path(base, name)).schema
        validate_schema(stored, SCHEMAS[name], name)
    clean_ads(spark, base).write.mode("overwrite").parquet(f"{out_dir}/clean_ads")
    rejected = _labelled_ads(spark, base).where(~F.col("passed")).select(
        "ad_id", "flat_id", "first_day_exposition", "days_exposition", "last_price", "failed_rule"
    )
    rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected_ads")
    counts = spark.read.parquet(f"{out_dir}/rejected_ads").groupBy("failed_rule").agg(F.count("*").alias("rejects"))
    counts.write.mode("overwrite").parquet(f"{out_dir}/reject_counts")
    return {"clean": f"{out_dir}/clean_ads", "rejected": f"{out_dir}/rejected_ads", "counts": f"{out_dir}/reject_counts"}


def realty_ads_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Clean ad table written by the ingest job, read back."""
    paths = ads_ingest_job(spark, base, out_dir or new_work_dir(spark, "realty_ads_ingest"))
    return spark.read.parquet(paths["clean"]).select(*CLEAN_AD_COLUMNS)


SEGMENT_BANDS = ["1-30", "31-90", "91-180", "181-365", "366+", "open"]


def segment_report(spark: SparkSession, base: str) -> DataFrame:
    """Ads per area group and time-on-market band with prices, sizes and balcony share."""
    ads = _labelled_ads(spark, base).where(F.col("passed"))
    ads = ads.withColumn("area_group", area_group()).withColumn("band", duration_band(F.col("days_exposition")))
    keys = ["area_group", "band"]
    agg = ads.groupBy(*keys).agg(
        F.count("*").alias("ads"),
        F.avg(ratio("last_price", "total_area")).alias("avg_price_per_sqm"),
        F.avg("total_area").alias("avg_total_area"),
        ratio(F.count_if(F.col("balcony") > 0), F.count("balcony")).alias("balcony_share"),
    )
    agg = with_share(agg, "ads", ["area_group"])
    med = quantiles(ads, keys, "rooms", {"median_rooms": 0.5})
    out = agg.join(med, keys, "left")
    return out.select("area_group", "band", "ads", "share", "avg_price_per_sqm", "avg_total_area", "median_rooms", "balcony_share")


def realty_segment_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Segment report, written as a table and read back."""
    path = f"{out_dir or new_work_dir(spark, 'realty_segment_report')}/segment_report"
    segment_report(spark, base).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def realty_seasonal_peaks(spark: SparkSession, base: str, first_year: int = 2015, last_year: int = 2018) -> DataFrame:
    """Publications and removals per calendar month over complete years, with seasonal indices and ranks.

    Both series come from one pass over the ads: each ad contributes its
    publication month and, when closed, its removal month.
    """
    ads = _ads_flats(spark, base, ["total_area"]).where(F.col("last_price") > 0)
    start, end = f"{first_year}-01-01", f"{last_year + 1}-01-01"
    removal = F.date_add("first_day_exposition", F.col("days_exposition").cast("int"))
    out = seasonal_indices(
        ads,
        {"published": F.col("first_day_exposition"), "removed": removal},
        start,
        end,
        values={"published": ratio("last_price", "total_area")},
    )
    return out.select(
        F.col("month").cast("int").alias("month"),
        F.col("published").cast("bigint").alias("published"),
        F.col("removed").cast("bigint").alias("removed"),
        F.col("avg_published").alias("avg_price_per_sqm"),
        "published_index",
        "removed_index",
        F.col("published_rank").cast("int").alias("published_rank"),
        F.col("removed_rank").cast("int").alias("removed_rank"),
    )


def realty_segment_peaks(
    spark: SparkSession, base: str, first_year: int = 2015, last_year: int = 2018, k: int = 3
) -> DataFrame:
    """The ``k`` busiest calendar months of ad publication and of removal per region and settlement type.

    Shows when to advertise in each segment. Only complete years count, so
    every calendar month occurs equally often. An ad whose flat has no known
    locality belongs to the segment without region and type.
    """
    ads = _ads_flats(spark, base, ["locality_id"]).where(F.col("last_price") > 0)
    published = F.col("first_day_exposition")
    removed = F.date_add(published, F.col("days_exposition").cast("int"))
    dated = ads.select("locality_id", F.inline(F.array(
        F.struct(F.lit("published").alias("activity"), published.alias("day")),
        F.struct(F.lit("removed").alias("activity"), removed.alias("day")),
    )))
    places = normalize_text(load(spark, base, "localities"), ["settlement_type"]).select("locality_id", "region_name", "settlement_type")
    dated = dated.join(broadcast_if_small(places), "locality_id", "left")
    segment = ["region_name", "settlement_type", "activity"]
    top = seasonal_peaks(dated, "day", by=segment, start=f"{first_year}-01-01", end=f"{last_year + 1}-01-01", k=k, name="ads")
    return top.where("ads > 0").select(
        "region_name", "settlement_type", "activity", F.col("ads_rank").cast("int").alias("rank"), F.col("month").cast("int"),
        "ads", F.col("ads_index").alias("season_index"),
    )


# Levels of the dashboard mart: the columns, besides the month, that each of them is broken down by.
DASHBOARD_LEVELS = {
    "month": [], "month_area": ["area_group"], "month_type": ["settlement_type"], "month_area_rooms": ["area_group", "rooms"],
}


def dashboard(spark: SparkSession, base: str) -> DataFrame:
    """Ads, flats, prices and time on market per month at each dashboard level.

    Every ad counts once at each level, so distinct flats and medians are
    computed there instead of being derived from finer levels.
    """
    ads = _labelled_ads(spark, base).where("passed")
    types = normalize_text(load(spark, base, "localities"), ["settlement_type"]).select("locality_id", "settlement_type")
    ads = ads.join(broadcast_if_small(types), "locality_id", "left").withColumn("area_group", area_group())
    parts = {"area_group": "string", "settlement_type": "string", "rooms": "int"}
    levels = F.array(*[
        F.struct(F.lit(level).alias("level"), *[(F.col(c) if c in used else F.lit(None).cast(t)).alias(c) for c, t in parts.items()])
        for level, used in DASHBOARD_LEVELS.items()
    ])
    rows = ads.select(
        F.trunc("first_day_exposition", "month").alias("month"), "flat_id", "last_price", "total_area", "days_exposition",
        F.inline(levels),
    )
    keys = ["level", "month", *parts]
    counts = rows.groupBy(*keys).agg(
        F.count("*").alias("ads"), F.count_distinct("flat_id").alias("flats"), F.count("days_exposition").alias("closed_ads")
    )
    measures = {"price": F.col("last_price"), "sqm": ratio("last_price", "total_area"), "days": F.col("days_exposition")}
    medians = quantiles_of(rows, keys, measures, {"median": 0.5})
    return join_null_safe(counts, medians, keys).select(
        *keys, "ads", "flats", "closed_ads", F.col("price_median").alias("median_price"),
        F.col("sqm_median").alias("median_price_per_sqm"), F.col("days_median").alias("median_days"),
    )


def realty_dashboard_mart(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Monthly real-estate dashboard table with subtotals, written partitioned by month and read back."""
    path, mart = f"{out_dir or new_work_dir(spark, 'realty_dashboard_mart')}/dashboard", dashboard(spark, base)
    write_dataset(mart, path, partition_by=["month"])
    return spark.read.parquet(path).select(*mart.columns)


def flats_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile of every flats column."""
    return profile_columns(load(spark, base, "flats"))


# Validity rules of a flat, in the order they are checked.
def flat_rules() -> list[tuple[str, Column]]:
    t, liv, kit = F.col("total_area"), F.col("living_area"), F.col("kitchen_area")
    ceiling = F.col("ceiling_height")
    return [
        ("area_positive", t > 0),
        ("living_fits", liv.isNull() | (liv <= t)),
        ("kitchen_fits", kit.isNull() | (kit <= t)),
        ("living_kitchen_fit", liv.isNull() | kit.isNull() | (liv + kit <= t)),
        ("floor_fits", F.col("floors_total").isNull() | (F.col("floor") <= F.col("floors_total"))),
        ("ceiling_plausible", ceiling.isNull() | ceiling.between(1.8, 6.0)),
    ]


def flat_validity_job(spark: SparkSession, base: str, out_dir: str) -> dict:
    """Write passing flats and rejected flats (with the failed rule)."""
    labelled = filter_rows(load(spark, base, "flats"), flat_rules(), keep_rejected=True)
    labelled.where("passed").drop("passed", "failed_rule").write.mode("overwrite").parquet(f"{out_dir}/valid_flats")
    labelled.where(~F.col("passed")).drop("passed").write.mode("overwrite").parquet(f"{out_dir}/rejected_flats")
    return {"valid": f"{out_dir}/valid_flats", "rejected": f"{out_dir}/rejected_flats"}


def flat_validity_filter(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every flat labelled with its first failed validity rule; both outputs are written first."""
    paths = flat_validity_job(spark, base, out_dir or new_work_dir(spark, "flat_validity_filter"))
    valid = spark.read.parquet(paths["valid"]).select("flat_id", F.lit(True).alias("passed"), F.lit(None).cast("string").alias("failed_rule"))
    rejected = spark.read.parquet(paths["rejected"]).select("flat_id", F.lit(False).alias("passed"), "failed_rule")
    return valid.unionByName(rejected)


def ceiling_height_fill(spark: SparkSession, base: str) -> DataFrame:
    """Ceiling heights with implausible or missing values filled from the locality median."""
    flats = load(spark, base, "flats").select("flat_id", "locality_id", "ceiling_height")
    plausible = F.col("ceiling_height").between(1.8, 6.0)
    filled = fill_missing(flats, "ceiling_height", "median", by=["locality_id"], valid=plausible, out="ceiling_filled")
    return filled.select("flat_id", "ceiling_height", "ceiling_filled", "was_filled")


def ad_price_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Ads flagged against the 1.5 IQR fences of price per square metre in their area group."""
    ads = _ads_flats(spark, base, ["total_area", "locality_id"]).where(F.col("total_area") > 0)
    ads = ads.select("ad_id", area_group().alias("area_group"), ratio("last_price", "total_area").alias("price_per_sqm"))
    flagged = handle_outliers(ads, "price_per_sqm", "iqr", "flag", by=["area_group"])
    return flagged.select("ad_id", "area_group", "price_per_sqm", "lower_fence", "upper_fence", "is_outlier", "clipped")


# Listing-price bands in roubles: [lo, hi) edges and their labels.
PRICE_EDGES = (3_000_000, 5_000_000, 8_000_000, 15_000_000)
PRICE_LABELS = ("under_3m", "3m_5m", "5m_8m", "8m_15m", "15m_plus")


def price_bands(spark: SparkSession, base: str) -> DataFrame:
    """Ads, share and median price per listing-price band; all bands listed."""
    ads = load(spark, base, "flat_ads").withColumn("band", bucketize("last_price", PRICE_EDGES, PRICE_LABELS))
    summary = segment_summary(ads, ["band"], "last_price", count_name="ads").select("band", "ads", F.col("median").alias("median_price"))
    bands = spark.createDataFrame([(b,) for b in PRICE_LABELS], "band string")
    out = with_share(join_null_safe(bands, summary, ["band"], "full").fillna({"ads": 0}), "ads", [])
    return out.select("band", F.col("ads").cast("bigint"), "share", "median_price")


def flat_areas_long(spark: SparkSession, base: str) -> DataFrame:
    """Three area measures of each flat as (measure, area) rows."""
    flats = load(spark, base, "flats")
    return to_long(flats, ["flat_id"], ["total_area", "living_area", "kitchen_area"], "measure", "area")


def locality_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-locality volume, prices, market share, unit price and open share of valid ads."""
    ads = valid_ads(spark, base)
    ads = ads.join(broadcast_if_small(_localities(spark, base).select("locality_id", "locality_name")), "locality_id", "left")
    # Valid ads all have a price, so one percentile pass over them also yields the counts and totals.
    agg = quantiles(
        ads, ["locality_name"], "last_price", {"median_price": 0.5}, count_name="ads",
        sums={
            "total_price": F.col("last_price"),
            "_area": F.col("total_area"),
            "_open": F.col("days_exposition").isNull().cast("long"),
        },
    )
    agg = with_share(agg, "ads", [], "market_share")
    return agg.select(
        "locality_name", "ads", "total_price", ratio("total_price", "ads").alias("mean_price"), "median_price",
        "market_share", ratio("total_price", "_area").alias("price_per_sqm"), ratio("_open", "ads").alias("open_share"),
    )


def monthly_ads_growth(spark: SparkSession, base: str) -> DataFrame:
    """New valid ads per area group and month over a dense month range, with change and growth."""
    ads = valid_ads(spark, base).withColumn("area_group", area_group())
    growth = period_growth(ads, "first_day_exposition", "last_price", "month", ["area_group"], measure="rows")
    return growth.select(
        "area_group", F.col("period").alias("month"), F.col("rows").alias("ads"), F.col("total").alias("total_price"),
        "change", "growth",
    )


def time_on_market_bands(spark: SparkSession, base: str) -> DataFrame:
    """Ads per area group and duration band with median days and median price per square metre."""
    ads = valid_ads(spark, base).withColumn("area_group", area_group())
    price = ratio("last_price", "total_area")
    bands = time_on_market(
        ads, "first_day_exposition", days="days_exposition", by=["area_group"], extra_median={"median_price_per_sqm": price}
    )
    return bands.select("area_group", "band", F.col("rows").alias("ads"), "share", "median_days", "median_price_per_sqm")


def price_per_sqm_top_localities(spark: SparkSession, base: str, min_ads: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` localities with the highest median price per square metre among those with ``min_ads`` ads."""
    ads = valid_ads(spark, base)
    ads = ads.join(broadcast_if_small(_localities(spark, base).select("locality_id", "locality_name")), "locality_id", "left")
    meds = quantiles_of(
        ads, ["locality_name"],
        {"price": ratio("last_price", "total_area"), "area": F.col("total_area")},
        {"median": 0.5}, count_name="n",
    )
    stats = meds.select(
        "locality_name", F.col("price_n").alias("ads"), F.col("price_median").alias("median_price_per_sqm"),
        F.col("area_median").alias("median_total_area"),
    ).where(F.col("ads") >= min_ads)
    ranked = top_k(stats, [], [F.col("median_price_per_sqm").desc(), F.col("locality_name").asc_nulls_last()], k)
    return ranked.select(F.col("rank").cast("int"), "locality_name", F.col("ads").cast("bigint"), "median_price_per_sqm", "median_total_area")


def flat_feature_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pearson r of listing price with each flat feature, overall and per area group."""
    features = ["total_area", "living_area", "kitchen_area", "rooms", "ceiling_height", "floor", "airports_nearest"]
    ads = _ads_flats(spark, base, features + ["locality_id"]).where(F.col("last_price") > 0)
    ads = ads.withColumn("area_group", area_group())
    found = correlations(ads, "last_price", features, ["area_group"], sets=[["area_group"], []])
    scope = F.when(F.col("level") == 1, F.lit("all")).otherwise(F.col("area_group"))
    return found.select(scope.alias("scope"), "feature", F.col("n").cast("bigint"), "r")


def _valid_ppsqm(spark: SparkSession, base: str) -> DataFrame:
    return valid_ads(spark, base).select(
        "ad_id", "locality_id", area_group().alias("area_group"), (F.col("last_price") / F.col("total_area")).alias("value")
    )


def price_per_sqm_histogram(spark: SparkSession, base: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of price per square metre per area group, empty bins included."""
    return histogram(_valid_ppsqm(spark, base), "value", bins, ["area_group"]).select(
        "area_group", "bin", "lo", "hi", "ads", "share"
    )


def exposition_box_summary(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot figures of days on market of closed ads per area group."""
    ads = _ads_flats(spark, base, ["locality_id"]).where(F.col("days_exposition").isNotNull())
    ads = ads.withColumn("area_group", area_group())
    box = box_summary(ads, "days_exposition", ["area_group"], count_name="ads")
    return box.select(
        "area_group", "ads", F.col("min").alias("min_days"), "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("max").alias("max_days"), "outliers",
    )


def approx_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based deciles and quartiles of price per square metre per locality."""
    probs = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
    q = quantiles(_valid_ppsqm(spark, base), ["locality_id"], "value", probs, approx=True, count_name="ads")
    return q.select("locality_id", F.col("ads").cast("bigint"), *probs)


# Report of ads and median unit price per locality for one settlement type and year.
SETTLEMENT_YEAR_SQL = """
SELECT l.locality_name AS locality_name,
       try_divide(a.last_price, f.total_area) AS price_per_sqm,
       a.days_exposition IS NULL AS is_open
FROM {ads} a
JOIN {flats} f ON a.flat_id = f.flat_id
JOIN {localities} l ON f.locality_id = l.locality_id
WHERE a.last_price > 0
  AND a.first_day_exposition >= make_date(:year, 1, 1)
  AND a.first_day_exposition < make_date(:year + 1, 1, 1)
  AND lower(trim(l.settlement_type)) = lower(trim(:settlement_type))
"""


def parameterised_sql_query(
    spark: SparkSession, base: str, settlement_type: str = "город", year: int = 2018
) -> DataFrame:
    """Ads and median price per square metre per locality of one settlement type and year, via bound SQL parameters."""
    tables = {
        "ads": load(spark, base, "flat_ads"),
        "flats": load(spark, base, "flats"),
        "localities": _localities(spark, base),
    }
    rows = run_sql(spark, SETTLEMENT_YEAR_SQL, tables, {"settlement_type": settlement_type, "year": year})
    counts = rows.groupBy("locality_name").agg(
        F.count("*").alias("ads"), F.count_if("is_open").alias("open_ads")
    )
    med = quantiles(rows, ["locality_name"], "price_per_sqm", {"median_price_per_sqm": 0.5})
    out = join_null_safe(counts, med, ["locality_name"], "left")
    return out.select("locality_name", "ads", "median_price_per_sqm", "open_ads")


__all__ = [
    "ad_price_outliers",
    "approx_price_quantiles",
    "ceiling_height_fill",
    "exposition_box_summary",
    "flat_areas_long",
    "flat_feature_correlations",
    "flat_validity_filter",
    "flats_profile",
    "locality_summary",
    "monthly_ads_growth",
    "parameterised_sql_query",
    "price_bands",
    "price_per_sqm_histogram",
    "price_per_sqm_top_localities",
    "realty_ads_ingest",
    "realty_dashboard_mart",
    "realty_seasonal_peaks",
    "realty_segment_peaks",
    "realty_segment_report",
    "time_on_market_bands",
]


# Equivalent SQL (DuckDB dialect, tables as views under their names) stating what
# each job returns; the test suite compares the Spark jobs with it.

CLEAN_ADS_SQL = r"""
SELECT a.ad_id, a.flat_id,
       translate(regexp_replace(l.locality_name, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g'), 'ёЁ', 'еЕ') AS locality_name,
       l.settlement_type,
       a.first_day_exposition AS listed_on,
       CAST(a.first_day_exposition + CAST(trunc(a.days_exposition) AS INTEGER) AS DATE) AS removed_on,
       a.days_exposition IS NULL AS is_open,
       a.last_price, f.total_area, f.rooms,
       a.last_price / f.total_area AS price_per_sqm
FROM flat_ads a
JOIN flats f ON f.flat_id = a.flat_id
LEFT JOIN localities l ON l.locality_id = f.locality_id
WHERE a.last_price > 0 AND f.total_area > 0
  AND (f.living_area IS NULL OR f.living_area <= f.total_area)
  AND (f.floors_total IS NULL OR f.floor <= f.floors_total)
"""

SEGMENT_REPORT_SQL = r"""
WITH ads AS (
  SELECT CASE WHEN f.locality_id = 1 THEN 'capital' ELSE 'region' END AS area_group,
         CASE WHEN a.days_exposition IS NULL THEN 'open' WHEN a.days_exposition < 31 THEN '1-30'
              WHEN a.days_exposition < 91 THEN '31-90' WHEN a.days_exposition < 181 THEN '91-180'
              WHEN a.days_exposition < 366 THEN '181-365' ELSE '366+' END AS band,
         a.last_price / f.total_area AS ppsqm, f.total_area, f.rooms, f.balcony
  FROM flat_ads a JOIN flats f ON f.flat_id = a.flat_id
  WHERE a.last_price > 0 AND f.total_area > 0
    AND (f.living_area IS NULL OR f.living_area <= f.total_area)
    AND (f.floors_total IS NULL OR f.floor <= f.floors_total))
SELECT area_group, band, count(*) AS ads,
       count(*) / sum(count(*)) OVER (PARTITION BY area_group) AS share,
       avg(ppsqm) AS avg_price_per_sqm, avg(total_area) AS avg_total_area,
       quantile_cont(rooms, 0.5) AS median_rooms,
       count(*) FILTER (WHERE balcony > 0) / nullif(count(balcony), 0) AS balcony_share
FROM ads GROUP BY 1, 2
"""

MONTHLY_SEASONALITY_SQL = r"""
WITH ads AS (
  SELECT a.first_day_exposition AS pub,
         CAST(a.first_day_exposition + CAST(trunc(a.days_exposition) AS INTEGER) AS DATE) AS rem,
         a.last_price / nullif(f.total_area, 0) AS ppsqm
  FROM flat_ads a JOIN flats f ON f.flat_id = a.flat_id WHERE a.last_price > 0),
months AS (SELECT range AS month FROM range(1, 13)),
pub AS (SELECT month(pub) AS m, count(*) AS n, avg(ppsqm) AS p FROM ads
        WHERE pub >= DATE '2015-01-01' AND pub < DATE '2019-01-01' GROUP BY 1),
rem AS (SELECT month(rem) AS m, count(*) AS n FROM ads
        WHERE rem >= DATE '2015-01-01' AND rem < DATE '2019-01-01' GROUP BY 1),
grid AS (SELECT months.month, coalesce(pub.n, 0) AS published, coalesce(rem.n, 0) AS removed, pub.p AS avg_price_per_sqm
         FROM months LEFT JOIN pub ON pub.m = months.month LEFT JOIN rem ON rem.m = months.month)
SELECT CAST(month AS INTEGER) AS month, CAST(published AS BIGINT) AS published, CAST(removed AS BIGINT) AS removed,
       avg_price_per_sqm,
       published / avg(published) OVER () AS published_index,
       removed / avg(removed) OVER () AS removed_index,
       CAST(row_number() OVER (ORDER BY published DESC, month) AS INTEGER) AS published_rank,
       CAST(row_number() OVER (ORDER BY removed DESC, month) AS INTEGER) AS removed_rank
FROM grid
"""

_PLACES = r"""places AS (
  SELECT locality_id, region_name,
         lower(regexp_replace(settlement_type, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS settlement_type
  FROM localities)"""

SEGMENT_PEAKS_SQL = "WITH " + _PLACES + r""",
ads AS (
  SELECT p.region_name, p.settlement_type, a.first_day_exposition AS pub,
         CAST(a.first_day_exposition + CAST(trunc(a.days_exposition) AS INTEGER) AS DATE) AS rem
  FROM flat_ads a JOIN flats f ON f.flat_id = a.flat_id LEFT JOIN places p ON p.locality_id = f.locality_id
  WHERE a.last_price > 0),
dated AS (SELECT region_name, settlement_type, 'published' AS activity, pub AS day FROM ads
          UNION ALL SELECT region_name, settlement_type, 'removed', rem FROM ads),
months AS (SELECT region_name, settlement_type, activity, CAST(month(day) AS INTEGER) AS month, count(*) AS ads
           FROM dated WHERE year(day) BETWEEN 2015 AND 2018 GROUP BY ALL)
SELECT region_name, settlement_type, activity,
       CAST(row_number() OVER (PARTITION BY region_name, settlement_type, activity ORDER BY ads DESC, month) AS INTEGER) AS rank,
       month, ads, ads / (sum(ads) OVER (PARTITION BY region_name, settlement_type, activity) / 12.0) AS season_index
FROM months QUALIFY rank <= 3
"""

REALTY_DASHBOARD_SQL = "WITH " + _PLACES + r""",
ads AS (
  SELECT CAST(date_trunc('month', a.first_day_exposition) AS DATE) AS month, a.flat_id, a.last_price, a.days_exposition,
         a.last_price / f.total_area AS sqm, CASE WHEN f.locality_id = 1 THEN 'capital' ELSE 'region' END AS area_group,
         p.settlement_type, f.rooms
  FROM flat_ads a JOIN flats f ON f.flat_id = a.flat_id LEFT JOIN places p ON p.locality_id = f.locality_id
  WHERE a.last_price > 0 AND f.total_area > 0
    AND (f.living_area IS NULL OR f.living_area <= f.total_area) AND (f.floors_total IS NULL OR f.floor <= f.floors_total)),
levels AS (SELECT unnest(['month', 'month_area', 'month_type', 'month_area_rooms']) AS level)
SELECT level, month, CASE WHEN level LIKE 'month_area%' THEN area_group END AS area_group,
       CASE WHEN level = 'month_type' THEN settlement_type END AS settlement_type,
       CASE WHEN level = 'month_area_rooms' THEN rooms END AS rooms,
       count(*) AS ads, count(DISTINCT flat_id) AS flats, count(days_exposition) AS closed_ads,
       quantile_cont(last_price, 0.5) AS median_price, quantile_cont(sqm, 0.5) AS median_price_per_sqm,
       quantile_cont(days_exposition, 0.5) AS median_days
FROM ads CROSS JOIN levels GROUP BY 1, 2, 3, 4, 5
"""

SETTLEMENT_YEAR_REPORT_SQL = r"""
WITH r AS (
  SELECT translate(regexp_replace(l.locality_name, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g'), 'ёЁ', 'еЕ') AS locality_name,
         a.last_price / nullif(f.total_area, 0) AS ppsqm, a.days_exposition IS NULL AS is_open
  FROM flat_ads a JOIN flats f ON f.flat_id = a.flat_id JOIN localities l ON l.locality_id = f.locality_id
  WHERE a.last_price > 0 AND year(a.first_day_exposition) = 2018 AND lower(trim(l.settlement_type)) = 'город')
SELECT locality_name, count(*) AS ads, quantile_cont(ppsqm, 0.5) AS median_price_per_sqm,
       count(*) FILTER (WHERE is_open) AS open_ads
FROM r GROUP BY 1
"""

FLAT_VALIDITY_SQL = r"""
WITH r AS (
  SELECT flat_id,
         CASE WHEN NOT coalesce(total_area > 0, false) THEN 'area_positive'
              WHEN NOT coalesce(living_area IS NULL OR living_area <= total_area, false) THEN 'living_fits'
              WHEN NOT coalesce(kitchen_area IS NULL OR kitchen_area <= total_area, false) THEN 'kitchen_fits'
              WHEN NOT coalesce(living_area IS NULL OR kitchen_area IS NULL OR living_area + kitchen_area <= total_area, false) THEN 'living_kitchen_fit'
              WHEN NOT coalesce(floors_total IS NULL OR floor <= floors_total, false) THEN 'floor_fits'
              WHEN NOT coalesce(ceiling_height IS NULL OR ceiling_height BETWEEN 1.8 AND 6.0, false) THEN 'ceiling_plausible'
         END AS failed_rule
  FROM flats)
SELECT flat_id, failed_rule IS NULL AS passed, failed_rule FROM r
"""

CEILING_FILL_SQL = r"""
WITH ok AS (SELECT locality_id, ceiling_height FROM flats WHERE ceiling_height BETWEEN 1.8 AND 6.0),
g AS (SELECT locality_id, quantile_cont(ceiling_height, 0.5) AS m FROM ok GROUP BY 1),
a AS (SELECT quantile_cont(ceiling_height, 0.5) AS m FROM ok)
SELECT f.flat_id, f.ceiling_height,
       CASE WHEN f.ceiling_height BETWEEN 1.8 AND 6.0 THEN f.ceiling_height ELSE coalesce(g.m, a.m) END AS ceiling_filled,
       NOT coalesce(f.ceiling_height BETWEEN 1.8 AND 6.0, false) AS was_filled
FROM flats f LEFT JOIN g ON g.locality_id IS NOT DISTINCT FROM f.locality_id CROSS JOIN a
"""

PRICE_OUTLIERS_SQL = r"""
WITH v AS (
  SELECT a.ad_id, CASE WHEN f.locality_id = 1 THEN 'capital' ELSE 'region' END AS area_group,
         a.last_price / f.total_area AS p
  FROM flat_ads a JOIN flats f ON f.flat_id = a.flat_id WHERE f.total_area > 0),
q AS (SELECT area_group, quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.75) AS q3 FROM v GROUP BY 1),
b AS (SELECT v.*, q.q1 - 1.5 * (q.q3 - q.q1) AS lo, q.q3 + 1.5 * (q.q3 - q.q1) AS hi FROM v JOIN q USING (area_group))
SELECT ad_id, area_group, p AS price_per_sqm, lo AS lower_fence, hi AS upper_fence,
       CASE WHEN p IS NULL THEN NULL ELSE p < lo OR p > hi END AS is_outlier,
       CASE WHEN p IS NULL THEN NULL ELSE least(greatest(p, lo), hi) END AS clipped
FROM b
"""

PRICE_BANDS_SQL = r"""
WITH b AS (
  SELECT CASE WHEN last_price IS NULL THEN NULL WHEN last_price < 3000000 THEN 'under_3m'
              WHEN last_price < 5000000 THEN '3m_5m' WHEN last_price < 8000000 THEN '5m_8m'
              WHEN last_price < 15000000 THEN '8m_15m' ELSE '15m_plus' END AS band, last_price
  FROM flat_ads),
names AS (SELECT * FROM (VALUES ('under_3m'), ('3m_5m'), ('5m_8m'), ('8m_15m'), ('15m_plus')) t(band)
          UNION ALL SELECT DISTINCT band FROM b WHERE band IS NULL),
agg AS (SELECT band, count(*) AS ads, quantile_cont(last_price, 0.5) AS median_price FROM b GROUP BY 1)
SELECT n.band, coalesce(agg.ads, 0) AS ads, coalesce(agg.ads, 0) / (SELECT count(*) FROM b) AS share, agg.median_price
FROM names n LEFT JOIN agg ON agg.band IS NOT DISTINCT FROM n.band
"""

FLAT_AREAS_LONG_SQL = r"""
SELECT flat_id, measure, area
FROM (SELECT flat_id, total_area, living_area, kitchen_area FROM flats)
UNPIVOT INCLUDE NULLS (area FOR measure IN (total_area, living_area, kitchen_area))
"""

LOCALITY_SUMMARY_SQL = r"""
WITH v AS (
  SELECT a.last_price, a.days_exposition, f.total_area,
         translate(regexp_replace(l.locality_name, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g'), 'ёЁ', 'еЕ') AS locality_name
  FROM flat_ads a JOIN flats f ON f.flat_id = a.flat_id LEFT JOIN localities l ON l.locality_id = f.locality_id
  WHERE a.last_price > 0 AND f.total_area > 0)
SELECT locality_name, count(*) AS ads, sum(last_price) AS total_price, avg(last_price) AS mean_price,
       quantile_cont(last_price, 0.5) AS median_price, count(*) / sum(count(*)) OVER () AS market_share,
       sum(last_price) / sum(total_area) AS price_per_sqm,
       count(*) FILTER (WHERE days_exposition IS NULL) / count(*) AS open_share
FROM v GROUP BY 1
"""

MONTHLY_ADS_GROWTH_SQL = r"""
WITH v AS (
  SELECT CASE WHEN f.locality_id = 1 THEN 'capital' ELSE 'region' END AS area_group,
         CAST(date_trunc('month', a.first_day_exposition) AS DATE) AS month, a.last_price
  FROM flat_ads a JOIN flats f ON f.flat_id = a.flat_id WHERE a.last_price > 0 AND f.total_area > 0),
months AS (SELECT CAST(unnest(generate_series(CAST((SELECT min(month) FROM v) AS TIMESTAMP),
                                             CAST((SELECT max(month) FROM v) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month),
agg AS (SELECT area_group, month, count(*) AS ads, sum(last_price) AS total_price FROM v GROUP BY 1, 2),
g AS (SELECT gr.area_group, m.month, coalesce(agg.ads, 0) AS ads, coalesce(agg.total_price, 0.0) AS total_price
      FROM (SELECT DISTINCT area_group FROM v) gr CROSS JOIN months m
      LEFT JOIN agg ON agg.area_group = gr.area_group AND agg.month = m.month)
SELECT area_group, month, ads, total_price,
       ads - lag(ads) OVER w AS change,
       (ads - lag(ads) OVER w) / nullif(lag(ads) OVER w, 0) AS growth
FROM g WINDOW w AS (PARTITION BY area_group ORDER BY month)
"""

TIME_ON_MARKET_SQL = r"""
WITH v AS (
  SELECT CASE WHEN f.locality_id = 1 THEN 'capital' ELSE 'region' END AS area_group,
         CASE WHEN a.days_exposition IS NULL THEN 'open' WHEN a.days_exposition < 31 THEN '1-30'
              WHEN a.days_exposition < 91 THEN '31-90' WHEN a.days_exposition < 181 THEN '91-180'
              WHEN a.days_exposition < 366 THEN '181-365' ELSE '366+' END AS band,
         a.days_exposition, a.last_price / f.total_area AS ppsqm
  FROM flat_ads a JOIN flats f ON f.flat_id = a.flat_id WHERE a.last_price > 0 AND f.total_area > 0)
SELECT area_group, band, count(*) AS ads, count(*) / sum(count(*)) OVER (PARTITION BY area_group) AS share,
       quantile_cont(days_exposition, 0.5) AS median_days, quantile_cont(ppsqm, 0.5) AS median_price_per_sqm
FROM v GROUP BY 1, 2
"""

TOP_LOCALITIES_SQL = r"""
WITH v AS (
  SELECT translate(regexp_replace(l.locality_name, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g'), 'ёЁ', 'еЕ') AS locality_name,
         a.last_price / f.total_area AS ppsqm, f.total_area
  FROM flat_ads a JOIN flats f ON f.flat_id = a.flat_id LEFT JOIN localities l ON l.locality_id = f.locality_id
  WHERE a.last_price > 0 AND f.total_area > 0),
s AS (SELECT locality_name, count(*) AS ads, quantile_cont(ppsqm, 0.5) AS m, quantile_cont(total_area, 0.5) AS a
      FROM v GROUP BY 1 HAVING count(*) >= 100)
SELECT CAST(row_number() OVER (ORDER BY m DESC, locality_name ASC NULLS LAST) AS INTEGER) AS rank,
       locality_name, ads, m AS median_price_per_sqm, a AS median_total_area
FROM s QUALIFY rank <= 10
"""

FEATURE_CORRELATIONS_SQL = r"""
WITH v AS (
  SELECT a.last_price AS y, CASE WHEN f.locality_id = 1 THEN 'capital' ELSE 'region' END AS area_group,
         f.total_area, f.living_area, f.kitchen_area, CAST(f.rooms AS DOUBLE) AS rooms, f.ceiling_height,
         CAST(f.floor AS DOUBLE) AS floor, f.airports_nearest
  FROM flat_ads a JOIN flats f ON f.flat_id = a.flat_id WHERE a.last_price > 0),
s AS (SELECT 'all' AS scope, * EXCLUDE (area_group) FROM v UNION ALL SELECT area_group AS scope, * EXCLUDE (area_group) FROM v),
l AS (SELECT * FROM s UNPIVOT INCLUDE NULLS
      (x FOR feature IN (total_area, living_area, kitchen_area, rooms, ceiling_height, floor, airports_nearest)))
SELECT scope, feature, regr_count(y, x) AS n,
       CASE WHEN regr_count(y, x) >= 2 THEN regr_sxy(y, x) / nullif(sqrt(regr_sxx(y, x) * regr_syy(y, x)), 0) END AS r
FROM l GROUP BY 1, 2
"""

PRICE_HISTOGRAM_SQL = r"""
WITH v AS (
  SELECT CASE WHEN f.locality_id = 1 THEN 'capital' ELSE 'region' END AS area_group, a.last_price / f.total_area AS value
  FROM flat_ads a JOIN flats f ON f.flat_id = a.flat_id WHERE a.last_price > 0 AND f.total_area > 0),
r AS (SELECT area_group, min(value) AS mn, count(*) AS n, (max(value) - min(value)) / 20 AS w FROM v GROUP BY 1),
b AS (SELECT v.area_group,
             CASE WHEN r.w = 0 THEN 1 ELSE least(CAST(floor((v.value - r.mn) / r.w) AS BIGINT) + 1, 20) END AS bin
      FROM v JOIN r ON r.area_group = v.area_group),
c AS (SELECT area_group, bin, count(*) AS ads FROM b GROUP BY 1, 2)
SELECT r.area_group, CAST(k.bin AS INTEGER) AS bin, r.mn + (k.bin - 1) * r.w AS lo, r.mn + k.bin * r.w AS hi,
       coalesce(c.ads, 0) AS ads, coalesce(c.ads, 0) / r.n AS share
FROM r CROSS JOIN (SELECT range AS bin FROM range(1, 21)) k
LEFT JOIN c ON c.area_group = r.area_group AND c.bin = k.bin
"""

EXPOSITION_BOX_SQL = r"""
WITH v AS (
  SELECT CASE WHEN f.locality_id = 1 THEN 'capital' ELSE 'region' END AS area_group, a.days_exposition AS d
  FROM flat_ads a JOIN flats f ON f.flat_id = a.flat_id WHERE a.days_exposition IS NOT NULL),
q AS (SELECT area_group, count(*) AS ads, min(d) AS mn, max(d) AS mx, quantile_cont(d, 0.25) AS q1,
             quantile_cont(d, 0.5) AS med, quantile_cont(d, 0.75) AS q3 FROM v GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.area_group, f.ads, f.mn AS min_days, f.q1, f.med AS median, f.q3,
       min(v.d) FILTER (WHERE v.d >= f.lf) AS whisker_low, max(v.d) FILTER (WHERE v.d <= f.uf) AS whisker_high,
       f.mx AS max_days, count(*) FILTER (WHERE v.d < f.lf OR v.d > f.uf) AS outliers
FROM f JOIN v ON v.area_group = f.area_group
GROUP BY f.area_group, f.ads, f.mn, f.q1, f.med, f.q3, f.mx
"""
