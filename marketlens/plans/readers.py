"""Reading and listening jobs that follow users: ingest, retention, completion and hours with their uncertainty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import clean_lower, strip_ws
from marketlens.operators.bootstrap import bootstrap_intervals
from marketlens.operators.core import broadcast_if_small, ratio
from marketlens.operators.ordered import quantiles
from marketlens.operators.usage import cohort_retention
from marketlens.plans.books import distinct_usage, user_group_samples
from marketlens.session import new_work_dir
from marketlens.sources.sinks import write_dataset
from marketlens.sources.tables import SCHEMAS, load, table_path, validate_schema

DAY_HOURS = 24  # nobody reads or listens longer on one day

USAGE_COLUMNS = [
    "usage_id", "user_id", "usage_date", "month", "city", "platform", "content_id", "format", "hours", "sessions", "app_version",
    "title", "author_name", "content_type",
]


def usage_ingest_job(spark: SparkSession, base: str, out_dir: str) -> dict:
    """Write clean usage rows by month, impossible rows to a quarantine table, and counts of what was found.

    Rows whose hours are missing, negative or more than a day has are impossible.
    """
    for name in ("book_usage", "books"):
        validate_schema(spark.read.parquet(table_path(base, name)).schema, SCHEMAS[name], name)
    paths = {name: f"{out_dir}/{name}" for name in ("usage", "quarantine", "counts")}
    delivered = load(spark, base, "book_usage")
    rows, possible = delivered.distinct(), F.coalesce(F.col("hours").between(0, DAY_HOURS), F.lit(False))
    rows.where(~possible).write.mode("overwrite").parquet(paths["quarantine"])

    titles = load(spark, base, "books").select("content_id", "title", strip_ws("author_name").alias("author_name"), "content_type", F.lit(True).alias("_known"))
    clean = rows.where(possible).withColumns({"platform": clean_lower("platform"), "month": F.trunc("usage_date", "month")})
    clean = clean.join(broadcast_if_small(titles), "content_id", "left")
    write_dataset(clean.select(*USAGE_COLUMNS, "_known"), paths["usage"], partition_by=["month"])

    kept = spark.read.parquet(paths["usage"]).agg(F.count("*").alias("rows"), F.count_if(F.col("_known").isNull()).alias("unknown_titles"))
    bad = spark.read.parquet(paths["quarantine"]).agg(F.count("*").alias("bad_rows"))
    counts = kept.crossJoin(bad).crossJoin(delivered.agg(F.count("*").alias("delivered_rows")))
    counts = counts.withColumn("dropped_copies", F.col("delivered_rows") - F.col("rows") - F.col("bad_rows"))
    counts.write.mode("overwrite").parquet(paths["counts"])
    return paths


def book_usage_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Clean usage rows with their titles, as written by the ingest job."""
    paths = usage_ingest_job(spark, base, out_dir or new_work_dir(spark, "book_usage_ingest"))
    return spark.read.parquet(paths["usage"]).select(*USAGE_COLUMNS)


def reader_hours_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Mean and median hours per user in each city, with 95% bootstrap intervals. Users seen in several cities are left out."""
    users = user_group_samples(spark, base).where(~F.col("overlap"))
    found = bootstrap_intervals(users, "user_id", "hours", ["city"])
    return found.select("city", "statistic", F.col("units").alias("users"), "value", "low", "high")


def reader_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Weekly retention of users by first active week, apart for those who began by reading, by listening or with both."""
    active = load(spark, base, "book_usage").where(F.col("hours") > 0)
    both = F.when(F.min("format") == F.max("format"), F.min("format")).otherwise("both")
    days = active.groupBy("user_id", "usage_date").agg(both.alias("first_format"))
    cells = cohort_retention(days, "user_id", "usage_date", "week", started="first_format")
    return cells.select(F.col("cohort").alias("cohort_week"), "first_format", F.col("age").cast("int"), "cohort_size", "active", "retention")


def audiobook_completion(spark: SparkSession, base: str) -> DataFrame:
    """How much of each audiobook its listeners hear, and how many finish it.

    Titles without a known duration are left out. Hours are added up per listener first, and rounded so that
    the order of adding cannot decide who reached the end.
    """
    heard = distinct_usage(spark, base, "user_id", "content_id", "format", "hours").where(
        (F.col("format") == "audio") & (F.col("hours") > 0) & (F.col("hours") <= DAY_HOURS)
    )
    books = load(spark, base, "books").where(F.col("duration_hours") > 0).select("content_id", "title", F.col("duration_hours").cast("double").alias("_length"))
    listeners = heard.groupBy("content_id", "user_id").agg(F.round(F.sum("hours"), 9).alias("hours")).join(broadcast_if_small(books), "content_id")
    listeners = listeners.withColumn("progress", F.least(F.lit(1.0), F.col("hours") / F.col("_length")))
    sums = {"listeners": F.lit(1), "hours": F.col("hours"), "finished": (F.col("hours") >= F.col("_length")).cast("int"), "_progress": F.col("progress")}
    titles = quantiles(listeners, ["content_id", "title"], "progress", {"median_progress": 0.5}, sums=sums)
    return titles.select(
        "content_id", "title", F.col("listeners").cast("long"), "hours", F.col("finished").cast("long"), ratio("finished", "listeners").alias("finish_rate"),
        ratio("_progress", "listeners").alias("mean_progress"), "median_progress",
    )


# What the jobs return, as SQL (DuckDB dialect).
_WS = r"[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]"
_STRIP = "'^" + _WS + "+|" + _WS + "+$', '', 'g'"

CLEAN_USAGE_SQL = r"""
SELECT usage_id, user_id, usage_date, CAST(date_trunc('month', usage_date) AS DATE) AS month, city,
       lower(regexp_replace(platform, """ + _STRIP + r""")) AS platform, u.content_id, format, hours, sessions, app_version,
       title, regexp_replace(author_name, """ + _STRIP + r""") AS author_name, content_type
FROM (SELECT DISTINCT * FROM book_usage) u LEFT JOIN books b ON b.content_id = u.content_id
WHERE hours BETWEEN 0 AND 24
"""

READER_RETENTION_SQL = r"""
WITH a AS (SELECT DISTINCT user_id, usage_date, format, CAST(date_trunc('week', usage_date) AS DATE) AS w FROM book_usage WHERE hours > 0),
f AS (SELECT user_id, min(usage_date) AS d, min(w) AS cohort FROM a GROUP BY 1),
s AS (SELECT f.user_id, f.cohort, CASE WHEN count(DISTINCT format) > 1 THEN 'both' ELSE min(format) END AS first_format
      FROM f JOIN a ON a.user_id = f.user_id AND a.usage_date = f.d GROUP BY 1, 2),
n AS (SELECT cohort, first_format, count(*) AS n FROM s GROUP BY 1, 2),
g AS (SELECT *, unnest(range(0, (SELECT max(w) FROM a) - cohort + 1, 7)) // 7 AS age FROM n),
k AS (SELECT cohort, first_format, (w - cohort) // 7 AS age, count(DISTINCT user_id) AS active FROM s JOIN a USING (user_id) GROUP BY 1, 2, 3)
SELECT g.cohort AS cohort_week, g.first_format, CAST(g.age AS INTEGER) AS age, g.n AS cohort_size,
       coalesce(k.active, 0) AS active, coalesce(k.active, 0) / g.n AS retention
FROM g LEFT JOIN k ON k.cohort = g.cohort AND k.first_format = g.first_format AND k.age = g.age
"""

COMPLETION_SQL = r"""
WITH u AS (SELECT content_id, user_id, round(sum(hours), 9) AS hours FROM (SELECT DISTINCT * FROM book_usage)
           WHERE format = 'audio' AND hours > 0 AND hours <= 24 GROUP BY 1, 2),
p AS (SELECT u.*, b.title, hours >= duration_hours AS done, least(1.0, hours / duration_hours) AS progress
      FROM u JOIN books b ON b.content_id = u.content_id WHERE duration_hours > 0)
SELECT content_id, title, count(*) AS listeners, sum(hours) AS hours, count(*) FILTER (WHERE done) AS finished,
       count(*) FILTER (WHERE done) / count(*) AS finish_rate, avg(progress) AS mean_progress, median(progress) AS median_progress
FROM p GROUP BY 1, 2
"""
