"""Reading and listening jobs over book usage rows and the book catalogue.

Usage rows can be re-sent as exact copies, so every job first makes the rows
distinct. Format ``text`` is reading and ``audio`` is listening.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import clean_lower, strip_ws
from marketlens.operators.clean import split_values
from marketlens.operators.core import broadcast_if_small, ratio, top_k, with_share, with_total
from marketlens.operators.inference import prepare_samples, rank_sum_test, t_test
from marketlens.operators.related import related_items
from marketlens.operators.usage import active_users, consumption_by_format, format_overlap
from marketlens.session import new_work_dir, reliable_checkpoint
from marketlens.sources.tables import load

# The two cities compared by the hours test: a (baseline) and b (expected to spend more time).
CITY_A, CITY_B = "Стольноград", "Северопольск"


def distinct_usage(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """One row per usage_id with the named ``columns``; re-sent rows are exact copies."""
    return load(spark, base, "book_usage").select("usage_id", *columns).distinct()


def usage_metrics(spark: SparkSession, base: str) -> DataFrame:
    u = distinct_usage(spark, base, "city", "user_id", "usage_date", "hours", "format", "content_id")
    out = u.groupBy("city").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("user_id", "usage_date").alias("active_days"),
        F.sum("hours").alias("hours"),
        F.sum(F.when(F.col("format") == "audio", F.col("hours"))).alias("_audio"),
        F.count_distinct("content_id").alias("titles"),
    )
    return out.select(
        "city", "users", "active_days", "hours", ratio("hours", "users").alias("hours_per_user"),
        F.when(F.col("hours") != 0, F.coalesce(F.col("_audio"), F.lit(0.0)) / F.col("hours")).alias("audio_hours_share"),
        ratio("active_days", "users").alias("avg_days_per_user"), "titles",
    )


def book_usage_metrics(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Key metrics per city, written as a table and read back."""
    path = f"{out_dir or new_work_dir(spark, 'book_usage_metrics')}/usage_metrics"
    usage_metrics(spark, base).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _city_groups(spark: SparkSession, base: str) -> DataFrame:
    """Per user: summed hours and the single city they belong to (null when several or none)."""
    u = distinct_usage(spark, base, "user_id", "hours", "city")
    return u.groupBy("user_id").agg(
        F.sum("hours").alias("hours"),
        F.count_distinct("city").alias("_cities"),
        F.min("city").alias("_city"),
    ).withColumn("city", F.when(F.col("_cities") == 1, F.col("_city")))


def city_hours_test_job(spark: SparkSession, base: str, out_dir: str) -> dict:
    """Write the one-sided Welch test row and the number of users left out of both groups."""
    users = _city_groups(spark, base).withColumn("_group", F.when(F.col("city").isin(CITY_A, CITY_B), F.col("city")))
    users = users.cache()
    test = t_test(users.where(F.col("_group").isNotNull()), "_group", "hours", CITY_B, CITY_A, alternative="greater")
    row = test.select(
        F.col("n_b").alias("n_a"), F.col("n_a").alias("n_b"), F.col("mean_b").alias("mean_a"), F.col("mean_a").alias("mean_b"),
        "t", "df", "p_value", "reject",
    )
    row.write.mode("overwrite").parquet(f"{out_dir}/city_hours_test")
    dropped = users.agg(F.count_if(F.col("_group").isNull()).alias("dropped_users"))
    dropped.write.mode("overwrite").parquet(f"{out_dir}/dropped_users")
    users.unpersist()
    return {"test": f"{out_dir}/city_hours_test", "dropped": f"{out_dir}/dropped_users"}


def book_city_hours_test(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Whether users in the second city spend more hours than users in the first (one-sided Welch test)."""
    paths = city_hours_test_job(spark, base, out_dir or new_work_dir(spark, "book_city_hours_test"))
    return spark.read.parquet(paths["test"])


def first_format_return_test(spark: SparkSession, base: str) -> DataFrame:
    """Whether users who start by listening (a) return on more days than those who start by reading (b).

    One-sided Mann–Whitney test of the active days after a user's first one.
    Users who did both on their first day belong to neither group and are counted as dropped.
    """
    active = load(spark, base, "book_usage").where(F.col("hours") > 0)
    days = active.groupBy("user_id", "usage_date").agg(F.min("format").alias("_low"), F.max("format").alias("_high"))
    users = days.groupBy("user_id").agg(
        (F.count("*") - 1).alias("later_days"),
        F.min_by(F.when(F.col("_low") == F.col("_high"), F.col("_low")), "usage_date").alias("started_with"),
    )
    users = reliable_checkpoint(users)
    group, later = F.col("started_with"), F.col("later_days")
    sizes = users.agg(
        F.count_if(group == "audio").alias("n_a"), F.count_if(group == "text").alias("n_b"), F.count_if(group.isNull()).alias("dropped"),
        F.avg(F.when(group == "audio", later)).alias("mean_a"), F.avg(F.when(group == "text", later)).alias("mean_b"),
    )
    test = rank_sum_test(users, "started_with", "later_days", "audio", "text", alternative="greater").drop("n_a", "n_b")
    # With all values equal there is no test, but U is half of all pairs.
    u = F.coalesce("u", F.when((F.col("n_a") > 0) & (F.col("n_b") > 0), F.col("n_a").cast("double") * F.col("n_b") / 2))
    return sizes.crossJoin(test).select("n_a", "n_b", "dropped", "mean_a", "mean_b", u.alias("u"), "z", "p_value", "reject")


def book_topics_split(spark: SparkSession, base: str) -> DataFrame:
    """One weighted row per book and distinct topic."""
    books = load(spark, base, "books").select("content_id", "topics")
    return split_values(books, "topics", ";", "topic", "weight").select("content_id", "topic", "weight")


def hours_by_format(spark: SparkSession, base: str) -> DataFrame:
    """Rows, users, hours, hours per user and share of hours per format."""
    u = distinct_usage(spark, base, "format", "user_id", "hours")
    return consumption_by_format(u, "user_id", "format", "hours").select(
        "format", "rows", "users", F.col("total").alias("hours"), F.col("per_user").alias("hours_per_user"),
        F.col("share").alias("hours_share"),
    )


def format_overlap_users(spark: SparkSession, base: str) -> DataFrame:
    """Users who only read, only listen or both, overall and per month."""
    u = load(spark, base, "book_usage").where(F.col("hours") > 0)
    u = u.withColumn("scope", F.explode(F.array(F.lit("all"), F.date_format("usage_date", "yyyy-MM"))))
    out = format_overlap(u, "user_id", "format", "text", "audio", ["scope"])
    return out.select("scope", "segment", "users", "share")


def book_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Daily, weekly and monthly active users with stickiness."""
    u = load(spark, base, "book_usage").where(F.col("hours") > 0)
    return active_users(u, "user_id", "usage_date")


def book_popularity(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top titles per format by distinct users, then hours."""
    u = distinct_usage(spark, base, "format", "content_id", "user_id", "hours").where(F.col("hours") > 0)
    per_title = u.groupBy("format", "content_id").agg(F.count_distinct("user_id").alias("users"), F.sum("hours").alias("hours"))
    ranked = top_k(per_title, ["format"], [F.col("users").desc(), F.col("hours").desc(), F.col("content_id").asc()], k)
    books = broadcast_if_small(load(spark, base, "books").select("content_id", "title", "author_name"))
    out = ranked.join(books, "content_id", "left")
    return out.select("format", F.col("rank").cast("int"), "content_id", "title", "author_name", "users", "hours")


def book_also_read(spark: SparkSession, base: str) -> DataFrame:
    """For each title, the five titles that share the most of its readers and listeners."""
    used = load(spark, base, "book_usage").where(F.col("hours") > 0)
    titles = load(spark, base, "books").select(F.col("content_id").alias("related"), F.col("title").alias("related_title"))
    found = related_items(used, "user_id", "content_id").join(broadcast_if_small(titles), "related", "left")
    return found.select("content_id", F.col("rank").cast("int"), F.col("related").alias("related_id"), "related_title", "shared", "similarity")


def author_hours_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of all hours, and the audio share, per author."""
    u = distinct_usage(spark, base, "content_id", "user_id", "hours", "format")
    books = broadcast_if_small(load(spark, base, "books").select("content_id", strip_ws("author_name").alias("author_name")))
    j = u.join(books, "content_id", "left")
    out = j.groupBy("author_name").agg(
        F.count_distinct("user_id").alias("users"),
        F.sum("hours").alias("hours"),
        F.sum(F.when(F.col("format") == "audio", F.col("hours")).otherwise(0.0)).alias("_audio"),
    )
    out = with_share(out, "hours", [], "hours_share", many=True)
    return out.select("author_name", "users", "hours", "hours_share", F.when(F.col("hours") != 0, F.col("_audio") / F.col("hours")).alias("audio_share"))


def user_group_samples(spark: SparkSession, base: str) -> DataFrame:
    """One summed observation per user and city, flagging users seen in several cities."""
    u = distinct_usage(spark, base, "user_id", "city", "usage_date", "hours", "sessions")
    extra = [F.count("*").alias("rows"), F.sum("sessions").alias("sessions"), F.count_distinct("usage_date").alias("days")]
    return prepare_samples(u, "user_id", "city", "hours", extra=extra).select(
        "user_id", "city", "rows", "hours", F.col("sessions").cast("bigint"), "days", F.col("groups").alias("cities"), "overlap",
    )


def book_platform_activity(spark: SparkSession, base: str) -> DataFrame:
    """Users, hours, sessions and hour shares per platform and format, with an 'all' format scope."""
    u = distinct_usage(spark, base, "platform", "format", "user_id", "hours", "sessions").withColumn("platform", clean_lower("platform"))
    g = u.groupingSets([["platform", "format"], ["platform"]], "platform", "format").agg(
        F.count("*").alias("rows"), F.count_distinct("user_id").alias("users"), F.sum("hours").alias("hours"),
        F.sum("sessions").alias("sessions"), F.grouping("format").alias("_all"),
    )
    g = g.withColumn("format", F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col("format")))
    out = with_total(g, "hours", ["format"], "_fmt_hours")
    return out.select(
        "platform", "format", "rows", "users", "hours", F.col("sessions").cast("bigint"),
        ratio("hours", "users").alias("hours_per_user"),
        F.when(F.col("_fmt_hours") != 0, F.col("hours") / F.col("_fmt_hours")).alias("hours_share"),
    )


__all__ = [
    "first_format_return_test",
    "author_hours_share",
    "book_active_users",
    "book_city_hours_test",
    "book_platform_activity",
    "book_popularity",
    "book_topics_split",
    "book_usage_metrics",
    "format_overlap_users",
    "hours_by_format",
    "user_group_samples",
]


# Equivalent SQL (DuckDB dialect, tables as views under their names) stating what
# each job returns; the test suite compares the Spark jobs with it.
_WS = r"[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]"

CITY_METRICS_SQL = r"""
WITH u AS (SELECT DISTINCT * FROM book_usage)
SELECT city, count(DISTINCT user_id) AS users, count(DISTINCT (user_id, usage_date)) AS active_days, sum(hours) AS hours,
       sum(hours) / count(DISTINCT user_id) AS hours_per_user,
       CASE WHEN sum(hours) != 0 THEN coalesce(sum(hours) FILTER (WHERE format = 'audio'), 0) / sum(hours) END AS audio_hours_share,
       count(DISTINCT (user_id, usage_date)) / count(DISTINCT user_id) AS avg_days_per_user,
       count(DISTINCT content_id) AS titles
FROM u GROUP BY 1
"""

TOPIC_WEIGHTS_SQL = r"""
WITH p AS (
  SELECT content_id,
         list_distinct(list_filter(list_transform(string_split(topics, ';'),
                       lambda x: regexp_replace(x, '^""" + _WS + "+|" + _WS + r"""+$', '', 'g')), lambda x: x != '')) AS ts
  FROM books)
SELECT content_id, unnest(CASE WHEN len(ts) > 0 THEN ts ELSE [NULL] END) AS topic,
       CASE WHEN len(ts) > 0 THEN 1.0 / len(ts) ELSE 1.0 END AS weight
FROM p
"""

FORMAT_HOURS_SQL = r"""
WITH u AS (SELECT DISTINCT * FROM book_usage)
SELECT format, count(*) AS rows, count(DISTINCT user_id) AS users, sum(hours) AS hours,
       sum(hours) / count(DISTINCT user_id) AS hours_per_user, sum(hours) / sum(sum(hours)) OVER () AS hours_share
FROM u GROUP BY 1
"""

FORMAT_OVERLAP_SQL = r"""
WITH u AS (SELECT user_id, format, strftime(usage_date, '%Y-%m') AS m FROM book_usage WHERE hours > 0),
s AS (SELECT 'all' AS scope, user_id, format FROM u UNION ALL SELECT m, user_id, format FROM u),
f AS (SELECT scope, user_id, bool_or(format = 'text') AS t, bool_or(format = 'audio') AS a FROM s GROUP BY 1, 2),
g AS (SELECT scope, CASE WHEN t AND a THEN 'both' WHEN t THEN 'text_only' ELSE 'audio_only' END AS segment, count(*) AS users
      FROM f WHERE t OR a GROUP BY 1, 2)
SELECT scope, segment, users, users / sum(users) OVER (PARTITION BY scope) AS share FROM g
"""

ACTIVE_USERS_SQL = r"""
WITH d AS (SELECT DISTINCT user_id, usage_date FROM book_usage WHERE hours > 0),
dau AS (SELECT usage_date AS day, count(*) AS dau FROM d GROUP BY 1),
wau AS (SELECT date_trunc('week', usage_date) AS w, count(DISTINCT user_id) AS wau FROM d GROUP BY 1),
mau AS (SELECT date_trunc('month', usage_date) AS m, count(DISTINCT user_id) AS mau FROM d GROUP BY 1)
SELECT dau.day, dau.dau, wau.wau, mau.mau, dau.dau / mau.mau AS stickiness
FROM dau JOIN wau ON wau.w = date_trunc('week', dau.day) JOIN mau ON mau.m = date_trunc('month', dau.day)
"""

TITLE_POPULARITY_SQL = r"""
WITH u AS (SELECT DISTINCT * FROM book_usage),
p AS (SELECT format, content_id, count(DISTINCT user_id) AS users, sum(hours) AS hours FROM u WHERE hours > 0 GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY format ORDER BY users DESC, hours DESC, content_id) AS rk FROM p QUALIFY rk <= 10)
SELECT r.format, CAST(r.rk AS INTEGER) AS rank, r.content_id, b.title, b.author_name, r.users, r.hours
FROM r LEFT JOIN books b ON b.content_id = r.content_id
"""

AUTHOR_SHARE_SQL = r"""
WITH u AS (SELECT DISTINCT * FROM book_usage),
j AS (SELECT u.*, regexp_replace(b.author_name, '^""" + _WS + "+|" + _WS + r"""+$', '', 'g') AS author
      FROM u LEFT JOIN books b ON b.content_id = u.content_id)
SELECT author AS author_name, count(DISTINCT user_id) AS users, sum(hours) AS hours,
       sum(hours) / sum(sum(hours)) OVER () AS hours_share,
       CASE WHEN sum(hours) != 0 THEN sum(CASE WHEN format = 'audio' THEN hours ELSE 0 END) / sum(hours) END AS audio_share
FROM j GROUP BY 1
"""

USER_CITY_SAMPLES_SQL = r"""
WITH u AS (SELECT DISTINCT * FROM book_usage),
o AS (SELECT user_id, city, count(*) AS rows, sum(hours) AS hours, sum(sessions) AS sessions,
             count(DISTINCT usage_date) AS days FROM u WHERE city IS NOT NULL GROUP BY 1, 2)
SELECT user_id, city, rows, hours, CAST(sessions AS BIGINT) AS sessions, days,
       count(*) OVER (PARTITION BY user_id) AS cities, count(*) OVER (PARTITION BY user_id) > 1 AS overlap
FROM o
"""

PLATFORM_ACTIVITY_SQL = r"""
WITH u AS (SELECT * EXCLUDE (platform), lower(regexp_replace(platform, '^""" + _WS + "+|" + _WS + r"""+$', '', 'g')) AS platform
           FROM (SELECT DISTINCT * FROM book_usage)),
g AS (SELECT platform, CASE WHEN grouping(format) = 1 THEN 'all' ELSE format END AS format,
             count(*) AS rows, count(DISTINCT user_id) AS users, sum(hours) AS hours, sum(sessions) AS sessions
      FROM u GROUP BY GROUPING SETS ((platform, format), (platform)))
SELECT platform, format, rows, users, hours, CAST(sessions AS BIGINT) AS sessions, hours / users AS hours_per_user,
       hours / nullif(sum(hours) OVER (PARTITION BY format), 0) AS hours_share
FROM g
"""

ALSO_READ_SQL = r"""
WITH u AS (SELECT DISTINCT user_id, content_id FROM book_usage WHERE hours > 0),
n AS (SELECT content_id, count(*) AS n FROM u GROUP BY 1),
p AS (SELECT a.content_id, b.content_id AS related_id, count(*) AS shared
      FROM u a JOIN u b ON a.user_id = b.user_id AND a.content_id != b.content_id GROUP BY 1, 2 HAVING count(*) >= 5),
s AS (SELECT p.*, shared / (x.n + y.n - shared) AS similarity FROM p JOIN n x USING (content_id) JOIN n y ON y.content_id = p.related_id),
r AS (SELECT *, row_number() OVER (PARTITION BY content_id ORDER BY similarity DESC, shared DESC, related_id) AS rank FROM s)
SELECT r.content_id, r.rank::INTEGER AS rank, r.related_id, b.title AS related_title, r.shared, r.similarity
FROM r LEFT JOIN books b ON b.content_id = r.related_id WHERE r.rank <= 5
"""
