"""Reader and buyer jobs against equivalent SQL and brute-force versions, on the regular and the odd tables."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators.bootstrap import bootstrap_intervals
from marketlens.operators.drivers import change_drivers
from marketlens.operators.funding import cumulative_cashflow
from marketlens.operators.ordered import rank_scores
from marketlens.operators.spread import quartiles, unusual_values, value_summaries
from marketlens.plans import books, buyers, readers, tickets
from tests.duckdb_check import assert_same, duckdb_rows

CASES = [
    (readers.book_usage_ingest, readers.CLEAN_USAGE_SQL),
    (readers.reader_cohort_retention, readers.READER_RETENTION_SQL),
    (readers.audiobook_completion, readers.COMPLETION_SQL),
    (buyers.ticket_revenue_drivers, buyers.REVENUE_DRIVERS_SQL),
    (buyers.buyer_rfm_segments, buyers.BUYER_SEGMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), sql, base)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_usage_ingest_accounts_for_every_delivered_row(spark, data_root, folder, tmp_path):
    base = f"{data_root}/{folder}"
    paths = readers.usage_ingest_job(spark, base, str(tmp_path))
    counts = spark.read.parquet(paths["counts"]).first()
    (delivered, distinct, bad), = duckdb_rows(
        "SELECT count(*), count(DISTINCT usage_id), count(DISTINCT usage_id) FILTER (WHERE NOT coalesce(hours BETWEEN 0 AND 24, false)) FROM book_usage", base
    )[1]
    assert (counts.delivered_rows, counts.dropped_copies, counts.bad_rows, counts.rows) == (delivered, delivered - distinct, bad, distinct - bad)
    assert spark.read.parquet(paths["quarantine"]).count() == bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_autumn_choices(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    expected = {r[0]: r[1:] for r in duckdb_rows(buyers.SEASON_CHOICES_SQL, base)[1]}
    got = buyers.autumn_preference_test(spark, base).collect()
    assert {r.event_type_main: (r.n_a, r.x_a, r.n_b, r.x_b) for r in got} == expected
    p_values = sorted(r.p_value for r in got if r.p_value is not None)
    for r in got:
        p = (r.x_a + r.x_b) / (r.n_a + r.n_b)
        if not r.n_a or not r.n_b or p == 1:
            assert r.z is None and r.p_holm is None and r.rose is None
            continue
        z = (r.x_b / r.n_b - r.x_a / r.n_a) / math.sqrt(p * (1 - p) * (1 / r.n_a + 1 / r.n_b))
        assert r.z == pytest.approx(z) and r.p_value == pytest.approx(math.erfc(z / math.sqrt(2)) / 2, rel=1e-5)
        holm = max(min(1, (len(p_values) - i) * v) for i, v in enumerate(p_values) if v <= r.p_value)
        assert r.p_holm == pytest.approx(holm) and r.rose == (r.p_holm < 0.05)


def rank_range(values, x):
    return np.searchsorted(values, x, "left") + 1, np.searchsorted(values, x, "right")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_value_spread(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    sql = "WITH " + tickets.RUB_ORDERS_CTE + " SELECT service_name, total_rub FROM orub WHERE total_rub IS NOT NULL"
    values = defaultdict(list)
    for seller, value in duckdb_rows(sql, base)[1]:
        values[seller].append(value)
    got = {r.service_name: r for r in buyers.seller_order_value_spread(spark, base).collect()}
    assert set(got) == set(values)
    for seller, found in values.items():
        r, found = got[seller], np.sort(found)
        check_spread(r, found, r.orders, r.low_orders, r.high_orders)


def check_spread(r, found, rows, low, high):
    assert rows == len(found) and r.q1 <= r.median <= r.q3
    for share, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
        first, last = rank_range(found, q)
        wanted, slack = math.ceil(share * len(found)), max(1, 0.005 * len(found))
        assert first <= last and first - slack <= wanted <= last + slack
    step = 1.5 * (r.q3 - r.q1)
    assert (r.lower_fence, r.upper_fence) == (pytest.approx(r.q1 - step), pytest.approx(r.q3 + step))
    assert (low, high) == ((found < r.lower_fence).sum(), (found > r.upper_fence).sum())
    assert r.unusual_share == pytest.approx((low + high) / rows)


def test_merged_summaries_keep_their_rank_bound(spark):
    df = spark.range(200_000, numPartitions=8).select((F.col("id") % 31).alias("day"), F.when(F.col("id") % 1000 != 0, "big").alias("g"), F.exp(F.randn(3)).alias("v"))
    df = df.union(spark.createDataFrame([(1, "one", 5.0), (2, "gap", None)], "day long, g string, v double")).cache()
    summaries = value_summaries(df, ["g", "day"], "v").cache()
    assert summaries.count() == 31 + 25 + 1 or summaries.where("g is null").count() > 1
    got = {r.g: r for r in unusual_values(df, summaries, ["g"], "v").collect()}
    values = df.where("v is not null").toPandas()
    assert set(got) == {"big", None, "one"}
    for g, r in got.items():
        found = np.sort(values[values.g.isna() if g is None else values.g == g].v.to_numpy())
        check_spread(r, found, r.rows, r.low_rows, r.high_rows)
    some = quartiles(summaries.where("day < 7"), ["g"]).where("g = 'big'").first()
    week = np.sort(values[(values.g == "big") & (values.day < 7)].v)
    assert some.rows == len(week) and abs(np.searchsorted(week, some.median) / len(week) - 0.5) < 0.005


def share_below(values, x):
    return (values < x).mean(), (values <= x).mean()


def check_interval(values, statistic, low, high, rng):
    """The ends lie where resampling with replacement puts the 2.5th and 97.5th percentiles, give or take."""
    draws = statistic(rng.choice(values, (20_000, len(values))), axis=1)
    slack = 1e-9 * np.abs(values).max()
    assert (draws <= low + slack).mean() >= 0.005 and (draws < low - slack).mean() <= 0.055, (statistic, len(values))
    assert (draws <= high + slack).mean() >= 0.945 and (draws < high - slack).mean() <= 0.995, (statistic, len(values))


def test_intervals_agree_with_resampling(spark):
    rng = np.random.default_rng(5)
    groups = {"skewed": rng.lognormal(1, 1.5, 400), "smallest": rng.normal(50, 9, 30), "tied": rng.choice([1.0, 2.0, 3.0], 200, p=[0.3, 0.4, 0.3]), "same": np.full(40, 7.0)}
    few = {"few": rng.normal(size=29), None: rng.normal(size=31)}
    rows = [(i, g, float(v)) for i, (g, v) in enumerate((g, v) for g, found in (groups | few).items() for v in found)]
    df = spark.createDataFrame([*rows, (10**6, "few", None)], "u long, g string, v double")
    got = {(r.g, r.statistic): r for r in bootstrap_intervals(df, "u", "v", ["g"]).collect()}
    again = {(r.g, r.statistic): r for r in bootstrap_intervals(df.orderBy(F.rand(1)), "u", "v", ["g"]).collect()}
    assert len(got) == 12
    for (g, statistic), r in got.items():
        values = (groups | few)[g]
        function = {"mean": np.mean, "median": np.median}[statistic]
        assert (r.units, r.value) == (len(values), pytest.approx(function(values)))
        if g == "few":
            assert r.low is None and r.high is None
            continue
        assert (r.low, r.high) == (pytest.approx(again[g, statistic].low), pytest.approx(again[g, statistic].high))
        check_interval(values, function, r.low, r.high, rng)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reader_hours_intervals(spark, data_root, folder):
    base, rng = f"{data_root}/{folder}", np.random.default_rng(6)
    hours = defaultdict(list)
    for city, value in duckdb_rows("SELECT city, hours FROM (" + books.USER_CITY_SAMPLES_SQL + ") WHERE NOT overlap", base)[1]:
        hours[city].append(value)
    got = readers.reader_hours_intervals(spark, base).collect()
    assert {(r.city, r.statistic) for r in got} == {(c, s) for c in hours for s in ("mean", "median")}
    for r in got:
        values, function = np.array(hours[r.city]), {"mean": np.mean, "median": np.median}[r.statistic]
        assert (r.users, r.value) == (len(values), pytest.approx(function(values)))
        assert (r.low is None) == (len(values) < 30)
        if r.low is not None and len(values) <= 2000:
            check_interval(values, function, r.low, r.high, rng)


def test_drivers_add_up_over_gaps(spark):
    rows = [("2024-01-05", "a", 10.0), ("2024-01-06", "a", 20.0), ("2024-01-07", None, 6.0), ("2024-02-01", "a", 40.0), ("2024-02-09", "b", 5.0), ("2024-04-01", "b", 8.0)]
    df = spark.createDataFrame([(dt.date.fromisoformat(d), c, v) for d, c, v in rows], "d date, c string, v double")
    got = {(r.period.month, r.c): r for r in change_drivers(df, "d", "c", "v").collect()}
    assert set(got) == {(2, "a"), (2, "b"), (2, None), (3, "a"), (3, "b"), (4, "b")}
    for r in got.values():
        assert r.volume_effect + r.preference_effect + r.value_effect == pytest.approx(r.change)
    february = got[2, "a"]  # 2 of 3 orders at 15 become 1 of 2 at 40
    assert tuple(february)[2:] == pytest.approx((40, 10, -1 * 2 / 3 * 15, 2 * (1 / 2 - 2 / 3) * 15, 2 * 1 / 2 * 25))
    assert change_drivers(df.where("false"), "d", "c", "v").count() == 0


def test_scores_of_tied_values(spark):
    values = [None, 1, 1, 1, 1, 2, 3, 3, 9, 10, 11]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    known = [v for v in values if v is not None]
    got = sorted(((r.v, r.s) for r in rank_scores(df, {"s": F.col("v")}).collect() if r.v is not None))
    assert got == [(v, 1 + 5 * sum(w < v for w in known) // len(known)) for v in known]


def test_cash_flow_by_quarter(spark):
    flows = [("2020-02-03", -5.0), ("2020-03-31", -1.0), ("2020-11-01", 6.5), (None, 9.0)]
    df = spark.createDataFrame([(d and dt.date.fromisoformat(d), v) for d, v in flows], "d date, v double")
    got = [(r.d.month, r.net, r.balance, r.payback) for r in cumulative_cashflow(df, "d", "v", grain="quarter").orderBy("d").collect()]
    assert got == [(1, -6, -6, False), (4, 0, -6, False), (7, 0, -6, False), (10, 6.5, 0.5, True)]
