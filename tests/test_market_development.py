"""Regression, survival, reach, related titles and table references against brute-force versions."""

import datetime as dt
import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import core, explore
from marketlens.operators.explore import find_references
from marketlens.operators.reach import daily_summaries, rolling_reach
from marketlens.operators.regression import least_squares
from marketlens.operators.related import related_items
from marketlens.operators.resale import resale_index
from marketlens.operators.spelling import near_spellings
from marketlens.operators.survival import time_to_event
from marketlens.plans import database_map, realty_trends, tickets
from marketlens.session import reliable_checkpoint
from tests.duckdb_check import duckdb_rows


def ols(x, y):
    x = np.column_stack([np.ones(len(y)), x])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    left = y - x @ beta
    variance = left @ left / (len(y) - x.shape[1])
    return beta, np.sqrt(variance * np.diag(np.linalg.inv(x.T @ x))), 1 - left @ left / ((y - y.mean()) ** 2).sum()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_factors_equal_a_direct_solution(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    sql = "WITH" + realty_trends._ADS + " SELECT area_group, ln(total_area), rooms, floor, year(first_day_exposition) - 2014, ln(last_price) FROM ads"
    rows = [r for r in duckdb_rows(sql, base)[1] if None not in r]
    got = {(r.area_group, r.term): r for r in realty_trends.flat_price_factors(spark, base).collect()}
    terms = ["intercept", "ln_area", "rooms", "floor", "year"]
    groups = {r[0] for r in rows}
    assert set(got) == {(g, t) for g in groups for t in terms}
    for group in groups:
        data = np.array([r[1:] for r in rows if r[0] == group], float)
        beta, errors, r2 = ols(data[:, :-1], data[:, -1])
        for i, term in enumerate(terms):
            r = got[group, term]
            assert (r.ads, r.coefficient, r.std_error, r.r2) == (len(data), pytest.approx(beta[i]), pytest.approx(errors[i]), pytest.approx(r2))
            assert r.t == pytest.approx(beta[i] / errors[i])


def test_undetermined_fits_are_null(spark):
    rng = np.random.default_rng(0)
    rows = [("few", float(i), float(i * i), 1.0 + i) for i in range(3)]
    rows += [("dependent", a, 2 * a + 1, a + b) for a, b in rng.normal(size=(50, 2)).tolist()]
    rows += [("constant", a, 5.0, b) for a, b in rng.normal(size=(50, 2)).tolist()]
    rows += [("exact", a, b, 3 + 2 * a - b) for a, b in rng.normal(size=(50, 2)).tolist()] + [("exact", None, 1.0, 1.0), (None, None, None, None)]
    df = spark.createDataFrame(rows, "g string, a double, b double, y double")
    got = {(r.g, r.term): r for r in least_squares(df, F.col("y"), {"a": F.col("a"), "b": F.col("b")}, ["g"]).collect()}
    assert len(got) == 12
    for group, n in (("few", 3), ("dependent", 50), ("constant", 50)):
        assert all(tuple(got[group, t])[1:] == (n, t, None, None, None, None) for t in ("intercept", "a", "b"))
    assert [got["exact", t].coefficient for t in ("intercept", "a", "b")] == pytest.approx([3, 2, -1])
    assert got["exact", "a"].t is None and got["exact", "a"].rows == 50 and got["exact", "a"].r2 == 1


def test_related_items_with_a_user_of_everything(spark, monkeypatch):
    monkeypatch.setattr("marketlens.operators.related.BLOCK", 7)
    rng = np.random.default_rng(1)
    uses = {(int(u), int(i)) for u, i in zip(rng.integers(0, 60, 900), rng.zipf(1.4, 900) % 50, strict=True)}
    uses |= {(u, i) for u in (100, 101) for i in range(50)}  # they use everything
    users = {i: {u for u, j in uses if i == j} for _, i in uses}
    expected = {}
    for a, b in combinations(users, 2):
        shared = len(users[a] & users[b])
        if shared >= 4:
            similarity = shared / len(users[a] | users[b])
            expected.setdefault(a, []).append((-similarity, -shared, b))
            expected.setdefault(b, []).append((-similarity, -shared, a))
    df = spark.createDataFrame([*uses, *list(uses)[:90], (None, 1), (1, None)], "user long, item long")
    got = Counter((r["item"], r["rank"], r.related, r.shared, round(r.similarity, 9)) for r in related_items(df, "user", "item", 4, 3).collect())
    assert got == Counter((i, n, b, -c, round(-s, 9)) for i, found in expected.items() for n, (s, c, b) in enumerate(sorted(found)[:3], 1))
    assert related_items(df.where("false"), "user", "item").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reach_is_close_to_exact_counts(spark, data_root, folder, tmp_path):
    base = f"{data_root}/{folder}"
    orders = duckdb_rows("SELECT DISTINCT order_id, user_id, created_ts::DATE FROM ticket_orders WHERE created_ts IS NOT NULL", base)[1]
    by_day, first, last = {}, min(o[2] for o in orders), max(o[2] for o in orders)
    for _, user, day in orders:
        by_day.setdefault(day, []).append(user)
    got = {r.day: r for r in tickets.rolling_buyer_reach(spark, base, str(tmp_path)).collect()}
    assert sorted(got) == [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    for day, r in got.items():
        for n in (7, 28):
            if (day - first).days < n - 1:
                assert r[f"orders_{n}d"] is None and r[f"buyers_{n}d"] is None
                continue
            users = [u for i in range(n) for u in by_day.get(day - dt.timedelta(i), [])]
            exact = len({u for u in users if u is not None})
            assert r[f"orders_{n}d"] == len(users) and abs(r[f"buyers_{n}d"] - exact) <= max(1, 0.05 * exact)
    # Any other range is answered from the saved summaries alone.
    saved = spark.read.parquet(f"{tmp_path}/daily_buyers")
    latest = rolling_reach(saved, "day", [3]).orderBy(F.desc("day")).first()
    exact = len({u for i in range(3) for u in by_day.get(last - dt.timedelta(i), [])} - {None})
    assert abs(latest.users_3d - exact) <= max(1, 0.05 * exact)


def test_reach_over_days_without_rows(spark):
    rows = [(dt.date(2024, 1, 1), "a"), (dt.date(2024, 1, 1), "b"), (dt.date(2024, 1, 5), "a"), (None, "c")]
    summaries = daily_summaries(spark.createDataFrame(rows, "day date, user string"), "day", "user")
    got = [tuple(r)[1:] for r in rolling_reach(summaries, "day", [2]).orderBy("day").collect()]
    assert got == [(None, None), (2, 2), (0, 0), (0, 0), (1, 1)]
    assert rolling_reach(summaries.where("false"), "day", [2]).count() == 0


def test_without_unfinished_rows_survival_is_the_share_that_lasts_longer(spark):
    times = [3.0, 3.0, 5.0, 8.0, 8.0, 8.0, 13.0, 20.0]
    df = spark.createDataFrame([("all", t, True) for t in times] + [("open", 4.0, False), ("open", None, True)], "g string, t double, ended boolean")
    got = {r.g: r for r in time_to_event(df, F.col("t"), F.col("ended"), ["g"], {f"s{t}": t for t in (0, 3, 8, 100)}).collect()}
    assert [got["all"][f"s{t}"] for t in (0, 3, 8, 100)] == pytest.approx([sum(x > t for x in times) / 8 for t in (0, 3, 8, 100)])
    assert got["all"].median_time == 8 and got["open"].median_time is None and tuple(got["open"])[1:3] == (1, 1)


def distance_is_one(a, b):
    if len(a) == len(b):
        at = [i for i, (x, y) in enumerate(zip(a, b, strict=True)) if x != y]
        return len(at) == 1 or (len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_near_spellings_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abяё𝄞"), rng.integers(1, 6))) for _ in range(400)]
    counts = Counter(words)
    expected = {(*sorted((a, b), key=counts.get), min(counts[a], counts[b]), max(counts[a], counts[b]))
                for a, b in combinations(sorted(counts), 2) if distance_is_one(a, b) and counts[a] != counts[b]}
    expected |= {(b, a, counts[a], counts[a]) for a, b in combinations(sorted(counts), 2) if distance_is_one(a, b) and counts[a] == counts[b]}
    got = near_spellings(spark.createDataFrame([(w,) for w in [*words, None, ""]], "value string"), "value").collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_references_equal_a_check_of_all_column_pairs(spark, data_root):
    base = f"{data_root}/odd"
    got = {(r.child, r.parent): tuple(r)[2:] for r in database_map.database_references(spark, base).collect()}
    columns = {}
    for table in database_map.SCHEMAS:
        names, rows = duckdb_rows(f"SELECT * FROM {table}", base)
        for i, name in enumerate(names):
            values = [r[i] for r in rows]
            kinds = {type(v) for v in values if v is not None}
            if kinds in ({int}, {str}):
                columns[f"{table}.{name}"] = values
    expected = {}
    for parent, held in columns.items():
        if None in held or len(set(held)) < len(held):
            continue
        for child, values in columns.items():
            own = [v for v in values if v is not None]
            orphans = sum(v not in set(held) for v in own)
            if child != parent and type(own[0]) is type(held[0]) and orphans <= 0.05 * len(own):
                expected[child, parent] = (len(own), orphans, orphans / len(own), len(set(own) & set(held)) / len(held))
    assert got.keys() == expected.keys()
    assert all(math.isclose(x, y) for pair in expected for x, y in zip(got[pair], expected[pair], strict=True))
    assert find_references({"t": spark.createDataFrame([], "a int, b string")}).count() == 0


def fitted_index(changes):
    """Index per quarter by a direct least-squares fit of every single change; None if not linked to the first."""
    quarters = sorted({q for a, b, _ in changes for q in (a, b)})
    linked, design = {quarters[0]}, np.zeros((len(changes), len(quarters)))
    for _ in quarters:
        linked |= {q for a, b, _ in changes if {a, b} & linked for q in (a, b)}
    for i, (a, b, _) in enumerate(changes):
        design[i, quarters.index(a)], design[i, quarters.index(b)] = -1, 1
    levels = np.linalg.lstsq(design[:, 1:], np.array([c for *_, c in changes]), rcond=None)[0]
    index = dict(zip(quarters, [100, *100 * np.exp(levels)], strict=True))
    return {q: (sum(q in c[:2] for c in changes), index[q] if q in linked else None) for q in quarters}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resale_index_equals_a_direct_fit(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    changes = duckdb_rows(realty_trends.REPEATED_ADS_SQL, base)[1]
    got = {r.quarter: (r.pairs, r.price_index) for r in realty_trends.flat_resale_price_index(spark, base).collect()}
    expected = fitted_index(changes) if changes else {}
    assert got == {q: (n, index and pytest.approx(index)) for q, (n, index) in expected.items()}


def test_resale_index_of_quarters_apart(spark):
    rows = [(1, "2020-01-05", 100.0), (1, "2020-02-01", 110.0), (1, "2020-05-01", 121.0), (2, "2020-04-02", 10.0), (2, "2020-08-01", 20.0)]
    rows += [(3, "2021-01-01", 5.0), (3, "2021-04-01", 6.0), (4, "2020-01-01", 9.0), (5, "2020-01-03", 50.0), (5, "2020-07-03", 90.0)]
    df = spark.createDataFrame([(i, dt.date.fromisoformat(d), n, p) for n, (i, d, p) in enumerate(rows)], "flat int, day date, ad int, price double")
    got = {r.period: (r.pairs, r.price_index) for r in resale_index(df, "flat", "day", "ad", "price").collect()}
    changes = [((2020, 1), (2020, 4), 1.1), ((2020, 4), (2020, 7), 2), ((2021, 1), (2021, 4), 1.2), ((2020, 1), (2020, 7), 1.8)]
    expected = fitted_index([(dt.date(*a, 1), dt.date(*b, 1), math.log(c)) for a, b, c in changes])
    assert expected[dt.date(2021, 1, 1)] == (1, None)
    assert got == {q: (n, index and pytest.approx(index)) for q, (n, index) in expected.items()}
    assert resale_index(df.where("flat = 4"), "flat", "day", "ad", "price").count() == 0


def test_references_are_counted_in_tasks_of_limited_size(spark, monkeypatch):
    # 3,000 ids and one frequent name: more parts than the session's four shuffle partitions.
    monkeypatch.setattr(core, "UNITS_A_TASK", 500)
    stored = []
    monkeypatch.setattr(explore, "reliable_checkpoint", lambda df: stored.append(reliable_checkpoint(df)) or stored[-1])
    people = spark.range(3000).select("id", F.lit("a").alias("name"))
    visits = spark.range(3000).select((F.col("id") % 1500).alias("person"))
    got = find_references({"people": people, "visits": visits}).collect()
    assert [tuple(r) for r in got] == [("visits.person", "people.id", 3000, 0, 0.0, 0.5)]
    sizes = [r["count"] for r in stored[0].groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4501 and max(sizes) <= 500


def test_dashboard_repeats_orders_in_tasks_of_limited_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(core, "UNITS_A_TASK", 1000)
    base = str(tmp_path)
    orders = spark.range(2000).selectExpr(
        "id AS order_id", "concat('u', id % 1000) AS user_id", "timestamp_ntz'2024-06-01 10:00:00' AS created_ts", "timestamp_ntz'2024-06-01 11:00:00' AS loaded_at",
        "id % 2 AS event_id", "if(id % 4 < 2, 'mobile', 'desktop') AS device_type", "'rub' AS currency_code", "1D AS revenue", "1 AS tickets_count", "2D AS total", "'s' AS service_name",
    )
    events = spark.createDataFrame([(0, "concert", "north"), (1, "theatre", "south")], "event_id long, event_type_main string, region_name string")
    for name, rows in (("ticket_orders", orders), ("show_events", events), ("fx_rates", spark.createDataFrame([], database_map.SCHEMAS["fx_rates"]))):
        rows.write.parquet(f"{base}/{name}.parquet")
    sizes, dashboard = [], tickets.dashboard

    def watched(rows):
        sizes.extend(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect())
        return dashboard(rows)

    monkeypatch.setattr(tickets, "dashboard", watched)
    got = {(r.level, r.event_type_main, r.device, r.region_name): (r.orders, r.buyers) for r in tickets.ticket_dashboard_mart(spark, base, f"{base}/out").collect()}
    assert got["day", None, None, None] == (2000, 1000) and got["day_type_device", "concert", "mobile", None] == (500, 250) and len(got) == 11
    assert sum(sizes) == 2000 and max(sizes) * len(tickets.DASHBOARD_SETS) <= 2000
