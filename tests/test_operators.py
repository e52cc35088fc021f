"""Golden cases and properties of the generic operators on small hand-built inputs."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from marketlens.functions.text import category_key, locality_key, round_type_key
from marketlens.operators.clean import bucketize, deduplicate, filter_rows, handle_outliers, split_values
from marketlens.operators.core import with_share
from marketlens.operators.funding import cumulative_cashflow
from marketlens.operators.graph import ultimate_parents
from marketlens.operators.inference import adjust_p_values, independence_test, proportion_test, rank_sum_test, t_test
from marketlens.operators.marts import box_summary, histogram
from marketlens.operators.ordered import quantiles, sequence_within
from marketlens.operators.preferences import preference_shift, promotion_targets, user_preferences
from marketlens.operators.usage import cohort_retention, lifetime_value, sessions


def approx(a, b, tol=1e-6):
    return a is not None and abs(a - b) <= tol * max(1.0, abs(b))


def test_grand_total_leaves_rows_in_their_tasks(spark):
    df = spark.range(0, 100, 1, 4).withColumn("share", F.lit("old"))
    got = with_share(df, "id", many=True).withColumn("task", F.spark_partition_id()).collect()
    assert [r.share for r in sorted(got)] == pytest.approx([i / 4950 for i in range(100)])
    assert len({r.task for r in got}) > 1
    assert with_share(df.where("id < 0"), "id", many=True).count() == 0


def test_quantiles_match_numpy_with_nulls_ties_and_null_groups(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), None if rng.random() < 0.1 else float(rng.randint(0, 40))) for _ in range(2000)]
    rows += [("one", 5.0), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}, count_name="n").collect()}
    for g in ["a", "b", None, "one"]:
        vals = [v for k, v in rows if k == g and v is not None]
        exp = np.percentile(vals, [25, 50, 75])
        assert got[g].n == len(vals)
        assert [got[g].q1, got[g].med, got[g].q3] == pytest.approx(list(exp))
    assert "empty" not in got


def test_quantiles_small_buckets_still_exact(spark):
    vals = [float(x) for x in range(1, 1001)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    r = quantiles(df, [], "v", {"p10": 0.1, "p90": 0.9}, buckets=7).first()
    assert r.p10 == pytest.approx(np.percentile(vals, 10))
    assert r.p90 == pytest.approx(np.percentile(vals, 90))


def test_sequence_within_stitches_buckets(spark):
    rows = [(1, i, i * 7) for i in range(30)] + [(2, 0, 3), (None, 0, 1), (None, 1, 2)]
    df = spark.createDataFrame(rows, "k int, id int, t int")
    out = sequence_within(df, ["k"], ["t", "id"], F.floor(F.col("t") / 20), carry=["t"], sums=["id"]).collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r.k, []).append(r)
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (r.t, r.id))
        for i, r in enumerate(rs):
            assert r.seq == i + 1
            assert r.prev_t == (rs[i - 1].t if i else None)
            assert r.next_t == (rs[i + 1].t if i + 1 < len(rs) else None)
            assert r.cum_id == sum(x.id for x in rs[: i + 1])
            assert r.is_last == (i == len(rs) - 1)


def test_welch_t_test_golden(spark):
    # made-up samples with a known answer
    a, b = [1, 2, 3, 4, 5], [2, 4, 6, 8, 10, 12]
    df = spark.createDataFrame([("a", float(x)) for x in a] + [("b", float(x)) for x in b], "g string, v double")
    r = t_test(df, "g", "v", "a", "b").first()
    assert r.t == pytest.approx(-2.376354, abs=1e-6)
    assert r.df == pytest.approx(6.972256, abs=1e-6)
    assert r.p_value == pytest.approx(0.049284, abs=1e-6)
    swapped = t_test(df, "g", "v", "b", "a").first()
    assert swapped.t == pytest.approx(-r.t)


def test_t_test_constant_and_tiny_groups_give_nulls(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 1.0), ("b", 1.0), ("c", 3.0)], "g string, v double")
    assert t_test(df, "g", "v", "a", "b").first().t is None
    assert t_test(df, "g", "v", "a", "c").first().p_value is None


def test_rank_sum_golden(spark):
    a, b = [1, 2, 3, 4, 5], [2, 4, 6, 8, 10, 12]
    df = spark.createDataFrame([("a", float(x)) for x in a] + [("b", float(x)) for x in b], "g string, v double")
    r = rank_sum_test(df, "g", "v", "a", "b").first()
    assert r.u == pytest.approx(5.0)
    assert r.z == pytest.approx(-1.742393, abs=1e-6)
    assert r.p_value == pytest.approx(0.081440, abs=1e-6)
    less = rank_sum_test(df, "g", "v", "a", "b", alternative="less").first()
    assert less.z == pytest.approx(r.z) and less.p_value == pytest.approx(r.p_value / 2)
    assert rank_sum_test(df, "g", "v", "a", "b", alternative="greater").first().p_value > 0.95


def test_proportion_and_chi_square_agree_on_2x2(spark):
    rows = [("a", True)] * 30 + [("a", False)] * 70 + [("b", True)] * 45 + [("b", False)] * 55
    df = spark.createDataFrame(rows, "g string, ok boolean")
    z = proportion_test(df, "g", "ok", "a", "b").first()
    assert z.z == pytest.approx(-2.190890, abs=1e-6)
    assert z.p_value == pytest.approx(0.028460, abs=1e-6)
    assert proportion_test(df, "g", "ok", "a", "b", alternative="less").first().p_value == pytest.approx(0.014230, abs=1e-6)
    chi = independence_test(df, "g", "ok").first()
    assert chi.chi2 == pytest.approx(4.8, abs=1e-9)
    assert chi.dof == 1
    assert chi.p_value == pytest.approx(0.028460, abs=1e-6)
    assert chi.cramers_v == pytest.approx(0.154919, abs=1e-6)
    assert chi.chi2 == pytest.approx(z.z ** 2)


def test_adjusted_p_values_golden(spark):
    df = spark.createDataFrame([("x", 0.01), ("y", 0.03), ("z", 0.04), ("w", None)], "k string, p double")
    got = {r.k: r for r in adjust_p_values(df, "p", tie="k").collect()}
    assert [got[k].p_bonferroni for k in "xyz"] == pytest.approx([0.03, 0.09, 0.12])
    assert [got[k].p_holm for k in "xyz"] == pytest.approx([0.03, 0.06, 0.06])
    assert [got[k].p_bh for k in "xyz"] == pytest.approx([0.03, 0.04, 0.04])
    assert got["w"].p_holm is None


def test_box_summary_and_outliers_golden(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]] + [(None,)], "v double")
    box = box_summary(df, "v").first()
    assert (box.q1, box.median, box.q3) == (2.0, 3.0, 4.0)
    assert (box.whisker_low, box.whisker_high, box.outliers) == (1.0, 4.0, 1)
    flagged = {r.v: r for r in handle_outliers(df, "v").collect()}
    assert flagged[100.0].is_outlier and flagged[100.0].clipped == 7.0
    assert flagged[None].is_outlier is None and flagged[None].clipped is None


def test_cashflow_payback_golden(spark):
    df = spark.createDataFrame([(2001, -100.0), (2002, 40.0), (2003, 70.0)], "y int, v double")
    got = {r.y: r for r in cumulative_cashflow(df, "y", "v").collect()}
    assert [got[y].balance for y in (2001, 2002, 2003)] == pytest.approx([-100.0, -60.0, 10.0])
    assert [got[y].payback for y in (2001, 2002, 2003)] == [False, False, True]


def test_quantile_sums_cover_the_rows_with_a_value(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, float(rng.randint(1, 30))]), rng.choice([None, rng.randint(0, 5)]))
            for _ in range(1500)]
    df = spark.createDataFrame(rows, "g string, v double, w int")
    got = {r.g: r for r in quantiles(df, ["g"], "v", {"med": 0.5}, count_name="n",
                                     sums={"w_sum": F.col("w"), "w_n": F.col("w").isNotNull().cast("long")}).collect()}
    for g in ["a", "b", None]:
        kept = [(v, w) for k, v, w in rows if k == g and v is not None]
        assert got[g].n == len(kept)
        assert got[g].med == pytest.approx(float(np.percentile([v for v, _ in kept], 50)))
        assert got[g].w_sum == sum(w for _, w in kept if w is not None)
        assert got[g].w_n == sum(1 for _, w in kept if w is not None)


def test_cohort_retention_golden(spark):
    d0 = dt.date(2024, 1, 1)
    rows = [(1, d0), (1, d0 + dt.timedelta(days=2)), (2, d0)]
    df = spark.createDataFrame(rows, "u int, d date")
    got = {r.age: r.retention for r in cohort_retention(df, "u", "d", "day").collect()}
    assert got == {0: 1.0, 1: 0.0, 2: 0.5}


def test_cohorts_match_brute_force_with_a_heavy_user_and_odd_rows(spark):
    rng = random.Random(11)
    d0 = dt.date(2024, 1, 1)
    rows = [(0, d0 + dt.timedelta(days=rng.randint(0, 60)), float(rng.randint(1, 9))) for _ in range(600)]
    rows += [(u, d0 + dt.timedelta(days=rng.randint(0, 60)), rng.choice([None, float(rng.randint(1, 9))]))
             for u in range(1, 40) for _ in range(rng.randint(1, 6))]
    rows += [(None, d0, 5.0), (7, None, 3.0), (rows[0][0], rows[0][1], rows[0][2])]
    df = spark.createDataFrame(rows, "u int, d date, r double")

    kept = [(u, d, r) for u, d, r in rows if u is not None and d is not None]
    week = {(u, (d - dt.timedelta(days=d.weekday()))) for u, d, _ in kept}
    first = {}
    for u, w in week:
        first[u] = min(first.get(u, w), w)
    last = max(w for _, w in week)
    size, active, revenue = {}, {}, {}
    for u, w in week:
        c = first[u]
        size[c] = size.get(c, 0) + (w == c)
        active[(c, (w - c).days // 7)] = active.get((c, (w - c).days // 7), 0) + 1
    for u, d, r in kept:
        c, w = first[u], d - dt.timedelta(days=d.weekday())
        if r is not None:
            revenue[(c, (w - c).days // 7)] = revenue.get((c, (w - c).days // 7), 0.0) + r
    expected = {(c, a) for c in size for a in range((last - c).days // 7 + 1)}

    ret = {(r.cohort, r.age): r for r in cohort_retention(df, "u", "d", "week").collect()}
    assert set(ret) == expected
    for (c, a), r in ret.items():
        assert r.cohort_size == size[c]
        assert r.retention == pytest.approx(active.get((c, a), 0) / size[c])

    ltv = {(r.cohort, r.age): r for r in lifetime_value(df, "u", "d", "r", "week").collect()}
    assert set(ltv) == expected
    for (c, a), r in ltv.items():
        cum = sum(revenue.get((c, x), 0.0) for x in range(a + 1))
        assert r.revenue == pytest.approx(revenue.get((c, a), 0.0))
        assert r.ltv == pytest.approx(cum / size[c])


def test_preference_shift_golden(spark):
    ts = dt.datetime
    rows = [("x", ts(2024, 1, 2))] * 3 + [("y", ts(2024, 1, 2))] + [("y", ts(2024, 2, 2))] * 2 + [("z", ts(2024, 2, 2))] * 2
    df = spark.createDataFrame(rows, "c string, t timestamp_ntz")
    got = {r.c: r for r in preference_shift(df, "c", "t", ("2024-01-01", "2024-02-01"), ("2024-02-01", "2024-03-01")).collect()}
    assert got["x"].share_change == pytest.approx(-0.75)
    assert got["y"].share_change == pytest.approx(0.25)
    assert got["z"].share_change == pytest.approx(0.5)
    assert got["z"].rank_before is None


def test_promotion_lift_golden(spark):
    rows = [("mobile", "x")] * 30 + [("mobile", "y")] * 10 + [("desktop", "x")] * 20 + [("desktop", "y")] * 40
    df = spark.createDataFrame(rows, "a string, c string")
    got = {(r.a, r.c): r for r in promotion_targets(df, "a", "c", min_rows=1, k=2).collect()}
    assert got[("mobile", "x")].lift == pytest.approx(1.5)
    assert got[("desktop", "y")].lift == pytest.approx(4 / 3)
    assert got[("mobile", "x")].rank == 1


def test_user_preferences_ties_go_to_smallest(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c")], "u int, c string")
    got = {r.u: r for r in user_preferences(df, "u", "c").collect()}
    assert got[1].favourite == "a" and got[1].favourite_share == 0.5 and got[1].types == 2


def test_sessions_split_strictly_longer_than_gap(spark):
    t0 = dt.datetime(2024, 6, 1, 23, 50)
    rows = [
        ("u", 1, t0),
        ("u", 2, t0 + dt.timedelta(minutes=30)),  # exactly the gap: same session, crosses midnight
        ("u", 3, t0 + dt.timedelta(minutes=61)),  # 31 minutes later: new session
        ("u", 4, t0 + dt.timedelta(minutes=61)),  # same instant, ordered by id
        ("v", 5, t0),
    ]
    df = spark.createDataFrame(rows, "u string, id int, t timestamp_ntz")
    got = sorted((r.u, r.session_no, r.events) for r in sessions(df, "u", "t", "id", 30 * 60).collect())
    assert got == [("u", 1, 2), ("u", 2, 2), ("v", 1, 1)]


def test_sessions_match_brute_force_with_a_heavy_user(spark):
    rng = random.Random(5)
    t0 = dt.datetime(2024, 6, 1, 22, 0)
    rows, i = [], 0
    for u, n in (("heavy", 800), ("a", 30), ("b", 5)):
        for _ in range(n):
            i += 1
            rows.append((u, i, t0 + dt.timedelta(minutes=rng.choice([0, 1, 29, 30, 31, 45]) * rng.randint(0, 40))))
    rows += [(None, 10_001, t0), ("a", 10_002, None)]
    df = spark.createDataFrame(rows, "u string, id int, t timestamp_ntz")

    expected = {}
    for u in ("heavy", "a", "b"):
        events = sorted((t, k) for uu, k, t in rows if uu == u and t is not None)
        no, prev = 0, None
        for t, _ in events:
            if prev is None or t - prev > dt.timedelta(minutes=30):
                no += 1
                expected[(u, no)] = [t, t, 0]
            s = expected[(u, no)]
            s[1], s[2] = t, s[2] + 1
            prev = t
    got = {(r.u, r.session_no): [r.session_start, r.session_end, r.events] for r in sessions(df, "u", "t", "id", 30 * 60).collect()}
    assert got == expected


def test_ultimate_parents_chains_and_cycles(spark):
    edges = [(1, 2), (2, 3), (3, 10), (4, 5), (5, 4), (6, 4), (7, 7)]
    df = spark.createDataFrame(edges, "c long, o long")
    got = {r.c: (r.root_id, r.depth) for r in ultimate_parents(df, "c", "o").collect()}
    assert got[1] == (10, 3) and got[2] == (10, 2) and got[3] == (10, 1)
    assert got[4] == (None, 2) and got[5] == (None, 2)
    assert got[6] == (None, 3)
    assert got[7] == (None, 1)


def test_histogram_last_bin_holds_max_and_empty_bins_listed(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,)], "v double")
    got = {r.bin: r.ads for r in histogram(df, "v", 5).collect()}
    assert got == {1: 2, 2: 0, 3: 0, 4: 0, 5: 1}
    same = histogram(spark.createDataFrame([(3.0,), (3.0,)], "v double"), "v", 4).collect()
    assert {r.bin: r.ads for r in same} == {1: 2, 2: 0, 3: 0, 4: 0}


def test_split_values_weights_sum_to_one(spark):
    # made-up topic lists with repeats, blanks and a no-break space
    df = spark.createDataFrame([(1, "a; b;a"), (2, " ; "), (3, None), (4, "c")], "id int, t string")
    rows = split_values(df, "t", ";", "topic").collect()
    got = {}
    for r in rows:
        got.setdefault(r.id, []).append((r.topic, r.weight))
    assert sorted(got[1]) == [("a", 0.5), ("b", 0.5)]
    assert got[2] == [(None, 1.0)] and got[3] == [(None, 1.0)]


def test_filter_rows_first_failed_rule_and_null_fails(spark):
    df = spark.createDataFrame([(1, 5.0), (2, -1.0), (3, None)], "id int, v double")
    rules = [("positive", F.col("v") > 0), ("small", F.col("v") < 10)]
    got = {r.id: r.failed_rule for r in filter_rows(df, rules, keep_rejected=True).collect()}
    assert got == {1: None, 2: "positive", 3: "positive"}


def test_text_keys(spark):
    raw = ["Web", " web ", "games  video", "GAMES_video", "", None, "e_commerce"]
    df = spark.createDataFrame([(x,) for x in raw], "c string")
    once = [r[0] for r in df.select(category_key("c")).collect()]
    assert once == ["web", "web", "games_video", "games_video", None, None, "e_commerce"]
    twice = [r[0] for r in df.select(category_key(category_key("c"))).collect()]
    assert twice == once
    t = spark.createDataFrame([(" Series A ",), ("debt  financing",)], "c string")
    assert [r[0] for r in t.select(round_type_key("c")).collect()] == ["series-a", "debt-financing"]
    loc = spark.createDataFrame([("Озёрный ",)], "c string")
    assert loc.select(locality_key("c")).first()[0] == "Озерный"


def test_bucketize_open_ended(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (9.0,), (None,)], "v double")
    got = [r[0] for r in df.select(bucketize("v", [3, 5], ["lo", "mid", "hi"])).collect()]
    assert got == ["lo", "mid", "hi", None]


def test_deduplicate_keeps_latest_and_is_idempotent(spark):
    rows = [(1, 1, "old"), (1, 2, "new"), (2, 1, "only"), (2, 1, "only")]
    df = spark.createDataFrame(rows, "k int, ts int, v string")
    once = deduplicate(df, ["k"], [F.col("ts")])
    assert sorted((r.k, r.v) for r in once.collect()) == [(1, "new"), (2, "only")]
    twice = deduplicate(once, ["k"], [F.col("ts")])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert math.isclose(df.distinct().count(), 3)


def test_durations_ignore_the_session_time_zone(spark):
    from marketlens.functions.calendar import seconds_between

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        # made-up events on the night the clocks change
        t0 = dt.datetime(2024, 3, 31, 1, 50)
        rows = [("u", 1, t0), ("u", 2, t0 + dt.timedelta(minutes=70))]
        df = spark.createDataFrame(rows, "u string, id int, t timestamp_ntz")
        pair = spark.createDataFrame([(t0, t0 + dt.timedelta(minutes=70))], "a timestamp_ntz, b timestamp_ntz")
        assert pair.select(seconds_between("a", "b")).first()[0] == 4200.0
        got = sorted((r.session_no, r.events) for r in sessions(df, "u", "t", "id", 30 * 60).collect())
        assert got == [(1, 1), (2, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
