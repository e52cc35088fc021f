"""Jobs without equivalent SQL, checked against brute-force pandas versions on whole tables.

Tail probabilities are recomputed independently of the library: the normal
tail with math.erfc, Student's t and chi-square tails by numerical
integration of their densities.
"""

import math

import numpy as np
import pandas as pd
import pytest

from marketlens.plans import books, realty, recommendations, tickets

FOLDERS = ["sf0.01", "odd"]


def read(data_root, folder, name):
    return pd.read_parquet(f"{data_root}/{folder}/{name}.parquet")


def t_two_sided(t, dof):
    x = np.linspace(0.0, abs(t), 20001)
    log_c = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - 0.5 * math.log(dof * math.pi)
    pdf = np.exp(log_c - (dof + 1) / 2 * np.log1p(x * x / dof))
    return 1.0 - 2.0 * np.trapezoid(pdf, x)


def chi2_upper(x, k):
    # P(X > x) = 1 - regularized lower gamma, by its power series
    a, z = k / 2.0, x / 2.0
    term = total = 1.0 / a
    n = 0
    while term > 1e-17 * total:
        n += 1
        term *= z / (a + n)
        total += term
    return 1.0 - math.exp(-z + a * math.log(z) - math.lgamma(a)) * total


def welch(a, b):
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(va + vb)
    dof = (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
    return t, dof


def device(s):
    return s.str.replace(r"^[\s\u00a0\u2007\u202f\ufeff]+|[\s\u00a0\u2007\u202f\ufeff]+$", "", regex=True).str.lower()


def orders_rub(data_root, folder):
    o = read(data_root, folder, "ticket_orders").drop_duplicates("order_id")
    fx = read(data_root, folder, "fx_rates").drop_duplicates()
    fx = fx.assign(cur=fx.currency_code.str.lower(), r=fx.rate_rub / fx.nominal).sort_values("rate_date")
    o = o.assign(cur=o.currency_code.str.lower(), d=pd.to_datetime(o.created_ts.dt.date))
    fx["rate_date"] = pd.to_datetime(fx.rate_date)
    merged = pd.merge_asof(o.sort_values("d"), fx[["cur", "rate_date", "r"]], left_on="d", right_on="rate_date", by="cur")
    merged["rate"] = np.where(merged.cur == "rub", 1.0, merged.r)
    merged["revenue_rub"] = merged.revenue * merged.rate
    merged["device"] = device(merged.device_type)
    return merged


@pytest.mark.parametrize("folder", FOLDERS)
def test_city_hours_test(spark, data_root, folder):
    u = read(data_root, folder, "book_usage").drop_duplicates()
    per = u.groupby("user_id").agg(hours=("hours", "sum"), cities=("city", "nunique"), city=("city", "first"))
    first_city = u.dropna(subset=["city"]).groupby("user_id").city.first()
    per["city"] = first_city.reindex(per.index)
    per = per[per.cities == 1]
    a = per[per.city == books.CITY_A].hours
    b = per[per.city == books.CITY_B].hours
    t, dof = welch(b, a)
    r = books.book_city_hours_test(spark, f"{data_root}/{folder}").first()
    assert (r.n_a, r.n_b) == (len(a), len(b))
    assert r.mean_a == pytest.approx(a.mean()) and r.mean_b == pytest.approx(b.mean())
    assert r.t == pytest.approx(t) and r.df == pytest.approx(dof)
    p = t_two_sided(t, dof) / 2 if t > 0 else 1 - t_two_sided(t, dof) / 2
    assert r.p_value == pytest.approx(p, abs=1e-6)


def single_device_users(data_root, folder):
    o = read(data_root, folder, "ticket_orders").drop_duplicates("order_id")
    o["device"] = device(o.device_type)
    g = o.groupby("user_id").agg(orders=("order_id", "size"), devices=("device", "nunique"), dev=("device", "first"))
    return g


@pytest.mark.parametrize("folder", FOLDERS)
def test_rank_sum_on_order_counts(spark, data_root, folder):
    g = single_device_users(data_root, folder)
    single = g[g.devices == 1]
    a, b = single[single.dev == "mobile"].orders, single[single.dev == "desktop"].orders
    pooled = pd.concat([a, b])
    ranks = pooled.rank(method="average")
    u = ranks.iloc[: len(a)].sum() - len(a) * (len(a) + 1) / 2
    n = len(pooled)
    ties = pooled.value_counts()
    sigma = math.sqrt(len(a) * len(b) / 12 * ((n + 1) - ((ties**3 - ties).sum()) / (n * (n - 1))))
    mu = len(a) * len(b) / 2
    z = (u - mu - 0.5 * np.sign(u - mu)) / sigma
    r = tickets.device_order_count_rank_test(spark, f"{data_root}/{folder}").first()
    assert (r.n_a, r.n_b, r.dropped) == (len(a), len(b), int((g.devices > 1).sum()))
    assert r.u == pytest.approx(u) and r.z == pytest.approx(z)
    assert r.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-9, abs=1e-15)


@pytest.mark.parametrize("folder", FOLDERS)
def test_repeat_buyer_proportions(spark, data_root, folder):
    g = single_device_users(data_root, folder)
    single = g[g.devices == 1]
    a, b = single[single.dev == "mobile"], single[single.dev == "desktop"]
    xa, xb = int((a.orders >= 2).sum()), int((b.orders >= 2).sum())
    p = (xa + xb) / (len(a) + len(b))
    z = (xa / len(a) - xb / len(b)) / math.sqrt(p * (1 - p) * (1 / len(a) + 1 / len(b)))
    r = tickets.repeat_buyer_proportion_test(spark, f"{data_root}/{folder}").first()
    assert (r.n_a, r.x_a, r.n_b, r.x_b) == (len(a), xa, len(b), xb)
    assert r.z == pytest.approx(z)
    assert r.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-9, abs=1e-15)


@pytest.mark.parametrize("folder", FOLDERS)
def test_device_type_independence(spark, data_root, folder):
    o = read(data_root, folder, "ticket_orders").drop_duplicates("order_id")
    e = read(data_root, folder, "show_events")[["event_id", "event_type_main"]]
    j = o.merge(e, on="event_id").dropna(subset=["event_type_main"])
    table = pd.crosstab(device(j.device_type), j.event_type_main).to_numpy(dtype=float)
    n = table.sum()
    expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / n
    chi2 = ((table - expected) ** 2 / expected).sum()
    k = (table.shape[0] - 1) * (table.shape[1] - 1)
    r = tickets.device_event_type_independence(spark, f"{data_root}/{folder}").first()
    assert (r.n, r.rows, r.cols, r.dof) == (int(n), table.shape[0], table.shape[1], k)
    assert r.chi2 == pytest.approx(chi2)
    assert r.p_value == pytest.approx(chi2_upper(chi2, k), abs=1e-9)
    assert r.cramers_v == pytest.approx(math.sqrt(chi2 / (n * (min(table.shape) - 1))))


@pytest.mark.parametrize("folder", FOLDERS)
def test_revenue_per_ticket_welch(spark, data_root, folder):
    o = orders_rub(data_root, folder)
    e = read(data_root, folder, "show_events")[["event_id", "event_type_main"]]
    j = o.merge(e, on="event_id")
    j = j[(j.tickets_count > 0) & j.revenue_rub.notna()]
    v = j.revenue_rub / j.tickets_count
    a, b = v[j.event_type_main == tickets.TYPE_A], v[j.event_type_main == tickets.TYPE_B]
    t, dof = welch(a, b)
    r = tickets.revenue_per_ticket_t_test(spark, f"{data_root}/{folder}").first()
    assert (r.n_a, r.n_b) == (len(a), len(b))
    assert r.t == pytest.approx(t) and r.df == pytest.approx(dof)
    assert r.p_value == pytest.approx(t_two_sided(t, dof), abs=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_region_tests_and_adjustment(spark, data_root, folder):
    o = orders_rub(data_root, folder)
    e = read(data_root, folder, "show_events")[["event_id", "region_name"]]
    j = o.merge(e, on="event_id")
    j = j[j.revenue_rub.notna()]
    expected = {}
    for region, g in j.groupby("region_name"):
        a, b = g[g.device == "mobile"].revenue_rub, g[g.device == "desktop"].revenue_rub
        if len(a) < 2 or len(b) < 2 or 0 in (a.var(), b.var()):
            expected[region] = None
            continue
        t, dof = welch(a, b)
        expected[region] = t_two_sided(t, dof)
    fam = sorted((p, k) for k, p in expected.items() if p is not None)
    m = len(fam)
    holm, running = {}, 0.0
    for i, (p, k) in enumerate(fam, start=1):
        running = max(running, (m - i + 1) * p)
        holm[k] = min(1.0, running)
    bh, running = {}, 1.0
    for i in range(m, 0, -1):
        p, k = fam[i - 1]
        running = min(running, min(1.0, m * p / i))
        bh[k] = running
    got = {r.region_name: r for r in tickets.region_p_value_adjust(spark, f"{data_root}/{folder}").collect()}
    assert set(got) == set(expected)
    for k, p in expected.items():
        if p is None:
            assert got[k].p_value is None
        else:
            assert got[k].p_value == pytest.approx(p, abs=1e-6)
            assert got[k].p_holm == pytest.approx(holm[k], abs=1e-6)
            assert got[k].p_bh == pytest.approx(bh[k], abs=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_daily_buyers_within_bounds(spark, data_root, folder):
    o = read(data_root, folder, "ticket_orders").drop_duplicates("order_id")
    exact = o.groupby(o.created_ts.dt.date).agg(orders=("order_id", "size"), buyers=("user_id", "nunique"))
    got = {r.order_date: r for r in tickets.approx_daily_buyers(spark, f"{data_root}/{folder}").collect()}
    assert set(got) == set(exact.index)
    for day, row in exact.iterrows():
        assert got[day].orders == row.orders
        assert abs(got[day].buyers - row.buyers) <= 0.05 * row.buyers
    assert abs(sum(r.buyers for r in got.values()) - exact.buyers.sum()) <= 0.02 * exact.buyers.sum()


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_price_quantiles_rank_bounds(spark, data_root, folder):
    ads = read(data_root, folder, "flat_ads")
    flats = read(data_root, folder, "flats")[["flat_id", "locality_id", "total_area"]]
    v = ads.merge(flats, on="flat_id")
    v = v[(v.last_price > 0) & (v.total_area > 0)]
    v = v.assign(value=v.last_price / v.total_area)
    got = {r.locality_id: r for r in realty.approx_price_quantiles(spark, f"{data_root}/{folder}").collect()}
    keys = v.locality_id.map(lambda x: None if pd.isna(x) else int(x))
    for loc, g in v.groupby(keys.fillna(-1)):
        vals = np.sort(g.value.to_numpy())
        r = got[None if loc == -1 else int(loc)]
        assert r.ads == len(vals)
        prev = -math.inf
        for name, q in (("p10", 0.1), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
            x = getattr(r, name)
            target = math.ceil(q * len(vals))
            # 1-based ranks held by the value x in the sorted group
            lo, hi = np.searchsorted(vals, x, "left") + 1, np.searchsorted(vals, x, "right")
            assert hi >= lo, "value not present in the group"
            distance = 0 if lo <= target <= hi else min(abs(target - lo), abs(target - hi))
            assert distance <= 0.01 * len(vals)
            assert x >= prev
            prev = x


@pytest.mark.parametrize("folder", FOLDERS)
def test_flats_profile_against_pandas(spark, data_root, folder):
    flats = read(data_root, folder, "flats")
    got = {r.column_name: r for r in realty.flats_profile(spark, f"{data_root}/{folder}").collect()}
    assert [got[c].position for c in flats.columns] == list(range(1, len(flats.columns) + 1))
    for c in flats.columns:
        s = flats[c]
        r = got[c]
        assert r.rows == len(s) and r.nulls == int(s.isna().sum()) and r.distinct == int(s.nunique())
        if s.dtype == bool or str(s.dtype) == "boolean" or c in ("is_apartment", "open_plan"):
            assert r.mean is None
            continue
        vals = s.dropna().astype(float)
        if len(vals):
            assert r.mean == pytest.approx(vals.mean())
            assert r.median == pytest.approx(vals.median())
            assert r.q1 == pytest.approx(np.percentile(vals, 25)) and r.q3 == pytest.approx(np.percentile(vals, 75))
            assert float(r.min_value) == pytest.approx(vals.min()) and float(r.max_value) == pytest.approx(vals.max())
        if len(vals) > 1:
            assert r.stddev == pytest.approx(vals.std(ddof=1))


def test_recommendations_follow_their_metrics(spark, data_root):
    base = f"{data_root}/sf0.01"
    rows = recommendations.segment_recommendations(spark, base).collect()
    assert rows and {r.project for r in rows} <= {"realty", "startups", "books", "tickets"}
    pref = {r.event_type_main: r.share_change for r in tickets.preference_report(spark, base).where("scope = 'all'").collect()}
    for r in rows:
        assert 1 <= r.priority <= 3 and r.action
        if r.rule == "rising_type":
            assert r.metric_value > 0.02 and pref[None if r.segment == "(unknown)" else r.segment] == pytest.approx(r.metric_value)
        if r.rule == "falling_type":
            assert r.metric_value < -0.02
    expected_rising = {k for k, v in pref.items() if v is not None and v > 0.02}
    got_rising = {None if r.segment == "(unknown)" else r.segment for r in rows if r.rule == "rising_type"}
    assert got_rising == expected_rising


@pytest.mark.parametrize("folder", FOLDERS)
def test_return_days_by_first_format(spark, data_root, folder):
    u = read(data_root, folder, "book_usage")
    u = u[u.hours > 0]
    first = u[u.usage_date == u.groupby("user_id").usage_date.transform("min")].groupby("user_id").format.agg(set)
    later = u.groupby("user_id").usage_date.nunique() - 1
    a, b = later[first == {"audio"}], later[first == {"text"}]
    ranks = pd.concat([a, b]).rank()
    n_a, n_b, n = len(a), len(b), len(ranks)
    stat = ranks.iloc[:n_a].sum() - n_a * (n_a + 1) / 2
    ties = ranks.value_counts()
    sigma = np.sqrt(n_a * n_b / 12 * ((n + 1) - (ties**3 - ties).sum() / (n * (n - 1))))
    z = (stat - n_a * n_b / 2 - 0.5) / sigma
    r = books.first_format_return_test(spark, f"{data_root}/{folder}").first()
    assert (r.n_a, r.n_b, r.dropped) == (n_a, n_b, len(later) - n)
    assert (r.mean_a, r.mean_b, r.u, r.z) == pytest.approx((a.mean(), b.mean(), stat, z))
    assert r.p_value == pytest.approx(math.erfc(z / math.sqrt(2)) / 2, abs=1e-6)
