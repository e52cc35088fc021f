"""Tables that jobs write beside their result, and every recommendation rule, against brute-force versions."""

import datetime as dt
from collections import Counter

import pandas as pd
import pytest

from marketlens.plans import books, realty, recommendations, startups, tickets

pytestmark = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def read(data_root, folder, name):
    return pd.read_parquet(f"{data_root}/{folder}/{name}.parquet")


def first_failed(df, rules):
    """The first rule, in order, that a row breaks; None if it passes all."""
    failed = pd.Series(None, index=df.index, dtype=object)
    for name, passed in reversed(rules):
        failed = failed.mask(~passed, name)
    return failed.where(failed.notna(), None)


def test_rejected_ads_and_their_counts(spark, data_root, folder, tmp_path):
    paths = realty.ads_ingest_job(spark, f"{data_root}/{folder}", str(tmp_path))
    ads = read(data_root, folder, "flat_ads").merge(read(data_root, folder, "flats"), "left", "flat_id", indicator=True)
    failed = first_failed(ads, [
        ("flat_exists", ads._merge == "both"),
        ("price_positive", ads.last_price > 0),
        ("area_positive", ads.total_area > 0),
        ("living_fits", ads.living_area.isna() | (ads.living_area <= ads.total_area)),
        ("floor_fits", ads.floors_total.isna() | (ads.floor <= ads.floors_total)),
    ])
    expected = Counter(zip(ads.ad_id[failed.notna()], failed[failed.notna()], strict=True))
    assert Counter((r.ad_id, r.failed_rule) for r in spark.read.parquet(paths["rejected"]).collect()) == expected
    assert {r.failed_rule: r.rejects for r in spark.read.parquet(paths["counts"]).collect()} == dict(Counter(failed.dropna()))
    assert spark.read.parquet(paths["clean"]).count() == failed.isna().sum()


def test_valid_and_rejected_flats(spark, data_root, folder, tmp_path):
    paths = realty.flat_validity_job(spark, f"{data_root}/{folder}", str(tmp_path))
    f = read(data_root, folder, "flats")
    living, kitchen = f.living_area, f.kitchen_area
    failed = first_failed(f, [
        ("area_positive", f.total_area > 0),
        ("living_fits", living.isna() | (living <= f.total_area)),
        ("kitchen_fits", kitchen.isna() | (kitchen <= f.total_area)),
        ("living_kitchen_fit", living.isna() | kitchen.isna() | (living + kitchen <= f.total_area)),
        ("floor_fits", f.floors_total.isna() | (f.floor <= f.floors_total)),
        ("ceiling_plausible", f.ceiling_height.isna() | f.ceiling_height.between(1.8, 6.0)),
    ])
    valid = spark.read.parquet(paths["valid"])
    assert valid.columns == list(f.columns)
    assert Counter(r.flat_id for r in valid.collect()) == Counter(f.flat_id[failed.isna()])
    rejected = Counter((r.flat_id, r.failed_rule) for r in spark.read.parquet(paths["rejected"]).collect())
    assert rejected == Counter(zip(f.flat_id[failed.notna()], failed.dropna(), strict=True))


def test_ingest_counts(spark, data_root, folder, tmp_path):
    paths = tickets.orders_ingest_job(spark, f"{data_root}/{folder}", str(tmp_path))
    delivered = read(data_root, folder, "ticket_orders")
    orders, fx = delivered.drop_duplicates("order_id"), read(data_root, folder, "fx_rates")
    first_rate = fx.assign(cur=fx.currency_code.str.lower()).groupby("cur").rate_date.min()
    currency = orders.currency_code.str.lower()
    no_rate = (currency != "rub") & ~(currency.map(first_rate).fillna(dt.date.max) <= orders.created_ts.dt.date.fillna(dt.date.min))
    unknown = ~orders.event_id.isin(read(data_root, folder, "show_events").event_id)
    r = spark.read.parquet(paths["stats"]).first()
    assert (r.delivered_rows, r.orders, r.dropped_copies) == (len(delivered), len(orders), len(delivered) - len(orders))
    assert (r.unknown_events, r.missing_rates) == (unknown.sum(), no_rate.sum())


def test_users_left_out_of_the_city_test(spark, data_root, folder, tmp_path):
    paths = books.city_hours_test_job(spark, f"{data_root}/{folder}", str(tmp_path))
    cities = read(data_root, folder, "book_usage").groupby("user_id", dropna=False).city.agg(lambda c: set(c.dropna()))
    dropped = sum(c not in ({books.CITY_A}, {books.CITY_B}) for c in cities)
    assert spark.read.parquet(paths["dropped"]).first().dropped_users == dropped


def test_parse_failures_of_companies(spark, data_root, folder, tmp_path):
    stored = spark.read.parquet(startups.company_dataset_job(spark, f"{data_root}/{folder}", str(tmp_path)))
    companies = read(data_root, folder, "companies")

    def is_date(text):
        for layout in ("%Y-%m-%d", "%d.%m.%Y", "%Y/%m/%d"):
            try:
                return bool(dt.datetime.strptime(text, layout))
            except ValueError:
                pass
        return False

    def fails(raw, parses):
        text = (raw or "").strip(" \t\n\u00a0\u2007\u202f\ufeff")
        return text.lower() not in ("", "n/a") and not parses(text)

    def is_amount(text):
        return "".join(text.replace(",", "").split()).replace(".", "", 1).lstrip("-").isdigit()

    expected = Counter((c, fails(d, is_date), fails(t, is_amount)) for c, d, t in companies[["company_id", "founded_at", "funding_total"]].itertuples(index=False))
    assert Counter((r.company_id, r.founded_failed, r.total_failed) for r in stored.collect()) == expected


def test_every_recommendation_rule(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    expected = {}

    def expect(project, segments, rule, rows, metric):
        expected.update({(project, s, rule): m for s, hit, m in zip(segments, rows, metric, strict=True) if hit})

    ads = realty.segment_report(spark, base).toPandas()
    segments = ads.area_group + " / " + ads.band
    price = ads.avg_price_per_sqm * ads.ads
    group_price = price.groupby(ads.area_group).transform("sum") / ads.ads.groupby(ads.area_group).transform("sum")
    expect("realty", segments, "fast_seller", (ads.band == "1-30") & (ads.share >= 0.15), ads.share)
    expect("realty", segments, "slow_seller", (ads.band == "366+") & (ads.share >= 0.05), ads.share)
    expect("realty", segments, "premium_price", ads.avg_price_per_sqm > 1.1 * group_price, ads.avg_price_per_sqm)

    market = startups.funding_report(spark, base).toPandas()
    segments, share = market.category.fillna("(unknown)"), market.raised_usd / market.raised_usd.sum()
    expect("startups", segments, "core_market", share >= 0.1, share)
    expect("startups", segments, "exit_friendly", market.acquired_share >= 0.2, market.acquired_share)
    expect("startups", segments, "high_failure", market.closed_share >= 0.1, market.closed_share)

    usage = books.usage_metrics(spark, base).toPandas()
    segments, usual = usage.city.fillna("(unknown)"), usage.hours.sum() / usage.users.sum()
    expect("books", segments, "audio_heavy", usage.audio_hours_share >= 0.4, usage.audio_hours_share)
    expect("books", segments, "low_engagement", usage.hours_per_user < 0.8 * usual, usage.hours_per_user)

    types = tickets.preference_report(spark, base).where("scope = 'all'").toPandas()
    segments = types.event_type_main.fillna("(unknown)")
    expect("tickets", segments, "rising_type", types.share_change > 0.02, types.share_change)
    expect("tickets", segments, "falling_type", types.share_change < -0.02, types.share_change)

    got = {(r.project, r.segment, r.rule): r.metric_value for r in recommendations.segment_recommendations(spark, base).collect()}
    assert got == pytest.approx(expected)
