"""Streaming roll-ups on small hand-built order files: late rows, copies across files, restarts."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from marketlens.sources.tables import SCHEMAS
from marketlens.streaming.merge import RoundMerger, current_round_table, merge_round_stream

T0 = dt.datetime(2024, 6, 1, 10, 0)


def order(order_id, created, loaded, device="mobile", currency="rub", revenue=10.0, tickets=1):
    # made-up orders for the test
    return (order_id, f"u{order_id % 3}", created, loaded, 1, device, currency, revenue, tickets, revenue * 10, "seller")


def land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMAS["ticket_orders"]).coalesce(1).write.mode("append").parquet(folder)


def test_round_versions_merge_newest_wins_and_replay_is_idempotent(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out = f"{work}/landing", f"{work}/out"
    u = dt.datetime(2010, 1, 1)
    # made-up round versions
    v1 = [(1, 10, dt.date(2009, 5, 1), " Series A", 100.0, "usd", 2, 0.0, u), (2, 11, None, "seed", 5.0, "USD", 1, 0.0, u)]
    v2 = [(1, 10, dt.date(2009, 5, 1), "series a", 150.0, "USD", 3, 0.0, u + dt.timedelta(days=1))]
    for rows in (v1, v2, v2):
        spark.createDataFrame(rows, SCHEMAS["funding_rounds"]).coalesce(1).write.mode("append").parquet(src)
        merged = merge_round_stream(spark, src, out)
    got = {r.funding_round_id: r for r in merged.collect()}
    assert len(got) == 2
    assert (got[1].raised_amount, got[1].funding_round_type, got[1].currency_code) == (150.0, "series-a", "USD")
    assert got[2].raised_amount == 5.0


def test_a_batch_rewrites_only_the_id_ranges_it_touches(spark):
    out, u = tempfile.mkdtemp(prefix="run-", dir="/tmp"), dt.datetime(2010, 1, 1)

    def versions(ids, amount, day):  # made-up round versions
        rows = [(i, 10, None, "seed", amount, "USD", 1, 0.0, u + dt.timedelta(day)) for i in ids]
        return spark.createDataFrame(rows, SCHEMAS["funding_rounds"])

    def files():
        return {f for f in current_round_table(spark, out).inputFiles() if "id_range=1/" in f}

    merge = RoundMerger(out, ids_per_range=10)
    merge(versions([1, 5, 12, None], 1.0, 0), 0)
    before = files()
    for _ in range(2):  # the second time is a replay after a failure
        merge(versions([5, 25], 2.0, 1), 1)
    assert before and files() == before
    got = {r.funding_round_id: r.raised_amount for r in current_round_table(spark, out).collect()}
    assert got == {1: 1.0, 5: 2.0, 12: 1.0, 25: 2.0, None: 1.0}
    assert current_round_table(spark, out).count() == 5


def test_tied_round_versions_follow_the_output_columns(spark):
    u = dt.datetime(2010, 1, 1)
    # Made-up versions of equal age: the round type is compared before the amount, the company before the date.
    versions = [
        (1, 10, None, "angel", 5.0, "USD", 1, 0.0, u), (1, 10, None, " Seed", 3.0, "usd", 1, 0.0, u),
        (2, 11, None, "seed", 1.0, "USD", 1, 0.0, u), (2, 10, dt.date(2009, 1, 1), "seed", 1.0, "USD", 1, 0.0, u),
        (3, 10, None, "seed", None, "USD", 9, 0.0, u), (3, 10, None, "seed", 0.0, "USD", 1, 0.0, u),
    ]
    for order in (versions, versions[::-1]):
        out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        merge = RoundMerger(out)
        merge(spark.createDataFrame(order[:3], SCHEMAS["funding_rounds"]), 0)
        merge(spark.createDataFrame(order[3:], SCHEMAS["funding_rounds"]), 1)
        got = {r.funding_round_id: (r.company_id, r.funding_round_type, r.raised_amount) for r in current_round_table(spark, out).collect()}
        assert got == {1: (10, "seed", 3.0), 2: (11, "seed", 1.0), 3: (10, "seed", 0.0)}
