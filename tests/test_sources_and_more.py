"""Sources, sinks and the remaining generic operators on small hand-built inputs."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.assemble import build_dataset, restate_amounts
from marketlens.operators.clean import normalize_text, parse_types
from marketlens.operators.explore import check_keys, check_references, period_coverage, value_counts
from marketlens.operators.funding import correlations, investment_returns
from marketlens.operators.inference import prepare_samples
from marketlens.operators.marts import dashboard_mart, pivot_table, recommend
from marketlens.operators.ordered import ordered_prefix
from marketlens.operators.usage import active_users, consumption_by_format, format_overlap, lifetime_value, revenue_metrics
from marketlens.sources import SchemaMismatch, read_table, run_sql, validate_schema


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_run_sql_binds_parameters(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "id int, k string")
    out = run_sql(spark, "SELECT count(*) AS n FROM {t} WHERE k = :k AND id > :lo", {"t": df}, {"k": "a", "lo": 1})
    assert out.first().n == 1


def test_read_table_keeps_corrupt_records(spark):
    folder = scratch()
    path = os.path.join(folder, "rows.csv")
    with open(path, "w") as f:
        # made-up rows; the second is deliberately malformed
        f.write("id,amount\n1,2.5\nx,oops\n3,4.0\n")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("amount", T.DoubleType())])
    rows = read_table(spark, path, "csv", schema, options={"header": "true"}).collect()
    assert [r.id for r in rows] == [1, None, 3]
    assert rows[1]._corrupt_record == "x,oops"


def test_validate_schema_reports_missing_and_mistyped_columns():
    want = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    have = T.StructType([T.StructField("a", T.IntegerType())])
    with pytest.raises(SchemaMismatch, match="missing column b"):
        validate_schema(have, want)
    with pytest.raises(SchemaMismatch, match="expected bigint"):
        validate_schema(have, want)


def test_dashboard_mart_levels_and_distinct_counts(spark):
    rows = [(dt.date(2024, 1, 1), "m", "u1"), (dt.date(2024, 1, 1), "d", "u1"), (dt.date(2024, 1, 1), None, "u2")]
    df = spark.createDataFrame(rows, "day date, dev string, user string")
    mart = dashboard_mart(df, {"day": ["day"], "day_dev": ["day", "dev"]}, [F.count_distinct("user").alias("buyers")])
    got = {(r.level, r.dev): r.buyers for r in mart.collect()}
    assert got == {("day", None): 2, ("day_dev", "m"): 1, ("day_dev", "d"): 1, ("day_dev", None): 1}


def test_pivot_fills_empty_cells(spark):
    df = spark.createDataFrame([("jan", "mobile", 2.0), ("feb", "desktop", 3.0)], "m string, d string, v double")
    p = pivot_table(df, ["m"], "d", ["mobile", "desktop"], {"orders": (F.count("v"), 0), "revenue": (F.sum("v"), 0.0)})
    got = {r.m: r for r in p.collect()}
    assert got["jan"].desktop_orders == 0 and got["jan"].desktop_revenue == 0.0 and got["feb"].desktop_revenue == 3.0


def test_restate_amounts_as_of_previous_rate(spark):
    rates = spark.createDataFrame([("kzt", dt.date(2024, 1, 1), 0.2), ("kzt", dt.date(2024, 1, 10), 0.3)], "cur string, valid_from date, rate double")
    facts = spark.createDataFrame(
        [(1, "kzt", dt.date(2023, 12, 31), 100.0), (2, "kzt", dt.date(2024, 1, 9), 100.0), (3, "kzt", dt.date(2024, 2, 1), 100.0), (4, "byn", dt.date(2024, 1, 5), 1.0)],
        "id int, cur string, d date, amount double",
    )
    got = {r.id: (r.rate, r.amount_restated) for r in restate_amounts(facts, rates, "cur", "d", ["amount"]).collect()}
    assert got[1] == (None, None) and got[2] == pytest.approx((0.2, 20.0)) and got[3] == pytest.approx((0.3, 30.0))
    assert got[4] == (None, None)


def test_build_dataset_aggregates_before_joining(spark):
    ents = spark.createDataFrame([(1,), (2,)], "k int")
    a = spark.createDataFrame([(1, 5.0), (1, 7.0)], "k int, v double")
    b = spark.createDataFrame([(1, "x"), (1, "y"), (1, "z")], "k int, s string")
    ds = build_dataset(ents, "k", {"a": (a, "k", [F.sum("v").alias("total")]), "b": (b, "k", [F.count("*").alias("n")])}, fill={"total": 0.0, "n": 0})
    assert sorted((r.k, r.total, r.n) for r in ds.collect()) == [(1, 12.0, 3), (2, 0.0, 0)]


def test_correlations_and_returns(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.5, 5.0)], "y double, x double, c double")
    got = {r.feature: r for r in correlations(df, "y", ["x", "c"]).collect()}
    assert got["x"].r == pytest.approx(0.9986, abs=1e-3) and got["c"].r is None
    inv = spark.createDataFrame([("a", 100.0), ("b", 50.0)], "g string, amount double")
    ret = spark.createDataFrame([("a", 150.0), ("c", 10.0)], "g string, amount double")
    r = {x.g: x for x in investment_returns(inv, ret, "g", "amount", ["g"]).collect()}
    assert r["a"].roi == pytest.approx(0.5) and r["b"].multiple == 0.0 and r["c"].multiple is None


def test_usage_operators(spark):
    rows = [(1, "text", dt.date(2024, 1, 1), 2.0), (1, "audio", dt.date(2024, 1, 2), 1.0), (2, "text", dt.date(2024, 1, 8), 1.0)]
    df = spark.createDataFrame(rows, "u int, f string, d date, h double")
    c = {r.f: r for r in consumption_by_format(df, "u", "f", "h").collect()}
    assert c["text"].share == pytest.approx(0.75) and c["text"].users == 2
    o = {r.segment: r.users for r in format_overlap(df, "u", "f", "text", "audio").collect()}
    assert o == {"both": 1, "text_only": 1}
    a = {r.day: r for r in active_users(df, "u", "d").collect()}
    assert a[dt.date(2024, 1, 8)].wau == 1 and a[dt.date(2024, 1, 1)].mau == 2
    ltv = {r.age: r.ltv for r in lifetime_value(df, "u", "d", "h", "week").where("cohort = '2024-01-01'").collect()}
    # user 2 starts in the second week, so the first cohort is user 1 alone
    assert ltv == {0: pytest.approx(3.0), 1: pytest.approx(3.0)}
    m = revenue_metrics(df, "u", "d", "h").first()
    assert m.revenue == 4.0 and m.buyers == 2


def test_prepare_samples_flags_and_drops_overlap(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (1, "a", 2.0), (2, "a", 1.0), (2, "b", 1.0), (3, None, 5.0)], "u int, g string, v double")
    flagged = {(r.u, r.g): (r.v, r.overlap) for r in prepare_samples(df, "u", "g", "v").collect()}
    assert flagged == {(1, "a"): (3.0, False), (2, "a"): (1.0, True), (2, "b"): (1.0, True)}
    assert {r.u for r in prepare_samples(df, "u", "g", "v", overlap="drop").collect()} == {1}


def test_parse_types_and_normalize_text(spark):
    df = spark.createDataFrame([("12.5", "{\"k\": 3}", "  Hello  World "), ("n/a", "bad", "")], "amt string, js string, t string")
    p = parse_types(df, {"amount": ("amt", "double"), "obj": ("js", "json:k int")}).collect()
    assert p[0].amount == 12.5 and p[0].obj.k == 3 and not p[0].amount_failed
    assert p[1].amount is None and not p[1].amount_failed
    n = normalize_text(df, ["t"], {"hello world": "greeting"}).collect()
    assert [r.t for r in n] == ["greeting", None]


def test_explore_operators(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (None, "y")], "k int, v string")
    keys = check_keys(df, ["k"]).first()
    assert (keys.rows, keys.null_keys, keys.distinct_keys, keys.duplicated_keys, keys.surplus_rows, keys.exact_copies) == (4, 1, 2, 1, 1, 1)
    vc = {r.v: r.share for r in value_counts(df, "v").collect()}
    assert vc == {"x": 0.5, None: 0.25, "y": 0.25}
    parent = spark.createDataFrame([(1,), (5,)], "id int")
    ref = check_references(df, parent, "k", "id", "t.k").first()
    assert (ref.matched_rows, ref.orphan_rows, ref.orphan_ids, ref.null_refs, ref.childless_parents) == (2, 1, 1, 1, 1)
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 1, 5),), (dt.datetime(2024, 1, 3, 7),)], "t timestamp_ntz")
    cov = {r.period: r for r in period_coverage(ts, "t").collect()}
    assert cov[dt.date(2024, 1, 2)].is_empty and cov[dt.date(2024, 1, 1)].is_edge


def test_ordered_prefix_matches_python(spark):
    vals = [(float(v), v % 3) for v in range(500)]
    df = spark.createDataFrame(vals, "v double, w long")
    got = {r.v: r.before_w for r in ordered_prefix(df, "v", ["w"], buckets=9).collect()}
    running = 0
    for v, w in vals:
        assert got[v] == running
        running += w


def test_recommend_one_row_per_matching_rule(spark):
    m = spark.createDataFrame([("a", 0.5), ("b", 0.05)], "seg string, share double")
    rules = [("big", F.col("share") > 0.3, "grow", 1, F.col("share")), ("small", F.col("share") < 0.1, "watch", 2, F.col("share"))]
    got = sorted((r.seg, r.rule, r.priority) for r in recommend(m, ["seg"], rules).collect())
    assert got == [("a", "big", 1), ("b", "small", 2)]
