"""Cases with answers worked out by hand, on rows made up for the tests."""

import pytest

from marketlens.operators.clean import parse_types, split_values
from marketlens.operators.inference import independence_test, t_test


def test_bad_json_is_flagged(spark):
    rows = spark.createDataFrame([('{"a": 1}',), ("{bad",), (None,)], "raw string")
    got = parse_types(rows, {"out": ("raw", "json:a int")}).collect()
    assert [(r.out and r.out.a, r.out_failed) for r in got] == [(1, False), (None, True), (None, False)]


def test_separator_is_plain_text(spark):
    assert sorted(r.value for r in split_values(spark.createDataFrame([("ab|cd",)], "x string"), "x", "|").collect()) == ["ab", "cd"]


def test_independence_of_a_plain_table(spark):
    rows = spark.createDataFrame([("a", "x")] * 30 + [("a", "y")] * 10 + [("b", "x")] * 10 + [("b", "y")] * 30, "r string, c string")
    assert independence_test(rows, "r", "c").first()["chi2"] == pytest.approx(20)


def test_one_constant_group_can_void_a_t_test(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 2.0), ("b", 4.0)], "g string, v double")
    assert t_test(rows, "g", "v", "a", "b").first()["t"] == pytest.approx(-2)
    assert t_test(rows, "g", "v", "a", "b", both_vary=True).first()["p_value"] is None
