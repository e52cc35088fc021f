"""Property checks of the skew-safe order statistics on random small inputs."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.operators.ordered import quantiles, sequence_within

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-5, 5).map(float))),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, buckets=st.integers(2, 9), parts=st.integers(1, 5))
def test_quantiles_equal_numpy_whatever_the_partitioning(spark, rows, buckets, parts):
    df = spark.createDataFrame(rows, "g string, v double").repartition(parts)
    got = {r.g: r for r in quantiles(df, ["g"], "v", {"q1": 0.25, "q3": 0.75}, buckets=buckets).collect()}
    for g in {k for k, _ in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        if not vals:
            assert g not in got
            continue
        assert [got[g].q1, got[g].q3] == pytest.approx(list(np.percentile(vals, [25, 75])))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(times=st.lists(st.integers(0, 500), min_size=1, max_size=40), width=st.integers(1, 200))
def test_sequence_positions_do_not_depend_on_bucket_width(spark, times, width):
    rows = [(1, i, t) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "k int, id int, t int")
    out = sequence_within(df, ["k"], ["t", "id"], F.floor(F.col("t") / width), carry=["id"]).collect()
    expected = [i for _, i, _ in sorted(rows, key=lambda r: (r[2], r[1]))]
    by_seq = {r.seq: r for r in out}
    assert [by_seq[s].id for s in range(1, len(rows) + 1)] == expected
    assert [by_seq[s].prev_id for s in range(1, len(rows) + 1)] == [None] + expected[:-1]
