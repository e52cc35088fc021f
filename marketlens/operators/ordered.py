"""Order statistics and per-key sequences that stay balanced under skew.

Spark's exact ``percentile`` keeps a value-to-count map per group and merges
it in a single task, and a window partitioned by a key sorts each key in one
task. Both break when one group holds a large part of the data. The
operators here split every ordered group into value or time sub-ranges,
compute within each sub-range in parallel, and stitch the sub-ranges together
with offsets taken from a small per-sub-range summary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.core import join_null_safe

_UNBOUNDED = Window.unboundedPreceding

# Quantile sub-ranges per group; each holds about 1/QUANTILE_BUCKETS of a
# group's distinct values.
QUANTILE_BUCKETS = 128
# Accuracy of the sketch used for approximate quantiles (relative rank error 1/x).
APPROX_ACCURACY = 100_000


def quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str | Column,
    probs: Mapping[str, float],
    approx: bool = False,
    count_name: str | None = None,
    buckets: int = QUANTILE_BUCKETS,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Interpolated percentiles of ``value`` per ``by`` group, nulls skipped.

    For each name and probability p in ``probs`` the result holds the value at
    position p·(n − 1) of the sorted group, interpolated linearly between the
    neighbouring ranks (as SQL ``percentile_cont``). With ``approx`` the
    result comes from Spark's bounded-memory quantile sketch instead and is a
    value present in the group. A null group key is a group of its own.

    Exact mode never holds a whole group in one task: values are counted per
    distinct value, split into value sub-ranges by a sketch of the distinct
    values, ranked within each sub-range, and offset by the counts of the
    lower sub-ranges.

    ``sums`` maps output names to columns summed over the same rows (those
    with a non-null value). They ride along in the per-value counts, so a
    report needing plain totals next to its percentiles reads its input once.
    """
    by = list(by)
    sums = dict(sums or {})
    v = F.col(value) if isinstance(value, str) else value
    carried = [c.alias(f"_qx{i}") for i, c in enumerate(sums.values())]
    base = df.select(*by, v.cast("double").alias("_qv"), *carried).where(F.col("_qv").isNotNull())
    n_out = [F.count("*").alias(count_name)] if count_name else []
    sum_out = [F.sum(f"_qx{i}").alias(name) for i, name in enumerate(sums)]
    if approx:
        aggs = [F.percentile_approx("_qv", float(p), APPROX_ACCURACY).alias(n) for n, p in probs.items()]
        return base.groupBy(*by).agg(*n_out, *sum_out, *aggs)

    counts = base.groupBy(*by, "_qv").agg(F.count("*").alias("_qc"), *[F.sum(f"_qx{i}").alias(f"_qx{i}") for i in range(len(sums))])
    edges = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    sketch = counts.groupBy(*by).agg(F.percentile_approx("_qv", edges, 20 * buckets).alias("_qe"))
    keyed = join_null_safe(counts, sketch, by)
    keyed = keyed.withColumn("_qb", F.size(F.filter("_qe", lambda e: e < F.col("_qv")))).drop("_qe")

    within = Window.partitionBy(*by, "_qb").orderBy("_qv").rowsBetween(_UNBOUNDED, -1)
    keyed = keyed.withColumn("_qw", F.coalesce(F.sum("_qc").over(within), F.lit(0)))
    per_bucket = keyed.groupBy(*by, "_qb").agg(F.sum("_qc").alias("_qbc"))
    lower = Window.partitionBy(*by).orderBy("_qb").rowsBetween(_UNBOUNDED, -1)
    per_bucket = per_bucket.withColumn("_qoff", F.coalesce(F.sum("_qbc").over(lower), F.lit(0))).withColumn(
        "_qn", F.sum("_qbc").over(Window.partitionBy(*by))
    )
    ranked = join_null_safe(keyed, per_bucket, by + ["_qb"])
    start = F.col("_qoff") + F.col("_qw")

    aggs = [F.max("_qn").alias("_qn")] + [F.sum(f"_qx{i}").alias(f"_qx{i}") for i in range(len(sums))]
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_qn") - 1)
        for side, idx in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (start <= idx) & (idx < start + F.col("_qc"))
            aggs.append(F.max(F.when(hit, F.col("_qv"))).alias(f"_q_{name}_{side}"))
    out = ranked.groupBy(*by).agg(*aggs)
    cols = [F.col(c) for c in by]
    if count_name:
        cols.append(F.col("_qn").alias(count_name))
    cols += [F.col(f"_qx{i}").alias(name) for i, name in enumerate(sums)]
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_qn") - 1)
        lo, hi = F.col(f"_q_{name}_lo"), F.col(f"_q_{name}_hi")
        cols.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(name))
    return out.select(*cols)


def quantiles_of(
    df: DataFrame,
    by: Sequence[str],
    measures: Mapping[str, Column],
    probs: Mapping[str, float],
    count_name: str | None = None,
) -> DataFrame:
    """Exact interpolated percentiles of several measures in one pass.

    Each row is stacked into one (measure, value) entry per measure, so the
    input is read and shuffled once however many measures are asked for.
    Output columns are ``<measure>_<prob name>`` (and ``<measure>_<count_name>``).
    """
    by = list(by)
    names = list(measures)
    stacked = df.select(
        *by,
        F.inline(F.array(*[F.struct(F.lit(n).alias("_m"), measures[n].cast("double").alias("_mv")) for n in names])),
    )
    q = quantiles(stacked, by + ["_m"], "_mv", probs, count_name=count_name)
    cols = list(probs) + ([count_name] if count_name else [])
    wide = [F.max(F.when(F.col("_m") == n, F.col(c))).alias(f"{n}_{c}") for n in names for c in cols]
    return q.groupBy(*by).agg(*wide)


def median(df: DataFrame, by: Sequence[str], value: str | Column, name: str = "median", approx: bool = False) -> DataFrame:
    """Interpolated median per group; see ``quantiles``."""
    return quantiles(df, by, value, {name: 0.5}, approx=approx)


def sequence_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str] = (),
    sums: Sequence[str] = (),
    prefix: str = "",
) -> DataFrame:
    """Position, neighbours and running sums of rows within each key.

    Rows of a key are ordered by ``order`` (which must be a total order within
    the key). ``bucket`` is a coarse, order-compatible sub-range such as the
    day or year of the ordering time; rows are sorted within (key, bucket)
    only, so a key holding much of the data is spread over many tasks.

    Adds ``{prefix}seq`` (1-based position), ``{prefix}is_last``, and for each
    column c in ``carry`` ``{prefix}prev_c`` / ``{prefix}next_c`` (the
    neighbouring row's value), and for each s in ``sums`` ``{prefix}cum_s``
    (running sum up to and including the row).
    """
    keys, order = list(keys), list(order)
    d = df.withColumn("_sb", bucket)
    w = Window.partitionBy(*keys, "_sb").orderBy(*order)
    d = d.withColumn("_sp", F.row_number().over(w))
    for c in carry:
        d = d.withColumn(f"_sprev_{c}", F.lag(c).over(w)).withColumn(f"_snext_{c}", F.lead(c).over(w))
    for s in sums:
        d = d.withColumn(f"_scum_{s}", F.sum(s).over(w.rowsBetween(_UNBOUNDED, 0)))

    ordering = F.struct(*order)
    summary_aggs = [F.count("*").alias("_sbn")]
    for c in carry:
        summary_aggs += [F.max_by(c, ordering).alias(f"_slast_{c}"), F.min_by(c, ordering).alias(f"_sfirst_{c}")]
    summary_aggs += [F.sum(s).alias(f"_ssum_{s}") for s in sums]
    summary = d.groupBy(*keys, "_sb").agg(*summary_aggs)
    ws = Window.partitionBy(*keys).orderBy("_sb")
    before = ws.rowsBetween(_UNBOUNDED, -1)
    summary = summary.withColumn("_soff", F.coalesce(F.sum("_sbn").over(before), F.lit(0))).withColumn(
        "_stotal", F.sum("_sbn").over(Window.partitionBy(*keys))
    )
    for c in carry:
        summary = summary.withColumn(f"_sbprev_{c}", F.lag(f"_slast_{c}").over(ws)).withColumn(
            f"_sbnext_{c}", F.lead(f"_sfirst_{c}").over(ws)
        )
    for s in sums:
        summary = summary.withColumn(f"_sboff_{s}", F.coalesce(F.sum(f"_ssum_{s}").over(before), F.lit(0)))
    keep = ["_sbn", "_soff", "_stotal"] + [f"_sbprev_{c}" for c in carry] + [f"_sbnext_{c}" for c in carry]
    keep += [f"_sboff_{s}" for s in sums]
    out = join_null_safe(d, summary.select(*keys, "_sb", *keep), keys + ["_sb"])

    seq = F.col("_soff") + F.col("_sp")
    out = out.withColumn(f"{prefix}seq", seq.cast("int")).withColumn(f"{prefix}is_last", seq == F.col("_stotal"))
    for c in carry:
        out = out.withColumn(
            f"{prefix}prev_{c}", F.when(F.col("_sp") == 1, F.col(f"_sbprev_{c}")).otherwise(F.col(f"_sprev_{c}"))
        ).withColumn(
            f"{prefix}next_{c}",
            F.when(F.col("_sp") == F.col("_sbn"), F.col(f"_sbnext_{c}")).otherwise(F.col(f"_snext_{c}")),
        )
    for s in sums:
        out = out.withColumn(f"{prefix}cum_{s}", F.col(f"_sboff_{s}") + F.col(f"_scum_{s}"))
    helper = [c for c in out.columns if c.startswith("_s") and c not in df.columns]
    return out.drop(*helper)


def ordered_prefix(
    df: DataFrame,
    order: str,
    sums: Sequence[str],
    by: Sequence[str] = (),
    buckets: int = QUANTILE_BUCKETS,
) -> DataFrame:
    """Running sums over rows sorted by ``order`` (unique per ``by`` group).

    Adds ``before_s`` (sum over strictly smaller ``order`` values) and
    ``total_s`` for each s in ``sums``. Rows are split into value sub-ranges
    by a quantile sketch, so no single task sorts the whole table.
    """
    by = list(by)
    edges = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    sketch = df.groupBy(*by).agg(F.percentile_approx(F.col(order).cast("double"), edges, 20 * buckets).alias("_pe"))
    keyed = join_null_safe(df, sketch, by)
    keyed = keyed.withColumn("_pb", F.size(F.filter("_pe", lambda e: e < F.col(order).cast("double")))).drop("_pe")
    within = Window.partitionBy(*by, "_pb").orderBy(order).rowsBetween(_UNBOUNDED, -1)
    for s in sums:
        keyed = keyed.withColumn(f"_pw_{s}", F.coalesce(F.sum(s).over(within), F.lit(0)))
    per_bucket = keyed.groupBy(*by, "_pb").agg(*[F.sum(s).alias(f"_pbs_{s}") for s in sums])
    lower = Window.partitionBy(*by).orderBy("_pb").rowsBetween(_UNBOUNDED, -1)
    whole = Window.partitionBy(*by)
    for s in sums:
        per_bucket = per_bucket.withColumn(f"_po_{s}", F.coalesce(F.sum(f"_pbs_{s}").over(lower), F.lit(0)))
        per_bucket = per_bucket.withColumn(f"total_{s}", F.sum(f"_pbs_{s}").over(whole))
    out = join_null_safe(keyed, per_bucket, by + ["_pb"])
    for s in sums:
        out = out.withColumn(f"before_{s}", F.col(f"_po_{s}") + F.col(f"_pw_{s}"))
    return out.drop(*[c for c in out.columns if c.startswith("_p") and c not in df.columns])


def rank_scores(df: DataFrame, measures: Mapping[str, Column], scores: int = 5) -> DataFrame:
    """Add a score from 1 to ``scores`` per measure: 1 + ⌊scores · rows with a smaller value / all rows⌋.

    Equal values score alike; a null scores null. The least value of each score is found first, a few numbers a measure, so that
    rows are neither sorted in one task nor joined by a value that many of them share.
    """
    out = df
    for name, measure in measures.items():
        counted = df.where(measure.isNotNull()).groupBy(measure.alias("_v")).agg(F.count("*").alias("_n"))
        ranked = ordered_prefix(counted, "_v", ["_n"])
        reached = F.floor(scores * F.col("before__n") / F.col("total__n")) + 1
        least = ranked.agg(*[F.min(F.when(reached >= s, F.col("_v"))).alias(f"_least{s}") for s in range(2, scores + 1)])
        above = sum((F.coalesce(measure >= F.col(f"_least{s}"), F.lit(False)).cast("int") for s in range(2, scores + 1)), F.lit(1))
        out = out.crossJoin(F.broadcast(least)).withColumn(name, F.when(measure.isNotNull(), above)).drop(*least.columns)
    return out
