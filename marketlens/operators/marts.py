"""Tables behind dashboards, charts and recommendations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.core import group_figures, join_null_safe, ratio
from marketlens.operators.ordered import quantiles
from marketlens.session import reliable_checkpoint
from marketlens.sources.sinks import empty_partition, overwrite_partitions


def dashboard_mart(
    df: DataFrame,
    sets: Mapping[str, Sequence[str]],
    measures: Sequence[Column],
    dims: Sequence[str] | None = None,
) -> DataFrame:
    """Measures for each named grouping set in one aggregation.

    ``sets`` maps a level name to its grouping columns. Every measure,
    distinct counts included, is computed at each level directly (each row is
    repeated per set), so nothing is summed across levels. Columns outside a
    set are null and ``level`` names the set, which also tells a null key apart
    from a subtotal.

    Columns in all sets are grouped as they are. If ``df`` is partitioned by them and
    by the column whose distinct values are counted, the repeated rows are not shuffled.
    """
    dims = list(dims or dict.fromkeys(c for cols in sets.values() for c in cols))
    at = {d: d if all(d in cols for cols in sets.values()) else f"_at_{d}" for d in dims}
    levels = [
        F.struct(
            F.lit(name).alias("level"),
            *[(F.col(d) if d in cols else F.lit(None).cast(df.schema[d].dataType)).alias(a) for d, a in at.items() if a != d],
        )
        for name, cols in sets.items()
    ]
    out = df.select("*", F.inline(F.array(*levels))).groupBy(*at.values(), "level").agg(*measures)
    return out.select(*[F.col(a).alias(d) for d, a in at.items()], *out.columns[len(at) + 1 :], "level")


def refresh_mart(
    path: str,
    changed: DataFrame,
    period: str,
    build: Callable[[DataFrame], DataFrame],
    source: DataFrame,
) -> DataFrame:
    """Rebuild only the periods of a saved mart touched by ``changed`` rows.

    ``changed`` holds the new, corrected or withdrawn input rows (with column
    ``period``); ``source`` is the full input from which ``build`` computes
    mart rows. Only the touched periods are recomputed and overwritten with
    dynamic partition overwrite; every other partition folder stays as it
    is. A touched period without rows after the rebuild has none in the mart
    either. Returns the touched periods.
    """
    touched = group_figures(changed.select(period).distinct())
    rebuilt = reliable_checkpoint(build(source.join(touched, period, "left_semi")))
    overwrite_partitions(rebuilt, path, [period])
    stored = changed.sparkSession.read.parquet(path)
    emptied = stored.join(touched, period, "left_semi").select(period).distinct().join(rebuilt, period, "left_anti")
    for row in emptied.collect():  # at most the touched periods
        empty_partition(stored.drop(period), path, period, row[0])
    return touched


def pivot_table(
    df: DataFrame,
    rows: Sequence[str],
    column: str,
    values: Sequence,
    measures: Mapping[str, tuple[Column, object]],
) -> DataFrame:
    """Cross-table of ``rows`` by the listed ``values`` of ``column``.

    ``measures`` maps a suffix to (aggregate, value for an empty cell); the
    output columns are ``<value>_<suffix>``. Listing the values keeps the
    pivot to one aggregation without a pass to discover them.
    """
    aggs = [agg.alias(suffix) for suffix, (agg, _) in measures.items()]
    out = df.groupBy(*rows).pivot(column, list(values)).agg(*aggs)
    if len(aggs) == 1:
        (suffix,) = measures
        out = out.select(*rows, *[F.col(str(v)).alias(f"{v}_{suffix}") for v in values])
    fills = {}
    for suffix, (_, empty) in measures.items():
        for v in values:
            if empty is not None:
                fills[f"{v}_{suffix}"] = empty
    return out.fillna(fills) if fills else out


def histogram(
    df: DataFrame, column: str, bins: int = 20, by: Sequence[str] = (), count_name: str = "ads"
) -> DataFrame:
    """Equal-width bins between each group's min and max, empty bins included.

    Bin k (1..bins) covers [lo, hi); the last bin also holds the maximum.
    When min equals max every row falls in bin 1.
    """
    by = list(by)
    vals = df.where(F.col(column).isNotNull())
    rng = vals.groupBy(*by).agg(F.min(column).alias("_min"), F.max(column).alias("_max"), F.count("*").alias("_n"))
    rng = group_figures(rng.withColumn("_w", (F.col("_max") - F.col("_min")) / bins))
    keyed = join_null_safe(vals, rng, by)
    raw_bin = F.floor((F.col(column) - F.col("_min")) / F.col("_w")) + 1
    keyed = keyed.withColumn("bin", F.when(F.col("_w") == 0, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int"))
    counts = keyed.groupBy(*by, "bin").agg(F.count("*").alias(count_name))
    grid = rng.crossJoin(F.broadcast(df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))))
    out = join_null_safe(grid, counts, by + ["bin"], "left").fillna({count_name: 0})
    return out.select(
        *by,
        "bin",
        (F.col("_min") + (F.col("bin") - 1) * F.col("_w")).alias("lo"),
        (F.col("_min") + F.col("bin") * F.col("_w")).alias("hi"),
        F.col(count_name).cast("bigint").alias(count_name),
        ratio(count_name, "_n").alias("share"),
    )


def box_summary(df: DataFrame, column: str, by: Sequence[str] = (), count_name: str = "rows", k: float = 1.5) -> DataFrame:
    """Quartiles, fences, whiskers (extreme values inside the fences) and outlier count per group."""
    by = list(by)
    vals = df.where(F.col(column).isNotNull())
    q = quantiles(vals, by, column, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    q = group_figures(q.withColumn("_lf", F.col("q1") - k * iqr).withColumn("_uf", F.col("q3") + k * iqr))
    keyed = join_null_safe(vals, q.select(*by, "_lf", "_uf"), by)
    v = F.col(column)
    stats = keyed.groupBy(*by).agg(
        F.count("*").alias(count_name),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.min(F.when(v >= F.col("_lf"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_uf"), v)).alias("whisker_high"),
        F.count_if((v < F.col("_lf")) | (v > F.col("_uf"))).alias("outliers"),
    )
    return join_null_safe(stats, q.drop("_lf", "_uf"), by)


def recommend(metrics: DataFrame, keys: Sequence[str], rules: Sequence[tuple[str, Column, str, int, Column]]) -> DataFrame:
    """One row per segment and matching rule: action, priority and the supporting metric.

    Each rule is (rule name, condition, action text, priority, metric
    value). Rules are evaluated as columns of the metrics row, so this is a
    projection plus ``inline``; no rows are shuffled.
    """
    hits = F.array_compact(
        F.array(
            *[
                F.when(
                    F.coalesce(cond, F.lit(False)),
                    F.struct(
                        F.lit(name).alias("rule"),
                        F.lit(action).alias("action"),
                        F.lit(priority).alias("priority"),
                        value.cast("double").alias("metric_value"),
                    ),
                )
                for name, cond, action, priority, value in rules
            ]
        )
    )
    return metrics.select(*keys, F.inline(hits))
