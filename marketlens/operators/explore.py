"""Exploration of a table before analysis: profiles, value counts, key and reference checks, coverage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.calendar import period_sequence, period_start
from marketlens.operators.core import join_null_safe, ratio, small_tasks, with_share
from marketlens.operators.ordered import quantiles
from marketlens.session import reliable_checkpoint

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def profile_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: rows, nulls, null share, distinct values, min, max and numeric summaries.

    Counts, extremes and moments come from one aggregation over the table.
    Distinct counts and quartiles come from a long (column, value) form that
    is aggregated per distinct value first, so a column with few values costs
    few rows after the map-side combine.
    """
    cols = list(cols or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in cols if isinstance(types[c], _NUMERIC)]

    aggs = [F.count("*").alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"n{i}"),
            F.min(c).cast("string").alias(f"lo{i}"),
            F.max(c).cast("string").alias(f"hi{i}"),
        ]
        if c in numeric:
            aggs += [F.avg(F.col(c).cast("double")).alias(f"mu{i}"), F.stddev_samp(F.col(c).cast("double")).alias(f"sd{i}")]
    wide = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        num = c in numeric
        structs.append(
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("nulls"),
                F.col(f"lo{i}").alias("min_value"),
                F.col(f"hi{i}").alias("max_value"),
                (F.col(f"mu{i}") if num else F.lit(None).cast("double")).alias("mean"),
                (F.col(f"sd{i}") if num else F.lit(None).cast("double")).alias("stddev"),
            )
        )
    summary = wide.select("_rows", F.inline(F.array(*structs)))

    long = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("position"),
                        F.col(c).cast("string").alias("sv"),
                        (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("dv"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
    ).where(F.col("sv").isNotNull())
    distinct = long.groupBy("position", "sv").agg(F.count("*").alias("_c")).groupBy("position").agg(
        F.count("*").alias("distinct")
    )
    quart = quantiles(long.where(F.col("dv").isNotNull()), ["position"], "dv", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    out = summary.join(distinct, "position", "left").join(quart, "position", "left")
    return out.select(
        F.col("position").cast("int"),
        "column_name",
        F.col("_rows").alias("rows"),
        "nulls",
        ratio("nulls", "_rows").alias("null_share"),
        F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
        "min_value",
        "max_value",
        "mean",
        "stddev",
        "q1",
        "median",
        "q3",
    )


def value_counts(df: DataFrame, column: str, by: Sequence[str] = (), count_name: str = "rows") -> DataFrame:
    """Count and share of each value of ``column`` (null included) within ``by``."""
    by = list(by)
    counts = df.groupBy(*by, column).agg(F.count("*").alias(count_name))
    return with_share(counts, count_name, by, many=True)


def check_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows, null keys, distinct keys, duplicated keys, surplus rows and exact copies."""
    keys = list(keys)
    any_null = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    per_key = df.where(~any_null).groupBy(*keys).agg(F.count("*").alias("_n"))
    key_stats = per_key.agg(
        F.count("*").alias("distinct_keys"),
        F.count_if(F.col("_n") > 1).alias("duplicated_keys"),
    )
    table_stats = df.agg(F.count("*").alias("rows"), F.count_if(any_null).alias("null_keys"))
    copies = df.groupBy(*df.columns).agg(F.count("*").alias("_n")).agg(F.sum(F.col("_n") - 1).alias("exact_copies"))
    out = table_stats.crossJoin(key_stats).crossJoin(copies)
    return out.select(
        "rows",
        "null_keys",
        "distinct_keys",
        "duplicated_keys",
        (F.col("rows") - F.col("distinct_keys") - F.col("null_keys")).alias("surplus_rows"),
        F.coalesce("exact_copies", F.lit(0)).cast("bigint").alias("exact_copies"),
    )


def check_references(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str, name: str) -> DataFrame:
    """Matched, orphaned and null references of ``child.child_key`` to ``parent.parent_key``.

    Child references are aggregated to distinct ids first, so the semi and
    anti joins see one row per id.
    """
    ids = child.groupBy(F.col(child_key).alias("_id")).agg(F.count("*").alias("_n"))
    parents = parent.select(F.col(parent_key).alias("_id")).where(F.col("_id").isNotNull()).distinct()
    matched = ids.join(parents, "_id", "left_semi").agg(F.sum("_n").alias("matched_rows"))
    orphans = ids.where(F.col("_id").isNotNull()).join(parents, "_id", "left_anti").agg(
        F.sum("_n").alias("orphan_rows"), F.count("*").alias("orphan_ids")
    )
    nulls = ids.where(F.col("_id").isNull()).agg(F.sum("_n").alias("null_refs"))
    total = ids.agg(F.sum("_n").alias("child_rows"))
    childless = parents.join(ids.where(F.col("_id").isNotNull()), "_id", "left_anti").agg(
        F.count("*").alias("childless_parents")
    )
    out = total.crossJoin(matched).crossJoin(orphans).crossJoin(nulls).crossJoin(childless)
    zero = F.lit(0).cast("bigint")
    return out.select(
        F.lit(name).alias("reference"),
        F.coalesce("child_rows", zero).cast("bigint").alias("child_rows"),
        F.coalesce("matched_rows", zero).cast("bigint").alias("matched_rows"),
        F.coalesce("orphan_rows", zero).cast("bigint").alias("orphan_rows"),
        F.coalesce("orphan_ids", zero).cast("bigint").alias("orphan_ids"),
        F.coalesce("null_refs", zero).cast("bigint").alias("null_refs"),
        F.coalesce("childless_parents", zero).cast("bigint").alias("childless_parents"),
    )


def find_references(tables: Mapping[str, DataFrame], min_matched: float = 0.95) -> DataFrame:
    """Likely references between the columns of several tables.

    Whole-number and text columns take part. A parent is a column without nulls or repeated values. A child
    refers to it if at least ``min_matched`` of its rows with a value hold one that the parent has. Matches by
    chance stay in. Each table is read in one pass: every distinct value is listed once with the
    columns that hold it, and the pairs of columns are counted from these lists. Values are counted within
    parts of a table first, so that a frequent one is no burden, and then over all tables, both in tasks of limited size.

    Returns child and parent as 'table.column', child_rows, orphan_rows, orphan_share and parent_used_share.
    """
    cells, total = [], 0
    for name, df in tables.items():
        fields = {f.name: "text" if isinstance(f.dataType, T.StringType) else "number" for f in df.schema if isinstance(f.dataType, (T.IntegralType, T.StringType))}
        entries = [F.struct(F.lit(f"{name}.{c}").alias("column"), F.lit(kind).alias("kind"), F.col(f"`{c}`").cast("string").alias("value")) for c, kind in fields.items()]
        if entries:
            here = df.count() * len(entries)
            parts = small_tasks(here)
            dealt = df.select(*[f"`{c}`" for c in fields], (F.monotonically_increasing_id() % parts).cast("int").alias("_part")).repartitionById(parts, "_part")
            cells.append(dealt.select("_part", F.inline(F.array(*entries))).groupBy("_part", "column", "kind", "value").agg(F.count("*").alias("rows")).drop("_part"))
            total += here
    counts = reduce(DataFrame.unionByName, cells).repartition(small_tasks(total), "kind", "value")
    values = reliable_checkpoint(counts.groupBy("column", "kind", "value").agg(F.sum("rows").alias("rows")))
    held = F.col("value").isNotNull()
    columns = values.groupBy("column").agg(
        F.coalesce(F.sum(F.when(held, F.col("rows"))), F.lit(0)).alias("held"), F.count("value").alias("distinct"), F.count_if(~held).alias("nulls")
    ).collect()  # one row a column
    parents = [c["column"] for c in columns if c["held"] and not c["nulls"] and c["held"] == c["distinct"]]
    sizes = values.sparkSession.createDataFrame([(c["column"], c["held"]) for c in columns], "column string, held long")

    holders = values.where(held).groupBy("kind", "value").agg(F.collect_list(F.struct("column", "rows")).alias("holders"))
    pairs = holders.select("holders", F.explode("holders").alias("p")).where(F.col("p.column").isin(parents))
    pairs = pairs.select(F.col("p.column").alias("parent"), F.inline("holders")).where(F.col("column") != F.col("parent"))
    found = pairs.groupBy(F.col("column").alias("child"), "parent").agg(F.sum("rows").alias("matched"), F.count("*").alias("used"))
    found = found.join(F.broadcast(sizes.toDF("child", "child_rows")), "child").join(F.broadcast(sizes.toDF("parent", "parent_rows")), "parent")
    orphans = F.col("child_rows") - F.col("matched")
    return found.where(F.col("matched") >= min_matched * F.col("child_rows")).select(
        "child", "parent", "child_rows", orphans.alias("orphan_rows"), ratio(orphans, "child_rows").alias("orphan_share"),
        ratio("used", "parent_rows").alias("parent_used_share"),
    )


def period_coverage(df: DataFrame, time: str, grain: str = "day", by: Sequence[str] = ()) -> DataFrame:
    """Per period from the first to the last observed one: rows, first and last time, empty and edge flags."""
    by = list(by)
    timed = df.where(F.col(time).isNotNull()).withColumn("period", period_start(time, grain))
    stats = timed.groupBy(*by, "period").agg(
        F.count("*").alias("rows"), F.min(time).alias("first_time"), F.max(time).alias("last_time")
    )
    bounds = stats.groupBy(*by).agg(F.min("period").alias("_lo"), F.max("period").alias("_hi"))
    periods = bounds.select(*by, "_lo", "_hi", F.explode(period_sequence(F.col("_lo"), F.col("_hi"), grain)).alias("period"))
    out = join_null_safe(periods, stats, by + ["period"], "left")
    return out.select(
        *by,
        "period",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "first_time",
        "last_time",
        (F.coalesce("rows", F.lit(0)) == 0).alias("is_empty"),
        ((F.col("period") == F.col("_lo")) | (F.col("period") == F.col("_hi"))).alias("is_edge"),
    )


__all__ = ["check_keys", "check_references", "period_coverage", "profile_columns", "value_counts"]
