"""Preprocessing: rule filters, text and type cleaning, deduplication, filling, outliers, bands, splits."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.parse import parse_date, parse_failed, parse_money
from marketlens.functions.text import WHITESPACE, normalize_text as normalize_text_expr, strip_ws
from marketlens.operators.core import group_figures, join_null_safe
from marketlens.operators.ordered import quantiles


def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose test is false or null; null when all pass."""
    return F.coalesce(*[F.when(~F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in rules], F.lit(None).cast("string"))


def filter_rows(
    df: DataFrame,
    rules: Sequence[tuple[str, Column]],
    keep_rejected: bool = False,
    label: str = "failed_rule",
) -> DataFrame:
    """Apply named predicates in order.

    Without ``keep_rejected`` only rows passing every rule remain. With it,
    every row is kept and labelled with ``label`` (the first failed rule,
    null if none) and ``passed``.
    """
    labelled = df.withColumn(label, first_failed_rule(rules))
    if keep_rejected:
        return labelled.withColumn("passed", F.col(label).isNull())
    return labelled.where(F.col(label).isNull()).drop(label)


def normalize_text(df: DataFrame, cols: Sequence[str], synonyms: Mapping[str, str] | None = None) -> DataFrame:
    """Strip, collapse white space, lower-case and map synonyms in place; blanks become null."""
    return df.withColumns({c: normalize_text_expr(c, synonyms) for c in cols})


def parse_types(df: DataFrame, spec: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Parse raw text columns.

    ``spec`` maps an output column to (raw column, kind) with kind ``date``,
    ``money``, ``double``, ``long`` or ``json:<ddl schema>``. Each output gets a
    ``<output>_failed`` flag: a present value that did not parse.
    """
    out = df
    for target, (raw, kind) in spec.items():
        if kind == "date":
            parsed = parse_date(raw)
        elif kind == "money":
            parsed = parse_money(raw)
        elif kind in ("double", "long", "int"):
            parsed = F.regexp_replace(strip_ws(raw), rf"(?:{WHITESPACE}|,)+", "").try_cast(kind)
        elif kind.startswith("json:"):
            # Malformed text would give a struct of nulls instead of null.
            parsed = F.when(F.try_parse_json(F.col(raw)).isNotNull(), F.from_json(F.col(raw), kind[5:]))
        else:
            raise ValueError(f"unknown kind {kind}")
        out = out.withColumn(target, parsed).withColumn(f"{target}_failed", parse_failed(raw, F.col(target)))
    return out


def deduplicate(df: DataFrame, keys: Sequence[str] | None = None, order_by: Sequence[Column] | None = None) -> DataFrame:
    """Drop exact copies, or keep the first row per key under a total order.

    With ``order_by`` the winner is chosen by an aggregate (``max_by`` over a
    struct of the row), so each key is combined map-side and no key's rows
    are sorted together in one task.
    """
    if not keys:
        return df.distinct()
    keys = list(keys)
    if not order_by:
        return df.dropDuplicates(keys)
    others = [c for c in df.columns if c not in keys]
    # The row with the greatest ``order_by`` value wins; negate a column to prefer its smallest value.
    winner = F.max_by(F.struct(*others), F.struct(*order_by)).alias("_row")
    return df.groupBy(*keys).agg(winner).select(*keys, "_row.*")


def fill_missing(
    df: DataFrame,
    column: str,
    strategy: str = "median",
    by: Sequence[str] = (),
    value=None,
    valid: Column | None = None,
    out: str | None = None,
) -> DataFrame:
    """Fill nulls (or values failing ``valid``) with a constant or the group's mean, median or mode.

    The group statistic falls back to the statistic over all rows. Adds
    ``<out>`` (default: ``<column>_filled``) and ``was_filled``.
    """
    by = list(by)
    out = out or f"{column}_filled"
    ok = F.col(column).isNotNull() if valid is None else F.coalesce(valid, F.lit(False))
    good = df.where(ok)
    if strategy == "constant":
        stat_col = F.lit(value)
        result = df.withColumn(out, F.when(ok, F.col(column)).otherwise(stat_col))
        return result.withColumn("was_filled", ~ok)

    def stat(frame, keys):
        if strategy == "median":
            return quantiles(frame, keys, column, {"_fill": 0.5})
        if strategy == "mean":
            return frame.groupBy(*keys).agg(F.avg(column).alias("_fill"))
        if strategy == "mode":
            counted = frame.groupBy(*keys, column).agg(F.count("*").alias("_n"))
            # Most frequent value; ties go to the smallest value.
            return counted.groupBy(*keys).agg(F.min_by(column, F.struct(-F.col("_n"), F.col(column))).alias("_fill"))
        raise ValueError("strategy must be constant, mean, median or mode")

    overall = stat(good, []).select(F.col("_fill").alias("_fill_all"))
    result = df.crossJoin(F.broadcast(overall))
    if by:
        group_stat = group_figures(stat(good, by).withColumnRenamed("_fill", "_fill_group"))
        result = join_null_safe(result, group_stat, by, "left")
        fill = F.coalesce(F.col("_fill_group"), F.col("_fill_all"))
    else:
        fill = F.col("_fill_all")
    result = result.withColumn(out, F.when(ok, F.col(column)).otherwise(fill)).withColumn("was_filled", ~ok)
    return result.drop("_fill_all", "_fill_group")


def iqr_fences(df: DataFrame, column: str, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Per group: q1, q3 and the fences q1 − k·IQR and q3 + k·IQR."""
    q = quantiles(df, by, column, {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    return q.withColumn("lower_fence", F.col("q1") - k * iqr).withColumn("upper_fence", F.col("q3") + k * iqr)


def handle_outliers(
    df: DataFrame,
    column: str,
    method: str = "iqr",
    action: str = "flag",
    by: Sequence[str] = (),
    bounds: tuple[float, float] = (0.01, 0.99),
) -> DataFrame:
    """Flag, drop or clip values strictly outside IQR fences or percentile bounds; nulls pass through.

    Adds ``lower_fence``, ``upper_fence``, ``is_outlier`` and ``clipped``.
    """
    by = list(by)
    if method == "iqr":
        fences = iqr_fences(df, column, by).drop("q1", "q3")
    elif method == "percentile":
        fences = quantiles(df, by, column, {"lower_fence": bounds[0], "upper_fence": bounds[1]})
    else:
        raise ValueError("method must be iqr or percentile")
    joined = join_null_safe(df, group_figures(fences), by, "left") if by else df.crossJoin(F.broadcast(fences))
    v = F.col(column)
    flagged = joined.withColumn(
        "is_outlier", F.when(v.isNotNull(), (v < F.col("lower_fence")) | (v > F.col("upper_fence")))
    ).withColumn(
        "clipped", F.when(v.isNotNull(), F.least(F.greatest(v, F.col("lower_fence")), F.col("upper_fence")))
    )
    if action == "drop":
        return flagged.where(~F.coalesce(F.col("is_outlier"), F.lit(False)))
    return flagged


def bucketize(c, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the ``[lo, hi)`` band holding ``c``; the outer bands are open-ended.

    ``labels`` has one more entry than ``edges``. Null stays null.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    col = F.col(c) if isinstance(c, str) else c
    expr = F.when(col.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(col < edge, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def split_values(df: DataFrame, column: str, separator: str = ";", name: str = "value", weight: str = "weight") -> DataFrame:
    """One row per distinct piece of a multi-valued text column, weighted 1/pieces.

    Pieces are stripped of white space and empty pieces dropped. A row with no
    pieces keeps one row with a null value and weight 1, so weights per input
    row always sum to 1.
    """
    pieces = F.array_distinct(
        F.filter(F.transform(F.split(F.col(column), re.escape(separator)), lambda p: strip_ws(p)), lambda p: p != "")
    )
    tmp = df.withColumn("_pieces", F.coalesce(pieces, F.array().cast("array<string>")))
    n = F.size("_pieces")
    return tmp.select(
        *[c for c in df.columns if c != column],
        F.explode_outer(F.when(n > 0, F.col("_pieces"))).alias(name),
        F.when(n > 0, 1.0 / n).otherwise(1.0).alias(weight),
    )


def to_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "measure", value: str = "value") -> DataFrame:
    """One row per id and measure column, nulls kept."""
    return df.unpivot(list(ids), list(cols), name, value)
