"""Funding and finance: deal summaries, company histories, round sequences, returns and cash flow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.calendar import dense_periods, period_start
from marketlens.operators.core import group_sets, join_null_safe, ratio, with_share
from marketlens.operators.ordered import quantiles, quantiles_of, sequence_within
from marketlens.session import reliable_checkpoint


def funding_summary(df: DataFrame, company: str, amount: str, by: Sequence[str], disclosed: Column | None = None) -> DataFrame:
    """Deals, funded companies, disclosed deals, total and median disclosed size per group."""
    by = list(by)
    amt = F.col(amount) if disclosed is None else F.when(disclosed, F.col(amount))
    d = df.withColumn("_amt", amt)
    agg = d.groupBy(*by).agg(
        F.count("*").alias("rounds"),
        F.count_distinct(company).alias("companies"),
        F.count("_amt").alias("disclosed"),
        F.sum("_amt").alias("raised"),
    )
    med = quantiles(d, by, "_amt", {"median": 0.5})
    return join_null_safe(agg, med, by, "left")


def company_funding(df: DataFrame, company: str, time: str, amount: str) -> DataFrame:
    """Per company: rounds, total and largest amount, first and last date and days between them."""
    agg = df.groupBy(company).agg(
        F.count("*").alias("rounds"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("total"),
        F.max(amount).alias("largest"),
        F.min(time).alias("first_date"),
        F.max(time).alias("last_date"),
    )
    return agg.withColumn("span_days", F.datediff("last_date", "first_date"))


def round_sequence(df: DataFrame, company: str, time: str, tie: str, carry: Sequence[str] = ()) -> DataFrame:
    """Number each company's rounds by time then ``tie`` and attach the previous and next round's values.

    Sorting happens within (company, year) sub-ranges, so a company with very
    many rounds does not end up in one task.
    """
    return sequence_within(df, [company], [time, tie], F.year(time), carry=[time, *carry])


def funding_patterns(df: DataFrame, company: str, time: str, tie: str, amount: str) -> DataFrame:
    """Per round number: companies reaching it, share raising again, median gap and median step-up."""
    seq = round_sequence(df.where(F.col(time).isNotNull()), company, time, tie, [amount])
    seq = seq.withColumn("_gap", F.datediff(time, f"prev_{time}").cast("double")).withColumn(
        "_step", F.try_divide(F.col(amount), F.col(f"prev_{amount}"))
    )
    seq = reliable_checkpoint(seq.select("seq", "is_last", "_gap", "_step"))  # numbered once for all figures
    agg = seq.groupBy(F.col("seq").alias("round_number")).agg(
        F.count("*").alias("companies"), F.avg((~F.col("is_last")).cast("double")).alias("raised_again_share")
    )
    meds = quantiles_of(
        seq.withColumnRenamed("seq", "round_number"), ["round_number"],
        {"gap": F.col("_gap"), "step": F.col("_step")}, {"median": 0.5},
    ).select("round_number", F.col("gap_median").alias("median_gap_days"), F.col("step_median").alias("median_step_up"))
    return agg.join(meds, "round_number", "left")


def stage_transitions(df: DataFrame, company: str, time: str, stage: str, tie: str) -> DataFrame:
    """Count and probability of each move from a stage to the company's next stage."""
    seq = round_sequence(df.where(F.col(time).isNotNull()), company, time, tie, [stage])
    moves = seq.where(~F.col("is_last")).groupBy(
        F.col(stage).alias("from_type"), F.col(f"next_{stage}").alias("to_type")
    ).agg(F.count("*").alias("moves"))
    # Moves out of each stage are a window sum over the aggregated moves, so the sequence is built once.
    return with_share(moves, "moves", ["from_type"], "probability")


def correlations(
    df: DataFrame, y: str, features: Sequence[str], by: Sequence[str] = (), sets: Sequence[Sequence[str]] | None = None
) -> DataFrame:
    """Pearson r and n on pairwise-complete rows of ``y`` with each feature; null when either is constant.

    ``sets`` adds subtotals with their ``level`` (see ``group_sets``).
    """
    by = list(by)
    aggs = []
    for i, f in enumerate(features):
        yy, xx = F.col(y).cast("double"), F.col(f).cast("double")
        aggs += [F.regr_count(yy, xx).alias(f"n{i}"), F.regr_sxy(yy, xx).alias(f"a{i}"),
                 F.regr_sxx(yy, xx).alias(f"b{i}"), F.regr_syy(yy, xx).alias(f"c{i}")]
    stats = group_sets(df, by, sets, aggs)
    rows = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"n{i}").alias("n"),
                 F.when(F.col(f"n{i}") >= 2, F.try_divide(F.col(f"a{i}"), F.sqrt(F.col(f"b{i}") * F.col(f"c{i}")))).alias("r"))
        for i, f in enumerate(features)
    ])
    out = stats.select(*by, *(["level"] if sets else []), F.inline(rows))
    return out.withColumn("r", F.when(~F.isnan("r"), F.col("r")))


def investment_returns(invested: DataFrame, returned: DataFrame, key: str, amount: str, by: Sequence[str] = ()) -> DataFrame:
    """Money in, money back, their multiple and ROI for each ``key``, such as a company, within ``by``.

    Both sides are aggregated before a full join; a side without rows counts as 0.
    """
    keys = [*by, *([] if key in by else [key])]
    a = invested.groupBy(*keys).agg(F.sum(amount).alias("invested"))
    b = returned.groupBy(*keys).agg(F.sum(amount).alias("returned"))
    out = join_null_safe(a, b, keys, "full").fillna({"invested": 0.0, "returned": 0.0})
    return out.withColumn("multiple", ratio("returned", "invested")).withColumn("roi", F.col("multiple") - 1)


def cumulative_cashflow(flows: DataFrame, period: str, amount: str, by: Sequence[str] = (), grain: str | None = None) -> DataFrame:
    """Net flow and running balance per dense period; flags the payback period.

    ``flows`` holds signed amounts. ``period`` is a whole number such as a year or, with a ``grain`` (day, week,
    month, quarter, year), a date or time, which the start of its period replaces. Periods run
    densely from each group's first to last one; flows without one are left out. ``payback`` is true only
    in the first period whose balance is ≥ 0 after an earlier negative one.
    """
    by = list(by)
    flows = flows.where(F.col(period).isNotNull())
    if grain:
        flows = flows.withColumn(period, period_start(period, grain))
    net = flows.groupBy(*by, period).agg(F.sum(amount).cast("double").alias("net"))
    bounds = net.groupBy(*by).agg(F.min(period).alias("_lo"), F.max(period).alias("_hi"))
    grid = dense_periods(bounds, "_lo", "_hi", grain, period) if grain else bounds.select(*by, F.explode(F.sequence("_lo", "_hi")).alias(period))
    series = join_null_safe(grid, net, by + [period], "left").fillna({"net": 0.0})
    w = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(1))).orderBy(period)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    series = series.withColumn("balance", F.sum("net").over(running))
    neg_before = F.coalesce(F.min("balance").over(w.rowsBetween(Window.unboundedPreceding, -1)) < 0, F.lit(False))
    series = series.withColumn("_cand", (F.col("balance") >= 0) & neg_before)
    first = F.sum(F.col("_cand").cast("int")).over(running) == 1
    return series.withColumn("payback", F.col("_cand") & first).drop("_cand")
