"""Hypothesis tests computed from sufficient statistics.

Spark reduces the data to counts, sums and sums of squares (or to counts per
distinct value for the rank test); samples are never collected. Every test
returns sample sizes, the statistic, ``p_value`` and ``reject`` at ``alpha``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.stats import chi2_upper, normal_two_sided, t_two_sided, t_upper
from marketlens.operators.ordered import ordered_prefix

ALPHA = 0.05


def prepare_samples(df: DataFrame, unit: str, group: str, value: str, overlap: str = "flag", extra: Sequence[Column] = ()) -> DataFrame:
    """One summed observation per unit and group.

    Units seen in several groups break the independence the tests assume:
    ``overlap='flag'`` keeps them with ``overlap`` true, ``'drop'`` removes them.
    Rows without a unit or group are left out.
    """
    obs = df.where(F.col(group).isNotNull() & F.col(unit).isNotNull()).groupBy(unit, group).agg(F.sum(value).alias(value), *extra)
    # Groups per unit: a window over the aggregated rows (at most one per group for each unit).
    out = obs.withColumn("groups", F.count("*").over(Window.partitionBy(unit))).withColumn("overlap", F.col("groups") > 1)
    if overlap == "drop":
        out = out.where(~F.col("overlap"))
    return out


def _p_value(stat: Column, dist_df: Column | None, alternative: str) -> Column:
    if dist_df is None:  # normal
        two = normal_two_sided(stat)
        if alternative == "two-sided":
            return two
        upper = F.when(stat >= 0, two / 2).otherwise(1 - two / 2)
        return upper if alternative == "greater" else 1 - upper
    if alternative == "two-sided":
        return t_two_sided(stat, dist_df)
    upper = t_upper(stat, dist_df)
    return upper if alternative == "greater" else 1 - upper


def t_test(
    df: DataFrame, group: str, value: str, a, b, by: Sequence[str] = (), alternative: str = "two-sided", alpha: float = ALPHA,
    both_vary: bool = False,
) -> DataFrame:
    """Welch's two-sample t test of group ``a`` against ``b`` (t > 0 when a's mean is larger).

    Statistics are null when a group has fewer than 2 observations or both
    variances are 0; with ``both_vary``, also when only one of them is.
    """
    by = list(by)
    v = F.col(value).cast("double")
    ga, gb = F.col(group) == a, F.col(group) == b
    s = df.where(v.isNotNull()).groupBy(*by).agg(
        F.count_if(ga).alias("n_a"), F.count_if(gb).alias("n_b"),
        F.avg(F.when(ga, v)).alias("mean_a"), F.avg(F.when(gb, v)).alias("mean_b"),
        F.var_samp(F.when(ga, v)).alias("_var_a"), F.var_samp(F.when(gb, v)).alias("_var_b"),
    )
    va, vb = F.col("_var_a") / F.col("n_a"), F.col("_var_b") / F.col("n_b")
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & ((F.least(va, vb) if both_vary else va + vb) > 0)
    t = F.when(ok, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(va + vb))
    dof = F.when(ok, (va + vb) * (va + vb) / (va * va / (F.col("n_a") - 1) + vb * vb / (F.col("n_b") - 1)))
    s = s.withColumn("t", t).withColumn("df", dof)
    s = s.withColumn("p_value", _p_value(F.col("t"), F.col("df"), alternative))
    return s.withColumn("reject", F.col("p_value") < alpha).drop("_var_a", "_var_b")


def rank_sum_test(
    df: DataFrame, group: str, value: str, a, b, by: Sequence[str] = (), alternative: str = "two-sided", alpha: float = ALPHA
) -> DataFrame:
    """Mann–Whitney U test of ``a`` against ``b`` with mid-ranks, tie and continuity corrections.

    ``alternative`` is 'two-sided', 'greater' (a tends to larger values) or 'less'.

    Observations are counted per distinct value; mid-ranks come from a
    distributed prefix sum over the distinct values, so no task sorts the
    pooled sample.
    """
    by = list(by)
    v = F.col(value).cast("double")
    per_value = df.where(v.isNotNull() & F.col(group).isin(a, b)).groupBy(*by, v.alias("_v")).agg(
        F.count_if(F.col(group) == a).alias("_na"), F.count("*").alias("_t")
    )
    ranked = ordered_prefix(per_value, "_v", ["_t"], by)
    midrank = F.col("before__t") + (F.col("_t") + 1) / 2.0
    s = ranked.groupBy(*by).agg(
        F.sum("_na").alias("n_a"),
        F.sum(F.col("_t") - F.col("_na")).alias("n_b"),
        F.sum(F.col("_na") * midrank).alias("_ra"),
        F.sum(F.pow(F.col("_t").cast("double"), 3) - F.col("_t")).alias("_ties"),
    )
    # Products of large counts exceed whole numbers.
    n_a, n_b = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    n = n_a + n_b
    u = F.col("_ra") - n_a * (n_a + 1) / 2.0
    mu = n_a * n_b / 2.0
    sigma2 = n_a * n_b / 12.0 * ((n + 1) - F.try_divide(F.col("_ties"), n * (n - 1)))
    ok = (F.col("n_a") > 0) & (F.col("n_b") > 0) & (sigma2 > 0)
    side = {"two-sided": F.signum(u - mu), "greater": F.lit(1.0), "less": F.lit(-1.0)}[alternative]
    s = s.withColumn("u", F.when(ok, u)).withColumn("z", F.when(ok, (u - mu - 0.5 * side) / F.sqrt(sigma2)))
    s = s.withColumn("p_value", _p_value(F.col("z"), None, alternative))
    return s.withColumn("reject", F.col("p_value") < alpha).drop("_ra", "_ties")


def proportion_test(
    df: DataFrame, group: str, success: str | Column, a, b, by: Sequence[str] = (), alternative: str = "two-sided",
    alpha: float = ALPHA,
) -> DataFrame:
    """Two-sample z test of success rates with pooled variance; 'greater' asks whether a's rate is larger."""
    by = list(by)
    ok_col = F.col(success) if isinstance(success, str) else success
    ga, gb = F.col(group) == a, F.col(group) == b
    s = df.groupBy(*by).agg(
        F.count_if(ga).alias("n_a"), F.count_if(ga & ok_col).alias("x_a"),
        F.count_if(gb).alias("n_b"), F.count_if(gb & ok_col).alias("x_b"),
    )
    return compare_rates(s, alternative, alpha)


def compare_rates(counts: DataFrame, alternative: str = "two-sided", alpha: float = ALPHA) -> DataFrame:
    """The z test of ``proportion_test`` on rows that already hold successes ``x_a``, ``x_b`` of ``n_a``, ``n_b`` trials."""
    rate_a, rate_b = F.try_divide(F.col("x_a"), F.col("n_a")), F.try_divide(F.col("x_b"), F.col("n_b"))
    pooled = F.try_divide(F.col("x_a") + F.col("x_b"), F.col("n_a") + F.col("n_b"))
    ok = (F.col("n_a") > 0) & (F.col("n_b") > 0) & (pooled > 0) & (pooled < 1)
    se = F.sqrt(pooled * (1 - pooled) * (1.0 / F.col("n_a") + 1.0 / F.col("n_b")))
    s = counts.withColumn("rate_a", rate_a).withColumn("rate_b", rate_b).withColumn("z", F.when(ok, (rate_a - rate_b) / se))
    s = s.withColumn("p_value", _p_value(F.col("z"), None, alternative))
    return s.withColumn("reject", F.col("p_value") < alpha)


def independence_test(df: DataFrame, row: str, col: str, by: Sequence[str] = (), alpha: float = ALPHA) -> DataFrame:
    """Pearson's χ² test of independence (no continuity correction) and Cramér's V.

    Empty cells count: χ² = Σ over observed cells of o²/e − n, which equals the
    sum over the full table without materialising its empty cells.
    """
    by = list(by)
    cells = df.groupBy(*by, row, col).agg(F.count("*").alias("_o"))
    # Margins are window sums over the observed cells, so the facts are counted once.
    cells = cells.withColumn("_r", F.sum("_o").over(Window.partitionBy(*by, row))).withColumn(
        "_c", F.sum("_o").over(Window.partitionBy(*by, col))
    )
    s = cells.groupBy(*by).agg(
        F.sum("_o").alias("n"),
        F.count_distinct(row).alias("rows"),
        F.count_distinct(col).alias("cols"),
        F.sum(F.col("_o") / F.col("_r") * (F.col("_o") / F.col("_c"))).alias("_s"),
    )
    s = s.withColumn("_s", F.col("_s") * F.col("n"))
    ok = (F.col("rows") > 1) & (F.col("cols") > 1)
    s = s.withColumn("chi2", F.when(ok, F.col("_s") - F.col("n"))).withColumn(
        "dof", F.when(ok, (F.col("rows") - 1) * (F.col("cols") - 1))
    )
    s = s.withColumn("p_value", chi2_upper(F.col("chi2"), F.col("dof"))).withColumn(
        "cramers_v", F.sqrt(F.col("chi2") / (F.col("n") * (F.least("rows", "cols") - 1)))
    )
    return s.withColumn("reject", F.col("p_value") < alpha).drop("_s")


def adjust_p_values(df: DataFrame, p: str, methods: Sequence[str] = ("bonferroni", "holm", "bh"), by: Sequence[str] = (), tie: str | None = None) -> DataFrame:
    """Family-wise (Bonferroni, Holm) and false-discovery (Benjamini–Hochberg) adjusted p-values.

    Rows with a null p-value are not part of the family and get null
    adjustments. The windows run over one row per test.
    """
    by = list(by)
    fam = df.where(F.col(p).isNotNull())
    base = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(1))
    order = [F.col(p)] + ([F.col(tie)] if tie else [])
    w = base.orderBy(*order)
    fam = fam.withColumn("_i", F.row_number().over(w)).withColumn("_m", F.count("*").over(base))
    if "bonferroni" in methods:
        fam = fam.withColumn("p_bonferroni", F.least(F.lit(1.0), F.col("_m") * F.col(p)))
    if "holm" in methods:
        step = (F.col("_m") - F.col("_i") + 1) * F.col(p)
        fam = fam.withColumn("p_holm", F.least(F.lit(1.0), F.max(step).over(w.rowsBetween(Window.unboundedPreceding, 0))))
    if "bh" in methods:
        step = F.least(F.lit(1.0), F.col("_m") * F.col(p) / F.col("_i"))
        fam = fam.withColumn("p_bh", F.min(step).over(w.rowsBetween(0, Window.unboundedFollowing)))
    fam = fam.drop("_i", "_m")
    rest = df.where(F.col(p).isNull())
    for c in ("p_bonferroni", "p_holm", "p_bh"):
        if c in fam.columns:
            rest = rest.withColumn(c, F.lit(None).cast("double"))
    return fam.unionByName(rest)
