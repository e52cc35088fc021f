"""Small relational building blocks shared by every operator module."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import reliable_checkpoint

# Largest dimension (in rows) that ``broadcast_if_small`` ships to every task.
BROADCAST_ROW_LIMIT = 1_000_000
# Rows or entries that one task aggregates after ``small_tasks``.
UNITS_A_TASK = 1_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """num / den as double; null when the denominator is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    Meant for stored dimension tables and the short key lists that steer
    incremental writes (the periods a batch touches), where the check is one
    small job.
    Above the limit the frame is returned unchanged, and the join planner
    falls back to a shuffled (sort-merge) join, so growth never overloads
    executors. Frames derived from fact tables (per-group statistics,
    sketches) are joined plainly instead: adaptive execution measures their
    real size after the shuffle that produces them and broadcasts only when
    small, without computing them twice.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def small_tasks(units: int) -> int:
    """Number of tasks among which ``units`` (rows, or the entries made of them) are dealt before an aggregation that keeps most of them.

    It grows with the data, so the memory of one task does not. Pass it to ``repartition``: adaptive execution would
    merge the partitions of its own shuffles up to a size in compressed bytes, whatever the rows are expanded to.
    """
    return units // UNITS_A_TASK + 1


def group_figures(figures: DataFrame) -> DataFrame:
    """Store a table of one row per group, to be joined to the rows it was computed from.

    Its size is then known, so it is broadcast if small and the rows are not
    shuffled on a group that may hold most of them.
    """
    return broadcast_if_small(reliable_checkpoint(figures))


def group_sets(df: DataFrame, by: Sequence[str], sets: Sequence[Sequence[str]] | None, aggs: Sequence[Column]) -> DataFrame:
    """Aggregate by ``by`` or, in one pass, by each of the column lists in ``sets``.

    With ``sets``, ``level`` is the grouping id: 0 where all of ``by`` are kept,
    plus 1 for the last column left out, 2 for the one before it, and so on.
    """
    if sets is None:
        return df.groupBy(*by).agg(*aggs)
    return df.groupingSets([list(s) for s in sets], *by).agg(*aggs, F.grouping_id().alias("level"))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` treating null as an ordinary key value.

    The output carries one copy of each key column; for outer joins it is the
    non-null side's value.
    """
    keys = list(keys)
    if not keys:
        return left.crossJoin(right) if how in ("inner", "cross") else left.join(right, how=how)
    renamed = right.select(
        *[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    joined = left.join(renamed, cond, how)
    if how in ("full", "full_outer", "outer", "right", "right_outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(F.col(k), F.col(f"__r_{k}")))
    return joined.drop(*[f"__r_{k}" for k in keys])


def with_total(df: DataFrame, value: str, by: Sequence[str], name: str, many: bool = False) -> DataFrame:
    """Attach the total of ``value`` over each ``by`` group (all rows when empty).

    Meant for aggregated frames (one row per category, device, band, author
    or locality), whose size is the number of such keys, not the number of
    facts. The total is a window sum. Say ``many`` if the number of keys grows
    with the data, as that of authors does: for a grand total (empty ``by``) the rows are
    then stored, summed where they lie and joined to the one-row total, so no
    task gets them all. Either way the upstream plan runs once.
    """
    from pyspark.sql import Window

    if by or not many:
        return df.withColumn(name, F.sum(value).over(Window.partitionBy(*by)))
    stored = reliable_checkpoint(df)
    return stored.drop(name).crossJoin(F.broadcast(stored.agg(F.sum(value).alias(name))))


def with_share(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "share", many: bool = False) -> DataFrame:
    """Add ``name`` = value / total of value within ``by`` (null when the total is 0); see ``with_total``."""
    tmp = f"__total_{name}"
    return with_total(df, value, by, tmp, many).withColumn(name, ratio(value, tmp)).drop(tmp)


def rank_expr(method: str):
    if method == "row_number":
        return F.row_number()
    if method == "rank":
        return F.rank()
    if method == "dense_rank":
        return F.dense_rank()
    raise ValueError("method must be row_number, rank or dense_rank")


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    k: int,
    name: str = "rank",
    method: str = "row_number",
) -> DataFrame:
    """Keep the first ``k`` rows of each ``by`` group under ``order``.

    Used on aggregated rows. Spark plans the rank filter as a per-group
    top-k (``WindowGroupLimit``) before the shuffle, so each task forwards at
    most ``k`` rows per group.
    """
    from pyspark.sql import Window

    if not by and method == "row_number":
        # A global top-k is a per-task partial sort plus one merge of k rows.
        head = df.orderBy(*order).limit(k)
        return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(name, rank_expr(method).over(w)).where(F.col(name) <= k)
