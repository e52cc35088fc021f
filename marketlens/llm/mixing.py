"""Mixes sources to target weights, in words, by fitting subset sums.

For every source the documents are counted by exact length. Whole passes over
the source come first; what is left of its target is spread over all lengths
in proportion, and the last few thousand words are fitted with a bounded
knapsack over the lengths still available. The plan says how many documents
of each length to take, and a seeded order of the documents decides which.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import number_rows
from marketlens.operators.core import broadcast_if_small
from marketlens.session import reliable_checkpoint

MAX_PASSES = 3
WEIGHTS = (1, 2, 3)
WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 10  # of the seeded order, to find each length's last document without sorting the others
BROADCAST_ROWS = 500_000
PLAN = "source string, size long, passes int, extra long"


def set_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add target to (source, source_size) rows.

    Sources in code point order, null last, take the weights in turn and share
    the sum of all sizes. No target exceeds ``max_passes`` times its source;
    what lies above is shared among the others by weight. Runs over one row a
    source: the smallest level at which all targets add up is found from
    running totals in the order in which sources reach their limit.
    """
    everyone = Window.partitionBy(F.lit(0))
    rank = F.row_number().over(everyone.orderBy(F.col("source").isNull(), "source"))
    weight = F.array(*map(F.lit, weights))[(rank - 1) % len(weights)]
    limit = F.col("source_size") * max_passes
    by_limit = everyone.orderBy(F.col("limit") / F.col("weight"), "rank")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))) / (
        F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    )
    return (
        sources.withColumns({"rank": rank, "weight": weight, "limit": limit})
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everyone))
        .select("source", "source_size", F.least(F.col("level") * F.col("weight"), F.col("limit").cast("double")).alias("target"))
    )


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths add up to ``budget``, or just below.

    ``lengths`` are distinct and positive. All but the last few documents are
    taken in proportion to the counts; subset sums fit the rest.
    """
    order = np.argsort(lengths)[::-1]
    taken = np.zeros(len(lengths), np.int64)
    words = int((lengths * counts).sum())
    if budget >= words:
        return counts.astype(np.int64)
    if budget <= 0:
        return taken
    aim, seen, used = max(0, budget - 2 * int(lengths.max())), 0, 0
    for i in order:
        length, count = int(lengths[i]), int(counts[i])
        seen += length * count
        taken[i] = min(count, max(0, (aim * seen // words - used) // length))
        used += int(taken[i]) * length
    return taken + _subset_sum(lengths, counts - taken, budget - used, order)


def _subset_sum(lengths: np.ndarray, counts: np.ndarray, budget: int, order: np.ndarray) -> np.ndarray:
    """Counts that reach the largest sum up to ``budget``: a bounded knapsack over all sums."""
    by = np.full(budget + 1, -1, np.int64)  # the step that first reached each sum
    by[0] = 0
    steps = [(0, 0)]
    for i in order:
        left, times = min(int(counts[i]), budget // int(lengths[i])), 1
        while left > 0 and by[budget] < 0:
            times = min(times, left)
            amount = times * int(lengths[i])
            fresh = np.flatnonzero((by[: budget + 1 - amount] >= 0) & (by[amount:] < 0)) + amount
            by[fresh] = len(steps)
            steps.append((i, times))
            left, times = left - times, times * 2
    taken, total = np.zeros(len(lengths), np.int64), int(np.flatnonzero(by >= 0)[-1])
    while total:
        i, times = steps[by[total]]
        taken[i] += times
        total -= times * int(lengths[i])
    return taken


def _plan_source(rows: pd.DataFrame) -> pd.DataFrame:
    size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    passes = min(MAX_PASSES, int(target // size)) if size else 0
    budget = round(target - passes * size) if passes < MAX_PASSES else 0
    lengths, counts = rows["size"].to_numpy(), rows["documents"].to_numpy()
    extra = np.zeros(len(rows), np.int64)
    extra[lengths > 0] = fit_lengths(lengths[lengths > 0], counts[lengths > 0], budget) if size else 0
    return pd.DataFrame({"source": rows["source"], "size": lengths, "passes": passes, "extra": extra})


def _same(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on source and size, null sources included."""
    right = right.withColumnsRenamed({"source": "__source", "size": "__size"})
    on = left["source"].eqNullSafe(right["__source"]) & (left["size"] == right["__size"])
    return left.join(right, on, how).drop("__source", "__size")


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", doc: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add size, source_size, target and copies to every document.

    size is the number of words between ASCII white space (null: 0), target
    what the document's source should give (see ``set_targets``), and copies how
    often the mix takes the document, from 0 to ``MAX_PASSES``. Documents without
    a source form a source of their own. Wordless documents are taken in whole
    passes only. Of rows that repeat both id and text, as many are taken as the
    target needs. The choice
    depends on ``seed`` and the rows alone, so reruns agree. An empty table
    stays empty; columns of the added names are replaced.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    order = F.xxhash64(F.lit(seed), F.col(doc), F.col(text))
    rows = docs.select(F.col(source).cast("string").alias("source"), size.alias("size"), order.alias("order"))
    rows = rows.withColumn("bucket", F.shiftright("order", 64 - BUCKET_BITS))
    cells = reliable_checkpoint(rows.groupBy("source", "size", "bucket").agg(F.count("*").alias("documents")))
    lengths = cells.groupBy("source", "size").agg(F.sum("documents").alias("documents"))
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    targets = reliable_checkpoint(set_targets(sources).withColumnRenamed("source", "__source"))
    targets = broadcast_if_small(targets, BROADCAST_ROWS)
    of_source = F.col("source").eqNullSafe(F.col("__source"))
    by_source = lengths.join(targets, of_source).drop("__source")
    plan = reliable_checkpoint(by_source.groupBy("source").applyInPandas(_plan_source, PLAN))

    # The last document taken of each length: first its bucket, then its place in the bucket.
    so_far = F.sum("documents").over(Window.partitionBy("source", "size").orderBy("bucket"))
    last = (
        _same(cells.withColumn("so_far", so_far), plan.where("extra > 0"), "inner")
        .where((F.col("so_far") >= F.col("extra")) & (F.col("so_far") - F.col("documents") < F.col("extra")))
        .select("source", "size", F.col("bucket").alias("last_bucket"), (F.col("extra") - F.col("so_far") + F.col("documents")).alias("nth"))
    )
    last = broadcast_if_small(reliable_checkpoint(last), BROADCAST_ROWS)
    equal = _same(rows, last, "inner").where(F.col("bucket") == F.col("last_bucket")).groupBy("source", "size", "order", "nth").agg(F.count("*").alias("equal"))
    after = F.col("nth") - F.sum("equal").over(Window.partitionBy("source", "size").orderBy("order")) + F.col("equal")
    cuts = (
        equal.withColumn("needed", after).where(F.col("needed").between(1, F.col("equal")))
        .select("source", "size", F.col("order").alias("cut"), "needed", "equal")
    )
    chosen = _same(plan, cuts, "left").join(targets, of_source).drop("__source")
    chosen = reliable_checkpoint(chosen.select(*[F.col(c).alias(f"__{c}") for c in chosen.columns]))
    split = F.col("__needed") < F.col("__equal")
    joined = broadcast_if_small(chosen, BROADCAST_ROWS)
    numbered = docs.withColumns({"size": size, "__order": order})
    on = numbered[source].cast("string").eqNullSafe(F.col("__source")) & (numbered["size"] == F.col("__size"))
    copies = F.col("__passes") + F.coalesce(F.col("__order") <= F.col("__cut"), F.lit(False)).cast("int")
    mixed = numbered.join(joined, on).withColumns({"source_size": F.col("__source_size"), "target": F.col("__target"), "copies": copies})
    if not chosen.where(split).isEmpty():
        # Equal rows are interchangeable: the first of them in stored order are taken.
        tied = F.coalesce(split & (F.col("__order") == F.col("__cut")), F.lit(False))
        group = F.xxhash64("__source", "size", "__order")
        equal = number_rows(mixed.where(tied).withColumn("__group", group).sortWithinPartitions("__group"), ["__group"], "mixture", "__")
        fewer = equal.withColumn("copies", F.col("__passes") + (F.col("__place") < F.col("__needed")).cast("int"))
        mixed = mixed.where(~tied).unionByName(fewer.select(mixed.columns))
    return mixed.drop("__order", *chosen.columns)


def repeat_by_copies(mixed: DataFrame) -> DataFrame:
    """As many rows of each document as the mix takes copies; none for 0."""
    return mixed.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop("__copy")
