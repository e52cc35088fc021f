"""Uniform random shuffle of documents into shards of exact sizes.

How many rows each input partition sends to each shard is drawn first, from the
multivariate hypergeometric distribution, so that the numbers are those of a
uniform shuffle and every shard comes out at its exact size. Each partition
then hands its rows out in random order, the rows are exchanged once, and each
shard puts what it received in random order again.

Shards are exchanged in blocks, so no task has to hold a whole shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

PLACE = StructType([StructField("block", IntegerType()), StructField("key", LongType())])
ROW_BITS = 33  # monotonically_increasing_id() keeps the row's number in its partition in these bits
EXACT_ROWS = 10**9  # numpy draws exact hypergeometric numbers below this population
FEW_ROWS = 32  # so few are drawn from a large population one by one


def block_sizes(rows: int, shards: int, blocks: int) -> np.ndarray:
    """Rows of each block, shard after shard; shards, and blocks within one, differ by one row at most."""
    shard = rows // shards + (np.arange(shards) < rows % shards)
    return (shard[:, None] // blocks + (np.arange(blocks) < shard[:, None] % blocks)).ravel()


def _binomial(rng: np.random.Generator, n: int, share: float) -> int:
    """Successes in ``n`` trials, summed over runs short enough for exact draws."""
    runs, rest = divmod(n, EXACT_ROWS)
    return int(rng.binomial(EXACT_ROWS, share, runs).sum()) + int(rng.binomial(rest, share))


def hypergeometric(rng: np.random.Generator, own: int, others: int, take: int) -> int:
    """How many of ``take`` rows, drawn without replacement, are among ``own`` rather than ``others``; exact at any size.

    In large populations every row is first taken with the same chance. What is
    then too much or too little, about the square root of ``take``, is drawn
    without replacement from the rows taken or left, in the same way.
    """
    total = own + others
    if total < EXACT_ROWS:
        return int(rng.hypergeometric(own, others, take))
    if 2 * take > total:
        return own - hypergeometric(rng, own, others, total - take)
    if take <= FEW_ROWS:
        drawn = 0
        for i in range(take):
            drawn += int(rng.integers(total - i)) < own - drawn
        return drawn
    share = take / total
    taken, taken_others = _binomial(rng, own, share), _binomial(rng, others, share)
    surplus = taken + taken_others - take
    if surplus >= 0:
        return taken - hypergeometric(rng, taken, taken_others, surplus)
    return taken + hypergeometric(rng, own - taken, others - taken_others, -surplus)


def split_counts(rng: np.random.Generator, counts: np.ndarray, take: int) -> np.ndarray:
    """How many of ``take`` rows, drawn without replacement, come from each of ``counts``."""
    if counts.sum() < EXACT_ROWS:
        return rng.multivariate_hypergeometric(counts, take, method="marginals")
    drawn, left = np.zeros_like(counts), int(counts.sum())
    for i, count in enumerate(map(int, counts)):
        left -= count
        drawn[i] = hypergeometric(rng, count, left, take)
        take -= int(drawn[i])
    return drawn


def partition_row(partition: int, before: np.ndarray, counts: np.ndarray, seed: int) -> np.ndarray:
    """One row of the communication matrix: the partition's rows for each block.

    ``before`` holds the number of rows before each partition, and the total at
    the end. The partitions are halved again and again, with the same draw in
    every task, so nobody has to hold the whole matrix.
    """
    low, high = 0, len(before) - 1
    while high - low > 1:
        middle = (low + high) // 2
        left = split_counts(np.random.default_rng([seed, low, high]), counts, int(before[middle] - before[low]))
        low, high, counts = (low, middle, left) if partition < middle else (middle, high, counts - left)
    return counts


def _placer(before: np.ndarray, rows: int, shards: int, blocks: int, seed: int) -> Callable:
    @F.pandas_udf(PLACE)
    def place(ids: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        partition = None
        for batch in ids:
            at = batch.to_numpy()
            if partition is None and len(at):
                partition = int(at[0] >> ROW_BITS)
                row = partition_row(partition, before, block_sizes(rows, shards, blocks), seed)
                rng = np.random.default_rng([seed, partition])
                order = rng.permutation(np.repeat(np.arange(len(row), dtype=np.int32), row))
            at = at & ((1 << ROW_BITS) - 1)
            if len(at) and at[-1] >= len(order):
                raise ValueError("a partition has more rows than when they were counted; shuffle a stored table")
            yield pd.DataFrame({"block": order[at], "key": rng.integers(-(2**63), 2**63, len(at))})

    return place


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, blocks: int | None = None) -> DataFrame:
    """Add shard (0 to ``shards`` - 1) and slot, the row's place in its shard from 0.

    Every assignment of rows to places is equally likely, and shards differ by
    one row at most. The columns' contents play no part, so nulls, long texts
    and repeated rows need no care, and an empty table stays empty; columns
    called shard or slot are replaced. ``blocks`` is the number of exchange
    blocks in a shard; by default about two for each shuffle partition in all.
    ``docs`` must be a stored table, because its partitions are counted first.
    """
    spark = docs.sparkSession
    blocks = blocks or -(-2 * int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    sizes = {r[0]: r[1] for r in docs.groupBy(F.spark_partition_id()).count().collect()}
    before = np.cumsum([0] + [sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)])
    rows = int(before[-1])
    place = _placer(before, rows, shards, blocks, seed)
    placed = docs.drop("shard", "slot").withColumn("__place", place(F.monotonically_increasing_id()))
    placed = placed.withColumns({"__block": F.col("__place.block"), "__key": F.col("__place.key")}).drop("__place")
    shard = F.floor(F.col("__block") / blocks).cast("int")
    own = F.floor(F.lit(rows) / shards) + F.when(shard < rows % shards, 1).otherwise(0)
    nth = F.col("__block") % blocks
    start = nth * F.floor(own / blocks) + F.least(nth, own % blocks)
    place_in_block = F.row_number().over(Window.partitionBy("__block").orderBy("__key"))
    return placed.withColumns({"shard": shard, "slot": (start + place_in_block - 1).cast("long")}).drop("__block", "__key")
