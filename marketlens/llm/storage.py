"""Stores intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.core import group_figures
from marketlens.session import new_work_dir


def store(frame: DataFrame, name: str) -> DataFrame:
    """The rows of ``frame``, computed once and read back from Parquet files, which survive lost executors."""
    path = new_work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def number_rows(frame: DataFrame, by: Sequence[str], name: str, prefix: str = "") -> DataFrame:
    """Store the rows and add place, from 0 within ``by`` (without nulls) in the order of their partitions, and total.

    Both names may be given a ``prefix``.

    Within each partition, a group's rows must lie together. No group is sorted or brought to one task: a row's
    place follows from its place in its partition and the sizes of the group in the partitions before.
    """
    # The high bits of the id are the partition's number, so ids ascend over all rows.
    stored = store(frame.withColumn("__at", F.monotonically_increasing_id()), name).withColumn("__part", F.shiftright("__at", 33))
    whole = Window.partitionBy(*by)
    earlier = F.sum("__rows").over(whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    parts = stored.groupBy(*by, "__part").agg(F.min("__at").alias("__first"), F.count("*").alias("__rows")).select(
        *by, "__part", (F.coalesce(earlier, F.lit(0)) - F.col("__first")).alias("__shift"), F.sum("__rows").over(whole).alias(f"{prefix}total")
    )
    placed = stored.join(group_figures(parts), [*by, "__part"]).withColumn(f"{prefix}place", F.col("__at") + F.col("__shift"))
    return placed.drop("__part", "__at", "__shift")
