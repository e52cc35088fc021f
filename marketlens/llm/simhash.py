"""SimHash near-duplicates by multi-index hashing.

A 64-bit fingerprint is cut into two halves. Two fingerprints that differ in at
most three bits differ in at most one bit of one half, so looking up every half
within one bit of one's own, in a table of all halves, finds each such pair;
the whole distance is then verified.

A large group of near copies would make a pair of nearly all its members. So
fingerprints are first linked through the points one bit away from them: those
that share a point are at most two bits apart, and one link to the first of
them stands for all their pairs. The halves then only have to join groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from marketlens.llm.components import connected_components
from marketlens.operators.core import broadcast_if_small
from marketlens.session import reliable_checkpoint

SHINGLE = 3
MAX_BITS = 3
SEED = 42
PIECE = 100_000  # shingles that are counted at a time
BROADCAST_ROWS = 200_000


def fingerprint(text: str | None) -> int:
    """The 64-bit SimHash of a text's shingles of ``SHINGLE`` words, as a signed integer.

    Letters A-Z are taken in lower case and words end at ASCII white space. A
    text with fewer words is one shingle; null and wordless texts give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ones, total = np.zeros(64, np.int64), max(1, len(words) - SHINGLE + 1)
    for at in range(0, total, PIECE):
        part = words[at : at + PIECE + SHINGLE - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(SHINGLE)))) if len(words) >= SHINGLE else [b" ".join(words)]
        hashed = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
        ones += np.unpackbits(hashed.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def _fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([fingerprint(t) for t in batch], dtype="int64")


def add_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add (or replace) the long column fingerprint."""
    return docs.withColumn("fingerprint", _fingerprints(F.col(text)))


def _one_bit_away(value: Column, bits: range) -> Column:
    flips = [1 << b if b < 63 else -(1 << 63) for b in bits]
    return F.array(value, *[value.bitwiseXOR(F.lit(f).cast("long")) for f in flips])


def _close_links(prints: DataFrame) -> DataFrame:
    """One link from each fingerprint to the first that shares a point within one bit."""
    points = prints.select("fingerprint", F.explode(_one_bit_away(F.col("fingerprint"), range(64))).alias("point"))
    first = F.first("fingerprint").over(Window.partitionBy("point").orderBy("fingerprint"))
    return points.select(F.col("fingerprint").alias("a"), first.alias("b")).where("a != b").distinct()


def _half_links(groups: DataFrame) -> DataFrame:
    """Links between different groups of fingerprints that differ in at most ``MAX_BITS`` bits.

    In a bucket of equal halves, members of its most frequent group are never
    compared with each other: they look up only the members outside it.
    """
    value = F.col("fingerprint")
    low, high = value.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(value, 32)
    halves = groups.select("fingerprint", "group", F.posexplode(F.array(low, high)).alias("half", "value"))
    buckets = halves.groupBy("half", "value").agg(
        F.mode("group", True).alias("main"), (F.min("group") != F.max("group")).alias("mixed")
    )
    # Of two halves that differ in one bit, the one without the bit looks up the other.
    around = F.filter(_one_bit_away(F.col("value"), range(32)), lambda v: v >= F.col("value"))
    probes = (
        halves.select("fingerprint", "group", "half", F.explode(around).alias("value"))
        .join(buckets, ["half", "value"])
        .where(F.col("mixed") | (F.col("group") != F.col("main")))
        .select("half", "value", F.col("fingerprint").alias("f"), F.col("group").alias("g"), (F.col("group") == F.col("main")).alias("others"))
    )
    members = halves.join(buckets, ["half", "value"]).select(
        "half", "value", "fingerprint", "group",
        F.explode(F.when(F.col("group") == F.col("main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))).alias("others"),
    )
    near = F.bit_count(F.col("f").bitwiseXOR(F.col("fingerprint"))) <= MAX_BITS
    return (
        probes.join(members, ["half", "value", "others"])
        .where((F.col("g") != F.col("group")) & near)
        .select(F.col("g").alias("a"), F.col("group").alias("b"))
        .distinct()
    )


def group_fingerprints(prints: DataFrame) -> DataFrame:
    """(fingerprint, group) for the fingerprints that have a partner within ``MAX_BITS`` bits.

    ``prints`` holds distinct fingerprints. The group is its smallest
    fingerprint, reached over any number of links.
    """
    close = connected_components(_close_links(prints)).withColumnRenamed("node", "fingerprint")
    groups = reliable_checkpoint(
        prints.join(close, "fingerprint", "left").select("fingerprint", F.coalesce("component", "fingerprint").alias("group"))
    )
    wider = connected_components(_half_links(groups)).select(F.col("node").alias("group"), "component")
    return groups.join(wider, "group", "left").select("fingerprint", F.coalesce("component", "group").alias("group"))


def link_near_duplicates(prints: DataFrame, doc: str = "doc_id") -> DataFrame:
    """Add component_id, the smallest ``doc`` that a row's fingerprint is linked with, to fingerprinted rows.

    Links join rows whose fingerprints differ in at most ``MAX_BITS`` bits, and
    a component is all that they reach. Wordless texts share fingerprint 0 and
    are linked like others. Rows without a ``doc`` take part; the component of
    such rows alone is null. The rows are read more than once: pass a stored
    or checkpointed table.
    """
    known = reliable_checkpoint(prints.groupBy("fingerprint").agg(F.min(doc).alias("first")))
    groups = reliable_checkpoint(group_fingerprints(known.select("fingerprint")).join(known, "fingerprint"))
    firsts = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    named = groups.join(firsts, "group").select("fingerprint", "component_id")
    return prints.drop("component_id").join(named, "fingerprint")


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc: str = "doc_id") -> DataFrame:
    """Keep one row of every component: the one with the smallest ``doc``, null last.

    ``docs`` must be a stored table, because its rows are numbered twice.
    """
    numbered = docs.withColumn("__row", F.monotonically_increasing_id())
    prints = reliable_checkpoint(add_fingerprints(numbered, text).select("__row", F.col(doc).alias("__doc"), "fingerprint"))
    groups = reliable_checkpoint(group_fingerprints(prints.select("fingerprint").distinct()))
    placed = reliable_checkpoint(prints.join(groups, "fingerprint").select("__row", "__doc", "group"))
    kept = placed.groupBy("group").agg(F.min(F.struct(F.col("__doc").isNull(), "__doc", "__row")).alias("best"))
    others = placed.select("__row").join(kept.select(F.col("best")["__row"].alias("__row")), "__row", "left_anti")
    return numbered.join(broadcast_if_small(reliable_checkpoint(others), BROADCAST_ROWS), "__row", "left_anti").drop("__row")
