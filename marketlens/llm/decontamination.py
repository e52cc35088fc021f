"""Finds benchmark passages in documents by winnowing.

Both sides keep the smallest hash of ``GRAM`` words in every window of
neighbouring grams. Any run of ``WINDOW`` words that two texts share contains
one whole window, so both keep the same hash from it and an equality join
finds it. The hits are then extended to the runs of ``WINDOW`` words around
them, which are looked up among the benchmark's runs. All of this is built-in
column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import grams, hashes, let, words
from marketlens.operators.core import broadcast_if_small
from marketlens.session import reliable_checkpoint

WINDOW = 10
GRAM = 5
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Rows of hit documents, or of benchmark runs, that may go to every task.
BROADCAST_ROWS = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with A-Z (and only these) in lower case."""
    lower = F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))
    return words(lower, NO_WORD)


def winnow(hashed: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The distinct smallest gram hashes of all windows that span ``window`` words."""
    per_window = window - gram + 1

    def smallest(g: Column) -> Column:
        starts = F.when(F.size(g) >= per_window, F.sequence(F.lit(1), F.size(g) - (per_window - 1)))
        return F.array_distinct(F.transform(starts, lambda i: F.array_min(F.slice(g, i, per_window))))

    return F.coalesce(let(grams(hashed, gram), smallest), F.array().cast("array<bigint>"))


def _marks(hashed: Column, short: list[int]) -> Column:
    """Hashes to look up: winnowed ones and, for short items, every run of their lengths."""
    return F.array_distinct(F.flatten(F.array(winnow(hashed), *[grams(hashed, n) for n in short])))


def _runs_near(hashed: Column, marks: Column, short: list[int]) -> Column:
    """Runs (at, length, hash) of ``WINDOW`` words that contain a marked gram, and marked short runs."""
    reach = WINDOW - GRAM

    def long_runs(g: Column) -> Column:
        hits = F.filter(F.transform(g, lambda x, i: F.when(F.array_contains(marks, x), i)), lambda i: i.isNotNull())
        last = F.size(hashed) - WINDOW
        around = F.transform(
            F.filter(hits, lambda i: F.greatest(i - reach, F.lit(0)) <= F.least(i, last)),
            lambda i: F.sequence(F.greatest(i - reach, F.lit(0)), F.least(i, last)),
        )
        return F.transform(
            F.array_distinct(F.flatten(around)),
            lambda i: F.struct(
                i.alias("at"), F.lit(WINDOW).alias("length"), F.xxhash64(F.slice(hashed, i + 1, WINDOW)).alias("run")
            ),
        )

    def short_runs(n: int) -> Column:
        runs = F.transform(
            grams(hashed, n), lambda x, i: F.struct(i.alias("at"), F.lit(n).alias("length"), x.alias("run"))
        )
        return F.filter(runs, lambda r: F.array_contains(marks, r["run"]))

    return F.flatten(F.array(let(grams(hashed, GRAM), long_runs), *[short_runs(n) for n in short]))


def _covered(spans: Column) -> Column:
    """Positions that (at, length) spans cover together; the spans are in ascending order."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(seen: Column, span: Column) -> Column:
        end = span["at"] + span["length"]
        more = F.greatest(end - F.greatest(span["at"], seen["end"]), F.lit(0))
        return F.struct(F.greatest(end, seen["end"]).alias("end"), (seen["n"] + more).alias("n"))

    return F.aggregate(spans, start, add, lambda seen: seen["n"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id") -> DataFrame:
    """Add n_words, n_hit, items and contaminated to every document.

    n_hit counts the document's words inside any run of ``WINDOW`` consecutive
    words of a benchmark item (an item with fewer words is one run). items
    lists the ids, as sorted strings, of the items with such runs. Null and
    empty texts have no words and match nothing, on either side; a benchmark
    row without an id still marks words but is not listed. Repeated rows get
    equal results, columns of the added names are replaced, and an empty
    benchmark leaves every document clean.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), hashes(plain_words(F.col(text))).alias("h"))
    items = reliable_checkpoint(items.where(F.size("h") > 0))
    short = sorted(r[0] for r in items.where(F.size("h") < WINDOW).select(F.size("h")).distinct().collect())
    length = F.least(F.size("h"), F.lit(WINDOW))
    runs = F.when(F.size("h") >= WINDOW, grams(F.col("h"), WINDOW)).otherwise(F.array(F.xxhash64("h")))
    runs = (
        items.select("item", length.alias("length"), F.explode(runs).alias("run"))
        .groupBy("length", "run")
        .agg(F.collect_set("item").alias("items"))
    )
    wanted = items.select(
        F.explode(F.when(F.size("h") >= WINDOW, winnow(F.col("h"))).otherwise(F.array(F.xxhash64("h")))).alias("mark")
    ).distinct()

    # A document is known by its id and text: rows that agree in both agree in the result.
    own = docs.withColumns({"__id": _row_id(docs), "__text": F.xxhash64(F.col(text))})
    hit = (
        own.select("__id", "__text", F.explode(let(hashes(plain_words(F.col(text))), lambda h: _marks(h, short))).alias("mark"))
        .join(broadcast_if_small(wanted, BROADCAST_ROWS), "mark")
        .groupBy("__id", "__text")
        .agg(F.collect_set("mark").alias("marks"))
    )
    hit = reliable_checkpoint(hit)
    near = own.select("__id", "__text", F.col(text).alias("body")).join(
        broadcast_if_small(hit, BROADCAST_ROWS), ["__id", "__text"]
    )
    found = (
        near.select(
            "__id", "__text",
            F.explode(let(hashes(plain_words(F.col("body"))), lambda h: _runs_near(h, F.col("marks"), short))).alias("r"),
        )
        .select("__id", "__text", "r.*")
        .join(broadcast_if_small(runs, BROADCAST_ROWS), ["length", "run"])
        .groupBy("__id", "__text")
        .agg(
            F.sort_array(F.collect_set(F.struct("at", "length"))).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("__items"),
        )
        .select("__id", "__text", _covered(F.col("spans")).alias("__n_hit"), "__items")
    )
    found = broadcast_if_small(reliable_checkpoint(found), BROADCAST_ROWS)
    return (
        own.join(found, ["__id", "__text"], "left")
        .withColumns({
            "n_words": F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")), F.lit(0)).cast("long"),
            "n_hit": F.coalesce("__n_hit", F.lit(0)).cast("long"),
            "items": F.coalesce("__items", F.array().cast("array<string>")),
            "contaminated": F.col("__n_hit").isNotNull(),
        })
        .drop("__id", "__text", "__n_hit", "__items")
    )


def _row_id(docs: DataFrame) -> Column:
    return F.coalesce(F.col("doc_id").cast("string"), F.lit("")) if "doc_id" in docs.columns else F.lit("")
