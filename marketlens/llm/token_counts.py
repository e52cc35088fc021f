"""Counts tokens without materialising their ids.

Documents are reduced to how often each pre-token (a word between white space,
or the stops after it) occurs. The pieces of a pre-token are counted once: the most frequent ones go
to every task as a table of bounded size, and all others meet their documents
in a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import load_tokenizer, pieces, split_words, tidy_texts
from marketlens.session import reliable_checkpoint

FREQUENT_WORDS = 400_000
LONGEST_FREQUENT = 40  # characters; with the number above, this bounds what every task receives


def _repeated_words(path: str) -> Callable:
    """How often words occur in a piece of text, without those that occur once: they are not among the frequent ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(path)
        for batch in batches:
            for texts in pieces(batch.column(0)):
                _, numbers, words = split_words(tidy_texts(texts, tokenizer))
                times = np.bincount(numbers, minlength=len(words))
                often = np.flatnonzero(times > 1)
                yield pa.RecordBatch.from_arrays([words.take(pa.array(often)), pa.array(times[often])], ["word", "times"])

    return count


def _count_pieces(path: str) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(path)
        for batch in batches:
            found = tokenizer.encode_batch_fast(batch.column(0).to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(e.ids) for e in found], pa.int64())], ["word", "pieces"])

    return count


def _known_tokens(path: str, table) -> Callable:
    """Per row: the tokens of frequent words, and the other words with their frequencies."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, (words, counts) = load_tokenizer(path), table.value
        words = pa.array(words, pa.string())
        counts = np.append(counts, 0)  # the last one is for words outside the table
        for batch in batches:
            at = 0
            for texts in pieces(batch.column("text")):
                starts, numbers, own = split_words(tidy_texts(texts, tokenizer))
                place = pc.index_in(own, words)
                tokens = np.concatenate([[0], np.cumsum(counts[pc.fill_null(place, -1).to_numpy()][numbers])])
                row = np.repeat(np.arange(len(texts)), np.diff(starts))
                other = place.is_null().to_numpy(zero_copy_only=False)[numbers]
                pairs, times = np.unique(row[other] * len(own) + numbers[other], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(own))
                others = pa.StructArray.from_arrays([own.take(pa.array(pairs % max(1, len(own)))), pa.array(times)], ["word", "times"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(at, len(texts)), pa.array(np.diff(tokens[starts])), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), others)],
                    ["row", "known", "others"],
                )
                at += len(texts)

    return add_up


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add n_tokens, the number of tokens in the whole text, to every document.

    ``tokenizer`` is the path of a tokenizers file that drops white space. No
    begin or end tokens are counted; special strings inside a text count as the
    tokenizer treats them. Null and empty texts have no tokens. A column called
    n_tokens is replaced. ``docs`` must be a stored table, because its rows are
    numbered twice.
    """
    spark = docs.sparkSession
    words = docs.select(F.col(text).cast("string")).mapInArrow(_repeated_words(tokenizer), "word string, times long")
    frequent = (
        words.where((F.length("word") <= LONGEST_FREQUENT) & (F.col("word") != ""))
        .groupBy("word").agg(F.sum("times").alias("times"))
        .orderBy(F.desc("times"), "word").limit(FREQUENT_WORDS).select("word")
    )
    counted = frequent.repartition(spark.sparkContext.defaultParallelism).mapInArrow(_count_pieces(tokenizer), "word string, pieces long").toPandas()
    table = spark.sparkContext.broadcast((counted["word"].tolist(), counted["pieces"].to_numpy(np.int64)))

    numbered = docs.withColumn("__row", F.monotonically_increasing_id())
    rows = numbered.select(F.col("__row").alias("row"), F.col(text).cast("string").alias("text"))
    rows = reliable_checkpoint(
        rows.mapInArrow(_known_tokens(tokenizer, table), "row long, known long, others array<struct<word: string, times: long>>")
    )
    others = rows.select("row", F.inline("others")).where("word != ''")
    pieces_of = others.select("word").distinct().mapInArrow(_count_pieces(tokenizer), "word string, pieces long")
    rest = others.join(pieces_of, "word").groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("rest"))
    totals = rows.join(rest, "row", "left").select(
        F.col("row").alias("__row"), (F.col("known") + F.coalesce("rest", F.lit(0))).alias("n_tokens")
    )
    return numbered.drop("n_tokens").join(totals, "__row").drop("__row")
