"""Mines collocations: phrases whose words come together more often than their parts suggest.

Texts are cut by prefix-free parsing. Wherever two neighbouring words hash to a
trigger, one chunk ends and the next begins, and both hold the two words. Equal
passages thus give equal chunks wherever they stand. Phrases are counted once in every
distinct chunk, times the chunk's frequency. A phrase belongs to the chunk in which it starts
before the last two words, so none is counted twice in an overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import store
from marketlens.llm.words import cut_texts, split_words
from marketlens.operators.core import top_k
from marketlens.session import reliable_checkpoint

OVERLAP = 2  # words; a phrase has one more at most
MEAN_CHUNK = 32  # words between triggers
STOPS = ".,;:!?\n\v\f\r"
STOP = "."  # stands for any stops: no word holds one
MIN_COUNT = 10
MAX_PHRASES = 2000
BATCH_BYTES = 3 << 20  # of text or chunks that are handled at a time
FILTER_BITS = 30  # a phrase filter has 2^30 bits (128 MB) at most
CHUNKS = "lang string, chunk string, times long"
PHRASE = ["lang", "phrase", "times"]
PHRASES = "lang string, phrase string, times long"


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of pairs of hashes; the order matters."""
    mixed = (a * np.uint64(0x9E3779B97F4A7C15) + b) * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(29))


def _hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) if len(words) else np.empty(0, np.uint64)


def parse(langs: pa.Array, texts: pa.Array) -> pa.Table:
    """The chunks of texts and how often each occurs in them."""
    marked = pc.replace_substring_regex(pc.ascii_lower(texts), pattern=f"[{STOPS}]+", replacement=f" {STOP} ")
    marked = pc.ascii_trim_whitespace(pc.binary_join_element_wise(marked, f"{STOP} {STOP}", " "))
    starts, numbers, words = split_words(marked)
    hashed = _hashes(words)[numbers]
    ends = np.append(_mix(hashed[:-1], hashed[1:]) % np.uint64(MEAN_CHUNK) == 0, False)
    ends[starts[1:-1] - 1] = False  # not across texts
    ends[starts[1:] - OVERLAP] = True
    ends = np.flatnonzero(ends)
    text = np.searchsorted(starts, ends, side="right") - 1
    begins = np.maximum(np.concatenate([[0], ends[:-1]]), starts[text])
    ends, begins, text = (x[ends > begins] for x in (ends, begins, text))
    sizes = ends + OVERLAP - begins
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    inside = np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], sizes)
    chunks = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.take(pa.array(numbers[inside])))
    found = pa.table({"lang": langs.take(pa.array(text)), "chunk": pc.binary_join(chunks, " ")})
    return found.group_by(["lang", "chunk"]).aggregate([([], "count_all")]).rename_columns(["lang", "chunk", "times"])


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, _, texts in cut_texts(batch["text"], STOPS, BATCH_BYTES):  # no phrase crosses a stop
            yield from parse(batch["lang"].take(pa.array(rows)), texts).to_batches()


class Phrases(NamedTuple):
    words: pa.Array  # distinct words
    numbers: np.ndarray  # the word at each position
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # (position, hash, chunk) of phrases of 1, 2 and 3 words


def _known(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = (keys & np.uint64(len(table) * 64 - 1)).astype(np.int64)
    return table[bit >> 6] >> (bit & 63) & 1 == 1


def _phrases(chunks: pa.Table, table: np.ndarray, longest: int, sift_longest: bool) -> Phrases:
    """Phrases of up to ``longest`` words. Those that hold one missing in the filter are left out: they are rarer still."""
    starts, numbers, words = split_words(chunks["chunk"].combine_chunks())
    hashed, chunk = _hashes(words)[numbers], np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    own = np.arange(len(numbers)) < starts[chunk + 1] - OVERLAP
    goes_on = np.append(chunk[1:] == chunk[:-1], False)[: len(chunk)]
    alive, key, found = pc.not_equal(words, STOP).to_numpy(zero_copy_only=False)[numbers], _hashes(chunks["lang"].combine_chunks())[chunk], []
    for more in range(longest):
        if more:
            alive = alive & goes_on & np.append(alive[1:], False)[: len(alive)]
        at = np.flatnonzero(alive)
        key[at] = _mix(key[at], hashed[at + more])
        if more < longest - 1 or sift_longest:
            rare = at[~_known(table, key[at])]
            alive[rare] = False
        at = np.flatnonzero(alive & own)
        found.append((at, key[at], chunk[at]))
    return Phrases(words, numbers, found)


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together, so that more phrases are added up before they leave the task."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > BATCH_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _hash_counter(shared, longest: int):
    """Counts phrases of ``longest`` words by their hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in _tables(batches):
            _, keys, chunk = _phrases(chunks, shared.value, longest, False).found[-1]
            order = np.argsort(keys)
            keys, times = keys[order], chunks["times"].to_numpy()[chunk[order]]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
            if len(first):
                yield pa.RecordBatch.from_arrays([pa.array(keys[first].view(np.int64)), pa.array(np.add.reduceat(times, first))], ["key", "times"])

    return count


def _phrase_filter(keys: DataFrame) -> np.ndarray:
    """A bit for each key, by its last bits: at least 16 bits a key up to a size of 2^FILTER_BITS."""
    bits = min(FILTER_BITS, max(16, (16 * keys.count()).bit_length()))
    bit = F.col("key").bitwiseAND((1 << bits) - 1)
    words = keys.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(key & 63 as int))")).alias("bits"))
    table, found = np.zeros(1 << (bits - 6), np.int64), words.toArrow()
    table[found["at"].to_numpy()] = found["bits"].to_numpy()
    return table


def _phrase_counter(shared):
    """Counts phrases that are in the filter; the empty phrase counts all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in _tables(batches):
            langs, times = chunks["lang"].combine_chunks(), chunks["times"].to_numpy()
            words, numbers, found = _phrases(chunks, shared.value, OVERLAP + 1, True)
            parts = []
            for more, (at, _, chunk) in enumerate(found):
                text = words.take(pa.array(numbers[at]))
                for step in range(1, more + 1):
                    text = pc.binary_join_element_wise(text, words.take(pa.array(numbers[at + step])), " ")
                parts.append(pa.table([langs.take(pa.array(chunk)), text, times[chunk]], PHRASE))
            parts.append(pa.table([langs, pa.repeat("", len(langs)), times * _count_words(chunks["chunk"])], PHRASE))
            yield from pa.concat_tables(parts).group_by(PHRASE[:2]).aggregate([("times", "sum")]).rename_columns(PHRASE).to_batches()

    return count


def _count_words(chunks: pa.ChunkedArray) -> np.ndarray:
    """Words of each chunk before its last two."""
    words = pc.ascii_split_whitespace(chunks).combine_chunks()
    before = np.concatenate([[0], np.cumsum(pc.not_equal(words.flatten(), STOP).to_numpy(zero_copy_only=False))])
    starts = words.offsets.to_numpy() - words.offsets[0].as_py()
    return before[starts[1:] - OVERLAP] - before[starts[:-1]]


def count_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, times) for all phrases of 1 to 3 words that occur ``min_count`` times or more in a language.

    The row with an empty phrase has the number of all words. Counts are exact: hashes only sort out phrases
    that are too rare, before their texts are shuffled. Longer phrases are looked for where the shorter ones in
    them are frequent.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    chunks = store(rows.mapInArrow(_parse_batches, CHUNKS).groupBy("lang", "chunk").agg(F.sum("times").alias("times")), "phrases")
    context, keys, shared = docs.sparkSession.sparkContext, None, None
    for longest in range(1, OVERLAP + 2):
        shared = context.broadcast(np.zeros(1, np.int64) if keys is None else _phrase_filter(keys))
        counted = chunks.mapInArrow(_hash_counter(shared, longest), "key long, times long").groupBy("key").agg(F.sum("times").alias("times"))
        frequent = store(counted.where(F.col("times") >= min_count).select("key"), "phrases")
        keys = frequent if keys is None else keys.unionByName(frequent)
    shared = context.broadcast(_phrase_filter(keys))
    phrases = chunks.mapInArrow(_phrase_counter(shared), PHRASES).groupBy("lang", "phrase").agg(F.sum("times").alias("times"))
    return phrases.where((F.col("times") >= min_count) | (F.col("phrase") == ""))


def find_collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, k: int = MAX_PHRASES
) -> DataFrame:
    """The ``k`` strongest phrases of two or three words in each language.

    A phrase cut in two has the score a * a / (l * r) in millionths, rounded down: a, l and r are the
    frequencies of the phrase and its parts. Its lowest score counts, the first if cuts tie. A phrase
    is left out if half or more of its occurrences lie in one longer phrase. Ranks
    go by score, then a, then code point.

    A null text has no words, a null language is 'und', and rows that repeat count each
    time. An empty table gives no phrases. Returns lang, rank, phrase, a, l, r, n (all words of the language)
    and score; other columns of ``docs`` play no part.
    """
    known = reliable_checkpoint(count_phrases(docs, text, lang, min_count))
    words = F.split("phrase", " ")
    candidates = known.where(F.col("phrase").contains(" ")).withColumn("words", words)
    longer = candidates.where(F.size("words") == 3).select(
        "lang", F.explode(F.array(*[F.array_join(F.slice("words", i, 2), " ") for i in (1, 2)])).alias("phrase"), F.col("times").alias("inside")
    )
    longer = longer.groupBy("lang", "phrase").agg(F.max("inside").alias("inside"))
    candidates = candidates.join(longer, ["lang", "phrase"], "left").where(F.coalesce(2 * F.col("inside") < F.col("times"), F.lit(True)))

    cuts = candidates.select("lang", "phrase", F.col("times").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.withColumns({
        "first": F.array_join(F.slice("words", F.lit(1), F.col("cut")), " "),
        "rest": F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " "),
    })
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("times").alias(name)), ["lang", part])
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")  # products have up to 37 digits
    cuts = cuts.withColumn("score", F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r))
    weakest = F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    scored = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), weakest).select("lang", "phrase", "a", "weakest.*")
    total = known.where(F.col("phrase") == "").select("lang", F.col("times").alias("n"))
    ranked = top_k(scored, ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase")], k)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
