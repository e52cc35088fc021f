"""Finds toxic spans with a conditional random field and scores documents by them.

Labels mark whole documents. Words get labels of their own first: in a toxic document, a word is
toxic if it, or a beginning of it, is far more frequent in toxic documents than in others. A field
fitted to windows of such words then tags every text, and the words' probabilities add up to
the document's score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.random_field import Chain, fit, gains, marginals
from marketlens.llm.words import cut_texts, split_words
from marketlens.session import reliable_checkpoint

LABELLED_ROWS = 20_000  # at most so many labelled documents are fitted, chosen by a hash of their id
FEATURES = 1 << 18
BEGINNINGS = (3, 4, 5, 6, 7)  # letters
WINDOW = 16  # words
TOXIC_WINDOWS, OTHER_WINDOWS = 8, 2  # of each document in the sample, at most
MIN_DOCUMENTS, MIN_RATIO = 5, 20  # of toxic documents with a telling feature, and against its share of others
GAPS = " \t\n\v\f\r"
FOUND = "struct<score: double, spans: array<struct<start: int, end: int>>>"


class Model(NamedTuple):
    chain: Chain
    weights: np.ndarray  # of a document's figures


class Tagged(NamedTuple):
    starts: np.ndarray  # of each text's words, and the end of all
    words: pa.Array  # distinct, without case, digits and marks
    numbers: np.ndarray  # the word at each position
    features: np.ndarray  # of the distinct words, in rows


def read_words(texts: pa.Array) -> Tagged:
    starts, numbers, words = split_words(texts)
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)[numbers]  # not the gaps at either end
    starts, numbers = np.concatenate([[0], np.cumsum(filled)])[starts], numbers[filled]
    plain = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}]+", "").dictionary_encode()
    parts = [pc.binary_join_element_wise(str(n), pc.utf8_slice_codeunits(plain.dictionary, 0, n), " ") for n in BEGINNINGS]
    parts.append(pc.binary_join_element_wise("", plain.dictionary, " "))
    hashed = [pd.util.hash_array(p.to_numpy(zero_copy_only=False), categorize=False) % FEATURES for p in parts]
    return Tagged(starts, plain.dictionary, plain.indices.to_numpy().astype(np.int64)[numbers], np.stack(hashed, axis=1).astype(np.int64))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents each feature occurs."""
    for batch in batches:
        toxic, counts = batch["toxic"].to_numpy(), np.zeros((2, FEATURES), np.int64)
        for rows, _, texts in cut_texts(batch["text"], GAPS):
            found = read_words(texts)
            for row, start, end in zip(rows, found.starts, found.starts[1:], strict=False):
                counts[int(toxic[row]), np.unique(found.features[found.numbers[start:end]])] += 1
        seen = np.flatnonzero(counts.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[1, seen]), pa.array(counts[0, seen])], ["feature", "toxic", "other"])


def _windows(telling: np.ndarray):
    """Takes windows with toxic words and a few others from each document, placed by a hash of its id."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, seeds, out = batch["toxic"].to_numpy(), batch["seed"].to_numpy(), []
            for rows, _, texts in cut_texts(batch["text"], GAPS):
                found = read_words(texts)
                marked = telling[found.features].any(axis=1)
                for row, start, end in zip(rows, found.starts, found.starts[1:], strict=False):
                    count, rng = (end - start) // WINDOW, np.random.default_rng(seeds[row] % 2**32)
                    inside = found.numbers[start : start + count * WINDOW].reshape(count, WINDOW)
                    labels = marked[inside] & bool(toxic[row])
                    order = rng.permutation(count)
                    hit = labels[order].any(axis=1)
                    chosen = np.concatenate([order[hit][:TOXIC_WINDOWS], order[~hit][:OTHER_WINDOWS]])
                    out += [(seeds[row], found.words.take(pa.array(inside[i])).to_pylist(), labels[i].astype(int).tolist()) for i in chosen]
            yield pa.RecordBatch.from_pylist([dict(zip(("seed", "words", "labels"), o, strict=True)) for o in out], WINDOWS)

    return sample


WINDOWS = pa.schema([("seed", pa.int64()), ("words", pa.list_(pa.string())), ("labels", pa.list_(pa.int64()))])


def tag(chain: Chain, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """(row, first character, text, start of each text's words, probability of each word) for runs of texts."""
    for rows, offsets, part in cut_texts(texts, GAPS):
        found = read_words(part)
        first = np.zeros(len(found.numbers), bool)
        first[found.starts[:-1][np.diff(found.starts) > 0]] = True
        yield rows, offsets, part, found.starts, marginals(chain, gains(chain, found.features)[found.numbers], first)


def _figures(expected: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What a document's score depends on: its expected toxic words and all its words, in logarithm."""
    return np.stack([np.ones(len(words)), np.log(expected + 1e-3), np.log1p(words)], axis=1)


def _chain_figures(chain: Chain):
    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expected, words = np.zeros(len(batch)), np.zeros(len(batch))
            for rows, _, _, starts, found in tag(chain, batch["text"]):
                expected[rows] += np.diff(np.concatenate([[0], np.cumsum(found)])[starts])
                words[rows] += np.diff(starts)
            yield pa.RecordBatch.from_arrays([batch["seed"], pa.array(expected), pa.array(words), batch["toxic"]], ["seed", "expected", "words", "toxic"])

    return figures


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with weights held near 0."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = _chance(x, weights)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(x.shape[1])
        weights = weights + np.linalg.solve(curve, x.T @ (y - p) - 0.01 * weights)
    return weights


def _chance(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc: str = "doc_id", label: str = "toxic") -> Model:
    """Fit a model to labelled documents.

    ``labels`` holds ``doc`` and ``label`` (0 or 1). Rows without either are left out; of
    several labels for one document the commoner counts, and 1 if they tie. Of several rows of
    one document one is fitted, chosen by a hash of its text. Their whole texts are read; the
    field is fitted to a bounded number of windows from each. Without labels all texts score 0.5.
    """
    known = labels.where(F.col(doc).isNotNull() & F.col(label).isNotNull()).groupBy(doc).agg((F.avg(label) >= 0.5).cast("long").alias("toxic"))
    known = known.orderBy(F.xxhash64(doc), doc).limit(LABELLED_ROWS)
    rows = docs.select(doc, F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(known), doc)
    rows = rows.groupBy(F.xxhash64(doc).alias("seed")).agg(F.min(F.struct(F.xxhash64("text"), "text", "toxic")).alias("row"))
    rows = reliable_checkpoint(rows.select("seed", "row.text", "row.toxic"))

    counted = rows.mapInArrow(_count_features, "feature long, toxic long, other long")
    counted = counted.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).toPandas()
    n = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    share = counted["toxic"] / max(1, n.get(1, 0)) / ((counted["other"] + 1) / max(1, n.get(0, 0)))
    telling = np.zeros(FEATURES, bool)
    telling[counted["feature"][(counted["toxic"] >= MIN_DOCUMENTS) & (share >= MIN_RATIO)]] = True

    windows = rows.mapInArrow(_windows(telling), "seed long, words array<string>, labels array<long>").toArrow().sort_by("seed")
    words = pc.list_flatten(windows["words"]).combine_chunks()
    tags = pc.list_flatten(windows["labels"]).to_numpy().astype(float).reshape(-1, WINDOW)
    # Words are already plain: each is read as a text of its own.
    found = words.dictionary_encode()
    read = read_words(found.dictionary)
    none = len(read.features)
    number = np.full(len(found.dictionary), none)
    number[np.diff(read.starts) > 0] = read.numbers
    features = np.concatenate([read.features, read_words(pa.array(["-"])).features])
    chain = fit(features, number[found.indices.to_numpy()].reshape(-1, WINDOW), tags, FEATURES)

    figures = rows.mapInArrow(_chain_figures(chain), "seed long, expected double, words double, toxic long").toPandas().sort_values("seed")
    return Model(chain, _logistic(_figures(figures["expected"].to_numpy(), figures["words"].to_numpy()), figures["toxic"].to_numpy(float)))


def _spans(text: str, offset: int, toxic: np.ndarray) -> list[dict[str, int]]:
    """Where runs of toxic words start and end, in characters."""
    spans, before = [], False
    for word, hit in zip(re.finditer(f"[^{GAPS}]+", text), toxic, strict=True):
        if hit and before:
            spans[-1]["end"] = word.end() + offset
        elif hit:
            spans.append({"start": word.start() + offset, "end": word.end() + offset})
        before = hit
    return spans


def _scorer(shared):
    @F.pandas_udf(FOUND)
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in texts:
            expected, words, spans = np.zeros(len(batch)), np.zeros(len(batch)), [[] for _ in range(len(batch))]
            for rows, offsets, part, starts, found in tag(model.chain, pa.array(batch, pa.string())):
                expected[rows] += np.diff(np.concatenate([[0], np.cumsum(found)])[starts])
                words[rows] += np.diff(starts)
                hits = np.diff(np.concatenate([[0], np.cumsum(found >= 0.5)])[starts])
                for i in np.flatnonzero(hits):
                    spans[rows[i]] += _spans(part[i].as_py(), int(offsets[i]), found[starts[i] : starts[i + 1]] >= 0.5)
            yield pd.DataFrame({"score": _chance(_figures(expected, words), model.weights), "spans": spans})

    return scores


def score_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add score, the probability from 0 to 1 that a document is toxic, and spans, its toxic words.

    Spans give the first character and the one after the last, counted from 0. Null texts score like empty
    ones and have no spans. Rows are scored one by one, so repeated rows get equal scores and an empty table stays
    empty. Columns named score or spans are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    found = docs.withColumn("__found", _scorer(shared)(F.col(text)))
    return found.withColumns({"score": F.col("__found.score"), "spans": F.col("__found.spans")}).drop("__found")
