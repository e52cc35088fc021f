"""Scores documents with boosted trees over statistics of their whole text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from marketlens.llm.boosted_trees import Model, fit, score

LABELLED_ROWS = 20_000  # at most so many labelled documents are fitted, chosen by a hash of their id
GROUPS = [
    np.frombuffer(g, np.uint8)
    for g in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!?", b".,;:", b"\n", b" \t\r\x0b\x0c", b"|")
]


def describe(text: str | None) -> np.ndarray:
    """Statistics of a text; null and empty texts give zeros.

    Bytes and words in logarithm, the shares of eight groups of characters and
    of non-ASCII bytes, the entropy of the bytes, the mean length of words, the
    share of distinct words, of words equal to the one before, and of distinct
    lines.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return np.zeros(len(GROUPS) + 8)
    share = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data)
    words, lines = data.split(), data.split(b"\n")
    n = max(1, len(words))
    seen = share[share > 0]
    return np.array([
        np.log1p(len(data)), np.log1p(len(words)), *(share[g].sum() for g in GROUPS), share[128:].sum(),
        -(seen * np.log2(seen)).sum(), sum(map(len, words)) / n, len(set(words)) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n, len(set(lines)) / len(lines),
    ])


@F.pandas_udf(ArrayType(DoubleType()))
def _statistics(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([describe(t) for t in batch], dtype=object)


def _scorer(model: Model) -> Callable:
    @F.pandas_udf(DoubleType())
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(score(model, np.stack([describe(t) for t in batch])) if len(batch) else [], dtype=float)

    return scores


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc: str = "doc_id", label: str = "quality") -> Model:
    """Fit a model to labelled documents.

    ``labels`` holds ``doc`` and ``label`` (0 or 1). Rows without either are left
    out; of several labels for one document the commoner counts, and 1 if they
    tie. Of several rows of one document one is fitted, chosen by a hash of its
    text. No labels at all give a model that scores every text 0.5.
    """
    known = labels.where(F.col(doc).isNotNull() & F.col(label).isNotNull()).groupBy(doc).agg(
        (F.avg(label) >= 0.5).cast("double").alias("__label")
    )
    known = known.orderBy(F.xxhash64(doc), doc).limit(LABELLED_ROWS)
    rows = docs.select(doc, F.col(text).alias("__text")).join(F.broadcast(known), doc)
    rows = rows.select(doc, F.xxhash64("__text").alias("__hash"), _statistics("__text").alias("x"), F.col("__label").alias("y"))
    # One row for each document, so that the driver never gets more than LABELLED_ROWS.
    rows = rows.groupBy(doc).agg(F.min_by("x", "__hash").alias("x"), F.first("y").alias("y"))
    rows = rows.select("x", "y").orderBy("x", "y").toPandas()
    return fit(np.array(rows["x"].tolist(), float), rows["y"].to_numpy(float))


def score_quality(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add score, the probability from 0 to 1 that a document is good. Null texts score like empty ones."""
    return docs.withColumn("score", _scorer(model)(F.col(text)))
