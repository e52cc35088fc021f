"""Writes the token ids of documents as packed blocks and reads them back.

The files are Parquet, written by Spark's committer, so lost tasks leave nothing
behind. Each row is one group of whole documents: its place in the order, the
documents' ids and lengths, and their token ids in Simple-8b words with the
offsets that decoding needs. Parts follow each other in ascending document id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.simple8b import Packed, decode, encode
from marketlens.llm.words import pieces, word_tokens
from marketlens.operators.core import broadcast_if_small

GROUP_BYTES = 4 << 20  # of text in a group
FORMAT = "part int, start long, doc_ids array<long>, lengths array<long>, words binary, offsets array<long>, escapes binary"


def _encode(path: str, end: int) -> Callable:
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, tokens = TaskContext.get().partitionId(), 0, word_tokens(path)
        for batch in batches:
            at = 0
            for texts in pieces(batch.column("text"), GROUP_BYTES):
                ids, lengths = tokens.encode(texts)
                ids = np.insert(ids, np.cumsum(lengths), end)
                packed = encode(ids)
                values = [part, start, batch.column("doc_id").slice(at, len(texts)).to_pylist(), lengths + 1, packed.words.tobytes(), packed.offsets, packed.escapes.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, TYPES, strict=True)], NAMES)
                at, start = at + len(texts), start + len(ids)

    return groups


NAMES = ["part", "start", "doc_ids", "lengths", "words", "offsets", "escapes"]
TYPES = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64()), pa.binary()]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int, text: str = "text", doc: str = "doc_id") -> None:
    """Write the tokens of every whole text, and the id ``end`` after each, to the new folder ``path``.

    ``tokenizer`` is the path of a tokenizers file that drops white space. A null
    text is an empty one and leaves only the end id. Documents without an id
    come first; those that share an id stay side by side. An empty table gives
    an empty dataset.
    """
    rows = docs.select(F.col(doc).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ordered.mapInArrow(_encode(tokenizer, end), FORMAT).write.parquet(path)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            packed = Packed(np.frombuffer(row["words"], np.uint64), np.array(row["offsets"]), np.frombuffer(row["escapes"], np.uint64))
            ids = decode(packed).astype("<u4").tobytes()
            lengths = np.array(row["lengths"], np.int64)
            ends = np.cumsum(lengths)
            payload = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.concatenate([[0], ends * 4]).tobytes()), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths), payload.cast(pa.binary())],
                ["part", "doc_id", "start", "n_tokens", "ids"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files.

    start is the number of ids before the document's, over all documents; ids
    holds little-endian unsigned 32-bit integers.
    """
    stored = spark.read.schema(FORMAT).parquet(path)
    sizes = stored.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("size")).collect()
    before, bases = 0, []
    for part, size in sorted(sizes):
        bases.append((part, before))
        before += size
    bases = broadcast_if_small(spark.createDataFrame(bases, "part int, base long"))
    found = stored.mapInArrow(_decode, "part int, doc_id long, start long, n_tokens long, ids binary")
    return found.join(bases, "part").select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids")
