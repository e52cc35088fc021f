"""The corpus operators applied to a folder of tables.

Each function takes a Spark session and the folder that holds
``documents.parquet``, ``benchmark.parquet``, ``labels.parquet`` and
``pages.parquet``, and returns one row per document or page.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.collocations import find_collocations
from marketlens.llm.decontamination import find_contamination
from marketlens.llm.licenses import find_notices
from marketlens.llm.merkle import build_manifest
from marketlens.llm.mixing import mix_sources
from marketlens.llm.quality_model import fit_quality, score_quality
from marketlens.llm.quality_rules import judge_documents, measure_documents
from marketlens.llm.sharding import shuffle_into_shards
from marketlens.llm.simhash import add_fingerprints, link_near_duplicates
from marketlens.llm.token_counts import count_tokens
from marketlens.llm.token_files import read_token_files, write_token_files
from marketlens.llm.toxicity import fit_toxicity, score_toxicity
from marketlens.llm.warc import read_warc, write_warc
from marketlens.session import new_work_dir, reliable_checkpoint

SHARDS = 24
CONTEXT_TOKENS = 2048
END_OF_TEXT = 1


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def uniform_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A uniform shuffle of the documents into 24 shards, with the size and checksum of each text."""
    placed = shuffle_into_shards(_table(spark, sf_dir, "documents"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 2048."""
    # The size is taken first, so that the counts are not joined to the texts.
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = count_tokens(_table(spark, sf_dir, "documents").withColumn("n_bytes", size), _tokenizer())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def write_and_read_tokens(docs: DataFrame) -> DataFrame:
    """Write the documents' token ids below the shared folder and tell what the files hold for each."""
    path = new_work_dir(docs.sparkSession, "token-files")
    write_token_files(docs, path, _tokenizer(), END_OF_TEXT)
    return read_token_files(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, read back from packed files."""
    return write_and_read_tokens(_table(spark, sf_dir, "documents"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mix_sources(_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source",
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and in which items."""
    found = find_contamination(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule figures of each document and whether it stays after the rules for documents and hosts."""
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    measured = measure_documents(_table(spark, sf_dir, "documents")).select("doc_id", "source", *figures)
    return judge_documents(reliable_checkpoint(measured)).select("doc_id", *figures, "kept")


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the component of near copies it belongs to."""
    prints = add_fingerprints(_table(spark, sf_dir, "documents")).select("doc_id", "fingerprint")
    linked = link_near_duplicates(reliable_checkpoint(prints))
    return linked.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages as WARC files below the shared folder and tell what the files hold for each page."""
    path = new_work_dir(spark, "page-archive")
    write_warc(_table(spark, sf_dir, "pages"), path)
    return read_warc(spark, path).select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"),
    )


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for each document, learned from labels of two thirds of them; the others are held out."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scored = score_quality(docs, fit_quality(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The license notices found in each document, how many there are and how well the best one is covered."""
    return find_notices(_table(spark, sf_dir, "documents")).select(
        "doc_id", F.size("notices").cast("long").alias("n_notices"),
        F.array_join(F.array_sort(F.array_distinct("notices.license")), ",").alias("licenses"),
        F.coalesce(F.array_max("notices.coverage"), F.lit(0.0)).alias("coverage"), "notices",
    )


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return find_collocations(_table(spark, sf_dir, "documents"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score and the toxic spans of each document, learned from labels of four fifths of them."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def dataset_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The leaf and proof of each document in a Merkle tree of all.

    In every fifth document by checksum of its id, the text is tampered with by
    lower-casing it, to see that its proof no longer leads to the root.
    """
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, lower).otherwise(F.col("text"))
    rows = build_manifest(_table(spark, sf_dir, "documents"), changes={"text": tampered})
    proof = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    return rows.select(
        F.col("doc").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"),
        F.col("changed_root").alias("folded_root"), (F.col("changed_root") == F.col("root")).alias("verified"),
    )
