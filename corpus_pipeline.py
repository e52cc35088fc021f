"""Prepares a corpus for training: filters documents, removes copies and benchmark text, mixes and tokenizes.

``STAGES`` lists the steps. Each takes a Spark session, the documents that the
step before kept and the folder that holds the other tables, and returns a
DataFrame. All but the last return documents, with their original columns and values,
whatever the columns are called. Rows that repeat are judged like any other, and an empty
table stays empty. What each step does with nulls is said there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import queries
from marketlens.llm.decontamination import find_contamination
from marketlens.llm.mixing import mix_sources, repeat_by_copies
from marketlens.llm.quality_rules import judge_documents, measure_documents
from marketlens.llm.simhash import drop_near_duplicates
from marketlens.llm.storage import store
from marketlens.session import new_work_dir


READ = ("doc_id", "text", "source")


def decide(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``judge`` returns, as they were in ``docs``.

    Operators add columns of their own. Columns that they don't read are kept from them under
    private names, so none is overwritten.
    """
    hidden = {c: f"__document_{i}" for i, c in enumerate(docs.columns) if c not in READ}
    return judge(docs.withColumnsRenamed(hidden)).select([F.col(hidden.get(c, c)).alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the quality rules, by themselves or with their host.

    A null text has no words and goes. A document without a source is judged by itself alone.
    """
    return decide(docs, lambda d: judge_documents(store(measure_documents(d), "measured")).where("kept"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies. Texts without words are copies of each other."""
    return decide(docs, drop_near_duplicates)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item. A null text holds none and stays."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decide(docs, lambda d: find_contamination(d, benchmark).where(~F.col("contaminated")))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources needs it; a document taken twice is two rows.

    Documents without a source form one of their own; those without words are taken in whole passes only.
    """
    return decide(docs, lambda d: repeat_by_copies(mix_sources(d)))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write packed token files and return what they hold for each document."""
    return queries.write_and_read_tokens(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("source mixture", mix_to_targets),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's rows are stored before the next one reads them."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
