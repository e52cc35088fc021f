"""Merging delivered versions of funding rounds into a current-rounds table.

Round versions land as Parquet files ordered by ``updated_at`` and are read
as a stream. Each micro-batch adds its versions to a table of all versions,
partitioned by range of round ids and batch. The current rounds of the ranges that
it touches are then rebuilt from their versions and replace those partitions; all
other ranges stay as they are. Replaying a batch after a failure writes the same
partitions again, so rows are never repeated or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.text import round_type_key
from marketlens.operators.clean import deduplicate
from marketlens.sources.sinks import overwrite_partitions
from marketlens.sources.tables import SCHEMAS
from marketlens.streaming.rollup import FILES_PER_BATCH, read_or_empty

ROUND_COLUMNS = [
    "funding_round_id", "company_id", "funded_at", "funding_round_type", "raised_amount", "currency_code",
    "participants", "pre_money_valuation", "updated_at",
]


def normalize_round_versions(df: DataFrame) -> DataFrame:
    """Round type stripped, lower-cased and hyphenated; currency upper-cased."""
    return df.select(*ROUND_COLUMNS).withColumn("funding_round_type", round_type_key("funding_round_type")).withColumn(
        "currency_code", F.upper("currency_code")
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """The version of each round that counts."""
    from marketlens.plans.startups import round_version_order

    return deduplicate(versions, ["funding_round_id"], round_version_order())


ROUND_SCHEMA = T.StructType([SCHEMAS["funding_rounds"][c] for c in ROUND_COLUMNS])
STORED_SCHEMA = T.StructType([*ROUND_SCHEMA.fields, T.StructField("id_range", T.LongType()), T.StructField("batch_id", T.LongType())])
IDS_PER_RANGE = 1_000_000


def current_round_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The merged table (empty before the first merge)."""
    return read_or_empty(spark, f"{out_dir}/current", ROUND_SCHEMA).select(*ROUND_COLUMNS)


class RoundMerger:
    """``foreachBatch`` function that merges each batch into the id ranges it touches."""

    def __init__(self, out_dir: str, ids_per_range: int = IDS_PER_RANGE):
        self.out_dir = out_dir
        self.id_range = F.coalesce(F.floor(F.col("funding_round_id") / ids_per_range), F.lit(-1))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        versions = normalize_round_versions(batch).withColumns({"id_range": self.id_range, "batch_id": F.lit(batch_id).cast("long")})
        overwrite_partitions(versions, f"{self.out_dir}/versions", ["id_range", "batch_id"])
        touched = [r[0] for r in versions.select("id_range").distinct().collect()]
        stored = read_or_empty(batch.sparkSession, f"{self.out_dir}/versions", STORED_SCHEMA)
        stored = stored.where(F.col("id_range").isin(touched) & (F.col("batch_id") <= batch_id))
        current = newest_versions(stored.drop("id_range", "batch_id")).withColumn("id_range", self.id_range)
        overwrite_partitions(current, f"{self.out_dir}/current", ["id_range"])


def merge_round_stream(
    spark: SparkSession, source_dir: str, out_dir: str, files_per_trigger: int = FILES_PER_BATCH, ids_per_range: int = IDS_PER_RANGE
) -> DataFrame:
    """Merge every round-version file now in ``source_dir``; resumes after a stop. Returns the current table."""
    stream = spark.readStream.schema(SCHEMAS["funding_rounds"]).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(RoundMerger(out_dir, ids_per_range))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_round_table(spark, out_dir)
