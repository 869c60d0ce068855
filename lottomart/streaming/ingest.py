"""Continuous ingestion of extract rows into the curated table.

Rows are curated as in the batch job except for the name repair (which needs
the whole history). Extracts may arrive in any order and split over any files. A
row that repeats an earlier one has the same load time, so each batch is compared
with the stored rows of its own load times only; no state is kept in memory, and
a batch that is run again after a failure adds only what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lottomart.functions import parsing as P
from lottomart.operators.joins import broadcast_if_bounded
from lottomart.plans.curate import CURATED_COLUMNS, OWNER_NAME, STORE_NAME, ZIP, clean_population, type_and_derive
from lottomart.sources.files import read_if_stored
from lottomart.sources.schemas import TICKET_SALES

STREAM_COLUMNS = [c for c in CURATED_COLUMNS if c not in (STORE_NAME, OWNER_NAME)] + [STORE_NAME, OWNER_NAME]
ROWS_PER_TASK = 50_000


def read_extract_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Extract files arriving in a folder, read as a stream with the declared schema."""
    reader = spark.readStream.schema(TICKET_SALES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def with_digest(rows: DataFrame) -> DataFrame:
    """Rows without exact repeats, with ``row_digest``: equal for rows equal in all columns."""
    exact_times = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return rows.withColumn("row_digest", F.sha2(F.to_json(F.struct("*"), exact_times), 256)).repartition("row_digest").distinct()


def tasks_for(rows: DataFrame) -> int:
    """How many tasks should write these (cached) rows: a stream's shuffles don't fit a batch's size, and each task leaves a file per partition."""
    return max(1, rows.count() // ROWS_PER_TASK)


def unseen(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The rows of a batch (see with_digest) whose digest is not among the stored rows(row_digest, loaded_at)."""
    if stored is None:
        return rows
    first, last = rows.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if first is None:
        return rows
    near = stored.where(F.col("loaded_at").isNull() | F.col("loaded_at").between(F.lit(first), F.lit(last))).select("row_digest")
    return rows.join(near, "row_digest", "left_anti")


def curate_rows(rows: DataFrame, population: DataFrame) -> DataFrame:
    """Curation of distinct rows: population, types and derived columns.

    The population dimension is deduplicated on its normalised key and value,
    so joining it after the repeat removal gives the same rows as the batch
    job's join-then-deduplicate.
    """
    dim = broadcast_if_bounded(clean_population(population).distinct())
    return type_and_derive(rows.join(dim, ZIP, "left"))


def start_ingest(rows: DataFrame, population: DataFrame, out_path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append curated rows to Parquet partitioned by fiscal year, with a checkpoint."""
    def append(batch: DataFrame, batch_id: int) -> None:
        distinct_rows = with_digest(batch.withColumn(ZIP, P.normalize_key(ZIP))).persist()
        new = unseen(distinct_rows, read_if_stored(batch.sparkSession, out_path))
        curated = curate_rows(new, population).select(*STREAM_COLUMNS, "row_digest")
        curated.coalesce(tasks_for(distinct_rows)).write.mode("append").partitionBy("fiscal_year").parquet(out_path)
        distinct_rows.unpersist()

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, out_path: str) -> DataFrame:
    """The ingested table with columns in curated order."""
    return spark.read.parquet(out_path).select(*STREAM_COLUMNS)
