"""Continuous loading of log files as they land.

The landing folder is watched with Spark's text file source, which records
every processed file in the query's checkpoint, so each file is loaded once
even across restarts.  Each micro-batch numbers its lines within their files,
then writes valid typed rows to ``target/batch=N`` and invalid lines with
their reason to ``quarantine/batch=N``; a batch repeated after a failure
overwrites its own folders, so nothing is loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from teleflow.operators.parse import LOG_LAYOUT, with_validation
from teleflow.plans.incremental import LOG_COLUMNS
from teleflow.sources.fs import qualified
from teleflow.sources.landing import number_lines, readable_path

# Files count as new by name alone; by default Spark skips those a week older than the newest.
ANY_FILE_AGE = "36500d"


def start_landing_ingest(
    spark: SparkSession,
    landing_root: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load every file landing under ``landing_root`` (subfolders included)."""
    reader = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n")
    reader = reader.option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    base = qualified(spark, landing_root).rstrip("/")
    full = readable_path(F.col("_metadata.file_path"))
    lines = reader.text(landing_root).select(
        F.when(full.startswith(base), F.substring(full, len(base) + 1, 1 << 30)).otherwise(full).alias("file_path"),
        F.col("_metadata.file_block_start").alias("_split_start"),
        F.col("value").alias("line"),
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        numbered = number_lines(batch.withColumn("_row_id", F.monotonically_increasing_id()))
        checked = with_validation(numbered, LOG_LAYOUT)
        checked.where(F.col("_reason").isNull()).select(*LOG_COLUMNS).write.mode("overwrite").parquet(
            f"{target}/batch={batch_id}"
        )
        checked.where(F.col("_reason").isNotNull()).select(
            "file_path", "line_no", "line", F.col("_reason").alias("reason")
        ).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*LOG_COLUMNS)
