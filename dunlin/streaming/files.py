"""Feeds read as streams of files, and change logs that a replayed batch leaves as they were."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.sources.schemas import SCHEMAS


def feed_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None) -> DataFrame:
    """Files, and folders of part files, whose name starts with the feed's."""
    r = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def change_log_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """Writes each batch to a folder of its own, which the same batch overwrites when it is replayed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{sink}/batch={batch_id}"
        )
    return write
