"""Streaming readers and sinks for the exports.

A table is streamed from the files under ``<root>/<name>.parquet``: a folder
that new export files land in, or a single file. Every read declares the
table's schema. Sinks are chosen so that a restart from the checkpoint never
counts a row twice: Parquet file sinks commit each micro-batch once through
their own log, and batch-keyed folders are overwritten when a batch replays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kitchenledger.session import checkpoint_path
from kitchenledger.sources.schemas import RAW_SCHEMAS


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read export ``name`` under ``root`` as a stream of its files, in arrival order."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The braces make the location a pattern, which matches a landing folder
    # or a single export file alike.
    return reader.load(f"{root.rstrip('/')}/{{{name}}}.parquet")


def stream_paths(spark: SparkSession, database: str, job: str) -> tuple[str, str]:
    """Output folder and checkpoint folder of one streaming job.

    Both sit side by side in the shared checkpoint folder, so a job's output
    and the record of what it has consumed are kept, moved or removed
    together and can never disagree.
    """
    base = checkpoint_path(spark, "streams", database, job)
    return f"{base}/output", f"{base}/checkpoint"


def overwrite_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer that replaces ``path`` with each complete result."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def batch_keyed(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer that stores each micro-batch under its own batch id.

    A batch that is replayed after a restart overwrites its own folder, so
    summing over all folders counts every batch exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write
