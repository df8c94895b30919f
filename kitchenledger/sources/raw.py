"""Readers for the raw exports.

Each table is one Parquet dataset named after the table under a root folder.
Reads always declare the schema, so a file whose columns cannot be read as the
declared types fails the scan instead of being coerced or inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitchenledger.sources.schemas import LOG_SCHEMAS, RAW_SCHEMAS


def table_location(root: str, name: str) -> str:
    """Where the export of table ``name`` lives under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw export with its declared schema."""
    return spark.read.schema((RAW_SCHEMAS | LOG_SCHEMAS)[name]).parquet(table_location(root, name))

