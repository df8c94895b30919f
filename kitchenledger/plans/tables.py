"""Loading the raw exports into named catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kitchenledger.sources.catalog import publish, read_version, write_version
from kitchenledger.sources.raw import read_raw, table_location
from kitchenledger.sources.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """An export's columns cannot be read as the declared types."""


# Stored types the Parquet reader widens losslessly to each declared type.
_WIDENS_TO = {
    T.LongType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.IntegerType(): (T.ShortType(), T.ByteType()),
    T.DoubleType(): (T.FloatType(),),
}


def _readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    return stored == declared or stored in _WIDENS_TO.get(declared, ())


def check_export_schema(spark: SparkSession, root: str, name: str) -> None:
    """Fail unless every declared column of ``name`` is stored in a type readable as declared.

    Only file footers are consulted, and only to compare with the declared
    schema, so a bad export is refused before any table is touched; the data
    itself is always read with the declared schema.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(table_location(root, name)).schema}
    for field in RAW_SCHEMAS[name]:
        found = stored.get(field.name)
        if found is None or not _readable_as(found, field.dataType):
            raise SchemaMismatch(
                f"{name}.{field.name}: declared {field.dataType.simpleString()}, "
                f"stored {found.simpleString() if found else 'absent'}")


# Order-grain tables are bucketed on the order id, so jobs over the loaded
# tables join lines, deliveries and ratings without shuffling them.
BUCKET_KEYS = {"order_lines": "order_id", "deliveries": "order_id", "ratings": "order_id"}


def load_raw_tables(spark: SparkSession, root: str, database: str,
                    buckets: int | None = None) -> DataFrame:
    """Write each raw export as a table of the same name, replacing earlier contents of all at once.

    Rows are kept exactly as read. Order lines, deliveries and ratings are
    bucketed by ``order_id`` into ``buckets`` buckets (default: the session's
    shuffle partition count). Returns one row per table with the number of
    rows written, which is checked against the number read.
    """
    if buckets is None:
        setting = spark.conf.get("spark.sql.shuffle.partitions")
        buckets = int(setting) if setting.isdigit() else 200
    for name in RAW_SCHEMAS:
        check_export_schema(spark, root, name)
    counts, versions = [], []
    for name in RAW_SCHEMAS:
        source, key = read_raw(spark, root, name), BUCKET_KEYS.get(name)
        versions.append(write_version(source, name, database, key, buckets if key else 0))
        written, read = read_version(spark, versions[-1]).count(), source.count()
        if written != read:
            raise RuntimeError(f"{name}: read {read} rows but wrote {written}")
        counts.append((name.lower(), written))
    publish(spark, versions, database)
    schema = T.StructType([T.StructField("table_name", T.StringType(), False),
                           T.StructField("n_rows", T.LongType(), False)])
    return spark.createDataFrame(counts, schema)
