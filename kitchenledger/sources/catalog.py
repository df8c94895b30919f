"""Named tables in one database of the session catalog, written as whole versions.

Every write of a table goes to a folder of its own. A table then becomes its new
folder in one step: one small file per publication, kept under ``table_versions``
in the database folder, names the folders of all tables published together. So a
run that stops early leaves the old tables whole, readers see all of the new
tables or none, and a process with a fresh catalog finds what an earlier one
wrote. Replaced folders stay on disk; ``replaced_folders`` lists them.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from dataclasses import astuple, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from kitchenledger.session import warehouse_root

DEFAULT_DATABASE = "kitchen"


def dataset_database(root: str, prefix: str = DEFAULT_DATABASE) -> str:
    """The database holding the tables built from the exports under ``root``.

    Each source data set gets its own database, so jobs that append or upsert
    (ratings) only ever merge with rows that came from the same exports.
    """
    digest = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{prefix}_{digest}"


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return database


def table_path(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> str:
    return f"{warehouse_root(spark).rstrip('/')}/{database}.db/{name}"


def qualified(name: str, database: str = DEFAULT_DATABASE) -> str:
    return f"`{database}`.`{name}`"


@dataclass(frozen=True)
class Version:
    """One written state of a table: its folder, columns, and bucket column and number if it has any."""
    name: str
    folder: str
    columns: str
    key: str | None = None
    buckets: int = 0


VERSION_LOG = "version long, name string, folder string, columns string, key string, buckets int"


def _log(spark: SparkSession, database: str) -> DataFrame | None:
    """All published versions of a database's tables; None before the first."""
    path = f"{table_path(spark, 'table_versions', database)}/*"
    try:
        return spark.read.schema(VERSION_LOG).parquet(path)
    except AnalysisException:
        return None


def current_versions(spark: SparkSession, database: str) -> dict[str, Version]:
    """The published version of every table of a database."""
    log = _log(spark, database)
    if log is None:
        return {}
    latest = log.groupBy("name").agg(F.max(F.struct("version", "folder", "columns", "key", "buckets")).alias("v"))
    return {r.name: Version(r.name, *r.v[1:]) for r in latest.collect()}  # one row per table


def replaced_folders(spark: SparkSession, database: str) -> DataFrame:
    """Folders that hold earlier versions of tables, for a job that clears old data."""
    log = _log(spark, database)
    if log is None:
        return spark.createDataFrame([], "name string, folder string")
    newest = F.row_number().over(Window.partitionBy("name").orderBy(F.col("version").desc(), F.col("folder").desc()))
    return log.withColumn("age", newest).filter("age > 1").select("name", "folder")


def write_version(df: DataFrame, name: str, database: str = DEFAULT_DATABASE,
                  key: str | None = None, buckets: int = 0) -> Version:
    """Write ``df`` to a new folder, to be published as table ``name``.

    With a ``key`` the rows are stored in one sorted file for each of ``buckets``
    buckets: tables with the same key and number of buckets join and aggregate
    on it without a shuffle.
    """
    ensure_database(df.sparkSession, database)
    fresh = f"{name}_{uuid.uuid4().hex}".lower()
    folder = table_path(df.sparkSession, fresh, database)
    if key:
        # Only a table can be written in buckets; dropping it leaves its folder.
        df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key) \
            .option("path", folder).saveAsTable(qualified(fresh, database))
        df.sparkSession.sql(f"DROP TABLE {qualified(fresh, database)}")
    else:
        df.write.parquet(folder)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return Version(name, folder, columns, key, buckets)


def read_version(spark: SparkSession, version: Version) -> DataFrame:
    """The rows of a written version, published or not."""
    return spark.read.schema(version.columns).parquet(version.folder)


def _register(spark: SparkSession, version: Version, known: Version | None, database: str) -> None:
    """Let the catalog's table be the folder of ``version``; ``known`` is what it may be so far."""
    full = qualified(version.name, database)
    if spark.catalog.tableExists(f"{database}.{version.name}"):
        if known and (known.columns, known.key, known.buckets) == (version.columns, version.key, version.buckets):
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{version.folder}'")
            spark.catalog.refreshTable(full)
            return
        spark.sql(f"DROP TABLE {full}")
    layout = f"CLUSTERED BY (`{version.key}`) SORTED BY (`{version.key}`) INTO {version.buckets} BUCKETS" if version.key else ""
    spark.sql(f"CREATE TABLE {full} ({version.columns}) USING parquet {layout} LOCATION '{version.folder}'")


def publish(spark: SparkSession, versions: list[Version], database: str = DEFAULT_DATABASE) -> None:
    """Let each table be its written version from now on, all of them at once."""
    known = current_versions(spark, database)
    rows = [(time.time_ns(), *astuple(v)) for v in versions]
    # One file holds them all, so the publication is either there or not.
    spark.createDataFrame(rows, VERSION_LOG).coalesce(1).write.parquet(
        f"{table_path(spark, 'table_versions', database)}/{uuid.uuid4().hex}")
    for version in versions:
        _register(spark, version, known.get(version.name), database)


def ensure_table(spark: SparkSession, name: str, schema: T.StructType,
                 database: str = DEFAULT_DATABASE) -> str:
    """Register the published version of table ``name``, publishing an empty one if there is none."""
    ensure_database(spark, database)
    version = current_versions(spark, database).get(name)
    if version is None:
        publish(spark, [write_version(spark.createDataFrame([], schema), name, database)], database)
    else:
        _register(spark, version, version, database)
    return qualified(name, database)


def publish_table(df: DataFrame, name: str, database: str = DEFAULT_DATABASE,
                  key: str | None = None, buckets: int = 0) -> DataFrame:
    """Replace the contents of table ``name`` with ``df``, which may read the table, and return the table."""
    publish(df.sparkSession, [write_version(df, name, database, key, buckets)], database)
    return df.sparkSession.table(qualified(name, database))


def read_loaded(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Read a published table by name, also one that another process wrote."""
    ensure_database(spark, database)
    version = current_versions(spark, database).get(name)
    if version is None:
        raise LookupError(f"no table {name} was published in {database}")
    _register(spark, version, version, database)
    return spark.table(qualified(name, database))


def append_table(df: DataFrame, name: str, database: str = DEFAULT_DATABASE) -> None:
    """Append ``df`` to table ``name``, creating the table on first use."""
    spark = df.sparkSession
    full = ensure_table(spark, name, df.schema, database)
    df.write.insertInto(full)
    spark.catalog.refreshTable(full)


def read_table(spark: SparkSession, name: str, schema: T.StructType,
               database: str = DEFAULT_DATABASE) -> DataFrame:
    """Read table ``name``; an absent table reads as empty with ``schema``."""
    return spark.table(ensure_table(spark, name, schema, database))
