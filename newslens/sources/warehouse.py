"""Stored tables that are only ever added to.

A table replacement writes a new ``version=<time>-<id>`` folder and
readers take the latest committed one (a folder holds ``_SUCCESS`` once its
write job committed), so earlier versions are never deleted or rewritten
and a failed write is simply ignored. Appends add files; staging writes a
fresh folder once and reads it back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def has_parquet(spark: SparkSession, path: str) -> bool:
    """Whether the folder holds a Parquet file or a partition folder."""
    fs, hpath, _ = _fs(spark, path)
    return any(s.getPath().getName().endswith(".parquet") or s.isDirectory() and "=" in s.getPath().getName() for s in fs.listStatus(hpath))


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """The session has these settings meanwhile."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def microsecond_timestamps(spark: SparkSession):
    """Parquet files written meanwhile hold timestamps in microseconds, whatever the session is set to."""
    return session_settings(spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"})


def new_version_name() -> str:
    """Sortable, unique version folder name."""
    return f"{VERSION_PREFIX}{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, base: str) -> list[str]:
    """Paths of committed versions under ``base``, oldest first."""
    fs, hpath, jvm = _fs(spark, base)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(f"{base.rstrip('/')}/{name}")
    return sorted(out)


def subfolders(spark: SparkSession, base: str) -> list[str]:
    """Paths of the folders in ``base``, in order."""
    fs, hpath, _ = _fs(spark, base)
    return sorted(f"{base.rstrip('/')}/{s.getPath().getName()}" for s in fs.listStatus(hpath) if s.isDirectory())


def latest_version(spark: SparkSession, base: str) -> str | None:
    versions = committed_versions(spark, base)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """The latest committed version of a table, or an empty frame with ``schema``."""
    path = latest_version(spark, base)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty table with ``schema`` at ``path`` unless one is there."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows as new files; stored files are never rewritten."""
    df.write.mode("append").option("compression", "zstd").parquet(path)


def write_new_version(df: DataFrame, base: str, day: str | None = None) -> str:
    """Write ``df`` as a new version folder below ``base``, with a folder for each ``day`` if given; returns its path."""
    path = f"{base.rstrip('/')}/{new_version_name()}"
    with microsecond_timestamps(df.sparkSession):
        # A given number of tasks, as adaptive execution would let one task write the files of all days.
        rows = df.repartition(df.sparkSession.sparkContext.defaultParallelism, day) if day else df
        writer = rows.write.mode("errorifexists").option("compression", "zstd")
        (writer.partitionBy(day) if day else writer).parquet(path)
    return path


def replace_table(df: DataFrame, base: str) -> DataFrame:
    """Write ``df`` as a new version of the table at ``base``; return that version read back."""
    return df.sparkSession.read.schema(df.schema).parquet(write_new_version(df, base))


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` (a fresh folder) and return the table read back.

    This cuts the lineage: later actions read the files instead of
    recomputing (or, for side effects such as fetching, repeating) the plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, layer: str | None, name: str, root: str | None = None, day: str | None = None) -> DataFrame:
    """Replace the catalog table ``layer.name`` by ``df`` in full; returns the table read back.

    The rows are written as a new version below ``root`` (default: the
    session's warehouse folder). The table's location then moves there, in one
    step of the catalog (unless its columns or folders change): readers see the old rows or the new ones, never a mix,
    and no stored file is removed. The database is named exactly after the
    layer. With ``day``, a column of dates, each day has a folder of its own, so a
    range of days reads only its files.
    """
    spark = df.sparkSession
    root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    path = write_new_version(df, f"{root}/{layer or 'default'}/{name}", day)
    target = f"`{layer}`.`{name}`" if layer else f"`{name}`"
    if layer:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    columns = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    if spark.catalog.tableExists(target):
        days = [c.name for c in spark.catalog.listColumns(target) if c.isPartition]
        if {f.name: f.dataType.simpleString() for f in spark.table(target).schema.fields} == columns and days == [day] * bool(day):
            spark.sql(f"ALTER TABLE {target} SET LOCATION '{path}'")
            spark.catalog.refreshTable(target)
            return spark.table(target).select(*columns)
        spark.sql(f"DROP TABLE {target}")  # other columns or folders than before; the files of an external table stay
    # Days are found by their folders, so that moving the location moves all of them at once.
    with session_settings(spark, {"spark.sql.hive.manageFilesourcePartitions": "false"}):
        spark.sql(f"CREATE TABLE {target} ({', '.join(f'`{c}` {kind}' for c, kind in columns.items())}) USING parquet "
                  + (f"PARTITIONED BY (`{day}`) " if day else "") + f"LOCATION '{path}'")
    return spark.table(target).select(*columns)
