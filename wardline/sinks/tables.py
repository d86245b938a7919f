"""Keyed Parquet tables partitioned by day, replaced by atomic snapshots.

An upsert merges the updates with the current rows of the days they touch (a repeated
key is replaced whole, other rows stay) and writes those days to a folder of its own.  The
table's versions, small files under ``_versions``, name the folder that holds each day.
Publishing the next version is one rename that fails if the version exists: readers see the
table before or after an upsert and never between, a crash leaves the old table, and of two
writers the slower merges again.  Files of earlier versions stay, so that running queries
and ``read_keyed(..., version=n)`` still find them; how long to keep them is up to the owner.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wardline.operators.upsert import upsert

VERSIONS = "_versions"  # readers of plain Parquet skip names that begin with an underscore
SNAPSHOT = "snapshot"
ATTEMPTS = 10


class Version(NamedTuple):
    """A published state of a table: its number, and the snapshot folder of every day's partition."""

    number: int
    days: dict[str, str]


def _files(spark: SparkSession, path: str):
    hadoop = spark._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    return hadoop, root, root.getFileSystem(spark._jsc.hadoopConfiguration())


def _names(files, folder) -> list[str]:
    return [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []


def table_version(spark: SparkSession, path: str, number: int | None = None) -> Version | None:
    """The newest version of the table at ``path``, or the one given; None if there is none."""
    hadoop, root, files = _files(spark, path)
    folder = hadoop.Path(root, VERSIONS)
    known = [int(n[:-5]) for n in _names(files, folder) if n.endswith(".json") and n[:-5].isdigit()]
    if number is None and known:
        number = max(known)
    if number not in known:
        return None
    stream = files.open(hadoop.Path(folder, f"{number:010d}.json"))
    try:
        return Version(number, json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def _publish(spark: SparkSession, path: str, version: Version) -> bool:
    """Makes a version the newest one; false if another writer published its number first."""
    hadoop, root, files = _files(spark, path)
    folder = hadoop.Path(root, VERSIONS)
    draft, final = hadoop.Path(folder, f"draft-{uuid.uuid4().hex}"), hadoop.Path(folder, f"{version.number:010d}.json")
    out = files.create(draft, False)
    out.write(json.dumps(version.days, sort_keys=True).encode())
    out.close()
    place = hadoop.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        place.rename(draft, final, options)
    except Py4JJavaError as exc:
        files.delete(draft, False)
        if "FileAlreadyExists" in exc.java_exception.getClass().getName():
            return False
        raise
    return True


def _write_snapshot(spark: SparkSession, df: DataFrame, path: str, partition_by: str) -> dict[str, str]:
    """Writes rows to a new snapshot folder; returns the folder of every day in them."""
    name = f"{SNAPSHOT}={uuid.uuid4().hex}"
    df.write.partitionBy(partition_by).parquet(f"{path}/{name}")
    hadoop, root, files = _files(spark, path)
    return {day: name for day in _names(files, hadoop.Path(root, name)) if day.startswith(f"{partition_by}=")}


def read_keyed(spark: SparkSession, path: str, schema: T.StructType, version: int | None = None) -> DataFrame | None:
    """The table at ``path`` as of its newest version, or the one given; None if it does not exist.

    The result keeps to that version, whatever is written meanwhile.  A folder of plain Parquet is read as it is.
    """
    found = table_version(spark, path, version)
    if found is not None:
        if not found.days:
            return spark.createDataFrame([], schema)
        folders = [f"{path}/{snapshot}/{day}" for day, snapshot in found.days.items()]
        return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.fieldNames())
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the path
        return df.select(*schema.fieldNames()) if version is None else None
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def write_table(df: DataFrame, path: str, partition_by: str) -> None:
    """Write (replace) a whole keyed table."""
    spark = df.sparkSession
    days = _write_snapshot(spark, df, path, partition_by)
    for _ in range(ATTEMPTS):
        last = table_version(spark, path)
        if _publish(spark, path, Version(last.number + 1 if last else 1, days)):
            return
    raise RuntimeError(f"{path}: other writers published {ATTEMPTS} versions meanwhile")


def write_upsert(spark: SparkSession, updates: DataFrame, path: str, keys: Sequence[str],
                 schema: T.StructType, partition_by: str = "visit_date",
                 merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None, every_day: bool = False) -> None:
    """Upsert ``updates`` into the table at ``path``.

    ``merge(current_rows_of_touched_days, updates)`` gives the new rows of those days; by default
    each update (unique per key) replaces its key.  With ``every_day`` it gets and gives all rows of
    the table.  ``updates`` are computed again if another writer was faster.
    """
    updates = updates.select(*schema.fieldNames())
    merge = merge or (lambda cur, upd: upsert(cur, upd, keys))
    for _ in range(ATTEMPTS):
        last = table_version(spark, path)
        current = read_keyed(spark, path, schema, last.number if last else None)
        if current is None:
            current = updates.limit(0)
        elif last and not every_day:
            current = current.join(updates.select(partition_by).distinct(), partition_by, "left_semi")
        days = _write_snapshot(spark, merge(current, updates), path, partition_by)
        kept = last.days if last and not every_day else {}
        if _publish(spark, path, Version(last.number + 1 if last else 1, {**kept, **days})):
            return
        for name in set(days.values()):  # written in this attempt, and never part of a version
            hadoop, root, files = _files(spark, path)
            files.delete(hadoop.Path(root, name), True)
    raise RuntimeError(f"{path}: other writers published {ATTEMPTS} versions meanwhile")
