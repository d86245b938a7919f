"""Where jobs keep their intermediate and destination tables.

Jobs that materialise a table (a staged upsert, a stream's checkpoint, a
delivered batch) write under the shared folder the cluster names in
``spark.checkpoint.dir``, never under a machine-local temporary folder, so an
executor lost mid-job does not take the data with it.  Where that is unset, they write
below the warehouse folder, which the executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, or one below its warehouse when none is configured."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir() \
        or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/wardline/{label}-{uuid.uuid4().hex[:12]}"


def discard(spark: SparkSession, folder: str) -> None:
    """Removes a folder of ``new_folder`` that this run wrote and that nothing reads any more."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, for steps that must see the same rows."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
