"""Receive posted bodies as a stream: acknowledge each, apply accepted records.

Every micro-batch writes its acknowledgements (one folder per batch id,
overwritten on replay) and merges its applied records into the stored
table.  The table keeps each row's version (payload id, record position) and
a merge keeps the greatest version per key, so applying a body twice, or
batches out of order after a restart, gives the same table as one pass in
arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wardline.operators.upsert import versioned_merge
from wardline.plans import receiver as rc
from wardline.schemas import PAYLOADS
from wardline.sinks.tables import read_keyed, write_table, write_upsert

# The stored table with the version of the record that wrote each row.
VERSIONED_STORED = T.StructType([
    T.StructField("hoscode", T.StringType()), T.StructField("visit_date", T.DateType()),
    T.StructField("visit_type_2", T.LongType()), T.StructField("visit_type_3", T.LongType()),
    T.StructField("visit_type_5", T.LongType()), T.StructField("payload_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
])


def seed_versioned(stored: DataFrame, destination: str) -> None:
    """Start the destination from the stored table, every row at the initial version."""
    write_table(rc.stored_rows(stored), destination, "visit_date")


def run_payload_stream(spark: SparkSession, landing: str, hospital: DataFrame, destination: str,
                       acknowledgements: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Process every body file available in ``landing``, then stop."""
    reader = spark.readStream.schema(PAYLOADS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    bodies = reader.parquet(landing)
    keys = list(rc.KEYS)
    version = ["payload_id", "position"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = rc.judged(batch, hospital).persist()
        rc.answers_of(rows).write.mode("overwrite") \
            .parquet(f"{acknowledgements}/batch={batch_id}")
        applied = rc.applied_of(rows).select(*VERSIONED_STORED.fieldNames())
        write_upsert(session, applied, destination, keys, VERSIONED_STORED,
                     merge=lambda cur, upd: versioned_merge(cur, upd, keys, version))
        rows.unpersist()

    query = (bodies.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_table(spark: SparkSession, destination: str) -> DataFrame:
    """The stored table without versions."""
    return read_keyed(spark, destination, VERSIONED_STORED).select(*rc.KEYS, *rc.COUNTS)


def read_acknowledgements(spark: SparkSession, acknowledgements: str) -> DataFrame:
    """The answers as the stream wrote them."""
    return spark.read.parquet(acknowledgements).drop("batch")
