"""Keep the visit-type table current while visit rows arrive as files.

The stream keeps one running aggregate per facility-day in Spark's state
store (a few rows per facility and day, never the visits themselves) and
emits, per micro-batch, the facility-days that changed with their full
counts.  ``foreachBatch`` upserts those rows into the destination table.
Offsets and state are committed to the checkpoint together, so a restart
resumes without losing or double-counting a visit; a replayed batch
rewrites the same full counts, which leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.dates import DateLike, between_dates, day_of
from wardline.plans.refresh import KEYS
from wardline.plans.visit_types import COUNT_COLUMNS, REPORT_START, export_code_counts, resolve_facility
from wardline.schemas import OVST, STORED_VISIT_TYPE
from wardline.sinks.tables import write_upsert


def site_code(opdconfig: DataFrame) -> str | None:
    """The site's own facility code (smallest non-NULL), read once for the stream."""
    return opdconfig.agg(F.min("hospitalcode")).first()[0]


def run_visit_type_stream(spark: SparkSession, landing: str, ovstist: DataFrame, opdconfig: DataFrame,
                          as_of: DateLike, destination: str, checkpoint: str,
                          start: DateLike = REPORT_START, files_per_batch: int | None = None) -> None:
    """Process every visit file available in ``landing``, then stop (``availableNow``)."""
    reader = spark.readStream.schema(OVST)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    visits = reader.parquet(landing)
    site = F.lit(site_code(opdconfig))
    kept = visits.where(between_dates("vstdate", start, as_of)).select(
        resolve_facility(F.col("hcode"), site).alias("hoscode"), day_of("vstdate").alias("visit_date"),
        "ovstist")
    per_type = export_code_counts(ovstist)
    typed = kept.join(per_type, "ovstist", "left")
    running = typed.groupBy("hoscode", "visit_date").agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c) for c in COUNT_COLUMNS])

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_upsert(batch.sparkSession, batch, destination, KEYS, STORED_VISIT_TYPE)
        batch.unpersist()

    query = (running.writeStream.outputMode("update").foreachBatch(upsert_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
