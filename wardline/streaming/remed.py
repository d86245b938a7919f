"""Keep the 15-day re-medication summary current while item lines arrive.

The stream's state holds, for every patient, the lines that a report on the given day can
use: those of the window and of the longest gap before it.  A line that arrives late can
change which prior visit wins, so the patients of a micro-batch are assessed anew from
all their lines, by the same rules as the report; nobody else is.  Their repeat visits
replace the earlier ones in a table of the window's repeats, from which the 15 counts are taken.

State and offsets are committed together, and a replayed batch replaces the same patients'
visits again, so a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions.dates import DateLike, between_dates, shift
from wardline.plans import remed
from wardline.plans.refresh import KEYS, _as_stored, read_destination
from wardline.schemas import OPITEMRECE, REMED_CONTRACT, STORED_REMED
from wardline.sinks.tables import read_keyed, write_upsert

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
REPEATS = T.StructType([T.StructField("hn", T.StringType()), T.StructField("vn", T.StringType()),
                        T.StructField("visit_date", T.DateType())])


def run_remed_stream(spark: SparkSession, landing: str, tables: dict[str, DataFrame], as_of: DateLike,
                     destination: str, checkpoint: str, repeats: str, files_per_batch: int | None = None) -> None:
    """Process every item-line file available in ``landing``, then stop.

    ``repeats`` is the folder of the table of repeat visits, which belongs to the stream like ``checkpoint``.
    A checkpoint serves one report day.
    """
    reader = spark.readStream.schema(OPITEMRECE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    first = shift(as_of, -(remed.WINDOW_DAYS - 1) - remed.MAX_GAP)
    lines = remed.registered_lines(reader.parquet(landing).where(between_dates("vstdate", first, as_of)), tables["drugitems"])
    # In update mode a patient whose lines arrive comes out with all lines so far, and nobody else does.
    patients = lines.groupBy("hn").agg(F.collect_list(F.struct("vn", "vstdate", "icode", "qty")).alias("lines"))
    # Only those with a visit in the window can repeat one there.
    patients = patients.where(F.exists("lines", lambda line: line.vstdate >= F.lit(shift(as_of, 1 - remed.WINDOW_DAYS))))

    def reassess(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.select("hn", F.inline("lines")).persist()
        found = remed.repeat_visits(batch, tables["drugitems"], tables["ovstdiag"], tables["doctor_operation"], as_of)
        seen = batch.select("hn").distinct()
        # The repeats of the window are few; the whole table is written anew, without the patients' earlier ones.
        write_upsert(session, found, repeats, ["hn", "vn"], REPEATS, every_day=True,
                     merge=lambda old, new: old.join(seen, "hn", "left_anti").unionByName(new))
        report = remed.remed_summary(read_keyed(session, repeats, REPEATS), tables["opdconfig"], as_of)
        write_upsert(session, _as_stored(report, REMED_CONTRACT, STORED_REMED), destination, KEYS, STORED_REMED)
        batch.unpersist()

    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)  # keeps the lines on disk, not in the executors' memory
    try:
        query = (patients.writeStream.outputMode("update").foreachBatch(reassess).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, before)


def read_summary(spark: SparkSession, destination: str) -> DataFrame:
    """The destination in report form: text day, newest first."""
    df = read_destination(spark, destination, STORED_REMED)
    return df.orderBy(F.col("visit_date").desc()).select(
        "hoscode", F.date_format("visit_date", "yyyy-MM-dd").alias("visit_date"), remed.COUNT_COLUMN)
