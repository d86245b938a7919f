"""Deliver JSON bodies once: a data sink that keeps a ledger of every attempt and answer.

``deliver`` writes bodies through a Spark data sink whose tasks post them.  Right after each attempt
the task records it in the ledger, a shared folder of small JSON files.  An answer's file is
named after the address, the number and the text of its body, so a body has one recorded
answer at most.  Bodies with an answer are not sent again, neither by a later run nor by a task
that Spark repeats after losing an executor.  Only a body whose answer was lost between the
receiver and the ledger is sent twice.

When a run ends, its writers' commit messages are recorded as well: how many bodies each task sent,
or that the run was aborted.  ``unanswered`` lists what is left to send.
"""

from __future__ import annotations

import json
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from wardline.sinks.http import DEFAULT_TIMEOUT, Transport, urllib_transport

ATTEMPT = "run int, batch_no int, body_key string, answered boolean, status_code int, response string, error string"
RUN = "run int, state string, sent long, answered long"


@dataclass
class Sent(WriterCommitMessage):
    """What one task did: bodies that it sent, and how many of them were answered."""

    sent: int
    answered: int


def _put(folder: str, name: str, record: dict) -> None:
    """Writes a ledger file whole; readers never see a part of it."""
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    draft = f"{root}/_{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(draft) as out:
        out.write(json.dumps(record).encode())
    files.move(draft, f"{root}/{name}.json")


def _exists(folder: str, name: str) -> bool:
    files, root = fs.FileSystem.from_uri(folder)
    return files.get_file_info(f"{root}/{name}.json").type == fs.FileType.File


class LedgerWriter(DataSourceWriter):
    """Posts each body of a task that has no answer yet, and records every attempt."""

    def __init__(self, url: str, ledger: str, run: int, timeout: float, transport: Transport):
        self.url, self.ledger, self.run, self.timeout, self.transport = url, ledger, run, timeout, transport

    def write(self, iterator: Iterator) -> Sent:
        sent = answered = 0
        for row in iterator:
            answer = f"answer-{row.body_key}"
            if _exists(f"{self.ledger}/attempts", answer):
                continue  # sent before by a task that didn't live to say so
            record = {"run": self.run, "batch_no": row.batch_no, "body_key": row.body_key, "answered": True}
            sent += 1
            try:
                record["status_code"], record["response"] = self.transport(self.url, row.body.encode(), self.timeout)
                answered += 1
            except ConnectionError as exc:
                record |= {"answered": False, "error": str(exc)}
                answer = f"none-{row.body_key}-{self.run}"
            _put(f"{self.ledger}/attempts", answer, record)
        return Sent(sent, answered)

    def _close(self, state: str, messages: list[Sent | None]) -> None:
        known = [m for m in messages if m]
        _put(f"{self.ledger}/runs", f"run-{self.run}", {
            "run": self.run, "state": state, "sent": sum(m.sent for m in known), "answered": sum(m.answered for m in known)})

    def commit(self, messages: list[Sent | None]) -> None:
        self._close("complete", messages)

    def abort(self, messages: list[Sent | None]) -> None:
        self._close("aborted", messages)


def body_key(url: str) -> Column:
    """Tells a body apart by the address it is for, its number and its text."""
    return F.sha2(F.concat_ws("\n", F.lit(url), F.col("batch_no").cast("string"), "body"), 256)


def _read(spark: SparkSession, ledger: str, part: str, schema: str) -> DataFrame:
    files, root = fs.FileSystem.from_uri(ledger)
    if files.get_file_info(f"{root}/{part}").type != fs.FileType.Directory:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(f"{ledger}/{part}")


def attempts(spark: SparkSession, ledger: str) -> DataFrame:
    """Every recorded attempt to send a body, with its answer or error."""
    return _read(spark, ledger, "attempts", ATTEMPT)


def runs(spark: SparkSession, ledger: str) -> DataFrame:
    """Every ended run: whether it was completed or aborted, and the bodies it sent."""
    return _read(spark, ledger, "runs", RUN)


def unanswered(bodies: DataFrame, url: str, ledger: str) -> DataFrame:
    """The ``(batch_no, body)`` rows without a recorded answer, and their ``body_key``."""
    answered = attempts(bodies.sparkSession, ledger).where("answered").select("body_key")
    return bodies.select("batch_no", "body", body_key(url).alias("body_key")).join(answered, "body_key", "left_anti")


def deliver(bodies: DataFrame, url: str, ledger: str, timeout: float = DEFAULT_TIMEOUT,
            transport: Transport | None = None, max_concurrent: int = 4) -> list[int]:
    """One run: sends the ``(batch_no, body)`` rows that have no answer yet; returns the numbers still without one.

    ``ledger`` is a folder that driver and executors share.  Pass bodies that are already computed.
    """
    spark = bodies.sparkSession
    left = unanswered(bodies, url, ledger)
    if left.isEmpty():
        return []
    known = attempts(spark, ledger).select("run").unionByName(runs(spark, ledger).select("run"))
    number = (known.agg(F.max("run")).first()[0] or 0) + 1
    writer = LedgerWriter(url, ledger, number, timeout, transport or urllib_transport)

    class Bodies(DataSource):
        @classmethod
        def name(cls) -> str:
            return "json_bodies"

        def writer(self, schema, overwrite: bool) -> DataSourceWriter:
            return writer

    spark.dataSource.register(Bodies)
    left.select("batch_no", "body", "body_key").coalesce(max_concurrent).write.format("json_bodies").mode("append").save()
    return sorted(r.batch_no for r in unanswered(bodies, url, ledger).select("batch_no").collect())


cloudpickle.register_pickle_by_value(sys.modules[__name__])
