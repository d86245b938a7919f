"""POST JSON bodies from the executors.

Each body is sent once as ``application/json`` with a timeout and no retry.
The sending function returns a receipt per body (status, answer text, or the
connection error); policy decisions are made on the receipts afterwards.

This module imports only the standard library and pandas, so the function
Spark ships to the executors is serialised by value and needs no install of
this package on the cluster.
"""

from __future__ import annotations

import http.client
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# A transport sends one body: (url, body bytes, timeout seconds) -> (status, answer text).
# It raises ConnectionError when the receiver cannot be reached.
Transport = Callable[[str, bytes, float], tuple[int, str]]

RECEIPT_SCHEMA = "batch_no int, status_code int, response string, error string"
DEFAULT_TIMEOUT = 60


def urllib_transport(url: str, body: bytes, timeout: float) -> tuple[int, str]:
    """POST with the standard library; HTTP error statuses are answers, not failures."""
    request = urllib.request.Request(url, data=body, method="POST",
                                     headers={"Content-Type": "application/json"})
    try:
        try:
            response = urllib.request.urlopen(request, timeout=timeout)
        except urllib.error.HTTPError as exc:
            response = exc
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except (OSError, http.client.HTTPException) as exc:  # a malformed answer must not fail the task and send again
        raise ConnectionError(str(getattr(exc, "reason", exc))) from exc


def _sender(url: str, timeout: float, transport: Transport) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for batch_no, body in zip(pdf["batch_no"], pdf["body"]):
                try:
                    status, text = transport(url, body.encode("utf-8"), timeout)
                    out.append((int(batch_no), int(status), text, None))
                except ConnectionError as exc:
                    out.append((int(batch_no), None, None, f"no usable answer from the receiver: {exc}"))
            yield pd.DataFrame(out, columns=["batch_no", "status_code", "response", "error"])
    return send


def post_bodies(bodies: DataFrame, url: str, timeout: float = DEFAULT_TIMEOUT,
                transport: Transport | None = None, max_concurrent: int = 4) -> DataFrame:
    """Receipts of posting every ``(batch_no, body)`` row.

    At most ``max_concurrent`` tasks send at once, so the receiver is not
    flooded.  Pass bodies that are already computed, or those few tasks build them too.
    The result is lazy; materialise it exactly once (the delivery
    job checkpoints it), or bodies would be sent again.
    """
    send = _sender(url, timeout, transport or urllib_transport)
    return bodies.select("batch_no", "body").coalesce(max_concurrent).mapInPandas(send, RECEIPT_SCHEMA)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
