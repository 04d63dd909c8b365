"""Fetch a table of requests on the executors.

Each executor task sends the requests of its partition through a transport
-- by default ``urllib`` with a timeout, which serves ``http``, ``https`` and
``file`` URLs -- and keeps status, content type and body.  The number of
partitions bounds how many requests are in flight.  Spark may run a task
again after a failure, so persist the responses before using them.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidemark.workers import ship_by_value

ship_by_value()

RESPONSE_DDL = "status int, content_type string, body string, error string, fetched_at timestamp"

# Characters of response bodies that a task gathers before it hands them on.
HELD_CHARS = 16_000_000

Transport = Callable[[str, float], tuple]


def urllib_transport(url: str, timeout: float) -> tuple:
    """GET ``url``: ``(status, content_type, body)``; HTTP errors keep their status and body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as r:
            status = getattr(r, "status", None) or 200
            return status, r.headers.get("Content-Type"), r.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, e.headers.get("Content-Type") if e.headers else None, e.read().decode("utf-8", errors="replace")


def fetch(requests: DataFrame, url_col: str = "url", transport: Transport | None = None,
          partitions: int | None = None, timeout: float = 30.0) -> DataFrame:
    """One response row per request row: the request columns plus ``status, content_type, body, error, fetched_at``.

    A failed call gives null status and the error text instead of failing the job.
    """
    send = transport or urllib_transport
    out_schema = StructType(requests.schema.fields + StructType.fromDDL(RESPONSE_DDL).fields)
    names = [f.name for f in out_schema.fields]

    def frame(rows: list[dict]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=names)
        out["status"] = out["status"].astype("Int32")
        return out

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows, held = [], 0
            for rec in pdf.to_dict("records"):
                try:
                    status, ctype, body = send(rec[url_col], timeout)
                    err = None
                except Exception as exc:  # network or URL errors become data
                    status, ctype, body, err = None, None, None, f"{type(exc).__name__}: {exc}"
                rows.append({**rec, "status": status, "content_type": ctype, "body": body, "error": err,
                             "fetched_at": dt.datetime.now(dt.timezone.utc)})
                held += len(body or "")
                if held >= HELD_CHARS:
                    yield frame(rows)
                    rows, held = [], 0
            if rows:
                yield frame(rows)

    src = requests.repartition(partitions) if partitions else requests
    return src.mapInPandas(per_batch, out_schema)
