"""Keyed, rate-capped requests to a REST API, one per parent row.

The requests run on executors inside ``mapInPandas``: each parent row binds
its columns into the request parameters, and an injected
``fetch(path, params) -> (status, body)`` performs the call, so the HTTP
client, the API key and the base URL stay inside ``fetch`` and never reach a
column or an error message. The global rate cap is split evenly over a fixed
number of request tasks. Rate-limited (429), server (5xx) and transport
errors are retried a bounded number of times with backoff; a permanent
failure becomes a row with its status and an error text instead of failing
the job.

Responses should be written out before they are decoded: every action over a
lazy plan that contains this step would send the requests again.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

RESPONSE_FIELDS = [
    StructField("status", LongType(), True),
    StructField("body", StringType(), True),
    StructField("error", StringType(), True),
    StructField("fetched_at", TimestampType(), True),
]

RETRYABLE = {429, 500, 502, 503, 504}


def _ship_by_value(*functions) -> None:
    """Pickle the modules of ``functions`` by value, so Python workers need not import them."""
    from pyspark import cloudpickle

    for fn in functions:
        module = sys.modules.get(getattr(fn, "__module__", None) or "")
        if module is not None and module.__name__ not in ("__main__", "builtins"):
            cloudpickle.register_pickle_by_value(module)


def _call(fetch, path: str, params: dict, retries: int, backoff: float, sleep) -> tuple:
    status, body, error = None, None, None
    for attempt in range(retries + 1):
        try:
            status, body = fetch(path, params)
            error = None
        except Exception as exc:  # transport error: retried, then reported as a row
            status, body, error = None, None, type(exc).__name__
        if status is not None and status not in RETRYABLE:
            break
        if attempt < retries:
            sleep(backoff * (2**attempt))
    if error is None and status is not None and status >= 400:
        error = f"http {status}"
    return status, body, error


def _rate_capped(fetch, interval: float, sleep):
    """``fetch`` that waits until ``interval`` seconds have passed since its last request, be it a retry."""
    last = None

    def capped(path: str, params: dict) -> tuple:
        nonlocal last
        wait = 0 if last is None else interval - (time.monotonic() - last)
        if wait > 0:
            sleep(wait)
        last = time.monotonic()
        return fetch(path, params)

    return capped


def rest_lookup(parents: DataFrame, path: str, params: dict[str, str], fetch: Callable[[str, dict], tuple],
                rate: float = 5.0, tasks: int = 4, retries: int = 3, backoff: float = 5.0,
                sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """One request per parent row; returns the parent columns plus status, body, error, fetched_at.

    ``params`` maps request parameter names to parent column names. ``rate``
    is the global cap in requests per second; each of the ``tasks`` request
    tasks waits ``tasks / rate`` seconds between its calls. The number of
    tasks bounds the crawl's concurrency, whatever the cluster size.
    """
    if rate <= 0 or tasks < 1:
        raise ValueError("rate must be positive and tasks at least 1")
    schema = StructType(list(parents.schema.fields) + RESPONSE_FIELDS)
    interval = tasks / rate
    columns = list(parents.columns)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        capped = _rate_capped(fetch, interval, sleep)
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                record = dict(zip(columns, row))
                bound = {name: record[col] for name, col in params.items()}
                status, body, error = _call(capped, path, bound, retries, backoff, sleep)
                out.append({**record, "status": status, "body": body, "error": error,
                            "fetched_at": pd.Timestamp(dt.datetime.now(dt.timezone.utc)).tz_convert(None)})
            yield pd.DataFrame(out, columns=columns + [f.name for f in RESPONSE_FIELDS])

    _ship_by_value(_call, fetch)
    return parents.repartition(tasks).mapInPandas(run, schema)
