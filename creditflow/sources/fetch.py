"""Batched, retried calls to the decision service for proposal variables.

The service answers at most 20 operation codes per call and sometimes
replies with an error message instead of proposals. `fetch_in_batches`
spreads the keys over `concurrency` partitions (the number of calls in
flight across the cluster), groups each partition's keys into batches of
`size`, and calls `fetch` once per batch from the executors, retrying a
batch that returns an error up to `retries` times before failing the task.
Task retries may repeat calls, so `fetch` must be read-only on the service.

`fetch(keys: list[str]) -> str` returns the JSON body of one response; it
must be picklable (a module-level function or a small object).
"""

from __future__ import annotations

import json
import time
from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_SIZE = 20
MAX_RETRIES = 5
RESPONSE_DDL = "lote string, chaves array<string>, tentativas int, corpo string"


class FetchFailed(RuntimeError):
    pass


def _call_with_retries(fetch: Callable[[list[str]], str], keys: list[str], retries: int,
                       backoff: float) -> tuple[int, str]:
    last = None
    for attempt in range(1, retries + 2):
        body = fetch(keys)
        try:
            err = json.loads(body).get("errorMessage")
        except (ValueError, AttributeError):
            err = "unreadable response"
        if err is None:
            return attempt, body
        last = err
        if attempt <= retries and backoff:
            time.sleep(backoff * attempt)
    raise FetchFailed(f"{len(keys)} keys failed after {retries} retries: {last}")


def fetch_in_batches(keys: DataFrame, fetch: Callable[[list[str]], str], key_col: str = "codigooperacao",
                     size: int = BATCH_SIZE, retries: int = MAX_RETRIES, concurrency: int = 8,
                     backoff: float = 0.0) -> DataFrame:
    """One row per service call: batch id, its keys, attempts used and the body."""
    spread = keys.select(F.col(key_col).cast("string").alias("k")).where(F.col("k").isNotNull()) \
        .distinct().repartition(concurrency, "k").sortWithinPartitions("k")

    def run(batches):
        pending: list[str] = []

        def flush():
            attempts, body = _call_with_retries(fetch, pending, retries, backoff)
            return {"lote": pending[0], "chaves": list(pending), "tentativas": attempts, "corpo": body}

        out = []
        for pdf in batches:
            for k in pdf["k"].tolist():
                pending.append(k)
                if len(pending) == size:
                    out.append(flush())
                    pending = []
            if len(out) >= 64:
                yield pd.DataFrame(out)
                out = []
        if pending:
            out.append(flush())
        if out:
            yield pd.DataFrame(out)

    return spread.mapInPandas(run, RESPONSE_DDL)
