"""Scoring rows through a service that may fail or refuse a request.

Rows are sent in batches, a few requests at a time per task. A request that fails is sent again after a growing
pause. One that the service refuses is halved until the records at fault stand alone, so that a refused record
costs no other row its answer.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SCORED, REFUSED, FAILED = "scored", "refused", "failed"


class RequestFailed(Exception):
    """The request did not get through; it may when sent again."""


class RequestRefused(Exception):
    """The service won't answer this request, however often it is sent."""


def ask(send: Callable[[str], str], records: list[dict], attempts: int, pause: float) -> list[tuple[str, str | None]]:
    """``(status, answer)`` for each record, the answer as JSON text."""
    body = json.dumps(records, separators=(",", ":"))
    for attempt in range(attempts):
        try:
            answers = json.loads(send(body))
            if len(answers) != len(records):
                raise RequestFailed("the answer has another number of records")
            return [(SCORED, json.dumps(a, separators=(",", ":"))) for a in answers]
        except RequestFailed:
            if attempt + 1 < attempts:
                time.sleep(pause * 2**attempt)
        except RequestRefused:
            if len(records) == 1:
                return [(REFUSED, None)]
            half = len(records) // 2
            return ask(send, records[:half], attempts, pause) + ask(send, records[half:], attempts, pause)
    return [(FAILED, None)] * len(records)


def score_remotely(rows: DataFrame, features: Sequence[str], make_transport: Callable[[], Callable[[str], str]],
                   batch_size: int = 50, in_flight: int = 4, attempts: int = 6, pause: float = 0.05) -> DataFrame:
    """``rows`` with ``status`` and ``answer``; columns of these names are replaced.

    Each row is one JSON record of its ``features``, and a request holds up to ``batch_size`` of them in an
    array. ``make_transport`` runs once per task and returns a function that sends a request and returns the
    reply, or raises ``RequestFailed`` or ``RequestRefused``; up to ``in_flight`` threads call it. ``status`` is
    ``scored``, ``refused``, or ``failed`` if a request got no answer in ``attempts`` tries.
    """
    rows, features = rows.drop("status", "answer"), list(features)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        send = make_transport()
        with ThreadPoolExecutor(in_flight) as pool:
            for batch in batches:
                records = batch.select(features).to_pylist()
                requests = [records[i:i + batch_size] for i in range(0, len(records), batch_size)]
                replies = [r for reply in pool.map(lambda r: ask(send, r, attempts, pause), requests) for r in reply]
                status, answer = zip(*replies) if replies else ((), ())
                yield batch.append_column("status", pa.array(status, pa.string())).append_column("answer", pa.array(answer, pa.string()))

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields]).add("status", "string").add("answer", "string"))
