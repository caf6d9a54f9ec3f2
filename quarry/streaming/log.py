"""Results of a stateful stream, with the state that the next micro-batch goes on from.

Spark may run a micro-batch again after a failure. Each attempt therefore writes its results and changes of
state under a name of its own, and one last small write commits the attempt. Readers take committed attempts
only, so no result is lost or shown twice, and nothing written before is ever changed or removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quarry.streaming.keyed import KeyedTable

#: ``parts`` is the version of the state table after the micro-batch, ``keys`` its key columns.
COMMIT_FIELDS = {
    "epoch": "BIGINT", "attempt": "STRING", "last_batch": "BIGINT", "seen_ms": "BIGINT", "reached_ms": "BIGINT",
    "n_lines": "BIGINT", "n_rejected": "BIGINT", "n_undated": "BIGINT", "keys": "ARRAY<STRING>",
    "parts": "ARRAY<STRUCT<name: STRING, n_rows: BIGINT>>"}
COMMIT_SCHEMA = ", ".join(map(" ".join, COMMIT_FIELDS.items()))


@dataclass
class Step:
    """What one micro-batch adds: results, the changed rows of the state, and the marks named in the commit.

    The state has one row per ``keys``. A stream whose state is its result has no ``results``, and one that
    carries nothing on has no ``state``.
    """

    results: DataFrame | None
    state: DataFrame | None
    keys: list[str]
    marks: dict[str, int | None]
    rejected: DataFrame


class ResultLog:
    """The folder of one stream's results; it belongs to one streaming checkpoint."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def commits(self) -> DataFrame:
        """One row per finished micro-batch, with its counts of lines and rejected lines."""
        folder = f"{self.path}/commits"
        self.spark.createDataFrame([], COMMIT_SCHEMA).write.mode("ignore").parquet(folder)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(folder)

    def last(self) -> Row | None:
        """The commit of the newest micro-batch, or None before the first."""
        return self.commits().orderBy(F.desc("epoch")).first()

    def state(self, commit: Row | None) -> DataFrame | None:
        """The state after the micro-batch of ``commit``, one row per key."""
        return None if commit is None or not commit.parts else self._table(commit["keys"]).rows(commit.parts)

    def _table(self, keys: list[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/state", keys)

    def results(self) -> DataFrame:
        """Results of all finished micro-batches, with their ``epoch``."""
        return self._committed("results")

    def rejected(self) -> DataFrame:
        """Lines that could not be parsed, with the reason."""
        return self._committed("rejected")

    def stream_results(self) -> DataFrame:
        """The results as a stream, for a sink with a checkpoint of its own.

        Open it between runs: files whose micro-batch has not been committed by then are passed over for good.
        """
        folder = f"{self.path}/results"
        rows = self.spark.readStream.schema(self.spark.read.parquet(folder).schema).parquet(folder)
        return rows.join(F.broadcast(self.commits().select("attempt")), "attempt", "left_semi").drop("attempt")

    def _committed(self, kind: str) -> DataFrame:
        done = self.commits().select("epoch", "attempt")
        return self.spark.read.parquet(f"{self.path}/{kind}").join(done, "attempt").drop("attempt")

    def add(self, epoch: int, step: Step, last: Row | None) -> None:
        """Write and commit one micro-batch that follows the commit ``last``."""
        attempt = f"{epoch}-{uuid.uuid4().hex[:12]}"
        for kind, rows in (("results", step.results), ("rejected", step.rejected)):
            if rows is not None:
                rows.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{self.path}/{kind}")
        parts = last.parts if last else []
        if step.state is not None:
            parts = self._table(step.keys).upsert(parts, step.state, epoch, attempt)
        commit = {"epoch": epoch, "attempt": attempt, "keys": step.keys, "parts": parts} | step.marks
        self.spark.createDataFrame([tuple(map(commit.get, COMMIT_FIELDS))], COMMIT_SCHEMA).coalesce(1).write.mode(
            "append").parquet(f"{self.path}/commits")


def run_logged(stream: DataFrame, log: ResultLog, checkpoint: str,
               step: Callable[[DataFrame, Row | None, DataFrame | None], Step]) -> None:
    """Process what has landed since the last run; a micro-batch that was committed before is passed over."""

    def process(batch: DataFrame, epoch: int) -> None:
        last = log.last()
        if last is None or last.epoch < epoch:
            log.add(epoch, step(batch, last, log.state(last)), last)

    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
