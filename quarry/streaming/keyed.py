"""A table with one current row per key that grows by what each micro-batch changed.

Changed rows are written as a new part beside the older ones; for each key, the row of the latest micro-batch
counts. When the parts become many, the small ones are folded into one. A part is only folded with others
that are not much larger, so what is written follows the changed rows, not the size of the table. Parts are
never altered or removed, so a reader keeps what it has opened and a repeated micro-batch starts from the same
parts as before.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

#: Parts that are read side by side before some are folded.
MAX_PARTS = 6
EPOCH = "changed_in"


class KeyedTable:
    """The folder of a table's parts; a version of the table is a list of ``(part, rows)``, oldest first."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark, self.path, self.keys = spark, path, list(keys)

    def rows(self, parts: Sequence[tuple[str, int]]) -> DataFrame:
        """The current row of each key."""
        return self._newest([name for name, _ in parts]).drop(EPOCH)

    def _newest(self, names: Sequence[str]) -> DataFrame:
        frames = [self.spark.read.parquet(f"{self.path}/{name}") for name in names]
        if len(frames) == 1:
            return frames[0]
        values = [c for c in frames[0].columns if c not in self.keys]
        latest = reduce(DataFrame.unionByName, frames).groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), EPOCH).alias("latest"))
        return latest.select(*self.keys, *(f"latest.{c}" for c in values))

    def _write(self, rows: DataFrame, name: str) -> tuple[str, int]:
        counted = Observation(name)
        rows.observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(f"{self.path}/{name}")
        return name, counted.get["rows"]

    def upsert(self, parts: Sequence[tuple[str, int]], changed: DataFrame, epoch: int, name: str) -> list[tuple[str, int]]:
        """Put ``changed``, one row per key, in the place of older rows and return the new version's parts.

        ``name`` must be new for each attempt. The version ``parts`` stays readable.
        """
        new = self._write(changed.withColumn(EPOCH, F.lit(epoch).cast("bigint")), name)
        older, folded, size = list(parts), [new], new[1]
        while len(parts) >= MAX_PARTS and older and (len(folded) == 1 or older[-1][1] <= 2 * size):
            folded.insert(0, older.pop())
            size += folded[0][1]
        return [*older, self._write(self._newest([n for n, _ in folded]), f"{name}-folded") if len(folded) > 1 else new]
