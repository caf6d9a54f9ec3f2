"""Bounded training samples: the choice is made on hashes, so only chosen rows reach the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows with different ``key``: those whose key has the smallest hashes."""
    hashed = rows.withColumn("_hash", F.xxhash64(key))
    last = hashed.select("_hash").distinct().orderBy("_hash").limit(max_rows).agg(F.max("_hash")).first()[0]
    return hashed.where(F.col("_hash") <= F.lit(last).cast("long")).dropDuplicates(["_hash"]).drop("_hash")


def sample_per_value(rows: DataFrame, key: str, value: str, max_rows: int) -> DataFrame:
    """Rows with different ``key`` for each ``value``, ``max_rows`` in all, or one per value if that is more.

    Values share the rows evenly; what rare ones leave over goes to the others. The rows' hashes decide.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(key))
    kinds = hashed.groupBy(value).agg(F.approx_count_distinct("_hash").alias("kinds")).collect()
    shares, left = [], max_rows
    for number, (name, count) in enumerate(sorted(((r[value], r["kinds"]) for r in kinds), key=lambda x: (x[1], x[0]))):
        share = max(1, left // (len(kinds) - number))
        # Counts are estimates, so enough hashes are let through to fill the share all the same.
        part = min(1.0, (2 * share + 40) / max(count, 1))
        shares.append((name, share, min(int(part * 2**63), 2**63 - 1)))
        left -= min(share, count)
    limits = rows.sparkSession.createDataFrame(shares, rows.select(value).schema.add("_share", "long").add("_limit", "long"))
    # The lower 63 bits of a hash are evenly spread and never negative.
    near = hashed.join(F.broadcast(limits), value).where(F.col("_hash").bitwiseAND(F.lit(2**63 - 1)) <= F.col("_limit"))
    first = Window.partitionBy(value).orderBy(F.col("_hash").bitwiseAND(F.lit(2**63 - 1)))
    return (near.dropDuplicates([value, "_hash"]).withColumn("_rank", F.row_number().over(first))
            .where(F.col("_rank") <= F.col("_share")).select(rows.columns))
