"""Prefix scans (running sums, counts and maxima) per key in a given order, safe for hot keys.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task, so a key
holding a third of the rows becomes a third of the job in one task. Here the rows are instead
range-partitioned on (key, order): Spark samples the full sort key, so a hot key is cut into many
contiguous chunks of about equal size. Each chunk computes its own running values, and a small
table of chunk totals gives every chunk the combined value of the chunks before it in the key.

Only a key that crosses a chunk boundary needs an offset, and each boundary is crossed by at most
one key, so the offset table has fewer rows than there are chunks. That bound is what makes its
broadcast safe at any data size.

The range bounds come from a sample of the shuffle input, whose row order is not fixed after an
earlier shuffle; two evaluations of the same range partitioning can therefore cut the chunks at
different rows. The chunked rows are written once under the checkpoint root, and both the chunk
totals and the local scans read that one copy (which also survives a lost executor).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(fn: str, offset: Column, local: Column) -> Column:
    if fn == "sum":
        return F.coalesce(offset, F.lit(0)) + F.coalesce(local, F.lit(0))
    pick = F.greatest if fn == "max" else F.least
    return pick(offset, local)


def prefix_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                aggs: dict[str, tuple[str, str]], inclusive: bool = True,
                chunks: int | None = None) -> DataFrame:
    """Add one column per entry of ``aggs`` = {out: (fn, column)}, fn one of sum, max, min.

    Each value aggregates ``column`` over the rows of the same key up to the row (``inclusive``)
    or strictly before it, in ``order``. ``order`` must make rows of one key distinct (end it with
    a unique id). Nulls are ignored; a sum over no values is 0, a max or min over none is null.
    """
    keys, order = list(keys), list(order)
    spark = df.sparkSession
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = materialize(df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in keys + order])
                         .withColumn("_chunk", F.spark_partition_id()), "prefix-chunks")

    # Per chunk and key totals: at most (chunks + keys) rows, from a partial aggregate.
    totals = ranged.groupBy("_chunk", *keys).agg(
        *[_AGGS[fn](F.col(c)).alias(f"_t_{out}") for out, (fn, c) in aggs.items()])
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (totals
               .select("_chunk", *keys, F.count(F.lit(1)).over(before).alias("_prev_chunks"),
                       *[_AGGS[fn](F.col(f"_t_{out}")).over(before).alias(f"_off_{out}")
                         for out, (fn, _) in aggs.items()])
               .where(F.col("_prev_chunks") > 0))

    end = Window.currentRow if inclusive else -1
    upto = Window.partitionBy("_chunk", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = ranged.select("*", *[_AGGS[fn](F.col(c)).over(upto).alias(f"_l_{out}")
                                 for out, (fn, c) in aggs.items()])

    # Distinct names on the offset side keep the join free of self-join ambiguity.
    renamed = offsets.select(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(["_chunk"] + keys)],
                             *[f"_off_{out}" for out in aggs])
    cond = None
    for i, c in enumerate(["_chunk"] + keys):
        term = F.col(c).eqNullSafe(F.col(f"_o{i}"))
        cond = term if cond is None else cond & term
    joined = local.join(F.broadcast(renamed), cond, "left")
    out_cols = [F.col(c) for c in df.columns]
    for out, (fn, _) in aggs.items():
        out_cols.append(_combine(fn, F.col(f"_off_{out}"), F.col(f"_l_{out}")).alias(out))
    return joined.select(*out_cols)


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   sums: Sequence[str] = (), count_name: str = "run_count",
                   sum_prefix: str = "run_", chunks: int | None = None) -> DataFrame:
    """Add ``run_count`` (1-based position of the row in its key) and ``run_<c>`` running sums."""
    counted = df.withColumn("_one", F.lit(1).cast("bigint"))
    aggs = {count_name: ("sum", "_one")}
    aggs.update({f"{sum_prefix}{c}": ("sum", c) for c in sums})
    return prefix_scan(counted, keys, order, aggs, inclusive=True, chunks=chunks).drop("_one")


def every_nth(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int,
              value: str, chunks: int | None = None, carried: DataFrame | None = None) -> DataFrame:
    """Rows at each key's n-th, 2n-th, ... position, with the running count and sum of ``value``.

    This is a count trigger over an accumulating pane: pane k (from 0) is the key's (k + 1) n-th
    row, carrying the sum over all of the key's rows up to it. A last partial group gives no row.
    Only the keys, the order and ``value`` are shuffled and returned. ``carried`` holds each key's
    count and sum over earlier rows (``key_totals``), from which counting goes on.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    needed = df.select(*dict.fromkeys([*keys, *order, value]))
    run = running_totals(needed, keys, order, sums=[value], chunks=chunks)
    if carried is not None:
        before = carried.select(*[F.col(k).alias(f"_before_{k}") for k in keys], F.col("n_rows").alias("_n"),
                                F.col("total").alias("_total"))
        same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_before_{k}")) for k in keys])
        run = (run.join(before, same, "left")
               .withColumn("run_count", F.col("run_count") + F.coalesce("_n", F.lit(0)))
               .withColumn(f"run_{value}", F.col(f"run_{value}") + F.coalesce("_total", F.lit(0)))
               .drop("_n", "_total", *[f"_before_{k}" for k in keys]))
    return (run.where(F.pmod(F.col("run_count"), F.lit(n)) == 0)
            .withColumn("pane_index", F.expr(f"run_count div {int(n)}") - 1))


def key_totals(df: DataFrame, keys: Sequence[str], value: str, carried: DataFrame | None = None) -> DataFrame:
    """``n_rows`` and ``total`` of each key over the rows of ``df`` and those counted in ``carried``."""
    rows = df.select(*keys, F.lit(1).cast("bigint").alias("n_rows"), F.col(value).cast("bigint").alias("total"))
    both = rows if carried is None else rows.unionByName(carried)
    return both.groupBy(*keys).agg(F.sum("n_rows").alias("n_rows"), F.sum("total").alias("total"))


def go_on_counting(df: DataFrame, key: str, order: Sequence[str], n: int, value: str,
                   carried: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """``every_nth`` of the next part of a stream, and the new ``key_totals`` of the keys that it holds."""
    panes = every_nth(df, [key], order, n, value, carried=carried)
    if carried is not None:
        seen = df.select(F.col(key).alias("_seen")).distinct()
        carried = carried.join(seen, F.col(key).eqNullSafe(F.col("_seen")), "left_semi")
    return panes, key_totals(df, [key], value, carried)
