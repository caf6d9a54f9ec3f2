"""Whitening of embeddings: projection on the strongest directions, each scaled to variance one.

Entries are put on a grid of whole numbers, so that the covariance can be summed up without rounding. The sums
of products come from bit planes: one bit of one dimension for 64 rows makes a word, and the number of bits that
two words share, weighted by the bits' places, adds up to the product of the two dimensions. Only the matrix of
these sums, whose size follows the dimensions and not the rows, reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

#: Grid points per unit.
GRID = 64
#: Entries from here on leave their row out: no 32-bit number holds their grid point.
TOO_LARGE = 2.0**25
#: Rows whose bits are packed at once.
PLANE_ROWS = 1 << 15
#: A direction with less variance than this share of the strongest one's has none but for rounding.
LEAST_VARIANCE = 1e-11


def _grid_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Usable rows of a vector column, their lengths, and all their grid points one after the other."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    with np.errstate(invalid="ignore"):
        wrong = ~(np.abs(entries) < TOO_LARGE)
    row = np.repeat(np.arange(len(sizes)), sizes)
    usable = (sizes > 0) & (np.bincount(row[wrong], minlength=len(sizes)) == 0)
    return np.flatnonzero(usable), sizes[usable], np.floor(GRID * entries[usable[row]]).astype(np.int32)


def _as_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each usable vector's grid points as bytes, by which equal vectors are found."""
    for batch in batches:
        _, sizes, points = _grid_points(batch.column(0))
        offsets = pa.py_buffer((4 * np.append(0, np.cumsum(sizes))).astype(np.int32))
        yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, pa.py_buffer(points)])], ["points"])


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[np.ndarray]:
    """Distinct vectors, some thousand rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, PLANE_ROWS):
            data = b"".join(batch["points"][at:at + PLANE_ROWS].to_pylist())
            if data:
                yield np.frombuffer(data, np.int32).reshape(-1, dimensions).astype(np.int64)


def exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` for whole numbers, as Python integers, from counts of shared bits."""
    rows, dimensions = x.shape
    least = x.min(axis=0)
    shifted = x - least
    bits = max(1, int(shifted.max()).bit_length())
    padded = np.zeros((-(-rows // 64) * 64, dimensions), np.int64)
    padded[:rows] = shifted
    # A line per dimension and bit, in words of 64 rows.
    planes = np.concatenate([np.packbits((padded >> b & 1).astype(np.uint8), axis=0).T for b in range(bits)])
    planes = np.ascontiguousarray(planes).view(np.uint64)
    by_place = np.zeros((2 * bits - 1, dimensions, dimensions), np.int64)
    for line, plane in enumerate(planes):
        shared = np.bitwise_count(plane & planes).sum(axis=1, dtype=np.int64).reshape(bits, dimensions)
        bit, dimension = divmod(line, dimensions)
        by_place[bit:bit + bits, dimension] += shared
    products = sum(place.astype(object) << b for b, place in enumerate(by_place))
    sums, least = shifted.sum(axis=0).astype(object), least.astype(object)
    return products + np.outer(least, sums) + np.outer(sums, least) + rows * np.outer(least, least)


def _scatter(dimensions: int):
    """Exact sums of products, row -1 for the sums of single entries; each task gives one row per pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions), object)
        for x in _blocks(batches, dimensions):
            total[0] += x.sum(axis=0).astype(object)
            total[1:] += exact_products(x)
        i, j = np.nonzero(np.tri(dimensions + 1, dimensions, -1) + (np.arange(dimensions + 1) == 0)[:, None])
        values = pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array((i - 1).astype(np.int32)), pa.array(j.astype(np.int32)), values], ["i", "j", "value"])
    return run


@dataclass
class Whitener:
    """``directions``: a column per component, already scaled; ``sums`` and ``count``: of the distinct vectors."""

    count: int
    sums: list[int]
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole = np.array([s // self.count for s in self.sums], np.int64)
        return (x - whole) - np.array([s % self.count / self.count for s in self.sums])

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Sum of ``(count * x - sums) ** 2`` per row, null where 64 bits can't hold it."""
        fits = (self.centred(x) ** 2).sum(axis=1) * float(self.count) ** 2 < 2.0**63
        # Products wrap around at 64 bits, which leaves a result that fits as it is.
        sums = np.array([s % 2**64 for s in self.sums], np.uint64)
        with np.errstate(over="ignore"):
            apart = x.astype(np.uint64) * np.uint64(self.count) - sums
            return pa.array((apart * apart).sum(axis=1, dtype=np.uint64).view(np.int64), mask=~fits)


def solve(count: int, sums: list[int], products: np.ndarray, components: int) -> Whitener:
    """Directions of the covariance, which is centred in whole numbers before its one rounding."""
    scatter = count * products - np.outer(np.array(sums, object), np.array(sums, object))
    covariance = np.array([[v / count**2 for v in row] for row in scatter], float).reshape(len(sums), len(sums))
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:components]
    order = order[values[order] > LEAST_VARIANCE * max(values[order[0]], 0)] if len(order) else order
    trace = sum(scatter.diagonal()) / count**2
    return Whitener(count, sums, vectors[:, order] / np.sqrt(values[order]), values[order] / trace if trace else values[order])


def _identity_error(fit: DataFrame, model: Whitener) -> float:
    """How far the covariance of the whitened distinct vectors lies from the identity, measured on all of them."""
    width = model.directions.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for x in _blocks(batches, len(model.sums)):
            y = model.project(x)
            total[0] += y.sum(axis=0)
            total[1:] += y.T @ y
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total.ravel())], ["i", "j", "value"])

    total = np.zeros((width + 1, width))
    for r in fit.mapInArrow(run, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        total[r["i"], r["j"]] = r["value"] / model.count
    return float(np.abs(total[1:] - np.outer(total[0], total[0]) - np.eye(width)).max(initial=0.0))


def fit_whitener(vectors: DataFrame, vector_col: str, components: int) -> Whitener | None:
    """Learn from each distinct vector once; None without any."""
    fit = materialize(vectors.select(vector_col).mapInArrow(_as_keys, "points binary").distinct(), "distinct-vectors")
    lengths = fit.groupBy((F.length("points") / 4).cast("int").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return None
    dimensions, count = lengths["length"], lengths["count"]
    fit = fit.where(F.length("points") == 4 * dimensions)
    sums, products = [0] * dimensions, np.zeros((dimensions, dimensions), object)
    summed = fit.mapInArrow(_scatter(dimensions), "i int, j int, value decimal(38,0)").groupBy("i", "j").agg(F.sum("value").alias("value"))
    for r in summed.collect():
        if r["i"] < 0:
            sums[r["j"]] = int(r["value"])
        else:
            products[r["i"], r["j"]] = products[r["j"], r["i"]] = int(r["value"])
    model = solve(count, sums, products, components)
    model.identity_error = _identity_error(fit, model)
    return model


def whiten(vectors: DataFrame, id_col: str, vector_col: str, components: int = 16) -> DataFrame:
    """One row per vector and component: ``id_col, component, n, deviation, whitened, explained, identity_error``.

    Entries become the whole part of ``GRID`` times their value. Directions and means come from each distinct
    vector once; ``n`` is their number. Components count from 1, the one with most variance. ``deviation`` is the
    vector's squared distance from the mean, times ``n`` squared, exact, or null if 64 bits can't hold it.
    ``explained`` is the component's share of all variance, ``identity_error`` the largest difference between the
    covariance of the whitened distinct vectors and the identity.

    Rows whose vector is null, empty or holds a null, infinite, NaN or very large entry (``TOO_LARGE``) are left
    out, and so are those of another length than most. Components without variance are left out too, so equal
    vectors give no rows. Repeated rows stay. Only the two named columns are read.
    """
    model = fit_whitener(vectors, vector_col, components)
    source = vectors.select(F.col(id_col).alias("id"), vector_col)
    kind = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return source.select(F.col("id").alias(id_col), *(F.lit(None).cast(k.split()[1]).alias(k.split()[0]) for k in kind.split(", "))).limit(0)
    dimensions, width = model.directions.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, sizes, points = _grid_points(batch.column(1))
            fits = sizes == dimensions
            x = points[np.repeat(fits, sizes)].reshape(-1, dimensions).astype(np.int64)
            row = pa.array(np.repeat(row[fits], width))
            repeated = lambda a: pa.array(np.tile(a, len(x)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), repeated(np.arange(1, width + 1, dtype=np.int32)), repeated(np.full(width, model.count)),
                 model.deviations(x).take(pa.array(np.repeat(np.arange(len(x)), width))), pa.array(model.project(x).ravel()),
                 repeated(model.explained), repeated(np.full(width, model.identity_error))],
                ["id", *(k.split()[0] for k in kind.split(", "))])

    out = source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, {kind}")
    return out.withColumnRenamed("id", id_col)
