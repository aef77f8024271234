"""Whitening of embeddings from exact integer cross-products.

Embeddings are fixed-point numbers here, so their covariance can be counted
instead of rounded.  Each task lays the bits of its vectors out as planes: one
bit of one dimension over 64 rows is one machine word.  The dot product of two
dimensions is then the number of bits that two planes share, summed over all
pairs of planes with the weights of their bits.  Spark adds these integers up,
the covariance is centred before anything becomes a floating-point number, and
only the small matrix of eigenvectors goes back to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import column_types

ROWS = 1 << 13
WORDS = 1 << 20


def fixed_point(vector: Column | str, scale: int) -> Column:
    """``floor(scale * c)`` for every entry of a vector; null if it is empty or an entry is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    whole = F.forall(vector, lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))
    return F.when(whole & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


@dataclass(frozen=True)
class Whitening:
    """What :func:`whiten` applies: the mean as sums over a count, and a column for each component."""

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact sums over rows of all products of two columns, as Python integers."""
    low = x.min(0)
    x = x - low
    bits, (rows, dims) = max(int(x.max()).bit_length(), 1), x.shape
    planes = np.zeros((bits, dims, -(-rows // 64) * 8), np.uint8)
    for bit in range(bits):
        packed = np.packbits((x.T >> bit & 1).astype(bool), axis=1)
        planes[bit, :, : packed.shape[1]] = packed
    planes = planes.view(np.uint64)
    total = np.zeros((dims, dims), np.int64 if 2 * bits + rows.bit_length() < 62 else object)
    step = max(1, WORDS // (dims * planes.shape[2]))
    for a in range(bits):
        for b in range(a, bits):
            shared = np.concatenate([
                np.bitwise_count(planes[a, i : i + step, None] & planes[b, None]).sum(2, dtype=np.int64)
                for i in range(0, dims, step)
            ]).astype(total.dtype)
            total += (shared if a == b else shared + shared.T) * (1 << a + b)
    low, sums = low.astype(object), x.sum(0).astype(object)
    return total.astype(object) + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def _matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of each length as a matrix, with their positions."""
    sizes, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    starts = np.cumsum(sizes) - sizes
    for dims in np.unique(sizes):
        at = np.flatnonzero(sizes == dims)
        yield values[starts[at, None] + np.arange(dims)], at


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count (i = j = -1), sums (j = -1) and products of dimensions i <= j, for each vector length."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for row in range(0, batch.num_rows, ROWS):
            for x, _ in _matrices(batch.column(0).slice(row, ROWS)):
                # A column of ones in front turns the count and the sums into products as well.
                found = cross_products(np.column_stack([np.ones(len(x), np.int64), x]))
                totals[x.shape[1]] = totals.get(x.shape[1], 0) + found
    for dims, total in totals.items():
        i, j = np.triu_indices(dims + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(i), dims, np.int32)), pa.array((i - 1).astype(np.int32)),
             pa.array((j - 1).astype(np.int32)), pa.array(total[i, j].tolist(), pa.decimal128(38, 0))],
            ["dims", "i", "j", "total"],
        )


def learn_whitening(rows: DataFrame, most: int = 16) -> Whitening:
    """The first ``most`` principal components over the distinct values of column ``vector`` (array<long>).

    Null vectors don't count.  If lengths differ, the one with most distinct
    vectors is taken (of equally frequent ones the longest).  Components without
    variance are left out, so fewer than two distinct vectors give none.
    What comes to the driver depends on the vectors' length, not their number.
    """
    vectors = rows.select("vector").filter("vector IS NOT NULL AND size(vector) > 0").distinct()
    sums = vectors.mapInArrow(_scatter, "dims int, i int, j int, total decimal(38,0)")
    cells = sums.groupBy("dims", "i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect()
    counts = {c.dims: int(c.total) for c in cells if c.j < 0}
    if not counts:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    dims = max(counts, key=lambda d: (counts[d], d))
    n = counts[dims]
    total = np.zeros((dims + 1, dims + 1), object)
    for c in cells:
        if c.dims == dims:
            total[c.i + 1, c.j + 1] = total[c.j + 1, c.i + 1] = int(c.total)
    sums = total[0, 1:]
    covariance = ((n * total[1:, 1:] - np.outer(sums, sums)) / (n * n)).astype(float)
    trace = np.trace(covariance)
    variances, components = np.linalg.eigh(covariance)
    kept = np.argsort(-variances)[:most]
    kept = kept[variances[kept] > 1e-12 * trace]
    variances, components = variances[kept], components[:, kept]
    whitened = components.T @ covariance @ components / np.sqrt(np.outer(variances, variances))
    error = np.abs(whitened - np.eye(len(kept))).max(initial=0.0)
    return Whitening(n, sums.tolist(), components, variances, variances / trace, float(error))


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """``rows`` with ``deviation`` and ``whitened``, for those whose ``vector`` has the model's length.

    ``whitened`` holds the vector's centred value on each component, divided by
    that component's standard deviation.  ``deviation`` is the exact squared
    distance from the mean times the squared count of the fit, as decimal(38,0).
    Existing columns of these names are replaced; repeated rows repeat.
    """
    n, sums = model.count, np.array(model.sums, object)
    scaled = model.components / np.sqrt(model.variances)
    rows = rows.drop("deviation", "whitened")
    at = rows.columns.index("vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, _ in _matrices(batch.column(at)) if batch.num_rows else ():
                bound = int(np.abs(x).max()) * n + max(map(abs, model.sums))
                if bound < 1 << 62:
                    centred = x * n - sums.astype(np.int64)
                else:
                    centred = x.astype(object) * n - sums
                if int(np.abs(centred).max()) ** 2 * len(sums) < 1 << 62:
                    deviation = (centred * centred).sum(1)
                else:
                    deviation = (centred.astype(object) ** 2).sum(1)
                whitened = (centred / n).astype(float) @ scaled
                lists = pa.FixedSizeListArray.from_arrays(pa.array(whitened.ravel()), max(whitened.shape[1], 1))
                columns = [pa.array(deviation.tolist(), pa.decimal128(38, 0)), lists.cast(pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "deviation", "whitened"])

    fitting = rows.filter((F.size("vector") == len(sums)) & F.lit(len(model.variances) > 0))
    types = column_types(rows, *rows.columns)
    return fitting.mapInArrow(run, types + ", deviation decimal(38,0), whitened array<double>")
