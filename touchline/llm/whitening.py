"""Whitening embeddings: uncorrelated components of unit variance, from exact sums.

Vectors are rounded to whole numbers. Each task packs every bit of every dimension
into words, one bit for each row; the sum of products of two dimensions is the
weighted count of bits that two such planes share. These sums are exact and add up
in any order, so the covariance does not depend on how rows are partitioned. It is
centred in whole numbers too, before anything is rounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.plans.publish import publish

#: Sums of products are kept to 38 digits.
EXACT = pa.decimal128(38, 0)
#: Whole numbers below this can be added and multiplied by small counts in 64 bits.
SAFE = 2**62


def products(x: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of ``x`` of the products of every two columns, as Python integers.

    Columns are shifted to start at 0, so only the bits in which rows differ make a plane.
    """
    low = x.min(axis=0)
    shifted = (x - low).astype(np.uint64)
    columns, bits = x.shape[1], max(1, int(shifted.max()).bit_length())
    whole = np.int64 if 2 * bits + len(x).bit_length() < 62 else object
    planes = np.stack([((shifted >> np.uint64(b)) & np.uint64(1)).astype(np.uint8).T for b in range(bits)], axis=1)
    packed = np.packbits(planes.reshape(-1, len(x)), axis=1)
    words = np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))).view(np.uint64)

    weights, sums = np.array([1 << b for b in range(bits)], whole), np.zeros((columns, columns), whole)
    for k, plane in enumerate(words):
        shared = np.bitwise_count(plane & words).sum(axis=1).astype(whole).reshape(columns, bits)
        sums[k // bits] += weights[k % bits] * (shared @ weights)
    low, totals = low.astype(object), shifted.astype(object).sum(axis=0)
    return sums + np.outer(low, totals) + np.outer(totals, low) + len(x) * np.outer(low, low)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, table, kind: str, value: pa.DataType) -> np.ndarray:
    """The total over all batches of a square ``table(x)`` of column x; its size is that of the vectors, not of the data."""

    def batch_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(table(_matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            i, j = np.indices(total.shape)
            values = [Decimal(v) for v in total.flat] if kind.startswith("decimal") else total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(values, value)], ["i", "j", "value"])

    sums = rows.select("x").mapInArrow(batch_sums, f"i long, j long, value {kind}").groupBy("i", "j").agg(F.sum("value").alias("value"))
    found = {(r.i, r.j): r.value for r in sums.collect()}
    size = max((i for i, _ in found), default=-1) + 1
    return np.array([[found[i, j] for j in range(size)] for i in range(size)], dtype=object).reshape(size, size)


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n * x - sums without overflow."""
    largest = max(map(abs, [int(x.min()), int(x.max()), 1])) * n + max(map(abs, sums))
    return n * (x if largest < SAFE else x.astype(object)) - np.array(sums, dtype=np.int64 if largest < SAFE else object)


def whiten(
    vectors: DataFrame, components: int = 16, scale: float = 64.0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The first ``components`` whitened components of every vector, numbered from 1 by falling variance.

    Entries are rounded down to multiples of 1 / ``scale``. Mean and covariance
    are those of the ``n`` distinct rounded vectors, so copies carry no weight.
    Returns id, component, n, deviation (exact squared distance from the mean, in
    rounded units and times n squared), whitened, explained (the component's part
    of all variance) and identity_error, measured on the whitened distinct vectors.

    Left out are vectors that are null, hold null or non-finite entries or differ
    in length from most. Repeated rows and null ids stay. Components without
    variance don't exist, so equal vectors only, or none, give no rows.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda c: F.coalesce((F.abs(c) < float("inf")) & ~F.isnan(c), F.lit(False)))
    rows = rows.where(finite & (F.size("vector") > 0)).select(
        "id", F.transform("vector", lambda c: F.floor(c * scale)).alias("x")
    )
    schema = (
        f"id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    )
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("x") == lengths["size"])
    fitted = publish(rows.select("x").distinct(), "distinct-vectors")

    # With a column of ones, one table holds the products, the sums and the number of rows.
    table = _summed(fitted, lambda x: products(np.c_[x, np.ones(len(x), np.int64)]), "decimal(38,0)", EXACT)
    table = [[int(v) for v in row] for row in table]
    *sums, n = table[-1]
    covariance = np.array([[(n * table[i][j] - a * b) / n**2 for j, b in enumerate(sums)] for i, a in enumerate(sums)])
    variance, axes = np.linalg.eigh(covariance)
    kept = np.argsort(-variance, kind="stable")[:components]
    kept = kept[variance[kept] > variance.max() * len(sums) * np.finfo(float).eps]
    if not len(kept):
        return vectors.sparkSession.createDataFrame([], schema)
    basis, explained = axes[:, kept] / np.sqrt(variance[kept]), variance[kept] / np.trace(covariance)

    white = lambda x: (_deviations(x, n, sums) / n).astype(float) @ basis
    spread = _summed(fitted, lambda x: white(x).T @ white(x), "double", pa.float64()).astype(float)
    error = float(np.abs(spread / n - np.eye(len(kept))).max())

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            away = _deviations(x, n, sums)
            if int(np.abs(away).max()) ** 2 * len(sums) >= SAFE:
                away = away.astype(object)
            many = len(kept)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), many))),
                pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * many, n)),
                pa.array([Decimal(int(d)) for d in (away * away).sum(axis=1)], EXACT).take(pa.array(np.repeat(np.arange(len(x)), many))),
                pa.array(white(x).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(x) * many, error)),
            ], ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(whitened, schema)
