"""Nearest vectors by cosine, with a vantage-point tree for each shard.

A node of the tree holds one vector and the median distance to it, which parts the
rest in an inside and an outside. By the triangle inequality, a side can be left
out if the query lies further from the border than its nearest finds so far. A
factor over one leaves out more than that, for speed; factor one is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as pads
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.files import locate
from touchline.session import new_run_dir

LEAF_ROWS, SHARD_ROWS, QUERY_BLOCK = 128, 50_000, 1024
#: Room for rounding, so that ties are compared by their exact scores. A distance is the root of a
#: difference: near zero, an error of 1e-16 there is one of 1e-8 here, and more in long vectors.
ROUNDING = 1e-5


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class VantageTree:
    """A tree over unit vectors; nodes are (vantage row, radius, inside, outside), leaves arrays of rows."""

    def __init__(self, units: np.ndarray):
        self.units = units
        self.root = self._build(np.arange(len(units)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        away = self._distances(self.units[rows[:1]], rows[1:])[0]
        radius = np.median(away)
        inside = away <= radius
        if inside.all():  # all equally far, as copies are
            return rows
        return rows[0], radius, self._build(rows[1:][inside]), self._build(rows[1:][~inside])

    def _distances(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 - 2 * queries @ self.units[rows].T))

    def search(self, queries: np.ndarray, k: int, factor: float, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, row) that hold the k nearest rows of each query, and few others.

        own: the row that a query may not find, or -1. The first walk goes only to
        the leaf where the query belongs, for a first bound; the second one visits
        all that the bound does not exclude.
        """
        reach, pairs = np.full((len(queries), k), np.inf), []

        def look(active: np.ndarray, rows: np.ndarray, keep: bool) -> None:
            away = self._distances(queries[active], rows)
            away[own[active, None] == rows] = np.inf
            if keep:
                near = away <= np.minimum(bound[active], reach[active, -1])[:, None] + ROUNDING
                q, r = np.nonzero(near & (away < np.inf))
                pairs.append((active[q], rows[r]))
            reach[active] = np.sort(np.concatenate([reach[active], away], axis=1), axis=1)[:, :k]

        def walk(node, active: np.ndarray, home: bool) -> None:
            if not len(active):
                return
            if not isinstance(node, tuple):
                return look(active, node, not home)
            vantage, radius, inside, outside = node
            look(active, np.array([vantage]), not home)
            beyond = self._distances(queries[active], np.array([vantage]))[:, 0] - radius
            for side, signed in ((inside, beyond), (outside, -beyond)):
                limit = 0 if home else np.minimum(bound[active], reach[active, -1]) / factor + ROUNDING
                walk(side, active[signed <= limit], home)

        everyone = np.arange(len(queries))
        walk(self.root, everyone, True)
        bound, reach = reach[:, -1], np.full_like(reach, np.inf)
        walk(self.root, everyone, False)
        return tuple(np.concatenate(x) for x in zip(*pairs, strict=True)) if pairs else (everyone[:0], everyone[:0])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(
    candidates: DataFrame, queries: DataFrame, k: int, factor: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` candidates with the largest cosine to each query, ties to the smaller id.

    Returns query_id, rank, id and score; a query never finds its own id. Vectors
    that are null, zero or hold null or non-finite numbers take no part, and
    vectors of different lengths never match. With fewer than k candidates, all
    are returned. Every row is indexed; of equal vectors in a shard, only the
    k + 1 smallest ids can be among the nearest, and only these are compared.
    """
    spark, folder = candidates.sparkSession, new_run_dir(candidates.sparkSession, "vector-queries")
    kind = candidates.schema[id_col].dataType.simpleString()

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
        return rows.where(finite & F.exists("vector", lambda x: x != 0)).withColumn("size", F.size("vector"))

    usable(queries).write.parquet(folder)
    rows = usable(candidates)
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // SHARD_ROWS + 1)

    def blocks(size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
        store, path = locate(folder)
        for batch in pads.dataset(path, filesystem=store).to_batches(filter=pads.field("size") == size, batch_size=QUERY_BLOCK):
            if batch.num_rows:
                yield batch["id"], _matrix(batch["vector"])

    def search(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        ids, vectors = shard["id"].combine_chunks(), _matrix(shard["vector"])
        _, group = np.unique(vectors, axis=0, return_inverse=True)
        order = np.argsort(group, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(group[order]) > 0])
        place = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
        kept = np.sort(order[place <= k])
        ids, vectors = ids.take(pa.array(kept)), vectors[kept]
        tree, lengths = VantageTree(_unit(vectors)), np.linalg.norm(vectors, axis=1)
        found = [pa.table({"query_id": ids[:0], "id": ids[:0], "score": pa.array([], pa.float64())})]
        for names, block in blocks(shard["size"][0].as_py()):
            own = pc.index_in(names, ids).fill_null(-1).to_numpy(zero_copy_only=False)
            query, row = tree.search(_unit(block), k, factor, own)
            score = np.einsum("ij,ij->i", block[query], vectors[row]) / (np.linalg.norm(block, axis=1)[query] * lengths[row])
            order = np.lexsort((row, -score, query))
            query, row, score = query[order], row[order], score[order]
            starts = np.searchsorted(query, query)
            best = np.arange(len(query)) - starts < k
            found.append(pa.table({"query_id": names.take(pa.array(query[best])), "id": ids.take(pa.array(row[best])), "score": score[best]}))
        return pa.concat_tables(found)

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    found = dealt.groupBy("size", "shard").applyInArrow(search, f"query_id {kind}, id {kind}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
