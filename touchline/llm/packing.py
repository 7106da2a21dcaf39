"""Packing documents into training sequences with hardly any padding.

Lengths are counted in units of a few tokens. Documents longer than a sequence
fill whole sequences first; what remains of each is one piece, and the histogram
of their lengths is all that planning needs. Non-negative least squares finds how
often to use each combination of up to three lengths that fills a sequence
exactly. The counts are rounded down, and what is left is packed greedily,
cutting a piece where none fits. The plan is a short list of ranges: "the pieces
of 17 units from the 4,000th on go to sequences 90,000 and up". Every task
follows it for its own documents.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.token_files import TokenFile, write_token_files
from touchline.session import new_run_dir


class Range(NamedTuple):
    """Units skip to skip + take of ``count`` pieces, one for each sequence from ``sequence`` on."""

    first: int
    count: int
    skip: int
    take: int
    sequence: int
    slot: int


def combinations(units: int) -> np.ndarray:
    """All ways to fill a sequence with one, two or three lengths, shortest first; unused places hold 0."""
    a, b = np.meshgrid(np.arange(units), np.arange(units), indexing="ij")
    c = units - a - b
    fits = (a <= b) & (b <= c)
    return np.column_stack([a[fits], b[fits], c[fits]])


def repeat_counts(ways: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each way so that the lengths used come closest to the histogram.

    Non-negative least squares by active sets: the way that helps most joins
    the solution, and ways that would turn negative leave it.
    """
    uses = np.zeros((len(histogram), len(ways)))
    for k in range(ways.shape[1]):
        np.add.at(uses, (ways[:, k], np.arange(len(ways))), ways[:, k] > 0)
    counts, active = np.zeros(len(ways)), np.zeros(len(ways), bool)
    for _ in range(3 * len(histogram)):
        gain = np.where(active, 0, uses.T @ (histogram - uses @ counts))
        if gain.max(initial=0) <= 1e-6 * max(1, histogram.max(initial=0)):
            break
        active[gain.argmax()] = True
        while True:
            wanted = np.zeros(len(ways))
            some = uses[:, active]  # of independent columns, so the normal equations have one solution
            wanted[active] = np.linalg.solve(some.T @ some + 1e-9 * np.eye(some.shape[1]), some.T @ histogram)
            below = active & (wanted <= 1e-9)
            if not below.any():
                break
            step = (counts[below] / np.maximum(counts[below] - wanted[below], 1e-12)).min()
            counts += step * (wanted - counts)
            active &= counts > 1e-9
            counts[~active] = 0
        counts = wanted
    return counts


class Plan:
    """Deals a histogram of pieces (index: units) out to sequences of ``units``."""

    def __init__(self, histogram: np.ndarray, units: int):
        self.units, self.sequences = units, 0
        self.ranges: dict[int, list[Range]] = {}
        #: For each length: (length it was planned as, first piece, pieces, units already used).
        self.stock = {k: [(k, 0, int(n), 0)] for k, n in enumerate(histogram) if n and k}
        self._fill([(units, units)], self.left(units))
        ways = combinations(units)
        ways = ways[((ways == 0) | (histogram[ways] > 0)).all(axis=1)]
        counts = repeat_counts(ways, np.where(np.arange(units + 1) < units, histogram, 0).astype(float)) if len(ways) else []
        for k in np.flatnonzero(counts):
            parts = [int(p) for p in ways[k] if p]
            self._fill([(p, p) for p in parts], min(int(counts[k]), *(self.left(p) // parts.count(p) for p in parts)))
        while self.stock:
            self._fill(*self._greedy())

    def left(self, length: int) -> int:
        return sum(count for _, _, count, _ in self.stock.get(length, []))

    def _greedy(self) -> tuple[list[tuple[int, int]], int]:
        """The longest pieces that fit, one after the other; a longer one is cut if none does."""
        parts, gap = [], self.units
        free = {length: self.left(length) for length in self.stock}
        while gap and any(free.values()):
            fits = [k for k, n in free.items() if n and k <= gap]
            length = max(fits) if fits else min(k for k, n in free.items() if n)
            free[length] -= 1
            parts.append((length, min(length, gap)))
            gap -= parts[-1][1]
        lengths = [length for length, _ in parts]
        return parts, min(self.left(k) // lengths.count(k) for k in set(lengths))

    def _fill(self, parts: list[tuple[int, int]], repeats: int) -> None:
        """Fill ``repeats`` sequences alike; parts: (length of the piece taken, units of it used)."""
        for slot, (length, take) in enumerate(parts):
            sequence, wanted = self.sequences, repeats
            while wanted:
                source, first, count, skip = self.stock[length].pop()
                some = min(count, wanted)
                self.ranges.setdefault(source, []).append(Range(first, some, skip, take, sequence, slot))
                if count > some:
                    self.stock[length].append((source, first + some, count - some, skip))
                if length > take:
                    self.stock.setdefault(length - take, []).append((source, first, some, skip + take))
                sequence, wanted = sequence + some, wanted - some
            if not self.stock.get(length, True):
                del self.stock[length]
        self.sequences += repeats

    def index(self) -> dict[int, tuple[list[int], list[list[Range]]]]:
        """For each length: piece numbers at which the ranges change, and the ranges from each on."""
        found = {}
        for length, ranges in self.ranges.items():
            edges = sorted({e for r in ranges for e in (r.first, r.first + r.count)})
            spans: dict[int, list[Range]] = {low: [] for low in edges}
            at = {low: k for k, low in enumerate(edges)}
            for r in sorted(ranges, key=lambda r: r.skip):
                for low in edges[at[r.first] : at[r.first + r.count]]:
                    spans[low].append(r)
            found[length] = (edges, list(spans.values()))
        return found


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096, unit: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut all documents into pieces and lay these out in sequences of at most ``length`` tokens.

    Returns a row for each piece: id, start (in its document), length, ids_crc32,
    doc_tokens, sequence_id and offset (in its sequence). The ids themselves stay
    in token files under the session's shared folder. Null and empty texts are
    documents of one end id. Rounding up to ``unit`` costs half a unit of
    padding for each document on average. No rows: no pieces.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "packed-tokens")
    write_token_files(docs, folder, tokenizer, end_id, id_col, text_col, ordered=False)
    units, parts = length // unit, spark.read.parquet(f"{folder}/manifest").select("part")
    files = max(1, parts.count())

    def lengths(file: TokenFile) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each document, and units of what remains after its full sequences."""
        tokens = file.table["plain"][:-1].astype(np.int64) // 4
        return tokens, -(-(tokens % length) // unit)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in batch.column(0).to_pylist()):
            tokens, rest = lengths(TokenFile(f"{folder}/{part:08d}.ids.zst"))
            histogram = np.bincount(rest, minlength=units + 1)
            yield pa.RecordBatch.from_pydict({"part": [part] * (units + 1), "units": range(units + 1), "full": [int((tokens // length).sum())] * (units + 1), "pieces": histogram})

    counted = parts.repartition(files, "part").mapInArrow(count, "part long, units long, full long, pieces long")
    counted.write.parquet(f"{folder}/lengths")
    counted = spark.read.parquet(f"{folder}/lengths")
    histogram = np.zeros(units + 1, np.int64)
    for row in counted.groupBy("units").agg(F.sum("pieces").alias("pieces")).collect():
        histogram[row.units] = row.pieces
    plan = Plan(histogram, units)
    index, sequences = plan.index(), plan.sequences
    before = Window.partitionBy("units").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = lambda column: F.coalesce(F.sum(column).over(before), F.lit(0))
    starts = counted.select("part", "units", base("pieces").alias("first"), base("full").alias("full"))
    starts = starts.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("units", "first"))).alias("first"), F.max("full").alias("full"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, first, full in (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True)):
            file, number, full = TokenFile(f"{folder}/{part:08d}.ids.zst"), [x["first"] for x in first], full + sequences
            rows: list[tuple] = []
            for k, (tokens, rest) in enumerate(zip(*(x.tolist() for x in lengths(file)), strict=True)):
                ids, at = memoryview(file.read(k)), tokens - tokens % length
                pieces = [(low, low + length, full + i, 0) for i, low in enumerate(range(0, at, length))]
                full += len(pieces)
                if rest:
                    edges, ranges = index[rest]
                    for r in ranges[bisect_right(edges, number[rest]) - 1]:
                        low = at + r.skip * unit
                        pieces.append((low, min(low + r.take * unit, tokens), r.sequence + number[rest] - r.first, r.slot))
                    number[rest] += 1
                rows += [(k, low, high - low, zlib.crc32(ids[4 * low : 4 * high]), tokens, sequence, slot) for low, high, sequence, slot in pieces]
                if len(rows) > 20_000 or k == len(file.ids) - 1:
                    frames, *columns = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays([file.ids.take(pa.array(frames)), *map(pa.array, columns)], names)
                    rows.clear()

    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "slot"]
    kind = docs.schema[id_col].dataType.simpleString()
    pieces = starts.repartition(files, "part").mapInArrow(cut, f"id {kind}, " + ", ".join(f"{n} long" for n in names[1:]))
    ahead = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0))).drop("slot")
