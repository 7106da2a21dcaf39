"""Near duplicates by 64-bit SimHash fingerprints within a few differing bits.

Two fingerprints that differ in 2r bits have a common neighbour r bits away from
each. So every fingerprint sends all its variants within r bits to the shuffle,
and linked fingerprints meet at a variant. For an odd distance d, the bits are
cut in d blocks and each block is left out in turn: one of them holds a
differing bit, so an even number of at most d - 1 is left to bridge. For three
bits this takes 131 variants a fingerprint instead of 2,081, with keys still so
long that strangers hardly ever meet. What meets is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import components
from touchline.plans.publish import publish

BITS = 64
SEED = 42
#: The eight bits of every byte value, lowest first.
BITS_OF = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """A bit is set if it is set in over half of the hashes of the text's shingles.

    Shingles are runs of lower-cased (A-Z) words between ASCII white space; a
    shorter text is one shingle, and a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BITS_OF
    return int.from_bytes(np.packbits(2 * ones.ravel() > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint as a signed long) of every row's whole text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(hashed, f"id {kind}, fingerprint long")


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def variants(fingerprint: Column, max_bits: int) -> Column:
    """All keys at which a fingerprint meets those within ``max_bits``, as an array."""
    blocks = max_bits if max_bits % 2 else 1
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    keys = []
    for k in range(blocks):
        left_out = set(range(edges[k], edges[k + 1])) if max_bits % 2 else set()
        kept = [b for b in range(BITS) if b not in left_out]
        base = fingerprint.bitwiseAND(F.lit(_signed(sum(1 << b for b in kept))))
        for flips in range(max_bits // 2 + 1):
            keys += [base.bitwiseXOR(F.lit(_signed(sum(1 << b for b in some)))) for some in combinations(kept, flips)]
    return F.array(*keys)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of a signed number it counts the absolute value's bits


def _trees(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints connected within ``prints``, one less than they are."""
    links, rest = [], prints
    while len(rest) > 1:
        root, rest, front = int(rest[0]), rest[1:], [rest[0]]
        while front and len(rest):
            near = _distance(rest, front.pop()) <= max_bits
            links += [(root, int(x)) for x in rest[near]]
            front += list(rest[near])
            rest = rest[~near]
    return links


def linked(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other.

    Not every pair is returned: among fingerprints that meet at one variant, a
    spanning tree of the verified pairs is enough to find the same groups.
    """

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((0, 2), np.int64)
        for batch in batches:
            rows = np.concatenate([kept, np.column_stack([c.to_numpy() for c in batch.columns])])
            starts = np.flatnonzero(np.r_[True, rows[1:, 0] != rows[:-1, 0]])
            yield _links(rows[: starts[-1]], starts)
            kept = rows[starts[-1] :]  # its variant may go on in the next batch
        if len(kept):
            yield _links(kept, np.array([0, len(kept)]))

    def _links(rows: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        sizes = np.diff(starts)
        first = starts[:-1][sizes == 2]
        a, b = rows[first, 1], rows[first + 1, 1]
        near = _distance(a, b) <= max_bits
        new = set(zip(a[near].tolist(), b[near].tolist(), strict=True))
        for k in np.flatnonzero(sizes > 2):
            new.update(_trees(rows[starts[k] : starts[k + 1], 1], max_bits))
        return pa.RecordBatch.from_arrays(
            [pa.array([x[k] for x in new], pa.int64()) for k in (0, 1)], ["a", "b"]
        )

    # Each fingerprint grows to many variants, so a table that looks small is dealt out to all tasks first.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = prints.repartition(tasks, "fingerprint").select(F.explode(variants(F.col("fingerprint"), max_bits)).alias("variant"), "fingerprint")
    return met.repartition("variant").sortWithinPartitions("variant", "fingerprint").mapInArrow(verified, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, fingerprint, component) of every row; component: the smallest id of its group.

    Texts belong to one group if a chain of texts links them, each within
    ``max_bits`` of the next. Copies share a fingerprint and count once in the
    search. Texts without words (null, empty, blank) share fingerprint 0 and are
    linked like others. A row without an id joins its group but can't name it.
    """
    prints = publish(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    groups = publish(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "fingerprint-groups")
    found = components(linked(groups.select("fingerprint"), max_bits))
    whole = groups.join(found, groups.fingerprint == found.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")
    )
    names = whole.groupBy("group").agg(F.min("first").alias("component"))
    named = publish(whole.join(names, "group").select("fingerprint", "component"), "near-duplicates")
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component")
