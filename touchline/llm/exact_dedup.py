"""Exact duplicates by a minimal perfect hash over the texts seen so far.

The history of a corpus is one slot for each distinct text: its full digest and
the row that stands for it. A minimal perfect hash finds the slot of a digest
without storing keys a second time; comparing all bytes of the digest then tells
members from strangers. The history is cut in shards, each a file in shared
storage, and rows travel to the task that holds their shard as digests only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.files import new_file, read_bytes
from touchline.plans.publish import publish

BLANKS = r"[\x20\x09-\x0D]+"
#: Most distinct texts in a shard: about 15 MB.
SHARD_TEXTS = 250_000
#: A text with more than this part of all rows is common; there are 200 of them at most.
COMMON_PART = 0.005
COMMON_SHARD = -1


class PerfectHash:
    """Numbers n distinct digests 0 to n - 1.

    Each level deals its keys out over twice as many bits. A key alone on its
    bit stays there and the others go to the next level. A key's number is the
    count of used bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels, self.before, n = levels, [], 0
        for used in levels:
            self.before.append(n + np.cumsum(used) - used)
            n += int(used.sum())

    @staticmethod
    def place(words: np.ndarray, level: int, bits: int) -> np.ndarray:
        mixed = (words[:, level % 4] ^ words[:, (level + 1) % 4] >> np.uint64(7)) * np.uint64(2 * level + 0x9E3779B97F4A7C15)
        return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(bits)).astype(np.int64)

    @classmethod
    def build(cls, words: np.ndarray) -> PerfectHash:
        levels = []
        while len(words):
            at = cls.place(words, len(levels), 2 * len(words))
            used = np.bincount(at, minlength=2 * len(words)) == 1
            levels.append(used)
            words = words[~used[at]]
        return cls(levels)

    def slots(self, words: np.ndarray) -> np.ndarray:
        """The number of each digest; -1, or any number, for those not built in."""
        found = np.full(len(words), -1)
        for level, used in enumerate(self.levels):
            rest = np.flatnonzero(found < 0)
            at = self.place(words[rest], level, len(used))
            found[rest] = np.where(used[at], self.before[level][at], -1)
        return found


def _words(digests: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 4)


def _write_shard(path: str, rows: pa.Table) -> None:
    """Rows (digest, keep_id, group_size) in slot order, with the hash's bits beside them."""
    hashed = PerfectHash.build(words := _words(rows["digest"]))
    bits = b"".join(np.packbits(level).tobytes() for level in hashed.levels)
    sizes = np.array([len(level) for level in hashed.levels], "<i8").tobytes()
    rows = rows.take(pa.array(np.argsort(hashed.slots(words)))).combine_chunks()
    with new_file(path) as out, pa.ipc.new_stream(out, rows.schema.with_metadata({"sizes": sizes, "bits": bits})) as stream:
        stream.write_table(rows)


class Shard:
    """A part of the history, read from its file."""

    def __init__(self, path: str):
        self.rows = pa.ipc.open_stream(read_bytes(path)).read_all().combine_chunks()
        bits, levels = np.frombuffer(self.rows.schema.metadata[b"bits"], np.uint8), []
        for size in np.frombuffer(self.rows.schema.metadata[b"sizes"], "<i8").tolist():
            levels.append(np.unpackbits(bits[: -(-size // 8)], count=size).astype(bool))
            bits = bits[-(-size // 8) :]
        self.hash, self.words = PerfectHash(levels), _words(self.rows["digest"])

    def find(self, digests: pa.Array) -> pa.Table:
        """keep_id and group_size of each digest; nulls for those not in the history."""
        words = _words(digests)
        slots = self.hash.slots(words)
        known = (slots >= 0) & (self.words[slots] == words).all(axis=1)
        return self.rows.select(["keep_id", "group_size"]).take(pa.array(slots, mask=~known))


def digest(text_col: str) -> Column:
    """SHA-256 of a whole text without its ASCII white space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), BLANKS, ""), 256))


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, chars, digest) of every row."""
    chars = F.char_length(F.coalesce(F.col(text_col), F.lit("")))
    return docs.select(F.col(id_col).alias("id"), chars.alias("chars"), digest(text_col).alias("digest"))


def _summary(digests: DataFrame) -> DataFrame:
    """One row for each text: the longest original, then the smallest id, and how many there are."""
    best = F.min(F.struct((-F.col("chars")).alias("longest"), "id"))
    return digests.groupBy("digest").agg(best["id"].alias("keep_id"), F.count("*").alias("group_size"))


def _shard(common: Column, shards: int) -> Column:
    return F.when(common, COMMON_SHARD).otherwise(F.pmod(F.xxhash64("digest"), F.lit(shards))).cast("int")


def write_history(digests: DataFrame, folder: str) -> None:
    """Index the distinct texts of ``digests`` in ``folder``: their common ones apart, the rest by shard."""
    texts = publish(_summary(digests), "distinct-texts")
    count, rows = texts.agg(F.count("*"), F.coalesce(F.sum("group_size"), F.lit(0))).first()
    partitions = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(partitions, count // SHARD_TEXTS + 1)
    common = F.col("group_size") > max(1, COMMON_PART * rows)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by shard, so one shard is held at a time."""
        held: list[pa.Table] = []

        def close() -> pa.RecordBatch:
            rows = pa.concat_tables(held)
            shard = rows["shard"][0].as_py()
            _write_shard(f"{folder}/{shard}.arrow", rows.drop_columns("shard"))
            return pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "shards": [shards], "texts": [len(rows)]})

        for batch in batches:
            rows = pa.table(batch)
            for shard in rows["shard"].unique().to_pylist():
                if held and held[0]["shard"][0].as_py() != shard:
                    yield close()
                    held.clear()
                held.append(rows.filter(pc.equal(rows["shard"], shard)))
        if held:
            yield close()

    texts.withColumn("shard", _shard(common, shards)).repartition("shard").sortWithinPartitions("shard").mapInArrow(
        write, "shard int, shards long, texts long"
    ).write.parquet(f"{folder}/shards")
    texts.where(common).select("digest").write.parquet(f"{folder}/common")


def find_repeats(digests: DataFrame, folder: str) -> DataFrame:
    """Add keep_id, group_size and known to the rows of :func:`text_digests`.

    known: the text is in the history of ``folder``, whose slot then names the
    row to keep and the group's size there. Unknown texts are grouped among
    themselves. A common text's rows are spread over all tasks.
    """
    spark = digests.sparkSession
    written = {row.shard: row.shards for row in spark.read.parquet(f"{folder}/shards").select("shard", "shards").collect()}
    shards = max(written.values(), default=1)
    kind = digests.schema["id"].dataType.simpleString()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, shard = None, None
        for batch in batches:
            rows = pa.table(batch)
            for wanted in rows["shard"].unique().to_pylist():
                if wanted != name:
                    name, shard = wanted, Shard(f"{folder}/{wanted}.arrow") if wanted in written else None
                some = rows.filter(pc.equal(rows["shard"], wanted)).drop_columns("shard")
                found = shard.find(some["digest"]) if shard else pa.table({"keep_id": pa.nulls(len(some), some["id"].type), "group_size": pa.nulls(len(some), pa.int64())})
                yield from pa.table([*some.columns, *found.columns], [*some.column_names, *found.column_names]).to_batches()

    common = F.broadcast(spark.read.parquet(f"{folder}/common").withColumn("common", F.lit(True)))
    is_common = F.coalesce("common", F.lit(False))
    dealt = (
        digests.join(common, "digest", "left")
        .select("id", "chars", "digest", _shard(is_common, shards).alias("shard"), F.when(is_common, F.xxhash64("id")).alias("spread"))
        .repartition("shard", "spread")
        .sortWithinPartitions("shard")
        .drop("spread")
    )
    looked = publish(dealt.mapInArrow(look_up, f"id {kind}, chars int, digest binary, keep_id {kind}, group_size long"), "looked-up")
    new = looked.where("group_size is null").select("id", "chars", "digest")
    grouped = new.join(publish(_summary(new), "new-texts"), "digest")
    columns = ["id", "chars", "digest", "keep_id", "group_size"]
    return looked.where("group_size is not null").select(*columns, F.lit(True).alias("known")).unionByName(
        grouped.select(*columns, F.lit(False).alias("known"))
    )
