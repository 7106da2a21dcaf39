"""The prefix trie of conversations: which turns many conversations begin with.

Identical conversations are collapsed into one weighted sequence first, so each
distinct sequence spells out its prefixes once, whatever its number of copies. A
prefix is named by a hash of its turns that grows turn by turn; texts are read
once and never shuffled. Sums over subtrees need no walk: every sequence adds to
all nodes on its path what it weighs from there on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.plans.publish import publish

#: A node with over this part of all nodes below it is looked up by broadcast: there are fewer than 1 / HOT of them.
HOT = 1 / 1_000


def _name(first: Column, second: Column) -> Column:
    """Two 64-bit hashes as one value of 16 bytes."""
    return F.unhex(F.concat(F.lpad(F.hex(first), 16, "0"), F.lpad(F.hex(second), 16, "0")))


def prefixes(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """(conv, depth, node, parent, bytes, upto, last) of every turn in order.

    ``node`` names the conversation up to this turn, ``parent`` up to the one
    before; ``upto`` is the bytes of text so far. A long conversation passes
    through its task turn by turn, as hashes.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    hashed = turns.select(
        F.col(conv).alias("conv"), F.col(turn).alias("turn"), F.octet_length(said[1]).cast("long").alias("bytes"),
        *(F.xxhash64(F.lit(lane), *said).alias(f"turn{lane}") for lane in (1, 2)),
    )
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "turn1", "turn2")
    placed = hashed.withColumn("depth", F.row_number().over(order)).withColumn("last", F.lead("depth").over(order).isNull())
    lanes = [F.xxhash64(F.lit(lane), "depth", f"turn{lane}") for lane in (1, 2)]
    placed = placed.select("*", *(lane.alias(f"own{k}") for k, lane in enumerate(lanes, 1)))
    upto = [F.bit_xor(f"own{k}").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(f"upto{k}") for k in (1, 2)]
    placed = placed.select("*", *upto, F.sum("bytes").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"))
    before = [F.col(f"upto{k}").bitwiseXOR(F.col(f"own{k}")) for k in (1, 2)]
    return placed.select(
        "conv", "depth", _name(F.col("upto1"), F.col("upto2")).alias("node"), _name(*before).alias("parent"), "bytes", "upto", "last"
    )


def list_digests(rows: DataFrame, key: str, item: str) -> DataFrame:
    """(key, digest): SHA-256 in hex of each key's items in ascending order, joined by commas.

    A key with very many items is sorted and joined in pieces by many tasks; the
    last one only reads the joined pieces, one at a time.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, items = batch.column(0), batch.column(1)
            if not len(keys):
                continue
            names = keys.to_numpy(zero_copy_only=False)
            starts = np.r_[0, np.flatnonzero(names[1:] != names[:-1]) + 1]
            texts = [str(i) for i in items.to_pylist()]
            pieces = [",".join(texts[a:b]) for a, b in zip(starts, [*starts[1:], len(texts)], strict=True)]
            yield pa.RecordBatch.from_arrays([keys.take(pa.array(starts)), items.take(pa.array(starts)), pa.array(pieces)], ["key", "first", "piece"])

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            keys, found = [], []
            for key, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if key == now:
                    digest.update(b"," + piece.encode())
                    continue
                if now is not None:
                    keys.append(now)
                    found.append(digest.hexdigest())
                now, digest = key, hashlib.sha256(piece.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(found, pa.string())], ["key", "digest"])
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([digest.hexdigest()])], ["key", "digest"])

    kind = rows.schema[item].dataType.simpleString()
    ordered = rows.select(F.col(key).alias("key"), F.col(item).alias("first")).repartitionByRange("key", "first")
    pieces = ordered.sortWithinPartitions("key", "first").mapInArrow(joined, f"key binary, first {kind}, piece string")
    pieces = pieces.repartition("key").sortWithinPartitions("key", "first").select("key", "piece")
    return pieces.mapInArrow(digested, "key binary, digest string")


def prefix_trie(
    turns: DataFrame, ids: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    A beginning is its turns' roles and texts in order; nulls count as empty and
    null turn numbers come first. Turns with equal numbers are ordered by
    content. ``ids`` (column ``conv_col``) adds conversations without turns.
    Rows without a conversation are left out. Without conversations there are no rows.

    Returns conv_id (the smallest conversation that begins so), depth,
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (bytes of text
    that need no second processing if every shared beginning below is processed
    once) and ends_sha256 (of the conversations that end there).
    """
    root = _name(F.lit(0).cast("long"), F.lit(0).cast("long"))
    turns = turns.where(F.col(conv_col).isNotNull())
    spelled = publish(prefixes(turns, conv_col, turn_col, role_col, text_col), "conversation-prefixes")
    ends = spelled.where("last").select("conv", "node", "depth", F.col("upto").alias("total"))
    if ids is not None:
        silent = ids.select(F.col(conv_col).alias("conv")).where("conv IS NOT NULL").distinct().join(ends, "conv", "left_anti")
        ends = ends.unionByName(silent.select("conv", root.alias("node"), F.lit(0).alias("depth"), F.lit(0).cast("long").alias("total")))
    ends = publish(ends, "conversation-ends")

    # Collapse identical conversations; each sequence goes by its smallest conversation.
    sequences = publish(
        ends.groupBy("node", "depth", "total").agg(F.count("*").alias("weight"), F.min("conv").alias("conv")), "distinct-sequences"
    ).withColumnRenamed("depth", "length")
    path = spelled.join(sequences.drop("node"), "conv").select("conv", "length", "weight", "depth", "node", "parent", (F.col("total") - F.col("upto") + F.col("bytes")).alias("rest"))
    empty = sequences.select("conv", "length", "weight", F.lit(0).alias("depth"), root.alias("node"), F.lit(None).cast("binary").alias("parent"), F.col("total").alias("rest"))
    path = publish(path.unionByName(empty), "sequence-prefixes")

    # Every node belongs to the smallest conversation through it; a sequence owns its path from some depth on.
    owned = path.groupBy("node", "depth").agg(F.min(F.struct("conv", "rest")).alias("owner"), F.max(F.col("depth") < F.col("length")).alias("inner"))
    owned = publish(owned, "node-owners")
    since = owned.groupBy(F.col("owner.conv").alias("conv")).agg(F.min(F.struct("depth", "owner.rest")).alias("since"))
    leaves = sequences.join(owned.where("inner"), "node", "left_anti").select("conv", F.lit(1).alias("leaf"))

    owns = lambda depth: F.coalesce(F.col("since.depth") <= depth, F.lit(False))
    alone = F.when(owns(F.col("depth")), F.col("rest")).otherwise(F.coalesce("since.rest", F.lit(0)))
    nodes = path.join(since, "conv", "left").join(leaves, "conv", "left").groupBy("node", "depth").agg(
        F.min("conv").alias("conv_id"),
        F.min("parent").alias("parent"),
        F.sum("weight").alias("n_convs"),
        F.count_if(owns(F.col("depth") + 1) & (F.col("depth") < F.col("length"))).alias("n_children"),
        F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * F.col("rest") - alone).alias("saved_tokens"),
    )
    nodes = publish(nodes, "trie-nodes")

    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    busy = F.broadcast(parents.where(F.col("n_children") > HOT * nodes.count()).drop("n_children"))
    below = nodes.where("depth > 0")
    named = below.join(busy, "parent").unionByName(below.join(busy, "parent", "left_anti").join(parents.drop("n_children"), "parent"))
    named = named.unionByName(nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast(nodes.schema["conv_id"].dataType)))
    digests = list_digests(ends, "node", "conv").withColumnRenamed("key", "node")
    return named.join(digests, "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("digest", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
