"""Dealing rows to shards in a shuffled order that is computed, never stored.

Rows are numbered in the order of their keys, and a Feistel network permutes the
numbers: a row's new place follows from its number and the seed alone, and the
number from the place. Place p lies in shard p mod n at slot p div n, so shards
differ by one row at most. Everything is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.plans.publish import publish

ROUNDS = 6
#: Bits of a number from monotonically_increasing_id that count the rows of one partition.
PLACE_BITS = 33


@dataclass(frozen=True)
class Permutation:
    """A shuffle of the numbers from 0 to ``rows`` - 1.

    The network permutes the numbers below the next square. Where it leads beyond
    the last row, it is applied again until it comes back (cycle walking).
    """

    spark: SparkSession
    rows: int
    seed: int = 0

    @property
    def side(self) -> int:
        return isqrt(max(self.rows, 1) - 1) + 1

    def _network(self, number: Column, back: bool = False) -> Column:
        """One application, or the one that undoes it; a number is its two digits in base ``side``."""
        side = F.lit(self.side)
        noise = lambda digit, round_: F.pmod(F.xxhash64(F.lit(self.seed), round_, digit), side)

        def forward(pair: Column, round_: Column) -> Column:
            return F.struct(pair["low"].alias("high"), F.pmod(pair["high"] + noise(pair["low"], round_), side).alias("low"))

        def backward(pair: Column, round_: Column) -> Column:
            return F.struct(F.pmod(pair["low"] - noise(pair["high"], round_), side).alias("high"), pair["high"].alias("low"))

        rounds = F.sequence(F.lit(ROUNDS), F.lit(1)) if back else F.sequence(F.lit(1), F.lit(ROUNDS))
        digits = F.struct(F.floor(number / side).alias("high"), F.pmod(number, side).alias("low"))
        return F.aggregate(rounds, digits, backward if back else forward, lambda pair: pair["high"] * side + pair["low"])

    @cached_property
    def walks(self) -> int:
        """Further applications that the longest walk takes; few numbers lie beyond the last row (2 * side at most)."""
        outside = self.spark.range(self.rows, self.side**2).where(self._network(F.col("id"), back=True) < self.rows)
        steps = 0
        while not outside.isEmpty():
            outside = publish(outside.select(self._network(F.col("id")).alias("id")).where(F.col("id") >= self.rows), "walks")
            steps += 1
        return steps

    def _walked(self, table: DataFrame, column: str, name: str, back: bool) -> DataFrame:
        again = F.when(F.col(name) < self.rows, F.array().cast("array<int>")).otherwise(F.sequence(F.lit(1), F.lit(max(self.walks, 1))))
        step = lambda number, _: F.when(number < self.rows, number).otherwise(self._network(number, back))
        return table.withColumn(name, self._network(F.col(column), back)).withColumn(name, F.aggregate(again, F.col(name), step))

    def places(self, table: DataFrame, number: str = "number", place: str = "place") -> DataFrame:
        """``table`` with the shuffled place of each row number."""
        return self._walked(table, number, place, back=False)

    def numbers(self, table: DataFrame, place: str = "place", number: str = "number") -> DataFrame:
        """``table`` with the row number that lies at each place."""
        return self._walked(table, place, number, back=True)


def number_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """(row, number): each row as a struct with its number from 0 in ascending order of ``keys``.

    Partitions are sorted and counted side by side. Rows with equal keys may
    change places with each other only.
    """
    held = rows.orderBy(*keys).select(F.struct(*rows.columns).alias("row"), F.monotonically_increasing_id().alias("spot"))
    held = publish(held, "ordered-rows").withColumn("part", F.shiftright("spot", PLACE_BITS))
    parts = held.groupBy("part").agg(F.count("*").alias("size"))
    parts = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    within = F.col("spot").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return held.join(F.broadcast(parts), "part").select("row", (F.col("before") + within).alias("number"))


def deal(rows: DataFrame, shards: int, *keys: str, seed: int = 0) -> DataFrame:
    """(row, number, shard, slot) of every row; slots count from 0 without gaps.

    The same rows, keys and seed give the same result, however they are
    partitioned. Null keys come first; rows with equal keys stay apart if the
    keys include all that tells them apart. No rows give an empty table.
    """
    numbered = number_rows(rows, *keys)
    order = Permutation(rows.sparkSession, numbered.count(), seed)
    return order.places(numbered).select(
        "row", "number", F.pmod("place", F.lit(shards)).cast("int").alias("shard"), F.floor(F.col("place") / shards).alias("slot")
    )


def write_shards(docs: DataFrame, folder: str, shards: int, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write whole rows to ``folder/shard=N``, each shard's files in the order of its slots.

    A shard is cut in as many files as its size asks for; column ``slot`` is kept.
    """
    dealt = deal(docs, shards, id_col, text_col, seed=seed).select("row", "shard", "slot")
    dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
