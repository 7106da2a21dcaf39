"""Exact medians and other ranked values of large groups, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Values are counted in ranges of this width first; microseconds are counted by the second.
RANGE = 1_000_000


def values_at(rows: DataFrame, group: str, value: str, places: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """For each group, the values at the wanted places of its ascending order, counted from 1.

    ``value`` is a whole number. ``places``: name to a function of the group's
    number of rows. Equal values are counted once for all. Only the range in which
    a place falls is looked at in order, and it has ``RANGE`` different values at most.
    """
    counted = rows.groupBy(group, value).agg(F.count("*").alias("n")).withColumn("range", F.floor(F.col(value) / RANGE))
    ranges = counted.groupBy(group, "range").agg(F.sum("n").alias("n"))
    members = Window.partitionBy(group)
    ranges = ranges.select(group, "range", "n", F.sum("n").over(members.orderBy("range")).alias("upto"), F.sum("n").over(members).alias("all"))
    wanted = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), at(F.col("all")).cast("long").alias("at")) for name, at in places.items())))
    hit = ranges.withColumn("place", wanted).filter("upto - n < place.at AND place.at <= upto").select(
        group, "range", "place.name", (F.col("place.at") - F.col("upto") + F.col("n")).alias("at")
    )
    reached = F.sum("n").over(Window.partitionBy(group, "name").orderBy(value))
    found = counted.join(hit, [group, "range"]).withColumn("reached", reached).filter("reached >= at")
    return found.groupBy(group).agg(*(F.min(F.when(F.col("name") == name, F.col(value))).alias(name) for name in places))


def nearest_rank(fraction: str) -> Callable[[Column], Column]:
    """The place that at least ``fraction`` of all rows do not exceed."""
    return lambda rows: F.ceil(rows * F.lit(fraction).cast("decimal(3,2)"))


#: The two middle places, equal for an odd number of rows.
MIDDLE = {"lower": lambda rows: F.floor((rows + 1) / 2), "upper": lambda rows: F.floor(rows / 2) + 1}
