"""Bringing the contest store from its last export up to date, run after run.

Each stage reads what the one before wrote. A stage first notes which input rows
are new, then writes the new table; only that write makes the rows count as
applied. So a run that breaks off loses nothing, and the next one repeats nothing.
Feeds and pick writes are streams with their own checkpoints.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import clock
from touchline.operators import autopick, players
from touchline.operators.players import Applied
from touchline.plans.ticks import auto_pick_tick
from touchline.sources.tables import FIXTURES, PREDICTIONS, Store
from touchline.streaming import streams
from touchline.streaming.store import SnapshotStore

REFUSED = "source string, key string, reason string"


@dataclass
class CaughtUp:
    """The tables as they are now, and every refused input row of all runs with its reason."""

    profiles: DataFrame
    fixtures: DataFrame
    predictions: DataFrame
    refused: DataFrame


class Ledger:
    """A table whose versions follow from input rows that each apply once.

    One run at a time may write to it, and its stages always come in the same order.
    """

    def __init__(self, store: SnapshotStore, table: str, start: DataFrame):
        self.store = store
        self.table = table
        self.schema = start.schema
        if not store.committed(table):
            store.write(table, 0, start)

    def now(self) -> DataFrame:
        return self.store.latest(self.table, self.schema)

    def _written(self, name: str, schema) -> DataFrame:
        """What was noted under ``name`` for versions that were completed."""
        complete = set(self.store.committed(self.table)) & set(self.store.committed(name))
        spark = self.store.spark
        paths = [self.store.path(name, version) for version in sorted(complete)]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def apply(self, source: str, rows: DataFrame, key: str, change: Callable[[DataFrame, DataFrame], Applied]) -> None:
        """Apply the rows of ``source`` that are new by ``key``; without any, nothing is written."""
        applied = self._written(f"{source}_applied", rows.select(key).schema)
        new = rows.join(applied, key, "left_anti")
        if new.isEmpty():
            return
        version = self.store.committed(self.table)[-1] + 1
        self.store.write(f"{source}_applied", version, new.select(key).distinct())
        result = change(self.now(), new)
        refused = result.rejects.select(F.lit(source).alias("source"), F.col(key).cast("string").alias("key"), "reason")
        self.store.write(f"{source}_refused", version, refused)
        self.store.write(self.table, version, result.table)
        result.release()

    def refused(self, source: str) -> DataFrame:
        return self._written(f"{source}_refused", REFUSED)


def catch_up(tables: Store, landed: Callable[[str], str], folder: str, as_of: clock.AsOf) -> CaughtUp:
    """Apply everything that came in since the last run in ``folder``, or since the export on the first.

    ``landed``: where the files of a streamed table arrive. New signups, profile
    edits and setting requests give the profiles; landed payloads the fixtures;
    landed pick writes the picks. Then opted-in players get their missing automatic
    picks. A player's own write replaces an automatic pick, never the other way round.
    """
    spark, store = tables.spark, SnapshotStore(tables.spark, folder)
    profiles = Ledger(store, "profiles", tables.profiles)
    profiles.apply("signups", tables.signups, "id", players.register_profiles)
    profiles.apply("profile_edits", tables.profile_edits, "seq", players.update_profiles)
    profiles.apply("setting_requests", tables.setting_requests, "seq", players.apply_setting_changes)

    if not store.committed("start_fixtures"):
        store.write("start_fixtures", 0, tables.fixtures)
    start = store.latest("start_fixtures", FIXTURES)
    fixtures = streams.stream_fixture_sync(spark, start, tables.team_aliases, landed("feed_payloads"), f"{folder}/feed")
    # The stream lays the exported picks out on its first run and keeps its own table from then on.
    written = streams.stream_predictions(spark, tables.predictions, tables.fixture_versions, landed("pick_attempts"), f"{folder}/picks")

    runs = store.committed("auto_picks")
    picks = autopick.insert_auto_picks(written, store.history("auto_picks", PREDICTIONS, runs[-1])) if runs else written
    added = auto_pick_tick(profiles.now(), picks, fixtures, as_of).added
    added = store.write("auto_picks", runs[-1] + 1 if runs else 0, added)

    sources = [profiles.refused(source) for source in ("signups", "profile_edits", "setting_requests")]
    late = streams.refused_writes(spark, f"{folder}/picks")
    sources.append(late.select(F.lit("pick_attempts").alias("source"), F.col("seq").cast("string").alias("key"), "reason"))
    return CaughtUp(profiles.now(), fixtures, picks.unionByName(added), reduce(DataFrame.unionByName, sources))
