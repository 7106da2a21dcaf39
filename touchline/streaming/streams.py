"""Structured Streaming jobs: landed payloads, pick writes and delivery receipts.

Every stream reads a landing folder (or a glob over landed Parquet files) with
a declared schema, processes each micro-batch with ``foreachBatch`` and keeps
its state as per-batch snapshots (:class:`SnapshotStore`). The streaming
checkpoint records which files were consumed, so a restart resumes where it
stopped and a replayed batch overwrites its own snapshot.

No write is ever dropped for arriving late: picks are judged at their
``submitted_at`` against the fixture history, payloads apply in fetch order
whatever order they land in, and receipts fold into a minimum. Each batch
therefore recomputes its result from the accumulated history (or from an
idempotent merge of the previous state), which makes the final result the same
however the stream is cut into batches.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions import clock
from touchline.operators import autopick, fixture_history, picks, reminders, schedule, standings
from touchline.operators.fixture_history import FeedHistory
from touchline.sources import feeds
from touchline.sources.tables import PREDICTIONS as PREDICTIONS_SCHEMA
from touchline.sources.tables import SCHEMAS
from touchline.streaming.store import PartitionedTable, SnapshotStore

MATCH_ROWS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("id", T.LongType()),
    T.StructField("matchday", T.IntegerType()),
    T.StructField("kickoff_utc", T.TimestampType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("home_crest", T.StringType()),
    T.StructField("away_crest", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("home_score", T.IntegerType()),
    T.StructField("away_score", T.IntegerType()),
])
ODDS_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])
ODDS_PRICES = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("home_price", T.DecimalType(12, 6)),
    T.StructField("draw_price", T.DecimalType(12, 6)),
    T.StructField("away_price", T.DecimalType(12, 6)),
])
PAYLOADS_SEEN = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("applies", T.BooleanType()),
])
TICKS = T.StructType([T.StructField("as_of", T.TimestampType())])
#: The picks table with the number of the write that made a pick, null for picks of the starting table.
PICK_STATE = T.StructType([*PREDICTIONS_SCHEMA.fields, T.StructField("seq", T.LongType())])
#: Version of the starting table; the batches of the stream follow it.
START = 0
REJECTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("fixture_id", T.LongType()),
    T.StructField("pick", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])
DELIVERED = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("matchday", T.IntegerType()),
    T.StructField("sent_at", T.TimestampType()),
])

BatchFn = Callable[[DataFrame, int], None]


def run_available(spark: SparkSession, source: str, table: str, process: BatchFn, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Consume everything landed at ``source`` (a folder or glob) and stop; resumable from ``checkpoint``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    run_stream(reader.parquet(source), process, checkpoint)


def run_stream(rows: DataFrame, process: BatchFn, checkpoint: str) -> None:
    """Process everything that a streaming ``rows`` has available, and stop."""
    query = (
        rows.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --------------------------------------------------------------------------
# Feed payloads -> fixture store (and what depends on it)
# --------------------------------------------------------------------------

class FixtureFeedStream:
    """Applies landed match and odds payloads to the fixture store in fetch order.

    Each batch parses its new payloads (a payload stored twice, or landed again
    in a later batch, applies once) and appends the parsed rows to the history.
    When every new payload comes after everything applied so far (the normal
    case), the batch is applied to the previous snapshot: the replay is a fold,
    so this equals replaying the whole history, at the cost of the batch alone.
    A payload that lands out of order makes the batch replay the whole history
    onto the starting store instead. The sync-interval guard does not apply;
    each payload's clock is its own ``fetched_at``.
    """

    def __init__(self, fixtures: DataFrame, aliases: DataFrame, store: SnapshotStore):
        self.fixtures = fixtures
        self.aliases = aliases
        self.store = store

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        store = self.store
        seen = store.history("payloads", PAYLOADS_SEEN, batch_id - 1)
        new = batch.dropDuplicates(["payload_id"]).join(seen.select("payload_id"), "payload_id", "left_anti")
        new = new.persist()
        ok_matches = new.filter((F.col("feed") == "matches") & F.col("ok"))
        ok_odds = new.filter((F.col("feed") == "odds") & F.col("ok"))
        rows = feeds.match_rows(ok_matches).select(*MATCH_ROWS.fieldNames())
        prices = feeds.event_prices(ok_odds, self.aliases)
        last = F.max(F.struct("ev_pos", *feeds.PRICE_COLUMNS)).alias("w")
        prices = prices.groupBy("payload_id", "home_team", "away_team").agg(last).select(
            "payload_id", "home_team", "away_team", *[F.col(f"w.{c}").alias(c) for c in feeds.PRICE_COLUMNS]
        )
        applies = F.col("ok") & F.col("feed").isin("matches", "odds")
        new_rows = store.write("match_rows", batch_id, rows)
        new_odds = store.write("odds_payloads", batch_id, ok_odds.select(*ODDS_PAYLOADS.fieldNames()))
        new_prices = store.write("odds_prices", batch_id, prices)
        store.write("payloads", batch_id, new.select("payload_id", "fetched_at", applies.alias("applies")))
        new.unpersist()

        previous = store.latest("fixtures", self.fixtures.schema, before=batch_id)
        order = F.struct("fetched_at", "payload_id")
        applied_max = seen.filter("applies").agg(F.max(order).alias("o")).first()["o"]
        new_min = store.history("payloads", PAYLOADS_SEEN, batch_id).filter("applies").join(
            seen.select("payload_id"), "payload_id", "left_anti"
        ).agg(F.min(order).alias("o")).first()["o"]
        in_order = new_min is None or applied_max is None or tuple(new_min) > tuple(applied_max)
        if previous is not None and in_order:
            history = FeedHistory(previous, new_rows, new_odds, new_prices)
        else:
            history = self.history(batch_id)
        return store.write("fixtures", batch_id, fixture_history.replay_feed(history))

    def history(self, upto: int) -> FeedHistory:
        """Everything applied up to batch ``upto``."""
        return FeedHistory(
            self.fixtures,
            self.store.history("match_rows", MATCH_ROWS, upto),
            self.store.history("odds_payloads", ODDS_PAYLOADS, upto),
            self.store.history("odds_prices", ODDS_PRICES, upto),
        )


def stream_fixture_sync(spark: SparkSession, fixtures: DataFrame, aliases: DataFrame, source: str,
                        run_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply every landed payload to the fixture store; returns the final store.

    ``run_dir`` holds the checkpoint and the snapshots; running again with the
    same ``run_dir`` resumes from the checkpoint.
    """
    store = SnapshotStore(spark, f"{run_dir}/store")
    sync = FixtureFeedStream(fixtures, aliases, store)
    run_available(spark, source, "feed_payloads", sync.apply, f"{run_dir}/checkpoint", max_files_per_trigger)
    latest = store.latest("fixtures", fixtures.schema)
    return latest if latest is not None else fixtures


def stream_leaderboard(spark: SparkSession, profiles: DataFrame, predictions: DataFrame, fixtures: DataFrame,
                       aliases: DataFrame, source: str, run_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Republish the standings after every batch of landed payloads; returns the board as it is now.

    Each board is computed from the current players, picks and fixture store, so
    a corrected score replaces the earlier one instead of adding to it, and
    players or picks that arrive between two runs count even without a payload.
    """
    store = SnapshotStore(spark, f"{run_dir}/store")
    sync = FixtureFeedStream(fixtures, aliases, store)

    def process(batch: DataFrame, batch_id: int) -> None:
        state = sync.apply(batch, batch_id)
        store.write("leaderboard", batch_id, standings.leaderboard(profiles, predictions, state, ordered=False))

    run_available(spark, source, "feed_payloads", process, f"{run_dir}/checkpoint", max_files_per_trigger)
    latest = store.latest("fixtures", fixtures.schema)
    return standings.leaderboard(profiles, predictions, fixtures if latest is None else latest, ordered=False)


def stream_auto_picks(spark: SparkSession, profiles: DataFrame, predictions: DataFrame, fixtures: DataFrame,
                      aliases: DataFrame, source: str, run_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Fill automatic picks as landed payloads give fixtures their final odds; returns the final picks.

    After the landed payloads are applied, every fixture is decided as of the
    payload time at which it first became pickable, under the standings of that
    time. So the picks follow from the feed history and not from how it was cut
    into batches. Fixtures that earlier runs decided and that are still pickable
    are decided at the newest payload's time for players who opted in since.
    Picks are only added: none is replaced or dated back before an earlier run.

    All moments are decided in one plan, unless a fixture decided in this run
    finishes before a later moment: its automatic picks count in the standings
    then, so that moment starts a new plan.
    """
    store = SnapshotStore(spark, f"{run_dir}/store")
    sync = FixtureFeedStream(fixtures, aliases, store)
    run_available(spark, source, "feed_payloads", sync.apply, f"{run_dir}/checkpoint", max_files_per_trigger)
    base = predictions.select(*PREDICTIONS_SCHEMA.fieldNames())
    applied = max(store.committed("fixtures"), default=-1)
    newest = store.history("payloads", PAYLOADS_SEEN, applied).filter("applies").agg(F.max("fetched_at")).first()[0]
    if newest is None:
        return base
    history = sync.history(applied)
    done = store.history("ticks", TICKS, max(store.committed("ticks"), default=-1)).agg(F.max("as_of")).first()[0]
    still = schedule.auto_pickable_fixtures(store.latest("fixtures", fixtures.schema), clock.to_utc(newest)).select("id", F.lit(True).alias("still"))
    early = F.coalesce(F.col("since") <= F.lit(done), F.lit(False))
    due = fixture_history.pickable_since(history).join(still, "id", "left").filter(~early | F.col("still")).select(
        "id", "home_odds", "draw_odds", "away_odds", F.when(early, F.lit(newest)).otherwise(F.col("since")).alias("at")
    )
    number = max(store.committed("auto_picks"), default=-1) + 1
    due = store.write("due_fixtures", number, due)
    changes = store.write("points", number, fixture_history.points_history(history))
    players = autopick.opted_in_profiles(profiles)
    for start, stop in _plans(due, changes):
        decided = due.filter(F.col("at").between(start, stop))
        current = base.unionByName(store.history("auto_picks", PREDICTIONS_SCHEMA, number - 1))
        steps = standings.standings_over_time(profiles, current, changes, decided)
        pairs = autopick.missing_picks(players, decided, current)
        choices = autopick.decide_over_time(players, pairs, decided, steps, standings.clock_slots(decided))
        made = choices.join(decided.select(F.col("id").alias("fixture_id"), "at"), "fixture_id")
        store.write("auto_picks", number, autopick.auto_pick_rows(made, F.col("at")))
        store.write("ticks", number, spark.createDataFrame([(stop,)], TICKS))
        number += 1
    store.write("ticks", number, spark.createDataFrame([(newest,)], TICKS))
    return base.unionByName(store.history("auto_picks", PREDICTIONS_SCHEMA, number))


def _plans(due: DataFrame, changes: DataFrame) -> list[tuple[datetime, datetime]]:
    """First and last moment of each plan; both inputs have a few rows for each fixture of a season at most."""
    scored: dict[int, set[datetime]] = defaultdict(set)
    for row in changes.join(due, changes["fixture_id"] == due["id"], "left_semi").filter("at IS NOT NULL").select("fixture_id", "at").distinct().collect():
        scored[row["fixture_id"]].add(row["at"])
    plans: list[tuple[datetime, datetime]] = []
    decided: list[tuple[int, datetime]] = []
    for fixture, at in sorted(((r["id"], r["at"]) for r in due.collect()), key=lambda r: r[1]):
        if not plans or any(since < time <= at for f, since in decided for time in scored[f]):
            plans.append((at, at))
            decided = []
        plans[-1] = (plans[-1][0], at)
        decided.append((fixture, at))
    return plans


# --------------------------------------------------------------------------
# Pick writes -> picks table
# --------------------------------------------------------------------------

def stream_predictions(spark: SparkSession, predictions: DataFrame, fixture_versions: DataFrame, source: str,
                       run_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream pick writes into the picks table, judged at their submission time.

    The first run lays the picks out by fixture. Each batch then rewrites the
    fixtures that it has accepted writes for, and no others. A write replaces a
    pick from the starting table, and an earlier write by (submitted_at, seq);
    so repeats, late arrivals and replays do not change the result. Refused
    writes are kept aside with their reason, see :func:`refused_writes`.
    """
    store = SnapshotStore(spark, f"{run_dir}/store")
    table = PartitionedTable(store, "picks", "fixture_id", PICK_STATE)
    if not store.committed("picks_keys"):
        table.write(START, predictions.select(*PREDICTIONS_SCHEMA.fieldNames(), F.lit(None).cast("long").alias("seq")))

    def process(batch: DataFrame, batch_id: int) -> None:
        judged = picks.replay_gate(batch.distinct(), fixture_versions).persist()
        store.write("rejects", batch_id, judged.filter(~F.col("accepted")).select(*REJECTS.fieldNames()))
        winners = picks.last_accepted(judged, "submitted_at")
        fixtures = [r["fixture_id"] for r in winners.select("fixture_id").distinct().collect()]
        if fixtures:
            fresh = picks.written_rows(winners, "submitted_at", "seq")
            held = table.read(START + 1 + batch_id, fixtures)
            order = F.struct(F.col("seq").isNotNull(), "updated_at", "seq")
            row = F.struct(*PICK_STATE.fieldNames())
            merged = held.unionByName(fresh).groupBy("user_id", "fixture_id").agg(F.max_by(row, order).alias("row"))
            table.write(START + 1 + batch_id, merged.select("row.*"))
        judged.unpersist()

    run_available(spark, source, "pick_attempts", process, f"{run_dir}/checkpoint", max_files_per_trigger)
    return table.read(max(store.committed("picks_keys")) + 1).select(*PREDICTIONS_SCHEMA.fieldNames())


def refused_writes(spark: SparkSession, run_dir: str) -> DataFrame:
    """Every refused pick write of a stream's runs with its reason, each once."""
    store = SnapshotStore(spark, f"{run_dir}/store")
    return store.history("rejects", REJECTS, max(store.committed("rejects"), default=-1)).distinct()


# --------------------------------------------------------------------------
# Delivery receipts -> reminder log
# --------------------------------------------------------------------------

def stream_reminders(spark: SparkSession, log: DataFrame, source: str, run_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream delivery receipts into the reminder log, one row per player and matchday.

    The successful deliveries seen so far are kept as (player, matchday,
    earliest sent_at); merging with ``min`` makes repeats, replays and a
    success after a failure harmless. Each batch writes the whole log: the
    starting one plus the delivered pairs that it does not hold yet.
    """
    store = SnapshotStore(spark, f"{run_dir}/store")

    def process(batch: DataFrame, batch_id: int) -> None:
        previous = store.latest("delivered", DELIVERED, before=batch_id)
        fresh = batch.filter(F.col("ok") == F.lit(True)).select(*DELIVERED.fieldNames())
        merged = fresh if previous is None else previous.unionByName(fresh)
        delivered = merged.groupBy("user_id", "matchday").agg(F.min("sent_at").alias("sent_at"))
        delivered = store.write("delivered", batch_id, delivered)
        store.write("reminder_log", batch_id, reminders.record_reminders(log, delivered.withColumn("ok", F.lit(True))))

    run_available(spark, source, "reminder_receipts", process, f"{run_dir}/checkpoint", max_files_per_trigger)
    latest = store.latest("reminder_log", DELIVERED)
    return log if latest is None else latest
