"""Entry control for picks: gate writes, merge them with last write winning, replay a write log.

Writes arrive as ``pick_attempts`` rows (``seq`` identifies a request; a
repeated delivery is an identical row). A write is accepted when the caller
owns it, the fixture is open and the pick is exactly H, D or A; the first
failing check is the refusal reason.

Scale notes: the fixture side of every join is the season dimension (open
fixtures or fixture versions), so the attempt log is never shuffled for it.
"Last write wins" is a grouped ``max`` of a (time, seq, pick) struct, which
Spark computes as a partial aggregate before the shuffle, so a player who
hammers one fixture does not become a single hot task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline import rules
from touchline.functions import clock
from touchline.operators import schedule
from touchline.operators.order_statistics import nearest_rank, values_at
from touchline.sources.tables import AUTO_REASONING, PREDICTION_COLUMNS

REASONS = ("not_owner", "closed", "bad_pick")


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """One row per request ``seq``.

    A repeated delivery is an identical row, so a row-level ``distinct`` (a hash
    aggregate on the row) is exact and avoids a sort-based ``first`` per column.
    """
    return attempts.distinct()


def refusal_reason(open_flag: Column) -> Column:
    """First failing check: ownership, then the lock, then the pick value."""
    owner = F.lower(F.col("actor_id"))
    return (
        F.when(owner.isNull() | (owner != F.lower(F.col("user_id"))), F.lit("not_owner"))
        .when(~F.coalesce(open_flag, F.lit(False)), F.lit("closed"))
        .when(~F.coalesce(F.col("pick").isin(*rules.OUTCOMES), F.lit(False)), F.lit("bad_pick"))
    )


def gate_predictions(attempts: DataFrame, fixtures: DataFrame, as_of: clock.AsOf) -> DataFrame:
    """Judge every write at batch time ``as_of``: accepted or refused with a reason.

    Unknown fixture ids are closed. ``user_id`` is returned lower-cased and the
    pick as received. Extra attempt columns (``received_at``,
    ``submitted_at``) are carried along for the merge.
    """
    open_ids = schedule.open_fixtures(fixtures, as_of).select(
        F.col("id").alias("fixture_id"), F.lit(True).alias("_open")
    )
    judged = distinct_attempts(attempts).join(open_ids, "fixture_id", "left")
    reason = refusal_reason(F.col("_open"))
    return judged.select(
        "seq",
        F.lower("user_id").alias("user_id"),
        "fixture_id",
        "pick",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        "submitted_at",
        "received_at",
    )


def rejections_by_reason(gated: DataFrame) -> DataFrame:
    """Refused writes counted per reason; reasons with no refusals have no row."""
    return gated.filter(~F.col("accepted")).groupBy("reason").agg(
        F.count(F.lit(1)).cast("long").alias("attempts")
    )


def last_accepted(gated: DataFrame, time_col: str) -> DataFrame:
    """The winning accepted write per (user, fixture): latest ``time_col``, ties highest seq."""
    win = F.max(F.struct(F.col(time_col).alias("t"), F.col("seq"), F.col("pick"))).alias("w")
    return gated.filter(F.col("accepted")).groupBy("user_id", "fixture_id").agg(win).select(
        "user_id", "fixture_id", F.col("w.pick").alias("pick"), F.col("w.t").alias(time_col),
        F.col("w.seq").alias("seq"),
    )


def apply_predictions(predictions: DataFrame, winners: DataFrame, time_col: str) -> DataFrame:
    """Merge winning writes into the picks table; nothing is deleted.

    A written key takes the write's pick and ``updated_at = time_col``; the row
    becomes a manual pick (source 'manual', no automatic reasoning) because a
    player's own write replaces whatever was there. Other rows are unchanged.
    """
    w = winners.select(
        "user_id", "fixture_id", F.col("pick").alias("_pick"), F.col(time_col).alias("_at")
    ).withColumn("_w", F.lit(True))
    merged = predictions.join(w, ["user_id", "fixture_id"], "full_outer")
    written = F.col("_w").isNotNull()
    return merged.select(
        "user_id",
        "fixture_id",
        F.when(written, F.col("_pick")).otherwise(F.col("pick")).alias("pick"),
        F.when(written, F.col("_at")).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(written, F.lit("manual")).otherwise(F.col("source")).alias("source"),
        F.when(written, F.lit(None).cast(AUTO_REASONING)).otherwise(F.col("auto_reasoning")).alias(
            "auto_reasoning"
        ),
    )


def written_rows(winners: DataFrame, time_col: str, *keep: str) -> DataFrame:
    """The picks-table rows of the winning writes (what :func:`apply_predictions` puts in place), with columns ``keep``."""
    return winners.select(
        "user_id", "fixture_id", "pick", F.col(time_col).alias("updated_at"),
        F.lit("manual").alias("source"), F.lit(None).cast(AUTO_REASONING).alias("auto_reasoning"), *keep,
    )


def version_ranges(fixture_versions: DataFrame) -> DataFrame:
    """Fixture status history as validity ranges ``[valid_from, valid_to)``.

    Rows equal in (id, valid_from) are copies and count once. The history is a
    small per-fixture dimension (a handful of rows per fixture).
    """
    versions = fixture_versions.distinct()
    nxt = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return versions.select(
        F.col("id").alias("fixture_id"), "valid_from", nxt.alias("valid_to"), "kickoff_utc", "status"
    )


def with_version(rows: DataFrame, at: str, fixture_versions: DataFrame) -> DataFrame:
    """``rows`` with ``kickoff_utc`` and ``status`` of their fixture as it stood at the time in column ``at``.

    Both are null before the fixture's first version. An as-of join: an equi-join on
    fixture id plus a range predicate. The history is a per-fixture dimension that
    Catalyst broadcasts while it is small.
    """
    ranges = version_ranges(fixture_versions)
    holds = (
        (rows["fixture_id"] == ranges["fixture_id"])
        & (ranges["valid_from"] <= rows[at])
        & (ranges["valid_to"].isNull() | (rows[at] < ranges["valid_to"]))
    )
    return rows.join(ranges, holds, "left").select(*(rows[c] for c in rows.columns), ranges["kickoff_utc"], ranges["status"])


def replay_gate(attempts: DataFrame, fixture_versions: DataFrame) -> DataFrame:
    """Judge every write against the fixture as it stood at its ``submitted_at``.

    Postponing closes a fixture and re-dating reopens it; a write with no version
    at that time is closed. Arrival time plays no part.
    """
    open_ = F.col("status").isin(*rules.PRE_MATCH) & (F.col("kickoff_utc") - F.lit(rules.PICK_LOCK) > F.col("submitted_at"))
    judged = with_version(attempts, "submitted_at", fixture_versions).withColumn("_open", open_)
    reason = refusal_reason(F.col("_open"))
    return judged.select(
        "seq", F.lower("user_id").alias("user_id"), "fixture_id", "pick",
        reason.isNull().alias("accepted"), reason.alias("reason"), "submitted_at", "received_at",
    )


def replay_predictions(attempts: DataFrame, fixture_versions: DataFrame) -> DataFrame:
    """The winning accepted write per (user, fixture) when the log is replayed by submission time."""
    return last_accepted(replay_gate(attempts, fixture_versions), "submitted_at").select(
        "user_id", "fixture_id", "pick", "submitted_at", "seq"
    )


def visible_predictions(predictions: DataFrame, fixtures: DataFrame, viewer: DataFrame | None,
                        as_of: clock.AsOf) -> DataFrame:
    """Picks a viewer may see: their own, plus everyone's on fixtures that are not open.

    ``viewer`` is a one-row frame with column ``id`` (None for an anonymous
    viewer). Unknown fixture ids count as not open.
    """
    open_ids = schedule.open_fixtures(fixtures, as_of).select(
        F.col("id").alias("fixture_id"), F.lit(True).alias("_open")
    )
    df = predictions.select("user_id", "fixture_id", "pick").join(open_ids, "fixture_id", "left")
    hidden = F.coalesce(F.col("_open"), F.lit(False))
    if viewer is None:
        return df.filter(~hidden).select("user_id", "fixture_id", "pick")
    v = F.broadcast(viewer.select(F.col("id").alias("_viewer")).limit(1))
    return df.join(v, how="left").filter(
        ~hidden | (F.col("user_id") == F.col("_viewer"))
    ).select("user_id", "fixture_id", "pick")


def typed_predictions(predictions: DataFrame) -> DataFrame:
    """The picks table in its declared column order (defaults applied by the typed scan)."""
    return predictions.select(*PREDICTION_COLUMNS)


def write_latency(attempts: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Per fixture, how long pick writes take to arrive and how far past the lock they still count.

    Every request counts once, accepted or not. ``window_seconds`` is how long
    after the lock the last write arrived that was submitted before it: a stream
    that judges writes by submission time must wait that long. Counts around the
    lock are null for unknown fixtures.
    """
    micros = F.unix_micros("received_at") - F.unix_micros("submitted_at")
    writes = distinct_attempts(attempts).select("fixture_id", "submitted_at", "received_at", micros.alias("micros"))
    locks = fixtures.select(F.col("id").alias("fixture_id"), (F.col("kickoff_utc") - F.lit(rules.PICK_LOCK)).alias("lock"))
    late = F.col("received_at") >= F.col("lock")
    kept = late & (F.col("submitted_at") < F.col("lock"))
    known = lambda condition: F.when(F.max("lock").isNotNull(), F.count_if(condition))
    waited = (F.unix_micros("received_at") - F.unix_micros("lock")) / 1_000_000
    totals = writes.join(locks, "fixture_id", "left").groupBy("fixture_id").agg(
        F.count("*").alias("writes"),
        (F.max("micros") / 1_000_000).alias("max_seconds"),
        known(late).alias("after_lock"),
        known(kept).alias("in_time"),
        F.max(F.when(kept, waited)).alias("window_seconds"),
    )
    ranked = values_at(writes, "fixture_id", "micros", {"median": nearest_rank("0.5"), "p99": nearest_rank("0.99")})
    return totals.join(ranked, "fixture_id").select(
        "fixture_id", "writes", (F.col("median") / 1_000_000).alias("median_seconds"), (F.col("p99") / 1_000_000).alias("p99_seconds"),
        "max_seconds", "after_lock", "in_time", "window_seconds",
    )


#: Writes within this time of each other count as one burst.
BURST = timedelta(seconds=60)
#: A caller's writes are counted in slices of time, so that a busy caller is shared among tasks.
SLICE = timedelta(minutes=10)


def write_bursts(attempts: DataFrame) -> DataFrame:
    """Per caller, how many picks were written, for whom, and the most within any 60 seconds.

    A burst may start at any write. Each slice of time also sees the first writes
    of the next one, so no burst is cut; writes of the same instant are counted
    together first. Anonymous writes are left out. Nobody is judged here.
    """
    writes = distinct_attempts(attempts).filter("actor_id IS NOT NULL").select(
        F.lower("actor_id").alias("actor_id"), "fixture_id", F.lower("user_id").alias("owner"), F.unix_micros("submitted_at").alias("at")
    )
    burst, width = (delta // timedelta(microseconds=1) for delta in (BURST, SLICE))
    counted = writes.groupBy("actor_id", "at").agg(F.count("*").alias("n")).withColumn("slice", F.floor(F.col("at") / width))
    early = counted.filter(F.pmod("at", F.lit(width)) < burst).withColumn("slice", F.col("slice") - 1)
    ahead = Window.partitionBy("actor_id", "slice").orderBy("at").rangeBetween(0, burst - 1)
    spans = counted.withColumn("starts", F.lit(True)).unionByName(early.withColumn("starts", F.lit(False)))
    spans = spans.withColumn("writes", F.sum("n").over(ahead)).filter("starts")
    densest = spans.groupBy("actor_id").agg(F.max(F.struct("writes", (-F.col("at")).alias("before"))).alias("burst"))
    totals = writes.groupBy("actor_id").agg(
        F.count("*").alias("writes"), F.count_distinct("fixture_id").alias("fixtures"), F.count_distinct("owner").alias("owners")
    )
    return totals.join(densest, "actor_id").select(
        "actor_id", "writes", "fixtures", "owners", F.col("burst.writes").alias("burst_writes"), F.timestamp_micros(-F.col("burst.before")).alias("burst_start")
    )
