"""Scheduled ticks composed from the operators: automatic picks, reminders, pick submission.

Each tick returns the new table(s) plus its counters or rejects; the caller
writes them as new snapshots. Early exits are decided on the driver from
scalars only (is there an open priced fixture, an opted-in player, a quota, a
current matchday); nothing whole is collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import clock
from touchline.operators import autopick, picks, reminders, schedule
from touchline.sources import feeds
from touchline.sources.tables import PREDICTION_COLUMNS


@dataclass
class AutoPickRun:
    """The new picks table, the rows it appends, the decisions and the run's counters."""

    predictions: DataFrame
    added: DataFrame
    choices: DataFrame
    report: DataFrame


def auto_pick_tick(profiles: DataFrame, predictions: DataFrame, fixtures: DataFrame,
                   as_of: clock.AsOf, board: DataFrame | None = None) -> AutoPickRun:
    """Fill every missing opted-in pick on auto-pickable fixtures; never replace a pick.

    Probabilities are computed per fixture before pairing; pressure comes from
    the leaderboard (``board``, computed when not supplied). With no
    auto-pickable fixture or no opted-in player nothing is added. A rerun on
    the output adds nothing, because every written pair is no longer missing.
    """
    players = autopick.opted_in_profiles(profiles)
    pickable = schedule.auto_pickable_fixtures(fixtures, as_of)
    pairs = autopick.missing_picks(players, pickable, predictions)
    probs = autopick.implied_probabilities(pickable)
    if pickable.isEmpty() or players.isEmpty():
        # Nothing can be written: skip the leaderboard that pressure would need.
        pressure = players.select("id", F.lit(0).alias("pressure")).limit(0)
    else:
        if board is None:
            board = autopick.board_for_pressure(profiles, predictions, fixtures)
        pressure = autopick.leader_pressure(players, board)
    choices = autopick.choose_picks(pairs, probs, players, pressure)
    added = autopick.auto_pick_rows(choices, clock.at(as_of))
    new_predictions = predictions.select(*PREDICTION_COLUMNS).unionByName(added)
    report = (
        players.agg(F.count(F.lit(1)).cast("long").alias("opted_in"))
        .crossJoin(pickable.agg(F.count(F.lit(1)).cast("long").alias("open_fixtures")))
        .crossJoin(pairs.agg(F.count(F.lit(1)).cast("long").alias("candidates")))
        .crossJoin(choices.agg(F.count(F.lit(1)).cast("long").alias("written")))
    )
    return AutoPickRun(new_predictions, added, choices, report)


def reminder_tick(profiles: DataFrame, signups: DataFrame, predictions: DataFrame, fixtures: DataFrame,
                  log: DataFrame, payloads: DataFrame) -> DataFrame:
    """One daily reminder run: the outbox for at most ``quota`` players of the current matchday.

    The quota is read from the newest mail-account response. When it is null or
    not positive, or no pre-match matchday exists, the outbox is empty. Players
    beyond the quota wait for a later run.
    """
    newest = feeds.newest_payload(payloads, "mail_account")
    quota_row = feeds.send_quota(newest).select("quota").first()
    quota = None if quota_row is None else quota_row["quota"]
    matchday = schedule.current_matchday(fixtures)
    if quota is None or quota <= 0:
        matchday = matchday.limit(0)
        quota = 0
    candidates = reminders.reminder_candidates(
        profiles, signups, predictions, fixtures, log, matchday, limit=quota
    )
    return reminders.reminder_outbox(candidates)


def reminder_backlog(profiles: DataFrame, signups: DataFrame, predictions: DataFrame, fixtures: DataFrame,
                     log: DataFrame, payloads: DataFrame) -> DataFrame:
    """How many players the current matchday still owes a reminder, against the send quota.

    One row for the current matchday (none without one): ``owed`` players are
    eligible now, the newest quota lets ``sendable`` of them go in the next run
    and ``waiting`` wait; ``runs_to_drain`` is how many runs of that size clear
    the backlog (null when nothing can be sent). The count is a distributed
    aggregate over the eligible players, never a collected list.
    """
    matchday = schedule.current_matchday(fixtures)
    owed = reminders.reminder_candidates(
        profiles, signups, predictions, fixtures, log, matchday, limit=None
    ).agg(F.count(F.lit(1)).cast("long").alias("owed"))
    quota = feeds.send_quota(feeds.newest_payload(payloads, "mail_account")).select(
        F.greatest(F.coalesce(F.col("quota"), F.lit(0)), F.lit(0)).cast("long").alias("quota")
    )
    quota = quota.unionByName(quota.sparkSession.range(1).select(F.lit(0).cast("long").alias("quota"))).agg(
        F.max("quota").alias("quota")
    )
    sendable = F.least(F.col("owed"), F.col("quota"))
    return (
        matchday.crossJoin(owed).crossJoin(quota)
        .select(
            "matchday", "owed", "quota", sendable.alias("sendable"), (F.col("owed") - sendable).alias("waiting"),
            F.when(F.col("quota") > 0, F.ceil(F.col("owed") / F.col("quota"))).cast("long").alias("runs_to_drain"),
        )
    )


@dataclass
class Submission:
    """The merged picks table and the refused writes."""

    predictions: DataFrame
    rejects: DataFrame


def submit_picks(predictions: DataFrame, attempts: DataFrame, fixtures: DataFrame,
                 as_of: clock.AsOf) -> Submission:
    """Gate received writes at ``as_of``, set refusals aside, merge accepted picks.

    For a key with several accepted writes the one received last wins (ties
    highest seq); ``updated_at`` is its arrival time. Nothing is deleted.
    """
    gated = picks.gate_predictions(attempts, fixtures, as_of)
    winners = picks.last_accepted(gated, "received_at")
    merged = picks.apply_predictions(predictions, winners, "received_at")
    rejects = gated.filter(~F.col("accepted")).select("seq", "user_id", "fixture_id", "pick", "reason")
    return Submission(merged, rejects)
