"""Runnable jobs: each takes ``(spark, data_dir)`` and returns its result DataFrame.

``data_dir`` holds the contest store as ``<table>.parquet`` files. Jobs are
evaluated at ``as_of``: the argument when given, else the session setting
``touchline.as_of``, else :data:`DEFAULT_AS_OF`, the snapshot time of the
store these jobs are normally run against. Jobs that produce a new version of
a table write it whole and return it, and write any rejects or counters beside
it. With ``touchline.versions`` set to a folder, the next job reads that version;
otherwise it is a snapshot under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import rules
from touchline.functions import clock
from touchline.operators import (
    account_groups, autopick, fair_play, fixture_history, fixture_store, picks, players, quality, reminders, schedule,
    standings,
)
from touchline.plans import ticks
from touchline.plans.catch_up import catch_up
from touchline.plans.publish import publish, publish_version
from touchline.plans.sync import fixture_sync_tick as _sync_tick
from touchline.session import accept_repeated_json_keys, new_run_dir
from touchline.sources import feeds
from touchline.sources.tables import VERSIONS, Store
from touchline.streaming import streams
from touchline.streaming.reminder_outbox import ReminderTables
from touchline.streaming.reminder_outbox import stream_reminder_outbox as reminder_outbox_stream

DEFAULT_AS_OF = "2025-01-18 15:40:00"


def resolve_as_of(spark: SparkSession, as_of: clock.AsOf | None = None) -> clock.AsOf:
    if as_of is not None:
        return as_of
    return spark.conf.get("touchline.as_of", None) or DEFAULT_AS_OF


def _ctx(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None) -> tuple[Store, clock.AsOf]:
    accept_repeated_json_keys(spark)
    return Store(spark, data_dir), resolve_as_of(spark, as_of)


# --------------------------------------------------------------------------
# Standings
# --------------------------------------------------------------------------

def leaderboard(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Season standings for every registered player, ordered by rank then name."""
    s, _ = _ctx(spark, data_dir, as_of)
    return standings.leaderboard(s.profiles, s.predictions, s.fixtures)


def finished_picks(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Every pick with its finished fixture's score and final odds."""
    s, _ = _ctx(spark, data_dir, as_of)
    return standings.finished_picks(s.predictions, s.fixtures)


def score_picks(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Outcome, correctness and points of every finished pick."""
    s, _ = _ctx(spark, data_dir, as_of)
    return standings.scored_picks(s.predictions, s.fixtures)


def player_totals(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Points, correct picks and finished matches predicted per registered player."""
    s, _ = _ctx(spark, data_dir, as_of)
    return standings.player_totals(s.profiles, standings.scored_picks(s.predictions, s.fixtures))


def participation(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Participation percentage and prize eligibility per registered player."""
    s, _ = _ctx(spark, data_dir, as_of)
    totals = standings.player_totals(s.profiles, standings.scored_picks(s.predictions, s.fixtures))
    return standings.participation(totals, s.fixtures).select(
        "user_id", "matches_predicted", "matches_completed", "participation_pct", "eligible"
    )


def rank_players(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Competition rank of every registered player by points alone."""
    s, _ = _ctx(spark, data_dir, as_of)
    totals = standings.player_totals(s.profiles, standings.scored_picks(s.predictions, s.fixtures))
    return standings.rank_players(totals)


def matchday_standings(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Each player's points, running total and rank after every matchday."""
    s, _ = _ctx(spark, data_dir, as_of)
    return standings.matchday_standings(s.profiles, s.predictions, s.fixtures)


def prize_standings(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Top prize places among eligible players under the published tie-breakers."""
    s, _ = _ctx(spark, data_dir, as_of)
    return standings.prize_standings(s.profiles, s.predictions, s.fixtures)


def season_outlook(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """What each player can still reach by the season's end."""
    s, t = _ctx(spark, data_dir, as_of)
    return standings.season_outlook(s.profiles, s.predictions, s.fixtures, t)


def prize_review(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Everyone eligible for a prize in order, with the evidence to review before prizes are final."""
    s, _ = _ctx(spark, data_dir, as_of)
    return fair_play.prize_review(s.profiles, s.predictions, s.fixtures, s.fixture_versions, s.signups, s.pick_attempts)


def points_on_offer(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Points a correct pick would earn per fixture and outcome, with estimates marked."""
    s, _ = _ctx(spark, data_dir, as_of)
    return schedule.points_on_offer(s.fixtures)


# --------------------------------------------------------------------------
# Fixture schedule
# --------------------------------------------------------------------------

def open_fixtures(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Fixtures that still accept picks."""
    s, t = _ctx(spark, data_dir, as_of)
    return schedule.open_fixtures(s.fixtures, t)


def due_for_freeze(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Fixtures entering the 24-hour window whose final odds are not frozen yet."""
    s, t = _ctx(spark, data_dir, as_of)
    return schedule.due_for_freeze(s.fixtures, t)


def due_for_preview(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Fixtures more than a day out whose preview odds are missing or stale."""
    s, t = _ctx(spark, data_dir, as_of)
    return schedule.due_for_preview(s.fixtures, t)


def auto_pickable_fixtures(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Open fixtures with all three final odds."""
    s, t = _ctx(spark, data_dir, as_of)
    return schedule.auto_pickable_fixtures(s.fixtures, t)


def current_matchday(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """The reminder matchday: lowest matchday among pre-match fixtures."""
    s, _ = _ctx(spark, data_dir, as_of)
    return schedule.current_matchday(s.fixtures)


def next_kickoff(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """The next pre-match kickoff and the time left."""
    s, t = _ctx(spark, data_dir, as_of)
    return schedule.next_kickoff(s.fixtures, t)


def sync_health(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Fixture count, last sync, data age and the too-soon and stale flags."""
    s, t = _ctx(spark, data_dir, as_of)
    return schedule.sync_health(s.fixtures, t)


# --------------------------------------------------------------------------
# Feeds and the fixture store
# --------------------------------------------------------------------------

def parse_match_feed(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """The newest ok match payload as fixture rows."""
    s, t = _ctx(spark, data_dir, as_of)
    return feeds.parse_match_feed(feeds.require_matches(s.feed_payloads), t)


def fixture_timeline(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Every fixture's history of kickoff, status and score, from all landed match payloads."""
    s, _ = _ctx(spark, data_dir, as_of)
    return fixture_history.fixture_timeline(feeds.match_rows(feeds.distinct_payloads(s.feed_payloads, "matches", ok_only=True)))


def parse_odds_feed(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Prices per canonical team pair from the newest odds payload."""
    s, _ = _ctx(spark, data_dir, as_of)
    return feeds.parse_odds_feed(s.feed_payloads, s.team_aliases)


def canonical_teams(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Every team spelling of the odds feed with its canonical name."""
    s, _ = _ctx(spark, data_dir, as_of)
    return feeds.canonical_teams(s.feed_payloads, s.team_aliases)


def unmatched_team_names(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Odds-feed spellings that map to no club of the fixture store (aliases to add)."""
    s, _ = _ctx(spark, data_dir, as_of)
    return feeds.unmatched_team_names(s.feed_payloads, s.team_aliases, s.fixtures)


def latest_prices(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """The latest valid price of every team pair across the odds history."""
    s, _ = _ctx(spark, data_dir, as_of)
    return feeds.latest_prices(s.feed_payloads, s.team_aliases)


def match_prices(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Every fixture with the current feed prices of its team pair."""
    s, _ = _ctx(spark, data_dir, as_of)
    return fixture_store.match_prices(s.fixtures, feeds.parse_odds_feed(s.feed_payloads, s.team_aliases))


def upsert_fixtures(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """The fixture store merged with the newest match feed, written as a new snapshot."""
    s, t = _ctx(spark, data_dir, as_of)
    merged = fixture_store.upsert_fixtures(s.fixtures, feeds.parse_match_feed(feeds.require_matches(s.feed_payloads), t))
    return publish_version(merged, "fixtures")


def freeze_odds(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """The fixture store with final odds frozen on priced due fixtures, written as a new snapshot."""
    s, t = _ctx(spark, data_dir, as_of)
    prices = feeds.parse_odds_feed(s.feed_payloads, s.team_aliases)
    return publish_version(fixture_store.freeze_odds(s.fixtures, prices, t), "fixtures")


def refresh_preview_odds(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """The fixture store with preview odds refreshed on due fixtures, written as a new snapshot."""
    s, t = _ctx(spark, data_dir, as_of)
    prices = feeds.parse_odds_feed(s.feed_payloads, s.team_aliases)
    status = feeds.newest_odds_status(s.feed_payloads)
    return publish_version(fixture_store.refresh_preview_odds(s.fixtures, prices, t, status), "fixtures")


def _tick(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None):
    s, t = _ctx(spark, data_dir, as_of)
    return _sync_tick(s.fixtures, s.feed_payloads, s.team_aliases, t)


def fixture_sync_tick(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """One scheduled sync; writes the new fixture snapshot and its report, returns the fixtures."""
    tick = _tick(spark, data_dir, as_of)
    if not tick.ran:
        return tick.fixtures
    publish(tick.report, "sync_report")
    return publish_version(tick.fixtures, "fixtures")


def sync_report(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """The counters of one scheduled sync (all zero when the tick is skipped)."""
    return _tick(spark, data_dir, as_of).report


def job_run_summary(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Health of every named scheduler job from the run log."""
    s, t = _ctx(spark, data_dir, as_of)
    return quality.job_run_summary(s.job_runs, t)


def send_quota(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Remaining send quota per mail-account response."""
    s, _ = _ctx(spark, data_dir, as_of)
    return feeds.send_quota(s.feed_payloads)


def recent_runs(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """The ten newest runs of the fixture sync job."""
    s, _ = _ctx(spark, data_dir, as_of)
    return quality.recent_runs(s.job_runs, rules.FIXTURE_SYNC_JOB, 10)


# --------------------------------------------------------------------------
# Picks
# --------------------------------------------------------------------------

def gate_predictions(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Every received pick write judged at batch time."""
    s, t = _ctx(spark, data_dir, as_of)
    return picks.gate_predictions(s.pick_attempts, s.fixtures, t).select(
        "seq", "user_id", "fixture_id", "pick", "accepted", "reason"
    )


def attempt_rejections_by_reason(spark: SparkSession, data_dir: str,
                                 as_of: clock.AsOf | None = None) -> DataFrame:
    """Refused pick writes counted per reason."""
    s, t = _ctx(spark, data_dir, as_of)
    return picks.rejections_by_reason(picks.gate_predictions(s.pick_attempts, s.fixtures, t))


def submit_picks(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Gate and merge received writes; writes the rejects and the new picks table."""
    s, t = _ctx(spark, data_dir, as_of)
    result = ticks.submit_picks(s.predictions, s.pick_attempts, s.fixtures, t)
    publish(result.rejects, "pick_rejects")
    return publish_version(result.predictions, "predictions")


def pick_write_latency(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Per fixture, how late pick writes arrive, to size the replay window of the pick stream."""
    s, _ = _ctx(spark, data_dir, as_of)
    return picks.write_latency(s.pick_attempts, s.fixtures)


def pick_write_bursts(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Per caller, the most pick writes within any 60 seconds, to review scripted accounts."""
    s, _ = _ctx(spark, data_dir, as_of)
    return picks.write_bursts(s.pick_attempts)


def pick_lock_audit(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Stored picks that were written when their fixture was closed."""
    s, _ = _ctx(spark, data_dir, as_of)
    return fair_play.pick_lock_audit(s.predictions, s.fixtures, s.fixture_versions)


def matching_pick_sheets(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Pairs of players whose own picks agree on every fixture of a matchday."""
    s, _ = _ctx(spark, data_dir, as_of)
    return fair_play.matching_pick_sheets(s.predictions, s.fixtures)


def replay_predictions(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """The winning accepted write per player and fixture, judged at submission time."""
    s, _ = _ctx(spark, data_dir, as_of)
    return picks.replay_predictions(s.pick_attempts, s.fixture_versions)


def visible_predictions(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Picks visible to the longest-registered player."""
    s, t = _ctx(spark, data_dir, as_of)
    viewer = players.earliest_profile(s.profiles)
    return picks.visible_predictions(s.predictions, s.fixtures, viewer, t)


def typed_table_scan(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """The picks table read with its declared schema and column defaults."""
    s, _ = _ctx(spark, data_dir, as_of)
    return picks.typed_predictions(s.predictions)


# --------------------------------------------------------------------------
# Automatic picks
# --------------------------------------------------------------------------

def opted_in_profiles(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Players opted into automatic picks with their effective tier."""
    s, _ = _ctx(spark, data_dir, as_of)
    return autopick.opted_in_profiles(s.profiles)


def leader_pressure(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Gap to the leader and pressure level per opted-in player."""
    s, _ = _ctx(spark, data_dir, as_of)
    board = autopick.board_for_pressure(s.profiles, s.predictions, s.fixtures)
    return autopick.leader_pressure(autopick.opted_in_profiles(s.profiles), board)


def missing_picks(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Opted-in player and auto-pickable fixture pairs without a pick."""
    s, t = _ctx(spark, data_dir, as_of)
    return autopick.missing_picks(
        autopick.opted_in_profiles(s.profiles), schedule.auto_pickable_fixtures(s.fixtures, t), s.predictions
    )


def implied_probabilities(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Implied probabilities, favourite, runner-up and gap per priced fixture."""
    s, _ = _ctx(spark, data_dir, as_of)
    return autopick.implied_probabilities(s.fixtures)


def choose_picks(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """The automatic pick and its audit values for every missing pair."""
    s, t = _ctx(spark, data_dir, as_of)
    return ticks.auto_pick_tick(s.profiles, s.predictions, s.fixtures, t).choices


def auto_pick_tick(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """One automatic-pick run; writes its report and the new picks table."""
    s, t = _ctx(spark, data_dir, as_of)
    run = ticks.auto_pick_tick(s.profiles, s.predictions, s.fixtures, t)
    publish(run.report, "auto_pick_report")
    return publish_version(run.predictions, "predictions")


def auto_pick_report(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Counters of one automatic-pick run."""
    s, t = _ctx(spark, data_dir, as_of)
    return ticks.auto_pick_tick(s.profiles, s.predictions, s.fixtures, t).report


def auto_picks_per_user(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Automatic picks per player."""
    s, _ = _ctx(spark, data_dir, as_of)
    return autopick.auto_picks_per_user(s.predictions)


def auto_pick_backtest(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """What the automatic-pick policy would have earned each opted-in player, beside their real picks."""
    s, _ = _ctx(spark, data_dir, as_of)
    return autopick.backtest(s.profiles, s.predictions, s.fixtures)


# --------------------------------------------------------------------------
# Reminders
# --------------------------------------------------------------------------

def reminder_candidates(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Up to 300 players to remind for the current matchday, oldest accounts first."""
    s, _ = _ctx(spark, data_dir, as_of)
    return reminders.reminder_candidates(
        s.profiles, s.signups, s.predictions, s.fixtures, s.reminder_log, schedule.current_matchday(s.fixtures)
    ).select("user_id", "email", "full_name")


def reminder_outbox(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """One reminder message per candidate of the current matchday."""
    s, _ = _ctx(spark, data_dir, as_of)
    return reminders.reminder_outbox(reminders.reminder_candidates(
        s.profiles, s.signups, s.predictions, s.fixtures, s.reminder_log, schedule.current_matchday(s.fixtures)
    ))


def reminder_tick(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """One daily reminder run; writes the outbox keyed by player and matchday."""
    s, _ = _ctx(spark, data_dir, as_of)
    outbox = ticks.reminder_tick(s.profiles, s.signups, s.predictions, s.fixtures, s.reminder_log, s.feed_payloads)
    return publish(outbox, "reminder_outbox")


def reminder_backlog(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Players the current matchday still owes a reminder, against the newest send quota."""
    s, _ = _ctx(spark, data_dir, as_of)
    return ticks.reminder_backlog(s.profiles, s.signups, s.predictions, s.fixtures, s.reminder_log, s.feed_payloads)


def record_reminders(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """The reminder log with successful deliveries added; writes the new log."""
    s, _ = _ctx(spark, data_dir, as_of)
    return publish_version(reminders.record_reminders(s.reminder_log, s.reminder_receipts), "reminder_log")


def reminder_report(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Per matchday: players tried, reached and the first five failures."""
    s, _ = _ctx(spark, data_dir, as_of)
    return reminders.reminder_report(s.reminder_receipts)


def reminder_conversion(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Per matchday, how many reminded players then made a pick, and how soon."""
    s, _ = _ctx(spark, data_dir, as_of)
    return reminders.reminder_conversion(s.reminder_log, s.predictions, s.fixtures)


def reminders_per_matchday(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Reminders logged per matchday."""
    s, _ = _ctx(spark, data_dir, as_of)
    return reminders.reminders_per_matchday(s.reminder_log)


# --------------------------------------------------------------------------
# Players
# --------------------------------------------------------------------------

def validate_signups(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Every raw signup validated."""
    s, _ = _ctx(spark, data_dir, as_of)
    return players.validate_signups(s.signups).drop("created_at")


def signup_registration(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Register valid new signups; writes the rejects and the new profiles table."""
    s, _ = _ctx(spark, data_dir, as_of)
    result = players.register_profiles(s.profiles, s.signups)
    publish(result.rejects, "signup_rejects")
    table = publish_version(result.table, "profiles")
    result.release()
    return table


def phones_taken(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """For each phone typed at signup, whether a player already holds it."""
    s, _ = _ctx(spark, data_dir, as_of)
    return players.phones_taken(players.signup_phones(s.signups), s.profiles)


def validate_setting_changes(spark: SparkSession, data_dir: str,
                             as_of: clock.AsOf | None = None) -> DataFrame:
    """Every admin settings request validated."""
    s, _ = _ctx(spark, data_dir, as_of)
    return players.validate_setting_changes(s.setting_requests)


def setting_change_batch(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Apply valid settings changes; writes the rejects and the new profiles table."""
    s, _ = _ctx(spark, data_dir, as_of)
    result = players.apply_setting_changes(s.profiles, s.setting_requests)
    publish(result.rejects, "setting_rejects")
    return publish_version(result.table, "profiles")


def update_profiles(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Apply players' own edits; writes the refused edits and the new profiles table."""
    s, _ = _ctx(spark, data_dir, as_of)
    result = players.update_profiles(s.profiles, s.profile_edits)
    publish(result.rejects, "profile_rejects")
    return publish_version(result.table, "profiles")


def visible_profiles(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """The profile row visible to the longest-registered player: their own."""
    s, _ = _ctx(spark, data_dir, as_of)
    return players.visible_profiles(s.profiles, players.earliest_profile(s.profiles))


def duplicate_accounts(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Groups of accounts that share an email or phone, directly or through others."""
    s, _ = _ctx(spark, data_dir, as_of)
    return account_groups.duplicate_accounts(s.signups, s.profiles)


def current_ages(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Every player's current age."""
    s, t = _ctx(spark, data_dir, as_of)
    return players.current_ages(s.profiles, t)


def player_standings(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Admin lookup of settings and board row for every id named in settings requests."""
    s, _ = _ctx(spark, data_dir, as_of)
    board = standings.leaderboard(s.profiles, s.predictions, s.fixtures, ordered=False)
    return players.player_standings(players.requested_ids(s.setting_requests), s.profiles, board)


def account_cascade_delete(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Remove deleted accounts' rows; writes each table and returns kept and removed counts."""
    s, _ = _ctx(spark, data_dir, as_of)
    before = {"profiles": s.profiles, "predictions": s.predictions, "reminder_log": s.reminder_log}
    after = players.cascade_delete(before["profiles"], s.signups, before["predictions"], before["reminder_log"])
    counts = None
    for name in ("profiles", "predictions", "reminder_log"):
        kept = publish_version(getattr(after, name), name)
        row = (
            before[name].agg(F.count(F.lit(1)).alias("_all"))
            .crossJoin(kept.agg(F.count(F.lit(1)).alias("kept")))
            .select(F.lit(name).alias("table_name"), F.col("kept").cast("long"),
                    (F.col("_all") - F.col("kept")).cast("long").alias("removed"))
        )
        counts = row if counts is None else counts.unionByName(row)
    return counts


def constraint_violations(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Rows breaking each declared constraint; writes the quarantine of breaching rows."""
    s, _ = _ctx(spark, data_dir, as_of)
    found = quality.constraint_violations(s.profiles, s.signups, s.fixtures, s.predictions, s.reminder_log)
    quarantine = publish(found.quarantine, "quarantine")
    counts = quarantine.groupBy("table_name", "rule").agg(F.count(F.lit(1)).cast("long").alias("violations"))
    rules_df = spark.createDataFrame(quality.RULES, "table_name string, rule string")
    return rules_df.join(counts, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce("violations", F.lit(0)).cast("long").alias("violations")
    )


# --------------------------------------------------------------------------
# Streams over the landed tables
# --------------------------------------------------------------------------

def _landed(data_dir: str, table: str) -> str:
    """The landed files of ``table``, as a glob the file stream source can follow."""
    return f"{data_dir.rstrip('/')}/{table}*.parquet"


def stream_fixture_sync(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """The fixture store after streaming every landed payload onto it in fetch order."""
    s, _ = _ctx(spark, data_dir, as_of)
    return streams.stream_fixture_sync(
        spark, s.fixtures, s.team_aliases, _landed(data_dir, "feed_payloads"), new_run_dir(spark, "stream_fixture_sync")
    )


def stream_leaderboard(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """The standings republished after streaming every landed payload."""
    s, _ = _ctx(spark, data_dir, as_of)
    return streams.stream_leaderboard(
        spark, s.profiles, s.predictions, s.fixtures, s.team_aliases, _landed(data_dir, "feed_payloads"),
        new_run_dir(spark, "stream_leaderboard"),
    )


def stream_auto_picks(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """The picks table after running the automatic-pick tick on every streamed batch of payloads."""
    s, _ = _ctx(spark, data_dir, as_of)
    return streams.stream_auto_picks(
        spark, s.profiles, s.predictions, s.fixtures, s.team_aliases, _landed(data_dir, "feed_payloads"),
        new_run_dir(spark, "stream_auto_picks"),
    )


def stream_predictions(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """The picks table after streaming every received pick write, judged at submission time."""
    s, _ = _ctx(spark, data_dir, as_of)
    return streams.stream_predictions(
        spark, s.predictions, s.fixture_versions, _landed(data_dir, "pick_attempts"),
        new_run_dir(spark, "stream_predictions"),
    )


def stream_reminders(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """The reminder log after streaming every delivery receipt."""
    s, _ = _ctx(spark, data_dir, as_of)
    return streams.stream_reminders(
        spark, s.reminder_log, _landed(data_dir, "reminder_receipts"), new_run_dir(spark, "stream_reminders")
    )


def stream_reminder_outbox(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """The messages that streamed quota readings send; writes the new reminder log."""
    s, _ = _ctx(spark, data_dir, as_of)
    tables = ReminderTables(s.profiles, s.signups, s.predictions, s.fixtures, s.reminder_log)
    outbox, log = reminder_outbox_stream(
        spark, tables, _landed(data_dir, "feed_payloads"), _landed(data_dir, "reminder_receipts"),
        new_run_dir(spark, "stream_reminder_outbox"),
    )
    publish_version(log, "reminder_log")
    return outbox.select("user_id", "payload_id", "matchday", "recipient", "greeting_name")


def contest_catch_up(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """The picks after everything received since the export is applied; writes profiles, fixtures, picks and refusals.

    With ``touchline.versions`` set, the next run goes on from there and applies new input only.
    """
    s, t = _ctx(spark, data_dir, as_of)
    versions = spark.conf.get(VERSIONS, None)
    folder = f"{versions.rstrip('/')}/catch-up" if versions else new_run_dir(spark, "catch-up")
    found = catch_up(s, lambda table: _landed(data_dir, table), folder, t)
    publish_version(found.profiles, "profiles")
    publish_version(found.fixtures, "fixtures")
    publish(found.refused, "refused_input")
    return publish_version(found.predictions, "predictions")


# --------------------------------------------------------------------------
# SQL access
# --------------------------------------------------------------------------

def sql_catalog(spark: SparkSession, data_dir: str, as_of: clock.AsOf | None = None) -> DataFrame:
    """Register the store, the leaderboard and the read functions for SQL; returns the board via SQL."""
    from touchline.plans.catalog import register_sql

    s, t = _ctx(spark, data_dir, as_of)
    register_sql(spark, s.profiles, s.fixtures, s.predictions, s.reminder_log, s.signups, t)
    return spark.sql("SELECT * FROM get_leaderboard()")
