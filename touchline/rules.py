"""Contest rules: the constants every operator shares.

The values are the published contest rules and the feed-sync limits; they are
kept in one place so a rule change is a one-line edit.
"""

from __future__ import annotations

from datetime import timedelta

# Fixture statuses. Pre-match fixtures can still open for picks; live ones are
# being played; only finished ones score. Anything else neither opens nor scores.
PRE_MATCH = ("SCHEDULED", "TIMED")
LIVE = ("IN_PLAY", "PAUSED")
FINISHED = "FINISHED"

# The three outcomes, in the order used to break probability ties.
OUTCOMES = ("H", "D", "A")

# Picks lock two hours before kickoff; final odds freeze inside the last day;
# preview odds are refreshed at most every four hours.
PICK_LOCK = timedelta(hours=2)
FREEZE_WINDOW = timedelta(hours=24)
PREVIEW_REFRESH = timedelta(hours=4)

# Points for a correct pick: twice the picked outcome's final price, rounded
# half up and clamped to [4, 10]; without a price, 6 for a draw and 5 for a win.
POINTS_MULTIPLIER = 2
POINTS_FLOOR = 4
POINTS_CEILING = 10
FLAT_WIN_POINTS = 5
FLAT_DRAW_POINTS = 6

# Prize eligibility: at least 75 % of finished fixtures predicted (3 of 4).
ELIGIBLE_NUMERATOR = 3
ELIGIBLE_DENOMINATOR = 4
PRIZE_PLACES = 3

# Automatic picks: risk-tier weights, pressure bands on the gap to the leader,
# and the runner-up thresholds of the decision table.
TIER_WEIGHTS = {"conservative": 0, "balanced": 1, "aggressive": 2}
DEFAULT_TIER = "balanced"
PRESSURE_CALM_GAP = 5
PRESSURE_CHASE_GAP = 20
RUNNER_UP_MIN_PROBABILITY = 0.22
RUNNER_UP_MAX_GAP = 0.30
COIN_FLIP_MAX_GAP = 0.12

# Reminders: default audience size and the quota assumed for a plan with no
# daily send limit.
REMINDER_LIMIT = 300
UNCAPPED_SEND_QUOTA = 100_000

# Feed sync: minimum interval between syncs, staleness threshold and the age
# reported when the store has never been synced (all in seconds).
MIN_SYNC_INTERVAL_SECONDS = 60
STALE_AFTER_SECONDS = 1200
NEVER_SYNCED_AGE_SECONDS = 999_999

# Name of the scheduled feed-sync job in the scheduler's run log.
FIXTURE_SYNC_JOB = "fixture-sync"

# Scheduled jobs and their cadence in seconds: feed sync every 5 minutes,
# automatic picks every 3 hours, reminder mail once a day.
JOB_CADENCE_SECONDS = {"fixture-sync": 300, "autopick-run": 10_800, "reminder-mail": 86_400}
# A job is overdue when its last start is older than this many cadences.
OVERDUE_CADENCES = 2
