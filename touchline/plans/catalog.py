"""Make the contest store queryable from Spark SQL by name.

Registers the tables and the leaderboard as temporary views and defines the
contest's read functions as SQL functions (no Python UDFs, so every call stays
inside Catalyst and whole-stage code generation):

* ``score(pick, home_score, away_score, home_odds, draw_odds, away_odds)``: points of one pick.
* ``fixture_is_open(fixture_id)``: whether the fixture still accepts picks.
* ``phone_is_taken(phone)``: whether a registered player holds the phone exactly.
* ``sync_age_seconds()``: data age of the fixture store (999999 when empty).
* ``get_leaderboard()``: the board as a table function.
* ``reminder_candidates(matchday, most)``: players to remind for a matchday, the
  longest registered first, up to ``most``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import rules
from touchline.functions import clock, scoring
from touchline.operators import standings

# What the points of a pick depend on.
_PICK = {
    "pick": "STRING", "home_score": "INT", "away_score": "INT",
    "home_odds": "DECIMAL(12,6)", "draw_odds": "DECIMAL(12,6)", "away_odds": "DECIMAL(12,6)",
}
_PRE_MATCH = ", ".join(f"'{s}'" for s in rules.PRE_MATCH)


def _as_sql(spark: SparkSession, value: Column, parameters: str) -> str:
    """The SQL text of a column expression over ``parameters``, so that a rule is defined once for both."""
    typed = spark.createDataFrame([], parameters).select(value)
    return typed._jdf.queryExecution().analyzed().expressions().head().child().sql()


def register_sql(spark: SparkSession, profiles: DataFrame, fixtures: DataFrame, predictions: DataFrame,
                 reminder_log: DataFrame, users: DataFrame, as_of: clock.AsOf) -> None:
    """Register views and SQL functions over the given tables, evaluated at ``as_of``."""
    views = {
        "profiles": profiles, "fixtures": fixtures, "predictions": predictions,
        "reminder_log": reminder_log, "users": users,
        "leaderboard": standings.leaderboard(profiles, predictions, fixtures, ordered=False),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    lock_micros = clock.epoch_micros(clock.to_utc(as_of) + rules.PICK_LOCK)
    now_micros = clock.epoch_micros(as_of)
    pick = ", ".join(f"{name} {kind}" for name, kind in _PICK.items())
    statements = [
        f"""CREATE OR REPLACE TEMPORARY FUNCTION score({pick}) RETURNS INT
            RETURN {_as_sql(spark, scoring.pick_points(*map(F.col, _PICK)), pick)}""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION fixture_is_open(fixture_id BIGINT)
            RETURNS BOOLEAN
            RETURN EXISTS (SELECT 1 FROM fixtures f WHERE f.id = fixture_id AND f.status IN ({_PRE_MATCH})
                           AND f.kickoff_utc > timestamp_micros({lock_micros}))""",
        """CREATE OR REPLACE TEMPORARY FUNCTION phone_is_taken(candidate STRING)
            RETURNS BOOLEAN
            RETURN EXISTS (SELECT 1 FROM profiles p WHERE p.phone = candidate)""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION sync_age_seconds()
            RETURNS INT
            RETURN (SELECT coalesce(CAST(round(CAST({now_micros} - unix_micros(max(synced_at)) AS DECIMAL(20, 0))
                                               / 1000000, 0) AS INT), {rules.NEVER_SYNCED_AGE_SECONDS})
                    FROM fixtures)""",
        """CREATE OR REPLACE TEMPORARY FUNCTION get_leaderboard()
            RETURNS TABLE (user_id STRING, full_name STRING, points BIGINT, correct_picks BIGINT,
                           matches_predicted BIGINT, matches_completed BIGINT, participation_pct DOUBLE,
                           eligible BOOLEAN, rank BIGINT)
            RETURN SELECT user_id, full_name, points, correct_picks, matches_predicted, matches_completed,
                          participation_pct, eligible, rank FROM leaderboard""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION reminder_candidates(target_matchday INT, most INT DEFAULT {rules.REMINDER_LIMIT})
            RETURNS TABLE (user_id STRING, email STRING, full_name STRING, created_at TIMESTAMP)
            RETURN SELECT id, email, full_name, created_at
                   FROM (SELECT p.id, u.email, p.full_name, p.created_at,
                                row_number() OVER (ORDER BY p.created_at, p.id) AS place
                         FROM profiles p
                         JOIN users u ON u.id = p.id
                         LEFT ANTI JOIN (SELECT pr.user_id, f.matchday
                                         FROM predictions pr JOIN fixtures f ON f.id = pr.fixture_id) picked
                              ON picked.user_id = p.id AND picked.matchday = target_matchday
                         LEFT ANTI JOIN reminder_log l ON l.user_id = p.id AND l.matchday = target_matchday
                         WHERE NOT p.auto_predict_enabled)
                   WHERE place <= most""",
    ]
    for statement in statements:
        spark.sql(statement)
