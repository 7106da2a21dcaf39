"""Fixture-level filters and lookups: what is open, due, next or current.

"Open" has three meanings in the contest and they stay separate here:
picks are accepted until the lock (:func:`open_fixtures`), reminders target the
lowest pre-match matchday regardless of the clock (:func:`current_matchday`),
and the countdown runs to the next pre-match kickoff (:func:`next_kickoff`).
Every time comparison is against a literal built from ``as_of`` so that it
pushes down to the Parquet scan of the fixture store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import rules
from touchline.functions import clock, scoring


def is_pre_match(status: Column | None = None) -> Column:
    """Status exactly SCHEDULED or TIMED (case-sensitive)."""
    return (F.col("status") if status is None else status).isin(*rules.PRE_MATCH)


def is_open(as_of: clock.AsOf) -> Column:
    """Pre-match and the lock (kickoff minus two hours) strictly after ``as_of``."""
    return is_pre_match() & (F.col("kickoff_utc") > clock.at(as_of, rules.PICK_LOCK))


def open_fixtures(fixtures: DataFrame, as_of: clock.AsOf) -> DataFrame:
    """Fixtures that still accept picks at ``as_of``."""
    return fixtures.filter(is_open(as_of)).select("id", "matchday", "kickoff_utc")


def is_due_for_freeze(as_of: clock.AsOf) -> Column:
    return (
        is_pre_match()
        & F.col("home_odds").isNull()
        & (F.col("kickoff_utc") > clock.at(as_of))
        & (F.col("kickoff_utc") <= clock.at(as_of, rules.FREEZE_WINDOW))
    )


def due_for_freeze(fixtures: DataFrame, as_of: clock.AsOf) -> DataFrame:
    """Pre-match fixtures inside the next 24 hours whose final odds are not frozen yet.

    Only ``home_odds`` is tested: a row with a home price is never due again.
    """
    return fixtures.filter(is_due_for_freeze(as_of)).select("id", "home_team", "away_team", "kickoff_utc")


def is_due_for_preview(as_of: clock.AsOf) -> Column:
    stamp = F.col("preview_synced_at")
    return (
        is_pre_match()
        & (F.col("kickoff_utc") > clock.at(as_of, rules.FREEZE_WINDOW))
        & F.col("home_odds").isNull()
        & (stamp.isNull() | (stamp < clock.at(as_of, -rules.PREVIEW_REFRESH)))
    )


def due_for_preview(fixtures: DataFrame, as_of: clock.AsOf) -> DataFrame:
    """Fixtures more than a day out whose preview odds are missing or over four hours old."""
    return fixtures.filter(is_due_for_preview(as_of)).select(
        "id", "home_team", "away_team", "preview_synced_at"
    )


def auto_pickable_fixtures(fixtures: DataFrame, as_of: clock.AsOf) -> DataFrame:
    """Open fixtures with all three final odds; preview odds never qualify."""
    return fixtures.filter(
        is_open(as_of)
        & F.col("home_odds").isNotNull()
        & F.col("draw_odds").isNotNull()
        & F.col("away_odds").isNotNull()
    ).select("id", "home_odds", "draw_odds", "away_odds")


def current_matchday(fixtures: DataFrame) -> DataFrame:
    """The lowest matchday among pre-match fixtures, ignoring the clock.

    One row, or no row when no pre-match fixture has a matchday.
    """
    return (
        fixtures.filter(is_pre_match() & F.col("matchday").isNotNull())
        .agg(F.min("matchday").alias("matchday"))
        .filter(F.col("matchday").isNotNull())
    )


def next_kickoff(fixtures: DataFrame, as_of: clock.AsOf) -> DataFrame:
    """The earliest pre-match kickoff after ``as_of`` and the whole days, hours and minutes left."""
    seconds = F.floor((clock.micros("kickoff_utc") - F.lit(clock.epoch_micros(as_of))) / F.lit(1_000_000))
    return (
        fixtures.filter(is_pre_match() & (F.col("kickoff_utc") > clock.at(as_of)))
        .select("id", "kickoff_utc")
        .orderBy("kickoff_utc", "id")
        .limit(1)
        .withColumn("_s", seconds)
        .select(
            "id",
            "kickoff_utc",
            F.floor(F.col("_s") / 86400).cast("int").alias("days"),
            F.pmod(F.floor(F.col("_s") / 3600), F.lit(24)).cast("int").alias("hours"),
            F.pmod(F.floor(F.col("_s") / 60), F.lit(60)).cast("int").alias("minutes"),
        )
    )


def points_on_offer(fixtures: DataFrame) -> DataFrame:
    """Points a correct pick would earn per fixture and outcome.

    Each outcome uses its final price, else its preview price (an estimate),
    else the flat points (an estimate). Preview odds never feed real scoring.
    """
    per_outcome = []
    for label, final, preview in (
        ("H", "home_odds", "preview_home_odds"),
        ("D", "draw_odds", "preview_draw_odds"),
        ("A", "away_odds", "preview_away_odds"),
    ):
        basis = (
            F.when(F.col(final).isNotNull(), F.lit("final"))
            .when(F.col(preview).isNotNull(), F.lit("preview"))
            .otherwise(F.lit("flat"))
        )
        points = F.coalesce(
            scoring.price_points(F.col(final)),
            scoring.price_points(F.col(preview)),
            scoring.flat_points(F.lit(label)),
        )
        per_outcome.append(F.struct(F.lit(label).alias("outcome"), points.alias("points"), basis.alias("basis")))
    return (
        fixtures.select(F.col("id").alias("fixture_id"), F.inline(F.array(*per_outcome)))
        .withColumn("estimate", F.col("basis") != "final")
        .select("fixture_id", "outcome", F.col("points").cast("int"), "basis", "estimate")
    )


def sync_health(fixtures: DataFrame, as_of: clock.AsOf) -> DataFrame:
    """Fixture count, last sync, data age in rounded seconds and the too-soon and stale flags."""
    age_micros = F.lit(clock.epoch_micros(as_of)) - clock.micros("last_sync")
    age = F.round(age_micros.cast("decimal(20,0)") / F.lit(1_000_000), 0)
    age_seconds = F.coalesce(age.cast("int"), F.lit(rules.NEVER_SYNCED_AGE_SECONDS))
    return (
        fixtures.agg(F.count(F.lit(1)).alias("fixtures"), F.max("synced_at").alias("last_sync"))
        .withColumn("age_seconds", age_seconds)
        .withColumn("too_soon", F.col("age_seconds") < rules.MIN_SYNC_INTERVAL_SECONDS)
        .withColumn("stale", F.col("age_seconds") > rules.STALE_AFTER_SECONDS)
        .select("fixtures", "last_sync", "age_seconds", "too_soon", "stale")
    )
