"""One scheduled feed sync: guard, parse and upsert the match feed, freeze final odds, refresh previews.

The guard is the only decision made on the driver: two scalars (the data age
and whether the newest match payload is usable) decide whether the tick runs.
Everything after it is one lazy plan whose result the caller writes as the new
fixture snapshot. A failed or missing odds payload never stops the fixture
update; it only leaves odds and previews as they were.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import rules
from touchline.functions import clock
from touchline.operators import fixture_store, schedule
from touchline.sources import feeds

REPORT_COLUMNS = [
    "synced", "live", "due_freeze", "matched_freeze", "preview_attempted", "preview_matched",
    "events", "priced_pairs",
]


@dataclass
class SyncTick:
    """Result of one tick: the new fixture table, its counters and whether it ran."""

    fixtures: DataFrame
    report: DataFrame
    ran: bool
    reason: str | None = None


def _zero_report(fixtures: DataFrame) -> DataFrame:
    spark = fixtures.sparkSession
    return spark.range(1).select(*[F.lit(0).cast("long").alias(c) for c in REPORT_COLUMNS])


def _count(df: DataFrame, name: str, cond=None) -> DataFrame:
    if cond is None:
        return df.agg(F.count(F.lit(1)).cast("long").alias(name))
    return df.agg(F.count_if(cond).cast("long").alias(name))


def guard(fixtures: DataFrame, payloads: DataFrame, as_of: clock.AsOf, force: bool = False) -> str | None:
    """Why the tick must not run (``too_soon``, ``matches_failed``, ``empty_matches``), or None."""
    if not force:
        health = schedule.sync_health(fixtures, as_of).first()
        if health is not None and health["too_soon"]:
            return "too_soon"
    newest = feeds.match_list(feeds.newest_payload(payloads, "matches"))
    info = newest.select("ok", F.size("matches").alias("n")).first()
    if info is None or not info["ok"]:
        return "matches_failed"
    if info["n"] is None or info["n"] <= 0:
        return "empty_matches"
    return None


def fixture_sync_tick(fixtures: DataFrame, payloads: DataFrame, aliases: DataFrame,
                      as_of: clock.AsOf, force: bool = False) -> SyncTick:
    """Run one sync tick over the newest match and odds payloads.

    Due rows for freezing and previews are both selected from the merged table;
    their sets are disjoint (inside versus beyond the 24-hour window), so the two
    writers compose. A second identical tick changes no final odds.
    """
    reason = guard(fixtures, payloads, as_of, force)
    if reason is not None:
        return SyncTick(fixtures, _zero_report(fixtures), False, reason)

    incoming = feeds.match_rows(feeds.newest_payload(payloads, "matches"), clock.at(as_of)).select(
        *feeds.MATCH_ROW_COLUMNS
    )
    merged = fixture_store.upsert_fixtures(fixtures, incoming)
    prices = feeds.parse_odds_feed(payloads, aliases)
    odds_status = feeds.newest_odds_status(payloads)
    frozen = fixture_store.freeze_odds(merged, prices, as_of)
    result = fixture_store.refresh_preview_odds(frozen, prices, as_of, odds_status)

    priced = fixture_store.match_prices(merged, prices).select("id", F.col("home_price").isNotNull().alias("p"))
    due_freeze = merged.filter(schedule.is_due_for_freeze(as_of)).select("id").join(priced, "id")
    due_preview = merged.filter(schedule.is_due_for_preview(as_of)).select("id").join(priced, "id")
    report = (
        _count(incoming, "synced")
        .crossJoin(_count(incoming, "live", F.col("status").isin(*rules.LIVE)))
        .crossJoin(due_freeze.agg(
            F.count(F.lit(1)).cast("long").alias("due_freeze"),
            F.count_if(F.col("p")).cast("long").alias("matched_freeze"),
        ))
        .crossJoin(due_preview.agg(
            F.count(F.lit(1)).cast("long").alias("preview_attempted"),
            F.count_if(F.col("p")).cast("long").alias("preview_matched"),
        ))
        .crossJoin(odds_status.agg(F.coalesce(F.sum("events"), F.lit(0)).cast("long").alias("events")))
        .crossJoin(_count(prices, "priced_pairs"))
        .select(*REPORT_COLUMNS)
    )
    return SyncTick(result, report, True)
