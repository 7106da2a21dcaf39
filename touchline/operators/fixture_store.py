"""Fixture-store mutations as pure functions: ``(store, changes) -> new store``.

Parquet has no in-place UPDATE or MERGE, so each writer returns the whole new
fixture table (one row per fixture id) and the caller writes it as a new
snapshot. The fixture table is a season-sized dimension; all joins here are
keyed by fixture id or by the ordered (home, away) team pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import clock
from touchline.operators import schedule
from touchline.sources.feeds import PRICE_COLUMNS
from touchline.sources.tables import FIXTURE_COLUMNS

FEED_COLUMNS = [
    "matchday", "kickoff_utc", "home_team", "away_team", "home_crest", "away_crest",
    "status", "home_score", "away_score", "synced_at",
]
ODDS_COLUMNS = ["home_odds", "draw_odds", "away_odds"]
PREVIEW_COLUMNS = ["preview_home_odds", "preview_draw_odds", "preview_away_odds"]


def upsert_fixtures(fixtures: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert parsed feed rows by id.

    For an incoming id every feed column takes the incoming value, nulls
    included; the six odds columns and ``preview_synced_at`` keep the stored
    values (null for a new id). Ids absent from ``incoming`` keep their row.
    Applying the same input twice gives the same table.
    """
    new = incoming.select("id", *[F.col(c).alias(f"_in_{c}") for c in FEED_COLUMNS]).withColumn(
        "_in", F.lit(True)
    )
    merged = fixtures.join(new, "id", "full_outer")
    present = F.col("_in").isNotNull()
    cols = []
    for c in FIXTURE_COLUMNS:
        if c == "id":
            cols.append(F.col("id"))
        elif c in FEED_COLUMNS:
            cols.append(F.when(present, F.col(f"_in_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return merged.select(*cols)


def match_prices(fixtures: DataFrame, prices: DataFrame) -> DataFrame:
    """Every fixture with the feed prices of its exact ordered (home, away) pair, or nulls."""
    return fixtures.select("id", "home_team", "away_team").join(
        prices.select("home_team", "away_team", *PRICE_COLUMNS), ["home_team", "away_team"], "left"
    ).select("id", "home_team", "away_team", *PRICE_COLUMNS)


def _with_prices(fixtures: DataFrame, prices: DataFrame) -> DataFrame:
    priced = prices.select(
        "home_team", "away_team", *[F.col(c).alias(f"_{c}") for c in PRICE_COLUMNS]
    ).withColumn("_priced", F.lit(True))
    return fixtures.join(priced, ["home_team", "away_team"], "left")


def freeze_odds(fixtures: DataFrame, prices: DataFrame, as_of: clock.AsOf) -> DataFrame:
    """Set final odds once on fixtures due for freezing that the feed prices.

    Unpriced due rows stay null and remain due; a row whose ``home_odds`` is
    already set never changes, so a later run with newer prices is a no-op.
    """
    df = _with_prices(fixtures, prices)
    hit = schedule.is_due_for_freeze(as_of) & F.col("_priced").isNotNull()
    cols = []
    for c in FIXTURE_COLUMNS:
        if c in ODDS_COLUMNS:
            price = f"_{PRICE_COLUMNS[ODDS_COLUMNS.index(c)]}"
            cols.append(F.when(hit, F.col(price)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def refresh_preview_odds(fixtures: DataFrame, prices: DataFrame, as_of: clock.AsOf,
                         odds_available: DataFrame | None = None) -> DataFrame:
    """Stamp every fixture due a preview and overwrite its preview odds with prices or nulls.

    An unpriced due fixture has its earlier preview erased. ``odds_available``
    is a one-row frame with boolean ``odds_ok``; when the odds feed failed
    (``odds_ok`` false or no row) the table is returned unchanged.
    """
    df = _with_prices(fixtures, prices)
    due = schedule.is_due_for_preview(as_of)
    if odds_available is not None:
        # A condition-free left join keeps every fixture even when the flag frame is empty.
        df = df.join(F.broadcast(odds_available.select("odds_ok").limit(1)), how="left")
        due = due & F.coalesce(F.col("odds_ok"), F.lit(False))
    cols = []
    for c in FIXTURE_COLUMNS:
        if c in PREVIEW_COLUMNS:
            price = f"_{PRICE_COLUMNS[PREVIEW_COLUMNS.index(c)]}"
            cols.append(F.when(due, F.col(price)).otherwise(F.col(c)).alias(c))
        elif c == "preview_synced_at":
            cols.append(F.when(due, clock.at(as_of)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)
