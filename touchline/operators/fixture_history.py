"""What the feed history did to each fixture: its states over time, frozen odds and previews.

Applying payloads one at a time in ``(fetched_at, payload_id)`` order only ever
touches one fixture at a time, so everything follows from each fixture's *spans*:
the states it was in, each valid from one payload to another. Prices meet the span
that held their team pair at their time, by an equi-join on the pair. Previews
depend on the stamp before them; they are folded over the list of odds payloads,
which is one short array for all fixtures.

Inputs are the parsed history: match rows keyed by ``payload_id``, the list of
ok odds payloads, and their per-pair prices, as in :class:`FeedHistory`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline import rules
from touchline.functions import scoring
from touchline.operators.fixture_store import FEED_COLUMNS, ODDS_COLUMNS, PREVIEW_COLUMNS
from touchline.sources.feeds import PRICE_COLUMNS
from touchline.sources.tables import FIXTURE_COLUMNS

_STATE = [c for c in FEED_COLUMNS if c != "synced_at"]


@dataclass
class FeedHistory:
    """The starting fixture store and every payload applied to it, in any order.

    ``match_rows``: rows of every ok, non-empty match payload (``payload_id,
    fetched_at, id`` and the feed columns). ``odds_payloads``: ``payload_id,
    fetched_at`` of every ok odds payload. ``odds_prices``: ``payload_id,
    home_team, away_team`` and the three prices, one row per priced pair.
    """

    fixtures: DataFrame
    match_rows: DataFrame
    odds_payloads: DataFrame
    odds_prices: DataFrame


def _order() -> Column:
    """Where a payload stands in the history."""
    return F.struct(F.col("fetched_at").alias("t"), F.col("payload_id").alias("p"))


def _holds(order: Column) -> Column:
    """Whether a span holds at a payload; the stored state has no start, the present one no stop."""
    return (F.col("start").isNull() | (order > F.col("start"))) & (F.col("stop").isNull() | (order < F.col("stop")))


def spans(history: FeedHistory) -> DataFrame:
    """``id, state, start, stop`` for every state that a fixture was in; repeated states make one span."""
    state = F.struct(*_STATE).alias("state")
    told = history.match_rows.select("id", state, _order().alias("start"))
    stored = history.fixtures.select("id", state, F.lit(None).cast(told.schema["start"].dataType).alias("start"))
    fixture = Window.partitionBy("id").orderBy(F.asc_nulls_first("start"))
    changes = stored.unionByName(told).withColumn("before", F.lag("state").over(fixture))
    changes = changes.filter(~F.col("state").eqNullSafe(F.col("before"))).drop("before")
    return changes.withColumn("stop", F.lead("start").over(fixture))


def frozen_odds(history: FeedHistory, states: DataFrame) -> DataFrame:
    """``id, frozen`` (order and prices): the first priced payload at which a fixture without final odds was due."""
    unpriced = states.join(history.fixtures.filter("home_odds IS NOT NULL").select("id"), "id", "left_anti").filter(
        F.col("state.status").isin(*rules.PRE_MATCH)
    ).select("id", "start", "stop", "state.home_team", "state.away_team", "state.kickoff_utc")
    quotes = history.odds_prices.join(history.odds_payloads.dropDuplicates(["payload_id"]), "payload_id").select(
        "home_team", "away_team", "fetched_at", _order().alias("order"), *PRICE_COLUMNS
    )
    left = F.col("kickoff_utc") - F.col("fetched_at")
    due = (left > F.expr("INTERVAL '0' SECOND")) & (left <= F.lit(rules.FREEZE_WINDOW))
    return unpriced.join(quotes, ["home_team", "away_team"]).filter(_holds(F.col("order")) & due).groupBy("id").agg(
        F.min(F.struct("order", *PRICE_COLUMNS)).alias("frozen")
    )


def preview_stamps(history: FeedHistory, states: DataFrame, frozen: DataFrame) -> DataFrame:
    """``id, payload_id, home_team, away_team``: the odds payload that last refreshed each fixture's preview.

    A preview is refreshed while the fixture is pre-match, over a day out and not
    frozen, and its last stamp is over four hours old. Fixtures that no payload
    refreshed are left out.
    """
    payloads = history.odds_payloads.dropDuplicates(["payload_id"]).agg(F.array_sort(F.collect_list(_order())).alias("payloads"))
    stored = history.fixtures.select("id", "home_odds", "preview_synced_at")
    open_ = states.filter(F.col("state.status").isin(*rules.PRE_MATCH)).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("start", "stop", "state.kickoff_utc", "state.home_team", "state.away_team"))).alias("spans")
    )
    rows = open_.join(stored, "id", "left").filter("home_odds IS NULL").join(frozen, "id", "left").crossJoin(F.broadcast(payloads))
    last = F.struct(
        F.col("preview_synced_at").alias("at"), F.lit(None).cast("long").alias("payload_id"),
        F.lit(None).cast("string").alias("home_team"), F.lit(None).cast("string").alias("away_team"),
    )

    def refresh(stamp: Column, span: Column) -> Column:
        within = lambda p: (
            (span["start"].isNull() | (p > span["start"])) & (span["stop"].isNull() | (p < span["stop"]))
            & (span["kickoff_utc"] - p["t"] > F.lit(rules.FREEZE_WINDOW))
            & (F.col("frozen").isNull() | (p < F.col("frozen.order")))
        )
        stale = lambda s, p: s["at"].isNull() | (p["t"] - s["at"] > F.lit(rules.PREVIEW_REFRESH))
        new = lambda p: F.struct(p["t"].alias("at"), p["p"].alias("payload_id"), span["home_team"].alias("home_team"), span["away_team"].alias("away_team"))
        return F.aggregate(F.filter("payloads", within), stamp, lambda s, p: F.when(stale(s, p), new(p)).otherwise(s))

    return rows.select("id", F.aggregate("spans", last, refresh).alias("stamp")).filter("stamp.payload_id IS NOT NULL").select("id", "stamp.*")


def replay_feed(history: FeedHistory) -> DataFrame:
    """The fixture store after applying the whole feed history in fetch order."""
    states = spans(history)
    frozen = frozen_odds(history, states)
    previews = preview_stamps(history, states, frozen).join(history.odds_prices, ["payload_id", "home_team", "away_team"], "left").select(
        "id", F.struct("at", *PRICE_COLUMNS).alias("preview")
    )
    synced = history.match_rows.groupBy("id").agg(F.max("fetched_at").alias("told_at"))
    kept = history.fixtures.select("id", *ODDS_COLUMNS, *PREVIEW_COLUMNS, "preview_synced_at", "synced_at")
    now = states.filter("stop IS NULL").select("id", "state.*")
    rows = now.join(kept, "id", "left").join(synced, "id", "left").join(frozen, "id", "left").join(previews, "id", "left")
    new = {"synced_at": F.coalesce("told_at", "synced_at")}
    for column, price in zip(ODDS_COLUMNS, PRICE_COLUMNS, strict=True):
        new[column] = F.when(F.col("frozen").isNotNull(), F.col(f"frozen.{price}")).otherwise(F.col(column))
    for column, price in zip([*PREVIEW_COLUMNS, "preview_synced_at"], [*PRICE_COLUMNS, "at"], strict=True):
        new[column] = F.when(F.col("preview").isNotNull(), F.col(f"preview.{price}")).otherwise(F.col(column))
    return rows.select(*(new.get(c, F.col(c)).alias(c) for c in FIXTURE_COLUMNS))


def _with_odds(history: FeedHistory, states: DataFrame) -> DataFrame:
    """Spans with the fixture's final odds and ``frozen_at``, null where the store held them from the start."""
    stored = history.fixtures.select("id", *ODDS_COLUMNS)
    rows = states.join(stored, "id", "left").join(frozen_odds(history, states), "id", "left")
    odds = [
        F.when(F.col("frozen").isNotNull(), F.col(f"frozen.{price}")).otherwise(F.col(column)).alias(column)
        for column, price in zip(ODDS_COLUMNS, PRICE_COLUMNS, strict=True)
    ]
    return rows.select("id", "state", "start", "stop", F.col("frozen.order.t").alias("frozen_at"), *odds)


def pickable_since(history: FeedHistory) -> DataFrame:
    """``id, since`` and final odds: the first payload time at which each fixture could take automatic picks.

    At that time the fixture is pre-match, more than the pick lock away and has
    all three final odds. Fixtures that never get there are left out.
    """
    first = history.match_rows.select("fetched_at").unionByName(history.odds_payloads.select("fetched_at")).agg(F.min("fetched_at").alias("first"))
    rows = _with_odds(history, spans(history)).filter(
        F.col("state.status").isin(*rules.PRE_MATCH) & F.col("home_odds").isNotNull() & F.col("draw_odds").isNotNull() & F.col("away_odds").isNotNull()
    )
    # Spans and frozen odds begin at payload times, so the later of both is the earliest time in question.
    rows = rows.crossJoin(F.broadcast(first)).withColumn("since", F.greatest("first", "start.t", "frozen_at"))
    open_ = (F.col("stop").isNull() | (F.col("since") < F.col("stop.t"))) & (F.col("state.kickoff_utc") - F.col("since") > F.lit(rules.PICK_LOCK))
    return rows.filter(open_).groupBy("id", *ODDS_COLUMNS).agg(F.min("since").alias("since"))


def points_history(history: FeedHistory) -> DataFrame:
    """``fixture_id, pick, at, points``: by how much a pick's points changed at a payload time.

    ``at`` is null for fixtures that were finished in the starting store. A
    corrected score takes back the points of the earlier one.
    """
    finished = _with_odds(history, spans(history)).filter(F.col("state.status") == rules.FINISHED)
    known = F.col("frozen_at").isNull() | (F.col("frozen_at") <= F.col("start.t"))
    odds = [F.when(known, F.col(c)) for c in ODDS_COLUMNS]
    scored = finished.withColumn("pick", F.explode(F.lit(list(rules.OUTCOMES)))).select(
        F.col("id").alias("fixture_id"), "pick", F.col("start.t").alias("since"), F.col("stop.t").alias("until"),
        scoring.pick_points(F.col("pick"), F.col("state.home_score"), F.col("state.away_score"), *odds).alias("points"),
    ).filter("points <> 0")
    return scored.select("fixture_id", "pick", F.col("since").alias("at"), "points").unionByName(
        scored.filter("until IS NOT NULL").select("fixture_id", "pick", F.col("until").alias("at"), (-F.col("points")).alias("points"))
    )


def fixture_timeline(match_rows: DataFrame) -> DataFrame:
    """Every fixture's history of kickoff, status and score, one row per unbroken run of equal states.

    ``match_rows``: the fixtures of every match payload, with ``payload_id`` and
    ``fetched_at``. A run begins with the payload that first told the state and ends
    where the next one begins; payloads without the fixture play no part.
    ``corrected`` marks a changed score of a fixture that was finished already.
    """
    score, columns = ["home_score", "away_score"], ["kickoff_utc", "status", "home_score", "away_score"]
    fixture = Window.partitionBy("id").orderBy("fetched_at", "payload_id")
    told = match_rows.select("id", "payload_id", "fetched_at", F.struct(*columns).alias("state"))
    runs = told.withColumn("before", F.lag("state").over(fixture)).filter(~F.col("state").eqNullSafe(F.col("before")))
    finished = F.col("state.status").eqNullSafe(rules.FINISHED) & F.col("before.status").eqNullSafe(rules.FINISHED)
    rescored = ~F.struct(*(f"state.{c}" for c in score)).eqNullSafe(F.struct(*(f"before.{c}" for c in score)))
    return runs.select(
        F.col("id").alias("fixture_id"), "payload_id", F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(fixture).alias("valid_to"), "state.*", (finished & rescored).alias("corrected"),
    )
