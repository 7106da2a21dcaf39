"""Parsers for landed feed payloads: the match feed, the odds feed and the mail account.

Payloads are rows of ``feed_payloads`` (``payload_id, feed, fetched_at, ok,
http_status, body``); a payload stored twice has two identical rows. Bodies are
parsed with declared schemas (``from_json``) or as variants where the contest
rules depend on the JSON type of a value, never by inference.

Team names from the odds provider are mapped to the fixture store's short
names through the ``team_aliases`` table by exact, case-sensitive lookup; a
name without an alias passes through unchanged. The mapping is a join against
the alias table, which Catalyst broadcasts while it stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline import rules
from touchline.functions import clock
from touchline.sources.tables import DECIMAL_ODDS

_TEAM = T.StructType([
    T.StructField("shortName", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("crest", T.StringType()),
])

MATCH_FEED = T.StructType([
    T.StructField("matches", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("matchday", T.IntegerType()),
        T.StructField("utcDate", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("homeTeam", _TEAM),
        T.StructField("awayTeam", _TEAM),
        T.StructField("score", T.StructType([
            T.StructField("fullTime", T.StructType([
                T.StructField("home", T.IntegerType()),
                T.StructField("away", T.IntegerType()),
            ])),
        ])),
    ]))),
])

ODDS_FEED = T.ArrayType(T.StructType([
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("bookmakers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("markets", T.ArrayType(T.StructType([
            T.StructField("key", T.StringType()),
            T.StructField("outcomes", T.ArrayType(T.StructType([
                T.StructField("name", T.StringType()),
                T.StructField("price", DECIMAL_ODDS),
            ]))),
        ]))),
    ]))),
]))

MATCH_ROW_COLUMNS = [
    "id", "matchday", "kickoff_utc", "home_team", "away_team", "home_crest", "away_crest",
    "status", "home_score", "away_score", "synced_at",
]
PRICE_COLUMNS = ["home_price", "draw_price", "away_price"]


# --------------------------------------------------------------------------
# Payload selection
# --------------------------------------------------------------------------

def distinct_payloads(payloads: DataFrame, feed: str | None = None, ok_only: bool = False) -> DataFrame:
    """Payloads of one feed, each stored copy counted once."""
    df = payloads
    if feed is not None:
        df = df.filter(F.col("feed") == feed)
    if ok_only:
        df = df.filter(F.col("ok"))
    return df.dropDuplicates(["payload_id"])


def newest_payload(payloads: DataFrame, feed: str, ok_only: bool = False) -> DataFrame:
    """The newest payload of ``feed`` (latest fetched_at, ties highest payload_id): 0 or 1 row."""
    df = payloads.filter(F.col("feed") == feed)
    if ok_only:
        df = df.filter(F.col("ok"))
    return df.orderBy(F.col("fetched_at").desc(), F.col("payload_id").desc()).limit(1)


# --------------------------------------------------------------------------
# Match feed
# --------------------------------------------------------------------------

def match_list(payload: DataFrame) -> DataFrame:
    """``payload_id, fetched_at, ok, matches`` with the body's match array (null if absent)."""
    return payload.select(
        "payload_id", "fetched_at", "ok",
        F.from_json("body", MATCH_FEED).getField("matches").alias("matches"),
    )


def _team_name(team: Column) -> Column:
    return F.coalesce(team.getField("shortName"), team.getField("name"), F.lit("TBD"))


def match_rows(payloads: DataFrame, synced_at: Column | None = None) -> DataFrame:
    """One fixture row per usable match of each payload, keyed by ``payload_id, id``.

    A match needs an id other than 0 and a non-empty date; a later element wins
    on a repeated id. ``synced_at`` defaults to the payload's own fetch time.
    """
    listed = match_list(payloads).select(
        "payload_id", "fetched_at", F.posexplode("matches").alias("pos", "m")
    )
    m = F.col("m")
    usable = listed.filter(
        m.getField("id").isNotNull() & (m.getField("id") != 0)
        & m.getField("utcDate").isNotNull() & (m.getField("utcDate") != "")
    )
    row = F.struct(
        F.col("pos"),
        m.getField("matchday").alias("matchday"),
        F.try_to_timestamp(m.getField("utcDate")).alias("kickoff_utc"),
        _team_name(m.getField("homeTeam")).alias("home_team"),
        _team_name(m.getField("awayTeam")).alias("away_team"),
        m.getField("homeTeam").getField("crest").alias("home_crest"),
        m.getField("awayTeam").getField("crest").alias("away_crest"),
        m.getField("status").alias("status"),
        m.getField("score").getField("fullTime").getField("home").alias("home_score"),
        m.getField("score").getField("fullTime").getField("away").alias("away_score"),
    )
    last = (
        usable.groupBy("payload_id", "fetched_at", m.getField("id").alias("id"))
        .agg(F.max(row).alias("r"))
    )
    stamp = F.col("fetched_at") if synced_at is None else synced_at
    return last.select(
        "payload_id", "fetched_at", "id", "r.matchday", "r.kickoff_utc", "r.home_team", "r.away_team",
        "r.home_crest", "r.away_crest", "r.status", "r.home_score", "r.away_score",
        stamp.alias("synced_at"),
    )


class EmptyMatchFeed(ValueError):
    """The newest match payload lists no matches, so nothing may be written from it."""


def require_matches(payloads: DataFrame) -> DataFrame:
    """``payloads`` as they are; raises :class:`EmptyMatchFeed` if the newest ok match payload has no or an empty list.

    A list without a usable match is no failure: it gives no rows.
    """
    if match_list(newest_payload(payloads, "matches", ok_only=True)).filter(F.size("matches") > 0).isEmpty():
        raise EmptyMatchFeed("the newest match payload lists no matches")
    return payloads


def parse_match_feed(payloads: DataFrame, as_of: clock.AsOf) -> DataFrame:
    """Flatten the newest ok match payload into one fixture row per usable match.

    An empty or missing match list yields no rows. The sync tick counts that as a
    refused payload and writes nothing; single jobs refuse it with :func:`require_matches`.
    """
    newest = newest_payload(payloads, "matches", ok_only=True)
    return match_rows(newest, clock.at(as_of)).select(*MATCH_ROW_COLUMNS)


# --------------------------------------------------------------------------
# Odds feed
# --------------------------------------------------------------------------

def map_team(df: DataFrame, column: str, aliases: DataFrame, out: str | None = None) -> DataFrame:
    """Replace ``column`` by its canonical team name (exact alias match, else unchanged)."""
    lookup = aliases.select(F.col("alias").alias("_alias"), F.col("team").alias("_team"))
    mapped = df.join(lookup, df[column] == lookup["_alias"], "left")
    return mapped.withColumn(out or column, F.coalesce(F.col("_team"), F.col(column))).drop("_alias", "_team")


def odds_events(payloads: DataFrame) -> DataFrame:
    """Events of each odds payload in array order, with the raw team names and h2h outcomes.

    Only the first bookmaker counts, and in it the first market keyed ``h2h``;
    ``outcomes`` is null when that market is missing.
    """
    events = payloads.select(
        "payload_id", "fetched_at", F.posexplode(F.from_json("body", ODDS_FEED)).alias("ev_pos", "ev")
    )
    first_book = F.get(F.col("ev").getField("bookmakers"), 0)
    h2h = F.get(F.filter(first_book.getField("markets"), lambda mk: mk.getField("key") == "h2h"), 0)
    return events.select(
        "payload_id", "fetched_at", "ev_pos",
        F.col("ev").getField("home_team").alias("raw_home"),
        F.col("ev").getField("away_team").alias("raw_away"),
        h2h.getField("outcomes").alias("outcomes"),
    )


def event_prices(payloads: DataFrame, aliases: DataFrame) -> DataFrame:
    """Valid priced events: canonical home/away and the three prices, per payload and position.

    Home and away prices come from the first outcome whose canonical name is the
    canonical home (away) team, the draw price from the first outcome named
    exactly ``Draw``. An event is valid when all three prices are present and
    non-zero.
    """
    events = odds_events(payloads)
    events = map_team(events, "raw_home", aliases, "home_team")
    events = map_team(events, "raw_away", aliases, "away_team")
    outcomes = events.select(
        "payload_id", "fetched_at", "ev_pos", "home_team", "away_team",
        F.posexplode("outcomes").alias("out_pos", "o"),
    ).select(
        "payload_id", "fetched_at", "ev_pos", "home_team", "away_team", "out_pos",
        F.col("o").getField("name").alias("raw_name"), F.col("o").getField("price").alias("price"),
    )
    outcomes = map_team(outcomes, "raw_name", aliases, "name")

    def first_price(cond: Column) -> Column:
        return F.min(F.when(cond, F.struct("out_pos", "price"))).getField("price")

    priced = outcomes.groupBy("payload_id", "fetched_at", "ev_pos", "home_team", "away_team").agg(
        first_price(F.col("name") == F.col("home_team")).alias("home_price"),
        first_price(F.col("raw_name") == "Draw").alias("draw_price"),
        first_price(F.col("name") == F.col("away_team")).alias("away_price"),
    )
    valid = F.lit(True)
    for c in PRICE_COLUMNS:
        valid = valid & F.col(c).isNotNull() & (F.col(c) != 0)
    return priced.filter(valid)


def _last_per_pair(events: DataFrame, order: list[str]) -> DataFrame:
    winner = F.max(F.struct(*order, *PRICE_COLUMNS)).alias("w")
    return events.groupBy("home_team", "away_team").agg(winner).select(
        "home_team", "away_team", *[F.col("w").getField(c).alias(c) for c in order + PRICE_COLUMNS]
    )


def parse_odds_feed(payloads: DataFrame, aliases: DataFrame) -> DataFrame:
    """One home/draw/away price per canonical team pair from the newest odds payload.

    A failed newest payload yields no prices; a pair priced twice keeps the event
    later in the array.
    """
    newest = newest_payload(payloads, "odds").filter(F.col("ok"))
    return _last_per_pair(event_prices(newest, aliases), ["ev_pos"]).select(
        "home_team", "away_team", *PRICE_COLUMNS
    )


def newest_odds_status(payloads: DataFrame) -> DataFrame:
    """One row (or none): whether the newest odds payload is ok and how many events it lists."""
    newest = newest_payload(payloads, "odds")
    n_events = F.size(F.from_json("body", ODDS_FEED))
    return newest.select(
        F.col("ok").alias("odds_ok"),
        F.when(F.col("ok"), F.greatest(n_events, F.lit(0))).otherwise(F.lit(0)).cast("long").alias("events"),
    )


def latest_prices(payloads: DataFrame, aliases: DataFrame) -> DataFrame:
    """The latest valid price of every team pair across the whole odds history.

    The winner comes from the newest payload pricing the pair (ties highest
    payload_id), and within it the event latest in the array.
    """
    history = distinct_payloads(payloads, "odds", ok_only=True)
    return _last_per_pair(event_prices(history, aliases), ["fetched_at", "payload_id", "ev_pos"]).select(
        "home_team", "away_team", *PRICE_COLUMNS, "fetched_at"
    )


def canonical_teams(payloads: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every team spelling seen in ok odds payloads with the canonical name it maps to."""
    events = odds_events(payloads.filter((F.col("feed") == "odds") & F.col("ok")))
    names = events.select(F.explode(F.array("raw_home", "raw_away")).alias("raw_name"))
    names = names.filter(F.col("raw_name").isNotNull()).distinct()
    return map_team(names, "raw_name", aliases, "team").select("raw_name", "team")


def unmatched_team_names(payloads: DataFrame, aliases: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Odds-feed spellings whose canonical name is no club of the fixture store.

    Such a name never prices a fixture, so its fixtures cannot freeze odds until
    an alias is added. One row per raw spelling in ok odds payloads (a payload
    stored twice counts once), with the name it maps to, the number of events
    using it and when it was last seen.
    """
    events = odds_events(distinct_payloads(payloads, "odds", ok_only=True))
    names = events.select(
        "fetched_at", F.explode(F.array("raw_home", "raw_away")).alias("raw_name")
    ).filter(F.col("raw_name").isNotNull())
    seen = names.groupBy("raw_name").agg(
        F.count(F.lit(1)).cast("long").alias("events"), F.max("fetched_at").alias("last_seen")
    )
    clubs = fixtures.select(F.col("home_team").alias("team")).unionByName(
        fixtures.select(F.col("away_team").alias("team"))
    ).distinct()
    mapped = map_team(seen, "raw_name", aliases, "team")
    return mapped.join(clubs, "team", "left_anti").select("raw_name", "team", "events", "last_seen")


# --------------------------------------------------------------------------
# Mail account
# --------------------------------------------------------------------------

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _is_json_number(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")


def send_quota(payloads: DataFrame) -> DataFrame:
    """Remaining send quota per mail-account response.

    The first plan entry whose ``creditsType`` is ``sendLimit`` gives the quota
    when its credits are a JSON number (a numeric string gives null); with no
    such entry the plan has no daily cap. A failed or non-JSON response gives
    null. Nothing is sent when the quota is null or not positive.
    """
    body = F.try_parse_json("body")
    plan = F.try_variant_get(body, "$.plan", "array<variant>")
    limit_entry = F.get(
        F.filter(plan, lambda e: F.try_variant_get(e, "$.creditsType", "string") == "sendLimit"), 0
    )
    credits = F.try_variant_get(limit_entry, "$.credits", "variant")
    quota = (
        F.when(~F.col("ok") | body.isNull(), F.lit(None))
        .when(limit_entry.isNull(), F.lit(rules.UNCAPPED_SEND_QUOTA))
        .when(_is_json_number(credits), F.try_variant_get(credits, "$", "int"))
    ).cast("int")
    return (
        distinct_payloads(payloads, "mail_account")
        .select("payload_id", "fetched_at", quota.alias("quota"))
        .withColumn("can_send", F.coalesce(F.col("quota") > 0, F.lit(False)))
    )
