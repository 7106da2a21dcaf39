"""Season standings: score finished picks, total them per player and rank players.

Plan shape: picks are joined to the finished fixtures (a season-sized
dimension that Catalyst broadcasts while it stays under the broadcast
threshold), reduced to one row per player with a partial + final aggregate
(map-side combine, so a heavy player or a featured fixture does not skew the
shuffle), and only then joined to profile names.

Competition rank is computed from a points histogram instead of an
unpartitioned window: players are counted per points value (a second partial
aggregate), the running count of strictly higher values is taken over the
histogram, and the histogram is broadcast back. The histogram holds at most
``10 * finished fixtures + 1`` rows because points per pick are capped at 10,
so its size is bounded by the fixture dimension, never by the player count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline import rules
from touchline.functions import clock, scoring
from touchline.operators.schedule import is_open


def finished_fixtures(fixtures: DataFrame) -> DataFrame:
    return fixtures.filter(F.col("status") == rules.FINISHED)


def finished_picks(predictions: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Every pick paired with its FINISHED fixture's score and final odds.

    Picks on other statuses or unknown fixtures drop out; players need no profile.
    """
    finished = finished_fixtures(fixtures).select(
        F.col("id").alias("fixture_id"), "home_score", "away_score", "home_odds", "draw_odds", "away_odds"
    )
    return predictions.select("user_id", "fixture_id", "pick").join(finished, "fixture_id").select(
        "user_id", "fixture_id", "pick", "home_score", "away_score", "home_odds", "draw_odds", "away_odds"
    )


def score_picks(picks_with_fixture: DataFrame) -> DataFrame:
    """Adds outcome, correctness and odds-weighted points to finished picks."""
    hs, as_ = F.col("home_score"), F.col("away_score")
    return picks_with_fixture.select(
        "user_id",
        "fixture_id",
        "pick",
        scoring.outcome(hs, as_).alias("outcome"),
        (F.col("pick") == scoring.outcome(hs, as_)).alias("correct"),
        scoring.pick_points(
            F.col("pick"), hs, as_, F.col("home_odds"), F.col("draw_odds"), F.col("away_odds")
        ).alias("points"),
    )


def scored_picks(predictions: DataFrame, fixtures: DataFrame) -> DataFrame:
    return score_picks(finished_picks(predictions, fixtures))


def totals_by_user(scored: DataFrame) -> DataFrame:
    """Points, correct picks, correct draws and picks counted, one row per user id with picks."""
    return scored.groupBy("user_id").agg(
        F.sum("points").cast("long").alias("points"),
        F.count_if(F.col("correct")).cast("long").alias("correct_picks"),
        F.count_if(F.col("correct") & (F.col("pick") == "D")).cast("long").alias("correct_draws"),
        F.count(F.lit(1)).cast("long").alias("matches_predicted"),
    )


def player_totals(profiles: DataFrame, scored: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Totals per registered player, zeros for players without a finished pick.

    Picks of ids without a profile drop out at the join. ``keep`` carries extra
    profile columns through the same join.
    """
    totals = totals_by_user(scored)
    return (
        profiles.select(F.col("id").alias("user_id"), *keep)
        .join(totals, "user_id", "left")
        .select(
            "user_id",
            *keep,
            F.coalesce("points", F.lit(0)).cast("long").alias("points"),
            F.coalesce("correct_picks", F.lit(0)).cast("long").alias("correct_picks"),
            F.coalesce("matches_predicted", F.lit(0)).cast("long").alias("matches_predicted"),
        )
    )


def completed_count(fixtures: DataFrame) -> DataFrame:
    """One row: the number of FINISHED fixtures."""
    return finished_fixtures(fixtures).agg(F.count(F.lit(1)).cast("long").alias("matches_completed"))


def participation(totals: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Participation percentage and prize eligibility against all finished fixtures.

    ``matches_completed`` is the same for everyone however late they joined.
    """
    n, d = F.col("matches_predicted"), F.col("matches_completed")
    return (
        totals.crossJoin(F.broadcast(completed_count(fixtures)))
        .withColumn("participation_pct", scoring.participation_pct(n, d))
        .withColumn("eligible", scoring.is_eligible(n, d))
    )


def rank_by(df: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """Competition rank on ``value`` descending: 1 + rows with a strictly greater value.

    Built from a histogram of ``value`` so no single task sees every row; the
    histogram is broadcast back because its size is bounded by the number of
    distinct values, not by the number of rows.
    """
    histogram = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ahead = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = histogram.select(
        value, (F.coalesce(F.sum("_n").over(ahead), F.lit(0)) + 1).cast("long").alias(rank_col)
    )
    return df.join(F.broadcast(ranks), value)


def rank_players(totals: DataFrame) -> DataFrame:
    """Competition rank by points alone (10, 10, 4, 0 rank 1, 1, 3, 4)."""
    return rank_by(totals.select("user_id", "points"), "points").select("user_id", "points", "rank")


LEADERBOARD_COLUMNS = [
    "user_id", "full_name", "points", "correct_picks", "matches_predicted",
    "matches_completed", "participation_pct", "eligible", "rank",
]
LEADERBOARD = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("points", T.LongType()),
    T.StructField("correct_picks", T.LongType()),
    T.StructField("matches_predicted", T.LongType()),
    T.StructField("matches_completed", T.LongType()),
    T.StructField("participation_pct", T.DoubleType()),
    T.StructField("eligible", T.BooleanType()),
    T.StructField("rank", T.LongType()),
])


def leaderboard(profiles: DataFrame, predictions: DataFrame, fixtures: DataFrame,
                ordered: bool = True) -> DataFrame:
    """The season board: one row per profile with points, participation, eligibility and rank.

    Ordered by rank, then name, then id when ``ordered`` (a distributed range
    sort). Nothing is cached, so every call sees the tables as they are; the
    totals feed both the board and its rank histogram through one shuffle that
    Spark reuses.
    """
    totals = player_totals(profiles, scored_picks(predictions, fixtures), keep=("full_name",))
    board = rank_by(participation(totals, fixtures), "points").select(*LEADERBOARD_COLUMNS)
    return board.orderBy("rank", "full_name", "user_id") if ordered else board


#: A player's matchdays in order, each with the total after the one before.
MATCHDAY_TOTALS = (
    "array<struct<matchday: int, points: bigint, correct_picks: bigint, total_points: bigint, last_matchday: int, last_total: bigint>>"
)


def matchday_standings(profiles: DataFrame, predictions: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Every player's points in each matchday with a finished fixture, the running total and the rank after it.

    ``rank_change`` is positive for a climb since the previous such matchday. A
    postponed fixture counts in its own matchday. Ranks come from a histogram of
    totals for each matchday, as in :func:`rank_by`.

    A player's season is summed up within one row and becomes a row for each
    matchday last, so only picks and players are shuffled, never their product
    with the matchdays.
    """
    played = fixtures.filter((F.col("status") == rules.FINISHED) & F.col("matchday").isNotNull())
    days = played.select(F.col("id").alias("fixture_id"), "matchday")
    earned = scored_picks(predictions, fixtures).join(days, "fixture_id").groupBy("user_id", "matchday").agg(
        F.sum("points").alias("points"), F.count_if("correct").alias("correct_picks")
    )
    won = earned.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("matchday", F.struct("points", "correct_picks")))).alias("won")
    )
    season = days.agg(F.array_sort(F.collect_set("matchday")).alias("matchdays"))

    def add_day(rows: Column, day: Column) -> Column:
        number = lambda value: F.coalesce(value, F.lit(0)).cast("long")
        before, today = F.try_element_at(rows, F.lit(-1)), F.try_element_at("won", day)
        points = number(today["points"])
        return F.concat(rows, F.array(F.struct(
            day.alias("matchday"), points.alias("points"), number(today["correct_picks"]).alias("correct_picks"),
            (number(before["total_points"]) + points).alias("total_points"),
            before["matchday"].alias("last_matchday"), before["total_points"].alias("last_total"),
        )))

    seasons = profiles.select(F.col("id").alias("user_id")).join(won, "user_id", "left").crossJoin(F.broadcast(season))
    totals = seasons.select("user_id", F.inline(F.aggregate("matchdays", F.array().cast(MATCHDAY_TOTALS), add_day)))
    ahead = Window.partitionBy("matchday").orderBy(F.desc("total_points")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = totals.groupBy("matchday", "total_points").agg(F.count("*").alias("n")).select(
        "matchday", "total_points", (F.coalesce(F.sum("n").over(ahead), F.lit(0)) + 1).alias("rank")
    )
    last = ranks.select(F.col("matchday").alias("last_matchday"), F.col("total_points").alias("last_total"), F.col("rank").alias("last_rank"))
    ranked = totals.join(F.broadcast(ranks), ["matchday", "total_points"]).join(F.broadcast(last), ["last_matchday", "last_total"], "left")
    return ranked.select(
        "user_id", "matchday", "points", "correct_picks", "total_points", "rank", (F.col("last_rank") - F.col("rank")).alias("rank_change")
    )


def clock_slots(times: DataFrame) -> DataFrame:
    """``at, slot``: the distinct times of ``times`` (column ``at``) in order, numbered from 0."""
    clocks = times.agg(F.array_sort(F.collect_set("at")).alias("clocks"))
    return clocks.select(F.posexplode("clocks").alias("slot", "at"))


def standings_over_time(profiles: DataFrame, predictions: DataFrame, changes: DataFrame, times: DataFrame) -> DataFrame:
    """``user_id, points, slot, until``: every registered player's points at several times in one plan.

    ``changes``: fixture_id, pick, points and at, by how much the points of a pick
    changed from that time on (null: from the beginning). ``times`` (column ``at``)
    holds a season's worth at most; a player has ``points`` from slot ``slot`` to
    before slot ``until`` of :func:`clock_slots`, and 0 where no row says otherwise.

    Changes and times are small. Picks meet them by (fixture, pick) and shuffle
    once, by player; a running sum over a player's own picks does the rest.
    """
    clocks = times.agg(F.array_sort(F.collect_set("at")).alias("clocks"))
    slot = F.size(F.filter("clocks", lambda t: t < F.col("at")))
    placed = changes.crossJoin(F.broadcast(clocks)).select("fixture_id", "pick", "points", slot.alias("slot"), F.size("clocks").alias("end"))
    placed = placed.filter("slot < end").groupBy("fixture_id", "pick", "slot", "end").agg(F.sum("points").alias("change")).filter("change <> 0")
    earned = predictions.select("user_id", "fixture_id", "pick").join(placed, ["fixture_id", "pick"])
    earned = earned.join(profiles.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    player = Window.partitionBy("user_id").orderBy("slot")
    total = F.sum("change").over(player.rowsBetween(Window.unboundedPreceding, 0))
    return earned.select(
        "user_id", total.alias("points"), "slot", F.coalesce(F.lead("slot").over(player), F.col("end")).alias("until")
    ).filter("slot < until")


def leader_over_time(steps: DataFrame) -> DataFrame:
    """``slot, leader``: the most points of any player in each slot; slots without points have no row."""
    held = steps.select("points", F.explode(F.sequence("slot", F.col("until") - 1)).alias("slot"))
    return held.groupBy("slot").agg(F.max("points").alias("leader"))


def prize_candidates(profiles: DataFrame, predictions: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Every player eligible for a prize, with the values that decide the order of prizes."""
    totals = totals_by_user(scored_picks(predictions, fixtures))
    return (
        profiles.select(F.col("id").alias("user_id"), "full_name", "created_at")
        .join(totals, "user_id", "left")
        .select(
            "user_id", "full_name", "created_at",
            F.coalesce("points", F.lit(0)).cast("long").alias("points"),
            F.coalesce("correct_draws", F.lit(0)).cast("long").alias("correct_draws"),
            F.coalesce("matches_predicted", F.lit(0)).cast("long").alias("matches_predicted"),
        )
        .crossJoin(F.broadcast(completed_count(fixtures)))
        .filter(scoring.is_eligible(F.col("matches_predicted"), F.col("matches_completed")))
    )


def prize_standings(profiles: DataFrame, predictions: DataFrame, fixtures: DataFrame,
                    excluded: DataFrame | None = None, places: int = rules.PRIZE_PLACES) -> DataFrame:
    """Prize places among eligible players under the published tie-breakers.

    Order: points, correct draws, matches predicted (all descending), then the
    earlier signup. ``prize_rank`` is 1 + candidates strictly ahead; candidates
    with ``prize_rank <= places`` are returned and an unresolved tie on all four
    keys is flagged, never broken by id or name. ``excluded`` (column
    ``user_id``) removes staff or disqualified players before ranking.

    The cut-off is the ``places``-th candidate in order (a distributed top-k);
    everyone not behind it is in the prizes, and ranks are computed over the
    at most ``places`` distinct key tuples that remain.
    """
    candidates = prize_candidates(profiles, predictions, fixtures)
    if excluded is not None:
        candidates = candidates.join(excluded.select("user_id"), "user_id", "left_anti")
    # Ascending order key: greater is further behind.
    key = F.struct(
        (-F.col("points")).alias("k1"),
        (-F.col("correct_draws")).alias("k2"),
        (-F.col("matches_predicted")).alias("k3"),
        F.col("created_at").alias("k4"),
    )
    keyed = candidates.withColumn("_key", key)
    cutoff = keyed.select("_key").orderBy("_key").limit(places).agg(F.max("_key").alias("_cut"))
    winners = keyed.crossJoin(F.broadcast(cutoff)).filter(F.col("_key") <= F.col("_cut")).drop("_cut")
    ahead = Window.orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    tuples = winners.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).select(
        "_key",
        (F.coalesce(F.sum("_n").over(ahead), F.lit(0)) + 1).cast("int").alias("prize_rank"),
        (F.col("_n") > 1).alias("tied"),
    )
    return winners.join(F.broadcast(tuples), "_key").select(
        "user_id", "full_name", "points", "correct_draws", "matches_predicted", "created_at",
        "prize_rank", "tied",
    )


def season_outlook(profiles: DataFrame, predictions: DataFrame, fixtures: DataFrame, as_of: clock.AsOf) -> DataFrame:
    """What each player can still reach: most points, best rank and the picks missing for a prize.

    The season is the finished fixtures and those to come. A player may still pick
    the best outcome of every open fixture; on closed ones their stored pick may come
    true. While odds may still freeze, an outcome is worth the most that a pick can
    earn. ``best_rank`` counts the players who already have more than that.

    Picks meet the season's fixtures once and shuffle once, by player. Ranks come from
    a histogram of points, as in :func:`rank_by`.
    """
    odds = [F.col(c) for c in ("home_odds", "draw_odds", "away_odds")]
    may_freeze = F.col("home_odds").isNull() & (F.col("kickoff_utc") > clock.at(as_of))
    worth = lambda pick: F.when(may_freeze, rules.POINTS_CEILING).otherwise(scoring.winning_points(pick, *odds))
    season = fixtures.filter(F.col("status").isin(*rules.PRE_MATCH, *rules.LIVE, rules.FINISHED)).withColumn("open", is_open(as_of))
    best = F.greatest(*(worth(F.lit(outcome)) for outcome in rules.OUTCOMES))
    offer = season.agg(
        F.count("*").alias("fixtures"), F.count_if("open").alias("open"), F.coalesce(F.sum(F.when(F.col("open"), best)), F.lit(0)).alias("open_points")
    )
    finished = F.col("status") == rules.FINISHED
    earned = F.when(finished, scoring.pick_points(F.col("pick"), F.col("home_score"), F.col("away_score"), *odds))
    pending = F.when(~finished & ~F.col("open") & F.col("pick").isin(*rules.OUTCOMES), worth(F.col("pick")))
    made = predictions.select("user_id", "fixture_id", "pick").join(season.withColumnRenamed("id", "fixture_id"), "fixture_id").groupBy("user_id").agg(
        F.sum(earned).alias("points"), F.sum(pending).alias("pending"), F.count("*").alias("picks_made"), F.count_if("open").alias("open_made")
    )
    number = lambda column: F.coalesce(column, F.lit(0)).cast("long")
    missing = F.lit(rules.ELIGIBLE_NUMERATOR) * F.col("fixtures") - F.lit(rules.ELIGIBLE_DENOMINATOR) * number("picks_made")
    players = profiles.select(F.col("id").alias("user_id")).join(made, "user_id", "left").crossJoin(F.broadcast(offer)).select(
        "user_id",
        number("points").alias("points"),
        (number("points") + number("pending") + F.col("open_points")).alias("max_points"),
        number("picks_made").alias("picks_made"),
        (F.col("open") - number("open_made")).alias("open_left"),
        F.greatest(F.ceil(missing / rules.ELIGIBLE_DENOMINATOR), F.lit(0)).cast("long").alias("picks_needed"),
    )
    held = players.groupBy(F.col("points").alias("max_points")).agg(F.count("*").alias("n"))
    reachable = players.select("max_points", F.lit(0).alias("n")).distinct()
    more = Window.orderBy(F.desc("max_points")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = held.unionByName(reachable).groupBy("max_points").agg(F.sum("n").alias("n")).select(
        "max_points", (F.coalesce(F.sum("n").over(more), F.lit(0)) + 1).alias("best_rank")
    )
    return players.join(F.broadcast(ranks), "max_points").select(
        "user_id", "points", "max_points", "best_rank", "picks_made", "open_left", "picks_needed",
        (F.col("picks_needed") <= F.col("open_left")).alias("can_be_eligible"),
    )
