"""Evidence for the review before prizes are final: late picks, equal pick sheets, linked accounts, scripted writes.

Nothing here judges a player. Every function reports what the tables show, for
all accounts, and a person decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline import rules
from touchline.functions import scoring
from touchline.operators.account_groups import duplicate_accounts
from touchline.operators.picks import with_version, write_bursts
from touchline.operators.schedule import is_pre_match
from touchline.operators.standings import prize_candidates
from touchline.plans.publish import publish

#: Players with one and the same sheet are compared in blocks of about this many, so that tasks share a large group.
BLOCK = 1000


def pick_lock_audit(predictions: DataFrame, fixtures: DataFrame, fixture_versions: DataFrame) -> DataFrame:
    """Stored picks that were written when their fixture was closed, and the points they earned.

    ``reason`` is the first that holds: ``unknown`` (no state of the fixture is on
    record for that time), ``status`` (it was not pre-match), ``locked`` (less than
    two hours to kickoff) or ``moved`` (open by the kickoff then on file, but locked by
    the one on file now). ``lock_at`` is the lock that the pick missed.
    """
    now = fixtures.select(
        F.col("id").alias("fixture_id"), F.col("kickoff_utc").alias("kickoff_now"), F.col("status").alias("status_now"),
        "home_score", "away_score", "home_odds", "draw_odds", "away_odds",
    )
    written = with_version(predictions.select("user_id", "fixture_id", "pick", "updated_at", "source"), "updated_at", fixture_versions)
    lock, lock_now = (F.col(kickoff) - F.lit(rules.PICK_LOCK) for kickoff in ("kickoff_utc", "kickoff_now"))
    reason = (
        F.when(F.col("status").isNull(), "unknown")
        .when(~is_pre_match(), "status")
        .when(lock <= F.col("updated_at"), "locked")
        .when(lock_now <= F.col("updated_at"), "moved")
    )
    earned = scoring.pick_points(*(F.col(c) for c in ("pick", "home_score", "away_score", "home_odds", "draw_odds", "away_odds")))
    return written.join(now, "fixture_id", "left").withColumn("reason", reason).filter("reason IS NOT NULL").select(
        "user_id", "fixture_id", "updated_at", "source", "reason",
        F.when(F.col("reason") == "moved", lock_now).otherwise(lock).alias("lock_at"),
        F.when(F.col("status_now") == rules.FINISHED, earned).otherwise(0).alias("points"),
    )


def complete_sheets(predictions: DataFrame, fixtures: DataFrame, times: bool = True) -> DataFrame:
    """``user_id, matchday, picks``: own picks of players who picked every fixture of a matchday, by fixture id.

    ``times``, when each was written, comes along if wanted. Picks are shuffled as
    one row for each player, so that long ids are sent once and not with every matchday.
    """
    matchday = Window.partitionBy("matchday")
    days = fixtures.filter("matchday IS NOT NULL").select(
        F.col("id").alias("fixture_id"), "matchday", F.count("*").over(matchday).alias("fixtures")
    )
    entry = F.struct("matchday", "fixtures", "fixture_id", "pick", *(["updated_at"] if times else []))
    own = predictions.filter("source = 'manual'").join(days, "fixture_id")
    players = own.groupBy("user_id").agg(F.array_sort(F.collect_list(entry)).alias("own"))
    picked_on = lambda day: F.filter("own", lambda pick: pick["matchday"] == day)
    begun = F.array_distinct(F.transform("own", lambda pick: F.struct(pick["matchday"].alias("matchday"), pick["fixtures"].alias("fixtures"))))
    complete = F.filter(begun, lambda day: F.size(picked_on(day["matchday"])) == day["fixtures"])
    sheets = players.select("user_id", "own", F.explode(complete["matchday"]).alias("matchday")).withColumn("sheet", picked_on(F.col("matchday")))
    return sheets.select("user_id", "matchday", F.col("sheet.pick").alias("picks"), *([F.col("sheet.updated_at").alias("times")] if times else []))


def shared_sheets(predictions: DataFrame, fixtures: DataFrame, times: bool = True) -> DataFrame:
    """Complete sheets that several players hold, with their number ``holders``.

    Complete sheets are few beside the picks; they are written once, so that the
    picks are grouped once however often the result is joined.
    """
    sheets = publish(complete_sheets(predictions, fixtures, times), "pick-sheets")
    holders = sheets.groupBy("matchday", "picks").agg(F.count("*").alias("holders")).filter("holders > 1")
    return sheets.join(holders, ["matchday", "picks"])


def matching_pick_sheets(predictions: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Pairs of players whose own picks agree on every fixture of a matchday, on how many, and how close in time.

    Every pair is returned, so a sheet of many players gives many rows. Its players
    are dealt into blocks, and each two blocks meet in a join key of their own.
    """
    blocks = F.ceil(F.col("holders") / BLOCK)
    dealt = shared_sheets(predictions, fixtures).select(
        "user_id", "matchday", "picks", "times", blocks.alias("blocks"), F.pmod(F.xxhash64("user_id"), blocks).alias("block")
    )
    key = ["matchday", "picks", "block_a", "block_b"]
    first = dealt.select(
        "matchday", "picks", F.col("user_id").alias("a"), F.col("times").alias("times_a"),
        F.col("block").alias("block_a"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("block_b"),
    )
    second = dealt.select(
        "matchday", "picks", F.col("user_id").alias("b"), F.col("times").alias("times_b"),
        F.explode(F.sequence(F.lit(0).cast("long"), "block")).alias("block_a"), F.col("block").alias("block_b"),
    )
    apart = F.array_min(F.zip_with("times_a", "times_b", lambda a, b: F.abs(F.unix_micros(a) - F.unix_micros(b))))
    pairs = first.join(second, key).filter("block_a < block_b OR a < b")
    return pairs.groupBy(F.least("a", "b").alias("user_a"), F.greatest("a", "b").alias("user_b")).agg(
        F.count("*").alias("matchdays"), (F.min(apart) / 1_000_000).alias("closest_seconds")
    )


def sheet_partners(predictions: DataFrame, fixtures: DataFrame) -> DataFrame:
    """``user_id, partners``: with how many others each player pairs up in :func:`matching_pick_sheets`.

    Players who share exactly the same sheets have the same partners. They count
    as one class, so a sheet copied by a crowd is not expanded into pairs of players.
    """
    shared = shared_sheets(predictions, fixtures, times=False)
    players = shared.groupBy("user_id").agg(F.array_sort(F.collect_set(F.struct("matchday", "picks"))).alias("sheets"))
    classes = players.groupBy("sheets").agg(F.min("user_id").alias("class"), F.count("*").alias("players"))
    held = classes.select("class", "players", F.explode("sheets").alias("sheet"))
    met = held.select("sheet", "class").join(held.select("sheet", F.col("class").alias("other"), "players"), "sheet")
    partners = met.select("class", "other", "players").distinct().groupBy("class").agg((F.sum("players") - 1).alias("partners"))
    return players.join(classes, "sheets").join(partners, "class").select("user_id", "partners")


def prize_places(candidates: DataFrame) -> DataFrame:
    """``user_id, place, points`` for every candidate; those equal on all tie-breakers share a place.

    The order is that of the prizes: points, correct draws, matches predicted, then
    the earlier signup. Players are counted by the first three and by hour of signup,
    so only those of one hour are sorted in one task.
    """
    merit = F.struct(*((-F.col(c)).alias(c) for c in ("points", "correct_draws", "matches_predicted")))
    keyed = candidates.select("user_id", "points", "created_at", merit.alias("merit"), F.date_trunc("hour", "created_at").alias("hour"))
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = keyed.groupBy("merit", "hour").agg(F.count("*").alias("n"))
    merits = hours.groupBy("merit").agg(F.sum("n").alias("n")).select("merit", before(Window.orderBy("merit")).alias("better"))
    hours = hours.select("merit", "hour", before(Window.partitionBy("merit").orderBy("hour")).alias("earlier"))
    within = F.rank().over(Window.partitionBy("merit", "hour").orderBy("created_at"))
    return keyed.withColumn("within", within).join(hours, ["merit", "hour"]).join(merits, "merit").select(
        "user_id", (F.col("better") + F.col("earlier") + F.col("within")).alias("place"), "points"
    )


def prize_review(profiles: DataFrame, predictions: DataFrame, fixtures: DataFrame, fixture_versions: DataFrame,
                 signups: DataFrame, attempts: DataFrame) -> DataFrame:
    """Everyone eligible for a prize with their place and the evidence to look at; evidence moves nobody.

    Candidates are written once, as their places are counted in several steps.
    """
    candidates = prize_candidates(profiles, predictions, fixtures).drop("full_name")
    places = prize_places(publish(candidates, "prize-candidates")).withColumn("caller", F.lower("user_id"))
    linked = duplicate_accounts(signups, profiles).select(F.col("id").alias("user_id"), (F.col("accounts") - 1).alias("linked_accounts"))
    bursts = write_bursts(attempts).select(F.col("actor_id").alias("caller"), "burst_writes")
    late = pick_lock_audit(predictions, fixtures, fixture_versions).groupBy("user_id").agg(F.count("*").alias("late_picks"))
    same = sheet_partners(predictions, fixtures).withColumnRenamed("partners", "same_sheets")
    found = places.join(linked, "user_id", "left").join(bursts, "caller", "left").join(late, "user_id", "left").join(same, "user_id", "left")
    evidence = ["linked_accounts", "burst_writes", "late_picks", "same_sheets"]
    return found.select("user_id", "place", "points", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in evidence))
