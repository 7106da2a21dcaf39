"""Automatic picks for opted-in players: a deterministic policy over odds, risk tier and pressure.

The decision for a (player, fixture) pair starts from the odds-implied
favourite and moves to the runner-up only when the player's aggression (tier
weight plus pressure from the gap to the leader) calls for it and the odds say
the runner-up is plausible. A borderline case is settled by a reproducible
coin: a 32-bit string hash of ``<user_id>:<fixture_id>``, so reruns reach the
same pick.

Scale notes: probabilities are computed once per fixture, before the
player x fixture pairing. The pairing itself crosses opted-in players with the
auto-pickable fixtures (a handful of open, priced fixtures, broadcast), and the
existing picks are removed with an anti-join keyed by (user, fixture), so the
featured fixture never becomes a single hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import rules
from touchline.functions import clock
from touchline.operators import schedule, standings
from touchline.sources.tables import AUTO_REASONING, PREDICTION_COLUMNS

_MOD32 = 1 << 32
_HALF32 = 1 << 31


def opted_in_profiles(profiles: DataFrame) -> DataFrame:
    """Opted-in players with their effective risk tier (null means balanced; text kept exactly)."""
    return profiles.filter(F.col("auto_predict_enabled")).select(
        "id", F.coalesce(F.col("risk_tier"), F.lit(rules.DEFAULT_TIER)).alias("risk_tier")
    )


def pressure_level(gap: Column) -> Column:
    """Pressure from the gap to the leader: 0 within 5 points, 1 within 20, else 2."""
    return (
        F.when(gap <= rules.PRESSURE_CALM_GAP, F.lit(0))
        .when(gap <= rules.PRESSURE_CHASE_GAP, F.lit(1))
        .otherwise(F.lit(2))
    )


def leader_pressure(players: DataFrame, board: DataFrame) -> DataFrame:
    """Gap to the leader and pressure 0/1/2 for each player in ``players`` (column ``id``).

    The leader's points are the greatest on the whole board (at least 0).
    Pressure is 0 off the board, at rank 1 or within 5 points; 1 within 20;
    otherwise 2.
    """
    leader = board.agg(F.greatest(F.coalesce(F.max("points"), F.lit(0)), F.lit(0)).alias("_leader"))
    rows = board.select(F.col("user_id").alias("id"), "points", "rank")
    df = players.select("id").join(rows, "id", "left").crossJoin(F.broadcast(leader))
    gap = F.greatest(F.col("_leader") - F.col("points"), F.lit(0)).cast("long")
    pressure = F.when(F.col("points").isNull() | (F.col("rank") == 1), F.lit(0)).otherwise(pressure_level(gap))
    return df.select("id", "points", gap.alias("gap"), pressure.cast("int").alias("pressure"))


def missing_picks(players: DataFrame, fixtures: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every (player, fixture) pair with no pick of either source.

    ``players`` has column ``id``; ``fixtures`` column ``id`` (the auto-pickable
    set, a handful of rows by construction: open and priced).
    """
    # The fixture side is a filtered season dimension: Catalyst broadcasts it while
    # its size estimate stays under the broadcast threshold and shuffles otherwise.
    fixture_ids = fixtures.select(F.col("id").alias("fixture_id"))
    pairs = players.select(F.col("id").alias("user_id")).crossJoin(fixture_ids)
    # Only picks on these few fixtures can remove a pair: cut the picks down with a
    # semi-join before the anti-join, which is keyed by (user, fixture).
    existing = predictions.select("user_id", "fixture_id").join(fixture_ids, "fixture_id", "left_semi")
    return pairs.join(existing, ["user_id", "fixture_id"], "left_anti")


def implied_probabilities(fixtures: DataFrame) -> DataFrame:
    """Normalised implied probabilities, favourite, runner-up and their gap per priced fixture.

    Prices are cast to double first and the reciprocals summed in the order H,
    D, A. Equal probabilities keep the order H, D, A. Any price at or below
    zero makes every computed column null.
    """
    h, d, a = (F.col(c).cast("double") for c in ("home_odds", "draw_odds", "away_odds"))
    usable = (h > 0) & (d > 0) & (a > 0)
    total = F.lit(1.0) / h + F.lit(1.0) / d + F.lit(1.0) / a
    df = fixtures.filter(
        F.col("home_odds").isNotNull() & F.col("draw_odds").isNotNull() & F.col("away_odds").isNotNull()
    ).select(
        F.col("id").alias("fixture_id"),
        F.when(usable, (F.lit(1.0) / h) / total).alias("p_home"),
        F.when(usable, (F.lit(1.0) / d) / total).alias("p_draw"),
        F.when(usable, (F.lit(1.0) / a) / total).alias("p_away"),
    )
    ranked = F.array_sort(F.array(*[
        F.struct((-F.col(p)).alias("neg_p"), F.lit(i).alias("ord"), F.lit(label).alias("label"), F.col(p).alias("p"))
        for i, (label, p) in enumerate((("H", "p_home"), ("D", "p_draw"), ("A", "p_away")))
    ]))
    fav, run = F.get(ranked, 0), F.get(ranked, 1)
    return df.select(
        "fixture_id", "p_home", "p_draw", "p_away",
        F.when(F.col("p_home").isNotNull(), fav.getField("label")).alias("favorite"),
        F.when(F.col("p_home").isNotNull(), run.getField("label")).alias("runner_up"),
        (fav.getField("p") - run.getField("p")).alias("gap"),
    )


def string_hash32(text: Column) -> Column:
    """``h = (31 * h + unit) mod 2^32`` over the UTF-16 code units of ``text``, from 0.

    Characters outside the Basic Multilingual Plane contribute their two
    surrogate units, as a UTF-16 string would.
    """
    def step(h: Column, ch: Column) -> Column:
        cp = F.ascii(ch).cast("long")
        one = F.pmod(h * 31 + cp, F.lit(_MOD32))
        off = cp - F.lit(0x10000)
        hi = F.lit(0xD800) + F.floor(off / 1024)
        lo = F.lit(0xDC00) + F.pmod(off, F.lit(1024))
        two = F.pmod(F.pmod(h * 31 + hi, F.lit(_MOD32)) * 31 + lo, F.lit(_MOD32))
        return F.when(cp > 0xFFFF, two).otherwise(one)

    chars = F.filter(F.split(text, ""), lambda c: c != "")
    return F.aggregate(chars, F.lit(0).cast("long"), step)


def coin_is_low(user_id: Column, fixture_id: Column) -> Column:
    """The reproducible coin for a (player, fixture) pair: low when the hash is below 2^31."""
    return string_hash32(F.concat(user_id, F.lit(":"), fixture_id.cast("string"))) < F.lit(_HALF32)


def choose_picks(pairs: DataFrame, probabilities: DataFrame, tiers: DataFrame,
                 pressure: DataFrame) -> DataFrame:
    """Apply the decision table to every missing pair with usable probabilities.

    ``tiers``: ``id, risk_tier``; ``pressure``: ``id, pressure``. Aggression is
    the tier weight plus pressure (an unknown tier has no weight, so the
    favourite is kept). The third outcome is never chosen.
    """
    probs = probabilities.filter(F.col("p_home").isNotNull())
    df = (
        pairs.join(probs, "fixture_id")
        .join(tiers.select(F.col("id").alias("user_id"), "risk_tier"), "user_id")
        .join(pressure.select(F.col("id").alias("user_id"), "pressure"), "user_id")
    )
    return decide(df)


def decide(pairs: DataFrame) -> DataFrame:
    """The decision table for pairs with the columns of :func:`implied_probabilities`, ``risk_tier`` and ``pressure``."""
    weight = F.lit(None).cast("int")
    for tier, w in rules.TIER_WEIGHTS.items():
        weight = F.when(F.col("risk_tier") == tier, F.lit(w)).otherwise(weight)
    aggro = (weight + F.col("pressure")).cast("int")
    p_run = (
        F.when(F.col("runner_up") == "H", F.col("p_home"))
        .when(F.col("runner_up") == "D", F.col("p_draw"))
        .otherwise(F.col("p_away"))
    )
    plausible = (p_run >= rules.RUNNER_UP_MIN_PROBABILITY) & (F.col("gap") <= rules.RUNNER_UP_MAX_GAP)
    pick = (
        F.when((F.col("aggro") >= 3) & plausible, F.col("runner_up"))
        .when(
            (F.col("aggro") == 2) & plausible & (F.col("gap") <= rules.COIN_FLIP_MAX_GAP),
            F.when(coin_is_low(F.col("user_id"), F.col("fixture_id")), F.col("runner_up")).otherwise(
                F.col("favorite")
            ),
        )
        .otherwise(F.col("favorite"))
    )
    return pairs.withColumn("aggro", aggro).select(
        "user_id", "fixture_id", pick.alias("pick"), "favorite", "risk_tier",
        F.col("pressure").cast("int").alias("pressure"), "aggro", "p_home", "p_draw", "p_away",
    )


def auto_pick_rows(choices: DataFrame, made_at: Column) -> DataFrame:
    """Prediction rows for chosen picks, with the audit struct of the decision."""
    reasoning = F.struct(
        F.struct(F.col("p_home").alias("H"), F.col("p_draw").alias("D"), F.col("p_away").alias("A")).alias(
            "implied_probs"
        ),
        F.col("favorite").alias("favorite"),
        F.col("risk_tier").alias("risk_tier"),
        F.col("pressure").alias("pressure"),
        F.col("aggro").alias("aggro"),
        F.col("pick").alias("chosen"),
    ).cast(AUTO_REASONING)
    return choices.select(
        "user_id", "fixture_id", "pick", made_at.alias("updated_at"),
        F.lit("auto").alias("source"), reasoning.alias("auto_reasoning"),
    )


def decide_over_time(players: DataFrame, pairs: DataFrame, fixtures: DataFrame, steps: DataFrame, slots: DataFrame) -> DataFrame:
    """The automatic pick of every pair, under the pressure of the moment at which its fixture is decided.

    ``players``: id and effective risk_tier. ``pairs``: user_id and fixture_id.
    ``fixtures``: id, the final odds and ``at``, when picks on it are made.
    ``steps`` and ``slots``: the standings over time at those moments. Fixtures
    without usable odds get no pick.
    """
    odds = implied_probabilities(fixtures).filter("p_home IS NOT NULL")
    leader = slots.join(standings.leader_over_time(steps), "slot", "left").select("slot", "at", F.greatest("leader", F.lit(0)).alias("leader"))
    moments = fixtures.select(F.col("id").alias("fixture_id"), "at").join(leader, "at").join(odds, "fixture_id")
    asked = pairs.join(moments, "fixture_id").join(players.select(F.col("id").alias("user_id"), "risk_tier"), "user_id")
    own = steps.select(F.col("user_id").alias("id"), "points", F.col("slot").alias("since"), "until").join(players, "id", "left_semi")
    held = (F.col("user_id") == F.col("id")) & (F.col("since") <= F.col("slot")) & (F.col("slot") < F.col("until"))
    known = asked.join(own, held, "left")
    gap = F.greatest(F.col("leader") - F.coalesce("points", F.lit(0)), F.lit(0))
    return decide(known.withColumn("pressure", pressure_level(gap)))


def backtest(profiles: DataFrame, predictions: DataFrame, fixtures: DataFrame) -> DataFrame:
    """What automatic picks would have earned each opted-in player this season, beside their real picks.

    Every finished fixture with scores and usable final odds is decided as it
    would have been a day before kickoff: under the standings from fixtures that
    had started by then. Replayed picks never enter the standings.
    """
    players = opted_in_profiles(profiles)
    replayed = standings.finished_fixtures(fixtures).filter(
        "home_score IS NOT NULL AND away_score IS NOT NULL AND home_odds > 0 AND draw_odds > 0 AND away_odds > 0"
    )
    decided = replayed.select("id", "home_odds", "draw_odds", "away_odds", (F.col("kickoff_utc") - F.lit(rules.FREEZE_WINDOW)).alias("at"))
    sheet = standings.finished_fixtures(fixtures).select(F.col("id").alias("fixture_id"), F.explode(F.lit(list(rules.OUTCOMES))).alias("pick"), F.lit("").alias("user_id"))
    # A fixture counts strictly after its kickoff.
    started = fixtures.select(F.col("id").alias("fixture_id"), (F.col("kickoff_utc") + F.expr("INTERVAL '0.000001' SECOND")).alias("at"))
    changes = standings.scored_picks(sheet, fixtures).select("fixture_id", "pick", "points").join(started, "fixture_id")

    steps = standings.standings_over_time(profiles, predictions, changes, decided)
    pairs = players.select(F.col("id").alias("user_id")).crossJoin(replayed.select(F.col("id").alias("fixture_id")))
    policy = decide_over_time(players, pairs, decided, steps, standings.clock_slots(decided))
    own = predictions.join(players.select(F.col("id").alias("user_id")), "user_id", "left_semi")

    def scored(picks: DataFrame, name: str) -> DataFrame:
        return standings.scored_picks(picks, replayed).groupBy("user_id").agg(
            F.count("*").alias(f"{name}_picks"), F.count_if("correct").alias(f"{name}_correct"), F.sum("points").alias(f"{name}_points")
        )

    counted = replayed.agg(F.count("*").alias("fixtures"))
    rows = players.withColumnRenamed("id", "user_id").crossJoin(F.broadcast(counted))
    rows = rows.join(scored(policy, "policy"), "user_id", "left").join(scored(own, "own"), "user_id", "left")
    numbers = ("policy_correct", "policy_points", "own_picks", "own_correct", "own_points")
    return rows.select("user_id", "risk_tier", "fixtures", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers))


def absent_picks(predictions: DataFrame, rows: DataFrame) -> DataFrame:
    """The automatic pick rows whose (player, fixture) has no pick yet: the rows to append."""
    return rows.join(predictions.select("user_id", "fixture_id"), ["user_id", "fixture_id"], "left_anti").select(
        *PREDICTION_COLUMNS
    )


def insert_auto_picks(predictions: DataFrame, rows: DataFrame) -> DataFrame:
    """Insert automatic picks only where no pick exists; an existing pick is never replaced."""
    return predictions.select(*PREDICTION_COLUMNS).unionByName(absent_picks(predictions, rows))


def auto_picks_per_user(predictions: DataFrame) -> DataFrame:
    """Number of automatic picks per player (players without a profile included)."""
    return predictions.filter(F.col("source") == "auto").groupBy("user_id").agg(
        F.count(F.lit(1)).cast("long").alias("auto_picks")
    )


def board_for_pressure(profiles: DataFrame, predictions: DataFrame, fixtures: DataFrame) -> DataFrame:
    """The unordered leaderboard used to measure pressure."""
    return standings.leaderboard(profiles, predictions, fixtures, ordered=False)


def auto_pickable(fixtures: DataFrame, as_of: clock.AsOf) -> DataFrame:
    return schedule.auto_pickable_fixtures(fixtures, as_of)
