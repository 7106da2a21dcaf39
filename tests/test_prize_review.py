"""Evidence for the prize review, the season outlook and the fixture timeline, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations

from tests.test_rules import fixture_row
from touchline.operators import account_groups, fair_play, fixture_history, standings
from touchline.plans.publish import publish
from touchline.sources.tables import FIXTURES, PREDICTIONS, PROFILES, SCHEMAS

NOON = datetime(2025, 1, 18, 12, tzinfo=timezone.utc)


def hours(n: float) -> datetime:
    return NOON + timedelta(hours=n)


def test_matching_sheets_equal_brute_force(spark, monkeypatch):
    """Groups are cut into blocks of three players, so most pairs meet across blocks."""
    monkeypatch.setattr(fair_play, "BLOCK", 3)
    rng = random.Random(7)
    fixtures = [fixture_row(f, matchday=day) for f, day in [(1, 1), (2, 1), (3, 2), (4, 2), (5, 3), (6, None)]]
    players = [f"{'Uu'[k % 2]}{k}" for k in range(40)]
    rows = [
        (user, f, rng.choice("HHHD"), NOON + timedelta(microseconds=rng.randrange(10**9)), "auto" if rng.random() < 0.05 else "manual", None)
        for user in players for f in range(1, 7) if rng.random() < 0.9
    ]
    held = defaultdict(dict)
    for user, f, pick, at, source, _ in rows:
        if source == "manual":
            held[user][f] = (pick, at)
    expected = {}
    for a, b in combinations(sorted(players), 2):
        apart = []
        for day in ([1, 2], [3, 4], [5]):
            if all(f in held[a] and f in held[b] and held[a][f][0] == held[b][f][0] for f in day):
                apart.append(min(abs(held[a][f][1] - held[b][f][1]) for f in day))
        if apart:
            expected[a, b] = (len(apart), min(apart).total_seconds())
    tables = spark.createDataFrame(rows, PREDICTIONS), spark.createDataFrame(fixtures, FIXTURES)
    found = fair_play.matching_pick_sheets(*tables).collect()
    assert len(found) == len(expected) > 100
    assert {(r.user_a, r.user_b): (r.matchdays, r.closest_seconds) for r in found} == expected
    partners = Counter(user for pair in expected for user in pair)
    assert {r.user_id: r.partners for r in fair_play.sheet_partners(*tables).collect()} == partners


def test_sheets_send_a_player_once_and_links_need_no_profiles(spark, capsys):
    """Long ids make up most of what is shuffled, so players are not sent for each matchday or for a column nobody reads."""
    fixtures = publish(spark.createDataFrame([fixture_row(f, matchday=f % 2) for f in range(4)], FIXTURES), "fixtures")
    picks = publish(spark.createDataFrame([(user, f, "H", NOON, "manual", None) for user in "ab" for f in range(4)], PREDICTIONS), "predictions")
    sheets = fair_play.complete_sheets(picks, fixtures, times=False)
    sheets.explain()
    assert sorted(re.findall(r"hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", capsys.readouterr().out))) == ["matchday", "user_id"]
    assert sorted(tuple(r) for r in sheets.collect()) == [(user, day, ["H", "H"]) for user in "ab" for day in (0, 1)]

    signups = spark.createDataFrame([(user, "one@example.com", None, NOON) for user in "ab"], SCHEMAS["signups"])
    linked = account_groups.duplicate_accounts(signups, spark.createDataFrame([("a", "a", None, 20, NOON, False, None)], PROFILES))
    linked.select("id", "accounts").explain()
    assert "LeftOuter" not in capsys.readouterr().out
    assert sorted(tuple(r) for r in linked.collect()) == [("a", "a", 2, True), ("b", "a", 2, False)]


def test_late_picks_and_their_reasons(spark):
    fixtures = [
        fixture_row(1, "FINISHED", hours(0), 1, 0), fixture_row(2, "TIMED", hours(-5)), fixture_row(3, "TIMED", hours(48)),
        fixture_row(4, "POSTPONED", hours(0), 1, 0),
    ]
    versions = [(1, hours(-90), hours(0), "TIMED"), (1, hours(0), hours(0), "IN_PLAY"), (2, hours(-90), hours(24), "TIMED"), (3, hours(-90), hours(0), "TIMED"),
                (4, hours(-90), hours(0), "TIMED")]
    picks = {
        ("in time", 1): -2.001, ("at the lock", 1): -2, ("during play", 1): 1, ("too early", 1): -91, ("on the old date", 2): -6, ("before both", 2): -8,
        ("put back", 3): -3, ("postponed later", 4): -3, ("no such fixture", 9): 0, ("late, no points", 4): -1,
    }
    rows = [(user, f, "H", hours(at), "manual", None) for (user, f), at in picks.items()]
    found = fair_play.pick_lock_audit(
        spark.createDataFrame(rows, PREDICTIONS), spark.createDataFrame(fixtures, FIXTURES), spark.createDataFrame(versions, SCHEMAS["fixture_versions"])
    ).collect()
    assert {r.user_id: (r.reason, r.lock_at and r.lock_at.astimezone(timezone.utc), r.points) for r in found} == {
        "at the lock": ("locked", hours(-2), 5), "during play": ("status", hours(-2), 5), "too early": ("unknown", None, 5),
        "on the old date": ("moved", hours(-7), 0), "no such fixture": ("unknown", None, 0), "late, no points": ("locked", hours(-2), 0),
    }


def test_prize_places_share_ties_across_hours(spark):
    rng = random.Random(8)
    rows = [(f"u{k}", rng.choice([5, 9]), rng.choice([0, 1]), 3, hours(rng.choice([0, 0.1, 0.5, 1, 26]))) for k in range(80)]
    order = {r[0]: (-r[1], -r[2], -r[3], r[4]) for r in rows}
    found = fair_play.prize_places(spark.createDataFrame(rows, "user_id string, points long, correct_draws long, matches_predicted long, created_at timestamp"))
    assert {r.user_id: r.place for r in found.collect()} == {u: 1 + sum(o < key for o in order.values()) for u, key in order.items()}


def test_outlook_before_and_at_the_end_of_a_season(spark):
    profiles = spark.createDataFrame([(u, u, None, 20, NOON, False, None) for u in "abc"], PROFILES)
    fixtures = [
        fixture_row(1, "FINISHED", hours(-99), 2, 0, odds=(4.0, 3.0, 2.0)), fixture_row(2, "IN_PLAY", hours(-1), 0, 0, odds=(2.0, 3.5, 4.5)),
        fixture_row(3, "TIMED", hours(1)), fixture_row(4, "TIMED", hours(20), odds=(2.0, 3.5, 4.5)), fixture_row(5, "POSTPONED", hours(9)),
    ]
    rows = [("a", 1, "H"), ("a", 2, "D"), ("a", 3, "A"), ("a", 5, "H"), ("b", 1, "A"), ("b", 2, "x"), ("b", 4, "H"), ("z", 1, "H")]
    picks = spark.createDataFrame([(*r, NOON, "manual", None) for r in rows], PREDICTIONS)
    outlook = standings.season_outlook(profiles, picks, spark.createDataFrame(fixtures, FIXTURES), NOON)
    # Fixture 3 is locked and has no odds yet, so a pick on it may still earn 10; fixture 4 offers 9.
    assert sorted(tuple(r) for r in outlook.collect()) == [
        ("a", 8, 8 + 7 + 10 + 9, 1, 3, 1, 0, True), ("b", 0, 9, 1, 3, 0, 0, True), ("c", 0, 9, 1, 0, 1, 3, False),
    ]
    over = standings.season_outlook(profiles, picks, spark.createDataFrame(fixtures[:1], FIXTURES), NOON)
    assert sorted((r.user_id, r.max_points, r.best_rank, r.can_be_eligible) for r in over.collect()) == [("a", 8, 1, True), ("b", 0, 2, True), ("c", 0, 2, False)]
    assert standings.season_outlook(profiles, picks, spark.createDataFrame([], FIXTURES), NOON).filter("max_points = 0 AND can_be_eligible").count() == 3


def test_timeline_of_returning_states_and_corrected_scores(spark):
    told = [  # payload, hour, status, home score, away score
        (1, 0, "TIMED", None, None), (2, 1, "TIMED", None, None), (4, 2, "FINISHED", 1, 0), (3, 2, "IN_PLAY", 1, 0), (5, 3, "FINISHED", 1, 1),
        (6, 4, "FINISHED", 1, 0), (7, 5, "FINISHED", None, 0), (8, 6, None, None, 0), (9, 7, "FINISHED", None, 0),
    ]
    rows = [(p, hours(h), 1, NOON, status, home, away) for p, h, status, home, away in told]
    schema = "payload_id long, fetched_at timestamp, id long, kickoff_utc timestamp, status string, home_score int, away_score int"
    found = fixture_history.fixture_timeline(spark.createDataFrame(rows, schema).repartition(3)).orderBy("valid_from", "payload_id").collect()
    assert [(r.payload_id, r.corrected) for r in found] == [(1, False), (3, False), (4, False), (5, True), (6, True), (7, True), (8, False), (9, False)]
    assert [r.valid_to for r in found] == [r.valid_from for r in found[1:]] + [None]
