"""Contest rules on small rows built here: scoring, participation, rank, decisions and boundaries."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from touchline.functions import scoring
from touchline.operators import autopick, players, reminders, schedule, standings
from touchline.sources import feeds
from touchline.sources.tables import FIXTURES, PREDICTIONS, PROFILES, SCHEMAS

AS_OF = datetime(2025, 1, 18, 15, 40, tzinfo=timezone.utc)


def _d(x):
    return None if x is None else Decimal(str(x))


def fixture_row(fid, status="SCHEDULED", kickoff=None, hs=None, as_=None, odds=(None, None, None),
                preview=(None, None, None), preview_at=None, matchday=1, home="Home", away="Away"):
    kickoff = kickoff or AS_OF + timedelta(days=7)
    return (fid, matchday, kickoff, home, away, None, None, status, hs, as_, *map(_d, odds), *map(_d, preview),
            preview_at, AS_OF - timedelta(minutes=5))


# ---------------------------------------------------------------------------
# Scoring
# ---------------------------------------------------------------------------

SCORE_CASES = [
    # pick, home score, away score, odds (H, D, A), points
    ("H", 2, 0, (None, None, None), 5),
    ("D", 1, 1, (None, None, None), 6),
    ("A", 2, 0, (None, None, None), 0),
    ("H", 2, 0, (1.57, 4.0, 5.5), 4),
    ("A", 0, 2, (1.57, 4.0, 5.5), 10),
    ("D", 1, 1, (1.57, 4.0, 5.5), 8),
    ("H", 2, 0, (2.5, 3.0, 3.0), 5),
    ("H", 1, 0, (2.25, 3.0, 3.0), 5),
    ("D", 0, 0, (2.0, None, 3.0), 6),
    ("H", 1, 0, (0, 3.0, 3.0), 4),
]


def test_scoring_examples(spark):
    fixtures = spark.createDataFrame(
        [fixture_row(i, "FINISHED", hs=hs, as_=a, odds=odds) for i, (_, hs, a, odds, _) in enumerate(SCORE_CASES)],
        FIXTURES,
    )
    picks = spark.createDataFrame(
        [("u", i, pick, AS_OF, "manual", None) for i, (pick, *_rest) in enumerate(SCORE_CASES)], PREDICTIONS
    )
    got = {r["fixture_id"]: r["points"] for r in standings.scored_picks(picks, fixtures).collect()}
    assert got == {i: case[-1] for i, case in enumerate(SCORE_CASES)}


def test_preview_odds_never_score_and_null_score_draw_counts(spark):
    fixtures = spark.createDataFrame([
        fixture_row(1, "FINISHED", hs=1, as_=0, preview=(4.5, 3.0, 3.0)),
        fixture_row(2, "FINISHED"),
        fixture_row(3, "IN_PLAY", hs=1, as_=0),
    ], FIXTURES)
    picks = spark.createDataFrame(
        [("u", 1, "H", AS_OF, "manual", None), ("u", 2, "D", AS_OF, "manual", None),
         ("u", 3, "H", AS_OF, "manual", None), ("u", 99, "H", AS_OF, "manual", None)],
        PREDICTIONS,
    )
    rows = {r["fixture_id"]: r for r in standings.scored_picks(picks, fixtures).collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["points"] == 5
    assert rows[2]["points"] == 0 and rows[2]["correct"] is True and rows[2]["outcome"] == "D"


@pytest.mark.parametrize("n,d,pct,eligible", [
    (15, 30, 50.0, False), (3, 4, 75.0, True), (23, 80, 28.8, False), (0, 0, 100.0, True),
    (1499, 2000, 75.0, False), (1, 3, 33.3, False), (2, 3, 66.7, False),
])
def test_participation_rounding(spark, n, d, pct, eligible):
    row = spark.createDataFrame([(n, d)], "n long, d long").select(
        scoring.participation_pct(F.col("n"), F.col("d")).alias("pct"),
        scoring.is_eligible(F.col("n"), F.col("d")).alias("ok"),
    ).first()
    assert (row["pct"], row["ok"]) == (pct, eligible)


def test_competition_rank(spark):
    totals = spark.createDataFrame([("a", 10), ("b", 10), ("c", 4), ("d", 0)], "user_id string, points long")
    got = {r["user_id"]: r["rank"] for r in standings.rank_players(totals).collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 4}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=60), min_size=1, max_size=40))
def test_histogram_rank_equals_window_rank(spark, points):
    totals = spark.createDataFrame([(f"p{i}", p) for i, p in enumerate(points)], "user_id string, points long")
    ours = {r["user_id"]: r["rank"] for r in standings.rank_players(totals).collect()}
    window = totals.withColumn("rank", F.rank().over(Window.orderBy(F.col("points").desc())))
    assert ours == {r["user_id"]: r["rank"] for r in window.collect()}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(
    st.sampled_from(["H", "D", "A", None]), st.one_of(st.none(), st.integers(0, 5)),
    st.one_of(st.none(), st.integers(0, 5)),
    st.one_of(st.none(), st.decimals(min_value=0, max_value=20, places=2)),
), min_size=1, max_size=20))
def test_points_are_zero_or_between_floor_and_ceiling(spark, cases):
    fixtures = spark.createDataFrame(
        [fixture_row(i, "FINISHED", hs=hs, as_=a, odds=(p, p, p)) for i, (_, hs, a, p) in enumerate(cases)],
        FIXTURES,
    )
    picks = spark.createDataFrame(
        [("u", i, pick, AS_OF, "manual", None) for i, (pick, *_r) in enumerate(cases)], PREDICTIONS
    )
    for r in standings.scored_picks(picks, fixtures).collect():
        assert r["points"] == 0 or 4 <= r["points"] <= 10


# ---------------------------------------------------------------------------
# Automatic picks
# ---------------------------------------------------------------------------

def js_hash(text: str) -> int:
    h = 0
    for unit in text.encode("utf-16-le").hex(" ", 2).split():
        h = (31 * h + int.from_bytes(bytes.fromhex(unit), "little")) % (1 << 32)
    return h


def test_coin_hash(spark):
    texts = ["abc", "00000000-0000-4000-8000-000000000005:500122", "", "é€😀x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", autopick.string_hash32(F.col("t")))
    got = {r[0]: r[1] for r in df.collect()}
    assert got["abc"] == 96354
    assert got["00000000-0000-4000-8000-000000000005:500122"] == 4255911661
    for t in texts:
        assert got[t] == js_hash(t)


DECISIONS = [
    # odds (H, D, A), tier, pressure, expected pick (None: depends on the coin)
    ((1.2, 7, 13), "aggressive", 2, "H"),
    ((1.57, 4, 5.5), "aggressive", 2, "H"),
    ((2.0, 3.4, 3.8), "aggressive", 1, "D"),
    ((2.0, 3.4, 3.8), "balanced", 1, "H"),
    ((2.5, 3, 3), "aggressive", 1, "D"),
    ((2.6, 3.3, 2.6), "conservative", 0, "H"),
    ((2.4, 3.3, 3.0), "balanced", 1, None),
    ((2.0, 3.4, 3.8), "mystery", 2, "H"),
]


def test_decision_table(spark):
    fixtures = spark.createDataFrame(
        [fixture_row(i, odds=odds) for i, (odds, *_r) in enumerate(DECISIONS)], FIXTURES
    )
    probs = autopick.implied_probabilities(fixtures)
    users = [f"user-{i}" for i in range(len(DECISIONS))]
    pairs = spark.createDataFrame([(u, i) for i, u in enumerate(users)], "user_id string, fixture_id long")
    tiers = spark.createDataFrame([(u, d[1]) for u, d in zip(users, DECISIONS)], "id string, risk_tier string")
    pressure = spark.createDataFrame([(u, d[2]) for u, d in zip(users, DECISIONS)], "id string, pressure int")
    got = {r["fixture_id"]: r for r in autopick.choose_picks(pairs, probs, tiers, pressure).collect()}
    for i, (_odds, _tier, _p, pick) in enumerate(DECISIONS):
        if pick is None:
            low = js_hash(f"{users[i]}:{i}") < (1 << 31)
            pick = "A" if low else "H"
        assert got[i]["pick"] == pick, (i, got[i])
    assert got[7]["aggro"] is None


def test_implied_probabilities_ties_and_zero_prices(spark):
    fixtures = spark.createDataFrame([
        fixture_row(1, odds=(2.6, 3.3, 2.6)),
        fixture_row(2, odds=(2.5, 3, 3)),
        fixture_row(3, odds=(0, 3, 3)),
        fixture_row(4, odds=(2.0, None, 3.0)),
    ], FIXTURES)
    got = {r["fixture_id"]: r for r in autopick.implied_probabilities(fixtures).collect()}
    assert (got[1]["favorite"], got[1]["runner_up"]) == ("H", "A")
    assert (got[2]["favorite"], got[2]["runner_up"]) == ("H", "D")
    assert got[3]["p_home"] is None and got[3]["favorite"] is None
    assert 4 not in got
    assert abs(got[2]["p_home"] - 0.375) < 1e-12


def test_leader_pressure_bands(spark):
    board = spark.createDataFrame(
        [("lead", 50, 1), ("g5", 45, 2), ("g6", 44, 3), ("g20", 30, 4), ("g21", 29, 5)],
        "user_id string, points long, rank long",
    )
    players_df = spark.createDataFrame([(u,) for u in ["lead", "g5", "g6", "g20", "g21", "ghost"]], "id string")
    got = {r["id"]: r["pressure"] for r in autopick.leader_pressure(players_df, board).collect()}
    assert got == {"lead": 0, "g5": 0, "g6": 1, "g20": 1, "g21": 2, "ghost": 0}


def test_auto_pick_never_replaces_and_reruns_add_nothing(spark):
    from touchline.plans import ticks

    fixtures = spark.createDataFrame([
        fixture_row(1, odds=(2.0, 3.4, 3.8)),
        fixture_row(2, odds=(1.5, 4.0, 6.0)),
        fixture_row(3, odds=(2.0, 3.4, 3.8), kickoff=AS_OF + timedelta(hours=1)),
    ], FIXTURES)
    profiles = spark.createDataFrame([
        ("p1", "One", "9000000001", 30, AS_OF - timedelta(days=9), True, None),
        ("p2", "Two", "9000000002", 30, AS_OF - timedelta(days=9), False, "aggressive"),
    ], PROFILES)
    existing = spark.createDataFrame([("p1", 1, "A", AS_OF, "manual", None)], PREDICTIONS)
    first = ticks.auto_pick_tick(profiles, existing, fixtures, AS_OF).predictions
    rows = {(r["user_id"], r["fixture_id"]): r for r in first.collect()}
    assert set(rows) == {("p1", 1), ("p1", 2)}
    assert rows[("p1", 1)]["pick"] == "A" and rows[("p1", 1)]["source"] == "manual"
    assert rows[("p1", 2)]["source"] == "auto" and rows[("p1", 2)]["auto_reasoning"]["chosen"] == "H"
    again = ticks.auto_pick_tick(profiles, spark.createDataFrame(first.collect(), PREDICTIONS), fixtures, AS_OF)
    assert again.predictions.count() == 2
    assert again.report.first()["written"] == 0


# ---------------------------------------------------------------------------
# Boundaries of the clock
# ---------------------------------------------------------------------------

def test_lock_freeze_and_preview_boundaries(spark):
    rows = [
        fixture_row(1, kickoff=AS_OF + timedelta(hours=2)),
        fixture_row(2, kickoff=AS_OF + timedelta(hours=2, seconds=1)),
        fixture_row(3, "POSTPONED", kickoff=AS_OF + timedelta(days=7)),
        fixture_row(4, "TIMED", kickoff=AS_OF + timedelta(hours=24)),
        fixture_row(5, "TIMED", kickoff=AS_OF + timedelta(hours=24, seconds=1)),
        fixture_row(6, kickoff=AS_OF + timedelta(days=3), preview_at=AS_OF - timedelta(hours=4)),
        fixture_row(7, kickoff=AS_OF + timedelta(days=3), preview_at=AS_OF - timedelta(hours=4, seconds=1)),
        fixture_row(8, "scheduled", kickoff=AS_OF + timedelta(days=3)),
    ]
    fixtures = spark.createDataFrame(rows, FIXTURES)
    open_ids = {r["id"] for r in schedule.open_fixtures(fixtures, AS_OF).collect()}
    freeze_ids = {r["id"] for r in schedule.due_for_freeze(fixtures, AS_OF).collect()}
    preview_ids = {r["id"] for r in schedule.due_for_preview(fixtures, AS_OF).collect()}
    assert 1 not in open_ids and 2 in open_ids and 3 not in open_ids and 8 not in open_ids
    assert 4 in freeze_ids and 5 not in freeze_ids and 5 in preview_ids
    assert 6 not in preview_ids and 7 in preview_ids


def test_sync_health_edges(spark):
    empty = spark.createDataFrame([], FIXTURES)
    row = schedule.sync_health(empty, AS_OF).first()
    assert (row["fixtures"], row["age_seconds"], row["too_soon"]) == (0, 999999, False)
    recent = spark.createDataFrame([fixture_row(1)], FIXTURES).withColumn(
        "synced_at", F.lit(AS_OF - timedelta(seconds=59, microseconds=600000))
    )
    row = schedule.sync_health(recent, AS_OF).first()
    assert (row["age_seconds"], row["too_soon"]) == (60, False)


def test_current_matchday_ignores_nulls_and_clock(spark):
    fixtures = spark.createDataFrame([
        fixture_row(1, matchday=None), fixture_row(2, matchday=7, kickoff=AS_OF - timedelta(days=3)),
        fixture_row(3, "FINISHED", matchday=2),
    ], FIXTURES)
    assert [r["matchday"] for r in schedule.current_matchday(fixtures).collect()] == [7]
    none = spark.createDataFrame([fixture_row(1, matchday=None)], FIXTURES)
    assert schedule.current_matchday(none).count() == 0


# ---------------------------------------------------------------------------
# Players, settings, quota and reminders
# ---------------------------------------------------------------------------

def test_signup_validation(spark):
    # Made-up signups for the test, not real people.
    rows = [
        ("a", "a@example.com", '{"phone": "9876543210", "age": 17, "full_name": "A"}'),
        ("b", "b@example.com", '{"phone": "9876543211", "age": "18", "full_name": "B"}'),
        ("c", "c@example.com", '{"phone": "9876543212", "age": 119, "full_name": "C"}'),
        ("d", "d@example.com", '{"phone": "9876543213", "age": 120, "full_name": "D"}'),
        ("e", "e@example.com", '{"phone": "9876543214", "full_name": "E"}'),
        ("f", "f@example.com", '{"phone": "9876543215", "age": "abc", "full_name": "F"}'),
        ("g", "sam@example.com", '{"phone": " 9876543216 ", "age": " 30 ", "full_name": "   "}'),
        ("h", None, '{"phone": "9876543217", "age": 30}'),
        ("i", None, '{"phone": "9876543218\\n", "age": 30}'),
        ("j", None, '{"phone": "5876543218", "age": 30}'),
        ("k", None, None),
        ("l", None, '{"phone": "9876543219", "age": "25.0"}'),
    ]
    signups = spark.createDataFrame([(*r, AS_OF) for r in rows], SCHEMAS["signups"])
    got = {r["id"]: r for r in players.validate_signups(signups).collect()}
    reasons = {k: v["reason"] for k, v in got.items()}
    assert reasons == {
        "a": "age_range", "b": None, "c": None, "d": "age_range", "e": "age_range", "f": "age_not_integer",
        "g": None, "h": None, "i": "phone", "j": "phone", "k": "phone", "l": "age_not_integer",
    }
    assert got["g"]["full_name"] == "sam" and got["g"]["phone"] == "9876543216" and got["g"]["age_at_signup"] == 30
    assert got["h"]["full_name"] == "Player"


def test_setting_change_validation(spark):
    uid = "7D40F32D-E0BD-49E1-8CCC-4515CCC31C96"
    bodies = [
        (1, f'{{"id": "{uid}", "risk_tier": "aggressive"}}'),
        (2, f'{{"id": "{uid}", "risk_tier": "aggressive", "enabled": "true"}}'),
        (3, f'{{"id": "{uid}", "enabled": false}}'),
        (4, '{"id": "not-a-uuid", "risk_tier": "balanced"}'),
        (5, '{"id": "'),
        (6, f'{{"id": "{uid}", "risk_tier": "Balanced"}}'),
        (7, f'{{"id": "{uid}", "risk_tier": "balanced", "enabled": 1}}'),
        (8, f'{{"id": "{uid}", "risk_tier": "conservative", "enabled": null}}'),
    ]
    requests = spark.createDataFrame([(s, AS_OF, b) for s, b in bodies], SCHEMAS["setting_requests"])
    got = {r["seq"]: r for r in players.validate_setting_changes(requests).collect()}
    assert {k: v["reason"] for k, v in got.items()} == {
        1: None, 2: "bad_enabled", 3: "bad_tier", 4: "bad_id", 5: "invalid_json", 6: "bad_tier",
        7: "bad_enabled", 8: None,
    }
    assert got[1]["enabled"] is True and got[1]["user_id"] == uid.lower()
    assert got[8]["enabled"] is True


def test_send_quota_cases(spark):
    bodies = [
        (1, True, '{"plan": [{"creditsType": "sendLimit", "credits": 120}]}'),
        (2, True, '{"plan": [{"creditsType": "emailCredits", "credits": 5}]}'),
        (3, True, '{"plan": [{"creditsType": "sendLimit", "credits": "120"}]}'),
        (4, False, "upstream error"),
        (5, True, '{"plan": [{"creditsType": "sendLimit", "credits": 0}]}'),
        (6, True, "not json"),
    ]
    payloads = spark.createDataFrame(
        [(i, "mail_account", AS_OF, ok, 200, b) for i, ok, b in bodies], SCHEMAS["feed_payloads"]
    )
    got = {r["payload_id"]: (r["quota"], r["can_send"]) for r in feeds.send_quota(payloads).collect()}
    assert got == {1: (120, True), 2: (100000, True), 3: (None, False), 4: (None, False), 5: (0, False),
                   6: (None, False)}


def test_one_pick_in_the_matchday_means_no_reminder(spark):
    fixtures = spark.createDataFrame(
        [fixture_row(i, matchday=7) for i in range(10)] + [fixture_row(10, matchday=8)], FIXTURES
    )
    profiles = spark.createDataFrame([
        (f"p{i}", f"P{i}", f"900000000{i}", 30, AS_OF - timedelta(days=10 - i), False, None) for i in range(4)
    ], PROFILES)
    signups = spark.createDataFrame(
        [(f"p{i}", f"p{i}@example.com", None, AS_OF) for i in range(3)], SCHEMAS["signups"]
    )
    picks = spark.createDataFrame(
        [("p0", 3, "H", AS_OF, "manual", None), ("p1", 10, "H", AS_OF, "manual", None)], PREDICTIONS
    )
    log = spark.createDataFrame([("p2", 7, AS_OF)], SCHEMAS["reminder_log"])
    out = reminders.reminder_candidates(profiles, signups, picks, fixtures, log, schedule.current_matchday(fixtures))
    assert [r["user_id"] for r in out.collect()] == ["p1"]


def test_outbox_escapes_names(spark):
    cands = spark.createDataFrame(
        [("u1", "a@example.com", "<b>Tom & 'Jo'</b>", 7), ("u2", None, "", 7), ("u3", None, None, 7)],
        "user_id string, email string, full_name string, matchday int",
    )
    rows = {r["user_id"]: r for r in reminders.reminder_outbox(cands).collect()}
    assert "&lt;b&gt;Tom &amp; &#39;Jo&#39;&lt;/b&gt;" in rows["u1"]["body"]
    assert rows["u2"]["greeting_name"] == "there" and rows["u3"]["greeting_name"] == "there"
    assert rows["u1"]["subject"] == "Gameweek 7 is open — predict now"


# ---------------------------------------------------------------------------
# Store writers
# ---------------------------------------------------------------------------

def test_cascade_removes_orphans_and_picks_of_removed_fixtures(spark):
    profiles = spark.createDataFrame([
        ("keep", "K", "9000000001", 30, AS_OF, False, None),
        ("gone", "G", "9000000002", 30, AS_OF, False, None),
    ], PROFILES)
    signups = spark.createDataFrame([("keep", None, None, AS_OF)], SCHEMAS["signups"])
    picks = spark.createDataFrame([
        ("keep", 1, "H", AS_OF, "manual", None), ("keep", 2, "D", AS_OF, "manual", None),
        ("gone", 1, "A", AS_OF, "manual", None),
    ], PREDICTIONS)
    log = spark.createDataFrame([("keep", 3, AS_OF), ("gone", 3, AS_OF)], SCHEMAS["reminder_log"])
    removed = spark.createDataFrame([(2,)], "id long")
    out = players.cascade_delete(profiles, signups, picks, log, removed)
    assert [r["id"] for r in out.profiles.collect()] == ["keep"]
    assert [(r["user_id"], r["fixture_id"]) for r in out.predictions.collect()] == [("keep", 1)]
    assert [r["user_id"] for r in out.reminder_log.collect()] == ["keep"]


def test_second_sync_tick_keeps_final_odds_and_fresh_preview_stamps(spark, small_dir):
    from touchline.plans.sync import fixture_sync_tick
    from touchline.sources.tables import Store

    s = Store(spark, small_dir)
    first = fixture_sync_tick(s.fixtures, s.feed_payloads, s.team_aliases, AS_OF, force=True)
    assert first.ran
    state = spark.createDataFrame(first.fixtures.collect(), FIXTURES)
    later = AS_OF + timedelta(minutes=5)
    second = fixture_sync_tick(state, s.feed_payloads, s.team_aliases, later)
    assert second.ran
    before = {r["id"]: r for r in state.collect()}
    after = {r["id"]: r for r in second.fixtures.collect()}
    for fid, row in before.items():
        if row["home_odds"] is not None:
            assert (after[fid]["home_odds"], after[fid]["draw_odds"], after[fid]["away_odds"]) == (
                row["home_odds"], row["draw_odds"], row["away_odds"])
        if row["preview_synced_at"] is not None and row["preview_synced_at"] >= AS_OF.replace(tzinfo=None):
            assert after[fid]["preview_synced_at"] == row["preview_synced_at"]
    too_soon = fixture_sync_tick(second.fixtures, s.feed_payloads, s.team_aliases, later)
    assert not too_soon.ran and too_soon.reason == "too_soon"


def test_frozen_odds_never_change(spark):
    from touchline.operators import fixture_store

    fixtures = spark.createDataFrame([
        fixture_row(1, "TIMED", kickoff=AS_OF + timedelta(hours=5), odds=(2.0, 3.0, 4.0)),
        fixture_row(2, "TIMED", kickoff=AS_OF + timedelta(hours=5), home="X", away="Y"),
    ], FIXTURES)
    prices = spark.createDataFrame(
        [("Home", "Away", _d(9.9), _d(9.9), _d(9.9)), ("X", "Y", _d(1.5), _d(4.0), _d(6.0))],
        "home_team string, away_team string, home_price decimal(12,6), draw_price decimal(12,6), "
        "away_price decimal(12,6)",
    )
    got = {r["id"]: r for r in fixture_store.freeze_odds(fixtures, prices, AS_OF).collect()}
    assert got[1]["home_odds"] == _d(2.0) and got[1]["away_odds"] == _d(4.0)
    assert (got[2]["home_odds"], got[2]["draw_odds"], got[2]["away_odds"]) == (_d(1.5), _d(4.0), _d(6.0))


def test_unmatched_team_names(spark):
    # Made-up odds payloads for the test.
    body = (
        '[{"home_team": "Home FC", "away_team": "Away", "bookmakers": []},'
        ' {"home_team": "Homers", "away_team": "Away", "bookmakers": []}]'
    )
    payloads = spark.createDataFrame(
        [(1, "odds", AS_OF, True, 200, body), (1, "odds", AS_OF, True, 200, body),
         (2, "odds", AS_OF, False, 500, "error")],
        SCHEMAS["feed_payloads"],
    )
    aliases = spark.createDataFrame([("Home FC", "Home")], SCHEMAS["team_aliases"])
    fixtures = spark.createDataFrame([fixture_row(1)], FIXTURES)
    rows = feeds.unmatched_team_names(payloads, aliases, fixtures).collect()
    assert [(r["raw_name"], r["team"], r["events"]) for r in rows] == [("Homers", "Homers", 1)]


def test_reminder_backlog_against_quota(spark):
    from touchline.plans import ticks

    fixtures = spark.createDataFrame([fixture_row(1, matchday=4)], FIXTURES)
    profiles = spark.createDataFrame([
        (f"p{i}", f"P{i}", f"90000000{i:02d}", 30, AS_OF - timedelta(days=i), False, None) for i in range(5)
    ], PROFILES)
    signups = spark.createDataFrame([(f"p{i}", None, None, AS_OF) for i in range(5)], SCHEMAS["signups"])
    picks = spark.createDataFrame([], PREDICTIONS)
    log = spark.createDataFrame([], SCHEMAS["reminder_log"])
    body = '{"plan": [{"creditsType": "sendLimit", "credits": 2}]}'
    mail = spark.createDataFrame([(9, "mail_account", AS_OF, True, 200, body)], SCHEMAS["feed_payloads"])
    row = ticks.reminder_backlog(profiles, signups, picks, fixtures, log, mail).first()
    assert (row["matchday"], row["owed"], row["sendable"], row["waiting"], row["runs_to_drain"]) == (4, 5, 2, 3, 3)
    failed = spark.createDataFrame([(9, "mail_account", AS_OF, False, 503, "down")], SCHEMAS["feed_payloads"])
    row = ticks.reminder_backlog(profiles, signups, picks, fixtures, log, failed).first()
    assert (row["sendable"], row["waiting"], row["runs_to_drain"]) == (0, 5, None)


def test_visibility_for_owner_and_anonymous_viewer(spark):
    from touchline.operators import picks as pick_ops

    fixtures = spark.createDataFrame([
        fixture_row(1, kickoff=AS_OF + timedelta(days=2)),
        fixture_row(2, "FINISHED", kickoff=AS_OF - timedelta(days=2), hs=1, as_=0),
    ], FIXTURES)
    preds = spark.createDataFrame([
        ("me", 1, "H", AS_OF, "manual", None), ("you", 1, "A", AS_OF, "manual", None),
        ("you", 2, "D", AS_OF, "manual", None), ("you", 77, "D", AS_OF, "manual", None),
    ], PREDICTIONS)
    viewer = spark.createDataFrame([("me",)], "id string")
    mine = {(r["user_id"], r["fixture_id"]) for r in pick_ops.visible_predictions(preds, fixtures, viewer, AS_OF).collect()}
    assert mine == {("me", 1), ("you", 2), ("you", 77)}
    anon = {(r["user_id"], r["fixture_id"]) for r in pick_ops.visible_predictions(preds, fixtures, None, AS_OF).collect()}
    assert anon == {("you", 2), ("you", 77)}
    profiles = spark.createDataFrame([("me", "Me", "9000000001", 30, AS_OF, False, None),
                                      ("you", "You", "9000000002", 30, AS_OF, False, None)], PROFILES)
    assert [r["id"] for r in players.visible_profiles(profiles, viewer).collect()] == ["me"]
    assert players.visible_profiles(profiles, None).count() == 0


def test_phone_and_admin_lookups(spark):
    profiles = spark.createDataFrame(
        [("7d40f32d-e0bd-49e1-8ccc-4515ccc31c96", "Me", "9876543210", 30, AS_OF, True, "balanced")], PROFILES
    )
    candidates = spark.createDataFrame([("9876543210",), (" 9876543210",), ("+919876543210",)], "phone string")
    taken = {r["phone"]: r["taken"] for r in players.phones_taken(candidates, profiles).collect()}
    assert taken == {"9876543210": True, " 9876543210": False, "+919876543210": False}
    ids = spark.createDataFrame(
        [("7D40F32D-E0BD-49E1-8CCC-4515CCC31C96",), ("not-an-id",), ("00000000-0000-4000-8000-000000000000",)],
        "requested_id string",
    )
    board = spark.createDataFrame([("7d40f32d-e0bd-49e1-8ccc-4515ccc31c96", 12, 3)],
                                  "user_id string, points long, rank long")
    got = {r["requested_id"]: r for r in players.player_standings(ids, profiles, board).collect()}
    assert got["7D40F32D-E0BD-49E1-8CCC-4515CCC31C96"]["found"] is True
    assert got["7D40F32D-E0BD-49E1-8CCC-4515CCC31C96"]["rank"] == 3
    assert got["not-an-id"]["valid_id"] is False and got["not-an-id"]["found"] is False
    assert got["00000000-0000-4000-8000-000000000000"]["found"] is False
    assert got["00000000-0000-4000-8000-000000000000"]["points"] is None


def test_reminder_tick_respects_the_quota(spark):
    from touchline.plans import ticks

    fixtures = spark.createDataFrame([fixture_row(1, matchday=4)], FIXTURES)
    profiles = spark.createDataFrame([
        (f"p{i}", f"P{i}", f"90000000{i:02d}", 30, AS_OF - timedelta(days=i), False, None) for i in range(5)
    ], PROFILES)
    signups = spark.createDataFrame([(f"p{i}", f"p{i}@example.com", None, AS_OF) for i in range(5)],
                                    SCHEMAS["signups"])
    picks = spark.createDataFrame([], PREDICTIONS)
    log = spark.createDataFrame([], SCHEMAS["reminder_log"])
    body = '{"plan": [{"creditsType": "sendLimit", "credits": 2}]}'
    mail = spark.createDataFrame([(9, "mail_account", AS_OF, True, 200, body)], SCHEMAS["feed_payloads"])
    out = ticks.reminder_tick(profiles, signups, picks, fixtures, log, mail)
    assert sorted(r["user_id"] for r in out.collect()) == ["p3", "p4"]
    failed = spark.createDataFrame([(9, "mail_account", AS_OF, False, 503, "down")], SCHEMAS["feed_payloads"])
    assert ticks.reminder_tick(profiles, signups, picks, fixtures, log, failed).count() == 0


def test_submission_last_received_wins_and_ties_go_to_higher_seq(spark):
    from touchline.plans import ticks

    fixtures = spark.createDataFrame([fixture_row(1, kickoff=AS_OF + timedelta(days=1))], FIXTURES)
    existing = spark.createDataFrame([("u", 1, "H", AS_OF - timedelta(days=1), "auto", None),
                                      ("v", 1, "D", AS_OF - timedelta(days=1), "manual", None)], PREDICTIONS)
    t = AS_OF - timedelta(hours=1)
    attempts = spark.createDataFrame([
        (1, "u", "u", 1, "A", t, t), (2, "u", "u", 1, "D", t, t),
        (3, "U", "u", 1, "H", t - timedelta(minutes=1), t - timedelta(minutes=1)),
        (4, "x", "v", 1, "A", t, t), (5, "w", "w", 1, "nope", t, t), (5, "w", "w", 1, "nope", t, t),
    ], SCHEMAS["pick_attempts"])
    result = ticks.submit_picks(existing, attempts, fixtures, AS_OF)
    rows = {r["user_id"]: r for r in result.predictions.collect()}
    assert rows["u"]["pick"] == "D" and rows["u"]["source"] == "manual" and rows["u"]["updated_at"] == t.replace(tzinfo=None)
    assert rows["v"]["pick"] == "D" and rows["v"]["source"] == "manual"
    assert "w" not in rows
    assert sorted((r["seq"], r["reason"]) for r in result.rejects.collect()) == [(4, "not_owner"), (5, "bad_pick")]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(
    st.sampled_from(["a", "b", "c"]), st.integers(1, 3), st.sampled_from([True, False, None]), st.integers(0, 50),
), min_size=0, max_size=25), st.randoms(use_true_random=False))
def test_recording_reminders_is_idempotent_and_order_free(spark, receipts, rnd):
    rows = [(i, u, md, ok, None, AS_OF + timedelta(minutes=m)) for i, (u, md, ok, m) in enumerate(receipts)]
    schema = SCHEMAS["reminder_receipts"]
    log = spark.createDataFrame([("a", 1, AS_OF - timedelta(days=1))], SCHEMAS["reminder_log"])
    once = reminders.record_reminders(log, spark.createDataFrame(rows, schema))
    key = lambda df: sorted(tuple(r) for r in df.collect())
    again = reminders.record_reminders(
        spark.createDataFrame(once.collect(), SCHEMAS["reminder_log"]), spark.createDataFrame(rows, schema)
    )
    assert key(again) == key(once)
    shuffled = list(rows) + list(rows)
    rnd.shuffle(shuffled)
    assert key(reminders.record_reminders(log, spark.createDataFrame(shuffled, schema))) == key(once)
    assert len({(r[0], r[1]) for r in once.collect()}) == once.count()
