"""New table versions reach the next job, boards follow the tables, and faulty feeds and edits are refused."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from touchline import jobs
from touchline.operators import players, standings
from touchline.sources import feeds
from touchline.sources.tables import SCHEMAS, VERSIONS, Store

NOW = datetime(2025, 1, 18, 15, 40, tzinfo=timezone.utc)


@pytest.fixture
def versions(spark):
    spark.conf.set(VERSIONS, tempfile.mkdtemp(prefix="versions-"))
    yield
    spark.conf.unset(VERSIONS)


def test_next_run_reads_what_the_last_one_wrote(spark, small_dir, versions):
    before = Store(spark, small_dir).predictions.count()
    picks = jobs.submit_picks(spark, small_dir).count()
    assert picks > before and Store(spark, small_dir).predictions.count() == picks
    log = jobs.record_reminders(spark, small_dir).join(jobs.current_matchday(spark, small_dir), "matchday", "left_semi")
    assert jobs.reminder_candidates(spark, small_dir).join(log, "user_id").count() == 0
    assert jobs.record_reminders(spark, small_dir).count() == Store(spark, small_dir).reminder_log.count()


def test_second_board_includes_picks_that_arrived_since(spark, small_dir):
    s = Store(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="picks-") + "/predictions"
    s.predictions.limit(0).write.parquet(folder)
    read = lambda: spark.read.schema(SCHEMAS["predictions"]).parquet(folder)
    counted = lambda: standings.leaderboard(s.profiles, read(), s.fixtures, ordered=False).agg(F.sum("matches_predicted")).first()[0]
    assert counted() == 0
    s.predictions.write.mode("append").parquet(folder)
    assert counted() > 0


def test_empty_match_feed_is_refused(spark, small_dir):
    payload = lambda body: spark.createDataFrame([(1, "matches", NOW, True, 200, body)], SCHEMAS["feed_payloads"])
    for body in ('{"count": 0, "matches": []}', "{}"):
        with pytest.raises(feeds.EmptyMatchFeed):
            feeds.require_matches(payload(body))
    # A list whose only match has no date is no failure.
    unusable = feeds.require_matches(payload('{"matches": [{"id": 7}]}'))
    assert feeds.parse_match_feed(unusable, NOW).count() == 0


def test_repeated_json_key_keeps_its_last_value(spark, small_dir):
    jobs.validate_setting_changes(spark, small_dir)  # jobs set up the session
    body = '{"id": "x", "id": "00000000-0000-0000-0000-00000000000a", "risk_tier": "balanced"}'
    rows = spark.createDataFrame([(1, NOW, body)], SCHEMAS["setting_requests"])
    found = players.validate_setting_changes(rows).first()
    assert found["accepted"] and found["user_id"].endswith("a")


def test_profile_edits_never_share_a_phone(spark):
    """Players and requests are made up for the test."""
    people = [(i, i.upper(), phone, 30, NOW, False, None) for i, phone in (("a", "6000000001"), ("b", "6000000002"), ("c", "6000000003"))]
    edits = [
        (1, "a", "a", None, "6000000003", None),  # held by c
        (2, "b", "b", None, "6000000001", None),  # held by a, who asked for another one
        (3, "C", "c", " Carla ", None, None),
        (4, "a", "c", "Thief", None, None),
        (5, "c", "c", None, "7000000000", 31),
        (6, "a", "a", None, "7000000000", None),  # asked for by c first
        (7, "c", "c", None, None, 17),
        (8, None, "b", "Anon", None, None),
        (9, "x", "x", "Nobody", None, None),
        (10, "b", "b", "", None, None),
        (11, "b", "b", None, "12345", None),
        (5, "c", "c", None, "7000000000", 31),
    ]
    result = players.update_profiles(
        spark.createDataFrame(people, SCHEMAS["profiles"]), spark.createDataFrame([(*e, NOW) for e in edits], SCHEMAS["profile_edits"])
    )
    assert sorted((r["id"], r["full_name"], r["phone"], r["age_at_signup"]) for r in result.table.collect()) == [
        ("a", "A", "6000000001", 30), ("b", "B", "6000000002", 30), ("c", "Carla", "7000000000", 31),
    ]
    assert {r["seq"]: r["reason"] for r in result.rejects.collect()} == {
        1: "phone_taken", 2: "phone_taken", 4: "not_owner", 6: "phone_taken", 7: "bad_age", 8: "not_owner",
        9: "unknown_id", 10: "bad_name", 11: "bad_phone",
    }


def test_profile_edits_on_the_store(spark, sf_dir):
    table = jobs.update_profiles(spark, sf_dir)
    before = Store(spark, sf_dir).profiles
    assert table.count() == before.count() == table.select("phone").distinct().count()
    assert table.exceptAll(before).count() > 0
