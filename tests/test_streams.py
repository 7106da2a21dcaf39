"""Streams against their batch definitions, across batch cuts and checkpoint restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import diff, spark_rows
from touchline.operators import fixture_store, picks, reminders
from touchline.sources import feeds
from touchline.sources.tables import FIXTURES, Store
from touchline.streaming import streams


def _split_landing(spark, df, key: str, parts: int) -> str:
    """Write ``df`` as ``parts`` Parquet files in a fresh folder, in ``key`` order."""
    folder = tempfile.mkdtemp(prefix="landing-")
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(key)))
    for i in range(1, parts + 1):
        part = ordered.filter(F.col("_part") == i).drop("_part", "_order")
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
    return folder + "/part*"


def _brute_force_sync(spark, fixtures, payloads, aliases):
    """Apply payloads one at a time in fetch order with the batch operators."""
    state = fixtures
    rows = payloads.dropDuplicates(["payload_id"]).orderBy("fetched_at", "payload_id").collect()
    for r in rows:
        one = payloads.filter(F.col("payload_id") == r["payload_id"]).limit(1)
        if not r["ok"]:
            continue
        if r["feed"] == "matches":
            incoming = feeds.match_rows(one).select(*feeds.MATCH_ROW_COLUMNS)
            state = fixture_store.upsert_fixtures(state, incoming)
        elif r["feed"] == "odds":
            prices = feeds.event_prices(one, aliases)
            prices = prices.groupBy("home_team", "away_team").agg(
                F.max(F.struct("ev_pos", *feeds.PRICE_COLUMNS)).alias("w")
            ).select("home_team", "away_team", *[F.col(f"w.{c}").alias(c) for c in feeds.PRICE_COLUMNS])
            state = fixture_store.freeze_odds(state, prices, r["fetched_at"])
            state = fixture_store.refresh_preview_odds(state, prices, r["fetched_at"])
        state = spark.createDataFrame(state.collect(), FIXTURES)
    return state


def test_fixture_stream_equals_payload_by_payload(spark, small_dir):
    s = Store(spark, small_dir)
    expected = _brute_force_sync(spark, s.fixtures, s.feed_payloads, s.team_aliases)
    run = tempfile.mkdtemp(prefix="sync-")
    got = streams.stream_fixture_sync(spark, s.fixtures, s.team_aliases, f"{small_dir}/feed_payloads*.parquet", run)
    a, b = spark_rows(got), spark_rows(expected)
    assert a == b, diff(a, b)


def test_fixture_stream_same_across_cuts_and_restart(spark, small_dir):
    s = Store(spark, small_dir)
    whole = spark_rows(streams.stream_fixture_sync(
        spark, s.fixtures, s.team_aliases, f"{small_dir}/feed_payloads*.parquet", tempfile.mkdtemp(prefix="sync-")
    ))
    landing = _split_landing(spark, s.feed_payloads, "payload_id", 5)
    cut = spark_rows(streams.stream_fixture_sync(
        spark, s.fixtures, s.team_aliases, landing, tempfile.mkdtemp(prefix="sync-"), max_files_per_trigger=2
    ))
    assert cut == whole, diff(cut, whole)
    # Restart: a second run over the same folder and checkpoint adds nothing.
    run = tempfile.mkdtemp(prefix="sync-")
    streams.stream_fixture_sync(spark, s.fixtures, s.team_aliases, landing, run, max_files_per_trigger=3)
    again = spark_rows(streams.stream_fixture_sync(spark, s.fixtures, s.team_aliases, landing, run))
    assert again == whole, diff(again, whole)


def test_prediction_stream_equals_replay(spark, small_dir):
    s = Store(spark, small_dir)
    winners = picks.replay_predictions(s.pick_attempts, s.fixture_versions)
    expected = spark_rows(picks.apply_predictions(s.predictions, winners, "submitted_at"))
    refused = picks.replay_gate(s.pick_attempts.distinct(), s.fixture_versions).filter("NOT accepted").select(*streams.REJECTS.fieldNames())
    landing = _split_landing(spark, s.pick_attempts, "received_at", 4)
    run = tempfile.mkdtemp(prefix="picks-")
    for _ in range(2):  # the second run resumes and finds nothing new
        got = spark_rows(streams.stream_predictions(
            spark, s.predictions, s.fixture_versions, landing, run, max_files_per_trigger=1
        ))
        assert got == expected, diff(got, expected)
        assert spark_rows(streams.refused_writes(spark, run)) == spark_rows(refused)


def test_prediction_batch_rewrites_only_its_fixtures(spark, small_dir):
    s = Store(spark, small_dir)
    accepted = picks.replay_gate(s.pick_attempts.distinct(), s.fixture_versions).filter("accepted").select("seq", "fixture_id").first()
    landing = _split_landing(spark, s.pick_attempts.filter(F.col("seq") == accepted["seq"]), "seq", 1)
    run = tempfile.mkdtemp(prefix="picks-")
    streams.stream_predictions(spark, s.predictions, s.fixture_versions, landing, run)
    folders = sorted(os.listdir(os.path.join(run, "store", "picks")))
    assert len(folders) == 2
    written = [f for f in os.listdir(os.path.join(run, "store", "picks", folders[1])) if f.startswith("fixture_id=")]
    assert written == [f"fixture_id={accepted['fixture_id']}"]


def test_reminder_stream_equals_batch_log(spark, small_dir):
    s = Store(spark, small_dir)
    expected = spark_rows(reminders.record_reminders(s.reminder_log, s.reminder_receipts))
    landing = _split_landing(spark, s.reminder_receipts, "seq", 3)
    run = tempfile.mkdtemp(prefix="reminders-")
    streams.stream_reminders(spark, s.reminder_log, landing, run, max_files_per_trigger=1)
    got = spark_rows(streams.stream_reminders(spark, s.reminder_log, landing, run))
    assert got == expected, diff(got, expected)
    keys = [(r[0], r[1]) for r in got]
    assert len(keys) == len(set(keys))


def test_leaderboard_stream_equals_board_over_streamed_store(spark, small_dir):
    s = Store(spark, small_dir)
    source = f"{small_dir}/feed_payloads*.parquet"
    final_store = streams.stream_fixture_sync(spark, s.fixtures, s.team_aliases, source, tempfile.mkdtemp(prefix="sync-"))
    from touchline.operators import standings

    expected = spark_rows(standings.leaderboard(s.profiles, s.predictions, final_store, ordered=False))
    got = spark_rows(streams.stream_leaderboard(
        spark, s.profiles, s.predictions, s.fixtures, s.team_aliases, source, tempfile.mkdtemp(prefix="board-")
    ))
    assert got == expected, diff(got, expected)


def test_auto_pick_stream_only_adds_automatic_picks(spark, small_dir):
    s = Store(spark, small_dir)
    source = f"{small_dir}/feed_payloads*.parquet"
    out = streams.stream_auto_picks(
        spark, s.profiles, s.predictions, s.fixtures, s.team_aliases, source, tempfile.mkdtemp(prefix="auto-"),
    )
    before = {(r["user_id"], r["fixture_id"]): r for r in s.predictions.collect()}
    after = {(r["user_id"], r["fixture_id"]): r for r in out.collect()}
    assert len(after) == out.count()
    assert set(before) <= set(after)
    for key, row in before.items():
        assert after[key] == row
    added = [after[k] for k in set(after) - set(before)]
    assert all(r["source"] == "auto" and r["auto_reasoning"]["chosen"] == r["pick"] for r in added)


def test_leaderboard_stream_same_across_cuts(spark, small_dir):
    s = Store(spark, small_dir)
    from touchline.operators import standings

    whole_store = streams.stream_fixture_sync(
        spark, s.fixtures, s.team_aliases, f"{small_dir}/feed_payloads*.parquet", tempfile.mkdtemp(prefix="sync-")
    )
    expected = spark_rows(standings.leaderboard(s.profiles, s.predictions, whole_store, ordered=False))
    landing = _split_landing(spark, s.feed_payloads, "payload_id", 4)
    got = spark_rows(streams.stream_leaderboard(
        spark, s.profiles, s.predictions, s.fixtures, s.team_aliases, landing, tempfile.mkdtemp(prefix="board-"),
        max_files_per_trigger=1,
    ))
    assert got == expected, diff(got, expected)


def test_fixture_stream_with_payloads_landing_newest_first(spark, small_dir):
    s = Store(spark, small_dir)
    whole = spark_rows(streams.stream_fixture_sync(
        spark, s.fixtures, s.team_aliases, f"{small_dir}/feed_payloads*.parquet", tempfile.mkdtemp(prefix="sync-")
    ))
    reversed_payloads = s.feed_payloads.withColumn("_order", -F.unix_micros("fetched_at"))
    landing = _split_landing(spark, reversed_payloads, "_order", 4)
    late = spark_rows(streams.stream_fixture_sync(
        spark, s.fixtures, s.team_aliases, landing, tempfile.mkdtemp(prefix="sync-"), max_files_per_trigger=1
    ))
    assert late == whole, diff(late, whole)


def test_auto_pick_stream_same_across_cuts_and_late_payloads(spark, small_dir):
    s = Store(spark, small_dir)

    def run(source, **options):
        return spark_rows(streams.stream_auto_picks(
            spark, s.profiles, s.predictions, s.fixtures, s.team_aliases, source, tempfile.mkdtemp(prefix="auto-"), **options
        ))

    whole = run(f"{small_dir}/feed_payloads*.parquet")
    cut = run(_split_landing(spark, s.feed_payloads, "payload_id", 6), max_files_per_trigger=1)
    assert cut == whole, diff(cut, whole)
    newest_first = s.feed_payloads.withColumn("_order", -F.unix_micros("fetched_at"))
    late = run(_split_landing(spark, newest_first, "_order", 3), max_files_per_trigger=1)
    assert late == whole, diff(late, whole)


def test_resumed_streams_see_new_players(spark, small_dir):
    s = Store(spark, small_dir)
    source = f"{small_dir}/feed_payloads*.parquet"
    boards, picked = tempfile.mkdtemp(prefix="board-"), tempfile.mkdtemp(prefix="auto-")
    tables = (s.fixtures, s.team_aliases, source)
    one = s.profiles.filter("NOT auto_predict_enabled").orderBy("id").limit(1)
    others = s.profiles.join(one.select("id"), "id", "left_anti")
    before = streams.stream_leaderboard(spark, others, s.predictions, *tables, boards).count()
    assert streams.stream_leaderboard(spark, s.profiles, s.predictions, *tables, boards).count() == before + 1

    first = streams.stream_auto_picks(spark, s.profiles, s.predictions, *tables, picked)
    player = one.first()["id"]
    opted_in = s.profiles.withColumn("auto_predict_enabled", F.col("auto_predict_enabled") | (F.col("id") == player))
    added = streams.stream_auto_picks(spark, opted_in, s.predictions, *tables, picked).exceptAll(first).collect()
    assert added and {r["user_id"] for r in added} == {player}
