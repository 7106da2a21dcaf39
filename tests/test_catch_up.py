"""Catching up against the stages run one by one, and against runs that break off or find nothing new."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import diff, spark_rows
from touchline import jobs
from touchline.operators import picks, players
from touchline.plans import catch_up as plan
from touchline.plans.ticks import auto_pick_tick
from touchline.sources.tables import Store
from touchline.streaming import streams


@pytest.fixture(scope="module")
def expected(spark, small_dir):
    """The stages by their own definitions, without any state."""
    jobs.validate_setting_changes(spark, small_dir)  # jobs set up the session
    s = Store(spark, small_dir)
    profiles = players.register_profiles(s.profiles, s.signups).table
    profiles = players.update_profiles(profiles, s.profile_edits).table
    profiles = players.apply_setting_changes(profiles, s.setting_requests).table
    fixtures = streams.stream_fixture_sync(
        spark, s.fixtures, s.team_aliases, f"{small_dir}/feed_payloads*.parquet", tempfile.mkdtemp(prefix="sync-")
    )
    written = picks.apply_predictions(s.predictions, picks.replay_predictions(s.pick_attempts, s.fixture_versions), "submitted_at")
    return spark_rows(auto_pick_tick(profiles, written, fixtures, jobs.DEFAULT_AS_OF).predictions)


def test_a_broken_run_goes_on_and_a_further_one_changes_nothing(spark, small_dir, expected, monkeypatch):
    folder = tempfile.mkdtemp(prefix="catch-up-")
    run = lambda: plan.catch_up(Store(spark, small_dir), lambda table: f"{small_dir}/{table}*.parquet", folder, jobs.DEFAULT_AS_OF)
    with monkeypatch.context() as broken:
        broken.setattr(players, "apply_setting_changes", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    versions = lambda: sorted(os.listdir(f"{folder}/profiles"))
    assert len(versions()) == 3  # the export, signups and edits
    first = run()
    got = spark_rows(first.predictions)
    assert got == expected, diff(got, expected)
    # The exported picks are laid out once, in files that keep random ids short.
    assert "start_predictions" not in os.listdir(folder)
    file = glob.glob(f"{folder}/picks/store/picks/*/*/*.parquet")[0]
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"
    assert {r.source for r in first.refused.select("source").distinct().collect()} == {"signups", "profile_edits", "setting_requests", "pick_attempts"}
    before, refused = versions(), first.refused.count()
    again = run()
    assert versions() == before and again.refused.count() == refused
    assert spark_rows(again.predictions) == expected
    assert again.refused.filter(F.col("reason").isNull()).isEmpty()
