"""Plan checks: no Python evaluation, no global window over players, filters and columns reach the scan."""

from __future__ import annotations

import re

import pytest

from touchline import jobs

BATCH_JOBS = [
    "leaderboard", "prize_standings", "choose_picks", "gate_predictions", "replay_predictions",
    "reminder_candidates", "validate_signups", "validate_setting_changes", "parse_odds_feed",
    "latest_prices", "constraint_violations", "job_run_summary", "reminder_report",
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, sf_dir, name):
    plan = physical(getattr(jobs, name)(spark, sf_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rank_window_runs_over_the_points_histogram(spark, sf_dir):
    plan = physical(jobs.leaderboard(spark, sf_dir))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows, plan
    for line in windows:
        # The only window is the running count over points values, never over player rows.
        assert "sum(_n" in line, line


def test_players_and_matchdays_are_not_shuffled_together(spark, sf_dir):
    plan = physical(jobs.matchday_standings(spark, sf_dir))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("sum(n#" in line for line in windows), plan
    assert "hashpartitioning(matchday" in plan and not re.search(r"hashpartitioning\(user_id#\d+, matchday#\d+, \d+\).*\n.*Generate", plan), plan


def test_fixture_filters_and_columns_reach_the_scan(spark, sf_dir):
    plan = physical(jobs.open_fixtures(spark, sf_dir))
    assert re.search(r"PushedFilters: \[.*GreaterThan\(kickoff_utc", plan), plan
    board_plan = physical(jobs.leaderboard(spark, sf_dir))
    picks_scans = [line for line in board_plan.splitlines() if "FileScan parquet" in line and "pick" in line]
    assert picks_scans
    for line in picks_scans:
        assert "auto_reasoning" not in line and "updated_at" not in line, line


def test_first_failures_are_trimmed_before_the_shuffle(spark, sf_dir):
    df = jobs.reminder_report(spark, sf_dir)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan, plan
