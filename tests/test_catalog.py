"""The SQL catalog: views and SQL functions agree with the DataFrame operators."""

from __future__ import annotations

from tests.compare import diff, spark_rows
from touchline import jobs
from touchline.operators import reminders, schedule, standings
from touchline.plans.catalog import register_sql
from touchline.sources.tables import Store


def test_sql_leaderboard_and_functions(spark, sf_dir):
    s = Store(spark, sf_dir)
    board = jobs.sql_catalog(spark, sf_dir)
    a = spark_rows(board)
    b = spark_rows(standings.leaderboard(s.profiles, s.predictions, s.fixtures, ordered=False))
    assert a == b, diff(a, b)

    scored = spark.sql(
        "SELECT p.user_id, p.fixture_id, score(p.pick, f.home_score, f.away_score, f.home_odds, f.draw_odds,"
        " f.away_odds) AS points FROM predictions p JOIN fixtures f ON f.id = p.fixture_id"
        " WHERE f.status = 'FINISHED'"
    )
    a = spark_rows(scored)
    b = spark_rows(standings.scored_picks(s.predictions, s.fixtures).select("user_id", "fixture_id", "points"))
    assert a == b, diff(a, b)

    open_ids = spark.sql("SELECT id FROM fixtures WHERE fixture_is_open(id)")
    a = spark_rows(open_ids)
    b = spark_rows(schedule.open_fixtures(s.fixtures, jobs.DEFAULT_AS_OF).select("id"))
    assert a == b
    assert spark.sql("SELECT fixture_is_open(-1)").first()[0] is False

    age = spark.sql("SELECT sync_age_seconds()").first()[0]
    assert age == schedule.sync_health(s.fixtures, jobs.DEFAULT_AS_OF).first()["age_seconds"]

    phone = s.profiles.first()["phone"]
    assert spark.sql(f"SELECT phone_is_taken('{phone}'), phone_is_taken(' {phone}')").first() == (True, False)

    md = schedule.current_matchday(s.fixtures).first()["matchday"]
    via_sql = spark.sql(
        f"SELECT user_id, email, full_name FROM reminder_candidates({md})"
    )
    direct = reminders.reminder_candidates(
        s.profiles, s.signups, s.predictions, s.fixtures, s.reminder_log, schedule.current_matchday(s.fixtures)
    ).select("user_id", "email", "full_name")
    assert spark_rows(via_sql) == spark_rows(direct)
    first = spark.sql(f"SELECT user_id, email, full_name FROM reminder_candidates({md}, 2)")
    assert spark_rows(first) == spark_rows(direct.limit(2))


def test_sql_score_examples(spark, small_dir):
    jobs.sql_catalog(spark, small_dir)
    cases = {
        "'H', 2, 0, 1.57, 4.0, 5.5": 4, "'A', 0, 2, 1.57, 4.0, 5.5": 10, "'D', 1, 1, 1.57, 4.0, 5.5": 8,
        "'H', 2, 0, null, null, null": 5, "'D', 1, 1, null, null, null": 6, "'A', 2, 0, 1.57, 4.0, 5.5": 0,
        "'H', null, 0, 1.57, 4.0, 5.5": 0, "null, 2, 0, 1.57, 4.0, 5.5": 0,
    }
    found = spark.sql("SELECT " + ", ".join(f"score({c})" for c in cases)).first()
    assert list(found) == list(cases.values())


def test_catalog_registers_every_table(spark, small_dir):
    s = Store(spark, small_dir)
    register_sql(spark, s.profiles, s.fixtures, s.predictions, s.reminder_log, s.signups, jobs.DEFAULT_AS_OF)
    names = {t.name for t in spark.catalog.listTables()}
    assert {"profiles", "fixtures", "predictions", "reminder_log", "users", "leaderboard"} <= names
