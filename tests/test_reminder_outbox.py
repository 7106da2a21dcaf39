"""The stream of quota readings and receipts against applying one event at a time. Players and mails are made up."""

from __future__ import annotations

import json
import random
import tempfile
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.test_rules import fixture_row
from touchline.operators.reminders import record_reminders
from touchline.sources.tables import FIXTURES, PREDICTIONS, PROFILES, SCHEMAS
from touchline.streaming.reminder_outbox import ReminderTables, stream_reminder_outbox

DAY = datetime(2025, 1, 14, 18, tzinfo=timezone.utc)
MATCHDAY = 5
PLAYERS = [f"p{k:02d}" for k in range(40)]


def contest(spark):
    signup = lambda k: DAY - timedelta(days=100 - k // 3)  # some accounts are equally old
    profiles = [(p, None if k % 9 == 0 else f"Name {k}", "9", 20, signup(k), k % 10 == 1, None) for k, p in enumerate(PLAYERS)]
    signups = [(p, f"{p}@example.com", None, signup(k)) for k, p in enumerate(PLAYERS) if k != 2]
    fixtures = [fixture_row(1, matchday=MATCHDAY), fixture_row(2, "FINISHED", matchday=4)]
    picks = [("p03", 1, "H", DAY, "manual", None), ("p04", 2, "H", DAY, "manual", None)]
    log = [("p05", MATCHDAY, DAY), ("p06", MATCHDAY - 1, DAY)]
    frame = spark.createDataFrame
    return ReminderTables(
        frame(profiles, PROFILES), frame(signups, SCHEMAS["signups"]), frame(picks, PREDICTIONS), frame(fixtures, FIXTURES),
        frame(log, SCHEMAS["reminder_log"]),
    )


def events(seed: int):
    rng = random.Random(seed)
    body = lambda credits: json.dumps({"plan": [{"creditsType": "sendLimit", "credits": credits}]})
    readings = [(k, "mail_account", DAY + timedelta(hours=6 * k), k != 3, 200, body(rng.choice([4, 7, 0, "9"]) if k else 6)) for k in range(9)]
    receipts = [
        (seq, rng.choice(PLAYERS[:25]), MATCHDAY - (seq % 11 == 0), rng.choice([True, False, False, None]), "x", DAY + timedelta(hours=rng.randint(0, 54)))
        for seq in range(40)
    ]
    return readings + readings[:2], receipts + receipts[:3]


def by_hand(readings, receipts):
    line = [p for k, p in enumerate(PLAYERS) if k % 10 != 1 and k != 2 and p not in ("p03", "p05")]
    reached, waiting, found = set(), set(), set()
    everything = [(r[5], 0, r[0], r) for r in set(receipts)] + [(r[2], 1, r[0], r) for r in set(readings)]
    for _, kind, number, row in sorted(everything, key=lambda e: e[:3]):
        if kind == 0 and row[2] == MATCHDAY and row[3] is not None:
            (reached.add if row[3] else waiting.discard)(row[1])
        if kind == 1 and row[3] and isinstance(quota := json.loads(row[5])["plan"][0]["credits"], int):
            chosen = [p for p in line if p not in reached | waiting][:quota]
            waiting |= set(chosen)
            found |= {(p, number) for p in chosen}
    return found


def land(spark, rows, table, parts, order):
    folder = tempfile.mkdtemp(prefix="landing-")
    for k in range(parts):
        spark.createDataFrame(sorted(rows, key=order)[k::parts] if parts > 2 else rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/part{k}")
    return f"{folder}/part*"


def test_messages_do_not_depend_on_batches_or_restarts(spark):
    tables, (readings, receipts) = contest(spark), events(2)
    expected = by_hand(readings, receipts)
    assert len({p for p, _ in expected}) < len(expected), "somebody is to be written again after a failure"
    log = spark_rows(record_reminders(tables.log, spark.createDataFrame(receipts, SCHEMAS["reminder_receipts"])))
    for parts in (1, 3):
        sources = land(spark, readings, "feed_payloads", parts, lambda r: r[0]), land(spark, receipts, "reminder_receipts", parts, lambda r: r[0])
        run = tempfile.mkdtemp(prefix="outbox-")
        for _ in range(2):
            messages, new_log = stream_reminder_outbox(spark, tables, *sources, run, max_files_per_trigger=1)
            rows = messages.collect()
            assert len(rows) == len(expected) and {(r.user_id, r.payload_id) for r in rows} == expected
            assert spark_rows(new_log) == log
    assert {r.greeting_name for r in rows if r.user_id == "p00"} == {"there"}


def test_nothing_is_sent_without_a_matchday(spark):
    tables, (readings, receipts) = contest(spark), events(1)
    tables.fixtures = tables.fixtures.filter(F.col("status") == "FINISHED")
    sources = land(spark, readings, "feed_payloads", 1, None), land(spark, receipts, "reminder_receipts", 1, None)
    assert stream_reminder_outbox(spark, tables, *sources, tempfile.mkdtemp(prefix="outbox-"))[0].count() == 0
