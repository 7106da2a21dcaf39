"""Account groups, write bursts, ranked values and constraints on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from tests.test_rules import fixture_row
from touchline.operators import account_groups, picks, quality
from touchline.operators.account_groups import linked_groups
from touchline.operators.order_statistics import MIDDLE, nearest_rank, values_at
from touchline.plans.publish import publish
from touchline.sources.tables import FIXTURES, PREDICTIONS, PROFILES, SCHEMAS

NOON = datetime(2025, 1, 18, 12, tzinfo=timezone.utc)


def test_long_chains_and_common_contacts_form_one_group_each(spark):
    rng = random.Random(4)
    names = [f"n{k:04d}" for k in rng.sample(range(10_000), 700)]
    chain, crowd, pairs = names[:300], names[300:600], names[600:]
    links = [(a, f"c{k}") for k, pair in enumerate(zip(chain, chain[1:], strict=False)) for a in pair]
    links += [(a, "crowd") for a in crowd] + [(a, f"p{k // 2}") for k, a in enumerate(pairs)] + [("alone", "x"), ("alone", "y"), ("alone", "x")]
    expected = dict.fromkeys(chain, min(chain)) | dict.fromkeys(crowd, min(crowd))
    expected |= {a: min(pairs[k - k % 2 : k - k % 2 + 2]) for k, a in enumerate(pairs)}
    found = linked_groups(spark.createDataFrame(links, "id string, contact string").repartition(5)).collect()
    assert len(found) == len(expected) and {r.id: r.group_id for r in found} == expected


def test_only_accounts_that_tie_contacts_together_are_passed_on(spark, monkeypatch):
    rounds = []

    def written(df, name):
        rounds.extend([df.count()] * (name == "account-moves"))
        return publish(df, name)

    monkeypatch.setattr(account_groups, "publish", written)
    links = [(f"m{k:03d}", "mail") for k in range(200)] + [("z1", "mail"), ("z1", "phone"), ("a1", "phone"), ("b1", "other"), ("b2", "other")]
    found = {r.id: r.group_id for r in linked_groups(spark.createDataFrame(links, "id string, contact string")).collect()}
    assert found == {id_: "b1" if contact == "other" else "a1" for id_, contact in links}
    assert rounds and max(rounds) == 1  # z1 alone has two contacts


@pytest.mark.parametrize("splits", [2, 6])
def test_checks_of_picks_have_more_tasks_on_a_larger_table(spark, splits):
    frame = spark.createDataFrame
    predictions = frame(spark.sparkContext.parallelize([("a", 1, "H", NOON, "manual", None)] * 6, splits), PREDICTIONS)
    found = quality.constraint_violations(
        frame([], PROFILES), frame([], SCHEMAS["signups"]), frame([], FIXTURES), predictions, frame([], SCHEMAS["reminder_log"])
    )
    plan = found.quarantine._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"hashpartitioning\(user_id#\d+, {splits * quality.PARTS_PER_SPLIT}\)", plan), plan


def test_bursts_across_slices_of_time(spark):
    rng = random.Random(5)
    seconds = [600 * 3 + rng.choice([-70, -59, -30, 0, 0, 29, 30, 31, 60, 90]) + rng.choice([0, 0.000001]) for _ in range(60)]
    rows = [(k, "Ann" if k % 2 else "ann", f"U{k % 3}", k % 4, "H", NOON + timedelta(seconds=s), NOON) for k, s in enumerate(seconds)]
    rows += [rows[0], (99, None, "u", 1, "H", NOON, NOON), (98, "quiet", "u", 1, None, NOON, NOON)]
    found = {r.actor_id: r for r in picks.write_bursts(spark.createDataFrame(rows, SCHEMAS["pick_attempts"])).collect()}
    times = sorted(r[5] for r in rows[:60])
    bursts = {t: sum(t <= other < t + timedelta(seconds=60) for other in times) for t in times}
    most = max(bursts.values())
    ann = found["ann"]
    assert (ann.writes, ann.fixtures, ann.owners, ann.burst_writes) == (60, 4, 3, most)
    assert ann.burst_start.astimezone(timezone.utc) == min(t for t, n in bursts.items() if n == most)
    assert found["quiet"].burst_writes == 1 and len(found) == 2


@pytest.mark.parametrize("spread", [3, 10_000_000])
def test_ranked_values_equal_sorting(spark, spread):
    rng = random.Random(6)
    groups = defaultdict(list)
    for _ in range(500):
        groups[rng.choice("aaab")].append(rng.randint(-spread, spread))
    groups["one"] = [7]
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v long")
    for r in values_at(rows, "g", "v", MIDDLE | {"p99": nearest_rank("0.99")}).collect():
        values = sorted(groups[r.g])
        n = len(values)
        assert (r.lower, r.upper, r.p99) == (values[(n - 1) // 2], values[n // 2], values[-(-n * 99 // 100) - 1])


def test_quarantine_lists_missing_values_and_repeated_keys(spark):
    frame = spark.createDataFrame
    profiles = [("a", "A", "9000000001", 20, NOON, False, None), ("b", None, "9000000001", 20, NOON, False, None), ("c", "C", None, 17, NOON, False, "wild")]
    profiles += [("d", "D", None, 20, NOON, False, None)]
    signups = [(i, None, None, NOON) for i in "acd"]
    predictions = [("a", 1, "H", NOON, "manual", None), ("a", 1, "D", None, "manual", None), ("z", 2, None, NOON, "bot", None)]
    log = [("a", None, NOON), ("a", None, NOON), ("a", 1, None)]
    found = quality.constraint_violations(
        frame(profiles, PROFILES), frame(signups, SCHEMAS["signups"]), frame([fixture_row(1), fixture_row(3), fixture_row(3)], FIXTURES),
        frame(predictions, PREDICTIONS), frame(log, SCHEMAS["reminder_log"]),
    )
    broken = Counter((r.table_name, r.rule) for r in found.quarantine.collect())
    assert broken == {
        ("profiles", "phone_unique"): 2, ("profiles", "phone_format"): 2, ("profiles", "phone_not_null"): 2, ("profiles", "age_range"): 1,
        ("profiles", "tier_known"): 1, ("profiles", "user_exists"): 1, ("profiles", "full_name_not_null"): 1, ("fixtures", "id_unique"): 2,
        ("predictions", "key_unique"): 2, ("predictions", "updated_at_not_null"): 1, ("predictions", "pick_known"): 1,
        ("predictions", "pick_not_null"): 1, ("predictions", "source_known"): 1, ("predictions", "user_exists"): 1,
        ("predictions", "fixture_exists"): 1, ("reminder_log", "matchday_not_null"): 2, ("reminder_log", "sent_at_not_null"): 1,
    }
    assert {(r.table_name, r.rule) for r in found.counts.collect()} == set(quality.RULES)
