"""Data-quality job over the contest store, and scheduler run-log lookups.

:func:`constraint_violations` checks the declared table constraints (keys,
value checks, foreign keys) in bulk and returns both the per-rule counts and a
quarantine of the breaching rows. Uniqueness rules count every row whose key
occurs more than once.
All comparisons are exact and case-sensitive.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline import rules
from touchline.functions import clock
from touchline.operators.players import PHONE_PATTERN

# Every rule checked, as (table, rule), in report order.
RULES = [
    ("profiles", "id_unique"),
    ("profiles", "phone_format"),
    ("profiles", "phone_unique"),
    ("profiles", "age_range"),
    ("profiles", "tier_known"),
    ("profiles", "user_exists"),
    ("fixtures", "id_unique"),
    ("predictions", "key_unique"),
    ("predictions", "pick_known"),
    ("predictions", "source_known"),
    ("predictions", "user_exists"),
    ("predictions", "fixture_exists"),
    ("reminder_log", "key_unique"),
    ("reminder_log", "user_exists"),
]


# Columns that must be set; columns with a default are filled when a table is read.
NOT_NULL = {
    "profiles": ("id", "full_name", "phone", "age_at_signup", "created_at"),
    "fixtures": ("id", "kickoff_utc", "home_team", "away_team", "status", "synced_at"),
    "predictions": ("user_id", "fixture_id", "pick", "updated_at"),
    "reminder_log": ("user_id", "matchday", "sent_at"),
}


#: Tasks that check picks, for each split in which the table is read. A larger table has more splits, so no task grows with it.
PARTS_PER_SPLIT = 8


@dataclass
class Violations:
    counts: DataFrame
    quarantine: DataFrame


def _breaches(rows: DataFrame, table: str, key: tuple[str, ...], checks: dict[str, Column]) -> DataFrame:
    """One row for each row of ``rows`` and rule that it breaks, in a single pass.

    ``checks``: whether a row breaks a rule; null counts as unbroken. Columns that must be set are checked too.
    """
    checks = checks | {f"{column}_not_null": F.col(column).isNull() for column in NOT_NULL[table]}
    failed = F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in checks.items()]))
    return rows.select(F.to_json(F.struct(*key)).alias("row_key"), F.explode(failed).alias("rule")).select(
        F.lit(table).alias("table_name"), "rule", "row_key"
    )


def _repeated(*key: str) -> Column:
    """Whether a row's key occurs more than once; a key with nulls equals no other."""
    complete = reduce(and_, (F.col(c).isNotNull() for c in key))
    # Rows without a complete key are spread out instead of meeting in one task.
    apart = F.when(~complete, F.monotonically_increasing_id())
    return complete & (F.count("*").over(Window.partitionBy(*key, apart)) > 1)


def constraint_violations(profiles: DataFrame, signups: DataFrame, fixtures: DataFrame,
                          predictions: DataFrame, reminder_log: DataFrame) -> Violations:
    """Count and quarantine rows that break each declared constraint (0 allowed).

    Every table is read once. Parents are looked up and repeated keys counted on
    the way, so picks are shuffled by player only; the few fixtures are broadcast
    while they are small. The quarantine also lists values missing from columns
    that must be set, as rules named ``<column>_not_null``.
    """
    accounts = signups.select(F.col("id").alias("user_id"), F.lit(True).alias("_account")).distinct()
    played = fixtures.select(F.col("id").alias("fixture_id"), F.lit(True).alias("_fixture")).distinct()
    no_account = F.col("_account").isNull()

    players = profiles.join(accounts.withColumnRenamed("user_id", "id"), "id", "left")
    players = players.withColumns({"_id": _repeated("id"), "_phone": _repeated("phone")})
    picks = predictions.drop("auto_reasoning").join(played, "fixture_id", "left")
    picks = picks.repartition(PARTS_PER_SPLIT * predictions.rdd.getNumPartitions(), "user_id").join(accounts, "user_id", "left")
    picks = picks.withColumn("_key", _repeated("user_id", "fixture_id"))
    reminders = reminder_log.join(accounts, "user_id", "left").withColumn("_key", _repeated("user_id", "matchday"))
    parts = [
        _breaches(players, "profiles", ("id", "phone"), {
            "id_unique": F.col("_id"),
            "phone_unique": F.col("_phone"),
            "phone_format": ~F.coalesce(F.col("phone").rlike(PHONE_PATTERN), F.lit(False)),
            "age_range": ~F.coalesce((F.col("age_at_signup") >= 18) & (F.col("age_at_signup") < 120), F.lit(False)),
            "tier_known": ~F.col("risk_tier").isin(*rules.TIER_WEIGHTS),
            "user_exists": no_account,
        }),
        _breaches(fixtures.withColumn("_id", _repeated("id")), "fixtures", ("id",), {"id_unique": F.col("_id")}),
        _breaches(picks, "predictions", ("user_id", "fixture_id"), {
            "key_unique": F.col("_key"),
            "pick_known": ~F.coalesce(F.col("pick").isin(*rules.OUTCOMES), F.lit(False)),
            "source_known": ~F.coalesce(F.col("source").isin("manual", "auto"), F.lit(False)),
            "user_exists": no_account,
            "fixture_exists": F.col("_fixture").isNull(),
        }),
        _breaches(reminders, "reminder_log", ("user_id", "matchday"), {"key_unique": F.col("_key"), "user_exists": no_account}),
    ]
    quarantine = reduce(DataFrame.unionByName, parts)
    spark = profiles.sparkSession
    rule_list = spark.createDataFrame(RULES, "table_name string, rule string")
    found = quarantine.groupBy("table_name", "rule").agg(F.count(F.lit(1)).cast("long").alias("violations"))
    counts = rule_list.join(found, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations")
    )
    return Violations(counts, quarantine)


def recent_runs(runs: DataFrame, job_name: str = rules.FIXTURE_SYNC_JOB, n: int = 10) -> DataFrame:
    """The ``n`` newest runs of a named scheduler job (ties: higher run id first)."""
    return (
        runs.filter(F.col("jobname") == job_name)
        .orderBy(F.col("start_time").desc(), F.col("runid").desc())
        .limit(n)
        .select("runid", "jobname", "status", "return_message", "start_time")
    )


def job_run_summary(runs: DataFrame, as_of: clock.AsOf) -> DataFrame:
    """Health of every named scheduler job: runs, failures, last success, longest gap, overdue.

    The longest gap between consecutive starts is computed without putting a
    job's whole history in one task: gaps are taken within (job, day) slices,
    and the gaps across day boundaries come from a window over one row per job
    and day. ``overdue`` compares the time since the last start with the job's
    cadence (null for a job without a known cadence).
    """
    named = runs.filter(F.col("jobname").isNotNull()).select(
        "jobname", "runid", "status", "return_message", "start_time",
        F.to_date("start_time").alias("_day"), F.unix_micros("start_time").alias("_t"),
    )
    within = Window.partitionBy("jobname", "_day").orderBy("_t", "runid")
    per_day = (
        named.withColumn("_gap", F.col("_t") - F.lag("_t").over(within))
        .groupBy("jobname", "_day")
        .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.max("_gap").alias("_gap"))
    )
    across = Window.partitionBy("jobname").orderBy("_day")
    gaps = (
        per_day.withColumn("_cross", F.col("_first") - F.lag("_last").over(across))
        .groupBy("jobname")
        .agg(F.greatest(F.max("_gap"), F.max("_cross")).alias("_max_gap"))
    )
    totals = named.groupBy("jobname").agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.count_if(F.col("status") == "failed").cast("long").alias("failed"),
        F.max("start_time").alias("last_start"),
        F.max(F.when(F.col("status") == "succeeded", F.col("start_time"))).alias("last_success"),
        F.max(F.when(F.col("status") == "failed", F.struct("_t", "runid", "return_message"))).alias("_lf"),
    )
    cadence = F.create_map(*[x for k, v in rules.JOB_CADENCE_SECONDS.items() for x in (F.lit(k), F.lit(v))])
    since = (F.lit(clock.epoch_micros(as_of)) - F.unix_micros("last_start")) / F.lit(1_000_000)
    every = F.try_element_at(cadence, F.col("jobname"))
    return totals.join(gaps, "jobname", "left").select(
        "jobname", "runs", "failed", "last_start", "last_success",
        F.col("_lf.return_message").alias("last_failure_message"),
        F.floor(F.col("_max_gap") / F.lit(1_000_000)).cast("long").alias("max_gap_seconds"),
        F.when(every.isNotNull(), since > every * F.lit(rules.OVERDUE_CADENCES)).alias("overdue"),
    )
