"""Reminder audiences, outbox messages and the delivery log.

A reminder targets players who are not opted into automatic picks, have no
pick in the current matchday and were not reminded for it yet, oldest accounts
first. The outbox is keyed by (player, matchday) and the log is the
de-duplication state, so a rerun never sends twice. Only successful deliveries
are logged; failures stay pending for the next run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline import rules
from touchline.functions import clock
from touchline.operators.order_statistics import MIDDLE, values_at


def owed_players(profiles: DataFrame, signups: DataFrame, predictions: DataFrame, fixtures: DataFrame,
                 log: DataFrame, matchday: DataFrame) -> DataFrame:
    """Every player to remind for the target matchday, with ``created_at``, in no order.

    ``matchday`` is a one-row frame with column ``matchday`` (no row: no output).
    Profiles without an account row are left out.
    """
    target = F.broadcast(matchday.select("matchday").limit(1))
    md_fixtures = fixtures.join(target, "matchday", "left_semi").select(F.col("id").alias("fixture_id"))
    picked = predictions.select("user_id", "fixture_id").join(md_fixtures, "fixture_id", "left_semi")
    reminded = log.join(target, "matchday", "left_semi").select("user_id")
    return (
        profiles.filter(~F.col("auto_predict_enabled"))
        .select(F.col("id").alias("user_id"), "full_name", "created_at")
        .join(signups.select(F.col("id").alias("user_id"), "email"), "user_id")
        .join(picked.select("user_id"), "user_id", "left_anti")
        .join(reminded, "user_id", "left_anti")
        .crossJoin(target)
    )


def reminder_candidates(profiles: DataFrame, signups: DataFrame, predictions: DataFrame,
                        fixtures: DataFrame, log: DataFrame, matchday: DataFrame,
                        limit: int | None = rules.REMINDER_LIMIT) -> DataFrame:
    """Players to remind for the target matchday, oldest accounts first, up to ``limit``.

    Arguments as in :func:`owed_players`. The limit is a distributed top-k
    (ordered by ``created_at`` then id); ``None`` returns everyone.
    """
    owed = owed_players(profiles, signups, predictions, fixtures, log, matchday)
    ordered = owed.orderBy("created_at", "user_id")
    if limit is not None:
        ordered = ordered.limit(limit)
    return ordered.select("user_id", "email", "full_name", "matchday")


def next_in_line(owed: DataFrame, messages: DataFrame, receipts: DataFrame, as_of: clock.AsOf, quota: int) -> DataFrame:
    """The first ``quota`` players of ``owed`` who may get a message at ``as_of``, by account age.

    ``messages``: user_id and sent_at of earlier ones. ``receipts``: the
    deliveries for the same matchday; only those up to ``as_of`` count. Left out
    are players who were reached, and players sent a message that did not fail since.
    """
    known = receipts.filter(F.col("sent_at") <= clock.at(as_of)).groupBy("user_id").agg(
        F.coalesce(F.bool_or("ok"), F.lit(False)).alias("_reached"), F.max(F.when(~F.col("ok"), F.col("sent_at"))).alias("_failed")
    )
    last = messages.groupBy("user_id").agg(F.max("sent_at").alias("_last"))
    may = F.col("_last").isNull() | (F.col("_failed") > F.col("_last"))
    return (
        owed.join(known, "user_id", "left").join(last, "user_id", "left")
        .filter(~F.coalesce("_reached", F.lit(False)) & F.coalesce(may, F.lit(False)))
        .orderBy("created_at", "user_id").limit(quota).select(*owed.columns)
    )


def html_escape(text: Column) -> Column:
    """Escape the five HTML special characters."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for ch, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(ch), F.lit(entity))
    return out


def reminder_outbox(candidates: DataFrame) -> DataFrame:
    """One message per candidate and matchday: recipient, greeting, subject and HTML body."""
    name = F.col("full_name")
    greeting = F.when(name.isNotNull() & (name != ""), name).otherwise(F.lit("there"))
    md = F.col("matchday").cast("string")
    subject = F.concat(F.lit("Gameweek "), md, F.lit(" is open — predict now"))
    body = F.concat(
        F.lit("<p>Hi "), html_escape(F.col("greeting_name")), F.lit(",</p>"),
        F.lit("<p>Gameweek "), md,
        F.lit(" is still missing from your sheet. Every fixture takes your pick "
              "until two hours before it starts.</p>"),
        F.lit("<p>See you on the board!</p>"),
    )
    return (
        candidates.withColumn("greeting_name", greeting)
        .select(
            "user_id", F.col("matchday").cast("int").alias("matchday"),
            F.col("email").alias("recipient"), "greeting_name", subject.alias("subject"), body.alias("body"),
        )
    )


def new_reminders(log: DataFrame, receipts: DataFrame) -> DataFrame:
    """Log rows to append: pairs with a successful delivery that the log does not hold yet.

    A new pair is stamped with its earliest successful ``sent_at``; repeated
    receipts count once and failed or unknown ones add nothing.
    """
    delivered = receipts.filter(F.col("ok") == F.lit(True)).groupBy("user_id", "matchday").agg(
        F.min("sent_at").alias("sent_at")
    )
    new = delivered.join(log.select("user_id", "matchday"), ["user_id", "matchday"], "left_anti")
    return new.select("user_id", "matchday", "sent_at")


def record_reminders(log: DataFrame, receipts: DataFrame) -> DataFrame:
    """The new reminder log: existing rows (sent_at kept) plus the newly delivered pairs."""
    return log.select("user_id", "matchday", "sent_at").unionByName(new_reminders(log, receipts))


def reminder_report(receipts: DataFrame, failures_shown: int = 5) -> DataFrame:
    """Per matchday: players tried, players reached and the first failures by seq.

    The first failures are a per-matchday top-k (``row_number`` with a limit,
    which Spark trims before the shuffle), so no matchday's failures are ever
    collected whole.
    """
    # A repeated receipt is an identical row.
    distinct = receipts.distinct()
    counts = distinct.groupBy("matchday").agg(
        F.count_distinct("user_id").cast("long").alias("candidates"),
        F.count_distinct(F.when(F.col("ok") == F.lit(True), F.col("user_id"))).cast("long").alias("sent"),
    )
    first = Window.partitionBy("matchday").orderBy("seq")
    failures = (
        distinct.filter(F.col("ok") == F.lit(False))
        .select("matchday", "seq", "user_id")
        .withColumn("_rn", F.row_number().over(first))
        .filter(F.col("_rn") <= failures_shown)
        .groupBy("matchday")
        .agg(F.sort_array(F.collect_list(F.struct("seq", "user_id"))).alias("_f"))
        .select("matchday", F.transform("_f", lambda s: s.getField("user_id")).alias("first_failures"))
    )
    return counts.join(failures, "matchday", "left").select(
        "matchday", "candidates", "sent",
        F.coalesce(F.col("first_failures"), F.array().cast("array<string>")).alias("first_failures"),
    )


def reminders_per_matchday(log: DataFrame) -> DataFrame:
    """Number of reminders logged per matchday."""
    return log.groupBy("matchday").agg(F.count(F.lit(1)).cast("long").alias("reminders"))


def reminder_conversion(log: DataFrame, predictions: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Per matchday, how many reminded players then picked by hand, how often, and how soon.

    Only picks written after the reminder count, on fixtures of that matchday as
    it is now. ``median_hours`` is the exact median of the time to each returned
    player's first such pick, null if nobody returned.
    """
    days = fixtures.filter("matchday IS NOT NULL").select(F.col("id").alias("fixture_id"), "matchday")
    written = predictions.filter("source = 'manual'").select("user_id", "fixture_id", "updated_at").join(days, "fixture_id")
    later = written.join(log.select("user_id", "matchday", "sent_at"), ["user_id", "matchday"]).filter("updated_at > sent_at")
    returned = later.groupBy("user_id", "matchday").agg(
        F.count("*").alias("picks"), F.min(F.unix_micros("updated_at") - F.unix_micros("sent_at")).alias("micros")
    )
    totals = returned.groupBy("matchday").agg(F.count("*").alias("returned"), F.sum("picks").alias("picks"))
    reminded = log.groupBy("matchday").agg(F.count("*").alias("reminded"))
    hours = (F.col("lower") + F.col("upper")) / 2 / 3_600_000_000
    return reminded.join(totals, "matchday", "left").join(values_at(returned, "matchday", "micros", MIDDLE), "matchday", "left").select(
        "matchday", "reminded", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("returned", "picks")), hours.alias("median_hours")
    )
