"""Reminder runs as a stream: mail-quota readings send messages, delivery receipts report on them.

Both feeds land apart and are read as one stream. Events apply in time order
whatever order they land in, receipts before a reading of the same instant. A
reading sends to at most its quota of players, so readings follow one another;
there is one a day. When events land in order, a batch decides only its own
readings. One that lands late makes the readings after it be decided again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators import reminders, schedule
from touchline.plans.publish import publish
from touchline.sources import feeds
from touchline.sources.tables import SCHEMAS
from touchline.streaming.store import SnapshotStore
from touchline.streaming.streams import run_stream

READINGS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("quota", T.IntegerType()),
    T.StructField("can_send", T.BooleanType()),
])
MESSAGES = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("payload_id", T.LongType()),
    T.StructField("matchday", T.IntegerType()),
    T.StructField("recipient", T.StringType()),
    T.StructField("greeting_name", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("decided", T.LongType()),
])
DECIDED = T.StructType([T.StructField("payload_id", T.LongType()), T.StructField("decided", T.LongType())])


@dataclass
class ReminderTables:
    """The contest as it stands while reminders are sent."""

    profiles: DataFrame
    signups: DataFrame
    predictions: DataFrame
    fixtures: DataFrame
    log: DataFrame


class ReminderStream:
    """Decides who gets a message at each quota reading; keeps receipts, readings and messages per batch."""

    def __init__(self, tables: ReminderTables, store: SnapshotStore):
        self.tables = tables
        self.store = store
        self.matchday = schedule.current_matchday(tables.fixtures)

    def messages(self, upto: int) -> DataFrame:
        """All messages after batch ``upto``; of a reading decided more than once, the newest decision counts."""
        newest = self.store.history("decided", DECIDED, upto).groupBy("payload_id").agg(F.max("decided").alias("decided"))
        return self.store.history("messages", MESSAGES, upto).join(F.broadcast(newest), ["payload_id", "decided"], "left_semi")

    def receipts(self, upto: int) -> DataFrame:
        return self.store.history("receipts", SCHEMAS["reminder_receipts"], upto)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        batch = batch.persist()
        new = store.write("receipts", batch_id, batch.filter("receipt IS NOT NULL").select("receipt.*").distinct())
        known = store.history("readings", READINGS, batch_id - 1)
        readings = feeds.send_quota(batch.filter("payload IS NOT NULL").select("payload.*"))
        readings = store.write("readings", batch_id, readings.join(known, "payload_id", "left_anti").select(*READINGS.fieldNames()))

        batch.unpersist()

        first = new.agg(F.min("sent_at").alias("t")).unionByName(readings.agg(F.min("fetched_at").alias("t"))).agg(F.min("t")).first()[0]
        due = known.unionByName(readings).filter(F.col("can_send") & (F.col("fetched_at") >= F.lit(first)))
        # Quota readings are a handful of rows: one a day.
        due = due.orderBy("fetched_at", "payload_id").collect()
        for_matchday = self.receipts(batch_id).join(F.broadcast(self.matchday), "matchday", "left_semi")
        redone = [r["payload_id"] for r in due]
        sent = self.messages(batch_id - 1).filter(~F.col("payload_id").isin(redone))
        decided = None
        if due:
            # Nobody behind these can have a turn: all who were reached or sent a message, and the quotas.
            reach = for_matchday.select("user_id").unionByName(sent.select("user_id")).distinct().count() + sum(r["quota"] for r in due)
            t = self.tables
            owed = reminders.owed_players(t.profiles, t.signups, t.predictions, t.fixtures, t.log, self.matchday)
            owed = publish(owed.orderBy("created_at", "user_id").limit(reach), "owed-players")
        for reading in due:
            at = reading["fetched_at"]
            earlier = sent if decided is None else sent.unionByName(decided)
            chosen = reminders.next_in_line(owed, earlier, for_matchday, at, reading["quota"])
            outbox = reminders.reminder_outbox(chosen).select(
                "*", F.lit(reading["payload_id"]).alias("payload_id"), F.lit(at).alias("sent_at"), F.lit(batch_id).cast("long").alias("decided")
            )
            outbox = publish(outbox.select(*MESSAGES.fieldNames()), "reminder-run")
            decided = outbox if decided is None else decided.unionByName(outbox)
        spark = store.spark
        store.write("messages", batch_id, spark.createDataFrame([], MESSAGES) if decided is None else decided)
        store.write("decided", batch_id, spark.createDataFrame([(p, batch_id) for p in redone], DECIDED))


def stream_reminder_outbox(spark: SparkSession, tables: ReminderTables, payload_source: str, receipt_source: str, run_dir: str,
                           max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply every landed quota reading and receipt; returns the messages and the reminder log.

    Without a current matchday nothing is sent. Running again with the same
    ``run_dir`` resumes from the checkpoint and sends nobody a second message.
    """
    stream = ReminderStream(tables, SnapshotStore(spark, f"{run_dir}/store"))

    def landed(table: str, source: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[table])
        return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(source)

    payloads = landed("feed_payloads", payload_source).filter("feed = 'mail_account'")
    receipts = landed("reminder_receipts", receipt_source)
    event = lambda rows: F.struct(*rows.columns)
    events = payloads.select(event(payloads).alias("payload"), F.lit(None).cast(SCHEMAS["reminder_receipts"]).alias("receipt")).unionByName(
        receipts.select(F.lit(None).cast(SCHEMAS["feed_payloads"]).alias("payload"), event(receipts).alias("receipt"))
    )
    run_stream(events, stream.apply, f"{run_dir}/checkpoint")
    done = max(stream.store.committed("decided"), default=-1)
    return stream.messages(done), reminders.record_reminders(tables.log, stream.receipts(done))
