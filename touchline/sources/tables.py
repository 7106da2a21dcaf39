"""Declared schemas of the contest store and a typed table scan.

Schemas are declared, never inferred. Columns that were added to a table after
launch (a pick's ``source`` and ``auto_reasoning``, a profile's opt-in
settings) may be absent from older files: the Parquet reader fills absent
columns with nulls and :func:`read_table` then applies the column defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.streaming.store import SnapshotStore

DECIMAL_ODDS = T.DecimalType(12, 6)

AUTO_REASONING = T.StructType([
    T.StructField("implied_probs", T.StructType([
        T.StructField("H", T.DoubleType()),
        T.StructField("D", T.DoubleType()),
        T.StructField("A", T.DoubleType()),
    ])),
    T.StructField("favorite", T.StringType()),
    T.StructField("risk_tier", T.StringType()),
    T.StructField("pressure", T.IntegerType()),
    T.StructField("aggro", T.IntegerType()),
    T.StructField("chosen", T.StringType()),
])


_TYPES = {
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(),
    "DECIMAL(12,6)": DECIMAL_ODDS,
}


def _schema(columns: str) -> T.StructType:
    """Schema from ``"name TYPE, name TYPE"`` using the few column types of the store."""
    fields = []
    for item in columns.split(", "):
        name, type_name = item.split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name]))
    return T.StructType(fields)


FIXTURES = _schema(
    "id BIGINT, matchday INT, kickoff_utc TIMESTAMP, home_team STRING, away_team STRING, "
    "home_crest STRING, away_crest STRING, status STRING, home_score INT, away_score INT, "
    "home_odds DECIMAL(12,6), draw_odds DECIMAL(12,6), away_odds DECIMAL(12,6), "
    "preview_home_odds DECIMAL(12,6), preview_draw_odds DECIMAL(12,6), "
    "preview_away_odds DECIMAL(12,6), preview_synced_at TIMESTAMP, synced_at TIMESTAMP"
)
FIXTURE_COLUMNS = FIXTURES.fieldNames()

PREDICTIONS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("fixture_id", T.LongType()),
    T.StructField("pick", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("auto_reasoning", AUTO_REASONING),
])
PREDICTION_COLUMNS = PREDICTIONS.fieldNames()

PROFILES = _schema(
    "id STRING, full_name STRING, phone STRING, age_at_signup INT, created_at TIMESTAMP, "
    "auto_predict_enabled BOOLEAN, risk_tier STRING"
)
PROFILE_COLUMNS = PROFILES.fieldNames()

SCHEMAS: dict[str, T.StructType] = {
    "fixtures": FIXTURES,
    "predictions": PREDICTIONS,
    "profiles": PROFILES,
    "signups": _schema("id STRING, email STRING, raw_user_meta_data STRING, created_at TIMESTAMP"),
    "profile_edits": _schema(
        "seq BIGINT, actor_id STRING, user_id STRING, full_name STRING, phone STRING, age_at_signup INT, "
        "received_at TIMESTAMP"
    ),
    "reminder_log": _schema("user_id STRING, matchday INT, sent_at TIMESTAMP"),
    "fixture_versions": _schema("id BIGINT, valid_from TIMESTAMP, kickoff_utc TIMESTAMP, status STRING"),
    "team_aliases": _schema("alias STRING, team STRING"),
    "feed_payloads": _schema(
        "payload_id BIGINT, feed STRING, fetched_at TIMESTAMP, ok BOOLEAN, http_status INT, body STRING"
    ),
    "job_runs": _schema(
        "runid BIGINT, jobid BIGINT, jobname STRING, status STRING, return_message STRING, "
        "start_time TIMESTAMP, end_time TIMESTAMP"
    ),
    "pick_attempts": _schema(
        "seq BIGINT, actor_id STRING, user_id STRING, fixture_id BIGINT, pick STRING, "
        "submitted_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "reminder_receipts": _schema(
        "seq BIGINT, user_id STRING, matchday INT, ok BOOLEAN, detail STRING, sent_at TIMESTAMP"
    ),
    "setting_requests": _schema("seq BIGINT, received_at TIMESTAMP, body STRING"),
}

# Defaults for columns added after launch: applied when the stored value is
# absent or null.
DEFAULTS: dict[str, dict[str, object]] = {
    "predictions": {"source": "manual"},
    "profiles": {"auto_predict_enabled": False},
}


def apply_defaults(df: DataFrame, name: str) -> DataFrame:
    """Fill the post-launch column defaults of table ``name``."""
    for column, value in DEFAULTS.get(name, {}).items():
        df = df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))
    return df


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Typed scan of contest table ``name`` stored as Parquet at ``path``.

    The declared schema drives the read, so absent columns come back null and
    are then defaulted; no row is dropped, deduplicated or reordered.
    """
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(path)
    return apply_defaults(df, name).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


#: Session setting: the folder to which jobs add new versions of tables.
VERSIONS = "touchline.versions"


class Store:
    """The contest tables under one directory, ``<root>/<table>.parquet``.

    A table of which the folder in ``touchline.versions`` has versions is read
    from the newest complete one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self._newest(name), name)
        return self.spark.read.parquet(self.path(name))

    def _newest(self, name: str) -> str:
        folder = self.spark.conf.get(VERSIONS, None)
        versions = SnapshotStore(self.spark, folder) if folder else None
        written = versions.committed(name) if versions else []
        return versions.path(name, written[-1]) if written else self.path(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
