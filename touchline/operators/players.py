"""Player accounts: signup validation and registration, settings changes, profile edits and lookups.

Per-request checks of the contest (a signup trigger, an admin endpoint, a
self-service profile edit) run here as bulk jobs over request tables. Every
operator that can refuse input returns the refusals with a ``reason`` column
so they can be written to a rejects table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import rules
from touchline.functions import clock
from touchline.sources.tables import PROFILE_COLUMNS

# A phone is exactly ten ASCII digits, the first 6 to 9 (a trailing newline fails).
PHONE_PATTERN = r"\A[6-9][0-9]{9}\z"
# An account id: 8-4-4-4-12 hexadecimal digits, either case, the whole string.
UUID_PATTERN = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
# An integer age: optional sign and digits, surrounding whitespace allowed.
INTEGER_PATTERN = r"\A\s*([+-]?[0-9]+)\s*\z"
MIN_AGE, MAX_AGE = 18, 120

@dataclass
class Applied:
    """A new table and the refused inputs (with a ``reason`` column).

    ``kept`` lists intermediate frames held in storage while the outputs are
    written; :meth:`release` frees them afterwards.
    """

    table: DataFrame
    rejects: DataFrame
    kept: tuple[DataFrame, ...] = ()

    def release(self) -> None:
        for df in self.kept:
            df.unpersist()


def _trim_spaces(text: Column) -> Column:
    return F.trim(text, F.lit(" "))


def validate_signups(signups: DataFrame) -> DataFrame:
    """Validate raw signups: phone format, integer age in [18, 120), display-name fallback.

    Metadata fields are read as text (a JSON number keeps its JSON text). The
    first failing check is the reason: ``phone``, ``age_not_integer``,
    ``age_range``. The name is the trimmed name if non-empty, else the email's
    local part, else ``Player``. Refused rows carry null values.
    """
    # One JSON pass per row: json_tuple is a generator, so the optimizer cannot
    # split it into a parse per field.
    df = signups.select(
        "id", "email", "created_at",
        F.json_tuple("raw_user_meta_data", "phone", "age", "full_name").alias("_phone_text", "_age_text", "_name"),
    ).withColumn("_phone", F.coalesce(_trim_spaces(F.col("_phone_text")), F.lit("")))
    digits = F.regexp_extract(F.col("_age_text"), INTEGER_PATTERN, 1)
    is_integer_text = F.col("_age_text").rlike(INTEGER_PATTERN)
    age = F.when(is_integer_text, digits.try_cast("int"))
    reason = (
        F.when(~F.col("_phone").rlike(PHONE_PATTERN), F.lit("phone"))
        .when(F.col("_age_text").isNotNull() & age.isNull(), F.lit("age_not_integer"))
        .when(age.isNull() | (age < MIN_AGE) | (age >= MAX_AGE), F.lit("age_range"))
    )
    name = F.coalesce(
        F.nullif(_trim_spaces(F.col("_name")), F.lit("")),
        F.split_part(F.col("email"), F.lit("@"), F.lit(1)),
        F.lit("Player"),
    )
    ok = reason.isNull()
    return df.select(
        "id",
        ok.alias("accepted"),
        reason.alias("reason"),
        F.when(ok, F.col("_phone")).alias("phone"),
        F.when(ok, age).cast("int").alias("age_at_signup"),
        F.when(ok, name).alias("full_name"),
        "created_at",
    )


def register_profiles(profiles: DataFrame, signups: DataFrame) -> Applied:
    """Insert valid new signups as profiles; existing players are untouched.

    An id that is already a profile is a no-op. A phone held by a profile, or by
    an earlier accepted new signup (by created_at, ties smaller id), is refused
    as ``phone_taken``. The earliest claim per phone is found with a grouped
    ``min``, which stays a partial aggregate even for a phone typed by many.
    """
    # Every branch below starts from the validated signups; keep them once.
    checked = validate_signups(signups).persist(StorageLevel.MEMORY_AND_DISK)
    refused = checked.filter(~F.col("accepted")).select("id", "reason")
    fresh = checked.filter(F.col("accepted")).join(
        profiles.select("id"), "id", "left_anti"
    )
    first_claim = fresh.groupBy("phone").agg(F.min(F.struct("created_at", "id")).getField("id").alias("id"))
    held = profiles.select("phone").distinct()
    winners = fresh.join(first_claim, ["phone", "id"], "left_semi").join(held, "phone", "left_anti")
    taken = fresh.join(winners.select("id"), "id", "left_anti").select("id", F.lit("phone_taken").alias("reason"))
    new_rows = winners.select(
        "id", "full_name", "phone", "age_at_signup", "created_at",
        F.lit(False).alias("auto_predict_enabled"), F.lit(None).cast("string").alias("risk_tier"),
    )
    added = new_rows.select(*PROFILE_COLUMNS)
    table = profiles.select(*PROFILE_COLUMNS).unionByName(added)
    return Applied(table, refused.unionByName(taken), kept=(checked,))


def signup_phones(signups: DataFrame) -> DataFrame:
    """The phone text of every signup that has one, exactly as typed."""
    return signups.select(F.json_tuple("raw_user_meta_data", "phone").alias("phone")).filter(
        F.col("phone").isNotNull()
    )


def phones_taken(candidates: DataFrame, profiles: DataFrame) -> DataFrame:
    """For each distinct candidate phone, whether a registered player holds it exactly."""
    held = profiles.select("phone").distinct().withColumn("taken", F.lit(True))
    return candidates.select("phone").distinct().join(held, "phone", "left").select(
        "phone", F.coalesce(F.col("taken"), F.lit(False)).alias("taken")
    )


def _json_kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def validate_setting_changes(requests: DataFrame) -> DataFrame:
    """Validate admin requests to change a player's automatic-pick setting.

    Checks in order: ``invalid_json``; ``bad_id`` unless the id is a UUID-shaped
    string (a missing id is empty); ``bad_tier`` unless the tier is exactly
    conservative, balanced or aggressive (required even to opt out);
    ``bad_enabled`` unless ``enabled`` is missing, null or a JSON boolean.
    """
    v = F.try_parse_json("body")
    id_kind, tier_kind, enabled_kind = (_json_kind(v, p) for p in ("$.id", "$.risk_tier", "$.enabled"))
    user_id = F.when(id_kind.isNull(), F.lit("")).when(
        id_kind == "STRING", F.try_variant_get(v, "$.id", "string")
    )
    tier = F.when(tier_kind == "STRING", F.try_variant_get(v, "$.risk_tier", "string"))
    enabled = (
        F.when(enabled_kind.isNull() | (enabled_kind == "VOID"), F.lit(True))
        .when(enabled_kind == "BOOLEAN", F.try_variant_get(v, "$.enabled", "boolean"))
    )
    reason = (
        F.when(v.isNull(), F.lit("invalid_json"))
        .when(~F.coalesce(user_id.rlike(UUID_PATTERN), F.lit(False)), F.lit("bad_id"))
        .when(~F.coalesce(tier.isin(*rules.TIER_WEIGHTS), F.lit(False)), F.lit("bad_tier"))
        .when(enabled.isNull(), F.lit("bad_enabled"))
    )
    ok = reason.isNull()
    return requests.select(
        "seq",
        ok.alias("accepted"),
        reason.alias("reason"),
        F.when(ok, F.lower(user_id)).alias("user_id"),
        F.when(ok, tier).alias("risk_tier"),
        F.when(ok, enabled).alias("enabled"),
    )


def apply_setting_changes(profiles: DataFrame, requests: DataFrame) -> Applied:
    """Apply validated opt-in and tier changes; the change with the highest seq wins.

    Unknown players are refused as ``unknown_id`` and never created.
    """
    checked = validate_setting_changes(requests)
    accepted = checked.filter(F.col("accepted"))
    known = accepted.join(profiles.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    unknown = accepted.join(known.select("seq"), "seq", "left_anti").select(
        "seq", F.lit("unknown_id").alias("reason")
    )
    latest = known.groupBy("user_id").agg(F.max(F.struct("seq", "enabled", "risk_tier")).alias("c")).select(
        F.col("user_id").alias("id"), F.col("c.enabled").alias("_enabled"), F.col("c.risk_tier").alias("_tier"),
        F.lit(True).alias("_changed"),
    )
    merged = profiles.join(latest, "id", "left")
    changed = F.col("_changed").isNotNull()
    table = merged.select(
        *[
            F.when(changed, F.col("_enabled")).otherwise(F.col(c)).alias(c) if c == "auto_predict_enabled"
            else F.when(changed, F.col("_tier")).otherwise(F.col(c)).alias(c) if c == "risk_tier"
            else F.col(c)
            for c in PROFILE_COLUMNS
        ]
    )
    rejects = checked.filter(~F.col("accepted")).select("seq", "reason").unionByName(unknown)
    return Applied(table, rejects)


EDITABLE = ("full_name", "phone", "age_at_signup")


def update_profiles(profiles: DataFrame, edits: DataFrame) -> Applied:
    """Apply players' own edits while every profile constraint still holds.

    Null means unchanged. An edit is refused as a whole: ``not_owner``,
    ``unknown_id``, ``bad_name`` (blank), ``bad_phone``, ``bad_age``, or
    ``phone_taken`` if another player holds the phone now or asked for it first.
    So a phone that is given up is free from the next run on, and no two players
    ever share one. Of what is accepted, the latest value of each field counts.
    Ids match in either case; a repeated request counts once.
    """
    e = edits.dropDuplicates(["seq"]).select(
        "seq", F.lower("actor_id").alias("actor_id"), F.lower("user_id").alias("id"),
        _trim_spaces(F.col("full_name")).alias("full_name"), "phone", "age_at_signup",
    )
    e = e.join(profiles.select("id", F.lit(True).alias("_known")), "id", "left")
    wrong = lambda column, fits: F.col(column).isNotNull() & ~fits
    age = F.col("age_at_signup")
    reason = (
        F.when(~F.col("actor_id").eqNullSafe(F.col("id")), "not_owner")
        .when(F.col("_known").isNull(), "unknown_id")
        .when(F.col("full_name") == "", "bad_name")
        .when(wrong("phone", F.col("phone").rlike(PHONE_PATTERN)), "bad_phone")
        .when(wrong("age_at_signup", (age >= MIN_AGE) & (age < MAX_AGE)), "bad_age")
    )
    e = e.withColumn("reason", reason)
    held = profiles.select("phone", F.col("id").alias("_holder"))
    wanted = e.filter(F.col("reason").isNull() & F.col("phone").isNotNull()).select("phone", "seq", "id")
    first = wanted.join(held, "phone", "left").groupBy("phone").agg(
        F.coalesce(F.first("_holder"), F.min(F.struct("seq", "id"))["id"]).alias("_owner")
    )
    e = e.join(first, "phone", "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("_owner") != F.col("id"), "phone_taken"))
    )
    latest = e.filter(F.col("reason").isNull()).groupBy("id").agg(
        *[F.max(F.when(F.col(c).isNotNull(), F.struct("seq", c)))[c].alias(f"_new_{c}") for c in EDITABLE]
    )
    table = profiles.join(latest, "id", "left").select(
        *[F.coalesce(f"_new_{c}", c).alias(c) if c in EDITABLE else F.col(c) for c in PROFILE_COLUMNS]
    )
    return Applied(table, e.filter(F.col("reason").isNotNull()).select("seq", "id", "reason"))


def earliest_profile(profiles: DataFrame) -> DataFrame:
    """One row: the id of the profile with the earliest created_at (ties smallest id)."""
    return profiles.select("id", "created_at").orderBy("created_at", "id").limit(1).select("id")


def visible_profiles(profiles: DataFrame, viewer: DataFrame | None) -> DataFrame:
    """Profile rows a viewer may read: only their own; nothing for an anonymous viewer."""
    if viewer is None:
        return profiles.limit(0).select(*PROFILE_COLUMNS)
    return profiles.join(F.broadcast(viewer.select("id").limit(1)), "id", "left_semi").select(*PROFILE_COLUMNS)


def current_ages(profiles: DataFrame, as_of: clock.AsOf) -> DataFrame:
    """Age at signup plus whole years since the account was created.

    A year is complete when its anniversary (same month, day and time of day;
    29 February counts from 1 March) is at or before ``as_of``.
    """
    years = F.expr(f"timestampdiff(YEAR, created_at, timestamp_micros({clock.epoch_micros(as_of)}L))")
    return profiles.select("id", (F.col("age_at_signup") + years).cast("int").alias("age_now"))


def requested_ids(requests: DataFrame) -> DataFrame:
    """The distinct string ``id`` members of request bodies that parse as JSON objects."""
    v = F.try_parse_json("body")
    kind = _json_kind(v, "$.id")
    return (
        requests.select(F.when(kind == "STRING", F.try_variant_get(v, "$.id", "string")).alias("requested_id"))
        .filter(F.col("requested_id").isNotNull())
        .distinct()
    )


def player_standings(ids: DataFrame, profiles: DataFrame, board: DataFrame) -> DataFrame:
    """Admin lookup: settings and board row for each requested id; malformed or unknown ids flagged."""
    df = ids.select("requested_id").withColumn("valid_id", F.col("requested_id").rlike(UUID_PATTERN))
    df = df.withColumn("_key", F.when(F.col("valid_id"), F.lower("requested_id")))
    prof = profiles.select(
        F.col("id").alias("_key"), "full_name", "auto_predict_enabled", "risk_tier"
    ).withColumn("_found", F.lit(True))
    rows = board.select(F.col("user_id").alias("_key"), "points", "rank")
    return (
        df.join(prof, "_key", "left")
        .join(rows, "_key", "left")
        .select(
            "requested_id", "valid_id",
            F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
            "full_name", "auto_predict_enabled", "risk_tier", "points", "rank",
        )
    )


@dataclass
class CascadeResult:
    profiles: DataFrame
    predictions: DataFrame
    reminder_log: DataFrame


def cascade_delete(profiles: DataFrame, signups: DataFrame, predictions: DataFrame,
                   reminder_log: DataFrame, removed_fixtures: DataFrame | None = None) -> CascadeResult:
    """Remove everything owned by accounts that no longer exist, and the picks of removed fixtures.

    A deleted account is an id used by a pick or a reminder but absent from the
    account table; its profile, picks and reminders go. ``removed_fixtures``
    (column ``id``), when given, lists fixtures taken out of the store; their
    picks go too. Ids compare exactly.
    """
    accounts = signups.select(F.col("id").alias("user_id"))
    # Few ids lack an account, so the large tables are only checked against those.
    orphan_ids = (
        predictions.select("user_id").unionByName(reminder_log.select("user_id")).distinct()
        .join(accounts, "user_id", "left_anti")
    )
    kept_picks = predictions.join(orphan_ids, "user_id", "left_anti")
    if removed_fixtures is not None:
        gone = removed_fixtures.select(F.col("id").alias("fixture_id"))
        kept_picks = kept_picks.join(gone, "fixture_id", "left_anti")
    return CascadeResult(
        profiles=profiles.join(orphan_ids.select(F.col("user_id").alias("id")), "id", "left_anti"),
        predictions=kept_picks,
        reminder_log=reminder_log.join(orphan_ids, "user_id", "left_anti"),
    )
