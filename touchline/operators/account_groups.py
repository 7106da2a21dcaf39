"""Accounts that belong together: linked by a shared email or phone, directly or through others.

Most accounts share one contact at most and simply belong to it. Those with several
tie contacts together and take the smallest id that they know of. In each round one hears
of smaller ids through its emails and phones, passes them on to the account that
it followed so far, and then follows whom that one follows. So even a long chain
is one group after a few rounds. A value shared by very many accounts is a large
join key; adaptive execution splits such keys, and minima are taken before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.plans.publish import publish


def contact_links(signups: DataFrame) -> DataFrame:
    """``id, contact``: each account's usable email and phone, in a form in which equal ones are equal text."""
    email = F.lower(F.trim("email"))
    digits = F.regexp_replace(F.get_json_object("raw_user_meta_data", "$.phone"), "[^0-9]", "")
    phone = F.when((F.length(digits) == 12) & F.startswith(digits, F.lit("91")), F.substring(digits, 3, 10)).otherwise(digits)
    contacts = F.array_compact(F.array(
        F.when(email != "", F.concat(F.lit("email "), email)), F.when(F.length(phone) == 10, F.concat(F.lit("phone "), phone))
    ))
    return signups.select("id", F.explode(contacts).alias("contact"))


def linked_groups(links: DataFrame) -> DataFrame:
    """``id, group_id``: the smallest id that each one reaches through shared contacts.

    ``links``: id and contact. Ids that share no contact are left out. Only ids
    with several shared contacts tie contacts together; all others go with the one they have.
    """
    shared = links.groupBy("contact").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    shared = publish(shared.select("contact", "low"), "shared-contacts")
    held = links.join(shared.select("contact"), "contact", "left_semi")
    held = publish(held.groupBy("id").agg(F.collect_set("contact").alias("contacts")), "held-contacts")
    ties = held.filter(F.size("contacts") > 1).select("id", F.explode("contacts").alias("contact"))
    tied = _follow(ties).groupBy("contact").agg(F.min("group_id").alias("tie"))
    contacts = shared.join(tied, "contact", "left").select("contact", "low", F.coalesce("tie", "contact").alias("tie"), F.col("tie").isNotNull().alias("tied"))
    lowest = contacts.groupBy("tied", "tie").agg(F.min("low").alias("group_id"))
    groups = contacts.join(lowest, ["tied", "tie"]).select("contact", "group_id")
    return publish(held.select("id", F.array_min("contacts").alias("contact")).join(groups, "contact").select("id", "group_id"), "account-groups")


def _follow(links: DataFrame) -> DataFrame:
    """``contact, group_id``: the smallest id of ``links`` that each contact reaches.

    Each round is written to the session's shared folder, so a lost executor costs one round.
    """
    links = publish(links, "contact-links")
    groups = publish(links.select("id", F.col("id").alias("group_id")).distinct(), "account-groups")
    state = None
    while True:
        seen = groups.agg(F.sum(F.xxhash64("id", "group_id").cast("decimal(38,0)"))).first()[0]
        told = links.join(groups, "id")
        if seen == state:
            return told.select("contact", "group_id")
        lowest = told.groupBy("contact").agg(F.min("group_id").alias("low"))
        heard = told.join(lowest, "contact").select("id", "group_id", "low")
        moved = heard.select("id", "low").unionByName(heard.select(F.col("group_id").alias("id"), "low"))
        moved = publish(moved.groupBy("id").agg(F.min("low").alias("group_id")), "account-moves")
        ahead = moved.select(F.col("id").alias("group_id"), F.col("group_id").alias("next"))
        groups = publish(moved.join(ahead, "group_id").select("id", F.col("next").alias("group_id")), "account-groups")
        state = seen


def duplicate_accounts(signups: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per account in a group of two or more, for the one-account-per-person review.

    ``group_id`` is the group's smallest id, ``accounts`` its size and
    ``registered`` whether the account has a profile.
    """
    groups = linked_groups(contact_links(signups))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("accounts"))
    players = profiles.select("id").distinct().withColumn("registered", F.lit(True))
    return groups.join(sizes, "group_id").join(players, "id", "left").select(
        "id", "group_id", "accounts", F.coalesce("registered", F.lit(False)).alias("registered")
    )
