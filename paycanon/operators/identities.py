"""Accounts of several products that belong to one person."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.intermediate import write_shared
from .components import connected_components


def resolve_identities(accounts: DataFrame, contacts: Sequence[str] = ("phone", "email")) -> DataFrame:
    """Group accounts that share a contact, directly or through a chain of others.

    ``accounts`` has ``source_squad``, ``customer_id`` and one column for each kind of
    contact; an account may have several rows.  Contacts are compared within their kind only,
    a null contact links nothing, and neither does an equal ``customer_id``.

    Returns one row for each account: ``person_id``, the smallest ``squad:customer`` of the
    person's accounts, and the number of these (``members``) and of their ``squads``.

    All accounts with one contact are linked to the smallest of them, so a contact shared by
    very many gives as many links, not all pairs.
    """
    name = F.concat_ws(":", "source_squad", "customer_id")
    known = write_shared(accounts.select("source_squad", "customer_id", name.alias("account"), *contacts).distinct(), "accounts")
    kinds = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).cast("string").alias("value")) for c in contacts]))
    held = known.select("account", kinds.alias("contact")).where("contact.value IS NOT NULL").select("account", "contact.*").distinct()
    first = held.groupBy("kind", "value").agg(F.min("account").alias("first"))
    people = connected_components(held.join(first, ["kind", "value"]).select("account", "first"))
    found = (
        known.select("source_squad", "customer_id", "account").distinct()
        .join(people.withColumnRenamed("node", "account"), "account", "left")
        .select("source_squad", "customer_id", F.coalesce("component", "account").alias("person_id"))
    )
    by_squad = found.groupBy("person_id", "source_squad").agg(F.count(F.lit(1)).alias("n"))
    sizes = by_squad.groupBy("person_id").agg(F.sum("n").alias("members"), F.count(F.lit(1)).alias("squads"))
    return found.join(sizes, "person_id").select("source_squad", "customer_id", "person_id", "members", "squads")
