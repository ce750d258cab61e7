"""Which customer accounts belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.components import connected
from adpulse.session import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def resolve_customers(users: DataFrame) -> DataFrame:
    """The person behind each account, as far as shared email addresses tell.

    ``users`` is the log of versions: accounts that ever had the same address are
    one person, directly or through further accounts.  Addresses compare without
    blanks around them and without regard to the case of A to Z.

    Every account of an address is linked to its smallest one alone, so an address
    shared by very many accounts brings one link for each of them.
    """
    email = F.translate(F.trim("email"), UPPER, LOWER)
    used = users.where("user_id is not null").select("user_id", email.alias("email")).distinct()
    used = written(used, "accounts")
    known = used.where("email <> ''")
    first = written(known.groupBy("email").agg(F.min("user_id").alias("a"), F.count("*").alias("accounts"))
                    .where("accounts > 1").drop("accounts"), "addresses")
    people = connected(known.join(first, "email").select("a", F.col("user_id").alias("b")), "people")
    accounts = written(
        used.select("user_id").distinct().join(people.withColumnRenamed("id", "user_id"), "user_id", "left")
        .select("user_id", F.coalesce("component", "user_id").alias("person_id")), "people")
    sizes = written(accounts.groupBy("person_id").agg(F.count("*").alias("account_count")), "people")
    return accounts.join(sizes, "person_id").select("user_id", "person_id", "account_count")
