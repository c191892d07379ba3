"""Customer accounts that belong to the same person.

Accounts match by email, or by birth date, postal code and a name that differs by a
few typing errors. Names within two edits of each other become equal when at most
two characters are deleted from each, so only names that share such a shortened
form are compared. However many accounts share a date and a code, such as a form's
default date, they are never all compared with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.components import connected_components
from tillpoint.session import staged

EDITS = 2


def _tidy(text: str) -> Column:
    return F.regexp_replace(F.trim(F.lower(text)), " +", " ")


def _one_shorter(names: Column) -> Column:
    """All texts that result from deleting one character of one of `names`."""

    def shortened(name: Column) -> Column:
        places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda at: F.concat(F.substring(name, F.lit(1), at - 1), F.substring(name, at + 1, F.length(name))))

    return F.array_distinct(F.flatten(F.transform(names, shortened)))


def _matches_by_name(accounts: DataFrame, edits: int) -> DataFrame:
    """(a, b): accounts with equal birth date and postal code whose names differ by at most `edits` edits."""
    place = ["birth_date", "postal_code"]
    known = accounts.where(F.col("birth_date").isNotNull() & F.col("postal_code").isNotNull())
    # Accounts with equal names are one: the smallest stands for all.
    heads = known.groupBy(*place, "name").agg(F.min("account_id").alias("head"))
    heads = staged(heads, "account-names")
    same = known.join(heads.withColumnRenamed("name", "other"), [*place]).where(F.col("name") == F.col("other"))
    shared = heads.groupBy(*place).agg(F.count(F.lit(1)).alias("names")).where(F.col("names") > 1)
    forms = [F.array("name")]
    for _ in range(edits):
        forms.append(_one_shorter(forms[-1]))
    short = heads.join(staged(shared.drop("names"), "shared-places"), place).select(
        *place, "head", "name", F.explode(F.array_distinct(F.concat(*forms))).alias("form")
    )
    short = staged(short, "shortened-names")
    other = short.select(*place, "form", F.col("head").alias("other"), F.col("name").alias("other_name"))
    pairs = short.join(other, [*place, "form"]).where(F.col("head") < F.col("other"))
    close = pairs.where(F.levenshtein("name", "other_name", edits) >= 0)
    return same.select(F.col("account_id").alias("a"), F.col("head").alias("b")).union(close.select("head", "other"))


def customer_identities(accounts: DataFrame, edits: int = EDITS) -> DataFrame:
    """(account_id, person_id, accounts): `person_id` is the smallest account of the person, `accounts` their number.

    Two accounts match when their emails are equal, or when birth date and postal
    code are and the names differ by at most `edits` inserted, removed or replaced
    characters; matches chain. Case and extra spaces don't count. Null values and
    emails without an @ match nothing.
    """
    email = F.lower(F.trim("email"))
    tidy = staged(
        accounts.select(
            "account_id",
            _tidy("full_name").alias("name"),
            F.when(F.contains(email, F.lit("@")), email).alias("email"),
            "birth_date",
            "postal_code",
        ),
        "tidy-accounts",
    )
    mailed = tidy.where(F.col("email").isNotNull())
    first = staged(mailed.groupBy("email").agg(F.min("account_id").alias("b")), "first-of-email")
    by_email = mailed.join(first, "email").select(F.col("account_id").alias("a"), "b")
    people = connected_components(by_email.union(_matches_by_name(tidy, edits)), "a", "b")
    people = staged(
        tidy.select("account_id")
        .join(people.withColumnRenamed("node", "account_id"), "account_id", "left")
        .select("account_id", F.coalesce("component", "account_id").alias("person_id")),
        "people",
    )
    return people.join(people.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts")), "person_id").select(
        "account_id", "person_id", "accounts"
    )
