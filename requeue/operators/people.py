"""The person behind a request, known by name and birth date when the identifier isn't."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requeue.functions.text import normalized_text
from requeue.functions.timetext import birth_day
from requeue.operators.reconcile import profile_identifiers, salted_identifier_join
from requeue.settings import DEFAULT_SETTINGS, PLACEHOLDER_IDENTIFIER, CycleSettings

#: Tasks over which the requests of one person are spread in the final join.
SLOTS = 16


def _filled(name: str) -> Column:
    return F.nullif(normalized_text(F.col(name)), F.lit(""))


def with_person(requests: DataFrame) -> DataFrame:
    """``requests`` with ``person``: normalised first and last name and birth day. It is
    NULL when one of them is missing, blank or not a date, since such a row may be anyone."""
    named = requests.withColumns(
        {"_first": _filled("first_name"), "_last": _filled("last_name"), "_born": birth_day(F.col("birth_date"))}
    )
    known = F.col("_first").isNotNull() & F.col("_last").isNotNull() & F.col("_born").isNotNull()
    return named.withColumn("person", F.when(known, F.struct("_first", "_last", "_born"))).drop(
        "_first", "_last", "_born"
    )


def recover_identifiers(
    requests: DataFrame,
    profiles: DataFrame,
    placeholder: str = PLACEHOLDER_IDENTIFIER,
    settings: CycleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Per request under the placeholder: how many identifiers other requests of the same
    person carry (``n_identifiers``), the identifier if there is just one, and whether it
    has a profile, so that the request would resolve under it.

    Identifiers are compared, and returned, without outer white space, in Unicode NFC and
    upper case. A request of nobody in particular has none.
    """
    rows = with_person(requests.select("iden_no", "event_id", "first_name", "last_name", "birth_date"))
    waits = F.coalesce(F.col("iden_no") == placeholder, F.lit(False))
    candidate = F.nullif(_filled("iden_no"), F.lit(placeholder))
    # Distinct identifiers first, so that a person with very many requests stays small.
    people = (
        rows.where("person is not null")
        .select("person", candidate.alias("iden_no"), waits.alias("waits"))
        .groupBy("person", "iden_no")
        .agg(F.max("waits").alias("waits"))
        .groupBy("person")
        .agg(F.count("iden_no").alias("n"), F.min("iden_no").alias("iden_no"), F.max("waits").alias("waits"))
        .where("waits")
        .select("person", "n", F.when(F.col("n") == 1, F.col("iden_no")).alias("iden_no"))
    )
    known = profile_identifiers(profiles)
    key = known.columns[0]
    found = salted_identifier_join(people, known, key, "left", settings, ("person",)).select(
        "person",
        "n",
        F.col("iden_no").alias("found"),
        F.col(key).isNotNull().alias("has_profile"),
        F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))).alias("slot"),
    )
    # Requests of nobody match no one; their event ids spread them over the tasks.
    nobody = F.struct(F.lit(""), F.coalesce("event_id", F.lit("")), F.lit("1970-01-01").cast("date")).cast(
        rows.schema["person"].dataType
    )
    waiting = rows.where(waits).select(
        "event_id",
        F.coalesce("person", nobody).alias("person"),
        F.pmod(F.xxhash64("event_id"), F.lit(SLOTS)).cast("int").alias("slot"),
    )
    return waiting.join(found, ["person", "slot"], "left").select(
        "event_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_identifiers"),
        F.col("found").alias("iden_no"),
        F.coalesce("has_profile", F.lit(False)).alias("has_profile"),
    )
