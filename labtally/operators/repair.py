"""Matching emails, lab names and people in spite of small differences of spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.functions.text import normalise_label

#: A value may occur in a large share of all reservations; its rows are spread over so many tasks.
SALTS = 16


def near_misses(values: DataFrame, known: DataFrame, column: str, keys: list[str]) -> DataFrame:
    """``(*keys, column, repaired)`` for values that equal no known one, but have the normal form of exactly one."""
    known, values = (d.where(F.col(column).isNotNull()).select(*keys, column).distinct() for d in (known, values))
    form = normalise_label(F.col(column)).alias("form")
    forms = known.select(*keys, column, form).groupBy(*keys, "form").agg(F.min(column).alias("repaired"), F.max(column).alias("last"))
    only = forms.where("form != '' and repaired = last").drop("last")
    return values.join(known, [*keys, column], "left_anti").select(*keys, column, form).join(only, [*keys, "form"]).drop("form")


def repair_reservations(reservations: DataFrame, employees: DataFrame, lab_catalog: DataFrame) -> DataFrame:
    """All reservations with their emails and labs repaired, and the old values as ``old_email`` and ``old_lab``.

    An old value is null where nothing was replaced.
    """
    emails = near_misses(reservations, employees, "email", ["site"])
    labs = near_misses(reservations, lab_catalog.withColumnRenamed("lab_name", "lab"), "lab", [])
    rows = reservations.withColumn("salt", F.pmod(F.xxhash64("reservation_id", "extracted_at"), F.lit(SALTS)))
    for column, found, keys in (("email", emails, ["site", "email"]), ("lab", labs, ["lab"])):
        salted = found.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
        joined = rows.join(salted, [*keys, "salt"], "left")
        old = F.when(F.col("repaired").isNotNull(), F.col(column))
        rows = joined.withColumns({f"old_{column}": old, column: F.coalesce("repaired", column)}).drop("repaired")
    return rows.select(*reservations.columns, "old_email", "old_lab")


def shortened(names: DataFrame, column: str) -> DataFrame:
    """``(column, part)``: each distinct name as it is, and with each one of its characters left out."""
    name, length = F.col(column), F.length(column)
    without = F.transform(F.sequence(F.lit(1), length), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, length)))
    return names.select(column).distinct().select(column, F.explode(F.array_distinct(F.array_append(without, name))).alias("part"))


def link_people(names: DataFrame, employees: DataFrame) -> DataFrame:
    """``names`` (``user_name`` and others) with the roster emails whose name differs by one character at most.

    ``candidates`` counts the emails at the smallest distance found, and ``email`` is set if
    there is one alone.  Two names that differ by one character are equal once a character is
    left out of one or of both, so names are joined on all such shortened forms and then compared.
    """
    named = names.withColumn("form", normalise_label(F.col("user_name")))
    roster = employees.where("email is not null and full_name is not null").select("email", "full_name").distinct()
    people = roster.select("email", normalise_label(F.col("full_name")).alias("known"), normalise_label(F.col("email")).alias("written"))
    people = people.where("known != '' and written != ''").select("email", "known").distinct()

    pairs = shortened(named.where("form != ''"), "form").join(shortened(people, "known"), "part").select("form", "known").distinct()
    near = pairs.withColumn("name_distance", F.levenshtein("form", "known", 1)).where("name_distance >= 0")
    found = near.join(people, "known").groupBy("form", "name_distance").agg(F.count_distinct("email").alias("candidates"), F.min("email").alias("email"))
    closest = found.groupBy("form").agg(F.min(F.struct("name_distance", "candidates", "email")).alias("best"))
    return named.join(closest, "form", "left").select(
        *names.columns,
        "best.name_distance",
        F.coalesce("best.candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("best.candidates") == 1, F.col("best.email")).alias("email"),
    )
