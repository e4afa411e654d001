"""What the sites had on record, and when.

Every extraction of a reservation is a version of it.  A reservation may have very
many, so its versions are first ordered within each day, in as many tasks as there are
days, and only what a day hands on to the next meets in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labtally.functions.time import epoch_seconds_to_ts, to_epoch_seconds
from labtally.sinks.state import STATE_KEY

STATE = ["email", "lab", "vm_name", "start_ts"]


def version_history(reservations: DataFrame) -> DataFrame:
    """Every state of every reservation with the period in which it was on record.

    Versions that follow each other with equal values are one state; a state that
    returns is a new one.  ``valid_to`` is null for the current state.
    """
    versions = reservations.select(*STATE_KEY, F.struct(*STATE).alias("state"), "extracted_at")
    # Repeated rows lie side by side in this order, and so count as one state.
    in_day = Window.partitionBy(*STATE_KEY, F.to_date("extracted_at")).orderBy("extracted_at", "state")
    in_all = Window.partitionBy(*STATE_KEY).orderBy("extracted_at", "state")
    changed = ~F.col("state").eqNullSafe(F.col("before"))
    # The first version of a day always passes, to be compared with the day before.
    of_day = versions.withColumn("before", F.lag("state").over(in_day)).where(changed)
    states = of_day.withColumn("before", F.lag("state").over(in_all)).where(changed)
    return states.select(
        *STATE_KEY, "state.*", F.col("extracted_at").alias("valid_from"), F.lead("extracted_at").over(in_all).alias("valid_to")
    )


def as_of(versions: DataFrame, lookups: DataFrame, keys: list[str], time: str) -> DataFrame:
    """``lookups`` with ``found``: the last of ``versions`` with the same keys that is not later, as a struct.

    Both frames have the columns ``keys`` and ``time``, which are never null.  ``found`` holds
    the other columns of the version, and is null where none is early enough.  Of several
    versions at one time any may be found.
    """
    place = [*keys, time]
    version = F.struct(*[c for c in versions.columns if c not in keys]).alias("found")
    lookup = F.struct(*[c for c in lookups.columns if c not in place]).alias("lookup")
    both = versions.select(*place, version).unionByName(lookups.select(*place, lookup), allowMissingColumns=True)
    day, order = F.to_date(time), [F.col(time), F.col("lookup").isNotNull()]
    # Rows that come dealt by their keys are spread over the days as well.
    both = both.repartition(*keys, day)
    in_day = Window.partitionBy(*keys, day).orderBy(*order)
    known = both.withColumns({"found": F.last("found", ignorenulls=True).over(in_day), "closes": F.lead(time).over(in_day).isNull()})
    # A day hands on its last version; the other versions have done their work.
    kept = known.where(F.col("lookup").isNotNull() | F.col("closes"))
    carried = kept.withColumn("found", F.last("found", ignorenulls=True).over(Window.partitionBy(*keys).orderBy(*order)))
    return carried.where("lookup is not null").select(*place, "lookup.*", "found")


def state_at_start(reservations: DataFrame) -> DataFrame:
    """The latest version of every reservation with a start, and what was on record when it started.

    A start after the latest version finds that one, and a start before the first finds none.
    The versions in between are searched only for the other reservations.
    """
    values = F.struct(F.col("extracted_at").alias("at"), "email", "lab", "vm_name")
    ends = reservations.groupBy(*STATE_KEY).agg(
        F.max_by(F.struct("start_ts", values.alias("now")), "extracted_at").alias("latest"), F.min("extracted_at").alias("first")
    )
    latest = ends.select(*STATE_KEY, F.col("latest.start_ts").alias("start_ts"), "latest.now", "first").where("start_ts is not null")
    between = F.col("first").isNotNull() & (F.col("first") <= F.col("start_ts")) & (F.col("start_ts") < F.col("now.at"))
    known = latest.where(~between).withColumn("found", F.when(F.col("now.at") <= F.col("start_ts"), F.col("now")))
    searched = latest.where(between)
    wanted = searched.select(*[F.col(c).alias(f"wanted_{c}") for c in STATE_KEY])
    same_key = [F.col(c).eqNullSafe(F.col(f"wanted_{c}")) for c in STATE_KEY]
    versions = reservations.join(wanted, same_key, "left_semi").select(*STATE_KEY, "email", "lab", "vm_name", F.col("extracted_at").alias("at"))
    found = as_of(versions, searched.select(*STATE_KEY, F.col("start_ts").alias("at"), "now"), STATE_KEY, "at").withColumnRenamed("at", "start_ts")
    columns = [*STATE_KEY, "start_ts", "now", F.struct(*[f"found.{c}" for c in ("at", "email", "lab", "vm_name")]).alias("found")]
    both = known.select(*columns).unionByName(found.select(*columns))
    then = {"email": "email_at_start", "lab": "lab_at_start", "vm_name": "vm_at_start"}
    same = [F.col(f"now.{c}").eqNullSafe(F.col(f"found.{c}")) for c in then]
    return both.select(
        *STATE_KEY,
        "start_ts",
        *[F.col(f"now.{c}").alias(c) for c in then],
        F.col("found.at").alias("known_at"),
        *[F.col(f"found.{c}").alias(name) for c, name in then.items()],
        (F.col("found.at").isNotNull() & ~(same[0] & same[1] & same[2])).alias("changed_since"),
    )


def epoch_seconds(reservations: DataFrame) -> DataFrame:
    """Start times as whole epoch seconds, and the times that these stand for."""
    start = to_epoch_seconds(F.col("start_ts"))
    return reservations.select("reservation_id", "site", "extracted_at", start.alias("start_epoch")).withColumn(
        "start_second", epoch_seconds_to_ts(F.col("start_epoch"))
    )
