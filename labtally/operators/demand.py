"""How many reservations start close together: peak load and double bookings.

Both look at the latest version of each reservation and cut time into slices, so the
work on one busy site, category or machine is spread over as many tasks as it has slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labtally.functions.text import normalise_label
from labtally.functions.time import to_epoch_seconds
from labtally.session import ensure_checkpoint_dir
from labtally.sinks.state import latest_rows
from labtally.spec import Catalogue

#: Slices of time that one pass goes through when neighbours are looked for.
SLICES_IN_PERIOD = 48


def peak_load(reservations: DataFrame, catalogue: Catalogue, minutes: int = 60) -> DataFrame:
    """Per site and category, the most reservations that start within ``minutes`` of one another, and when.

    The load at a start is the number of starts from there on, up to ``minutes`` later.  In
    one pass through a day it is the running count at that later moment, less the running
    count before the start.
    """
    current = latest_rows(reservations).where("start_ts is not null and vm_name is not null")
    group = ["site", "category_key"]
    starts = current.select("site", catalogue.category_of(F.col("lab")).alias("category_key"), "start_ts")
    starts = starts.groupBy(*group, "start_ts").agg(F.count(F.lit(1)).alias("n"))
    span = F.make_dt_interval(mins=F.lit(minutes))
    # The first starts of a day also count towards the last loads of the day before.
    days = F.array_distinct(F.array(F.to_date("start_ts"), F.to_date(F.col("start_ts") - span)))
    placed = starts.select("*", F.explode(days).alias("day")).withColumn("own", F.col("day") == F.to_date("start_ts"))
    opens = F.struct(F.col("start_ts").alias("at"), F.lit(1).alias("opens"), F.col("n").alias("more"))
    closes = F.struct((F.col("start_ts") + span).alias("at"), F.lit(0).alias("opens"), F.lit(0).cast("long").alias("more"))
    points = placed.select("*", F.explode(F.when(F.col("own"), F.array(opens, closes)).otherwise(F.array(opens))).alias("point"))
    points = points.select(*group, "day", "start_ts", "own", "point.*")
    # A start exactly at the end of a load is not part of it: at equal times, ends come first.
    so_far = Window.partitionBy(*group, "day").orderBy("at", "opens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = points.withColumn("count", F.sum("more").over(so_far)).where("own")
    change = F.when(F.col("opens") == 0, F.col("count")).otherwise(F.col("more") - F.col("count"))
    loads = counted.groupBy(*group, "day", "start_ts").agg(F.sum(change).alias("load"))
    highest = loads.groupBy(*group).agg(F.min(F.struct((-F.col("load")).alias("less"), "start_ts")).alias("peak"))
    return highest.select(*group, F.col("peak.start_ts").alias("peak_start"), (-F.col("peak.less")).alias("peak_reservations"))


def _near_another(rows: DataFrame, place: list[str], minutes: int) -> DataFrame:
    """The ``rows`` that start at most ``minutes`` from the row before or after them in their ``place``.

    Slices are gathered into periods, each with the slice before and the one after it, so
    one pass through a period sees both neighbours of all its own rows.
    """
    own, earlier, later = (F.floor((F.col("slice") + step) / SLICES_IN_PERIOD) for step in (0, -1, 1))
    placed = rows.select("*", own.alias("own"), F.explode(F.array_distinct(F.array(own, earlier, later))).alias("period"))
    in_time = Window.partitionBy(*place, "period").orderBy("start_ts")
    span = F.make_dt_interval(mins=F.lit(minutes))
    seen = placed.withColumns({"before": F.lag("start_ts").over(in_time), "after": F.lead("start_ts").over(in_time)})
    near = (F.col("start_ts") <= F.col("before") + span) | (F.col("after") <= F.col("start_ts") + span)
    return seen.where((F.col("own") == F.col("period")) & near).select(*rows.columns)


def double_bookings(reservations: DataFrame, minutes: int = 30) -> DataFrame:
    """Pairs of reservations of one machine by different people that start at most ``minutes`` apart.

    Most reservations have no other near them and are left out first.  Time is cut into
    slices of ``minutes``, so a pair lies in one slice or in two that follow each other.
    People who meet there are found next; then only their reservations are paired.  A
    person's many reservations are never compared with each other.
    """
    ensure_checkpoint_dir(reservations.sparkSession)
    width = minutes * 60
    place = ["site", "vm_name"]
    current = latest_rows(reservations).where("start_ts is not null and vm_name is not null and email is not null")
    rows = current.select(*place, F.floor(to_epoch_seconds(F.col("start_ts")) / width).alias("slice"), "email", "reservation_id", "start_ts")
    rows = _near_another(rows, place, minutes).withColumn("person", normalise_label(F.col("email"))).where("person != ''").checkpoint()
    people = rows.select(*place, "slice", "person").distinct()
    second = people.select(*place, F.col("slice").alias("second_slice"), F.col("person").alias("second_person"))
    # Someone also meets those of the slice before.
    second = second.withColumn("slice", F.explode(F.array("second_slice", F.col("second_slice") - 1)))
    meetings = people.withColumnRenamed("person", "first_person").join(second, [*place, "slice"]).where("first_person != second_person")

    def side(name: str, slice_: str) -> DataFrame:
        renamed = {"slice": slice_, "person": f"{name}_person", "email": f"{name}_email", "reservation_id": f"{name}_id", "start_ts": f"{name}_start"}
        return rows.withColumnsRenamed(renamed)

    pairs = meetings.join(side("first", "slice"), [*place, "slice", "first_person"])
    pairs = pairs.join(side("second", "second_slice"), [*place, "second_slice", "second_person"])
    in_order = F.struct("first_start", "first_id") < F.struct("second_start", "second_id")
    close = F.col("second_start") <= F.col("first_start") + F.make_dt_interval(mins=F.lit(minutes))
    return pairs.where(in_order & close).select(
        *place, *[f"{side}_{c}" for side in ("first", "second") for c in ("id", "email", "start")]
    )
