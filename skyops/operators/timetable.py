"""Expected departure and arrival times of the legs that flights still have to fly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyops.operators.positions import IN_FLIGHT, flight_positions, path_set, path_slots
from skyops.sources.snapshot import Snapshot, load_snapshot

TURNAROUND_SECONDS = 3600


def flight_timetable(snap: Snapshot) -> DataFrame:
    """One row per flight and remaining leg: flightID, sequence, leg_id, departing_from, arriving_at, departs, arrives.

    Times are seconds and may pass midnight. The leg being flown has no departure and arrives at the
    flight's next_time; a grounded flight leaves at next_time, and every later leg an hour after the
    arrival before it. A flight's rows end before the first position that is missing, ambiguous, names
    an unknown leg or has no distance to fly. Flights without a position, a next_time or an airplane
    with a speed are left out. The window holds the legs of one flight.
    """
    carried = ("routeID", "next_time", "support_airline", "support_tail")
    planes = snap["airplane"].filter("speed > 0").select(
        F.col("airlineID").alias("support_airline"), F.col("tail_num").alias("support_tail"), "speed").distinct()
    flights = (
        flight_positions(snap["flight"], snap["route_path"], snap["leg"], carry=carried)
        .filter(F.col("next_time").isNotNull())
        .join(planes, ["support_airline", "support_tail"])
        .select("flightID", "routeID", "next_time", "speed", (F.col("airplane_status") == IN_FLIGHT).alias("airborne"),
                F.when(F.col("airplane_status") == IN_FLIGHT, F.col("progress")).otherwise(F.col("progress") + 1).alias("first"))
    )
    flown_now = F.col("airborne") & (F.col("sequence") == F.col("first"))
    flying = F.expr("(7200 * cast(distance as bigint) + speed) div (2 * cast(speed as bigint))")
    waiting = F.when(F.col("sequence") == F.col("first"), 0).otherwise(TURNAROUND_SECONDS)
    so_far = Window.partitionBy("flightID").orderBy("sequence")
    return (
        flights.join(path_slots(path_set(snap["route_path"]), snap["leg"]), "routeID")
        .filter((F.col("sequence") >= F.col("first")) & (flown_now | (F.col("distance") > 0)))
        .withColumn("flying", F.when(~flown_now, flying))
        .withColumn("arrives", F.col("next_time") + F.sum(F.coalesce("flying", F.lit(0)) + waiting).over(so_far))
        .withColumn("place", F.row_number().over(so_far))
        .filter(F.col("place") == F.col("sequence") - F.col("first") + 1)
        .select("flightID", "sequence", F.col("legID").alias("leg_id"), F.col("departure").alias("departing_from"),
                F.col("arrival").alias("arriving_at"), (F.col("arrives") - F.col("flying")).cast("long").alias("departs"),
                F.col("arrives").cast("long").alias("arrives"))
    )


def flight_timetable_job(spark: SparkSession, folder: str) -> DataFrame:
    """flight_timetable over the tables stored under ``folder``."""
    return flight_timetable(load_snapshot(spark, folder, ("flight", "route_path", "leg", "airplane")))
