"""Where each flight is: the rule most reports and flight changes share.

``progress`` counts legs started. A grounded flight at progress 0 stands at the
departure of leg 1; otherwise a grounded flight stands at the arrival of leg
``progress`` and an airborne flight is on leg ``progress``. A grounded flight at the
route's last sequence has ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ON_GROUND = "on_ground"
IN_FLIGHT = "in_flight"


def path_set(route_path: DataFrame) -> DataFrame:
    """Path rows as a set: exact duplicate rows count once."""
    return route_path.select("routeID", "legID", "sequence").distinct()


def route_lengths(paths: DataFrame) -> DataFrame:
    """routeID, num_legs = the highest sequence among the route's path rows."""
    return paths.groupBy("routeID").agg(F.max("sequence").alias("num_legs"))


def path_slots(paths: DataFrame, leg: DataFrame) -> DataFrame:
    """Path positions holding exactly one distinct known leg: routeID, sequence, legID, departure, arrival, distance.

    A position holding two distinct legs is ambiguous and left out, as is a leg not in ``leg``.
    """
    single = (
        paths.groupBy("routeID", "sequence")
        .agg(F.count(F.lit(1)).alias("legs"), F.min("legID").alias("legID"))
        .filter(F.col("legs") == 1)
        .drop("legs")
    )
    legs = leg.select("legID", "departure", "arrival", "distance")
    return single.join(legs, "legID", "inner")


def flight_positions(flight: DataFrame, route_path: DataFrame, leg: DataFrame,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per flight with a known position.

    Columns: flightID, airplane_status, progress, num_legs, leg_id, departing_from,
    arriving_at, airport, ended. Flights whose status is not exactly on_ground or
    in_flight, whose progress is null or outside 0..n, that are airborne at progress 0,
    or whose current path position is missing, ambiguous or names an unknown leg are
    left out. Columns named in ``carry`` are passed through from ``flight``.
    """
    paths = path_set(route_path)
    lengths = route_lengths(paths)
    slots = path_slots(paths, leg)
    status, progress = F.col("airplane_status"), F.col("progress")
    candidates = (
        flight.select(*dict.fromkeys(["flightID", "routeID", "airplane_status", "progress", *carry]))
        .filter(status.isin(ON_GROUND, IN_FLIGHT) & progress.isNotNull())
        .join(lengths, "routeID", "inner")
        .filter((progress >= 0) & (progress <= F.col("num_legs")))
        .filter(~((status == IN_FLIGHT) & (progress == 0)))
        .withColumn("sequence", F.greatest(progress, F.lit(1)))
    )
    grounded = status == ON_GROUND
    return candidates.join(slots, ["routeID", "sequence"], "inner").select(
        "flightID",
        "airplane_status",
        "progress",
        "num_legs",
        F.col("legID").alias("leg_id"),
        F.col("departure").alias("departing_from"),
        F.col("arrival").alias("arriving_at"),
        F.when(grounded & (progress == 0), F.col("departure"))
        .when(grounded, F.col("arrival"))
        .alias("airport"),
        (grounded & (progress == F.col("num_legs"))).alias("ended"),
        *carry,
    )


def flight_positions_job(spark, sf_dir: str) -> DataFrame:
    """flight_positions over the tables stored under ``sf_dir``."""
    from skyops.sources.snapshot import load_snapshot

    snap = load_snapshot(spark, sf_dir, ("flight", "route_path", "leg"))
    return flight_positions(snap["flight"], snap["route_path"], snap["leg"])
