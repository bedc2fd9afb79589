"""Travelling on the scheduled flights: where and how early one can be."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyops.operators.timetable import flight_timetable
from skyops.session import staged
from skyops.sources.snapshot import Snapshot, load_snapshot

HUB_LOCATION = "port_1"
START_SECONDS = 6 * 3600


def earliest_arrivals(snap: Snapshot, sources: DataFrame | None = None, start: int = START_SECONDS) -> DataFrame:
    """When a traveller can be at each airport at the earliest: airportID, arrives, last_flight.

    The traveller is at the ``sources`` (a column airportID; by default the busiest hub) from ``start`` seconds on, takes any
    flight that has not left yet, waits for free and needs no time to change. last_flight is the lowest flightID that gets
    there at that time, null for a source. Airports that cannot be reached are absent.
    """
    airports = snap["airport"].select("airportID").distinct()
    if sources is None:
        sources = snap["airport"].filter(F.col("locationID") == HUB_LOCATION).select("airportID")
    flown = (
        flight_timetable(snap).filter("departs is not null")
        .join(airports.withColumnRenamed("airportID", "departing_from"), "departing_from", "left_semi")
        .join(airports.withColumnRenamed("airportID", "arriving_at"), "arriving_at", "left_semi")
        .select("flightID", "departing_from", "arriving_at", "departs", "arrives"))
    return earliest(staged(flown), sources.join(airports, "airportID", "left_semi"), start)


def earliest(connections: DataFrame, sources: DataFrame, start: int) -> DataFrame:
    """Earliest arrivals over ``connections`` (flightID, departing_from, arriving_at, departs, arrives).

    Of all flights that reach an airport from another at the same second only the last to leave matters, so the search
    runs over as many rows as there are such seconds, however many flights there are. Each round follows only the airports
    that were reached earlier than before.
    """
    hops = staged(connections.groupBy("departing_from", "arriving_at", "arrives").agg(F.max("departs").alias("departs")))
    reached = staged(sources.select("airportID").distinct().withColumn("at", F.lit(start).cast("long")))
    fresh = reached
    while not fresh.isEmpty():
        found = hops.join(fresh.withColumnRenamed("airportID", "departing_from"), "departing_from").filter("departs >= at").groupBy(
            F.col("arriving_at").alias("airportID")).agg(F.min("arrives").alias("arrives"))
        both = staged(found.join(reached, "airportID", "full").select(
            "airportID", F.least("at", "arrives").alias("at"),
            (F.col("at").isNull() | F.coalesce(F.col("arrives") < F.col("at"), F.lit(False))).alias("sooner")))
        reached, fresh = both.drop("sooner"), both.filter("sooner").drop("sooner")
    caught = connections.join(reached.toDF("departing_from", "from_time"), "departing_from").filter("departs >= from_time").join(
        reached.toDF("arriving_at", "at"), "arriving_at").filter("arrives = at").groupBy(F.col("arriving_at").alias("airportID")).agg(
        F.min("flightID").alias("last_flight"))
    first = sources.select("airportID").distinct().withColumn("source", F.lit(True))
    return reached.join(caught, "airportID", "left").join(first, "airportID", "left").select(
        "airportID", F.col("at").alias("arrives"), F.when(F.col("source").isNull(), F.col("last_flight")).alias("last_flight"))


def earliest_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    """earliest_arrivals from the busiest hub, over the tables stored under ``folder``."""
    return earliest_arrivals(load_snapshot(spark, folder, ("airport", "flight", "route_path", "leg", "airplane")))
