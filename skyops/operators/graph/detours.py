"""How much longer routes are than the shortest way between their ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyops.operators.positions import path_set
from skyops.session import staged
from skyops.sources.snapshot import Snapshot, load_snapshot


def route_detours(snap: Snapshot) -> DataFrame:
    """Per sound route its length beside the shortest way between its ends over all legs.

    Usable legs have a distance and join two known airports. A route counts if it has one usable leg for each position from
    1 on and each departs where the one before arrived. Columns: routeID, departing_from, arriving_at, route_length,
    shortest_length (0 for a round trip).
    """
    airports = snap["airport"].select("airportID").distinct()
    legs = snap["leg"].select("legID", "departure", "arrival", F.col("distance").cast("long").alias("distance")).filter("distance > 0")
    for end in ("departure", "arrival"):
        legs = legs.join(airports.withColumnRenamed("airportID", end), end, "left_semi")
    flown = path_set(snap["route_path"]).join(legs, "legID", "left").groupBy("routeID").agg(
        F.array_sort(F.collect_list(F.struct("sequence", "departure", "arrival", "distance"))).alias("path"))
    sound = F.expr("""forall(transform(path, (p, i) -> p.sequence = i + 1 and p.distance is not null
                             and (i = 0 or p.departure = path[greatest(i - 1, 0)].arrival)), ok -> ok)""")
    routes = staged(flown.filter(sound).select(
        "routeID", F.col("path")[0]["departure"].alias("departing_from"), F.element_at("path", -1)["arrival"].alias("arriving_at"),
        F.aggregate("path", F.lit(0).cast("long"), lambda total, p: total + p["distance"]).alias("route_length")))
    return routes.join(shortest_ways(legs, routes.groupBy("departing_from", "arriving_at").agg(F.min("route_length").alias("most"))),
                       ["departing_from", "arriving_at"]).select(
        "routeID", "departing_from", "arriving_at", "route_length", "shortest_length")


def shortest_ways(legs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Shortest directed paths for all ``pairs`` (departing_from, arriving_at, most) at once, as shortest_length.

    ``most`` is the length of some path between the two. From each origin the search drops whatever is longer than the
    farthest of its ``most``, so it covers only the airports that can matter. Each round follows the ways that got shorter.
    """
    hops = staged(legs.groupBy("departure", "arrival").agg(F.min("distance").alias("distance")))
    limits = staged(pairs.groupBy("departing_from").agg(F.max("most").alias("limit")))
    found = staged(limits.select("departing_from", F.col("departing_from").alias("at"), F.lit(0).cast("long").alias("length")))
    fresh = found
    while not fresh.isEmpty():
        ahead = fresh.join(hops, F.col("at") == F.col("departure")).groupBy("departing_from", F.col("arrival").alias("at")).agg(
            F.min(F.col("length") + F.col("distance")).alias("new"))
        ahead = ahead.join(limits, "departing_from").filter("new <= limit").drop("limit")
        both = staged(found.join(ahead, ["departing_from", "at"], "full").select(
            "departing_from", "at", F.least("length", "new").alias("length"),
            (F.col("length").isNull() | F.coalesce(F.col("new") < F.col("length"), F.lit(False))).alias("shorter")))
        found, fresh = both.drop("shorter"), both.filter("shorter").drop("shorter")
    return pairs.join(found.toDF("departing_from", "arriving_at", "shortest_length"), ["departing_from", "arriving_at"]).drop("most")


def route_detours_job(spark: SparkSession, folder: str) -> DataFrame:
    """route_detours over the tables stored under ``folder``."""
    return route_detours(load_snapshot(spark, folder, ("route_path", "leg", "airport")))
