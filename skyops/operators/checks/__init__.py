"""Data-quality findings on the network, fleet, tickets and request feed.

Each check returns only the offending rows, so an empty result means the rule holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyops.functions import sorted_list
from skyops.operators.positions import path_set
from skyops.operators.reports import airplanes
from skyops.sources.snapshot import Snapshot, read_requests, snapshot_job


def broken_routes(snap: Snapshot) -> DataFrame:
    """Routes with sequence gaps, doubly used positions, unknown legs or legs that do not connect."""
    paths = path_set(snap["route_path"])
    legs = snap["leg"].select("legID", "departure", "arrival")
    shape = (
        paths.groupBy("routeID", "sequence")
        .agg(F.count(F.lit(1)).alias("legs_here"))
        .groupBy("routeID")
        .agg(
            F.count(F.lit(1)).alias("m"),
            F.min("sequence").alias("lo"),
            F.max("sequence").alias("hi"),
            F.max(F.col("legs_here") > 1).alias("duplicate_sequence"),
        )
        .select(
            "routeID",
            (~((F.col("lo") == 1) & (F.col("hi") == F.col("m")))).alias("gap"),
            "duplicate_sequence",
        )
    )
    unknown = (
        paths.join(legs, "legID", "left_anti").select("routeID").distinct()
        .withColumn("unknown_leg", F.lit(True))
    )
    known = paths.join(legs, "legID", "inner")
    before = known.select("routeID", (F.col("sequence") + 1).alias("sequence"), F.col("arrival").alias("prev_arrival"))
    after = known.select("routeID", "sequence", "departure")
    broken = (
        before.join(after, ["routeID", "sequence"], "inner")
        .filter(F.col("departure") != F.col("prev_arrival"))
        .select("routeID").distinct()
        .withColumn("broken", F.lit(True))
    )
    flags = (
        shape.join(unknown, "routeID", "left")
        .join(broken, "routeID", "left")
        .select(
            "routeID",
            "gap",
            "duplicate_sequence",
            F.coalesce("unknown_leg", F.lit(False)).alias("unknown_leg"),
            F.coalesce("broken", F.lit(False)).alias("broken"),
        )
    )
    return flags.filter(F.col("gap") | F.col("duplicate_sequence") | F.col("unknown_leg") | F.col("broken"))


def route_arrivals(snap: Snapshot) -> DataFrame:
    """routeID, arrival: the distinct arrival airports of each route's known legs."""
    legs = snap["leg"].select("legID", "arrival")
    return path_set(snap["route_path"]).join(legs, "legID", "inner").select("routeID", "arrival").distinct()


def off_route_tickets(snap: Snapshot) -> DataFrame:
    """Tickets whose destination is not an arrival airport on their flight's route."""
    tickets = snap["ticket"].select("ticketID", "carrier", "deplane_at").join(
        snap["flight"].select(F.col("flightID").alias("carrier"), "routeID"), "carrier", "inner"
    )
    arrivals = route_arrivals(snap).withColumnRenamed("arrival", "deplane_at")
    return tickets.join(arrivals, ["routeID", "deplane_at"], "left_anti").select(
        "ticketID", "carrier", "routeID", "deplane_at"
    )


def seat_conflicts(snap: Snapshot) -> DataFrame:
    """Seats sold more than once on one flight, on different tickets or twice on one ticket."""
    sales = snap["ticket"].select("ticketID", "carrier", F.explode("seats").alias("seat_number")).filter(
        F.col("seat_number").isNotNull()
    )
    return (
        sales.groupBy("carrier", "seat_number")
        .agg(F.count(F.lit(1)).alias("sales"), sorted_list("ticketID").alias("ticket_list"))
        .filter(F.col("sales") > 1)
    )


def shared_airplanes(snap: Snapshot) -> DataFrame:
    """Airplanes that serve more than one flight."""
    return (
        snap["flight"].filter(F.col("support_airline").isNotNull() & F.col("support_tail").isNotNull())
        .groupBy("support_airline", "support_tail")
        .agg(F.count(F.lit(1)).alias("num_flights"), sorted_list("flightID").alias("flight_list"))
        .filter(F.col("num_flights") > 1)
    )


def asymmetric_legs(snap: Snapshot) -> DataFrame:
    """Ordered pairs of opposite legs whose distances disagree; each pair shows in both orders."""
    leg = snap["leg"]
    a = leg.select(F.col("legID").alias("leg_id"), F.col("departure").alias("x"), F.col("arrival").alias("y"),
                   "distance")
    b = leg.select(F.col("legID").alias("reverse_leg_id"), F.col("arrival").alias("x"),
                   F.col("departure").alias("y"), F.col("distance").alias("reverse_distance"))
    return a.join(b, ["x", "y"], "inner").filter(F.col("distance") != F.col("reverse_distance")).select(
        "leg_id", "reverse_leg_id", "distance", "reverse_distance"
    )


def pilot_license_coverage(snap: Snapshot) -> DataFrame:
    """Assigned pilots whose licences do not name their airplane's type exactly."""
    planes = airplanes(snap["airplane"], "plane_type").filter(F.col("plane_type").isNotNull()).select(
        F.col("support_airline").alias("flying_airline"), F.col("support_tail").alias("flying_tail"), "plane_type"
    )
    pilots = snap["pilot"].filter(F.col("flying_airline").isNotNull() & F.col("flying_tail").isNotNull())
    return (
        pilots.join(planes, ["flying_airline", "flying_tail"], "inner")
        .filter(~F.coalesce(F.array_contains("licenses", F.col("plane_type")), F.lit(False)))
        .select("personID", "flying_airline", "flying_tail", "plane_type", "licenses")
    )


def ticket_cost_quantiles(snap: Snapshot, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of ticket cost per route.

    ``percentile_approx`` keeps a bounded sketch per route and merges it map-side, so a
    route selling a large share of all tickets costs no more than any other; with
    ``accuracy`` 10000 the rank error is at most n / 10000.
    """
    priced = snap["ticket"].filter(F.col("cost").isNotNull()).select("carrier", "cost").join(
        snap["flight"].select(F.col("flightID").alias("carrier"), "routeID"), "carrier", "inner"
    )
    q = priced.groupBy("routeID").agg(
        F.count(F.lit(1)).alias("priced"),
        F.percentile_approx("cost", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("routeID", "priced", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def overbooked_flights(snap: Snapshot) -> DataFrame:
    """Flights that sold more seats than their airplane holds.

    Seats sold are the distinct non-null seat labels on the flight's tickets; tickets
    without a seat still count in ``tickets``. One row per flight with an existing
    airplane whose seats sold exceed seat_capacity: flightID, support_airline,
    support_tail, seat_capacity, tickets, seats_sold, excess = seats_sold - seat_capacity.
    Seats are made distinct per (flight, seat), which spreads a flight selling a large
    share of all tickets over many tasks, and counts are combined per flight before
    any join.
    """
    tickets = snap["ticket"].groupBy(F.col("carrier").alias("flightID")).agg(F.count(F.lit(1)).alias("tickets"))
    seats = (
        snap["ticket"].select(F.col("carrier").alias("flightID"), F.explode("seats").alias("seat"))
        .filter(F.col("seat").isNotNull())
        .distinct()
        .groupBy("flightID").agg(F.count(F.lit(1)).alias("seats_sold"))
    )
    per_flight = tickets.join(seats, "flightID", "inner")
    planes = airplanes(snap["airplane"], "seat_capacity")
    return (
        snap["flight"].select("flightID", "support_airline", "support_tail")
        .join(planes, ["support_airline", "support_tail"], "inner")
        .join(per_flight, "flightID", "inner")
        .filter(F.col("seats_sold") > F.col("seat_capacity"))
        .select("flightID", "support_airline", "support_tail", "seat_capacity", "tickets", "seats_sold",
                (F.col("seats_sold") - F.col("seat_capacity")).alias("excess"))
    )


def late_requests(requests: DataFrame, lag_seconds: int = 3600) -> DataFrame:
    """Requests received more than ``lag_seconds`` after they were made, each request once.

    Repeated deliveries are identical, so the lag filter runs before the de-duplication
    and only late rows are shuffled.
    """
    micros = F.unix_micros("received_at") - F.unix_micros("requested_at")
    return (
        requests.filter(micros > F.lit(lag_seconds * 1_000_000))
        .select("request_id", "op", "requested_at", "received_at",
                F.expr("(unix_micros(received_at) - unix_micros(requested_at)) div 1000000").alias("lag_seconds"))
        .dropDuplicates(["request_id"])
    )



broken_routes_job = snapshot_job(broken_routes, ("route_path", "leg"))
off_route_tickets_job = snapshot_job(off_route_tickets, ("ticket", "flight", "route_path", "leg"))
seat_conflicts_job = snapshot_job(seat_conflicts, ("ticket",))
shared_airplanes_job = snapshot_job(shared_airplanes, ("flight",))
asymmetric_legs_job = snapshot_job(asymmetric_legs, ("leg",))
pilot_license_coverage_job = snapshot_job(pilot_license_coverage, ("pilot", "airplane"))
overbooked_flights_job = snapshot_job(overbooked_flights, ("ticket", "flight", "airplane"))
ticket_cost_quantiles_job = snapshot_job(ticket_cost_quantiles, ("ticket", "flight"))


def late_requests_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """late_requests over the request feed stored under ``sf_dir``, lag one hour."""
    return late_requests(read_requests(spark, sf_dir))
