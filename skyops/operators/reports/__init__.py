"""Operational reports: where flights and people are, how routes are built and used.

Every report is a function of DataFrames returning one DataFrame; ``*_job`` variants
load the tables they need from a snapshot folder. Lists are distinct values sorted as
text and comma-joined without spaces unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyops.functions import hms, ordered_list, sorted_list
from skyops.operators.positions import IN_FLIGHT, ON_GROUND, flight_positions, path_set, path_slots
from skyops.sources.snapshot import Snapshot, snapshot_job

AIRPLANE_KEY = ["airlineID", "tail_num"]
SUPPORT_KEY = ["support_airline", "support_tail"]


def airplanes(airplane: DataFrame, *columns: str) -> DataFrame:
    """One row per airplane key, renamed to the (support_airline, support_tail) flight columns.

    Rows equal in the key are copies of one airplane, so the first is kept.
    """
    return (
        airplane.select(*AIRPLANE_KEY, *columns)
        .dropDuplicates(AIRPLANE_KEY)
        .withColumnRenamed("airlineID", "support_airline")
        .withColumnRenamed("tail_num", "support_tail")
    )


def role_flags(person_ids: DataFrame, pilot: DataFrame, passenger: DataFrame) -> DataFrame:
    """Add is_pilot and is_passenger to rows with a personID, by exact ID match."""
    pilots = pilot.select("personID", F.lit(True).alias("is_pilot"))
    passengers = passenger.select("personID", F.lit(True).alias("is_passenger"))
    return (
        person_ids.join(pilots, "personID", "left")
        .join(passengers, "personID", "left")
        .withColumn("is_pilot", F.coalesce("is_pilot", F.lit(False)))
        .withColumn("is_passenger", F.coalesce("is_passenger", F.lit(False)))
    )


def _role_counts() -> list:
    return [
        F.count_if("is_pilot").alias("num_pilots"),
        F.count_if("is_passenger").alias("num_passengers"),
        F.count_if(F.col("is_pilot") | F.col("is_passenger")).alias("joint_pilots_passengers"),
    ]


def flights_in_the_air(snap: Snapshot) -> DataFrame:
    """Airborne flights per airport pair of their current leg, with lists and arrival times."""
    pos = flight_positions(
        snap["flight"], snap["route_path"], snap["leg"], carry=("next_time", *SUPPORT_KEY)
    ).filter(F.col("airplane_status") == IN_FLIGHT)
    located = pos.join(airplanes(snap["airplane"], "locationID"), SUPPORT_KEY, "left")
    return located.groupBy("departing_from", "arriving_at").agg(
        F.count(F.lit(1)).alias("num_flights"),
        sorted_list("flightID").alias("flight_list"),
        hms(F.min("next_time")).alias("earliest_arrival"),
        hms(F.max("next_time")).alias("latest_arrival"),
        sorted_list("locationID").alias("airplane_list"),
    )


def flights_on_the_ground(snap: Snapshot) -> DataFrame:
    """Grounded flights per airport where each stands, ended flights included."""
    pos = flight_positions(
        snap["flight"], snap["route_path"], snap["leg"], carry=("next_time", *SUPPORT_KEY)
    ).filter(F.col("airplane_status") == ON_GROUND)
    located = pos.join(airplanes(snap["airplane"], "locationID"), SUPPORT_KEY, "left")
    return located.groupBy(F.col("airport").alias("departing_from")).agg(
        F.count(F.lit(1)).alias("num_flights"),
        sorted_list("flightID").alias("flight_list"),
        hms(F.min("next_time")).alias("earliest_arrival"),
        hms(F.max("next_time")).alias("latest_arrival"),
        sorted_list("locationID").alias("airplane_list"),
    )


def people_in_the_air(snap: Snapshot) -> DataFrame:
    """People aboard airborne flights, per airport pair of the current leg.

    People are found by location first and reduced to one row per (pair, person)
    before counting, so a person aboard an airplane with two airborne flights on one
    pair counts once. Flights and airplanes are aggregated separately and joined by
    pair, which keeps every aggregate free of join fan-out.
    """
    pair = ["departing_from", "arriving_at"]
    pos = flight_positions(
        snap["flight"], snap["route_path"], snap["leg"], carry=("next_time", *SUPPORT_KEY)
    ).filter(F.col("airplane_status") == IN_FLIGHT)
    airborne = pos.join(airplanes(snap["airplane"], "locationID"), SUPPORT_KEY, "inner").filter(
        F.col("locationID").isNotNull()
    )
    plane_pairs = airborne.select(*pair, "locationID").distinct()
    aboard = (
        snap["person"].select("personID", "locationID")
        .join(plane_pairs, "locationID", "inner")
    )
    occupied = aboard.select(*pair, "locationID").distinct()
    people = (
        role_flags(aboard.select(*pair, "personID").distinct(), snap["pilot"], snap["passenger"])
        .groupBy(*pair)
        .agg(*_role_counts(), sorted_list("personID").alias("person_list"))
    )
    carrying = airborne.join(occupied, [*pair, "locationID"], "left_semi")
    planes = carrying.select(*pair, *SUPPORT_KEY, "locationID").distinct().groupBy(*pair).agg(
        F.count(F.lit(1)).alias("num_airplanes"), sorted_list("locationID").alias("airplane_list")
    )
    flights = (
        carrying.groupBy(*pair)
        .agg(
            sorted_list("flightID").alias("flight_list"),
            hms(F.min("next_time")).alias("earliest_arrival"),
            hms(F.max("next_time")).alias("latest_arrival"),
        )
    )
    return planes.join(flights, pair, "inner").join(people, pair, "inner").select(
        *pair,
        "num_airplanes",
        "airplane_list",
        "flight_list",
        "earliest_arrival",
        "latest_arrival",
        "num_pilots",
        "num_passengers",
        "joint_pilots_passengers",
        "person_list",
    )


def people_on_the_ground(snap: Snapshot) -> DataFrame:
    """People at each occupied airport, with role counts and the whole sorted person list.

    People are filtered to airport locations and aggregated per location before the
    join to airport, so a hub holding a large share of all people is combined map-side
    rather than shuffled row by row into one join task.
    """
    ports = snap["airport"].filter(F.col("locationID").isNotNull())
    people = snap["person"].select("personID", "locationID").join(
        ports.select("locationID").distinct(), "locationID", "left_semi"
    )
    per_location = (
        role_flags(people, snap["pilot"], snap["passenger"])
        .groupBy("locationID")
        .agg(*_role_counts(), sorted_list("personID").alias("person_list"))
    )
    return ports.join(per_location, "locationID", "inner").select(
        F.col("airportID").alias("departing_from"),
        F.col("locationID").alias("airport"),
        "airport_name",
        "city",
        "state",
        "num_pilots",
        "num_passengers",
        "joint_pilots_passengers",
        "person_list",
    )


def route_summary(snap: Snapshot) -> DataFrame:
    """Each route's legs in order, total length, airport sequence and the flights using it.

    Legs and flights are aggregated separately per route and then joined, so the
    length is never multiplied by the number of flights.
    """
    order = F.struct("sequence", "legID")
    legs = snap["leg"].select("legID", "distance", "departure", "arrival")
    paths = path_set(snap["route_path"]).join(legs, "legID", "inner")
    per_route = paths.groupBy("routeID").agg(
        F.count(F.lit(1)).alias("num_legs"),
        ordered_list(order, "legID").alias("leg_sequence"),
        F.sum(F.col("distance").cast("long")).alias("route_length"),
        ordered_list(order, F.concat("departure", F.lit("->"), "arrival")).alias("airport_sequence"),
    )
    flights = snap["flight"].groupBy("routeID").agg(
        F.count(F.lit(1)).alias("num_flights"), sorted_list("flightID").alias("flight_list")
    )
    return per_route.join(flights, "routeID", "left").select(
        F.col("routeID").alias("route"),
        "num_legs",
        "leg_sequence",
        "route_length",
        F.coalesce("num_flights", F.lit(0)).alias("num_flights"),
        "flight_list",
        "airport_sequence",
    )


def route_popularity(snap: Snapshot) -> DataFrame:
    """Tickets, distinct customers and revenue per route over all its flights.

    One row per routeID with at least one flight: flights, tickets (tickets whose
    carrier is one of its flights), customers (distinct ticket holders), revenue (sum of
    non-null costs, null when none). Tickets are summed per flight before they meet the
    flight table, so a flight selling a large share of all tickets adds one row per
    aggregate, not one per ticket.
    """
    flights = snap["flight"].select("flightID", "routeID")
    sales = snap["ticket"].groupBy(F.col("carrier").alias("flightID")).agg(
        F.count(F.lit(1)).alias("tickets"), F.sum(F.col("cost").cast("long")).alias("revenue"))
    holders = (
        snap["ticket"].select(F.col("carrier").alias("flightID"), "customer").distinct()
        .join(flights, "flightID", "inner")
        .select("routeID", "customer").distinct()
        .groupBy("routeID").agg(F.count(F.lit(1)).alias("customers"))
    )
    per_route = (
        flights.join(sales, "flightID", "left")
        .groupBy("routeID")
        .agg(F.count(F.lit(1)).alias("flights"), F.coalesce(F.sum("tickets"), F.lit(0)).alias("tickets"),
             F.sum("revenue").alias("revenue"))
    )
    return per_route.join(holders, "routeID", "left").select(
        "routeID", "flights", "tickets", F.coalesce("customers", F.lit(0)).alias("customers"), "revenue")


def passenger_itineraries(snap: Snapshot) -> DataFrame:
    """Each passenger's tickets in flight order.

    One row per personID of passenger holding at least one ticket: tickets, total_cost
    (sum of non-null costs, null when none) and itinerary = 'flightID>deplane_at' per
    ticket, ordered by the flight's next_time (unknown last), then flightID, then
    ticketID, comma-joined. Tickets of unknown flights sort last.
    """
    order = F.struct(
        F.col("next_time").isNull().alias("no_time"), F.col("next_time"), F.col("carrier"), F.col("ticketID"))
    tickets = (
        snap["ticket"].select("ticketID", "cost", "carrier", F.col("customer").alias("personID"), "deplane_at")
        .join(snap["passenger"].select("personID"), "personID", "left_semi")
        .join(snap["flight"].select(F.col("flightID").alias("carrier"), "next_time"), "carrier", "left")
    )
    return tickets.groupBy("personID").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum(F.col("cost").cast("long")).alias("total_cost"),
        ordered_list(order, F.concat_ws(">", "carrier", "deplane_at")).alias("itinerary"),
    )


def airport_departures(snap: Snapshot, k: int = 5, salts: int = 16) -> DataFrame:
    """The next ``k`` departures from every airport, in time order.

    Departures are grounded flights of flight_positions that have not ended and have a
    next_time. One row per kept departure: airport, position (1..k by next_time, then
    flightID), flightID, next_time as HH:MM:SS, destination = arrival of the next leg
    (null when that path position is missing or ambiguous), airplane = its locationID,
    crew_ready = whether the assigned pilots meet the type's need (false without an
    airplane).

    Top-k in two phases: each airport's departures are first cut to k within
    ``salts`` hash buckets of flightID, then the at most k x ``salts`` survivors are
    ranked per airport, so a hub holding a large share of all departures is never
    sorted whole in one task.
    """
    pos = flight_positions(
        snap["flight"], snap["route_path"], snap["leg"], carry=("routeID", "next_time", *SUPPORT_KEY)
    ).filter((F.col("airplane_status") == ON_GROUND) & ~F.col("ended") & F.col("next_time").isNotNull())
    nxt = path_slots(path_set(snap["route_path"]), snap["leg"]).select(
        "routeID", F.col("sequence").alias("next_sequence"), F.col("arrival").alias("destination"))
    planes = airplanes(snap["airplane"], "locationID", "plane_type").withColumn("plane_known", F.lit(True))
    departures = (
        pos.withColumn("next_sequence", F.col("progress") + 1)
        .join(nxt, ["routeID", "next_sequence"], "left")
        .join(planes, SUPPORT_KEY, "left")
        .join(crew_counts(snap["pilot"]), SUPPORT_KEY, "left")
        .select(
            "airport", "flightID", "next_time", "destination", F.col("locationID").alias("airplane"),
            F.coalesce("plane_known", F.lit(False)).alias("has_plane"),
            (F.coalesce("crew", F.lit(0)) >= crew_needed(F.col("plane_type"))).alias("crew_ok"),
            F.pmod(F.xxhash64("flightID"), F.lit(salts)).alias("salt"),
        )
    )
    order = [F.col("next_time").asc(), F.col("flightID").asc()]
    firsts = departures.withColumn(
        "r", F.row_number().over(Window.partitionBy("airport", "salt").orderBy(*order))).filter(F.col("r") <= k)
    ranked = firsts.withColumn(
        "position", F.row_number().over(Window.partitionBy("airport").orderBy(*order))).filter(F.col("position") <= k)
    return ranked.select(
        "airport", F.col("position").cast("int").alias("position"), "flightID",
        hms("next_time").alias("next_time"), "destination", "airplane",
        (F.col("has_plane") & F.col("crew_ok")).alias("crew_ready"),
    )


def alternative_airports(snap: Snapshot) -> DataFrame:
    """Cities (compared exactly as stored) served by more than one airport."""
    return (
        snap["airport"].filter(F.col("city").isNotNull() & F.col("state").isNotNull())
        .groupBy("city", "state")
        .agg(
            F.count(F.lit(1)).alias("num_airports"),
            ordered_list("airportID", "airportID").alias("airport_code_list"),
            ordered_list("airportID", "airport_name").alias("airport_name_list"),
        )
        .filter(F.col("num_airports") > 1)
    )


def dispatch_queue(snap: Snapshot, k: int = 10) -> DataFrame:
    """The k flights due next and the action each needs: land, depart or retire.

    Ordered by next_time, airborne before grounded, then flightID. Spark plans the
    limit as a distributed top-k; only the k kept rows are numbered.
    """
    pos = flight_positions(snap["flight"], snap["route_path"], snap["leg"], carry=("next_time",)).filter(
        F.col("next_time").isNotNull()
    )
    keys = [
        F.col("next_time").asc(),
        F.when(F.col("airplane_status") == IN_FLIGHT, 0).otherwise(1).asc(),
        F.col("flightID").asc(),
    ]
    top = pos.orderBy(*keys).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*keys)).cast("int").alias("position"),
        "flightID",
        hms("next_time").alias("next_time"),
        "airplane_status",
        F.when(F.col("airplane_status") == IN_FLIGHT, "land")
        .when(F.col("ended"), "retire")
        .otherwise("depart")
        .alias("next_action"),
    )


def crew_needed(plane_type) -> "F.Column":
    """Pilots an airplane type needs to take off: 2 for 'jet', 1 for 'prop', none otherwise."""
    return F.when(plane_type == "jet", 2).when(plane_type == "prop", 1).otherwise(0).cast("int")


def crew_counts(pilot: DataFrame) -> DataFrame:
    """support_airline, support_tail, crew = pilots assigned to that airplane."""
    return (
        pilot.filter(F.col("flying_airline").isNotNull() & F.col("flying_tail").isNotNull())
        .groupBy(F.col("flying_airline").alias("support_airline"), F.col("flying_tail").alias("support_tail"))
        .agg(F.count(F.lit(1)).alias("crew"))
    )


def crew_shortage(snap: Snapshot) -> DataFrame:
    """Grounded, unfinished flights whose airplane lacks the pilots its type needs."""
    pos = flight_positions(
        snap["flight"], snap["route_path"], snap["leg"], carry=("next_time", *SUPPORT_KEY)
    ).filter((F.col("airplane_status") == ON_GROUND) & ~F.col("ended"))
    return (
        pos.join(airplanes(snap["airplane"], "plane_type"), SUPPORT_KEY, "inner")
        .join(crew_counts(snap["pilot"]), SUPPORT_KEY, "left")
        .select(
            "flightID",
            "plane_type",
            crew_needed(F.col("plane_type")).alias("needed"),
            F.coalesce("crew", F.lit(0)).alias("crew"),
            "next_time",
        )
        .filter(F.col("crew") < F.col("needed"))
    )


def location_registry(snap: Snapshot) -> DataFrame:
    """Every location owned by an airport or airplane, with owner and people counts."""
    owners = (
        snap["airport"].select("locationID", F.lit(1).alias("a"), F.lit(0).alias("p"))
        .unionByName(snap["airplane"].select("locationID", F.lit(0).alias("a"), F.lit(1).alias("p")))
        .filter(F.col("locationID").isNotNull())
        .groupBy("locationID")
        .agg(F.sum("a").cast("long").alias("airports"), F.sum("p").cast("long").alias("airplanes"))
    )
    people = (
        snap["person"].filter(F.col("locationID").isNotNull())
        .groupBy("locationID")
        .agg(F.count(F.lit(1)).alias("people"))
    )
    return owners.join(people, "locationID", "left").select(
        "locationID", "airports", "airplanes", F.coalesce("people", F.lit(0)).alias("people")
    )


def person_roles(snap: Snapshot) -> DataFrame:
    """Role flags for every person ID found in person, pilot or passenger.

    One union and one aggregation by personID, combined map-side, instead of two full
    outer joins.
    """
    no = F.lit(False)
    rows = (
        snap["person"].select("personID", F.lit(True).alias("in_person"), no.alias("is_pilot"),
                              no.alias("is_passenger"), no.alias("is_assigned"))
        .unionByName(snap["pilot"].select("personID", no.alias("in_person"), F.lit(True).alias("is_pilot"),
                                          no.alias("is_passenger"),
                                          F.col("flying_tail").isNotNull().alias("is_assigned")))
        .unionByName(snap["passenger"].select("personID", no.alias("in_person"), no.alias("is_pilot"),
                                              F.lit(True).alias("is_passenger"), no.alias("is_assigned")))
    )
    return rows.groupBy("personID").agg(
        F.bool_or("in_person").alias("in_person"),
        F.bool_or("is_pilot").alias("is_pilot"),
        F.bool_or("is_passenger").alias("is_passenger"),
        F.bool_or("is_assigned").alias("is_assigned"),
    )



_POS = ("flight", "route_path", "leg")
flights_in_the_air_job = snapshot_job(flights_in_the_air, (*_POS, "airplane"))
flights_on_the_ground_job = snapshot_job(flights_on_the_ground, (*_POS, "airplane"))
people_in_the_air_job = snapshot_job(people_in_the_air, (*_POS, "airplane", "person", "pilot", "passenger"))
people_on_the_ground_job = snapshot_job(people_on_the_ground, ("airport", "person", "pilot", "passenger"))
route_summary_job = snapshot_job(route_summary, ("route_path", "leg", "flight"))
airport_departures_job = snapshot_job(airport_departures, (*_POS, "airplane", "pilot"))
passenger_itineraries_job = snapshot_job(passenger_itineraries, ("ticket", "passenger", "flight"))
route_popularity_job = snapshot_job(route_popularity, ("flight", "ticket"))
alternative_airports_job = snapshot_job(alternative_airports, ("airport",))
dispatch_queue_job = snapshot_job(dispatch_queue, _POS)
crew_shortage_job = snapshot_job(crew_shortage, (*_POS, "airplane", "pilot"))
location_registry_job = snapshot_job(location_registry, ("airport", "airplane", "person"))
person_roles_job = snapshot_job(person_roles, ("person", "pilot", "passenger"))
