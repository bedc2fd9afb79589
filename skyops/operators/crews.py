"""Assigning free pilots so that as many grounded airplanes as possible get the crew they lack."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyops.functions.sweeps import running_sum
from skyops.operators.positions import flight_positions
from skyops.operators.reports import SUPPORT_KEY, airplanes, crew_shortage
from skyops.session import fresh_path, staged
from skyops.sources.outputs import publish
from skyops.sources.snapshot import Snapshot, load_snapshot

SPLITS = 64  # of one airport's pilots or airplanes, while they are numbered


class CrewPlan(NamedTuple):
    """``airports``: airportID, short_airplanes, missing_pilots, free_pilots, coverable.
    ``assignments``: flightID, personID, a plan that reaches coverable at every airport."""

    airports: DataFrame
    assignments: DataFrame


def crew_plan(snap: Snapshot) -> CrewPlan:
    """The most airplanes that free pilots can complete, airport by airport, and who joins which.

    An airplane lacks one pilot or two, and only jets can lack two. A pilot with one licence can serve one type, one
    with both either. So the airplanes that lack one pilot come first, each from the pilots of its own type as far as they
    go and then from those with both licences; what is left makes pairs for the other jets. Exchanging pilots gains
    nothing over that, since an airplane that lacks two takes at least one pilot from wherever a cheaper one could.

    Pilots and airplanes are numbered within their airport in many tasks and meet on those numbers, so a hub is spread.
    """
    where = flight_positions(snap["flight"], snap["route_path"], snap["leg"], carry=tuple(SUPPORT_KEY)).select(
        "flightID", F.col("airport").alias("airportID"), *SUPPORT_KEY)
    short = staged(
        crew_shortage(snap).join(where, "flightID").groupBy("airportID", *SUPPORT_KEY, "plane_type")
        .agg(F.min("flightID").alias("flightID"), F.max(F.col("needed") - F.col("crew")).alias("lacks"))
        .join(airplanes(snap["airplane"], "locationID"), SUPPORT_KEY)
        .select("airportID", "flightID", "lacks", F.when(F.col("locationID").isNotNull(), F.concat("plane_type", F.col("lacks").cast("string")))
                .alias("kind")))
    places = snap["airport"].select("airportID", "locationID").dropna().distinct()
    people = snap["person"].select("personID", "locationID").dropna().distinct().join(places, "locationID")
    jet, prop = (F.array_contains("licenses", t) for t in ("jet", "prop"))
    free = staged(
        snap["pilot"].filter(F.col("flying_airline").isNull() & F.col("flying_tail").isNull())
        .select("personID", F.when(jet & prop, "both").when(jet, "jet").when(prop, "prop").alias("kind")).dropna().distinct()
        .join(people, "personID").join(short.select("airportID").distinct(), "airportID", "left_semi").select("airportID", "personID", "kind"))
    counted = lambda rows, kinds: rows.groupBy("airportID").agg(*(F.count_if(F.col("kind") == k).alias(k) for k in kinds))
    needs = short.groupBy("airportID").agg(F.count("*").alias("short_airplanes"), F.sum("lacks").alias("missing_pilots"))
    shares = staged(
        needs.join(counted(short, ("jet1", "jet2", "prop1")), "airportID").join(counted(free, ("jet", "prop", "both")), "airportID", "left")
        .fillna(0, ["jet", "prop", "both"])
        .withColumn("own_jet", F.least("jet1", "jet")).withColumn("own_prop", F.least("prop1", "prop"))
        .withColumn("lent_jet", F.least("both", F.col("jet1") - F.col("own_jet")))
        .withColumn("lent_prop", F.least(F.col("both") - F.col("lent_jet"), F.col("prop1") - F.col("own_prop")))
        .withColumn("pairs", F.least("jet2", F.expr("(jet - own_jet + both - lent_jet - lent_prop) div 2"))))
    airports = shares.select("airportID", "short_airplanes", "missing_pilots", F.expr("jet + prop + both").alias("free_pilots"),
                             F.expr("own_jet + own_prop + lent_jet + lent_prop + pairs").alias("coverable"))
    # Each pilot's number says which airplane, by kind and number, is theirs; pairs count two pilots to an airplane.
    pilots = _numbered(free, "personID").join(shares, "airportID").select("airportID", "personID", F.expr("""
        case when kind = 'jet' and number <= own_jet then struct('jet1' as kind, number)
             when kind = 'jet' then struct('jet2' as kind, (number - own_jet + 1) div 2 as number)
             when kind = 'prop' then struct('prop1' as kind, if(number <= own_prop, number, null) as number)
             when number <= lent_jet then struct('jet1' as kind, own_jet + number as number)
             when number <= lent_jet + lent_prop then struct('prop1' as kind, own_prop + number - lent_jet as number)
             else struct('jet2' as kind, (jet - own_jet + number - lent_jet - lent_prop + 1) div 2 as number) end""").alias("seat"), "pairs")
    seats = pilots.filter("seat.kind != 'jet2' or seat.number <= pairs").select("airportID", "personID", "seat.kind", "seat.number")
    return CrewPlan(airports, _numbered(short.dropna(subset="kind"), "flightID").join(
        seats, ["airportID", "kind", "number"]).select("flightID", "personID"))


def _numbered(rows: DataFrame, key: str) -> DataFrame:
    """Number the rows of each airport and kind from 1, by splits of their keys so that no task takes a whole hub."""
    split = F.abs(F.hash(key) % SPLITS)
    return running_sum(rows, F.lit(1), "number", key, split, ("airportID", "kind"))


def crew_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Plan crews over the tables stored under ``folder``, write the assignments and list the airports."""
    snap = load_snapshot(spark, folder, ("airport", "flight", "route_path", "leg", "airplane", "pilot", "person"))
    plan, out = crew_plan(snap), fresh_path(spark, "crew_plan")
    plan.assignments.write.parquet(f"{out}/assignments")
    return publish(plan.airports, "crew_plan", f"{out}/airports")
