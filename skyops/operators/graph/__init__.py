"""The leg network as a graph: reachability between airports and shortest distances from a hub.

Vertices are airportIDs; each leg whose ends are both airports is a directed edge.
Both searches run as iterated DataFrame joins that expand only what was found in the
previous round (semi-naive evaluation). Each round's result is checkpointed to the
session's shared folder, which keeps plans short and lets a lost executor's work be
recomputed from the last round rather than from the start.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyops.session import staged
from skyops.sources.snapshot import Snapshot, snapshot_job

c = F.col


def airport_edges(snap: Snapshot, positive_only: bool = False) -> DataFrame:
    """src, dst, distance for legs whose departure and arrival are both airportIDs."""
    ids = snap["airport"].select("airportID").distinct()
    legs = snap["leg"]
    if positive_only:
        legs = legs.filter(c("distance") > 0)
    return (
        legs.select(c("departure").alias("src"), c("arrival").alias("dst"), "distance")
        .join(ids.withColumnRenamed("airportID", "src"), "src", "left_semi")
        .join(ids.withColumnRenamed("airportID", "dst"), "dst", "left_semi")
    )


def leg_reachability(snap: Snapshot) -> DataFrame:
    """For every airport: reachable = other airports reachable by one or more legs,
    max_hops = the largest fewest-legs count among them (0 when none).

    Breadth-first from all airports at once. Each airport holds, as the bits of one long for
    every 64 starts, which of them have reached it (``seen``) and which did so in this round
    (``fresh``), its own bit from the beginning. A round hands the fresh bits along the legs and
    combines them with ``bit_or`` before they are shuffled. The rounds, one for each leg of the
    longest of the shortest ways, end when no bit is fresh; the last round in which a start still
    reached an airport is its max_hops.
    """
    airports = staged(snap["airport"].select("airportID").distinct().select("airportID", F.monotonically_increasing_id().alias("id")))
    starts = airports.select("airportID", F.shiftright("id", 6).alias("lot"), c("id").bitwiseAND(63).cast("int").alias("bit"))
    own = F.expr("shiftleft(1L, bit)")
    edges = staged(airport_edges(snap).select("src", "dst").distinct())
    state = staged(starts.select("lot", c("airportID").alias("at"), own.alias("seen"), own.alias("fresh")))
    rounds = []
    while True:
        handed = state.filter("fresh != 0").join(edges, c("at") == c("src")).select(
            "lot", c("dst").alias("at"), F.lit(0).cast("long").alias("seen"), "fresh")
        state = staged(state.select("lot", "at", "seen", F.lit(0).cast("long").alias("fresh")).unionByName(handed).groupBy("lot", "at").agg(
            F.bit_or("seen").alias("seen"), F.bit_or("fresh").alias("fresh")).select(
            "lot", "at", c("seen").bitwiseOR(c("fresh")).alias("seen"), c("fresh").bitwiseAND(F.bitwise_not("seen")).alias("fresh")))
        active = staged(state.filter("fresh != 0").groupBy("lot").agg(F.bit_or("fresh").alias("active")))
        if active.isEmpty():
            break
        rounds.append(active.withColumn("hops", F.lit(len(rounds) + 1)))
    is_set = lambda bits, bit: F.expr(f"shiftrightunsigned({bits}, {bit}) & 1")
    counts = state.groupBy("lot").agg(F.array(*[F.sum(is_set("seen", bit)) for bit in range(64)]).alias("counts"))
    reachable = starts.join(counts, "lot").select("airportID", (c("counts")[c("bit")] - 1).alias("reachable"))
    if not rounds:
        return reachable.withColumn("max_hops", F.lit(0))
    hops = starts.join(reduce(DataFrame.unionByName, rounds), "lot").filter(is_set("active", "bit") == 1).groupBy("airportID").agg(
        F.max("hops").alias("max_hops"))
    return reachable.join(hops, "airportID", "left").select(
        "airportID", "reachable", F.coalesce("max_hops", F.lit(0)).alias("max_hops"))


def hub_shortest_distances(snap: Snapshot, hub_location: str = "port_1") -> DataFrame:
    """Least total distance and, among such paths, fewest legs from the hub to every reachable airport.

    The hub is the airport whose locationID is ``hub_location``. Edges are legs with a
    positive distance. Bellman-Ford over (distance, hops) pairs: each round relaxes the
    edges out of airports whose best pair improved in the previous round, keeps the
    least pair per airport, and stops when nothing improves.
    """
    edges = airport_edges(snap, positive_only=True)
    hubs = snap["airport"].filter(c("locationID") == hub_location).select("airportID").distinct()
    best = staged(hubs.select(c("airportID").alias("v"), F.lit(0).cast("long").alias("d"), F.lit(0).alias("h")))
    changed = best
    while True:
        offers = (
            changed.join(edges, changed["v"] == edges["src"])
            .select(c("dst").alias("v"), (c("d") + c("distance")).alias("d"), (c("h") + 1).alias("h"))
            .groupBy("v").agg(F.min(F.struct("d", "h")).alias("p"))
            .select("v", c("p.d").alias("d"), c("p.h").alias("h"))
        )
        better = staged(
            offers.join(best.select("v", c("d").alias("d0"), c("h").alias("h0")), "v", "left")
            .filter(c("d0").isNull() | (c("d") < c("d0")) | ((c("d") == c("d0")) & (c("h") < c("h0"))))
            .select("v", "d", "h")
        )
        if better.isEmpty():
            break
        best = staged(best.join(better.select("v"), "v", "left_anti").unionByName(better))
        changed = better
    return best.select(c("v").alias("airportID"), c("d").alias("distance"), c("h").cast("int").alias("hops"))


leg_reachability_job = snapshot_job(leg_reachability, ("airport", "leg"))
hub_shortest_distances_job = snapshot_job(hub_shortest_distances, ("airport", "leg"))
