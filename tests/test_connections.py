"""Earliest arrivals against a direct scan of the connections in order of departure."""

import random

from skyops.operators.connections import earliest

CONNECTIONS = "flightID string, departing_from string, arriving_at string, departs long, arrives long"


def scanned(connections, sources, start):
    best = dict.fromkeys(sources, start)
    for _, origin, to, departs, arrives in sorted(connections, key=lambda c: (c[3], c[4])):
        if origin in best and departs >= best[origin]:
            best[to] = min(arrives, best.get(to, arrives))
    last = {}
    for flight, origin, to, departs, arrives in connections:
        if to not in sources and origin in best and departs >= best[origin] and arrives == best[to]:
            last[to] = min(flight, last.get(to, flight))
    return sorted((airport, at, last.get(airport)) for airport, at in best.items())


def test_earliest_arrivals_match_a_connection_scan(spark):
    rng = random.Random(11)
    for size, places in ((0, 3), (60, 12), (600, 40)):
        connections = []
        for i in range(size):
            departs = rng.randrange(0, 3000, 10)
            connections.append((f"F{rng.randrange(size)}", f"A{rng.randrange(places)}", f"A{rng.randrange(places)}", departs,
                                departs + rng.randrange(10, 400, 10)))
        frame = spark.createDataFrame([*connections, *connections[:5]], CONNECTIONS)
        got = earliest(frame, spark.createDataFrame([("A0",), ("A1",), ("A1",)], "airportID string"), 500)
        assert sorted(tuple(r) for r in got.collect()) == scanned(connections, ["A0", "A1"], 500)
