"""Shortest ways against Dijkstra on random networks, and which routes count on the small test world."""

import heapq
import random

from skyops.operators.graph.detours import route_detours, shortest_ways
from world import LEG, ROUTE_PATH, rows, world


def dijkstra(legs, origin):
    best, heap = {}, [(0, origin)]
    while heap:
        length, at = heapq.heappop(heap)
        if at not in best:
            best[at] = length
            for _, distance, departure, arrival in legs:
                if departure == at:
                    heapq.heappush(heap, (length + distance, arrival))
    return best


def test_shortest_ways_match_dijkstra(spark):
    rng = random.Random(19)
    legs = [(f"l{i}", rng.randint(1, 90), f"A{rng.randrange(25)}", f"A{rng.randrange(25)}") for i in range(90)]
    ways = {f"A{i}": dijkstra(legs, f"A{i}") for i in range(25)}
    pairs = [(a, b, length + rng.choice([0, 0, 50])) for a in ways for b, length in ways[a].items() if rng.random() < 0.2]
    got = shortest_ways(spark.createDataFrame(legs, "legID string, distance long, departure string, arrival string"),
                        spark.createDataFrame(pairs, "departing_from string, arriving_at string, most long"))
    assert rows(got, "departing_from", "arriving_at", "shortest_length") == sorted((a, b, ways[a][b]) for a, b, _ in pairs)


def test_only_sound_routes_count(spark):
    leg = [*LEG, ("l7", 20, "CCC", "BBB"), ("l8", 50, "AAA", "CCC"), ("l9", 0, "AAA", "BBB")]
    path = [*ROUTE_PATH, ("r9", "l9", 1), ("r10", "l2", 2)]
    assert rows(route_detours(world(spark, leg=leg, route_path=path))) == [
        ("r1", "AAA", "CCC", 300, 50), ("r2", "AAA", "BBB", 100, 70), ("r3", "AAA", "AAA", 600, 0), ("r4", "BBB", "AAA", 150, 150)]
