"""Graph queries against a plain breadth-first search and Dijkstra on a small generated network."""

import heapq
import random
from collections import deque

import pytest

from skyops.operators import graph
from world import world


def _network(seed=5, airports=14, legs=40):
    rng = random.Random(seed)
    codes = [f"A{i:02d}" for i in range(airports)]
    airport = [(c, None, "city", "S1", f"port_{i + 1}") for i, c in enumerate(codes)]
    leg = [(f"g{k}", rng.choice([-5, 0, 50, 120, 300, 300, 700]), rng.choice(codes), rng.choice(codes))
           for k in range(legs)]
    leg.append(("g_out", 10, codes[0], "NOPE"))
    return codes, airport, leg


@pytest.mark.parametrize("airports,legs", [(14, 40), (150, 260), (5, 0)])
def test_reachability_matches_breadth_first_search(spark, airports, legs):
    codes, airport, leg = _network(airports=airports, legs=legs)
    got = {r["airportID"]: (r["reachable"], r["max_hops"])
           for r in graph.leg_reachability(world(spark, airport=airport, leg=leg)).collect()}
    adj = {c: set() for c in codes}
    for _, _, d, a in leg:
        if d in adj and a in adj:
            adj[d].add(a)
    for source in codes:
        seen, queue = {}, deque([(source, 0)])
        while queue:
            node, hops = queue.popleft()
            for nxt in adj[node]:
                if nxt not in seen:
                    seen[nxt] = hops + 1
                    queue.append((nxt, hops + 1))
        seen.pop(source, None)
        assert got[source] == (len(seen), max(seen.values(), default=0))


def test_shortest_distances_match_dijkstra(spark):
    codes, airport, leg = _network(seed=11)
    got = {r["airportID"]: (r["distance"], r["hops"])
           for r in graph.hub_shortest_distances(world(spark, airport=airport, leg=leg)).collect()}
    adj = {c: [] for c in codes}
    for _, w, d, a in leg:
        if w > 0 and d in adj and a in adj:
            adj[d].append((a, w))
    best, heap = {}, [(0, 0, codes[0])]
    while heap:
        dist, hops, node = heapq.heappop(heap)
        if node in best:
            continue
        best[node] = (dist, hops)
        for nxt, w in adj[node]:
            if nxt not in best:
                heapq.heappush(heap, (dist + w, hops + 1, nxt))
    assert got == best
