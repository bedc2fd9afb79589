"""Crew plans against all subsets of airplanes, on random small airports made up for the test."""

import itertools
import random
from collections import Counter, defaultdict

from skyops.operators.crews import crew_plan
from world import rows, world

LICENSES = {"jet": ["jet"], "prop": ["prop", "prop"], "both": ["prop", "jet"], None: ["Jet"]}


def most_completed(lacks, free):
    """The largest set of (type, lacking) airplanes that the pools of pilots can complete."""
    for size in range(len(lacks), -1, -1):
        for chosen in itertools.combinations(lacks, size):
            jets, props = (sum(n for t, n in chosen if t == kind) for kind in ("jet", "prop"))
            if max(0, jets - free["jet"]) + max(0, props - free["prop"]) <= free["both"]:
                return size


def test_plans_reach_the_exact_optimum(spark):
    rng = random.Random(7)
    airport, leg, path, airplane, flight, person, pilot = ([] for _ in range(7))
    want, types, lacking = {}, {}, {}
    for i in range(60):
        code = f"A{i}"
        airport.append((code, "x", "y", "S1", f"port_{i}"))
        leg.append((f"l{i}", 10, code, "ZZ"))
        path.append((f"r{i}", f"l{i}", 1))
        free, lacks, movable = Counter(), [], []
        for k in range(rng.randint(1, 6)):
            kind, tail = rng.choice(["jet", "jet", "prop", "Jet"]), f"t{i}_{k}"
            needed = {"jet": 2, "prop": 1}.get(kind, 0)
            crew, placed = rng.choice([0, 0, 1]), rng.random() < 0.9
            airplane.append(("AL", tail, 4, 100, f"plane_{i}_{k}" if placed else None, kind, None, None, None))
            flight += [(f"f{i}_{k}{again}", f"r{i}", "AL", tail, 0, "on_ground", 100) for again in ("", "b")[:1 + (k == 0)]]
            pilot += [(f"c{i}_{k}_{n}", "tax", 1, "AL", tail, ["jet"]) for n in range(crew)]
            if crew < needed:
                lacks.append(needed - crew)
                lacking[f"f{i}_{k}"], types[f"f{i}_{k}"] = needed - crew, (code, kind)
                movable += [(kind, needed - crew)] if placed else []
        for n in range(rng.randint(0, 7)):
            kind = rng.choice([*LICENSES])
            free[kind] += 1
            person.append((f"p{i}_{n}", "x", "y", f"port_{i}"))
            pilot.append((f"p{i}_{n}", "tax", 1, None, None, LICENSES[kind]))
        if lacks:
            want[code] = (len(lacks), sum(lacks), sum(free[k] for k in ("jet", "prop", "both")), most_completed(movable, free))
    plan = crew_plan(world(spark, airport=airport, leg=leg, route_path=path, airplane=[*airplane, airplane[0]], flight=flight, person=person,
                           pilot=pilot))
    assert {r[0]: r[1:] for r in rows(plan.airports)} == want
    held, joined, done = {p[0]: (p[5], p[0].split("_")[0][1:]) for p in pilot}, defaultdict(set), Counter()
    assigned = rows(plan.assignments)
    assert len({p for _, p in assigned}) == len(assigned)
    for flight_id, person_id in assigned:
        code, kind = types[flight_id]
        assert kind in held[person_id][0] and f"A{held[person_id][1]}" == code
        joined[flight_id].add(person_id)
    for flight_id, crew in joined.items():
        assert len(crew) == lacking[flight_id]
        done[types[flight_id][0]] += 1
    assert all(done[code] == row[3] for code, row in want.items())
