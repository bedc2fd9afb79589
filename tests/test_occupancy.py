"""Peaks of airplanes at airports against a count of every second."""

import random
from collections import Counter, defaultdict

from skyops.operators.occupancy import airport_occupancy, peaks
from world import rows, world


def test_peaks_match_a_direct_count(spark):
    rng = random.Random(13)
    stays = [(rng.choice(["AAA", "AAA", "BBB", "CCC"]), since, since + rng.randrange(-100, 5000))
             for since in (rng.randrange(0, 20_000, 50) for _ in range(300))]
    stays += [("DDD", 0, 10), ("DDD", 10, 20), ("DDD", 3595, 3605), ("DDD", 3605, 3606), ("EEE", 5, 5)]
    standing, many = defaultdict(Counter), Counter()
    for airport, since, until in stays:
        many[airport] += since < until
        standing[airport].update(range(since, until))
    want = []
    for airport, seconds in standing.items():
        if seconds:
            peak = max(seconds.values())
            at = [s for s, n in seconds.items() if n == peak]
            want.append((airport, many[airport], peak, min(at), len(at)))
    got = peaks(spark.createDataFrame(stays, "airportID string, since long, until long"))
    assert rows(got) == sorted(want)


def test_grounded_and_arriving_flights_stand(spark):
    """f2 and f3 wait at AAA, f2 and then f1 turn round at BBB, and both reach CCC at noon."""
    assert rows(airport_occupancy(world(spark))) == [
        ("AAA", 2, 2, 0, 28800), ("BBB", 2, 1, 32400, 7200), ("CCC", 3, 2, 43200, 3600)]
