"""Likely edits against a plain search over all pairs, on captured rows made up for the test."""

import random
from collections import defaultdict

from skyops.operators.reconcile.edits import likely_edits

SCHEMA = "step_id int, query_id int, category string, row_hash string"


def plain_search(differences):
    """The same rule, one group after the other."""
    free, found = set(differences), set()
    for field in range(max((row.count("#") for *_, row in differences), default=0), -1, -1):
        groups = defaultdict(lambda: {"missing": [], "extra": []})
        for step, query, category, row in sorted(free):
            parts = row.split("#")
            if field < len(parts):
                groups[step, query, tuple(parts[:field]), tuple(parts[field + 1:])][category].append(row)
        for (step, query, *_), sides in groups.items():
            for lost, extra in zip(sides["missing"], sides["extra"]):
                found.add((step, query, lost, extra, field + 1, lost.split("#")[field], extra.split("#")[field]))
                free -= {(step, query, "missing", lost), (step, query, "extra", extra)}
    return found


def test_pairs_equal_a_plain_search(spark):
    rng = random.Random(3)
    rows = {}
    for _ in range(600):
        row = "#".join(rng.choice(["", "a", "b", "é", "1"]) for _ in range(rng.choice([1, 3, 4, 4, 4])))
        rows[rng.choice([1, 1, 1, 2]), rng.choice([14, 14, 20]), row] = rng.choice(["missing", "extra"])
    differences = [(step, query, category, row) for (step, query, row), category in rows.items()]
    got = [tuple(r) for r in likely_edits(spark.createDataFrame(differences, SCHEMA)).collect()]
    assert len(got) == len(set(got)) > 50
    assert set(got) == plain_search(differences)


def test_a_planted_edit_is_found_and_nothing_else(spark):
    differences = [(7, 14, "missing", "p1#ann#port_1"), (7, 14, "extra", "p1#ann#port_2"), (7, 14, "extra", "p2#bob#port_1"),
                   (8, 14, "extra", "p1#ann#port_3"), (7, 14, "missing", None), (None, 14, "missing", "x#y"), (None, 14, "extra", "x#")]
    got = {tuple(r) for r in likely_edits(spark.createDataFrame(differences, SCHEMA)).collect()}
    assert got == {(7, 14, "p1#ann#port_1", "p1#ann#port_2", 3, "port_1", "port_2"), (None, 14, "x#y", "x#", 2, "y", "")}
    assert likely_edits(spark.createDataFrame(differences[:1], SCHEMA)).count() == 0
    assert likely_edits(spark.createDataFrame([], SCHEMA)).count() == 0
