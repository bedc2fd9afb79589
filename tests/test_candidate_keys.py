"""Minimal keys against a test of every set of columns, on small tables made up for the test."""

import random
from itertools import combinations

import pytest

from skyops.operators.integrity import candidates
from skyops.operators.integrity.candidates import candidate_keys, minimal_keys
from world import world


def every_minimal_key(columns, rows):
    rows, found = set(rows), []
    for size in range(len(columns) + 1):
        for places in combinations(range(len(columns)), size):
            if not any(set(f) <= set(places) for f in found) and len({tuple(r[p] for p in places) for r in rows}) == len(rows):
                found.append(places)
    return sorted(tuple(columns[p] for p in places) for places in found)


@pytest.mark.parametrize("seed,first_rows", [(1, 5), (2, 20_000), (3, 1)])
def test_keys_equal_a_test_of_every_set(spark, seed, first_rows):
    rng = random.Random(seed)
    rows = [(rng.choice([None, 1, 2, 3]), rng.choice("abc"), rng.choice([None, "", "x", "y"]), rng.randrange(12),
             rng.choice([(), ("1A",), ("1A", "1B"), ("1B", "1A")])) for _ in range(25)]
    columns = ["a", "b", "row", "d.e", "seats"]
    table = spark.createDataFrame([(*r[:4], list(r[4])) for r in rows + rows[:3]], "a int, b string, row string, `d.e` int, seats array<string>")
    assert minimal_keys(table, first_rows) == every_minimal_key(columns, rows)


def test_tables_of_one_row_need_no_column_and_nulls_are_told(spark):
    airline, airport = [("AL", 5), ("AL", 5)], [("AAA", None, "x", "S1", None), ("BBB", "b", "x", "S1", "port_1")]
    got = {tuple(r) for r in candidate_keys(world(spark, airline=airline, airport=airport, leg=[])).collect()}
    assert {r[1:] for r in got if r[0] in ("airline", "leg")} == {("", False)}
    assert {r[1:] for r in got if r[0] == "airport"} == {("airportID", False), ("airport_name", True), ("locationID", True)}


def test_all_rows_are_not_grouped_whole_for_a_key_that_few_rows_refute(spark, monkeypatch):
    grouped = []

    def counted(rows, tested, shared_columns=candidates.shared_columns):
        grouped.append(rows.count())
        return shared_columns(rows, tested)

    monkeypatch.setattr(candidates, "shared_columns", counted)
    table = spark.range(5000).selectExpr("id", "id % 2500 as half", "id div 2500 as side")
    assert minimal_keys(table, first_rows=10) == [("half", "side"), ("id",)]
    assert max(grouped) < 5000
