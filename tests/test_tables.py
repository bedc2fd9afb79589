"""Comparing two tables, deleting by key, and timetables. All rows are made up for the tests."""

from skyops.operators import integrity, timetable
from skyops.operators.reconcile.tables import reconcile_tables
from world import rows, world


def test_tables_are_compared_by_their_own_keys(spark):
    schema = "k int, key string, n int"
    expected = spark.createDataFrame([
        (1, "a", 1), (2, "b", None), (3, None, 3), (4, "d", 4), (5, "e", 5), (5, "e", 5), (5, "f", 5), (None, "A b", 0), (8, "x", 1)], schema)
    actual = spark.createDataFrame([
        (1, "a", 1), (2, "c", 2), (3, "", 3), (5, "e", 5), (5, "f", 5), (5, "f", 5), (None, "ab", 0), (8, "x", 1), (8, "x", 1), (9, "i", 9)], schema)
    got = {r[0]: tuple(r)[1:] for r in reconcile_tables(expected, actual, ["k"]).collect()}
    assert got == {
        2: (1, 1, "attribute_values", "key,n", False),
        3: (1, 1, "attribute_values", "key", True),
        4: (1, None, "result_set_size", None, False),
        None: (1, 1, "attribute_values", "key", True),
        8: (1, 2, "result_set_size", None, False),
        9: (None, 1, "result_set_size", None, False),
    }
    assert reconcile_tables(expected, expected, ["k", "key"]).count() == 0
    assert reconcile_tables(expected.limit(0), actual.limit(0), ["k"]).count() == 0


def test_deleting_a_flight_deletes_its_tickets_and_unknown_keys_are_rejected(spark):
    flights = spark.createDataFrame([("f1",), ("f1",), ("fx",)], "flightID string")
    tickets = spark.createDataFrame([("tk1",), ("tk5",), ("none",)], "ticketID string")
    tables, report = integrity.delete_flights_and_tickets(world(spark), flights, tickets)
    assert rows(report) == [("flight", "f1", "deleted"), ("flight", "fx", "rejected"), ("ticket", "none", "rejected"),
                            ("ticket", "tk1", "deleted"), ("ticket", "tk4", "deleted"), ("ticket", "tk5", "deleted")]
    assert rows(tables["ticket"], "ticketID") == [("tk2",), ("tk3",), ("tk6",)]
    assert "f1" not in {r[0] for r in rows(tables["flight"], "flightID")}


def test_timetables_follow_a_route_until_it_breaks(spark):
    flights = [("f1", "r1", "AL", "t1", 1, "in_flight", 36000), ("f2", "r1", "AL", "t2", 0, "on_ground", 100),
               ("f3", "r1", "AL", "t1", 2, "on_ground", 5), ("f4", "r7", "AL", "t1", 0, "on_ground", 0)]
    got = rows(timetable.flight_timetable(world(spark, flight=flights)), "flightID", "sequence", "leg_id", "arrives")
    assert got == [("f1", 1, "l1", 36000), ("f1", 2, "l2", 43200), ("f2", 1, "l1", 3700), ("f2", 2, "l2", 14500), ("f4", 1, "l1", 1800)]
