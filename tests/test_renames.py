"""Renaming keys: rings, refused chains and the rows that follow, on the small test world."""

from skyops.operators.integrity.renames import rename_keys
from world import rows, world


def renamed(spark, *mapping, **tables):
    frame = spark.createDataFrame(mapping, "mapped_table string, old_value string, new_value string")
    return rename_keys(world(spark, **tables), frame)


def test_flights_follow_airplanes_and_tickets_follow_airports(spark):
    tables, report = renamed(spark, ("airplane", "AL|t2", "BL|T2"), ("airport", "DDD", "ddd"), ("ticket", "tk4", "TK4"),
                             leg=[("l1", 100, "AAA", "BBB")])
    assert rows(report) == sorted([
        ("airplane", "airplane", "BL|T2", "AL|t2", "BL|T2", "renamed"), ("airplane", "flight", "f2", "AL|t2", "BL|T2", "renamed"),
        ("airplane", "flight", "f7", "AL|t2", "BL|T2", "renamed"), ("airport", "airport", "ddd", "DDD", "ddd", "renamed"),
        ("airport", "ticket", "TK4", "DDD", "ddd", "renamed"), ("ticket", "ticket", "TK4", "tk4", "TK4", "renamed")])
    assert ("f2", "BL", "T2") in rows(tables["flight"], "flightID", "support_airline", "support_tail")
    assert ("TK4", "ddd") in rows(tables["ticket"], "ticketID", "deplane_at")


def test_what_the_schema_forbids_is_refused(spark):
    tables, report = renamed(
        spark, ("airplane", "AL|t1", "AL|t9"), ("airport", "AAA", "aaa"), ("route_path", "r1", "R1"), ("airplane", "BL|t3", "no tail"),
        ("airplane", "ZZ|t0", "ZZ|t1"), ("ticket", "tk1", None))
    assert {r[5] for r in rows(report)} == {"rejected"} and report.count() == 6
    before = world(spark)
    assert all(rows(tables[t]) == rows(before[t]) for t in tables)


def test_rings_swap_and_blocked_chains_stay(spark):
    tables, report = renamed(
        spark, ("ticket", "tk1", "tk2"), ("ticket", "tk2", "tk1"),  # a ring
        ("ticket", "tk3", "tk4"), ("ticket", "tk4", "tk5"),  # tk5 keeps its key, so both stay
        ("airplane", "BL|t3", "BL|t4"))  # BL|t4 has a crew and keeps its key
    assert [r[3:] for r in rows(report)] == [("BL|t3", "BL|t4", "rejected"), ("tk3", "tk4", "rejected"), ("tk4", "tk5", "rejected"),
                                             ("tk2", "tk1", "renamed"), ("tk1", "tk2", "renamed")]
    assert {("tk2", "p3"), ("tk1", "p4"), ("tk3", "p9")} <= set(rows(tables["ticket"], "ticketID", "customer"))
    ids = rows(tables["ticket"], "ticketID")
    assert len(ids) == len(set(ids))
