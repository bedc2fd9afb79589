from pyspark.sql import functions as F

from skyops.operators import integrity
from world import AIRLINE, FLIGHT, rows, world


def test_key_violations_find_duplicates_and_null_keys(spark):
    snap = world(spark, airline=AIRLINE + [("AL", 3), (None, 1)])
    got = rows(integrity.key_violations(snap))
    assert ("airline", "airlineID", "duplicate_key", "AL", 2) in got
    assert ("airline", "airlineID", "null_key", "", 1) in got
    assert ("pilot", "taxID", "duplicate_key", "tax5", 2) in got
    assert ("route_path", "routeID,legID,sequence", "duplicate_key", "r1|l1|1", 2) in got


def test_foreign_key_violations(spark):
    got = rows(integrity.foreign_key_violations(world(spark)))
    assert ("person", "locationID", "p13", "nowhere") in got
    assert ("pilot", "personID", "p6", "p6") in got
    assert ("passenger", "personID", "p7", "p7") in got
    assert ("pilot", "flying_airline,flying_tail", "p12", "AL|t9") in got
    assert ("leg", "departure", "l6", "ZZZ") in got
    assert ("route_path", "legID", "r8|lx|1", "lx") in got
    assert ("flight", "routeID", "f7", "r9") in got
    assert ("ticket", "carrier", "tk6", "fx") in got
    assert not [r for r in got if r[0] == "flight" and r[1] == "support_airline,support_tail"]


def test_references_shared_by_many_rows_do_not_meet_in_one_task(spark):
    people = spark.range(3_000_000).selectExpr("id as personID", "if(id % 1000 = 7, 'nowhere', 'port_1') as locationID")
    ports = spark.createDataFrame([("port_1",)], "locationID string")
    lost = integrity.missing_references(people, ("locationID",), ports, ("locationID",))
    plan = lost._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and lost.count() == 3000


def test_value_violations_cover_not_null_checks_and_lengths(spark):
    long_name = "x" * 101
    snap = world(spark, person=[("p1", long_name, None, None)], airport=[("ABCD", None, None, "S12", None)])
    got = rows(integrity.value_violations(snap))
    assert ("person", "first_name", "length", "p1", long_name) in got
    assert ("person", "locationID", "not_null", "p1", None) in got
    assert ("airport", "airportID", "length", "ABCD", "ABCD") in got
    assert ("airport", "state", "length", "ABCD", "S12") in got
    assert ("airport", "city", "not_null", "ABCD", None) in got
    assert ("airplane", "seat_capacity", "check", "BL|t5", "0") in got


def test_audit_constraints_unions_every_rule(spark):
    kinds = {r[0] for r in rows(integrity.audit_constraints(world(spark)), "kind")}
    assert {"duplicate_key", "foreign_key", "not_null", "check"} <= kinds


def test_audit_does_not_shuffle_people_by_their_location(spark):
    people = spark.range(3_000_000).selectExpr(
        "concat('p', id) as personID", "'Ann' as first_name", "'Lee' as last_name", "if(id = 7, 'nowhere', 'port_1') as locationID")
    found = integrity.audit_constraints(world(spark).replace(person=people))
    assert "hashpartitioning(locationID" not in found._jdf.queryExecution().executedPlan().toString()
    assert ("person", "p7", "missing=nowhere") in rows(found.filter("kind = 'foreign_key'"), "table_name", "row_key", "detail")


def test_cascade_delete_leaves_no_orphans_and_refuses_crewed_airplanes(spark):
    snap = world(spark)
    keys = spark.createDataFrame([("BL", "t5"), ("AL", "t1"), ("ZZ", "t0")], "airlineID string, tail_num string")
    tables, report = integrity.cascade_delete(snap, keys)
    assert rows(report) == [("airplane", "AL|t1", "rejected"), ("airplane", "BL|t5", "deleted"),
                            ("airplane", "ZZ|t0", "rejected"), ("flight", "f6", "deleted")]
    assert ("BL", "t5") not in rows(tables["airplane"], "airlineID", "tail_num")
    assert "f6" not in [r[0] for r in rows(tables["flight"], "flightID")]
    keys = spark.createDataFrame([("BL", "t4")], "airlineID string, tail_num string")
    snap = world(spark, pilot=[])
    tables, report = integrity.cascade_delete(snap, keys)
    assert ("ticket", "tk5", "deleted") in rows(report)
    assert "tk5" not in [r[0] for r in rows(tables["ticket"], "ticketID")]


def test_cascade_rekey_renames_and_refuses_collisions(spark):
    snap = world(spark)
    mapping = spark.createDataFrame(
        [("f1", "F1"), ("f2", "f3"), ("f5", "n5"), ("f5", "n6"), ("fz", "q"), ("f6", None), ("f3", "f3x")],
        "old_value string, new_value string")
    tables, report = integrity.cascade_rekey(snap, mapping)
    got = rows(report)
    assert ("flight", "F1", "f1", "F1", "renamed") in got
    assert ("ticket", "tk1", "f1", "F1", "renamed") in got
    assert ("ticket", "tk4", "f1", "F1", "renamed") in got
    assert ("flight", "f3", "f2", "f3", "renamed") in got
    for old in ("f5", "fz", "f6"):
        assert any(r[0] == "mapping" and r[1] == old and r[4] == "rejected" for r in got)
    flights = [r[0] for r in rows(tables["flight"], "flightID")]
    assert "F1" in flights and "f1" not in flights and "f3x" in flights
    assert len(flights) == len(FLIGHT)
    carriers = [r[0] for r in rows(tables["ticket"].filter(F.col("ticketID") == "tk2"), "carrier")]
    assert carriers == ["f3"]
