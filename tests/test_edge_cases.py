"""Cases in which nearly right code gives wrong numbers. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal
from skyops.operators import integrity, reports
from world import AIRPLANE, FLIGHT, rows, world

CAPTURE = "step_id int, query_id int, side string, row_hash string"


def test_a_refused_rename_refuses_those_that_wait_for_it_but_a_ring_is_fine(spark):
    mapping = spark.createDataFrame([("f1", "f2"), ("f2", "f3"), ("f4", "f5"), ("f5", "f6"), ("f6", "f4"), ("f7", "new")],
                                    "old_value string, new_value string")
    tables, report = integrity.cascade_rekey(world(spark), mapping)
    assert {(r[2], r[3]) for r in report.where("action = 'rejected'").collect()} == {("f1", "f2"), ("f2", "f3")}
    ids = [r[0] for r in tables["flight"].select("flightID").collect()]
    assert sorted(ids) == ["f1", "f2", "f3", "f4", "f5", "f6", "new"]


def test_airplanes_that_share_a_location_count_one_each(spark):
    planes = AIRPLANE + [("AL", "t9", 4, 200, "plane_1", "jet", None, None, 2)]
    snap = world(spark, airplane=planes, flight=FLIGHT + [("f9", "r1", "AL", "t9", 1, "in_flight", 36100)])
    got = reports.people_in_the_air(snap).where("airplane_list = 'plane_1'").first()
    assert (got["num_airplanes"], got["flight_list"]) == (2, "f1,f9")
