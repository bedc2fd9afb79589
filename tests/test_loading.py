"""Loading under constraints, and what makes a stored table fail to load, on the small test world."""

import pytest
from pyspark.sql import functions as F

from skyops.operators import integrity
from skyops.operators.integrity.loading import load_with_constraints, quarantined
from skyops.session import fresh_path
from skyops.sources.snapshot import SchemaMismatch, load_snapshot
from world import AIRPLANE, AIRPORT, PILOT, rows, world


def test_quarantine_spreads_along_a_chain_and_the_kept_rows_are_clean(spark):
    path = fresh_path(spark, "loading")
    snap = world(spark, airline=[("AL", 1), ("AL", 1)], pilot=[*PILOT, ("p4", "tax5", 1, None, None, []), ("p10", "tax5", 1, None, None, [])])
    kept, report = load_with_constraints(snap, path)
    got = {(table, key): cause for table, key, cause in rows(report)}
    assert ("airline", "AL") not in got and kept["airline"].count() == 1
    assert got["airplane", "BL|t4"] == "missing"  # its airline is not there
    assert got["flight", "f3"] == "dependent"  # its airplane is quarantined
    assert got["ticket", "tk5"] == "dependent"  # its flight is, too
    assert got["person", "p11"] == "dependent"  # aboard that airplane
    assert got["pilot", "p11"] == "dependent"
    assert got["leg", "l6"] == "missing"
    assert got["person", "p13"] == "value"
    assert got["pilot", "p4"] == got["pilot", "p5"] == "duplicate" and ("pilot", "p10") not in got
    assert rows(quarantined(spark, path, "person"), "personID", "first_name", "cause") == [
        ("p11", "Hal", "dependent"), ("p13", None, "value")]
    again, nothing = load_with_constraints(load_snapshot(spark, path), fresh_path(spark, "loading"))
    assert nothing.count() == 0
    assert all(rows(again[t]) == rows(kept[t]) for t in ("flight", "pilot", "ticket"))


def test_a_table_without_kept_rows_stays_loadable(spark):
    path = fresh_path(spark, "loading")
    kept, report = load_with_constraints(world(spark, airline=[]), path)
    assert kept["airplane"].count() == kept["airline"].count() == 0
    assert {c for t, _, c in rows(report) if t == "airplane"} == {"missing", "value"}


def test_value_rules_have_the_limits_of_the_schema(spark):
    flight = [("f1", "r1", "AL", "t1", 1, "s" * n, 1) for n in (100, 101)]
    ticket = [("tk1", 1, "f1", "p3", "BBB", ["s" * 50, "s" * 51, "s" * 51])] * 2
    snap = world(spark, airport=[("AAA", "x", "c" * 100, "S1", "port_1"), ("BBB", "x", "c" * 101, "S1", "port_1")], flight=flight,
                 ticket=ticket, airplane=[*AIRPLANE, AIRPLANE[-1]])
    got = rows(integrity.value_violations(snap))
    assert [r[3] for r in got if r[1] == "city"] == ["BBB"]
    assert [len(r[4]) for r in got if r[1] == "airplane_status"] == [101]
    assert [len(r[4]) for r in got if r[1] == "seats"] == [51]
    assert len(got) == len(set(got)) and ("airplane", "seat_capacity", "check", "BL|t5", "0") in got


def test_null_keys_are_counted_by_value(spark):
    snap = world(spark, airport=[*AIRPORT, (None, "x", "y", "S1", None), (None, "z", "y", "S1", None)])
    assert ("airport", "airportID", "null_key", "", 2) in rows(integrity.key_violations(snap))


@pytest.mark.parametrize("defaulted", [False, True])
def test_a_file_that_lacks_a_column_fails_the_load(spark, defaulted):
    path, table = fresh_path(spark, "lacking"), "pilot" if defaulted else "flight"
    whole = world(spark)[table].coalesce(1)
    whole.write.parquet(f"{path}/{table}.parquet")
    whole.drop("experience" if defaulted else "next_time").write.mode("append").parquet(f"{path}/{table}.parquet")
    snap = load_snapshot(spark, path, (table,))
    if defaulted:
        assert snap[table].filter(F.col("experience") == 0).count() == len(PILOT)
    else:
        with pytest.raises(SchemaMismatch, match="next_time"):
            snap[table]
