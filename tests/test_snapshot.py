import os
import tempfile

import pytest
from pyspark.sql import functions as F

from skyops.sources import SchemaMismatch, load_snapshot, save_snapshot, table_counts, write_changes
from skyops.sources.snapshot import load_snapshot_checked
from skyops.sources.capture import capture_snapshot, fingerprint
from world import rows, world


def _scratch():
    return tempfile.mkdtemp(prefix="skyops-snap-")


def test_save_and_load_round_trip(spark):
    snap = world(spark)
    folder = os.path.join(_scratch(), "snap")
    written = {r["table_name"]: r["rows_written"] for r in save_snapshot(snap, folder).collect()}
    loaded = load_snapshot(spark, folder)
    for name in snap:
        assert written[name] == snap[name].count()
        assert loaded[name].schema.simpleString() == snap[name].schema.simpleString()
        assert rows(loaded[name]) == rows(snap[name])
    counts = {r["table_name"]: r["rows"] for r in table_counts(loaded).collect()}
    assert counts == written
    with pytest.raises(Exception):
        save_snapshot(snap, folder)


def test_load_fails_on_a_type_mismatch_and_fills_missing_counters(spark):
    folder = os.path.join(_scratch(), "snap")
    save_snapshot(world(spark), folder)
    bad = os.path.join(_scratch(), "bad")
    for name in ("airline", "airport", "leg", "airplane", "route_path", "flight", "person", "ticket"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{bad}/{name}.parquet")
    spark.read.parquet(f"{folder}/pilot.parquet").drop("experience").write.parquet(f"{bad}/pilot.parquet")
    spark.read.parquet(f"{folder}/passenger.parquet").withColumn("miles", F.col("miles").cast("string")) \
        .write.parquet(f"{bad}/passenger.parquet")
    with pytest.raises(SchemaMismatch):
        load_snapshot_checked(spark, bad)
    lazy = load_snapshot(spark, bad)
    assert lazy["airline"].count() == 2
    with pytest.raises(SchemaMismatch):
        lazy["passenger"]
    pilots = load_snapshot(spark, bad, ("pilot",))["pilot"]
    assert {r["experience"] for r in pilots.collect()} == {0}


def test_files_of_one_table_are_filled_or_refused_each(spark):
    folder = os.path.join(_scratch(), "snap")
    pilots = world(spark)["pilot"].coalesce(1)
    pilots.drop("experience").write.parquet(f"{folder}/pilot.parquet")
    pilots.withColumn("experience", F.lit(None).cast("int")).write.mode("append").parquet(f"{folder}/pilot.parquet")
    pilots.withColumn("experience", F.lit(7)).write.mode("append").parquet(f"{folder}/pilot.parquet")
    loaded = load_snapshot(spark, folder, ("pilot",))["pilot"]
    assert loaded.columns == pilots.columns
    many = pilots.count()
    assert {r[0]: r[1] for r in loaded.groupBy("experience").count().collect()} == {0: many, None: many, 7: many}
    for name, column in (("experience", F.lit("7")), ("remark", F.lit("x"))):
        other = os.path.join(_scratch(), "other")
        pilots.write.parquet(f"{other}/pilot.parquet")
        pilots.withColumn(name, column).write.mode("append").parquet(f"{other}/pilot.parquet")
        with pytest.raises(SchemaMismatch):
            load_snapshot(spark, other, ("pilot",))["pilot"]


def test_write_changes_references_unchanged_tables(spark):
    folder = os.path.join(_scratch(), "snap")
    save_snapshot(world(spark), folder)
    snap = load_snapshot(spark, folder)
    out = os.path.join(_scratch(), "next")
    new = write_changes(snap, {"airline": snap["airline"].filter(F.col("airlineID") == "AL")}, out)
    assert new.locations("person") == snap.locations("person")
    assert new.locations("airline")[0].startswith(out)
    again = load_snapshot(spark, out)
    assert rows(again["airline"]) == [("AL", 10)]
    assert again["person"].count() == snap["person"].count()


def test_capture_text_form(spark):
    df = spark.createDataFrame([("Delta Air", 46, True, None)], "a string, b int, c boolean, d int")
    assert df.select(fingerprint(df)).first()[0] == "deltaair#46#1#" + "#" * 11
    capture = capture_snapshot(world(spark), 7)
    per_query = {r["query_id"]: r["count"] for r in capture.groupBy("query_id").count().collect()}
    assert per_query[10] == 2 and per_query[16] == 6 and per_query[23] == 7 and per_query[19] == 8
    assert {r["step_id"] for r in capture.select("step_id").distinct().collect()} == {7}


def test_appended_rows_become_a_new_part(spark):
    folder = os.path.join(_scratch(), "snap")
    save_snapshot(world(spark), folder)
    snap = load_snapshot(spark, folder)
    extra = spark.createDataFrame([("ZL", 5)], "airlineID string, revenue int")
    out = os.path.join(_scratch(), "next")
    new = write_changes(snap, {"airline": snap["airline"].unionByName(extra)}, out, {"airline": extra})
    assert len(new.locations("airline")) == 2
    assert new.locations("airline")[0] == snap.locations("airline")[0]
    again = load_snapshot(spark, out)
    assert rows(again["airline"]) == [("AL", 10), ("BL", None), ("ZL", 5)]
    third = os.path.join(_scratch(), "third")
    write_changes(again, {"airline": again["airline"]}, third)
    assert rows(load_snapshot(spark, third)["airline"]) == rows(again["airline"])
    counts = {r["table_name"]: r["rows"] for r in table_counts(load_snapshot(spark, out)).collect()}
    assert counts["airline"] == 3


def test_stored_tables_are_dealt_anew_after_a_union(spark):
    folder = _scratch()
    world(spark)["pilot"].write.parquet(f"{folder}/pilot.parquet")
    spark.conf.set("spark.sql.unionOutputPartitioning", "true")
    part = load_snapshot(spark, folder, ("pilot",))["pilot"].repartition(4, "personID")
    plan = part.union(part).groupBy("personID").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3
