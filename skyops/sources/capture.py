"""Fingerprinting whole tables as '#'-joined text rows, and validating the request feed's shape."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyops.functions import field_text, normalize_row_hash
from skyops.session import fresh_path
from skyops.sources.outputs import publish
from skyops.sources.schemas import DOMAIN_SCHEMAS
from skyops.sources.snapshot import Snapshot, load_snapshot, read_requests

CAPTURE_FIELDS = 15


def _text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    value = F.col(name).cast("int") if isinstance(dtype, T.BooleanType) else F.col(name)
    return field_text(value)


def fingerprint(df: DataFrame, width: int = CAPTURE_FIELDS) -> Column:
    """All columns of ``df`` as text in column order, joined by '#', padded with '#' to ``width`` fields,
    lower-cased and without spaces. Integers print in decimal, booleans as 1 or 0, null as empty."""
    joined = F.concat_ws("#", *[_text(df, c) for c in df.columns])
    padded = F.concat(joined, F.lit("#" * max(width - len(df.columns), 0)))
    return normalize_row_hash(padded)


def capture_sources(snap: Snapshot) -> dict[int, DataFrame]:
    """The captured row sources by query id, in the columns and order they are captured."""
    pilot_cols = [c for c in DOMAIN_SCHEMAS["pilot"].fieldNames() if c != "licenses"]
    ticket_cols = [c for c in DOMAIN_SCHEMAS["ticket"].fieldNames() if c != "seats"]
    locations = (
        snap["airport"].select("locationID").unionByName(snap["airplane"].select("locationID"))
        .filter(F.col("locationID").isNotNull()).distinct()
    )
    return {
        10: snap["airline"],
        11: locations,
        12: snap["airplane"],
        13: snap["airport"],
        14: snap["person"],
        15: snap["pilot"].select(*pilot_cols),
        16: snap["pilot"].select("personID", F.explode("licenses").alias("license")),
        17: snap["passenger"],
        18: snap["leg"],
        19: snap["route_path"].select("routeID").distinct(),
        20: snap["route_path"],
        21: snap["flight"],
        22: snap["ticket"].select(*ticket_cols),
        23: snap["ticket"].select("ticketID", F.explode("seats").alias("seat_number")),
    }


def capture_snapshot(snap: Snapshot, step: int = 0) -> DataFrame:
    """step_id, query_id, row_hash for every row of every source; repeats kept."""
    parts = [
        df.select(F.lit(step).alias("step_id"), F.lit(qid).alias("query_id"), fingerprint(df).alias("row_hash"))
        for qid, df in capture_sources(snap).items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def append_capture(capture: DataFrame, table_path: str, step: int) -> None:
    """Add the capture of one step to a result table partitioned by step_id.

    Each step is written once into its own partition folder; writing a step that is
    already there fails instead of replacing or doubling it.
    """
    capture.drop("step_id").write.mode("errorifexists").parquet(f"{table_path}/step_id={step}")


def capture_snapshot_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Capture every table under ``sf_dir`` at step 0 into a new result table and return it."""
    path = fresh_path(spark, "capture_snapshot")
    capture = capture_snapshot(load_snapshot(spark, sf_dir), 0)
    append_capture(capture, path, 0)
    return spark.read.parquet(path).select(F.col("step_id").cast("int"), "query_id", "row_hash")


# Ops the feed may carry and the arguments that identify what each one acts on.
IDENTIFYING_ARGS: dict[str, tuple[str, ...]] = {
    "add_airplane": ("airlineID", "tail_num"),
    "add_airport": ("airportID",),
    "add_person": ("personID",),
    "grant_pilot_license": ("personID",),
    "offer_flight": ("flightID",),
    "purchase_ticket_and_seat": ("ticketID", "carrier", "customer"),
    "add_update_leg": ("departure", "arrival"),
    "start_route": ("routeID", "legID"),
    "extend_route": ("routeID", "legID"),
    "flight_landing": ("flightID",),
    "flight_takeoff": ("flightID",),
    "passengers_board": ("flightID",),
    "passengers_disembark": ("flightID",),
    "assign_pilot": ("flightID", "personID"),
    "recycle_crew": ("flightID",),
    "retire_flight": ("flightID",),
    "remove_passenger_role": ("personID",),
    "remove_pilot_role": ("personID",),
}


def shape_problem() -> Column:
    """The first shape rule a delivery breaks, or null: unknown op, arrival before creation, missing ids."""
    op = F.col("op")
    checks = [F.when(~op.isin(*IDENTIFYING_ARGS), F.lit("unknown op")),
              F.when(F.col("received_at") < F.col("requested_at"), F.lit("received before it was requested"))]
    for name, fields in IDENTIFYING_ARGS.items():
        for field in fields:
            checks.append(F.when((op == name) & F.col(f"args.{field}").isNull(), F.lit(f"missing {field}")))
    return F.coalesce(*checks)


def validate_requests(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into (quarantine, clean).

    quarantine has one row per failing request_id: request_id, op, problem. clean keeps
    every delivery of the other requests unchanged. Deliveries of one request_id are
    identical, so the rule is evaluated per row and each request counted once.
    """
    marked = feed.withColumn("_problem", shape_problem())
    quarantine = (
        marked.filter(F.col("_problem").isNotNull())
        .select("request_id", "op", F.col("_problem").alias("problem"))
        .dropDuplicates(["request_id"])
    )
    clean = marked.filter(F.col("_problem").isNull()).drop("_problem")
    return quarantine, clean


def validate_requests_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine malformed requests of the feed under ``sf_dir``; returns the quarantine table."""
    quarantine, _ = validate_requests(read_requests(spark, sf_dir))
    return publish(quarantine, "validate_requests")
