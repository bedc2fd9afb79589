"""Composite jobs built from the operators: mixed batches, linked movements and the daily run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyops.operators.changes import OPERATORS, apply_and_write
from skyops.operators.changes.requests import APPLIED, REJECTED, ChangeResult
from skyops.operators.integrity import audit_constraints
from skyops.operators.reports import (
    alternative_airports,
    flights_in_the_air,
    flights_on_the_ground,
    people_in_the_air,
    people_on_the_ground,
    route_summary,
)
from skyops.session import fresh_path, staged
from skyops.sources.capture import append_capture, capture_snapshot, validate_requests
from skyops.sources.outputs import publish
from skyops.sources.snapshot import Snapshot, load_snapshot, read_requests, save_snapshot, write_changes

c = F.col


def _advance(snap: Snapshot, tables: dict[str, DataFrame]) -> Snapshot:
    """The snapshot after a change. Changed tables stay lazy: each is its input joined
    with the change's small checkpointed frames."""
    return snap.replace(**tables)


def request_outcomes_summary(snap: Snapshot, feed: DataFrame) -> DataFrame:
    """op, status, requests: every op's requests decided against the same input tables."""
    parts = [
        op(snap, feed).outcomes.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))
        .select(F.lit(name).alias("op"), "status", "requests")
        for name, op in OPERATORS.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def apply_change_batch(snap: Snapshot, feed: DataFrame, max_lazy_changes: int = 3) -> ChangeResult:
    """Apply one batch of requests of all ops; one outcome per request and the changed tables.

    Malformed deliveries are rejected with their shape problem. The ops then run in
    the order of :data:`OPERATORS` (new places, fleet and people, network and
    schedule, movements, removals), each decided against the tables left by the ops
    before it, so a batch can add an airport and a leg to it. Each op checkpoints its
    decided requests and the small frames it changes tables with; a changed table
    stays a lazy join of its input with those frames and is checkpointed only after
    ``max_lazy_changes`` such changes, which bounds both the rewrites of large tables and
    the chains later ops re-read. Ops without requests in the batch are skipped (the
    distinct op names are the only rows brought to the driver).
    Outcomes: request_id, op, status, reason.
    """
    quarantine, clean = validate_requests(feed)
    outcomes = [quarantine.select("request_id", "op", F.lit(REJECTED).alias("status"), c("problem").alias("reason"))]
    clean = staged(clean)
    present = {r["op"] for r in clean.select("op").distinct().collect()}
    current, changed, appended, rewritten, depth = snap, {}, {}, set(), {}
    for name, op in OPERATORS.items():
        if name not in present:
            continue
        result = op(current, clean)
        outcomes.append(staged(result.outcomes.select("request_id", F.lit(name).alias("op"), "status", "reason")))
        tables = {}
        for table, df in result.tables.items():
            depth[table] = depth.get(table, 0) + 1
            if depth[table] >= max_lazy_changes:
                df, depth[table] = staged(df), 0
            tables[table] = df
        current = _advance(current, tables)
        changed.update(tables)
        for table in result.tables:
            if table in result.appended and table not in rewritten:
                appended[table] = appended[table].unionByName(result.appended[table]) if table in appended \
                    else result.appended[table]
            else:
                rewritten.add(table)
                appended.pop(table, None)
    return ChangeResult(reduce(lambda a, b: a.unionByName(b), outcomes), changed, appended)


def _plan_job(fn, label):
    def run(spark: SparkSession, sf_dir: str) -> DataFrame:
        snap = load_snapshot(spark, sf_dir)
        return apply_and_write(spark, snap, fn(snap, read_requests(spark, sf_dir)), label)[1]

    run.__name__ = f"{label}_job"
    run.__qualname__ = run.__name__
    run.__doc__ = f"{label} over the snapshot and feed under the given folder; writes a new snapshot."
    return run


def request_outcomes_summary_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per op and status, how many requests of the feed under ``sf_dir`` a batch would give it."""
    return request_outcomes_summary(load_snapshot(spark, sf_dir), read_requests(spark, sf_dir))


REPORTS = {
    "flights_in_the_air": flights_in_the_air,
    "flights_on_the_ground": flights_on_the_ground,
    "people_in_the_air": people_in_the_air,
    "people_on_the_ground": people_on_the_ground,
    "route_summary": route_summary,
    "alternative_airports": alternative_airports,
}


def daily_operations_run(spark: SparkSession, sf_dir: str, day: str | None = None, step: int = 0,
                         out: str | None = None) -> DataFrame:
    """The day's run: load, audit, apply the day's requests, publish reports, capture and save.

    ``day`` (YYYY-MM-DD, UTC) selects requests made that day; None applies the whole
    feed. Everything is written under ``out`` (a fresh folder by default): the audit,
    the outcomes and changed tables, each report, the capture at ``step`` and the
    saved snapshot. Returns stage, output, rows.
    """
    out = out or fresh_path(spark, "daily_operations_run")
    snap = load_snapshot(spark, sf_dir)
    feed = read_requests(spark, sf_dir)
    if day is not None:
        feed = feed.filter(F.to_date("requested_at") == F.lit(day).cast("date"))
    written = [("audit", "audit_constraints", publish(audit_constraints(snap), "", f"{out}/audit"))]
    batch = apply_change_batch(snap, feed)
    outcomes = publish(batch.outcomes, "", f"{out}/outcomes")
    written.append(("apply", "outcomes", outcomes))
    new_snap = write_changes(snap, batch.tables, f"{out}/changes", batch.appended)
    for name, report in REPORTS.items():
        written.append(("report", name, publish(report(new_snap), "", f"{out}/reports/{name}")))
    append_capture(capture_snapshot(new_snap, step), f"{out}/captures", step)
    written.append(("capture", "captures", spark.read.parquet(f"{out}/captures")))
    saved = save_snapshot(new_snap, f"{out}/snapshot")
    parts = [
        df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(stage).alias("stage"), F.lit(name).alias("output"), "rows")
        for stage, name, df in written
    ]
    parts.append(saved.select(F.lit("save").alias("stage"), c("table_name").alias("output"),
                              c("rows_written").alias("rows")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def daily_operations_run_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The daily run over the snapshot and the whole feed under ``sf_dir``."""
    return daily_operations_run(spark, sf_dir)
