"""Bulk changes: validate a whole batch of requests against business rules and apply it.

Each operator is ``op(snapshot, feed) -> ChangeResult`` where ``feed`` is the change
request feed (request_id, op, requested_at, received_at, submitted_by, args). The
``*_job`` functions load a snapshot folder, apply every request of their op, write
the changed tables as a new snapshot next to the outcomes and return the outcomes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from skyops.operators.changes.requests import ChangeResult
from skyops.session import fresh_path
from skyops.sources.outputs import publish
from skyops.sources.snapshot import Snapshot, load_snapshot, read_requests, write_changes

ChangeOp = Callable[[Snapshot, DataFrame], ChangeResult]

# Every change operator by op name, in the order a mixed batch applies them: new
# places, fleet and people first, then the network and schedule, then movements,
# and removals last.
OPERATORS: dict[str, ChangeOp] = {
}


def apply_and_write(spark: SparkSession, snap: Snapshot, result: ChangeResult, label: str) -> tuple[Snapshot, DataFrame]:
    """Write outcomes, then the changed tables as a new snapshot; the input is never written."""
    out = fresh_path(spark, label)
    stored = publish(result.outcomes, label, f"{out}/outcomes")
    new_snap = write_changes(snap, result.tables, f"{out}/snapshot", result.appended)
    return new_snap, stored


def change_job(op: ChangeOp) -> Callable[[SparkSession, str], DataFrame]:
    """A job of (spark, folder) that applies every request of one op to the stored snapshot."""

    def run(spark: SparkSession, sf_dir: str) -> DataFrame:
        snap = load_snapshot(spark, sf_dir)
        result = op(snap, read_requests(spark, sf_dir))
        return apply_and_write(spark, snap, result, op.__name__)[1]

    run.__name__ = f"{op.__name__}_job"
    run.__qualname__ = run.__name__
    run.__doc__ = f"Apply every {op.__name__} request under the given folder; write a new snapshot."
    return run
