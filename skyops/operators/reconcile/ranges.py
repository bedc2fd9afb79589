"""Where two captures diverge, and the patch that turns one into the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyops.functions.sweeps import running_sum
from skyops.operators.reconcile import ACTUAL, EXPECTED, row_fingerprint
from skyops.session import fresh_path
from skyops.sources.outputs import publish
from skyops.sources.snapshot import read_result_rows


def step_digests(rows: DataFrame) -> DataFrame:
    """step_id and ``agrees`` for every captured step.

    Each side of a step is two sums of hashes of its rows, which do not depend on their order and notice repeated rows.
    Tasks add them up before anything is shuffled, so a step costs one row, however many rows it captured.
    """
    sign = F.when(F.col("side") == EXPECTED, 1).when(F.col("side") == ACTUAL, -1)
    part = lambda *values: F.sum(sign * F.xxhash64(*values).cast("decimal(20,0)"))
    return row_fingerprint(rows).groupBy("step_id").agg(
        part("query_id", "row_hash").alias("one"), part("row_hash", "query_id", F.lit("again")).alias("other")).select(
        "step_id", ((F.col("one") == 0) & (F.col("other") == 0)).alias("agrees"))


def patch(rows: DataFrame, steps: DataFrame) -> DataFrame:
    """The rows of ``steps`` whose copies differ: step_id, query_id, row_hash (normalized), to_add and to_remove from the actual side.

    Rows of other steps are only scanned.
    """
    surplus = F.count_if(F.col("side") == EXPECTED) - F.count_if(F.col("side") == ACTUAL)
    return row_fingerprint(rows.join(steps.select("step_id"), "step_id", "left_semi")).groupBy("step_id", "query_id", "row_hash").agg(
        surplus.alias("surplus")).filter("surplus != 0").select(
        "step_id", "query_id", "row_hash", F.greatest("surplus", F.lit(0)).alias("to_add"),
        F.greatest(-F.col("surplus"), F.lit(0)).alias("to_remove"))


def changed_ranges(steps: DataFrame, patched: DataFrame) -> DataFrame:
    """The longest runs of neighbouring steps that all disagree: first_step, last_step, steps, missing_rows, extra_rows.

    ``steps`` come from :func:`step_digests` and ``patched`` from :func:`patch`. Steps of one run have equally many
    agreeing ones before them.
    """
    runs = running_sum(steps, F.col("agrees").cast("int"), "run", "step_id", F.expr("floor(step_id / 65536)")).filter("not agrees")
    copies = patched.groupBy("step_id").agg(F.sum("to_add").alias("missing"), F.sum("to_remove").alias("extra"))
    return runs.join(copies, "step_id").groupBy("run").agg(
        F.min("step_id").alias("first_step"), F.max("step_id").alias("last_step"), F.count("*").alias("steps"),
        F.sum("missing").alias("missing_rows"), F.sum("extra").alias("extra_rows")).drop("run")


def changed_ranges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the captures under ``folder``, write the patch and list the ranges that differ."""
    rows, out = read_result_rows(spark, folder), fresh_path(spark, "changed_ranges")
    steps = publish(step_digests(rows), "changed_ranges", f"{out}/steps")
    patched = publish(patch(rows, steps.filter("not agrees")), "changed_ranges", f"{out}/patch")
    return publish(changed_ranges(steps, patched), "changed_ranges", f"{out}/ranges")
