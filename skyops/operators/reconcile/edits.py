"""Rows that were changed rather than lost: a missing row and an extra row that differ in one field."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyops.functions.sweeps import running_sum
from skyops.operators.reconcile import CASE, content_differences
from skyops.session import fresh_path, staged
from skyops.sources.outputs import publish
from skyops.sources.snapshot import read_result_rows


def possible_pairs(rows: DataFrame) -> DataFrame:
    """id and field: fields that a row may differ in from a row of the other side, all other fields being equal.

    For every field, a row is signed by the hashes of all others, so that no two rows are compared. Equal hashes of
    different texts only add possibilities.
    """
    hashes = F.transform("fields", lambda text, place: F.xxhash64(place, text))
    signed = rows.withColumn("hashes", hashes).withColumn(
        "all", F.aggregate("hashes", F.lit(0).cast("long"), lambda sign, one: sign.bitwiseXOR(one)))
    signs = signed.select("id", "missing", *CASE, F.size("fields").alias("size"),
                          F.posexplode(F.transform("hashes", lambda one: F.col("all").bitwiseXOR(one))).alias("place", "sign"))
    group = F.struct(*CASE, "size", "place", "sign").alias("group")
    both = signs.groupBy(group).agg(F.bool_or("missing").alias("lost"), F.bool_and("missing").alias("only_lost")).filter(
        "lost and not only_lost")
    return signs.select("id", (F.col("place") + 1).alias("field"), group).join(both.select("group"), "group", "left_semi").drop("group")


def likely_edits(differences: DataFrame) -> DataFrame:
    """Pairs of a missing row (row_hash) and an extra row (actual_hash) of one case that differ in exactly one field.

    ``differences`` come from ``content_differences``. Also returns the number of the field, counted from 1, and its two
    values. No row is in two pairs, and no two rows that stay alone could have been one. Keys stand first in a row, so
    its last fields are tried first; of several rows that agree in all other fields, the first missing one pairs with
    the first extra one, and so on.

    Rows are numbered in their order, over all tasks. A case or a group of like rows may therefore hold any share of them:
    it is counted off in slices.
    """
    in_order = differences.repartitionByRange(*CASE, "row_hash").sortWithinPartitions(*CASE, "row_hash")
    rows = staged(in_order.select(F.monotonically_increasing_id().alias("id"), *CASE, (F.col("category") == "missing").alias("missing"),
                                  F.split("row_hash", "#").alias("fields")))
    possible = staged(possible_pairs(rows))
    slice_of_row = F.shiftright("id", 33)  # the task that numbered it
    pairs = []
    for field in sorted((r["field"] for r in possible.select("field").distinct().collect()), reverse=True):
        free = possible.filter(F.col("field") == field)
        if pairs:
            paired = reduce(DataFrame.unionByName, pairs).select(F.explode(F.array("missing_id", "extra_id")).alias("id"))
            free = free.join(paired, "id", "left_anti")
        others = F.transform("fields", lambda text, place: F.when(place != field - 1, text))
        like = free.select("id").join(rows, "id").select("id", "missing", F.struct(*CASE, others.alias("others")).alias("like"))
        numbered = running_sum(like, F.lit(1), "nth", "id", slice_of_row, ("like", "missing"))
        pairs.append(staged(numbered.groupBy("like", "nth").agg(
            F.max(F.when(F.col("missing"), F.col("id"))).alias("missing_id"),
            F.max(F.when(~F.col("missing"), F.col("id"))).alias("extra_id")).filter("missing_id is not null and extra_id is not null").select(
            F.lit(field).alias("field"), "missing_id", "extra_id")))
    if not pairs:
        pairs = [possible.select("field", F.col("id").alias("missing_id"), F.col("id").alias("extra_id"))]
    lost = rows.select(F.col("id").alias("missing_id"), *CASE, F.col("fields").alias("was"))
    found = rows.select(F.col("id").alias("extra_id"), F.col("fields").alias("is"))
    return reduce(DataFrame.unionByName, pairs).join(lost, "missing_id").join(found, "extra_id").select(
        *CASE, F.array_join("was", "#").alias("row_hash"), F.array_join("is", "#").alias("actual_hash"), "field",
        F.col("was")[F.col("field") - 1].alias("expected_value"), F.col("is")[F.col("field") - 1].alias("actual_value"))


def likely_edits_job(spark: SparkSession, folder: str) -> DataFrame:
    """The likely edits among the captures under ``folder``, written as a table."""
    found = likely_edits(content_differences(read_result_rows(spark, folder)))
    return publish(found, "likely_edits", fresh_path(spark, "likely_edits"))
