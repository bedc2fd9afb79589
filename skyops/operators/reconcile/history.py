"""Successive captures of a table as one history, from which every capture can be restored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_history(captures: DataFrame, steps: DataFrame) -> DataFrame:
    """One row for each period in which a row existed unchanged, with its copies, from_step and until_step.

    ``captures`` holds the rows of all captures with the ``step`` of each, ``steps`` all steps that were captured, also those
    of an empty table. Rows are the same if all columns are, null equal to null. A period is a longest run of successive
    captures with the same number of copies; until_step is the first capture after it, null if there is none.
    """
    columns = [c for c in captures.columns if c != "step"]
    in_order = Window.orderBy("step")
    steps = steps.select("step").distinct().select(
        "step", F.row_number().over(in_order).alias("place"), F.lead("step").over(in_order).alias("next_step"))
    counted = captures.groupBy(*columns, "step").agg(F.count(F.lit(1)).alias("copies")).join(steps, "step")
    # Captures of one run keep the distance between their place and their number among those with as many copies.
    run = F.col("place") - F.row_number().over(Window.partitionBy(*columns, "copies").orderBy("step"))
    return counted.withColumn("run", run).groupBy(*columns, "copies", "run").agg(
        F.min("step").alias("from_step"), F.max_by("next_step", "step").alias("until_step")).drop("run")


def restore(history: DataFrame, step: int) -> DataFrame:
    """The rows that the capture of ``step`` held, repeated ones as often as it held them."""
    there = history.filter((F.col("from_step") <= step) & (F.col("until_step").isNull() | (F.col("until_step") > step)))
    return there.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).drop(
        "copy", "copies", "from_step", "until_step")
