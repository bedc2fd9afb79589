"""Running totals over a whole table in some order, without one task that sorts it all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from skyops.llm.blocks import computed


def running_totals(rows: DataFrame, by: list[Column | str], size: str | None = None) -> DataFrame:
    """The rows with ``before``: the sum of ``size`` (1 for each row if None) over all rows that come earlier.

    ``by`` must order the rows fully. Each task sorts one range of them, cut on a sample, so equal leading
    keys are split like any others; the totals of the ranges are as few as the partitions.
    """
    size = F.col(size) if size else F.lit(1)
    earlier = lambda window: F.coalesce(F.sum("size_").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranged = computed(rows.withColumn("size_", size.cast("long")).repartitionByRange(*by).withColumn(
        "range_", F.spark_partition_id()))
    first = ranged.groupBy("range_").agg(F.sum("size_").alias("size_")).select(
        "range_", earlier(Window.orderBy("range_")).alias("first_"))
    return ranged.join(first, "range_").withColumn(
        "before", F.col("first_") + earlier(Window.partitionBy("range_").orderBy(*by))).drop("range_", "first_", "size_")
