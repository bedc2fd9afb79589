"""Running sums over long orders, spread over tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(rows: DataFrame, value: Column, name: str, order: str, cut: Column, groups: tuple[str, ...] = ()) -> DataFrame:
    """The rows with column ``name``: the sum of ``value`` over all rows of their group up to and including them.

    ``order`` must tell the rows of a group apart. ``cut`` divides the order into slices whose numbers ascend with it. Each
    slice is summed by itself and carries the total of those before it, so a group is as many tasks as it has slices.
    """
    keys = [*groups, "cut_"]
    rows = rows.withColumn("cut_", cut).withColumn("value_", value.cast("long"))
    earlier = Window.partitionBy(*groups).orderBy("cut_").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*keys).agg(F.sum("value_").alias("total_")).select(
        *keys, F.coalesce(F.sum("total_").over(earlier), F.lit(0)).alias("before_"))
    inside = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("inside_", F.sum("value_").over(inside)).join(before, keys).withColumn(
        name, F.col("before_") + F.col("inside_")).drop("cut_", "value_", "inside_", "before_")
