"""Compare any two tables with the same columns, case by case of their key columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def reconcile_tables(expected: DataFrame, actual: DataFrame, keys: list[str]) -> DataFrame:
    """Cases (key values) whose row counts or sets of distinct rows differ between the two tables.

    Returns the key columns, then expected_rows and actual_rows (null if that side has none);
    err_category, 'result_set_size' if the counts differ, else 'attribute_values'; changed_columns, the
    differing columns in table order if each side has exactly one row, else null; and same_normalized,
    whether nothing differs once null text counts as empty and text is lower-cased without spaces.
    Null equals null and nothing else, in keys too.

    Equal rows are counted before anything is grouped by key, so a key that holds a large part of all
    rows is spread over many tasks.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in expected.columns])
    plain = F.struct(*[
        F.coalesce(F.replace(F.lower(f"`{f.name}`"), F.lit(" "), F.lit("")), F.lit("")).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in expected.schema])
    key = F.struct(*[F.col(f"`{k}`") for k in keys])

    def side(table: DataFrame, is_expected: bool) -> DataFrame:
        return table.select(key.alias("key"), row.alias("row"), plain.alias("plain"), F.lit(is_expected).alias("expected"))

    one_sided = (F.col("e") > 0) != (F.col("a") > 0)
    counted = side(expected, True).unionByName(side(actual, False)).groupBy("key", "row", "plain").agg(
        F.count_if("expected").alias("e"), F.count_if(~F.col("expected")).alias("a"))
    texts = counted.groupBy("key", "plain").agg(
        F.bool_or(one_sided).alias("differs"), F.sum("e").alias("e"), F.sum("a").alias("a"),
        F.any_value(F.when(F.col("e") > 0, F.col("row")), True).alias("was"),
        F.any_value(F.when(F.col("a") > 0, F.col("row")), True).alias("is"))
    cases = texts.groupBy("key").agg(
        F.bool_or("differs").alias("differs"), F.bool_or(one_sided).alias("plain_differs"),
        F.sum("e").alias("e"), F.sum("a").alias("a"), F.any_value("was", True).alias("was"), F.any_value("is", True).alias("is"))
    same_size = F.col("e") == F.col("a")
    changed = F.concat_ws(",", *[
        F.when(~F.col("was")[c].eqNullSafe(F.col("is")[c]), F.lit(c)) for c in expected.columns])
    return cases.filter(F.col("differs") | ~same_size).select(
        *[F.col("key")[k].alias(k) for k in keys],
        F.nullif("e", F.lit(0)).alias("expected_rows"),
        F.nullif("a", F.lit(0)).alias("actual_rows"),
        F.when(same_size, "attribute_values").otherwise("result_set_size").alias("err_category"),
        F.when((F.col("e") == 1) & (F.col("a") == 1), changed).alias("changed_columns"),
        (same_size & ~F.col("plain_differs")).alias("same_normalized"),
    )
