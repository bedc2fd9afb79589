"""Column expressions shared by the operators. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hms(seconds: Column | str) -> Column:
    """Seconds since midnight as HH:MM:SS; hours have at least two digits and may pass 23."""
    s = col_or_name(seconds).cast("long")
    text = F.format_string(
        "%02d:%02d:%02d", F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60
    )
    return F.when(s.isNotNull(), text)


def sorted_list(values: Column | str) -> Column:
    """Aggregate: distinct non-null values sorted ascending as text, comma-joined; null if none."""
    arr = F.array_sort(F.collect_set(col_or_name(values)))
    return F.when(F.size(arr) > 0, F.array_join(arr, ","))


def ordered_list(order: Column | str, value: Column | str) -> Column:
    """Aggregate: values ordered by ``order`` (then value), comma-joined, repeats kept; null if none."""
    pairs = F.array_sort(
        F.collect_list(F.struct(col_or_name(order).alias("k"), col_or_name(value).alias("v")))
    )
    arr = F.transform(F.filter(pairs, lambda p: p["v"].isNotNull()), lambda p: p["v"])
    return F.when(F.size(arr) > 0, F.array_join(arr, ","))


def key_text(*cols: Column | str) -> Column:
    """Key values joined by '|', null as empty."""
    return F.concat_ws("|", *[F.coalesce(col_or_name(c).cast("string"), F.lit("")) for c in cols])


def field_text(c: Column | str) -> Column:
    """A value as capture text: integers in decimal, booleans 1 or 0, null as empty."""
    c = col_or_name(c)
    return F.coalesce(c.cast("string"), F.lit(""))


def normalize_row_hash(c: Column | str) -> Column:
    """Lower-case with the Unicode case mapping and delete every U+0020 space."""
    return F.replace(F.lower(col_or_name(c)), F.lit(" "), F.lit(""))


def guard(condition: Column) -> Column:
    """A rule that holds only when TRUE: a null operand makes it fail."""
    return F.coalesce(condition, F.lit(False))
