"""Shared machinery of the bulk-change operators.

A change operator takes a snapshot and the request feed and returns one outcome per
request plus the tables it changed. Every request of a batch is decided against the
same input tables:

1. Repeated deliveries of a request_id are one request.
2. Guards run in order; the first that is not TRUE names the rejection reason (a guard
   with a null operand fails).
3. Among requests passing every guard, requests sharing a conflict key keep only the
   lowest request_id; the rest are rejected. With several keys a request must win
   each of them. Winners are found by a grouped ``min`` per key, which Spark combines
   map-side, and joined back on request_id, which is unique, so a key shared by a large
   share of all requests never lands in one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyops.functions import guard
from skyops.session import staged

APPLIED, REJECTED, DELAYED = "applied", "rejected", "delayed"


@dataclass
class ChangeResult:
    """Outcome per request and the changed tables (name -> full new table).

    ``appended`` holds, for tables that only gained rows, just the added rows, so a
    writer can store them as a new part instead of rewriting the table.
    """

    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    appended: dict[str, DataFrame] = field(default_factory=dict)


def op_requests(feed: DataFrame, op: str, fields: list[str]) -> DataFrame:
    """Distinct requests of one op: request_id and the named argument fields.

    Deliveries of one request_id are identical, so any one of them stands for it. The requests are stored:
    every rule looks them up again, and Spark then reads these few rows instead of the whole feed.
    """
    return staged(
        feed.filter(F.col("op") == op)
        .select("request_id", *[F.col(f"args.{name}").alias(name) for name in fields])
        .dropDuplicates(["request_id"])
    )


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The reason of the first check that is not TRUE, or null when all hold."""
    return F.coalesce(*[F.when(~guard(cond), F.lit(reason)) for reason, cond in checks])


def resolve_conflicts(decided: DataFrame, keys: dict[str, list[Column]]) -> DataFrame:
    """Reject requests that share a conflict key with a lower valid request_id.

    ``decided`` carries request_id and ``reason`` (null when every guard passed).
    ``keys`` maps a key name to its columns; a key with a null part holds no conflict.
    """
    valid = decided.filter(F.col("reason").isNull())
    out = decided
    lost = []
    for i, (name, cols) in enumerate(keys.items()):
        complete = reduce(lambda a, b: a & b, [c.isNotNull() for c in cols])
        parts = [c.alias(f"_k{j}") for j, c in enumerate(cols)]
        winners = (
            valid.filter(complete)
            .groupBy(*parts)
            .agg(F.min("request_id").alias("request_id"))
            .select("request_id", F.lit(True).alias(f"_win{i}"))
        )
        out = out.join(winners, "request_id", "left")
        lost.append((name, complete & F.col(f"_win{i}").isNull()))
    conflict = F.coalesce(*[F.when(cond, F.lit(f"conflict: a lower request_id holds the same {name}"))
                            for name, cond in lost])
    return out.withColumn("reason", F.when(F.col("reason").isNull(), conflict).otherwise(F.col("reason"))).drop(
        *[f"_win{i}" for i in range(len(keys))]
    )


def decide(requests: DataFrame, checks: list[tuple[str, Column]], keys: dict[str, list[Column]]) -> DataFrame:
    """Guards then conflicts; adds ``reason`` (null for accepted requests)."""
    return resolve_conflicts(requests.withColumn("reason", first_failure(checks)), keys)


def outcomes(decided: DataFrame, *extra: Column, status: Column | None = None) -> DataFrame:
    """request_id, status ('applied' or 'rejected' unless given), reason, then ``extra``."""
    default = F.when(F.col("reason").isNull(), F.lit(APPLIED)).otherwise(F.lit(REJECTED))
    return decided.select(
        "request_id",
        (status if status is not None else default).alias("status"),
        "reason",
        *extra,
    )


def accepted(decided: DataFrame) -> DataFrame:
    return decided.filter(F.col("reason").isNull())


def flag_join(df: DataFrame, lookup: DataFrame, on: list[str] | str, flag: str) -> DataFrame:
    """Left join a lookup table by its keys, adding boolean ``flag`` (False when absent).

    Only the lookup's rows that match the batch are made distinct, not the whole table.
    """
    cols = [on] if isinstance(on, str) else on
    marks = lookup.select(*cols).join(df.select(*cols).distinct(), cols, "left_semi").distinct().withColumn(flag, F.lit(True))
    return df.join(marks, cols, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
