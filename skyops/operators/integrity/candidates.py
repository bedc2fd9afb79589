"""Every smallest set of columns that tells the rows of a table apart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyops.session import staged
from skyops.sources.schemas import DOMAIN_SCHEMAS
from skyops.sources.snapshot import Snapshot, snapshot_job

Columns = frozenset[str]


def shared_columns(rows: DataFrame, candidates: list[Columns]) -> set[Columns]:
    """For each candidate that is not unique, the columns in which some two different rows agree, the candidate's among them.

    All candidates are grouped in one pass. Of a group only its least and its greatest row are kept, so rows are combined
    before they are shuffled, and what comes back is at most one set for each combination of columns.
    """
    row = F.struct(*rows.columns)
    ends = rows.groupingSets([[F.col(c) for c in sorted(candidate)] for candidate in candidates], *[F.col(c) for c in rows.columns]).agg(
        F.min(row).alias("least"), F.max(row).alias("greatest"))
    agree = F.array_compact(F.array(*[
        F.when(F.col("least")[c].eqNullSafe(F.col("greatest")[c]), F.lit(c)) for c in rows.columns]))
    return {frozenset(r["agree"]) for r in ends.filter("least != greatest").select(agree.alias("agree")).distinct().collect()}


def clashes(rows: DataFrame, candidates: list[Columns]) -> set[Columns]:
    """Like :func:`shared_columns`, but at least one set for each candidate that is not unique instead of all; for large tables.

    Only hashes are shuffled. Where no hash of a candidate's values repeats, the candidate is unique. Of the others, the
    rows of up to 256 repeated hashes are compared, and all rows only if these do not refute the candidate.
    """
    hashes = F.array(*[F.xxhash64(F.lit(0), *[x for c in sorted(candidate) for x in (F.col(c), F.col(c).isNull())]) for candidate in candidates])
    hashed = rows.select("*", F.posexplode(hashes).alias("candidate", "hash"))
    again = staged(hashed.groupBy("candidate", "hash").count().filter("count > 1").groupBy(
        "candidate", F.pmod("hash", F.lit(256)).alias("part")).agg(F.min("hash").alias("hash")))
    doubtful = [candidates[r["candidate"]] for r in again.select("candidate").distinct().collect()]
    if not doubtful:
        return set()
    found = shared_columns(hashed.join(F.broadcast(again), ["candidate", "hash"], "left_semi").select(*rows.columns), doubtful)
    left = [candidate for candidate in doubtful if not any(candidate <= shared for shared in found)]
    return found | (shared_columns(rows, left) if left else set())


def refined(candidates: set[Columns], shared: Columns, columns: list[str]) -> set[Columns]:
    """The smallest sets that hold a candidate and are not within ``shared``."""
    refuted = {c for c in candidates if c <= shared}
    kept = candidates - refuted
    wider = {c | {other} for c in refuted for other in columns if other not in shared}
    return kept | {w for w in wider if not any(k <= w for k in kept) and not any(v < w for v in wider)}


def minimal_keys(table: DataFrame, first_rows: int = 20_000) -> list[tuple[str, ...]]:
    """All sets of columns that are unique in ``table`` and from which no column can be left out, in table order.

    Copies of a row count once, and null equals null. The search starts with no column at all. Two rows that agree in a
    candidate refute it, and with it every set of columns that they share; the candidates are then widened just enough to
    tell these rows apart. ``first_rows`` of the table refute most of them at little cost; the others are tested on
    all rows until none is refuted, so the result is exact.
    """
    names = {f"column_{i}": name for i, name in enumerate(table.columns)}
    rows, candidates = staged(table.distinct().toDF(*names)), {frozenset()}
    for part, refute in ((staged(rows.limit(first_rows)), shared_columns), (rows, clashes)):
        unique = set()
        while candidates - unique:
            tested = candidates - unique
            for shared in refute(part, sorted(tested, key=sorted)):
                candidates = refined(candidates, shared, rows.columns)
            unique |= tested & candidates
    return sorted(tuple(name for column, name in names.items() if column in key) for key in candidates)


def candidate_keys(snap: Snapshot) -> DataFrame:
    """table_name, key_columns and has_null for every minimal key of every table; a key with nulls cannot be a primary key."""
    found = []
    for name in DOMAIN_SCHEMAS:
        table = snap[name]
        keys = F.array(*[F.struct(
            F.lit(",".join(key)).alias("key_columns"),
            reduce(lambda a, b: a | b, [F.coalesce(F.bool_or(F.col(f"`{c}`").isNull()), F.lit(False)) for c in key], F.lit(False)).alias("has_null"))
            for key in minimal_keys(table)])
        found.append(table.agg(keys.alias("keys")).select(F.lit(name).alias("table_name"), F.inline("keys")))
    return reduce(DataFrame.unionByName, found)


candidate_keys_job = snapshot_job(candidate_keys, tuple(DOMAIN_SCHEMAS))
