"""Vectors in packets, for searches that compare blocks of queries with blocks of rows.

Rows whose id or vector is null, or whose vector holds a null or a number that is not finite, take no part;
nor do vectors of another length than the most common one. Repeated rows are neighbours of their own, but a
query's id is searched once, with the smallest of its vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

FOUND_SCHEMA = "query_id long, vec_id long, score double"


def usable(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, x) of the rows that take part, x as doubles."""
    x = F.col(vector_col).cast("array<double>")
    rows = table.select(F.col(id_col).cast("long").alias("id"), x.alias("x")).where(
        F.col("id").isNotNull() & (F.size("x") > 0)
        & F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    lengths = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return rows.where(F.size("x") == (lengths[0]["n"] if lengths else 0))


def asked(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, x, own) of the queries: each id once, with the smallest of its vectors and its number of rows."""
    return rows.join(ids.distinct(), "id", "left_semi").groupBy("id").agg(F.min("x").alias("x"), F.count("*").alias("own"))


def sample(rows: DataFrame, most: int) -> np.ndarray:
    """At most so many of the vectors, chosen by a hash of their ids."""
    picked = rows.orderBy(F.xxhash64("id"), "id", "x").limit(most).collect()
    return np.array([r["x"] for r in picked])


def matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a batch of ``usable`` rows."""
    ids, x = batch.column("id").to_numpy(), batch.column("x")
    return ids, x.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)


def packet(ids: np.ndarray, x: np.ndarray) -> tuple[bytes, bytes]:
    return ids.astype(np.int64).tobytes(), x.astype(np.float64).tobytes()


def unpacket(ids: bytes, x: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(x, np.float64).reshape(ids.size, -1)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    near = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if scores.size > k else np.arange(scores.size)
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def found(query: int, ids: np.ndarray, scores: np.ndarray) -> dict[str, np.ndarray]:
    return {"query_id": np.full(ids.size, query), "vec_id": ids, "score": scores}


def to_batch(parts: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
    none = [found(0, np.zeros(0, np.int64), np.zeros(0))]
    return pa.RecordBatch.from_pydict({c: np.concatenate([p[c] for p in parts or none]) for c in none[0]})


def ranked(pairs: DataFrame, k: int) -> DataFrame:
    """The k best of what all packets found for each query: (query_id, rank, vec_id, score)."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
