"""Approximate nearest neighbours by multi-index hashing, largest inner product first.

On a bounded sample a rotation is learned whose signs keep neighbours alike (iterative quantisation). The
signs of a rotated vector are its binary code. Codes are cut into substrings of a byte, and each packet of
rows has an index from substring to rows. Two codes within a Hamming radius agree in one substring up to the
radius divided by the number of substrings, so probing all substrings that near finds every such code; those
within the radius are ranked by their vectors. The radius is that within which the sample's own neighbours
lie. A query that finds fewer than k rows there lies apart from the others; it is searched again among all rows.

Which rows take part: see ``vectors``; zero vectors do not. Lengths count: a coordinate is added that makes
all vectors equally long, so that the nearest codes belong to the largest products. Ties go to smaller ids,
and rows that share a query's id are not its candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from skyops.llm import blocks as B, vectors as V

BITS = np.array([bin(i).count("1") for i in range(256)])
APART = BITS[np.arange(256)[:, None] ^ np.arange(256)]  # Hamming distance of any two bytes


def nearest(table: DataFrame, queries: Column, k: int = 20, fit_rows: int = 4096, found_share: float = 0.985,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score) for the rows where ``queries`` holds, against all other rows.

    ``fit_rows`` bounds the sample that rotation and radius are learned from; every row is indexed.
    """
    rows = V.usable(table, id_col, vector_col).where(F.exists("x", lambda v: v != 0))
    sample = V.sample(rows, fit_rows)
    if not sample.size:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    longest = rows.agg(F.max(F.aggregate("x", F.lit(0.0), lambda a, v: a + v * v))).first()[0]
    coder = Coder(sample, longest, k, found_share)
    groups = B.parallelism(table.sparkSession)

    def pack(batches):
        from pyspark import TaskContext

        for number, batch in enumerate(batches, TaskContext.get().partitionId()):  # dealt in turn, whatever the ids
            ids, x = V.matrix(batch)
            names, values = V.packet(ids, x)
            yield pa.RecordBatch.from_arrays([pa.array([number % groups], pa.int32()), pa.array([names]), pa.array([values])],
                                             ["part", "ids", "x"]) if ids.size else _no_packet()

    packets = rows.mapInArrow(pack, "part int, ids binary, x binary")
    asked = B.computed(V.asked(rows, table.where(queries).select(F.col(id_col).alias("id"))))

    def search(asked: DataFrame, radius: int) -> DataFrame:
        def run(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    ids, x = V.unpacket(row["ids"], row["x"])
                    names, y = V.unpacket(row["query_ids"], row["y"])
                    index, parts = Index(coder.codes(x), radius), []
                    for name, vector, code in zip(names, y, coder.codes(y, query=True)):
                        near = index.within(code)
                        near = near[ids[near] != name]
                        scores = (x[near] * vector).sum(1)
                        top = V.best(scores, ids[near], k)
                        parts.append(V.found(name, ids[near][top], scores[top]))
                    yield V.to_batch(parts)

        asked = asked.mapInArrow(pack, "part int, ids binary, x binary").select(
            F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"), F.col("ids").alias("query_ids"), F.col("x").alias("y"))
        return V.ranked(packets.join(asked, "part").mapInArrow(run, V.FOUND_SCHEMA), k)

    found = B.computed(search(asked, coder.radius))
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = B.computed(asked.join(full, "id", "left_anti"))
    if short.isEmpty():
        return found
    return found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").union(search(short, coder.bits))


def _no_packet() -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([], pa.int32()), pa.array([], pa.binary()), pa.array([], pa.binary())],
                                      ["part", "ids", "x"])


class Coder:
    """Binary codes from the signs of a learned rotation, and the radius that holds most neighbours."""

    def __init__(self, sample: np.ndarray, longest: float, k: int, found_share: float, rounds: int = 30):
        self.longest = longest
        x = self._even(sample, False)
        self.middle = x.mean(0)
        axes = np.linalg.svd(x - self.middle, full_matrices=True)[2]
        size = axes.shape[0] + -axes.shape[0] % 8
        turn = np.linalg.qr(np.random.default_rng(0).normal(size=(size, size)))[0][:axes.shape[0]]
        flat = (x - self.middle) @ axes.T
        for _ in range(rounds):
            left, _, right = np.linalg.svd(flat.T @ np.sign(flat @ turn), full_matrices=False)
            turn = left @ right
        self.turn, self.bits = axes.T @ turn, size
        asked = sample[:256]
        scores = asked @ sample.T
        scores[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
        top = np.argsort(-scores, axis=1)[:, :min(k, len(sample) - 1)]
        apart = BITS[self.codes(asked, query=True)[:, None, :] ^ self.codes(sample)[top]].sum(2)
        self.radius = int(np.quantile(apart, found_share)) + 1 if apart.size else size

    def _even(self, x: np.ndarray, query: bool) -> np.ndarray:
        rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(self.longest - (x ** 2).sum(1), 0))
        return np.column_stack([x, rest])

    def codes(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        """A row of bytes for each vector."""
        return np.packbits((self._even(x, query) - self.middle) @ self.turn > 0, axis=1)


class Index:
    """For each substring, the rows of a packet that lie near each of its values; filled as values are asked for."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius, self.near = codes, radius, {}

    def within(self, code: np.ndarray) -> np.ndarray:
        """All rows whose codes lie within the radius."""
        hit = np.zeros(len(self.codes), bool)
        for place, value in enumerate(code.tolist()):
            if (place, value) not in self.near:
                self.near[place, value] = APART[value][self.codes[:, place]] <= self.radius // code.size
            hit |= self.near[place, value]
        hit = np.flatnonzero(hit)
        return hit[BITS[self.codes[hit] ^ code].sum(1) <= self.radius]
