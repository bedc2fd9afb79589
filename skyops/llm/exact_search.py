"""Exact top-k search by inner product, as a Voronoi join.

A bounded sample of the vectors serves as pivots, and every vector belongs to the cell of its nearest
pivot. By Cauchy-Schwarz a cell's pivot, radius and number of rows bound the scores that a query can reach
in it from both sides. The lower bounds say which score the k-th best reaches at least; a query goes only to
the cells whose upper bound reaches that. There it meets the rows in packets, so a cell with a large share
of all rows is no single task.

Which rows take part: see ``vectors``. Equal vectors tie, and ties go to smaller ids. Rows that share a
query's id are not its candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from skyops.llm import vectors as V

PACKET_SCHEMA = "cell int, radius double, many long, ids binary, x binary"


def exact_top_k(table: DataFrame, queries: Column, k: int = 5, steps: int = 256, pivots: int = 64,
                id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score) for the rows where ``queries`` holds, against all other rows.

    Components count as whole numbers, floor(steps * x), and scores are whole.
    """
    scaled = lambda v: F.floor(v * steps).cast("double")
    rows = V.usable(table, id_col, vector_col).withColumn("x", F.transform("x", scaled))
    centres = V.sample(rows, pivots)
    if not centres.size:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def to_cells(batches):
        for batch in batches:
            ids, x = V.matrix(batch)
            cell = np.argmin((centres ** 2).sum(1) - 2 * x @ centres.T, axis=1)
            far = np.sqrt(((x - centres[cell]) ** 2).sum(1))
            for c in np.unique(cell):
                mine = np.flatnonzero(cell == c)
                yield _packet(c, far[mine].max(), ids[mine], x[mine])

    cells = rows.mapInArrow(to_cells, PACKET_SCHEMA)
    summary = cells.groupBy("cell").agg(F.max("radius").alias("radius"), F.sum("many").alias("many")).collect()
    which = np.array([s["cell"] for s in summary])
    radius, many = np.array([s["radius"] for s in summary]), np.array([s["many"] for s in summary])

    def to_needed(batches):
        for batch in batches:
            ids, x = V.matrix(batch)
            enough = k + batch.column("own").to_numpy()[:, None]  # the query's own rows are no neighbours
            middle, spread = x @ centres[which].T, np.sqrt((x ** 2).sum(1))[:, None] * radius * (1 + 1e-9) + 1e-6
            low = np.argsort(-(middle - spread), axis=1)
            last = np.argmax(np.cumsum(many[low], axis=1) >= enough, axis=1)
            least = np.take_along_axis(middle - spread, np.take_along_axis(low, last[:, None], 1), 1)
            least[many.sum() < enough] = -np.inf
            for c, needed in zip(which, (middle + spread >= least).T):
                if needed.any():
                    yield _packet(c, 0.0, ids[needed], x[needed])

    asked = V.asked(rows, table.where(queries).select(F.col(id_col).alias("id")))
    asked = asked.mapInArrow(to_needed, PACKET_SCHEMA).select("cell", F.col("ids").alias("query_ids"), F.col("x").alias("y"))

    def solve(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, x = V.unpacket(row["ids"], row["x"])
                names, y = V.unpacket(row["query_ids"], row["y"])
                parts = []
                for name, scores in zip(names, y @ x.T):
                    other = ids != name
                    top = V.best(scores[other], ids[other], k)
                    parts.append(V.found(name, ids[other][top], scores[other][top]))
                yield V.to_batch(parts)

    # Spark takes a packet for a few bytes and would send all of them through the driver to every task.
    pairs = cells.select("cell", "ids", "x").join(asked.hint("merge"), "cell").mapInArrow(solve, V.FOUND_SCHEMA)
    return V.ranked(pairs, k).withColumn("score", F.col("score").cast("long"))


def _packet(cell: int, radius: float, ids: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
    names, values = V.packet(ids, x)
    return pa.RecordBatch.from_arrays([pa.array([cell], pa.int32()), pa.array([radius], pa.float64()), pa.array([ids.size], pa.int64()),
                                       pa.array([names], pa.binary()), pa.array([values], pa.binary())],
                                      ["cell", "radius", "many", "ids", "x"])
