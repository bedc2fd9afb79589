"""Repair of conversations whose turns are lost, empty, repeated, cut short or given to the wrong speaker.

A sound conversation has roles that read ``system? (user assistant)+``, or no turns at all. The cheapest edits
to get there are the shortest path over a lattice: one layer for each turn, four nodes in a layer for what may
come next, and an arc for each edit. Keeping a turn costs 0, giving it to the user or the assistant 2, deleting
it 3 and inserting an empty turn 2; blank and repeated turns must go, and one that stays cut short adds 1.

The path is found by auction: it grows from its origin along the arc that looks cheapest by the prices of the
nodes, and where that costs more than the end node's own price, the price rises and the path shrinks. At the
end the arcs whose cost equals the fall in price are tight, every shortest path consists of such arcs, and
the one whose edits come first in the alphabet (Delete, Insert, Keep, Rerole) is taken.

Only a letter for each turn reaches the task that repairs a conversation, as many as its list of edits has; a
long conversation is solved in pieces, from the last to the first. Its texts are never gathered.

Turns are taken by their number, null ones first, those with the same number in order of role and of a digest
of both role and text. A null role or text counts as empty. Turns without a conversation form one. An empty table gives empty results.
Columns other than conv_id, turn, role and text are not looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from skyops.llm.ordering import running_totals
from skyops.session import staged

SPACE = " \t\n\x0b\f\r"
FINE, BLANK, DUPLICATE, TRUNCATED = "fbdt"  # what is wrong with a turn
# The states of a repaired conversation: nothing yet, system said, user said, assistant said; and what may follow.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = ((0, ""), (4, "ua"), (2, "a"), (0, ""))  # cost and turns that complete a conversation from each state
PIECE = 16  # turns to a lattice
SOLVED = "conv struct<id: long>, blank long, duplicate long, truncated long, illegal long, cost long, edits array<string>"


class Repair(NamedTuple):
    """``summary``: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit (the edits' initials).
    ``turns``: the repaired turns, (conv_id, number, part, role, text) in order of number and part."""

    summary: DataFrame
    turns: DataFrame


def repair(conversations: DataFrame) -> Repair:
    turns = staged(conversations.select(
        F.struct(F.col("conv_id").cast("long").alias("id")).alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row")))
    said = F.rtrim("text", F.lit(SPACE))
    marks = turns.select("conv", "turn", "role", "row", F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
                         .alias("digest"), F.when(said == "", BLANK).when(F.right(said, F.lit(1)).isin(*".!?"), FINE)
                         .otherwise(TRUNCATED).alias("fault"))
    marks = staged(running_totals(marks, ["conv", "turn", "role", "digest", "row"]).withColumnRenamed("before", "number"))
    seen = marks.groupBy("conv", "digest").agg(F.min("number").alias("seen"), F.count("*").alias("times")).where("times > 1")
    spans = marks.groupBy("conv").agg(F.min("number").alias("first"), F.max("turn").alias("high"), F.min("turn").alias("low"),
                                      F.countDistinct("turn").alias("turns"))
    marked = marks.join(seen, ["conv", "digest"], "left").select(
        "conv", "number", F.when((F.col("number") > F.col("seen")) & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))
        .alias("fault"), F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-").alias("initial"))
    joined = lambda at, what: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(at, what))), lambda x: x[what]), "")
    letters = marked.withColumn("letters", F.concat("initial", "fault")).groupBy("conv", F.expr("number div 4096").alias("part")).agg(
        joined("number", "letters").alias("letters")).groupBy("conv").agg(joined("part", "letters").alias("letters"))
    solved = staged(letters.mapInArrow(_solved, SOLVED).join(spans, "conv"))
    summary = solved.select(
        F.col("conv.id").alias("conv_id"), F.expr("coalesce(high - low + 1 - turns, 0)").alias("gaps"), "blank", "duplicate",
        "truncated", "illegal", "cost", F.translate(F.array_join("edits", ""), "uaKUAD", "IIKRRD").alias("audit"))
    edits = solved.select("first", F.posexplode("edits").alias("place", "edit")).select(
        (F.col("first") + F.col("place")).alias("number"), "edit")
    return Repair(summary, turns.join(marks.select("row", "number").join(edits, "number"), "row").select(
        F.col("conv.id").alias("conv_id"), "number", F.inline(F.expr("""
            filter(transform(split(edit, ''), (e, i) -> struct(
                i as part,
                case when e in ('u', 'U') then 'user' when e in ('a', 'A') then 'assistant' when e = 'K' then role end as role,
                if(e in ('u', 'a'), '', text) as text)), x -> x.role is not null)"""))))


def repair_report(conversations: DataFrame, wanted: DataFrame) -> DataFrame:
    """The summary for each of the ``wanted`` conv_id, zeros for those without turns, and a digest of the repaired turns."""
    summary, turns = repair(conversations)
    lines = turns.select("conv_id", "number", "part", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    digests = lines.repartition("conv_id").sortWithinPartitions("conv_id", "number", "part").select("conv_id", "line").mapInArrow(
        _digests, "of long, repaired_sha256 string")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = wanted.select(F.col("conv_id").cast("long").alias("wanted")).distinct().join(
        summary, F.col("wanted").eqNullSafe(F.col("conv_id")), "left").join(digests, F.col("wanted").eqNullSafe(F.col("of")), "left")
    return found.select(
        F.col("wanted").alias("conv_id"), *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the lines of each conversation, joined by newlines, as they pass by in order."""
    row = lambda: pa.RecordBatch.from_arrays([pa.array([now], pa.int64()), pa.array([digest.hexdigest()])], ["of", "repaired_sha256"])
    now = digest = None
    for batch in batches:
        for conv, line in zip(batch.column(0).to_pylist(), batch.column(1)):
            if digest is None or conv != now:
                if digest:
                    yield row()
                now, digest = conv, hashlib.sha256(line.as_py())
            else:
                digest.update(b"\n")
                digest.update(line.as_py())
    if digest:
        yield row()


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for letters in batch.column(1).to_pylist():
            initials, faults = letters[::2], letters[1::2]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            found.append((*(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, *cheapest_edits(letters)))
        names = [c.strip().split(" ")[0] for c in SOLVED.split(",")]
        kinds = [*[pa.int64()] * 5, pa.list_(pa.string())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds))], names)


def cheapest_edits(letters: str) -> tuple[int, list[str]]:
    """The least cost, and for each turn its edits, from two letters a turn: the role's initial and the fault.

    Edits are K (keep), U and A (rerole), D (delete), and u and a for empty turns inserted before, or after the last turn.
    """
    costs, ways = tuple(cost for cost, _ in ENDS), []
    for at in reversed(range(0, len(letters), 2 * PIECE)):
        least = min(costs)
        found, way = _auction(letters[at:at + 2 * PIECE], tuple(c - least for c in costs))
        costs = tuple(c + least for c in found)
        ways.append(way)
    state, edits = 0, []
    for way in reversed(ways):
        some, state = way[state]
        edits += some
    if edits:
        edits[-1] += ENDS[state][1]
    return costs[0], edits


@lru_cache(1 << 14)
def _auction(letters: str, ahead: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[tuple[str, ...], int], ...]]:
    """Solve the lattice of a few turns, given what lies ahead of its last layer costs from each state.

    Returns the costs from each state in the first layer, and from each the turns' edits and the last state.
    """
    many = len(letters) // 2
    end = (many, 4)
    arcs = {(many, state): [(cost, "", end)] for state, cost in enumerate(ahead)}
    for i in range(many):
        role, fault = letters[2 * i:2 * i + 2]
        stays = 0 if fault == FINE else 1 if fault == TRUNCATED else None
        for state, follows in enumerate(FOLLOWS):
            given = "a" if "a" in follows else "u"
            arcs[i, state] = [(3, "D", (i + 1, state)), (2, given, (i, follows[given]))]
            if stays is not None and role in follows:
                arcs[i, state].append((stays, "K", (i + 1, follows[role])))
            if stays is not None:
                arcs[i, state].append((2 + stays, given.upper(), (i + 1, follows[given])))
    price = dict.fromkeys([*arcs, end], 0)
    for state in range(4):
        path = [(0, state)]
        while path[-1] != end:
            node = path[-1]
            cost, to = min((cost + price[to], to) for cost, _, to in arcs[node])
            if cost > price[node]:
                price[node] = cost
                if len(path) > 1:
                    path.pop()
            else:
                path.append(to)
    blocked = set()  # nodes from which tight arcs do not reach the end

    def trace(node):
        for cost, edit, to in arcs[node]:  # in the order of the edits' initials
            if cost + price[to] == price[node] and to not in blocked:
                if to == end:
                    return [], node[1]
                if rest := trace(to):
                    return [(edit, to[0] > node[0]), *rest[0]], rest[1]
        blocked.add(node)
        return None

    ways = []
    for state in range(4):
        steps, last = trace((0, state))
        edits, inserted = [], ""
        for edit, done in steps:
            inserted += edit
            if done:
                edits.append(inserted)
                inserted = ""
        ways.append((tuple(edits), last))
    return tuple(price[0, state] for state in range(4)), tuple(ways)
