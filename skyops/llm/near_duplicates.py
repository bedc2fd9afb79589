"""Near-duplicate documents by SetSketch registers: band them, estimate jointly by likelihood, verify.

A document is the set of its distinct shingles of ``words`` words (a shorter text is one shingle). Two
documents are linked if their sets' Jaccard similarity reaches ``similarity``; the result names each
document's component of linked ones.

1. Blocks of text learn which of their shingles any other document has. A document with too few of
   those can have no link and goes no further; no link is lost.
2. Each register of a sketch keeps the least of exponentially distributed values of the set's shingles,
   truncated to powers of BASE. Sets that agree on a band of ``BAND`` registers are candidates.
3. In every band one document, the centre, that with the fewest shingles of its own, is compared with all
   others on the full sets. That joins a group of many copies with one comparison each.
4. Documents of a band that are then still in different components are candidates for each other, unless
   what each has in common with the centre, and what else it shares with anyone, cannot suffice. A pair
   whose joint likelihood allows the similarity is confirmed on the full sets.

Documents with the same set are one node, so copies cost nothing. Texts that are null or have no words
are linked with nothing. A null id never names a component unless no document in it has an id. Columns
other than the two named ones are not looked at.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from skyops.llm import blocks as B
from skyops.llm.components import components
from skyops.session import fresh_path

REGISTERS, BAND, BASE = 128, 3, 1.02
SCALE = 1 / 64  # values of registers lie below 64, so that truncated ones are positive
UNLIKELY = 16.0  # a pair is dropped unverified if its best likelihood is e^16 times that of the threshold
SKETCH_SCHEMA = ("doc_id long, n_shingles long, node long, n_shared long, registers binary, shingles binary, "
                 "bands array<long>")


def near_duplicates(docs: DataFrame, similarity: float = 0.75, words: int = 5, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row; kept marks the smallest id of a component."""
    sketches = _staged(sketch(docs, similarity, words, id_col, text_col))
    nodes = (sketches.where("bands is not null").groupBy("node")
             .agg(F.first(F.struct("n_shingles", "n_shared", "registers", "shingles", "bands")).alias("x")).select("node", "x.*"))
    nodes = _staged(nodes)
    sizes = nodes.select("node", "n_shingles", "n_shared", F.explode("bands").alias("band"))
    marks = nodes.select("node", F.col("bands").alias("marks"))
    centre = sizes.groupBy("band").agg(
        F.min(F.struct(F.expr("n_shingles - n_shared").alias("own"), "node", "n_shingles", "n_shared")).alias("c"),
        F.count("*").alias("many")).where("many > 1")
    centre = centre.select("band", *(F.col(f"c.{x}").alias(f"{x}_b") for x in ("node", "n_shingles", "n_shared")))
    stars = sizes.join(centre, "band").where(_possible(similarity))
    compared = _staged(_overlaps(stars, nodes))
    alike = F.expr(f"common >= {similarity} * (size_a + size_b - common)")
    links = compared.where(alike).select("a", "b")
    roots = components(links)
    members = sizes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = members.groupBy("band", "root").count().groupBy("band").agg(
        F.max(F.struct("count", "root"))["root"].alias("main"), F.count("*").alias("roots")).where("roots > 1")
    central = compared.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                              .alias("p"), "common").select(F.col("p.a").alias("node"), F.col("p.b").alias("centre"), "common")
    split = members.join(groups.select("band", "main"), "band").join(
        centre.select("band", F.col("node_b").alias("centre")), "band").join(central, ["node", "centre"], "left").join(
        marks, "node")
    # Without a comparison, all that it shares counts as common with the centre and as something else.
    split = _staged(split.withColumn("more", F.expr("if(node = centre, 0, n_shared - coalesce(common, 0))")).withColumn(
        "common", F.expr("if(node = centre, n_shingles, coalesce(common, n_shared))")))
    other = split.select("band", *(F.col(x).alias(f"{x}_b") for x in (
        "node", "n_shingles", "n_shared", "root", "common", "more", "marks")))
    here = F.expr("array_position(zip_with(marks, marks_b, (x, y) -> x = y), true) = shiftright(band, 42) + 1")
    rest = split.where("root != main").join(other, "band").where(
        _possible(similarity) & F.expr("root != root_b and (root_b = main or node < node_b)")
        & F.expr(f"(least(common, common_b) + least(more, more_b)) * {1 + similarity} >= (n_shingles + n_shingles_b) * {similarity}")
        & here)  # once, in the first band that the two share
    more = _staged(_overlaps(rest, nodes, similarity).where(alike).select("a", "b"))
    if not more.isEmpty():
        roots = components(links.union(more))
    found = sketches.select("doc_id", "n_shingles", "node").join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    least = found.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"), F.count("*").alias("many"))
    return found.join(least.where("many > 1"), "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def sketch(docs: DataFrame, similarity: float, words: int, id_col: str, text_col: str) -> DataFrame:
    """Every document's number of shingles, how many any other document has, and where links are possible its sketch."""
    buckets = B.parallelism(docs.sparkSession)

    def question(block):
        keys = np.unique(shingles(block, words)[0])
        cuts = np.searchsorted(B.bucket_of(keys, buckets), np.arange(buckets + 1))
        for bucket in np.flatnonzero(np.diff(cuts)):
            yield int(bucket), B.squeeze(keys[cuts[bucket]:cuts[bucket + 1]].astype(np.uint32))

    def end(block, replies):
        sets, begins = shingles(block, words)
        keys, which, here = np.unique(sets, return_inverse=True, return_counts=True)
        sizes = np.diff(np.searchsorted(B.bucket_of(keys, buckets), np.arange(buckets + 1)))
        elsewhere = np.concatenate([np.zeros(0, np.uint8), *(
            np.unpackbits(B.expand(replies[b])[0], count=sizes[b]) for b in sorted(replies))]).astype(bool)
        upto = np.concatenate([[0], np.cumsum((elsewhere | (here > 1))[which])])
        sizes, shared = np.diff(begins), np.diff(upto[begins])
        sums = np.concatenate([[np.uint64(0)], np.cumsum(B.mix(sets + np.uint64(1)))])
        node = B.mix(np.diff(sums[begins]) + sizes.astype(np.uint64)).view(np.int64)
        live = np.flatnonzero((sizes > 0) & (shared >= similarity * sizes))
        values = registers(sets, begins, live)
        where = np.full(sizes.size, -1)
        where[live] = np.arange(live.size)
        pick = lambda rows: [None if i < 0 else rows[i] for i in where]
        bands = _bands(values)
        return pa.table([
            B.id_array(block.ids), pa.array(sizes, pa.int64()), pa.array(node, pa.int64()), pa.array(shared, pa.int64()),
            pa.array(pick([v.tobytes() for v in values]), pa.binary()),
            pa.array([None if i < 0 else sets[begins[k]:begins[k + 1]].tobytes() for k, i in enumerate(where)], pa.binary()),
            pa.array(pick(list(bands)), pa.list_(pa.int64()))], names=[c.split()[0] for c in SKETCH_SCHEMA.split(", ")])

    packed = B.pack(docs, id_col, text_col, B.BLOCK_BYTES // 2)
    return B.finish(packed, B.answer(B.ask(packed, question), buckets, B.seen_elsewhere), end, SKETCH_SCHEMA)


def shingles(block: B.Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's distinct shingles, sorted, and where each document's begin (one more entry)."""
    found, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for part in block.parts():
        data, starts, ends, begins = B.words(part)
        keys = B.word_keys(data, starts, ends)
        many = np.diff(begins)
        doc = np.repeat(np.arange(many.size), many)
        left = begins[doc + 1] - np.arange(keys.size)  # words from here to the document's end
        shingle, wide = np.zeros(keys.size, np.uint64), np.append(keys, np.zeros(words, np.uint64))
        for i in range(words):
            shingle = np.where(left > i, B.mix(shingle * np.uint64(3) + wide[i:i + keys.size]), shingle)
        whole = (left >= words) | ((many[doc] < words) & (np.arange(keys.size) == begins[doc]))
        shingle, doc = shingle[whole], doc[whole]
        order = np.lexsort((shingle, doc))
        shingle, doc = shingle[order], doc[order]
        fresh = np.ones(doc.size, bool)
        fresh[1:] = (shingle[1:] != shingle[:-1]) | (doc[1:] != doc[:-1])
        found.append(shingle[fresh])
        sizes.append(np.bincount(doc[fresh], minlength=many.size))
    return np.concatenate(found), np.cumsum(np.concatenate(sizes))


def registers(sets: np.ndarray, begins: np.ndarray, live: np.ndarray) -> np.ndarray:
    """SetSketch registers of the documents ``live``, a row for each.

    An element gives every register an exponentially distributed value, in ascending order, so it is done
    as soon as its next value exceeds all of the document's registers.
    """
    sizes = np.diff(begins)[live]
    item = B.slices(sets, begins[live], begins[live + 1])
    doc = np.repeat(np.arange(live.size), sizes)
    least = np.full(live.size * REGISTERS, np.inf)
    value, turn = np.zeros(item.size), 0
    while item.size:
        chance = (B.mix(item + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)) >> np.uint64(11)) * 2.0 ** -53
        value -= np.log1p(-chance) / (REGISTERS - turn)
        register = (item + np.uint64(turn) * ((item >> np.uint64(32)) | np.uint64(1))) % np.uint64(REGISTERS)
        np.minimum.at(least, doc * REGISTERS + register.astype(np.int64), value)
        turn += 1
        if turn == REGISTERS:
            break
        on = value < least.reshape(-1, REGISTERS).max(1)[doc]
        item, doc, value = item[on], doc[on], value[on]
    return np.maximum(1 - np.log(least * SCALE) / np.log(BASE), 0).astype(np.uint16).reshape(-1, REGISTERS)


def _bands(values: np.ndarray) -> np.ndarray:
    many = REGISTERS // BAND
    bands = np.broadcast_to(np.arange(many, dtype=np.int64), (values.shape[0], many))
    for i in range(BAND):
        bands = bands << 14 | values[:, i:many * BAND:BAND]
    return bands


def _possible(similarity: float):
    """Whether two nodes' sizes and their numbers of shared shingles leave room for the similarity."""
    total = F.col("n_shingles") + F.col("n_shingles_b")
    return ((F.col("node") != F.col("node_b"))
            & (F.least("n_shared", "n_shared_b", "n_shingles", "n_shingles_b") * (1 + similarity) >= total * similarity))


def _overlaps(pairs: DataFrame, nodes: DataFrame, similarity: float | None = None) -> DataFrame:
    """How many shingles pairs (node, node_b) have in common: (a, b, size_a, size_b, common).

    With a similarity, pairs are left out whose sketches make it unlikely.
    """
    sets = nodes.select("node", "registers", "shingles")
    pairs = pairs.select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct()
    both = pairs.join(sets.toDF("a", "ra", "sa"), "a").join(sets.toDF("b", "rb", "sb"), "b")

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                column = lambda name, kind: [np.frombuffer(x, kind) for x in part.column(name).to_pylist()]
                left, right = column("sa", np.uint64), column("sb", np.uint64)
                sizes = [np.array([x.size for x in side], np.int64) for side in (left, right)]
                rows = np.arange(part.num_rows)
                if similarity:
                    rows = np.flatnonzero(plausible(np.array(column("ra", np.uint16)), np.array(column("rb", np.uint16)),
                                                    *sizes, similarity))
                common = [np.intersect1d(left[i], right[i], assume_unique=True).size for i in rows]
                yield pa.RecordBatch.from_arrays(
                    [part.column("a").take(pa.array(rows)), part.column("b").take(pa.array(rows)), pa.array(sizes[0][rows]),
                     pa.array(sizes[1][rows]), pa.array(common, pa.int64())], ["a", "b", "size_a", "size_b", "common"])

    return both.mapInArrow(run, "a long, b long, size_a long, size_b long, common long")


def plausible(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, similarity: float) -> np.ndarray:
    """Whether pairs of sketches may have the similarity: joint likelihood of which registers are larger, equal, smaller."""
    more, less = (left > right).sum(1)[:, None], (left < right).sum(1)[:, None]
    u = (n_left / (n_left + n_right))[:, None]
    most = np.minimum(u / (1 - u), (1 - u) / u)  # sets of these sizes are no more alike

    def likelihood(j):
        chance = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)
        p, q = chance(u - (1 - u) * j), chance(1 - u - u * j)
        return more * np.log(p) + less * np.log(q) + (REGISTERS - more - less) * np.log(np.maximum(1 - p - q, 1e-12))

    best = likelihood(np.linspace(0, 1, 65)[None, :] * most).max(1)
    allowed = likelihood(np.linspace(similarity, 1, 17)[None, :] * np.ones_like(most).clip(max=1)).max(1)
    return (most[:, 0] >= similarity - 1e-9) & (best - allowed < UNLIKELY)


def _staged(rows: DataFrame) -> DataFrame:
    """Write the rows to the shared folder and read them, so that nothing computes them again."""
    path = fresh_path(rows.sparkSession, "near-duplicates")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
