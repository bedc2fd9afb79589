"""Near-duplicate documents by SimHash: fingerprints that differ in at most four bits, found by balls that meet.

A fingerprint has a bit set if over half of the document's shingles have it set in their hashes. Two
fingerprints differ in at most 2r bits exactly if some value lies within r bits of both, so every fingerprint
stands for all its variants with up to r flipped bits, and those that share a variant are linked.

There are 2,081 variants for r = 2. They are dealt out by their leading bits, and a fingerprint goes once to
each bucket that holds any of its variants; the bucket forms them again from it. How many leading bits make
a bucket follows the number of fingerprints; a bucket that is still too large, as many close fingerprints
share their leading bits, is split by further bits until it fits. At the last bit a bucket is one variant.

Documents with the same fingerprint are one node, so copies cost nothing. Texts that are null or without words
have fingerprint zero and are linked like any others. A null id names a component only if no document in it
has an id. An empty table gives an empty result. Columns other than the two named ones are not looked at.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from skyops.llm.components import components
from skyops.session import staged

BITS = 64
MOST_VARIANTS = 1 << 20  # of a bucket, formed and sorted in memory
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def near_duplicates(docs: DataFrame, radius: int = 2, words: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row; components link fingerprints that differ in at most 2 * radius bits."""
    found = staged(fingerprints(docs, words, id_col, text_col))
    nodes = staged(found.groupBy("bits").agg(F.min("doc_id").alias("least")))
    roots = components(links(nodes.select("bits"), radius))
    least = nodes.join(roots, F.col("bits") == F.col("node"), "left").withColumn("root", F.coalesce("root", "bits"))
    named = least.groupBy("root").agg(F.min("least").alias("component_id"))
    return found.join(least.join(named, "root").select("bits", "component_id"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprints(docs: DataFrame, words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, bits) for every row, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py() or b"", words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "bits"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary")).mapInArrow(
        run, "doc_id long, bits long")


def fingerprint(text: bytes, words: int) -> int:
    total, many = np.zeros(BITS, np.int64), 0
    for hashes in shingle_hashes(text, words):
        total += bit_counts(hashes)
        many += hashes.size
    return int(np.packbits(total * 2 > many, bitorder="little").view(np.int64)[0])


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set: sums of up to 255 hashes count every eighth bit in a byte of its own."""
    padded = np.concatenate([hashes, np.zeros(-hashes.size % 255, np.uint64)]).reshape(-1, 255, 1)
    sums = (padded >> np.arange(8, dtype=np.uint64) & np.uint64(0x0101010101010101)).sum(1, dtype=np.uint64)
    return sums.view(np.uint8).reshape(-1, 8, 8).sum(0, dtype=np.int64).T.ravel()


def shingle_hashes(text: bytes, words: int, slab: int = 1 << 18) -> Iterator[np.ndarray]:
    """XXH64 (seed 42) of the shingles, repeats included, a stretch of text at a time; fewer words are one shingle."""
    from xxhash import xxh64_digest

    hashed = lambda shingles: np.frombuffer(b"".join([xxh64_digest(s, 42) for s in shingles]), ">u8").astype(np.uint64)
    at, last, any_yet = 0, [], False
    while at < len(text):
        cut = SPACE.search(text, at + slab)
        end = cut.start() if cut else len(text)
        last += text[at:end].lower().split()
        at = end
        if len(last) >= words:
            line = memoryview(b" ".join(last))
            ends = np.cumsum([len(w) + 1 for w in last]) - 1
            starts = [0, *(ends[:-1] + 1).tolist()]
            yield hashed(line[s:e] for s, e in zip(starts, ends[words - 1:].tolist()))
            last, any_yet = last[len(last) - words + 1:], True
    if last and not any_yet:
        yield hashed([b" ".join(last)])


def links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``bits`` within 2 * radius of each other, though not each pair of them."""
    variants = lambda free, left: sum(comb(free, i) for i in range(left + 1))
    expected = nodes.count() * variants(BITS, radius) / (MOST_VARIANTS / 2)
    depth = min(BITS, max(4, ceil(log2(max(expected, 1)))))
    found, buckets = None, _split(nodes.select("bits", F.lit(0).cast("long").alias("bucket"), F.lit(radius).alias("left")), 0, depth)
    while True:
        buckets = staged(buckets)
        left_to_size = F.element_at(F.array(*(F.lit(variants(BITS - depth, i)) for i in range(radius + 1))), F.col("left") + 1)
        large = buckets.groupBy("bucket").agg(F.sum(left_to_size).alias("variants")).where(F.col("variants") > MOST_VARIANTS)
        large = staged(large.select("bucket"))
        last = depth == BITS or large.isEmpty()
        fits = buckets if last else buckets.join(large, "bucket", "left_anti")
        met = fits.groupBy("bucket").applyInArrow(_meeting(depth, radius), "a long, b long")
        found = met if found is None else found.union(met)
        if last:
            return found
        deeper = min(BITS, depth + 6)
        buckets, depth = _split(buckets.join(large, "bucket", "left_semi"), depth, deeper), deeper


def _split(rows: DataFrame, depth: int, deeper: int) -> DataFrame:
    """Send the fingerprints of buckets of ``depth`` leading bits on to all buckets of ``deeper`` bits that hold variants."""
    radius = rows.select(F.max("left")).first()[0] or 0
    masks = [(0, 0)]
    for flips in range(1, radius + 1):
        masks += [(m | 1 << i, flips) for m, had in masks if had == flips - 1 for i in range(m.bit_length(), deeper - depth)]
    masks = F.array(*(F.struct(F.lit(m).cast("long").alias("mask"), F.lit(n).alias("flips")) for m, n in masks))
    width = deeper - depth
    own = F.shiftrightunsigned("bits", BITS - deeper).bitwiseAND((1 << width) - 1)
    return rows.withColumn("to", F.explode(masks)).where("to.flips <= left").select(
        "bits", (F.shiftleft("bucket", width) + own.bitwiseXOR(F.col("to.mask"))).alias("bucket"),
        (F.col("left") - F.col("to.flips")).alias("left"))


def _meeting(depth: int, radius: int):
    """Links between the fingerprints of a bucket that share a variant, as few as connect them."""

    def run(table: pa.Table) -> pa.Table:
        bits = table.column("bits").to_numpy().view(np.uint64)
        left = table.column("left").to_numpy()
        one = np.uint64(1) << np.arange(BITS - depth, dtype=np.uint64)
        keys, owners = [], []
        for budget in range(int(left.max()) + 1):  # variants that flip as many of the free bits
            flips = _flips(one, budget)
            who = np.flatnonzero(left >= budget)
            keys.append((bits[who, None] ^ flips).ravel())
            owners.append(np.repeat(who.astype(np.uint32), flips.size))
        keys, owners = np.concatenate(keys), np.concatenate(owners)
        if depth:  # flipped leading bits are those of the bucket
            keys &= np.uint64((1 << BITS - depth) - 1)
        order = np.argsort(keys)
        keys, owners = keys[order], owners[order]
        same = np.flatnonzero(keys[1:] == keys[:-1])
        pairs = np.unique(owners[same].astype(np.int64) * bits.size + owners[same + 1])
        a, b = np.divmod(pairs, bits.size)
        near = np.bitwise_count(bits[a] ^ bits[b]) <= 2 * radius
        root = _roots(bits.size, a[near], b[near])
        moved = np.flatnonzero(root != np.arange(bits.size))
        signed = bits.view(np.int64)
        return pa.table({"a": signed[moved], "b": signed[root[moved]]})

    return run


def _flips(one: np.ndarray, many: int) -> np.ndarray:
    """All values with ``many`` of the bits ``one``."""
    flips, top = np.zeros(1, np.uint64), np.zeros(1, np.int64)
    for _ in range(many):
        place = np.arange(one.size)
        wider, at = np.nonzero(place >= top[:, None])
        flips, top = flips[wider] | one[at], at + 1
    return flips


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the least node that the links a-b connect it with."""
    root = np.arange(size)
    while a.size:
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root
