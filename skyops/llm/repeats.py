"""Remove byte strings that an earlier document already holds, by sorting suffixes.

A byte goes if any string of ``length`` bytes that covers it also starts in a document with a smaller
id. Sorting all suffixes of a corpus would ship each byte ``length`` times, so the work is split by
anchors: the anchor of a string is the least hash among its shorter substrings, so equal strings have
equal anchors, and neighbouring strings mostly share theirs.

1. Blocks of text name their anchors; anchors of one document only are dropped. No repeat is lost.
2. For the rest, the pieces of text whose strings share an anchor go to that anchor's bucket, each
   distinct piece once per block with the smallest id that holds it.
3. A bucket sorts the suffixes of its pieces in two stages: only those smaller than their successors
   are compared; scanning the buckets of first characters in order then places all others behind
   their successors. Neighbours with a common prefix of ``length`` are the same string, whose smallest
   id is the answer for every place it occurs.

Null texts count as empty. A null id counts as the largest id. Documents that share an id take nothing
from each other, so repeated rows stay whole. Strings never cross documents, and they are judged on
the input, not on what is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from skyops.llm import blocks as B

STEP = 1 << 17
RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): what is left of each text, and how much went in how many runs.

    ``kept`` is binary, since a repeat may end within a character.
    """
    buckets = 2 * B.parallelism(docs.sparkSession)  # a bucket's suffixes take many times the room of its message

    def name_anchors(block):
        keys = np.unique(Runs(block, length).keys)
        cuts = np.searchsorted(B.bucket_of(keys, buckets), np.arange(buckets + 1))
        for bucket in np.flatnonzero(np.diff(cuts)):
            yield int(bucket), B.squeeze(keys[cuts[bucket]:cuts[bucket + 1]].astype(np.uint32))

    def send_pieces(block, replies):
        runs = Runs(block, length)
        runs.keep_shared(replies, buckets)
        return pa.Table.from_batches([B.asks_of(block.block, runs.messages(buckets))])

    def end(block, replies):
        runs = Runs(block, length)
        runs.keep_shared({b: r for b, r in replies.items() if b < buckets}, buckets)
        return runs.cut({b - buckets: r for b, r in replies.items() if b >= buckets}, buckets)

    packed = B.pack(docs, id_col, text_col, B.BLOCK_BYTES // 2)
    shared = B.answer(B.ask(packed, name_anchors), buckets, B.seen_elsewhere)
    pieces = B.finish(packed, shared, send_pieces, B.ASK_SCHEMA)
    first = B.answer(pieces, buckets, lambda messages: _first_holders(messages, length))
    both = shared.unionByName(first.withColumn("bucket", F.col("bucket") + buckets))
    return B.finish(packed, both, end, RESULT_SCHEMA)


def repeats_report(docs: DataFrame) -> DataFrame:
    """``remove_repeats`` with a digest in place of the bytes that are left."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))


class Runs:
    """A block's strings of ``length`` bytes, in runs of neighbours with the same anchor.

    The texts lie in ``data`` with ``length`` + 1 zeros after each. Run i holds the strings that start at
    first[i] to last[i] of document doc[i].
    """

    def __init__(self, block: B.Block, length: int):
        self.block, self.length = block, length
        sizes, gap = block.ends - block.starts, length + 1
        self.starts = block.starts + gap * np.arange(sizes.size)
        self.data = np.zeros(len(block.data) + gap * sizes.size + gap, np.uint8)
        self.text = np.repeat(np.tile([True, False], sizes.size), np.ravel(np.column_stack([sizes, np.full_like(sizes, gap)])))
        self.data[:self.text.size][self.text] = block.bytes
        whole = np.maximum(sizes - length + 1, 0)
        holds = np.repeat(np.tile([True, False], sizes.size), np.ravel(np.column_stack([whole, sizes - whole + gap])))
        short = (length + 6) // 2
        found, last = [], np.uint64(0)
        for at in range(0, holds.size, STEP):
            valid = holds[at:at + STEP]
            anchors = _anchors(self.data[at:at + STEP + length], short, length)[:valid.size]
            before = np.concatenate([[last], anchors[:-1]])
            was = np.concatenate([[at > 0 and holds[at - 1]], valid[:-1]])
            fresh = np.flatnonzero(valid & (~was | (anchors != before)))
            found.append((fresh + at, anchors[fresh]))
            last = anchors[-1] if anchors.size else last
        self.first = np.concatenate([f[0] for f in found] or [np.zeros(0, np.int64)])
        self.keys = B.mix(np.concatenate([f[1] for f in found] or [np.zeros(0, np.uint64)]))
        self.doc = np.searchsorted(self.starts, self.first, "right") - 1
        stop = self.starts[self.doc] + whole[self.doc] - 1
        following = np.append(self.first[1:], holds.size) - 1
        self.last = np.minimum(following, stop)

    def keep_shared(self, replies: dict[int, bytes], buckets: int) -> None:
        """Keep the runs whose anchor occurs in more than one document."""
        keys, which = np.unique(self.keys, return_inverse=True)
        sizes = np.diff(np.searchsorted(B.bucket_of(keys, buckets), np.arange(buckets + 1)))
        shared = np.concatenate([np.zeros(0, np.uint8), *(
            np.unpackbits(B.expand(replies[b])[0], count=sizes[b]) for b in sorted(replies))]).astype(bool)
        low, high = np.full(keys.size, self.starts.size), np.zeros(keys.size, np.int64)
        np.minimum.at(low, which, self.doc)
        np.maximum.at(high, which, self.doc)
        shared |= low < high
        keep = shared[which]
        self.first, self.last, self.keys, self.doc = (x[keep] for x in (self.first, self.last, self.keys, self.doc))

    def _pieces(self, buckets: int):
        """First place of each distinct piece, in order of its bucket; which of them each run is; all runs' ends."""
        data, length = self.data, self.length
        change = np.flatnonzero(data[1:] != data[:-1])
        ups = np.append(data[change] < data[change + 1], True)  # a suffix is smaller than its successor up to such a change
        change = np.append(change, data.size)
        at = np.searchsorted(change, self.last)
        up = np.flatnonzero(ups)
        up = up[np.searchsorted(up, at)]
        end = np.where(up == at, self.last, change[up - 1] + 1) + length
        hashes = B.hash_of(B.running_hash(data), self.first, end) + (self.last - self.first).astype(np.uint64)
        _, place, which = np.unique(hashes, return_index=True, return_inverse=True)
        order = np.argsort(B.bucket_of(self.keys[place], buckets), kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(order.size)
        return place[order], rank[which], end

    def messages(self, buckets: int):
        """Each bucket's distinct pieces: sizes, numbers of strings, smallest ids that hold them, bytes."""
        place, which, end = self._pieces(buckets)
        holder = np.full(place.size, B.NO_ID)
        np.minimum.at(holder, which, self.block.ids[self.doc])
        cuts = np.searchsorted(B.bucket_of(self.keys[place], buckets), np.arange(buckets + 1))
        for bucket in np.flatnonzero(np.diff(cuts)):
            p = place[cuts[bucket]:cuts[bucket + 1]]
            yield int(bucket), B.squeeze(B.narrow(end[p] - self.first[p]), B.narrow(self.last[p] - self.first[p] + 1),
                                         holder[cuts[bucket]:cuts[bucket + 1]], B.slices(self.data, self.first[p], end[p]))

    def cut(self, replies: dict[int, bytes], buckets: int) -> pa.Table:
        """The result rows, given for each distinct piece which smallest ids hold its strings."""
        _, which, _ = self._pieces(buckets)
        parts = [B.expand(replies[b]) for b in sorted(replies)] or [[np.zeros(0, np.int64)] * 3]
        counts, sizes, holders = (np.concatenate([p[i] for p in parts]).astype(np.int64) for i in range(3))
        stop = np.cumsum(counts)
        many = counts[which]
        sizes, holders = (B.slices(x, (stop - counts)[which], stop[which]) for x in (sizes, holders))
        strings = self.last - self.first + 1
        start = np.cumsum(sizes) - sizes + np.repeat(self.first - np.cumsum(strings) + strings, many)
        earlier = holders < np.repeat(self.block.ids[self.doc], many)
        change = np.zeros(self.text.size + 1, np.int32)
        np.add.at(change, start[earlier], 1)
        np.add.at(change, start[earlier] + sizes[earlier] - 1 + self.length, -1)
        gone = np.cumsum(change[:-1]) > 0
        ends = self.starts + self.block.ends - self.block.starts
        upto = np.concatenate([[0], np.cumsum(self.text & ~gone)])
        runs = np.concatenate([[0], np.cumsum(gone & ~np.concatenate([[False], gone[:-1]]))])
        kept = upto[ends] - upto[self.starts]
        offsets = np.concatenate([[0], np.cumsum(kept)]).astype(np.int64)
        left = self.data[:self.text.size][self.text & ~gone].tobytes()
        return pa.table([
            B.id_array(self.block.ids), pa.array(ends - self.starts, pa.int64()),
            pa.array(ends - self.starts - kept, pa.int64()), pa.array(runs[ends] - runs[self.starts], pa.int64()),
            B.binaries(left, offsets)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _anchors(data: np.ndarray, short: int, length: int) -> np.ndarray:
    """For each string of ``length`` bytes, the least hash of the strings of ``short`` bytes in it."""
    if data.size < length:
        return np.zeros(0, np.uint64)
    sums, start = B.running_hash(data), np.arange(data.size - short + 1)
    least = B.hash_of(sums, start, start + short)
    width, have = length - short + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return least


def _first_holders(messages: list[bytes], length: int) -> list[bytes]:
    """For each piece of each message, the smallest ids that hold its strings, as runs of equal ids."""
    parts = [B.expand(m) for m in messages]
    sizes, strings, holders = (np.concatenate([p[i] for p in parts]).astype(np.int64) for i in range(3))
    data = np.concatenate([p[3] for p in parts])
    ends = np.cumsum(sizes)
    hashes = B.hash_of(B.running_hash(data), ends - sizes, ends) + strings.astype(np.uint64)
    _, place, which = np.unique(hashes, return_index=True, return_inverse=True)
    holder = np.full(place.size, B.NO_ID)
    np.minimum.at(holder, which, holders)
    data = B.slices(data, (ends - sizes)[place], ends[place])
    sizes, strings = sizes[place], strings[place]
    order, piece, counted = sorted_suffixes(data, sizes, strings, length)
    first = np.concatenate([[True], ~same_strings(data, order[1:], order[:-1], length)]) if order.size else np.zeros(0, bool)
    least = np.minimum.reduceat(np.where(counted, holder[piece], B.NO_ID), np.flatnonzero(first)) if order.size else holder
    smallest = np.full(data.size, B.NO_ID)
    smallest[order] = least[np.cumsum(first) - 1]
    # Runs of equal ids along each piece's strings.
    begin = np.cumsum(sizes) - sizes
    smallest = B.slices(smallest, begin, begin + strings)
    heads = np.cumsum(strings) - strings
    fresh = np.concatenate([[True], smallest[1:] != smallest[:-1]])
    fresh[heads] = True
    runs = np.flatnonzero(fresh)
    lengths, values = np.diff(np.append(runs, smallest.size)), smallest[runs]
    low = np.searchsorted(runs, heads)
    high = np.append(low[1:], runs.size)
    at = 0
    for p in parts:
        mine = which[at:at + p[0].size]
        at += p[0].size
        yield B.squeeze(B.narrow((high - low)[mine]), B.narrow(B.slices(lengths, low[mine], high[mine])),
                        B.slices(values, low[mine], high[mine]))


def sorted_suffixes(data: np.ndarray, sizes: np.ndarray, strings: np.ndarray, length: int):
    """Sort the suffixes of pieces by their first ``length`` bytes, in two stages.

    ``data`` holds the pieces, of ``sizes`` bytes; each has a suffix at every place with ``length`` bytes
    ahead, and its last suffix is smaller than its successor. Returns the suffixes' places in order, their
    pieces, and whether each is one of the piece's first ``strings``.
    """
    begin = np.cumsum(sizes) - sizes
    many = sizes - length + 1
    small_ints = np.int32 if data.size < 1 << 31 else np.int64
    place = np.repeat((begin - np.cumsum(many) + many).astype(small_ints), many)
    place += np.arange(place.size, dtype=small_ints)
    piece = np.repeat(np.arange(sizes.size, dtype=small_ints), many)
    head = data[place]
    # Stage one: which suffixes are smaller than their successors, and those in order.
    ending = np.zeros(place.size, bool)
    ending[np.cumsum(many) - 1] = True
    following = np.append(head[1:], 0)
    decided = np.where(ending | (head != following), np.arange(place.size, dtype=small_ints), small_ints(place.size))
    decided = np.minimum.accumulate(decided[::-1])[::-1]
    small = (ending | (head < following))[decided]
    starting = np.concatenate([[True], ending[:-1]]) if place.size else ending
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []

    def predecessors(of: np.ndarray) -> np.ndarray:
        """The larger suffixes that start one place before these."""
        before = of[~starting[of]] - 1
        return before[~small[before]]

    # Stage two: scan the buckets of first bytes; what stands in one puts its predecessors behind it in theirs.
    by_head = np.argsort(head, kind="stable")
    bounds = np.searchsorted(head[by_head], np.arange(257))
    for byte in range(256):
        bucket = by_head[bounds[byte]:bounds[byte + 1]]
        if not bucket.size:
            continue
        done, fresh = [], np.concatenate([np.zeros(0, np.int64), *induced[byte]])
        while fresh.size:
            done.append(fresh)
            fresh = predecessors(fresh)
            fresh = fresh[head[fresh] == byte]
        direct = bucket[small[bucket]]
        keys = np.ascontiguousarray(windows[place[direct]]).view(f"S{length}").ravel()
        done.append(direct[np.argsort(keys)])
        full = np.concatenate(done)
        order.append(full)
        ahead = predecessors(full)
        ahead = ahead[head[ahead] > byte]
        ahead = ahead[np.argsort(head[ahead], kind="stable")]
        cuts = np.searchsorted(head[ahead], np.arange(257))
        for other in np.unique(head[ahead]):
            induced[other].append(ahead[cuts[other]:cuts[other + 1]])
        induced[byte] = []
    order = np.concatenate(order) if order else np.zeros(0, np.int64)
    counted = place - begin[piece] < strings[piece]
    return place[order], piece[order], counted[order]


def same_strings(data: np.ndarray, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """Whether the common prefix of two suffixes reaches ``length`` bytes, for each pair of places."""
    size = min(8, length)
    chunk = np.lib.stride_tricks.sliding_window_view(data, size)
    same = np.ones(left.size, bool)
    for at in [*range(0, length - size, size), length - size]:
        live = np.flatnonzero(same)
        same[live] = (chunk[left[live] + at] == chunk[right[live] + at]).all(1)
    return same
