"""Texts in blocks, and the exchange by which blocks ask the whole corpus about what they hold.

Several operators need the same two moves: cut every text into many small things (words, n-grams,
string fingerprints), and learn something about each that depends on all texts. One Spark row per
small thing would cost hundreds of bytes of shuffle for every few bytes of text. Here a row is a
block of some megabytes of text, and a block asks about its distinct things in one packed message
per bucket of the key space:

    blocks --ask--> (bucket, block, message) --answer--> (block, bucket, message) --finish--> rows

Every block names a thing once however often it holds it, so a hot key costs one entry per block.
Buckets are dealt one to a task, and their number follows ``spark.sql.shuffle.partitions``; that
setting should follow the size of the data, as for any shuffle.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from skyops.session import work_root

BLOCK_BYTES = 2 << 20
NO_ID = np.iinfo(np.int64).max  # stands for a null id, which is larger than every other id

BLOCK_SCHEMA = "block long, ids binary, ends binary, body binary"
ASK_SCHEMA = "bucket int, block long, ask binary"
ANSWER_SCHEMA = "block long, bucket int, answer binary"


def parallelism(spark: SparkSession) -> int:
    """How many buckets an exchange uses: one for each shuffle partition."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def computed(rows: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared checkpoint folder."""
    work_root(rows.sparkSession)
    return rows.checkpoint()


def small_side(rows: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Rows for one side of a join, computed once: broadcast if there are at most so many, else joined by shuffle."""
    rows = computed(rows)
    return F.broadcast(rows) if rows.count() <= most else rows


def squeeze(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed message; ``expand`` gives them back."""
    parts = [np.ascontiguousarray(a) for a in arrays]
    head = json.dumps([(p.dtype.str, p.size) for p in parts]).encode()
    return zstandard.ZstdCompressor(1).compress(
        b"".join([len(head).to_bytes(4, "little"), head, *(p.tobytes() for p in parts)]))


def expand(message: bytes) -> list[np.ndarray]:
    raw = zstandard.ZstdDecompressor().decompress(message)
    at = 4 + int.from_bytes(raw[:4], "little")
    out = []
    for kind, size in json.loads(raw[4:at]):
        out.append(np.frombuffer(raw, kind, size, at))
        at += size * np.dtype(kind).itemsize
    return out


class Block:
    """Some documents: ``ids`` and their UTF-8 bytes, text i at ``starts[i]:ends[i]`` of ``data``."""

    def __init__(self, block: int, ids: np.ndarray, ends: np.ndarray, data: bytes):
        self.block, self.ids, self.ends, self.data = block, ids, ends, data
        self.starts = np.concatenate([np.zeros(1, np.int64), ends[:-1]])[: ends.size]

    @property
    def bytes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def parts(self, size: int = 1 << 18) -> Iterator[Block]:
        """The same documents in smaller blocks, whose working arrays stay small."""
        first = 0
        while first < self.ids.size:
            base = int(self.starts[first])
            last = max(first + 1, int(np.searchsorted(self.ends, base + size, "right")))
            yield Block(self.block, self.ids[first:last], self.ends[first:last] - base,
                        self.data[base:int(self.ends[last - 1])])
            first = last


def unpack(row: dict) -> Block:
    return Block(row["block"], np.frombuffer(row["ids"], np.int64), np.frombuffer(row["ends"], np.int64),
                 zstandard.ZstdDecompressor().decompress(row["body"]))


def in_blocks(batches: Iterator[pa.RecordBatch], block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of the rows (id, text as binary) that a task reads; a text longer than a block is one of its own."""
    for batch in batches:
        ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False).astype(np.int64)
        texts = batch.column(1).fill_null(b"")
        ends = np.cumsum(pa.compute.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < ids.size:
            base = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, base + block_bytes, "right")))
            yield Block(0, ids[first:last], ends[first:last] - base, b"".join(texts.slice(first, last - first).to_pylist()))
            first = last


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group the texts into blocks, spread over the shuffle partitions by block.

    A null text counts as empty and a null id as the largest id. All passes over the blocks read this one
    shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        for number, block in enumerate(in_blocks(batches, block_bytes), TaskContext.get().partitionId() << 32):
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([number], pa.int64()), "ids": [block.ids.tobytes()], "ends": [block.ends.tobytes()],
                "body": [zstandard.ZstdCompressor(3).compress(block.data)]})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(run, BLOCK_SCHEMA).repartition("block")


def ask(blocks: DataFrame, question: Callable[[Block], Iterator[tuple[int, bytes]]]) -> DataFrame:
    """Send what ``question`` yields for each block, (bucket, message), to the buckets."""

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                block = unpack(batch.slice(i, 1).to_pylist()[0])
                yield asks_of(block.block, question(block))

    return blocks.mapInArrow(run, ASK_SCHEMA)


def asks_of(block: int, messages) -> pa.RecordBatch:
    messages = list(messages)
    return pa.RecordBatch.from_arrays(
        [pa.array([b for b, _ in messages], pa.int32()), pa.array([block] * len(messages), pa.int64()),
         pa.array([m for _, m in messages], pa.binary())], ["bucket", "block", "ask"])


def answer(asks: DataFrame, buckets: int, reply: Callable[[list[bytes]], Iterable[bytes]]) -> DataFrame:
    """Answer all messages of a bucket at once: ``reply`` gives one answer to each, in order of their blocks.

    The answers are dealt out by block once, for every ``finish`` that uses them.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")  # so that a repeated task gives the same answers
        answers = list(reply(table.column("ask").to_pylist()))
        return pa.table([table.column("block"), table.column("bucket"), pa.array(answers, pa.binary())],
                        names=["block", "bucket", "answer"])

    return asks.repartitionById(buckets, "bucket").groupBy("bucket").applyInArrow(
        run, ANSWER_SCHEMA).repartition("block")


def finish(blocks: DataFrame, answers: DataFrame, end: Callable[[Block, dict[int, bytes]], pa.Table],
           schema: str) -> DataFrame:
    """Bring the answers back to their blocks; ``end`` turns a block and {bucket: answer} into rows."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        replies = dict(zip(right.column("bucket").to_pylist(), right.column("answer").to_pylist()))
        return end(unpack(left.to_pylist()[0]), replies)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)


def id_array(ids: np.ndarray) -> pa.Array:
    """Ids as an Arrow column, null where the document has none."""
    return pa.array(ids, pa.int64(), mask=ids == NO_ID)


def binaries(data: bytes, upto: np.ndarray) -> pa.Array:
    """Binary values, the i-th from upto[i] to upto[i + 1] of ``data``."""
    return pa.Array.from_buffers(pa.large_binary(), upto.size - 1, [
        None, pa.py_buffer(upto.astype(np.int64).tobytes()), pa.py_buffer(data)]).cast(pa.binary())


def seen_elsewhere(messages: list[bytes]) -> list[bytes]:
    """Reply for ``answer``: for each key of each block, whether another block has it too."""
    parts = [expand(m)[0] for m in messages]
    _, which, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    more = np.split(counts[which] > 1, np.cumsum([p.size for p in parts])[:-1])
    return [squeeze(np.packbits(m)) for m in more]


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The part of the key space that hashed keys lie in; sorted keys are in order of their buckets."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


# Hashing of substrings. The hash of bytes s:e is a polynomial in them, taken from running sums, so
# that any number of substrings of a text costs a few array operations.

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: np.uint64, size: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or have.size < size:
        have = np.full((size >> 18) + 1 << 18, base, np.uint64)
        have[0] = 1
        np.cumprod(have, out=have)
        if size <= 1 << 19:  # what a part of a block needs; larger ones would stay in every idle Python worker
            _powers[name] = have
    return have[:size]


def running_hash(data: np.ndarray) -> np.ndarray:
    """Running sums over the bytes, one longer than they are; for ``hash_of``."""
    out = np.zeros(data.size + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power("up", _ODD, data.size), out=out[1:])
    return out


def hash_of(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the substrings starts:ends."""
    down = _power("down", _ODD_INVERSE, sums.size)
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, long: int = 64) -> np.ndarray:
    """64-bit keys of the words starts:ends.

    Long words can be written so that their sums agree, whatever the constants, so they get a real digest.
    """
    keys = hash_of(running_hash(data), starts, ends)
    for i in np.flatnonzero(ends - starts >= long):
        keys[i] = int.from_bytes(hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest())
    return keys


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all of their bits (one to one)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def words(block: Block, separates: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased (A-Z) bytes, starts and ends of the words, and where each text's words begin.

    Words lie between bytes that separate, ASCII white space by default. The last array has one more entry than
    the block has texts.
    """
    data = _LOWER[block.bytes]
    inside = ~separates[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    cut = block.starts[(block.starts > 0) & (block.starts < data.size)]  # a text's end also ends a word
    begins[cut] = inside[cut]
    stops[cut - 1] = inside[cut - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return data, starts, ends, np.searchsorted(starts, np.append(block.starts, data.size))


def slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes (or items) of starts:ends, one slice after the other."""
    sizes = ends - starts
    stops = np.cumsum(sizes)
    return data[np.repeat(starts - stops + sizes, sizes) + np.arange(stops[-1] if stops.size else 0)]


def narrow(x: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest unsigned type that holds them."""
    return x.astype(np.min_scalar_type(int(x.max()) if x.size else 0))
