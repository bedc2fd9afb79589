"""Byte-level BPE over a corpus: every distinct word is encoded once, wherever it occurs.

Texts are split into pre-tokens. The distinct ones of each block of text go to buckets by hash; a
bucket encodes each of its distinct words once and sends the ids back, and the block puts them
together by position. Decoding looks every id up in the table of token bytes, whose size the
vocabulary fixes, so it is broadcast.

Null texts count as empty and have no tokens. A null id stays null. Repeated rows are encoded like
any other. Bytes that are not UTF-8 are read as U+FFFD. Columns other than the two named ones are
not looked at.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from skyops.llm import blocks as B

OTHER, LETTER, NUMBER, SPACE = range(4)
ENCODED_SCHEMA = "doc_id long, n_tokens long, ids binary"


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: (doc_id, n_tokens, ids), ids as little-endian unsigned 32-bit integers.

    ``ranks`` is the content of a .tiktoken file: a base64 token and its rank on each line.
    """
    return _encode(docs, ranks, id_col, text_col, lambda table, _: table, ENCODED_SCHEMA)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add the column ``decoded``, the bytes that each row's ``ids`` stand for."""
    content = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        for batch in batches:
            yield from with_decoded(pa.Table.from_batches([batch]), content.value).to_batches()

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))


def encode_and_decode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Every text's token count, and the SHA-256 of its ids and of the bytes decoded from them.

    Decodes where the ids are put together, which saves a Python process for each task.
    """
    both = _encode(docs, ranks, "doc_id", "text", with_decoded, ENCODED_SCHEMA + ", decoded binary")
    return both.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def with_decoded(table: pa.Table, ranks: bytes) -> pa.Table:
    """Join the ids of each row with the table of token bytes."""
    tokens, stops = _token_bytes(ranks)
    ids = table.column("ids")
    sizes = pa.compute.fill_null(pa.compute.binary_length(ids), 0).to_numpy() // 4
    flat = np.frombuffer(b"".join(x or b"" for x in ids.to_pylist()), "<u4")
    data = B.slices(tokens, stops[flat], stops[flat + 1])
    lengths = np.concatenate([[0], np.cumsum(stops[flat + 1] - stops[flat])])
    upto = lengths[np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)]
    return table.append_column("decoded", B.binaries(data.tobytes(), upto))


def _encode(docs, ranks, id_col, text_col, after, schema) -> DataFrame:
    spark = docs.sparkSession
    buckets = B.parallelism(spark)
    content = spark.sparkContext.broadcast(ranks)

    def question(block):
        block = utf8(block)
        starts, ends, keys, _ = hashed_pretokens(block)
        keys, first = np.unique(keys, return_index=True)
        starts, ends = starts[first], ends[first]
        cuts = np.searchsorted(B.bucket_of(keys, buckets), np.arange(buckets + 1))
        for bucket in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[bucket], cuts[bucket + 1])
            yield int(bucket), B.squeeze(B.narrow(ends[part] - starts[part]),
                                         B.slices(block.bytes, starts[part], ends[part]))

    def reply(messages):
        parts = [B.expand(m) for m in messages]
        sizes = np.concatenate([p[0].astype(np.int64) for p in parts])
        data = np.concatenate([p[1] for p in parts])
        ends = np.cumsum(sizes)
        raw, encoder, known = data.tobytes(), _encoder(content.value), {}  # by the words' bytes, not their keys
        which = np.fromiter((known.setdefault(raw[s:e], len(known)) for s, e in zip((ends - sizes).tolist(), ends.tolist())),
                            np.int64, ends.size)
        tokens = [encoder.encode_ordinary(word.decode()) for word in known]
        counts = np.fromiter(map(len, tokens), np.int64, len(tokens))
        ids = np.fromiter((t for word in tokens for t in word), np.uint32, int(counts.sum()))
        stops, at = np.cumsum(counts), 0
        for p in parts:
            mine = which[at:at + p[0].size]
            at += p[0].size
            yield B.squeeze(B.narrow(counts[mine]), B.narrow(B.slices(ids, (stops - counts)[mine], stops[mine])))

    def end(block, replies):
        _, _, keys, begins = hashed_pretokens(utf8(block))
        keys, which = np.unique(keys, return_inverse=True)
        parts = [B.expand(replies[b]) for b in sorted(replies)]
        counts = np.concatenate([p[0].astype(np.int64) for p in parts] or [np.zeros(0, np.int64)])
        if counts.size != keys.size:
            raise RuntimeError("the answers do not fit the block's words: was its input read twice with other rows?")
        ids = np.concatenate([p[1].astype("<u4") for p in parts] or [np.zeros(0, "<u4")])
        stops = np.cumsum(counts)
        upto = np.concatenate([[0], np.cumsum(counts[which])])[begins]
        ids = B.slices(ids, (stops - counts)[which], stops[which])
        return after(pa.table([B.id_array(block.ids), pa.array(np.diff(upto), pa.int64()),
                               B.binaries(ids.tobytes(), 4 * upto)], names=["doc_id", "n_tokens", "ids"]), content.value)

    packed = B.pack(docs, id_col, text_col)
    return B.finish(packed, B.answer(B.ask(packed, question), buckets, reply), end, schema)


def read_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


@lru_cache(2)
def _encoder(content: bytes):
    import tiktoken

    return tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=read_ranks(content), special_tokens={})


@lru_cache(2)
def _token_bytes(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in the order of their ids, and where each begins."""
    ranks = read_ranks(content)
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in tokens])])


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    import regex

    out = np.zeros(0x110000, np.uint8)
    for first, last in ((0, 0xD800), (0xE000, 0x110000)):  # all but surrogates
        text = "".join(map(chr, range(first, last)))
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
            for m in regex.finditer(pattern, text):
                out[first + m.start():first + m.end()] = kind
    return out


def utf8(block: B.Block) -> B.Block:
    """The block with U+FFFD in place of bytes that are not UTF-8."""
    try:
        block.data.decode()
        return block
    except UnicodeDecodeError:
        texts = [block.data[s:e].decode(errors="replace").encode() for s, e in zip(block.starts, block.ends)]
        return B.Block(block.block, block.ids, np.cumsum([len(t) for t in texts]), b"".join(texts))


def hashed_pretokens(block: B.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of all pre-tokens, and where each text's begin (one entry more than texts)."""
    found, base, count = [], 0, 0
    for part in block.parts():
        starts, ends, begins = pretokens(part)
        keys = B.word_keys(part.bytes, starts, ends)
        found.append((starts + base, ends + base, keys, begins[:-1] + count))
        base += len(part.data)
        count += starts.size
    found.append((np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.array([count])))
    return tuple(np.concatenate(x) for x in zip(*found))


def pretokens(block: B.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the pre-tokens, and where each text's begin (one entry more than texts).

    The same pieces as matches of
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``, found for the whole
    block at once from where the class of character changes.
    """
    data, text = block.bytes, block.data.decode()
    starts = np.append(block.starts, data.size)
    if not data.size:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(starts.size, np.int64)
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of each character
    kind = _classes()[code]
    begins = np.zeros(code.size + 4, bool)  # with room to look ahead
    texts = np.searchsorted(at, starts)
    begins[texts] = True
    fresh = begins.copy()
    begins[1:code.size] |= kind[1:] != kind[:-1]
    # The last white space before a word is a piece of its own, or part of the word if it is a blank.
    after = np.flatnonzero(begins[1:code.size] & ~fresh[1:code.size] & (kind[:-1] == SPACE)) + 1
    begins[after - 1] = True
    begins[after[code[after - 1] == 0x20]] = False
    # Contractions, where a piece would start at the apostrophe.
    ahead = np.concatenate([code, np.zeros(3, np.uint32)])
    mark = np.flatnonzero(begins[:code.size] & (code == 0x27))
    one, two = ahead[mark + 1], ahead[mark + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & ~fresh[mark + 1]
    long = np.zeros(mark.size, bool)
    for pair in ("re", "ve", "ll"):
        long |= (one == ord(pair[0])) & (two == ord(pair[1]))
    long &= ~fresh[mark + 1] & ~fresh[mark + 2]
    begins[mark[short | long] + 1] = False
    begins[mark[short] + 2] = True
    begins[mark[long] + 3] = True
    first = np.flatnonzero(begins[:code.size])
    return at[first], np.append(at[first[1:]], data.size), np.searchsorted(first, texts)
