"""Write web pages as WARC archives, the same bytes on every run, and read them back.

Pages are dealt to shards by ranges of (id, digest, url), cut so that shards hold about as many bytes, and
sorted within them. A shard's task rolls to the next file once a file has reached its compressed size. Every record
is a gzip member of its own, with headers and SHA-1 digests made from the payload. A file gets its final
name only when it is complete, and the manifest, written last, lists the files that belong to the archive;
a repeated task writes the same bytes under the same name.

Of pages with equal payloads of at least ``least_bytes`` the one with the smallest id is stored, and the others
become revisit records that refer to it. A null payload counts as empty, a null url as none. Pages with a
null id are always stored. Pages that share an id are all written, and each
is a revisit only if its own payload was stored before.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from skyops.llm.blocks import parallelism
from skyops.session import staged

SAMPLED = 100  # keys for each shard that ranges are cut by
KEY = ["id", "digest", "url"]
MANIFEST_SCHEMA = "file string, records long, bytes long"
RECORD_SCHEMA = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
NAMESPACE = uuid.UUID(int=0)


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, file_bytes: int = 128 << 20,
                  date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html") -> None:
    """Write the pages as .warc.gz files and a manifest into a new folder, which all executors can reach."""
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    size = F.octet_length("payload").cast("long")
    ids = staged(rows.select(*KEY, size.alias("size")))
    first = ids.where(F.col("size") >= least_bytes).groupBy("digest", "size").agg(
        F.min("id").alias("first"), F.count("*").alias("many")).where("many > 1")
    revisits = ids.join(first, ["digest", "size"]).where("id != first").select(
        *KEY, F.col("first").alias("refers_to")).distinct()
    # One shuffle brings each page and what is known about it together.
    both = revisits.select(*KEY, F.lit(0).alias("kind"), "refers_to", F.lit(b"").alias("payload")).union(
        rows.select(*KEY, F.lit(1).alias("kind"), F.lit(None).cast("long"), "payload"))
    shards = parallelism(pages.sparkSession)
    dealt = both.withColumn("shard", _shard(ids, shards)).repartitionById(
        shards, "shard").sortWithinPartitions(*KEY, "kind")

    def write(batches):
        files, revisit, refers_to = None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                page = [row[c] for c in KEY]
                if row["kind"] == 0:
                    revisit, refers_to = page, row["refers_to"]
                    continue
                files = files or _Files(folder, row["shard"], file_bytes, date)
                files.add(row["id"], row["url"], row["payload"], refers_to if page == revisit else None)
        if files:
            files.close()
            yield pa.RecordBatch.from_pylist(files.written, pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    pafs.FileSystem.from_uri(folder)[0].create_dir(_path(folder))
    dealt.mapInArrow(write, MANIFEST_SCHEMA).write.json(f"{folder}/manifest")


def _shard(ids: DataFrame, shards: int) -> Column:
    """A column that deals keys to shards by ranges with about equal bytes.

    The ranges are cut by a sample that a hash of the keys picks, so they are the same on every run.
    """
    sizes = ids.groupBy(*KEY).agg(F.sum(F.col("size") + 512).alias("bytes"))
    sample = sizes.orderBy(F.xxhash64(*KEY), *KEY).limit(SAMPLED * shards).orderBy(*KEY).collect()
    total, done, shard, cuts = sum(r["bytes"] for r in sample), 0, 0, []
    for r in sample:
        if done * shards // total > shard:
            shard = done * shards // total
            cuts.append(F.struct(F.lit(r["id"]).cast("long").alias("id"), F.lit(r["digest"]).alias("digest"),
                                 F.lit(r["url"]).cast("string").alias("url")))
        done += r["bytes"]
    if not cuts:
        return F.lit(0)
    # Binary search for the number of cuts up to the key.
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(F.array(*cuts), at + step - 1) <= F.struct(*KEY), at + step).otherwise(at))


def _path(uri: str) -> str:
    return pafs.FileSystem.from_uri(uri)[1]


class _Files:
    """The files of one shard, one after the other."""

    def __init__(self, folder: str, shard: int, file_bytes: int, date: str):
        self.fs, self.folder = pafs.FileSystem.from_uri(folder)
        self.shard, self.file_bytes, self.date = shard, file_bytes, date
        self.written: list[dict] = []
        self.out = None

    def add(self, page: int | None, url: str | None, payload: bytes, refers_to: int | None) -> None:
        if self.out is None:
            self.name = f"{self.shard:06d}-{len(self.written):06d}.warc.gz"
            self.part = f"{self.folder}/{self.name}.{uuid.uuid4().hex}.part"
            self.out, self.records, self.bytes = self.fs.open_output_stream(self.part, compression=None), 0, 0
        squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
        data = squeeze.compress(record(page, url, payload, refers_to, self.date)) + squeeze.flush()
        self.out.write(data)
        self.records += 1
        self.bytes += len(data)
        if self.bytes >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.fs.move(self.part, f"{self.folder}/{self.name}")
            self.written.append({"file": self.name, "records": self.records, "bytes": self.bytes})
            self.out = None


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _name(page: int | None, url: str | None, payload: bytes) -> str:
    text = f"{url if page is None else page} {_digest(payload)}"
    return f"<urn:uuid:{uuid.uuid5(NAMESPACE, text)}>"


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or for a revisit only that response's header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _name(page, url, payload)),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{_digest(payload)}"), ("WARC-Block-Digest", f"sha1:{_digest(block)}")]
    if url is not None:
        fields.append(("WARC-Target-URI", "".join(url.splitlines())))
    if page is not None:
        fields.append(("X-Page-ID", str(page)))
    if refers_to is not None:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", _name(refers_to, None, payload)), ("X-Refers-To-Page-ID", str(refers_to))]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of an archive: RECORD_SCHEMA; a revisit's size and digest are those of the page it was.

    Without ``payloads`` that column is null. A stored payload that does not fit its digest is an error.
    """
    files = spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/manifest").repartition(
        parallelism(spark), "file")  # so many in any case, though the list itself is tiny
    names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def read(batches):
        fs, base = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                for fields, payload in _records(fs, f"{base}/{name}"):
                    whole = number(fields["http"].get("content-length"))
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    stored = fields["warc-type"] == "response"
                    if stored and (len(payload) != whole or _digest(payload) != digest):
                        raise ValueError(f"a payload in {name} does not fit its digest")
                    rows.append([number(fields.get("x-page-id")), fields.get("warc-target-uri"),
                                 payload if payloads and stored else None, whole, digest, fields["warc-type"],
                                 number(fields.get("x-refers-to-page-id"))])
                    size += len(payload) if payloads else 0
                    if len(rows) == 5000 or size > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return files.mapInArrow(read, RECORD_SCHEMA)


def number(text: str | None) -> int | None:
    return None if text is None else int(text)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode(errors="replace").split("\r\n")[1:] if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in pairs}


def _records(fs, path: str):
    """(header fields, payload) of each record; a gzip member of the file is one record."""
    with fs.open_input_stream(path, compression=None) as stream:
        left = b""
        while left or (left := stream.read(1 << 20)):
            member, parts = zlib.decompressobj(31), []
            while not member.eof:
                parts.append(member.decompress(left))
                left = member.unused_data if member.eof else stream.read(1 << 20)
                if not left and not member.eof:
                    raise ValueError(f"{path} ends within a record")
            head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
            fields = _fields(head)
            http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
            yield fields | {"http": _fields(http)}, payload
