"""The request feed as a stream: hourly counts, per-flight status, durable ingestion and live apply.

Every query reads the feed with its declared schema through Structured Streaming and
keeps its progress and state in a checkpoint folder, so a stopped query resumes where
it left off. Repeated deliveries are dropped by request_id. Hourly counts and ingestion do
so with a watermark of two days on requested_at, the longest a delivery may be late, which
bounds the state. Flight status and live apply must take a request however late it comes, so
they remember every request_id.

Sinks that hold aggregates use ``foreachBatch`` in update mode: each micro-batch
appends its updated rows to a folder named after the batch id, and readers keep the
newest row per key. Aggregates in state are cumulative, so the newest row is the
answer; a batch replayed after a restart appends the same rows again, which changes
nothing, and no earlier output is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyops.session import fresh_path
from skyops.sources.schemas import CHANGE_REQUESTS
from skyops.sources.snapshot import load_snapshot, write_changes, MANIFEST

c = F.col
LATENESS = "2 days"


def feed_source(folder: str) -> str:
    """A stream source path naming the feed file ``change_requests.parquet`` in ``folder``.

    A streaming file source reads folders or glob patterns; a one-character class
    turns the file name into a pattern that matches only that file.
    """
    return f"{folder}/[c]hange_requests.parquet"


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change-request feed under ``source`` (a folder of Parquet files or a glob) as a stream."""
    reader = spark.readStream.schema(CHANGE_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def distinct_requests(stream: DataFrame) -> DataFrame:
    """Drop repeated deliveries; state for a request is kept until the watermark passes it."""
    return stream.withWatermark("requested_at", LATENESS).dropDuplicates(["request_id", "requested_at"])


def all_distinct_requests(stream: DataFrame) -> DataFrame:
    """Drop repeated deliveries however late they come; the state keeps every request_id."""
    return stream.dropDuplicates(["request_id"])


def _upsert_sink(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{table}/batch_id={batch_id}")

    return write


def latest_rows(spark: SparkSession, table: str, keys: list[str], schema: str) -> DataFrame:
    """The newest row per key of an upsert table written by :func:`_upsert_sink`.

    ``max_by`` over the batch id combines map-side, so a key updated by every batch
    still costs one row per task before the shuffle.
    """
    try:
        log = spark.read.parquet(table)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    values = [name for name in log.columns if name not in keys and name != "batch_id"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
    return newest.select(*keys, *[c(f"_row.{name}").alias(name) for name in values])


def _run(writer, checkpoint: str, once: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def hourly_request_counts(stream: DataFrame) -> DataFrame:
    """window_start, op, requests: distinct requests per hour they were made, per op."""
    return (
        distinct_requests(stream)
        .groupBy(F.window("requested_at", "1 hour"), "op")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(c("window.start").alias("window_start"), "op", "requests")
    )


COUNTS_SCHEMA = "window_start timestamp, op string, requests bigint"


def request_counts_by_hour(spark: SparkSession, source: str, table: str, checkpoint: str,
                           once: bool = True) -> DataFrame:
    """Maintain hourly request counts per op in ``table``; returns the current counts.

    Hour windows stay open until the watermark passes them, so a delivery up to two
    days late still counts in its own hour.
    """
    counts = hourly_request_counts(feed_stream(spark, source))
    _run(counts.writeStream.outputMode("update").foreachBatch(_upsert_sink(table)), checkpoint, once)
    return latest_rows(spark, table, ["window_start", "op"], COUNTS_SCHEMA)


def request_counts_by_hour_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the whole feed under ``sf_dir`` into a new hourly count table and return it."""
    root = fresh_path(spark, "request_counts_by_hour")
    return request_counts_by_hour(spark, feed_source(sf_dir), f"{root}/table", f"{root}/checkpoint")


STATUS_SCHEMA = "flightID string, last_op string, last_request_id bigint, last_requested_at timestamp, requests bigint"


def flight_status_updates(stream: DataFrame) -> DataFrame:
    """Per flight: its newest landing or takeoff request by (requested_at, request_id) and a count."""
    moves = stream.filter(c("op").isin("flight_landing", "flight_takeoff") & c("args.flightID").isNotNull())
    latest = F.max(F.struct("requested_at", "request_id", "op"))
    return (
        all_distinct_requests(moves)
        .groupBy(c("args.flightID").alias("flightID"))
        .agg(latest.alias("last"), F.count(F.lit(1)).alias("requests"))
        .select("flightID", c("last.op").alias("last_op"), c("last.request_id").alias("last_request_id"),
                c("last.requested_at").alias("last_requested_at"), "requests")
    )


def flight_status_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                         once: bool = True) -> DataFrame:
    """Upsert each flight's newest landing or takeoff request into ``table``; returns the current state."""
    updates = flight_status_updates(feed_stream(spark, source))
    _run(updates.writeStream.outputMode("update").foreachBatch(_upsert_sink(table)), checkpoint, once)
    return latest_rows(spark, table, ["flightID"], STATUS_SCHEMA)


def flight_status_stream_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the whole feed under ``sf_dir`` into a new per-flight status table and return it."""
    root = fresh_path(spark, "flight_status_stream")
    return flight_status_stream(spark, feed_source(sf_dir), f"{root}/table", f"{root}/checkpoint")


INGEST_COLUMNS = ["request_id", "op", "requested_at", "received_at", "submitted_by"]


def request_feed_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                        once: bool = True) -> DataFrame:
    """Append each request once to the durable ``table``; returns the table.

    The Parquet file sink commits files with the checkpoint, so a restart neither
    loses nor repeats rows; the de-duplication state lives in the checkpoint too.
    """
    rows = distinct_requests(feed_stream(spark, source)).select(*INGEST_COLUMNS)
    _run(rows.writeStream.format("parquet").outputMode("append").option("path", table), checkpoint, once)
    return spark.read.parquet(table).select(*INGEST_COLUMNS)


def request_feed_ingest_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the whole feed under ``sf_dir`` into a new request table and return it."""
    root = fresh_path(spark, "request_feed_ingest")
    return request_feed_ingest(spark, feed_source(sf_dir), f"{root}/table", f"{root}/checkpoint")


def _completed(spark: SparkSession, snapshots: str) -> DataFrame:
    """epoch, folder of every complete snapshot attempt under ``snapshots``."""
    files = spark.read.parquet(f"{snapshots}/*/{MANIFEST}").select(c("_metadata.file_path").alias("p"))
    folder = F.regexp_extract("p", r"^(.*)/" + MANIFEST + "/", 1)
    epoch = F.regexp_extract("p", r"/epoch=(\d+)-[^/]*/" + MANIFEST + "/", 1).cast("long")
    return files.select(epoch.alias("epoch"), folder.alias("folder")).distinct()


def _latest_snapshot(spark: SparkSession, snapshots: str, initial: str) -> str:
    """The newest complete snapshot folder under ``snapshots``, else ``initial``."""
    try:
        row = _completed(spark, snapshots).orderBy(c("epoch").desc(), "folder").first()
    except AnalysisException:
        return initial
    return initial if row is None else row["folder"]


def _is_complete(spark: SparkSession, snapshots: str, epoch: int) -> bool:
    try:
        return not _completed(spark, snapshots).filter(c("epoch") == epoch).isEmpty()
    except AnalysisException:
        return False


OUTCOMES_SCHEMA = "request_id bigint, op string, status string, reason string"


def request_feed_apply_stream(spark: SparkSession, source: str, initial: str, root: str,
                              once: bool = True) -> DataFrame:
    """Apply the feed in micro-batches to a chain of snapshots under ``root``.

    Micro-batch ``n`` applies its requests with
    :func:`skyops.plans.apply_change_batch` to the newest complete snapshot and writes
    a new attempt folder ``root/snapshots/epoch=n-<id>`` holding its outcomes, the
    changed tables and, last, the manifest that marks it complete. A batch replayed
    after a restart finds a complete attempt for its epoch and is skipped; an attempt
    cut short is never read. So each request is applied once and nothing is deleted.
    Returns the outcomes of every complete batch so far.
    """
    from skyops.plans import apply_change_batch

    snapshots = f"{root}/snapshots"

    def apply(batch: DataFrame, epoch: int) -> None:
        if _is_complete(spark, snapshots, epoch):
            return
        base = _latest_snapshot(spark, snapshots, initial)
        target = f"{snapshots}/epoch={epoch:012d}-{uuid.uuid4().hex[:12]}"
        snap = load_snapshot(spark, base)
        result = apply_change_batch(snap, batch)
        result.outcomes.write.mode("errorifexists").parquet(f"{target}/_outcomes")
        write_changes(snap, result.tables, target, result.appended)

    requests = all_distinct_requests(feed_stream(spark, source))
    _run(requests.writeStream.foreachBatch(apply), f"{root}/checkpoint", once)
    try:
        done = _completed(spark, snapshots)
        stored = spark.read.schema(OUTCOMES_SCHEMA).parquet(f"{snapshots}/*/_outcomes").withColumn(
            "folder", F.regexp_extract(c("_metadata.file_path"), r"^(.*)/_outcomes/", 1))
    except AnalysisException:
        return spark.createDataFrame([], OUTCOMES_SCHEMA + ", epoch bigint")
    return stored.join(done, "folder", "inner").select("request_id", "op", "status", "reason", "epoch")


def request_feed_apply_stream_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the whole feed under ``sf_dir`` as a stream to its snapshot; returns the outcomes."""
    root = fresh_path(spark, "request_feed_apply_stream")
    return request_feed_apply_stream(spark, feed_source(sf_dir), sf_dir, root)
