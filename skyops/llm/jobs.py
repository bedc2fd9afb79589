"""Jobs of (spark, folder) that apply the operations to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyops.llm import (backoff, bpe, credentials, exact_search, mixing, near_duplicates, nearest, repeats, simhash,
                        toxicity, warc)
from skyops.session import fresh_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def ranks_file(folder: str | None = None) -> bytes:
    """The vocabulary's rank file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


def encode_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents by byte-level BPE and decode them again; digests of both."""
    return bpe.encode_and_decode(read(spark, folder, "documents"), ranks_file())


def remove_repeated_strings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Remove strings of 50 bytes that an earlier document already holds."""
    return repeats.repeats_report(read(spark, folder, "documents"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def backoff_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a backoff language model trained on those that are not held out."""
    return backoff.score(read(spark, folder, "documents"))


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and list the records read back from them."""
    archive = fresh_path(spark, "archive")
    warc.write_archive(read(spark, folder, "pages"), archive)
    return warc.read_archive(spark, archive, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity, learning from the labels outside one fold in five."""
    docs = read(spark, folder, "documents")
    return toxicity.score(docs, toxicity.train(docs, read(spark, folder, "labels")))


def mix_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a mixture of all sources holds, in which epochs and order."""
    return mixing.mix(read(spark, folder, "documents")).select("doc_id", "source", "n_tokens", "epoch", "place")


def exact_neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 rows with the largest whole-number inner products, for every fiftieth embedding."""
    return exact_search.exact_top_k(read(spark, folder, "embeddings"), F.expr("vec_id % 50 = 0"))


def near_neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest rows by inner product, for every twentieth embedding."""
    return nearest.nearest(read(spark, folder, "embeddings"), F.expr("vec_id % 20 = 0"))


def find_credentials_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where the documents hold credentials."""
    return credentials.credentials_report(read(spark, folder, "documents"))


def similar_fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose SimHash fingerprints differ in at most four bits."""
    return simhash.near_duplicates(read(spark, folder, "documents"))
