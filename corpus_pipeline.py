"""From raw documents to tokens: drop toxic ones, keep one of near copies, redact credentials, mix sources, encode.

``run`` applies the stages one after the other; each reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyops.llm import bpe, credentials, mixing, near_duplicates, toxicity
from skyops.llm.blocks import computed, small_side
from skyops.llm.jobs import ranks_file, read
from skyops.session import fresh_path, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier, trained on the folder's labels, does not call toxic."""
    return toxicity.keep_clean(docs, toxicity.train(docs, read(spark, folder, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates one row, that with the smallest id."""
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()))  # ids may be null or repeated
    found = near_duplicates.near_duplicates(rows, id_col="_row").where(~F.col("kept")).select(
        F.col("doc_id").alias("_row"), F.col("component_id").alias("_group"))
    groups = computed(found.union(found.select("_group", "_group").distinct()))
    least = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("_group").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row"))["_row"].alias("_row"))
    copies = small_side(groups.select("_row").join(least.select("_row"), "_row", "left_anti"))
    return rows.join(copies, "_row", "left_anti").select(docs.columns)


def redact_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials taken out of their texts."""
    return credentials.redact(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, those of small sources more than once."""
    return mixing.mix(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document: (doc_id, n_tokens, ids)."""
    return bpe.encode(docs, ranks_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("credentials", redact_credentials),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; every result but the last is written to the shared folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        path = fresh_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
