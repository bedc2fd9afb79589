"""Publishing job results as tables under the session's work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyops.session import fresh_path


def publish(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table to a new folder and return the stored table.

    Reading the stored copy back cuts the lineage: later actions on the result do not
    recompute the job.
    """
    spark = df.sparkSession
    target = path or fresh_path(spark, label)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.schema(df.schema).parquet(target)
