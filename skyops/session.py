"""Session helpers: the shared work folder and fresh output folders inside it.

Jobs cut lineage and write their results under the folder the cluster names in
``spark.checkpoint.dir``. Only a local session with no such setting gets a private
folder of its own, so that laptops and tests work without configuration.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def plain_unions(spark: SparkSession) -> None:
    """Keep Spark from taking a union for dealt by the keys of its parts.

    Adaptive execution may then deal one part anew, and a join with the union fails with "Can't zip RDDs with
    unequal numbers of partitions". Tables that gained rows are unions, and jobs join them.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def work_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session, setting one only for local masters."""
    plain_unions(spark)
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach before running skyops jobs"
        )
    local = tempfile.mkdtemp(prefix="skyops-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A folder path under the work root that no earlier run has used."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/{label}/{stamp}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` once under the work root and read it back.

    Cuts the lineage like a checkpoint, and Spark then knows how large the rows are: a small batch is
    broadcast to the table it changes, which is only scanned.
    """
    path = fresh_path(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_session(app: str = "skyops", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session with the settings the library is tuned for (AQE on, UI off, UTC)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
