"""Loading and saving snapshots: the ten domain tables as one consistent set of DataFrames.

A snapshot folder holds one Parquet folder per table, ``<name>.parquet``. A snapshot
written by a change job also holds ``_manifest``: one row per table part with the folder
it lives in and its row count. A table is the union of its parts. Unchanged tables point
back at their input parts, and a table that only gained rows keeps its old parts and
adds one part with the new rows, so a change never copies what it did not change. The
manifest is written last, so a folder without it is an incomplete snapshot and is never
read as one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyops.session import plain_unions
from skyops.sources.schemas import (
    CHANGE_REQUESTS,
    DEFAULTED_COLUMNS,
    DOMAIN_SCHEMAS,
    DOMAIN_TABLES,
    RESULT_ROWS,
    same_shape,
)

MANIFEST = "_manifest"
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("location", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
    ]
)


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its declared schema."""


class Snapshot(Mapping[str, DataFrame]):
    """An immutable mapping of table name to DataFrame, with the folder each table came from.

    A table may be given as a function that reads it; it is read on first use, so a job
    that touches two tables of a stored snapshot checks and plans only those two.
    """

    def __init__(self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
                 locations: Mapping[str, tuple[str, ...]] | None = None):
        self._tables = dict(tables)
        self._locations = {k: tuple(v) for k, v in (locations or {}).items() if k in self._tables and v}

    def __getitem__(self, name: str) -> DataFrame:
        table = self._tables[name]
        if not isinstance(table, DataFrame):
            table = self._tables[name] = table()
        return table

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def locations(self, name: str) -> tuple[str, ...]:
        """Folders the table was read from (its parts); empty when changed or built in memory."""
        return self._locations.get(name, ())

    def replace(self, **changed: DataFrame) -> "Snapshot":
        """A new snapshot with some tables swapped; the swapped ones lose their stored location."""
        tables = {**self._tables, **changed}
        locations = {k: v for k, v in self._locations.items() if k not in changed}
        return Snapshot(tables, locations)

    def register(self, prefix: str = "") -> None:
        """Expose every table as a temporary view, for SQL users."""
        for name in self._tables:
            self[name].createOrReplaceTempView(prefix + name)


def _stored(spark: SparkSession, location: str) -> DataFrame:
    """The files under ``location`` with the columns of all, whose footers Spark reads in one job."""
    try:
        return spark.read.option("mergeSchema", True).parquet(location)
    except Exception as error:
        if "CANNOT_MERGE" in str(error):
            raise SchemaMismatch(f"{location}: its files store a column with different types") from error
        raise


def _lacking(stored: DataFrame, wanted: set[str]) -> set[str]:
    """Columns of ``wanted`` that some file of a stored table lacks.

    One Spark job writes all its files with the same columns and puts its own id into their names, so one
    file of each job is looked at, and every file whose name has no such id.
    """
    files = {}
    for file in stored.inputFiles():
        job = re.search(r"/part-\d+-([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})[^/]*$", file)
        files.setdefault((file.rpartition("/")[0], job[1]) if job else file, file)
    if len(files) < 2:
        return set()  # the merged schema is that of every file
    with ThreadPoolExecutor(8) as pool:
        return set().union(*pool.map(lambda file: wanted - set(stored.sparkSession.read.parquet(file).columns), files.values()))


def read_declared(spark: SparkSession, location: str, declared: T.StructType,
                  defaults: Mapping[str, int] | None = None, name: str = "") -> DataFrame:
    """Read Parquet with its declared schema; fail if any file has another type or column, or lacks one.

    Columns listed in ``defaults`` may be absent from some or all files; the rows of those
    files then get the default. A stored null stays null.
    """
    defaults = dict(defaults or {})
    files = _stored(spark, location)
    found = files.schema
    # A defaulted column that the first file lacks comes last in the merged schema.
    order = {f.name: i for i, f in enumerate(declared.fields)}
    moved = [f for f in found.fields if f.name in defaults]
    stored = [f for f in found.fields if f.name not in defaults]
    for f in sorted(moved, key=lambda f: order.get(f.name, len(order))):
        stored.insert(order.get(f.name, len(stored)), f)
    present = [f for f in declared.fields if f.name in found.fieldNames() or f.name not in defaults]
    if not same_shape(T.StructType(stored), T.StructType(present)):
        raise SchemaMismatch(
            f"{name or location}: stored schema {found.simpleString()} "
            f"does not match declared {declared.simpleString()}"
        )
    if lacking := _lacking(files, {f.name for f in declared.fields} - set(defaults)):
        raise SchemaMismatch(f"{name or location}: a file lacks {', '.join(sorted(lacking))}")
    if not defaults:
        return spark.read.schema(declared).parquet(location)
    # Spark's reader gives a column that a file lacks the value that its EXISTS_DEFAULT names.
    filled = T.StructType([
        T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": str(defaults[f.name])} if f.name in defaults else None)
        for f in declared.fields])
    rows = spark.read.schema(filled).parquet(location)
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in defaults else F.col(f.name)
                         for f in declared.fields])


def _manifest_locations(spark: SparkSession, path: str) -> dict[str, tuple[str, ...]]:
    try:
        rows = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/{MANIFEST}").select(
            "table_name", "location"
        ).collect()
    except AnalysisException:
        return {}
    parts: dict[str, list[str]] = {}
    for r in rows:
        parts.setdefault(r["table_name"], []).append(r["location"])
    return {name: tuple(sorted(found)) for name, found in parts.items()}


def read_parts(spark: SparkSession, parts: tuple[str, ...], name: str) -> DataFrame:
    """A domain table stored in one or more parts, each checked against the declared schema."""
    frames = [read_declared(spark, part, DOMAIN_SCHEMAS[name], DEFAULTED_COLUMNS.get(name), name)
              for part in parts]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def load_snapshot(spark: SparkSession, path: str, tables: tuple[str, ...] = DOMAIN_TABLES) -> Snapshot:
    """The domain tables under ``path``, each read with its declared schema on first use.

    A table whose stored columns or types differ from its schema raises
    :class:`SchemaMismatch` when it is first used.
    """
    plain_unions(spark)
    listed = _manifest_locations(spark, path)
    frames, locations = {}, {}
    for name in tables:
        parts = listed.get(name, (f"{path}/{name}.parquet",))
        frames[name] = partial(read_parts, spark, parts, name)
        locations[name] = parts
    return Snapshot(frames, locations)


def load_snapshot_checked(spark: SparkSession, path: str, tables: tuple[str, ...] = DOMAIN_TABLES) -> Snapshot:
    """Like :func:`load_snapshot`, but every table is read and checked now."""
    snap = load_snapshot(spark, path, tables)
    for name in snap:
        snap[name]
    return snap


def table_counts(snapshot: Snapshot) -> DataFrame:
    """One row per table: table_name, rows. One Spark job over all tables."""
    parts = [
        snapshot[name].groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in snapshot
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """The change-request feed with its declared schema."""
    return read_declared(spark, f"{path}/change_requests.parquet", CHANGE_REQUESTS, name="change_requests")


def read_result_rows(spark: SparkSession, path: str) -> DataFrame:
    """Captured result rows with their declared schema."""
    return read_declared(spark, f"{path}/result_rows.parquet", RESULT_ROWS, name="result_rows")


def _write_manifest(spark: SparkSession, path: str, entries: list[tuple[str, str]]) -> DataFrame:
    """Count each listed table from its stored files and write the manifest last."""
    counts = None
    for name, location in entries:
        part = spark.read.parquet(location).groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(location).alias("location"), "rows"
        )
        counts = part if counts is None else counts.unionByName(part)
    counts.coalesce(1).write.mode("errorifexists").parquet(f"{path}/{MANIFEST}")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/{MANIFEST}")


def save_snapshot(snapshot: Snapshot, path: str) -> DataFrame:
    """Write every table whole to a new folder ``path``; fails if it already exists.

    Returns one row per table: table_name, rows_written, counted from the written files.
    """
    if not snapshot:
        raise ValueError("empty snapshot")
    spark = snapshot[next(iter(snapshot))].sparkSession
    entries = []
    for name, df in snapshot.items():
        location = f"{path}/{name}.parquet"
        conform(df, name).write.mode("errorifexists").parquet(location)
        entries.append((name, location))
    manifest = _write_manifest(spark, path, entries)
    return manifest.select("table_name", F.col("rows").alias("rows_written"))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Columns of a domain table in declared order and type."""
    if name not in DOMAIN_SCHEMAS:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in DOMAIN_SCHEMAS[name].fields])


def write_changes(snapshot: Snapshot, changed: Mapping[str, DataFrame], path: str,
                  appended: Mapping[str, DataFrame] | None = None) -> Snapshot:
    """Write only what changed to a new folder, and a manifest for the whole snapshot.

    ``changed`` holds full new tables. ``appended`` may hold, for some of them, just the
    rows added to the stored table; those are written as one more part next to the
    table's existing parts instead of rewriting it. Unchanged stored tables are
    referenced in place. The input folders are never written to. Tables written here
    are conformed to their declared schema, and unchanged stored tables were checked
    when loaded, so the returned snapshot needs no schema reads.
    """
    appended = dict(appended or {})
    entries, frames, locations = [], {}, {}
    spark = None
    for name in snapshot:
        stored = snapshot.locations(name)
        if name in changed and name in appended and stored:
            df = conform(appended[name], name)
            spark = df.sparkSession
            part = f"{path}/{name}.parquet"
            df.write.mode("errorifexists").parquet(part)
            parts = (*stored, part)
            frames[name] = partial(read_parts, spark, parts, name)
        elif name in changed or not stored:
            df = conform(changed.get(name, snapshot[name]), name)
            spark = df.sparkSession
            part = f"{path}/{name}.parquet"
            df.write.mode("errorifexists").parquet(part)
            parts = (part,)
            frames[name] = spark.read.schema(df.schema).parquet(part)
        else:
            parts = stored
            frames[name] = snapshot._tables[name]
        entries.extend((name, part) for part in parts)
        locations[name] = parts
    _write_manifest(spark or SparkSession.getActiveSession(), path, entries)
    return Snapshot(frames, locations)


def snapshot_job(fn, tables: tuple[str, ...]):
    """Wrap ``fn(snapshot)`` as a job of (spark, folder) that loads only ``tables``."""

    def run(spark: SparkSession, sf_dir: str) -> DataFrame:
        return fn(load_snapshot(spark, sf_dir, tables))

    run.__name__ = f"{fn.__name__}_job"
    run.__qualname__ = run.__name__
    run.__doc__ = f"{fn.__name__} over the snapshot stored under the given folder."
    return run


def load_snapshot_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the ten domain tables under ``sf_dir`` with their schemas; one row per table with its count.

    Every table is then also a temporary view under its own name."""
    snap = load_snapshot_checked(spark, sf_dir)
    snap.register()
    return table_counts(snap)


def save_snapshot_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the snapshot under ``sf_dir`` whole to a new folder; one row per table written."""
    from skyops.session import fresh_path

    return save_snapshot(load_snapshot(spark, sf_dir), fresh_path(spark, "save_snapshot"))
