"""Loading tables under the schema's constraints: rows that break a rule are set aside, and so is what depends on them."""

from __future__ import annotations

from functools import partial, reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyops.functions import key_text
from skyops.operators.integrity import KEY_RULES, REFERENCE_RULES, value_faults
from skyops.session import fresh_path
from skyops.sources.outputs import publish
from skyops.sources.schemas import DOMAIN_SCHEMAS, DOMAIN_TABLES, PRIMARY_KEYS
from skyops.sources.snapshot import Snapshot, _write_manifest, load_snapshot, read_parts

KEPT = "kept"
OWNERS = {"location": ("airport", "airplane")}  # tables whose rows own what a reference names


def load_with_constraints(snap: Snapshot, path: str, references=REFERENCE_RULES) -> tuple[Snapshot, DataFrame]:
    """Keep the rows that satisfy all rules as a new snapshot under ``path``, and set the others aside.

    References form no ring, so tables are checked parents first, each against the kept rows of its parents. That
    carries a quarantine down any chain of dependants in one pass over every table. Exact copies of a row are
    kept once. Each table is written once, in a folder for each cause and one for the kept rows, which the new
    snapshot lists; :func:`quarantined` reads the others as they were.

    Returns the new snapshot and a report: table_name, row_key, cause. Causes are, the first that applies,
    ``value`` (a not-null, check or length rule), ``missing`` (a reference that no row satisfies), ``dependent``
    (one that only quarantined rows satisfy) and ``duplicate`` (a unique value that a row with a lower key has).
    """
    spark = snap[next(iter(snap))].sparkSession
    parents = {table: {owner for child, _, parent, _ in references if child == table for owner in OWNERS.get(parent, (parent,))}
               for table in snap}
    kept, entries, reports = {}, [], []
    for table in TopologicalSorter(parents).static_order():
        rows = _with_cause(snap, kept, table, [r for r in references if r[0] == table])
        folder = f"{path}/{table}.parquet"
        rows.distinct().write.partitionBy("cause").parquet(folder)
        location = f"{folder}/cause={KEPT}"
        aside = quarantined(spark, path, table)
        if spark.read.schema(aside.schema).parquet(folder).where(F.col("cause") == KEPT).isEmpty():
            snap[table].limit(0).write.parquet(location)
        kept[table] = spark.read.schema(DOMAIN_SCHEMAS[table]).parquet(location)
        entries.append((table, location))
        reports.append(aside.select(F.lit(table).alias("table_name"), key_text(*PRIMARY_KEYS[table]).alias("row_key"), "cause"))
    _write_manifest(spark, path, entries)
    clean = Snapshot({name: partial(read_parts, spark, (location,), name) for name, location in entries},
                     {name: (location,) for name, location in entries})
    return clean, reduce(DataFrame.unionByName, reports)


def quarantined(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The rows of a table that :func:`load_with_constraints` set aside under ``path``, with their cause."""
    schema = DOMAIN_SCHEMAS[table]
    return spark.read.schema(type(schema)([*schema.fields]).add("cause", "string")).parquet(f"{path}/{table}.parquet").where(
        F.col("cause") != KEPT)


def _keys(tables, parent: str, columns: tuple[str, ...], names: tuple[str, ...]) -> DataFrame:
    """The distinct values that references to ``parent`` can name."""
    frames = [tables[owner].select(*(F.col(c).alias(n) for c, n in zip(columns, names))) for owner in OWNERS.get(parent, (parent,))]
    return reduce(DataFrame.unionByName, frames).dropna().distinct()


def _with_cause(snap: Snapshot, kept: dict[str, DataFrame], table: str, references) -> DataFrame:
    """The table's rows with the cause that sets them aside, or ``kept``.

    Only the distinct values that lack a kept row are joined back to the rows, so a hot value that is fine is
    never shuffled row by row.
    """
    rows, lost = snap[table], []
    for number, (_, names, parent, columns) in enumerate(references):
        known = _keys(snap, parent, columns, names).withColumn("known", F.lit("dependent"))
        wanted = snap[table].select(*names).dropna().distinct().join(_keys(kept, parent, columns, names), list(names), "left_anti")
        lost.append(F.col(f"lost_{number}"))
        rows = rows.join(wanted.join(known, list(names), "left").select(
            *names, F.coalesce("known", F.lit("missing")).alias(f"lost_{number}")), list(names), "left")
    cause = F.when(F.size(value_faults(table)) > 0, "value")
    if lost:
        cause = F.coalesce(cause, F.greatest(F.lit(""), *lost))  # "missing" comes after "dependent"
    rows = rows.select(*snap[table].columns, F.coalesce(F.nullif(cause, F.lit("")), F.lit(KEPT)).alias("cause"))
    key = key_text(*PRIMARY_KEYS[table])
    for name, columns, primary in KEY_RULES:
        if not primary and name == table:
            least = rows.where(F.col("cause") == KEPT).groupBy(*columns).agg(F.min(key).alias("least"), F.max(key).alias("most"))
            rows = rows.join(least.where("least < most").drop("most"), list(columns), "left").withColumn(
                "cause", F.when((F.col("cause") == KEPT) & (key > F.col("least")), "duplicate").otherwise(F.col("cause")))
    return rows.select(*snap[table].columns, "cause")


def load_with_constraints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the tables under ``folder``, write the clean snapshot and what was set aside, and list the latter."""
    out = fresh_path(spark, "load_with_constraints")
    _, report = load_with_constraints(load_snapshot(spark, folder, DOMAIN_TABLES), f"{out}/snapshot")
    return publish(report, "load_with_constraints", f"{out}/report")
