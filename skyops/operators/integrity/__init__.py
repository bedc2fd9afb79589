"""Whole-table integrity: key, reference and value rules, and cascading deletes and renames.

Parquet tables enforce no constraints, so these jobs check every rule over whole
tables at once and list the offending rows; the cascades apply deletes and renames
along the schema's references without leaving orphans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyops.functions import key_text
from skyops.session import fresh_path, staged as written
from skyops.sources.outputs import publish
from skyops.sources.schemas import DOMAIN_SCHEMAS, PRIMARY_KEYS
from skyops.sources.snapshot import Snapshot, load_snapshot, write_changes

# Key rules: table, key columns, primary (True) or unique (False).
KEY_RULES: tuple[tuple[str, tuple[str, ...], bool], ...] = (
    ("airline", ("airlineID",), True),
    ("airport", ("airportID",), True),
    ("leg", ("legID",), True),
    ("airplane", ("airlineID", "tail_num"), True),
    ("route_path", ("routeID", "legID", "sequence"), True),
    ("flight", ("flightID",), True),
    ("person", ("personID",), True),
    ("pilot", ("personID",), True),
    ("passenger", ("personID",), True),
    ("ticket", ("ticketID",), True),
    ("pilot", ("taxID",), False),
)

# Reference rules: child table, child columns, parent table, parent columns.
# The parent "location" is the set of locationIDs owned by airports and airplanes.
REFERENCE_RULES: tuple[tuple[str, tuple[str, ...], str, tuple[str, ...]], ...] = (
    ("airplane", ("airlineID",), "airline", ("airlineID",)),
    ("person", ("locationID",), "location", ("locationID",)),
    ("pilot", ("personID",), "person", ("personID",)),
    ("passenger", ("personID",), "person", ("personID",)),
    ("pilot", ("flying_airline", "flying_tail"), "airplane", ("airlineID", "tail_num")),
    ("leg", ("departure",), "airport", ("airportID",)),
    ("leg", ("arrival",), "airport", ("airportID",)),
    ("route_path", ("legID",), "leg", ("legID",)),
    ("flight", ("routeID",), "route_path", ("routeID",)),
    ("flight", ("support_airline", "support_tail"), "airplane", ("airlineID", "tail_num")),
    ("ticket", ("carrier",), "flight", ("flightID",)),
    ("ticket", ("customer",), "person", ("personID",)),
    ("ticket", ("deplane_at",), "airport", ("airportID",)),
)

# Columns that must not be null, per table.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "airport": ("city", "state"),
    "person": ("first_name", "locationID"),
    "leg": ("distance", "departure", "arrival"),
    "airplane": ("seat_capacity", "speed"),
    "flight": ("routeID",),
    "ticket": ("carrier", "customer", "deplane_at"),
    "pilot": ("taxID",),
}

# Check rules (a null passes): table, column, predicate.
CHECKS: tuple[tuple[str, str, str], ...] = (
    ("airplane", "seat_capacity", "seat_capacity > 0"),
    ("airplane", "speed", "speed > 0"),
    ("route_path", "sequence", "sequence > 0"),
)

# Character limits of string columns that differ from the default of 50.
LENGTHS: dict[tuple[str, str], int] = {
    ("airport", "airportID"): 3,
    ("ticket", "deplane_at"): 3,
    ("leg", "departure"): 3,
    ("leg", "arrival"): 3,
    ("airport", "state"): 2,
    ("airport", "airport_name"): 200,
    ("airport", "city"): 100,
    ("flight", "airplane_status"): 100,
    ("person", "first_name"): 100,
    ("person", "last_name"): 100,
    ("airplane", "plane_type"): 100,
    ("pilot", "licenses"): 100,
}
DEFAULT_LENGTH = 50

VIOLATION_ARRAY = "array<struct<column_name:string,kind:string,value:string>>"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_violations(snap: Snapshot, rules=KEY_RULES) -> DataFrame:
    """Key values held by more than one row, and primary-key values with a null part, where null equals null.

    ``rules`` lists (table, key columns, primary?); a unique (non-primary) key ignores nulls.
    """
    out = []
    for table, cols, primary in rules:
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        kind = F.when(complete, F.when(F.col("occurrences") > 1, "duplicate_key")).when(F.lit(primary), "null_key")
        out.append(
            snap[table].groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"), kind.alias("kind"),
                    key_text(*cols).alias("row_key"), "occurrences")
            .filter("kind is not null")
        )
    return _union(out)


def _parent_keys(snap: Snapshot, parent: str, cols: tuple[str, ...]) -> DataFrame:
    if parent == "location":
        owned = snap["airport"].select("locationID").unionByName(snap["airplane"].select("locationID"))
        return owned.filter(F.col("locationID").isNotNull()).distinct()
    return snap[parent].select(*cols).distinct()


def missing_references(child: DataFrame, fk: tuple[str, ...], parent_keys: DataFrame,
                       parent_cols: tuple[str, ...]) -> DataFrame:
    """Rows of ``child`` whose complete reference ``fk`` names no row of ``parent_keys``.

    The distinct reference values are checked first and the missing ones are stored, so
    Spark knows how few they are and only scans the child rows for them: a value shared
    by a large share of all rows is combined map-side and its rows never meet in one task.
    """
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in fk])
    refs = child.filter(complete).select(*fk).distinct()
    renamed = parent_keys.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, fk)])
    missing = written(refs.join(renamed, list(fk), "left_anti"))
    return child.join(missing, list(fk), "left_semi")


def foreign_key_violations(snap: Snapshot, rules=REFERENCE_RULES) -> DataFrame:
    """One row per row and reference whose target does not exist; references with a null part pass.

    ``rules`` lists (child table, child columns, parent table, parent columns).
    """
    out = []
    for table, fk, parent, parent_cols in rules:
        bad = missing_references(snap[table], fk, _parent_keys(snap, parent, parent_cols), parent_cols)
        out.append(
            bad.select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(fk)).alias("fk_columns"),
                key_text(*PRIMARY_KEYS[table]).alias("row_key"),
                key_text(*fk).alias("missing_value"),
            )
        )
    return _union(out)


def _long_elements(column: str, limit: int) -> Column:
    """Length violations of the elements of a string-list column, as violation structs."""
    long_ones = F.filter(column, lambda x: F.length(x) > F.lit(limit))
    return F.transform(long_ones, lambda x: F.struct(
        F.lit(column).alias("column_name"), F.lit("length").alias("kind"), x.alias("value")))


def value_faults(table: str, not_null=NOT_NULL, checks=CHECKS, lengths=LENGTHS,
                 default_length: int = DEFAULT_LENGTH) -> Column:
    """What is wrong with a row's values, as an array: every rule of the table is an optional struct in it."""
    found, listed = [], []
    fault = lambda column, kind, value: F.struct(
        F.lit(column).alias("column_name"), F.lit(kind).alias("kind"), value.cast("string").alias("value"))
    for column in not_null.get(table, ()):
        found.append(F.when(F.col(column).isNull(), fault(column, "not_null", F.lit(None))))
    for t, column, predicate in checks:
        if t == table:
            found.append(F.when(~F.coalesce(F.expr(predicate), F.lit(True)), fault(column, "check", F.col(column))))
    for field in DOMAIN_SCHEMAS[table].fields:
        limit = lengths.get((table, field.name), default_length)
        if field.dataType.simpleString() == "string":
            found.append(F.when(F.length(field.name) > limit, fault(field.name, "length", F.col(field.name))))
        elif field.dataType.simpleString() == "array<string>":
            listed.append(_long_elements(field.name, limit))
    every = F.filter(F.array(*found), lambda v: v.isNotNull()).cast(VIOLATION_ARRAY)
    return F.concat(every, *(F.coalesce(x.cast(VIOLATION_ARRAY), F.array().cast(VIOLATION_ARRAY)) for x in listed))


def value_violations(snap: Snapshot, **rules) -> DataFrame:
    """Not-null, check and length violations, one row per offending value; equal ones count once.

    Each table is scanned once, so the cost does not grow with the number of rules. ``rules`` replaces those of
    :func:`value_faults`.
    """
    return _union([
        snap[table].select(key_text(*PRIMARY_KEYS[table]).alias("row_key"), F.explode(value_faults(table, **rules)).alias("v"))
        .select(F.lit(table).alias("table_name"), "v.column_name", "v.kind", "row_key", "v.value").distinct()
        for table in DOMAIN_SCHEMAS if table in snap])


def audit_constraints(snap: Snapshot) -> DataFrame:
    """Every violation of keys, uniqueness, not-null, length, check and reference rules.

    Columns: table_name, kind, columns, row_key, detail.
    """
    keys = key_violations(snap).select(
        "table_name", "kind", F.col("key_columns").alias("columns"), "row_key",
        F.concat(F.lit("occurrences="), F.col("occurrences").cast("string")).alias("detail"))
    refs = foreign_key_violations(snap).select(
        "table_name", F.lit("foreign_key").alias("kind"), F.col("fk_columns").alias("columns"), "row_key",
        F.concat(F.lit("missing="), F.col("missing_value")).alias("detail"))
    values = value_violations(snap).select(
        "table_name", "kind", F.col("column_name").alias("columns"), "row_key",
        F.col("value").alias("detail"))
    return keys.unionByName(refs).unionByName(values)


def cascade_delete(snap: Snapshot, keys: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete airplanes by key with their flights and those flights' tickets.

    ``keys`` has columns airlineID, tail_num. A key is rejected when no airplane has
    it or a pilot is still assigned to it. Returns the reduced airplane, flight and
    ticket tables and a report: table_name, row_key, action ('deleted' or 'rejected').
    """
    plane_key = ["airlineID", "tail_num"]
    wanted = keys.select(*plane_key).distinct()
    crewed = snap["pilot"].select(F.col("flying_airline").alias("airlineID"), F.col("flying_tail").alias("tail_num"))
    accepted = wanted.join(snap["airplane"].select(*plane_key), plane_key, "left_semi").join(
        crewed, plane_key, "left_anti")
    rejected = wanted.join(accepted, plane_key, "left_anti")
    gone_flights = snap["flight"].join(
        accepted.withColumnRenamed("airlineID", "support_airline").withColumnRenamed("tail_num", "support_tail"),
        ["support_airline", "support_tail"], "left_semi")
    gone_ids = gone_flights.select(F.col("flightID").alias("carrier"))
    gone_tickets = snap["ticket"].join(gone_ids, "carrier", "left_semi")
    tables = {
        "airplane": snap["airplane"].join(accepted, plane_key, "left_anti"),
        "flight": snap["flight"].join(gone_flights.select("flightID"), "flightID", "left_anti"),
        "ticket": snap["ticket"].join(gone_ids, "carrier", "left_anti"),
    }
    report = _union([
        snap["airplane"].join(accepted, plane_key, "left_semi").select(
            F.lit("airplane").alias("table_name"), key_text(*plane_key).alias("row_key"),
            F.lit("deleted").alias("action")),
        gone_flights.select(F.lit("flight").alias("table_name"), F.col("flightID").alias("row_key"),
                            F.lit("deleted").alias("action")),
        gone_tickets.select(F.lit("ticket").alias("table_name"), F.col("ticketID").alias("row_key"),
                            F.lit("deleted").alias("action")),
        rejected.select(F.lit("airplane").alias("table_name"), key_text(*plane_key).alias("row_key"),
                        F.lit("rejected").alias("action")),
    ])
    return tables, report


def delete_flights_and_tickets(snap: Snapshot, flights: DataFrame,
                               tickets: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete flights by key (flightID) with their tickets, and tickets by key (ticketID).

    A key that its table lacks is rejected; a repeated key counts once. People and airplanes stay as
    they are. Returns the reduced flight and ticket tables and a report: table_name, row_key, action
    ('deleted' or 'rejected').
    """
    wanted = {"flight": flights.select("flightID").distinct(), "ticket": tickets.select("ticketID").distinct()}
    gone_flights = written(snap["flight"].select("flightID").join(wanted["flight"], "flightID", "left_semi"))
    carried = snap["ticket"].join(gone_flights.withColumnRenamed("flightID", "carrier"), "carrier", "left_semi")
    named = snap["ticket"].join(wanted["ticket"], "ticketID", "left_semi")
    gone_tickets = written(carried.select("ticketID").union(named.select("ticketID")).distinct())
    tables = {
        "flight": snap["flight"].join(gone_flights, "flightID", "left_anti"),
        "ticket": snap["ticket"].join(gone_tickets, "ticketID", "left_anti"),
    }

    def reported(name: str, keys: DataFrame, action: str) -> DataFrame:
        return keys.select(F.lit(name).alias("table_name"), F.col(keys.columns[0]).alias("row_key"), F.lit(action).alias("action"))

    return tables, _union([
        reported("flight", gone_flights, "deleted"),
        reported("ticket", gone_tickets, "deleted"),
        reported("flight", wanted["flight"].join(gone_flights, "flightID", "left_anti"), "rejected"),
        reported("ticket", wanted["ticket"].join(gone_tickets, "ticketID", "left_anti"), "rejected"),
    ])


def _blocked_renames(rows: DataFrame) -> DataFrame:
    """old_value of the renames whose chain ends at a flight that keeps its ID.

    Each row points to the row that frees its new_value. Following the pointers of pointers
    halves what is left of every chain in each round; rows of a ring never reach an end.
    """
    frees = rows.select(F.col("old_value").alias("new_value"), F.lit(True).alias("freed"))
    state = written(rows.join(frees, "new_value", "left").select(
        "old_value", F.when(F.col("taken") & F.col("freed"), F.col("new_value")).alias("next"),
        (F.coalesce("taken", F.lit(False)) & F.col("freed").isNull()).alias("blocked")))
    reach, waiting = 1, state.filter("next is not null").count()
    while reach <= waiting:
        ahead = state.select(F.col("old_value").alias("next"), F.col("next").alias("after"), F.col("blocked").alias("end"))
        state = written(state.join(ahead, "next", "left").select(
            "old_value", F.col("after").alias("next"), (F.col("blocked") | F.coalesce("end", F.lit(False))).alias("blocked")))
        reach *= 2
    return state.filter("blocked").select("old_value")


def decided_renames(keys: DataFrame, mapping: DataFrame, held: DataFrame | None = None, valid: Column | None = None) -> DataFrame:
    """The rows of ``mapping`` (old_value, new_value) with ``accepted``, by the rules of :func:`cascade_rekey`.

    ``keys`` are the table's keys and ``held`` those that must not change, both in a column old_value; ``valid`` is
    another condition on a mapping row.
    """
    ids = keys.withColumn("known", F.lit(True))
    repeats = mapping.groupBy("old_value").agg(F.count(F.lit(1)).alias("uses"))
    named = mapping.select("old_value", "new_value").join(repeats, "old_value", "left").join(ids, "old_value", "left")
    if held is not None:
        named = named.join(held.withColumn("held", F.lit(True)), "old_value", "left").withColumn("known", F.col("known") & F.col("held").isNull())
    named = named.withColumn("first_pass", F.coalesce(F.col("known"), F.lit(False)) & (F.col("uses") == 1) & F.col("new_value").isNotNull()
                             & (F.lit(True) if valid is None else F.coalesce(valid, F.lit(False))))
    shared = named.filter("first_pass").groupBy("new_value").agg(F.count(F.lit(1)).alias("claims"))
    taken = keys.select(F.col("old_value").alias("new_value"), F.lit(True).alias("taken"))
    checked = written(
        named.join(taken, "new_value", "left").join(shared, "new_value", "left")
        .withColumn("valid", F.col("first_pass") & (F.coalesce(F.col("claims"), F.lit(0)) == 1)))
    refused = _blocked_renames(checked.filter("valid").select("old_value", "new_value", "taken")).withColumn("blocked", F.lit(True))
    return checked.join(refused, "old_value", "left").withColumn("accepted", F.col("valid") & F.col("blocked").isNull())


def cascade_rekey(snap: Snapshot, mapping: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Rename flight IDs by ``mapping`` (old_value, new_value) and carry them into tickets.

    A mapping row is rejected if old_value is not a flightID or occurs in several
    mapping rows, if new_value is null, or if several otherwise valid rows share its
    new_value. Then a row whose new_value is an existing flightID is rejected unless the
    row that renames that flight is accepted, so a rejection spreads back along a chain,
    while a closed ring is accepted. No flightID occurs twice afterwards.
    Returns the renamed flight and ticket tables and a report: table_name, row_key,
    old_value, new_value, action ('renamed' or 'rejected').
    """
    checked = decided_renames(snap["flight"].select(F.col("flightID").alias("old_value")).distinct(), mapping)
    moves = checked.filter("accepted").select("old_value", "new_value")
    flight_moves = moves.withColumnRenamed("old_value", "flightID")
    ticket_moves = moves.withColumnRenamed("old_value", "carrier")
    flight = snap["flight"].join(flight_moves, "flightID", "left")
    ticket = snap["ticket"].join(ticket_moves, "carrier", "left")
    tables = {
        "flight": flight.select(
            *[F.coalesce("new_value", "flightID").alias("flightID") if c == "flightID" else F.col(c)
              for c in snap["flight"].columns]),
        "ticket": ticket.select(
            *[F.coalesce("new_value", "carrier").alias("carrier") if c == "carrier" else F.col(c)
              for c in snap["ticket"].columns]),
    }
    changed = F.col("new_value").isNotNull() & (F.col("new_value") != F.col("old"))
    report = _union([
        flight.withColumn("old", F.col("flightID")).filter(changed).select(
            F.lit("flight").alias("table_name"), F.col("new_value").alias("row_key"),
            F.col("old").alias("old_value"), "new_value", F.lit("renamed").alias("action")),
        ticket.withColumn("old", F.col("carrier")).filter(changed).select(
            F.lit("ticket").alias("table_name"), F.col("ticketID").alias("row_key"),
            F.col("old").alias("old_value"), "new_value", F.lit("renamed").alias("action")),
        checked.filter(~F.col("accepted")).select(
            F.lit("mapping").alias("table_name"), F.col("old_value").alias("row_key"), "old_value",
            "new_value", F.lit("rejected").alias("action")).distinct(),
    ])
    return tables, report


_TABLES = ("airline", "airport", "leg", "airplane", "route_path", "flight", "person", "pilot", "passenger", "ticket")


def _violations_job(fn, label):
    def run(spark: SparkSession, sf_dir: str) -> DataFrame:
        return publish(fn(load_snapshot(spark, sf_dir, _TABLES)), label)

    run.__name__ = f"{label}_job"
    run.__qualname__ = run.__name__
    run.__doc__ = f"{label} over the snapshot under the given folder, written as a table."
    return run


key_violations_job = _violations_job(key_violations, "key_violations")
foreign_key_violations_job = _violations_job(foreign_key_violations, "foreign_key_violations")
value_violations_job = _violations_job(value_violations, "value_violations")
audit_constraints_job = _violations_job(audit_constraints, "audit_constraints")


def cascade_delete_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete every airplane with seat_capacity <= 0, cascading; write the reduced snapshot."""
    snap = load_snapshot(spark, sf_dir)
    keys = snap["airplane"].filter(F.col("seat_capacity") <= 0).select("airlineID", "tail_num")
    tables, report = cascade_delete(snap, keys)
    out = fresh_path(spark, "cascade_delete")
    write_changes(snap, tables, f"{out}/snapshot")
    return publish(report, "cascade_delete", f"{out}/report")


def delete_orphans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delete flights whose route has no path, and tickets of people who do not exist; write the reduced snapshot.

    The carriers of tickets for unknown flights are given as keys too, so that the report lists them as rejected.
    """
    snap = load_snapshot(spark, folder)
    unrouted = snap["flight"].join(snap["route_path"], "routeID", "left_anti").select("flightID")
    unknown = snap["ticket"].select(F.col("carrier").alias("flightID")).join(snap["flight"], "flightID", "left_anti")
    unowned = snap["ticket"].join(snap["person"], F.col("customer") == F.col("personID"), "left_anti").select("ticketID")
    tables, report = delete_flights_and_tickets(snap, unrouted.union(unknown), unowned)
    out = fresh_path(spark, "delete_orphans")
    write_changes(snap, tables, f"{out}/snapshot")
    return publish(report, "delete_orphans", f"{out}/report")


def cascade_rekey_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rename every flightID F to lower(F), carrying it into tickets; write the renamed snapshot."""
    snap = load_snapshot(spark, sf_dir)
    mapping = snap["flight"].select(F.col("flightID").alias("old_value"), F.lower("flightID").alias("new_value"))
    tables, report = cascade_rekey(snap, mapping)
    out = fresh_path(spark, "cascade_rekey")
    write_changes(snap, tables, f"{out}/snapshot")
    return publish(report, "cascade_rekey", f"{out}/report")
