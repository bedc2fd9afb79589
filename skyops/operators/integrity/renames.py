"""Renaming the keys of airplanes, airports, routes and tickets, and carrying the new keys into the rows that follow."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyops.functions import key_text
from skyops.operators.integrity import decided_renames
from skyops.session import staged
from skyops.sources.schemas import PRIMARY_KEYS
from skyops.sources.snapshot import Snapshot

# The key of each table that can be renamed, and the references that take over the new key.
KEYS = {"airplane": ("airlineID", "tail_num"), "airport": ("airportID",), "route_path": ("routeID",), "ticket": ("ticketID",)}
FOLLOWERS = (("flight", "airplane", ("support_airline", "support_tail")), ("ticket", "airport", ("deplane_at",)))
# References that forbid the key they name to change; a route exists only through its path rows, which do so too.
HOLDERS = {"airplane": (("pilot", ("flying_airline", "flying_tail")),), "airport": (("leg", ("departure",)), ("leg", ("arrival",))),
           "route_path": (("route_path", ("routeID",)),), "ticket": ()}


def rename_keys(snap: Snapshot, mapping: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Rename keys by ``mapping`` (mapped_table, old_value, new_value); an airplane's key is written airlineID|tail_num.

    Refused are airplanes with an assigned pilot, airports that a leg names and routes with path rows. All others are
    decided as in :func:`~skyops.operators.integrity.cascade_rekey`, each table for itself: two keys may swap, but none
    may occur twice afterwards. Flights follow their airplane and tickets the airport where they end.

    Returns the changed tables and a report: mapped_table, table_name, row_key (after all renamings), old_value,
    new_value, action ('renamed' or 'rejected').
    """
    moves, rejected = {}, []
    for table, columns in KEYS.items():
        wanted = mapping.filter(F.col("mapped_table") == table).select("old_value", "new_value")
        held = [snap[holder].select(*names).dropna().select(key_text(*names).alias("old_value")) for holder, names in HOLDERS[table]]
        held = reduce(DataFrame.union, held).distinct() if held else None
        decided = decided_renames(snap[table].select(key_text(*columns).alias("old_value")).distinct(), wanted, held,
                                  F.size(F.split("new_value", r"\|", len(columns))) == len(columns))
        moves[table] = staged(decided.filter("accepted and old_value != new_value").select("old_value", "new_value"))
        rejected.append(decided.filter("not accepted").select(
            F.lit(table).alias("mapped_table"), F.lit("mapping").alias("table_name"), F.col("old_value").alias("row_key"),
            "old_value", "new_value", F.lit("rejected").alias("action")).distinct())
    changes = [(table, table, columns) for table, columns in KEYS.items()] + list(FOLLOWERS)
    tables, reports = {}, []
    for name in dict.fromkeys(table for table, _, _ in changes):
        rows, found = snap[name], []
        for table, mapped, columns in changes:
            if table == name:
                old, new = f"{mapped}_old", f"{mapped}_new"
                rows = rows.withColumn(old, F.when(reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in columns)), key_text(*columns))) \
                    .join(moves[mapped].toDF(old, new), old, "left")
                values = F.split(new, r"\|", len(columns))
                rows = rows.withColumns({c: F.when(F.col(new).isNull(), F.col(c)).otherwise(values[i] if len(columns) > 1 else F.col(new))
                                         for i, c in enumerate(columns)})
                found.append(F.when(F.col(new).isNotNull(), F.struct(
                    F.lit(mapped).alias("mapped_table"), F.col(old).alias("old_value"), F.col(new).alias("new_value"))))
        tables[name] = rows.select(*snap[name].columns)
        reports.append(rows.select(key_text(*PRIMARY_KEYS[name]).alias("row_key"), F.explode(F.array_compact(F.array(*found))).alias("c")).select(
            "c.mapped_table", F.lit(name).alias("table_name"), "row_key", "c.old_value", "c.new_value", F.lit("renamed").alias("action")))
    return tables, reduce(DataFrame.unionByName, [*reports, *rejected])
