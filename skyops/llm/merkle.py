"""A Merkle manifest of a table: one digest that stands for all rows, and for each row the way up to it.

Rows are leaves. Within a group (a language, say) they stand in order of their ids; every ``RUN``
neighbours are hashed into one node, again and again, until one is left, and the groups' last nodes are
hashed into the root in the same way. Whoever knows the root can check a single row by its way alone.

A leaf's place in its group is its id's rank, and ranks come from bitmaps: the ids of a group that lie in
one range of 32,768 are a bitmap, whose bits tasks set and merge before anything is shuffled. A directory
sums up the bits of all earlier bitmaps; the bits before an id in its own bitmap do the rest. So no leaf is
sorted. Only ranges in which an id is missing or repeated, where bits cannot tell the rows apart, are
sorted, in as many tasks as they need.

Nodes are then collected into slots by place, ``RUN`` ** ``LEVELS`` of them at once, which reduces several
levels in one shuffle. Every row is a leaf, repeated ones too: rows with the same id follow each other in
order of their digests, null ids and a null group come first. An empty table has an empty manifest. Columns
other than those named are not looked at.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from skyops.llm.blocks import computed
from skyops.llm.ordering import running_totals
from skyops.session import staged

RUN, LEVELS = 8, 3  # a place in octal digits is the way up
SPAN = RUN ** LEVELS
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

BITMAP = 1 << 15  # ids to a bitmap, the size of those that Spark's bitmap functions build
RANK = f"""bitmap_count(substring(bitmap, 1, cast(id & {BITMAP - 1} as int) div 8))
    + bit_count(cast(conv(hex(substring(bitmap, cast(id & {BITMAP - 1} as int) div 8 + 1, 1)), 16, 10) as int)
                & (shiftleft(1, cast(id & 7 as int)) - 1))"""

# Levels of a tree from an array of nodes, as many as lie below its top; ``many`` is how many nodes the whole tree has here.
TREE = f"""aggregate(
    slice(sequence(1, {LEVELS}), 1, if(many = 1, 0, least({LEVELS}, length(conv(cast(many - 1 as string), 10, {RUN}))))),
    array(slots.digest),
    (levels, _) -> concat(levels, array(transform(
        sequence(0, cast((size(element_at(levels, -1)) - 1) div {RUN} as int)),
        i -> sha2(array_join(slice(element_at(levels, -1), i * {RUN} + 1, {RUN}), ''), 256)))))"""
# Each slot with the siblings that stand before and after it, and those of the nodes above it.
WAYS = f"""transform(slots, (slot, j) -> struct(slot.place, slot.digest, slot.kept, transform(
    slice(levels, 1, size(levels) - 1), (level, k) -> struct(
        array_join(slice(level, cast(shiftright(j, 3 * k + 3) * {RUN} as int) + 1, shiftright(j, 3 * k) & 7), '') as before,
        array_join(slice(level, shiftright(j, 3 * k) + 2, 7 - (shiftright(j, 3 * k) & 7)), '') as after)) as way))"""


def leaf(*values: Column | str) -> Column:
    """The digest of a row: SHA-256 over its values, each preceded by its length in bytes, ``-`` for a null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def fold(digest: Column, way: Column) -> Column:
    """The root that a leaf's digest leads to along its way."""
    return F.aggregate(way, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def manifest(docs: DataFrame, columns: Sequence[str] = COLUMNS, id_col: str = "doc_id", group_col: str = "lang",
             found: Column | None = None) -> DataFrame:
    """(id, group, place, leaf, found, way, subroot, root) for every row.

    ``way`` lists, from the leaf up to the root, which digests stand before and after in each run. ``found`` is a
    digest to carry along, such as that of the same row in a copy of the table; null stands for the leaf itself.
    """
    rows = staged(docs.select(
        F.struct(F.col(group_col).cast("string").alias("name")).alias("tree"), F.col(id_col).cast("long").alias("id"),
        leaf(*columns).alias("digest"), (F.lit(None) if found is None else found).cast("string").alias("found"),
        F.monotonically_increasing_id().alias("row")))
    leaves, subroots = _grown(_placed(rows).withColumn("kept", F.struct("id", "found")))
    groups = running_totals(subroots.select("digest", F.col("tree").alias("kept")), ["kept"]).select(
        F.struct(F.lit(None).cast("string").alias("name")).alias("tree"), F.col("before").alias("place"),
        F.lit(subroots.count()).alias("many"), "digest", "kept")
    nodes, root = _grown(groups)
    ways = _ways(nodes, root.select("tree", "place", F.expr("cast(array() as array<struct<before: string, after: string>>)")
                                    .alias("way"), F.col("digest").alias("root")))
    found_ways = _ways(leaves, ways.select(F.col("kept").alias("tree"), F.lit(0).cast("long").alias("place"), "way",
                                           F.col("digest").alias("subroot"), "root"))
    return found_ways.select(
        F.col("kept.id").alias("id"), F.col("tree.name").alias("group"), "place", F.col("digest").alias("leaf"),
        F.coalesce("kept.found", "digest").alias("found"), "way", "subroot", "root")


def audit(docs: DataFrame, found: Column | None = None) -> DataFrame:
    """Check the digests ``found`` for documents against the manifest of the documents.

    One row per document: its leaf, the digest of its way, the root that what was found leads to, and whether
    that is the manifest's root.
    """
    return manifest(docs, found=found).withColumn("folded_root", fold(F.col("found"), F.col("way"))).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root",
        F.expr("sha2(array_join(transform(way, s -> concat(s.before, s.after)), ''), 256)").alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def _placed(rows: DataFrame) -> DataFrame:
    """The rows with their ``place`` in their tree and how ``many`` rows that has."""
    rows = rows.withColumn("part", F.struct("tree", F.expr(f"id div {BITMAP} - if(id % {BITMAP} < 0, 1, 0)").alias("ids")))
    maps = rows.groupBy("part").agg(F.expr(f"bitmap_construct_agg(id & {BITMAP - 1})").alias("bitmap"),
                                    F.count("*").alias("size"))
    maps = running_totals(maps, ["part"], "size").withColumn("tree", F.col("part.tree"))
    trees = maps.groupBy("tree").agg(F.min("before").alias("first"), F.sum("size").alias("many"))
    maps = computed(maps.join(trees, "tree").select(
        "part", "bitmap", "many", (F.col("before") - F.col("first")).alias("start"),
        F.expr("size = bitmap_count(bitmap)").alias("plain")))
    ranked = rows.join(maps.where("plain"), "part").withColumn("place", F.expr(f"start + {RANK}"))
    mixed = running_totals(rows.join(maps.where("not plain").drop("bitmap"), "part"), ["part", "id", "digest", "row"])
    mixed = mixed.join(mixed.groupBy("part").agg(F.min("before").alias("first")), "part").withColumn(
        "place", F.expr("start + before - first"))
    wanted = ["tree", "place", "many", "digest", "id", "found"]
    return ranked.select(wanted).union(mixed.select(wanted))


def _grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Reduce nodes (tree, place, many, digest, kept) to one for each tree: the tables on the way, and the last nodes."""
    tables = []
    while True:
        slots = nodes.groupBy("tree", "many", F.expr(f"place div {SPAN}").alias("part")).agg(
            F.array_sort(F.collect_list(F.struct("place", "digest", "kept"))).alias("slots"))
        tables.append(staged(slots.withColumn("levels", F.expr(TREE))))
        nodes = tables[-1].select("tree", F.col("part").alias("place"), F.expr(f"(many + {SPAN - 1}) div {SPAN}").alias("many"),
                                  F.expr("element_at(levels, -1)[0]").alias("digest"), F.lit(None).cast("string").alias("kept"))
        if nodes.where("many > 1").isEmpty():
            return tables, nodes


def _ways(tables: list[DataFrame], ways: DataFrame) -> DataFrame:
    """Carry the ways of the trees' last nodes down to the nodes of the first table."""
    for table in reversed(tables):
        ways = ways.withColumnsRenamed({"place": "part", "way": "rest"})
        carried = [c for c in ways.columns if c not in ("part", "rest")]
        ways = table.join(ways, ["tree", "part"]).select(*carried, "rest", F.inline(F.expr(WAYS))).withColumn(
            "way", F.concat("way", "rest")).drop("rest")
        if table is not tables[0]:
            ways = ways.drop("digest", "kept")
    return ways
