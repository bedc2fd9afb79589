"""The Merkle manifest against a plain tree, on made-up rows with null, repeated, negative and far-off ids."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from skyops.llm import merkle

ROWS = "doc_id long, source string, lang string, n_chars long, text string, tree string, part int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def grow(nodes):
    """The top of a tree, and for each node the siblings on its way there."""
    ways, places, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for i, at in enumerate(places):
            run = level[at // 8 * 8:at // 8 * 8 + 8]
            ways[i].append(("".join(run[:at % 8]), "".join(run[at % 8 + 1:])))
            places[i] = at // 8
        level = [digest(*level[k:k + 8]) for k in range(0, len(level), 8)]
    return level[0], ways


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    ids = [*range(600), *rng.sample(range(-90_000, 90_000), 300), 2 ** 62, -2 ** 63, 2 ** 63 - 1, None, None, None, 7, 7, 40_000, 40_000]
    made = [(i, rng.choice(["web", None]), rng.choice(["en", "en", "é", None]), rng.randint(0, 9), rng.choice(["", "Text", None]), "x", 1)
            for i in ids]
    return [*made, *made[5:8], (1, "web", "only one", 1, "Alone", "x", 1)]


def test_every_way_leads_from_its_leaf_to_the_root(spark, rows):
    got = merkle.manifest(spark.createDataFrame(rows, ROWS).repartition(3)).collect()
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(((row[0] is not None, row[0] or 0), leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: grow([d for _, d in sorted(groups[g])]) for g in names}
    root, above = grow([trees[g][0] for g in names])
    want = [(g, place, d, trees[g][0], root, trees[g][1][place] + above[k])
            for k, g in enumerate(names) for place, (_, d) in enumerate(sorted(groups[g]))]
    key = lambda r: (r[0] or "", r[1])
    assert sorted(((r["group"], r["place"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["way"]]) for r in got),
                  key=key) == sorted(want, key=key)


def test_only_changed_rows_fail_the_audit(spark, rows):
    docs = spark.createDataFrame(rows, ROWS)
    changed = merkle.leaf("doc_id", "source", "lang", "n_chars", F.lower("text"))
    got = merkle.audit(docs, F.when(F.col("doc_id") % 2 == 0, changed)).collect()
    assert len(got) == len(rows)
    assert sum(not r["verified"] for r in got) == sum(r[0] is not None and r[0] % 2 == 0 and r[4] not in (None, "") for r in rows)
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in got)


def test_trees_higher_than_one_table(spark):
    docs = spark.range(5000).selectExpr("id doc_id", "'web' source", "'en' lang", "id n_chars", "'t' text")
    got = merkle.audit(docs).select("root", "verified").distinct().collect()
    root, _ = grow([leaf((i, "web", "en", i, "t")) for i in range(5000)])
    assert [tuple(r) for r in got] == [(root, True)]


def test_an_empty_table_has_an_empty_manifest(spark, rows):
    assert merkle.manifest(spark.createDataFrame(rows, ROWS).limit(0)).count() == 0
