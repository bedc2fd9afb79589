"""Near duplicates by fingerprints against all pairs, on random texts made up for the test."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from skyops.llm import simhash
from skyops.llm.components import components

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(prints, most):
    """The least index in each node's component, by comparing all pairs."""
    near = [np.flatnonzero(np.bitwise_count(prints ^ p) <= most) for p in prints]
    least = np.arange(prints.size)
    while True:
        new = np.array([least[n].min() for n in near])
        if (new == least).all():
            return least
        least = new


def test_components_match_all_pairs(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcÉé'", k=rng.randint(1, 6))) for _ in range(400)]
    rows = [(0, None), (1, ""), (2, " \t\r\n"), (3, "One"), (4, "one  two\tthree"), (5, "A b c d"), (6, "x" * 70_000), (7, "Ab c " * 30_000)]
    for i in range(10, 200):
        words = rng.choices(vocabulary, k=rng.randint(1, 400))
        rows.append((i, " ".join(words)))
        for copy in range(rng.choice([0, 0, 1, 4])):
            words[rng.randrange(len(words))] = "changed"
            rows.append((1000 * (copy + 1) + i, "\n".join(words)))
    rows += [rows[20], (None, rows[30][1]), (None, "nobody else says this")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, bits int, bucket string")
    prints = np.array([plain_fingerprint(t) for _, t in rows], np.uint64)
    root = grouped(prints, 4)
    ids = {r: min((rows[k][0] for k in np.flatnonzero(root == r) if rows[k][0] is not None), default=None) for r in set(root)}
    want = [(i, f"{p:016x}", ids[r]) for (i, _), p, r in zip(rows, prints, root)]
    got = [tuple(r) for r in simhash.near_duplicates(docs.repartition(3)).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(got, key=key) == sorted(want, key=key)
    assert len(set(root)) < len(rows) - 20
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most", [1 << 20, 3000])
def test_large_buckets_are_split_until_they_fit(spark, monkeypatch, most):
    monkeypatch.setattr(simhash, "MOST_VARIANTS", most)
    rng = np.random.default_rng(4)
    centre = rng.integers(0, 1 << 63, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (150, 4), dtype=np.uint64)
    prints = np.unique(np.concatenate([centre ^ np.bitwise_xor.reduce(flips, 1), rng.integers(0, 1 << 63, 50, dtype=np.uint64)]))
    nodes = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "bits long")
    roots = {r["node"]: r["root"] for r in components(simhash.links(nodes, 2)).collect()}
    got = [roots.get(int(p), int(p)) for p in prints.view(np.int64)]
    want = grouped(prints, 4)
    assert len(set(zip(got, want))) == len(set(got)) == len(set(want))


def test_hashes_are_those_of_spark(spark):
    words = "the same words in both".encode()
    got = np.concatenate(list(simhash.shingle_hashes(words, 4))).view(np.int64).tolist()
    assert got == list(spark.range(1).select(F.xxhash64(F.lit("the same words in")), F.xxhash64(F.lit("same words in both"))).first())
