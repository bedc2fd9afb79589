"""Histories restore every capture, on captures made up for the test."""

import random
from collections import Counter

from skyops.operators.reconcile.history import restore, row_history


def test_every_capture_can_be_restored(spark):
    rng = random.Random(17)
    steps = [2, 3, 5, 8, 9, 20, 21]
    kinds = [("a", 1), ("A", 1), (None, 1), (None, None), ("b", 2)]
    captures = {s: Counter({k: rng.choice([0, 0, 1, 1, 2]) for k in kinds}) for s in steps}
    captures[8] = Counter()  # an empty table
    rows = [(s, *k) for s, capture in captures.items() for k in capture.elements()]
    frame = spark.createDataFrame(rows, "step int, name string, n int")
    history = row_history(frame, spark.createDataFrame([(s,) for s in steps], "step int")).cache()
    for s in steps:
        assert Counter(tuple(r) for r in restore(history, s).collect()) == +captures[s]
    periods = sum(copies not in (0, before) for k in kinds
                  for before, copies in zip([0, *(captures[s][k] for s in steps)], [captures[s][k] for s in steps]))
    assert history.count() == periods
