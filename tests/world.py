"""A small airline world built in the tests, with the awkward rows the operators must handle.

All names, places and people here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from skyops.sources.schemas import CHANGE_REQUESTS, DOMAIN_SCHEMAS
from skyops.sources.snapshot import Snapshot

AIRLINE = [("AL", 10), ("BL", None)]
AIRPORT = [
    ("AAA", "Alpha Field", "Xville", "S1", "port_1"),
    ("BBB", "Bravo Intl", "Xville", "S1", "port_2"),
    ("CCC", "Charlie", "Yton", "S2", "port_3"),
    ("DDD", None, "Yton", "S2", None),
    ("EEE", "Echo", "Xville ", "S1", "port_5"),
]
LEG = [
    ("l1", 100, "AAA", "BBB"),
    ("l2", 200, "BBB", "CCC"),
    ("l3", 300, "CCC", "AAA"),
    ("l4", 150, "BBB", "AAA"),
    ("l5", 250, "CCC", "DDD"),
    ("l6", 80, "ZZZ", "AAA"),
]
ROUTE_PATH = [
    ("r1", "l1", 1), ("r1", "l2", 2), ("r1", "l1", 1),
    ("r2", "l1", 1),
    ("r3", "l1", 1), ("r3", "l2", 2), ("r3", "l3", 3),
    ("r4", "l4", 1),
    ("r5", "l1", 1), ("r5", "l3", 2),
    ("r6", "l1", 1), ("r6", "l4", 1),
    ("r7", "l1", 1), ("r7", "l2", 3),
    ("r8", "lx", 1),
]
AIRPLANE = [
    ("AL", "t1", 4, 200, "plane_1", "jet", None, None, 2),
    ("AL", "t2", 2, 100, "plane_2", "prop", False, 2, None),
    ("BL", "t3", 3, 300, None, None, None, None, None),
    ("BL", "t4", 5, 150, "plane_4", "prop", True, 1, None),
    ("BL", "t5", 0, 90, "plane_5", "jet", None, None, 1),
]
FLIGHT = [
    ("f1", "r1", "AL", "t1", 1, "in_flight", 36000),
    ("f2", "r1", "AL", "t2", 0, "on_ground", 28800),
    ("f3", "r3", "BL", "t4", 3, "on_ground", 90000),
    ("f4", "r2", None, None, None, None, None),
    ("f5", "r1", "BL", "t3", 2, "on_ground", 28800),
    ("f6", "r6", "BL", "t5", 1, "on_ground", 100),
    ("f7", "r9", "AL", "t2", 0, "on_ground", 200),
]
PERSON = [
    ("p1", "Ann", "Ames", "plane_1"),
    ("p2", "Bo", None, "plane_1"),
    ("p3", "Cy", "Cole", "plane_1"),
    ("p4", "Di", "Dunn", "port_1"),
    ("p5", "Ed", "Eve", "port_1"),
    ("p9", "Fa", "Fox", "port_1"),
    ("p10", "Gu", "Gil", "port_1"),
    ("p11", "Hal", "Hu", "plane_4"),
    ("p12", "Ivy", "Ide", "port_3"),
    ("p13", None, "Jay", "nowhere"),
]
PILOT = [
    ("p1", "tax1", 5, "AL", "t1", ["jet"]),
    ("p2", "tax2", None, "AL", "t1", ["jet", "prop"]),
    ("p5", "tax5", 1, None, None, ["prop"]),
    ("p11", "tax11", 7, "BL", "t4", ["prop"]),
    ("p6", "tax6", 2, None, None, []),
    ("p12", "tax5", 3, "AL", "t9", ["Jet"]),
]
PASSENGER = [("p2", 100), ("p3", None), ("p4", 0), ("p9", 10), ("p10", 20), ("p7", 5)]
TICKET = [
    ("tk1", 100, "f1", "p3", "BBB", ["1A"]),
    ("tk2", 250, "f2", "p4", "CCC", ["2A", "2B"]),
    ("tk3", None, "f2", "p9", "BBB", ["2A"]),
    ("tk4", 90, "f1", "p2", "DDD", []),
    ("tk5", 60, "f3", "p10", "AAA", ["3C", "3C"]),
    ("tk6", 70, "fx", "p4", "AAA", ["9Z"]),
]

TABLE_ROWS = {
    "airline": AIRLINE, "airport": AIRPORT, "leg": LEG, "airplane": AIRPLANE, "route_path": ROUTE_PATH,
    "flight": FLIGHT, "person": PERSON, "pilot": PILOT, "passenger": PASSENGER, "ticket": TICKET,
}


def world(spark: SparkSession, **overrides) -> Snapshot:
    """The test world as a snapshot; ``overrides`` replace a table's rows."""
    rows = {**TABLE_ROWS, **overrides}
    return Snapshot({name: spark.createDataFrame(rows[name], DOMAIN_SCHEMAS[name]) for name in DOMAIN_SCHEMAS})


ARG_NAMES = [f.name for f in CHANGE_REQUESTS["args"].dataType.fields]
T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def feed(spark: SparkSession, requests: list[tuple[int, str, dict]], copies: int = 2):
    """A request feed: (request_id, op, args); every request is delivered ``copies`` times."""
    rows = []
    for request_id, op, args in requests:
        unknown = set(args) - set(ARG_NAMES)
        assert not unknown, unknown
        values = tuple(args.get(name) for name in ARG_NAMES)
        made = T0 + dt.timedelta(minutes=request_id)
        for _ in range(copies):
            rows.append((request_id, op, made, made + dt.timedelta(seconds=30), "tester", values))
    return spark.createDataFrame(rows, CHANGE_REQUESTS)


def rows(df, *cols, order=None):
    """Collect ``cols`` of ``df`` as sorted tuples."""
    picked = df.select(*cols) if cols else df
    return sorted(tuple(r) for r in picked.collect())


def by_id(outcomes, *cols):
    cols = cols or ("status",)
    return {r["request_id"]: tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]]
            for r in outcomes.collect()}
