"""Declared schemas of the airline domain tables, the request feed and result captures.

Times are integer seconds since midnight and may pass 24:00:00. Pilot licences and
ticket seats are stored as string lists on their parent rows.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


AIRLINE = _struct(("airlineID", S), ("revenue", I))

AIRPORT = _struct(
    ("airportID", S), ("airport_name", S), ("city", S), ("state", S), ("locationID", S)
)

LEG = _struct(("legID", S), ("distance", I), ("departure", S), ("arrival", S))

AIRPLANE = _struct(
    ("airlineID", S),
    ("tail_num", S),
    ("seat_capacity", I),
    ("speed", I),
    ("locationID", S),
    ("plane_type", S),
    ("skids", T.BooleanType()),
    ("propellers", I),
    ("jet_engines", I),
)

ROUTE_PATH = _struct(("routeID", S), ("legID", S), ("sequence", I))

FLIGHT = _struct(
    ("flightID", S),
    ("routeID", S),
    ("support_airline", S),
    ("support_tail", S),
    ("progress", I),
    ("airplane_status", S),
    ("next_time", I),
)

PERSON = _struct(("personID", S), ("first_name", S), ("last_name", S), ("locationID", S))

PILOT = _struct(
    ("personID", S),
    ("taxID", S),
    ("experience", I),
    ("flying_airline", S),
    ("flying_tail", S),
    ("licenses", T.ArrayType(S, True)),
)

PASSENGER = _struct(("personID", S), ("miles", I))

TICKET = _struct(
    ("ticketID", S),
    ("cost", I),
    ("carrier", S),
    ("customer", S),
    ("deplane_at", S),
    ("seats", T.ArrayType(S, True)),
)

DOMAIN_SCHEMAS: dict[str, T.StructType] = {
    "airline": AIRLINE,
    "airport": AIRPORT,
    "leg": LEG,
    "airplane": AIRPLANE,
    "route_path": ROUTE_PATH,
    "flight": FLIGHT,
    "person": PERSON,
    "pilot": PILOT,
    "passenger": PASSENGER,
    "ticket": TICKET,
}

DOMAIN_TABLES: tuple[str, ...] = tuple(DOMAIN_SCHEMAS)

# Primary keys of the domain tables.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "airline": ("airlineID",),
    "airport": ("airportID",),
    "leg": ("legID",),
    "airplane": ("airlineID", "tail_num"),
    "route_path": ("routeID", "legID", "sequence"),
    "flight": ("flightID",),
    "person": ("personID",),
    "pilot": ("personID",),
    "passenger": ("personID",),
    "ticket": ("ticketID",),
}

# Counter columns that older extracts may lack; a missing one loads as 0.
DEFAULTED_COLUMNS: dict[str, dict[str, int]] = {
    "pilot": {"experience": 0},
    "passenger": {"miles": 0},
}

REQUEST_ARGS = _struct(
    ("airlineID", S),
    ("tail_num", S),
    ("seat_capacity", I),
    ("speed", I),
    ("locationID", S),
    ("plane_type", S),
    ("skids", T.BooleanType()),
    ("propellers", I),
    ("jet_engines", I),
    ("airportID", S),
    ("airport_name", S),
    ("city", S),
    ("state", S),
    ("personID", S),
    ("first_name", S),
    ("last_name", S),
    ("taxID", S),
    ("experience", I),
    ("flying_airline", S),
    ("flying_tail", S),
    ("miles", I),
    ("license", S),
    ("flightID", S),
    ("routeID", S),
    ("support_airline", S),
    ("support_tail", S),
    ("progress", I),
    ("airplane_status", S),
    ("next_time", I),
    ("ticketID", S),
    ("cost", I),
    ("carrier", S),
    ("customer", S),
    ("deplane_at", S),
    ("seat_number", S),
    ("legID", S),
    ("distance", I),
    ("departure", S),
    ("arrival", S),
)

CHANGE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("op", S, True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("submitted_by", S, True),
        T.StructField("args", REQUEST_ARGS, True),
    ]
)

RESULT_ROWS = _struct(("step_id", I), ("query_id", I), ("side", S), ("row_hash", S))


def same_shape(actual: T.StructType, declared: T.StructType) -> bool:
    """True when both schemas have the same column names, order and types (nullability ignored)."""
    def strip(dt: T.DataType) -> T.DataType:
        if isinstance(dt, T.StructType):
            return T.StructType([T.StructField(f.name, strip(f.dataType), True) for f in dt.fields])
        if isinstance(dt, T.ArrayType):
            return T.ArrayType(strip(dt.elementType), True)
        return dt

    return strip(actual) == strip(declared)
