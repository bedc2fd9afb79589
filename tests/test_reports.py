from skyops.operators import checks, reports
from skyops.operators.positions import flight_positions
from world import PILOT, rows, world


def test_positions_follow_progress_and_skip_unknown_states(spark):
    snap = world(spark)
    pos = flight_positions(snap["flight"], snap["route_path"], snap["leg"])
    assert rows(pos, "flightID", "airplane_status", "progress", "num_legs", "leg_id", "airport", "ended") == [
        ("f1", "in_flight", 1, 2, "l1", None, False),
        ("f2", "on_ground", 0, 2, "l1", "AAA", False),
        ("f3", "on_ground", 3, 3, "l3", "AAA", True),
        ("f5", "on_ground", 2, 2, "l2", "CCC", True),
    ]


def test_flight_reports(spark):
    snap = world(spark)
    assert rows(reports.flights_in_the_air(snap)) == [
        ("AAA", "BBB", 1, "f1", "10:00:00", "10:00:00", "plane_1")]
    assert rows(reports.flights_on_the_ground(snap)) == [
        ("AAA", 2, "f2,f3", "08:00:00", "25:00:00", "plane_2,plane_4"),
        ("CCC", 1, "f5", "08:00:00", "08:00:00", None),
    ]


def test_people_reports_count_dual_roles_once_and_sort_as_text(spark):
    snap = world(spark)
    assert rows(reports.people_in_the_air(snap)) == [
        ("AAA", "BBB", 1, "plane_1", "f1", "10:00:00", "10:00:00", 2, 2, 3, "p1,p2,p3")]
    assert rows(reports.people_on_the_ground(snap)) == [
        ("AAA", "port_1", "Alpha Field", "Xville", "S1", 1, 3, 4, "p10,p4,p5,p9"),
        ("CCC", "port_3", "Charlie", "Yton", "S2", 1, 0, 1, "p12"),
    ]


def test_route_summary_aggregates_legs_and_flights_separately(spark):
    got = {r["route"]: tuple(r)[1:] for r in reports.route_summary(world(spark)).collect()}
    assert got["r1"] == (2, "l1,l2", 300, 3, "f1,f2,f5", "AAA->BBB,BBB->CCC")
    assert got["r4"] == (1, "l4", 150, 0, None, "BBB->AAA")
    assert got["r6"] == (2, "l1,l4", 250, 1, "f6", "AAA->BBB,BBB->AAA")
    assert "r8" not in got and "r9" not in got


def test_alternative_airports_compare_cities_exactly(spark):
    assert rows(reports.alternative_airports(world(spark))) == [
        ("Xville", "S1", 2, "AAA,BBB", "Alpha Field,Bravo Intl"),
        ("Yton", "S2", 2, "CCC,DDD", "Charlie"),
    ]


def test_dispatch_queue_orders_and_names_actions(spark):
    assert rows(reports.dispatch_queue(world(spark), 3)) == [
        (1, "f2", "08:00:00", "on_ground", "depart"),
        (2, "f5", "08:00:00", "on_ground", "retire"),
        (3, "f1", "10:00:00", "in_flight", "land"),
    ]


def test_crew_shortage_location_registry_and_roles(spark):
    snap = world(spark)
    assert rows(reports.crew_shortage(snap)) == [("f2", "prop", 1, 0, 28800)]
    registry = {r["locationID"]: tuple(r)[1:] for r in reports.location_registry(snap).collect()}
    assert registry["port_1"] == (1, 0, 4)
    assert registry["plane_1"] == (0, 1, 3)
    assert registry["port_2"] == (1, 0, 0)
    assert "nowhere" not in registry
    roles = {r["personID"]: tuple(r)[1:] for r in reports.person_roles(snap).collect()}
    assert roles["p2"] == (True, True, True, True)
    assert roles["p6"] == (False, True, False, False)
    assert roles["p7"] == (False, False, True, False)
    assert roles["p13"] == (True, False, False, False)


def test_quality_checks(spark):
    snap = world(spark)
    assert rows(checks.broken_routes(snap)) == [
        ("r5", False, False, False, True),
        ("r6", False, True, False, False),
        ("r7", True, False, False, False),
        ("r8", False, False, True, False),
    ]
    assert rows(checks.off_route_tickets(snap)) == [("tk4", "f1", "r1", "DDD")]
    assert rows(checks.seat_conflicts(snap)) == [("f2", "2A", 2, "tk2,tk3"), ("f3", "3C", 2, "tk5")]
    assert rows(checks.shared_airplanes(snap)) == [("AL", "t2", 2, "f2,f7")]
    assert rows(checks.asymmetric_legs(snap)) == [("l1", "l4", 100, 150), ("l4", "l1", 150, 100)]
    assert rows(checks.pilot_license_coverage(snap)) == []
    relabeled = [p if p[0] != "p11" else (*p[:5], ["Prop", None]) for p in PILOT]
    assert rows(checks.pilot_license_coverage(world(spark, pilot=relabeled)), "personID", "plane_type") == [
        ("p11", "prop")]


def test_ticket_cost_quantiles_are_within_rank_tolerance(spark):
    import random

    rng = random.Random(7)
    costs = [rng.randint(1, 500) for _ in range(2000)] + [None] * 5
    tickets = [(f"t{i}", c, "f1" if i % 3 else "f3", "p4", "BBB", []) for i, c in enumerate(costs)]
    out = {r["routeID"]: r for r in checks.ticket_cost_quantiles(world(spark, ticket=tickets)).collect()}
    for route, flight in (("r1", lambda i: i % 3), ("r3", lambda i: not i % 3)):
        values = sorted(c for i, c in enumerate(costs) if c is not None and flight(i))
        n = len(values)
        assert out[route]["priced"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = [k + 1 for k, v in enumerate(values) if v == out[route][col]]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)


def test_passenger_itineraries_order_tickets_by_flight_time(spark):
    got = {r["personID"]: (r["tickets"], r["total_cost"], r["itinerary"])
           for r in reports.passenger_itineraries(world(spark)).collect()}
    assert got["p4"] == (2, 320, "f2>CCC,fx>AAA")
    assert got["p9"] == (1, None, "f2>BBB")
    assert got["p2"] == (1, 90, "f1>DDD")
    assert "p5" not in got


def test_route_popularity_and_overbooking(spark):
    snap = world(spark)
    got = {r["routeID"]: tuple(r)[1:] for r in reports.route_popularity(snap).collect()}
    assert got["r1"] == (3, 4, 4, 440)
    assert got["r9"] == (1, 0, 0, None)
    assert rows(checks.overbooked_flights(snap)) == []
    tiny = [(a[0], a[1], 1, *a[3:]) if a[1] == "t2" else a for a in world(spark)["airplane"].collect()]
    assert rows(checks.overbooked_flights(world(spark, airplane=[tuple(a) for a in tiny]))) == [
        ("f2", "AL", "t2", 1, 2, 2, 1)]


def test_airport_departures_keep_the_next_k_per_airport(spark):
    snap = world(spark)
    assert rows(reports.airport_departures(snap, k=3, salts=4)) == [
        ("AAA", 1, "f2", "08:00:00", "BBB", "plane_2", False)]
    many = [(f"g{i}", "r1", "AL", "t1", 0, "on_ground", 1000 * (i % 7) + i) for i in range(40)]
    got = rows(reports.airport_departures(world(spark, flight=many), k=4, salts=5), "position", "flightID")
    expected = sorted(((1000 * (i % 7) + i, f"g{i}") for i in range(40)))[:4]
    assert got == [(n + 1, fid) for n, (_, fid) in enumerate(expected)]
