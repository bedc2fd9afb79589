-- Every takeoff request after boarding its flight: takeoff outcome and people boarded.
WITH t AS (
WITH r AS (SELECT DISTINCT request_id, args.flightID AS flightID FROM change_requests WHERE op = 'flight_takeoff'),
p AS (SELECT DISTINCT routeID, legID, sequence FROM route_path),
len AS (SELECT routeID, max(sequence) AS n FROM p GROUP BY routeID),
slot AS (SELECT routeID, sequence, min(legID) AS legID FROM p GROUP BY routeID, sequence HAVING count(*) = 1),
slotleg AS (SELECT s.routeID, s.sequence, l.legID, l.departure, l.arrival, l.distance
            FROM slot s JOIN leg l ON l.legID = s.legID),
pos AS (SELECT f.flightID,
               CASE WHEN f.progress = 0 THEN sl.departure WHEN f.airplane_status = 'on_ground' THEN sl.arrival END AS airport,
               (f.airplane_status = 'on_ground' AND f.progress = len.n) AS ended
        FROM flight f JOIN len ON len.routeID = f.routeID
        JOIN slotleg sl ON sl.routeID = f.routeID AND sl.sequence = greatest(f.progress, 1)
        WHERE f.airplane_status IN ('on_ground', 'in_flight') AND f.progress IS NOT NULL
          AND f.progress BETWEEN 0 AND len.n AND NOT (f.airplane_status = 'in_flight' AND f.progress = 0)),
planes AS (SELECT airlineID, tail_num, first(locationID) AS plane_location, first(plane_type) AS plane_type,
                  first(speed) AS speed FROM (SELECT DISTINCT * FROM airplane) GROUP BY airlineID, tail_num),
ports AS (SELECT airportID, first(locationID) AS airport_location FROM airport GROUP BY airportID),
fc AS (SELECT r.*, f.flightID IS NOT NULL AS flight_known, f.routeID, f.support_airline, f.support_tail, f.progress,
              f.airplane_status, f.next_time, len.n AS num_legs, pos.airport, pos.ended,
              pl.airlineID IS NOT NULL AS plane_known, pl.plane_location, pl.plane_type, pl.speed, po.airport_location
       FROM r LEFT JOIN flight f ON f.flightID = r.flightID
       LEFT JOIN len ON len.routeID = f.routeID
       LEFT JOIN pos ON pos.flightID = f.flightID
       LEFT JOIN planes pl ON pl.airlineID = f.support_airline AND pl.tail_num = f.support_tail
       LEFT JOIN ports po ON po.airportID = pos.airport),
crewc AS (SELECT flying_airline, flying_tail, count(*) AS crew FROM pilot
          WHERE flying_airline IS NOT NULL AND flying_tail IS NOT NULL GROUP BY ALL),
t AS (SELECT fc.*, coalesce(cc.crew, 0) AS crew,
             CASE WHEN fc.plane_type = 'jet' THEN 2 WHEN fc.plane_type = 'prop' THEN 1 ELSE 0 END AS needed,
             nl.distance
      FROM fc LEFT JOIN crewc cc ON cc.flying_airline = fc.support_airline AND cc.flying_tail = fc.support_tail
      LEFT JOIN slotleg nl ON nl.routeID = fc.routeID AND nl.sequence = fc.progress + 1),
g0 AS (SELECT s.*, support_airline AS _k0_0, support_tail AS _k0_1,
         CASE WHEN NOT coalesce(flight_known, false) THEN 'unknown flight'
         WHEN NOT coalesce(airplane_status = 'on_ground', false) THEN 'flight is not on_ground'
         WHEN NOT coalesce(progress >= 0 AND progress < num_legs, false) THEN 'route has ended or progress outside the route'
         WHEN NOT coalesce(plane_known, false) THEN 'airplane does not exist'
         WHEN NOT coalesce(crew < needed OR (distance > 0 AND speed > 0), false) THEN 'next leg distance or airplane speed missing or not positive'
         END AS reason FROM t s),
j AS (SELECT g.* REPLACE (CASE WHEN g.reason IS NOT NULL THEN g.reason
         WHEN g._k0_0 IS NOT NULL AND g._k0_1 IS NOT NULL AND g.request_id > (SELECT min(v.request_id) FROM g0 v WHERE v.reason IS NULL AND v._k0_0 = g._k0_0 AND v._k0_1 = g._k0_1) THEN 'conflict: a lower request_id holds the same airplane'
         END AS reason) FROM g0 g)
SELECT request_id, CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN crew < needed THEN 'delayed' ELSE 'applied' END AS status,
       reason FROM j
),
b AS (
WITH r AS (SELECT DISTINCT request_id, args.flightID AS flightID FROM change_requests WHERE op = 'flight_takeoff'),
p AS (SELECT DISTINCT routeID, legID, sequence FROM route_path),
len AS (SELECT routeID, max(sequence) AS n FROM p GROUP BY routeID),
slot AS (SELECT routeID, sequence, min(legID) AS legID FROM p GROUP BY routeID, sequence HAVING count(*) = 1),
slotleg AS (SELECT s.routeID, s.sequence, l.legID, l.departure, l.arrival, l.distance
            FROM slot s JOIN leg l ON l.legID = s.legID),
pos AS (SELECT f.flightID,
               CASE WHEN f.progress = 0 THEN sl.departure WHEN f.airplane_status = 'on_ground' THEN sl.arrival END AS airport,
               (f.airplane_status = 'on_ground' AND f.progress = len.n) AS ended
        FROM flight f JOIN len ON len.routeID = f.routeID
        JOIN slotleg sl ON sl.routeID = f.routeID AND sl.sequence = greatest(f.progress, 1)
        WHERE f.airplane_status IN ('on_ground', 'in_flight') AND f.progress IS NOT NULL
          AND f.progress BETWEEN 0 AND len.n AND NOT (f.airplane_status = 'in_flight' AND f.progress = 0)),
planes AS (SELECT airlineID, tail_num, first(locationID) AS plane_location, first(plane_type) AS plane_type,
                  first(speed) AS speed FROM (SELECT DISTINCT * FROM airplane) GROUP BY airlineID, tail_num),
ports AS (SELECT airportID, first(locationID) AS airport_location FROM airport GROUP BY airportID),
fc AS (SELECT r.*, f.flightID IS NOT NULL AS flight_known, f.routeID, f.support_airline, f.support_tail, f.progress,
              f.airplane_status, f.next_time, len.n AS num_legs, pos.airport, pos.ended,
              pl.airlineID IS NOT NULL AS plane_known, pl.plane_location, pl.plane_type, pl.speed, po.airport_location
       FROM r LEFT JOIN flight f ON f.flightID = r.flightID
       LEFT JOIN len ON len.routeID = f.routeID
       LEFT JOIN pos ON pos.flightID = f.flightID
       LEFT JOIN planes pl ON pl.airlineID = f.support_airline AND pl.tail_num = f.support_tail
       LEFT JOIN ports po ON po.airportID = pos.airport),
g0 AS (SELECT s.*, support_airline AS _k0_0, support_tail AS _k0_1,
         CASE WHEN NOT coalesce(flight_known, false) THEN 'unknown flight'
         WHEN NOT coalesce(airplane_status = 'on_ground', false) THEN 'flight is not on_ground'
         WHEN NOT coalesce(plane_known, false) THEN 'airplane does not exist'
         WHEN NOT coalesce(plane_location IS NOT NULL, false) THEN 'airplane has no location'
         WHEN NOT coalesce(airport_location IS NOT NULL, false) THEN 'current airport unknown or without a location'
         END AS reason FROM fc s),
j AS (SELECT g.* REPLACE (CASE WHEN g.reason IS NOT NULL THEN g.reason
         WHEN g._k0_0 IS NOT NULL AND g._k0_1 IS NOT NULL AND g.request_id > (SELECT min(v.request_id) FROM g0 v WHERE v.reason IS NULL AND v._k0_0 = g._k0_0 AND v._k0_1 = g._k0_1) THEN 'conflict: a lower request_id holds the same airplane'
         END AS reason) FROM g0 g),
ok AS (SELECT * FROM j WHERE reason IS NULL),
cand AS (SELECT DISTINCT ok.request_id, pe.personID
         FROM ok JOIN ticket t ON t.carrier = ok.flightID
         JOIN person pe ON pe.personID = t.customer AND pe.locationID = ok.airport_location
         WHERE EXISTS (SELECT 1 FROM p JOIN leg l ON l.legID = p.legID
                       WHERE p.routeID = ok.routeID AND p.sequence > ok.progress AND l.arrival = t.deplane_at)),
moved AS (SELECT personID, min(request_id) AS request_id FROM cand GROUP BY personID),
cnt AS (SELECT request_id, count(*) AS n FROM moved GROUP BY request_id)
SELECT j.request_id, CASE WHEN reason IS NULL THEN 'applied' ELSE 'rejected' END AS status, reason, coalesce(cnt.n, 0)::BIGINT AS people_moved
FROM j LEFT JOIN cnt ON cnt.request_id = j.request_id
)
SELECT t.request_id, t.status, t.reason, coalesce(b.people_moved, 0)::BIGINT AS people_moved
FROM t LEFT JOIN b ON b.request_id = t.request_id
