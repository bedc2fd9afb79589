-- People aboard airborne flights per airport pair of the current leg.
WITH p AS (SELECT DISTINCT routeID, legID, sequence FROM route_path),
len AS (SELECT routeID, max(sequence) AS n FROM p GROUP BY routeID),
slot AS (SELECT routeID, sequence, min(legID) AS legID FROM p GROUP BY routeID, sequence HAVING count(*) = 1),
pos AS (
  SELECT f.*, len.n AS num_legs, l.departure AS departing_from, l.arrival AS arriving_at,
         CASE WHEN f.airplane_status = 'on_ground' AND f.progress = 0 THEN l.departure
              WHEN f.airplane_status = 'on_ground' THEN l.arrival END AS airport,
         (f.airplane_status = 'on_ground' AND f.progress = len.n) AS ended
  FROM flight f
  JOIN len ON len.routeID = f.routeID
  JOIN slot s ON s.routeID = f.routeID AND s.sequence = greatest(f.progress, 1)
  JOIN leg l ON l.legID = s.legID
  WHERE f.airplane_status IN ('on_ground', 'in_flight') AND f.progress IS NOT NULL
    AND f.progress BETWEEN 0 AND len.n
    AND NOT (f.airplane_status = 'in_flight' AND f.progress = 0)),
planes AS (SELECT DISTINCT airlineID, tail_num, locationID, plane_type FROM airplane),
air AS (SELECT pos.departing_from, pos.arriving_at, pos.flightID, pos.next_time, pl.airlineID, pl.tail_num, pl.locationID
        FROM pos JOIN planes pl ON pl.airlineID = pos.support_airline AND pl.tail_num = pos.support_tail
        WHERE pos.airplane_status = 'in_flight' AND pl.locationID IS NOT NULL),
aboard AS (SELECT DISTINCT a.departing_from, a.arriving_at, a.locationID, pe.personID
           FROM air a JOIN person pe ON pe.locationID = a.locationID),
occ AS (SELECT DISTINCT departing_from, arriving_at, locationID FROM aboard),
ppl AS (SELECT departing_from, arriving_at,
               count(DISTINCT CASE WHEN personID IN (SELECT personID FROM pilot) THEN personID END) AS num_pilots,
               count(DISTINCT CASE WHEN personID IN (SELECT personID FROM passenger) THEN personID END) AS num_passengers,
               count(DISTINCT CASE WHEN personID IN (SELECT personID FROM pilot)
                                     OR personID IN (SELECT personID FROM passenger) THEN personID END) AS joint_pilots_passengers,
               string_agg(DISTINCT personID, ',' ORDER BY personID) AS person_list
        FROM aboard GROUP BY departing_from, arriving_at),
fl AS (SELECT a.departing_from, a.arriving_at,
              count(DISTINCT (a.airlineID, a.tail_num)) AS num_airplanes,
              string_agg(DISTINCT a.locationID, ',' ORDER BY a.locationID) AS airplane_list,
              string_agg(DISTINCT a.flightID, ',' ORDER BY a.flightID) AS flight_list,
              printf('%02d:%02d:%02d', min(a.next_time) // 3600, (min(a.next_time) % 3600) // 60, min(a.next_time) % 60) AS earliest_arrival,
              printf('%02d:%02d:%02d', max(a.next_time) // 3600, (max(a.next_time) % 3600) // 60, max(a.next_time) % 60) AS latest_arrival
       FROM air a JOIN occ o ON o.departing_from = a.departing_from AND o.arriving_at = a.arriving_at
                             AND o.locationID = a.locationID
       GROUP BY a.departing_from, a.arriving_at)
SELECT fl.departing_from, fl.arriving_at, num_airplanes, airplane_list, flight_list, earliest_arrival,
       latest_arrival, num_pilots, num_passengers, joint_pilots_passengers, person_list
FROM fl JOIN ppl ON ppl.departing_from = fl.departing_from AND ppl.arriving_at = fl.arriving_at
