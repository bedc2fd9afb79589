-- Airborne flights per airport pair of their current leg.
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
planes AS (SELECT DISTINCT airlineID, tail_num, locationID, plane_type FROM airplane)
SELECT departing_from, arriving_at, count(*) AS num_flights,
       string_agg(flightID, ',' ORDER BY flightID) AS flight_list,
       printf('%02d:%02d:%02d', min(next_time) // 3600, (min(next_time) % 3600) // 60, min(next_time) % 60) AS earliest_arrival,
       printf('%02d:%02d:%02d', max(next_time) // 3600, (max(next_time) % 3600) // 60, max(next_time) % 60) AS latest_arrival,
       string_agg(DISTINCT pl.locationID, ',' ORDER BY pl.locationID) AS airplane_list
FROM pos LEFT JOIN planes pl ON pl.airlineID = pos.support_airline AND pl.tail_num = pos.support_tail
WHERE airplane_status = 'in_flight'
GROUP BY departing_from, arriving_at
