-- Grounded unfinished flights whose airplane lacks the pilots its type needs.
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
crew AS (SELECT flying_airline, flying_tail, count(*) AS crew FROM pilot
         WHERE flying_airline IS NOT NULL AND flying_tail IS NOT NULL GROUP BY ALL)
SELECT pos.flightID, pl.plane_type,
       (CASE WHEN pl.plane_type = 'jet' THEN 2 WHEN pl.plane_type = 'prop' THEN 1 ELSE 0 END)::INTEGER AS needed,
       coalesce(c.crew, 0) AS crew, pos.next_time
FROM pos JOIN planes pl ON pl.airlineID = pos.support_airline AND pl.tail_num = pos.support_tail
LEFT JOIN crew c ON c.flying_airline = pos.support_airline AND c.flying_tail = pos.support_tail
WHERE pos.airplane_status = 'on_ground' AND NOT pos.ended
  AND coalesce(c.crew, 0) < (CASE WHEN pl.plane_type = 'jet' THEN 2 WHEN pl.plane_type = 'prop' THEN 1 ELSE 0 END)
