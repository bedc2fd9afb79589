-- Where each flight is: current leg, airport when grounded, and whether the route has ended.
WITH p AS (SELECT DISTINCT routeID, legID, sequence FROM route_path),
len AS (SELECT routeID, max(sequence) AS n FROM p GROUP BY routeID),
slot AS (SELECT routeID, sequence, min(legID) AS legID FROM p GROUP BY routeID, sequence HAVING count(*) = 1)
SELECT f.flightID, f.airplane_status, f.progress, len.n AS num_legs, s.legID AS leg_id,
       l.departure AS departing_from, l.arrival AS arriving_at,
       CASE WHEN f.airplane_status = 'on_ground' AND f.progress = 0 THEN l.departure
            WHEN f.airplane_status = 'on_ground' THEN l.arrival END AS airport,
       (f.airplane_status = 'on_ground' AND f.progress = len.n) AS ended
FROM flight f
JOIN len ON len.routeID = f.routeID
JOIN slot s ON s.routeID = f.routeID AND s.sequence = greatest(f.progress, 1)
JOIN leg l ON l.legID = s.legID
WHERE f.airplane_status IN ('on_ground', 'in_flight') AND f.progress IS NOT NULL
  AND f.progress BETWEEN 0 AND len.n
  AND NOT (f.airplane_status = 'in_flight' AND f.progress = 0)
