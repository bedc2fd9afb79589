-- The next five departures from every airport, in time order.
WITH p AS (SELECT DISTINCT routeID, legID, sequence FROM route_path),
len AS (SELECT routeID, max(sequence) AS n FROM p GROUP BY routeID),
slot AS (SELECT routeID, sequence, min(legID) AS legID FROM p GROUP BY routeID, sequence HAVING count(*) = 1),
slotleg AS (SELECT s.routeID, s.sequence, l.departure, l.arrival FROM slot s JOIN leg l ON l.legID = s.legID),
pos AS (
  SELECT f.*, CASE WHEN f.progress = 0 THEN sl.departure ELSE sl.arrival END AS airport
  FROM flight f
  JOIN len ON len.routeID = f.routeID
  JOIN slotleg sl ON sl.routeID = f.routeID AND sl.sequence = greatest(f.progress, 1)
  WHERE f.airplane_status = 'on_ground' AND f.progress IS NOT NULL AND f.progress BETWEEN 0 AND len.n - 1
    AND f.next_time IS NOT NULL),
planes AS (SELECT DISTINCT airlineID, tail_num, locationID, plane_type FROM airplane),
crew AS (SELECT flying_airline, flying_tail, count(*) AS crew FROM pilot
         WHERE flying_airline IS NOT NULL AND flying_tail IS NOT NULL GROUP BY ALL),
dep AS (
  SELECT pos.airport, pos.flightID, pos.next_time, nx.arrival AS destination, pl.locationID AS airplane,
         (pl.airlineID IS NOT NULL AND coalesce(c.crew, 0) >=
            CASE WHEN pl.plane_type = 'jet' THEN 2 WHEN pl.plane_type = 'prop' THEN 1 ELSE 0 END) AS crew_ready,
         row_number() OVER (PARTITION BY pos.airport ORDER BY pos.next_time, pos.flightID) AS rn
  FROM pos
  LEFT JOIN slotleg nx ON nx.routeID = pos.routeID AND nx.sequence = pos.progress + 1
  LEFT JOIN planes pl ON pl.airlineID = pos.support_airline AND pl.tail_num = pos.support_tail
  LEFT JOIN crew c ON c.flying_airline = pos.support_airline AND c.flying_tail = pos.support_tail)
SELECT airport, rn::INTEGER AS position, flightID,
       printf('%02d:%02d:%02d', next_time // 3600, (next_time % 3600) // 60, next_time % 60) AS next_time,
       destination, airplane, crew_ready
FROM dep WHERE rn <= 5
