-- Remaining legs of every flight with their times, followed one leg at a time.
WITH RECURSIVE slot AS (
  SELECT s.routeID, s.sequence, l.legID, l.departure, l.arrival, l.distance
  FROM (SELECT routeID, sequence, min(legID) AS legID
        FROM route_path GROUP BY routeID, sequence HAVING count(DISTINCT legID) = 1) s JOIN leg l USING (legID)),
plane AS (SELECT DISTINCT airlineID, tail_num, speed::BIGINT AS speed FROM airplane WHERE speed > 0),
f AS (
  SELECT flightID, routeID, progress, next_time::BIGINT AS next_time, speed, airplane_status = 'in_flight' AS airborne
  FROM flight JOIN plane ON airlineID = support_airline AND tail_num = support_tail
  WHERE next_time IS NOT NULL AND (airplane_status = 'on_ground' AND progress >= 0 OR airplane_status = 'in_flight' AND progress > 0)
    AND EXISTS (SELECT 1 FROM slot WHERE slot.routeID = flight.routeID AND slot.sequence = greatest(progress, 1))),
flown AS (
  SELECT f.flightID, f.routeID, f.speed, s.sequence, s.legID, s.departure, s.arrival, NULL::BIGINT AS departs, f.next_time AS arrives
  FROM f JOIN slot s ON s.routeID = f.routeID AND s.sequence = f.progress WHERE f.airborne
  UNION ALL
  SELECT f.flightID, f.routeID, f.speed, s.sequence, s.legID, s.departure, s.arrival, f.next_time,
         f.next_time + (7200 * s.distance + f.speed) // (2 * f.speed)
  FROM f JOIN slot s ON s.routeID = f.routeID AND s.sequence = f.progress + 1 WHERE NOT f.airborne AND s.distance > 0
  UNION ALL
  SELECT b.flightID, b.routeID, b.speed, s.sequence, s.legID, s.departure, s.arrival, b.arrives + 3600,
         b.arrives + 3600 + (7200 * s.distance + b.speed) // (2 * b.speed)
  FROM flown b JOIN slot s ON s.routeID = b.routeID AND s.sequence = b.sequence + 1 WHERE s.distance > 0)
SELECT flightID, sequence, legID AS leg_id, departure AS departing_from, arrival AS arriving_at, departs, arrives FROM flown
