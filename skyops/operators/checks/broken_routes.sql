-- Routes with sequence gaps, doubly used positions, unknown legs or unconnected legs.
WITH p AS (SELECT DISTINCT routeID, legID, sequence FROM route_path),
k AS (SELECT p.routeID, p.sequence, l.departure, l.arrival FROM p JOIN leg l ON l.legID = p.legID),
r AS (
  SELECT routeID,
         NOT (min(sequence) = 1 AND max(sequence) = count(DISTINCT sequence)) AS gap,
         count(*) > count(DISTINCT sequence) AS duplicate_sequence,
         bool_or(legID NOT IN (SELECT legID FROM leg)) AS unknown_leg,
         EXISTS (SELECT 1 FROM k a JOIN k b ON a.routeID = b.routeID AND b.sequence = a.sequence + 1
                 WHERE a.routeID = p.routeID AND b.departure <> a.arrival) AS broken
  FROM p GROUP BY routeID)
SELECT * FROM r WHERE gap OR duplicate_sequence OR unknown_leg OR broken
