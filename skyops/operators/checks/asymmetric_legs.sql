-- Opposite legs whose distances disagree, in both orders.
SELECT a.legID AS leg_id, b.legID AS reverse_leg_id, a.distance, b.distance AS reverse_distance
FROM leg a JOIN leg b ON b.departure = a.arrival AND b.arrival = a.departure
WHERE a.distance <> b.distance
