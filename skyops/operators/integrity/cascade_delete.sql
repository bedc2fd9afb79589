-- Deleting every airplane with seat_capacity <= 0, with its flights and their tickets.
WITH k AS (SELECT DISTINCT airlineID, tail_num FROM airplane WHERE seat_capacity <= 0),
ok AS (SELECT * FROM k WHERE NOT EXISTS (SELECT 1 FROM pilot p
                                         WHERE p.flying_airline = k.airlineID AND p.flying_tail = k.tail_num)),
gf AS (SELECT f.flightID FROM flight f JOIN ok ON ok.airlineID = f.support_airline AND ok.tail_num = f.support_tail)
SELECT 'airplane' AS table_name, a.airlineID || '|' || a.tail_num AS row_key, 'deleted' AS action
FROM airplane a JOIN ok ON ok.airlineID = a.airlineID AND ok.tail_num = a.tail_num
UNION ALL SELECT 'flight', flightID, 'deleted' FROM gf
UNION ALL SELECT 'ticket', ticketID, 'deleted' FROM ticket WHERE carrier IN (SELECT flightID FROM gf)
UNION ALL SELECT 'airplane', airlineID || '|' || tail_num, 'rejected' FROM k
WHERE (airlineID, tail_num) NOT IN (SELECT (airlineID, tail_num) FROM ok)
