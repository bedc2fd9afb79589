-- Flights whose distinct sold seats exceed their airplane's seat capacity.
WITH planes AS (SELECT DISTINCT airlineID, tail_num, seat_capacity FROM airplane),
t AS (SELECT carrier, count(*) AS tickets FROM ticket GROUP BY carrier),
s AS (SELECT carrier, count(DISTINCT seat) AS seats_sold FROM (SELECT carrier, unnest(seats) AS seat FROM ticket)
      WHERE seat IS NOT NULL GROUP BY carrier)
SELECT f.flightID, f.support_airline, f.support_tail, p.seat_capacity, t.tickets, s.seats_sold,
       s.seats_sold - p.seat_capacity AS excess
FROM flight f JOIN planes p ON p.airlineID = f.support_airline AND p.tail_num = f.support_tail
JOIN t ON t.carrier = f.flightID JOIN s ON s.carrier = f.flightID
WHERE s.seats_sold > p.seat_capacity
