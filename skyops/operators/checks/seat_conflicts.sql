-- Seats sold more than once on the same flight.
WITH s AS (SELECT ticketID, carrier, unnest(seats) AS seat_number FROM ticket)
SELECT carrier, seat_number, count(*) AS sales, string_agg(DISTINCT ticketID, ',' ORDER BY ticketID) AS ticket_list
FROM s WHERE seat_number IS NOT NULL GROUP BY carrier, seat_number HAVING count(*) > 1
