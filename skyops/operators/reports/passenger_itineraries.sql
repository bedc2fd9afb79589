-- Each passenger's tickets in flight order, with count and total cost.
SELECT t.customer AS personID, count(*) AS tickets, sum(t.cost)::BIGINT AS total_cost,
       string_agg(t.carrier || '>' || t.deplane_at, ','
                  ORDER BY f.next_time IS NULL, f.next_time, t.carrier, t.ticketID) AS itinerary
FROM ticket t LEFT JOIN flight f ON f.flightID = t.carrier
WHERE t.customer IN (SELECT personID FROM passenger)
GROUP BY t.customer
