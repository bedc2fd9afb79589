-- Flights, tickets, distinct customers and revenue per route.
SELECT f.routeID, count(DISTINCT f.flightID) AS flights, count(t.ticketID) AS tickets,
       count(DISTINCT t.customer) AS customers, sum(t.cost)::BIGINT AS revenue
FROM flight f LEFT JOIN ticket t ON t.carrier = f.flightID
GROUP BY f.routeID
