-- Each route's legs in order, length, airport sequence and flights.
WITH p AS (SELECT DISTINCT rp.routeID, rp.legID, rp.sequence, l.distance, l.departure, l.arrival
           FROM route_path rp JOIN leg l ON l.legID = rp.legID),
r AS (SELECT routeID, count(*) AS num_legs,
             string_agg(legID, ',' ORDER BY sequence, legID) AS leg_sequence,
             sum(distance)::BIGINT AS route_length,
             string_agg(departure || '->' || arrival, ',' ORDER BY sequence, legID) AS airport_sequence
      FROM p GROUP BY routeID),
f AS (SELECT routeID, count(*) AS num_flights, string_agg(flightID, ',' ORDER BY flightID) AS flight_list
      FROM flight GROUP BY routeID)
SELECT r.routeID AS route, num_legs, leg_sequence, route_length, coalesce(num_flights, 0) AS num_flights,
       flight_list, airport_sequence
FROM r LEFT JOIN f ON f.routeID = r.routeID
