-- Airplanes serving more than one flight.
SELECT support_airline, support_tail, count(*) AS num_flights, string_agg(flightID, ',' ORDER BY flightID) AS flight_list
FROM flight WHERE support_airline IS NOT NULL AND support_tail IS NOT NULL
GROUP BY support_airline, support_tail HAVING count(*) > 1
