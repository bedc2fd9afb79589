-- Cities served by more than one airport, lists in airport code order.
SELECT city, state, count(*) AS num_airports,
       string_agg(airportID, ',' ORDER BY airportID) AS airport_code_list,
       string_agg(airport_name, ',' ORDER BY airportID) AS airport_name_list
FROM airport WHERE city IS NOT NULL AND state IS NOT NULL
GROUP BY city, state HAVING count(*) > 1
