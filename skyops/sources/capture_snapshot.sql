-- Every row of every domain table as normalized '#'-joined text at step 0.
SELECT 0 AS step_id, 10 AS query_id, replace(lower(coalesce(airlineID::VARCHAR, '') || '#' || coalesce(revenue::VARCHAR, '') || '#############'), ' ', '') AS row_hash FROM airline
UNION ALL
SELECT 0 AS step_id, 11 AS query_id, replace(lower(coalesce(locationID, '') || '##############'), ' ', '') AS row_hash FROM (SELECT locationID FROM airport WHERE locationID IS NOT NULL UNION SELECT locationID FROM airplane WHERE locationID IS NOT NULL)
UNION ALL
SELECT 0 AS step_id, 12 AS query_id, replace(lower(coalesce(airlineID::VARCHAR, '') || '#' || coalesce(tail_num::VARCHAR, '') || '#' || coalesce(seat_capacity::VARCHAR, '') || '#' || coalesce(speed::VARCHAR, '') || '#' || coalesce(locationID::VARCHAR, '') || '#' || coalesce(plane_type::VARCHAR, '') || '#' || coalesce(skids::INTEGER::VARCHAR, '') || '#' || coalesce(propellers::VARCHAR, '') || '#' || coalesce(jet_engines::VARCHAR, '') || '######'), ' ', '') AS row_hash FROM airplane
UNION ALL
SELECT 0 AS step_id, 13 AS query_id, replace(lower(coalesce(airportID::VARCHAR, '') || '#' || coalesce(airport_name::VARCHAR, '') || '#' || coalesce(city::VARCHAR, '') || '#' || coalesce(state::VARCHAR, '') || '#' || coalesce(locationID::VARCHAR, '') || '##########'), ' ', '') AS row_hash FROM airport
UNION ALL
SELECT 0 AS step_id, 14 AS query_id, replace(lower(coalesce(personID::VARCHAR, '') || '#' || coalesce(first_name::VARCHAR, '') || '#' || coalesce(last_name::VARCHAR, '') || '#' || coalesce(locationID::VARCHAR, '') || '###########'), ' ', '') AS row_hash FROM person
UNION ALL
SELECT 0 AS step_id, 15 AS query_id, replace(lower(coalesce(personID::VARCHAR, '') || '#' || coalesce(taxID::VARCHAR, '') || '#' || coalesce(experience::VARCHAR, '') || '#' || coalesce(flying_airline::VARCHAR, '') || '#' || coalesce(flying_tail::VARCHAR, '') || '##########'), ' ', '') AS row_hash FROM pilot
UNION ALL
SELECT 0 AS step_id, 16 AS query_id, replace(lower(coalesce(personID, '') || '#' || coalesce(license, '') || '#############'), ' ', '') AS row_hash FROM (SELECT personID, unnest(licenses) AS license FROM pilot)
UNION ALL
SELECT 0 AS step_id, 17 AS query_id, replace(lower(coalesce(personID::VARCHAR, '') || '#' || coalesce(miles::VARCHAR, '') || '#############'), ' ', '') AS row_hash FROM passenger
UNION ALL
SELECT 0 AS step_id, 18 AS query_id, replace(lower(coalesce(legID::VARCHAR, '') || '#' || coalesce(distance::VARCHAR, '') || '#' || coalesce(departure::VARCHAR, '') || '#' || coalesce(arrival::VARCHAR, '') || '###########'), ' ', '') AS row_hash FROM leg
UNION ALL
SELECT 0 AS step_id, 19 AS query_id, replace(lower(coalesce(routeID, '') || '##############'), ' ', '') AS row_hash FROM (SELECT DISTINCT routeID FROM route_path)
UNION ALL
SELECT 0 AS step_id, 20 AS query_id, replace(lower(coalesce(routeID::VARCHAR, '') || '#' || coalesce(legID::VARCHAR, '') || '#' || coalesce(sequence::VARCHAR, '') || '############'), ' ', '') AS row_hash FROM route_path
UNION ALL
SELECT 0 AS step_id, 21 AS query_id, replace(lower(coalesce(flightID::VARCHAR, '') || '#' || coalesce(routeID::VARCHAR, '') || '#' || coalesce(support_airline::VARCHAR, '') || '#' || coalesce(support_tail::VARCHAR, '') || '#' || coalesce(progress::VARCHAR, '') || '#' || coalesce(airplane_status::VARCHAR, '') || '#' || coalesce(next_time::VARCHAR, '') || '########'), ' ', '') AS row_hash FROM flight
UNION ALL
SELECT 0 AS step_id, 22 AS query_id, replace(lower(coalesce(ticketID::VARCHAR, '') || '#' || coalesce(cost::VARCHAR, '') || '#' || coalesce(carrier::VARCHAR, '') || '#' || coalesce(customer::VARCHAR, '') || '#' || coalesce(deplane_at::VARCHAR, '') || '##########'), ' ', '') AS row_hash FROM ticket
UNION ALL
SELECT 0 AS step_id, 23 AS query_id, replace(lower(coalesce(ticketID, '') || '#' || coalesce(seat, '') || '#############'), ' ', '') AS row_hash FROM (SELECT ticketID, unnest(seats) AS seat FROM ticket)
