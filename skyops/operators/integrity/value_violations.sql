-- Not-null, check and length violations, one row per offending value.
SELECT DISTINCT * FROM (
SELECT 'airline', 'airlineID', 'length', coalesce(airlineID::VARCHAR, ''), airlineID FROM airline WHERE length(airlineID) > 50
UNION ALL
SELECT 'airport' AS table_name, 'city' AS column_name, 'not_null' AS kind, coalesce(airportID::VARCHAR, '') AS row_key, NULL::VARCHAR AS value FROM airport WHERE city IS NULL
UNION ALL
SELECT 'airport' AS table_name, 'state' AS column_name, 'not_null' AS kind, coalesce(airportID::VARCHAR, '') AS row_key, NULL::VARCHAR AS value FROM airport WHERE state IS NULL
UNION ALL
SELECT 'airport', 'airportID', 'length', coalesce(airportID::VARCHAR, ''), airportID FROM airport WHERE length(airportID) > 3
UNION ALL
SELECT 'airport', 'airport_name', 'length', coalesce(airportID::VARCHAR, ''), airport_name FROM airport WHERE length(airport_name) > 200
UNION ALL
SELECT 'airport', 'city', 'length', coalesce(airportID::VARCHAR, ''), city FROM airport WHERE length(city) > 100
UNION ALL
SELECT 'airport', 'state', 'length', coalesce(airportID::VARCHAR, ''), state FROM airport WHERE length(state) > 2
UNION ALL
SELECT 'airport', 'locationID', 'length', coalesce(airportID::VARCHAR, ''), locationID FROM airport WHERE length(locationID) > 50
UNION ALL
SELECT 'leg' AS table_name, 'distance' AS column_name, 'not_null' AS kind, coalesce(legID::VARCHAR, '') AS row_key, NULL::VARCHAR AS value FROM leg WHERE distance IS NULL
UNION ALL
SELECT 'leg' AS table_name, 'departure' AS column_name, 'not_null' AS kind, coalesce(legID::VARCHAR, '') AS row_key, NULL::VARCHAR AS value FROM leg WHERE departure IS NULL
UNION ALL
SELECT 'leg' AS table_name, 'arrival' AS column_name, 'not_null' AS kind, coalesce(legID::VARCHAR, '') AS row_key, NULL::VARCHAR AS value FROM leg WHERE arrival IS NULL
UNION ALL
SELECT 'leg', 'legID', 'length', coalesce(legID::VARCHAR, ''), legID FROM leg WHERE length(legID) > 50
UNION ALL
SELECT 'leg', 'departure', 'length', coalesce(legID::VARCHAR, ''), departure FROM leg WHERE length(departure) > 3
UNION ALL
SELECT 'leg', 'arrival', 'length', coalesce(legID::VARCHAR, ''), arrival FROM leg WHERE length(arrival) > 3
UNION ALL
SELECT 'airplane' AS table_name, 'seat_capacity' AS column_name, 'not_null' AS kind, coalesce(airlineID::VARCHAR, '') || '|' || coalesce(tail_num::VARCHAR, '') AS row_key, NULL::VARCHAR AS value FROM airplane WHERE seat_capacity IS NULL
UNION ALL
SELECT 'airplane' AS table_name, 'speed' AS column_name, 'not_null' AS kind, coalesce(airlineID::VARCHAR, '') || '|' || coalesce(tail_num::VARCHAR, '') AS row_key, NULL::VARCHAR AS value FROM airplane WHERE speed IS NULL
UNION ALL
SELECT 'airplane', 'seat_capacity', 'check', coalesce(airlineID::VARCHAR, '') || '|' || coalesce(tail_num::VARCHAR, ''), seat_capacity::VARCHAR FROM airplane WHERE NOT (seat_capacity > 0)
UNION ALL
SELECT 'airplane', 'speed', 'check', coalesce(airlineID::VARCHAR, '') || '|' || coalesce(tail_num::VARCHAR, ''), speed::VARCHAR FROM airplane WHERE NOT (speed > 0)
UNION ALL
SELECT 'airplane', 'airlineID', 'length', coalesce(airlineID::VARCHAR, '') || '|' || coalesce(tail_num::VARCHAR, ''), airlineID FROM airplane WHERE length(airlineID) > 50
UNION ALL
SELECT 'airplane', 'tail_num', 'length', coalesce(airlineID::VARCHAR, '') || '|' || coalesce(tail_num::VARCHAR, ''), tail_num FROM airplane WHERE length(tail_num) > 50
UNION ALL
SELECT 'airplane', 'locationID', 'length', coalesce(airlineID::VARCHAR, '') || '|' || coalesce(tail_num::VARCHAR, ''), locationID FROM airplane WHERE length(locationID) > 50
UNION ALL
SELECT 'airplane', 'plane_type', 'length', coalesce(airlineID::VARCHAR, '') || '|' || coalesce(tail_num::VARCHAR, ''), plane_type FROM airplane WHERE length(plane_type) > 100
UNION ALL
SELECT 'route_path', 'sequence', 'check', coalesce(routeID::VARCHAR, '') || '|' || coalesce(legID::VARCHAR, '') || '|' || coalesce(sequence::VARCHAR, ''), sequence::VARCHAR FROM route_path WHERE NOT (sequence > 0)
UNION ALL
SELECT 'route_path', 'routeID', 'length', coalesce(routeID::VARCHAR, '') || '|' || coalesce(legID::VARCHAR, '') || '|' || coalesce(sequence::VARCHAR, ''), routeID FROM route_path WHERE length(routeID) > 50
UNION ALL
SELECT 'route_path', 'legID', 'length', coalesce(routeID::VARCHAR, '') || '|' || coalesce(legID::VARCHAR, '') || '|' || coalesce(sequence::VARCHAR, ''), legID FROM route_path WHERE length(legID) > 50
UNION ALL
SELECT 'flight' AS table_name, 'routeID' AS column_name, 'not_null' AS kind, coalesce(flightID::VARCHAR, '') AS row_key, NULL::VARCHAR AS value FROM flight WHERE routeID IS NULL
UNION ALL
SELECT 'flight', 'flightID', 'length', coalesce(flightID::VARCHAR, ''), flightID FROM flight WHERE length(flightID) > 50
UNION ALL
SELECT 'flight', 'routeID', 'length', coalesce(flightID::VARCHAR, ''), routeID FROM flight WHERE length(routeID) > 50
UNION ALL
SELECT 'flight', 'support_airline', 'length', coalesce(flightID::VARCHAR, ''), support_airline FROM flight WHERE length(support_airline) > 50
UNION ALL
SELECT 'flight', 'support_tail', 'length', coalesce(flightID::VARCHAR, ''), support_tail FROM flight WHERE length(support_tail) > 50
UNION ALL
SELECT 'flight', 'airplane_status', 'length', coalesce(flightID::VARCHAR, ''), airplane_status FROM flight WHERE length(airplane_status) > 100
UNION ALL
SELECT 'person' AS table_name, 'first_name' AS column_name, 'not_null' AS kind, coalesce(personID::VARCHAR, '') AS row_key, NULL::VARCHAR AS value FROM person WHERE first_name IS NULL
UNION ALL
SELECT 'person' AS table_name, 'locationID' AS column_name, 'not_null' AS kind, coalesce(personID::VARCHAR, '') AS row_key, NULL::VARCHAR AS value FROM person WHERE locationID IS NULL
UNION ALL
SELECT 'person', 'personID', 'length', coalesce(personID::VARCHAR, ''), personID FROM person WHERE length(personID) > 50
UNION ALL
SELECT 'person', 'first_name', 'length', coalesce(personID::VARCHAR, ''), first_name FROM person WHERE length(first_name) > 100
UNION ALL
SELECT 'person', 'last_name', 'length', coalesce(personID::VARCHAR, ''), last_name FROM person WHERE length(last_name) > 100
UNION ALL
SELECT 'person', 'locationID', 'length', coalesce(personID::VARCHAR, ''), locationID FROM person WHERE length(locationID) > 50
UNION ALL
SELECT 'pilot' AS table_name, 'taxID' AS column_name, 'not_null' AS kind, coalesce(personID::VARCHAR, '') AS row_key, NULL::VARCHAR AS value FROM pilot WHERE taxID IS NULL
UNION ALL
SELECT 'pilot', 'personID', 'length', coalesce(personID::VARCHAR, ''), personID FROM pilot WHERE length(personID) > 50
UNION ALL
SELECT 'pilot', 'taxID', 'length', coalesce(personID::VARCHAR, ''), taxID FROM pilot WHERE length(taxID) > 50
UNION ALL
SELECT 'pilot', 'flying_airline', 'length', coalesce(personID::VARCHAR, ''), flying_airline FROM pilot WHERE length(flying_airline) > 50
UNION ALL
SELECT 'pilot', 'flying_tail', 'length', coalesce(personID::VARCHAR, ''), flying_tail FROM pilot WHERE length(flying_tail) > 50
UNION ALL
SELECT 'pilot', 'licenses', 'length', row_key, lic FROM (SELECT coalesce(personID::VARCHAR, '') AS row_key, unnest(licenses) AS lic FROM pilot) WHERE length(lic) > 100
UNION ALL
SELECT 'passenger', 'personID', 'length', coalesce(personID::VARCHAR, ''), personID FROM passenger WHERE length(personID) > 50
UNION ALL
SELECT 'ticket' AS table_name, 'carrier' AS column_name, 'not_null' AS kind, coalesce(ticketID::VARCHAR, '') AS row_key, NULL::VARCHAR AS value FROM ticket WHERE carrier IS NULL
UNION ALL
SELECT 'ticket' AS table_name, 'customer' AS column_name, 'not_null' AS kind, coalesce(ticketID::VARCHAR, '') AS row_key, NULL::VARCHAR AS value FROM ticket WHERE customer IS NULL
UNION ALL
SELECT 'ticket' AS table_name, 'deplane_at' AS column_name, 'not_null' AS kind, coalesce(ticketID::VARCHAR, '') AS row_key, NULL::VARCHAR AS value FROM ticket WHERE deplane_at IS NULL
UNION ALL
SELECT 'ticket', 'ticketID', 'length', coalesce(ticketID::VARCHAR, ''), ticketID FROM ticket WHERE length(ticketID) > 50
UNION ALL
SELECT 'ticket', 'carrier', 'length', coalesce(ticketID::VARCHAR, ''), carrier FROM ticket WHERE length(carrier) > 50
UNION ALL
SELECT 'ticket', 'customer', 'length', coalesce(ticketID::VARCHAR, ''), customer FROM ticket WHERE length(customer) > 50
UNION ALL
SELECT 'ticket', 'deplane_at', 'length', coalesce(ticketID::VARCHAR, ''), deplane_at FROM ticket WHERE length(deplane_at) > 3
UNION ALL
SELECT 'ticket', 'seats', 'length', row_key, seat FROM (SELECT coalesce(ticketID::VARCHAR, '') AS row_key, unnest(seats) AS seat FROM ticket) WHERE length(seat) > 50
) AS v(table_name, column_name, kind, row_key, value)
