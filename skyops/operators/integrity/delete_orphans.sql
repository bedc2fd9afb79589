-- Deleting flights without a route path and tickets without a person, with what depends on them.
WITH f AS (SELECT flightID FROM flight WHERE routeID NOT IN (SELECT routeID FROM route_path)),
t AS (SELECT ticketID FROM ticket WHERE customer NOT IN (SELECT personID FROM person) OR carrier IN (SELECT flightID FROM f))
SELECT 'flight' AS table_name, flightID AS row_key, 'deleted' AS action FROM f
UNION ALL SELECT 'ticket', ticketID, 'deleted' FROM t
UNION ALL SELECT DISTINCT 'flight', carrier, 'rejected' FROM ticket WHERE carrier NOT IN (SELECT flightID FROM flight)
