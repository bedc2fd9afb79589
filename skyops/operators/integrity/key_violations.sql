-- Key values held by more than one row, and primary-key values with a null part.
WITH k AS (
  SELECT 'airline' AS t, 'airlineID' AS c, airlineID::VARCHAR AS v, airlineID IS NULL AS n, true AS pk FROM airline
  UNION ALL SELECT 'airport', 'airportID', airportID, airportID IS NULL, true FROM airport
  UNION ALL SELECT 'leg', 'legID', legID, legID IS NULL, true FROM leg
  UNION ALL SELECT 'airplane', 'airlineID,tail_num', coalesce(airlineID, '') || '|' || coalesce(tail_num, ''),
                   airlineID IS NULL OR tail_num IS NULL, true FROM airplane
  UNION ALL SELECT 'route_path', 'routeID,legID,sequence',
                   coalesce(routeID, '') || '|' || coalesce(legID, '') || '|' || coalesce(sequence::VARCHAR, ''),
                   routeID IS NULL OR legID IS NULL OR sequence IS NULL, true FROM route_path
  UNION ALL SELECT 'flight', 'flightID', flightID, flightID IS NULL, true FROM flight
  UNION ALL SELECT 'person', 'personID', personID, personID IS NULL, true FROM person
  UNION ALL SELECT 'pilot', 'personID', personID, personID IS NULL, true FROM pilot
  UNION ALL SELECT 'passenger', 'personID', personID, personID IS NULL, true FROM passenger
  UNION ALL SELECT 'ticket', 'ticketID', ticketID, ticketID IS NULL, true FROM ticket
  UNION ALL SELECT 'pilot', 'taxID', taxID, taxID IS NULL, false FROM pilot)
SELECT t AS table_name, c AS key_columns, 'duplicate_key' AS kind, v AS row_key, count(*) AS occurrences
FROM k WHERE NOT n GROUP BY t, c, v HAVING count(*) > 1
UNION ALL
SELECT t, c, 'null_key', coalesce(v, ''), count(*) FROM k WHERE n AND pk GROUP BY t, c, v
