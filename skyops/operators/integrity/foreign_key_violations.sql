-- Rows whose references name a missing row.
WITH loc AS (SELECT locationID FROM airport UNION SELECT locationID FROM airplane)
SELECT 'airplane' AS table_name, 'airlineID' AS fk_columns, airlineID || '|' || tail_num AS row_key, airlineID AS missing_value
FROM airplane a WHERE airlineID IS NOT NULL AND airlineID NOT IN (SELECT airlineID FROM airline WHERE airlineID IS NOT NULL)
UNION ALL
SELECT 'person', 'locationID', personID, locationID FROM person
WHERE locationID IS NOT NULL AND locationID NOT IN (SELECT locationID FROM loc WHERE locationID IS NOT NULL)
UNION ALL
SELECT 'pilot', 'personID', personID, personID FROM pilot WHERE personID NOT IN (SELECT personID FROM person)
UNION ALL
SELECT 'passenger', 'personID', personID, personID FROM passenger WHERE personID NOT IN (SELECT personID FROM person)
UNION ALL
SELECT 'pilot', 'flying_airline,flying_tail', personID, flying_airline || '|' || flying_tail FROM pilot p
WHERE flying_airline IS NOT NULL AND flying_tail IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM airplane a WHERE a.airlineID = p.flying_airline AND a.tail_num = p.flying_tail)
UNION ALL
SELECT 'leg', 'departure', legID, departure FROM leg WHERE departure NOT IN (SELECT airportID FROM airport)
UNION ALL
SELECT 'leg', 'arrival', legID, arrival FROM leg WHERE arrival NOT IN (SELECT airportID FROM airport)
UNION ALL
SELECT 'route_path', 'legID', routeID || '|' || legID || '|' || sequence, legID FROM route_path
WHERE legID NOT IN (SELECT legID FROM leg)
UNION ALL
SELECT 'flight', 'routeID', flightID, routeID FROM flight WHERE routeID NOT IN (SELECT routeID FROM route_path)
UNION ALL
SELECT 'flight', 'support_airline,support_tail', flightID, support_airline || '|' || support_tail FROM flight f
WHERE support_airline IS NOT NULL AND support_tail IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM airplane a WHERE a.airlineID = f.support_airline AND a.tail_num = f.support_tail)
UNION ALL
SELECT 'ticket', 'carrier', ticketID, carrier FROM ticket WHERE carrier NOT IN (SELECT flightID FROM flight)
UNION ALL
SELECT 'ticket', 'customer', ticketID, customer FROM ticket WHERE customer NOT IN (SELECT personID FROM person)
UNION ALL
SELECT 'ticket', 'deplane_at', ticketID, deplane_at FROM ticket WHERE deplane_at NOT IN (SELECT airportID FROM airport)
