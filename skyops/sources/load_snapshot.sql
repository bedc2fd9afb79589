-- Row count of every domain table.
SELECT 'airline' AS table_name, count(*) AS rows FROM airline
UNION ALL SELECT 'airport', count(*) FROM airport
UNION ALL SELECT 'leg', count(*) FROM leg
UNION ALL SELECT 'airplane', count(*) FROM airplane
UNION ALL SELECT 'route_path', count(*) FROM route_path
UNION ALL SELECT 'flight', count(*) FROM flight
UNION ALL SELECT 'person', count(*) FROM person
UNION ALL SELECT 'pilot', count(*) FROM pilot
UNION ALL SELECT 'passenger', count(*) FROM passenger
UNION ALL SELECT 'ticket', count(*) FROM ticket
