-- Locations owned by airports and airplanes, with owner and people counts.
WITH o AS (SELECT locationID, 1 AS a, 0 AS p FROM airport UNION ALL SELECT locationID, 0, 1 FROM airplane)
SELECT o.locationID, sum(a)::BIGINT AS airports, sum(p)::BIGINT AS airplanes,
       (SELECT count(*) FROM person pe WHERE pe.locationID = o.locationID) AS people
FROM o WHERE o.locationID IS NOT NULL GROUP BY o.locationID
