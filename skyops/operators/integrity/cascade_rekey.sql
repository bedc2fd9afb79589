-- Renaming every flightID F to lower(F) and carrying it into tickets.
WITH m AS (SELECT flightID AS old_value, lower(flightID) AS new_value FROM flight),
s AS (SELECT m.*, (old_value IN (SELECT flightID FROM flight))
                  AND (SELECT count(*) FROM m m2 WHERE m2.old_value = m.old_value) = 1
                  AND new_value IS NOT NULL AS first_pass FROM m),
j AS (SELECT s.*, first_pass
                  AND NOT (new_value IN (SELECT flightID FROM flight)
                           AND new_value NOT IN (SELECT old_value FROM s WHERE first_pass))
                  AND (SELECT count(*) FROM s s2 WHERE s2.first_pass AND s2.new_value = s.new_value) = 1 AS accepted
      FROM s)
SELECT 'flight' AS table_name, new_value AS row_key, old_value, new_value, 'renamed' AS action
FROM j WHERE accepted AND new_value <> old_value
UNION ALL
SELECT 'ticket', t.ticketID, j.old_value, j.new_value, 'renamed'
FROM ticket t JOIN j ON t.carrier = j.old_value WHERE j.accepted AND j.new_value <> j.old_value
UNION ALL
SELECT 'mapping', old_value, old_value, new_value, 'rejected' FROM j WHERE NOT accepted
