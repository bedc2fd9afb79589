-- Distinct normalized rows on one side of a case only.
WITH n AS (SELECT step_id, query_id, side, replace(lower(row_hash), ' ', '') AS row_hash FROM result_rows),
cd AS (
  SELECT DISTINCT e.step_id, e.query_id, 'missing' AS category, e.row_hash FROM n e
  WHERE e.side = 'expected' AND NOT EXISTS (SELECT 1 FROM n a WHERE a.side = 'actual' AND a.step_id = e.step_id
                                            AND a.query_id = e.query_id AND a.row_hash = e.row_hash)
  UNION
  SELECT DISTINCT a.step_id, a.query_id, 'extra', a.row_hash FROM n a
  WHERE a.side = 'actual' AND NOT EXISTS (SELECT 1 FROM n e WHERE e.side = 'expected' AND e.step_id = a.step_id
                                          AND e.query_id = a.query_id AND e.row_hash = a.row_hash))
SELECT * FROM cd
