-- Captured rows with case and spaces normalized away.
WITH n AS (SELECT step_id, query_id, side, replace(lower(row_hash), ' ', '') AS row_hash FROM result_rows)
SELECT * FROM n
