-- Rows each step's actual capture adds to or removes from the initial expected state.
WITH n AS (SELECT step_id, query_id, side, replace(lower(row_hash), ' ', '') AS row_hash FROM result_rows),
base AS (SELECT DISTINCT query_id, row_hash FROM n WHERE side = 'expected' AND step_id = 0),
act AS (SELECT DISTINCT step_id, query_id, row_hash FROM n WHERE side = 'actual')
SELECT step_id, query_id, 'added' AS category, row_hash FROM act
WHERE (query_id, row_hash) NOT IN (SELECT (query_id, row_hash) FROM base)
UNION ALL
SELECT c.step_id, c.query_id, 'removed', b.row_hash
FROM (SELECT DISTINCT step_id, query_id FROM act) c JOIN base b ON b.query_id = c.query_id
WHERE NOT EXISTS (SELECT 1 FROM act a WHERE a.step_id = c.step_id AND a.query_id = c.query_id AND a.row_hash = b.row_hash)
