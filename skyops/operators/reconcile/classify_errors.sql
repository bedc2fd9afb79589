-- One error label per failing case.
WITH n AS (SELECT step_id, query_id, side, replace(lower(row_hash), ' ', '') AS row_hash FROM result_rows),
cnt AS (SELECT step_id, query_id,
                    CASE WHEN count(*) FILTER (WHERE side = 'expected') > 0 THEN count(*) FILTER (WHERE side = 'expected') END AS answer_total,
                    CASE WHEN count(*) FILTER (WHERE side = 'actual') > 0 THEN count(*) FILTER (WHERE side = 'actual') END AS result_total
             FROM result_rows GROUP BY step_id, query_id),
cd AS (
  SELECT DISTINCT e.step_id, e.query_id, 'missing' AS category, e.row_hash FROM n e
  WHERE e.side = 'expected' AND NOT EXISTS (SELECT 1 FROM n a WHERE a.side = 'actual' AND a.step_id = e.step_id
                                            AND a.query_id = e.query_id AND a.row_hash = e.row_hash)
  UNION
  SELECT DISTINCT a.step_id, a.query_id, 'extra', a.row_hash FROM n a
  WHERE a.side = 'actual' AND NOT EXISTS (SELECT 1 FROM n e WHERE e.side = 'expected' AND e.step_id = a.step_id
                                          AND e.query_id = a.query_id AND e.row_hash = a.row_hash)),
cntd AS (SELECT * FROM cnt WHERE answer_total IS NULL OR result_total IS NULL OR answer_total <> result_total),
err AS (SELECT step_id, query_id, 'result_set_size' AS err_category FROM cntd
             UNION SELECT DISTINCT step_id, query_id, 'attribute_values' FROM cd
             WHERE (step_id, query_id) NOT IN (SELECT (step_id, query_id) FROM cntd))
SELECT * FROM err
