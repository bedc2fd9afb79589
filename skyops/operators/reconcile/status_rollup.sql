-- Five status rows with the query ids holding each status.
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
q AS (SELECT DISTINCT query_id FROM cntd UNION SELECT DISTINCT query_id FROM cd
      UNION SELECT DISTINCT query_id FROM result_rows WHERE side = 'actual'),
st AS (SELECT query_id,
              CASE WHEN query_id IN (SELECT query_id FROM cntd WHERE step_id = 0) THEN 'row_count_errors_initial_state'
                   WHEN query_id IN (SELECT query_id FROM cntd WHERE step_id <> 0) THEN 'row_count_errors_test_cases'
                   WHEN query_id IN (SELECT query_id FROM cd WHERE step_id = 0) THEN 'column_errors_initial_state'
                   WHEN query_id IN (SELECT query_id FROM cd WHERE step_id <> 0) THEN 'column_errors_test_cases'
                   ELSE 'fully_correct' END AS s FROM q),
labels(query_status_category) AS (VALUES ('row_count_errors_initial_state'), ('row_count_errors_test_cases'),
       ('column_errors_initial_state'), ('column_errors_test_cases'), ('fully_correct'))
SELECT l.query_status_category,
       (SELECT CASE WHEN count(*) > 0 THEN count(*) END FROM st WHERE st.s = l.query_status_category) AS number_affected,
       (SELECT string_agg(query_id::VARCHAR, ',' ORDER BY query_id) FROM st WHERE st.s = l.query_status_category) AS queries_affected
FROM labels l
