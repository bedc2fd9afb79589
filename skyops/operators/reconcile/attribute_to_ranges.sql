-- Expected cases labelled by the directory ranges containing their step.
WITH dir AS (
  SELECT DISTINCT n * 1000 AS base_step_id, 1000 AS number_of_steps,
         CASE WHEN n % 100 = 0 THEN '[B_' ELSE '[S_' END || n || ']' AS query_label, 'steps_from_' || n * 1000 AS query_name,
         CASE WHEN n % 100 = 0 THEN 2 ELSE 1 END AS scoring_weight
  FROM (SELECT floor(step_id / 1000)::INT AS n FROM result_rows)),
attr AS (SELECT DISTINCT c.step_id, c.query_id, d.query_label, d.query_name
              FROM (SELECT DISTINCT step_id, query_id FROM result_rows WHERE side = 'expected') c
              JOIN dir d ON c.step_id BETWEEN d.base_step_id AND d.base_step_id + d.number_of_steps - 1)
SELECT * FROM attr
