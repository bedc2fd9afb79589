-- Runs of neighbouring steps whose two captures differ, with the copies that either side lacks.
WITH copies AS (
  SELECT step_id, sum(CASE side WHEN 'expected' THEN 1 ELSE -1 END) AS surplus
  FROM result_rows GROUP BY step_id, query_id, replace(lower(row_hash), ' ', '')),
step AS (
  SELECT step_id, sum(greatest(surplus, 0)) AS missing, sum(greatest(-surplus, 0)) AS extra FROM copies GROUP BY step_id),
run AS (
  SELECT *, row_number() OVER (ORDER BY step_id) - row_number() OVER (PARTITION BY missing + extra > 0 ORDER BY step_id) AS run FROM step)
SELECT min(step_id) AS first_step, max(step_id) AS last_step, count(*) AS steps, sum(missing)::BIGINT AS missing_rows,
       sum(extra)::BIGINT AS extra_rows
FROM run WHERE missing + extra > 0 GROUP BY run
