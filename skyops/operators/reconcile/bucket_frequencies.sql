-- Distinct expected steps per step bucket.
SELECT (CASE WHEN step_id < 600 THEN 20 * (step_id // 20) ELSE 50 * (step_id // 50) END)::BIGINT AS test_case_category,
       count(DISTINCT step_id) AS num_test_cases
FROM result_rows WHERE side = 'expected' GROUP BY 1
