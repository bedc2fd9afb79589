-- Cases whose expected and actual row counts differ.
WITH cnt AS (SELECT step_id, query_id,
                    CASE WHEN count(*) FILTER (WHERE side = 'expected') > 0 THEN count(*) FILTER (WHERE side = 'expected') END AS answer_total,
                    CASE WHEN count(*) FILTER (WHERE side = 'actual') > 0 THEN count(*) FILTER (WHERE side = 'actual') END AS result_total
             FROM result_rows GROUP BY step_id, query_id)
SELECT * FROM cnt WHERE answer_total IS NULL OR result_total IS NULL OR answer_total <> result_total
