-- Distinct requests per hour they were made (UTC), per op.
SELECT date_trunc('hour', requested_at) AS window_start, op, count(DISTINCT request_id) AS requests
FROM change_requests GROUP BY ALL
