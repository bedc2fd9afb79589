-- Requests received more than an hour after they were made.
SELECT DISTINCT request_id, op, requested_at, received_at,
       (epoch_us(received_at) - epoch_us(requested_at)) // 1000000 AS lag_seconds
FROM change_requests
WHERE epoch_us(received_at) - epoch_us(requested_at) > 3600000000
