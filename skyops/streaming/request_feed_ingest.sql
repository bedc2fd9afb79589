-- One row per distinct request of the feed.
SELECT DISTINCT request_id, op, requested_at, received_at, submitted_by FROM change_requests
