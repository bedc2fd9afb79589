-- Each flight's newest landing or takeoff request by (requested_at, request_id), with a request count.
WITH r AS (SELECT DISTINCT request_id, op, requested_at, args.flightID AS flightID FROM change_requests
           WHERE op IN ('flight_landing', 'flight_takeoff') AND args.flightID IS NOT NULL)
SELECT flightID, arg_max(op, (requested_at, request_id)) AS last_op,
       arg_max(request_id, (requested_at, request_id)) AS last_request_id,
       max(requested_at) AS last_requested_at, count(*) AS requests
FROM r GROUP BY flightID
