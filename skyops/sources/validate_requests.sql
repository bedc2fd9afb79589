-- Requests that cannot be processed at all, with the first shape rule they break.
WITH d AS (SELECT DISTINCT request_id, op, CASE WHEN op NOT IN ('add_airplane', 'add_airport', 'add_person', 'grant_pilot_license', 'offer_flight', 'purchase_ticket_and_seat', 'add_update_leg', 'start_route', 'extend_route', 'flight_landing', 'flight_takeoff', 'passengers_board', 'passengers_disembark', 'assign_pilot', 'recycle_crew', 'retire_flight', 'remove_passenger_role', 'remove_pilot_role') THEN 'unknown op'
                 WHEN received_at < requested_at THEN 'received before it was requested'
                 WHEN op = 'add_airplane' AND args.airlineID IS NULL THEN 'missing airlineID'
                 WHEN op = 'add_airplane' AND args.tail_num IS NULL THEN 'missing tail_num'
                 WHEN op = 'add_airport' AND args.airportID IS NULL THEN 'missing airportID'
                 WHEN op = 'add_person' AND args.personID IS NULL THEN 'missing personID'
                 WHEN op = 'grant_pilot_license' AND args.personID IS NULL THEN 'missing personID'
                 WHEN op = 'offer_flight' AND args.flightID IS NULL THEN 'missing flightID'
                 WHEN op = 'purchase_ticket_and_seat' AND args.ticketID IS NULL THEN 'missing ticketID'
                 WHEN op = 'purchase_ticket_and_seat' AND args.carrier IS NULL THEN 'missing carrier'
                 WHEN op = 'purchase_ticket_and_seat' AND args.customer IS NULL THEN 'missing customer'
                 WHEN op = 'add_update_leg' AND args.departure IS NULL THEN 'missing departure'
                 WHEN op = 'add_update_leg' AND args.arrival IS NULL THEN 'missing arrival'
                 WHEN op = 'start_route' AND args.routeID IS NULL THEN 'missing routeID'
                 WHEN op = 'start_route' AND args.legID IS NULL THEN 'missing legID'
                 WHEN op = 'extend_route' AND args.routeID IS NULL THEN 'missing routeID'
                 WHEN op = 'extend_route' AND args.legID IS NULL THEN 'missing legID'
                 WHEN op = 'flight_landing' AND args.flightID IS NULL THEN 'missing flightID'
                 WHEN op = 'flight_takeoff' AND args.flightID IS NULL THEN 'missing flightID'
                 WHEN op = 'passengers_board' AND args.flightID IS NULL THEN 'missing flightID'
                 WHEN op = 'passengers_disembark' AND args.flightID IS NULL THEN 'missing flightID'
                 WHEN op = 'assign_pilot' AND args.flightID IS NULL THEN 'missing flightID'
                 WHEN op = 'assign_pilot' AND args.personID IS NULL THEN 'missing personID'
                 WHEN op = 'recycle_crew' AND args.flightID IS NULL THEN 'missing flightID'
                 WHEN op = 'retire_flight' AND args.flightID IS NULL THEN 'missing flightID'
                 WHEN op = 'remove_passenger_role' AND args.personID IS NULL THEN 'missing personID'
                 WHEN op = 'remove_pilot_role' AND args.personID IS NULL THEN 'missing personID'
                 END AS problem FROM change_requests)
SELECT request_id, op, problem FROM d WHERE problem IS NOT NULL
