-- Tickets whose destination is not an arrival on their flight's route.
SELECT t.ticketID, t.carrier, f.routeID, t.deplane_at
FROM ticket t JOIN flight f ON f.flightID = t.carrier
WHERE NOT EXISTS (SELECT 1 FROM route_path rp JOIN leg l ON l.legID = rp.legID
                  WHERE rp.routeID = f.routeID AND l.arrival = t.deplane_at)
