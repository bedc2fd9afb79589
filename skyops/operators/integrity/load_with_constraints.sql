-- Rows that break a rule, name a row that is missing or quarantined, or repeat a tax ID; tables parents first.
WITH airline_c AS (
  SELECT DISTINCT *, CASE WHEN length(airlineID) > 50 THEN 'value' END AS cause FROM airline),
airport_c AS (
  SELECT DISTINCT *, CASE WHEN city IS NULL OR state IS NULL OR length(airportID) > 3 OR length(airport_name) > 200
    OR length(city) > 100 OR length(state) > 2 OR length(locationID) > 50 THEN 'value' END AS cause FROM airport),
leg_c AS (
  SELECT DISTINCT *, CASE WHEN distance IS NULL OR departure IS NULL OR arrival IS NULL OR length(legID) > 50
      OR length(departure) > 3 OR length(arrival) > 3 THEN 'value'
    WHEN departure NOT IN (SELECT airportID FROM airport) OR arrival NOT IN (SELECT airportID FROM airport) THEN 'missing'
    WHEN departure NOT IN (SELECT airportID FROM airport_c WHERE cause IS NULL)
      OR arrival NOT IN (SELECT airportID FROM airport_c WHERE cause IS NULL) THEN 'dependent' END AS cause FROM leg),
airplane_c AS (
  SELECT DISTINCT *, CASE WHEN seat_capacity IS NULL OR speed IS NULL OR seat_capacity <= 0 OR speed <= 0 OR length(airlineID) > 50
      OR length(tail_num) > 50 OR length(locationID) > 50 OR length(plane_type) > 100 THEN 'value'
    WHEN airlineID NOT IN (SELECT airlineID FROM airline) THEN 'missing'
    WHEN airlineID NOT IN (SELECT airlineID FROM airline_c WHERE cause IS NULL) THEN 'dependent' END AS cause FROM airplane),
route_c AS (
  SELECT DISTINCT *, CASE WHEN sequence <= 0 OR length(routeID) > 50 OR length(legID) > 50 THEN 'value'
    WHEN legID NOT IN (SELECT legID FROM leg) THEN 'missing'
    WHEN legID NOT IN (SELECT legID FROM leg_c WHERE cause IS NULL) THEN 'dependent' END AS cause FROM route_path),
flight_c AS (
  SELECT DISTINCT *, CASE WHEN routeID IS NULL OR length(flightID) > 50 OR length(routeID) > 50 OR length(support_airline) > 50
      OR length(support_tail) > 50 OR length(airplane_status) > 100 THEN 'value'
    WHEN routeID NOT IN (SELECT routeID FROM route_path) OR support_airline IS NOT NULL AND support_tail IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM airplane a WHERE a.airlineID = support_airline AND a.tail_num = support_tail) THEN 'missing'
    WHEN routeID NOT IN (SELECT routeID FROM route_c WHERE cause IS NULL) OR support_airline IS NOT NULL AND support_tail IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM airplane_c a WHERE a.airlineID = support_airline AND a.tail_num = support_tail AND a.cause IS NULL)
      THEN 'dependent' END AS cause FROM flight),
place AS (
  SELECT locationID, bool_or(ok) AS ok FROM (
    SELECT locationID, cause IS NULL AS ok FROM airport_c UNION ALL SELECT locationID, cause IS NULL FROM airplane_c)
  WHERE locationID IS NOT NULL GROUP BY locationID),
person_c AS (
  SELECT DISTINCT *, CASE WHEN first_name IS NULL OR locationID IS NULL OR length(personID) > 50 OR length(first_name) > 100
      OR length(last_name) > 100 OR length(locationID) > 50 THEN 'value'
    WHEN locationID NOT IN (SELECT locationID FROM place) THEN 'missing'
    WHEN locationID NOT IN (SELECT locationID FROM place WHERE ok) THEN 'dependent' END AS cause FROM person),
pilot_r AS (
  SELECT DISTINCT *, CASE WHEN taxID IS NULL OR length(personID) > 50 OR length(taxID) > 50 OR length(flying_airline) > 50
      OR length(flying_tail) > 50 OR len(list_filter(licenses, lambda x: length(x) > 100)) > 0 THEN 'value'
    WHEN personID NOT IN (SELECT personID FROM person) OR flying_airline IS NOT NULL AND flying_tail IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM airplane a WHERE a.airlineID = flying_airline AND a.tail_num = flying_tail) THEN 'missing'
    WHEN personID NOT IN (SELECT personID FROM person_c WHERE cause IS NULL) OR flying_airline IS NOT NULL AND flying_tail IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM airplane_c a WHERE a.airlineID = flying_airline AND a.tail_num = flying_tail AND a.cause IS NULL)
      THEN 'dependent' END AS cause FROM pilot),
pilot_c AS (
  SELECT personID, CASE WHEN cause IS NULL AND personID > min(personID) FILTER (cause IS NULL) OVER (PARTITION BY taxID)
    THEN 'duplicate' ELSE cause END AS cause FROM pilot_r),
passenger_c AS (
  SELECT DISTINCT *, CASE WHEN length(personID) > 50 THEN 'value' WHEN personID NOT IN (SELECT personID FROM person) THEN 'missing'
    WHEN personID NOT IN (SELECT personID FROM person_c WHERE cause IS NULL) THEN 'dependent' END AS cause FROM passenger),
ticket_c AS (
  SELECT DISTINCT *, CASE WHEN carrier IS NULL OR customer IS NULL OR deplane_at IS NULL OR length(ticketID) > 50
      OR length(carrier) > 50 OR length(customer) > 50 OR length(deplane_at) > 3
      OR len(list_filter(seats, lambda x: length(x) > 50)) > 0 THEN 'value'
    WHEN carrier NOT IN (SELECT flightID FROM flight) OR customer NOT IN (SELECT personID FROM person)
      OR deplane_at NOT IN (SELECT airportID FROM airport) THEN 'missing'
    WHEN carrier NOT IN (SELECT flightID FROM flight_c WHERE cause IS NULL)
      OR customer NOT IN (SELECT personID FROM person_c WHERE cause IS NULL)
      OR deplane_at NOT IN (SELECT airportID FROM airport_c WHERE cause IS NULL) THEN 'dependent' END AS cause FROM ticket)
SELECT * FROM (
  SELECT 'airline' AS table_name, airlineID AS row_key, cause FROM airline_c
  UNION ALL SELECT 'airport', airportID, cause FROM airport_c
  UNION ALL SELECT 'leg', legID, cause FROM leg_c
  UNION ALL SELECT 'airplane', airlineID || '|' || tail_num, cause FROM airplane_c
  UNION ALL SELECT 'route_path', routeID || '|' || legID || '|' || sequence, cause FROM route_c
  UNION ALL SELECT 'flight', flightID, cause FROM flight_c
  UNION ALL SELECT 'person', personID, cause FROM person_c
  UNION ALL SELECT 'pilot', personID, cause FROM pilot_c
  UNION ALL SELECT 'passenger', personID, cause FROM passenger_c
  UNION ALL SELECT 'ticket', ticketID, cause FROM ticket_c) WHERE cause IS NOT NULL
