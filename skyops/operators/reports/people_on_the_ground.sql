-- People at each occupied airport with role counts and the sorted person list.
SELECT a.airportID AS departing_from, a.locationID AS airport, a.airport_name, a.city, a.state,
       count(*) FILTER (WHERE pe.personID IN (SELECT personID FROM pilot)) AS num_pilots,
       count(*) FILTER (WHERE pe.personID IN (SELECT personID FROM passenger)) AS num_passengers,
       count(*) FILTER (WHERE pe.personID IN (SELECT personID FROM pilot)
                           OR pe.personID IN (SELECT personID FROM passenger)) AS joint_pilots_passengers,
       string_agg(pe.personID, ',' ORDER BY pe.personID) AS person_list
FROM airport a JOIN person pe ON pe.locationID = a.locationID
WHERE a.locationID IS NOT NULL
GROUP BY a.airportID, a.locationID, a.airport_name, a.city, a.state
