-- Role flags for every person ID in person, pilot or passenger.
WITH ids AS (SELECT personID FROM person UNION SELECT personID FROM pilot UNION SELECT personID FROM passenger)
SELECT i.personID,
       EXISTS (SELECT 1 FROM person x WHERE x.personID = i.personID) AS in_person,
       EXISTS (SELECT 1 FROM pilot x WHERE x.personID = i.personID) AS is_pilot,
       EXISTS (SELECT 1 FROM passenger x WHERE x.personID = i.personID) AS is_passenger,
       EXISTS (SELECT 1 FROM pilot x WHERE x.personID = i.personID AND x.flying_tail IS NOT NULL) AS is_assigned
FROM ids i
