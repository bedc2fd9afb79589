-- Assigned pilots without a licence for their airplane's type.
SELECT p.personID, p.flying_airline, p.flying_tail, a.plane_type, p.licenses
FROM pilot p JOIN (SELECT DISTINCT airlineID, tail_num, plane_type FROM airplane) a
  ON a.airlineID = p.flying_airline AND a.tail_num = p.flying_tail
WHERE a.plane_type IS NOT NULL AND NOT list_contains(p.licenses, a.plane_type)
