-- Airports reachable from each airport over legs, and the most hops needed.
WITH RECURSIVE
ids AS (SELECT DISTINCT airportID FROM airport),
e AS (SELECT DISTINCT departure AS s, arrival AS d FROM leg
      WHERE departure IN (SELECT airportID FROM ids) AND arrival IN (SELECT airportID FROM ids)),
walk(src, dst, hops) AS (
  SELECT s, d, 1 FROM e
  UNION
  SELECT w.src, e.d, w.hops + 1 FROM walk w JOIN e ON e.s = w.dst
  WHERE w.hops < (SELECT count(*) FROM ids)),
best AS (SELECT src, dst, min(hops) AS hops FROM walk WHERE src <> dst GROUP BY src, dst)
SELECT i.airportID, count(b.dst) AS reachable, coalesce(max(b.hops), 0)::INTEGER AS max_hops
FROM ids i LEFT JOIN best b ON b.src = i.airportID GROUP BY i.airportID
