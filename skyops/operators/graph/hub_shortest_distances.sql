-- Least distance, then fewest legs, from the airport at location port_1 to every reachable airport.
WITH RECURSIVE
ids AS (SELECT DISTINCT airportID FROM airport),
e AS (SELECT departure AS s, arrival AS d, distance AS w FROM leg
      WHERE distance > 0 AND departure IN (SELECT airportID FROM ids) AND arrival IN (SELECT airportID FROM ids)),
sp(v, d, h) USING KEY (v) AS (
  SELECT DISTINCT airportID, 0::BIGINT, 0 FROM airport WHERE locationID = 'port_1'
  UNION
  SELECT c.v, c.d, c.h FROM (
    SELECT e.d AS v, arg_min((sp.d + e.w, sp.h + 1), (sp.d + e.w, sp.h + 1)) AS best
    FROM sp JOIN e ON e.s = sp.v GROUP BY e.d) x,
    LATERAL (SELECT x.v, x.best[1] AS d, x.best[2] AS h) c
  LEFT JOIN recurring.sp old ON old.v = c.v
  WHERE old.v IS NULL OR c.d < old.d OR (c.d = old.d AND c.h < old.h))
SELECT v AS airportID, d AS distance, h::INTEGER AS hops FROM sp
