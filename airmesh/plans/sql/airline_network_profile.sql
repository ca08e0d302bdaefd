WITH va AS (
  SELECT id, name, country FROM (
    SELECT id, name, country,
           row_number() OVER (PARTITION BY id ORDER BY name, country) AS rn
    FROM airports WHERE name IS NOT NULL AND country IS NOT NULL) AS t
  WHERE rn = 1),
la AS (
  SELECT airline_id, min(name) AS name FROM airlines
  WHERE airline_id IS NOT NULL AND name IS NOT NULL GROUP BY airline_id),
ae AS (
  SELECT r.airline_id, r.src_airport_id AS src, r.dst_airport_id AS dst FROM routes r
  WHERE r.airline_id IS NOT NULL
    AND r.src_airport_id IN (SELECT id FROM va) AND r.dst_airport_id IN (SELECT id FROM va)),
ends AS (SELECT airline_id, src AS id FROM ae UNION ALL SELECT airline_id, dst FROM ae),
per_airport AS (SELECT airline_id, id, count(*) AS n_ends FROM ends GROUP BY 1, 2),
top AS (SELECT airline_id, id AS top_airport_id FROM (
  SELECT *, row_number() OVER (PARTITION BY airline_id ORDER BY n_ends DESC, id) AS rn FROM per_airport) AS t WHERE rn = 1),
per_airline AS (SELECT airline_id, count(*) AS n_routes, count(DISTINCT (src, dst)) AS n_pairs FROM ae GROUP BY 1),
places AS (SELECT p.airline_id, count(*) AS n_airports, count(DISTINCT va.country) AS n_countries
           FROM per_airport p JOIN va ON p.id = va.id GROUP BY 1)
SELECT a.airline_id, la.name, a.n_routes, a.n_pairs, p.n_airports, p.n_countries, t.top_airport_id
FROM per_airline a JOIN la ON a.airline_id = la.airline_id JOIN places p ON a.airline_id = p.airline_id
JOIN top t ON a.airline_id = t.airline_id
