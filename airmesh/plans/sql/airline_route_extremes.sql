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
  SELECT airline_id, src_airport_id AS src, dst_airport_id AS dst FROM routes
  WHERE airline_id IS NOT NULL
    AND src_airport_id IN (SELECT id FROM va) AND dst_airport_id IN (SELECT id FROM va)),
c AS (
  SELECT ae.airline_id, la.name, count(*) AS n_routes FROM ae JOIN la ON ae.airline_id = la.airline_id GROUP BY 1, 2)
SELECT * FROM (SELECT 'max' AS kind, * FROM c ORDER BY n_routes DESC, airline_id LIMIT 1) AS a
UNION ALL SELECT * FROM (SELECT 'min' AS kind, * FROM c ORDER BY n_routes ASC, airline_id LIMIT 1) AS b
