WITH va AS (
  SELECT id, name, country FROM (
    SELECT id, name, country,
           row_number() OVER (PARTITION BY id ORDER BY name, country) AS rn
    FROM airports WHERE name IS NOT NULL AND country IS NOT NULL) AS t
  WHERE rn = 1),
ve AS (
  SELECT src_airport_id AS src, dst_airport_id AS dst, stops, airline_id FROM routes
  WHERE stops IS NOT NULL
    AND src_airport_id IN (SELECT id FROM va) AND dst_airport_id IN (SELECT id FROM va))
SELECT s.country AS src_country, d.country AS dst_country, count(*) AS n_routes,
       count(DISTINCT (e.src, e.dst)) AS n_airport_pairs, count(DISTINCT e.airline_id) AS n_airlines
FROM ve e JOIN va s ON e.src = s.id JOIN va d ON e.dst = d.id GROUP BY 1, 2
