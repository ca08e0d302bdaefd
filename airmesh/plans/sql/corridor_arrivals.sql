WITH va AS (
  SELECT id, name, country FROM (
    SELECT id, name, country,
           row_number() OVER (PARTITION BY id ORDER BY name, country) AS rn
    FROM airports WHERE name IS NOT NULL AND country IS NOT NULL) AS t
  WHERE rn = 1),
ve AS (
  SELECT src_airport_id AS src, dst_airport_id AS dst, stops, airline_id FROM routes
  WHERE stops IS NOT NULL
    AND src_airport_id IN (SELECT id FROM va) AND dst_airport_id IN (SELECT id FROM va)),
t AS (SELECT e.src, e.dst, e.stops, s.name AS src_name, s.country AS src_country,
       d.name AS dst_name, d.country AS dst_country
FROM ve e JOIN va s ON e.src = s.id JOIN va d ON e.dst = d.id)
SELECT t.*, t.src IN (
  SELECT e.dst FROM ve e JOIN va s ON e.src = s.id WHERE s.country = 'Ukraine') AS reached
FROM t WHERE t.src_country <> 'Ukraine' AND t.src_country <> 'Italy' AND t.dst_country = 'Italy'
