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
SELECT va.id, coalesce(n.neighbors, []) AS neighbors FROM va LEFT JOIN (
  SELECT e.dst AS id,
         list({'id': s.id, 'name': s.name, 'country': s.country} ORDER BY s.id, s.name, s.country) AS neighbors
  FROM ve e JOIN va s ON e.src = s.id GROUP BY e.dst) AS n ON va.id = n.id
