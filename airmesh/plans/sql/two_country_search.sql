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
hub AS (
  SELECT e.dst AS id, min('from Ukraine (' || s.name || ')') AS path
  FROM ve e JOIN va s ON e.src = s.id JOIN va d ON e.dst = d.id
  WHERE s.country = 'Ukraine' AND d.country NOT IN ('Ukraine', 'Italy') GROUP BY e.dst),
dest AS (
  SELECT e.dst AS id,
         CASE WHEN min(h.path) IS NOT NULL THEN min(h.path) || ' via Italy' ELSE ' via Italy' END AS path
  FROM ve e JOIN va s ON e.src = s.id JOIN va d ON e.dst = d.id LEFT JOIN hub h ON h.id = e.src
  WHERE s.country NOT IN ('Ukraine', 'Italy') AND d.country = 'Italy' GROUP BY e.dst)
SELECT va.id, va.name, va.country, coalesce(hub.path, dest.path, '') AS path
FROM va LEFT JOIN hub ON va.id = hub.id LEFT JOIN dest ON va.id = dest.id
