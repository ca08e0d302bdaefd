WITH va AS (
  SELECT id, name, country FROM (
    SELECT id, name, country,
           row_number() OVER (PARTITION BY id ORDER BY name, country) AS rn
    FROM airports WHERE name IS NOT NULL AND country IS NOT NULL) AS t
  WHERE rn = 1)
SELECT id, name, country, false AS is_placeholder FROM va
UNION ALL
SELECT DISTINCT e.id, 'unknown', 'unknown', true FROM (
  SELECT src_airport_id AS id FROM routes
  WHERE src_airport_id IS NOT NULL AND dst_airport_id IS NOT NULL AND stops IS NOT NULL
  UNION ALL
  SELECT dst_airport_id FROM routes
  WHERE src_airport_id IS NOT NULL AND dst_airport_id IS NOT NULL AND stops IS NOT NULL) AS e
WHERE e.id NOT IN (SELECT id FROM va)
