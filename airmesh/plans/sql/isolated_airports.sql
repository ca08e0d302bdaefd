WITH va AS (
  SELECT id, name, country FROM (
    SELECT id, name, country,
           row_number() OVER (PARTITION BY id ORDER BY name, country) AS rn
    FROM airports WHERE name IS NOT NULL AND country IS NOT NULL) AS t
  WHERE rn = 1),
ve AS (
  SELECT src_airport_id AS src, dst_airport_id AS dst FROM routes
  WHERE stops IS NOT NULL
    AND src_airport_id IN (SELECT id FROM va) AND dst_airport_id IN (SELECT id FROM va))
SELECT id, name, country FROM va
WHERE id NOT IN (SELECT src FROM ve WHERE src <> dst UNION SELECT dst FROM ve WHERE src <> dst)
