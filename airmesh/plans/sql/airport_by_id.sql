WITH va AS (
  SELECT id, name, country FROM (
    SELECT id, name, country,
           row_number() OVER (PARTITION BY id ORDER BY name, country) AS rn
    FROM airports WHERE name IS NOT NULL AND country IS NOT NULL) AS t
  WHERE rn = 1)
SELECT id, name, country FROM va WHERE id = 691
