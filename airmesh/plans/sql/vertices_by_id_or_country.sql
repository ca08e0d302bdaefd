WITH ep AS (
  SELECT src_airport_id AS id FROM routes WHERE src_airport_id IS NOT NULL
  UNION SELECT dst_airport_id FROM routes WHERE dst_airport_id IS NOT NULL),
cl AS (
  SELECT id, min(country) AS country FROM airports
  WHERE country IS NOT NULL AND id IN (SELECT id FROM ep) GROUP BY id)
SELECT id, country FROM cl WHERE id = 2939 OR lower(country) = lower('Italy')
