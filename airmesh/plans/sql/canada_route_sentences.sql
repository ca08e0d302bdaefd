WITH ep AS (
  SELECT src_airport_id AS id FROM routes WHERE src_airport_id IS NOT NULL
  UNION SELECT dst_airport_id FROM routes WHERE dst_airport_id IS NOT NULL),
cl AS (
  SELECT id, min(country) AS country FROM airports
  WHERE country IS NOT NULL AND id IN (SELECT id FROM ep) GROUP BY id)
SELECT r.src_airport_id AS src, r.dst_airport_id AS dst, d.country AS dst_country, count(*) AS trips,
       'There were ' || count(*) || ' trips from Canada to ' || d.country || '.' AS sentence
FROM routes r JOIN cl s ON r.src_airport_id = s.id JOIN cl d ON r.dst_airport_id = d.id
WHERE s.country = 'Canada' GROUP BY 1, 2, 3
