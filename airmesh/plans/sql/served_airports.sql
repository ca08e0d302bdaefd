WITH ep AS (
  SELECT src_airport_id AS id FROM routes WHERE src_airport_id IS NOT NULL
  UNION SELECT dst_airport_id FROM routes WHERE dst_airport_id IS NOT NULL)
SELECT DISTINCT a.id, a.name FROM airports a WHERE a.name IS NOT NULL AND a.id IN (SELECT id FROM ep)
