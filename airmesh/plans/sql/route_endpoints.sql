WITH ep AS (
  SELECT src_airport_id AS id FROM routes WHERE src_airport_id IS NOT NULL
  UNION SELECT dst_airport_id FROM routes WHERE dst_airport_id IS NOT NULL)
SELECT id FROM ep
