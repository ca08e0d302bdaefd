WITH la AS (
  SELECT airline_id, min(name) AS name FROM airlines
  WHERE airline_id IS NOT NULL AND name IS NOT NULL GROUP BY airline_id),
ke AS (
  SELECT src_airport_id AS src, dst_airport_id AS dst FROM routes
  WHERE airline_id IS NOT NULL AND src_airport_id IN (SELECT airline_id FROM la)
    AND dst_airport_id IN (SELECT airline_id FROM la)),
deg AS (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM ke UNION ALL SELECT dst FROM ke) AS x GROUP BY id)
SELECT * FROM (SELECT 'max' AS kind, d.id, la.name, d.degree FROM deg d JOIN la ON d.id = la.airline_id
               ORDER BY d.degree DESC, d.id LIMIT 1) AS a
UNION ALL
SELECT * FROM (SELECT 'min' AS kind, d.id, la.name, d.degree FROM deg d JOIN la ON d.id = la.airline_id
               ORDER BY d.degree ASC, d.id LIMIT 1) AS b
